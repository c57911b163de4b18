"""Toxicity of texts whose insults may be disguised.

A noisy channel writes words with digits and signs for letters, with gaps
between letters, or with letters held down.  Every stretch that looks so,
however long, becomes a lattice of the letters it may stand for, and the Viterbi
path through it under a trigram model of characters restores the word.  A gap
between single letters may also end a word; there the path runs over words that
the labelled texts use, and the character model reads what is left.  Text without such
stretches has only one path and passes as it is.  The restored text is scored
by a logistic regression on words that labelled toxic texts share.

The character model counts all documents.  Lexicon and classifier learn from every
different labelled text, read whole: Spark counts its words and fits the regression,
and only the lexicon and the telling words, both bounded, are held at once.

Defined results: a null text counts as empty and gets the score of a text
without any known word; texts are scored whole, whatever their length;
repeated rows get equal scores.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm.common import small_side, stored, text_or_empty
from reelwise.llm.language import held_out

#: Letters that a sign may stand for.
SIGNS = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "gb", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "il", "|": "il", "+": "t", "*": "aeiou",
}
LETTER, SIGN, GAP = r"[^\W\d_]", r"[0-9@$!|+*]", r"[ .\-_*]"
#: Single letters set apart, or a word with a sign before a letter, a digit or a sign that is no punctuation after one, or a letter held down.
DISGUISED = re.compile(
    rf"(?<![\w@$!|+*])(?:(?:{LETTER}|{SIGN})(?:{GAP}(?:{LETTER}|[0-9@$!|]))+(?!\w)"
    rf"|(?=[\w@$!|+*]*?(?:{SIGN}{LETTER}|{LETTER}[0-9@$|+]|({LETTER})\1\1))[\w@$!|+*]+)",
    re.I,
)
SET_APART = re.compile(rf".(?:{GAP}.)+", re.S)
WORD = re.compile(rf"{LETTER}+")
#: Goes before letters set apart where they stand among words.
APART = "\0"
PIECE = re.compile(rf"{APART}\d+{APART}|{LETTER}+")
#: Longer stretches hardly come again, so what they stand for isn't kept.
KEPT = 48
SYMBOLS = 27
#: Rarer and longer words are read like new ones, which bounds the lexicon.
RAREST, LONGEST = 1e-6, 64


def symbol_table() -> np.ndarray:
    """Latin-1 byte to symbol: 1 to 26 for letters in either case, 0 for all else."""
    table = np.zeros(256, dtype=np.int32)
    for i in range(26):
        table[65 + i] = table[97 + i] = i + 1
    return table


def character_counts(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Counts of all character trigrams of all documents, summed up in the cluster."""
    table = symbol_table()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(SYMBOLS**3, dtype=np.int64)
        for batch in batches:
            for body in batch["text"]:
                s = table[np.frombuffer(f" {body} ".encode("latin-1", "replace"), dtype=np.uint8)]
                total += np.bincount((s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:], minlength=SYMBOLS**3)
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"trigram": seen, "n": total[seen]})

    parts = docs.select(text_or_empty(text).alias("text")).mapInPandas(count, "trigram long, n long")
    total = np.zeros(SYMBOLS**3)
    for row in parts.groupBy("trigram").agg(F.sum("n").alias("n")).collect():
        total[row["trigram"]] = row["n"]
    return total.reshape(SYMBOLS, SYMBOLS, SYMBOLS)


def log_likelihoods(counts: np.ndarray) -> np.ndarray:
    """Log-probability of a character after two others, backing off to one and to none."""
    one = (counts.sum(axis=(0, 1)) + 1) / (counts.sum() + SYMBOLS)
    two = (counts.sum(axis=0) + 5 * one) / (counts.sum(axis=(0, 2))[:, None] + 5)
    return np.log((counts + 5 * two) / (counts.sum(axis=2, keepdims=True) + 5))


@dataclass
class Restorer:
    """Viterbi decoding of disguised words under a character model."""

    model: np.ndarray
    #: What a letter is worth, so that paths with fewer letters don't win by length.
    bonus: float = 2.0
    known: dict[str, str] = field(default_factory=dict)
    #: Log-probabilities of words, and of what they begin with (None if that is no word).
    lexicon: dict[str, float | None] = field(default_factory=dict)
    #: Log-probability that a word is in no lexicon.
    new: float = 0.0

    def learn(self, texts: Iterable[str]) -> None:
        """Take the lexicon from texts, without their single letters set apart."""
        self.know(Counter(p for text in texts for p in self.pieces(text) if p[0] != APART and len(p) <= LONGEST))

    def know(self, counts: Mapping[str, int], words: int | None = None) -> None:
        """Make a lexicon of counted words; ``words`` is how many were read, if ``counts`` lacks rare ones."""
        total = (sum(counts.values()) if words is None else words) + 1
        self.new = -float(np.log(min(total, 1 / RAREST)))
        self.lexicon = {w[:i]: None for w in counts for i in range(1, len(w))}
        self.lexicon |= {w: float(np.log(n / total)) for w, n in counts.items()}
        self.known.clear()

    def lattice(self, written: str) -> list[list[str]]:
        """Per place, the strings it may stand for; a run of one letter may be one or two."""
        places = []
        for run in re.finditer(r"(.)\1*", written.lower(), re.S):
            sign, n = run[1], len(run[0])
            if sign.isalpha():
                places.append([sign * k for k in range(1, min(n, 2) + 1)] if n != 2 else [sign * 2])
            elif sign in SIGNS:
                # Of a sign held down, all but the first may stand for nothing.
                first = [*SIGNS[sign], *([""] if sign in "*!|" else [])]
                places += [first] + [first if n < 3 or "" in first else [*first, ""]] * (n - 1)
        return places

    def restore(self, written: str) -> str:
        if written in self.known:
            return self.known[written]
        if SET_APART.fullmatch(written):
            found = self.divide([[*SIGNS.get(c, [c.lower()])] for c in written[::2]])
        else:
            found = self.decode(self.lattice(written))
        if len(written) <= KEPT:
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[written] = found
        return found

    def divide(self, places: list[list[str]]) -> str:
        """The likeliest words that letters set apart spell; each letter of a new word costs as much as one choice of ten."""
        ends: list[tuple[float, tuple]] = [(0.0, ())] + [(-np.inf, ())] * len(places)
        within = (-np.inf, ())  # the best path that is inside a new word
        for i in range(len(places)):
            score, path = ends[i]
            begun = {""}
            for j in range(i, len(places)):
                begun = {w + c for w in begun for c in places[j] if w + c in self.lexicon}
                if not begun:
                    break
                for word in begun:
                    worth = self.lexicon[word]
                    if worth is not None and score + worth > ends[j + 1][0]:
                        ends[j + 1] = (score + worth, (word, i, path))
            begin = (score + self.new, (None, i, path))
            total, path = max(within, begin, key=lambda x: x[0])
            within = (total - np.log(10), path)
            if within[0] > ends[i + 1][0]:
                ends[i + 1] = within
        path, stop, found = ends[-1][1], len(places), []
        while path:
            word, at, path = path
            found.append(self.decode(places[at:stop]) if word is None else word)
            stop = at
        return " ".join(reversed(found))

    def decode(self, places: list[list[str]]) -> str:
        code = lambda c: ord(c) - 96 if "a" <= c <= "z" else 0
        # A path is its last string and the path before, so that long stretches aren't copied at each place.
        best: dict[tuple[int, int], tuple[float, tuple]] = {(0, 0): (0.0, ())}
        for options in [*places, [" "]]:
            reached: dict[tuple[int, int], tuple[float, tuple]] = {}
            for (a, b), (score, path) in best.items():
                for option in options:
                    x, y, total = a, b, score
                    for c in option:
                        total += self.model[x, y, code(c)] + self.bonus
                        x, y = y, code(c)
                    if (x, y) not in reached or total > reached[x, y][0]:
                        reached[x, y] = (total, (option, path) if option else path)
            best = reached
        path, found = max(best.values(), key=lambda x: x[0])[1], []
        while path:
            found.append(path[0])
            path = path[1]
        return "".join(reversed(found)).strip()

    def words(self, text: str) -> list[str]:
        """Words of the restored text in lower case."""
        return WORD.findall(DISGUISED.sub(lambda m: self.restore(m[0]), text).lower())

    def pieces(self, text: str) -> list[str]:
        """Like ``words``, but letters set apart stay as written, after ``APART``: only a lexicon divides them."""
        apart: list[str] = []

        def plain(found: re.Match[str]) -> str:
            if not SET_APART.fullmatch(found[0]):
                return self.restore(found[0])
            apart.append(APART + found[0])
            return f"{APART}{len(apart) - 1}{APART}"

        found = PIECE.findall(DISGUISED.sub(plain, text.replace(APART, "\n")).lower())
        return [apart[int(p[1:-1])] if p[0] == APART else p for p in found]

    def divided(self, pieces: Iterable[str]) -> list[str]:
        """The words of ``pieces``."""
        return [w for p in pieces for w in (WORD.findall(self.restore(p[1:]).lower()) if p[0] == APART else [p])]


@dataclass
class Classifier:
    weights: dict[str, float]
    intercept: float

    def score(self, words: Iterable[str]) -> float:
        return float(1 / (1 + np.exp(-self.intercept - sum(self.weights[w] for w in self.weights.keys() & set(words)))))


def fit(bags: DataFrame, least: float = 0.02, odds: float = 8.0) -> Classifier:
    """Learn from rows (toxic, words) which words tell toxic texts; ``words`` stand in order.

    A word counts if its odds are ``odds`` times higher in toxic texts and if
    it follows many different words there, at least ``least`` of the number of
    toxic texts: what only copies of one text share doesn't.
    """
    sizes = {r["toxic"]: r["count"] for r in bags.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return Classifier({}, 5.0 if toxic else -5.0)
    before = F.concat(F.array(F.lit("")), "words").alias("before")
    follows = (
        bags.filter("toxic = 1").select(F.inline(F.arrays_zip("words", before))).toDF("word", "before").filter("word is not null")
        .distinct().groupBy("word").count().filter(F.col("count") >= max(3, least * toxic)).select("word")
    )
    seen = (
        bags.select("toxic", F.explode(F.array_distinct("words")).alias("word")).join(small_side(stored(follows, "toxic-words")), "word")
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
    )
    more = (F.col("toxic") + 0.5) / (toxic + 1) >= odds * (F.col("clean") + 0.5) / (clean + 1)
    telling = sorted(r["word"] for r in seen.filter(more).select("word").collect())
    if not telling:
        return Classifier({}, 0.0)
    # Both labels weigh the same, however many texts they have.
    share = F.when(F.col("toxic") == 1, 0.5 / toxic).otherwise(0.5 / clean)
    vectors = CountVectorizerModel.from_vocabulary(telling, "words", "features").setBinary(True).transform(bags)
    learner = LogisticRegression(labelCol="toxic", weightCol="share", regParam=1e-4, standardization=False)
    model = learner.fit(vectors.select("toxic", "features", share.alias("share")))
    # Sums over tasks differ in their last bits from run to run.
    return Classifier(dict(zip(telling, model.coefficients.toArray().round(6).tolist())), round(model.intercept, 6))


def toxicity(text: Column, restorer: Restorer, classifier: Classifier) -> Column:
    """Probability that a text is toxic."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: classifier.score(restorer.words(t or "")))

    return score(text)


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(toxic, text) of every different text with a label that isn't held out, spread over all tasks."""
    spark = docs.sparkSession
    marks = stored(
        labels.filter(~held_out()).filter("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")), "toxic-labels"
    )
    rows = docs.select("doc_id", "text").filter("text is not null").join(small_side(marks), "doc_id").select("toxic", "text").distinct()
    # Adaptive execution would put a few short texts into one task.
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return rows.repartition(parts)


def each(function: Callable[..., list[str]], column: str) -> Column:
    """A column ``words`` with the list of strings that the function gives for each value."""

    @F.pandas_udf("array<string>")
    def words(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for values in batches:
            yield values.map(function)

    return words(column).alias("words")


def train(docs: DataFrame, labels: DataFrame) -> tuple[Restorer, Classifier]:
    """Character model of all documents, and a classifier of all labelled rows that aren't held out."""
    restorer = Restorer(log_likelihoods(character_counts(docs)))
    pieces = stored(labelled_texts(docs, labels).select("toxic", each(restorer.pieces, "text")), "toxic-pieces")
    plain = pieces.select(F.explode("words").alias("word")).filter(~F.col("word").startswith(APART) & (F.length("word") <= LONGEST))
    counts = stored(plain.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "toxic-lexicon")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    restorer.know({r["word"]: r["n"] for r in counts.filter(F.col("n") >= RAREST * total).collect()}, total)
    apart = F.exists("words", lambda w: w.startswith(APART))
    divided = stored(pieces.filter(apart).select("toxic", each(restorer.divided, "words")), "toxic-divided")
    return restorer, fit(pieces.filter(~apart).unionByName(divided))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity score of every document."""
    restorer, classifier = train(docs, labels)
    return docs.select(
        "doc_id", held_out().alias("held_out"), toxicity(text_or_empty("text"), restorer, classifier).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
