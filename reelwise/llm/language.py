"""Language identification with a linear-chain conditional random field.

Every word of a text gets a language label.  Its features are its letter
trigrams, its affixes and the word itself (a learned lexicon), hashed into one
weight table; learned transitions tie neighbouring words together, so text that
switches between languages is labelled piece by piece.  Forward-backward gives
each word's label probabilities, and the document's language is the one with
the most letters behind it.

Training reads a bounded sample of labelled documents and strings pieces of
different languages together, so that the transitions see switches.

Defined results: a null text or one without a letter is ``und`` with score 0;
texts of any length are labelled whole; ties go to the first label in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
TABLE = 1 << 15
#: Letters of a text turned into features at a time, and words labelled at a time.
SLAB = 500_000
WORDS = 400_000
#: Numbers in the table of neighbouring labels that is held at once while learning.
PAIRS = 2**20
SEGMENT = 256


@lru_cache(maxsize=1)
def letters() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def _slot(values: np.ndarray, salt: int) -> np.ndarray:
    """Table slot of each feature; the multiplication mixes the high bits."""
    return (((values + np.uint64(salt)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(49)).astype(np.int64)


@dataclass
class Words:
    """Features of a run of words: one slot per letter, three per word."""

    trigrams: np.ndarray
    first: np.ndarray
    whole: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(np.append(self.first, len(self.trigrams)))

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Summed weights of each word's features, one column per label."""
        return np.add.reduceat(weights[self.trigrams], self.first, axis=0) + weights[self.whole].sum(axis=1)


def features(text: str) -> Words | None:
    code = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = np.concatenate([[False], letters()[code], [False]])
    code = np.where(letter, np.concatenate([[0], code, [0]]), 0).astype(np.uint64)
    at = np.flatnonzero(letter)
    if not len(at):
        return None
    shift = np.uint64(21)
    trigrams = (code[at - 1] << shift ^ code[at]) << shift ^ code[at + 1]
    starts = ~letter[at - 1]
    first = np.flatnonzero(starts)
    last = np.append(first[1:], len(at)) - 1
    place = (np.arange(len(at)) - np.repeat(first, last - first + 1)).astype(np.uint64)
    word = np.add.reduceat(code[at] * (place * np.uint64(2654435761) + np.uint64(97)), first)
    after, before = np.minimum(first + 1, last), np.maximum(last - 1, first)
    whole = np.stack([_slot(word, 1), _slot(trigrams[after], 2), _slot(trigrams[before], 3)], axis=1)
    return Words(_slot(trigrams, 0), first, whole)


class Chain:
    """Forward-backward over many label sequences laid end to end.

    The words are cut into segments of equal length that are walked side by
    side; the product of each segment's step matrices carries the messages
    from one segment to the next, so the result is exact.
    """

    def __init__(self, step: np.ndarray, start: np.ndarray):
        self.step, self.start = step, start

    def messages(self, scores: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Emissions, forward and backward messages of each word, scaled to sum to 1."""
        n, k = scores.shape
        rows = -(-n // SEGMENT)
        emit = np.ones((rows * SEGMENT, k))
        emit[:n] = np.exp(scores - scores.max(axis=1, keepdims=True))
        fresh = np.zeros(rows * SEGMENT, dtype=bool)
        fresh[begins] = True
        fresh[n:] = True  # what fills up the last segment tells nothing about the words before it
        emit, fresh = emit.reshape(rows, SEGMENT, k), fresh.reshape(rows, SEGMENT)

        def move(t: int) -> np.ndarray:
            return np.where(fresh[:, t, None, None], self.start, self.step) * emit[:, t, None, :]

        product = np.broadcast_to(np.eye(k), (rows, k, k))
        for t in range(SEGMENT):
            product = product @ move(t)
            product = product / product.sum(axis=(1, 2), keepdims=True)
        into, out = np.full((rows, k), 1 / k), np.full((rows, k), 1 / k)
        for r in range(1, rows):
            v = into[r - 1] @ product[r - 1]
            into[r] = v / v.sum()
            v = product[-r] @ out[-r]
            out[-r - 1] = v / v.sum()
        forward, backward = np.empty_like(emit), np.empty_like(emit)
        for t in range(SEGMENT):
            into = np.einsum("ri,rij->rj", into, move(t))
            into /= into.sum(axis=1, keepdims=True)
            forward[:, t] = into
            backward[:, -t - 1] = out
            out = np.einsum("rij,rj->ri", move(SEGMENT - t - 1), out)
            out /= out.sum(axis=1, keepdims=True)
        return tuple(x.reshape(-1, k)[:n] for x in (emit, forward, backward))

    def posteriors(self, scores: np.ndarray, begins: np.ndarray) -> np.ndarray:
        _, forward, backward = self.messages(scores, begins)
        both = forward * backward
        return both / both.sum(axis=1, keepdims=True)


@dataclass
class Model:
    labels: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    @property
    def chain(self) -> Chain:
        return Chain(np.exp(self.transitions), np.full(len(self.labels), 1 / len(self.labels)))

    def predict(self, texts: list[str]) -> list[tuple[str, float]]:
        """Label and share of letters behind it for every text; a model without labels knows none."""
        if not self.labels:
            return [(UNKNOWN, 0.0)] * len(texts)
        found: list[tuple[str, float]] = []
        for group in _groups(texts, self.weights):
            sizes = [sum(map(len, scores)) for scores, _ in group]
            begins = np.cumsum([0, *sizes])
            if not begins[-1]:
                found += [(UNKNOWN, 0.0)] * len(group)
                continue
            scores = np.concatenate([s for parts, _ in group for s in parts])
            mass = self.chain.posteriors(scores, begins[:-1][np.array(sizes) > 0])
            mass *= np.concatenate([n for _, lengths in group for n in lengths])[:, None]
            for a, b in zip(begins, begins[1:]):
                total = mass[a:b].sum(axis=0)
                best = int(total.argmax())
                found.append((self.labels[best], float(total[best] / total.sum())) if b > a else (UNKNOWN, 0.0))
        return found


def _groups(texts: list[str], weights: np.ndarray) -> Iterator[list[tuple[list[np.ndarray], list[np.ndarray]]]]:
    """Word scores and lengths of the texts, in groups of a bounded number of words."""
    group, words = [], 0
    for text in texts:
        parts, start = [], 0
        while start < len(text):
            end = start + SLAB
            while end < len(text) and text[end].isalpha():  # a slab ends between words
                end += 1
            if found := features(text[start:end]):
                parts.append((found.scores(weights), found.lengths))
            start = end
        group.append(([p[0] for p in parts], [p[1] for p in parts]))
        words += sum(len(p[1]) for p in parts)
        if words >= WORDS:
            yield group
            group, words = [], 0
    if group:
        yield group


def fit(samples: list[tuple[str, str]], rounds: int = 30, rate: float = 0.5, seed: int = 5) -> Model:
    """Learn weights and transitions from (text, label) samples by gradient ascent.

    The samples are cut into pieces of 5 to 60 words; every sequence strings
    some together, half of the time from any language.
    """
    labels = sorted({label for _, label in samples})
    pieces: list[list[tuple[str, int]]] = [[] for _ in labels]
    draw = np.random.default_rng(seed)
    for text, label in samples:
        words = text.split()
        while words:
            n = int(draw.integers(5, 60))
            pieces[labels.index(label)].append((" ".join(words[:n]), labels.index(label)))
            words = words[n:]
    pool = [p for own in pieces for p in own]
    order = [pool[i] for i in draw.permutation(len(pool))]
    same = [p for own in pieces for p in own]
    found = [(f, k, new) for part in (order, same) for i, (t, k) in enumerate(part) if (f := features(t)) for new in [i % 4 == 0]]
    model = Model(labels, np.zeros((TABLE, len(labels))), np.zeros((len(labels), len(labels))))
    if len(labels) < 2 or not found:
        return model
    gold = np.concatenate([np.full(len(f.first), k) for f, k, _ in found])
    sizes = np.cumsum([0, *(len(f.first) for f, _, _ in found)])[:-1]
    begins = np.unique(np.append(sizes[[new for _, _, new in found]], 0))
    letters_before = np.cumsum([0, *(len(f.trigrams) for f, _, _ in found)])[:-1]
    data = Words(
        np.concatenate([f.trigrams for f, _, _ in found]),
        np.concatenate([f.first + n for (f, _, _), n in zip(found, letters_before)]),
        np.concatenate([f.whole for f, _, _ in found]),
    )
    slots = np.concatenate([data.trigrams, data.whole.ravel()])
    owner = np.concatenate([np.repeat(np.arange(len(gold)), data.lengths), np.repeat(np.arange(len(gold)), 3)])
    truth = np.eye(len(labels))[gold]
    inner = np.setdiff1d(np.arange(1, len(gold)), begins)
    seen = truth[inner - 1].T @ truth[inner]
    lot = max(1, PAIRS // len(labels) ** 2)
    past, past_steps = np.full_like(model.weights, 1e-6), np.full_like(model.transitions, 1e-6)
    for _ in range(rounds):
        emit, forward, backward = model.chain.messages(data.scores(model.weights), begins)
        both = forward * backward
        error = truth - both / both.sum(axis=1, keepdims=True)
        slope = np.stack([np.bincount(slots, e[owner], TABLE) for e in error.T], axis=1) / len(gold) - 1e-6 * model.weights
        expected = np.zeros_like(model.transitions)
        for start in range(0, len(inner), lot):
            here = inner[start : start + lot]
            pair = forward[here - 1, :, None] * np.exp(model.transitions) * (emit[here] * backward[here])[:, None, :]
            expected += (pair / pair.sum(axis=(1, 2), keepdims=True)).sum(axis=0)
        steps = (seen - expected) / len(gold) - 1e-6 * model.transitions
        past += slope**2
        past_steps += steps**2
        model.weights += rate * slope / np.sqrt(past)
        model.transitions += rate * steps / np.sqrt(past_steps)
    return model


def labelled_sample(docs: DataFrame, lang: str = "lang", text: str = "text", per_label: int = 200, chars: int = 1500, total: int = 2000) -> list[tuple[str, str]]:
    """At most ``per_label`` different texts of each language, ``chars`` characters of each.

    With more languages than ``total / per_label``, each one's share of ``total`` is less.

    The texts with the lowest hashes are taken.  The first pass finds each
    language's highest such hash from the hashes alone; only the second reads
    out texts.
    """
    rows = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).filter("lang is not null and text is not null")
    hashed = rows.withColumn("hash", F.xxhash64("text"))
    lowest = Window.partitionBy("lang").orderBy("hash")
    limits = (
        hashed.select("lang", "hash").distinct()
        .withColumn("n", F.row_number().over(lowest)).filter(F.col("n") <= per_label)
        .groupBy("lang").agg(F.sort_array(F.collect_list("hash")).alias("hashes")).collect()
    )
    share = max(1, total // max(1, len(limits)))
    chosen = [(F.col("lang") == r["lang"]) & (F.col("hash") <= r["hashes"][:share][-1]) for r in limits]
    if not chosen:
        return []
    either = chosen[0]
    for c in chosen[1:]:
        either = either | c
    picked = hashed.filter(either).select("lang", "hash", F.substring("text", 1, chars).alias("text")).distinct()
    return [(r["text"], r["lang"]) for r in picked.orderBy("hash", "lang").collect()]


def language(text: Column, model: Model) -> Column:
    """Struct ``(lang_pred, score)`` of a text."""

    @F.pandas_udf("lang_pred string, score double")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(model.predict([t or "" for t in texts]), columns=["lang_pred", "score"])

    return label(text)


def held_out(doc_id: str = "doc_id", parts: int = 5) -> Column:
    """Whether a row is kept from training: its id's CRC-32 is a multiple of ``parts``.

    A row without an id is held out.
    """
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == 0, F.lit(True))


def train(docs: DataFrame) -> Model:
    return fit(labelled_sample(docs.filter(~held_out())))


def identify_languages(docs: DataFrame) -> DataFrame:
    """Predicted language of every document, with the model learned from the rows not held out.

    Where none of those rows has a language, every document is ``und``.
    """
    found = docs.select("doc_id", held_out().alias("held_out"), language(F.col("text"), train(docs)).alias("l"))
    return found.select("doc_id", "held_out", "l.lang_pred", "l.score")


def with_known_language(docs: DataFrame, least: float = 0.4) -> DataFrame:
    """The documents in which one language stands behind a share of ``least`` of the letters; columns as in ``docs``.

    Without a labelled document nothing can be told apart, and all stay.
    """
    model = train(docs)
    if not model.labels:
        return docs
    found = language(F.col("text"), model)
    return docs.filter((found["lang_pred"] != UNKNOWN) & (found["score"] >= least))
