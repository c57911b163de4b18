"""Finding secrets: known formats, and strings that look random.

Three patterns find secrets by their form.  Everything else is judged by two
first-order Markov models of characters, one of random strings and one of
ordinary identifiers: a long token whose characters are far likelier under the
random model is a secret too.  The models are learned from labelled samples.

All work is done with built-in functions, one row at a time, without a
shuffle; only the character-pair counts of the training samples are grouped.

Defined results: a null text counts as empty and has no spans; repeated rows
give repeated results; positions are in code points with an exclusive end.
Other columns of the input are left alone.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm.common import text_or_empty

ASSIGN = (
    r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?"
    r"([A-Za-z0-9+/_.=-]+)"
)
#: Holds wherever ASSIGN can match, and is cheaper to look for.
ASSIGN_HINT = r"(?i)(?<=[psta])(?:assword|asswd|ecret|oken|pi_?key)"
ACCESS = r"AKIA[A-Z0-9]{14,}"
# The look-behind spares trying again from every later character of a run.
HEX = r"(?<![0-9a-f])[0-9a-f]{16,}"
#: What the Markov models judge, and the ordinary identifiers they learn from.
TOKEN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{16,}"
IDENTIFIER = r"(?<![A-Za-z_])[A-Za-z_]{14,}"
#: Ordinary tokens that hold more than letters: dates, paths, rules, and identifiers with digits.
COMPOSED = (
    r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z_]*+[0-9+/=-])(?=[A-Za-z0-9+/_=-]{16})"
    r"(?:(?:[A-Za-z][a-z]{2,}+|[A-Z]{3,}+)[0-9]{0,3}+|[A-Za-z]?[0-9]{1,4}+(?![A-Za-z0-9])|[+/_=-]++)++(?![A-Za-z0-9+/_=-])"
)
KINDS = ("assign", "access", "hex", "random")
CODES = 128


def _running_sum(lengths: Column, block: int = 256) -> Column:
    """Sums of an array up to each element, in blocks so that long arrays stay cheap."""

    def sums(values: Column) -> Column:
        return F.aggregate(
            values, F.array(F.lit(0)), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x))
        )

    starts = F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / block).cast("int"))
    blocks = F.transform(starts, lambda b: F.slice(lengths, b * block + 1, F.lit(block)))
    inner = F.transform(blocks, sums)
    before = sums(F.transform(inner, lambda s: F.element_at(s, -1)))
    return F.flatten(
        F.zip_with(
            inner, F.slice(before, F.lit(1), F.size(inner)),
            lambda s, start: F.transform(F.slice(s, F.lit(2), F.size(s) - 1), lambda x: x + start),
        )
    )


def spans_of(text: Column, pattern: str, kind: str, group: int = 0, present: Column | None = None) -> Column:
    """All matches of a pattern as an array of ``(start, rank, stop, value)``.

    The text is split at the matches; the lengths of the pieces between them
    and of the matches add up to the positions.  Texts for which ``present``
    (by default, whether the pattern occurs) is false skip that work.
    """
    found = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(1))
    value = F.regexp_extract_all(text, F.lit(f"({pattern})"), F.lit(group + 1)) if group else found
    between = F.transform(F.split(text, pattern, -1), F.length)
    ends = _running_sum(F.zip_with(between, F.transform(found, F.length), lambda a, b: a + F.coalesce(b, F.lit(0))))
    spans = F.transform(
        F.arrays_zip(found.alias("found"), value.alias("value"), F.slice(ends, F.lit(1), F.size(found)).alias("stop")),
        lambda m: F.struct(
            (m["stop"] - F.length(m["found"])).alias("start"), F.lit(KINDS.index(kind)).alias("rank"),
            m["stop"].alias("stop"), m["value"].alias("value"),
        ),
    )
    return F.when(text.rlike(pattern) if present is None else present, spans).otherwise(F.expr("cast(array() as array<struct<start:int,rank:int,stop:int,value:string>>)"))


def base_spans(text: Column) -> Column:
    """Spans of the three known formats, those with too short a value left out."""
    assigned = F.filter(spans_of(text, ASSIGN, "assign", 1, text.rlike(ASSIGN_HINT)), lambda s: F.length(s["value"]) >= 12)
    return F.concat(assigned, spans_of(text, ACCESS, "access", present=text.contains("AKIA")), spans_of(text, HEX, "hex"))


def corpus_samples(docs: DataFrame, text: str = "text") -> DataFrame:
    """Labelled samples from the corpus itself: ``(value, label)``.

    Label 1 are keys and hexadecimal strings of the known formats; label 0 are
    long words, identifiers, dates, paths and rules, as written and in capitals.
    """
    every = lambda pattern: F.regexp_extract_all(text_or_empty(text), F.lit(f"({pattern})"), F.lit(1))
    ordinary = F.concat(every(IDENTIFIER), every(COMPOSED))
    labelled = lambda values, label: F.transform(values, lambda v: F.struct(v.alias("value"), F.lit(label).alias("label")))
    return docs.select(
        F.inline(
            F.concat(
                labelled(every(f"{ACCESS}|{HEX}"), 1), labelled(ordinary, 0), labelled(F.transform(ordinary, F.upper), 0)
            )
        )
    )


def least_ordinary(a: str, b: str) -> float:
    """The least probability of ``b`` after ``a`` in ordinary text, however large the corpus that lacks the pair.

    Numbers go on with any digit, rules with the same sign, and signs stand
    between all parts; a change between digits and letters or of case is rare.
    """
    if a == b and not a.isalnum():
        return 0.1
    if a.isdigit() and b.isdigit():
        return 0.02
    if not (a.isalnum() and b.isalnum()):
        return 0.005
    return 5e-4 if a.isalpha() and b.isalpha() and a.isupper() == b.isupper() else 2e-5


def fit_ratio(samples: DataFrame) -> list[float]:
    """Log-likelihood ratio, random over ordinary, of each pair of ASCII characters.

    Returns ``CODES * CODES`` numbers; the only thing collected is one count
    per label and pair of characters.  Ordinary pairs back off to how often
    the second character occurs, but never below ``least_ordinary``; the random
    model is half learned and half even over all 64 characters, as most keys are
    drawn evenly.
    """
    pair = F.expr(
        "transform(sequence(1, length(value) - 1), i -> ascii(substring(value, i, 1)) * 128 + ascii(substring(value, i + 1, 1)))"
    )
    counts = (
        samples.filter("length(value) >= 2")
        .select("label", F.explode(pair).alias("pair"))
        .groupBy("label", "pair").count().filter(F.col("pair").between(0, CODES * CODES - 1)).collect()
    )
    seen = {(r["label"], r["pair"]): r["count"] for r in counts}
    first = {k: [0.0] * CODES for k in (0, 1)}
    second = [0.5] * CODES
    for (label, p), n in seen.items():
        first[label][p // CODES] += n
        if not label:
            second[p % CODES] += n
    total = sum(second)
    ratio = []
    for p in range(CODES * CODES):
        a, b = divmod(p, CODES)
        random = 0.5 / 64 + 0.5 * (seen.get((1, p), 0) + 1 / 64) / (first[1][a] + 1)
        plain = (seen.get((0, p), 0) + 5 * second[b] / total) / (first[0][a] + 5)
        ratio.append(round(math.log(random / max(plain, least_ordinary(chr(a), chr(b)))), 3))
    return ratio


def log_ratio(value: Column, ratio: list[float]) -> Column:
    """Mean log-likelihood ratio of a string's pairs of characters under the two models."""
    table = F.split(F.lit(" ".join(map(str, ratio))), " ").cast("array<double>")
    code = lambda i: F.ascii(F.substring(value, i, F.lit(1)))
    return F.aggregate(
        F.sequence(F.lit(1), F.length(value) - 1), F.lit(0.0),
        lambda total, i: total + F.get(table, code(i) * CODES + code(i + 1)),
        lambda total: total / (F.length(value) - 1),
    )


def find_secrets(docs: DataFrame, ratio: list[float], text: str = "text", least: float = 3.0) -> DataFrame:
    """Add ``base`` and ``spans`` to the documents: sorted arrays of ``(start, rank, stop, value)``.

    ``spans`` holds the base spans and the tokens whose mean log-likelihood
    ratio reaches ``least`` and that no base span touches.
    """
    body = text_or_empty(text)
    random = lambda value: log_ratio(value, ratio) >= least
    any_random = F.exists(F.regexp_extract_all(body, F.lit(f"({TOKEN})"), F.lit(1)), random)
    judged = F.filter(spans_of(body, TOKEN, "random", present=any_random), lambda s: random(s["value"]))
    apart = F.filter(
        F.col("_judged"),
        lambda s: ~F.exists("base", lambda b: (b["start"] < s["stop"]) & (s["start"] < b["stop"])),
    )
    return (
        docs.withColumn("base", F.array_sort(base_spans(body)))
        .withColumn("_judged", judged)
        .withColumn("spans", F.array_sort(F.concat("base", apart)))
        .drop("_judged")
    )


def written(spans: Column) -> Column:
    """Spans as text: ``kind:start:stop``, joined by commas."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["stop"])), ","
    )


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: counts by known format, a digest of the base spans, and all spans."""
    ratio = fit_ratio(corpus_samples(docs.select("text")))
    count = lambda kind: F.size(F.filter("base", lambda s: s["rank"] == KINDS.index(kind))).cast("long")
    return find_secrets(docs.select("doc_id", "text"), ratio).select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(written(F.col("base")), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"),
    )
