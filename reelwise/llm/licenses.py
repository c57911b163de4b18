"""Licence notices in documents, found by rare words at fixed distances.

A notice is a template: its usual wording, with a key phrase that must be there
word for word.  Scanning for every phrase at every word would be slow, so each
template is filed under the two words of its key phrase that the fewest
documents hold (the highest inverse document frequency, IDF, in this corpus),
with their positions:

1. One pass counts, for each licence word, the documents that hold it.
2. The second pass looks up where the filed words stand in a document.  A word
   at position i that the phrase has at position p proposes the start i - p.
   Only starts that both words of a template propose go on.
3. There the whole key phrase is verified.  A notice scores the share of its
   template's IDF that stands in place around the phrase.

A phrase can't occur without its two rarest words, so no place is missed.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelwise.llm.common import text_or_empty


@dataclass(frozen=True)
class Template:
    """Usual wording of a notice, with the phrase in it that must be there."""

    label: str
    wording: str
    phrase: str
    base: bool = False

    @property
    def words(self) -> list[str]:
        return self.wording.split()

    @property
    def key(self) -> list[str]:
        return self.phrase.split()

    @property
    def key_at(self) -> int:
        """Position of the key phrase in the wording."""
        return next(i for i in range(len(self.words)) if self.words[i : i + len(self.key)] == self.key)


#: Licence notices in lower case, without punctuation.
TEMPLATES = [
    Template("cc-by", "licensed under cc by", "cc by", base=True),
    Template("gpl", "licensed under the gnu general public license version", "general public license", base=True),
    Template("reserved", "copyright all rights reserved", "all rights reserved", base=True),
    Template("agpl", "licensed under the gnu affero general public license version", "affero general public license"),
    Template("apache", "licensed under the apache license version 2 0", "apache license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "redistribution and use in source and binary forms"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-nd", "licensed under cc by nd 4 0", "cc by nd"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("lgpl", "licensed under the gnu lesser general public license version", "lesser general public license"),
    Template("mit", "released under the mit license", "mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted free of charge"),
    Template("mpl", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Template("public-domain", "this is free and unencumbered software released into the public domain", "released into the public domain"),
]

#: All that separates words: ASCII other than digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words of a text, with A-Z in lower case."""
    return F.array_remove(F.split(F.translate(text, CAPITALS, SMALL), SEPARATORS), "")


def words_in_documents(docs: DataFrame, templates: list[Template]) -> dict[str, float]:
    """IDF of every word of the templates, counted over all documents."""
    vocabulary = sorted({word for template in templates for word in template.words})
    held = F.array_intersect(words_of(text_or_empty()), F.array(*map(F.lit, vocabulary)))
    # One row for each word of the templates.
    counts = docs.select(F.explode(F.array_append(held, F.lit(""))).alias("word")).groupBy("word").count().collect()
    found = {row["word"]: row["count"] for row in counts}
    return {word: math.log((1 + found.get("", 0)) / (1 + found.get(word, 0))) + 1 for word in vocabulary}


def rarest(template: Template, idf: dict[str, float]) -> list[tuple[int, str]]:
    """The two rarest words of the key phrase with their positions, the rarest first."""
    return sorted(enumerate(template.key), key=lambda word: (-idf[word[1]], word[0]))[:2]


def _places(template: Template, idf: dict[str, float]) -> Column:
    """Positions in ``words`` at which the key phrase starts."""
    proposed = [
        F.transform(F.filter("filed", lambda x: x["word"] == word), lambda x: x["at"] - position)
        for position, word in rarest(template, idf)
    ]
    key = F.array(*map(F.lit, template.key))
    return F.filter(
        reduce(F.array_intersect, proposed),
        lambda start: (start >= 0) & (F.slice("words", F.greatest(start, F.lit(0)) + 1, len(template.key)) == key),
    )


def _likeness(template: Template, idf: dict[str, float], places: Column) -> Column:
    """Best share of the template's IDF that stands in place around a key phrase."""
    total = sum(idf[word] for word in template.words)

    def share(start: Column) -> Column:
        return sum(
            (
                F.when(F.get("words", start + (at - template.key_at)) == word, idf[word] / total).otherwise(0.0)
                for at, word in enumerate(template.words)
            ),
            F.lit(0.0),
        )

    return F.least(F.coalesce(F.array_max(F.transform(places, share)), F.lit(0.0)), F.lit(1.0))


def find_licenses(docs: DataFrame, templates: list[Template] | None = None) -> DataFrame:
    """``docs`` with a struct ``licenses`` of what their texts hold.

    Its fields: n_words; places, one (label, base, starts, score) for each
    template that occurs, with the word positions at which its key phrase starts.
    A null text counts as empty.  Other columns stay; an input column named
    ``licenses`` is replaced.  An empty table gives no rows.
    """
    templates = templates or TEMPLATES
    idf = words_in_documents(docs, templates)
    filed = sorted({word for template in templates for _, word in rarest(template, idf)})
    columns = [name for name in docs.columns if name != "licenses"]
    rows = docs.select(F.struct(*columns).alias("row"), words_of(text_or_empty()).alias("words"))
    postings = F.filter(
        F.transform("words", lambda word, at: F.struct(word.alias("word"), at.alias("at"))),
        lambda x: x["word"].isin(filed),
    )
    # Most documents hold no filed word and are done here.
    rows = rows.withColumn("filed", F.when(F.arrays_overlap("words", F.array(*map(F.lit, filed))), postings))
    rows = rows.withColumn("starts", F.when(F.col("filed").isNotNull(), F.array(*[_places(t, idf) for t in templates])))
    places = [
        F.struct(
            F.lit(template.label).alias("label"),
            F.lit(template.base).alias("base"),
            F.get("starts", F.lit(number)).alias("starts"),
            _likeness(template, idf, F.get("starts", F.lit(number))).alias("score"),
        )
        for number, template in enumerate(templates)
    ]
    found = F.when(F.col("starts").isNotNull(), F.filter(F.array(*places), lambda x: F.size(x["starts"]) > 0))
    report = F.struct(F.size("words").cast("long").alias("n_words"), found.alias("places"))
    return rows.select("row", report.alias("licenses")).select("row.*", "licenses")


def license_report(docs: DataFrame) -> DataFrame:
    """Words, places of the base phrases, labels and best score of every document.

    ``first_word`` and ``last_word`` are null where no base phrase occurs.
    """
    base = F.filter("places", lambda x: x["base"])
    starts = F.flatten(F.transform(base, lambda x: x["starts"]))

    def labels(places: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda x: x["label"]))), ",")

    return (
        find_licenses(docs.select("doc_id", "text"))
        .select("doc_id", "licenses.n_words", F.col("licenses.places").alias("places"))
        .select(
            "doc_id",
            "n_words",
            F.coalesce(F.size(starts), F.lit(0)).cast("long").alias("n_base"),
            F.array_min(starts).cast("long").alias("first_word"),
            F.array_max(starts).cast("long").alias("last_word"),
            F.coalesce(labels(base), F.lit("")).alias("base_labels"),
            F.coalesce(labels(F.col("places")), F.lit("")).alias("labels"),
            F.coalesce(F.array_max(F.transform("places", lambda x: x["score"])), F.lit(0.0)).alias("score"),
        )
    )
