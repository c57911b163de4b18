"""Licence places against a search at every word."""

from __future__ import annotations

import random
import re

from reelwise.llm import licenses

SCHEMA = "doc_id long, text string, words int, licenses string"
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}


def by_brute_force(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = [
        (i, label) for label, phrase in PHRASES.items() for i in range(len(words))
        if words[i : i + len(phrase.split())] == phrase.split()
    ]
    at = [i for i, _ in found]
    return len(words), len(found), min(at, default=None), max(at, default=None), ",".join(sorted({label for _, label in found}))


def test_places_equal_a_search_at_every_word(spark):
    draw = random.Random(3)
    parts = "cc by all rights reserved general public license CC BY. All-Rights Reserved gnu é K nc mit".split(" ")
    texts = [" ".join(draw.choices(parts, k=draw.randrange(60))) for _ in range(300)]
    texts += [
        None, "", "...", "cc", "by cc", "cc by", "CC\nBY-NC 4.0", "cc by cc by", "all all rights reserved reserved",
        "İ ALL RIGHTS RESERVED", "publiK license", "general public licenses", "x " * 30000 + "All rights reserved.",
    ]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: r for r in licenses.license_report(table).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert tuple(got[i])[1:6] == by_brute_force(text), text
        assert set(got[i]["base_labels"].split(",")) - {""} <= set(got[i]["labels"].split(","))
        assert 0 <= got[i]["score"] <= 1 and (got[i]["score"] > 0) == (got[i]["labels"] != "")


def test_notices_are_named_and_scored_by_their_wording(spark):
    texts = [
        "Released under the MIT License.", "Licensed under the Apache License, Version 2.0.", "Licensed under CC BY-NC 4.0.",
        "She studied at MIT and then took her driving license.", "The mit license", "We reserved all the rooms; public transport is general.",
    ]
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], SCHEMA)
    got = {r["doc_id"]: r for r in licenses.license_report(table).collect()}
    assert [got[i]["labels"] for i in range(6)] == ["mit", "apache", "cc-by,cc-by-nc", "", "mit", ""]
    assert got[0]["score"] == got[1]["score"] == got[2]["score"] == 1 > got[4]["score"] > 0


def test_other_columns_stay(spark):
    table = spark.createDataFrame([(1, "cc by", 5, "old")], SCHEMA)
    row = licenses.find_licenses(table).collect()[0]
    assert (row["doc_id"], row["text"], row["words"]) == (1, "cc by", 5) and row["licenses"]["n_words"] == 2
    assert licenses.license_report(spark.createDataFrame([], SCHEMA)).count() == 0
