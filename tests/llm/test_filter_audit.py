"""The filter audit against running all 120 orders document by document."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from reelwise.llm import filter_audit

DOCS = "doc_id long, text string, lang string, part string, mask int"
LABELS = "doc_id long, quality int, toxic int, good int"


def failures(texts):
    """The filters each (id, text) fails, by their definitions."""
    found = []
    for number, text in texts:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        checks = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": number is not None and any(n is not None and n < number and (t or "") == text for n, t in texts),
        }
        found.append({name for name, fails in checks.items() if fails})
    return found


def brute_force(docs, labels):
    failed = failures([(d[0], d[1]) for d in docs])
    marked = {side: {d for d, *marks in labels if marks[side] == 1} for side in (0, 1)}
    rows = {}
    for part in {d[2] or "" for d in docs}:
        members = [(d[0], fails) for d, fails in zip(docs, failed) if (d[2] or "") == part]
        total = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = members
            for step, name in enumerate(order, 1):
                gone = [m for m in left if name in m[1]]
                left = [m for m in left if name not in m[1]]
                total[name] += len(gone)
                rows[part, order, step] = [
                    len(left), len(gone), sum(name in f for _, f in members) - len(gone),
                    sum(f == {name} for _, f in members), sum(d in marked[0] for d, _ in gone), sum(d in marked[1] for d, _ in gone),
                ]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(total[order[step - 1]])
    return {key: tuple(row) for key, row in rows.items()}


def test_audit_equals_running_every_order(spark):
    long = " ".join(f"w{i}" for i in range(250))
    texts = [
        long, long, long + " #", long.upper(), "w " * 300, "", None, "SHORT & LOUD", "a b\x0bc", long + " #", "short", "w " * 300,
        "\U0001f600" * 40 + "AB", long, "short",
    ]
    docs = [(i, t, ["en", "de", None, ""][i % 4], "x", 7) for i, t in enumerate(texts)]
    docs += [(None, long, "en", "x", 7), (3, long.upper(), "en", "x", 7), (0, "short", "fr", "x", 7)]
    labels = [(0, 1, 0, 9), (1, 1, 1, 9), (2, 0, 1, 9), (4, None, 1, 9), (7, 1, None, 9), (7, 0, 1, 9), (99, 1, 1, 9), (None, 1, 1, 9)]
    want = brute_force(docs, [row for row in labels if row[0] is not None])
    got = filter_audit.audit_filters(spark.createDataFrame(docs, DOCS), spark.createDataFrame(labels, LABELS)).collect()
    assert len(got) == len(want) == 4 * 600
    assert {(r["part"], r["filter_order"], r["step"]): tuple(r)[3:] for r in got} == want


def test_fields_hold_large_counts():
    """A count of 2^62 documents in every field leaves its neighbours alone."""
    for mask in (0b1, 0b10110, 0b11111):
        once = filter_audit.unpack(filter_audit.packed_removals(mask))
        assert (filter_audit.unpack(filter_audit.packed_removals(mask) * 2**62) == once * 2**62).all()
        assert (once.sum(axis=1) == 1).all()


def test_empty_tables_give_no_rows(spark):
    assert filter_audit.audit_filters(spark.createDataFrame([], DOCS), spark.createDataFrame([], LABELS)).count() == 0
