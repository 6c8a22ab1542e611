"""The filter audit against running every order of the filters one by one."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

from diecast.llm.audit import audit

LOST = {"good_lost": "quality = 1", "toxic_lost": "toxic = 1"}


def failing(text: str) -> set[str]:
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {letter for letter, fails in {
        "A": len(found) < 200,
        "B": 100 * len(set(found)) < 50 * len(found),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
    }.items() if fails}


def one_by_one(documents, labels):
    """Every order run over every document."""
    documents = [(i, t or "", p or "") for i, t, p in documents]
    fails = []
    for i, text, part in documents:
        copy = i is not None and any(t == text and j is not None and j < i for j, t, _ in documents)
        marks = [name for name, at in (("good_lost", 1), ("toxic_lost", 2))
                 if i is not None and any(row[0] == i and row[at] == 1 for row in labels)]
        fails.append((part, failing(text) | ({"E"} if copy else set()), marks))
    found = {}
    for part in {p for _, _, p in documents}:
        shapley = Counter()
        for order in permutations("ABCDE"):
            kept = [f for f in fails if f[0] == part]
            removed_before = []
            for step, letter in enumerate(order, 1):
                removed = [f for f in kept if letter in f[1]]
                kept = [f for f in kept if letter not in f[1]]
                shapley[letter] += len(removed)
                found[part, "".join(order), step] = [
                    len(kept), len(removed), sum(letter in f[1] for f in removed_before),
                    sum(f[0] == part and f[1] == {letter} for f in fails),
                    *[sum(name in f[2] for f in removed) for name in LOST], letter]
                removed_before += removed
        for at, row in found.items():
            if at[0] == part:
                row.append(shapley[row[-1]])
    return found


def test_every_order_counts_as_if_run_alone(spark):
    draw = random.Random(5)
    plain = " ".join(f"word{i}" for i in range(250))
    bodies = [None, "", "short", plain, plain + " #", plain.upper(), "same " * 300, "SAME " * 300 + "|",
              "é è " * 120, plain + "\x0b\x1cZ"]
    documents = [(i, draw.choice(bodies), draw.choice(["en", "fr", "", None])) for i in range(150)]
    documents += [documents[3], documents[3], (None, plain, "en"), (None, plain, "en"), (7, plain, "de")]
    labels = [(i, draw.choice([0, 1, None]), draw.choice([0, 1, None])) for i in range(0, 160, 2)]
    labels += [(4, 1, 0), (None, 1, 1)]
    # Extra columns named like those that the audit makes.
    texts = spark.createDataFrame([(*d, 1, "x") for d in documents],
                                  "doc_id long, text string, lang string, mask int, part string")
    known = spark.createDataFrame([(*row, "x") for row in labels], "doc_id long, quality int, toxic int, text string")
    rows = audit(texts.repartition(3), "doc_id", "text", "lang", known, LOST).collect()
    assert {(r.part, r.filter_order, r.step): [
        r.kept, r.removed, r.redundant, r.unique_fails, r.good_lost, r.toxic_lost, r.filter, r.shapley]
        for r in rows} == one_by_one(documents, labels)
    assert len(rows) == 4 * 600


def test_an_empty_table_has_no_parts(spark):
    texts = spark.createDataFrame([], "doc_id long, text string, lang string")
    known = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit(texts, "doc_id", "text", "lang", known, LOST).collect() == []
