"""The case- and accent-blind comparison agrees with plain accent stripping
on Latin text, and keeps spaces and punctuation significant."""

from __future__ import annotations

import random
import unicodedata

from pyspark.sql import functions as F

from diecast.functions.text import ci, text_contains, text_differs, text_equals

LETTERS = "abcdeinosuyzçéèêëñóöüåäáíúÿ"
OTHER = " .-'"


def folded(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(c for c in decomposed if not unicodedata.combining(c)).lower()


def variants(rng: random.Random, word: str) -> str:
    out = []
    for ch in word:
        if ch.isalpha() and rng.random() < 0.4:
            ch = ch.upper()
        out.append(ch)
    return "".join(out)


def made_up_pairs(seed: int, n: int) -> list[tuple[str, str]]:
    """Random made-up words paired with a variant of themselves or another word."""
    rng = random.Random(seed)
    pairs = []
    for _ in range(n):
        word = "".join(rng.choice(LETTERS + OTHER) for _ in range(rng.randint(1, 8)))
        other = variants(rng, word) if rng.random() < 0.6 else "".join(
            rng.choice(LETTERS + OTHER) for _ in range(rng.randint(1, 8))
        )
        pairs.append((word, other))
    return pairs


def test_equality_matches_accent_stripping(spark):
    pairs = made_up_pairs(11, 3000)
    df = spark.createDataFrame(pairs, "a string, b string")
    got = df.select("a", "b", (ci("a") == ci("b")).alias("same")).collect()
    disagreements = [(r.a, r.b) for r in got if r.same != (folded(r.a) == folded(r.b))]
    assert disagreements == []
    assert sum(r.same for r in got) > 1000


def test_spaces_and_punctuation_count(spark):
    df = spark.createDataFrame(
        [("Sales Rep", "Sales Rep "), ("Ln.", "Lnx"), ("São Paulo", "Sao  Paulo"), ("O'Neil", "ONeil")],
        "a string, b string",
    )
    assert [r[0] for r in df.select(ci("a") == ci("b")).collect()] == [False] * 4


def test_helpers_on_nulls_and_substrings(spark):
    df = spark.createDataFrame([("3 Planet Road",), ("4 Lnx Ave",), (None,), ("Ñandú LANE",)], "x string")
    rows = df.select(
        text_contains("x", "lane").alias("lane"),
        text_contains("x", "Ln.").alias("ln"),
        text_equals("x", "ñandu lane").alias("eq"),
        text_differs("x", "4 lnx ave").alias("ne"),
    ).collect()
    assert [tuple(r) for r in rows] == [
        (True, False, False, True),
        (False, False, False, False),
        (None, None, None, False),
        (True, False, True, True),
    ]
    assert df.where(F.col("x").isNull()).count() == 1
