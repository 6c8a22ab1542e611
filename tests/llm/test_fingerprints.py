"""Document fingerprints against votes counted one by one, in plain Python."""

from __future__ import annotations

import hashlib
import random

import xxhash
from pyspark.sql import functions as F

from diecast.llm import fingerprints as fp


def voted(text: str) -> int:
    words = text.lower().split()
    votes = [0] * 64
    for i, word in enumerate(words):
        value = xxhash.xxh64_intdigest(word.encode(), 42)
        if i + 1 < len(words):
            value = xxhash.xxh64_intdigest(words[i + 1].encode(), value)
        for bit in range(64):
            votes[bit] += 1 if value >> bit & 1 else -1
    return sum(1 << bit for bit in range(64) if votes[bit] > 0)


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def test_edited_texts_are_compared_over_all_ranges(spark):
    draw = random.Random(3)
    words = ["tree", "Élan", "x", "river", "STONE", "日本", "🙂", "of", "the"]
    rows = [(3 * i - 40, " ".join(draw.choices(words, k=draw.choice([0, 1, 2, 40])))) for i in range(120)]
    rows += [(1 << 40, None), (500, "word " * 30_000)]
    # Extra columns named like those made on the way.
    texts = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, place int, next_text string")
    found = {r.doc_id: r for r in fp.compare_edited(texts.repartition(5), "doc_id", "text").collect()}
    assert len(found) == len(rows)
    line = sorted(((i, t or "") for i, t in rows), reverse=True)
    for at, (i, text) in enumerate(line):
        after = line[(at + 1) % len(line)][1]
        third = len(text) // 3
        changed = text[:len(text) - third] + after[:third]
        one, other, following = voted(text), voted(changed), voted(after)
        r = found[i]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        assert (r.fingerprint, r.edited_fingerprint) == (signed(one), signed(other))
        assert r.near_edited == 1 - (one ^ other).bit_count() / 64
        assert r.near_next == 1 - (one ^ following).bit_count() / 64


def test_odd_tables(spark):
    def run(rows):
        texts = spark.createDataFrame(rows, "doc_id long, text string")
        return sorted(fp.compare_edited(texts, "doc_id", "text").collect(), key=str)

    assert run([]) == []
    only, = run([(5, "one two three")])
    assert only.near_next == 1 and only.n_chars == 13
    repeated = run([(5, "one two three")] * 3 + [(None, "four"), (None, None)])
    assert len(repeated) == 5 and len({r.fingerprint for r in repeated if r.doc_id == 5}) == 1


def test_block_tables_find_all_near_fingerprints(spark):
    draw = random.Random(4)
    base = [draw.getrandbits(64) for _ in range(40)]
    points = {b ^ sum(1 << i for i in draw.sample(range(64), draw.randint(0, 6))) for b in base for _ in range(25)} | {0, 3}
    rows = spark.createDataFrame([(signed(p),) for p in points for _ in range(1 + p % 2)], "fingerprint long")
    for distance in (0, 2, 4):
        got = fp.count_near(rows, F.col("fingerprint") % 3 == 0, distance).collect()
        assert len(got) == sum(1 + p % 2 for p in points)
        for r in got:
            value = r.fingerprint % (1 << 64)
            near = sum(1 + p % 2 for p in points if (p ^ value).bit_count() <= distance) - 1
            assert r.n_near == (near if r.fingerprint % 3 == 0 else None)
