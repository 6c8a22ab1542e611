"""Near-duplicate texts by the distance of their SimHash fingerprints.

A text's fingerprint has 64 bits, each the majority vote of the hashes of its
word shingles, so texts that share most shingles differ in few bits. Pairs at
a small distance are found by multi-index hashing: a fingerprint is cut into
so few segments that two near ones must agree in a segment but for one bit.
Looking up each segment, and each neighbour of it at one bit, finds them all.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diecast.llm.components import connected_components
from diecast.llm.storage import written

#: Shingles whose bits are counted at a time.
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """The SimHash of a text, as a signed 64-bit number.

    Words are separated by ASCII white space, A-Z count as a-z, and repeated
    shingles count each time. A text of fewer words is one shingle; without
    words it is 0.
    """
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    size = min(shingle, len(words))
    votes, count = np.zeros(64, np.int64), len(words) - size + 1
    for first in range(0, count, BLOCK):
        last = min(first + BLOCK, count)
        hashes = [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(
            starts[first:last].tolist(), ends[first + size - 1:last + size - 1].tolist(), strict=True)]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(octets, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > count, bitorder="little").view("<i8")[0])


def fingerprints(texts: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    """``key`` and ``fingerprint`` (a long) of every row of ``texts``."""
    rows = texts.select(F.col(key).alias("key"), F.col(text).alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([fingerprint(t.as_py(), shingle) for t in batch["text"]], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["key"], found], ["key", "fingerprint"])

    return rows.mapInArrow(compute, f"key {key_type}, fingerprint long")


def near_pairs(points: DataFrame, distance: int) -> DataFrame:
    """Pairs of ``points`` (``fingerprint``, all different, and ``node``) that
    differ in at most ``distance`` bits: ``node`` and ``other``."""
    segments = distance // 2 + 1  # one of them has at most one bit that differs
    width = 64 // segments

    def segment(i: int) -> tuple[Column, int]:
        bits = width if i < segments - 1 else 64 - width * (segments - 1)
        return F.shiftrightunsigned("fingerprint", i * width).bitwiseAND(
            F.lit((1 << bits) - 1 if bits < 64 else -1)), bits

    def neighbours(value: Column, bits: int) -> Column:
        """The segment with one more bit set: of two segments that differ in
        a bit, one lacks it."""
        flipped = F.transform(F.sequence(F.lit(0), F.lit(bits - 1)),
                              lambda bit: value.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), bit)))
        return F.filter(flipped, lambda v: v != value)

    parts = [segment(i) for i in range(segments)]
    table = points.select("fingerprint", "node", F.explode(F.array(*[
        F.struct(F.lit(i).alias("segment"), value.alias("value")) for i, (value, _) in enumerate(parts)])).alias("at"))
    probes = points.select("fingerprint", "node", F.explode(F.concat(*[
        F.transform(F.concat(F.array(value), neighbours(value, bits)), _probe(i, value))
        for i, (value, bits) in enumerate(parts)])).alias("at"))
    table = table.select(F.col("fingerprint").alias("found"), F.col("node").alias("other"),
                         F.col("at.segment").alias("in_segment"), F.col("at.value").alias("has"))
    probes = probes.select("fingerprint", "node", "at.segment", "at.value", "at.own")
    near = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("found"))) <= distance
    once = ~F.col("own") | (F.col("fingerprint") < F.col("found"))
    return probes.join(table, (F.col("segment") == F.col("in_segment")) & (F.col("value") == F.col("has"))
                       & near & once).select("node", "other")


def _probe(segment: int, own: Column):
    return lambda value: F.struct(F.lit(segment).alias("segment"), value.alias("value"),
                                  (value == own).alias("own"))


def near_duplicates(texts: DataFrame, key: str, text: str, shingle: int = 3,
                    distance: int = 3) -> DataFrame:
    """Groups of texts linked by fingerprints at most ``distance`` bits apart.

    Returns a row per input row: the key under its own name, ``fingerprint``
    (a long) and ``component``, the smallest key reachable by links, the
    row's own included. Equal fingerprints are one point however many texts
    share them, so groups of copies cost no more than a single text. Null and
    empty texts have fingerprint 0. Rows with a null key belong to the group
    of their fingerprint but never name one.
    """
    rows = written(fingerprints(texts, key, text, shingle), "fingerprints")
    points = written(rows.groupBy("fingerprint").agg(F.min("key").alias("node")), "points")
    groups = connected_components(near_pairs(points.filter("node IS NOT NULL"), distance))
    named = (points.join(groups.withColumnRenamed("node", "linked"), F.col("node") == F.col("linked"), "left")
             .select(F.col("fingerprint").alias("of"), F.coalesce("component", "node").alias("component")))
    return rows.join(named, F.col("fingerprint") == F.col("of")).select(
        F.col("key").alias(key), "fingerprint", "component")
