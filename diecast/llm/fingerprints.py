"""Document fingerprints whose distance tells how alike two texts are.

Every term of a text votes with its weight on each of 64 bits, for or against
as its own hash has it; the fingerprint is what the majority wants. Texts with
many terms in common agree in most bits, unrelated ones in about half.

Fingerprints within a few bits of given ones are found through block tables.
Cut into more blocks than bits may differ, two near fingerprints agree in some
of the blocks. For each choice of blocks there is a table of fingerprints
permuted so that these come first, and near ones share its leading bits.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS = 64
#: Two counters in one long: a bit's votes and those of the bit 32 places up.
PAIR = (1 << 32) + 1


def terms(text: Column) -> Column:
    """What votes on a text's fingerprint: (``hash``, ``weight``) of each word
    with the one after it, in lower case; the last word stands alone.

    Pairs tell texts of one language apart, which share their common words.
    """
    words = F.array_remove(F.split(F.lower(text), r"\s+"), "")
    pairs = F.arrays_zip(words.alias("word"), F.slice(words, F.lit(2), F.greatest(F.size(words), F.lit(1))).alias("next"))
    return F.transform(pairs, lambda pair: F.struct(
        F.xxhash64(pair["word"], pair["next"]).alias("hash"), F.lit(1).cast("long").alias("weight")))


def fingerprints(texts: DataFrame, keys: Sequence[str], text: str) -> DataFrame:
    """``keys`` and ``fingerprint`` (a long) of every text.

    ``keys`` must tell the rows apart: the terms of rows that agree in them
    vote together. Texts without terms, null ones included, have fingerprint
    0. Votes are added up where the texts are, so no term is shuffled, and a
    text may have up to 2^31 of them.
    """
    votes = texts.select(*keys, F.explode_outer(terms(F.col(text))).alias("term")).select(
        *keys, F.col("term.hash").alias("hash"), F.coalesce("term.weight", F.lit(0)).alias("weight"))
    half = BITS // 2
    counted = votes.groupBy(*keys).agg(F.sum("weight").alias("all"), *[
        F.sum(F.shiftrightunsigned("hash", bit).bitwiseAND(F.lit(PAIR)) * F.col("weight")).alias(f"votes{bit}")
        for bit in range(half)])

    def majority(bit: int) -> Column:
        pair = F.col(f"votes{bit % half}")
        count = F.shiftrightunsigned(pair, 32) if bit >= half else pair.bitwiseAND(F.lit((1 << 32) - 1))
        value = 1 << bit if bit < BITS - 1 else -(1 << bit)
        return F.when(2 * count > F.col("all"), F.lit(value).cast("long")).otherwise(F.lit(0).cast("long"))

    return counted.select(*keys, reduce(Column.bitwiseOR, map(majority, range(BITS))).alias("fingerprint"))


def likeness(one: Column, other: Column) -> Column:
    """The share of bits in which two fingerprints agree, 0 to 1."""
    return 1 - F.bit_count(one.bitwiseXOR(other)) / BITS


def within(queries: DataFrame, points: DataFrame, distance: int, blocks: int | None = None) -> DataFrame:
    """All ``points`` at most ``distance`` bits from each of ``queries``.

    Both have different values in a column ``fingerprint``. Returns each pair
    once: ``fingerprint`` of the query and ``found``. With more ``blocks``
    tables are more in number, and fewer fingerprints share leading bits.
    """
    blocks = blocks or distance + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]

    def permuted(first: Sequence[int]) -> tuple[Column, Column]:
        """The fingerprint with some blocks moved to the front, and these alone."""
        value, left = F.lit(0).cast("long"), BITS
        lead = None
        for i in [*first, *[i for i in range(blocks) if i not in first]]:
            width = edges[i + 1] - edges[i]
            left -= width
            block = F.shiftrightunsigned("fingerprint", edges[i]).bitwiseAND(F.lit((1 << width) - 1))
            value = value.bitwiseOR(F.shiftleft(block, left))
            if i == first[-1]:
                lead = F.shiftrightunsigned(value, left)
        return value, lead

    tables = [permuted(choice) for choice in combinations(range(blocks), blocks - distance)]

    def dealt(rows: DataFrame, name: str) -> DataFrame:
        places = F.array(*[F.struct(F.lit(i).alias("table"), lead.alias("lead"), value.alias("value"))
                           for i, (value, lead) in enumerate(tables)])
        return rows.select(F.col("fingerprint").alias(name), F.inline(places))

    left, right = dealt(queries, "fingerprint").alias("q"), dealt(points, "found").alias("p")
    near = F.bit_count(F.col("q.value").bitwiseXOR(F.col("p.value"))) <= distance
    return (left.join(right, (F.col("q.table") == F.col("p.table")) & (F.col("q.lead") == F.col("p.lead")) & near)
            .select("fingerprint", "found").distinct())


def with_next(texts: DataFrame, key: str, columns: Mapping[str, str]) -> DataFrame:
    """Rows by descending key, each beside the text of the one after it.

    ``columns`` maps names of the result to columns of ``texts``; ``text`` has
    to be one of them. The result has these, ``next_text``, and what places a
    row: ``range``, ``place`` in it, and ``is_guest``. After the last row comes
    the first.

    The table is cut into ranges of keys, one for each shuffle task or so. The
    row with which a range starts is also a guest at the end of the range
    before it, so every range knows its successors without seeing another, and
    each text moves once. ``key`` has to be a whole number; rows without one
    come last, and rows with equal keys in the order of their texts' hashes.
    """
    spark = texts.sparkSession
    order = F.coalesce(F.col(key).cast("long"), F.lit(-(1 << 63)))
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    # One key a range comes to the driver, as many as there are ranges.
    found = (texts.select(order.alias("start")).repartitionByRange(ranges, F.desc("start"))
             .groupBy(F.spark_partition_id()).agg(F.max("start").alias("start")).collect())
    starts = F.array(*[F.lit(start).cast("long") for start in sorted((r.start for r in found), reverse=True)])
    # Halving steps to the last range that starts at the row's key or above.
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(ranges.bit_length()))])
    rows = texts.select(order.alias("order"), *[F.col(c).alias(n) for n, c in columns.items()])
    rows = rows.withColumn("at", F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.try_element_at(starts, at + step) >= F.col("order"), at + step).otherwise(at)))
    before = F.when(F.col("at") > 1, F.col("at") - 1).otherwise(F.size(starts))
    home = F.struct(F.col("at").alias("range"), F.lit(False).alias("is_guest"))
    guest = F.struct(before.alias("range"), F.lit(True).alias("is_guest"))
    rows = rows.select("order", *columns, F.inline(F.when(
        F.element_at(starts, F.col("at")) == F.col("order"), F.array(home, guest)).otherwise(F.array(home))))
    rows = rows.withColumn("tie", F.xxhash64("text"))
    line = Window.partitionBy("range").orderBy("is_guest", F.desc("order"), "tie")
    return rows.select("range", F.row_number().over(line).alias("place"), "is_guest", *columns,
                       F.lead("text").over(line).alias("next_text"))


def edited(text: Column, other: Column) -> Column:
    """``text`` with its last third replaced by the start of ``other``."""
    third = F.floor(F.length(text) / 3).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - third), F.substring(other, F.lit(1), third))


def compare_edited(texts: DataFrame, key: str, text: str) -> DataFrame:
    """How fingerprints tell edited texts from other texts.

    Each text is edited: its last third gives way to the start of the next
    text, by descending key. Returns a row per input row: the key under its
    own name, ``n_chars``, ``edited_sha256``, ``fingerprint`` and
    ``edited_fingerprint`` (longs), and the likeness of the first fingerprint
    to the second, ``near_edited``, and to the next text's, ``near_next``.

    Null texts are empty; see ``with_next`` for null and repeated keys. A
    table of one row is its own next text.
    """
    whole = texts.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = with_next(whole, "key", {"key": "key", "text": "text"})
    rows = rows.withColumn("edited", edited(F.col("text"), F.coalesce("next_text", F.lit(""))))
    # All that follows stays within a range, so nothing is shuffled again.
    place = ["range", "place", "is_guest", "key", "n_chars", "edited_sha256"]
    versions = rows.select(
        *place[:4], F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        F.posexplode(F.when(F.col("is_guest"), F.array("text")).otherwise(F.array("text", "edited"))).alias("version", "text"))
    both = fingerprints(versions, [*place, "version"], "text").groupBy(*place).agg(
        F.max(F.when(F.col("version") == 0, F.col("fingerprint"))).alias("fingerprint"),
        F.max(F.when(F.col("version") == 1, F.col("fingerprint"))).alias("edited_fingerprint"))
    after = F.lead("fingerprint").over(Window.partitionBy("range").orderBy("place"))
    return (both.withColumn("next", after).filter(~F.col("is_guest"))
            .select(F.col("key").alias(key), "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                    likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
                    likeness(F.col("fingerprint"), F.col("next")).alias("near_next")))


def count_near(rows: DataFrame, searched: Column, distance: int) -> DataFrame:
    """``rows`` (with ``fingerprint``) and ``n_near``: how many other rows are
    at most ``distance`` bits away, for those that are ``searched``; null for
    the rest. ``rows`` is read several times, so it should be stored."""
    wanted = F.coalesce(searched, F.lit(False))
    points = rows.groupBy("fingerprint").agg(F.count("*").alias("rows"))
    found = within(rows.filter(wanted).select("fingerprint").distinct(), points, distance)
    sizes = points.select(F.col("fingerprint").alias("found"), "rows")
    near = found.join(sizes, "found").groupBy(F.col("fingerprint").alias("of")).agg((F.sum("rows") - 1).alias("n_near"))
    counted = rows.filter(wanted).join(near, F.col("fingerprint") == F.col("of")).drop("of")
    return counted.unionByName(rows.filter(~wanted).withColumn("n_near", F.lit(None).cast("long")))
