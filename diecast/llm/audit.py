"""How the filters of a corpus interact: what each removes in every order.

A document that two filters reject is removed by whichever runs first, so the
counts of a single run say little about a filter. Documents are first reduced
to cells: those of a part that fail the same filters, counted. Each cell is
then folded over all orders of the filters, which costs the same however many
documents it stands for, and the cells' results are added up.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diecast.llm.storage import written


def words(text: Column) -> Column:
    """The words of a text, between ASCII white space."""
    return F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")


def too_short(text: Column) -> Column:
    """Under 200 words."""
    return F.size(words(text)) < 200


def repetitive(text: Column) -> Column:
    """Fewer than half as many different words as words."""
    return 100 * F.size(F.array_distinct(words(text))) < 50 * F.size(words(text))


def shouting(text: Column) -> Column:
    """More than 3 % of the characters are capital letters A-Z."""
    return 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 3 * F.length(text)


def symbols(text: Column) -> Column:
    """Any of the characters ``#$%&*|``."""
    return text.rlike("[#$%&*|]")


#: Letter -> whether a text fails the filter.
FILTERS = {"A": too_short, "B": repetitive, "C": shouting, "D": symbols}


def failures(texts: DataFrame, key: str, text: str, part: str,
             filters: Mapping[str, Callable[[Column], Column]], copies: str) -> DataFrame:
    """``key``, ``part`` and ``mask`` of every row: a bit per filter that its
    text fails, in the order of ``filters``, then one for ``copies``."""
    whole = F.coalesce(F.col(text), F.lit(""))
    bits = [F.when(fails(F.col("text")), F.lit(1 << i)).otherwise(F.lit(0))
            for i, fails in enumerate(filters.values())]
    rows = texts.select(F.col(key).alias("key"), F.coalesce(F.col(part), F.lit("")).alias("part"),
                        whole.alias("text"))
    rows = written(rows.select("key", "part", F.unhex(F.md5("text")).alias("digest"),
                               reduce(Column.bitwiseOR, bits, F.lit(0)).alias("mask")), "audit")
    # Joining on the key as well deals the copies of one text over all tasks.
    first = rows.groupBy("digest").agg(F.min("key").alias("first")).withColumnRenamed("digest", "same")
    copy = F.when(F.col("key").isNotNull() & F.col("first").isNull(), F.lit(1 << len(filters))).otherwise(F.lit(0))
    return (rows.join(first, (F.col("digest") == F.col("same")) & (F.col("key") == F.col("first")), "left")
            .select("key", "part", F.col("mask").bitwiseOR(copy).alias("mask")))


def replay(cells: DataFrame, letters: str, lost: list[str]) -> DataFrame:
    """What happens to each cell at every step of every order of the filters.

    ``cells`` has ``part``, ``mask``, ``documents`` and the counts ``lost``.
    A row per cell, order and step, to be added up over the cells.
    """
    orders = F.array(*[F.array(*map(F.lit, order)) for order in permutations(range(len(letters)))])
    names = F.array(*map(F.lit, letters))

    def steps(order: Column) -> Column:
        # The place of the filter that removes the cell, from 1; 0 if none does.
        gone = F.aggregate(order, F.struct(F.lit(0).alias("at"), F.lit(0).alias("gone")), lambda so_far, f: F.struct(
            (so_far["at"] + 1).alias("at"),
            F.when((so_far["gone"] == 0) & fails(f), so_far["at"] + 1).otherwise(so_far["gone"]).alias("gone")))["gone"]
        written_out = F.array_join(F.transform(order, lambda f: F.element_at(names, f + 1)), "")

        def step(f: Column, place: Column) -> Column:
            here, later = gone == place + 1, (gone == 0) | (gone > place + 1)
            count = lambda holds, what="documents": F.when(holds, F.col(what)).otherwise(F.lit(0).cast("long"))
            return F.struct(
                written_out.alias("filter_order"), (place + 1).alias("step"),
                F.element_at(names, f + 1).alias("filter"),
                count(later).alias("kept"), count(here).alias("removed"),
                count(fails(f) & ~here).alias("redundant"),
                count(F.col("mask") == bit(f)).alias("unique_fails"),
                *[count(here, name).alias(name) for name in lost])

        return F.transform(order, step)

    def bit(f: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1), f)

    def fails(f: Column) -> Column:
        return F.col("mask").bitwiseAND(bit(f)) != 0

    return cells.select("part", F.inline(F.flatten(F.transform(orders, steps))))


def audit(texts: DataFrame, key: str, text: str, part: str, labels: DataFrame,
          lost: Mapping[str, str], filters: Mapping[str, Callable[[Column], Column]] = FILTERS,
          copies: str = "E") -> DataFrame:
    """What every filter does in every order, per part of a corpus.

    ``filters`` maps letters to conditions under which a text fails; the
    filter ``copies`` fails texts that also stand under a smaller key,
    anywhere in the table. ``labels`` has the same key column; ``lost`` names
    counts of removed documents whose label row meets a condition in SQL.

    Returns a row per part, ``filter_order`` and ``step`` (from 1) with the
    step's ``filter`` and counts of documents: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (failing it, but removed earlier),
    ``unique_fails`` (failing it alone), those of ``lost``, and ``shapley``,
    what the filter removes in all orders together.

    Null texts are empty, and null parts are the part ``''``. Repeated rows
    count each; of copies under one key none has a smaller one. Rows without
    a key are never copies and have no labels. Of several label rows for a
    key, one that meets a condition is enough. An empty table has no parts.
    """
    rows = failures(texts, key, text, part, filters, copies)
    known = (labels.select(F.col(key).alias("labelled"), *[F.expr(c).alias(n) for n, c in lost.items()])
             .groupBy("labelled").agg(*[F.max(F.coalesce(n, F.lit(False))).alias(n) for n in lost]))
    counts = [F.count("*").alias("documents"), *[F.count_if(n).alias(n) for n in lost]]
    cells = (rows.join(known, F.col("key") == F.col("labelled"), "left")
             .groupBy("part", "mask").agg(*counts))
    sums = ["kept", "removed", "redundant", "unique_fails", *lost]
    steps = (replay(cells, "".join(filters) + copies, list(lost))
             .groupBy("part", "filter_order", "step", "filter").agg(*[F.sum(n).alias(n) for n in sums]))
    return steps.withColumn("shapley", F.sum("removed").over(Window.partitionBy("part", "filter")))
