"""A training mixture: how much of each source, and which documents.

Sources hang in a tree of levels, such as domain, language and source. A
token budget runs down the tree by target weights. A node that cannot use
its share, even by repeating its documents up to a number of epochs, leaves
the rest to its siblings; only what a whole family cannot use goes to the
level above. Each leaf then takes a prefix of its documents' tokens, in an
order shuffled anew for every epoch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diecast.llm.running import running_total
from diecast.llm.storage import written

#: Node of a level -> target weight; nodes that are not listed weigh 1.
Weights = Mapping[str, float]


def token_count(text: Column) -> Column:
    """Words of a text; 0 for null. The unit of budgets."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Weights],
                 share: float, epochs: int) -> DataFrame:
    """``leaves`` (a row per leaf: ``levels`` and ``tokens``) with ``budget``.

    The whole budget is ``share`` of all tokens. On each level the children
    of a node split its budget by weight; a child is full at ``epochs`` times
    its tokens, and what it leaves over raises its siblings in proportion to
    their weights. Going through the children from the one that fills up
    first, running sums tell where the budget ends, so a level needs one
    window and no iteration.
    """
    leaves = leaves.withColumn("room", F.col("tokens") * F.lit(float(epochs)))
    nodes = leaves
    above: list[str] = []
    for level in levels:
        here = [*above, level]
        weight = F.lit(1.0)
        for node, value in weights.get(level, {}).items():
            weight = F.when(F.col(level) == node, F.lit(float(value))).otherwise(weight)
        children = (leaves.groupBy(*here)
                    .agg(F.sum("room").alias("room"), F.sum("tokens").alias("tokens"))
                    .withColumn("weight", weight))
        whole = Window.partitionBy(*(above or [F.lit(0)]))
        if above:
            parents = nodes.select(*[F.col(c).alias(f"of_{c}") for c in above], "budget")
            children = children.join(
                parents, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in above]).select(
                    *here, "room", "weight", "budget")
        else:
            children = children.withColumn("budget", F.sum("tokens").over(whole) * share)
        # Fullness at which a child has no more room; weight 0 fills up last.
        fills_at = F.when(F.col("weight") > 0, F.col("room") / F.col("weight")).otherwise(
            F.lit(float("inf")))
        family = Window.partitionBy(*(above or [F.lit(0)])).orderBy("fills_at", level)
        done = family.rowsBetween(Window.unboundedPreceding, -1)
        left = family.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        nodes = (
            children.withColumn("fills_at", fills_at)
            .withColumn("spent", F.coalesce(F.sum("room").over(done), F.lit(0.0)))
            .withColumn("sharing", F.sum("weight").over(left))
            .withColumn("height", (F.col("budget") - F.col("spent"))
                        / F.when(F.col("sharing") > 0, F.col("sharing")))
            # The first child that does not fill up sets the height for all
            # after it, whose own figures are lower.
            .withColumn("height", F.max(F.when(F.col("height") < F.col("fills_at"),
                                               F.col("height"))).over(whole))
            .withColumn("budget", F.when(F.col("weight") == 0, F.lit(0.0)).otherwise(
                F.least("room", F.coalesce(F.col("height") * F.col("weight"), F.col("room")))))
            .select(*here, "budget")
        )
        above = here
    given = nodes.select(*[F.col(c).alias(f"of_{c}") for c in levels], "budget")
    return (leaves.join(given, [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in levels])
            .select(*levels, "tokens", "budget"))


def mix(texts: DataFrame, key: str, text: str, levels: Mapping[str, Column],
        weights: Mapping[str, Weights] | None = None, share: float = 1.0,
        epochs: int = 1, seed: int = 0) -> DataFrame:
    """Select documents so that sources come near their target weights.

    ``levels`` names the levels of the tree from the top and how a row's node
    is read from it. Returns a row per selected document and epoch: the key
    under its own name, the levels, ``tokens`` and ``epoch`` (from 0). A leaf
    gets whole documents while they fit its budget, so it stays short of it
    by less than the document that comes next.

    Null nodes are nodes of their own. Documents without words cost nothing.
    Rows repeated under one key are selected one by one. A leaf may hold most of the table:
    its running sum is not taken in one task. The result depends on ``seed``
    and the rows, not on how they are stored, but for the order of rows that
    share a key.
    """
    names = list(levels)
    # Read and counted once; from here on no text is needed.
    rows = written(texts.select(F.col(key).alias("key"), *[c.alias(n) for n, c in levels.items()],
                                token_count(F.col(text)).alias("tokens")), "mixture")
    sizes = rows.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    budgets = leaf_budgets(sizes, names, weights or {}, share, epochs)
    # Whole epochs first; the last one is cut where the budget ends.
    size = F.when(F.col("tokens") > 0, F.col("tokens"))
    plan = budgets.select(
        *[F.col(n).alias(f"of_{n}") for n in names],
        F.coalesce(F.floor(F.col("budget") / size), F.lit(1)).cast("int").alias("whole"),
        F.coalesce(F.col("budget") % size, F.lit(0.0)).alias("rest"))
    rows = (rows.join(plan, [F.col(n).eqNullSafe(F.col(f"of_{n}")) for n in names])
            .select("key", *names, "tokens", "whole", "rest",
                    F.xxhash64(F.lit(seed), "whole", "key").alias("turn")))
    placed = running_total(rows, names, F.col("tokens"), ["turn"])
    cut = (F.col("rest") > 0) & (F.col("before") + F.col("tokens") <= F.col("rest"))
    taken = F.col("whole") + F.when(cut, 1).otherwise(0)
    return (placed.filter(taken > 0)
            .select(F.col("key").alias(key), *names, "tokens",
                    F.explode(F.sequence(F.lit(0), taken - 1)).alias("epoch")))
