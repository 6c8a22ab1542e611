"""Running totals within groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diecast.llm.storage import written


def running_total(rows: DataFrame, group: Sequence[str], amount: Column,
                  order: Sequence[str] = ()) -> DataFrame:
    """``rows`` with a column ``before``: the ``amount`` of the rows of the
    same group that come earlier, 0 for the first.

    Rows follow ``order``, ties and everything else in the order of the
    input's partitions. A group may hold most of the table: its rows stay
    spread over the partitions they are in (for an ``order``, dealt by
    range), every partition is summed by itself, and only the sums of the
    partitions meet. ``rows`` must not have columns named as those made here:
    ``amount``, ``place``, ``part``, ``inside`` and ``before``.
    """
    rows = rows.withColumn("amount", amount).withColumn("place", F.monotonically_increasing_id())
    if order:
        rows = rows.repartitionByRange(*group, *order, "place")
    # The partition of every row is written down with it, so that both uses
    # below agree on it.
    rows = written(rows.withColumn("part", F.spark_partition_id()), "running-total")
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = (rows.groupBy(*group, "part").agg(F.sum("amount").alias("total"))
            .withColumn("offset", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
            .select(*[F.col(c).alias(f"of_{c}") for c in [*group, "part"]], "offset"))
    inside = (Window.partitionBy(*group, "part").orderBy(*order, "place")
              .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("inside", F.coalesce(F.sum("amount").over(inside), F.lit(0)))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in [*group, "part"]]
    return (rows.join(sums, same).withColumn("before", F.col("inside") + F.col("offset"))
            .drop(*sums.columns, "part", "place", "amount", "inside"))
