"""Customer groups that buy and pay alike."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diecast.session import shared_dir
from diecast.sources.tables import SalesTables

MEASURES = ("days_since_order", "order_count", "paid")
#: Share of the customers that may be nearer to another segment's centre.
UNSETTLED = 0.001


def customer_measures(tables: SalesTables, as_of: dt.date) -> DataFrame:
    """Days since the last order, orders and payments up to ``as_of`` of each
    customer with an order. Undated payments count; copies count once."""
    day = F.lit(as_of)
    orders = tables.customer_orders.where(F.col("orderDate") <= day).groupBy("customerNumber").agg(
        F.datediff(day, F.max("orderDate")).alias("days_since_order"), F.count(F.lit(1)).alias("order_count"))
    payments = (
        tables.payments.where(F.coalesce(F.col("paymentDate") <= day, F.lit(True)))
        .groupBy("customerNumber", "checkNumber").agg(F.max("amount").alias("amount"))
        .groupBy("customerNumber").agg(F.sum("amount").alias("paid"))
    )
    return (
        tables.customers.select("customerNumber").join(orders, "customerNumber")
        .join(payments, "customerNumber", "left")
        .select("customerNumber", "days_since_order", "order_count",
                F.coalesce("paid", F.lit(0)).cast("decimal(38,2)").alias("paid"))
    )


def scaled(rows: DataFrame) -> DataFrame:
    """``rows`` with ``point``: the logarithms of the measures, each with mean 0
    and standard deviation 1, or 0 throughout if it is constant."""
    logs = {name: F.log1p(F.greatest(F.col(name), F.lit(0)).cast("double")) for name in MEASURES}
    found = rows.agg(*(f(log).alias(f"{f.__name__}_{name}") for name, log in logs.items()
                       for f in (F.avg, F.stddev_pop, F.min, F.max))).first()
    return rows.withColumn("point", F.array(*(
        (log - found[f"avg_{name}"]) / found[f"stddev_pop_{name}"]
        if found[f"min_{name}"] != found[f"max_{name}"] else F.lit(0.0) for name, log in logs.items())))


def distances(centres: list[list[float]]) -> Column:
    """Squared distances of ``point`` to each centre."""
    return F.array(*(
        sum((F.pow(F.col("point")[i] - x, F.lit(2)) for i, x in enumerate(centre)), F.lit(0.0)) for centre in centres))


def nearest(centres: list[list[float]]) -> Column:
    """Number of the centre nearest to ``point``, from 1; of equal ones the first."""
    return F.array_position(distances(centres), F.array_min(distances(centres))).cast("int")


def settle(points: DataFrame, centres: list[list[float]], k: int) -> list[list[float]]:
    """Move centres to the means of the points nearest to them until next to no
    point changes sides. A centre without points starts again at the point
    farthest from its own, so that all ``k`` are in use if as many points differ.
    """
    while True:
        groups = points.withColumn("segment", nearest(centres)).withColumn(
            "away", F.array_min(distances(centres))).groupBy("segment").agg(
            F.array(*(F.avg(F.col("point")[i]) for i in range(len(MEASURES)))).alias("mean"),
            F.max(F.struct("away", "point")).alias("farthest")).orderBy("segment").collect()
        means = [row["mean"] for row in groups]
        far = max((row["farthest"] for row in groups), key=lambda row: row["away"])
        if len(means) < k and far["away"] > 1e-18:
            centres = means + [far["point"]]
            continue
        used = [centres[row["segment"] - 1] for row in groups]
        moved = points.agg(F.avg((nearest(used) != nearest(means)).cast("double"))).first()[0]
        if moved <= UNSETTLED:
            return used
        centres = means


def customer_segments(tables: SalesTables, k: int = 5, as_of: dt.date = dt.date(2005, 12, 31)) -> DataFrame:
    """Split the customers with an order up to ``as_of`` into ``k`` segments.

    Customers are compared by how long ago they ordered, how often, and what
    they paid. Fewer segments occur only if fewer customers differ in these.

    Columns: customerNumber, days_since_order, order_count, paid, segment.
    """
    shared_dir(tables.customers.sparkSession)
    rows = scaled(customer_measures(tables, as_of).checkpoint())
    if rows.isEmpty():
        return rows.select("customerNumber", *MEASURES, F.lit(1).alias("segment"))
    vectors = rows.select(array_to_vector("point").alias("features"))
    model = KMeans(k=k, seed=1, maxIter=50).fit(vectors) if k > 1 else None
    centres = [list(map(float, c)) for c in model.clusterCenters()] if model else [[0.0] * len(MEASURES)]
    return rows.select("customerNumber", *MEASURES, nearest(settle(rows, centres, k)).alias("segment"))
