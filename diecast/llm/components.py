"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diecast.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches.

    ``links`` has two columns of one orderable type; repeated links, links in
    both directions and links of a node to itself do no harm. Returns
    ``node`` and ``component`` for every node linked to another one.

    Each round points the neighbours of every node to the smallest of them,
    first the larger ones, then the smaller ones, which joins up components
    in a number of rounds that grows with the logarithm of their size. Links
    are dealt out by node, with minima taken before the shuffle, so a node
    with very many links is no obstacle.
    """
    one, other = (F.col(c) for c in links.columns)
    links = written(links.select(F.greatest(one, other).alias("node"), F.least(one, other).alias("to"))
                    .filter("node != to").distinct(), "links")
    state = None
    while True:
        same = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first()
        if same == state:
            return links.select("node", F.col("to").alias("component"))
        state = same
        # The larger neighbours of a node, to the smallest of all.
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy(F.col("node").alias("at")).agg(F.min("to").alias("least"))
        larger = (links.join(least, F.col("to") == F.col("at"))
                  .select("node", F.least("least", "to").alias("to")).distinct())
        # A node and its smaller neighbours, to the smallest of them.
        least = larger.groupBy(F.col("node").alias("at")).agg(F.min("to").alias("least"))
        smaller = (larger.join(least, F.col("node") == F.col("at"))
                   .filter(F.col("to") != F.col("least")).select(F.col("to").alias("node"), "least"))
        links = written(least.unionByName(smaller.withColumnRenamed("node", "at")).distinct()
                        .toDF("node", "to"), "links")
