"""Exact nearest neighbours by inner product of whole numbers.

Queries and candidates meet in blocks. A block keeps its candidates column by
column, so products add up a few dimensions at a time over all of them. What
the dimensions to come can still add is bounded by the lengths of what is
left of both vectors; candidates that cannot reach the best ones any more are
left out of the rest.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from diecast.llm.vectors import is_usable, matrix

#: Candidates and queries that meet in a task.
CANDIDATES, QUERIES = 1 << 15, 1 << 11
#: Dimensions added between two looks at the bounds.
STEP = 16


def search_block(queries: np.ndarray, columns: np.ndarray, ids: np.ndarray, own: np.ndarray,
                 k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best of a block for each query: query rows, ids and scores.

    ``queries`` has a row per query, ``columns`` a column per candidate;
    a candidate whose id is the query's ``own`` is passed over.
    """
    exact = 2.0**53 > float(len(columns)) * np.abs(queries).max(initial=0) * np.abs(columns).max(initial=0)
    kind = np.float64 if exact else object  # whole numbers of any size
    queries, columns = queries.astype(kind), columns.astype(kind)
    cuts = range(0, len(columns), STEP) if exact else [0]
    # Length of what is left of each vector from each cut on.
    rest = {cut: np.sqrt((columns[cut:]**2).sum(0)) for cut in cuts if cut}
    found = []
    for row, query in enumerate(queries):
        alive = np.flatnonzero(ids != own[row])
        score = np.zeros(len(alive), kind)
        for cut in cuts:
            end = cut + STEP if exact else len(columns)
            part = columns[cut:end]
            score = score + query[cut:end] @ (part if len(alive) == part.shape[1] else part[:, alive])
            if end in rest and len(alive) > k:
                # Half a unit more than rounding could ever hide.
                slack = math.sqrt((query[end:]**2).sum()) * rest[end][alive] * (1 + 1e-9) + 0.5
                least = np.partition(score - slack, len(alive) - k)[len(alive) - k]
                near = score + slack >= least
                alive, score = alive[near], score[near]
        best = np.lexsort((ids[alive], -score))[:k]
        found.append((np.full(len(best), row), ids[alive][best], score[best]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    rows, near, scores = (np.concatenate(x) for x in zip(*found, strict=True))
    return rows, near, scores.astype(np.int64)


def one_per_key(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different ids, and for each the least of its vectors. All rows of an id
    meet in one block, as blocks are dealt by it."""
    if len(np.unique(ids)) == len(ids):
        return ids, vectors
    order = np.lexsort((*vectors.T[::-1], ids))
    _, first = np.unique(ids[order], return_index=True)
    return ids[order][first], vectors[order][first]


def nearest(vectors: DataFrame, key: str, vector: str, is_query: Column, k: int) -> DataFrame:
    """The ``k`` vectors with the highest inner product with each query.

    ``vector`` is an array of whole numbers, of one length, whose products
    fit a long; ``is_query``, over the columns of ``vectors``, marks the
    queries. Returns ``query_id``, ``rank`` (from 1), the key under its own
    name and ``score``; equal scores go by the smaller key. A row is no
    neighbour of its own key. Of rows that share a key one takes part, that
    with the least vector. Rows with a null key, and vectors that are null or
    hold nulls, take no part; fewer candidates give fewer ranks.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"),
                          is_query.alias("asks")).filter(
        F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull()))
    size, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    parts, turns = -(-size // CANDIDATES) or 1, -(-asking // QUERIES) or 1
    spread = F.xxhash64("id")
    candidates = rows.select("id", "vector", F.pmod(spread, F.lit(parts)).cast("int").alias("part"),
                             F.explode(F.sequence(F.lit(0), F.lit(turns - 1))).alias("turn"))
    queries = rows.filter("asks").select("id", "vector", F.pmod(spread, F.lit(turns)).cast("int").alias("turn"),
                                         F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"))

    def search(asked: pa.Table, among: pa.Table) -> pa.Table:
        own = row = near = score = np.empty(0, np.int64)
        if len(asked) and len(among):
            own, asking = one_per_key(asked["id"].to_numpy(), matrix(asked["vector"]))
            ids, vectors = one_per_key(among["id"].to_numpy(), matrix(among["vector"]))
            row, near, score = search_block(asking, np.ascontiguousarray(vectors.T), ids, own, k)
        return pa.table({"query_id": own[row], "id": near, "score": score})

    found = queries.groupBy("part", "turn").cogroup(candidates.groupBy("part", "turn")).applyInArrow(
        search, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(key), "score"))


def fixed_point(vector: Column, unit: int = 256) -> Column:
    """Components as whole numbers of 1/``unit``, rounded down; null for a
    vector that is null or holds null or non-finite components."""
    return F.when(is_usable(vector), F.transform(vector, lambda x: F.floor(x.cast("double") * unit)))
