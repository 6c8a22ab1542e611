"""Near-duplicate embeddings by lattice hashing.

A random projection takes a vector to eight dimensions, where the nearest
point of the E8 lattice names its cell: E8 packs space so well that its cells
are almost round and near vectors mostly share one. Several projections make
several tables. In each, a vector lives in its own cell and visits the cells
next nearest to it, and the true cosine decides about all that meet.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from diecast.llm.components import connected_components
from diecast.llm.storage import written
from diecast.llm.vectors import is_usable, matrix

#: Tables, neighbouring cells visited in each, and the size of cells relative
#: to vectors of length 1. Of pairs with cosine 0.9 these find about 96 %, at
#: 0.95 over 99.9 %. Narrower cells with more tables suit larger corpora.
TABLES, VISITS, WIDTH = 10, 2, 1.3
#: Vectors of a cell that are compared in one piece.
CROWD = 1 << 12


def _shortest() -> np.ndarray:
    """The 240 points of E8 next to the origin."""
    pairs = [np.bincount(at, signs, 8) for at in itertools.combinations(range(8), 2)
             for signs in itertools.product((1, -1), repeat=2)]
    halves = [signs for signs in itertools.product((0.5, -0.5), repeat=8) if sum(signs) % 2 == 0]
    return np.array([*pairs, *halves])


NEXT = _shortest()


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """The nearest whole-number points with an even sum."""
    near = np.rint(points)
    off = points - near
    worst = np.abs(off).argmax(1)
    rows = np.flatnonzero(near.sum(1) % 2)
    worst = worst[rows]
    near[rows, worst] += np.where(off[rows, worst] >= 0, 1, -1)
    return near


def nearest_lattice_point(points: np.ndarray) -> np.ndarray:
    """The nearest E8 points: whole numbers, or all halves, with an even sum."""
    whole, half = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    closer = ((points - whole)**2).sum(1) <= ((points - half)**2).sum(1)
    return np.where(closer[:, None], whole, half)


def cells(vectors: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hashed cells of unit vectors: (vector, table, own cell and visits)."""
    rng = np.random.default_rng([seed, vectors.shape[1]])
    names = rng.integers(1, 2**62, 8) | 1
    found = np.empty((len(vectors), TABLES, 1 + VISITS), np.int32)
    for table in range(TABLES):
        points = vectors @ rng.normal(size=(vectors.shape[1], 8)) / WIDTH + rng.random(8) * 2
        own = nearest_lattice_point(points)
        closest = np.argpartition(-(points - own) @ NEXT.T, VISITS, axis=1)[:, :VISITS]
        at = np.concatenate([own[:, None], own[:, None] + NEXT[closest]], axis=1)
        found[:, table] = ((2 * at).astype(np.int64) * names).sum(2) >> 32
    return found


def _met(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether pairs meet in a table, given their cells there."""
    return ((one[:, :1] == other).any(1)) | ((one == other[:, :1]).any(1))


def compare(vectors: np.ndarray, homes: np.ndarray, table: int, cell: int, side: np.ndarray,
            cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs of a cell that meet nowhere before it.

    ``side`` is 0 for all, or 0 and 1 for two parts of a crowded cell of
    which only pairs across are compared. A pair with several meeting places
    counts in the first table, and of two cells there in the lower one.
    """
    crossing = side.any()
    left = np.flatnonzero(side == 0)
    right = np.flatnonzero(side == 1) if crossing else left
    i, j = np.nonzero(vectors[left] @ vectors[right].T >= cosine)
    i, j = left[i], right[j]
    if not crossing:
        i, j = i[i < j], j[i < j]
    for earlier in range(table):
        new = ~_met(homes[i, earlier], homes[j, earlier])
        i, j = i[new], j[new]
    one, other = homes[i, table], homes[j, table]
    at_one = (one[:, 0] == cell) & (other == cell).any(1)
    at_other = (other[:, 0] == cell) & (one == cell).any(1)
    # The pair's other meeting place in this table, if both visit each other.
    both = (one == other[:, :1]).any(1) & (other == one[:, :1]).any(1)
    here = (at_one | at_other) & (~both | (cell == np.minimum(one[:, 0], other[:, 0])))
    return i[here], j[here]


def _roots(size: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """The first member that each of ``size`` members reaches by links."""
    root = np.arange(size)
    while True:
        least = np.minimum(root[i], root[j])
        new = root.copy()
        np.minimum.at(new, i, least)
        np.minimum.at(new, j, least)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def link(vectors: DataFrame, key: str, vector: str, cosine: float = 0.9) -> DataFrame:
    """Vectors linked at a cosine of at least ``cosine``, and their groups.

    Returns a row per input row: the key under its own name, ``n_links`` (how
    many other rows it is linked to) and ``component`` (the smallest key it
    reaches, its own included). Equal vectors are compared as one, so copies
    are linked without being paired up. Vectors that are null, zero, or hold
    null or non-finite components, and rows with a null key, link with
    nothing; vectors of different length never link. Cells with very many
    vectors are compared in parts by several tasks.
    """
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    usable = (F.col("key").isNotNull() & is_usable(F.col("vector"))
              & F.coalesce(F.exists("vector", lambda x: x != 0), F.lit(False)))
    points = rows.filter(usable).groupBy("vector").agg(F.min("key").alias("node"), F.count("*").alias("copies"))
    kind = rows.schema["vector"].dataType.simpleString()

    def unit(column: pa.Array) -> np.ndarray:
        found = matrix(column).astype(np.float64)
        found /= np.abs(found).max(1, keepdims=True)  # squares of huge numbers would overflow
        return found / np.linalg.norm(found, axis=1, keepdims=True)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["vector"].value_lengths().to_numpy()
            for length in np.unique(lengths):
                part = batch.take(pa.array(np.flatnonzero(lengths == length)))
                homes = cells(unit(part["vector"])).reshape(len(part), -1)
                yield part.append_column("homes", pa.array(list(homes), pa.list_(pa.int32())))

    placed = written(points.mapInArrow(
        place, f"vector {kind}, node {rows.schema['key'].dataType.simpleString()}, copies long, homes array<int>"),
        "lattice")
    visits = placed.select("*", F.size("vector").alias("length"), F.posexplode("homes").alias("spot", "cell")).withColumn(
        "table", F.floor(F.col("spot") / (1 + VISITS)).cast("int"))
    place_of = ["length", "table", "cell"]
    crowds = (visits.groupBy(*place_of).count().filter(F.col("count") > CROWD)
              .select(*[F.col(c).alias(f"of_{c}") for c in place_of],
                      F.ceil(F.col("count") / CROWD).cast("int").alias("parts")))
    # Each part of a crowded cell meets each other part, and itself, once.
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    visits = (visits.join(crowds, [F.col(c) == F.col(f"of_{c}") for c in place_of], "left")
              .withColumn("parts", F.coalesce("parts", F.lit(1))).withColumn("part", part)
              .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
              .select(*place_of, F.least("part", "with").alias("low"), F.greatest("part", "with").alias("high"),
                      (F.col("part") > F.col("with")).alias("second"), "node", "copies", "vector", "homes"))
    group = [*place_of, "low", "high"]
    # In a pair of parts, side 1 is the higher part; in a part with itself all are side 0.

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _runs(batches, group):
            if len(cell) < 2:
                continue
            homes = matrix(cell["homes"]).reshape(len(cell), TABLES, 1 + VISITS)
            side = cell["second"].to_numpy().astype(np.int8)
            i, j = compare(unit(cell["vector"]), homes, cell["table"][0].as_py(), cell["cell"][0].as_py(), side, cosine)
            if not len(i):
                continue
            copies = cell["copies"].to_numpy()
            links = (np.bincount(i, copies[j], len(cell)) + np.bincount(j, copies[i], len(cell))).astype(np.int64)
            linked = np.flatnonzero(links)
            root = _roots(len(cell), i, j)[linked]
            yield pa.RecordBatch.from_arrays(
                [cell["node"].combine_chunks().take(pa.array(linked)), pa.array(links[linked]),
                 cell["node"].combine_chunks().take(pa.array(root))], ["node", "links", "root"])

    node = rows.schema["key"].dataType.simpleString()
    met = written(visits.repartition(*group).sortWithinPartitions(*group).mapInArrow(
        meet, f"node {node}, links long, root {node}"), "lattice-links")
    counts = met.groupBy(F.col("node").alias("counted")).agg(F.sum("links").alias("links"))
    groups = connected_components(met.select("node", "root")).withColumnRenamed("node", "grouped")
    named = (placed.select(F.col("vector").alias("of"), "node", "copies")
             .join(counts, F.col("node") == F.col("counted"), "left")
             .join(groups, F.col("node") == F.col("grouped"), "left")
             .select("of", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component")))
    return rows.join(named, usable & (F.col("vector") == F.col("of")), "left").select(
        F.col("key").alias(key), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "key").alias("component"))


def _runs(batches: Iterator[pa.RecordBatch], group: list[str]) -> Iterator[pa.Table]:
    """Sorted rows, a table for each run of equal ``group`` columns."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        keys = np.stack([batch[c].to_numpy() for c in group])
        edges = np.flatnonzero((np.diff(keys) != 0).any(0)) + 1
        if waiting and any(waiting[-1][c][-1] != batch[c][0] for c in group):
            yield pa.Table.from_batches(waiting)
            waiting = []
        start = 0
        for edge in edges.tolist():
            yield pa.Table.from_batches([*waiting, batch.slice(start, edge - start)])
            waiting, start = [], edge
        waiting.append(batch.slice(start))
    if waiting:
        yield pa.Table.from_batches(waiting)
