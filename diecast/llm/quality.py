"""Quality scores for texts, learned from labelled examples.

Words get vectors by random indexing: every word has a fixed sparse random
vector, and a word's meaning is the sum of those of the words around it, over
the whole corpus. A document pools the vectors of its words; a network of two
layers turns the pool into a probability, calibrated by a temperature.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from diecast.llm.samples import labelled_sample

#: Words are hashed to this many vectors of this many dimensions.
WORDS, SIZE = 1 << 14, 32
#: Neighbours to each side that make up a word's vector.
REACH = 2
#: Characters that are split into words at a time.
BLOCK = 1 << 20
#: Documents that the network is fitted on, at most.
SAMPLE = 20_000

# Kinds of bytes: 0 white space, 1 letters and digits (and all but ASCII), 2 the rest.
_KIND = np.array([0 if chr(b).isspace() or b < 32 else 1 if b > 127 or chr(b).isalnum() else 2
                  for b in range(256)], np.int8)
_POWERS = np.cumprod(np.full(256, 0x9E3779B97F4A7C15, np.uint64))


def word_numbers(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The words of all texts in a row, hashed to 0 .. ``WORDS`` - 1, and the
    number of the text that each stands in. A run of letters and digits is a
    word, and so is one of other marks."""
    octets = [t.encode() for t in texts]
    data = np.frombuffer(b"\n".join([*octets, b""]), np.uint8)
    kind = _KIND[data]
    edges = np.flatnonzero(np.diff(kind, prepend=np.int8(0)))
    if not len(edges):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    lengths = np.diff(edges, append=len(data))
    place = np.arange(edges[0], len(data)) - np.repeat(edges, lengths)
    weighed = (data[edges[0]:] + np.uint64(1)) * _POWERS[place & 255]
    hashed = np.add.reduceat(weighed, edges - edges[0])
    hashed = (hashed ^ (hashed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(50)
    words = kind[edges] > 0
    ends = np.cumsum([len(o) + 1 for o in octets])
    return hashed[words].astype(np.int64), np.searchsorted(ends, edges[words], side="right")


def blocks(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``word_numbers`` of all texts, about ``BLOCK`` characters at a time.
    Longer texts come in several pieces."""
    part, owner, size = [], [], 0
    for i, text in enumerate(texts):
        for start in range(0, max(len(text), 1), BLOCK):
            piece = text[start:start + BLOCK]
            if size and size + len(piece) > BLOCK:
                words, of = word_numbers(part)
                yield words, np.array(owner)[of]
                part, owner, size = [], [], 0
            part.append(piece)
            owner.append(i)
            size += len(piece)
    if part:
        words, of = word_numbers(part)
        yield words, np.array(owner)[of]


def word_vectors(texts: DataFrame, text: str, seed: int = 0) -> np.ndarray:
    """A vector for every hashed word, from all texts: ``WORDS`` x ``SIZE``."""
    rng = np.random.default_rng(seed)
    # Two places of a word's random vector are 1 or -1, the rest 0.
    spots = rng.integers(SIZE, size=(WORDS, 2))
    signs = rng.choice([-1.0, 1.0], size=(WORDS, 2))
    rows = 64  # the matrix travels in parts of so many words

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        total = np.zeros(WORDS * SIZE)
        for batch in batches:
            for words, of in blocks(batch["text"].to_pylist()):
                for step in range(1, REACH + 1):
                    together = of[step:] == of[:-step]
                    left, right = words[:-step][together], words[step:][together]
                    for word, near in ((left, right), (right, left)):
                        for k in range(2):
                            total += np.bincount(word * SIZE + spots[near, k], signs[near, k], len(total))
        parts = total.reshape(-1, rows * SIZE)
        task = TaskContext.get().partitionId()
        yield pa.RecordBatch.from_pydict({
            "part": pa.array(range(len(parts)), pa.int32()),
            "task": pa.array([task] * len(parts), pa.int32()),
            "total": pa.array(list(parts), pa.list_(pa.float64()))})

    def add(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": group["part"][:1], "task": group["task"][:1] // 256,
                             "total": [np.sum(np.stack(group["total"]), axis=0)]})

    schema = "part int, task int, total array<double>"
    sums = texts.select(F.coalesce(F.col(text), F.lit("")).alias("text")).mapInArrow(count, schema)
    # In two steps, so that no task adds up more than some hundred matrices' parts at once.
    sums = sums.groupBy("part", F.floor(F.col("task") / 256).alias("of")).applyInPandas(add, schema)
    sums = sums.groupBy("part").applyInPandas(add, schema)
    vectors = np.zeros((WORDS // rows, rows * SIZE))
    for row in sums.toLocalIterator():
        vectors[row["part"]] = row["total"]
    vectors = vectors.reshape(WORDS, SIZE)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pool(texts: list[str], vectors: np.ndarray) -> np.ndarray:
    """Per text: the mean of its words' vectors, and the mean change from
    word to word, which tells repetition from prose. Zeros without words."""
    sums, counts = np.zeros((len(texts), 2 * SIZE)), np.zeros(len(texts))
    for words, of in blocks(texts):
        if not len(words):
            continue
        found = vectors[words]
        change = np.abs(np.diff(found, axis=0, append=found[-1:]))
        change[np.flatnonzero(np.diff(of))] = 0
        starts = np.flatnonzero(np.diff(of, prepend=-1))
        sums[of[starts], :SIZE] += np.add.reduceat(found, starts, axis=0)
        sums[of[starts], SIZE:] += np.add.reduceat(change, starts, axis=0)
        counts += np.bincount(of, minlength=len(texts))
    return sums / np.maximum(counts, 1)[:, None]


@dataclass
class Network:
    """Two layers, after scaling the inputs; ``temperature`` divides the output."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        first, bias, second, shift = self.weights
        return np.tanh((inputs - self.mean) / self.scale @ first + bias) @ second + shift[0]

    def score(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(inputs) / self.temperature, -500, 500)))


def fit(inputs: np.ndarray, labels: np.ndarray, hidden: int = 24, steps: int = 1500,
        seed: int = 0) -> Network:
    """A network fitted with Adam on four fifths of the rows; the temperature
    is the one that suits the last fifth best."""
    if not len(labels):
        inputs, labels = np.zeros((1, 2 * SIZE)), np.array([0.5])
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(labels))
    held, used = order[:len(order) // 5], order[len(order) // 5:]
    size = inputs.shape[1]
    net = Network(inputs[used].mean(0), inputs[used].std(0) + 1e-3, [
        rng.normal(0, size**-0.5, (size, hidden)), np.zeros(hidden),
        rng.normal(0, hidden**-0.5, hidden), np.zeros(1)])
    scaled = (inputs - net.mean) / net.scale
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in net.weights]
    for step in range(1, steps + 1):
        rows = used if len(used) <= 256 else rng.choice(used, 256)
        first, bias, second, shift = net.weights
        inner = np.tanh(scaled[rows] @ first + bias)
        error = (1 / (1 + np.exp(-np.clip(inner @ second + shift[0], -50, 50))) - labels[rows]) / len(rows)
        back = np.outer(error, second) * (1 - inner**2)
        slopes = [scaled[rows].T @ back, back.sum(0), inner.T @ error, error.sum(keepdims=True)]
        for weight, slope, (m, v) in zip(net.weights, slopes, moments, strict=True):
            slope = slope + 1e-4 * weight
            m += 0.1 * (slope - m)
            v += 0.001 * (slope**2 - v)
            weight -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    if len(held):
        logits = net.logits(inputs[held])

        def loss(temperature: float) -> float:
            z = logits / temperature
            return float(np.mean(np.logaddexp(0, z) - labels[held] * z))

        net.temperature = min((2.0**e for e in np.arange(-2, 4.01, 0.25)), key=loss)
    return net


def train(texts: DataFrame, key: str, text: str, labels: DataFrame, label: str,
          may_learn: Column, sample: int = SAMPLE) -> Callable[[Column], Column]:
    """A column function that scores texts from 0 to 1.

    Word vectors come from all ``texts``; the network is fitted on at most
    ``sample`` labelled ones that ``may_learn`` (over ``labels``) admits. Null
    and empty texts, and all texts if there is nothing to learn from, get the
    score of a text without words.
    """
    vectors = word_vectors(texts, text)

    @F.pandas_udf("array<double>")
    def pooled(part: pd.Series) -> pd.Series:
        return pd.Series(list(pool(part.tolist(), vectors)))

    rows = (labelled_sample(texts, key, text, labels, label, may_learn, sample)
            .select("key", pooled("text").alias("pool"), "label").toPandas()
            .sort_values("key", kind="stable"))
    inputs = np.stack(rows["pool"]) if len(rows) else np.zeros((0, 2 * SIZE))
    network = fit(inputs, rows["label"].to_numpy(float))

    @F.pandas_udf("double")
    def score(part: pd.Series) -> pd.Series:
        return pd.Series(network.score(pool(part.tolist(), vectors)))

    return lambda column: score(F.coalesce(column, F.lit("")))
