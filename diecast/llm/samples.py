"""Bounded samples of labelled texts, to fit small models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(texts: DataFrame, key: str, text: str, labels: DataFrame, label: str,
                    may_learn: Column, rows: int) -> DataFrame:
    """At most ``rows`` labelled keys with their texts: ``key``, ``text``, ``label``.

    ``labels`` has the same key column; ``may_learn``, over its columns, says
    which rows may be learned from. Keys are taken in the order of their
    hash, so the sample does not depend on how tables are stored. Its bound
    lets the keys be broadcast, which spares a shuffle of all texts.
    """
    chosen = (labels.filter(may_learn & F.col(label).isNotNull())
              .select(F.col(key).alias("key"), F.col(label).alias("label"))
              .orderBy(F.xxhash64("key"), "key").limit(rows))
    return (texts.select(F.col(key).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
            .join(F.broadcast(chosen), F.col("id") == F.col("key")).select("key", "text", "label"))
