"""From raw documents to training tokens, in five stages.

``run(spark, tables_dir)`` takes the ``documents`` table through ``STAGES``.
A stage works on all that the one before it kept; its result is written to
the shared checkpoint folder and read again, so a lost executor costs no more
than the stage at work. All stages but the last return the columns that they
were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from diecast.llm import credentials, jobs, mixing, pieces, quality, simhash
from diecast.llm.storage import written


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality model does not reject."""
    score = quality.train(docs, "doc_id", "text", jobs.table(spark, tables_dir, "labels"),
                          "quality", jobs.learnable(3, 1))
    return docs.filter(score(F.col("text")) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates: the one with the
    smallest id, null ids first. ``docs`` has to be read from Parquet files:
    rows go by their place there, so repeated ids and rows do no harm."""
    place = docs.metadataColumn("_metadata")
    rows = docs.select(F.struct("doc_id", F.xxhash64(place["file_path"]).alias("file"),
                                place["row_index"].alias("row")).alias("place"), F.struct("*").alias("doc"))
    groups = simhash.near_duplicates(rows.select("place", "doc.text"), "place", "text")
    others = groups.filter("place != component").select("place")
    return rows.join(others, "place", "left_anti").select("doc.*")


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    clean = credentials.redact(docs, "text")
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


#: Part of the tokens that the mixture keeps, which the largest sources give up.
MIXTURE_SHARE = 0.8


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents drawn so that sources come near their target weights; none twice."""
    drawn = mixing.mix(docs, "doc_id", "text", jobs.mixture_levels(), jobs.MIXTURE, share=MIXTURE_SHARE)
    drawn = drawn.select(F.struct("doc_id").alias("drawn"))
    rows = docs.select(F.struct("doc_id").alias("id"), F.struct("*").alias("doc"))
    return rows.join(drawn, F.col("id") == F.col("drawn"), "left_semi").select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document: ``doc_id``, ``ids`` and ``n_tokens``."""
    return (pieces.encode_texts(docs, "doc_id", "text", jobs.model_path())
            .withColumn("n_tokens", F.size("ids").cast("long")))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixture", mix_sources),
    ("tokens", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``documents`` of ``tables_dir`` as training tokens."""
    docs = jobs.table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
