"""Every operator as a job over a folder of tables: ``job(spark, tables_dir)``.

Each job reads the whole table it is meant for from ``<table>.parquet`` and
returns the full result with production parameters.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from diecast.llm import (audit, collocations, credentials, fingerprints, lattice, mixing, pieces, quality,
                         sharding, simhash, topk, toxicity)
from diecast.llm.storage import written

#: Shards that a corpus is dealt out to.
SHARDS = 24


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stable shard, and a slot in it, for every document."""
    dealt = sharding.shard_texts(table(spark, tables_dir, "documents"), "doc_id", "text", SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"),
                        "shard", "slot", "grown_shard")


def mixture_levels() -> dict:
    """Where a document hangs in the mixture: long or short form, its
    language, its source."""
    words = mixing.token_count(F.col("text"))
    return {"domain": F.when(words >= 1000, "long").otherwise("short"),
            "lang": F.col("lang"), "source": F.col("source")}


#: Long and short form in equal parts, and three times as much English as any
#: other language; sources of one language weigh the same.
MIXTURE = {"domain": {"long": 1.0, "short": 1.0}, "lang": {"en": 3.0}}


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mixture as large as the corpus with each document up to four times."""
    return mixing.mix(table(spark, tables_dir, "documents"), "doc_id", "text",
                      mixture_levels(), MIXTURE, epochs=4)


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind, and where they are."""
    found = credentials.find_secrets(table(spark, tables_dir, "documents"), "doc_id", "text")
    count = lambda place: F.size(F.filter("found", lambda s: s["rule"] == place)).cast("long")
    base = F.filter("found", lambda s: s["rule"] < credentials.BASE)
    return found.select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(credentials.listed(base), 256).alias("base_sha256"),
        credentials.listed(F.col("found")).alias("spans"))


def learnable(parts: int, held_out: int) -> Column:
    """Documents that models may learn from: all but those whose hashed id
    falls on one of ``parts``, which are kept for measuring."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts != held_out


def score_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is to be of good quality."""
    documents = table(spark, tables_dir, "documents")
    learn = learnable(3, 1)
    score = quality.train(documents, "doc_id", "text", table(spark, tables_dir, "labels"),
                          "quality", learn)
    return (documents.select("doc_id", (~learn).alias("held_out"), score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped by fingerprints of three-word shingles."""
    groups = simhash.near_duplicates(table(spark, tables_dir, "documents"), "doc_id", "text")
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                         F.col("component").alias("component_id"))


def model_path() -> str:
    """The SentencePiece model that jobs use, in the folder ``TOKENIZER_DIR``,
    which has to be there on every executor."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as piece ids and back: counts and digests of both."""
    path = model_path()
    encoded = pieces.encode_texts(table(spark, tables_dir, "documents"), "doc_id", "text", path)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2(pieces.decoder(path)("ids"), 256).alias("decoded_sha256"))


def link_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings linked at a cosine of 0.9, and which one stands for each group."""
    linked = lattice.link(table(spark, tables_dir, "embeddings"), "vec_id", "embedding")
    return linked.select("vec_id", "n_links", F.col("component").alias("component_id"),
                         F.col("vec_id").eqNullSafe(F.col("component")).alias("kept"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding."""
    vectors = table(spark, tables_dir, "embeddings").select(
        "vec_id", topk.fixed_point(F.col("embedding")).alias("vector"))
    return topk.nearest(vectors, "vec_id", "vector", F.col("vec_id") % 50 == 0, 5)


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is to be toxic."""
    documents = table(spark, tables_dir, "documents")
    learn = learnable(4, 2)
    score = toxicity.train(documents, "doc_id", "text", table(spark, tables_dir, "labels"),
                           "toxic", learn)
    return (documents.select("doc_id", (~learn).alias("held_out"), score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def audit_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five filters remove from each language, in all 120 orders."""
    steps = audit.audit(table(spark, tables_dir, "documents"), "doc_id", "text", "lang",
                        table(spark, tables_dir, "labels"),
                        {"good_lost": "quality = 1", "toxic_lost": "toxic = 1"})
    return steps.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails",
                        "good_lost", "toxic_lost", "shapley", "filter")


def hexadecimal(fingerprint: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(fingerprint)), 16, "0")


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, how near these are,
    and how many documents are within 3 bits of every hundredth one."""
    compared = written(fingerprints.compare_edited(table(spark, tables_dir, "documents"), "doc_id", "text"),
                       "compared")
    found = fingerprints.count_near(compared, F.col("doc_id") % 100 == 0, 3)
    return found.select("doc_id", "n_chars", "edited_sha256", hexadecimal(F.col("fingerprint")).alias("fingerprint"),
                        hexadecimal(F.col("edited_fingerprint")).alias("edited_fingerprint"),
                        "near_edited", "near_next", "n_near")


def mine_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language that most exceed chance."""
    found = collocations.collocations(table(spark, tables_dir, "documents"), "text", "lang")
    return found.withColumnRenamed("part", "lang")
