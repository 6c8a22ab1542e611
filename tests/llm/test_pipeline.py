"""The stages from documents to tokens, also with nulls, repeated rows and empty tables."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from diecast.llm import credentials, simhash
from diecast.llm.storage import written


def test_stages_keep_columns_and_take_effect(spark, data_root):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    folder = f"{data_root}/odd"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, written(stage(spark, docs, folder), "test")
        kept[name] = docs
        if name != "tokens":
            assert docs.schema == before.schema
            assert docs.count() <= before.count()
    assert kept["secrets"].count() == kept["near_duplicates"].count()
    groups = simhash.near_duplicates(kept["near_duplicates"], "doc_id", "text")
    assert groups.filter("doc_id != component").isEmpty()
    found = credentials.find_secrets(kept["secrets"], "doc_id", "text")
    assert found.filter(F.size("found") > 0).isEmpty()
    assert 0 < kept["mixture"].count() < kept["secrets"].count()
    assert docs.count() == kept["mixture"].count() and docs.columns == ["doc_id", "ids", "n_tokens"]


def test_near_duplicates_go_by_row_not_by_id(spark):
    draw = random.Random(2)
    long, other, third = (" ".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=80)) for _ in range(3))
    rows = [(1, long), (1, long), (2, other), (2, long), (3, third), (3, long), (None, third), (5, None), (6, "")]
    docs = written(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, place string"), "test")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted([(1, long), (2, other), (0, third), (5, "")])
    assert corpus_pipeline.drop_near_duplicates(spark, written(docs.limit(0), "test"), "").isEmpty()
