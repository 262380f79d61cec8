"""Each stage of the corpus pipeline, on rows made up for the test."""

from __future__ import annotations

import os

import numpy as np
import pytest

import corpus_pipeline
from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, contamination int, row int, key int"


def prose(seed: int, n: int = 60) -> str:
    return " ".join(f"w{x}" for x in np.random.default_rng(seed).integers(0, 900, n))


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_dir(), "sf0.001")


def table(spark, rows):
    return spark.createDataFrame([(i, text, "en", "s", len(text or ""), 1, 2, 3) for i, text in rows], SCHEMA)


def run_stage(name, spark, rows, folder):
    docs = table(spark, rows)
    found = dict(corpus_pipeline.STAGES)[name](spark, docs, folder)
    if name != "tokens":
        assert found.columns == docs.columns
        assert {(r.contamination, r.row, r.key) for r in found.collect()} <= {(1, 2, 3)}
    return found


def test_near_copies_leave_one_document_of_each_group(spark, folder):
    rows = [(3, prose(1)), (2, prose(1)), (2, prose(1)), (2, prose(2)), (5, prose(3)), (None, prose(4)), (None, prose(5)), (9, None), (8, "")]
    found = run_stage("near copies", spark, rows, folder).select("doc_id", "text").collect()
    want = [(2, prose(1)), (2, prose(2)), (5, prose(3)), (None, prose(4)), (None, prose(5)), (8, "")]
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, want))


def test_contaminated_documents_go(spark, folder):
    passage = spark.read.parquet(f"{folder}/benchmark.parquet").where("text is not null").first()["text"]
    found = run_stage("contamination", spark, [(1, prose(1)), (1, prose(1)), (2, f"before {passage} after"), (3, None)], folder)
    assert sorted(r.doc_id for r in found.collect()) == [1, 1, 3]


def test_toxic_documents_go(spark):
    folder = os.path.join(data_dir(), "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, folder).select("doc_id")
    labels = spark.read.parquet(f"{folder}/labels.parquet").join(docs, "doc_id", "left_semi")
    left = {r.toxic: r["count"] for r in labels.join(kept, "doc_id", "left_semi").groupBy("toxic").count().collect()}
    total = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    assert left.get(1, 0) < 0.5 * total[1] and left[0] > 0.98 * total[0]


def test_secrets_are_replaced(spark, folder):
    # The credential is made up for the test.
    found = run_stage("secrets", spark, [(1, "password = zq81Lk0wWx72aa"), (2, None), (3, "plain")], folder).collect()
    assert {r.doc_id: (r.text, r.n_chars) for r in found} == {1: ("[secret]", 8), 2: (None, None), 3: ("plain", 5)}


def test_tokens_decode_to_the_text(spark, folder):
    found = run_stage("tokens", spark, [(1, "Two words"), (2, None), (3, "")], folder).collect()
    assert {r.doc_id: r.n_tokens > 0 for r in found} == {1: True, 2: False, 3: False}
    assert {r.doc_id: r.decoded for r in found}[1] == "two</w> words</w>"


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stages_take_empty_tables(spark, folder, name):
    assert run_stage(name, spark, [], folder).count() == 0
