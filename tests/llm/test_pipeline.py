"""Test that each pipeline stage drops exactly the documents it targets, using a synthetic corpus."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.comparison import collect_sorted
from tests.llm.corpus import random_words, random_text
from tests.odd_lake import arrow_table
from tests.test_scratch import fail_first_task_attempt

INPUT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, toxicity STRING, row STRING"
CLEAN = range(200)
TOXIC = range(200, 240)
NO_LANGUAGE = range(240, 244)
COPIES, LEAKS = range(244, 246), range(246, 247)


@pytest.fixture(scope="module")
def corpus(tmp_path_factory) -> str:
    rng = random.Random(14)
    vocabulary = random_words(400, 14)
    toxic_words = random_words(5, 15, "vwxyz")
    benchmark_item = random_text(rng, vocabulary, 20)
    texts = [random_text(rng, vocabulary, 90) for _ in CLEAN]
    texts += [
        f"{random_text(rng, vocabulary, 90)} {' '.join(rng.sample(toxic_words, 3))}"
        for _ in TOXIC
    ]
    texts += [None, "", "12 + 34", "λόγος καὶ ἔργον"]
    texts += [
        texts[0].upper(),
        f"{texts[1]} more",
        f"{texts[2][:200]} {benchmark_item}.",
    ]
    docs = [
        (doc_id, text, None if doc_id in NO_LANGUAGE else "aa", "own", None)
        for doc_id, text in enumerate(texts)
    ]
    tables = {
        "documents": (INPUT_SCHEMA, docs + docs[5:7]),
        "labels": (
            "doc_id BIGINT, toxic BIGINT",
            [(doc_id, int(doc_id in TOXIC)) for doc_id in range(0, 240, 2)],
        ),
        "benchmark": ("item_id BIGINT, text STRING", [(1, benchmark_item)]),
    }
    folder = tmp_path_factory.mktemp("corpus")
    for name, table in tables.items():
        pq.write_table(arrow_table(*table), folder / f"{name}.parquet")
    return str(folder)


def test_each_stage_drops_expected_documents(spark, corpus, tmp_path):
    packed = corpus_pipeline.run(spark, corpus, str(tmp_path))
    remaining_ids = set(range(LEAKS.stop))
    for (name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, (TOXIC, NO_LANGUAGE, COPIES, LEAKS)
    ):
        stage_df = spark.read.parquet(str(tmp_path / name))
        remaining_ids -= set(dropped_ids)
        assert (
            stage_df.dtypes == spark.read.parquet(f"{corpus}/documents.parquet").dtypes
        )
        assert set(collect_sorted(stage_df.select("doc_id", "toxicity"))) == {
            (doc_id, "own") for doc_id in remaining_ids
        }, name
    assert collect_sorted(packed.select("doc_id")) == [(doc_id,) for doc_id in CLEAN]


def test_task_retries_do_not_change_output(spark, corpus):
    docs = fail_first_task_attempt(
        spark.read.parquet(f"{corpus}/documents.parquet").filter(
            ~F.col("doc_id").isin(*TOXIC)
        )
    )
    packed = corpus_pipeline.pack(
        spark, corpus_pipeline.drop_near_duplicates(spark, docs, corpus), corpus
    )
    assert collect_sorted(packed.select("doc_id")) == [
        (doc_id,) for doc_id in (*CLEAN, *NO_LANGUAGE, *LEAKS)
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input(spark, corpus, name, stage):
    assert stage(
        spark, spark.read.parquet(f"{corpus}/documents.parquet").limit(0), corpus
    ).isEmpty()
