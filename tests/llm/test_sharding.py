"""Test that shard assignment is balanced and deterministic, with contiguous slots."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lakedeps.llm.queries import document_shards
from lakedeps.llm.sharding import assign_shards, write_shards
from tests.comparison import collect_sorted
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_words,
    random_text,
    read_corpus_table,
)
from tests.odd_lake import make_df


def assert_balanced_and_contiguous(rows, num_shards: int) -> None:
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row.shard].append(row)
    mean_shard_size = sum(row.size for row in rows) / num_shards
    max_row_size = max(row.size for row in rows)
    assert rows_by_shard.keys() <= set(range(num_shards))
    for shard in range(num_shards):
        assert sorted(row.slot for row in rows_by_shard[shard]) == list(
            range(len(rows_by_shard[shard]))
        )
        assert abs(
            sum(row.size for row in rows_by_shard[shard]) - mean_shard_size
        ) <= max(0.002 * mean_shard_size, max_row_size)


def test_balances_skewed_text_independently_of_input_partitioning(spark):
    rng = random.Random(1)
    vocabulary = random_words(500, 1)
    texts = [random_text(rng, vocabulary, rng.randrange(40)) for _ in range(4_000)] + [
        "the same " * 12
    ] * 2_000
    sharded = assign_shards(make_documents_df(spark, texts), 7)
    assert_balanced_and_contiguous(sharded.collect(), 7)
    assert collect_sorted(sharded) == collect_sorted(
        assign_shards(make_documents_df(spark, texts, partitions=1), 7)
    )


@pytest.mark.parametrize("repeated", [(7, "the same " * 12), (None, None)])
def test_spreads_heavily_duplicated_row_across_shards(spark, repeated):
    rows = [*enumerate(random_words(4_000, 2)), *[repeated] * 2_000]
    sharded = assign_shards(
        make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(3), 9
    ).collect()
    assert_balanced_and_contiguous(sharded, 9)
    assert Counter((row.doc_id, row.text) for row in sharded) == Counter(rows)


def test_preserves_extra_columns_for_edge_case_and_duplicate_rows(spark, tmp_path):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, "one"), (None, "no id"), (None, None)]
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        {name: F.lit(name) for name in ("key", "row", "a.b", "Shard")}
    )
    sharded = assign_shards(docs, 40)
    assert sharded.columns == [
        "doc_id",
        "text",
        "key",
        "row",
        "a.b",
        "size",
        "shard",
        "slot",
    ]
    write_shards(sharded, str(tmp_path / "shards"))
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert_balanced_and_contiguous(written_rows, 40)
    assert len(written_rows) == len(rows) and {row.key for row in written_rows} == {
        "key"
    }
    assert all(row.size == len((row.text or "").encode()) + 16 for row in written_rows)


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(make_documents_df(spark, []), 3).isEmpty()
    with pytest.raises(ValueError):
        assign_shards(make_documents_df(spark, ["a"]), 0)


def test_shards_sample_data_with_one_shuffle_and_no_python_udfs(spark, snapshot):
    sharded = document_shards(spark, snapshot)
    plan = sharded._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Arrow" not in plan and "Python" not in plan
    rows = sharded.collect()
    assert_balanced_and_contiguous(rows, 40)
    expected = {
        doc["doc_id"]: zlib.crc32(doc["text"].encode())
        for doc in read_corpus_table(snapshot, "documents")
    }
    assert {row.doc_id: row.text_crc32 for row in rows} == expected
