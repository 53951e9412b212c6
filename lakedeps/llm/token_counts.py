"""Token counts from an exact histogram of document lengths.

The corpus is tokenized once and aggregated to one row per length. Totals, quantiles and truncation statistics are then
derived from suffix sums over these rows, without rescanning the texts.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedeps.llm.batches import map_chunks
from lakedeps.llm.encoding import TextEncoder
from lakedeps.operators.ordered import OrderedGroups
from lakedeps.scratch import materialize_with_metric


def length_histogram(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Return one row per distinct token ``length`` of the ``text`` column.

    ``documents`` counts the documents of exactly that length. ``documents_at_least`` counts those of that length or
    longer, and ``tokens_at_least`` sums their tokens. ``truncated_tokens`` is the corpus token count after truncating
    to that length, and ``quantile`` is the fraction of documents that fit within it. Every row also includes
    ``total_documents`` and ``total_tokens``.

    Texts are tokenized in full, without special tokens. A null or empty text has length 0, duplicate rows are counted
    separately, and other columns are ignored. Empty input returns no rows.
    """
    encode = TextEncoder(docs.sparkSession, vocabulary)
    lengths = map_chunks(
        docs.select("text"),
        lambda chunk: [np.diff(encode(chunk["text"])[1])],
        "length BIGINT",
    )
    counts = lengths.groupBy("length").agg(
        F.count("length").alias("documents"), F.sum("length").alias("tokens")
    )
    counts, (num_docs, num_tokens) = materialize_with_metric(
        counts, F.array(F.sum("documents"), F.sum("tokens"))
    )

    longest_first = OrderedGroups([], ["shortness"])
    suffix_sums = longest_first.slice(counts.withColumn("shortness", -F.col("length")))
    for column in ("documents", "tokens"):
        suffix_sums = longest_first.running_total(
            suffix_sums, column, into=f"{column}_at_least"
        )
    totals = {
        "total_documents": F.lit(num_docs).cast("long"),
        "total_tokens": F.lit(num_tokens).cast("long"),
    }
    return suffix_sums.withColumns(totals).selectExpr(
        "length",
        "documents",
        "documents_at_least",
        "tokens_at_least",
        "total_tokens - tokens_at_least + length * documents_at_least AS truncated_tokens",
        "(total_documents - documents_at_least + documents) / total_documents AS quantile",
        *totals,
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Compute ``kept_tokens``, ``lost_tokens`` and ``truncated_documents`` for each ``context_limit``."""
    with_limits = histogram.withColumn(
        "context_limit", F.explode(F.lit(list(limits)).cast("array<bigint>"))
    )
    exceeds_limit = F.col("length") > F.col("context_limit")
    over_limit_totals = with_limits.groupBy("context_limit", "total_tokens").agg(
        F.zeroifnull(F.max(F.when(exceeds_limit, F.col("documents_at_least")))).alias(
            "truncated_documents"
        ),
        F.zeroifnull(F.max(F.when(exceeds_limit, F.col("tokens_at_least")))).alias(
            "tokens"
        ),
    )
    totals = over_limit_totals.withColumn(
        "lost_tokens", F.expr("tokens - context_limit * truncated_documents")
    )
    kept_tokens_expr = "total_tokens - lost_tokens AS kept_tokens"
    return totals.selectExpr(
        "context_limit", kept_tokens_expr, "lost_tokens", "truncated_documents"
    )


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """For each ``share`` from 0 to 1, return the smallest ``length`` covering at least that fraction of documents."""
    with_probabilities = histogram.withColumn(
        "share", F.explode(F.lit(list(probabilities)).cast("array<double>"))
    )
    return (
        with_probabilities.filter("quantile >= share")
        .groupBy("share")
        .agg(F.min("length").alias("length"))
    )
