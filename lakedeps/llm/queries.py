"""Queries that run each operator over a full corpus directory with production settings.

The directory contains the Parquet tables ``documents``, ``labels``, ``benchmark``, ``embeddings`` and
``conversations``. Queries that train a model hold out one fold of documents, so their output also supports evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedeps.llm.decontamination import find_leaks
from lakedeps.llm.jaccard_join import JaccardJoin
from lakedeps.llm.language import fit_languages, identify_languages
from lakedeps.llm.lm_scoring import score_texts
from lakedeps.llm.neighbours import nearest_by_inner_product
from lakedeps.llm.packing import split_documents, pack_pieces
from lakedeps.llm.sharding import assign_shards
from lakedeps.llm.token_counts import length_histogram
from lakedeps.llm.toxicity import fit_toxicity, score_toxicity
from lakedeps.session import set_default
from lakedeps.sources.snapshot import repartition_if_few_row_groups

NUM_SHARDS = 40
TOXICITY_THRESHOLD = 0.3
SEQUENCE_TOKENS = 4096
END_ID = 2
NUM_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20


def read_corpus(spark: SparkSession, corpus: str, table_name: str) -> DataFrame:
    """Read ``<corpus>/<table_name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{corpus}/{table_name}.parquet")


def read_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Read the documents table, repartitioning if needed so that text processing uses every core."""
    # Vectored reads from a mounted directory leave each I/O thread with an off-heap buffer the size of a row group.
    set_default(spark, "parquet.hadoop.vectored.io.enabled", "false")
    return repartition_if_few_row_groups(
        read_corpus(spark, corpus, "documents"), f"{corpus}/documents.parquet", "doc_id"
    )


def document_shards(spark: SparkSession, corpus: str) -> DataFrame:
    """Assign documents to 40 shards of near-equal byte size, with a checksum of each text after the shuffle."""
    return assign_shards(
        read_corpus(spark, corpus, "documents").select("doc_id", "text"), NUM_SHARDS
    ).select(
        "doc_id",
        "size",
        F.zeroifnull(F.crc32(F.col("text").cast("binary"))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's toxicity score and toxic passages, holding out 25% of the labels from training."""
    docs = read_documents(spark, corpus).select("doc_id", "text")
    held_out = _in_fold(2, folds=4)
    model = fit_toxicity(docs, read_corpus(spark, corpus, "labels").filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "toxic_passages",
    )


def token_lengths(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the exact histogram of document token lengths, with the tokens retained at each context limit."""
    return length_histogram(read_documents(spark, corpus))


def benchmark_leaks(spark: SparkSession, corpus: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document contains at least 80% of the item's shingles."""
    return find_leaks(
        read_documents(spark, corpus), read_corpus(spark, corpus, "benchmark")
    )


def model_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document with a byte-level language model and a unigram baseline, holding out 10% from training."""
    held_out = _in_fold(0, folds=10)
    return score_texts(
        read_documents(spark, corpus).select("doc_id", "text"), ~held_out
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        F.col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def packed_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Pack the corpus into 4096-token sequences and return the position of each document piece."""
    return packing_plan(read_documents(spark, corpus))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences, replacing each piece's token ids with their checksum."""
    pieces = split_documents(docs, SEQUENCE_TOKENS, END_ID)
    checksums = pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return pack_pieces(checksums, SEQUENCE_TOKENS)


def embedding_neighbours(spark: SparkSession, corpus: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th vector, excluding the vector itself."""
    vectors = read_corpus(spark, corpus, "embeddings")
    return nearest_by_inner_product(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        vectors,
        NUM_NEIGHBOURS,
    )


def document_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Identify each document's primary language and language spans, holding out 20% from training."""
    docs = read_documents(spark, corpus)
    held_out = _in_fold(0, folds=5)
    predictions = identify_languages(
        docs.select("doc_id", "text"), fit_languages(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        F.col("lang_score").alias("score"),
        "lang_spans",
    )


def similar_documents(spark: SparkSession, corpus: str) -> DataFrame:
    """Cluster near-duplicates into connected components, using Jaccard similarity >= 0.85 on 4-word shingles."""
    return JaccardJoin(read_documents(spark, corpus), width=4, threshold=0.85).classes()


def _in_fold(fold: int, folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold
