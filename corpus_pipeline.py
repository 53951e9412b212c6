"""Filter, deduplicate and pack raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output and the corpus directory. All stages except the last
preserve the document columns. Every stage handles nulls, duplicate rows and empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedeps.llm.decontamination import find_leaks
from lakedeps.llm.jaccard_join import JaccardJoin
from lakedeps.llm.language import fit_languages, identify_languages
from lakedeps.llm.queries import (
    TOXICITY_THRESHOLD,
    packing_plan,
    read_corpus,
    read_documents,
)
from lakedeps.llm.toxicity import fit_toxicity, score_toxicity
from lakedeps.scratch import materialize, new_folder, materialize_with_stats
from lakedeps.session import get_session

MIN_LANGUAGE_SCORE = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus labels. Documents with no words are kept."""
    model = fit_toxicity(
        read_documents(spark, sf_dir), read_corpus(spark, sf_dir, "labels")
    )
    return (
        score_toxicity(_nest_row(docs), model)
        .filter(F.col("toxicity") < TOXICITY_THRESHOLD)
        .transform(_unnest_row)
    )


def drop_unknown_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not mostly in one of the corpus languages, including those with no letters."""
    scored = identify_languages(
        _nest_row(docs), fit_languages(read_documents(spark, sf_dir))
    )
    return scored.filter(F.col("lang_score") >= MIN_LANGUAGE_SCORE).transform(
        _unnest_row
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group.

    Documents with no words never count as near duplicates. Rows with the same ID and text are still deduplicated.
    """
    is_duplicate = ~F.col("component_id").eqNullSafe(F.col("doc_id"))
    components = JaccardJoin(docs).classes()
    id_stats = components.groupBy("doc_id").agg(
        F.every(is_duplicate).alias("is_copy"), F.count("*").alias("rows")
    )
    duplicate_ids = materialize(id_stats.filter("is_copy OR rows > 1"))
    repeated_docs = _filter_by_ids(
        docs, duplicate_ids.filter("NOT is_copy"), "left_semi"
    )
    return _filter_by_ids(docs, duplicate_ids, "left_anti").union(
        repeated_docs.dropDuplicates(["doc_id", "text"])
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the corpus benchmark."""
    return _filter_by_ids(
        docs, find_leaks(docs, read_corpus(spark, sf_dir, "benchmark")), "left_anti"
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence."""
    return packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the corpus, writing each result under ``output`` or the shared scratch directory."""
    output = output or new_folder(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output}/{name}")
        docs = spark.read.parquet(f"{output}/{name}")
    return docs


def _nest_row(docs: DataFrame) -> DataFrame:
    """Nest the columns in a ``row`` struct so operators cannot overwrite them, keeping ``text`` at the top level."""
    return docs.select(F.struct("*").withField("text", F.lit("")).alias("row"), "text")


def _unnest_row(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def _filter_by_ids(docs: DataFrame, ids_df: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join on ``doc_id``. Rows sharing an ID, including null, are kept or dropped together."""
    ids = materialize_with_stats(ids_df.select("doc_id").distinct()).join_side()
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), how)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus",
        help="the folder with the Parquet tables documents, labels and benchmark",
    )
    parser.add_argument(
        "output", help="a new folder, which gets a subfolder for each stage"
    )
    arguments = parser.parse_args()
    run(get_session(), arguments.corpus, arguments.output)
