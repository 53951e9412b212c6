"""Detect columns containing personal data (PII) with a classifier trained on manually reviewed columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedeps.learning.training import classify_terms, is_held_out
from lakedeps.operators import inventory
from lakedeps.operators.skew import join_skewed
from lakedeps.reports.assessed import ResultWithMetrics
from lakedeps.reports.columns import COLUMN_KEY, column_verdicts
from lakedeps.scratch import materialize, materialize_with_metric


def predict_sensitive_columns(
    listing: DataFrame, reviews: DataFrame, model_dir: str | None = None
) -> ResultWithMetrics:
    """Predict a sensitivity ``score`` per column and measure precision, recall and F1 on reviewed holdout columns.

    The model is saved under ``model_dir``.
    """
    catalog_columns = inventory.explode_columns(inventory.table_columns(listing))
    columns_with_verdicts = catalog_columns.join(
        column_verdicts(reviews), COLUMN_KEY, "left"
    )
    columns = materialize(columns_with_verdicts.withColumn("held_out", is_held_out()))
    examples = columns.filter("verdict IS NOT NULL AND NOT held_out").withColumn(
        "label", F.expr("int(verdict)")
    )

    # Name/type pairs recur across tables, so score each once. Repartition because they are small but costly to score.
    name_type_pairs = columns.select("column_name", "type").distinct()
    name_type_pairs = name_type_pairs.repartition(
        listing.sparkSession.sparkContext.defaultParallelism, "column_name", "type"
    )
    probabilities = classify_terms(
        _with_terms(examples),
        _with_terms(name_type_pairs),
        model_dir,
        classes=2,
        features=2**15,
    )
    scores = probabilities.selectExpr("column_name", "type", "chances[1] AS score")
    predictions = join_skewed(columns, scores, ["column_name", "type"]).selectExpr(
        *COLUMN_KEY, "held_out", "verdict", "score", "score >= 0.5 AS flagged"
    )
    holdout_counts = F.expr("""array(
        count_if(held_out AND flagged AND verdict),
        count_if(held_out AND flagged AND verdict IS NOT NULL),
        count_if(held_out AND verdict))""")
    result, (true_positives, predicted_positives, actual_positives) = (
        materialize_with_metric(predictions, holdout_counts)
    )
    metrics = {
        "precision": (
            true_positives / predicted_positives if predicted_positives else None
        ),
        "recall": true_positives / actual_positives if actual_positives else None,
        "f1": (
            2 * true_positives / (predicted_positives + actual_positives)
            if predicted_positives + actual_positives
            else None
        ),
    }
    return ResultWithMetrics(result, metrics)


def _with_terms(columns: DataFrame) -> DataFrame:
    """Extract feature ``terms`` from a column's type, name tokens, and name prefixes and suffixes ignoring separators.

    The suffix identifies the attribute and the prefix its entity: ``buyer_email`` and ``BuyerEMail`` are
    personal data, while ``buyer_email_count`` and ``invoice_no`` are not.
    """
    normalized = columns.withColumn(
        "letters", F.regexp_replace("column_name", r"[^\p{L}\p{N}]+", "")
    )
    terms = F.expr(
        r"""concat(
        array('type ' || type),
        transform(sequence(3, 9), n -> 'end ' || right(letters, n)),
        transform(sequence(4, 6), n -> 'start ' || left(letters, n)),
        array('start ' || left(letters, 5) || ' ' || type),
        transform(regexp_extract_all(column_name, r'[\p{L}\p{N}]+', 0), word -> 'word ' || word))"""
    )
    return normalized.withColumn("terms", terms).drop("letters")
