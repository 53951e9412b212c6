"""Predict table load times to support planning for tables with no run history."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedeps.functions import sql_text
from lakedeps.functions.names import script_table
from lakedeps.functions.times import MICROS_PER_SECOND
from lakedeps.learning.training import fit_and_save, is_held_out
from lakedeps.operators import activity, inventory
from lakedeps.reports.assessed import ResultWithMetrics
from lakedeps.scratch import materialize_with_metric

# These features affect load time multiplicatively, so the model is linear in log space.
_FEATURES = {
    "is_silver": "double(layer = 'silver')",
    "is_gold": "double(layer = 'gold')",
    "log_inputs": "log1p(inputs)",
    "no_inputs": "double(inputs = 0)",
    "log_width": "log1p(coalesce(width, 0))",
    "no_schema": "double(width IS NULL)",
    "log_tokens": "log1p(tokens)",
    "log_tokens_for_width": "IF(width IS NULL, log1p(tokens), 0)",
}


def predict_load_seconds(
    scripts: DataFrame,
    listing: DataFrame,
    runs: DataFrame,
    model_dir: str | None = None,
) -> ResultWithMetrics:
    """Predict the mean load time of each script's table and save the model under ``model_dir``.

    The metrics are mean absolute errors of ``ln(1 + seconds)`` on the holdout set: ``error`` for the
    model and ``constant_error`` for the best constant baseline (the holdout median).
    """
    loads = activity.completed_loads(runs).distinct()
    mean_load_times = loads.groupBy("full_name").agg(
        (F.avg("micros") / MICROS_PER_SECOND).alias("mean_seconds")
    )
    table_features = _build_table_features(scripts, listing).join(
        mean_load_times, "full_name", "left"
    )
    is_training_row = F.expr("label IS NOT NULL AND NOT held_out")
    tables, (min_label, max_label) = materialize_with_metric(
        table_features.withColumns(
            {"held_out": is_held_out(), "label": F.log1p("mean_seconds")}
        ),
        F.array(
            *(
                agg_func(F.when(is_training_row, F.col("label")))
                for agg_func in (F.min, F.max)
            )
        ),
    )

    if min_label == max_label:
        log_predictions = tables.withColumn("prediction", F.lit(min_label or 0.0))
    else:
        feature_vectors = VectorAssembler(
            inputCols=list(_FEATURES), outputCol="features"
        ).transform(tables)
        estimator = LinearRegression(solver="normal", regParam=1e-3)
        log_predictions = fit_and_save(
            estimator, feature_vectors.filter(is_training_row), model_dir
        ).transform(feature_vectors)
    predictions = log_predictions.withColumn(
        "predicted_seconds", F.expr("expm1(greatest(prediction, 0))")
    )

    holdout = predictions.filter("held_out AND label IS NOT NULL")
    absolute_error = F.abs(F.log1p("predicted_seconds") - F.col("label"))
    model_mae, median_label = holdout.agg(
        F.avg(absolute_error), F.percentile_approx("label", 0.5)
    ).first()
    baseline_mae = holdout.agg(F.avg(F.abs(F.col("label") - median_label))).first()[0]
    result = predictions.select(
        "full_name", "held_out", "mean_seconds", "predicted_seconds"
    )
    return ResultWithMetrics(
        result, {"error": model_mae, "constant_error": baseline_mae}
    )


def _build_table_features(scripts: DataFrame, listing: DataFrame) -> DataFrame:
    qualified_refs = F.filter(
        F.array_distinct(sql_text.references("query")), lambda ref: ref.contains(".")
    )
    script_stats = scripts.groupBy(script_table().alias("full_name"), "layer").agg(
        F.max(F.size(qualified_refs)).alias("inputs"),
        F.max(F.size(sql_text.tokens("query"))).alias("tokens"),
    )
    parsed_schemas = inventory.with_leaves(inventory.permanent_tables(listing))
    column_counts = parsed_schemas.groupBy("full_name").agg(
        F.max(F.array_size("leaves")).alias("width")
    )
    feature_exprs = (
        f"{expression} AS {name}" for name, expression in _FEATURES.items()
    )
    return script_stats.join(column_counts, "full_name", "left").selectExpr(
        "full_name", *feature_exprs
    )
