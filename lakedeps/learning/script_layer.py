"""Predict a script's layer from its table references, to classify unassigned SQL files and detect misplaced ones."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakedeps.functions import sql_text
from lakedeps.functions.names import LAYERS, folder_name
from lakedeps.learning.training import classify_terms
from lakedeps.operators.frames import with_column_computed_once
from lakedeps.reports.assessed import ResultWithMetrics
from lakedeps.scratch import materialize_with_metric
from lakedeps.sources.objects import decode_script


def predict_script_layer(
    scripts: DataFrame,
    objects: DataFrame,
    layer_folders: Mapping[str, str],
    model_dir: str | None = None,
) -> ResultWithMetrics:
    """Predict the layer of every ``.sql`` object and measure accuracy on those in ``layer_folders``.

    The model is saved under ``model_dir``.
    """
    layers = F.lit(list(LAYERS))
    labelled = _with_terms(scripts).withColumn(
        "label", F.array_position(layers, F.col("layer")) - 1
    )
    examples = labelled.filter("ref_count > 0 AND label >= 0")

    parent_folder = folder_name("name")
    folder_layer = F.coalesce(
        *(
            F.when(parent_folder == path.rstrip("/"), layer)
            for layer, path in layer_folders.items()
        )
    )
    sql_files = objects.filter(F.col("name").endswith(".sql")).select(
        "name",
        folder_layer.alias("folder_layer"),
        decode_script("content").alias("query"),
    )
    scored = classify_terms(
        examples, _with_terms(sql_files), model_dir, classes=len(LAYERS), features=2**12
    )
    confidence = F.when(F.col("ref_count") > 0, F.array_max("chances"))
    predicted_layer = F.get(
        layers, F.array_position("chances", confidence).cast("int") - 1
    )
    predictions = scored.withColumns(
        {"predicted_layer": predicted_layer, "confidence": confidence}
    ).drop("terms", "chances")
    result, accuracy = materialize_with_metric(
        predictions, F.expr("avg(int(predicted_layer = folder_layer))")
    )
    return ResultWithMetrics(result, {"accuracy": accuracy})


def _with_terms(scripts: DataFrame) -> DataFrame:
    """Extract feature ``terms`` from a script's reference types, which generalize to unseen parts of the lake.

    The first qualified reference is usually the main input, so its type and name suffix are separate features.
    """
    ref_type_expr = r"""coalesce(
        nullif(regexp_extract(ref, r'(?<![a-z_])(bronze|silver|gold)\W?\.', 1), ''),
        IF(contains(ref, '.'), 'external', 'bare'))"""
    scripts_with_refs = with_column_computed_once(
        scripts, "refs", sql_text.references("query")
    ).withColumns(
        {
            "ref_count": F.size("refs"),
            "kinds": F.expr(f"transform(refs, ref -> {ref_type_expr})"),
            "main": F.expr("get(filter(refs, ref -> contains(ref, '.')), 0)"),
        }
    )
    terms = F.expr(r"""concat(
        transform(sort_array(array_distinct(kinds)), kind -> 'reads ' || kind),
        array(
            concat_ws(' ', 'only', sort_array(array_distinct(array_remove(kinds, 'bare')))),
            concat_ws(' ', 'main', get(array_remove(kinds, 'bare'), 0)),
            concat_ws(' ', 'ending', regexp_extract(main, r'_([a-z]+)\W*$', 1))))""")
    return scripts_with_refs.withColumn("terms", terms).drop(
        "query", "refs", "kinds", "main"
    )
