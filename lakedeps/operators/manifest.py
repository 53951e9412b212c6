"""Build manifests: one record per layer and script name, listing the script's dependencies."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakedeps.functions import sql_text
from lakedeps.operators import extract
from lakedeps.operators.frames import top_n_per_group, latest_per_key


def manifest_refs(scripts: DataFrame) -> DataFrame:
    """Add ``refs``: the distinct lake references, preceded by all source references for bronze scripts."""
    lake_refs = sql_text.lake_references("refs")
    bronze_refs = F.concat(sql_text.source_references("refs"), lake_refs)
    return extract.extract_refs(scripts).withColumn(
        "refs", F.when(F.col("layer") == "bronze", bronze_refs).otherwise(lake_refs)
    )


def build_manifest(scripts: DataFrame, keep: Sequence[str] = ("query",)) -> DataFrame:
    """Build a manifest with ``layer``, ``name``, ``path``, the ``keep`` columns and ``refs``.

    Scripts are deduplicated by layer and name, keeping the path that sorts last.
    Pass ``keep=()`` to avoid shuffling the query text when it is not needed.
    """
    records = manifest_refs(extract.name_scripts(scripts)).select(
        "layer", "name", "path", *keep, "refs"
    )
    return latest_per_key(records, ["layer", "name"], ["path"])


def widen_manifest(manifest: DataFrame, width: int | None = None) -> DataFrame:
    """Return ``name`` and null-padded columns ``ref_1`` to ``ref_n``. The default width fits the longest ``refs``."""
    if width is None:
        width = manifest.agg(F.max(F.size("refs"))).first()[0] or 0
    return manifest.selectExpr(
        "name", *(f"get(refs, {index}) AS ref_{index + 1}" for index in range(width))
    )


def non_null_refs(wide_manifest: DataFrame) -> Column:
    """Return an array of the non-null ``ref_*`` values in a wide manifest row, in column order."""
    ref_cols = ", ".join(
        name for name in wide_manifest.columns if name.startswith("ref_")
    )
    return F.expr(f"array_compact(CAST(array({ref_cols}) AS ARRAY<STRING>))")


def preview(manifest: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` records of each layer, ordered by name, with their ``position``."""
    return top_n_per_group(manifest, "layer", ["name"], n)


def preview_scripts(scripts: DataFrame, n: int = 5) -> DataFrame:
    """Build the manifest preview from scripts. Rows are selected by path first, so only their queries are parsed."""
    files = latest_per_key(
        extract.name_scripts(scripts.select("layer", "path")),
        ["layer", "name"],
        ["path"],
    )
    preview_files = F.broadcast(preview(files, n))
    return manifest_refs(
        scripts.select("layer", "path", "query").join(preview_files, ["layer", "path"])
    )
