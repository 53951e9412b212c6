"""Map file paths, catalog entries and references to table names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Medallion layers, ordered from upstream to downstream.
LAYERS = ("bronze", "silver", "gold")


def file_name(path: Column | str) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def folder_name(path: Column | str) -> Column:
    """Return the part of the path before the last slash, or an empty string if there is no slash."""
    return F.regexp_extract(path, r"(?s)\A(.*)/", 1)


def script_name(path: Column | str = "path") -> Column:
    """Return the file name with every ``.sql`` removed, preserving case."""
    return F.replace(file_name(path), F.lit(".sql"))


def qualified(database: Column | str, name: Column | str) -> Column:
    """Return ``database.name`` in lowercase."""
    return F.lower(F.concat(database, F.lit("."), name))


def script_table(layer: Column | str = "layer", path: Column | str = "path") -> Column:
    """Return a script's table name as ``layer.script_name`` in lowercase."""
    return qualified(layer, script_name(path))


def first_part(name: Column | str) -> Column:
    """Return the text before the first dot, or the whole name if there is no dot."""
    return F.substring_index(name, ".", 1)


def has_one_dot(name: Column) -> Column:
    """Check whether the name has exactly two dot-separated parts, either of which may be empty."""
    return name.rlike(r"\A[^.]*+\.[^.]*+\z")


def unquoted(name: Column | str) -> Column:
    """Remove double quotes, backticks and square brackets from the name."""
    return F.translate(name, '"`[]', "")


def node_kind(node: Column) -> Column:
    """Classify a node as ``source`` if unqualified, as its layer if it has a layer prefix, or else as ``other``."""
    prefix = first_part(node)
    return (
        F.when(~node.contains("."), "source")
        .when(prefix.isin(*LAYERS), prefix)
        .otherwise("other")
    )
