"""Serialize arrays of short strings as one string. Per-element padding and offsets double an array's shuffle size."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def serialize_list(items: Column | str) -> Column:
    """Join non-null items with spaces, URL-encoding their spaces and percent signs. Return null for an empty array."""
    escaped = F.transform(
        items, lambda item: _replace(_replace(item, "%", "%25"), " ", "%20")
    )
    return F.when(F.size(items) > 0, F.array_join(escaped, " "))


def split_escaped_items(text: Column | str) -> Column:
    """Split ``serialize_list`` output. Items can be compared while escaped, so filter before calling ``unescape``."""
    return F.split(text, " ")


def unescape(item: Column | str) -> Column:
    """Decode an item from ``split_escaped_items`` to its original value."""
    return _replace(_replace(item, "%20", " "), "%25", "%")


def _replace(text: Column | str, old: str, new: str) -> Column:
    return F.replace(text, F.lit(old), F.lit(new))
