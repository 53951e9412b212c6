"""Rename a table across all script files, preserving all other content byte for byte."""

import re
import sys
from collections.abc import Iterator, Mapping
from itertools import accumulate

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakedeps.functions.names import script_table
from lakedeps.functions.sql_quoting import QUOTED_NAME, rewrite_quoted
from lakedeps.scratch import materialize
from lakedeps.sources.folders import Folder
from lakedeps.sources.objects import scan_script_files, decode_script, write_objects

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_IDENTIFIER_PART = rf"{QUOTED_NAME}|(?:\$\{{\w*\}}|[\w$#@]|[^\x00-\x7f\s])+"
_TOKEN_PATTERN = re.compile(
    rf"(?:{_IDENTIFIER_PART})(?:\s*\.+\s*(?:{_IDENTIFIER_PART}|\*))*|\S"
)

# Keywords that precede a table name, modifiers allowed in between, and tokens that end a table list.
_KEYWORDS_BEFORE_TABLE = {
    "from",
    "join",
    "into",
    "table",
    "view",
    "overwrite",
    "update",
    "using",
    "clone",
    "truncate",
}
_TABLE_MODIFIERS = {"if", "not", "exists", "only"}
_TABLE_LIST_TERMINATORS = {
    "select",
    "where",
    "group",
    "order",
    "having",
    "qualify",
    "set",
    "values",
    "lateral",
    "when",
    ";",
}


def run_rename_job(
    spark: SparkSession,
    folders: Mapping[str, str],
    old_name: str,
    new_name: str,
    output: str,
    *,
    root: str = "",
    file_list: DataFrame | None = None,
) -> DataFrame:
    """Write a patched copy under ``output`` of each script in the per-layer ``folders`` that references ``old_name``.

    Returns each affected ``path`` with its reference count (``mentions``), the copy's ``length`` and ``sha256``, and
    whether it ``defines`` the table, in which case the file also needs renaming. The originals are not modified.
    """
    if Folder(spark, output).qualified() == Folder(spark, root or ".").qualified():
        raise ValueError("The patched copies would replace the original files.")

    @F.arrow_udf("mentions BIGINT, content BINARY")
    def patch(contents: pa.Array) -> pa.Array:
        patched = (
            rename_table(content.as_py(), old_name, new_name) for content in contents
        )
        return pa.array(
            patched, pa.struct([("mentions", pa.int64()), ("content", pa.binary())])
        )

    files = scan_script_files(spark, folders, root, file_list)
    candidates = files.filter(
        F.lower(decode_script("content")).contains(old_name.lower().rpartition(".")[2])
    )
    patched_files = materialize(
        candidates.select("layer", "path", F.inline(F.array(patch("content")))).filter(
            "mentions > 0"
        )
    )
    write_objects(
        patched_files.withColumn("name", F.regexp_replace("path", r"^(?:\w+:)?/+", "")),
        output,
    )
    return patched_files.select(
        "path",
        "mentions",
        F.octet_length("content").cast("long").alias("length"),
        F.sha2("content", 256).alias("sha256"),
        (script_table() == old_name.lower()).alias("defines"),
    )


def rename_table(content: bytes, old_name: str, new_name: str) -> tuple[int, bytes]:
    """Replace references to a table, ignoring case and quoting. Return the replacement count and patched script."""
    text = content.decode("utf-8", "surrogateescape")
    masked_sql = rewrite_quoted(
        text,
        lambda kind, segment: (
            segment if kind in ("name", "variable") else " " * len(segment)
        ),
    )
    old_name = old_name.lower()
    segments = []
    offset = 0
    for token, is_table in _classify_tokens(
        masked_sql.replace("\ufeff", " "), old_name.partition(".")[0]
    ):
        parts = list(re.finditer(_IDENTIFIER_PART, token[0]))
        prefixes = list(
            accumulate(
                (part[0].strip('"`[]').lower() for part in parts), "{}.{}".format
            )
        )
        # Replace a full match only if the token can be a table, and a prefix match only if it can be a column.
        if old_name in prefixes and is_table is not (
            parts[prefixes.index(old_name)].end() < len(token[0])
        ):
            segments += text[offset : token.start()], new_name
            offset = token.start() + parts[prefixes.index(old_name)].end()
    return len(segments) // 2, ("".join(segments) + text[offset:]).encode(
        "utf-8", "surrogateescape"
    )


def _classify_tokens(sql: str, database: str) -> Iterator[tuple[re.Match, bool | None]]:
    """Yield ``(token, is_table)`` pairs, with ``is_table`` set to True where a table name is expected.

    Elsewhere it is False if the database name is also used as an alias, and None (ambiguous) otherwise.
    """
    tokens = list(_TOKEN_PATTERN.finditer(sql))
    default_is_table = (
        False
        if any(token[0].strip('"`[]').lower() == database for token in tokens)
        else None
    )
    expects_table = False
    in_table_list = False
    in_query = True
    previous_word = ""
    scope_stack = []
    for token in tokens:
        yield token, expects_table or default_is_table
        word = token[0].lower()
        if word == "(":
            scope_stack.append((in_table_list, in_query))
            in_table_list = in_query = expects_table
        elif word == ")" and scope_stack:
            expects_table, in_table_list, in_query = False, *scope_stack.pop()
        elif (
            word in _KEYWORDS_BEFORE_TABLE and in_query and previous_word != "distinct"
        ):
            expects_table = in_table_list = True
        elif word in _TABLE_LIST_TERMINATORS:
            expects_table = False
            in_table_list = False
            in_query = in_query or word == "select"
        elif word not in _TABLE_MODIFIERS:
            expects_table = word == "," and in_table_list
        previous_word = word
