"""Extract leaf columns from Spark JSON schemas using per-row SQL expressions, without Python UDFs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The JSON parser limits nesting depth to 1,000. Each struct adds three levels, so objects at this depth are types.
_ENCODED_DEPTH = 901
_ENCODED_MARKER = "\ue000"

# Declaring a field's type as STRING makes the parser return nested types as raw JSON.
_TYPE_OBJECTS_SCHEMA = (
    "ARRAY<STRUCT<type: STRING, fields: ARRAY<STRUCT<name: STRING, type: STRING>>>>"
)

# This suffix makes up half of a typical schema, and stripping it is much cheaper than parsing it.
_DEFAULT_FIELD_SUFFIX = ',"nullable":true,"metadata":{}}'

# from_json tolerates truncated input and trailing content, so validate with json_array_length instead.
_IS_SINGLE_JSON_VALUE = "json_array_length(concat('[', text, ', 0]')) = 2"

_IS_UNEXPANDED = f"field.depth = 0 OR startswith(field.type, '{{') OR startswith(field.type, '{_ENCODED_MARKER}')"

# Hex-encode each value at _ENCODED_DEPTH as a marker-prefixed string, deferring its parsing until it is expanded.
_DEPTH_LIMITED_JSON = rf"""
    aggregate(
        regexp_extract_all(text, r'(?s)"(?:[^"\\]++|\\.)*+"|[^"{{}}\[\]]++|.', 0),
        named_struct('depth', 0, 'at', 1, 'cuts', array(1)),
        (seen, piece) -> named_struct(
            'depth', seen.depth + int(piece IN ('{{', '[')) - int(piece IN ('}}', ']')),
            'at', seen.at + length(piece),
            'cuts', CASE
                WHEN seen.depth = {_ENCODED_DEPTH - 1} AND piece IN ('{{', '[') THEN array_append(seen.cuts, seen.at)
                WHEN seen.depth = {_ENCODED_DEPTH} AND piece IN ('}}', ']') THEN array_append(seen.cuts, seen.at + 1)
                ELSE seen.cuts
            END),
        seen -> array_join(transform(
            transform(seen.cuts, (cut, i) -> substr(text, cut, nvl(get(seen.cuts, i + 1), seen.at) - cut)),
            (piece, i) -> IF(i % 2 = 0, piece, concat('"{_ENCODED_MARKER}', hex(piece), '"'))), ''))
"""

# The text as a single parseable JSON value, depth-limited if necessary; null if it is invalid.
_PARSEABLE_JSON = f"IF({_IS_SINGLE_JSON_VALUE}, text, transform(array({_DEPTH_LIMITED_JSON}), text -> IF({_IS_SINGLE_JSON_VALUE}, text, NULL))[0])"
_TYPE_TEXT = f"""IF(
    startswith(field.type, '{_ENCODED_MARKER}'),
    transform(array(string(unhex(substr(field.type, 2)))), text -> {_PARSEABLE_JSON})[0],
    field.type)"""

# Expand a field whose type is still raw JSON: a struct yields its child fields, any other type its type name.
# An incomplete definition yields null, which propagates to the whole array.
_EXPAND_FIELD = f"""
    flatten(transform(
        from_json(concat('[', {_TYPE_TEXT}, ']'), '{_TYPE_OBJECTS_SCHEMA}', map('allowSingleQuotes', 'false')),
        object -> CASE
            WHEN object.type = 'struct' THEN transform(object.fields, child -> named_struct(
                'name', IF(field.depth = 0, child.name, concat(field.name, '.', child.name)),
                'type', child.type,
                'depth', field.depth + 1))
            ELSE array(named_struct('name', field.name, 'type', object.type, 'depth', field.depth))
        END))
"""


def schema_leaves(column: str) -> Column:
    """Flatten a JSON schema into leaf fields as ``array<struct<name, type, depth>>``, or null if it is malformed.

    Structs are replaced by their leaf fields, named by their full dotted path. Every other type is a leaf,
    including arrays and maps. Each ``aggregate`` step expands one level of nesting, and the number of
    opening square brackets is an upper bound on the schema's depth.
    """
    return F.expr(f"""
        transform(array(replace(`{column}`, '{_DEFAULT_FIELD_SUFFIX}', '}}')), text ->
            aggregate(
                sequence(0, octet_length(text) - octet_length(replace(text, '['))),
                array(named_struct('name', '', 'type', {_PARSEABLE_JSON}, 'depth', 0)),
                (fields, level) -> IF(
                    exists(fields, field -> {_IS_UNEXPANDED}),
                    flatten(transform(fields, field -> IF({_IS_UNEXPANDED}, {_EXPAND_FIELD}, array(field)))),
                    fields),
                fields -> CASE
                    WHEN forall(fields, field -> field.depth > 0 AND field.name IS NOT NULL AND field.type IS NOT NULL)
                    THEN fields
                END))[0]
    """)


def top_level_names(column: str) -> Column:
    """Return a JSON schema's lowercase top-level field names in order, or null if it is malformed."""
    fields = (
        f"from_json({_PARSEABLE_JSON}, 'fields ARRAY<STRUCT<name: STRING>>').fields"
    )
    names = f"transform(array_compact({fields}.name), name -> lower(name))"
    return F.expr(
        f"transform(array(replace(`{column}`, '{_DEFAULT_FIELD_SUFFIX}', '}}')), text -> {names})[0]"
    )
