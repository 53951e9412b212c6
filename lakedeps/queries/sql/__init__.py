"""DuckDB SQL reference implementations of the exact queries.

The statements favor clear correctness over speed, and the tests compare query results against them.
A file may select from any other file by name, and may use the ``$`` template expressions below.
"""

import re
from importlib.resources import files
from string import Template

_WHITESPACE_CHARS = r"\t-\r\x1C-\x20\x{85}\p{Z}"
_LINE_TERMINATORS = r"\n-\r\x1C-\x1E\x{85}\x{2028}\x{2029}"

# DuckDB's lower() does not special-case the dotted capital I or the final sigma. Usage: (text).$lower
_FINAL_SIGMA = r"'(\pL[.'':]*)Σ([.'':]*(?:[^\pL.'':]|$))', '\1ς\2'"
_LOWER = f"regexp_replace({_FINAL_SIGMA}, 'g').replace('İ', 'i' || chr(775)).lower()"
_WITHOUT_BLOCK_COMMENTS = r"regexp_replace(query, '(?s)/\*.*?\*/', '', 'g')"
_WITHOUT_COMMENTS = f"regexp_replace({_WITHOUT_BLOCK_COMMENTS}.{_LOWER}, '(--|#)[^{_LINE_TERMINATORS}]*', '', 'g')"

EXPRESSIONS = {
    "lower": _LOWER,
    "name": "replace(split_part(path, '/', -1), '.sql', '')",
    "full_name": f"(layer || '.' || replace(split_part(path, '/', -1), '.sql', '')).{_LOWER}",
    "clean_text": f"trim(regexp_replace({_WITHOUT_COMMENTS}, '[{_WHITESPACE_CHARS}]+', ' ', 'g'), ' ')",
    "tokens": f"coalesce(regexp_extract_all({_WITHOUT_COMMENTS}, '[^{_WHITESPACE_CHARS}();]+'), [])",
    "words": rf"regexp_extract_all({_WITHOUT_COMMENTS}, '[\p{{L}}\p{{Nd}}_]+')",
    "selects_all": """len(list_filter(tokens, lambda t, i:
        contains(t, '.*') OR (starts_with(t, '*') AND i > 1 AND tokens[i - 1] IN ('select', 'distinct')))) > 0""",
    "refs": "list_filter(tokens, lambda t, i: i > 1 AND tokens[i - 1] IN ('from', 'join') AND t <> 'select')",
    "lake_refs": r"list_sort(list_distinct(list_filter(refs, lambda r: regexp_matches(r, '(bronze|silver|gold)\.'))))",
    "written_name": """CASE WHEN list_has_any(tokens, ['create', 'insert', 'merge']) THEN translate(list_filter(
        tokens[list_position(list_transform(tokens, lambda t: t IN ('table', 'view', 'into', 'overwrite')), true) + 1:],
        lambda t: t NOT IN ('table', 'if', 'not', 'exists'))[1], '"`', '') END""",
    "gives_edge": r"""CASE WHEN layer = 'bronze' THEN len(string_split(ref, '.')) = 2
        ELSE regexp_matches(ref, '(bronze|silver|gold)\.') END""",
    "source": """CASE WHEN layer = 'bronze' THEN split_part(replace(ref, '"', ''), '.', 1) ELSE ref END""",
    "target": """CASE WHEN layer = 'bronze' THEN 'bronze.' || split_part(replace(ref, '"', ''), '.', 2)
        ELSE full_name END""",
}


def has_sql(name: str) -> bool:
    """Return whether a SQL file with this name exists."""
    return (files(__name__) / f"{name}.sql").is_file()


def render_sql(name: str) -> str:
    """Render a query as a self-contained SQL statement over views named after the snapshot's tables."""
    return expand_ctes(f"SELECT * FROM {name}")


def expand_ctes(statement: str, **replacements: str) -> str:
    """Prepend the SQL files that a statement references as CTEs, overriding them by name with ``replacements``."""
    ctes: dict[str, str] = {}

    def expand(sql: str) -> str:
        for name in re.findall(r"(?:FROM|JOIN) (\w+)", sql):
            if name not in ctes and (name in replacements or has_sql(name)):
                ctes[name] = expand(
                    replacements.get(name)
                    or (files(__name__) / f"{name}.sql").read_text("utf-8")
                )
        return Template(sql).safe_substitute(EXPRESSIONS)

    body = expand(statement)
    definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{sql})" for name, sql in ctes.items()
    )
    return f"WITH {definitions}\n{body}" if ctes else body
