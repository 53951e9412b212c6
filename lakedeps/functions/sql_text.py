"""Keyword-based SQL scanner: strip comments, tokenize and extract table references.

The scanner uses no grammar, so it works on any dialect and on invalid SQL.
String literals, quotes and commas get no special handling, so ``FROM a, b`` yields the reference ``a,``.
Every pattern runs in time linear in the input length.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Words that follow FROM in EXTRACT(... FROM ...) and are not table names.
STOP_WORDS = ("to_date", "sysdate")

# Regex character class contents: Unicode line terminators, whitespace and token separators.
LINE_ENDS = r"\n\x0B\f\r\x1C\x1D\x1E\x85\u2028\u2029"
SPACES = r"\t\n\x0B\f\r\x1C\x1D\x1E\x1F \x85\p{Z}"
_SEPARATORS = "();" + SPACES

_TOKEN = f"[^{_SEPARATORS}]+"
_GAP = f"[{_SEPARATORS}]++"
_TOKEN_START = f"(?<![^{_SEPARATORS}])"
_TOKEN_END = f"(?![^{_SEPARATORS}])"

# Capture an unterminated comment along with the rest of the input to avoid rescanning for its terminator.
_BLOCK_COMMENT = r"(?s)/\*(?:.*?\*/|(?<=(/\*))(.*))"

# These patterns scan all SQL in the lake. Starting with a character class and verifying with a lookbehind
# lets the regex engine reject most positions in one step, which is three times as fast.
_LINE_COMMENT = f"[-#]-?(?<=--|#)[^{LINE_ENDS}]*"
_REFERENCE = f"[fj]...(?<={_TOKEN_START}(?:from|join))(?={_GAP}({_TOKEN}))"
_SELECT_STAR = rf"t(?={_GAP}\*)(?<={_TOKEN_START}(?:select|distinct))"

_WRITE_VERB = f"(?=[cim]){_TOKEN_START}(?:create|insert|merge){_TOKEN_END}"
_WRITTEN_NAME = f"{_TOKEN_START}(?:table|view|into|overwrite)(?:{_GAP}(?:table|if|not|exists){_TOKEN_END})*+{_GAP}({_TOKEN})"


def strip_comments(query: Column | str) -> Column:
    """Strip comments and lowercase the query. Block comments are removed first, with no space left in their place."""
    without_block_comments = F.regexp_replace(query, _BLOCK_COMMENT, "$1$2")
    return F.regexp_replace(F.lower(without_block_comments), _LINE_COMMENT, "")


def _tokenize(query: Column | str, separator: str) -> Column:
    return F.array_remove(
        F.split(strip_comments(F.coalesce(query, F.lit(""))), separator), ""
    )


def clean_text(query: Column | str) -> Column:
    """Normalize the query to one lowercase line with comments stripped and whitespace collapsed."""
    return F.trim(F.regexp_replace(strip_comments(query), f"[{SPACES}]+", " "))


def tokens(query: Column | str) -> Column:
    """Tokenize the query on whitespace, parentheses and semicolons. A null query yields an empty array."""
    return _tokenize(query, _GAP)


def token_fingerprint(query: Column | str) -> Column:
    """Hash the query's tokens, ignoring differences in comments, case and separators."""
    return F.sha2(F.array_join(tokens(query), " "), 256)


def references(query: Column | str) -> Column:
    """Extract the token after each ``from`` or ``join``, except ``select``, preserving order and duplicates."""
    text = strip_comments(F.coalesce(query, F.lit("")))
    return F.array_remove(F.regexp_extract_all(text, F.lit(_REFERENCE), 1), "select")


def is_lake_reference(ref: Column) -> Column:
    """Check whether a layer name followed by a dot occurs anywhere in the reference."""
    return ref.rlike(r"(?:bronze|silver|gold)\.")


def source_references(
    refs: Column | str, stop_words: Sequence[str] = STOP_WORDS
) -> Column:
    """Remove stop words from an array of references, preserving order and duplicates."""
    return reduce(
        F.array_remove, stop_words, F.col(refs) if isinstance(refs, str) else refs
    )


def lake_references(refs: Column | str) -> Column:
    """Return the distinct lake references in ``refs``, sorted in byte order."""
    return F.sort_array(F.filter(F.array_distinct(refs), is_lake_reference))


def written_name(query: Column | str) -> Column:
    """Return the unquoted target name of a CREATE, INSERT or MERGE, or null if there is none."""

    def extract_target(text: Column) -> Column:
        name = F.regexp_extract(text, _WRITTEN_NAME, 1)
        return F.when(
            text.rlike(_WRITE_VERB) & (name != ""), F.translate(name, '"`', "")
        )

    return F.get(F.transform(F.array(strip_comments(query)), extract_target), 0)


def distinct_words(query: Column | str) -> Column:
    """Return the distinct words (runs of letters, digits and underscores) outside comments."""
    return F.array_distinct(_tokenize(query, r"[^\p{L}\p{Nd}_]+"))


def selects_all(query: Column | str) -> Column:
    """Check whether the query contains ``select *``, ``distinct *`` or ``alias.*``."""
    text = strip_comments(query)
    return text.contains(".*") | text.rlike(_SELECT_STAR)
