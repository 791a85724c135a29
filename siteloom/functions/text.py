"""Column expressions for strings. Whitespace means the five ASCII whitespace characters that browsers recognize."""

from pyspark.sql import Column
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\f\r"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def trim_space(text: Column) -> Column:
    """Strip leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def normalize_whitespace(text: Column) -> Column:
    """Trim ``text`` and collapse each run of whitespace to a single space, preserving non-breaking spaces."""
    return F.trim(F.regexp_replace(text, f"[{WHITE_SPACE}]+", " "))


def split_tokens(text: Column) -> Column:
    """Split a class attribute on whitespace, preserving order and duplicates. Return an empty array for null input."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(f"[^{WHITE_SPACE}]+"), 0)


def has_token(text: Column, token: str) -> Column:
    """Check whether ``token`` is one of the whitespace-separated tokens in ``text``; false for null input."""
    return null_to_empty(text).contains(token) & F.array_contains(
        split_tokens(text), token
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, _UPPER_CASE, _UPPER_CASE.lower())


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def is_empty(text: Column) -> Column:
    """Check whether ``text`` is null or empty."""
    return null_to_empty(text) == ""


def empty_to_null(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.when(text != "", text)


def join_text(*parts: Column | str) -> Column:
    """Concatenate columns and literal strings; null if any part is null."""
    return F.concat(
        *[
            F.lit(part) if isinstance(part, str) else part.cast("string")
            for part in parts
        ]
    )


def replace_text(text: Column, search: str, replacement: str = "") -> Column:
    """Replace the literal ``search`` from left to right; replaced text is not searched again."""
    return F.replace(text, F.lit(search), F.lit(replacement))


def count_occurrences(text: Column, search: str) -> Column:
    """Count non-overlapping occurrences of ``search``, as matched by ``replace_text``; 0 for null input."""
    if not search:
        raise ValueError("The text to search for must not be empty")
    removed_bytes = F.octet_length(text) - F.octet_length(replace_text(text, search))
    return F.coalesce((removed_bytes / len(search.encode())).cast("int"), F.lit(0))
