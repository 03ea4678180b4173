"""Column expressions for tokenisation, serving keys and other text processing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    base64,
    col,
    expr,
    lit,
    lower,
    regexp_extract_all,
    replace,
    sha2,
    struct,
    to_json,
    unhex,
)

# A single Han character, or a maximal run of other letters and numbers.
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"


def tokens(text: Column | str) -> Column:
    """Lower-case and tokenise the text, preserving order and duplicates."""
    return regexp_extract_all(lower(text), lit(TOKEN_PATTERN), 0)


def distinct_tokens(text: Column | str) -> Column:
    """Return the distinct tokens in order of first occurrence."""
    return array_distinct(tokens(text))


def terms(text: Column | str) -> Column:
    """Normalise text to space-separated tokens so that variants of the same text match."""
    return array_join(tokens(text), " ")


def has_tokens(text: str) -> Column:
    """Check whether the named column contains a token. Much cheaper than tokenising it."""
    return col(text).rlike(TOKEN_PATTERN)


def is_usable_text(text: str) -> Column:
    """Check that the named column is neither empty nor a stringified ``null``."""
    return expr(rf"{text} NOT RLIKE r'(?i)\A(null)?\z'")


def parse_item_id(id_col: str) -> Column:
    """Parse a string column as a catalogue item ID, returning null unless it is all digits."""
    return expr(
        rf"if({id_col} RLIKE r'\A[0-9]+\z', try_cast({id_col} AS bigint), NULL)"
    )


def row_key(text: Column | str) -> Column:
    """Encode text as a serving key: padded Base64 of its UTF-8 bytes, without Spark's line breaks."""
    return replace(base64(text), lit("\r\n"))


def digest(*columns: Column | str) -> Column:
    """Hash the columns into a 32-byte key that can be shuffled instead of wide rows."""
    return unhex(sha2(to_json(struct(*columns)), 256))
