"""Text helpers: exact splits, number checks, URL decoding, query strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# \z and not $, which also matches before a final line break.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
UNSIGNED_PATTERN = r"^[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def fields(col: Column | str, sep: str) -> Column:
    """Split on a literal separator, keeping empty and trailing fields."""
    return F.split(F.col(col) if isinstance(col, str) else col, _regex_literal(sep), -1)


def _regex_literal(sep: str) -> str:
    special = set("\\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in sep)


def field(parts: Column, index: int) -> Column:
    """Zero-based field of a split, NULL when absent."""
    return F.get(parts, index)


def as_long(text: Column) -> Column:
    """Integer text as a long; anything else (decimals, blanks, overflow) is NULL."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def as_int(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def as_decimal_number(text: Column) -> Column:
    """Plain decimal text (digits with an optional fraction) as a double."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing white space (not only blanks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def is_blank(text: Column) -> Column:
    """NULL, empty or white space only."""
    return text.isNull() | (F.regexp_replace(text, r"\s", "") == "")


def integer_list(text: Column, sep: str = ",") -> Column:
    """Elements of a separated id list that are integers, trimmed of spaces."""
    parts = F.transform(fields(text, sep), lambda p: F.trim(p))
    ints = F.transform(F.filter(parts, lambda p: p.rlike(INTEGER_PATTERN)),
                       lambda p: p.try_cast("bigint"))
    return F.coalesce(F.filter(ints, lambda v: v.isNotNull()),
                      F.array().cast("array<bigint>"))


def lenient_url_decode(text: Column) -> Column:
    """URL-decode with '+' as space; a '%' not starting an escape stays literal."""
    escaped = F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    return F.try_url_decode(escaped)


def last_key_wins(spark) -> None:
    """Maps built from entries keep the last value of a repeated key
    (``spark.sql.mapKeyDedupPolicy``), as query strings require."""
    spark.conf.set("spark.sql.mapKeyDedupPolicy", "LAST_WIN")


def query_params(query: Column) -> Column:
    """Parse ``k=v&k=v`` into a map, in one linear pass per row.

    Pieces split at their first '='; pieces without '=' or with an empty value
    are dropped; keys and values are URL-decoded afterwards; the last value of a
    repeated key wins (the session must use ``last_key_wins``).
    """
    pairs = F.transform(F.split(query, "&", -1), lambda p: F.split(p, "=", 2))
    kept = F.filter(pairs, lambda kv: (F.size(kv) == 2) & (F.get(kv, 1) != ""))
    decoded = F.transform(kept, lambda kv: F.struct(
        lenient_url_decode(F.get(kv, 0)).alias("key"),
        lenient_url_decode(F.get(kv, 1)).alias("value")))
    return F.map_from_entries(F.filter(decoded, lambda e: e["key"].isNotNull()))
