"""CSV field splitting and typed-field checks as built-in column expressions.

A line is split into fields with one regular expression and higher-order functions, so
parsing runs inside the JVM with whole-stage code generation and no Python worker.

Rules: fields are separated by commas; a field is either unquoted text without commas
or quotes, or a double-quoted text in which a doubled quote stands for one quote. An
empty unquoted field is NULL; a quoted empty field is the empty string. A line whose
quoting does not follow these rules has no valid split (NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive, so that a long quoted field is matched without recursion.
_FIELD = r'("(?:[^"]++|"")*+"|[^,"]*+),'

# A timestamp with an optional trailing zone, which is ignored (not applied).
TIMESTAMP_PATTERN = r"^(\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(?:\.\d+)?)\s*(?:UTC|GMT|Z|[+-]\d{2}(?::?\d{2})?)?$"
INTEGER_PATTERN = r"^[+-]?\d+$"
DECIMAL_PATTERN = r"^[+-]?(?:\d+\.?\d*|\.\d+)$"
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$"


def split_fields(line: Column) -> Column:
    """``array<struct<text string, quoted boolean>>`` of the line's fields, NULL if malformed."""
    tokens = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD), 1)
    fields = F.transform(
        tokens,
        lambda t: F.struct(
            F.when(t.startswith('"'), F.regexp_replace(F.substring(t, 2, F.length(t) - 2), '""', '"'))
            .when(t == "", F.lit(None).cast("string"))
            .otherwise(t)
            .alias("text"),
            t.startswith('"').alias("quoted"),
        ),
    )
    # The split is valid only if its tokens rebuild the whole line.
    well_formed = F.array_join(tokens, ",") == line
    return F.when(well_formed, fields)


def field_text(fields: Column, i: int) -> Column:
    """Text of the 1-based field ``i``."""
    return F.try_element_at(fields, F.lit(i)).getField("text")


def _typed_ok(text: Column, check: Column) -> Column:
    """NULL is valid; a quoted empty string is not a typed value."""
    return text.isNull() | ((text != "") & F.coalesce(check, F.lit(False)))


def timestamp_ntz_value(text: Column) -> Column:
    """The zone-less timestamp; a zone suffix is dropped, fractions are kept."""
    stamp = F.regexp_replace(F.regexp_extract(text, TIMESTAMP_PATTERN, 1), "T", " ")
    return F.when(F.length(stamp) > 0, stamp.try_cast("timestamp_ntz"))


def valid_timestamp(text: Column) -> Column:
    return _typed_ok(text, timestamp_ntz_value(text).isNotNull())


def long_value(text: Column) -> Column:
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("long"))


def valid_long(text: Column) -> Column:
    return _typed_ok(text, long_value(text).isNotNull())


def money_value(text: Column, precision: int = 10, scale: int = 2) -> Column:
    """The value rounded half away from zero to ``scale`` places; NULL if it does not fit."""
    raw = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("decimal(38,18)"))
    rounded = F.round(raw, scale)
    limit = F.lit(10 ** (precision - scale))
    return F.when(F.abs(rounded) < limit, rounded.cast(f"decimal({precision},{scale})"))


def valid_money(text: Column, precision: int = 10, scale: int = 2) -> Column:
    return _typed_ok(text, money_value(text, precision, scale).isNotNull())


def valid_text(text: Column, max_chars: int) -> Column:
    return text.isNull() | (F.length(text) <= max_chars)


def valid_uuid(text: Column) -> Column:
    return _typed_ok(text, text.rlike(UUID_PATTERN))
