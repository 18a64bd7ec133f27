"""Text rules: report-file fields, null tokens, counts, and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from surgeline.config import NULL_TOKENS

BYTE_ORDER_MARK = "﻿"

# One CSV field after its comma (the line gets a leading comma): a quoted field
# (doubled quotes inside; an unclosed quote runs to the end of the line) or
# plain text. Possessive quantifiers keep the regex engine from backtracking.
_FIELD = r',("(?:[^"]++|"")*+"?|[^,]*+)'


def drop_bom(line: Column) -> Column:
    return F.regexp_replace(line, "^" + BYTE_ORDER_MARK, "")


def csv_fields(line: Column) -> Column:
    """The raw fields of one CSV line, quotes still in place, as an array."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)


def unquote(field: Column) -> Column:
    """Field text with enclosing quotes removed and doubled quotes made single."""
    quoted = field.startswith('"')
    inner = F.regexp_replace(field, r'^"|"$', "")
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def unclosed_quote(field: Column) -> Column:
    """True when a quoted field has no closing quote."""
    body = F.regexp_replace(field, r'^"', "")
    closed = F.regexp_replace(body, '""', "").endswith('"')
    return field.startswith('"') & ~closed


def null_token(value: Column) -> Column:
    """Report-file value with the no-value tokens turned into null."""
    return F.when(~value.isin(list(NULL_TOKENS)), value)


def count_value(text: Column) -> Column:
    """Whole number written as '7' or '7.0'; null for null tokens or anything else."""
    cleaned = null_token(text)
    return F.when(
        cleaned.rlike(r"^[+-]?[0-9]+(\.0*)?$"),
        F.regexp_extract(cleaned, r"^([+-]?[0-9]+)", 1).try_cast("bigint"),
    )


def degrees(text: Column) -> Column:
    """A coordinate written as a decimal number; null for anything else."""
    return F.when(text.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double"))


def bad_count(text: Column) -> Column:
    """True for a count field that is neither a null token nor a whole number that fits a BIGINT."""
    return null_token(text).isNotNull() & count_value(text).isNull()


def integer_text(value: Column) -> Column:
    return value.cast("string")


def double_text(value: Column, keep_point: bool = True) -> Column:
    """Shortest decimal text of a double that reads back exactly.

    ``keep_point`` keeps a trailing '.0' on whole values ('2.0'); otherwise
    whole values print as integers ('2'). Scientific notation is expanded.
    """
    plain = value.cast("string")
    expanded = F.regexp_replace(
        F.regexp_replace(value.try_cast("decimal(38,18)").cast("string"), "0+$", ""), r"\.$", ".0"
    )
    text = F.when(plain.contains("E"), expanded).otherwise(plain)
    if not keep_point:
        text = F.regexp_replace(text, r"\.0$", "")
    return text
