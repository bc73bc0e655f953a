"""Column expressions over delivered text: CSV fields, numbers, dates, runs.

All of them stay inside the JVM (regular expressions and built-ins), so they
run in whole-stage code generation and never ship rows to Python.
"""

from __future__ import annotations

import pkgutil

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "﻿"


def strip_cr(text: Column) -> Column:
    """Drop one trailing carriage return."""
    return F.regexp_replace(text, "\r$", "")


def strip_bom(text: Column) -> Column:
    """Drop a leading UTF-8 byte-order mark."""
    return F.regexp_replace(text, "^" + BOM, "")


def _field_pattern(sep: str) -> str:
    s = "\\" + sep if sep in ".^$|?*+()[]{}\\" else sep
    # A field is either a quoted run ("..." with doubled inner quotes) that
    # ends at the separator or the end of the line, or any unquoted run.
    return (f'{s}("[^"]*+(?:""[^"]*+)*+"(?={s}|$)|[^{s}]*+)')


def raw_fields(line: Column, sep: str = ";") -> Column:
    """Split a delimited line into its raw fields (quotes still on).

    Quoted fields may hold the separator; a line with k unquoted separators
    gives k + 1 fields, empty ones included.
    """
    return F.regexp_extract_all(F.concat(F.lit(sep), line), F.lit(_field_pattern(sep)), 1)


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes of a quoted field and undouble inner quotes."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, 2, 2147483647), '"$', "")
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def field_value(field: Column) -> Column:
    """Cell value of a raw field: unquoted text, NULL for an empty unquoted field."""
    return F.when(field == "", F.lit(None).cast("string")).otherwise(unquote(field))


def csv_fields(line: Column, sep: str = ";") -> Column:
    """Cell values of a delimited line as an array (NULL for empty cells)."""
    return F.transform(raw_fields(line, sep), field_value)


def header_names(line: Column, sep: str = ";") -> Column:
    """Column names of a header line: BOM and CR removed, unquoted, trimmed."""
    clean = strip_cr(strip_bom(line))
    return F.transform(raw_fields(clean, sep), lambda f: F.trim(unquote(f)))


PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"


def is_plain_decimal(text: Column) -> Column:
    """True for '-'-optional digits with an optional '.' fraction."""
    return text.rlike(PLAIN_DECIMAL)


def parse_plain_decimal(text: Column) -> Column:
    """Parse a plain decimal number to double; anything else is NULL."""
    return F.when(is_plain_decimal(text), text.cast("double"))


def parse_ymd(text: Column) -> Column:
    """Parse year-month-day text with one- or two-digit month and day.

    White space around the value is ignored; other forms (``dd.MM.yyyy``),
    impossible dates, the text ``Null`` and NULL give NULL.
    """
    t = F.trim(text)
    return F.when(t.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(t, "yyyy-M-d"))


def is_iso_date(text: Column) -> Column:
    """True when the text is a valid calendar date written exactly yyyy-MM-dd."""
    return text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(text, "yyyy-MM-dd").isNotNull()


def encode_runs(text: Column) -> Column:
    """Run-length code: each maximal run of one character becomes length + character.

    ``aaabb`` gives ``3a2b`` and a final run of one is kept (``aab`` gives
    ``2a1b``). Runs are found by a back-referencing regular expression in the
    JVM; ``(?s)`` makes line breaks ordinary characters.
    """
    runs = F.regexp_extract_all(text, F.lit(r"(?s)(.)\1*+"), 0)
    coded = F.transform(runs, lambda r: F.concat(F.length(r).cast("string"), F.substring(r, 1, 1)))
    return F.array_join(coded, "")


def _read_sql(name: str) -> str:
    return pkgutil.get_data(__name__, name).decode("utf-8")


# Reference SQL (DuckDB dialect, member_lines as a view) for run-length codes of
# every member line: runs are found as gaps in per-character positions.
ENCODE_RUNS_SQL = _read_sql("encode_runs.sql")
