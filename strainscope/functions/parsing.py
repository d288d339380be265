"""Scalar parsing rules for raw answer strings, as native Column expressions.

Raw answers arrive as JSON strings. These functions decide what counts as a number
and as a valid answer time, so that every job (and the DuckDB checks beside them)
applies the same rules. None of them is a Python UDF; all stay inside codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An answer is numeric when, after trimming spaces, it is a plain ASCII decimal
# literal: optional sign, digits with an optional point, optional exponent.
NUMERIC_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
EPOCH_PATTERN = r"^[0-9]+\z"
# First instant that is no longer a valid answer time (2100-01-01T00:00:00Z).
EPOCH_LIMIT = 4102444800
# File-name parts removed to obtain a student id, in removal order.
MODALITY_PREFIXES = ("Stress_", "Activity_", "Sleep_")
FILE_SUFFIX = ".json"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_numeric(c) -> Column:
    """String answer -> double; anything that is not a decimal literal -> NULL.

    NaN, infinity, empty text, type suffixes ('2d'), words and non-ASCII digits are
    missing; values that overflow to infinity are missing as well.
    """
    s = F.trim(_col(c))
    v = s.try_cast("double")
    # kept short: Java doesn't compile the code of a projection with many long rules
    return F.when((F.abs(v) < F.lit(float("inf"))) & s.rlike(NUMERIC_PATTERN), v)


def epoch_to_timestamp(c) -> Column:
    """Epoch-second string -> UTC timestamp; invalid input -> NULL.

    Valid means ASCII digits once spaces are trimmed, and below 2100-01-01. Leading
    zeros are allowed; signs, fractions, exponents and hex are not.
    """
    s = F.trim(_col(c))
    seconds = s.try_cast("bigint")
    return F.when((seconds < F.lit(EPOCH_LIMIT)) & s.rlike(EPOCH_PATTERN), F.timestamp_seconds(seconds))


def strip_file_name(c, prefixes=MODALITY_PREFIXES) -> Column:
    """Remove every literal occurrence of the given prefixes and of '.json'."""
    out = _col(c)
    for p in prefixes:
        out = F.replace(out, F.lit(p), F.lit(""))
    return F.replace(out, F.lit(FILE_SUFFIX), F.lit(""))


def student_id_from_file(c) -> Column:
    """'Stress_u00.json' -> 'u00' (any of the three modality prefixes)."""
    return strip_file_name(c, MODALITY_PREFIXES)


def null_aware_sum(a, b) -> Column:
    """a + b, ignoring a missing addend; NULL only when both are missing."""
    a, b = _col(a), _col(b)
    return F.coalesce(a + b, a, b)


def iso_week(ts) -> Column:
    """ISO week number (no year) of a timestamp."""
    return F.weekofyear(_col(ts))


def week_start(ts) -> Column:
    """Monday (UTC) that starts the timestamp's ISO week; orders across year ends."""
    return F.to_date(F.date_trunc("week", _col(ts)))


# DuckDB forms of the same rules, for the SQL checks that sit beside each query.
SQL_NUMERIC = (
    "CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
    "AND isfinite(TRY_CAST(trim({c}) AS DOUBLE)) THEN TRY_CAST(trim({c}) AS DOUBLE) END"
)
SQL_EPOCH = (
    "CASE WHEN regexp_full_match(trim({c}), '[0-9]+') "
    "AND length(ltrim(trim({c}), '0')) <= 10 "
    "AND coalesce(TRY_CAST(nullif(ltrim(trim({c}), '0'), '') AS BIGINT), 0) < 4102444800 "
    "THEN make_timestamp(coalesce(TRY_CAST(nullif(ltrim(trim({c}), '0'), '') AS BIGINT), 0) * 1000000) END"
)
SQL_STUDENT_ID = (
    "replace(replace(replace(replace({c}, 'Stress_', ''), 'Activity_', ''), 'Sleep_', ''), '.json', '')"
)


def sql_numeric(c: str) -> str:
    """DuckDB form of coerce_numeric for a column name."""
    return SQL_NUMERIC.format(c=c)


def sql_epoch(c: str) -> str:
    """DuckDB form of epoch_to_timestamp for a column name."""
    return SQL_EPOCH.format(c=c)


def sql_student_id(c: str) -> str:
    """DuckDB form of student_id_from_file for a column name."""
    return SQL_STUDENT_ID.format(c=c)
