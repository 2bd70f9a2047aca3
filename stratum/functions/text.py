"""Text cleaning expressions shared by the silver jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_missing(col: Column | str) -> Column:
    """True when the value is null, empty or only white space (any Unicode white space)."""
    c = _c(col)
    return c.isNull() | c.rlike(r"(?U)^\s*$")


def blank_to_null(col: Column) -> Column:
    return F.when(col != "", col)


def clean_id(col: Column | str) -> Column:
    """Trimmed, upper-cased identifier; blank gives null."""
    trimmed = F.trim(_c(col))
    return F.when(trimmed != "", F.upper(trimmed))


def alnum_code(col: Column | str) -> Column:
    """Code with every character except ASCII letters and digits removed, upper-cased."""
    return blank_to_null(F.upper(F.regexp_replace(_c(col), "[^A-Za-z0-9]", "")))


def first_word_upper(col: Column | str) -> Column:
    """Upper-cased first word (up to the first space) of a trimmed name."""
    return F.upper(F.substring_index(F.trim(_c(col)), " ", 1))


def null_count(*cols: str) -> Column:
    """How many of the given columns are null in a row."""
    return sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0))
