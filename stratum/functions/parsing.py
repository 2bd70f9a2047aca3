"""Column expressions that turn feed text into typed values.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation. Two families exist:

* bronze typing keeps the feed as received: a field becomes a number only when
  its whole text is one, otherwise null (no trimming, no repair);
* silver parsing repairs the common defects (padding, currency symbols,
  decimal commas, percent signs, a 'T' between date and time).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-text patterns of the bronze typing rules.
INT_TEXT = r"^[+-]?[0-9]+\z"
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)\z"
# Repairable texts. One pattern decides on the landed text, so that a cell is searched once.
PADDED_DECIMAL_TEXT = r"^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+) *\z"
PERCENT_TEXT = r"^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)%? *\z"
MONEY_TEXT = r"^ *[$]?[+-]?([0-9]+([.,][0-9]*)?|[.,][0-9]+) *\z"
QUANTITY_TEXT = r"^ *[+-]?[0-9]+([.]0)? *\z"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DAY_FIRST_DATE_TEXT = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"
ISO_TS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strict_int(col: Column | str) -> Column:
    """Int when the text is an optional sign and digits within int range, else null."""
    c = _c(col)
    return F.when(c.rlike(INT_TEXT), c.try_cast("int"))


def strict_float(col: Column | str) -> Column:
    """32-bit float when the whole text is a decimal number, else null."""
    c = _c(col)
    return F.when(c.rlike(DECIMAL_TEXT), c.try_cast("float"))


def declared(col: Column | str, data_type: str) -> Column:
    """Apply a declared bronze type to a landed text (or already numeric) column."""
    if data_type == "string":
        return _c(col).cast("string")
    if data_type == "int":
        return strict_int(_c(col).cast("string"))
    if data_type == "float":
        return strict_float(_c(col).cast("string"))
    return _c(col).try_cast(data_type)


def iso_date(col: Column | str) -> Column:
    """Date from 'yyyy-MM-dd' text; null unless it is a real calendar day."""
    c = _c(col)
    return F.when(c.rlike(ISO_DATE_TEXT), c.try_cast("date"))


def day_first_date(col: Column | str) -> Column:
    """Date from 'dd-MM-yyyy' text; null unless it is a real calendar day."""
    c = _c(col)
    return F.when(c.rlike(DAY_FIRST_DATE_TEXT), F.try_to_date(c, "dd-MM-yyyy"))


def order_timestamp(col: Column | str) -> Column:
    """Zone-free timestamp from 'yyyy-MM-dd HH:mm:ss', with a space or a 'T'.

    Zone-free, so no session time zone (or daylight-saving gap) can shift it;
    impossible dates and times give null.
    """
    c = _c(col)
    return F.when(c.rlike(ISO_TS_TEXT), c.try_cast("timestamp_ntz"))


def quantity(col: Column | str) -> Column:
    """Int from trimmed digits, optionally ending '.0'; anything else null."""
    c = _c(col)
    return F.when(c.rlike(QUANTITY_TEXT), F.substring_index(F.trim(c), ".", 1).try_cast("int"))


def money(col: Column | str) -> Column:
    """decimal(18,2) from trimmed text without a leading '$'; a decimal comma is a point."""
    c = _c(col)
    return F.when(c.rlike(MONEY_TEXT), F.translate(c, ",$ ", ".").try_cast("decimal(18,2)"))


def percent(col: Column | str) -> Column:
    """decimal(5,2) from text without a trailing '%'; null text means 0."""
    c = _c(col)
    return F.when(c.isNull(), F.lit(0).cast("decimal(5,2)")).when(
        c.rlike(PERCENT_TEXT), F.translate(c, "% ", "").try_cast("decimal(5,2)"))


def number(col: Column | str, decimal_comma: bool = False) -> Column:
    """Double from trimmed text that is a decimal number, else null."""
    t = F.trim(_c(col))
    if decimal_comma:
        t = F.regexp_replace(t, ",", ".")
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def weight_grams(col: Column | str) -> Column:
    """Grams from '350g', '350 g', '350' or kilograms '0.35kg'; anything else null."""
    t = F.lower(F.trim(_c(col)))
    num = F.regexp_extract(t, r"^([0-9]+([.][0-9]+)?) *(g|kg)?\z", 1)
    unit = F.regexp_extract(t, r"^([0-9]+([.][0-9]+)?) *(g|kg)?\z", 3)
    value = F.when(num != "", num.try_cast("double"))
    return F.when(unit == "kg", value * 1000).otherwise(value)


def decimal_amount(col: Column | str) -> Column:
    """decimal(18,2) from trimmed text that is a decimal number; null stays null."""
    c = _c(col)
    return F.when(c.rlike(PADDED_DECIMAL_TEXT), F.trim(c).try_cast("decimal(18,2)"))
