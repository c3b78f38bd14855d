"""Mixed-format date text: parsing, classifying and rendering.

A date cell is accepted only if its whole, untrimmed text has one of three forms. Two-digit years use
a century pivot: years at or above the pivot belong to the 1900s, the rest to the 2000s.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from admitflow.functions.missing import is_missing_text

# The three accepted text forms, as Spark datetime patterns.
ISO_FORM = "yyyy-MM-dd"
US_FORM = "MM/dd/yyyy"
SHORT_FORM = "dd-MMM-yy"
DATE_FORMS = (ISO_FORM, US_FORM, SHORT_FORM)

# English month abbreviations accepted by the dd-MMM-yy form.
MONTH_ABBREVIATIONS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

DEFAULT_CENTURY_PIVOT = 69

_ISO_SHAPE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_US_SHAPE = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
_SHORT_SHAPE = r"\A[0-9]{2}-(" + "|".join(MONTH_ABBREVIATIONS) + r")-[0-9]{2}\z"


def _try_to_date(c: Column, pattern: str) -> Column:
    return F.call_function("try_to_date", c, F.lit(pattern))


def parse_iso(c: Column) -> Column:
    return F.when(c.rlike(_ISO_SHAPE), _try_to_date(c, ISO_FORM))


def parse_us(c: Column) -> Column:
    return F.when(c.rlike(_US_SHAPE), _try_to_date(c, US_FORM))


def parse_short(c: Column, pivot: int = DEFAULT_CENTURY_PIVOT) -> Column:
    """dd-MMM-yy with the century chosen by the pivot rather than Spark's fixed 2000-2099 window."""
    yy = F.substring(c, 8, 2)
    century = F.when(yy.cast("int") >= F.lit(pivot), F.lit("19")).otherwise(F.lit("20"))
    four_digit = F.concat(F.substring(c, 1, 7), century, yy)
    return F.when(c.rlike(_SHORT_SHAPE), _try_to_date(four_digit, "dd-MMM-yyyy"))


def parse_mixed_date(c: Column, pivot: int = DEFAULT_CENTURY_PIVOT) -> Column:
    """The date written in any accepted form; null for missing, junk, padded or impossible dates."""
    return F.coalesce(parse_iso(c), parse_us(c), parse_short(c, pivot))


def date_form(c: Column, pivot: int = DEFAULT_CENTURY_PIVOT) -> Column:
    """Which form a cell is written in: 'missing', one of DATE_FORMS, or 'unreadable'."""
    return (
        F.when(is_missing_text(c), F.lit("missing"))
        .when(parse_iso(c).isNotNull(), F.lit(ISO_FORM))
        .when(parse_us(c).isNotNull(), F.lit(US_FORM))
        .when(parse_short(c, pivot).isNotNull(), F.lit(SHORT_FORM))
        .otherwise(F.lit("unreadable"))
    )


def render_date(d: Column, form_index: Column) -> Column:
    """Render a date in the form picked by form_index (0, 1 or 2), in English regardless of locale."""
    month = F.element_at(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.month(d))
    short = F.concat(F.lpad(F.dayofmonth(d).cast("string"), 2, "0"), F.lit("-"), month, F.lit("-"),
                     F.lpad((F.year(d) % 100).cast("string"), 2, "0"))
    return (
        F.when(d.isNull(), F.lit(None).cast("string"))
        .when(form_index == 0, F.date_format(d, ISO_FORM))
        .when(form_index == 1, F.date_format(d, US_FORM))
        .otherwise(short)
    )
