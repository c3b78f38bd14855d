"""What counts as a missing cell.

Raw extracts arrive from header CSV files read without any missing-value mapping, so a blank can be a
real null, a floating-point NaN, or one of the usual placeholder texts below.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 19 texts read as missing: the default NA strings of common CSV readers.
MISSING_TEXTS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

UNKNOWN = "Unknown"


def is_missing_text(c: Column) -> Column:
    """True for null or a whole-cell placeholder text; never null itself."""
    return c.isNull() | c.isin(*MISSING_TEXTS)


def is_missing_number(c: Column) -> Column:
    """True for null or NaN; never null itself."""
    return c.isNull() | F.isnan(c)


def is_missing(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.StringType):
        return is_missing_text(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return is_missing_number(c)
    return c.isNull()


def nullify(df: DataFrame, name: str) -> Column:
    """The column with every missing form turned into a real null."""
    return F.when(~is_missing(df, name), F.col(name)).alias(name)


def normalize_missing(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn NaN and placeholder texts into null in the given (default: all) columns, one projection."""
    targets = set(columns if columns is not None else df.columns)
    return df.select([nullify(df, c) if c in targets else F.col(c) for c in df.columns])
