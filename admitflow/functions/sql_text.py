"""Fragments for writing reference SQL (DuckDB dialect) that states what an operator returns.

Used only to build reference queries that tests run against the same Parquet tables.
"""

from __future__ import annotations

from admitflow.functions.dates import MONTH_ABBREVIATIONS
from admitflow.functions.missing import MISSING_TEXTS


def quoted(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


MISSING_LIST = ", ".join(quoted(t) for t in MISSING_TEXTS)


def text_or_null(col: str) -> str:
    """The text cell, or NULL when it is a placeholder text."""
    return f"CASE WHEN {col} IN ({MISSING_LIST}) THEN NULL ELSE {col} END"


def is_nan(col: str) -> str:
    """NaN test written on the text form, which Parquet min/max statistics cannot fold away."""
    return f"(CAST({col} AS VARCHAR) IN ('nan', '-nan', 'NaN'))"


def number_or_null(col: str) -> str:
    return f"CASE WHEN {is_nan(col)} THEN NULL ELSE {col} END"


def is_missing_text(col: str) -> str:
    return f"({col} IS NULL OR {col} IN ({MISSING_LIST}))"


def parse_date(col: str) -> str:
    """The mixed-form date cell parsed as a date, NULL if it has no accepted form."""
    months = "|".join(MONTH_ABBREVIATIONS)
    return (
        f"CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({col}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') "
        f"THEN CAST(try_strptime({col}, '%m/%d/%Y') AS DATE) "
        f"WHEN regexp_full_match({col}, '[0-9]{{2}}-({months})-[0-9]{{2}}') "
        f"THEN CAST(try_strptime({col}, '%d-%b-%y') AS DATE) END"
    )
