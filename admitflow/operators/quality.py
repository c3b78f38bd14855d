"""Data-quality checks: orphan rows, referential-integrity counts, key checks and profiles.

Parent keys are never collected to the driver; membership is a distributed anti-join, salted when one
child key carries a large share of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitflow.functions.dates import DATE_FORMS, DEFAULT_CENTURY_PIVOT, date_form
from admitflow.functions.missing import is_missing, is_missing_text
from admitflow.operators.joins import salted_join

_KEY = "_ref_key"
_MATCHED = "_has_parent"
_ROWS = "_child_rows"


def _parent_keys(parents: DataFrame, parent_key: str) -> DataFrame:
    return parents.where(F.col(parent_key).isNotNull()).select(F.col(parent_key).alias(_KEY)).distinct()


def _child_with_key(children: DataFrame, child_key: str) -> DataFrame:
    """The child rows plus their reference as a key: null when missing in any form."""
    return children.withColumn(_KEY, F.when(~is_missing_text(F.col(child_key)), F.col(child_key)))


def orphan_rows(children: DataFrame, parents: DataFrame, child_key: str = "patient_id", parent_key: str = "patient_id") -> DataFrame:
    """Child rows whose reference is missing (null or placeholder text) or matches no parent key.

    Rows come back as stored, repeats included.
    """
    keyed = _child_with_key(children, child_key)
    return salted_join(keyed, _parent_keys(parents, parent_key), _KEY, "left_anti").drop(_KEY)


ORPHAN_ROWS_SQL = """
SELECT b.*
FROM billing_raw b
WHERE b.patient_id IS NULL
   OR b.patient_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                       '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
   OR NOT EXISTS (SELECT 1 FROM patients_raw p WHERE p.patient_id = b.patient_id)
"""


def foreign_key_check(children: DataFrame, parents: DataFrame, child_key: str = "patient_id", parent_key: str = "patient_id") -> DataFrame:
    """Child rows whose present reference matches no parent; a missing reference passes."""
    keyed = _child_with_key(children, child_key).where(F.col(_KEY).isNotNull())
    return salted_join(keyed, _parent_keys(parents, parent_key), _KEY, "left_anti").drop(_KEY)


FOREIGN_KEY_CHECK_SQL = """
SELECT b.*
FROM billing_raw b
WHERE b.patient_id IS NOT NULL
  AND b.patient_id NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                           '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
  AND NOT EXISTS (SELECT 1 FROM patients_raw p WHERE p.patient_id = b.patient_id)
"""


def _flag_orphans(children: DataFrame, parents: DataFrame, child_key: str, parent_key: str) -> DataFrame:
    keyed = _child_with_key(children, child_key).groupBy(_KEY).agg(F.count(F.lit(1)).alias(_ROWS))
    marked_parents = _parent_keys(parents, parent_key).withColumn(_MATCHED, F.lit(True))
    return keyed.join(marked_parents, _KEY, "left").select(
        _KEY, _ROWS, F.coalesce(F.col(_MATCHED), F.lit(False)).alias(_MATCHED)
    )


def integrity_report(
    children: DataFrame,
    parents: DataFrame,
    child_key: str = "patient_id",
    parent_key: str = "patient_id",
    approximate: bool = False,
    rsd: float = 0.01,
) -> DataFrame:
    """One row: child rows, orphan rows, and distinct orphan references (all missing ones count as one).

    Child rows are counted per reference before the join, so a reference with very many rows adds one. With
    ``approximate`` the distinct count comes from a HyperLogLog sketch of fixed size.
    """
    return integrity_counts(_flag_orphans(children, parents, child_key, parent_key), approximate, rsd)


def flag_orphans(children: DataFrame, parents: DataFrame, child_key: str = "patient_id", parent_key: str = "patient_id") -> DataFrame:
    """One row per distinct reference (null when missing): its number of child rows and whether it matched."""
    return _flag_orphans(children, parents, child_key, parent_key)


def orphan_keys(flagged: DataFrame) -> DataFrame:
    """The distinct references of orphan rows (null standing for every missing reference)."""
    return orphan_key_counts(flagged).select("patient_id")


def orphan_key_counts(flagged: DataFrame) -> DataFrame:
    """The distinct references of orphan rows with their number of rows, as (patient_id, bill_count)."""
    return flagged.where(~F.col(_MATCHED)).select(F.col(_KEY).alias("patient_id"), F.col(_ROWS).alias("bill_count"))


def integrity_counts(flagged: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """The three integrity counts from references marked by ``flag_orphans``, which lists each reference once."""
    orphan = ~F.col(_MATCHED)
    orphan_key = F.when(orphan, F.col(_KEY))
    distinct = F.approx_count_distinct(orphan_key, rsd) if approximate else F.count(orphan_key)
    any_missing = F.max(F.when(orphan & F.col(_KEY).isNull(), 1).otherwise(0))
    return flagged.agg(
        F.coalesce(F.sum(_ROWS), F.lit(0)).alias("total_billing_records"),
        F.coalesce(F.sum(F.when(orphan, F.col(_ROWS))), F.lit(0)).alias("records_without_valid_patient"),
        F.coalesce(distinct + any_missing, F.lit(0)).cast("long").alias("invalid_patient_ids_found"),
    )


INTEGRITY_REPORT_SQL = """
WITH marked AS (
    SELECT CASE WHEN b.patient_id IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan',
                    '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
                THEN NULL ELSE b.patient_id END AS k
    FROM billing_raw b
), flagged AS (
    SELECT k, (k IS NULL OR NOT EXISTS (SELECT 1 FROM patients_raw p WHERE p.patient_id = marked.k)) AS orphan
    FROM marked
)
SELECT count(*) AS total_billing_records,
       count(*) FILTER (WHERE orphan) AS records_without_valid_patient,
       count(DISTINCT CASE WHEN orphan THEN coalesce(k, chr(0)) END) AS invalid_patient_ids_found
FROM flagged
"""


def primary_key_check(df: DataFrame, key: str = "patient_id") -> DataFrame:
    """Key values carried by more than one row, plus the null key if any row has one, with row counts."""
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where((F.col("row_count") > 1) | F.col(key).isNull())
    )


PRIMARY_KEY_CHECK_SQL = """
SELECT patient_id, count(*) AS row_count
FROM patients_raw
GROUP BY patient_id
HAVING count(*) > 1 OR patient_id IS NULL
"""


def null_profile(df: DataFrame) -> DataFrame:
    """Per column, in table order: all rows and the missing cells (null, NaN or a placeholder text)."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(is_missing(df, c)).alias(f"_m{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    entries = [
        F.struct(F.lit(i).alias("position"), F.lit(c).alias("column_name"), F.col(f"_m{i}").alias("null_count"))
        for i, c in enumerate(df.columns)
    ]
    return (
        wide.select(F.col("_rows").alias("row_count"), F.inline(F.array(*entries)))
        .orderBy("position")
        .select("column_name", "row_count", "null_count")
    )


NULL_PROFILE_SQL = """
WITH tokens(t) AS (VALUES (''), ('#N/A'), ('#N/A N/A'), ('#NA'), ('-1.#IND'), ('-1.#QNAN'), ('-NaN'), ('-nan'),
    ('1.#IND'), ('1.#QNAN'), ('<NA>'), ('N/A'), ('NA'), ('NULL'), ('NaN'), ('None'), ('n/a'), ('nan'), ('null'))
SELECT column_name, row_count, null_count FROM (
    SELECT 0 AS pos, 'patient_id' AS column_name, count(*) AS row_count,
           count(*) FILTER (WHERE patient_id IS NULL OR patient_id IN (SELECT t FROM tokens)) AS null_count FROM patients_raw
    UNION ALL SELECT 1, 'name', count(*), count(*) FILTER (WHERE name IS NULL OR name IN (SELECT t FROM tokens)) FROM patients_raw
    UNION ALL SELECT 2, 'age', count(*), count(*) FILTER (WHERE age IS NULL OR CAST(age AS VARCHAR) IN ('nan', '-nan', 'NaN')) FROM patients_raw
    UNION ALL SELECT 3, 'gender', count(*), count(*) FILTER (WHERE gender IS NULL OR gender IN (SELECT t FROM tokens)) FROM patients_raw
    UNION ALL SELECT 4, 'diagnosis', count(*), count(*) FILTER (WHERE diagnosis IS NULL OR diagnosis IN (SELECT t FROM tokens)) FROM patients_raw
    UNION ALL SELECT 5, 'admission_date', count(*), count(*) FILTER (WHERE admission_date IS NULL OR admission_date IN (SELECT t FROM tokens)) FROM patients_raw
    UNION ALL SELECT 6, 'discharge_date', count(*), count(*) FILTER (WHERE discharge_date IS NULL OR discharge_date IN (SELECT t FROM tokens)) FROM patients_raw
    UNION ALL SELECT 7, 'ward', count(*), count(*) FILTER (WHERE ward IS NULL OR ward IN (SELECT t FROM tokens)) FROM patients_raw
) ORDER BY pos
"""

DATE_FORM_LABELS = ("missing", *DATE_FORMS, "unreadable")


def date_format_profile(df: DataFrame, date_columns: list[str], pivot: int = DEFAULT_CENTURY_PIVOT) -> DataFrame:
    """Cells per text form for each date column: every (column, form) pair, zero counts included.

    Each cell's form is computed once in a projection, then one aggregate counts every pair; no
    shuffle of the rows.
    """
    forms = df.select([date_form(F.col(c), pivot).alias(f"_f{ci}") for ci, c in enumerate(date_columns)])
    aggs, entries = [], []
    for ci, c in enumerate(date_columns):
        form = F.col(f"_f{ci}")
        for fi, label in enumerate(DATE_FORM_LABELS):
            alias = f"_c{ci}_{fi}"
            aggs.append(F.count_if(form == F.lit(label)).alias(alias))
            entries.append(F.struct(F.lit(c).alias("column_name"), F.lit(label).alias("form"), F.col(alias).alias("cell_count")))
    return forms.agg(*aggs).select(F.inline(F.array(*entries)))


def _form_sql(col: str) -> str:
    from admitflow.functions import sql_text as q

    months = "|".join(__import__("admitflow.functions.dates", fromlist=["MONTH_ABBREVIATIONS"]).MONTH_ABBREVIATIONS)
    return (
        f"CASE WHEN {q.is_missing_text(col)} THEN 'missing' "
        f"WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({col}, '%Y-%m-%d') IS NOT NULL THEN 'yyyy-MM-dd' "
        f"WHEN regexp_full_match({col}, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}') AND try_strptime({col}, '%m/%d/%Y') IS NOT NULL THEN 'MM/dd/yyyy' "
        f"WHEN regexp_full_match({col}, '[0-9]{{2}}-({months})-[0-9]{{2}}') AND try_strptime({col}, '%d-%b-%y') IS NOT NULL THEN 'dd-MMM-yy' "
        "ELSE 'unreadable' END"
    )


# Reference SQL (DuckDB): cells per text form of each date column, zero counts included.
DATE_FORMAT_PROFILE_SQL = f"""
WITH forms(form) AS (VALUES ('missing'), ('yyyy-MM-dd'), ('MM/dd/yyyy'), ('dd-MMM-yy'), ('unreadable')),
cols(column_name) AS (VALUES ('admission_date'), ('discharge_date')),
cells AS (
    SELECT 'admission_date' AS column_name, {_form_sql('admission_date')} AS form FROM patients_raw
    UNION ALL
    SELECT 'discharge_date' AS column_name, {_form_sql('discharge_date')} AS form FROM patients_raw
)
SELECT c.column_name, f.form, count(x.form) AS cell_count
FROM cols c CROSS JOIN forms f LEFT JOIN cells x ON x.column_name = c.column_name AND x.form = f.form
GROUP BY c.column_name, f.form
"""
