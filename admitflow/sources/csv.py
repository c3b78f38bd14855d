"""Header CSV in and out.

Reading takes a declared schema (no type inference pass over the data): every column is first read as
text, placeholder texts become null, then each column is cast to its declared type with ``try_cast``.
Writing keeps text exact (no trimming), renders null as an empty field and dates as yyyy-MM-dd, and
quotes a field only when it needs it, doubling embedded quotes. Spark's own CSV writer never quotes padded text,
so lines are put together here and written as plain text.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admitflow.functions.missing import is_missing_text

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "encoding": "UTF-8",
}


def csv_scan(spark: SparkSession, path: str, schema: T.StructType, multiline: bool = False) -> DataFrame:
    """Read header CSV files with ``schema``: placeholder texts become null, the rest keeps its text.

    Extracts hold one line per row, so files are read line by line and Spark splits large files over
    many tasks. ``multiline`` allows quoted fields with line breaks, at the price of one task per file.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])
    raw = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multiline).lower()).schema(as_text).csv(path)
    cols = []
    for f in schema.fields:
        text = F.when(~is_missing_text(F.col(f.name)), F.col(f.name))
        cols.append((text if isinstance(f.dataType, T.StringType) else text.try_cast(f.dataType)).alias(f.name))
    return raw.select(cols)


def _quoted(text: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))


def csv_lines(df: DataFrame) -> DataFrame:
    """Every row as one CSV line; the first row of each partition follows the header."""
    names = [name.replace('"', '""') for name in df.columns]
    header = ",".join(f'"{name}"' if re.search(r'[",\r\n]|^\s|\s$', name) else name for name in names)
    # A line must not be empty, or readers pass over it.
    null = '""' if len(names) == 1 else ""
    cells = []
    for name in df.columns:
        text = F.col(f"`{name}`").cast("string")
        needs_quotes = (text == "") | text.rlike(r'[",\r\n]|^\s|\s$')
        cells.append(F.when(text.isNull(), null).when(needs_quotes, _quoted(text)).otherwise(text))
    line = F.concat_ws(",", *cells)
    # The id's lower 33 bits count the rows of a partition.
    first = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1) == 0
    return df.select(F.when(first, F.concat(F.lit(f"{header}\n"), line)).otherwise(line).alias("line")).unionByName(
        df.sparkSession.range(0, 1, 1, 1).select(F.lit(header).alias("line"))
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write header CSV at ``path``, replacing what was there.

    Every part file starts with the header, and one holds nothing else, so an empty table has its header too.
    """
    csv_lines(df).write.mode("overwrite").option("lineSep", "\n").text(path)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read header CSV back with every column as text; empty fields come back as null."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return spark.read.options(**CSV_OPTIONS, multiLine="true", lineSep="\n").schema(schema).csv(path)


def csv_sink(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as header CSV, overwriting, and return the written files read back as text."""
    write_csv(df, path)
    return read_csv_text(df.sparkSession, path, df.columns)
