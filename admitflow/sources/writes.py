"""Table writes that also report how many rows they wrote, without a second pass over the data."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from admitflow.sources.csv import write_csv


def write_counted(df: DataFrame, path: str, fmt: str = "parquet") -> int:
    """Write ``df`` at ``path`` (overwriting) and return its row count, observed during the write."""
    seen = Observation()
    observed = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    if fmt == "parquet":
        observed.write.mode("overwrite").parquet(path)
    elif fmt == "csv":
        write_csv(observed, path)
    else:
        raise ValueError(f"unsupported format: {fmt}")
    return int(seen.get["rows"])
