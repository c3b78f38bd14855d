"""Small filesystem checks through Hadoop's FileSystem, so they work for any cluster storage scheme."""

from __future__ import annotations

from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def require_paths(spark: SparkSession, paths: dict[str, str]) -> None:
    """Raise FileNotFoundError naming every missing input, before any work or write starts."""
    missing = [f"{name}: {path}" for name, path in paths.items() if not path_exists(spark, path)]
    if missing:
        raise FileNotFoundError("missing input(s): " + "; ".join(missing))
