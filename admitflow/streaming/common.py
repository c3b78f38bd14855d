"""Stream sources and exactly-once batch outputs shared by the streaming jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from admitflow.sources.files import path_exists

BATCH_COLUMN = "_batch"


def read_stream(
    spark: SparkSession, path: str, max_files_per_trigger: int | None = None, schema: T.StructType | None = None
) -> DataFrame:
    """Stream the Parquet files arriving in folder ``path``.

    A path naming one Parquet file streams that file from its folder (as the only file matching its
    name), so a single table file can be replayed as a stream. Without a declared ``schema`` it is
    read once from the files already there.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fs.getFileStatus(hadoop_path).isFile():
        return reader.option("pathGlobFilter", hadoop_path.getName()).parquet(str(hadoop_path.getParent()))
    return reader.parquet(path)


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Write one micro-batch to its own sub-folder; a replay of the batch overwrites it."""
    df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{BATCH_COLUMN}={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Every written batch of ``folder`` as one table (empty with ``schema`` if none was written)."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder)


@dataclass
class StreamRun:
    """Paths of one streaming job: its output folders and its checkpoint."""

    out_dir: str
    checkpoint: str

    def path(self, name: str) -> str:
        return f"{self.out_dir.rstrip('/')}/{name}"


def start(writer, every: str | None = None) -> StreamingQuery:
    """Start a configured stream writer.

    With ``every`` unset the query processes everything available and stops (the call waits, and
    raises the query's error if any). With ``every`` (for example "1 minute") it keeps running with
    that trigger interval and the running query is returned.
    """
    if every:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
