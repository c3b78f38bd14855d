"""Shared pieces: staged tables, row keys, Arrow text access and fixed-size membership filters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitflow.session import new_run_dir

# ASCII white space: the bytes that separate words.
WHITE_SPACE = " \t\n\x0b\f\r"
FILTER_WORDS = 1 << 20


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def stage(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back: cuts lineage, survives lost executors."""
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def row_key(id_col: str, text_col: str) -> Column:
    """A key equal only for rows with the same id and text, whose results are equal too."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def fraction_of(id_col: str, parts: int) -> Column:
    """The id's fold: CRC-32 of its decimal text, modulo ``parts`` (a missing id counts as empty text)."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % parts


def text_chunks(texts: pa.Array, limit: int = 1 << 18) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``limit`` bytes (one longer text is a run of its own).

    Yields the first row, the run's bytes, and the byte offset of each row's start plus the end.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def membership_filter(keys: DataFrame, key: str) -> np.ndarray:
    """A Bloom filter of a column of 64-bit hashes, 8 MB at any input size.

    It only spares moving texts: what passes is joined with the exact keys afterwards, so a fuller filter lets
    more texts through to that join, all of them at most, and changes no result.
    """
    word = F.shiftrightunsigned(F.col(key), 44).alias("word")
    one = F.lit(1).cast("long")
    bits = F.call_function("shiftleft", one, (F.col(key).bitwiseAND(63)).cast("int")).bitwiseOR(
        F.call_function("shiftleft", one, F.shiftrightunsigned(F.col(key), 6).bitwiseAND(63).cast("int"))
    )
    found = keys.groupBy(word).agg(F.bit_or(bits).alias("bits")).toArrow()
    table = np.zeros(FILTER_WORDS, np.uint64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return table


def may_contain(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which unsigned 64-bit ``keys`` may be in the filter; never false for one that is."""
    one = np.uint64(1)
    bits = (one << (keys & np.uint64(63))) | (one << ((keys >> np.uint64(6)) & np.uint64(63)))
    return (table[(keys >> np.uint64(44)).astype(np.int64)] & bits) == bits


def filtered(df: DataFrame, key: str, table: np.ndarray, wanted: bool) -> DataFrame:
    """The rows whose 64-bit hash ``key`` may be in the filter, or (``wanted`` false) those surely outside it."""
    shared = df.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key).to_numpy(zero_copy_only=False).view(np.uint64)
            yield batch.filter(pa.array(may_contain(shared.value, keys) == wanted))

    return df.mapInArrow(run, df.schema)
