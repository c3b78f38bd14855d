"""Shards of limited size by extendible hashing.

A directory is indexed by the leading bits of a hash. A bucket that exceeds the size limit is split on
its next bit, and only that one, until every bucket fits. The sizes behind the directory are summed by
Spark per hash prefix; a bucket's depth is the number of its prefixes that are too large.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitflow.llm.common import stage
from admitflow.llm.ordering import with_places

STEP = 12  # further bits looked at when a bucket is still too large


def _prefix(bits: int | Column) -> Column:
    """The first ``bits`` bits of the hash as a string of 0 and 1."""
    return F.substring(F.lpad(F.bin("hash"), 64, "0"), F.lit(1), bits if isinstance(bits, Column) else F.lit(bits))


def directory(rows: DataFrame, limit: int) -> DataFrame:
    """The buckets (``shard``, the bits that lead to it) for rows of ``hash`` and ``size``, by ``cell``.

    A cell is a longer prefix; each has one row with its length in ``bits``.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    bits = min(62, max(1, ceil(log2(max(1, total / limit))) + 4))
    base, left, found = 0, rows.select("hash", "size"), None
    while True:
        cells = stage(left.groupBy(_prefix(bits).alias("cell")).agg(F.sum("size").alias("size")), "shard-cells")
        nodes = cells.select("size", F.explode(F.sequence(F.lit(base), F.lit(bits))).alias("depth"), "cell")
        heavy = nodes.groupBy(F.substring("cell", F.lit(1), F.col("depth")).alias("node")).agg(F.sum("size").alias("size"))
        heavy = heavy.where(F.col("size") > limit).select("node", F.lit(1).alias("heavy"))
        paths = nodes.select("cell", F.substring("cell", F.lit(1), F.col("depth")).alias("node")).join(heavy, "node", "left")
        depths = stage(paths.groupBy("cell").agg((F.count("heavy") + base).cast("int").alias("depth")), "shard-depths")
        split = depths.where(F.col("depth") > bits)
        last = bits >= 63 or split.isEmpty()
        done = depths if last else depths.where(F.col("depth") <= bits)
        done = done.select("cell", F.lit(bits).alias("bits"), F.substring("cell", F.lit(1), F.col("depth")).alias("shard"))
        found = done if found is None else found.unionByName(done)
        if last:
            return found
        left = stage(left.join(split.select("cell"), _prefix(bits) == F.col("cell"), "left_semi"), "shard-rows")
        base, bits = bits + 1, min(63, bits + STEP)


def shard_documents(
    docs: DataFrame, limit: int = 64 << 20, size: Column | None = None, id_col: str = "doc_id"
) -> DataFrame:
    """All rows as ``doc`` (a struct of their columns) with ``size`` and ``shard``.

    ``size`` is each row's size in bytes (of ``text`` if not given); no shard exceeds ``limit``. A row
    larger than that has a shard of its own, named ``own-`` and its hash; all others are named ``b`` and the
    leading bits of their hashes. The hash comes from the id alone, so a document's shard does not depend on how
    the table is split. Only an id that stands in more than one row also takes a number for each row, so any
    number of them can be split. Null texts have size 0; an empty table gives an empty result.
    """
    size = F.coalesce((F.octet_length("text") if size is None else size).cast("long"), F.lit(0))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), size.alias("size"), F.xxhash64(id_col).alias("hash"))
    rows = stage(rows, "shard-documents")
    repeated = stage(rows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash"), "shard-repeated-ids")
    if not repeated.isEmpty():
        again = with_places(rows.join(repeated, "hash", "left_semi"), [F.col("size")], "hash")
        again = again.select("doc", "size", F.xxhash64("hash", "place").alias("hash"))
        rows = stage(rows.join(repeated, "hash", "left_anti").select("doc", "size", "hash").unionByName(again), "shard-documents")
    fits = F.col("size") <= limit
    cells = stage(directory(rows.where(fits), limit), "shard-directory")
    placed = None
    for bits in sorted(r["bits"] for r in cells.select("bits").distinct().collect()):
        part = rows.where(fits).withColumn("cell", _prefix(bits)).join(cells.where(F.col("bits") == bits).drop("bits"), "cell")
        part = part.select("doc", "size", F.concat(F.lit("b"), "shard").alias("shard"))
        placed = part if placed is None else placed.unionByName(part)
    alone = rows.where(~fits).select("doc", "size", F.concat(F.lit("own-"), F.lower(F.hex("hash"))).alias("shard"))
    return alone if placed is None else placed.unionByName(alone)


def write_shards(docs: DataFrame, path: str, limit: int = 64 << 20, id_col: str = "doc_id") -> None:
    """Write every shard as one Parquet file in a folder of its own under ``path``, which must not exist yet.

    A column named ``shard`` in ``docs`` gives way to the new one.
    """
    placed = shard_documents(docs.drop("shard"), limit, id_col=id_col).select("doc.*", "shard")
    placed.repartition("shard").write.partitionBy("shard").parquet(path)
