"""Mixing sources to target weights with a proportionately fair (Pfair) schedule.

Every source is cut into blocks of about equal size. With a target share ``w``, block ``i`` may not start
before slot ``floor(i / w)`` and must be done by slot ``ceil((i + 1) / w)``. Giving each slot to the
released block with the earliest deadline keeps every source within one block of its share after any
number of slots, for as long as it lasts. Shares are kept as exact fractions, so no rounding adds up. The
schedule is worked out in one go by one task, which handles a few numbers per block and no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from heapq import heapify, heappop, heappush
from itertools import islice
from math import lcm

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from admitflow.llm.common import stage


def fair_slots(weights: dict[str, float], blocks: dict[str, int] | None = None) -> Iterator[tuple[str, int, int]]:
    """Source, block and slot of every block in the order of slots; without ``blocks`` the sources never end.

    All weights must be above 0.
    """
    exact = {name: Fraction(w) for name, w in weights.items()}
    scale = lcm(*[w.denominator for w in exact.values()])
    parts = {name: int(w * scale) for name, w in exact.items()}
    total = sum(parts.values())
    # A source's next block waits for its release, then for its turn by deadline.
    waiting = [(0, name, 0) for name in parts if blocks is None or blocks[name] > 0]
    heapify(waiting)
    ready: list[tuple[int, str, int]] = []
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, name, i = heappop(waiting)
            heappush(ready, (-(-(i + 1) * total // parts[name]), name, i))
        _, name, i = heappop(ready)
        yield name, i, slot
        slot += 1
        if blocks is None or i + 1 < blocks[name]:
            heappush(waiting, ((i + 1) * total // parts[name], name, i + 1))


def fair_period(weights: dict[str, float], period: int) -> dict[str, list[int]]:
    """Each source's slots among the first ``period`` ones."""
    slots: dict[str, list[int]] = {name: [] for name in weights}
    for name, _, slot in islice(fair_slots(weights), period):
        slots[name].append(slot)
    return slots


def mix_sources(
    docs: DataFrame, weights: dict[str, float] | None = None, size: Column | None = None, block: int = 1 << 18,
    period: int = 1000, id_col: str = "doc_id", source_col: str = "source",
) -> DataFrame:
    """All rows in mixed order, as ``doc`` (a struct of their columns) with ``source_block`` and ``slot``.

    ``size`` is each row's size (the bytes of ``text`` if not given), ``block`` the size of a block. A
    row belongs to the block in which it starts. Without ``weights``, a source's target is the square root
    of its size. A source without a weight, the missing source included, gets one slot in ``period`` (one in
    ten times the number of sources, if that is more).
    Within a source, rows come in the order of a hash of their ids. Once a source is used up its slots
    stay empty and the others go on in proportion: no row is dropped or repeated. Null texts have size 0;
    an empty table gives an empty result. The number of sources must suit a table on the driver.
    """
    size = F.coalesce((F.octet_length("text") if size is None else size).cast("long"), F.lit(0))
    name = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    order = F.xxhash64(F.col(id_col), size)
    rows = docs.select(F.struct(*docs.columns).alias("doc"), name.alias("name"), size.alias("size"), order.alias("order"))
    sizes = {r["name"]: r["size"] for r in rows.groupBy("name").agg(F.sum("size").alias("size")).collect()}
    if weights is None:
        targets = {name: max(1, n) ** 0.5 for name, n in sizes.items()}
    else:
        given = {name: Fraction(weights.get(name[1:] if name else None, 0)) for name in sizes}
        without = sum(w <= 0 for w in given.values())
        least = sum(w for w in given.values() if w > 0) / Fraction(max(period, 10 * len(sizes)) - without) if sizes else 0
        targets = {name: w if w > 0 else least or 1 for name, w in given.items()}
    blocks = {name: n // block + 1 for name, n in sizes.items()}

    def schedule(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = fair_slots(targets, blocks)
        while some := list(islice(slots, 10000)):
            yield pa.RecordBatch.from_pydict(dict(zip(("name", "source_block", "slot"), zip(*some, strict=True), strict=True)))

    turns = docs.sparkSession.range(0, 1, 1, 1).mapInArrow(schedule, "name string, source_block long, slot long")

    # A source's running size in two steps, so that a large source is summed by many tasks.
    parts = max(1, sum(sizes.values()) // (16 * block))
    part = F.shiftright(F.shiftrightunsigned("order", 32) * parts, 32)
    rows = rows.withColumn("part", part)
    before = W.partitionBy("name").orderBy("part").rowsBetween(W.unboundedPreceding, -1)
    totals = stage(rows.groupBy("name", "part").agg(F.sum("size").alias("total")), "source-parts")
    starts = totals.select("name", "part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("start"))
    within = W.partitionBy("name", "part").orderBy("order", "size").rowsBetween(W.unboundedPreceding, -1)
    placed = rows.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0))).join(starts, ["name", "part"])
    placed = placed.withColumn("at", F.col("start") + F.col("ahead")).withColumn("source_block", F.floor(F.col("at") / block))

    mixed = placed.join(stage(turns, "source-slots"), ["name", "source_block"])
    return mixed.orderBy("slot", "at", "order").select("doc", "source_block", "slot")
