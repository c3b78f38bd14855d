"""Order statistics that stay distributed: global positions, exact quantiles, the n lowest hashes.

Spark's exact ``percentile`` merges every distinct value of a column into one task, and a window with
no partition key sorts a whole table in one task. Both break when a column has billions of values.
Here the rows are range-partitioned on the sort key, each partition computes a running total of its
own rows, and a table with one row per partition (so its size is the partition count, not the data)
turns those local totals into global positions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from admitflow.session import checkpoint_root, shuffle_partitions

# So many values may be brought to the driver to read off the wanted ones.
FEW_VALUES = 100_000

_PART = "_range_part"
_LOCAL = "_local_cum"
_OFFSET = "_part_offset"


def with_running_weight(
    df: DataFrame,
    order_cols: list[str],
    weight_col: str | None = None,
    out_col: str = "cum_weight",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the total weight of all rows up to and including this one in ``order_cols`` order.

    With no weight column each row weighs 1, so ``out_col`` is the row's 1-based global position.
    ``order_cols`` should identify rows uniquely for a deterministic result. The range-partitioned
    intermediate is written once to the checkpoint folder (eagerly), which also cuts its lineage.
    """
    n_parts = partitions or shuffle_partitions(df.sparkSession)
    weight = F.col(weight_col) if weight_col else F.lit(1).cast("long")
    ordering = [F.col(c).asc_nulls_first() for c in order_cols]
    local = (
        df.repartitionByRange(n_parts, *ordering)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(
            _LOCAL,
            F.sum(weight).over(
                Window.partitionBy(_PART).orderBy(*ordering).rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
    )
    # A partition id is only meaningful for the exchange that produced it: a second evaluation may be
    # re-planned or coalesced differently. Checkpointing to the shared folder fixes ids and running
    # totals once, so the partition totals and the rows below read the same numbers, even after an
    # executor is lost.
    checkpoint_root(df.sparkSession)
    local = local.checkpoint(eager=True)
    # One row per range partition: its weight, and the weight of all partitions before it.
    part_totals = local.groupBy(_PART).agg(F.max(_LOCAL).alias("_part_weight"))
    offsets = part_totals.select(
        _PART,
        F.coalesce(
            F.sum("_part_weight").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias(_OFFSET),
    )
    return (
        local.join(F.broadcast(offsets), _PART)
        .withColumn(out_col, (F.col(_OFFSET) + F.col(_LOCAL)).cast("long"))
        .drop(_PART, _LOCAL, _OFFSET)
    )


def _long_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value) pairs of the non-missing numeric cells, as doubles."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    )
    long = df.select(pairs.alias("kv")).select("kv.column_name", "kv.value")
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def _lerp(a: float, b: float, t: float) -> float:
    """Linear interpolation written as numpy does it, for identical rounding."""
    diff = b - a
    return b - diff * (1 - t) if t >= 0.5 else a + diff * t


# Size of the sketch that brackets each wanted position, and how many values all brackets together
# may hold before they are read off. One task merges the sketches of all others, so they are kept small.
BRACKET_ACCURACY = 4000
FEW_VALUES = 100_000
_GRID = 1000


def _sketched(value: Column, probes: Column, accuracy: int) -> Column:
    """Values near the given relative ranks, misplaced by at most about 3 / ``accuracy``; null without values."""
    sketch = F.kll_sketch_agg_double(value, accuracy)
    return F.when(F.count(value) > 0, F.kll_sketch_get_quantile_double(sketch, probes))


def _wanted_ranks(p: float, n: int) -> tuple[int, int, float]:
    pos = float(p) * float(n - 1)
    lo = math.floor(pos)
    return lo, math.ceil(pos), pos - lo


def _merged_intervals(brackets: list[tuple[float, float]]) -> list[tuple[float, float]]:
    merged: list[list[float]] = []
    for lo, hi in sorted(brackets):
        if merged and lo <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], hi)
        else:
            merged.append([lo, hi])
    return [(a, b) for a, b in merged]


def _segment(value, intervals: list[tuple[float, float]]):
    """Segment of a value: 2k for the gap below interval k (2m above all), 2k+1 inside interval k."""
    expr = F.lit(2 * len(intervals))
    for k in range(len(intervals) - 1, -1, -1):
        a, b = intervals[k]
        expr = F.when(value < F.lit(a), F.lit(2 * k)).when(value <= F.lit(b), F.lit(2 * k + 1)).otherwise(expr)
    return expr


def _narrowed(
    df: DataFrame, brackets: dict[tuple[str, float], tuple[float, float]], counts: dict[str, int], accuracy: int
) -> tuple[dict[tuple[str, float], tuple[float, float]], float]:
    """Smaller brackets around the same positions, and the most values that stand strictly inside them.

    One pass with fixed-size state: per bracket the exact number of values up to its low end and inside
    it, and a sketch of those inside. Copies of an end are never inside, so a frequent value cannot stall it.
    """
    aggs, every = [], F.array(*[F.lit(i / _GRID) for i in range(_GRID + 1)])
    for k, ((c, _), (low, high)) in enumerate(brackets.items()):
        value = F.col(c).cast("double")
        inside = (value > low) & (value < high)
        grid = _sketched(F.when(inside, value), every, accuracy)
        aggs += [F.count_if(value <= low).alias(f"upto{k}"), F.count_if(inside).alias(f"inside{k}"), grid.alias(f"grid{k}")]
    row = df.agg(*aggs).first()
    found, left = {}, 0.0
    margin = 1 + math.ceil(3 * _GRID / accuracy)
    for k, ((c, p), (low, high)) in enumerate(brackets.items()):
        first, last, _ = _wanted_ranks(p, counts[c])
        inside, grid = row[f"inside{k}"], row[f"grid{k}"]
        first, last = first - row[f"upto{k}"], last - row[f"upto{k}"]
        if last < 0:
            high = low
        elif first >= inside:
            low = high
        else:
            below = math.floor(first / inside * _GRID) - margin
            above = math.ceil((last + 1) / inside * _GRID) + margin
            low, high = grid[below] if below >= 0 else low, grid[above] if above <= _GRID else high
        found[c, p] = (low, high)
        left += inside * ((2 * margin + 3) / _GRID + 6 / accuracy)
    return found, left


def _bracketed_quantiles(
    df: DataFrame, columns: list[str], probabilities: list[float], counts: dict[str, int],
    brackets: dict[tuple[str, float], tuple[float, float]],
) -> dict[str, list[float | None]] | None:
    """Resolve each wanted position exactly inside its bracket; None if a bracket missed it.

    One pass labels every value with its segment (a gap between brackets, or inside one) and counts
    per (column, segment, value-if-inside): gaps collapse to one row each, and only the distinct values
    inside brackets are kept, so the collected result is bounded by the bracket sizes.
    """
    intervals = {
        c: _merged_intervals([brackets[c, p] for p in probabilities])
        for c in columns
    }
    long = _long_values(df, columns)
    segment = F.lit(None).cast("int")
    for c in columns:
        segment = F.when(F.col("column_name") == F.lit(c), _segment(F.col("value"), intervals[c])).otherwise(segment)
    labelled = long.select("column_name", segment.alias("seg"), "value").select(
        "column_name", "seg", F.when(F.col("seg") % 2 == 1, F.col("value")).alias("value")
    )
    rows = labelled.groupBy("column_name", "seg", "value").agg(F.count(F.lit(1)).alias("w")).collect()
    by_column: dict[str, list] = {c: [] for c in columns}
    for row in rows:
        by_column[row["column_name"]].append((row["seg"], row["value"], row["w"]))
    result = {}
    for c in columns:
        located, pos = [], 0
        for seg, value, w in sorted(by_column[c], key=lambda t: (t[0], t[1] if t[1] is not None else 0.0)):
            if seg % 2 == 1:
                located.append((pos, pos + w, value))
            pos += w

        def value_at(rank: int) -> float | None:
            for first, end, value in located:
                if first <= rank < end:
                    return value
            return None

        out = []
        for p in probabilities:
            r_lo, r_hi, frac = _wanted_ranks(p, counts[c])
            lo_v, hi_v = value_at(r_lo), value_at(r_hi)
            if lo_v is None or hi_v is None:
                return None
            out.append(_lerp(lo_v, hi_v, frac))
        result[c] = out
    return result


def exact_quantiles(
    df: DataFrame,
    columns: list[str],
    probabilities: list[float],
    accuracy: int = BRACKET_ACCURACY,
    few: int = FEW_VALUES,
    margin: float = 2.0,
) -> dict[str, list[float | None]]:
    """Exact, linearly interpolated quantiles of each column at sorted position p * (n - 1).

    Null and NaN are left out; a column without values gives None. The first pass counts each column's
    values and brackets every wanted position with a quantile sketch, which misplaces a rank by at most about
    3 n / ``accuracy``. Further passes narrow the brackets a hundredfold each until at most ``few``
    values can be inside all of them together; the last pass counts those and reads the positions off.
    A position outside its bracket is looked for again with a wider ``margin``.
    """
    if not columns:
        return {}
    eps = 3 * margin / accuracy
    probes = F.array(*[F.lit(q) for p in probabilities for q in (max(0.0, p - eps), min(1.0, p + eps))])
    aggs = []
    for c in columns:
        value = F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
        aggs += [F.count(value).alias(f"n_{c}"), _sketched(value, probes, accuracy).alias(f"s_{c}")]
    row = df.agg(*aggs).first()
    counts = {c: int(row[f"n_{c}"]) for c in columns}
    filled = [c for c in columns if counts[c]]
    brackets = {(c, p): tuple(row[f"s_{c}"][2 * j : 2 * j + 2]) for c in filled for j, p in enumerate(probabilities)}
    inside = sum(counts[c] * (2 * eps + 6 / accuracy) for c, _ in brackets)
    while inside > few:
        brackets, inside = _narrowed(df, brackets, counts, accuracy)
    found = _bracketed_quantiles(df, filled, probabilities, counts, brackets) if filled else {}
    if found is None:
        return exact_quantiles(df, columns, probabilities, accuracy, few, 10 * margin)
    return {c: found.get(c, [None] * len(probabilities)) for c in columns}


def approx_quantiles(
    df: DataFrame, columns: list[str], probabilities: list[float], accuracy: int = 10000
) -> dict[str, list[float | None]]:
    """Quantiles from Spark's mergeable sketch: each is an actual value whose rank is within n/accuracy.

    One pass over the data with fixed-size state per column, whatever the data size.
    """
    if not columns:
        return {}
    aggs = [
        F.percentile_approx(
            F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")), list(probabilities), accuracy
        ).alias(c)
        for c in columns
    ]
    row = df.agg(*aggs).first()
    return {c: (list(row[c]) if row[c] is not None else [None] * len(probabilities)) for c in columns}


def lowest_values(df: DataFrame, value: Column, places: list[int]) -> list[int | None]:
    """For each place n (from 1 on) the n-th lowest of the 64-bit whole numbers ``value``; null values are left out.

    Found by counting: numbers are counted by their leading bits, and only those that share them with a wanted
    one are looked at again, so nothing is sorted or shuffled but counts. None for a place that does not exist.
    """
    found: dict[int, int] = {}
    # Each open place: the leading bits known so far, and its place among the numbers that have them.
    open_places = [(n, None, n) for n in places if n > 0]
    rows, bits = df.select(value.alias("v")).where("v IS NOT NULL"), 64
    while open_places:
        bits -= 16
        near = rows if bits == 48 else rows.where(F.shiftright("v", bits + 16).isin(*{lead for _, lead, _ in open_places}))
        counts = near.groupBy(F.shiftright("v", bits).alias("lead")).count().orderBy("lead").collect()
        narrowed = []
        for n, lead, left in open_places:
            for row in counts:
                if lead is not None and row["lead"] >> 16 != lead:
                    continue
                if left <= row["count"]:
                    narrowed.append((n, row["lead"], left, row["count"]))
                    break
                left -= row["count"]
        if bits == 0:
            found |= {n: lead for n, lead, _, _ in narrowed}
            break
        if sum(count for *_, count in narrowed) <= FEW_VALUES:
            leads = {lead for _, lead, _, _ in narrowed}
            values = sorted(r["v"] for r in rows.where(F.shiftright("v", bits).isin(*leads)).collect()) if leads else []
            for n, lead, left, _ in narrowed:
                found[n] = [v for v in values if v >> bits == lead][left - 1]
            break
        open_places = [(n, lead, left) for n, lead, left, _ in narrowed]
    return [found.get(n) for n in places]
