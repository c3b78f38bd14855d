"""Near-duplicate documents by SimHash fingerprints and a generalised pigeonhole search.

If two 64-bit fingerprints differ in at most ``d`` bits and the bits are dealt to groups with thresholds
``t`` that satisfy sum(t + 1) = d + 1, then in at least one group they differ in at most that group's
threshold. Correlated bits share a group, and a small dynamic programme over the expected number of
candidates picks the groups and thresholds. Fingerprints that meet no other one in any group are done.
The rest are verified without forming pairs: two of them differ in at most ``d`` bits exactly when some
64-bit value lies within ``d / 2`` bits of both, so each is sent to all such values.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitflow.llm.common import filtered, membership_filter, row_key, stage
from admitflow.llm.components import connected_components
from admitflow.operators.joins import salted_join
from admitflow.session import shuffle_partitions

BITS = 64
HASH_SEED = 42


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """The SimHash of a text's word shingles: a bit is set where over half of their hashes have it."""
    words = text.lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words])
    joined = memoryview(b" ".join(words))
    width = min(shingle, len(words))
    starts = np.append(0, ends)[: len(words) - width + 1].tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros(BITS, np.int64)
    last = (ends[width - 1 :] - 1).tolist()
    for first in range(0, len(starts), 1 << 16):
        part = slice(first, first + (1 << 16))
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts[part], last[part], strict=True)], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * counts > len(starts)))


def fingerprints(docs: DataFrame, shingle: int, id_col: str, text_col: str) -> DataFrame:
    """Per row: ``id``, ``row`` (see ``row_key``) and ``print``, the fingerprint as a signed long."""
    texts = docs.select(
        F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row"), F.col(text_col).cast("string").alias("text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint((t.as_py() or "").encode(), shingle) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("row"), pa.array(found.view(np.int64))], ["id", "row", "print"]
            )

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, row long, print long")


def _flips(bits: list[int], most: int) -> np.ndarray:
    """Every mask that flips up to ``most`` of ``bits``."""
    return np.array(
        [sum(1 << b for b in chosen) for n in range(most + 1) for chosen in combinations(bits, n)], np.uint64
    )


def _bit_pairs(prints: DataFrame) -> np.ndarray:
    """How many fingerprints have both bits i and j set, for all i and j, and at [64, 64] how many there are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            x = batch.column("print").to_numpy(zero_copy_only=False).view(np.uint8).reshape(-1, 8)
            x = np.pad(np.unpackbits(x, axis=1, bitorder="little"), ((0, 0), (0, 1)), constant_values=1).astype(np.float32)
            total += x.T @ x
        yield pa.RecordBatch.from_pydict({"cell": np.arange(total.size), "n": total.ravel()})

    sums = prints.mapInArrow(run, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros((BITS + 1) ** 2)
    table[sums["cell"]] = sums["n"]
    return table.reshape(BITS + 1, BITS + 1)


def pigeonhole_plan(pairs: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Groups of bits with their thresholds that promise the fewest probes and candidates."""
    n = max(1.0, pairs[-1, -1])
    p = pairs[-1, :-1] / n
    differ = 2 * p * (1 - p)
    spread = np.sqrt(np.outer(p * (1 - p), p * (1 - p))) + 1e-9
    related = np.abs(pairs[:-1, :-1] / n - np.outer(p, p)) / spread
    best, plan = np.inf, []
    for groups in range(1, distance + 2):
        left, dealt = list(range(BITS)), []
        for g in range(groups):
            chosen = [left.pop(0)]
            while len(chosen) < -(-(BITS - sum(map(len, dealt))) // (groups - g)):
                nearest = max(left, key=lambda b: related[b, chosen].sum())
                left.remove(nearest)
                chosen.append(nearest)
            dealt.append(sorted(chosen))
        # cost[s]: the least for the groups so far with sum(t + 1) = s; a threshold of -1 leaves a group out.
        cost: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for chosen in dealt:
            near = np.zeros(distance + 1)
            near[0] = 1
            for q in differ[chosen]:
                near[1:], near[0] = near[1:] * (1 - q) + near[:-1] * q, near[0] * (1 - q)
            step = [0.0] + [n * len(_flips(chosen, t)) + n * n * near[: t + 1].sum() for t in range(distance + 1)]
            cost = {
                s: min((cost[s - t][0] + step[t], [*cost[s - t][1], t - 1]) for t in range(distance + 2) if s - t in cost)
                for s in range(distance + 2)
            }
        if cost[distance + 1][0] < best:
            best = cost[distance + 1][0]
            plan = [(chosen, t) for chosen, t in zip(dealt, cost[distance + 1][1], strict=True) if t >= 0]
    return plan


def _at_flips(prints: DataFrame, probes: list[tuple[int, np.ndarray]]) -> DataFrame:
    """One row per fingerprint and mask: ``key`` is a hash of the probe's number and the flipped, masked value."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("print").to_numpy(zero_copy_only=False).view(np.uint64)
            for k, (keep, flips) in enumerate(probes):
                keys = ((x[:, None] ^ flips) & np.uint64(keep)).ravel()
                yield pa.RecordBatch.from_pydict(
                    {"probe": np.full(len(keys), k, np.int32), "value": keys.view(np.int64), "print": np.repeat(x, len(flips)).view(np.int64)}
                )

    return prints.mapInArrow(run, "probe int, value long, print long").select(
        F.xxhash64("probe", "value").alias("key"), "value", "print"
    )


def linked_prints(prints: DataFrame, distance: int) -> DataFrame:
    """Edges (``a``, ``b``) that join all distinct fingerprints at most ``distance`` bits apart."""
    plan = pigeonhole_plan(_bit_pairs(prints), distance)
    probes = [(sum(1 << b for b in bits), _flips(bits, t)) for bits, t in plan]
    met = _at_flips(prints, probes).groupBy("key").count().where("count > 1")
    near = _at_flips(prints, probes).join(met, "key", "left_semi").select("print").distinct()
    # Every candidate becomes 65 rows or more, so even few of them are dealt to all tasks.
    candidates = stage(near, "simhash-candidates").repartition(shuffle_partitions(prints.sparkSession), "print")
    # At most 65 fingerprints lie within one bit of a value, so these groups stay small.
    around = _at_flips(candidates, [((1 << BITS) - 1, _flips(list(range(BITS)), distance // 2))])
    groups = around.groupBy("value").agg(F.collect_set("print").alias("prints")).where("size(prints) > 1")
    return groups.select(F.array_min("prints").alias("b"), F.explode("prints").alias("a")).where("a <> b").distinct()


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per row the id, ``row``, ``print`` and ``component_id``: the smallest id reachable over links.

    Texts are lower-cased (A-Z) and cut at ASCII white space. Fingerprints at most ``distance`` bits apart
    (an even number) are linked. A text without words, or a null one, has fingerprint zero and is linked
    like any other; repeated rows are linked; null ids are passed over when the smallest is taken; an
    empty table gives an empty result; other columns are not read.
    """
    if distance % 2:
        raise ValueError("distance must be even")
    rows = stage(fingerprints(docs, shingle, id_col, text_col), "simhash-prints")
    prints = rows.groupBy("print").agg(F.min("id").alias("lowest"))
    labels = connected_components(linked_prints(stage(prints.select("print"), "simhash-distinct"), distance))
    root = F.coalesce("b", "print")
    named = prints.join(labels.withColumnRenamed("a", "print"), "print", "left").select("print", "lowest", root.alias("root"))
    ids = named.groupBy("root").agg(F.min("lowest").alias("component_id"))
    groups = named.join(ids, "root").select("print", "root", "component_id")
    # Very many texts can share a fingerprint, as all empty ones do.
    return salted_join(rows, groups, "print").select(F.col("id").alias(id_col), "row", "print", "root", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the smallest id; columns stay as they are.

    Null texts and texts without words are one group, so one of them stays.
    """
    groups = stage(near_duplicate_groups(docs, shingle, distance, id_col, text_col), "simhash-groups")
    rank = F.struct(F.col(id_col).isNull(), F.col(id_col), F.col("row"))
    first = stage(groups.groupBy("root").agg(F.min(rank)["row"].alias("row")).select("row"), "simhash-first")
    # Only rows that may have to go are shuffled with their texts; all others are kept as they are read.
    repeated = groups.groupBy("row").count().where("count > 1").select("row")
    touched = membership_filter(groups.select("row").join(first, "row", "left_anti").unionByName(repeated), "row")
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), row_key(id_col, text_col).alias("row"))
    kept = filtered(keyed, "row", touched, True).join(first, "row", "left_semi")
    return (
        kept.dropDuplicates(["row"]).select("doc.*")
        .unionByName(filtered(keyed, "row", touched, False).select("doc.*"))
    )
