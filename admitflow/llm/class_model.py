"""A class-based bigram language model: words are clustered by exchange, then texts are scored.

P(word | previous) = P(class | previous class) * P(word | class).

Word counts cover the whole training part and stay a distributed table. The most frequent words are
clustered one by one, together with groups of all others that share an ending. What this needs is a square
table of counts between these units, whose size is a parameter and does not grow with the corpus. Then every
other training word gets the class that makes its own neighbours likeliest; the classes of the rarer words are kept in a distributed table with their counts. Only words never
seen in training are told by their ending.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitflow.llm.common import stage

END = ""  # closes every text; no word is empty
CHUNK = 4 << 20  # bytes of text or classes that a task works on at a time; a longer text is taken by itself
MOST_KEYS = 500_000  # counts that a task holds before it sends them
MOST_CELLS = 2_000_000  # neighbours of words that a task holds before it sends them


@dataclass
class Words:
    """The frequent words with their counts, ``END`` first, and the unit of every word."""

    words: pa.Array
    counts: np.ndarray
    own: int
    groups: int

    @property
    def units(self) -> int:
        return self.own + self.groups

    def find(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Position of each word among the frequent ones (-1: none) and its unit."""
        at = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy(zero_copy_only=False)
        unit = at.astype(np.int64)
        rest = np.flatnonzero((at < 0) | (at >= self.own))
        endings = pc.binary_slice(words.take(pa.array(rest)).cast(pa.binary()), -2, None).dictionary_encode()
        group = np.array([crc32(e) % self.groups for e in endings.dictionary.to_pylist()], np.int64)
        if len(rest):
            unit[rest] = self.own + group[endings.indices.to_numpy(zero_copy_only=False)]
        return at, unit


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The tokens of all texts in order, each text closed by ``END``, and each text's number of tokens."""
    texts = pc.binary_join_element_wise(pc.ascii_lower(pc.fill_null(texts, "")), "\x1e", " ")
    words = pc.ascii_split_whitespace(texts)
    flat = words.flatten()
    text_of = pc.list_parent_indices(words).to_numpy(zero_copy_only=False)
    last = np.ones(len(flat), bool)
    last[:-1] = text_of[1:] != text_of[:-1]
    flat = pc.if_else(pa.array(last), END, flat)
    kept = pc.or_(pa.array(last), pc.not_equal(flat, ""))
    return flat.filter(kept), np.bincount(text_of[kept.to_numpy(zero_copy_only=False)], minlength=len(texts))


def _chunks(batches: Iterator[pa.RecordBatch], column: str | None) -> Iterator[pa.RecordBatch]:
    """The batches, cut into runs of rows in which ``column`` takes about ``CHUNK`` bytes."""
    for batch in batches:
        if column is None:
            yield batch
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        first = 0
        while first < len(batch):
            last = max(first + 1, int(np.searchsorted(ends, (ends[first - 1] if first else 0) + CHUNK, "right")))
            yield batch.slice(first, last - first)
            first = last


def _per_chunk(rows: DataFrame, work: Callable[[pa.RecordBatch], dict], schema: str, column: str | None = "text") -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, column):
            yield pa.RecordBatch.from_pydict(work(chunk))

    return rows.mapInArrow(run, schema)


def _counted(rows: DataFrame, work: Callable[[pa.RecordBatch], dict], keys: dict[str, str], column: str = "text") -> DataFrame:
    """Rows of ``keys`` and ``n`` as ``work`` gives them; a task adds up equal keys before it sends them."""
    names = list(keys)

    def merged(held: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(held).group_by(names, use_threads=False).aggregate([("n", "sum")])
        return table.select([*names, "n_sum"]).rename_columns([*names, "n"]).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for chunk in _chunks(batches, column):
            held.append(pa.RecordBatch.from_pydict(work(chunk)))
            if sum(map(len, held)) > MOST_KEYS:
                held = merged(held)
                if sum(map(len, held)) > MOST_KEYS // 2:
                    yield from held
                    held = []
        if held:
            yield from merged(held)

    return rows.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind in keys.items()) + ", n long")


def count_words(texts: DataFrame) -> DataFrame:
    def work(batch: pa.RecordBatch) -> dict:
        found = pc.value_counts(_tokens(batch.column("text"))[0])
        return {"word": found.field("values"), "n": found.field("counts")}

    return _counted(texts, work, {"word": "string"}).groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(vocabulary: DataFrame, most: int, own: int, groups: int) -> Words:
    """``END`` and at most ``most`` words: all those whose count reaches the lowest level at which they fit."""
    level = F.floor(F.log2("n") * 16)
    sizes = vocabulary.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()
    total, cut = 0, None
    for size in sizes:
        total += size["count"]
        if total > most:
            break
        cut = size["level"]
    is_end = F.col("word") == END
    found = vocabulary.where(is_end | (level >= cut) if cut is not None else is_end)
    table = found.toArrow().sort_by([("n", "descending"), ("word", "ascending")])
    counts = dict(zip(table["word"].to_pylist(), table["n"].to_pylist(), strict=True))
    counts = {END: counts.get(END, 0)} | counts
    return Words(pa.array(counts, pa.string()), np.array(list(counts.values()), np.int64), max(1, min(own, len(counts))), groups)


def count_neighbours(texts: DataFrame, words: Words) -> np.ndarray:
    """How often unit i is followed by unit j; a text's first word follows ``END``."""
    n = words.units
    shared = texts.sparkSession.sparkContext.broadcast(words)

    def work(batch: pa.RecordBatch) -> dict:
        unit = shared.value.find(_tokens(batch.column("text"))[0])[1]
        pair, times = np.unique(np.append(0, unit[:-1])[: len(unit)] * n + unit, return_counts=True)
        return {"pair": pair, "n": times}

    found = _counted(texts, work, {"pair": "long"}).groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(n * n)
    table[found["pair"].to_numpy()] = found["n"].to_numpy()
    return table.reshape(n, n)


def exchange_classes(pairs: np.ndarray, classes: int, rounds: int = 8) -> np.ndarray:
    """Move one unit at a time to the class that raises the likelihood of the bigrams most, until none moves."""

    def f(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1))

    size = pairs.sum(0) + pairs.sum(1)
    order = np.argsort(-size, kind="stable")
    order = order[size[order] > 0]
    of = np.zeros(len(pairs), np.int64)
    of[order] = np.arange(len(order)) % classes
    member = np.zeros((len(pairs), classes))
    member[np.arange(len(pairs)), of] = 1
    table = member.T @ pairs @ member
    diagonal = np.arange(classes)
    for _ in range(rounds):
        moved = 0
        for w in order:
            now, itself = of[w], pairs[w, w]
            after = np.bincount(of, pairs[w], classes)
            before = np.bincount(of, pairs[:, w], classes)
            after[now] -= itself
            before[now] -= itself
            table[now] -= after
            table[:, now] -= before
            table[now, now] -= itself
            rows, columns = f(table + after) - f(table), f(table.T + before) - f(table.T)
            old = table[diagonal, diagonal]
            gain = rows.sum(1) + columns.sum(1) - rows[diagonal, diagonal] - columns[diagonal, diagonal]
            gain += f(old + after + before + itself) - f(old)
            for margin, more in ((table.sum(1) + before, after.sum() + itself), (table.sum(0) + after, before.sum() + itself)):
                gain -= f(margin + more) - f(margin)
            best = int(np.argmax(gain))
            best = best if gain[best] > gain[now] + 1e-6 else now
            table[best] += after
            table[:, best] += before
            table[best, best] += itself
            of[w] = best
            moved += best != now
        if not moved:
            break
    return of


def _transitions(table: np.ndarray, n: int) -> np.ndarray:
    """Log10 probability of each class after each class."""
    share = (table.sum(0) + 0.5) / (n + 0.5 * len(table))
    return np.log10((table + 5 * share) / (table.sum(1, keepdims=True) + 5))


def class_words(texts: DataFrame, words: Words, of: np.ndarray, table: np.ndarray) -> DataFrame:
    """The class that makes its neighbours likeliest, for every word without a unit of its own.

    Returns ``word`` and its count ``n`` for words that are not among the frequent ones, else their place ``at``.
    """
    classes = len(table)
    sizes = table.sum(0)
    follow = _transitions(table, sizes.sum())
    # Rows: the class before, then the class after. Classes without words take none.
    fit = np.vstack([follow - np.log10(np.maximum(sizes, 1)), follow.T])
    shared = texts.sparkSession.sparkContext.broadcast((words, of, fit, sizes > 0))
    small = np.min_scalar_type(classes * classes)

    def packed(held: list[tuple[pa.Array, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        """One row for each word, with its cells one after the other."""
        found = pa.concat_arrays([tokens for tokens, _, _ in held]).dictionary_encode()
        index = found.indices.to_numpy(zero_copy_only=False)
        places = np.empty(len(found.dictionary), np.int32)
        places[index] = np.concatenate([at for _, at, _ in held])
        cells = np.concatenate([cell for _, _, cell in held])[np.argsort(index, kind="stable")]
        edges = np.append(0, np.cumsum(np.bincount(index, minlength=len(places)))) * small.itemsize
        cells = pa.Array.from_buffers(pa.binary(), len(places), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(cells)])
        return pa.RecordBatch.from_pydict({"word": found.dictionary, "at": places, "cells": cells})

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A cell is the class before a word and the class after it."""
        words, of, _, _ = shared.value
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []
        for batch in _chunks(batches, "text"):
            tokens = _tokens(batch.column("text"))[0]
            at, unit = words.find(tokens)
            now = of[unit]
            rest = np.flatnonzero((at < 0) | (at >= words.own))
            # A text's end is not among them, so a next token is always there.
            cell = np.append(of[0], now[:-1])[rest] * classes + now[np.minimum(rest + 1, len(now) - 1)]
            held.append((tokens.take(pa.array(rest)), at[rest].astype(np.int32), cell.astype(small)))
            if sum(len(cell) for _, _, cell in held) > MOST_CELLS:
                yield packed(held)
                held = []
        if held:
            yield packed(held)

    def likeliest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come in the order of their words; the last word of a batch may go on in the next."""
        _, _, fit, used = shared.value

        def told(word: pa.Array, at: np.ndarray, before: np.ndarray, after: np.ndarray) -> pa.RecordBatch:
            best = np.where(used, before @ fit[:classes] + after @ fit[classes:], -np.inf).argmax(1)
            word = word.take(pa.array(np.arange(len(at)), mask=at >= 0))
            return pa.RecordBatch.from_pydict({"word": word, "at": at, "n": before.sum(1).astype(np.int64), "class": best})

        last = None
        for batch in batches:
            if not len(batch):
                continue
            word, at, cells = batch.column("word"), batch.column("at").to_numpy(zero_copy_only=False), batch.column("cells")
            heads = np.append(True, pc.not_equal(word[1:], word[:-1]).to_numpy(zero_copy_only=False))
            row = np.repeat(np.cumsum(heads) - 1, pc.binary_length(cells).to_numpy(zero_copy_only=False) // small.itemsize)
            cell = np.frombuffer(b"".join(cells.to_pylist()), small).astype(np.int64)
            word, at = word.filter(pa.array(heads)), at[heads]
            before = np.bincount(row * classes + cell // classes, minlength=len(at) * classes).reshape(-1, classes).astype(float)
            after = np.bincount(row * classes + cell % classes, minlength=len(at) * classes).reshape(-1, classes).astype(float)
            if last and last[0][0] == word[0]:
                before[0] += last[2][0]
                after[0] += last[3][0]
            elif last:
                yield told(*last)
            if len(at) > 1:
                yield told(word[:-1], at[:-1], before[:-1], after[:-1])
            last = word[-1:], at[-1:], before[-1:], after[-1:]
        if last:
            yield told(*last)

    # No word here is frequent enough to fill a partition, and tasks have packed theirs.
    cells = texts.mapInArrow(neighbours, "word string, at int, cells binary").repartition("word").sortWithinPartitions("word")
    return cells.mapInArrow(likeliest, "word string, at int, n long, class long")


def score_texts(
    docs: DataFrame, training: Column, classes: int = 64, frequent: int = 200_000, own: int = 1500, groups: int = 250,
    smoothing: float = 0.1, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Log10 probability of every text under the class model and under its word frequencies alone.

    The model learns from the rows where ``training`` holds. Tokens are words between ASCII white space
    with A-Z lower-cased, then one end per text. ``smoothing`` is added to the count of every known word
    and of one unknown word. Returns the id, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``,
    ``score`` and ``perplexity``. A null text counts as empty (its end alone is scored); repeated rows are
    scored each; without training rows every word is unknown; an empty table gives an empty result; other
    columns are read only by ``training``.
    """
    spark = docs.sparkSession
    texts = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.coalesce(training, F.lit(False)).alias("learn")
    )
    learn = texts.where("learn").select("text")
    vocabulary = stage(count_words(learn), "word-counts")
    n, v = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    words = frequent_words(vocabulary, frequent, own, groups)
    pairs = count_neighbours(learn, words)
    of = exchange_classes(pairs, classes)
    member = np.eye(classes)[of]
    classed = stage(class_words(learn, words, of, member.T @ pairs @ member), "word-classes")
    class_at = np.append(of[: words.own], np.zeros(len(words.words) - words.own + 1, np.int64))
    told = classed.where("at >= 0").select("at", "class").toArrow()
    class_at[told["at"].to_numpy()] = told["class"].to_numpy()
    rare_words = classed.where("at < 0").select("word", "n", "class")
    model = spark.sparkContext.broadcast((words, of, class_at, np.log10(np.append(words.counts, 0) + smoothing)))
    small = np.min_scalar_type(classes)

    def packed(now: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """The classes of each text's tokens as bytes."""
        edges = (np.append(0, np.cumsum(lengths)) * small.itemsize).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer(edges), pa.py_buffer(now.astype(small))])

    def unpacked(batch: pa.RecordBatch) -> np.ndarray:
        return np.frombuffer(b"".join(batch.column("classes").to_pylist()), small)

    def look_up(batch: pa.RecordBatch) -> dict:
        words, of, class_at, logs = model.value
        tokens, lengths = _tokens(batch.column("text"))
        at, unit = words.find(tokens)
        found = at >= 0
        first = np.cumsum(lengths) - lengths
        rare = np.flatnonzero(~found)
        edges = np.append(0, np.cumsum(np.add.reduceat(~found, first, dtype=np.int64))).astype(np.int32)
        places = pa.array(rare - np.repeat(first, np.diff(edges)))
        return {
            "id": batch.column("id"), "at": batch.column("at"), "learn": batch.column("learn"), "n_tokens": lengths,
            "known": np.add.reduceat(found & (words.counts[at] > 0), first, dtype=np.int64),
            "words": np.add.reduceat(np.where(found, logs[at], 0.0), first),
            "classes": packed(np.where(found, class_at[at], of[unit]), lengths),
            "rare": pa.ListArray.from_arrays(
                pa.array(edges), pa.StructArray.from_arrays([tokens.take(pa.array(rare)), places], ["word", "place"])
            ),
        }

    texts = texts.withColumn("at", F.monotonically_increasing_id())
    kind = texts.schema["id"].dataType.simpleString()
    columns = f"id {kind}, at long, learn boolean, n_tokens long, known long, words double, classes binary"
    looked_up = stage(_per_chunk(texts, look_up, f"{columns}, rare array<struct<word: string, place: long>>"), "text-classes")
    rare = (
        looked_up.select("at", F.explode("rare").alias("r")).select("at", "r.*").join(rare_words, "word", "left").groupBy("at")
        .agg(
            F.count("n").alias("more"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + smoothing)).alias("rest"),
            F.collect_list(F.when(F.col("n").isNotNull(), F.struct("place", "class"))).alias("told"),
        )
    )

    def put_in(batch: pa.RecordBatch) -> dict:
        told, lengths = batch.column("told"), batch.column("n_tokens").to_numpy(zero_copy_only=False)
        values = unpacked(batch).copy()
        row = pc.list_parent_indices(told).to_numpy(zero_copy_only=False)
        place, own = (x.to_numpy(zero_copy_only=False) for x in told.flatten().flatten())
        values[(np.cumsum(lengths) - lengths)[row] + place] = own
        kept = {name: batch.column(name) for name in batch.schema.names if name != "told"}
        return kept | {"classes": packed(values, lengths)}

    told = F.coalesce("told", F.array().cast(rare.schema["told"].dataType)).alias("told")
    looked_up = looked_up.drop("rare")
    joined = looked_up.join(rare, "at", "left").select(*looked_up.columns, "more", "rest", told)
    complete = stage(_per_chunk(joined, put_in, f"{columns}, more long, rest double", "classes"), "text-classes")
    end = int(of[0])

    def count_moves(batch: pa.RecordBatch) -> dict:
        now = unpacked(batch).astype(np.int64)
        pair, times = np.unique(np.append(end, now[:-1])[: len(now)] * classes + now, return_counts=True)
        return {"pair": pair, "n": times}

    moves = _counted(complete.where("learn").select("classes"), count_moves, {"pair": "long"}, "classes")
    moves = moves.groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    table = np.bincount(moves["pair"].to_numpy(), moves["n"].to_numpy(), classes * classes).reshape(classes, classes)
    sizes = rare_words.groupBy("class").count().toArrow()
    kinds = np.bincount(sizes["class"].to_numpy(), sizes["count"].to_numpy(), classes)
    kinds += np.bincount(class_at[:-1][words.counts > 0], minlength=classes)
    emit = np.log10(table.sum(0) + smoothing * (kinds + 1))
    transitions = spark.sparkContext.broadcast((_transitions(table, n), emit))

    def score(batch: pa.RecordBatch) -> dict:
        follow, emit = transitions.value
        now = unpacked(batch)
        lengths = batch.column("n_tokens").to_numpy(zero_copy_only=False)
        moves = follow[np.append(end, now[:-1])[: len(now)], now] - emit[now]
        kept = {name: batch.column(name) for name in batch.schema.names if name != "classes"}
        return kept | {"moves": np.add.reduceat(moves, np.cumsum(lengths) - lengths)}

    scored = _per_chunk(
        complete.drop("at", "learn"), score,
        f"id {kind}, n_tokens long, known long, words double, more long, rest double, moves double", "classes",
    )
    total = F.col("words") + F.coalesce("rest", F.lit(0.0))
    result = scored.select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(n).cast("long").alias("train_tokens"),
        (total - F.col("n_tokens") * float(np.log10(n + smoothing * (v + 1)))).alias("base_score"),
        (total + F.col("moves")).alias("score"),
    )
    return result.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))
