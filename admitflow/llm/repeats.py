"""Exact search for strings of a fixed number of symbols that occur at two or more places of a corpus.

A symbol is a byte or a word. The corpus is parsed into phrases and only what the dictionary of distinct
phrases leaves open is looked at by its letters:

1. Every window elects a trigger: the run of ``seed`` symbols inside it with the lowest rolling hash.
   Equal windows elect equal triggers. Neighbouring windows that elect the same one form a phrase, which so
   holds all that its windows cover, and follows from their content alone.
2. Equal phrases are counted. All windows of a phrase that occurs twice are repeated, and those of a phrase
   whose trigger stands in no other one are not.
3. Of the phrases that share a trigger but differ (the edges of copied passages), one copy each is sent to the
   task of that trigger, which sorts their suffixes and compares neighbours (see ``SuffixSearch``).

Where very many different phrases share a trigger, as around a passage in a third of all texts, their windows are
counted by a 128-bit hash instead, so that no task gets them all. No step sends every window of the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitflow.llm.common import filtered, membership_filter, row_key, stage, text_chunks

Symbols = tuple[np.ndarray, np.ndarray, np.ndarray]
# Marks the repeated windows of phrases: given the symbols of all phrases one after another, where every window
# starts, and the windows' length.
SuffixSearch = Callable[[np.ndarray, np.ndarray, int], np.ndarray]

PHRASE = {"row": pa.int64(), "first": pa.int32(), "size": pa.int32(), "trigger": pa.int64(), "kinds": pa.int64(), "phrase": pa.binary()}

# A trigger with more different phrases than this is not given to one task.
MOST_PHRASES = 1000
_WINDOWS = 200_000  # sorted at a time

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 512, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.isin(np.arange(256), np.frombuffer(b" \t\n\x0b\f\r", np.uint8))
_powers: dict[int, np.ndarray] = {}


def _powers_of(base: int, n: int) -> np.ndarray:
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, 1 << 19), base, np.uint64)
        factors[0] = 1
        _powers[base] = known = np.cumprod(factors, dtype=np.uint64)
    return known[:n]


def byte_symbols(data: np.ndarray, rows: np.ndarray) -> Symbols:
    """Codes of the bytes, the start of each symbol plus the end, and each row's first symbol plus the end."""
    return _CODES[data], np.arange(len(data) + 1), rows


def word_symbols(data: np.ndarray, rows: np.ndarray) -> Symbols:
    """As ``byte_symbols`` for words: white space is left out and a word's first byte has a code of its own."""
    space = _SPACE[data]
    fresh = np.append(True, space)
    fresh[rows] = True
    kept, first = ~space, ~space & fresh[:-1]
    codes = _CODES[data[kept].astype(np.int64) + 256 * first[kept]]
    starts = np.flatnonzero(first[kept])
    before = np.concatenate([[0], np.cumsum(first)])
    return codes, np.append(starts, len(codes)), before[rows]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    return x ^ (x >> np.uint64(29))


def _lowest_in_window(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` neighbours, from running minima of blocks in both directions."""
    n = len(x)
    blocks = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:n] = x
    blocks = blocks.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(right[: n - width + 1], left[width - 1 : n])


class Phrases:
    """The phrases of one run of rows: row, first window, number of windows, trigger hash and content hash.

    A phrase that follows itself, as in repetitive texts, is listed once with its number of ``times``; ``span``
    then counts the windows of all of them.
    """

    def __init__(self, symbols: Symbols, window: int, seed: int):
        codes, self.edges, self.rows = symbols
        self.window, n = window, len(self.edges) - 1
        self.prefix = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * _powers_of(_BASE, len(codes)), out=self.prefix[1:])
        self.back = _powers_of(_INVERSE, len(codes) + 1)
        if n < window:
            self.row = self.first = self.size = self.span = self.times = np.zeros(0, np.int64)
            self.trigger = self.content = np.zeros(0, np.uint64)
            return
        seeds = self._hash(self.edges[: n - seed + 1], self.edges[seed:])
        # 32 bits of hash, then the place: among equal ones the first is elected, wherever the window stands.
        low = np.uint64(32)
        at = np.arange(len(seeds), dtype=np.uint64)
        lowest = _lowest_in_window((_mix(seeds) >> low << low) | at, window - seed + 1)
        chosen = (lowest & np.uint64((1 << 32) - 1)).astype(np.int64)
        lengths = np.diff(self.rows)
        inside = np.flatnonzero(np.arange(len(chosen)) + window <= np.repeat(self.rows[1:], lengths)[: len(chosen)])
        chosen = chosen[inside]
        new = np.ones(len(inside), bool)
        new[1:] = (chosen[1:] != chosen[:-1]) | (inside[1:] != inside[:-1] + 1)
        heads = np.flatnonzero(new)
        first, size = inside[heads], np.diff(np.append(heads, len(inside)))
        trigger = seeds[chosen[heads]]
        content = self._hash(self.edges[first], self.edges[first + size - 1 + window])
        fresh = np.ones(len(first), bool)
        fresh[1:] = (trigger[1:] != trigger[:-1]) | (content[1:] != content[:-1]) | (first[1:] != first[:-1] + size[:-1])
        kept = np.flatnonzero(fresh)
        self.times = np.diff(np.append(kept, len(first)))
        self.span = np.add.reduceat(size, kept) if len(kept) else size
        self.first, self.size, self.trigger, self.content = first[kept], size[kept], trigger[kept], content[kept]
        self.row = np.searchsorted(self.rows, self.first, "right") - 1

    def _hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.prefix[end] - self.prefix[start]) * self.back[start])


def parse(docs: DataFrame, read: Callable[[np.ndarray, np.ndarray], Symbols], window: int, seed: int) -> DataFrame:
    """The phrases of every text (columns ``row`` and ``text``); ``first`` is the place in the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("row").to_numpy(zero_copy_only=False)
            for start, data, rows in text_chunks(batch.column("text")):
                p = Phrases(read(data, rows), window, seed)
                found = {
                    "row": keys[start + p.row], "first": (p.first - p.rows[p.row]).astype(np.int32), "size": p.size.astype(np.int32),
                    "span": p.span.astype(np.int32), "times": p.times.astype(np.int32),
                    "trigger": p.trigger.view(np.int64), "content": p.content.view(np.int64),
                }
                yield pa.RecordBatch.from_pydict(found)

    return docs.mapInArrow(run, "row long, first int, size int, span int, times int, trigger long, content long")


def _sorted_search(phrases: DataFrame, numbers: Callable[[list[bytes]], list[np.ndarray]], search: SuffixSearch, window: int) -> DataFrame:
    """The repeated windows of phrases, each trigger's ones compared by ``search`` in one task."""

    def settle(held: list[dict]) -> pa.RecordBatch:
        symbols = numbers([r["phrase"] for r in held])
        begins = np.cumsum([0] + [len(s) for s in symbols[:-1]])
        sizes = np.array([len(s) - window + 1 for s in symbols])
        phrase = np.repeat(np.arange(len(held)), sizes)
        within = np.arange(len(phrase)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        hit = search(np.concatenate(symbols), begins[phrase] + within, window)
        rows = np.array([r["row"] for r in held], np.int64)
        first = np.array([r["first"] for r in held], np.int64)
        # Neighbouring hits of one phrase are one run.
        edge = np.flatnonzero(hit & ~(np.append(False, hit[:-1]) & np.append(False, phrase[1:] == phrase[:-1])))
        last = np.flatnonzero(hit & ~(np.append(hit[1:], False) & np.append(phrase[1:] == phrase[:-1], False)))
        return pa.RecordBatch.from_pydict({
            "row": rows[phrase[edge]], "first": (first[phrase[edge]] + within[edge]).astype(np.int32), "size": (last - edge + 1).astype(np.int32),
        })

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        size = 0
        for batch in batches:
            for r in batch.to_pylist():
                if size > _WINDOWS and r["trigger"] != held[-1]["trigger"]:
                    yield settle(held)
                    held, size = [], 0
                held.append(r)
                size += r["size"]
        if held:
            yield settle(held)

    together = phrases.repartition("trigger").sortWithinPartitions("trigger")
    return together.mapInArrow(run, "row long, first int, size int")


def _hashed_search(phrases: DataFrame, numbers: Callable[[list[bytes]], list[np.ndarray]], window: int) -> DataFrame:
    """The repeated windows of phrases, found by counting the windows' hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.select(["row", "first", "phrase"]).to_pylist():
                words = r["phrase"].split() if numbers is word_numbers else r["phrase"]
                join = b" ".join if numbers is word_numbers else bytes
                keys = [xxhash.xxh3_128_digest(join(words[k : k + window])) for k in range(len(words) - window + 1)]
                yield pa.RecordBatch.from_pydict({
                    "key": pa.array(keys, pa.binary()), "row": np.full(len(keys), r["row"], np.int64),
                    "first": np.arange(r["first"], r["first"] + len(keys), dtype=np.int32),
                })

    windows = stage(phrases.mapInArrow(run, "key binary, row long, first int"), "repeat-windows")
    again = windows.groupBy("key").count().where("count > 1").select("key")
    return windows.join(again, "key", "left_semi").select("row", "first", F.lit(1).alias("size"))


def byte_numbers(phrases: list[bytes]) -> list[np.ndarray]:
    return [np.frombuffer(phrase, np.uint8) for phrase in phrases]


def word_numbers(phrases: list[bytes]) -> list[np.ndarray]:
    """Each phrase's words as numbers that are equal for equal words, written so that they sort as bytes."""
    known: dict[bytes, int] = {}
    return [np.array([known.setdefault(word, len(known)) for word in phrase.split()], ">u4") for phrase in phrases]


def repeated_spans(
    docs: DataFrame, read: Callable[[np.ndarray, np.ndarray], Symbols], split: Callable[[bytes], np.ndarray | list],
    numbers: Callable[[list[bytes]], list[np.ndarray]], search: SuffixSearch, window: int, seed: int,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """For each row key, the windows of ``window`` symbols that also start elsewhere, the same text included.

    Returns ``row`` (see ``row_key``) and ``starts``: an array of (first, size), each a run of ``size``
    windows from symbol ``first`` on. Rows without such a window are left out.
    """
    docs = docs.select(row_key(id_col, text_col).alias("row"), F.col(text_col).cast("string").alias("text"))
    parsed = stage(parse(docs, read, window, seed), "phrases")
    place = [F.first(name).alias(name) for name in ("row", "first", "size")]
    dictionary = stage(parsed.groupBy("trigger", "content").agg(F.sum("times").alias("n"), *place), "phrase-dictionary")
    again = dictionary.where("n > 1").select("trigger", "content")
    whole = parsed.join(again, ["trigger", "content"], "left_semi").select("row", "first", F.col("span").alias("size"))

    differing = dictionary.groupBy("trigger").agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = dictionary.join(differing, "trigger").select("row", F.struct("first", "size", "trigger", "kinds").alias("p"))
    wanted = stage(wanted.groupBy("row").agg(F.collect_list("p").alias("wanted")), "phrases-to-compare")

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                symbols = split((batch.column("text")[k].as_py() or "").encode())
                places = batch.column("wanted")[k].as_py()
                parts = [symbols[p["first"] : p["first"] + p["size"] - 1 + window] for p in places]
                found = {name: [p[name] for p in places] for name in ("first", "size", "trigger", "kinds")}
                found["row"] = [batch.column("row")[k].as_py()] * len(places)
                found["phrase"] = [b" ".join(part) if isinstance(part, list) else part.tobytes() for part in parts]
                yield pa.RecordBatch.from_pydict({name: pa.array(found[name], kind) for name, kind in PHRASE.items()})

    touched = filtered(docs, "row", membership_filter(wanted, "row"), True).join(wanted, "row")
    phrases = stage(touched.mapInArrow(cut_out, "row long, first int, size int, trigger long, kinds long, phrase binary"), "differing-phrases")
    few = F.col("kinds") <= MOST_PHRASES
    found = whole.unionByName(_sorted_search(phrases.where(few), numbers, search, window))
    found = found.unionByName(_hashed_search(phrases.where(~few), numbers, window))
    return found.groupBy("row").agg(F.collect_set(F.struct("first", "size")).alias("starts"))


def covered(starts: list[dict] | None, window: int, n: int) -> np.ndarray:
    """Which of ``n`` symbols lie in a window of the runs ``starts``."""
    change = np.zeros(n + 1, np.int64)
    for run in starts or ():
        change[run["first"]] += 1
        change[run["first"] + run["size"] - 1 + window] -= 1
    return np.cumsum(change[:n]) > 0


def without_repeats(
    docs: DataFrame, read: Callable[[np.ndarray, np.ndarray], Symbols], split: Callable[[bytes], np.ndarray | list],
    join: Callable[[np.ndarray | list, np.ndarray], bytes], numbers: Callable[[list[bytes]], list[np.ndarray]],
    search: SuffixSearch, window: int, seed: int, id_col: str, text_col: str,
) -> DataFrame:
    """Cut every symbol covered by a repeated window out of every text.

    ``split`` gives a text's symbols and ``join`` puts the kept ones together. Returns the id, ``n_symbols``,
    ``removed`` (maximal runs as [start, end) in symbols) and ``kept`` (binary).
    """
    starts = stage(repeated_spans(docs, read, split, numbers, search, window, seed, id_col, text_col), "repeat-spans")
    touched = membership_filter(starts, "row")
    texts = docs.select(
        F.col(id_col).alias("id"), row_key(id_col, text_col).alias("row"), F.col(text_col).cast("string").alias("text")
    )

    none = F.lit(None).cast(starts.schema["starts"].dataType).alias("starts")
    both = (
        filtered(texts, "row", touched, True).join(starts, "row", "left").select("id", "text", "starts")
        .unionByName(filtered(texts, "row", touched, False).select("id", "text", none))
    )
    run_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                sizes, removed, kept = [], [], []
                for text, found in zip(part.column("text"), part.column("starts"), strict=True):
                    raw = (text.as_py() or "").encode()
                    symbols = split(raw)
                    gone = covered(found.as_py(), window, len(symbols))
                    turns = np.flatnonzero(np.diff(np.concatenate([[0], gone, [0]]))).reshape(-1, 2)
                    sizes.append(len(symbols))
                    removed.append([{"start": int(a), "end": int(b)} for a, b in turns])
                    kept.append(join(symbols, ~gone))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(sizes, pa.int64()), pa.array(removed, run_type), pa.array(kept, pa.binary())],
                    ["id", "n_symbols", "removed", "kept"],
                )

    kind = texts.schema["id"].dataType.simpleString()
    out = both.mapInArrow(cut, f"id {kind}, n_symbols long, removed array<struct<start: long, end: long>>, kept binary")
    return out.withColumnRenamed("id", id_col)
