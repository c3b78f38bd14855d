"""Draw documents so that the drawn ones look like a target collection, by hashed n-grams.

Separators are collapsed to single spaces. An overlapped scan with a boundary on either side then gives every
run of words directly, and a checksum of each run picks its bucket. A bucket's gain tells how much more
frequent it is in the target than in the corpus. A document's score is the sum of its gains plus a fixed noise
drawn from its id (the Gumbel trick), so taking the highest scores samples by importance without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from operator import methodcaller
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitflow.llm.common import stage
from admitflow.llm.ordering import with_places

# Every ASCII sign but digits and lower-case letters separates words; texts are lower-cased first.
_TO_SPACE = bytes(b if b >= 128 or chr(b).isdigit() or chr(b).islower() else 32 for b in range(256))
_ROWS = 256


def word_runs(words: int) -> regex.Pattern:
    """Finds every run of ``words`` words (group 1) in a text with one space around each, if scanned with overlaps."""
    return regex.compile(rb" ([^ ]+(?: [^ ]+){%d})(?= )" % (words - 1))


def hashed_ngrams(texts: DataFrame, longest: int, buckets: int) -> DataFrame:
    """Per row of ``id`` and ``text``: ``id``, ``n_words`` and ``buckets``, one for each run of 1 to ``longest`` words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [word_runs(n) for n in range(1, longest + 1)]
        content = methodcaller("group", 1)
        for batch in batches:
            for first in range(0, len(batch), _ROWS):
                part = batch.slice(first, _ROWS)
                n_words, found = [], []
                for text in part.column("text"):
                    words = (text.as_py() or "").encode().lower().translate(_TO_SPACE).split()
                    plain = b" ".join([b"", *words, b""])
                    hashes = [np.fromiter(map(crc32, map(content, p.finditer(plain, overlapped=True))), np.int64) for p in patterns]
                    n_words.append(len(words))
                    found.append(np.concatenate(hashes) % buckets)
                edges = np.append(0, np.cumsum([len(f) for f in found])).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(edges), pa.array(np.concatenate(found).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(n_words, pa.int64()), lists], ["id", "n_words", "buckets"])

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, n_words long, buckets array<int>")


def bucket_counts(ngrams: DataFrame, buckets: int) -> np.ndarray:
    """How many n-grams fall into each bucket; every task sends one row per bucket at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("buckets").flatten().to_numpy(), minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": held, "n": total[held]})

    found = ngrams.select("buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier each bucket is in the target, rounded down."""
    n, source, wanted = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array(
        [floor(1000 * log(float(t + 1) * (source + n) / (float(s + 1) * (wanted + n)))) for s, t in zip(corpus.tolist(), target.tolist(), strict=True)],
        np.int64,
    )


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 1, buckets: int = 10_000, least_words: int = 20,
    seed: int = 2024, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Score every document and rank the ``percent`` drawn of those with at least ``least_words`` words.

    Returns the id, ``n_features`` (runs of 1 to ``longest`` words, repeats included), ``weight`` (the sum of
    their gains), ``score`` and ``rank`` (1 for the highest score; null if not drawn). Ties go to the smaller
    id, then to either row. Texts are lower-cased (A-Z). A null or empty text has no features and weight 0; a
    null id gets the noise of an empty one and comes last among ties; repeated rows count and are ranked each;
    without target texts all buckets are compared with an even spread; an empty table gives an empty result;
    other columns are not read.
    """
    def texts(table: DataFrame, key: str) -> DataFrame:
        return table.select(F.col(key).alias("id"), F.col(text_col).cast("string").alias("text"))

    ngrams = stage(hashed_ngrams(texts(docs, id_col), longest, buckets), "hashed-ngrams")
    wanted = bucket_counts(hashed_ngrams(texts(target, text_col), longest, buckets), buckets)
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(bucket_counts(ngrams, buckets), wanted))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = batch.column("buckets")
            sizes = found.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            sums = np.append(0, np.cumsum(gains.value[found.flatten().to_numpy()]))
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_words"), pa.array(sizes), pa.array(sums[ends] - sums[ends - sizes])],
                ["id", "n_words", "n_features", "weight"],
            )

    kind = ngrams.schema["id"].dataType.simpleString()
    weighed = ngrams.mapInArrow(weigh, f"id {kind}, n_words long, n_features long, weight long")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    even = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / float(1 << 32)
    scored = weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(even))))
    long_enough = F.col("n_words") >= least_words
    placed = with_places(scored, [(~long_enough).asc(), F.desc("score"), F.asc_nulls_last("id")])
    drawn = placed.where(long_enough).count() * percent // 100
    return placed.select(
        F.col("id").alias(id_col), "n_features", "weight", "score", F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank")
    )
