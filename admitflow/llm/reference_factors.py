"""Removal of repeated runs of words by factoring every text against the blocks of all others.

The reference is the whole corpus, cut into blocks at words chosen by content, so equal passages are cut alike.
A block that stands elsewhere too is a factor as it is. Blocks that share their chosen words but differ are
indexed together by their sorted suffixes, and each is factored greedily: the longest match with any other place
is one factor, and where it ends the search goes on at the first run of ``length`` words that crosses its end.
Factors shorter than ``length`` words never count.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
from pyspark.sql import DataFrame

from admitflow.llm.repeats import without_repeats, word_numbers, word_symbols


def longest_matches(words: np.ndarray, starts: np.ndarray, rest: np.ndarray, most: int) -> np.ndarray:
    """For each start, how many words (up to ``most``) also follow one another from a neighbour in sorted order on.

    ``rest`` is the number of words from each start to its block's end, beyond which nothing counts.
    """
    padded = np.concatenate([words.astype(">u4"), np.zeros(most, ">u4")])
    suffixes = np.lib.stride_tricks.sliding_window_view(padded, most)[starts]
    order = np.argsort(suffixes.view(f"S{4 * most}").ravel(), kind="stable")
    ranked = suffixes[order]
    differs = np.concatenate([ranked[1:] != ranked[:-1], np.ones((max(0, len(starts) - 1), 1), bool)], axis=1)
    ends = rest[order]
    shared = np.concatenate([[0], np.minimum(differs.argmax(1), np.minimum(ends[1:], ends[:-1])), [0]])
    longest = np.empty(len(starts), np.int64)
    longest[order] = np.maximum(shared[1:], shared[:-1])
    return longest


def factored(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which runs of ``length`` words lie in a factor; ``starts`` are the places where they begin, block by block."""
    last = np.flatnonzero(np.append(np.diff(starts) != 1, True))
    ends = np.repeat(starts[last] + length, np.diff(np.append(-1, last)))
    longest = longest_matches(words, starts, ends - starts, length + length // 2)
    hit = np.zeros(len(starts), bool)
    at = 0
    for k in np.flatnonzero(longest >= length).tolist():
        if k >= at:
            # All runs inside the factor; the next one to look at crosses its end.
            at = k + int(longest[k]) - length + 1
            hit[k:at] = True
    return hit


def remove_repeated_passages(
    docs: DataFrame, length: int = 35, seed: int = 12, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove each word covered by ``length`` consecutive words that also start anywhere else in the corpus.

    Words are what stands between ASCII white space, unchanged. Overlapping occurrences and those in the
    same text count, and passages are judged on the input, not on what is left. Returns the id,
    ``n_symbols`` (words), ``removed`` (maximal runs of words) and ``kept`` (the kept words joined by one
    space, UTF-8). A null text has no words; a repeated row loses all that is long enough; an empty table
    gives an empty result; other columns are not read.
    """

    def join(words: list[bytes], keep: np.ndarray) -> bytes:
        return b" ".join(compress(words, keep))

    return without_repeats(docs, word_symbols, bytes.split, join, word_numbers, factored, length, seed, id_col, text_col)
