"""Removal of long byte strings that a corpus holds more than once, by prefix-free parsing.

A rolling hash picks trigger strings, and the triggers cut every text into overlapping phrases. Equal phrases are
kept once in a dictionary with their counts; the text is then the sequence of its phrases. Each phrase holds all
bytes of the strings that start in it, so the suffixes of the dictionary, sorted by their first ``length``
bytes, give the order of all such strings in the corpus, and the order of the phrases after them never matters.
A string repeats if its phrase does, or if its neighbour in that order starts alike.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from admitflow.llm.repeats import byte_numbers, byte_symbols, without_repeats


def in_suffix_order(symbols: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Which suffixes from ``starts`` on have the first ``length`` symbols of a neighbour in sorted order."""
    suffixes = np.lib.stride_tricks.sliding_window_view(symbols, length)[starts]
    order = np.argsort(suffixes.view(f"S{suffixes.itemsize * length}").ravel(), kind="stable")
    ranked = suffixes[order]
    alike = (ranked[1:] == ranked[:-1]).all(1)
    hit = np.zeros(len(starts), bool)
    hit[order[1:][alike]] = hit[order[:-1][alike]] = True
    return hit


def remove_repeated_strings(
    docs: DataFrame, length: int = 200, trigger: int = 64, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts anywhere else in the corpus.

    Texts are taken as UTF-8; overlapping occurrences and those in the same text count, and strings are
    judged on the input, not on what is left. Returns the id, ``n_symbols`` (bytes), ``removed`` (maximal
    runs of bytes) and ``kept`` (binary: a cut may split a character). A null text counts as empty; a
    repeated row loses all that is long enough; an empty table gives an empty result; other columns are
    not read.
    """

    def join(data: np.ndarray, keep: np.ndarray) -> bytes:
        return data[keep].tobytes()

    return without_repeats(
        docs, byte_symbols, lambda raw: np.frombuffer(raw, np.uint8), join, byte_numbers, in_suffix_order, length, trigger, id_col, text_col
    )
