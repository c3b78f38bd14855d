"""Personal data in whole texts: addresses and numbers of fixed form, and what a trained tagger finds besides.

Mail addresses, IP addresses, card numbers and phone numbers with a country code have a form of their own and
are found by patterns. People's names, phone numbers in local form, mail addresses written in words and street
addresses are told by a conditional random field (see ``personal_tagger``). Its finds are added where no pattern
has matched.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitflow.llm.personal_examples import EXAMPLES
from admitflow.llm.personal_tagger import KINDS, Tagger, train

PATTERN_KINDS = ("email", "ip", "card", "phone")
ALL_KINDS = [*PATTERN_KINDS, *(kind for kind in KINDS if kind not in PATTERN_KINDS)]
Span = tuple[int, int, str]

# No pattern goes back over what it has passed, so very long runs of signs take no more time than others.
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_PIECE = re.compile(r"(?s).{1,65535}(?:\n|\Z)|.{1,65536}\S{0,1000}")
_BATCH = 1 << 18


def _digits(text: str) -> list[int]:
    return [ord(c) - 48 for c in text if "0" <= c <= "9"]


def passes_luhn(digits: list[int]) -> bool:
    doubled = sum(d * 2 - 9 * (d > 4) for d in digits[-2::-2])
    return (doubled + sum(digits[-1::-2])) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    last = 0
    for found in _DOMAIN.finditer(text):
        start = found.start()
        while start > last and text[start - 1] in _LOCAL_PART:
            start -= 1
        if start < found.start():
            last = found.end()
            yield start, last, "email"


def pattern_spans(text: str) -> list[Span]:
    """Start, end and kind of all matches in code points; each kind is searched for by itself, from the left."""
    spans = list(_emails(text))
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in found.groups()):
            spans.append((*found.span(), "ip"))
    for found in _CARD.finditer(text):
        if found.end() - found.start() >= 14 and 14 <= len(digits := _digits(found[0])) <= 19 and passes_luhn(digits):
            spans.append((*found.span(), "card"))
    for found in _PHONE.finditer(text):
        if 10 <= len(_digits(found[0])) <= 15:
            spans.append((*found.span(), "phone"))
    return sorted(spans, key=lambda span: (span[0], PATTERN_KINDS.index(span[2])))


def tagged_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """What the tagger finds in each text, many texts at a time.

    A line is read as a whole, but for lines of over 65,536 signs, which are cut at white space.
    """
    found: list[list[Span]] = [[] for _ in texts]
    pieces: list[tuple[int, int, int]] = []
    held: list[str] = []
    size = 0

    def tag() -> None:
        # Pieces and spans are both in order; no span crosses a line, and so none crosses pieces.
        at = 0
        for start, end, kind in tagger.spans("\n".join(held)):
            while at + 1 < len(pieces) and pieces[at + 1][0] <= start:
                at += 1
            begin, text, offset = pieces[at]
            found[text].append((start - begin + offset, end - begin + offset, kind))
        pieces.clear()
        held.clear()

    for k, text in enumerate(texts):
        for piece in _PIECE.finditer(text):
            pieces.append((size, k, piece.start()))
            held.append(piece[0])
            size += len(piece[0]) + 1
            if size > _BATCH:
                tag()
                size = 0
    if held:
        tag()
    return found


def add_spans(spans: list[Span], more: list[Span]) -> list[Span]:
    """``spans`` and those of ``more`` that overlap none of them; both are in order."""
    free, at, reach = [], 0, 0
    for start, end, kind in more:
        while at < len(spans) and spans[at][0] < end:
            reach = max(reach, spans[at][1])
            at += 1
        if reach <= start:
            free.append((start, end, kind))
    return sorted(spans + free, key=lambda span: (span[0], ALL_KINDS.index(span[2])))


def find_personal_data(docs: DataFrame, labelled: list[str] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row the id, ``matched`` (what the patterns find) and ``spans`` (with what the tagger adds).

    Both are arrays of ``start``, ``end`` and ``kind`` in order, in code points, the end exclusive. ``labelled``
    are marked lines to train the tagger on (see ``personal_examples``). Null and empty texts have no spans;
    repeated rows get the same result each; an empty table gives an empty result; other columns are not read.
    """
    tagger = docs.sparkSession.sparkContext.broadcast(train(labelled or EXAMPLES))
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def column(found: list[list[Span]]) -> pa.Array:
        return pa.array([[{"start": a, "end": b, "kind": k} for a, b, k in spans] for spans in found], kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 500):
                part = batch.slice(first, 500)
                texts = [text or "" for text in part.column("text").to_pylist()]
                matched = [pattern_spans(text) for text in texts]
                spans = [add_spans(*both) for both in zip(matched, tagged_spans(texts, tagger.value), strict=True)]
                yield pa.RecordBatch.from_arrays([part.column("id"), column(matched), column(spans)], ["id", "matched", "spans"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    spans = "array<struct<start: long, end: long, kind: string>>"
    out = texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, matched {spans}, spans {spans}")
    return out.withColumnRenamed("id", id_col)
