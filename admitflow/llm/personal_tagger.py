"""A linear-chain conditional random field that tags tokens by their shape and by the words around them.

It is trained on a few marked lines. Tokens are runs of letters, runs of digits and single signs; a line is a
chain. What a token looks like (kind, case, length, whether it follows without a gap) and which of the words
known from training stand near it give each tag a score. The best sequence of tags is found by Viterbi, for
many chains at a time. A bound on what any other tags could gain shows for most chains that nothing is in them.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

KINDS = ("name", "phone", "email", "address")
TAGS = 1 + 2 * len(KINDS)  # 0 is outside; a kind's first token is odd, its others even
_AROUND = (-2, -1, 0, 1, 2)
_SPACE, _LINE, _LOWER, _UPPER, _DIGIT, _SIGN = range(6)
_SHAPES = 2 * (32 + 8 + 128)


def _char_class(char: str) -> int:
    if char in "\n\r":
        return _LINE
    if char.isspace():
        return _SPACE
    if "0" <= char <= "9":
        return _DIGIT
    if char.isalpha() or char >= "\x80":
        return _UPPER if char.isupper() else _LOWER
    return _SIGN


_CLASSES = np.array([_char_class(chr(c)) for c in range(0x530)] + [_LOWER], np.uint8)
_LENGTHS = np.minimum(np.array([0, 0, 1, 2, 3, 4, 4, 5, 5, 5, 6, 6, 6, 6, 7]), 7)


@dataclass
class Tokens:
    start: np.ndarray
    end: np.ndarray
    line: np.ndarray
    shape: np.ndarray
    word: np.ndarray  # a hash of the lower-cased letters


def read_tokens(text: str) -> Tokens:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kind = _CLASSES[np.minimum(codes, len(_CLASSES) - 1)]
    group = np.where(kind == _UPPER, _LOWER, kind)
    gap = group <= _LINE
    edge = np.ones(len(codes), bool)
    edge[1:] = (group[1:] != group[:-1]) | (group[1:] == _SIGN)
    edges = np.flatnonzero(edge)
    token = ~gap[edges]
    start, end = edges[token], np.append(edges[1:], len(codes))[token]
    size = end - start
    upper = np.append(0, np.cumsum(kind == _UPPER, dtype=np.int32))
    capitals, first = upper[end] - upper[start], kind[start] == _UPPER
    case = np.select([capitals == 0, (capitals == size) & (size > 1), first & (capitals == 1)], [0, 2, 1], 3)
    length = _LENGTHS[np.minimum(size, len(_LENGTHS) - 1)]
    kinds = group[start]
    shape = np.select([kinds == _LOWER, kinds == _DIGIT], [case * 8 + length, 32 + length], 40 + np.minimum(codes[start], 127))
    glued = np.append(False, end[:-1] == start[1:])[: len(start)]
    lines = np.cumsum(kind == _LINE, dtype=np.int32)[start]
    # Lower-case ASCII letters, then a sum over the token in which every letter's place counts.
    low = (codes | (np.where((codes >= 65) & (codes <= 90), 32, 0)).astype(np.uint32)).astype(np.uint64)
    run = np.arange(len(codes)) - np.maximum.accumulate(np.where(edge, np.arange(len(codes)), 0))
    mixed = (low + np.uint64(1)) * (run.astype(np.uint64) * np.uint64(2) + np.uint64(0x9E3779B97F4A7C15))
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    word = np.add.reduceat(mixed, edges)[token] if len(edges) else np.zeros(0, np.uint64)
    return Tokens(start, end, lines, shape * 2 + glued, word)


@dataclass
class Tagger:
    words: np.ndarray  # sorted hashes of the words known from training
    weights: np.ndarray  # (feature, tag)
    moves: np.ndarray  # (tag, next tag); the last row is for a chain's first token
    caution: float = 1.0  # added to the score of being outside

    def features(self, tokens: Tokens) -> np.ndarray:
        """Rows of ``weights`` for every token: shapes and known words around it, each place with rows of its own."""
        n = len(tokens.start)
        at = np.minimum(np.searchsorted(self.words, tokens.word), len(self.words) - 1)
        word = np.where(self.words[at] == tokens.word, at + 1, 0)
        found = np.empty((n, 2 * len(_AROUND)), np.int32)
        width = _SHAPES + 1 + len(self.words) + 1
        for k, step in enumerate(_AROUND):
            place = np.arange(n) + step
            inside = (place >= 0) & (place < n)
            place = np.where(inside, place, 0)
            inside &= tokens.line[place] == tokens.line
            found[:, 2 * k] = np.where(inside, tokens.shape[place], _SHAPES) + k * width
            found[:, 2 * k + 1] = np.where(inside, word[place], 0) + k * width + _SHAPES + 1
        return found

    def scores(self, tokens: Tokens) -> np.ndarray:
        rows = self.features(tokens)
        total = self.weights[rows[:, 0]]
        for k in range(1, rows.shape[1]):
            total += self.weights[rows[:, k]]
        total[:, 0] += self.caution
        return total

    def tag(self, tokens: Tokens) -> np.ndarray:
        """The likeliest tag of every token."""
        tags = np.zeros(len(tokens.start), np.int8)
        if not len(tags):
            return tags
        scores = self.scores(tokens)
        # What a token's best other tag could gain over being outside, with the best moves into it and out again.
        change = self.moves - np.append(np.full(TAGS, self.moves[0, 0]), self.moves[-1, 0])[:, None]
        gain = (scores[:, 1:] + change[:, 1:].max(0)).max(1) - scores[:, 0] + max(0.0, change[1:-1, 0].max())
        first = np.flatnonzero(np.append(True, tokens.line[1:] != tokens.line[:-1]))
        size = np.diff(np.append(first, len(tags)))
        live = np.maximum.reduceat(gain, first) > 0
        first, size = first[live], size[live]
        order = np.argsort(-size, kind="stable")
        first, size = first[order], size[order]
        if not len(first):
            return tags
        # Longest chains first: at each step those that go on are a leading part.
        active = np.searchsorted(-size, -np.arange(1, size[0] + 1), "right")
        best = self.moves[-1] + scores[first]
        back = []
        for t in range(1, size[0]):
            n = active[t]
            paths = best[:n, :, None] + self.moves[None, :-1]
            back.append(paths.argmax(1).astype(np.int8))
            best[:n] = paths.max(1) + scores[first[:n] + t]
        now = best.argmax(1)
        for t in range(size[0] - 1, -1, -1):
            n = active[t]
            tags[first[:n] + t] = now[:n]
            if t:
                now[:n] = back[t - 1][np.arange(n), now[:n]]
        return tags

    def spans(self, text: str) -> list[tuple[int, int, str]]:
        """Start, end and kind of everything tagged in ``text``."""
        tokens = read_tokens(text)
        tags = self.tag(tokens)
        found = []
        held = np.flatnonzero(tags)
        for k in held.tolist():
            tag = int(tags[k])
            goes_on = tag % 2 == 0 and found and found[-1][3] == k - 1 and found[-1][2] == tag - 1
            if goes_on:
                found[-1][1], found[-1][3] = int(tokens.end[k]), k
            else:
                found.append([int(tokens.start[k]), int(tokens.end[k]), tag - (tag % 2 == 0), k])
        return [(start, end, KINDS[(tag - 1) // 2]) for start, end, tag, _ in found]


def read_marks(line: str) -> tuple[str, list[tuple[int, int, int]]]:
    """The plain text of a marked line, and start, end and kind of each mark."""
    text, marks, at = "", [], 0
    for mark in re.finditer(r"\[(%s) ((?:[^][]|\[\w+\])+)\]" % "|".join(KINDS), line):
        text += line[at : mark.start()]
        marks.append((len(text), len(text) + len(mark[2]), KINDS.index(mark[1])))
        text += mark[2]
        at = mark.end()
    return text + line[at:], marks


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def train(lines: list[str], rounds: int = 150, pull: float = 0.02, common: int = 2) -> Tagger:
    """Fit the tagger to marked lines by gradient steps on their likelihood.

    Words that fewer than ``common`` lines hold have no weight of their own, so names are told by shape and place.
    """
    read = [read_marks(line) for line in lines]
    tokens = read_tokens("\n".join(text for text, _ in read))
    truth = np.zeros(len(tokens.start), np.int64)
    begin = 0
    for text, marks in read:
        for start, end, kind in marks:
            inside = np.flatnonzero((tokens.start >= begin + start) & (tokens.end <= begin + end))
            truth[inside] = 2 + 2 * kind
            truth[inside[0]] = 1 + 2 * kind
        begin += len(text) + 1
    letters = tokens.shape < 64
    pairs = np.unique(np.stack([tokens.word[letters], tokens.line[letters].astype(np.uint64)]), axis=1)
    words, held = np.unique(pairs[0], return_counts=True)
    words = words[held >= common]
    width = _SHAPES + 1 + len(words) + 1
    tagger = Tagger(words, np.zeros((len(_AROUND) * width, TAGS)), np.zeros((TAGS + 1, TAGS)))
    rows = tagger.features(tokens)
    line, first = np.unique(tokens.line, return_index=True)
    size = np.diff(np.append(first, len(truth)))
    longest = size.max()
    step = np.arange(longest)
    there = step < size[:, None]
    place = np.where(there, first[:, None] + step, 0)
    one = np.eye(TAGS)
    parts = [tagger.weights, tagger.moves]
    speed = [[np.zeros_like(p), np.zeros_like(p)] for p in parts]
    for turn in range(1, rounds + 1):
        scores = np.where(there[..., None], tagger.weights[rows].sum(1)[place], 0)
        ahead = np.empty_like(scores)
        ahead[:, 0] = tagger.moves[-1] + scores[:, 0]
        for t in range(1, longest):
            nxt = _log_sum(ahead[:, t - 1, :, None] + tagger.moves[:-1], 1) + scores[:, t]
            ahead[:, t] = np.where(there[:, t, None], nxt, ahead[:, t - 1])
        behind = np.zeros_like(scores)
        moved = np.zeros_like(tagger.moves)
        total = _log_sum(ahead[:, -1], 1)
        for t in range(longest - 2, -1, -1):
            after = tagger.moves[:-1] + (scores[:, t + 1] + behind[:, t + 1])[:, None]
            on = there[:, t + 1]
            behind[:, t] = np.where(on[:, None], _log_sum(after, 2), 0)
            moved[:-1] += np.exp(ahead[on, t, :, None] + after[on] - total[on, None, None]).sum(0)
        chance = np.exp(ahead + behind - total[:, None, None])
        moved[-1] = chance[:, 0].sum(0)
        error = np.zeros((len(truth), TAGS))
        error[place[there]] = chance[there]
        error -= one[truth]
        same = np.flatnonzero(tokens.line[1:] == tokens.line[:-1])
        np.subtract.at(moved, (truth[same], truth[same + 1]), 1)
        np.subtract.at(moved, (np.full(len(first), TAGS), truth[first]), 1)
        steep = np.zeros_like(tagger.weights)
        np.add.at(steep, rows, error[:, None])
        for part, slope, (mean, square) in zip(parts, (steep, moved), speed, strict=True):
            slope = slope + pull * part
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            part -= 0.1 * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
    tagger.weights = tagger.weights.astype(np.float32)
    tagger.moves = tagger.moves.astype(np.float32)
    return tagger
