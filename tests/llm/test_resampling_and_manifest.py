"""Importance resampling and the Merkle manifest against plain Python, on rows made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from admitflow.llm.importance_resampling import resample
from admitflow.llm.merkle_manifest import OpenSubtrees, check_witnesses, fold, leaf_digest, merkle_manifest
from admitflow.llm.ordering import with_places

SCHEMA = "doc_id long, text string, lang string, rank string, root string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts with other letters, odd signs, ties, repeated rows and nulls in every column."""
    rows = [(i, f"Éa b{i % 7} c-D_e\x00f " * (i % 9), "abc"[i % 3 if i % 2 else 0], "x", "y") for i in range(150)]
    rows += [rows[8], rows[8], (500, None, None, None, None), (501, "", "a", "x", "y"), (None, "b1 " * 30, "a", "x", "y")]
    return spark.createDataFrame(rows + [(None, "b1 " * 30, "a", "x", "y"), (502, "one", "ü", "x", "y")], SCHEMA)


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_matches_its_definition(spark, docs, longest):
    target = spark.createDataFrame([("b1 b2 É",), (None,)], "text string")

    def features(text):
        words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [crc32(run.encode()) % 50 for run in runs]

    rows = [(r.doc_id, *features(r.text)) for r in docs.collect()]
    s, t = Counter(b for _, _, own in rows for b in own), Counter(features("b1 b2 É")[1])
    n, m = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (n + 50) / ((s[b] + 1) * (m + 50)))) for b in range(50)]
    want = []
    for i, words, own in rows:
        h = int(sha256(f"2024:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in own)
        want.append((words, i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((w for w in want if w[0] >= 20), key=lambda w: (-w[4], w[1] is None, w[1]))
    drawn = able[: 30 * len(able) // 100]
    got = resample(docs, target, percent=30, longest=longest, buckets=50)
    assert sorted(map(str, (tuple(r)[:4] for r in got.collect()))) == sorted(str(w[1:]) for w in want)
    ranked = got.where("rank is not null").orderBy("rank").collect()
    assert [(r.doc_id, r.score, r["rank"]) for r in ranked] == [(w[1], w[4], k) for k, w in enumerate(drawn, 1)]


def test_places_are_whole_and_spread_equal_rows(spark):
    rows = spark.range(5000).select(F.lit("a").alias("g"), F.lit(1).alias("v"))
    placed = with_places(rows, [F.col("v")], "g")
    assert sorted(r.place for r in placed.collect()) == list(range(5000))
    assert placed.select("n").distinct().collect() == [(5000,)]


def _digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [_digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("n", [1, 2, 3, 5, 8, 13])
def test_witnesses_lead_to_the_root(n):
    leaves = [sha256(bytes([i])) for i in range(n)]
    tree = OpenSubtrees()
    for leaf in leaves:
        tree.append(leaf.digest())
    root = tree.close((n - 1).bit_length())
    assert root.hex() == _root([leaf.hexdigest() for leaf in leaves])
    assert all(fold(leaf.digest(), bytes(w)) == root for leaf, w in zip(leaves, tree.witnesses, strict=True))
    assert n == 1 or fold(leaves[0].digest(), bytes(tree.witnesses[1])) != root


@pytest.mark.parametrize("bits", [1, 3, 10])
def test_manifest_is_the_same_for_any_block_size(docs, bits):
    leaves = docs.withColumn("leaf", leaf_digest(F.col("doc_id"), F.col("lang"), F.col("text")))

    def leaf(r):
        return _digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (r.doc_id, r.lang, r.text)])

    groups: dict = {}
    for r in docs.collect():
        groups.setdefault(r.lang, []).append((r.doc_id is not None, r.doc_id or 0, leaf(r)))
    subroots = {g: _root([own[2] for own in sorted(found)]) for g, found in groups.items()}
    root = _root([subroots[g] for g in sorted(subroots, key=lambda g: (g is not None, (g or "").encode()))])
    found = check_witnesses(merkle_manifest(leaves, "leaf", "lang", "doc_id", bits), "leaf").collect()
    assert len(found) == docs.count()
    assert all((r.leaf, r.subroot, r.root, r.folded_root) == (leaf(r), subroots[r.lang], root, root) for r in found)


def test_empty_tables(docs):
    none = docs.limit(0)
    assert resample(none, none).count() == 0
    assert merkle_manifest(none, "text", "lang", "doc_id").count() == 0
