"""Repeat removal and near duplicates against brute force, on rows made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest

from admitflow.llm import common, repeats, simhash
from admitflow.llm.components import connected_components
from admitflow.llm.phrase_parsing import in_suffix_order, remove_repeated_strings
from admitflow.llm.reference_factors import factored, remove_repeated_passages
from admitflow.llm.simhash import drop_near_duplicates, fingerprint, near_duplicate_groups, pigeonhole_plan

SCHEMA = "doc_id long, text string, row long, starts string"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: shared passages, copies, a repetitive text, odd white space, nulls and repeated rows."""
    pick = random.Random(3)
    words = ["é" * n + "ab"[n % 2] * n for n in range(1, 30)]
    passage = [pick.choice(words) for _ in range(60)]
    rows = []
    for i in range(30):
        text = [pick.choice(words) for _ in range(pick.randint(0, 150))]
        at, cut = pick.randint(0, len(text)), pick.randint(0, 40)
        rows.append((i, "\n ".join(text[:at] + passage[cut : cut + pick.randint(5, 60)] + text[at:])))
    rows += [(40, "one " * 90), (41, rows[3][1]), (41, rows[3][1]), (42, None), (43, ""), (44, " \t\r\x0b\x0c "), (None, rows[5][1])]
    return rows


def _left(rows, window, split, join):
    """What is left of each text by looking every window up."""
    symbols = [split((text or "").encode()) for _, text in rows]
    seen: dict = {}
    for s in symbols:
        for k in range(len(s) - window + 1):
            seen[tuple(s[k : k + window])] = seen.get(tuple(s[k : k + window]), 0) + 1
    kept = []
    for s in symbols:
        gone = set()
        for k in range(len(s) - window + 1):
            if seen[tuple(s[k : k + window])] > 1:
                gone.update(range(k, k + window))
        kept.append(join([x for k, x in enumerate(s) if k not in gone]))
    return kept


@pytest.mark.parametrize(
    ("remove", "window", "seed", "split", "join"),
    [(remove_repeated_passages, 12, 4, bytes.split, b" ".join), (remove_repeated_strings, 50, 16, list, bytes)],
)
def test_removes_exactly_the_repeated_windows(spark, texts, remove, window, seed, split, join):
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in texts], SCHEMA)
    got = sorted((-1 if r.doc_id is None else r.doc_id, bytes(r.kept)) for r in remove(docs, window, seed).collect())
    want = sorted((-1 if i is None else i, k) for (i, _), k in zip(texts, _left(texts, window, split, join), strict=True))
    assert got == want


@pytest.mark.parametrize("most", [1, 1000])
def test_common_triggers_give_the_same_result(spark, monkeypatch, most):
    # Made-up texts around one passage, so its triggers stand in many different phrases.
    monkeypatch.setattr(repeats, "MOST_PHRASES", most)
    pick = random.Random(5)
    rows = [(i, " ".join([*pick.choices("abcdefgh", k=i % 23), *"mnopqrstuvwx", *pick.choices("abcdefgh", k=i % 17)])) for i in range(60)]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], SCHEMA)
    for remove, window, seed, split, join in ((remove_repeated_passages, 8, 3, bytes.split, b" ".join), (remove_repeated_strings, 20, 6, list, bytes)):
        got = sorted((r.doc_id, bytes(r.kept)) for r in remove(docs, window, seed).collect())
        assert got == sorted((i, k) for (i, _), k in zip(rows, _left(rows, window, split, join), strict=True))


@pytest.mark.parametrize("search", [in_suffix_order, factored])
def test_searches_mark_exactly_the_repeated_windows(search):
    pick = np.random.default_rng(6)
    for _ in range(200):
        phrases = [pick.integers(0, 3, pick.integers(5, 16)).astype(np.uint8) for _ in range(6)]
        begins = np.cumsum([0] + [len(p) for p in phrases[:-1]])
        starts = np.concatenate([b + np.arange(len(p) - 4) for b, p in zip(begins, phrases, strict=True)])
        windows = [bytes(p[k : k + 5]) for p in phrases for k in range(len(p) - 4)]
        assert search(np.concatenate(phrases), starts, 5).tolist() == [windows.count(w) > 1 for w in windows]


def test_a_repetitive_text_makes_few_phrases(spark):
    docs = spark.createDataFrame([(1, "x" * 100_000), (2, "abc " * 20_000), (3, "y" * 300)], "row long, text string")
    phrases = repeats.parse(docs, repeats.byte_symbols, 200, 64)
    assert phrases.count() < 20
    assert phrases.groupBy("row").agg({"span": "sum"}).orderBy("row").collect() == [(1, 99_801), (2, 79_801), (3, 101)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert remove_repeated_passages(docs).count() == 0
    assert near_duplicate_groups(docs).count() == 0
    assert drop_near_duplicates(docs).columns == docs.columns


def test_near_duplicates_match_all_pairs(spark, texts):
    base = "some plain words that make a text long enough to keep its print when one word is new " * 12
    rows = [*texts, *((100 + i, base + f"tail{i}") for i in range(12))]
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], SCHEMA)
    prints = [fingerprint((t or "").encode()) for _, t in rows]
    group = list(range(len(rows)))
    for _ in rows:
        for a, x in enumerate(prints):
            for b, y in enumerate(prints):
                if (x ^ y).bit_count() <= 2:
                    group[a] = group[b] = min(group[a], group[b])
    ids = {g: min(i for (i, _), h in zip(rows, group, strict=True) if h == g and i is not None) for g in group}
    want = sorted((-1 if i is None else i, ids[g]) for (i, _), g in zip(rows, group, strict=True))
    got = near_duplicate_groups(docs).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.component_id) for r in got) == want
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(ids.values()))


def test_a_full_filter_changes_no_result(spark, texts, monkeypatch):
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in texts], SCHEMA)

    def results():
        found = remove_repeated_passages(docs, 12, 4).select("doc_id", "kept"), drop_near_duplicates(docs).select("doc_id", "text")
        return [sorted(map(str, df.collect())) for df in found]

    want = results()
    full = np.full(common.FILTER_WORDS, np.iinfo(np.uint64).max, np.uint64)
    for module in (repeats, simhash):
        monkeypatch.setattr(module, "membership_filter", lambda keys, key: full)
    assert results() == want


def test_pigeonhole_thresholds_cover_the_distance():
    import numpy as np

    n = 1e9
    pairs = np.full((65, 65), n / 4)
    pairs[-1, :] = pairs[:, -1] = n / 2
    pairs[-1, -1] = n
    plan = pigeonhole_plan(pairs, 2)
    assert sum(t + 1 for _, t in plan) == 3
    assert len({b for bits, _ in plan for b in bits}) == sum(len(bits) for bits, _ in plan)


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 90), (95, 90), (7, 7)], "a long, b long")
    found = {r.a: r.b for r in connected_components(edges).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {95: 90, 100: 90}
