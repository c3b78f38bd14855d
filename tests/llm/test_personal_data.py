"""Personal data by patterns and by the trained tagger. All names, numbers and addresses are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import product

import numpy as np
import pytest

from admitflow.llm.personal_data import add_spans, find_personal_data, pattern_spans, tagged_spans
from admitflow.llm.personal_examples import EXAMPLES
from admitflow.llm.personal_tagger import KINDS, TAGS, read_marks, read_tokens, train

# As in the library's own examples, but with other people, numbers and places.
HELD_OUT = """
Please call Mr. [name Edgar Molina] on [phone (617) 555-0111].
Kind regards, [name Bettina Graf]
Dear Mrs. [name Orla Keane], we got it.
My name is [name Kofi Mensah] and this is it.
Phone: [phone 415-555-0122]
Write to [email mia dot frank at example dot com] soon.
He lives at [address 12 Elm Street] today.
Frau [name Petra Sommer] ist da.
Send it to [address 77 River Road], thanks.
El señor [name Pablo Vidal] vive aqui.
The price rose to 1200 in 2020.
Order 555123 from 3 May
Nothing was said. Everyone left. Then the lights went out.
""".strip().split("\n")


@pytest.fixture(scope="module")
def tagger():
    return train(EXAMPLES)


def _plain_spans(text: str) -> list[tuple[int, int, str]]:
    def luhn(digits: str) -> bool:
        return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0

    def digits(m: re.Match) -> str:
        return re.sub("[^0-9]", "", m[0])

    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    found = [(*m.span(), kind) for kind, (p, holds) in kinds.items() for m in re.finditer(p, text) if holds(m)]
    return sorted(found, key=lambda s: (s[0], list(kinds).index(s[2])))


def test_patterns_match_their_plain_form():
    pick = random.Random(4)
    parts = ["@", ".", "-", "+", "_", "é", " ", "(", ")", "a", "b.c", "x@y.z", "1", "0", "255", "256", "1.2.3.4", "00007", "4111 1111 1111 1111", "+1 (212) 555-0100"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 40))) for _ in range(3000)]
    assert all(pattern_spans(text) == _plain_spans(text) for text in texts)
    assert sum(len(pattern_spans(text)) for text in texts) > 1000


@pytest.mark.parametrize("sign", ["a", "1", "1.", "+1", "1 ", "@", "a@", "."])
def test_very_long_runs_take_no_long_time(tagger, sign):
    text = sign * 200_000
    assert len(pattern_spans(text)) <= 50_000
    assert len(tagged_spans([text], tagger)) == 1


def test_tagger_finds_what_it_has_not_seen(tagger):
    right = found = wanted = 0
    for line in HELD_OUT:
        text, marks = read_marks(line)
        got = {(a, b, KINDS.index(kind)) for a, b, kind in tagger.spans(text)}
        right, found, wanted = right + len(got & set(marks)), found + len(got), wanted + len(marks)
    assert right >= 0.9 * wanted
    assert right >= 0.9 * found


def test_tags_are_the_likeliest_of_all(tagger):
    lines = ["Mr. Abel", "+1 at", "Dear Kim", "x", "", "7 Elm Road", "call 555"]
    tokens = read_tokens("\n".join(lines))
    scores, tags = tagger.scores(tokens), tagger.tag(tokens)
    for line in np.unique(tokens.line):
        own = np.flatnonzero(tokens.line == line)

        def total(path) -> float:
            moves = tagger.moves[-1, path[0]] + sum(tagger.moves[a, b] for a, b in zip(path, path[1:]))
            return moves + sum(scores[k, tag] for k, tag in zip(own, path, strict=True))

        assert total(tags[own]) == pytest.approx(max(map(total, product(range(TAGS), repeat=len(own)))), abs=1e-4)


def test_texts_do_not_change_each_other(tagger):
    texts = [read_marks(line)[0] for line in HELD_OUT] * 30 + ["", "\n\n", "x " * 70_000 + "\nDear Mrs. Orla Keane, hello"]
    together = tagged_spans(texts, tagger)
    assert together == [tagged_spans([text], tagger)[0] for text in texts]
    assert together[-1][-1][2] == "name"


def test_added_spans_never_overlap():
    assert add_spans([(5, 9, "email")], [(0, 5, "name"), (8, 12, "phone"), (9, 11, "name")]) == [(0, 5, "name"), (5, 9, "email"), (9, 11, "name")]


def test_odd_rows(spark):
    rows = [(1, "Dear Mrs. Orla Keane, write to é.a@example.org", "x"), (1, None, "x"), (None, "", None), (2, "10.0.0.1", "x"), (2, "10.0.0.1", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = [(r.doc_id, [tuple(s) for s in r.matched], [tuple(s) for s in r.spans]) for r in find_personal_data(docs).collect()]
    ip = [(0, 8, "ip")]
    mail = (32, 46, "email")
    assert got == [(1, [mail], [(10, 20, "name"), mail]), (1, [], []), (None, [], []), (2, ip, ip), (2, ip, ip)]
    assert find_personal_data(docs.limit(0)).count() == 0
