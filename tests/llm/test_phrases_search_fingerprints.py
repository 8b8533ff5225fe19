"""Set phrases, ranked search and fingerprints against SQL and plain versions, on small rows made up here."""

from __future__ import annotations

import random
from hashlib import sha256

import duckdb
import numpy as np
import pytest

from cofollow.llm import fingerprints, phrases, search
from cofollow.llm.shingles import shingle_set
from tests.conftest import rows_of, sql_rows

SCHEMA = "doc_id long, text string, lang string, n long, term string, part int, phrase string, score double"


def rows() -> list[tuple]:
    """Odd texts, repeated phrases across separators and languages, and repeated rows."""
    draw = random.Random(5)
    vocabulary = ["New", "york", "city", "é", "日本", "a", "b1", "x y", "\x00", "it's"]
    found = [None, "", " \t\n", "one", "ONE one", "new york city. " * 12, "a " * 5000, "New\tYork  city;a b1" * 11]
    for _ in range(150):
        marks = [draw.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", "\x0b"]) for _ in range(40)]
        found.append("".join(draw.choice(vocabulary) + mark for mark in marks))
    langs = ["en", None, "fr", "und"]
    made = [(i * 3, text, langs[i % 4] if i > 7 else "en", 1, "t", 2, "p", 0.5) for i, text in enumerate(found)]
    return made + made[5:7]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def views(docs, items=None) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    tables = {"documents": docs.select("doc_id", "text", "lang").toArrow()}
    if items is not None:
        tables["benchmark"] = items.toArrow()
    for name, table in tables.items():
        con.register(name, table)
    return con


def test_set_phrases(docs, empty):
    got = rows_of(phrases.set_phrases(docs))
    assert got == sql_rows(views(docs), phrases.SET_PHRASES_SQL)
    assert any(row[2] == "new york city" for row in got)
    assert phrases.set_phrases(empty).count() == 0


def test_longer_phrases(spark):
    text = "one two three four. " * 20 + "two three. " * 30
    got = phrases.set_phrases(spark.createDataFrame([(text, None)], "text string, lang string"), longest=4).orderBy("rank").collect()
    found = [(r.lang, r.phrase, r.a, r.l, r.r, r.n) for r in got]
    assert found == [("und", "two three", 50, 50, 50, 140), ("und", "one two three four", 20, 20, 20, 140)]


@pytest.fixture(scope="module")
def items(spark):
    made = [(1, "new york, New York"), (2, "日本 é b1"), (3, None), (4, ""), (5, "nowhere"), (6, "a a a city"), (6, "a a a city")]
    return spark.createDataFrame(made, "item_id long, text string")


def test_ranked_documents(spark, docs, items, empty):
    once = docs.dropDuplicates(["doc_id"])
    expected = sql_rows(views(once, items.distinct()), search.RANK_DOCUMENTS_SQL)
    assert rows_of(search.rank_documents(once, items)) == expected
    repeated = search.rank_documents(docs, items).collect()
    assert len({(r.item_id, r.rank) for r in repeated}) == len(repeated)
    assert search.rank_documents(empty, items).count() == 0
    assert search.rank_documents(docs, items.where("false")).count() == 0


def test_search_in_blocks(docs, items, monkeypatch):
    whole = rows_of(search.rank_documents(docs, items))
    monkeypatch.setattr(search, "ITEM_CHARS", 10)
    assert rows_of(search.rank_documents(docs, items)) == whole


def test_balls_leave_out_nothing():
    """Searching a tree of many balls finds what scoring every document finds."""
    draw = random.Random(9)
    held = {d: {draw.randrange(300): draw.randrange(1, 10**9) for _ in range(draw.randrange(1, 12))} for d in range(1500)}
    held |= {d: held[7] for d in range(1500, 1700)}
    entries = np.array([(d, t, v) for d, terms in held.items() for t, v in terms.items()])
    tree = search.Ball(np.arange(1700), *entries.T)
    for _ in range(40):
        wanted = {draw.randrange(300): draw.randrange(1, 4) for _ in range(15)} | {t: 1 for t in held[draw.randrange(1700)]}
        term = np.array(sorted(wanted))
        best: list = []
        search.search(tree, term, np.array([wanted[t] for t in term]), best, 20)
        plain = sorted((-sum(n * held[d].get(t, 0) for t, n in wanted.items()), d) for d in held)
        assert sorted((-score, -doc) for score, doc in best) == [p for p in plain if p[0] < 0][:20]


def test_fingerprints(spark, docs, empty):
    got = fingerprints.fingerprints(docs).collect()
    order = sorted((i, text or "") for i, text, *_ in rows())
    assert sorted((r.doc_id, r.n_chars) for r in got) == [(i, len(text)) for i, text in order]
    edited = []
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        tail = len(text) // 4
        edited.append((i, sha256((text[: len(text) - tail] + after[:tail]).encode()).hexdigest()))
    assert sorted((r.doc_id, r.edited_sha256) for r in got) == sorted(edited)
    by_text = {}
    for r in got:
        assert by_text.setdefault(dict(order)[r.doc_id], r.fingerprint) == r.fingerprint
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert fingerprints.fingerprints(empty).count() == 0
    alone = fingerprints.fingerprints(docs.where("doc_id = 24")).first()
    assert alone.near_next == 1


def test_likeness_is_near_the_share_of_common_shingles():
    draw = random.Random(3)
    errors = []
    for size in (1, 3, 8, 60, 400, 3000):
        for share in (0.0, 0.3, 0.6, 0.9, 1.0):
            words = [str(draw.random()) for _ in range(size + 4)]
            cut = int(len(words) * share)
            other = words[:cut] + [str(draw.random()) for _ in range(len(words) - cut)]
            a, b = (set(shingle_set(" ".join(w)).tolist()) for w in (words, other))
            found = fingerprints.likeness(*(fingerprints.fingerprint(" ".join(w)) for w in (words, other)))
            errors.append(abs(found - len(a & b) / len(a | b)))
    assert max(errors) < 0.15 and sum(errors) / len(errors) < 0.03
    assert fingerprints.likeness(b"", fingerprints.fingerprint("one")) == 0
