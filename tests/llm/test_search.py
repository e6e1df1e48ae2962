"""Ranked search against scores of all texts for all queries."""

import math
import random
import re
from collections import Counter

import pytest

from meteoframe.llm import search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))


def ranked(texts, queries, k):
    counts = [(key, Counter(terms(text))) for key, text in texts]
    counts = [(key, own) for key, own in counts if own]
    n_docs, total = len(counts), sum(own.total() for _, own in counts)
    held = Counter(term for _, own in counts for term in own)
    out = []
    for name in dict.fromkeys(name for name, _ in queries):
        wanted = {term for other, text in queries if other == name for term in terms(text)}
        found = []
        for key, own in counts:
            m = 50 + 50 * own.total() * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[t] + 1))) * (1000000000 * own[t] // (1000 * own[t] + 20 * m)) for t in wanted if t in own)
            if score > 0 and key is not None:
                found.append((-score, key))
        out += [(name, rank, key, -score) for rank, (score, key) in enumerate(sorted(found)[:k], 1)]
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def texts():
    chance = random.Random(7)
    words = [f"w{i}" for i in range(400)] + ["Ärger", "ärger", "ÉTÉ", "naïve", "x1", "42"]
    prose = lambda n: " ".join(words[int(len(words) * chance.random() ** 3)] for _ in range(n))
    rows = [prose(chance.choice((1, 5, 30, 200, 3000))) for _ in range(150)]
    rows += [rows[3]] * 8 + [None, "", " .;- \t", "W1, w2; (W1)", "w5 " * 9000, "w7\x00w8\x85w9 w10"]
    return list(enumerate(rows))


@pytest.mark.parametrize("queries_at_once", [1000, 2])
def test_ranks_match_scores_of_all_texts(spark, texts, monkeypatch, queries_at_once):
    monkeypatch.setattr(search, "QUERIES_AT_ONCE", queries_at_once)
    queries = [(1, "w1 W2 w3 w3"), (2, texts[3][1]), (3, None), (4, "unheard"), (5, "ÄRGER ärger w399"), (5, "w17"), (None, "w20 w21"), (6, texts[20][1])]
    rows = texts + [(None, "w1 w2"), (160, "w1 w2 w3")]
    frame = spark.createDataFrame([(key, text, 1.0) for key, text in rows], "doc_id long, text string, score double").repartition(3)
    items = spark.createDataFrame(queries, "item_id long, text string")
    for k in (5, 400):
        found = search.search(frame, "doc_id", "text", items, "item_id", "text", k)
        assert found.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, found.collect()), key=str) == ranked(rows, queries, k)
    for a, b in ((frame.limit(0), items), (frame, items.limit(0))):
        assert search.search(a, "doc_id", "text", b, "item_id", "text").count() == 0


def test_bounds_are_never_below_scores(spark, texts):
    index = search.build_index(spark.createDataFrame(texts, "doc_id long, text string"), "doc_id", "text").collect()
    docs = Counter()
    for row in index:
        if row.term is not None:
            docs[bytes(row.term)] += row.docs
    blocks = [row for row in index if row["keys"]]
    n_docs, n_terms = sum(len(row["keys"]) for row in blocks), sum(sum(row.lengths) for row in blocks)
    query = [term for term in docs if docs[term] < 60][:50]
    weights = search.Weights([(query, [docs[term] for term in query])], n_docs, n_terms)
    for row in blocks:
        for first, bounds in weights.bounds(row.lengths, bytes(row.slices)):
            for place, bound in enumerate(bounds[0]):
                own = Counter(search.terms_of((texts[row["keys"][first + place]][1]).encode()))
                assert bound >= weights.score(0, own, own.total())
