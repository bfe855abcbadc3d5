"""Ranks equal those of a plain loop over all documents and queries."""

import math
import random
import re
from collections import Counter

import pytest

from fleetpulse.llm import lexical_search
from fleetpulse.llm.lexical_search import benchmark_matches, rank_documents, share_terms

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return [re.sub("[A-Z]", lambda x: x[0].lower(), x) for x in TERM.findall(text or "")]


def plain_ranks(documents, queries, top=50):
    counts = [(doc_id, Counter(terms(text))) for doc_id, text in documents]
    total = sum(1 for _, c in counts if c)
    length = sum(sum(c.values()) for _, c in counts)
    holding = Counter(x for _, c in counts for x in c)
    wanted = {}
    for query, text in queries:
        wanted.setdefault(query, set()).update(terms(text))
    out = []
    for query, words in wanted.items():
        scored = []
        for doc_id, c in counts:
            if not c:
                continue
            m = 100 - 50 + (50 * sum(c.values()) * total) // length
            weight = lambda x: math.floor(1000 * math.log((2 * total + 2) / (2 * holding[x] + 1)))
            score = sum(weight(x) * ((1000000000 * c[x]) // (1000 * c[x] + 20 * m)) for x in words if c[x])
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        out += [(query, rank, x[2], -x[0]) for rank, x in enumerate(sorted(scored)[:top], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("most", [50_000, 9])
def test_equals_plain_ranks(spark, monkeypatch, most):
    monkeypatch.setattr(lexical_search, "MOST_TERMS", most)  # the smaller bound takes several passes
    draw = random.Random(3)
    words = ["The", "the", "straße", "Éa", "b2", "x_y", "rare", "a-b", "\x00", "zz", "q"]
    documents = [(i, " ".join(draw.choices(words, k=draw.randrange(30)))) for i in range(300)]
    documents += [(1000, None), (1001, ""), (1002, documents[5][1]), (1003, documents[5][1]), (None, "rare the"), (1004, "q " * 20000)]
    queries = [(i, " ".join(draw.choices(words, k=5))) for i in range(12)] + [(3, "rare"), (90, None), (91, "unheard"), (None, "the")]
    frame = spark.createDataFrame([(*x, 1) for x in documents], "doc_id long, text string, score int").repartition(4)
    found = rank_documents(frame, spark.createDataFrame(queries, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == plain_ranks(documents, queries)


def test_shared_sums_make_up_each_query():
    draw = random.Random(8)
    queries = [draw.sample(range(40), draw.randrange(1, 20)) for _ in range(60)]
    plan = share_terms(queries, 40)
    members = [[x] for x in range(40)]
    for left, right in plan.rounds:
        members += [members[a] + members[b] for a, b in zip(left, right)]
    assert len(members) == plan.size
    for query, part in zip(queries, plan.parts):
        assert sorted(x for sums in part for x in members[sums]) == sorted(query)
    assert plan.size - 40 + sum(map(len, plan.parts)) < sum(map(len, queries))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, item_id long, text string")
    some = spark.createDataFrame([(1, 1, "word")], none.schema)
    for documents, queries in ((none, some), (some, none), (none, none)):
        assert rank_documents(documents, queries).collect() == []


def test_registered_ranks(spark, sf0001):
    documents, items = (
        [tuple(r) for r in spark.read.parquet(f"{sf0001}/{t}.parquet").select(key, "text").collect()]
        for t, key in (("documents", "doc_id"), ("benchmark", "item_id"))
    )
    assert sorted(map(tuple, benchmark_matches(spark, sf0001).collect()), key=str) == plain_ranks(documents, items)
