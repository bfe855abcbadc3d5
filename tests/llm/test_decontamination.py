import re

import numpy as np
import pytest

from fleetpulse.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(text, items, window):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        theirs = words(passage)
        size = min(window, len(theirs))
        if not size:
            continue
        runs = {tuple(theirs[i : i + size]) for i in range(len(theirs) - size + 1)}
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in runs:
                hit.update(range(i, i + size))
                found.update([] if item is None else [str(item)])
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("most_patterns", [15, 500_000])
def test_matches_brute_force(spark, most_patterns):
    # Invented texts over few words, so that passages overlap and repeat.
    rng = np.random.default_rng(3)
    vocabulary = ["the", "Über", "cat", "sat,", "on-a", "mat."]
    text = lambda n: " ".join(rng.choice(vocabulary, n))
    items = [(i, text(int(n))) for i, n in enumerate(rng.integers(4, 14, 25))]
    items += [(10, "solitary"), (11, ""), (12, None), (None, "quite unusual"), (2, "odd one")]
    documents = [(i, text(int(n)), "x") for i, n in enumerate(rng.integers(0, 900, 40))]
    documents += [(90, None, None), (91, "", "x"), (92, "A SOLITARY, odd one", "x"), (92, "?", "x")]
    documents += [(93, "quite unusual " + items[0][1], "x")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    frame = spark.createDataFrame(documents, "doc_id long, text string, passage string")
    marked = decontamination.mark_passages(frame, benchmark, 8, most_patterns).collect()
    assert len(marked) == len(documents)
    for row in marked:
        hit = sum(end - start for start, end in row.passages.spans)
        expected = plain_search(row.text, items, 8)
        assert (row.passages.n_words, hit, row.passages.items) == expected
    kept = decontamination.without_passages(frame, benchmark, 8)
    assert kept.columns == frame.columns
    clean = sorted(i for i, t, _ in documents if not plain_search(t, items, 8)[1])
    assert sorted(r.doc_id for r in kept.collect()) == clean


def test_without_benchmark_or_documents(spark):
    nothing = spark.createDataFrame([], "item_id long, text string")
    documents = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    assert decontamination.mark_passages(documents, nothing).first().passages.n_words == 2
    assert decontamination.without_passages(documents.limit(0), nothing).count() == 0
