import re

import numpy as np
import pytest

from fleetpulse.llm.substring_dedup import remove_repeats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(rows, window):
    words = [(i, WORD.findall(t or "")) for i, t in rows]
    least = {}
    for i, own in words:
        for at in range(len(own) - window + 1):
            key = tuple(own[at : at + window])
            least[key] = min(i, least.get(key, i))
    out = []
    for i, own in words:
        gone = set()
        for at in range(len(own) - window + 1):
            if least[tuple(own[at : at + window])] < i:
                gone.update(range(at, at + window))
        out.append((i, len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone)))
    return sorted(out)


@pytest.mark.parametrize("window, prefix, most_rows", [(12, 4, 100_000), (12, 4, 5), (50, 16, 100_000)])
def test_matches_brute_force(spark, window, prefix, most_rows):
    # Invented texts that share passages of various lengths, whole copies included.
    rng = np.random.default_rng(8)
    text = lambda n: "  ".join(rng.choice(["é", "bb", "C", "dd.", "eeeeeeeeee"], n))
    shared = [text(n) for n in (11, 12, 13, 40, 49, 50, 51, 120)]
    rows = []
    for i in range(80):
        parts = [text(int(rng.integers(0, 90))) for _ in range(3)]
        parts.insert(1, shared[int(rng.integers(0, len(shared)))])
        rows.append((i, "\n".join(parts)))
    rows += [(100, rows[3][1]), (2, rows[5][1]), (101, None), (102, ""), (103, "word " * 300), (104, "word " * 70)]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, n_words int")
    got = remove_repeats(frame, window, prefix, most_rows).collect()
    assert sorted(tuple(r) for r in got) == plain(rows, window)


def test_null_ids_and_no_documents(spark):
    rows = [(None, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.n_removed for r in remove_repeats(frame, 4, 2).collect()} == {0}
    assert remove_repeats(frame.limit(0), 4, 2).count() == 0
