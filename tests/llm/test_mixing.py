from collections import Counter

import numpy as np

from fleetpulse.llm.mixing import Mixture, draw_documents, mixed_documents, source_targets, split_blocks, word_count

MIX = Mixture(block_words=50, most_blocks=8, shard_words=2000)


def test_targets_share_out_what_exceeds_a_limit():
    targets = source_targets([100, 1000, 1000, 0, 10], Mixture())
    assert targets[0] == 200 and targets[3] == 0 and targets[4] == 20
    assert np.isclose(sum(targets), 1.5 * 2110)
    assert np.isclose(targets[2], 2 * targets[1])


def test_words_between_white_space(spark):
    texts = {None: 0, "": 0, " ": 0, "a": 1, "\n a\t\x0bb\f ": 2, "a\xa0b c\n": 2, "\r\n": 0, "a b": 2}
    frame = spark.createDataFrame([(x,) for x in texts], "text string")
    assert dict(frame.select("text", word_count("text")).collect()) == texts


def test_splitting_tree_deals_every_block_once():
    dealt = split_blocks([7, 0, 100, 1], 5, np.random.default_rng(1))
    assert dealt.shape == (5, 4) and dealt.sum(axis=0).tolist() == [7, 0, 100, 1]
    assert dealt.min() >= 0 and np.ptp(dealt.sum(axis=1)) <= 1


def test_mixture_meets_targets(spark):
    # Invented documents: one source holds most rows, one has a null name.
    rng = np.random.default_rng(2)
    names = ["b", "b", "b", "a", "ü", None]
    rows = [(i, "w " * int(rng.integers(0, 60)), names[i % 6], i) for i in range(1200)]
    rows += [(5000, None, "a", 1), (5001, "", "empty", 1), (3, "w", "b", 1), (3, "w", "b", 1), (None, "w", "b", 1)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    drawn = draw_documents(frame, MIX).collect()
    assert len(drawn) == len(rows)
    taken, sizes, targets = Counter(), Counter(), {}
    for x in drawn:
        assert x["size"] == len((x.row.text or "").split()) and len(x.shards) <= 2
        taken[x.row.source] += x["size"] * len(x.shards)
        sizes[x.row.source] += x["size"]
        targets[x.row.source] = x.target
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    assert np.allclose([targets[s] for s in order], source_targets([sizes[s] for s in order], MIX))
    for source in order:
        assert abs(taken[source] - targets[source]) <= 15
    again = draw_documents(frame.repartition(7), MIX).collect()
    key = lambda x: (x.row.doc_id or -1, x.row.text or "", x.row.source, x.shards)
    assert sorted(map(str, map(key, drawn))) == sorted(map(str, map(key, again)))
    mixed = mixed_documents(frame, MIX)
    assert mixed.columns == frame.columns and mixed.count() == sum(len(x.shards) for x in drawn)
    assert mixed_documents(frame.limit(0), MIX).count() == 0
