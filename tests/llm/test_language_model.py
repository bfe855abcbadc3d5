import itertools
import math
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from fleetpulse.llm import language_model as lm


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(1)
    start, moves, emits = rng.dirichlet([1] * 3), rng.dirichlet([1] * 3, 3), rng.dirichlet([1] * 4, 3).T
    model = lm.HiddenMarkovModel(start, moves, emits)
    texts = [np.array(x, np.uint16) for x in ([0], [3, 1, 2, 2], [1, 1], [2, 0, 3, 1])]
    for text, found in zip(texts, model.log_likelihoods(texts)):
        total = sum(
            math.prod([start[p[0]], *(moves[a, b] for a, b in zip(p, p[1:])), *(emits[s, k] for s, k in zip(text, p))])
            for p in itertools.product(range(3), repeat=len(text))
        )
        assert math.isclose(found, math.log(total))
    # Expected counts are those of all paths, weighted by their chance.
    text = texts[1]
    _, moved, emitted = model.expected_counts(text[None], np.array([True]), start)
    assert math.isclose(moved.sum(), 3) and math.isclose(emitted.sum(), 4)
    assert np.allclose(emitted.sum(axis=1), np.bincount(text, minlength=4))


def test_scores(spark):
    # Invented texts in two made-up languages that share no word.
    rng = np.random.default_rng(2)
    tongues = [[a + b for a in x for b in y] for x, y in ((["ba", "do", "ki"], ["n", "r", "ß"]), (["Eu", "oa"], ["mm", "tt", "vv"]))]
    rows = [(i, " ".join(rng.choice(tongues[i % 2], rng.integers(1, 90)))) for i in range(300)]
    rows += [(300, None), (301, ""), (302, "unseen ban"), (302, "ban " * 9000), (303, "Unseen\n ban"), (None, "ban")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    scored = lm.score_texts(frame.withColumn("score", F.lit(1)), F.col("doc_id") % 5 == 2, 3).collect()
    assert len(scored) == len(rows)
    tokens = lambda text: [*re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower()), None]
    held_out = lambda i: i is not None and i % 5 == 2
    counts = Counter(x for i, text in rows if not held_out(i) for x in tokens(text))
    total, kinds = sum(counts.values()), len(counts)
    expected = Counter()
    for i, text in rows:
        own = tokens(text)
        base = sum(math.log10((counts[x] + 0.5) / (total + 0.5 * (kinds + 1))) for x in own)
        expected[i, held_out(i), len(own), sum(counts[x] > 0 for x in own), total, round(base, 6)] += 1
    assert Counter((*x[:5], round(x.base_score, 6)) for x in scored) == expected
    unseen = [x for x in scored if x.held_out and x.doc_id < 300]
    assert sum(x.score for x in unseen) > sum(x.base_score for x in unseen) * 0.85
    assert all(x.score < 0 for x in scored)
    assert lm.score_texts(frame.limit(0), F.lit(False)).count() == 0
