import numpy as np
import pytest

from fleetpulse.llm.embedding_dedup import Search, near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, kept string"


def plain(rows, threshold=0.98):
    def unit(x):
        if x is None or None in x or not np.isfinite(x).all() or not np.any(x):
            return None
        x = np.array(x, np.float32).astype(float)
        return x / np.linalg.norm(x)

    units = [unit(x[1]) if x[2] is not None else None for x in rows]
    links = {i: set() for i in range(len(rows))}
    for i in links:
        for j in links:
            if i != j and units[i] is not None and units[j] is not None and rows[i][2] == rows[j][2]:
                if len(units[i]) == len(units[j]) and units[i] @ units[j] >= threshold:
                    links[i].add(j)
    out = []
    for i in links:
        seen, left = {i}, [i]
        while left:
            left = [k for j in left for k in links[j] - seen]
            seen.update(left)
        least = min(rows[j][0] for j in seen)
        out.append((rows[i][0], len(links[i]), least, least == rows[i][0]))
    return sorted(out)


@pytest.mark.parametrize("most_members", [7, 2048])
def test_finds_links_and_components(spark, most_members):
    rng = np.random.default_rng(6)
    centers = rng.standard_normal((300, 16))
    vectors = [c + rng.standard_normal(16) * 0.05 for c in centers for _ in range(int(rng.integers(1, 4)))]
    vectors += [centers[0] + rng.standard_normal(16) * 0.07 for _ in range(60)]
    rows = [(i, x.tolist(), int(i % 7 == 0), "x") for i, x in enumerate(vectors)]
    odd = [rows[3][1], rows[3][1], None, [0.0] * 16, [None] * 16, [float("nan")] * 16, [float("inf")] * 16, [], [1.0], [2.0]]
    odd += [[x * 1e-30 for x in rows[3][1]]]
    rows += [(5000 + i, x, rows[3][2], "x") for i, x in enumerate(odd)]
    rows += [(6000, rows[3][1], None, "x"), rows[3]]
    found = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), Search(most_members=most_members)).collect()
    got, expected = sorted(map(tuple, found)), plain(rows)
    assert got == expected


@pytest.mark.parametrize("most_members", [11, 2048])
def test_joins_tight_groups_that_lie_near_each_other(spark, most_members):
    rng = np.random.default_rng(3)
    axes = np.linalg.qr(rng.standard_normal((64, 64)))[0]
    centers = [axes[0], 0.985 * axes[0] + np.sqrt(1 - 0.985**2) * axes[1], axes[2]]
    vectors = [c + rng.standard_normal(64) * 0.002 for c in centers for _ in range(40)]
    rows = [(i, x.tolist(), 1, "x") for i, x in enumerate(vectors)]
    found = near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA), Search(most_members=most_members)).collect()
    assert sorted(map(tuple, found)) == plain(rows)
    assert {x.component_id for x in found} == {0, 80}


def test_no_vectors(spark):
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
