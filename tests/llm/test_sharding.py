from collections import defaultdict

import numpy as np

from fleetpulse.llm.sharding import assign_shards


def test_shards_are_even_and_keep_equal_texts_together(spark):
    # Invented texts; one is repeated in a third of the rows, some a few times.
    rng = np.random.default_rng(4)
    rows = [(i, "x" * int(rng.pareto(1.5) * 50) + str(i % 2500)) for i in range(4000)]
    rows += [(i, "common text " * 9) for i in range(4000, 6000)]
    rows += [(7, None), (8, None), (9, ""), (9, ""), (None, "y")]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, place int")
    placed = assign_shards(frame.drop("place"), 8).collect()
    assert len(placed) == len(rows)
    sizes, slots, homes, weight = defaultdict(int), defaultdict(list), defaultdict(set), defaultdict(int)
    for x in placed:
        assert x.place["size"] == len(x.text or "") + 8
        sizes[x.place.shard] += x.place["size"]
        slots[x.place.shard].append(x.place.slot)
        homes[x.text].add(x.place.shard)
        weight[x.text] += x.place["size"]
    share = sum(sizes.values()) / 8
    assert len(sizes) == 8 and max(sizes.values()) < 1.03 * share and min(sizes.values()) > 0.97 * share
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert {text for text, shards in homes.items() if len(shards) > 1} <= {t for t, n in weight.items() if n > share}


def test_few_or_no_documents(spark):
    frame = spark.createDataFrame([(1, "a"), (2, "a")], "doc_id long, text string")
    assert {x.place.slot for x in assign_shards(frame, 3).collect()} <= {0, 1}
    assert assign_shards(frame.limit(0), 3).count() == 0
