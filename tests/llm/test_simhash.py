import numpy as np
import pandas as pd
import pytest
import xxhash

from fleetpulse.llm import simhash


def plain_fingerprint(text, shingle=3):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\x0c\r":
        text = text.replace(c, " ")
    words = [w for w in text.split(" ") if w]
    if not words:
        return 0
    size = min(shingle, len(words))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + size]).encode(), 42)
        for i in range(len(words) - size + 1)
    ]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, most=3):
    ids = sorted(prints)
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for i in ids:
            for j in ids:
                if bin(prints[i] ^ prints[j]).count("1") <= most and label[j] != label[i]:
                    label[i] = label[j] = min(label[i], label[j])
                    changed = True
    return label


def test_documents_match_brute_force(spark):
    # Invented texts: copies, near copies, odd spacing and empty ones.
    rng = np.random.default_rng(5)
    vocabulary = ["Ärger", "one", "Two", "three", "four five", "x" * 40, "6", "7,"]
    texts = [" ".join(rng.choice(vocabulary, rng.integers(1, 60))) for _ in range(60)]
    texts += [None, "", " \n\t ", "one", "ONE", "one  two", texts[0], texts[1] + " end", "a " * 5000]
    rows = list(enumerate(texts, start=7)) + [(7, texts[0])]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = simhash.near_duplicates(frame).collect()
    assert len(got) == len(rows)
    expected = {i: plain_fingerprint(t) for i, t in rows}
    labels = plain_components(expected)
    for row in got:
        assert int(row.fingerprint, 16) == expected[row.doc_id]
        assert row.component_id == labels[row.doc_id]


@pytest.mark.parametrize("most_rows", [40, 50_000])
def test_trie_join_finds_every_component(spark, most_rows):
    # Chains of small changes around few centers, so that blocks are crowded.
    rng = np.random.default_rng(1)
    values = []
    for center in rng.integers(0, 1 << 63, 12):
        value = int(center)
        for _ in range(25):
            for bit in rng.integers(0, 64, rng.integers(1, 6)):
                value ^= 1 << int(bit)
            values.append(value)
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    frame = spark.createDataFrame(pd.DataFrame({"fingerprint": signed}))
    links = simhash.linked_fingerprints(frame, most_rows=most_rows).collect()
    number = {v: i for i, v in enumerate(sorted(set(signed)))}
    expected = plain_components({i: v & (1 << 64) - 1 for v, i in number.items()})
    label = {i: i for i in number.values()}
    for _ in range(len(number)):
        before = dict(label)
        for link in links:
            a, b = number[link.a], number[link.b]
            assert expected[a] == expected[b]
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            break
    assert label == expected


def test_no_documents(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
