"""Token files give back exactly what the tokenizer makes of each text."""

import os
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fleetpulse.llm import range_coder, token_file

PATH = os.path.join(os.environ["TOKENIZER_DIR"], token_file.TOKENIZER_FILE)

# Odd texts, made up for the test.
TEXTS = [
    None, "", " ", "It's here, isn't it?  They'LL'ves go.", "a,b;c--d...e", "café café,́x́",
    "tab\tline\r\nfeed\x0bvt\x0cff\x1cfs\x85nel nbsp em", "<|endoftext|> a<|ENDOFTEXT|>b <|startoftext|>",
    "ΑΣ ΑΣ. ΣΣa", "12,345.67% $9 a1b2", "\U0001f600!\U0001f600 你好,世界", "x" * 5000, "the cat " * 3000,
    "İstanbul 'S 's' ''s \"'re\" ﬁn", "< | endoftext | > |a| <b>",
]


def expected(rows):
    tokenizer, start, out = Tokenizer.from_file(PATH), 0, []
    for doc_id, text in sorted(rows, key=lambda x: (x[0] is not None, x[0])):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [token_file.END_ID]
        out.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    return out


def test_words_are_encoded_like_whole_texts():
    tokenizer = Tokenizer.from_file(PATH)
    for most in (1000, 4):  # the smaller store forgets its words again and again
        known = token_file.WordCodes(PATH, most)
        for text in TEXTS:
            ids, sizes = known.encode(pa.array([text], pa.string()))
            assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [1], text
            assert sizes.tolist() == [len(ids)]


def test_file_round_trip(spark, monkeypatch):
    rows = [(7 * i % 101, text) for i, text in enumerate(TEXTS)] + [(None, "no id")]
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, part string")
    path = tempfile.mkdtemp(prefix="tokens-", dir="/tmp") + "/file"
    token_file.write_token_file(documents.repartition(3), path, PATH)
    read = token_file.read_token_counts(spark, path).collect()
    assert sorted(map(tuple, read), key=lambda x: x[1]) == expected(rows)


def test_empty_table(spark):
    path = tempfile.mkdtemp(prefix="tokens-", dir="/tmp") + "/file"
    token_file.write_token_file(spark.createDataFrame([], "doc_id bigint, text string"), path, PATH)
    assert token_file.read_token_counts(spark, path).collect() == []


def test_registered_columns(spark, sf0001):
    found = token_file.document_tokens(spark, sf0001)
    rows = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert sorted(map(tuple, found.collect())) == expected(map(tuple, rows))


@pytest.mark.parametrize("shape", [(1, 1), (5, 300), (40, 90)])
def test_blocks_are_independent(shape):
    draw = np.random.default_rng(shape[0])
    ids = np.minimum(draw.zipf(1.2, shape), 65535).astype(np.uint32)
    ids[:, shape[1] // 2 :] = ids[:, : shape[1] - shape[1] // 2]  # something to predict
    sizes = draw.integers(1, shape[1] + 1, shape[0])
    ids[np.arange(shape[1]) >= sizes[:, None]] = 0
    blocks = range_coder.encode(ids, sizes)
    assert (range_coder.decode(blocks, sizes) == ids[:, : sizes.max()]).all()
    for i in range(shape[0]):
        assert (range_coder.decode(blocks[i : i + 1], sizes[i : i + 1])[0] == ids[i, : sizes[i]]).all()
    damaged = bytearray(blocks[0])
    damaged[0] ^= 1
    with pytest.raises(ValueError):
        range_coder.decode([bytes(damaged)], sizes[:1])
