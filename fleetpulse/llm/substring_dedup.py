"""Removal of passages that already stand in an earlier document.

The repeats are the deep nodes of a suffix tree over the words of all
documents: a node ``window`` words below the root that holds suffixes of two
documents is a passage they share. No task holds the whole tree. Suffixes are
split by a prefix into subtrees that fit into memory:

* From the ``prefix`` word runs that a window contains, the one with the least
  hash stands for it. Equal windows choose equal runs, so the subtrees of
  different runs share no deep node. Runs found in one document only cannot
  lead to a repeat, and their suffixes are left out.
* Of a subtree only the nodes at window depth are made, by sorting hashes of the
  windows; each keeps the smallest document id below it.
* Where one run has more than ``most_rows`` suffixes, the prefix is extended to
  the full window. Such a subtree is a single deep node, of which only the
  smallest id is needed, and that is aggregated before the shuffle.

Labels are 64-bit hashes below a 64-bit prefix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.components import saved
from fleetpulse.llm.words import (
    U64,
    Words,
    join_words,
    pieces,
    run_hashes,
    sliding,
    whole_groups,
    word_hashes,
    words_of,
)

_PLACE = U64((1 << 28) - 1)


def _subtrees(
    words: Words, hashes: np.ndarray, window: int, prefix: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Group the window starts of each text by the word run that stands for them.
    Returns for each group its run's hash, text, first window and end."""
    runs = run_hashes(hashes, prefix)
    marked = (runs & ~_PLACE) | np.arange(len(runs), dtype=U64)
    chosen = (sliding(marked, window - prefix + 1, np.minimum) & _PLACE).astype(np.int64)
    text = words.rows()[: len(chosen)]
    start = np.flatnonzero(np.arange(len(chosen)) + window <= words.first[1:][text])
    chosen, text = chosen[start], text[start]
    new = np.flatnonzero(
        np.r_[True, (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])][: len(start)]
    )
    last = np.r_[new[1:], len(start)][: len(new)] - 1
    return runs[chosen[new]].view(np.int64), text[new], start[new], start[last] + 1


def repeated_spans(
    documents: DataFrame, window: int = 50, prefix: int = 16, most_rows: int = 100_000
) -> DataFrame:
    """Word spans of ``documents`` (``doc_id``, ``text``, ``text_hash``) that
    windows also starting in a document with a smaller id cover."""
    ids = "doc_id long, text_hash long"

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = words_of(piece["text"])
            run, text, _, _ = _subtrees(words, word_hashes(words), window, prefix)
            kept, times = np.unique(np.stack([text, run]), axis=1, return_counts=True)
            rows = pa.array(kept[0])
            yield pa.RecordBatch.from_arrays(
                [piece["doc_id"].take(rows), piece["text_hash"].take(rows), pa.array(kept[1]), pa.array(times)],
                ["doc_id", "text_hash", "run", "times"],
            )

    runs = documents.where("doc_id IS NOT NULL").mapInArrow(find_runs, f"{ids}, run long, times long")
    shared = saved(
        runs.groupBy("run")
        .agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.sum("times").alias("rows"))
        .where("low < high")
        .select("run", (F.col("rows") > most_rows).alias("crowded"))
    )

    def find_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = words_of(piece["text"])
            hashes = word_hashes(words)
            labels = run_hashes(hashes, window)
            run, text, start, end = _subtrees(words, hashes, window, prefix)
            kept = np.zeros(len(run), bool)
            bounds = np.searchsorted(text, np.arange(len(piece) + 1))
            for i in range(len(piece)):
                own = slice(bounds[i], bounds[i + 1])
                kept[own] = np.isin(run[own], piece["runs"][i].values.to_numpy())
            run, text, start, end = (x[kept] for x in (run, text, start, end))
            paths = [labels[a:b].tobytes() for a, b in zip(start.tolist(), end.tolist())]
            rows = pa.array(text)
            yield pa.RecordBatch.from_arrays(
                [
                    piece["doc_id"].take(rows),
                    piece["text_hash"].take(rows),
                    pa.array(run),
                    pa.array(start - words.first[text]),
                    pa.array(paths, pa.binary()),
                ],
                ["doc_id", "text_hash", "run", "start", "labels"],
            )

    def suffixes(chosen: DataFrame) -> DataFrame:
        """Suffixes of the documents that fall under the chosen runs."""
        wanted = runs.join(chosen, "run").groupBy("doc_id", "text_hash").agg(F.collect_list("run").alias("runs"))
        return documents.join(wanted, ["doc_id", "text_hash"]).mapInArrow(
            find_suffixes, f"{ids}, run long, start long, labels binary"
        )

    def build_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "run", 1 << 15):
            labels = table["labels"].combine_chunks()
            label = np.frombuffer(b"".join(labels.to_pylist()), np.int64)
            count = np.diff(np.frombuffer(labels.buffers()[1], np.int32)[labels.offset :][: len(labels) + 1]) // 8
            row = np.repeat(np.arange(len(count)), count)
            doc, run = table["doc_id"].to_numpy()[row], table["run"].to_numpy()[row]
            order = np.lexsort((doc, label, run))
            node = np.r_[True, (np.diff(label[order]) != 0) | (np.diff(run[order]) != 0)][: len(order)]
            least = doc[order][np.flatnonzero(node)][np.cumsum(node) - 1]
            repeat = np.zeros(len(order), bool)
            repeat[order] = doc[order] > least
            place = table["start"].to_numpy()[row] + np.arange(len(row)) - (np.cumsum(count) - count)[row]
            row, place = row[repeat], place[repeat]
            new = np.r_[True, (np.diff(row) != 0) | (np.diff(place) != 1)][: len(row)]
            first = np.flatnonzero(new)
            last = np.r_[first[1:], len(row)][: len(first)] - 1
            rows = pa.array(row[first])
            yield pa.RecordBatch.from_arrays(
                [
                    table["doc_id"].combine_chunks().take(rows),
                    table["text_hash"].combine_chunks().take(rows),
                    pa.array(place[first]),
                    pa.array(place[last] + window),
                ],
                ["doc_id", "text_hash", "start", "end"],
            )

    spans = f"{ids}, start long, end long"
    held = (
        suffixes(shared.where("NOT crowded").select("run"))
        .repartition("run")
        .sortWithinPartitions("run")
        .mapInArrow(build_subtrees, spans)
    )

    def single_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.slice(at, 4096)
                labels = part["labels"].to_pylist()
                count = np.array([len(x) // 8 for x in labels], np.int64)
                row = np.repeat(np.arange(len(count)), count)
                place = part["start"].to_numpy()[row] + np.arange(len(row)) - (np.cumsum(count) - count)[row]
                rows = pa.array(row)
                yield pa.RecordBatch.from_arrays(
                    [
                        part["doc_id"].take(rows),
                        part["text_hash"].take(rows),
                        part["run"].take(rows),
                        pa.array(np.frombuffer(b"".join(labels), np.int64)),
                        pa.array(place),
                    ],
                    ["doc_id", "text_hash", "run", "label", "start"],
                )

    crowded = shared.where("crowded").select("run")
    if crowded.isEmpty():
        return held
    single = suffixes(crowded).mapInArrow(
        single_windows, f"{ids}, run long, label long, start long"
    )
    nodes = single.groupBy("run", "label").agg(F.min("doc_id").alias("least"))
    repeats = single.join(nodes, ["run", "label"]).where("doc_id > least")
    return held.union(
        repeats.select("doc_id", "text_hash", "start", (F.col("start") + window).alias("end"))
    )


def remove_repeats(
    documents: DataFrame, window: int = 50, prefix: int = 16, most_rows: int = 100_000
) -> DataFrame:
    """Remove each word that a repeated passage of ``window`` or more words covers.

    A passage is repeated if its words also stand in a document with a smaller
    ``doc_id``; all passages are judged on the given texts, not on what is
    left. Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text``: the
    other words with one space between them. Null texts have no words. Rows
    with a null id are returned whole and make no others go. Rows that share an
    id never remove words from each other.
    """
    documents = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    spans = (
        repeated_spans(documents, window, prefix, most_rows)
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = words_of(piece["text"])
            change = np.zeros(len(words.starts) + 1, np.int64)
            for i in np.flatnonzero(piece["starts"].is_valid().to_numpy(zero_copy_only=False)):
                np.add.at(change, words.first[i] + piece["starts"][i].values.to_numpy(), 1)
                np.add.at(change, words.first[i] + piece["ends"][i].values.to_numpy(), -1)
            kept = np.cumsum(change[:-1]) == 0
            left = np.diff(np.r_[0, np.cumsum(kept)][words.first])
            yield pa.RecordBatch.from_arrays(
                [
                    piece["doc_id"],
                    pa.array(words.counts()),
                    pa.array(words.counts() - left),
                    join_words(words, kept),
                ],
                ["doc_id", "n_words", "n_removed", "kept_text"],
            )

    return documents.join(spans, ["doc_id", "text_hash"], "left").mapInArrow(
        cut, "doc_id long, n_words long, n_removed long, kept_text string"
    )


def deduplicated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts and the digest of what is left of each document after
    passages of 50 words or more from earlier documents are removed."""
    left = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    digest = F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    return left.select("doc_id", "n_words", "n_removed", digest)
