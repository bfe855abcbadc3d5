"""Exact text likelihoods under a hidden Markov language model.

Every word has a symbol: frequent words their own, others share one with the
words of like ending. Latent states emit symbols, and a symbol's words follow
their share in the training texts, with some chance left for unseen ones.
Baum-Welch fits the states: tasks gather expected counts over their part of the
training texts, and the driver adds up these tables, whose size doesn't depend
on the corpus. A text's likelihood then comes from the scaled forward recursion
over all of its words and the end that closes it.

A unigram model over the same tokens is scored along, as a base line.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.components import saved
from fleetpulse.llm.words import U64, Words, pieces, word_hashes, words_of

ENDINGS = 512
SEGMENT = 64
END = np.array([0x5EED], U64)  # stands for the end of a text among word hashes


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes and ending classes of all tokens, and where each text starts."""
    words: Words = words_of(texts, lower=True)
    last = words.data[words.ends - 1].astype(np.int64)
    before = np.where(words.ends - words.starts > 1, words.data[np.maximum(words.ends - 2, 0)], 0)
    ending = (last * 31 + before * 7) % ENDINGS
    at = words.first[1:]
    first = words.first + np.arange(len(words.first))
    return np.insert(word_hashes(words), at, END[0]), np.insert(ending, at, 0), first


def count_words(texts: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each ``word`` hash in ``text``, with its ``ending`` class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, most=8 << 20):
            hashes, endings, _ = _tokens(piece["text"])
            word, at, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(word.view(np.int64)), pa.array(endings[at]), pa.array(n)], ["word", "ending", "n"]
            )

    counted = texts.select("text").mapInArrow(run, "word long, ending long, n long")
    return counted.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Frequent words with their counts and symbols, and totals of the others' symbols."""

    words: np.ndarray
    counts: np.ndarray
    symbols: np.ndarray  # -1 for words that share the symbol of their ending
    tokens: int
    distinct: int
    class_logs: np.ndarray  # log10 of each ending class's smoothed size

    @property
    def size(self) -> int:
        return ENDINGS + int(self.symbols.max(initial=-1)) + 1

    @classmethod
    def of(cls, counts: DataFrame, own_share: float = 2.0**-12, listed_share: float = 2.0**-17) -> Vocabulary:
        """Words with at least ``listed_share`` of all tokens are listed, so at
        most 131,072; those with ``own_share``, at most 4096, have own symbols."""
        tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
        own = F.col("n") >= own_share * tokens
        listed = counts.where(F.col("n") >= listed_share * tokens).select("word", "n", own.alias("own")).collect()
        listed.sort(key=lambda x: x.word & (1 << 64) - 1)
        symbols, place = np.full(len(listed), -1, np.int64), 0
        for i, x in enumerate(listed):
            if x.own:
                symbols[i], place = ENDINGS + place, place + 1
        logs = np.full(ENDINGS, np.log10(0.5))
        for x in counts.where(~own).groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect():
            logs[x.ending] = np.log10(x.n + 0.5 * (x.v + 1))
        words = np.array([x.word for x in listed], np.int64).view(U64)
        return cls(words, np.array([x.n for x in listed], np.int64), symbols, tokens, distinct, logs)


def encode(rows: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Turn ``text`` into ``symbols`` and sum up what listed words add to both
    scores. ``unlisted`` has the hashes of all other words."""
    rows = rows.select(*[x for x in rows.columns if x != "text"], "text")
    shared = rows.sparkSession.sparkContext.broadcast(vocabulary)
    added = "n_tokens long, n_listed long, base double, within double, symbols binary, unlisted array<long>"
    names = [*rows.columns[:-1], *(x.split()[0] for x in added.split(", "))]
    schema = rows.drop("text")
    for column in added.split(", "):
        name, kind = column.split()
        schema = schema.withColumn(name, F.lit(None).cast(kind))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for piece in pieces(batches):
            hashes, endings, first = _tokens(piece["text"])
            at = np.minimum(np.searchsorted(known.words, hashes), max(0, len(known.words) - 1))
            listed = known.words[at] == hashes if len(known.words) else np.zeros(len(hashes), bool)
            count = np.where(listed, known.counts[at] if len(known.words) else 0, 0)
            symbol = np.where(listed, known.symbols[at] if len(known.words) else -1, -1)
            base = np.where(listed, np.log10(count + 0.5), 0.0)
            shares = symbol < 0
            within = np.where(shares, base - known.class_logs[endings], 0.0)
            symbol = np.where(shares, endings, symbol).astype(np.uint16)
            total = lambda x: np.diff(np.r_[0, np.cumsum(x)][first])
            others = hashes[~listed].view(np.int64)
            cuts = np.r_[0, np.cumsum(~listed)][first].astype(np.int32)
            columns = [
                pa.array(np.diff(first)),
                pa.array(total(listed).astype(np.int64)),
                pa.array(total(base)),
                pa.array(total(within)),
                pa.array([symbol[a:b].tobytes() for a, b in zip(first[:-1], first[1:])], pa.binary()),
                pa.ListArray.from_arrays(pa.array(cuts), pa.array(others)),
            ]
            yield pa.RecordBatch.from_arrays([*piece.columns[:-1], *columns], names)

    return rows.mapInArrow(run, schema.schema)


@dataclass
class HiddenMarkovModel:
    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # one row per symbol, one column per state

    def log_likelihoods(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log of each symbol sequence's chance, by the scaled forward
        recursion; all sequences take each step together."""
        length = np.array([len(x) for x in texts])
        order = np.argsort(-length, kind="stable")
        symbols = np.concatenate([texts[i] for i in order])
        length = length[order]
        begin = np.cumsum(length) - length
        active = np.searchsorted(-length, -np.arange(length[0]), "left")
        out = np.zeros(len(texts))
        alpha = np.broadcast_to(self.start, (len(texts), len(self.start)))
        for t, n in enumerate(active.tolist()):
            alpha = alpha[:n] @ self.moves if t else alpha[:n]
            alpha = alpha * self.emits[symbols[begin[:n] + t]]
            scale = alpha.sum(axis=1)
            out[:n] += np.log(scale)
            alpha /= scale[:, None]
        result = np.empty(len(texts))
        result[order] = out
        return result

    def expected_counts(self, lanes: np.ndarray, starts: np.ndarray, anywhere: np.ndarray):
        """Baum-Welch counts of equally long sequences. ``starts`` tells which
        open a text; the others start in a state drawn from ``anywhere``."""
        steps, states = lanes.shape[1], len(self.start)
        emits = self.emits[lanes.T]
        forward, scales = np.empty_like(emits), np.empty(emits.shape[:2])
        alpha = np.where(starts[:, None], self.start, anywhere)
        for t in range(steps):
            alpha = (alpha @ self.moves if t else alpha) * emits[t]
            scales[t] = alpha.sum(axis=1)
            alpha = alpha / scales[t][:, None]
            forward[t] = alpha
        moves, beta = np.zeros((states, states)), np.ones_like(alpha)
        for t in range(steps - 1, 0, -1):
            ahead = beta * emits[t] / scales[t][:, None]
            moves += forward[t - 1].T @ ahead
            forward[t] *= beta
            beta = ahead @ self.moves.T
        forward[0] *= beta
        flat, symbols = forward.reshape(-1, states), lanes.T.ravel()
        emitted = np.stack([np.bincount(symbols, flat[:, k], len(self.emits)) for k in range(states)], axis=1)
        return forward[0][starts].sum(axis=0), moves * self.moves, emitted


def _lanes(texts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Cut sequences into equally long segments, and their rests by length."""
    whole, rests = [], {}
    for text in texts:
        full = len(text) // SEGMENT
        whole += [(text[i * SEGMENT : (i + 1) * SEGMENT], i == 0) for i in range(full)]
        if len(text) % SEGMENT:
            rests.setdefault(len(text) % SEGMENT, []).append((text[full * SEGMENT :], full == 0))
    for group in [*(whole[i : i + 2048] for i in range(0, len(whole), 2048)), *rests.values()]:
        yield np.stack([x for x, _ in group]), np.array([x for _, x in group])


def _symbols(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint16) for x in column.to_pylist()]


def fit(encoded: DataFrame, symbols: int, states: int = 8, passes: int = 3, seeds: int = 200) -> HiddenMarkovModel:
    """Fit states to all ``symbols`` sequences in ``passes`` rounds of Baum-Welch.

    States start as the symbol shares of texts unlike each other, chosen from
    about ``seeds`` sampled ones.
    """
    spark = encoded.sparkSession
    count = encoded.count()
    draw = F.pmod(F.xxhash64("symbols"), F.lit(1 << 20)) < (1 << 20) * seeds / max(count, 1)
    sample = encoded.where(draw & (F.octet_length("symbols") > 100)).select(F.substring("symbols", 1, 20_000).alias("symbols"))
    shares = [np.bincount(x, minlength=symbols) / len(x) for x in _symbols(pa.array([bytes(r.symbols) for r in sample.collect()], pa.binary()))]
    even = np.full(symbols, 1 / symbols)
    overall = 0.9 * np.mean(shares, axis=0) + 0.1 * even if shares else even
    chosen = [overall]
    gaps = np.full(len(shares), np.inf)
    while len(chosen) < states:
        gaps = np.minimum(gaps, [np.abs(np.sqrt(x) - np.sqrt(chosen[-1])).sum() for x in shares])
        chosen.append(shares[int(gaps.argmax())] if shares else even * np.random.default_rng(len(chosen)).uniform(0.5, 1.5, symbols))
    emits = np.stack([0.5 * x + 0.5 * overall for x in chosen], axis=1)
    model = HiddenMarkovModel(
        np.full(states, 1 / states), np.full((states, states), 0.05 / states) + 0.95 * np.eye(states), emits / emits.sum(axis=0)
    )
    anywhere = model.start
    for _ in range(passes if count else 0):
        shared = spark.sparkContext.broadcast((model, anywhere))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model, anywhere = shared.value
            total = [np.zeros_like(x) for x in (model.start, model.moves, model.emits)]
            for piece in pieces(batches, "symbols", 2 << 20):
                for lanes, starts in _lanes(_symbols(piece["symbols"])):
                    for sums, x in zip(total, model.expected_counts(lanes, starts, anywhere)):
                        sums += x
            flat = np.concatenate([x.ravel() for x in total])
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], ["cell", "n"])

        cells = encoded.select("symbols").mapInArrow(run, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n"))
        flat = np.zeros(states + states**2 + states * symbols)
        for x in cells.collect():
            flat[x.cell] = x.n
        start, moves, emits = np.split(flat, [states, states + states**2])
        moves, emits = moves.reshape(states, states) + 0.01, emits.reshape(symbols, states)
        anywhere = emits.sum(axis=0) + 0.01
        anywhere /= anywhere.sum()
        overall = (emits.sum(axis=1) + 0.5) / (emits.sum() + 0.5 * symbols)
        emits = emits + 50 * overall[:, None]
        start = start + 0.01
        model = HiddenMarkovModel(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))
    return model


def score_texts(documents: DataFrame, held_out: Column, states: int = 8, passes: int = 3) -> DataFrame:
    """Score every text, learning from those for which ``held_out`` isn't true.

    Tokens are the words between white space, A-Z in lower case, and one end.
    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in
    training), ``train_tokens``, the unigram ``base_score`` and the model's
    ``score``, both log10 of the text's probability. Null texts count as empty.
    """
    rows = documents.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "text")
    counts = saved(count_words(rows.where("NOT held_out")))
    vocabulary = Vocabulary.of(counts)
    encoded = saved(encode(rows, vocabulary).withColumn("row", F.monotonically_increasing_id()))
    model = fit(encoded.where("NOT held_out"), vocabulary.size, states, passes)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    words = encoded.select("row", F.explode("unlisted").alias("word")).join(counts, "word", "left")
    others = words.groupBy("row").agg(
        F.count("n").alias("seen"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("logs")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "symbols"):
            found = shared.value.log_likelihoods(_symbols(piece["symbols"])) / np.log(10)
            yield pa.RecordBatch.from_arrays([*piece.columns[:-1], pa.array(found)], [*piece.schema.names[:-1], "latent"])

    kept = "row long, doc_id long, held_out boolean, n_tokens long, n_listed long, base double, within double"
    scored = encoded.select(*(x.split()[0] for x in kept.split(", ")), "symbols").mapInArrow(run, f"{kept}, latent double")
    size = float(np.log10(vocabulary.tokens + 0.5 * (vocabulary.distinct + 1)))
    logs = F.coalesce("logs", F.lit(0.0))
    return scored.join(others, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_listed") + F.coalesce("seen", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + logs - F.col("n_tokens") * size).alias("base_score"),
        (F.col("latent") + F.col("within") + logs).alias("score"),
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all ``documents``; a fifth of the ids is held out from training."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return score_texts(documents, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1)
