"""Toxicity scores that see through disguised spelling.

Writers hide words behind look-alike signs (``1d10t``), spaces between letters
and repeated letters. Such spots are treated as the output of a noisy channel:
each sign may stand for several letters or none, which gives a lattice of
spellings, and a Viterbi search picks the likeliest one under a character
trigram model of the corpus. Doubled letters and words of signs only may be
ordinary, so they are searched where clean texts seldom hold them as written.
Other words have one spelling only and need no search.

Scores come from terms (words, or beginnings of words, for families of word
forms) that labelled texts show to mark toxic documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm.components import saved
from fleetpulse.llm.words import pieces, run_hashes, word_hashes, words_of

# Letters that each sign may stand for; "" drops the sign.
LOOK_ALIKES = {
    "0": ["o"], "1": ["i", "l"], "2": ["z"], "3": ["e"], "4": ["a"], "5": ["s"], "6": ["g", "b"],
    "7": ["t"], "8": ["b"], "9": ["g"], "@": ["a"], "$": ["s"], "!": ["i", "l"], "|": ["i", "l"],
    "+": ["t"], "€": ["e"], "*": ["a", "e", "i", "o", "u", ""], "#": ["", "h"],
    ".": [""], "-": [""], "_": [""], "'": [""],
}
DISGUISED = re.compile(r"[^\W\d_][\d@$!|+€*#._\-']+[^\W\d_]|[\d@$!|+€*#]+[^\W\d_]|(.)\1\1|[^\W\d_][\d@$|+€*#]")
DOUBLED = re.compile(r"([^\W\d_])\1")
SIGNS = re.compile(r"[\d@$!|+€*#.\-_']*[@$!|+€*#][\d@$!|+€*#.\-_']*")
AMOUNT = re.compile(r"[$€+#\-]*\d[\d.\-]*[$€+*#]*|(.)\1*")  # prices, numbers and rows of one sign
SPACED = re.compile(r"(?<![^\W_])(?:[^\W_@$!*]|[@$!*])(?:[ .\-_*]{1,2}(?:[^\W_]|[@$!*])(?![^\W_@$!*])){3,}")
DECORATION = re.compile(r"([^\w\s])\1{2,}[^\w\s]*$")
EDGES = ".,;:!?\"'()[]{}<>«»…-_*~"
SYMBOLS = 28  # boundary, a to z, any other letter
CLASSES = np.zeros(256, np.int32)
CLASSES[0x61:0x7B] = CLASSES[0x41:0x5B] = np.arange(1, 27)
CLASSES[0x80:] = 27
LONGEST_STEM = 8
MOST_REMEMBERED = 60_000  # words or terms a task holds before it starts anew


def _symbol(letter: str) -> int:
    return ord(letter) - 96 if "a" <= letter <= "z" else 27 if letter.isalpha() else 0


@dataclass
class Speller:
    """Restores disguised words. ``costs`` are the trigram model's negative logs."""

    costs: np.ndarray
    ordinary: frozenset[str] | None = None  # words to take as written; without them only clear disguises are searched
    rows: list = field(init=False)

    def __post_init__(self) -> None:
        self.rows = self.costs.tolist()

    def restore(self, written: str) -> str:
        """The likeliest spelling of lower-case ``written``."""
        best = {(0, 0): (0.0, None)}
        at, last = 0, ""
        while at < len(written):
            sign, end = written[at], at + 1
            while end < len(written) and written[end] == sign:
                end += 1
            run = end - at
            if sign == " ":
                options = ["", " "]
            elif sign.isalpha() and run > 1:
                options = [sign, sign * 2]
            elif sign in LOOK_ALIKES:
                options = [x * n for x in LOOK_ALIKES[sign] for n in {1, min(run, 2)}]
            else:
                options = [sign * run]
            at, following = end, {}
            for (a, b), (cost, text) in best.items():
                for option in options:
                    x, y, total = a, b, cost + (0.5 if not option else 0.0)
                    for letter in option:
                        z = _symbol(letter)
                        total += self.rows[x][y][z]
                        x, y = y, z
                    if total < following.get((x, y), (math.inf,))[0]:
                        following[x, y] = (total, (text, option))
            best = following
        ended = min(best.items(), key=lambda x: x[1][0] + self.rows[x[0][0]][x[0][1]][0])
        parts, node = [], ended[1][1]
        while node:
            node, last = node
            parts.append(last)
        return "".join(reversed(parts))

    def forms(self, written: str) -> tuple[str, ...]:
        """A lower-case word without its punctuation, and what it may disguise."""
        word = DECORATION.sub("", written).strip(EDGES)
        clear = DISGUISED.search(word) and any(x.isalpha() for x in word)
        if clear or self.ordinary is not None and may_disguise(word) and word not in self.ordinary:
            return (word, *self.restore(word).split())
        return (word,) if word else ()

    def spaced_words(self, text: str) -> list[str]:
        """Words of a lower-case text whose letters stand apart."""
        runs = (re.sub(r"[ .\-_*]+", " ", x.group()) for x in SPACED.finditer(text))
        return [word for run in runs for word in self.restore(run).split()]


def may_disguise(word: str) -> bool:
    """Whether ``word`` has a doubled letter or is made of look-alike signs only."""
    return bool(DOUBLED.search(word) or SIGNS.fullmatch(word) and not AMOUNT.fullmatch(word))


def stems(word: str) -> list[str]:
    """A word and its beginnings, which are marked with a dash."""
    return [word, *(word[:n] + "-" for n in range(3, min(len(word), LONGEST_STEM) + 1))]


def character_costs(documents: DataFrame) -> np.ndarray:
    """Trigram model of all texts: the negative log of each letter's chance
    after the two before it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SYMBOLS**3, np.int64)
        for piece in pieces(batches):
            texts = piece["text"].drop_null().cast(pa.large_binary())
            code = CLASSES[np.frombuffer(b" ".join(texts.to_pylist()), np.uint8)]
            code = code[np.r_[True, (code[1:] != 0) | (code[:-1] != 0)][: len(code)]]
            if len(code) > 2:
                total += np.bincount((code[:-2] * SYMBOLS + code[1:-1]) * SYMBOLS + code[2:], minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["gram", "n"])

    counts = np.full(SYMBOLS**3, 0.1)
    for x in documents.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).collect():
        counts[x.gram] += x.n
    counts = counts.reshape(SYMBOLS, SYMBOLS, SYMBOLS)
    return -np.log(counts / counts.sum(axis=2, keepdims=True))


@dataclass
class ToxicityModel:
    speller: Speller
    terms: dict[str, float]  # chance that a text with this term is toxic
    base: float  # the chance without any

    def chance(self, word: str) -> float:
        return max((self.terms.get(x, 0.0) for x in stems(word)), default=0.0)


def _one_of_each(labelled: DataFrame) -> DataFrame:
    """Keep one of several near copies, as they say no more than one. Texts
    count as copies if the same run of eight words has the least hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = words_of(piece["text"], lower=True)
            hashes = word_hashes(words)
            kinds = []
            for low, high in zip(words.first[:-1], words.first[1:]):
                runs = run_hashes(hashes[low:high], min(8, high - low)) if high > low else hashes[:0]
                kinds.append(int(runs.min(initial=(1 << 64) - 1)) >> 1)
            yield pa.RecordBatch.from_arrays([*piece.columns, pa.array(kinds, pa.int64())], ["text", "toxic", "kind"])

    kinds = labelled.select("text", "toxic").mapInArrow(run, "text string, toxic int, kind long")
    return kinds.dropDuplicates(["kind", "toxic"]).select("text", "toxic")


def fit(documents: DataFrame, labelled: DataFrame, most_labelled: int = 20_000) -> ToxicityModel:
    """Learn from ``labelled`` texts (``text``, ``toxic`` 0 or 1).

    The character model counts all ``documents``. Terms come from a sample of
    about ``most_labelled`` labelled texts. A term is kept if its share of toxic
    texts would hardly arise by chance among as many terms as were tried.
    """
    speller = Speller(character_costs(documents))
    shared = documents.sparkSession.sparkContext.broadcast(speller)
    labelled = labelled.where("toxic IN (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic"))
    share = most_labelled / max(1, labelled.count())
    if share < 1:
        draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20))
        labelled = labelled.where(draw < int(share * (1 << 20)))
    labelled = saved(_one_of_each(labelled))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller = shared.value
        places = {"": 0}  # where each term is counted; "" stands for all texts
        known: dict[str, tuple[int, ...]] = {}
        seen = np.zeros((2, 1), np.int64)

        def placed(words: Iterable[str]) -> tuple[int, ...]:
            return tuple({places.setdefault(x, len(places)) for word in words for x in stems(word)})

        def counted() -> pa.RecordBatch:
            clean, toxic = seen[:, : len(places)]
            columns = [pa.array(places, pa.string()), pa.array(toxic), pa.array(clean)]
            return pa.RecordBatch.from_arrays(columns, ["term", "toxic", "clean"])

        for piece in pieces(batches, most=1 << 20):
            for text, toxic in zip(piece["text"].to_pylist(), piece["toxic"].to_pylist()):
                text = (text or "").lower()
                own = {0, *placed(speller.spaced_words(text))}
                for written in set(text.split()):
                    if written not in known:
                        known[written] = placed(speller.forms(written))
                    own.update(known[written])
                if len(places) > seen.shape[1]:
                    seen = np.pad(seen, ((0, 0), (0, len(places))))
                seen[toxic, list(own)] += 1
            if len(places) > MOST_REMEMBERED:
                yield counted()
                places, known, seen = {"": 0}, {}, np.zeros((2, 1), np.int64)
        yield counted()

    terms = (
        labelled.mapInArrow(count, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    terms = saved(terms)
    texts = terms.where("term = ''").first()
    if not texts or not texts.toxic:
        return ToxicityModel(speller, {}, 0.0)
    rate = min(texts.toxic / (texts.toxic + texts.clean), 0.99)
    tried = terms.where("toxic > 1").count()
    chance = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    surprise = F.col("toxic") * F.log(chance / rate) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - chance) / (1 - rate))).otherwise(0.0)
    kept = terms.where((F.col("term") != "") & (chance > max(0.9, rate)) & (surprise > math.log(20 * max(tried, 1))))
    found = kept.orderBy(F.desc(surprise), "term").limit(20_000).collect()
    sure = {x.term: (x.toxic + 0.1) / (x.toxic + x.clean + 0.2) for x in found if not x.clean or _least_share(x.toxic, x.clean) >= 0.9}
    doubtful = {x.term: (x.toxic + 0.1) / (x.toxic + x.clean + 0.2) for x in found if x.term not in sure}
    terms_kept = sure | _needed(labelled, speller, sure, doubtful)
    return ToxicityModel(Speller(speller.costs, _ordinary(terms)), terms_kept, 0.25 * rate)


def _ordinary(terms: DataFrame) -> frozenset[str]:
    """Words that look disguised but stand in several texts, most of them clean."""
    usual = terms.where("clean > 1 AND clean > toxic AND NOT endswith(term, '-')")
    usual = usual.where(F.col("term").rlike(r"(\p{L})\1|^[^\p{L}]+$"))
    return frozenset(x.term for x in usual.select("term").collect())


def _least_share(toxic: int, clean: int) -> float:
    """Lower end of the 90 % Wilson interval of a term's share of toxic texts."""
    n, z = toxic + clean, 1.645
    share = toxic / n
    return (share + z * z / (2 * n) - z * math.sqrt(share * (1 - share) / n + (z / (2 * n)) ** 2)) / (1 + z * z / n)


def _needed(
    labelled: DataFrame, speller: Speller, sure: dict[str, float], doubtful: dict[str, float]
) -> dict[str, float]:
    """Those ``doubtful`` terms that mark toxic texts which no better term
    explains. The others only tend to stand beside toxic words."""
    if not doubtful:
        return {}
    terms = labelled.sparkSession.sparkContext.broadcast((speller, sure, doubtful))

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        speller, sure, doubtful = terms.value
        for piece in pieces(batches):
            found = []
            for text in piece["text"].to_pylist():
                text = (text or "").lower()
                words = {*speller.spaced_words(text), *(x for w in set(text.split()) for x in speller.forms(w))}
                own = {x for word in words for x in stems(word)}
                found.append([] if own & sure.keys() else sorted(own & doubtful.keys()))
            yield pa.RecordBatch.from_arrays([piece["toxic"], pa.array(found, pa.list_(pa.string()))], ["toxic", "terms"])

    rows = labelled.select("text", "toxic").mapInArrow(hits, "toxic int, terms array<string>")
    left = [(x.toxic, set(x.terms)) for x in rows.where("size(terms) > 0").collect()]
    kept = {}
    while left:
        counts = Counter(), Counter()
        for toxic, own in left:
            counts[toxic].update(own)
        best = max(sorted(counts[1]), key=lambda x: counts[1][x] - 9 * counts[0][x], default=None)
        if best is None or counts[1][best] <= 9 * counts[0][best]:
            break
        kept[best] = doubtful[best]
        left = [x for x in left if best not in x[1]]
    return kept


def with_scores(rows: DataFrame, model: ToxicityModel) -> DataFrame:
    """Replace the ``text`` of ``rows`` by its toxicity ``score`` from 0 to 1.

    A text's score is the chance that at least one of its words is toxic. Null
    and empty texts score like texts without any toxic term.
    """
    rows = rows.select(*[x for x in rows.columns if x != "text"], "text")
    shared = rows.sparkSession.sparkContext.broadcast(model)
    names = [*rows.columns[:-1], "score"]
    schema = rows.withColumn("score", F.lit(0.0)).drop("text").schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        harmless: set[str] = set()  # words seen before
        toxic: dict[str, float] = {}
        for piece in pieces(batches, most=1 << 20):
            scores = []
            for text in piece["text"].to_pylist():
                text = (text or "").lower()
                clean = 1.0 - model.base
                for word in set(model.speller.spaced_words(text)):
                    clean *= 1.0 - model.chance(word)
                for written in set(text.split()) - harmless:
                    if written not in toxic:
                        chance = max(map(model.chance, model.speller.forms(written)), default=0.0)
                        if not chance:
                            harmless.add(written)
                            continue
                        toxic[written] = chance
                    clean *= 1.0 - toxic[written]
                scores.append(1.0 - clean)
            if len(harmless) + len(toxic) > MOST_REMEMBERED:
                harmless.clear()
                toxic.clear()
            yield pa.RecordBatch.from_arrays([*piece.columns[:-1], pa.array(scores, pa.float64())], names)

    return rows.mapInArrow(run, schema)


def labelled_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``toxic`` of the documents that carry a label."""
    return documents.select("doc_id", "text").join(labels.select("doc_id", "toxic"), "doc_id")


def without_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents that score below ``threshold``, unchanged."""
    model = fit(documents, labelled_documents(documents, labels))
    rows = documents.select(F.struct("*").alias("row"), "text")
    return with_scores(rows, model).where(F.col("score") < threshold).select("row.*")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document. A quarter of the ids is held out: their
    labels are not learned from."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    labelled = labelled_documents(documents, spark.read.parquet(f"{folder}/labels.parquet")).where(~held_out)
    scored = with_scores(documents, fit(documents, labelled))
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
