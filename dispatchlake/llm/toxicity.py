"""Toxicity scores that see through disguised spelling.

Writers hide abusive words with look-alike digits and signs, with separators between
letters and with repeated letters. Such a spelling is read as the output of a noisy
channel: every character spans a few possible originals (`LOOKALIKES`, a dropped
separator, a dropped repetition), and the Viterbi path through that lattice under a
character trigram model gives the likeliest word. The trigrams are counted over all
documents. Letters that stand alone are decoded as one run, in which any letter may begin a
word, since nothing shows where its words end. A letter written twice may be meant, so such
a word counts by the stronger of both readings.

Restored words are scored by what labelled documents say about their beginnings.
A word's prefixes are hashed into a table of fixed length that counts toxic and clean
documents; its weight is the lower confidence bound of the log odds, so a rare prefix
counts for nothing. A logistic model then weighs how many such words a document has,
how strong they are and how dense. Labels are taken from a bounded sample
(`TRAINING_DOCUMENTS`).

Defined results: a null or empty text is scored like one without any toxic word.
Without labels of both kinds every score is the share of toxic labels (0 without any).
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlake import session
from dispatchlake.llm.count_tables import gather_counts
from dispatchlake.llm.logistic import chance, fit_logistic

TRAINING_DOCUMENTS = 12_000
PREFIXES = (3, 4, 5, 6, 7, 24)
FEATURES = 1 << 21
CONFIDENCE = 2.0
#: Words are remembered until they take about this many bytes in a worker.
REMEMBERED_BYTES = 48 << 20
COUNTED_CHARS = 1 << 19

CODES = 64
#: Signs that stand for letters.
LOOKALIKES = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
LOOKALIKE_COST, DROPPED_COST, KEPT_SIGN_COST = 1.0, 0.5, 9.0

_REPEATED = re.compile(r"(.)\1\1")
_DOUBLED = re.compile(r"(.)\1")
# Punctuation around a word; a single sign that may be a letter stays.
_EDGES = re.compile(r"^(?:[\W_]{2,}|[^\w@$!|(€£])|(?:[\W_]{2,}|[^\w@$|€£])$")

# Stands for all words that say nothing about toxicity.
_PLAIN = ("", 0.0)

SCORE_TYPE = "struct<score:double, predicted:int, words:array<string>>"
_ARROW_SCORE = pa.struct([("score", pa.float64()), ("predicted", pa.int32()), ("words", pa.list_(pa.string()))])


def _code(point: int) -> int:
    """Character class of the language model: 0 between words, letters from 1."""
    if point >= 0x250:
        return CODES - 1
    char = chr(point)
    if "a" <= char <= "z":
        return point - 96
    return 27 + point % 36 if char.isalpha() else 0


_CODE = np.array([_code(p) for p in range(0x251)], np.int64)


def count_trigrams(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Counts of all character triples in the texts of a task."""
    counts, texts, chars = np.zeros(CODES**3, np.int64), [], 0
    for batch in batches:
        for value in batch.column(0):
            texts.append(value.as_py() or "")
            chars += len(texts[-1])
            if chars >= COUNTED_CHARS:
                counts += _trigrams(texts)
                texts, chars = [], 0
    return counts + _trigrams(texts)


def _trigrams(texts: list[str]) -> np.ndarray:
    points = np.frombuffer("\n\n".join(["", *texts, ""]).lower().encode("utf-32-le", "replace"), np.uint32)
    codes = _CODE[np.minimum(points, 0x250)]
    return np.bincount((codes[:-2] * CODES + codes[1:-1]) * CODES + codes[2:], minlength=CODES**3)


def trigram_costs(counts: np.ndarray) -> np.ndarray:
    """Negative log probability of a character after two others, backed off to one."""
    three = counts.reshape(CODES, CODES, CODES).astype(float)
    two = three.sum(axis=0)
    short = (two + 0.1) / (two + 0.1).sum(axis=1, keepdims=True)
    return -np.log((three + 5 * short[None]) / (three.sum(axis=2, keepdims=True) + 5))


def restore(spelling: str, costs: np.ndarray) -> str:
    """The likeliest letters behind a spelling: Viterbi over the last two characters."""
    # Each path is its last character and the path before it, so that long spellings take linear time.
    paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    previous = ""
    for sign in spelling:
        point = min(ord(sign), 0x250)
        options = [(c, LOOKALIKE_COST) for c in LOOKALIKES.get(sign, "")]
        if _CODE[point]:
            options.append((sign, 0.0))
        elif sign in LOOKALIKES:
            options.append((sign, KEPT_SIGN_COST))
        if sign == previous or (not _CODE[point] and sign not in LOOKALIKES):
            options.append(("", DROPPED_COST))
        reached: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (first, second), (cost, path) in paths.items():
            for char, extra in options:
                code = int(_CODE[min(ord(char), 0x250)]) if char else 0
                state = (second, code) if char else (first, second)
                total = cost + extra + (costs[first, second, code] if char else 0.0)
                if state not in reached or total < reached[state][0]:
                    reached[state] = total, (path, char) if char else path
        paths, previous = reached, sign
    (_, _), (_, path) = min(paths.items(), key=lambda end: (end[1][0] + costs[(*end[0], 0)], end[0]))
    chars = []
    while path:
        path, char = path
        chars.append(char)
    return "".join(reversed(chars))


def prefix_features(word: str) -> list[int]:
    """Places in the feature table of a word's beginnings."""
    return [zlib.crc32(word[:n].encode("utf-8", "replace"), n) % FEATURES for n in PREFIXES if len(word) >= n or n == PREFIXES[-1]]


@dataclass
class Reader:
    """Turns a text into restored words, each remembered with its weight."""

    costs: np.ndarray
    weights: np.ndarray | None = None
    known: dict[str, tuple[str, float]] = field(default_factory=dict)
    held: int = 0

    def __getstate__(self) -> dict:
        return {"costs": self.costs, "weights": self.weights, "known": {}, "held": 0}

    def _learn(self, token: str) -> None:
        word = _EDGES.sub("", token).lower() if not token.isalpha() else token.lower()
        if any(c.isalpha() for c in word) and (not word.isalpha() or _REPEATED.search(word)):
            word = restore(word, self.costs)
        weight = self._weight(word)
        if self.weights is not None and _DOUBLED.search(word):
            single = restore(word, self.costs)
            word, weight = max((word, weight), (single, self._weight(single)), key=lambda reading: reading[1])
        self.known[token] = (word, weight) if weight or self.weights is None else _PLAIN
        self.held += 200 + 2 * len(token)

    def _weight(self, word: str) -> float:
        return float(self.weights[prefix_features(word)].max()) if self.weights is not None and word else 0.0

    def words(self, text: str | None) -> list[tuple[str, float]]:
        tokens = (text or "").split()
        if self.held > REMEMBERED_BYTES:
            self.known, self.held = {}, 0
        for token in set(tokens).difference(self.known):
            self._learn(token)
        return list(map(self.known.__getitem__, tokens)) + self._spelled_out(tokens)

    def _spelled_out(self, tokens: list[str]) -> list[tuple[str, float]]:
        """Words written with a space after every letter."""
        found, run = [], []
        for token in [*tokens, ""] if any(len(t) == 1 for t in tokens) else []:
            if len(token) == 1:
                run.append(token)
            elif run:
                if len(run) > 1:
                    letters = restore("".join(run).lower(), self.costs)
                    begun = [letters[at : at + PREFIXES[-1]] for at in range(len(letters))] if self.weights is not None else []
                    found += [(word, weight) for word in begun if (weight := self._weight(word))] or [(letters, 0.0)]
                run = []
        return found

    def evidence(self, text: str | None) -> tuple[list[float], list[str]]:
        """What the logistic model weighs, and the words that speak for toxicity."""
        words = self.words(text)
        strong = [(word, weight) for word, weight in words if weight > 0]
        weights = sorted((weight for _, weight in strong), reverse=True)
        top = weights[0] if weights else 0.0
        third = weights[2] if len(weights) > 2 else 0.0
        return [1.0, math.log1p(sum(weights)), top, third, 10 * math.sqrt(sum(weights) / (len(words) + 20))], sorted({w for w, _ in strong})


def _count_features(costs: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        reader, counts = Reader(costs), np.zeros(2 * FEATURES + 2, np.int64)
        for batch in batches:
            for text, toxic in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                found = {f for word in {w for w, _ in reader.words(text)} if word for f in prefix_features(word)}
                counts[np.fromiter(found, np.int64, len(found)) + toxic * FEATURES] += 1
                counts[2 * FEATURES + toxic] += 1
        return counts

    return count


def feature_weights(counts: np.ndarray) -> np.ndarray:
    """Lower confidence bound of each feature's log odds for a toxic document, 0 at least."""
    clean, toxic = counts[:FEATURES], counts[FEATURES : 2 * FEATURES]
    n_clean, n_toxic = counts[2 * FEATURES :]
    odds = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))
    return np.maximum(0, odds - CONFIDENCE * np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5))).astype(np.float32)


@dataclass
class ToxicityModel:
    """The reader with its weights, and the logistic coefficients; or a constant score."""

    reader: Reader
    coefficients: np.ndarray | None
    constant: float = 0.0

    def score(self, text: str | None) -> tuple[float, list[str]]:
        if self.coefficients is None:
            return self.constant, []
        row, words = self.reader.evidence(text)
        return float(chance(np.dot(row, self.coefficients))), words


def train(
    docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic",
    training_documents: int = TRAINING_DOCUMENTS,
) -> ToxicityModel:
    """Learn from all texts how words are spelled, and from a sample of labels which are toxic."""
    spark = session.configure(docs.sparkSession)
    session.ensure_checkpoint_dir(spark)
    costs = trigram_costs(gather_counts(docs.select(F.col(text).cast("string")), count_trigrams, CODES**3))
    # The order of a hash is as good as a draw, and the same on every run.
    draw = F.xxhash64(F.col(doc_id).cast("string"))
    chosen = labels.where(F.col(toxic).isin(0, 1) & F.col(doc_id).isNotNull())
    chosen = chosen.select(F.col(doc_id).alias("_id"), F.col(toxic).cast("int").alias("_toxic"), draw.alias("_draw"))
    chosen = chosen.orderBy("_draw", "_toxic").limit(training_documents)
    sample = (
        docs.join(F.broadcast(chosen), F.col(doc_id) == F.col("_id"))
        .select(F.col(text).cast("string").alias("text"), F.col("_toxic").alias("toxic"), (F.col("_draw") % 2 == 0).alias("first"))
        .checkpoint()
    )
    # Each half is judged by the prefixes of the other, as later documents will be by those of both.
    halves = [
        gather_counts(sample.where(F.col("first") == half).select("text", "toxic"), _count_features(costs), 2 * FEATURES + 2)
        for half in (False, True)
    ]
    others = spark.sparkContext.broadcast([Reader(costs, feature_weights(half)) for half in halves])

    def evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True)
            rows = [others.value[not first].evidence(text)[0] for text, first in texts]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1)], ["row", "toxic"])

    seen = sample.select("text", "toxic", "first").mapInArrow(evidence, "row array<double>, toxic int").toArrow()
    truth = np.array(seen["toxic"].to_pylist(), float)
    reader = Reader(costs, feature_weights(halves[0] + halves[1]))
    if not len(truth) or truth.min() == truth.max():
        return ToxicityModel(reader, None, float(truth.mean()) if len(truth) else 0.0)
    return ToxicityModel(reader, fit_logistic(np.array(seen["row"].to_pylist()), truth))


def score_toxicity(text: Column, model: ToxicityModel, spark: SparkSession) -> Column:
    """Score, decision at one half, and the restored words that speak for toxicity."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf(SCORE_TYPE)
    def score(texts: pa.Array) -> pa.Array:
        found = [shared.value.score(t.as_py()) for t in texts]
        return pa.array([{"score": s, "predicted": int(s >= 0.5), "words": w} for s, w in found], _ARROW_SCORE)

    return score(text)


def held_out(doc_id: str = "doc_id") -> Column:
    """Documents whose labels are kept for testing: a fifth, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def toxicity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its toxicity score, from a model that saw no held-out label."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = train(docs, labels.where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), score_toxicity(F.col("text"), model, spark).alias("found"))
    return scored.select("doc_id", "held_out", "found.score", "found.predicted")
