"""Passages that repeat with a fixed period, such as a sentence said over and over.

A run is a stretch of words that keeps a smallest period q (words q apart are the same),
holds at least `LEAST_WORDS` words and `LEAST_TURNS` periods, and cannot be made longer
on either side. Texts are cut into words at ASCII white space.

Periods come from string synchronising sets, one for every power of two. A position
belongs to the set of scale P if the hash of the P/4 words from it, or of those P/4
words later, is the least within that reach. The choice depends only on the P/2 words
from there on, so equal passages are marked at equal places, and any P/4 neighbouring
positions hold a mark. Marks followed by the same P words propose their distance as a
period between P and 2P. Where those P words themselves repeat every P/4 words or less,
equal ones would stand too close: such places lie in runs that smaller scales have found,
and carry no marks. The smallest periods have no scale; they are found by comparing the
text with itself moved by each of them. Every proposal is then followed word by word.

The work is that of a few passes over the words for each scale, whatever repeats.

Defined results: a null, empty or blank text has no runs and collapses to an empty text.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlake.llm.shingles import least_of, mixed, range_hash

LEAST_WORDS, LEAST_TURNS = 24, 3
SMALLEST_SCALE = LEAST_WORDS // LEAST_TURNS
#: Texts are searched together until they hold this many words.
WORDS_AT_ONCE = 1 << 19

RUN_TYPE = "struct<start:bigint, length:bigint, period:bigint>"
FOUND_TYPE = f"struct<runs:array<{RUN_TYPE}>, strongest:{RUN_TYPE}, collapsed:string>"
_ARROW_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_ARROW_FOUND = pa.struct([("runs", pa.list_(_ARROW_RUN)), ("strongest", _ARROW_RUN), ("collapsed", pa.string())])

_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


def _matching(left: np.ndarray, right: np.ndarray) -> int:
    """How many words two sequences share from their starts on."""
    done, size, end = 0, 64, min(len(left), len(right))
    while done < end:
        differ = left[done : min(done + size, end)] != right[done : min(done + size, end)]
        if differ.any():
            return done + int(differ.argmax())
        done, size = done + size, 2 * size
    return end


def _small_periods(words: np.ndarray) -> Iterator[np.ndarray]:
    """Stretches as rows (start, end, period) for each period below the first scale's."""
    for period in range(1, SMALLEST_SCALE + 1):
        same = np.flatnonzero(words[period:] == words[:-period])
        if len(same):
            breaks = np.flatnonzero(np.diff(same) > 1)
            starts, ends = same[np.append(0, breaks + 1)], same[np.append(breaks, len(same) - 1)] + 1 + period
            yield np.stack([starts, ends, np.full(len(starts), period)], axis=1)


def _marks(hashes: Callable, first: int, end: int, scale: int, runs: np.ndarray) -> np.ndarray:
    """The synchronising set of a scale, without places inside runs of far smaller periods."""
    reach = scale // 4
    at = np.arange(first, end - reach + 1)
    hashed = mixed(hashes(at, at + reach))
    least = least_of(hashed, reach + 1)
    marks = first + np.flatnonzero((hashed[: len(least)] == least) | (hashed[reach:][: len(least)] == least))
    marks = marks[marks + scale <= end]
    dense = runs[(4 * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= scale)]
    inside = np.zeros(len(marks) + 1, np.int64)
    np.add.at(inside, np.searchsorted(marks, dense[:, 0]), 1)
    np.add.at(inside, np.searchsorted(marks, dense[:, 1] - scale, side="right"), -1)
    return marks[np.cumsum(inside[:-1]) == 0]


def _proposals(hashes: Callable, marks: np.ndarray, end: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and periods of passages that are said twice in a row, one for each stretch."""
    contexts = hashes(marks, marks + scale)
    order = np.argsort(contexts, kind="stable")
    contexts, marks = contexts[order], marks[order]
    places, periods = [marks[:0]], [marks[:0]]
    # Equal contexts are over a quarter of the scale apart: the eighth lies beyond every period.
    for ahead in range(1, 8):
        period = marks[ahead:] - marks[:-ahead]
        fits = (contexts[ahead:] == contexts[:-ahead]) & (period > scale) & (period <= 2 * scale)
        places.append(marks[:-ahead][fits])
        periods.append(period[fits])
    place, period = np.concatenate(places), np.concatenate(periods)
    inside = place + 2 * period <= end
    place, period = place[inside], period[inside]
    twice = hashes(place, place + period) == hashes(place + period, place + 2 * period)
    order = np.lexsort((place[twice], period[twice]))
    place, period = place[twice][order], period[twice][order]
    if len(place):
        new = np.append(True, (np.diff(period) != 0) | (np.diff(place) > period[1:]))
        place, period = place[new], period[new]
    return place, period


def find_runs(words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All runs in texts of ascending length as rows (start, end, period), by place.

    ``words`` holds the numbers of their words one text after the other, each followed by
    a number that stands nowhere else.
    """
    ends = np.cumsum(lengths + 1)
    runs = _longest(np.concatenate([np.empty((0, 3), np.int64), *_small_periods(words)]))
    hashes = range_hash(mixed(words.astype(np.uint64) * _MULTIPLIER + _MULTIPLIER) | np.uint64(1))
    scale = SMALLEST_SCALE
    while len(lengths) and lengths[-1] > LEAST_TURNS * scale:
        short = np.searchsorted(lengths, LEAST_TURNS * scale, side="right")
        first = ends[short - 1] if short else 0
        marks = _marks(hashes, first, len(words), scale, runs)
        found = []
        for place, period in zip(*map(np.ndarray.tolist, _proposals(hashes, marks, len(words), scale)), strict=True):
            after = _matching(words[place + period :], words[place:])
            before = _matching(words[: place + period][::-1], words[:place][::-1])
            found.append((place - before, place + period + after, period))
        if found:
            runs = _longest(np.concatenate([runs, np.array(found, np.int64)]))
        scale *= 2
    return runs


def _longest(stretches: np.ndarray) -> np.ndarray:
    """Those long enough for a run, each with its smallest period only."""
    size = stretches[:, 1] - stretches[:, 0]
    kept = stretches[size >= np.maximum(LEAST_WORDS, LEAST_TURNS * stretches[:, 2])]
    kept = kept[np.lexsort((kept[:, 2], kept[:, 1], kept[:, 0]))]
    return kept[np.append(True, (np.diff(kept[:, :2], axis=0) != 0).any(axis=1))] if len(kept) else kept


def _results(texts: list[list[bytes]]) -> list[dict]:
    """Runs, strongest run and collapsed text of each text."""
    numbers: dict[bytes, int] = defaultdict(count().__next__)
    order = sorted(range(len(texts)), key=lambda i: len(texts[i]))
    lengths = np.array([len(texts[i]) for i in order], np.int64)
    words = np.empty(lengths.sum() + len(texts), np.int64)
    starts = np.cumsum(lengths + 1) - lengths - 1
    for number, (start, i) in enumerate(zip(starts.tolist(), order, strict=True)):
        end = start + len(texts[i])
        words[start:end] = np.fromiter(map(numbers.__getitem__, texts[i]), np.int64, len(texts[i]))
        words[end] = -1 - number
    runs = find_runs(words, lengths)
    first = np.searchsorted(runs[:, 0], np.append(starts, len(words)))
    results: list[dict] = [{}] * len(texts)
    for number, i in enumerate(order):
        own = (runs[first[number] : first[number + 1]] - [starts[number], starts[number], 0]).tolist()
        results[i] = _result(texts[i], own)
    return results


def _result(words: list[bytes], runs: list[list[int]]) -> dict:
    found = [{"start": start, "length": end - start, "period": period} for start, end, period in runs]
    # The first of the greatest wins, and runs come by start, then period.
    found.sort(key=lambda run: (run["start"], run["period"]))
    strongest = max(found, key=lambda run: Fraction(run["length"], run["period"]), default=None)
    if found:
        kept = np.ones(len(words), bool)
        for start, end, period in runs:
            kept[start + period : end] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    return {"runs": found, "strongest": strongest, "collapsed": b" ".join(words).decode("utf-8", "replace")}


def _find(texts: pa.Array) -> pa.Array:
    results, waiting, size = [], [], 0
    for text in texts.cast(pa.binary()):
        waiting.append((text.as_py() or b"").split())
        size += len(waiting[-1])
        if size >= WORDS_AT_ONCE:
            results += _results(waiting)
            waiting, size = [], 0
    return pa.array(results + _results(waiting), _ARROW_FOUND)


def periodic_runs(text: Column) -> Column:
    """Struct of a text's runs, the run with the most periods, and the text with each run said once.

    Places and lengths are counted in words. ``collapsed`` keeps the first period of every run and
    joins all kept words by one space. Among equally strong runs the first one counts.
    """
    return F.arrow_udf(_find, FOUND_TYPE)(text.cast("string"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, its strongest run, and checksums of all runs and of the rest."""
    runs, top = F.col("found.runs"), F.col("found.strongest")
    lines = F.transform(runs, lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select(
        "doc_id",
        F.size(runs).cast("bigint").alias("n_runs"),
        top["start"].alias("start"),
        top["length"].alias("length"),
        top["period"].alias("period"),
        F.expr("1000 * found.strongest.length div found.strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2(F.col("found.collapsed"), 256).alias("collapsed_sha256"),
    )
