"""Benchmark decontamination: which words of a document also stand in a benchmark.

Texts are compared as sequences of words: ASCII letters in lower case, every
other ASCII character but digits a separator, all other characters part of a
word. A *window* is ten consecutive words of a benchmark item, or the whole item
when it has fewer. All windows form one Aho-Corasick automaton that reads each
document once; a document word inside any occurrence of a window is hit.

The benchmark is read in blocks of bounded size. Each block is one automaton and
one pass, and its finds are added to those of the blocks before it, so a large
benchmark costs passes and never memory.

Defined results: a null or wordless text has no words and no hits; a null or
wordless item has no windows; hits of an item without id count as hit words but
name no item; repeated rows are each judged alone; other columns pass through.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlake import session

WINDOW_WORDS = 10
BLOCK_CHARS = 20_000_000

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
_LOWER = bytes(range(256)).lower()
_WORD_BYTES = bytes(
    low if chr(low).isdigit() or chr(low).islower() or low > 0x7F else 0x20 for low in _LOWER[:128]
) + _LOWER[128:]

FOUND_TYPE = (
    "struct<n_words:bigint, n_hit:bigint, items:array<string>,"
    " spans:array<struct<first_word:int, end_word:int, start:int, end:int>>>"
)
_ARROW_FOUND = pa.struct([
    ("n_words", pa.int64()),
    ("n_hit", pa.int64()),
    ("items", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([(n, pa.int32()) for n in ("first_word", "end_word", "start", "end")]))),
])


def normal_words(text: str | None) -> list[bytes]:
    """The words of a text in UTF-8, lower-cased in ASCII."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


class WindowIndex:
    """The windows of a block of benchmark items; the automaton is built where it is used."""

    def __init__(self, items: list[tuple[str | None, str | None]], window_words: int):
        self.windows: dict[bytes, tuple[int, set[str | None]]] = {}
        for item_id, text in items:
            words = normal_words(text)
            for first in range(max(1, len(words) - window_words + 1)) if words else ():
                window = words[first : first + window_words]
                self.windows.setdefault(b" ".join(window), (len(window), set()))[1].add(item_id)

    def __getstate__(self) -> dict:
        return {"windows": self.windows}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        # One character per byte: the automaton takes str, and Latin-1 maps bytes one to one.
        automaton = ahocorasick.Automaton()
        for window, (length, items) in self.windows.items():
            automaton.add_word(f" {window.decode('latin-1')} ", (length, items))
        automaton.make_automaton()
        return automaton

    def scan(self, text: str | None, before: dict | None = None) -> dict:
        """Hit word ranges of one text, joined with those found before."""
        words = normal_words(text)
        items = set(before["items"]) if before else set()
        ranges = [(s["first_word"], s["end_word"]) for s in before["spans"]] if before else []
        if words and self.windows:
            line = b" " + b" ".join(words) + b" "
            ends, separators = [], None
            for end, (length, found) in self.automaton.iter(line.decode("latin-1")):
                ends.append((end, length))
                items |= found
            if ends:
                separators = np.flatnonzero(np.frombuffer(line, np.uint8) == 0x20)
                last = np.searchsorted(separators, [end for end, _ in ends])
                ranges += [(int(stop) - length, int(stop)) for stop, (_, length) in zip(last, ends, strict=True)]
        spans = []
        if ranges:
            places = [m.span() for m in WORD.finditer(text)]
            for first, stop in _merged(ranges):
                spans.append({"first_word": first, "end_word": stop, "start": places[first][0], "end": places[stop - 1][1]})
        return {
            "n_words": len(words),
            "n_hit": sum(s["end_word"] - s["first_word"] for s in spans),
            "items": sorted(items - {None}),
            "spans": spans,
        }


def _merged(ranges: list[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for first, stop in sorted(ranges):
        if merged and first <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([first, stop])
    return merged


def _blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """Items in lists of about ``block_chars`` characters; one list at least."""
    block: list[tuple[str | None, str | None]] = []
    chars = 0
    for row in benchmark.toLocalIterator():
        block.append((row[0], row[1]))
        chars += len(row[1] or "")
        if chars >= block_chars:
            yield block
            block, chars = [], 0
    if block or not chars:
        yield block


def _scan_first(index: Broadcast):
    @F.arrow_udf(FOUND_TYPE)
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([index.value.scan(t.as_py()) for t in texts], _ARROW_FOUND)

    return scan


def _scan_further(index: Broadcast):
    @F.arrow_udf(FOUND_TYPE)
    def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
        pairs = zip(texts, before, strict=True)
        return pa.array([index.value.scan(t.as_py(), b.as_py()) for t, b in pairs], _ARROW_FOUND)

    return scan


def find_benchmark_text(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    into: str = "benchmark_hits",
    window_words: int = WINDOW_WORDS,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add a struct column: words, hit words, items found and hit spans in the original text.

    Spans are maximal runs of hit words, as word numbers and as character
    offsets into the text as it was given. ``into`` replaces a column of that name.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string"), F.col(item_text).cast("string"))
    scanned = docs
    for number, block in enumerate(_blocks(items, block_chars)):
        index = spark.sparkContext.broadcast(WindowIndex(block, window_words))

        if number:
            session.ensure_checkpoint_dir(spark)
            scanned = scanned.checkpoint().withColumn(into, _scan_further(index)(F.col(text), F.col(into)))
        else:
            scanned = scanned.withColumn(into, _scan_first(index)(F.col(text)))
    return scanned


def contamination_report(spark, folder: str) -> DataFrame:
    """Per document: its words, those that also stand in a benchmark item, and the items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = F.col("hits")
    return find_benchmark_text(docs, benchmark, into="hits").select(
        "doc_id",
        found["n_words"].alias("n_words"),
        found["n_hit"].alias("n_hit"),
        F.size(found["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", found["items"]), 256).alias("items_sha256"),
        (found["n_hit"] > 0).alias("contaminated"),
    )
