"""Removal of passages that stand more than once in a corpus, byte by byte.

Every byte that lies in a string of `WINDOW` bytes that also starts anywhere else, in
the same or another document, is removed. Sorting all suffixes would find these
strings; here only equality of their first `WINDOW` bytes matters, so windows are
grouped instead of sorted, and most of them never leave their document:

1. The smallest hash of the `GRAM`-byte strings in a window is its anchor. Equal windows
   have equal anchors, and successive windows mostly share theirs, so a text falls into
   few *stretches* of windows with one anchor. Stretches are grouped by anchor. Those
   with equal bytes are repeated as a whole.
2. Where one anchor has different stretches, one of each kind sends its bytes to a common
   place, where all its windows are compared by 64-bit hashes. So does a stretch that
   repeats itself.
3. Each document unites what was found and drops those bytes.

An anchor with very many stretches is compared in parts that each take a share of the
window hashes, and a stretch that repeats within a task leaves it twice at most.

Defined results: a null or empty text has no bytes; texts shorter than a window stay
whole; rows without id stay whole and are not compared; ids must be distinct.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlake import session
from dispatchlake.llm.joins import likely_rows, with_few
from dispatchlake.llm.shingles import mixed, running_hash

WINDOW = 200
GRAM = 64
STRETCHES_AT_ONCE = 1 << 20
STRETCHES_PER_BUCKET = 1 << 17
STRETCHES_PER_PART = 1 << 17
BYTES_AT_ONCE = 1 << 22

CLEANED_TYPE = "struct<n_bytes:bigint, n_removed:bigint, n_spans:bigint, kept:binary>"


def _slid(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest of every ``width`` successive values."""
    reach, out = 1, values
    while 2 * reach <= width:
        out = pick(out[:-reach], out[reach:])
        reach *= 2
    return pick(out[: len(values) - width + 1], out[width - reach :])


def stretches(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last window, anchor, content hash, and inner repetition of every stretch.

    Equal windows of one stretch need two places of its anchor, at most a window apart.
    """
    count = len(data) - WINDOW + 1
    if count < 1:
        none = np.empty(0, np.int64)
        return none, none, none.view(np.uint64), none.view(np.uint64), none.astype(bool)
    span, width = running_hash(data), WINDOW - GRAM + 1
    grams = np.arange(len(data) - GRAM + 1)
    hashes = mixed(span(grams, grams + GRAM))
    least = _slid(hashes, width, np.minimum)
    new = np.concatenate(([True], least[1:] != least[:-1]))
    first = np.flatnonzero(new)
    last = np.append(first[1:], count) - 1
    edge = np.zeros(width - 1, np.uint64)
    places = np.flatnonzero(_slid(np.concatenate([edge, least, edge]), width, np.maximum) == hashes)
    twice = places[:-1][(hashes[places[1:]] == hashes[places[:-1]]) & (np.diff(places) <= width)]
    inner = np.zeros(len(first), bool)
    inner[(np.cumsum(new) - 1)[np.minimum(twice, count - 1)]] = True
    return first, last, least[first], mixed(span(first, last + WINDOW)), inner


def _bucketed(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Positions at which hashes in ascending order pass from bucket to bucket."""
    return np.searchsorted(hashes, np.arange(1, buckets, dtype=np.uint64) * np.uint64((1 << 64) // buckets))


def shared_stretches(texts: DataFrame, buckets: int) -> DataFrame:
    """(id, number, whole, sends, parts): stretches that repeat as a whole or in part."""

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                _, _, anchors, contents, inner = stretches((text.as_py() or "").encode())
                held.append((anchors, contents, np.full(len(anchors), key, np.int64), 2 * np.arange(len(anchors)) + inner))
                size += len(anchors)
                if size >= STRETCHES_AT_ONCE:
                    yield packed(held)
                    held, size = [], 0
        if held:
            yield packed(held)

    def packed(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        columns = [np.concatenate(c) for c in zip(*held, strict=True)]
        order = np.lexsort((columns[1], columns[0]))
        anchors, contents, ids, numbers = (c[order] for c in columns)
        new = np.ones(len(anchors), bool)
        new[1:] = (anchors[1:] != anchors[:-1]) | (contents[1:] != contents[:-1])
        starts = np.flatnonzero(new)
        place = np.arange(len(anchors)) - np.repeat(starts, np.diff(np.append(starts, len(anchors))))
        more, sent = place > 1, place <= 1
        rows = [{"bucket": -1, "data": [ids[more].tobytes(), (numbers[more] // 2).tobytes()]}] if more.any() else []
        columns = [c[sent] for c in (anchors, contents, ids, numbers)]
        bounds = _bucketed(columns[0], buckets)
        for bucket, parts in enumerate(zip(*(np.split(c, bounds) for c in columns), strict=True)):
            if len(parts[0]):
                rows.append({"bucket": bucket, "data": [p.tobytes() for p in parts]})
        return pa.RecordBatch.from_pylist(rows, pa.schema([("bucket", pa.int64()), ("data", pa.list_(pa.binary()))]))

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for bucket, parts in groupby(rows, key=lambda row: row["bucket"]):
            if bucket < 0:
                for part in parts:
                    ids, numbers = (np.frombuffer(d, np.int64) for d in part["data"])
                    yield _shared(ids, numbers, np.ones(len(ids), bool), np.zeros(len(ids), bool), np.ones(len(ids), np.int64))
                continue
            data = [b"".join(d) for d in zip(*(part["data"] for part in parts), strict=True)]
            anchors, contents = (np.frombuffer(d, np.uint64) for d in data[:2])
            ids, numbers = (np.frombuffer(d, np.int64) for d in data[2:])
            order = np.lexsort((contents, anchors))
            anchors, contents, ids, numbers = anchors[order], contents[order], ids[order], numbers[order]
            new_anchor = np.concatenate(([True], anchors[1:] != anchors[:-1]))
            new_content = new_anchor | np.concatenate(([True], contents[1:] != contents[:-1]))
            copies = np.bincount(np.cumsum(new_content) - 1)[np.cumsum(new_content) - 1]
            kinds = np.bincount(np.cumsum(new_anchor) - 1, weights=new_content).astype(np.int64)[np.cumsum(new_anchor) - 1]
            whole = copies > 1
            sends = new_content & ((kinds > 1) | (~whole & (numbers % 2 == 1)))
            some = whole | sends
            yield _shared(ids[some], numbers[some] // 2, whole[some], sends[some], -(-kinds[some] // STRETCHES_PER_PART))

    kind = "id bigint, number bigint, whole boolean, sends boolean, parts bigint"
    rows = texts.mapInArrow(local, "bucket bigint, data array<binary>")
    place = F.when(F.col("bucket") < 0, F.xxhash64("data")).otherwise(F.col("bucket"))
    return rows.repartition(place).sortWithinPartitions("bucket").mapInArrow(across, kind)


def _shared(ids: np.ndarray, numbers: np.ndarray, whole: np.ndarray, sends: np.ndarray, parts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (ids, numbers, whole, sends, parts)], ["id", "number", "whole", "sends", "parts"])


def compare_windows(texts: DataFrame, shared: DataFrame, buckets: int) -> DataFrame:
    """(id, start, end): runs of repeated windows inside stretches that differ as a whole."""
    sending = shared.where("sends").groupBy("id").agg(F.collect_list(F.struct("number", "parts", "whole")).alias("sent"))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = {}, 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            data = row["text"].encode()
            first, last, anchors, _, _ = stretches(data)
            for sent in row["sent"]:
                at, stop = int(first[sent["number"]]), int(last[sent["number"]]) + WINDOW
                bucket = int(anchors[sent["number"]]) % buckets
                for part in range(sent["parts"]):
                    # Parts of one anchor lie in buckets of their own.
                    lines = held.setdefault((bucket + part * buckets, part, sent["parts"]), [])
                    lines.append((row["id"], at, stop - at, sent["whole"], data[at:stop]))
                    size += stop - at
            if size >= BYTES_AT_ONCE:
                yield packed(held)
                held, size = {}, 0
        if held:
            yield packed(held)

    def packed(held: dict) -> pa.RecordBatch:
        rows = []
        for (bucket, part, parts), lines in held.items():
            numbers = np.array([line[:4] for line in lines], np.int64)
            rows.append({"bucket": bucket, "part": part, "parts": parts, "lines": numbers.tobytes(), "data": b"".join(line[4] for line in lines)})
        types = [("bucket", pa.int64()), ("part", pa.int64()), ("parts", pa.int64()), ("lines", pa.binary()), ("data", pa.binary())]
        return pa.RecordBatch.from_pylist(rows, pa.schema(types))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, same in groupby(rows, key=lambda row: row["bucket"]):
            hashes, places = [], []
            lines, before = [], 0
            for row in same:
                own = np.frombuffer(row["lines"], np.int64).reshape(-1, 4)
                starts = np.concatenate(([0], np.cumsum(own[:, 2])[:-1]))
                counts = own[:, 2] - WINDOW + 1
                line = np.repeat(np.arange(len(own)), counts)
                offset = np.arange(len(line)) - np.repeat(np.cumsum(counts) - counts, counts)
                at = starts[line] + offset
                found = mixed(running_hash(row["data"])(at, at + WINDOW))
                mine = found % np.uint64(row["parts"]) == row["part"]
                hashes.append(found[mine])
                places.append(np.stack([line[mine] + before, offset[mine]]))
                lines.append(own)
                before += len(own)
            hashes, places, lines = np.concatenate(hashes), np.concatenate(places, axis=1), np.concatenate(lines)
            order = hashes.argsort(kind="stable")
            again = hashes[order][1:] == hashes[order][:-1]
            repeated = np.zeros(len(hashes), bool)
            repeated[order[1:][again]] = repeated[order[:-1][again]] = True
            line, offset = places[:, repeated & (lines[places[0], 3] == 0)]
            if len(line):
                new = np.concatenate(([True], (line[1:] != line[:-1]) | (offset[1:] != offset[:-1] + 1)))
                ends = np.append(np.flatnonzero(new)[1:], len(line)) - 1
                start = lines[line[new], 1] + offset[new]
                end = lines[line[ends], 1] + offset[ends] + WINDOW
                yield pa.RecordBatch.from_arrays([pa.array(lines[line[new], 0]), pa.array(start), pa.array(end)], ["id", "start", "end"])

    packed_type = "bucket bigint, part bigint, parts bigint, lines binary, data binary"
    sent = likely_rows(texts, sending, "id").join(sending, "id").mapInArrow(send, packed_type)
    return sent.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(compare, "id bigint, start bigint, end bigint")


def without_repeats(text: str | None, numbers: list[int] | None, runs: list[dict] | None) -> tuple[int, int, int, bytes]:
    """Bytes, removed bytes, removed spans and what is left of a text."""
    data = (text or "").encode()
    if not numbers and not runs:
        return len(data), 0, 0, data
    edges = np.zeros(len(data) + 1, np.int64)
    if numbers:
        first, last = stretches(data)[:2]
        np.add.at(edges, first[numbers], 1)
        np.add.at(edges, last[numbers] + WINDOW, -1)
    for run in runs or ():
        edges[run["start"]] += 1
        edges[run["end"]] -= 1
    removed = np.cumsum(edges[:-1]) > 0
    spans = int(removed[0]) + int((removed[1:] & ~removed[:-1]).sum())
    return len(data), int(removed.sum()), spans, np.frombuffer(data, np.uint8)[~removed].tobytes()


def find_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, numbers, runs) of documents with repeated passages, as `without_repeats` takes them."""
    session.ensure_checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).cast("string").alias("text"))
    texts = texts.where(F.col("id").isNotNull() & (F.octet_length("text") >= WINDOW))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(64, 2 * size // (WINDOW - GRAM) // STRETCHES_PER_BUCKET)
    shared = shared_stretches(texts, buckets).checkpoint()
    runs = compare_windows(texts, shared, 4 * buckets).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("runs"))
    whole = shared.where("whole").groupBy("id").agg(F.collect_list("number").alias("numbers"))
    return whole.join(runs, "id", "full").checkpoint()


def _with_repeats(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    found = find_repeats(docs, doc_id, text).withColumnsRenamed({"id": "_id", "numbers": "_numbers", "runs": "_runs"})
    return with_few(docs.withColumn("_id", F.col(doc_id).cast("bigint")), found, "_id")


def remove_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", into: str = "cleaned") -> DataFrame:
    """Add a struct: bytes, removed bytes, removed spans, and the bytes that are left."""

    @F.arrow_udf(CLEANED_TYPE)
    def clean(texts: pa.Array, numbers: pa.Array, runs: pa.Array) -> pa.Array:
        rows = [without_repeats(t.as_py(), n.as_py(), r.as_py()) for t, n, r in zip(texts, numbers, runs, strict=True)]
        types = [("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]
        return pa.array([dict(zip(("n_bytes", "n_removed", "n_spans", "kept"), row, strict=True)) for row in rows], pa.struct(types))

    return _with_repeats(docs, doc_id, text).withColumn(into, clean(F.col(text), "_numbers", "_runs")).drop("_id", "_numbers", "_runs")


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how much of it is repeated passages, and the hash of the rest."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    cleaned = remove_repeats(docs)
    return cleaned.select("doc_id", "cleaned.n_bytes", "cleaned.n_removed", "cleaned.n_spans", F.sha2("cleaned.kept", 256).alias("kept_sha256"))
