"""Similarity join of documents on the Jaccard similarity of their word shingles.

Two sets with a similarity of at least 80 percent share one of the first
``n - ceil(0.8 n) + 1`` shingles of either, under any order that all sets are sorted
by. Each order here puts rare shingles first, as counted in a table of fixed length
over the whole corpus. Documents meet where they share such a prefix shingle,
separately under each of `ORDERS` different orders, and only those that meet under
every order and have fitting sizes are compared exactly.

A shingle with few documents gives their pairs. One with more than `FEW` only ties
its documents together; groups tied under every order are compared by pairs of
blocks, and every block keeps only as many links as it takes to connect what is
linked. So no task holds a whole group, and no group is written out as pairs. Equal
sets are tied to one of them beforehand.

Defined results: a null or empty text has no shingles and links with nothing; rows
that share an id count as one document; rows without id link with nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlake import session
from dispatchlake.llm.count_tables import gather_counts
from dispatchlake.llm.joins import likely_rows
from dispatchlake.llm.shingles import shingle_set
from dispatchlake.operators.components import connected_components

WORDS = 5
PERCENT = 80
ORDERS = 2
RARITY_BITS = 20
RARITY_BUCKETS = 1 << RARITY_BITS
POSTINGS_AT_ONCE = 1 << 21
POSTINGS_PER_BUCKET = 1 << 17
BLOCK_DOCUMENTS = 512
FEW = 64
_MIXERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def _rarity_bucket(shingles: np.ndarray, order: int) -> np.ndarray:
    return ((shingles * np.uint64(_MIXERS[order])) >> np.uint64(64 - RARITY_BITS)).astype(np.int64) + order * RARITY_BUCKETS


def _count_rarity(words: int):
    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(ORDERS * RARITY_BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                found = shingle_set(text.as_py(), words)
                for order in range(ORDERS):
                    np.add.at(counts, _rarity_bucket(found, order), 1)
        return counts

    return count


def describe_sets(docs: DataFrame, doc_id: str, text: str, words: int) -> DataFrame:
    """Per row: id, number of shingles, and a digest that only equal sets share."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t.as_py(), words) for t in batch.column(1)]
            digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            counts = pa.array([len(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts, pa.array(digests, pa.binary())], ["doc_id", "n_shingles", "digest"])

    return docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.col(text).cast("string")).mapInArrow(
        describe, "doc_id bigint, n_shingles bigint, digest binary"
    )


def prefix(shingles: np.ndarray, rarity: np.ndarray, order: int, percent: int) -> np.ndarray:
    """The first shingles of a set under an order, of which any similar set shares one."""
    length = len(shingles) - -(-percent * len(shingles) // 100) + 1
    rank = np.minimum(rarity[_rarity_bucket(shingles, order)], (1 << 20) - 1).astype(np.uint64) << np.uint64(44)
    rank |= (shingles * np.uint64(_MIXERS[1 - order])) >> np.uint64(20)
    return shingles[rank <= np.partition(rank, length - 1)[length - 1]]


def _sorted_postings(shingles: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Postings by shingle and id, with the start and size of each posting's group."""
    order = np.lexsort((ids, shingles))
    shingles, ids = shingles[order], ids[order]
    starts = np.flatnonzero(np.concatenate(([True], shingles[1:] != shingles[:-1])))
    sizes = np.diff(np.append(starts, len(ids)))
    return shingles, ids, np.repeat(starts, sizes), np.repeat(sizes, sizes)


def _distinct_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    pairs = np.stack([first, second])[:, first != second]
    return np.unique(pairs, axis=1) if pairs.size else pairs


def _meetings(shingles: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of documents with a rare shingle in common, and ties of those with a frequent one."""
    shingles, ids, starts, sizes = _sorted_postings(shingles, ids)
    few, places = sizes <= FEW, np.arange(len(ids))
    firsts, seconds = [ids[:0]], [ids[:0]]
    for step in range(1, FEW):
        at = places[few & (places + step < starts + sizes)]
        firsts.append(ids[at])
        seconds.append(ids[at + step])
    return _distinct_pairs(np.concatenate(firsts), np.concatenate(seconds)), _distinct_pairs(ids[starts[~few]], ids[~few])


def tie_documents(docs: DataFrame, doc_id: str, text: str, words: int, percent: int, rarity: Broadcast, buckets: int) -> DataFrame:
    """Meetings (tie, frequent, src, dst) of documents with a common prefix shingle; ``tie`` is the order."""

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[bytes] = set()
        held: list[list[tuple[np.ndarray, int]]] = [[] for _ in range(ORDERS)]
        size = 0
        for batch in batches:
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                found = shingle_set(value.as_py(), words)
                digest = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
                if not len(found) or digest in seen:
                    continue
                seen.add(digest)
                for order in range(ORDERS):
                    chosen = prefix(found, rarity.value, order, percent)
                    held[order].append((chosen, key))
                    size += len(chosen)
                if size >= POSTINGS_AT_ONCE:
                    yield from packed(held)
                    held, size = [[] for _ in range(ORDERS)], 0
        yield from packed(held)

    def packed(held: list[list[tuple[np.ndarray, int]]]) -> Iterator[pa.RecordBatch]:
        for order, postings in enumerate(held):
            if not postings:
                continue
            shingles = np.concatenate([s for s, _ in postings])
            ids = np.repeat(np.array([i for _, i in postings], np.int64), [len(s) for s, _ in postings])
            shingles, ids, starts, _ = _sorted_postings(shingles, ids)
            # A few postings show that a shingle is frequent; the rest is tied to the first one here.
            sent = np.arange(len(ids)) - starts <= FEW
            pairs = _distinct_pairs(ids[starts[~sent]], ids[~sent])
            shingles, ids = shingles[sent], ids[sent]
            bounds = np.searchsorted(shingles, np.arange(1, buckets, dtype=np.uint64) * np.uint64((1 << 64) // buckets))
            parts = zip(np.split(shingles, bounds), np.split(ids, bounds), strict=True)
            rows = [(b * ORDERS + order, s.tobytes(), i.tobytes()) for b, (s, i) in enumerate(parts) if len(s)]
            if pairs.size:
                rows.append((-1 - order, pairs[0].tobytes(), pairs[1].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.binary(), pa.binary()), strict=True)],
                ["bucket", "a", "b"],
            )

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for bucket, parts in groupby(rows, key=lambda row: row["bucket"]):
            if bucket < 0:
                for row in parts:
                    yield _met(-1 - bucket, True, np.stack([np.frombuffer(row[c], np.int64) for c in "ab"]))
                continue
            parts = list(parts)
            shingles = np.frombuffer(b"".join(r["a"] for r in parts), np.uint64)
            pairs, ties = _meetings(shingles, np.frombuffer(b"".join(r["b"] for r in parts), np.int64))
            yield _met(bucket % ORDERS, False, pairs)
            yield _met(bucket % ORDERS, True, ties)

    rows = docs.select(F.col(doc_id).cast("bigint"), F.col(text).cast("string")).where(F.col(doc_id).isNotNull())
    postings = rows.mapInArrow(local, "bucket bigint, a binary, b binary")
    # Pairs found within a task need no meeting place and are dealt out by their content.
    place = F.when(F.col("bucket") < 0, F.xxhash64("a")).otherwise(F.col("bucket"))
    return postings.repartition(place).sortWithinPartitions("bucket").mapInArrow(across, "tie int, frequent boolean, src bigint, dst bigint")


def _met(order: int, frequent: bool, pairs: np.ndarray) -> pa.RecordBatch:
    count = pairs.shape[1]
    columns = [pa.array(np.full(count, order, np.int32)), pa.array(np.full(count, frequent)), pa.array(pairs[0]), pa.array(pairs[1])]
    return pa.RecordBatch.from_arrays(columns, ["tie", "frequent", "src", "dst"])


def tied_documents(met: DataFrame) -> DataFrame:
    """(id, g0, g1, ...): the group of documents tied by frequent shingles, under each order."""
    # Ids may take all 64 bits, which leaves none for the order.
    ties = [met.where(F.col("frequent") & (F.col("tie") == k)) for k in range(ORDERS)]
    tied = [connected_components(links).withColumn("tie", F.lit(k)) for k, links in enumerate(ties)]
    groups = [F.max(F.when(F.col("tie") == k, F.col("component"))).alias(f"g{k}") for k in range(ORDERS)]
    return reduce(DataFrame.union, tied).groupBy(F.col("node").alias("id")).agg(*groups)


def candidate_groups(tied: DataFrame) -> DataFrame:
    """(id, group, size) of documents that are tied to others under every order."""
    keys = [f"g{k}" for k in range(ORDERS)]
    groups = tied.dropna()
    sizes = groups.groupBy(*keys).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    return groups.join(sizes, keys).select("id", F.struct(*keys).alias("group"), "size")


def candidate_pairs(met: DataFrame, tied: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(src, dst) that meet under every order, by a rare shingle at least once, and fit in size."""
    pairs = met.where("NOT frequent").groupBy("src", "dst").agg(*[F.max(F.col("tie") == k).alias(f"m{k}") for k in range(ORDERS)])
    known = sets.groupBy(F.col("doc_id").alias("id")).agg(F.max("n_shingles").alias("n"), F.min("n_shingles").alias("least"))
    known = known.join(tied, "id", "left")
    for side in ("src", "dst"):
        pairs = pairs.join(known.select([F.col(c).alias(f"{side}_{c}" if c != "id" else side) for c in known.columns]), side)
    meets = F.lit(True)
    for k in range(ORDERS):
        meets &= F.col(f"m{k}") | F.coalesce(F.col(f"src_g{k}") == F.col(f"dst_g{k}"), F.lit(False))
    fits = (100 * F.col("src_n") >= percent * F.col("dst_least")) & (100 * F.col("dst_n") >= percent * F.col("src_least"))
    return pairs.where(meets & fits).select("src", "dst")


def verify_pairs(docs: DataFrame, pairs: DataFrame, doc_id: str, text: str, words: int, percent: int) -> DataFrame:
    """The pairs whose sets are similar."""

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        found = []
        for a, b in zip(left, right, strict=True):
            one, two = shingle_set(a.as_py(), words), shingle_set(b.as_py(), words)
            shared = len(one) + len(two) - len(np.union1d(one, two))
            found.append(100 * shared >= percent * (len(one) + len(two) - shared))
        return pa.array(found, pa.bool_())

    texts = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).cast("string").alias("text"))
    texts = likely_rows(texts, pairs.select(F.explode(F.array("src", "dst")).alias("id")), "id")
    first = pairs.join(texts.select(F.col("id").alias("src"), F.col("text").alias("a")), "src")
    both = first.join(texts.select(F.col("id").alias("dst"), F.col("text").alias("b")), "dst")
    return both.where(similar("a", "b")).select("src", "dst")


def block_links(left: list[tuple[int, np.ndarray]], right: list[tuple[int, np.ndarray]], percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets of two blocks; of one block, if ``right`` is empty."""
    both = left + right
    sizes = np.array([len(s) for _, s in both])
    _, places = np.unique(np.concatenate([s for _, s in both]), return_inverse=True)
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    roots, links = np.arange(len(both)), []
    flags = np.zeros(places.max() + 1, np.int64)
    for at in range(len(left)):
        later = len(left) if right else at + 1
        if later >= len(both) or (roots[later:] == roots[at]).all():
            continue
        own = places[starts[at] : starts[at] + sizes[at]]
        flags[own] = 1
        shared = np.add.reduceat(flags[places[starts[later] :]], starts[later:] - starts[later])
        flags[own] = 0
        similar = 100 * shared >= percent * (sizes[at] + sizes[later:] - shared)
        for other in np.flatnonzero(similar & (roots[later:] != roots[at])) + later:
            if roots[other] != roots[at]:
                links.append((both[at][0], both[other][0]))
                roots[roots == roots[other]] = roots[at]
    return links


def verify_groups(docs: DataFrame, groups: DataFrame, doc_id: str, text: str, words: int, percent: int) -> DataFrame:
    """Links (src, dst) that connect all similar documents of each group."""
    texts = docs.select(F.col(doc_id).cast("bigint").alias("id"), F.col(text).cast("string").alias("text"))
    blocks = F.ceil(F.col("size") / BLOCK_DOCUMENTS)
    own = F.pmod(F.xxhash64("id"), blocks)
    pairs = (
        likely_rows(texts, groups, "id")
        .join(groups, "id")
        .select("id", "text", "group", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("other"))
        .select("id", "text", F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("pair"), "own", (F.col("own") == F.col("other")).alias("alone"))
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, members in groupby(rows, key=lambda row: row["pair"]):
            sides: dict[int, list[tuple[int, np.ndarray]]] = {}
            alone = False
            for row in members:
                alone = row["alone"]
                sides.setdefault(row["own"], []).append((row["id"], shingle_set(row["text"], words)))
            if alone or len(sides) == 2:
                links = block_links(*sides.values(), *[[]] * (2 - len(sides)), percent)
                if links:
                    src, dst = zip(*links, strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(src, pa.int64()), pa.array(dst, pa.int64())], ["src", "dst"])

    return pairs.repartition("pair").sortWithinPartitions("pair", "own").mapInArrow(verify, "src bigint, dst bigint")


def similar_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """Per row: doc_id, n_shingles, and component_id, the smallest id reachable by links."""
    spark = docs.sparkSession
    session.ensure_checkpoint_dir(spark)
    sets = describe_sets(docs, doc_id, text, words).checkpoint()
    rarity = gather_counts(docs.select(F.col(text).cast("string")), _count_rarity(words), ORDERS * RARITY_BUCKETS)
    postings = int(rarity.sum()) // ORDERS * (101 - percent) // 100
    buckets = max(64, postings // POSTINGS_PER_BUCKET)
    met = tie_documents(docs, doc_id, text, words, percent, spark.sparkContext.broadcast(rarity), buckets).distinct().checkpoint()
    tied = tied_documents(met).checkpoint()
    groups = candidate_groups(tied).checkpoint()
    pairs = candidate_pairs(met, tied, sets, percent).checkpoint()
    links = verify_groups(docs, groups, doc_id, text, words, percent).union(verify_pairs(docs, pairs, doc_id, text, words, percent))
    firsts = sets.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("dst"))
    copies = sets.join(firsts, "digest").select(F.col("doc_id").alias("src"), "dst")
    components = connected_components(links.union(copies.where("src <> dst")))
    return sets.join(components, sets["doc_id"] == components["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def similarity_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its number of shingles and the group of similar documents it belongs to."""
    return similar_documents(spark.read.parquet(f"{folder}/documents.parquet"))
