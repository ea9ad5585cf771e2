"""Near-duplicate vectors by cosine similarity, through an inverted multi-index.

Unit vectors are cut into halves, and each half has a codebook of its own. A vector
lies in the cell of its two nearest codes, so two small codebooks span a fine grid. The
cells around a vector are visited in ascending order of their distance, which a
multi-sequence traversal takes from the two sorted code lists. How many cells are
visited follows from a target recall: it is measured with neighbours placed exactly at
the similarity threshold, the hardest to find. Every pair that meets in a visited cell
is compared in double precision.

Codebooks are fitted on a bounded sample (`SAMPLE_VECTORS`); all vectors are indexed and
all are queries. Large cells are split into blocks, a block's queries are read as a
stream, and of the links only as many leave a block as connect what is linked, with the
number of links of every vector.

Defined results: vectors that are null, zero, hold null or non-finite components or
have another length than most of the sample link with nothing. Rows without id link
with nothing; rows that share an id count as one vector.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlake import session
from dispatchlake.llm.count_tables import gather_counts
from dispatchlake.operators.components import connected_components

SIMILARITY = 0.95
RECALL = 0.99
SAMPLE_VECTORS = 20_000
CELL_VECTORS = 200
MOST_CODES = 512
BLOCK_VECTORS = 1024
QUERIES_AT_ONCE = 2048


def unit_vectors(vectors: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and double-precision unit vectors of the usable vectors."""
    rows = np.flatnonzero(pc.fill_null(pc.list_value_length(vectors), -1).to_numpy(zero_copy_only=False) == width)
    flat = vectors.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(rows), width)
    usable = np.isfinite(flat).all(axis=1) & (flat != 0).any(axis=1)
    rows, flat = rows[usable], flat[usable]
    flat = flat / np.abs(flat).max(axis=1, keepdims=True, initial=0)
    return rows, flat / np.linalg.norm(flat, axis=1, keepdims=True)


def fit_codes(points: np.ndarray, count: int, rng: np.random.Generator, rounds: int = 15) -> np.ndarray:
    """Code vectors of a half by Lloyd's method."""
    codes = points[rng.choice(len(points), count, replace=False)]
    for _ in range(rounds):
        nearest = _distances(points, codes).argmin(axis=1)
        sums = np.zeros_like(codes)
        np.add.at(sums, nearest, points)
        sizes = np.bincount(nearest, minlength=count)[:, None]
        codes = np.where(sizes > 0, sums / np.maximum(sizes, 1), codes)
    return codes


def _distances(points: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return (codes**2).sum(axis=1) - 2 * points @ codes.T


def nearest_cells(first: np.ndarray, second: np.ndarray, count: int) -> list[int]:
    """Cells in ascending order of the sum of two distances, by multi-sequence traversal."""
    by_first, by_second = first.argsort(), second.argsort()
    a, b = first[by_first].tolist(), second[by_second].tolist()
    ahead, cells, reached = [(a[0] + b[0], 0, 0)], [], [0] * (len(a) + 1)
    while ahead and len(cells) < count:
        _, i, j = heapq.heappop(ahead)
        cells.append(int(by_first[i]) * len(b) + int(by_second[j]))
        reached[i] = j + 1
        # A cell is open once both cells before it, in either list, were taken.
        if i + 1 < len(a) and reached[i + 1] == j:
            heapq.heappush(ahead, (a[i + 1] + b[j], i + 1, j))
        if j + 1 < len(b) and (i == 0 or reached[i - 1] > j + 1):
            heapq.heappush(ahead, (a[i] + b[j + 1], i, j + 1))
    return cells


@dataclass
class MultiIndex:
    """Two codebooks, the number of cells to visit, and the number of blocks of each cell."""

    codes: tuple[np.ndarray, np.ndarray]
    width: int
    visits: int = 1
    blocks: np.ndarray | None = None

    def visited(self, vectors: np.ndarray) -> np.ndarray:
        """Per vector, the cells to visit; the first is its own."""
        half = self.codes[0].shape[1]
        first, second = _distances(vectors[:, :half], self.codes[0]), _distances(vectors[:, half:], self.codes[1])
        cells = [nearest_cells(a, b, self.visits) for a, b in zip(first, second, strict=True)]
        return np.array(cells, np.int64).reshape(len(vectors), -1)


def fit_index(sample: np.ndarray, count: int, similarity: float, recall: float, seed: int = 1) -> MultiIndex:
    """Codebooks for ``count`` vectors, and the visits that reach the target recall."""
    rng = np.random.default_rng(seed)
    half = max(1, sample.shape[1] // 2)
    codes = min(MOST_CODES, len(sample), max(1, round((count / CELL_VECTORS) ** 0.5)))
    index = MultiIndex((fit_codes(sample[:, :half], codes, rng), fit_codes(sample[:, half:], codes, rng)), sample.shape[1])
    asked = sample[:2000]
    aside = rng.normal(size=asked.shape)
    aside -= (aside * asked).sum(axis=1, keepdims=True) * asked
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    own = index.visited(similarity * asked + (1 - similarity**2) ** 0.5 * aside)[:, 0]
    index.visits = min(codes**2, 256)
    ranks = [cells.index(cell) if cell in cells else index.visits for cells, cell in zip(index.visited(asked).tolist(), own, strict=True)]
    index.visits = min(codes**2, int(np.quantile(ranks, recall, method="higher")) + 1)
    return index


def _packed(place: int, role: int, ids: np.ndarray, cells: np.ndarray, vectors: np.ndarray) -> dict:
    return {"place": place, "role": role, "ids": ids.tobytes(), "cells": cells.tobytes(), "vectors": vectors.tobytes()}


PLACED = pa.schema([("place", pa.int64()), ("role", pa.int32()), ("ids", pa.binary()), ("cells", pa.binary()), ("vectors", pa.binary())])
FOUND = pa.schema([("src", pa.int64()), ("dst", pa.int64()), ("n", pa.int64())])


def place_vectors(batches: Iterator[pa.RecordBatch], index: MultiIndex) -> Iterator[pa.RecordBatch]:
    """Vectors as members of their cell's block (role 0) and as queries of all blocks visited (role 1)."""
    for batch in batches:
        rows, vectors = unit_vectors(batch.column(1), index.width)
        if not len(rows):
            continue
        ids = batch.column(0).to_numpy(zero_copy_only=False)[rows].astype(np.int64)
        visited = index.visited(vectors)
        own, out = visited[:, 0], []
        blocks = index.blocks[own]
        places = own * (1 << 32) + (ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)).astype(np.int64) % blocks
        for role, at, cells in [(0, np.arange(len(ids)), places), *((1, None, c) for c in visited.T)]:
            order = cells.argsort(kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(cells[order])) + 1):
                cell = int(cells[part[0]])
                targets = [cell] if role == 0 else [cell * (1 << 32) + b for b in range(int(index.blocks[cell]))]
                out += [_packed(place, role, ids[part], own[part], vectors[part]) for place in targets]
        yield pa.RecordBatch.from_pylist(out, PLACED)


def compare_blocks(batches: Iterator[pa.RecordBatch], index: MultiIndex, similarity: float) -> Iterator[pa.RecordBatch]:
    """Link counts (src, n) of vectors, and links (src, dst) that connect them."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, parts in groupby(rows, key=lambda row: row["place"]):
        members, held, size = None, [], 0
        for role, same in groupby(parts, key=lambda row: row["role"]):
            if role == 0:
                ids, cells, vectors = _unpacked(list(same), index.width)
                visits = np.zeros((len(ids), len(index.blocks)), bool)
                np.put_along_axis(visits, index.visited(vectors), True, axis=1)
                members, counts, roots = (ids, vectors, visits), np.zeros(len(ids), np.int64), np.arange(len(ids))
            elif members:
                for row in same:
                    held.append(row)
                    size += len(row["ids"]) // 8
                    if size >= QUERIES_AT_ONCE:
                        yield _compared(_unpacked(held, index.width), members, counts, roots, similarity)
                        held, size = [], 0
                if held:
                    yield _compared(_unpacked(held, index.width), members, counts, roots, similarity)
        if members and counts.any():
            some = np.flatnonzero(counts)
            yield _found(members[0][some], None, counts[some])


def _unpacked(rows: list[dict], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids, cells = (np.frombuffer(b"".join(r[name] for r in rows), np.int64) for name in ("ids", "cells"))
    return ids, cells, np.frombuffer(b"".join(r["vectors"] for r in rows), float).reshape(-1, width)


def _compared(queries: tuple, members: tuple, counts: np.ndarray, roots: np.ndarray, similarity: float) -> pa.RecordBatch:
    ids, cells, vectors = queries
    member_ids, member_vectors, visits = members
    linked = (vectors @ member_vectors.T >= similarity) & (ids[:, None] != member_ids)
    # A member that does not visit the query's cell will not find this link itself.
    counts += (linked & ~visits[:, cells].T).sum(axis=0)
    found = np.flatnonzero(linked.any(axis=1))
    pairs = []
    for query in found:
        others = np.flatnonzero(linked[query])
        pairs.append((ids[query], member_ids[others[0]]))
        for other in others[roots[others] != roots[others[0]]]:
            if roots[other] != roots[others[0]]:
                pairs.append((member_ids[others[0]], member_ids[other]))
                roots[roots == roots[other]] = roots[others[0]]
    src, dst = np.array(pairs, np.int64).reshape(-1, 2).T
    return _found(np.concatenate([ids[found], src]), dst, linked.sum(axis=1)[found])


def _found(src: np.ndarray, dst: np.ndarray | None, counts: np.ndarray) -> pa.RecordBatch:
    n_links = len(src) - len(counts)
    dst = [] if dst is None else dst.tolist()
    return pa.RecordBatch.from_arrays(
        [pa.array(src, pa.int64()), pa.array([None] * len(counts) + dst, pa.int64()), pa.array(counts.tolist() + [0] * n_links, pa.int64())],
        schema=FOUND,
    )


def similar_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", similarity: float = SIMILARITY, recall: float = RECALL
) -> DataFrame:
    """Per row: vec_id, n_links, component_id (smallest id reachable by links) and kept."""
    spark = vectors.sparkSession
    session.ensure_checkpoint_dir(spark)
    rows = vectors.select(F.col(vec_id).cast("bigint").alias("vec_id"), F.col(embedding).cast("array<double>").alias("embedding"))
    present = rows.where(F.col("vec_id").isNotNull())
    count = present.count()
    drawn = present.where(F.size("embedding") > 0).orderBy(F.xxhash64("vec_id")).limit(SAMPLE_VECTORS).select("embedding").toArrow()
    lengths = pc.list_value_length(drawn["embedding"]).to_numpy()
    width = int(np.bincount(lengths).argmax()) if len(lengths) else 1
    sample = unit_vectors(drawn["embedding"].combine_chunks(), width)[1] if len(lengths) else np.empty((0, 1))
    if not len(sample):
        return rows.select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    index = fit_index(sample, count, similarity, recall)
    index.blocks = np.ones(len(index.codes[0]) * len(index.codes[1]), np.int64)

    def count_cells(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sizes = np.zeros(len(index.blocks), np.int64)
        for batch in batches:
            found = unit_vectors(batch.column(1), index.width)[1]
            if len(found):
                sizes += np.bincount(index.visited(found)[:, 0], minlength=len(sizes))
        return sizes

    sizes = gather_counts(present, count_cells, len(index.blocks))
    ready = spark.sparkContext.broadcast(MultiIndex(index.codes, width, index.visits, np.maximum(1, -(-sizes // BLOCK_VECTORS))))
    placed = present.mapInArrow(lambda batches: place_vectors(batches, ready.value), "place bigint, role int, ids binary, cells binary, vectors binary")
    found = (
        placed.repartition("place")
        .sortWithinPartitions("place", "role")
        .mapInArrow(lambda batches: compare_blocks(batches, ready.value, similarity), "src bigint, dst bigint, n bigint")
        .checkpoint()
    )
    counts = found.where("dst IS NULL").groupBy(F.col("src").alias("id")).agg(F.sum("n").alias("n"))
    components = connected_components(found.where("dst IS NOT NULL"))
    component = F.coalesce("component", "vec_id")
    return (
        rows.join(counts, F.col("vec_id") == F.col("id"), "left")
        .join(components, F.col("vec_id") == F.col("node"), "left")
        .select("vec_id", F.coalesce("n", F.lit(0)).alias("n_links"), component.alias("component_id"), F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"))
    )


def vector_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector: its number of near duplicates, their group, and whether it is the one to keep."""
    return similar_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
