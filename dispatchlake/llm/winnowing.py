"""Short fingerprints of texts by winnowing, with the places they stand for.

Every run of `GRAM` characters is hashed by a rolling sum. Of each `WINDOW` neighbouring
hashes the least is kept, the rightmost of equal ones, together with its position. Two
texts that share a passage of `GUARANTEE` characters or more therefore always share a
fingerprint in it, and the positions say where; what they share in less than `GRAM`
characters is never seen. A text keeps about two hashes for every `WINDOW` characters.

Defined results: a text shorter than `GRAM` is one run of characters, and one with fewer
runs than a window is one window, so only a null or empty text has no fingerprints.
Equal texts have equal fingerprints. Positions count code points from 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlake.llm.shingles import least_of, mixed, range_hash

GRAM, WINDOW = 16, 33
GUARANTEE = GRAM + WINDOW - 1

FINGERPRINT_TYPE = "array<struct<position:bigint, hash:bigint>>"
_ARROW_FINGERPRINT = pa.list_(pa.struct([("position", pa.int64()), ("hash", pa.int64())]))

_MULTIPLIER = np.uint64(0x94D049BB133111EB)
_HIGH, _LOW = np.uint64(32), np.uint64(0xFFFFFFFF)


def winnow(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the fingerprints of a text."""
    points = np.frombuffer((text or "").encode("utf-32-le", "replace"), "<u4")
    if not len(points):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    gram = min(GRAM, len(points))
    starts = np.arange(len(points) - gram + 1)
    hashes = mixed(range_hash(mixed((points.astype(np.uint64) + np.uint64(1)) * _MULTIPLIER))(starts, starts + gram))
    # Below the hash, later positions give smaller numbers: of equal hashes the rightmost is the least.
    ranks = (hashes >> _HIGH << _HIGH) | (_LOW - starts.astype(np.uint64))
    least = least_of(ranks, min(WINDOW, len(ranks)))
    places = (_LOW - (least[np.append(True, least[1:] != least[:-1])] & _LOW)).astype(np.int64)
    return places, hashes[places].view(np.int64)


def _winnow_all(texts: pa.Array) -> pa.Array:
    found = [winnow(text.as_py()) for text in texts]
    ends = np.cumsum([0, *(len(places) for places, _ in found)])
    fields = [pa.array(np.concatenate([pair[i] for pair in found] or [np.empty(0, np.int64)])) for i in (0, 1)]
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, ["position", "hash"])).cast(_ARROW_FINGERPRINT)


def fingerprints(text: Column) -> Column:
    """Array of a text's fingerprints, each a position and the hash of the characters from there on."""
    return F.arrow_udf(_winnow_all, FINGERPRINT_TYPE)(text.cast("string"))


def likeness(one: Column, other: Column) -> Column:
    """Share of two texts' different fingerprints that both have: 0 to 1, and 1 for two empty texts."""
    left, right = F.array_distinct(one["hash"]), F.array_distinct(other["hash"])
    total = F.size(left) + F.size(right)
    return F.when(total == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(left, right)) / total)


def as_text(found: Column) -> Column:
    """Fingerprints as ``position:hash`` joined by spaces, with the upper half of each hash in hexadecimal digits."""
    return F.array_join(F.transform(found, lambda f: F.concat_ws(":", f["position"], F.lower(F.hex(F.shiftrightunsigned(f["hash"], 32))))), " ")


def fingerprint_report(docs: DataFrame) -> DataFrame:
    """Fingerprints of each document and of its edited text, and how like they and the next document are.

    ``docs`` has the columns doc_id, text, edited (the changed text) and following (the text
    to compare with that has nothing to do with it).
    """
    found = docs.select(
        "doc_id",
        F.coalesce(F.length("text"), F.lit(0)).cast("bigint").alias("n_chars"),
        F.sha2(F.coalesce("edited", F.lit("")), 256).alias("edited_sha256"),
        fingerprints(F.col("text")).alias("own"),
        fingerprints(F.col("edited")).alias("changed"),
        fingerprints(F.col("following")).alias("next"),
    )
    own = F.col("own")
    return found.select(
        "doc_id", "n_chars", "edited_sha256",
        as_text(own).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(own, F.col("changed")).alias("near_edited"),
        likeness(own, F.col("next")).alias("near_next"),
    )
