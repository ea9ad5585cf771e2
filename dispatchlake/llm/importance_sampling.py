"""Documents drawn in proportion to how much they resemble a target collection.

Texts are seen as bags of word n-grams hashed into a fixed number of buckets. The counts
of all raw documents and of all target texts give each bucket a gain, the log ratio of
its shares (every bucket counts one more than found). A document's weight is the mean gain of its
n-grams. Adding Gumbel noise to the weights and taking the greatest sums draws documents
without replacement in proportion to the exponential of their weights.

All texts of a batch are joined by a separator. One regular expression then finds all
words, the texts' offsets tell which text a word belongs to, and n-grams that reach over
a separator are left out before the buckets are counted. Words are taken a bounded
number at a time, so that a very long text needs no more memory than its own size.

Counting tables have a fixed size. Weights are whole thousandths, so that the greatest
sums are ranked through the number of documents per sum: the noise spreads documents over
thousands of sums, and no sum holds more than about one in 2,700 of equal documents.

Defined results: words are runs of digits, letters a-z in either case and characters
beyond ASCII; a null, empty or wordless text has no n-grams and weight 0; repeated rows
count and are drawn like others; without texts on a side all of its counts are 0.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dispatchlake import session
from dispatchlake.llm.count_tables import gather_counts

BUCKETS = 10_000
LONGEST_GRAM = 1
LEAST_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024
WORDS_AT_ONCE = 1 << 18

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_SEPARATOR = b"\n"

WEIGHT_TYPE = "struct<n_words:bigint, n_features:bigint, weight:bigint>"


def hashed_grams(texts: pa.Array, longest: int = LONGEST_GRAM, buckets: int = BUCKETS) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """The text number and bucket of all n-grams of some texts, for one length n at a time."""
    encoded = [(text.as_py() or b"").lower() for text in texts.cast(pa.binary())]
    offsets = np.cumsum([0, *(len(text) + len(_SEPARATOR) for text in encoded)])
    matches = _WORD.finditer(_SEPARATOR.join(encoded))
    carried: list[re.Match] = []
    while new := list(islice(matches, WORDS_AT_ONCE)):
        found = carried + new
        owners = np.searchsorted(offsets, np.fromiter((m.start() for m in found), np.int64, len(found)), side="right") - 1
        words = [m.group() for m in found]
        sums = list(map(zlib.crc32, words))
        for n in range(1, longest + 1):
            if n > 1:
                # The checksum goes on from that of the words before.
                sums = [zlib.crc32(b" " + word, before) for word, before in zip(words[n - 1 :], sums, strict=False)]
            # N-grams that end in the carried words have been counted.
            fresh = max(0, len(carried) - n + 1)
            first, last = owners[: len(sums)][fresh:], owners[n - 1 :][fresh:]
            whole = first == last
            yield first[whole], np.array(sums[fresh:], np.int64)[whole] % buckets, n
        carried = found[len(found) - longest + 1 :]


def _count_buckets(longest: int, buckets: int):
    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, places, _ in hashed_grams(batch.column(0), longest, buckets):
                counts += np.bincount(places, minlength=buckets)
        return counts

    return count


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of the buckets' shares in thousandths, rounded down."""
    all_raw, all_target = int(raw.sum()) + len(raw), int(target.sum()) + len(target)
    ratios = [((t + 1) * all_raw) / ((s + 1) * all_target) for s, t in zip(raw.tolist(), target.tolist(), strict=True)]
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def fit_gains(
    docs: DataFrame, target: DataFrame, text: str = "text", target_text: str = "text", longest: int = LONGEST_GRAM, buckets: int = BUCKETS
) -> np.ndarray:
    """Gain of every bucket, counted over all documents and all target texts."""
    raw, wanted = (
        gather_counts(df.select(F.col(column).cast("string")), _count_buckets(longest, buckets), buckets)
        for df, column in ((docs, text), (target, target_text))
    )
    return bucket_gains(raw, wanted)


def importance(text: Column, gains: np.ndarray, spark: SparkSession, longest: int = LONGEST_GRAM) -> Column:
    """Struct of a text's words, n-grams and weight, the mean gain of its n-grams rounded down."""
    shared = spark.sparkContext.broadcast(gains)

    def weigh(texts: pa.Array) -> pa.Array:
        words, features, total = np.zeros((3, len(texts)), np.int64)
        for owners, places, n in hashed_grams(texts, longest, len(shared.value)):
            counts = np.bincount(owners, minlength=len(texts))
            features += counts
            words += counts if n == 1 else 0
            np.add.at(total, owners, shared.value[places])
        weights = total // np.maximum(features, 1)
        return pa.StructArray.from_arrays([pa.array(words), pa.array(features), pa.array(weights)], ["n_words", "n_features", "weight"])

    return F.arrow_udf(weigh, WEIGHT_TYPE)(text.cast("string"))


def gumbel_noise(doc_id: Column, seed: int = SEED) -> Column:
    """Noise in thousandths that depends only on the seed and the document's id."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share))).cast("bigint")


def draw(scored: DataFrame, eligible: Column, percent: int = DRAWN_PERCENT, doc_id: str = "doc_id", score: str = "score") -> DataFrame:
    """Add ``rank`` (1, 2, 3 ...) to the given percentage of eligible rows with the greatest scores.

    Ties go to the smaller id. All other rows have NULL. ``scored`` is read several times, so
    it should be stored.
    """
    marked = scored.withColumn("_eligible", F.coalesce(eligible, F.lit(False)))
    # One row per score that occurs, of which there are some ten thousand at any scale.
    sizes = marked.where("_eligible").groupBy(F.col(score).alias("_score")).agg(F.count(F.lit(1)).alias("_size"))
    from_top = Window.orderBy(F.desc("_score"))
    reached = F.sum("_size").over(from_top) - F.col("_size")
    drawn = F.expr(f"sum(_size) OVER () * {int(percent)} div 100")
    sizes = sizes.select("_score", reached.alias("_before"), drawn.alias("_drawn")).where("_before < _drawn")
    likely = marked.join(F.broadcast(sizes), F.col("_eligible") & (F.col(score) == F.col("_score")), "left")
    within = F.row_number().over(Window.partitionBy(score).orderBy(doc_id))
    ranked = likely.where("_drawn IS NOT NULL").withColumn("_rank", F.col("_before") + within)
    rank = F.when(F.col("_rank") <= F.col("_drawn"), F.col("_rank")).cast("bigint").alias("rank")
    others = likely.where("_drawn IS NULL").select(*scored.columns, F.lit(None).cast("bigint").alias("rank"))
    return ranked.select(*scored.columns, rank).unionByName(others)


def resampling_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight against the benchmark texts, and its rank if it is drawn."""
    session.ensure_checkpoint_dir(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    gains = fit_gains(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    weighed = docs.select("doc_id", importance(F.col("text"), gains, spark).alias("w")).select("doc_id", "w.*")
    scored = weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"))).checkpoint()
    return draw(scored, F.col("n_words") >= LEAST_WORDS).select("doc_id", "n_features", "weight", "score", "rank")
