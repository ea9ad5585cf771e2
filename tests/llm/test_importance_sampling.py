import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from dispatchlake.llm import importance_sampling as sampling
from tests.llm.texts import documents, odd_texts


def grams(text, longest):
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def test_grams_never_cross_texts_or_get_lost(monkeypatch):
    texts = [text for _, text in odd_texts()] + ["A-b c_d", "é1 Zz", "", "end"]
    for at_once in (1, 7, 1 << 18):
        monkeypatch.setattr(sampling, "WORDS_AT_ONCE", at_once)
        small = texts if at_once > 7 else [t for t in texts if len(t or "") < 99]
        found = Counter()
        for owners, places, n in sampling.hashed_grams(pa.array(small), 3, 50):
            found.update(zip(owners.tolist(), places.tolist(), [n] * len(places), strict=True))
        expected = Counter((i, crc32(g.encode()) % 50, g.count(" ") + 1) for i, text in enumerate(small) for g in grams(text, 3))
        assert found == expected


def test_weights_follow_their_definition(spark):
    docs = documents(spark, [*odd_texts(), (30, "Rare Target words"), (31, "rare")])
    target = spark.createDataFrame([("rare target words and rare words",), (None,)], "text string")
    gains = sampling.fit_gains(docs, target)
    raw, wanted = (Counter(crc32(g.encode()) % 10_000 for (t,) in df.select("text").collect() for g in grams(t, 1)) for df in (docs, target))
    all_raw, all_wanted = sum(raw.values()) + 10_000, sum(wanted.values()) + 10_000
    assert gains.tolist() == [math.floor(1000 * math.log((wanted[b] + 1) * all_raw / ((raw[b] + 1) * all_wanted))) for b in range(10_000)]
    for row in docs.withColumn("hits", sampling.importance(F.col("text"), gains, spark)).collect():
        own = [int(gains[crc32(g.encode()) % 10_000]) for g in grams(row.text, 1)]
        assert tuple(row.hits) == (len(own), len(own), sum(own) // len(own) if own else 0)


def test_draw_ranks_the_greatest_scores_and_breaks_ties_by_id(spark):
    rng = random.Random(8)
    rows = [(i, rng.choice([5, 5, 5, 7, -2, 9]), rng.random() < 0.8) for i in range(997)]
    scored = spark.createDataFrame(rows, "doc_id long, score long, fit boolean")
    eligible = sorted((r for r in rows if r[2]), key=lambda r: (-r[1], r[0]))
    for percent in (0, 1, 37, 100):
        expected = {r[0]: rank for rank, r in enumerate(eligible[: len(eligible) * percent // 100], 1)}
        found = sampling.draw(scored, F.col("fit"), percent).collect()
        assert len(found) == len(rows) and {r.doc_id: r["rank"] for r in found if r["rank"]} == expected
    assert sampling.draw(scored.limit(0), F.col("fit")).collect() == []


def test_noise_is_gumbel(spark):
    noise = np.array([r[0] for r in spark.range(20_000).select(sampling.gumbel_noise(F.col("id"))).collect()]) / 1000
    assert abs(noise.mean() - 0.577) < 0.05 and abs(noise.std() - math.pi / math.sqrt(6)) < 0.05
