import random

from pyspark.sql import functions as F

from dispatchlake.llm.periodic_runs import periodic_runs
from tests.llm.texts import documents, odd_texts


def every_run(words):
    """All runs by comparing the words with themselves moved by every period."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at + period - start >= max(24, 3 * period):
                found.setdefault((start, at + period), period)
            at += at == start or at + period < len(words)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def made_up(rng):
    """Words of a small vocabulary with repeated, nested and nearly repeated stretches."""
    words = []
    while len(words) < rng.randrange(1, 500):
        stretch = [str(rng.randrange(rng.choice([1, 2, 3, 30]))) for _ in range(rng.randrange(1, 60))]
        if rng.random() < 0.3:
            stretch = stretch[: len(stretch) // 3 + 1] * 3 + stretch
        words += (stretch * 8)[: int(len(stretch) * rng.uniform(1, 7))]
    return words


def test_runs_equal_brute_force(spark):
    rng = random.Random(3)
    texts = [made_up(rng) for _ in range(400)]
    rows = [(i, rng.choice([" ", "\n", "\t  "]).join(words)) for i, words in enumerate(texts)]
    found = {r.doc_id: r.hits for r in documents(spark, rows).withColumn("hits", periodic_runs(F.col("text"))).collect()}
    seen = 0
    for i, words in enumerate(texts):
        expected = every_run(words)
        seen += len(expected)
        assert [tuple(run) for run in found[i].runs] == expected
        repeated = {at for start, length, period in expected for at in range(start + period, start + length)}
        assert found[i].collapsed == " ".join(w for at, w in enumerate(words) if at not in repeated)
        strongest = max(expected, key=lambda run: (run[1] / run[2], -run[0]), default=None)
        assert found[i].strongest == strongest
    assert seen > 200


def test_thresholds_and_odd_texts(spark):
    rows = [(20, "a " * 23), (21, "a " * 24), (22, "a b " * 12 + "a"), (23, " ".join("abcdefghi") + " ")]
    rows += [(24, rows[3][1] * 3), (25, (rows[3][1] * 3)[:-3])]
    found = {r.doc_id: r.hits for r in documents(spark, [*rows, *odd_texts()]).withColumn("hits", periodic_runs(F.col("text"))).collect()}
    assert [len(found[i].runs) for i in range(20, 26)] == [0, 1, 1, 0, 1, 0]
    assert tuple(found[22].strongest) == (0, 25, 2) and found[22].collapsed == "a b"
    assert all(found[i].runs == [] and found[i].strongest is None and found[i].collapsed == "" for i in (1, 2, 3))
    assert found[5] == found[6] and found[4] == found[8]
    assert documents(spark, []).withColumn("hits", periodic_runs(F.col("text"))).collect() == []
