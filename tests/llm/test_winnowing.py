import random

from pyspark.sql import functions as F

from dispatchlake.llm.winnowing import GRAM, GUARANTEE, WINDOW, fingerprints, likeness, winnow
from tests.llm.texts import documents, odd_texts


def test_least_hash_of_every_window_is_kept():
    rng = random.Random(4)
    for size in (1, GRAM - 1, GRAM, GUARANTEE, 700):
        text = "".join(rng.choice("ab") for _ in range(size)) + "a" * rng.randrange(60)
        hashes = {at: int(winnow(text[at : at + GRAM])[1][0]) % 2**64 >> 32 for at in range(max(1, len(text) - GRAM + 1))}
        expected = set()
        for first in range(max(1, len(hashes) - WINDOW + 1)):
            window = range(first, min(first + WINDOW, len(hashes)))
            expected.add(min(window, key=lambda at: (hashes[at], -at)))
        assert winnow(text)[0].tolist() == sorted(expected)


def test_shared_passages_share_a_fingerprint_in_place():
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice("abcdefg äö🙂") for _ in range(n))
    for _ in range(100):
        shared, before, after = text(GUARANTEE), text(rng.randrange(300)), text(rng.randrange(300))
        one, other = (dict(zip(*map(list, reversed(winnow(t))), strict=True)) for t in (before + shared, shared + after))
        inside = {h for h, at in one.items() if at >= len(before)} & {h for h, at in other.items() if at <= GUARANTEE - GRAM}
        assert any(one[h] - len(before) == other[h] for h in inside)


def test_likeness_and_odd_texts(spark):
    docs = documents(spark, odd_texts()).withColumn("hits", fingerprints(F.col("text")))
    found = {r.doc_id: r.hits for r in docs.collect()}
    assert found[1] == found[2] == [] and found[4] == found[8] and len(found[3]) == len(found[4]) == 1
    assert found[5] == found[6] != found[7]
    one, other = docs.select("doc_id", "hits").alias("a"), docs.select("doc_id", "hits").alias("b")
    pairs = one.join(other, F.col("a.doc_id") < F.col("b.doc_id")).select(
        "a.doc_id", F.col("b.doc_id").alias("other"), likeness(F.col("a.hits"), F.col("b.hits")).alias("alike")
    )
    alike = {(r[0], r[1]): r.alike for r in pairs.collect()}
    assert alike[1, 2] == alike[4, 8] == alike[5, 6] == 1.0
    assert alike[1, 4] == alike[4, 9] == 0.0 and alike[5, 7] > 0.9
