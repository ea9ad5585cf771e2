import random
import time

import pytest

from dispatchlake.llm.toxicity import score_toxicity, train
from tests.llm.texts import documents, odd_texts

# Invented words; "grobnik" and "slurfle" play the abusive ones.
CLEAN = ["table", "window", "garden", "river", "bottle", "candle", "forest", "letter", "market", "silver"]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(6)
    texts = [[rng.choice(CLEAN) for _ in range(40)] for _ in range(400)]
    for words in texts[::4]:
        for _ in range(3):
            words[rng.randrange(40)] = rng.choice(["grobnik", "slurfle"])
    return [(i, " ".join(words)) for i, words in enumerate(texts)]


def test_disguised_words_count_like_plain_ones(spark, corpus):
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in corpus] + [(None, 1), (5000, None)], "doc_id long, toxic int")
    model = train(documents(spark, [*corpus, *odd_texts()]), labels)
    filler = " ".join(CLEAN * 3)
    tests = ["grobnik", "gr0bnik", "g.r.o.b.n.i.k", "s l u r f l e", "slurfleeee", "$lurf1e", "grobbnik", "r i v e r g r o b n i k", "t a b l e s l u r f l e"]
    spelled = " ".join("river bottle letter")
    rows = [(i, f"{filler} {word} {word}") for i, word in enumerate(tests)] + [(49, f"{filler} {spelled}"), (50, filler), (51, None), (52, ""), (53, filler)]
    found = {r.doc_id: r.hits for r in documents(spark, rows).withColumn("hits", score_toxicity("text", model, spark)).collect()}
    assert {i for i, hit in found.items() if hit.predicted} == set(range(len(tests)))
    assert found[50] == found[53] and found[51].score == found[52].score < 0.5


def test_long_runs_of_letters_take_linear_time(spark, corpus):
    model = train(documents(spark, corpus), spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in corpus], "doc_id long, toxic int"))
    start = time.monotonic()
    assert model.score("x y " * 50_000 + " ".join("grobnik"))[1] == ["grobnik"]
    assert time.monotonic() - start < 60


def test_labels_of_one_kind_or_none(spark, corpus):
    docs = documents(spark, corpus[:20])
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert train(docs, none).score("table")[0] == 0.0
    assert train(docs.limit(0), none).score(None)[0] == 0.0
    ones = spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, toxic int")
    assert train(docs, ones).score("table")[0] == 1.0
