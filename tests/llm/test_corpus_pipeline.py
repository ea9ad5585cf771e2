"""The stages together, over documents that are made up for the test."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

CLEAN = "table window garden river bottle candle forest letter market silver morning paper summer winter".split()
QUESTION = "which of the seven northern lakes freezes first when the wind turns east"


@pytest.mark.parametrize("with_length", [True, False])
def test_each_stage_takes_its_own(spark, tmp_path, with_length):
    rng = random.Random(12)
    texts = {i: " ".join(rng.choice(CLEAN) for _ in range(40)) for i in range(1, 241)}
    toxic = {i for i in texts if i % 4 == 0}
    for i in toxic:
        texts[i] += " grobnik slurfle grobnik"
    copy = texts[1].split()
    texts |= {301: None, 302: "", 303: texts[1], 304: " ".join([*copy[:-1], "evening"]), 305: f"{texts[2][:60]} {QUESTION} {texts[3][:60]}"}
    texts[306] = f"{texts[5][::-1]} write to someone@example.org today"
    docs = spark.createDataFrame([(i, t, None) for i, t in texts.items()], "doc_id long, text string, lang string")
    if with_length:
        docs = docs.withColumn("n_chars", F.length("text"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = spark.createDataFrame([(i, int(i in toxic)) for i in texts if i < 300], "doc_id long, toxic int")
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([("q1", QUESTION)], "item_id string, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = {r.doc_id: r.ids for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(kept) == set(texts) - toxic - {303, 304, 305}
    assert not kept[301] and not kept[302] and all(kept[i] for i in kept if i < 300)
    hidden = corpus_pipeline.hide_private_data(spark, docs.where("doc_id = 306"), str(tmp_path)).first()
    assert "example.org" not in hidden.text and (not with_length or hidden.n_chars == len(hidden.text))
