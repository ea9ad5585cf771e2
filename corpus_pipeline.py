"""From raw documents to token ids: the stages of a training corpus, in order.

Each stage takes ``(spark, docs, folder)`` and returns what it keeps. The folder holds
the tables that a stage needs besides: ``labels`` for toxicity, ``benchmark`` for
decontamination. All but the last return the columns of ``documents``. Between stages
the documents are written as Parquet, so that each one starts from stored rows and a
lost executor never costs more than the stage at hand.

Defined results: documents with a null or empty text pass all stages and have no ids. Rows
that share an id are kept or dropped together. Of equal texts the one with the smallest
id stays. Other columns pass through; ``n_chars`` is optional and follows the text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlake import session
from dispatchlake.llm import decontamination, jaccard_join, private_data, sentence_pieces, toxicity
from dispatchlake.llm.joins import without_keys


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    scored = docs.withColumn("_toxicity", toxicity.score_toxicity(F.col("text"), model, spark))
    return scored.where(F.col("_toxicity.predicted") == 0).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near duplicates."""
    grouped = jaccard_join.similar_documents(docs)
    others = grouped.where(F.col("doc_id") != F.col("component_id")).select("doc_id").checkpoint()
    return without_keys(docs, others, "doc_id").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = decontamination.find_benchmark_text(docs, benchmark, into="_hits")
    return found.where(F.col("_hits.n_hit") == 0).select(docs.columns)


def hide_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data replaced by the name of its kind."""
    found = private_data.find_private_data(docs, into="_spans")
    hidden = found.withColumn("text", private_data.sanitised(F.col("text"), F.col("_spans")))
    if "n_chars" in docs.columns:
        hidden = hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return hidden.select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    model_file = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    return docs.select("doc_id", sentence_pieces.encode_pieces(F.col("text"), model_file)["ids"].alias("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", keep_one_of_similar),
    ("benchmark decontamination", drop_contaminated),
    ("private data", hide_private_data),
    ("sentence pieces", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the last one's rows."""
    target = session.run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
