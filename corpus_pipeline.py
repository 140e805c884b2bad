"""From raw documents to packed training sequences, in stages that each write their result.

Run it with a session and the folder of the tables ``documents``, ``labels`` and ``benchmark``:

    corpus_pipeline.run(spark, "/data/corpus").write.parquet("/data/packed")

A stage takes the documents that the stage before it kept, and all but the last return documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm import decontamination, packing, secrets, simhash, toxicity
from faresight.llm.labelled import outside_fold
from faresight.llm.queries import tokenizer_file
from faresight.sources.storage import work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents whose toxicity score reaches 0.7."""
    model = toxicity.fit_toxicity(docs, outside_fold(_table(spark, folder, "labels"), 3, 1))
    return model.without_toxic(docs, threshold=0.7)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class.

    Rows are told apart by their id, so those that share one are kept or left out together, and those without
    an id are kept.
    """
    classes = simhash.near_duplicate_classes(docs, shingle=3, radius=2)
    copies = classes.where(F.col("component_id") != F.col("doc_id"))
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold an item of the benchmark."""
    return decontamination.without_leaks(docs, _table(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace the secrets in all texts by a mask."""
    return secrets.redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the documents' tokens in sequences of 2,048."""
    return packing.pack_documents(docs, tokenizer_file(), capacity=2048)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is written before the next stage reads it."""
    path = work_dir(spark, "corpus")
    docs = _table(spark, folder, "documents")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
