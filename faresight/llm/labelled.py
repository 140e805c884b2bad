"""Bounded samples of labelled documents, and the input columns that all text models read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_bytes(docs: DataFrame) -> DataFrame:
    """``(doc_id, text)`` with the text as bytes; a null text counts as empty."""
    return docs.select("doc_id", F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))


def outside_fold(ids: DataFrame, folds: int, held_out: int) -> DataFrame:
    """Rows whose document is not in the held-out fold, by the checksum of the id."""
    return ids.where(fold(folds) != held_out)


def fold(folds: int):
    """The fold of a document, from 0 to ``folds - 1``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def among_smallest(key: Column, wanted: int, total: int) -> Column:
    """Whether a 64-bit hash may be one of the ``wanted`` smallest of ``total``.

    About twice as many pass. Ranking only these keeps what tasks send on small, however many
    tasks read the table.
    """
    share = min(1.0, (2 * wanted + 100) / max(1, total))
    return key <= F.lit(min((1 << 63) - 1, int(share * (1 << 64)) - (1 << 63)))


def agreed_labels(labels: DataFrame, label: str) -> DataFrame:
    """``(doc_id, label)`` of documents marked 0 or 1, without those whose repeated labels disagree."""
    return (
        labels.select("doc_id", F.col(label).cast("int").alias("label"))
        .where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("_most"))
        .where(F.col("label") == F.col("_most"))
        .drop("_most")
    )


def labelled_sample(docs: DataFrame,labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``(doc_id, text, label, weight)`` of at most ``per_class`` labelled documents of each class.

    The documents with the smallest id hashes stand for their class, and ``weight`` is the number
    of labelled documents that each stands for. Rows without a label, and documents whose repeated
    labels disagree, are left out.
    """
    agreed = agreed_labels(labels, label)
    counts = {r["label"]: r["count"] for r in agreed.groupBy("label").count().collect()}
    parts = [
        agreed.where((F.col("label") == k) & among_smallest(F.xxhash64("doc_id"), per_class, counts.get(k, 0)))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(per_class)
        .withColumn("weight", F.lit(counts.get(k, 0) / max(1, min(per_class, counts.get(k, 0)))))
        for k in (0, 1)
    ]
    # At most 2 * per_class ids and weights, so the smaller side always fits a broadcast.
    chosen = F.broadcast(parts[0].unionByName(parts[1]))
    return text_bytes(docs).join(chosen, "doc_id").select("doc_id", "text", "label", "weight")
