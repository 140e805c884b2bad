"""Corpus jobs over a folder of tables: ``documents``, ``labels`` and ``benchmark``.

Each function takes a Spark session and the folder, and returns one row per document or finding.
The tokenizer file is looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import itertools
import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.llm import (
    decontamination,
    language,
    packing,
    passages,
    quality,
    secrets,
    shortest_first,
    simhash,
    tokens,
    toxicity,
    whitening,
)
from faresight.llm.labelled import fold, outside_fold
from faresight.sources.storage import work_dir


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file, by default the byte-level BPE that packing and token files use."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def run_secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the strong kinds, their digest, and all spans."""
    found = secrets.document_secrets(_table(spark, folder, "documents"))
    strong = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    counts = {f"n_{kind}": number(kind) for kind in ("assign", "access", "hex")}
    return found.withColumns(counts).select(
        "doc_id", *counts, F.sha2(listed(strong), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans")
    )


def run_simhash_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    classes = simhash.near_duplicate_classes(_table(spark, folder, "documents"), shingle=3, radius=2)
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    return classes.select("doc_id", digits.alias("fingerprint"), "component_id")


def run_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of at least 50 words that a document shares with others, exactly or nearly."""
    return passages.repeated_passages(_table(spark, folder, "documents"))


def run_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of documents that are items of the benchmark, with a fifth of their words changed at most."""
    return decontamination.benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def run_quality_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned without the held-out fifth of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    scores = quality.fit_quality(docs, outside_fold(labels, 5, 0)).score(docs)
    predicted = (F.col("score") >= quality.CUT).cast("int")
    return scores.select("doc_id", (fold(5) == 0).alias("held_out"), "score", predicted.alias("predicted"))


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned without the held-out third of the labels."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    model = toxicity.fit_toxicity(docs, outside_fold(labels, 3, 1))
    scores = toxicity.toxic_documents(docs, model, threshold=0.7)
    return scores.select("doc_id", (fold(3) == 1).alias("held_out"), "score", "predicted")


def run_language_identification(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned without the held-out third of the documents."""
    docs = _table(spark, folder, "documents")
    found = language.fit_language(outside_fold(docs, 3, 1)).identify(docs)
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), F.col("language").alias("lang_pred"), "score", "rejected")


def _with_checksums(pieces: DataFrame) -> DataFrame:
    """The column ``ids`` replaced by its checksum ``ids_crc32`` as little-endian 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("ids")
            values, bounds = ids.values.to_numpy(), ids.offsets.to_numpy()
            sums = [zlib.crc32(values[a:b].astype("<i4", copy=False)) for a, b in itertools.pairwise(bounds)]
            yield batch.set_column(batch.schema.get_field_index("ids"), "ids_crc32", pa.array(sums, pa.int64()))

    fields = ["ids_crc32 bigint" if name == "ids" else f"{name} {kind}" for name, kind in pieces.dtypes]
    return pieces.mapInArrow(run, ", ".join(fields))


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Place and checksum of every piece of every document in training sequences of 2,048 tokens."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), tokenizer_file(), capacity=2048)
    return _with_checksums(packed.select("doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"))


def run_shortest_first_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Place and checksum of every piece of every document in sequences of 2,048 tokens without padding."""
    file = tokenizer_file("word_bpe_49k.json")
    packed = shortest_first.pack_shortest_first(_table(spark, folder, "documents"), file, capacity=2048)
    return _with_checksums(packed.select("doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"))


def run_embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four strongest components, scaled to unit variance; one row for each component."""
    vectors = _table(spark, folder, "embeddings")
    model = whitening.fit_whitening(vectors, components=4)
    shares = F.array(*[F.lit(float(x)) for x in model.values / (model.total or 1.0)])
    rows = model.apply(vectors).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select(
        "vec_id",
        (F.col("at") + 1).cast("int").alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("at")).cast("double").alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token files of all documents, and report position and checksum of each from them."""
    path = work_dir(spark, "tokens")
    tokens.write_tokens(_table(spark, folder, "documents"), path, tokenizer_file())
    return _with_checksums(tokens.read_tokens(spark, path))
