"""Document quality as a Bradley-Terry ranking.

Every preference pair says that one document is better than another. A document's strength is a
linear function of measures of its text, and the logistic loss on the difference of two documents'
measures makes the preferred one the stronger. Every labelled document is in a pair. Documents below a
quantile of the strengths of all labelled ones count as poor.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.llm import bytetext
from faresight.llm.labelled import agreed_labels, text_bytes
from faresight.sources.storage import checkpoint_root

#: Documents of the rarer class in each group that preference pairs are drawn from.
GROUP = 100
#: The score of a document whose strength lies on the quantile that separates poor from good.
CUT = 0.3

_CLASSES = (b"#*$%&|<>", b"!?", b".,;:", b"\n", b"0123456789", bytes(range(65, 91)), bytes(range(97, 123)), b" \t")
_CLASS = np.zeros(256, dtype=np.int64)
for _k, _chars in enumerate(_CLASSES, start=1):
    _CLASS[list(_chars)] = _k


def text_measures(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of measures for each text: character mix, word length and repetition."""
    n = len(offsets) - 1
    text = np.repeat(np.arange(n), np.diff(offsets))
    width = len(_CLASSES) + 1
    mix = np.bincount(text * width + _CLASS[data], minlength=n * width).reshape(n, width).astype(np.float64)
    size = np.maximum(np.diff(offsets), 1).astype(np.float64)
    starts, ends, first = bytetext.words(data, offsets)
    words = np.diff(first).astype(np.float64)
    hashes = bytetext.span_hashes(data, starts, ends)
    owner = np.repeat(np.arange(n), np.diff(first))
    repeated = []
    for gap in (1, 2):
        same = np.zeros(len(hashes))
        same[gap:] = (hashes[gap:] == hashes[:-gap]) & (owner[gap:] == owner[:-gap])
        repeated.append(np.bincount(owner, same, minlength=n))
    pairs = bytetext.shingle_hashes(hashes, 2)
    pairs = pairs[owner[1:] == owner[:-1]] if len(pairs) else pairs
    pair_owner = owner[1:][owner[1:] == owner[:-1]]
    distinct = np.unique((pair_owner.astype(np.uint64) << np.uint64(40)) | (pairs >> np.uint64(24)))
    distinct = np.bincount((distinct >> np.uint64(40)).astype(np.int64), minlength=n)
    n_pairs = np.bincount(pair_owner, minlength=n)
    at_least_one = np.maximum(words, 1)
    return np.column_stack(
        [
            np.sqrt(mix[:, :-1] / size[:, None]),
            np.log1p(words),
            size / at_least_one / 10,
            repeated[0] / at_least_one,
            repeated[1] / at_least_one,
            (distinct + 1) / (n_pairs + 1),
            1 / at_least_one,
        ]
    )


@dataclass(frozen=True)
class QualityModel:
    """Centre and scale of the measures, their weights, and the strength at the cut."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def features(self, measures: np.ndarray) -> np.ndarray:
        x = np.clip((measures - self.centre) / self.scale, -8, 8)
        return np.hstack([x, x * x])

    def strength(self, measures: np.ndarray) -> np.ndarray:
        return self.features(measures) @ self.weights

    def score(self, docs: DataFrame) -> DataFrame:
        """``(doc_id, score)`` for every row, from 0 to 1; ``CUT`` marks the separating quantile.

        Null and empty texts are scored as texts without words. Repeated rows and null ids are kept.
        """
        offset = np.log(CUT / (1 - CUT)) - self.cut

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, data, offsets in bytetext.slices(batches):
                z = self.strength(text_measures(data, offsets)) + offset
                score = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
                yield pa.record_batch([rows.column("doc_id"), pa.array(score)], ["doc_id", "score"])

        docs = text_bytes(docs)
        return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def _lists(values: np.ndarray) -> pa.Array:
    """The rows of a matrix as lists."""
    return pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), values.shape[1]).cast(pa.list_(pa.float64()))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from preference pairs between documents that ``labels`` marks 1 and 0 in ``quality``.

    All labelled documents are used, and only sums and the model reach the driver. The cut is the quantile
    of their strengths below which lies the share of poor ones. If either class is
    missing there are no pairs, and every document scores the cut exactly.
    """
    width = text_measures(np.empty(0, dtype=np.uint8), np.zeros(2, dtype=np.int64)).shape[1]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in bytetext.slices(batches):
            yield pa.record_batch([rows.column("doc_id"), _lists(text_measures(data, offsets))], ["doc_id", "x"])

    checkpoint_root(docs.sparkSession)
    docs = text_bytes(docs)
    measured = docs.mapInArrow(measure, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, x array<double>")
    measured = measured.join(agreed_labels(labels, "quality"), "doc_id").checkpoint()
    columns = [F.col("x")[i] for i in range(width)]
    n, good, *moments = measured.agg(
        F.count("*"), F.sum("label"), *map(F.avg, columns), *map(F.stddev_pop, columns)
    ).first()
    if not n or good in (0, n):
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(2 * width), 0.0)
    model = QualityModel(np.array(moments[:width]), np.array(moments[width:]) + 1e-6, np.zeros(2 * width), 0.0)
    weights = _rank(measured, model, max(1, min(good, n - good) // GROUP))
    model = QualityModel(model.centre, model.scale, weights, 0.0)

    def strength(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array(model.strength(_matrix(batch.column("x"), width)))], ["z"])

    strengths = measured.select("x").mapInArrow(strength, "z double").checkpoint()
    return QualityModel(model.centre, model.scale, weights, _between(strengths, n - good))


def _rank(measured: DataFrame, model: QualityModel, groups: int) -> np.ndarray:
    """Weights that make the better document of each pair the stronger one.

    Documents are dealt to groups by id. In each, those of the rarer class are repeated until all have a partner.
    """
    width = len(model.centre)

    def pair(table: pa.Table) -> pa.Table:
        x, y = _matrix(table["x"].combine_chunks(), width), table["label"].to_numpy()
        order = np.lexsort((*x.T, y))
        x, y = model.features(x[order]), y[order]
        better, worse = x[y == 1], x[y == 0]
        pairs = np.arange(max(len(better), len(worse)) if len(better) and len(worse) else 0)
        difference = better[pairs % max(1, len(better))] - worse[pairs % max(1, len(worse))]
        label = np.repeat([1.0, 0.0], len(pairs))
        return pa.table({"label": label, "x": _lists(np.vstack([difference, -difference]))})

    dealt = measured.withColumn("group", F.pmod(F.xxhash64("doc_id"), F.lit(groups)))
    pairs = dealt.select("group", "x", "label").groupBy("group").applyInArrow(pair, "label double, x array<double>")
    fit = LogisticRegression(featuresCol="features", fitIntercept=False, standardization=False, regParam=1e-4)
    return fit.fit(pairs.select("label", array_to_vector("x").alias("features"))).coefficients.toArray()


def _between(values: DataFrame, k: int) -> float:
    """The middle between the ``k``-th smallest ``z`` and the next one, found by ever finer histograms."""
    low, high = values.agg(F.min("z"), F.max("z")).first()
    left = k
    while low < high:
        bucket = F.floor((F.col("z") - low) / (high - low) * 1000)
        counts = values.where(F.col("z").between(low, high)).groupBy(bucket.alias("bucket"))
        for row in counts.agg(F.count("*").alias("n"), F.min("z").alias("low"), F.max("z").alias("high")).orderBy("bucket").collect():
            if left <= row["n"]:
                low, high = row["low"], row["high"]
                break
            left -= row["n"]
    within, above = values.agg(F.count_if(F.col("z") <= low), F.min(F.when(F.col("z") > low, F.col("z")))).first()
    return low if within > k else (low + above) / 2
