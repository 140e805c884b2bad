"""Toxicity scores from a linear classifier of character n-grams.

Every n-gram that a text holds counts once, scaled by its naive Bayes log-count ratio: how much
more often toxic texts of the training sample hold it than the others. Logistic regression on
these scaled features gives the weights. n-grams are hashed to a fixed number of buckets, so the
model has the same size whatever it was trained on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faresight.llm import bytetext
from faresight.llm.labelled import labelled_sample, text_bytes
from faresight.sources.storage import work_dir

SIZES = (4, 5)
BUCKET_BITS = 20
#: Training documents of each class; more are not needed for stable weights.
PER_CLASS = 3000
MIN_RATIO = 1.0
MIN_DOCUMENTS = 5


@dataclass(frozen=True)
class ToxicityModel:
    """One weight per n-gram bucket (zero: no evidence) and the intercept."""

    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """``(doc_id, score)`` for every row: the probability that its whole text is toxic.

        Null and empty texts get the score of a text without n-grams. Repeated rows and null ids
        are kept, each with its score.
        """
        probabilities = self._probabilities()

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, data, offsets in bytetext.slices(batches):
                scores = probabilities(data, offsets)
                yield pa.record_batch([rows.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

        docs = text_bytes(docs)
        return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")

    def without_toxic(self, docs: DataFrame, threshold: float = 0.7) -> DataFrame:
        """The rows of ``docs`` whose whole text scores under ``threshold``, dropped in the pass that scores them.

        Every row is judged by its own text, also those without an id and repeated ones.
        """
        probabilities = self._probabilities()

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for rows, data, offsets in bytetext.slices(batches, column=bytetext.BYTES):
                yield rows.drop_columns([bytetext.BYTES]).filter(pa.array(probabilities(data, offsets) < threshold))

        return bytetext.with_bytes(docs).mapInArrow(run, docs.schema)

    def _probabilities(self) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        """A function of texts that tasks can run."""
        weights, bias = self.weights, self.bias

        def probabilities(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
            found = [np.empty(0, dtype=np.int64)]
            for texts, buckets in _grams(data, offsets):
                known = weights[buckets] != 0
                found.append((texts[known] << BUCKET_BITS) | buckets[known])
            once = np.unique(np.concatenate(found))
            evidence = weights[once & ((1 << BUCKET_BITS) - 1)]
            return _sigmoid(bias + np.bincount(once >> BUCKET_BITS, evidence, minlength=len(offsets) - 1))

        return probabilities


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = PER_CLASS) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` marks in its ``toxic`` column (0 or 1).

    At most ``per_class`` documents of each class are used. If either class is missing there is
    nothing to learn, and every text gets the share of toxic labels (0 without any label).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.full(1 << BUCKET_BITS, -1, dtype=np.int64)
        seen = 0
        for rows, data, offsets in bytetext.slices(batches):
            parts = [b for _, b in _grams(data, offsets)]
            texts = [t for t, _ in _grams(data, offsets)]
            sets = []
            for i in range(rows.num_rows):
                own = [b[np.searchsorted(t, i) : np.searchsorted(t, i, side="right")] for t, b in zip(texts, parts)]
                buckets = np.concatenate(own) if own else np.empty(0, dtype=np.int64)
                order = np.arange(seen, seen + len(buckets))
                last[buckets] = order
                sets.append(buckets[last[buckets] == order].astype(np.int32))
                seen += len(buckets)
            bounds = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            values = np.concatenate(sets) if sets else np.empty(0, dtype=np.int32)
            grams = pa.ListArray.from_arrays(pa.array(bounds), pa.array(values))
            yield pa.record_batch(
                [rows.column("label"), rows.column("weight"), grams], ["label", "weight", "grams"]
            )

    path = work_dir(docs.sparkSession, "toxicity-sample")
    sample = labelled_sample(docs, labels, "toxic", per_class).select("text", "label", "weight")
    sample.mapInArrow(run, "label int, weight double, grams array<int>").write.parquet(path)
    table = _informative(docs.sparkSession.read.parquet(path)).toArrow()
    y = table["label"].to_numpy().astype(np.float64)
    weight = table["weight"].to_numpy()
    if len(set(y)) < 2:
        rate = min(max(float(y.mean()) if len(y) else 0.0, 1e-9), 1 - 1e-9)
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, dtype=np.float32), float(np.log(rate / (1 - rate))))
    grams = table["grams"].combine_chunks()
    text = np.repeat(np.arange(len(y)), np.diff(grams.offsets.to_numpy()))
    return _train(text, grams.values.to_numpy(), y, weight / weight.sum())


def _ratios(held: np.ndarray, toxic: np.ndarray, n: int, n_toxic: int) -> tuple[np.ndarray, np.ndarray]:
    """Log-count ratio of each n-gram, and whether it is frequent and telling enough to be used."""
    ratio = np.log((toxic + 1) / (n_toxic + 2)) - np.log((held - toxic + 1) / (n - n_toxic + 2))
    return ratio, (np.abs(ratio) > MIN_RATIO) & (held >= MIN_DOCUMENTS)


def _informative(sample: DataFrame) -> DataFrame:
    """The sample with only those n-grams that training uses, so that little text reaches the driver.

    Tasks count n-grams by bucket, so what the driver gets of the counts is bounded by the number of buckets.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(1 << BUCKET_BITS, dtype=np.int64)
        toxic = held.copy()
        for batch in batches:
            grams = batch.column("grams")
            values, label = grams.flatten().to_numpy(), batch.column("label").to_numpy()
            held += np.bincount(values, minlength=len(held))
            toxic += np.bincount(values[np.repeat(label, np.diff(grams.offsets.to_numpy())) == 1], minlength=len(held))
        seen = np.flatnonzero(held)
        yield pa.record_batch([pa.array(seen), pa.array(held[seen]), pa.array(toxic[seen])], ["gram", "held", "toxic"])

    n, n_toxic = sample.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    counts = sample.mapInArrow(count, "gram bigint, held bigint, toxic bigint").groupBy("gram")
    found = counts.agg(F.sum("held").alias("held"), F.sum("toxic").alias("toxic")).where(F.col("held") >= MIN_DOCUMENTS).toArrow()
    gram, held, toxic = (found[c].to_numpy() for c in ("gram", "held", "toxic"))
    known = np.zeros(1 << BUCKET_BITS, dtype=bool)
    known[gram[_ratios(held, toxic, n, n_toxic)[1]]] = True

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = batch.column("grams")
            values = grams.flatten().to_numpy()
            use = known[values]
            ends = np.concatenate([[0], np.cumsum(use)])[grams.offsets.to_numpy() - grams.offsets[0].as_py()]
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(values[use]))
            yield pa.record_batch([batch.column("label"), batch.column("weight"), lists], ["label", "weight", "grams"])

    return sample.mapInArrow(keep, "label int, weight double, grams array<int>")


def _grams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram size, the text and the bucket of every n-gram, in text order."""
    chars = bytetext.lower(data).astype(np.uint64) + np.uint64(1)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    for size in SIZES:
        n = len(chars) - size + 1
        if n <= 0:
            continue
        h = np.full(n, size, dtype=np.uint64)
        for k in range(size):
            h = h * np.uint64(0x100000001B3) + chars[k : k + n]
        bucket = ((h * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        whole = text[:n] == text[size - 1 :]
        yield text[:n][whole], bucket[whole]


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -500, 500)))


def _train(text: np.ndarray, gram: np.ndarray, y: np.ndarray, weight: np.ndarray, steps: int = 80) -> ToxicityModel:
    """Log-count ratios, then weighted logistic regression by AdaGrad over the informative n-grams."""
    size = 1 << BUCKET_BITS
    held = np.bincount(gram, minlength=size)
    toxic = np.bincount(gram[y[text] == 1], minlength=size)
    ratio, known = _ratios(held, toxic, len(y), (y == 1).sum())
    use = known[gram]
    column = np.cumsum(known) - 1
    text, gram = text[use], column[gram[use]]
    ratio = ratio[known]
    w, speed = np.zeros(len(ratio)), np.full(len(ratio), 1e-12)
    bias = float(np.log((weight * y).sum() / (weight * (1 - y)).sum()))
    for _ in range(steps):
        z = bias + np.bincount(text, (ratio * w)[gram], minlength=len(y))
        error = (_sigmoid(z) - y) * weight
        grad = ratio * np.bincount(gram, error[text], minlength=len(ratio)) + 1e-5 * w
        speed += grad * grad
        w -= 0.05 * grad / np.sqrt(speed)
        bias -= 0.5 * float(error.sum())
    weights = np.zeros(size, dtype=np.float32)
    weights[known] = ratio * w
    return ToxicityModel(weights, bias)


def toxic_documents(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row; ``predicted`` is 1 from ``threshold`` on."""
    return model.score(docs).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
