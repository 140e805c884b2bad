"""Passages that several documents share, exactly or nearly.

Two passages are near-duplicates if at least four fifths of their five-word shingles are the same. A
changed, added, dropped or moved word costs each side at least four shingles, so near-duplicate
passages of ``MIN_WORDS`` words or more always hold ``RUN`` equal words in a row, unless they repeat
four-word sequences. Of every ``RUN`` words, the seed with the smallest hash is kept. Equal
runs keep equal seeds, so no such pair of passages is without a common seed.

Texts are compared around their common seeds. First, one document after another is compared with all that have
the seed, and leads those that are linked to it. So a passage that very many documents share is not compared in
all pairs. Last, the documents with the seed that are not yet linked to each other, through whichever leader, are
compared in pairs, so that no unlike document hides a link between two others.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faresight.llm import bytetext
from faresight.llm.labelled import text_bytes
from faresight.sources.storage import brief_shuffles, checkpoint_root, small_batches

SHINGLE = 5
MIN_WORDS = 50
SIMILARITY = 0.8
#: Equal words in a row that near-duplicate passages have at least.
RUN = 25
#: Words of a seed. Longer ones meet in fewer unlike texts, but more of them are kept.
SEED = 20
#: Documents that are compared with all others of a seed, before the pairs that are left.
LEADERS = 4
#: Shingles of region pairs that are compared at a time, so that temporary arrays stay small.
COMPARED_SHINGLES = 1 << 19

_WIDTH = MIN_WORDS - SHINGLE + 1
_IS_SOURCE = "doc_id = source_id AND leader IS NULL"


def shingles(words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Hash of the shingle at every word, 0 where it would cross the end of its text."""
    out = np.zeros(len(words), dtype=np.uint64)
    hashes = bytetext.shingle_hashes(words, SHINGLE)
    out[: len(hashes)] = hashes | np.uint64(1)
    ends = first[1:]
    for k in range(1, SHINGLE):
        out[np.maximum(ends - k, first[:-1])[ends > first[:-1]]] = 0
    return out


def _sliding_least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` neighbouring values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def seed_places(grams: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, text and word position of the seeds of all texts.

    Of a seed that a text repeats within ``_WIDTH`` words, one place is enough.

    One word over and over has a single shingle, so it makes passages similar only where it fills them. Such seeds
    are kept last of all, and only if the word comes ``MIN_WORDS`` times in a row: all who have one share a passage.
    """
    span = SEED - SHINGLE
    n = len(grams) - span
    if n < RUN - SEED + 1:
        return np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    seeds = np.zeros(n, dtype=np.uint64)
    for k in range(0, span + 1, SHINGLE):
        seeds = bytetext.mix(seeds + grams[k : k + n])
    low = np.uint64((1 << 32) - 1)
    ends = np.append(np.flatnonzero(grams[1:] != grams[:-1]), len(grams) - 1) + 1
    run = np.searchsorted(ends, np.arange(n), side="right")
    one_word = ends[run] - np.arange(n) > span
    least = _sliding_least((np.where(one_word, ~low, seeds) & ~low) | np.arange(n, dtype=np.uint64), RUN - SEED + 1)
    start = np.arange(len(least))
    inside = start + RUN <= first[np.searchsorted(first, start, side="right")]
    place = np.unique(least[inside] & low).astype(np.int64)
    place = place[~one_word[place] | (np.diff(ends, prepend=0)[run[place]] >= _WIDTH)]
    text = np.searchsorted(first, place, side="right") - 1
    position = place - first[text]
    marks = bytetext.mix(seeds[place] + bytetext.mix((text << 32 | position // _WIDTH).astype(np.uint64)))
    once = np.sort(np.unique(marks, return_index=True)[1])
    return seeds[place[once]], text[once], position[once]


def document_seeds(docs: DataFrame) -> DataFrame:
    """``(value, doc_id, place)`` of the seeds of all documents, the place in words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in bytetext.slices(batches):
            data = bytetext.lower(data)
            starts, ends, first = bytetext.words(data, offsets)
            value, text, place = seed_places(shingles(bytetext.span_hashes(data, starts, ends), first), first)
            columns = [pa.array(value.view(np.int64)), rows.column("doc_id").take(pa.array(text)), pa.array(place, pa.int32())]
            yield pa.record_batch(columns, ["value", "doc_id", "place"])

    docs = text_bytes(docs).where(F.col("doc_id").isNotNull())
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"value bigint, doc_id {kind}, place int")


def unsettled(seeds: DataFrame) -> DataFrame:
    """The seeds whose documents are not all linked yet, with the first one without a ``leader`` as ``source_id``."""
    same = Window.partitionBy("value")
    groups = seeds.withColumns(
        {
            "source_id": F.min(F.when(F.col("leader").isNull(), F.col("doc_id"))).over(same),
            "_linked": (F.count("leader").over(same) == F.count("*").over(same))
            & (F.min("leader").over(same) == F.max("leader").over(same)),
            "_alone": F.min("doc_id").over(same) == F.max("doc_id").over(same),
        }
    )
    return groups.where(~F.col("_alone") & ~F.coalesce("_linked", F.lit(False))).drop("_alone", "_linked")


def shared_regions(pairs: DataFrame) -> DataFrame:
    """Regions of a document that may repeat one of an earlier document, for comparison.

    ``pairs`` has ``(doc_id, place, source_id, source_place)`` of common seeds. Those at the same distance
    from their source's become one region: ``(doc_id, low, high, source_id, source_low, source_high)``, in words.
    """
    shift = F.col("source_place") - F.col("place")
    regions = pairs.groupBy("doc_id", "source_id", shift.alias("shift")).agg(
        (F.min("place") - MIN_WORDS).alias("low"), (F.max("place") + SEED + MIN_WORDS).alias("high")
    )
    return regions.select(
        "doc_id",
        "low",
        "high",
        "source_id",
        (F.col("low") + F.col("shift")).alias("source_low"),
        (F.col("high") + F.col("shift")).alias("source_high"),
    )


def _source_pairs(seeds: DataFrame) -> DataFrame:
    """Common seeds of ``source_id`` and all documents that were not compared with it before."""
    source = seeds.where(F.expr(_IS_SOURCE)).select("value", F.col("place").alias("source_place"))
    pairs = seeds.where((F.col("doc_id") != F.col("source_id")) & ~F.col("compared")).join(source, "value")
    later = F.col("doc_id") > F.col("source_id")
    sides = (("doc_id", "source_id"), ("place", "source_place"))
    return pairs.select(
        *(F.when(later, F.col(own)).otherwise(F.col(source)).alias(own) for own, source in sides),
        *(F.when(later, F.col(source)).otherwise(F.col(own)).alias(source) for own, source in sides),
    )


def _other_pairs(seeds: DataFrame) -> DataFrame:
    """Common seeds of all documents that are neither compared nor linked to the same ``leader``."""
    seeds = seeds.where(~F.col("compared")).select("value", "doc_id", "place", "leader")
    sources = seeds.select(
        "value", *(F.col(c).alias(f"source_{c.removeprefix('doc_')}") for c in ("doc_id", "place", "leader"))
    )
    apart = F.coalesce(F.col("leader") != F.col("source_leader"), F.lit(True))
    return seeds.join(sources, "value").where((F.col("doc_id") > F.col("source_id")) & apart)


def _with_leaders(seeds: DataFrame, found: DataFrame) -> DataFrame:
    """``seeds`` after their comparison with ``source_id``, which now leads all who are linked to it.

    Those who had the same leader as one of them come along.
    """
    sides = (("doc_id", "source_id", "start_word", "end_word"), ("source_id", "doc_id", "source_start", "source_end"))
    spans = functools.reduce(
        DataFrame.unionByName,
        (found.select(*(F.col(c).alias(n) for c, n in zip(side, ("_doc", "_source", "_start", "_end")))) for side in sides),
    )
    inside = (F.col("_start") <= F.col("place")) & (F.col("place") + SEED <= F.col("_end"))
    linked = (F.col("doc_id") == F.col("_doc")) & (F.col("source_id") == F.col("_source")) & inside
    seeds = seeds.join(spans, linked, "left_semi").withColumn("_linked", F.lit(True)).unionByName(
        seeds.join(spans, linked, "left_anti").withColumn("_linked", F.coalesce(F.expr(_IS_SOURCE), F.lit(False)))
    )
    # A seed has no more leaders than there were comparisons.
    led = F.collect_set(F.when(F.col("_linked"), F.col("leader"))).over(Window.partitionBy("value"))
    joins = F.col("_linked") | F.coalesce(F.array_contains("_led", F.col("leader")), F.lit(False))
    compared = F.col("compared") | F.coalesce(F.expr(_IS_SOURCE), F.lit(False))
    return seeds.withColumn("_led", led).select(
        "value",
        "doc_id",
        "place",
        F.when(joins, F.col("source_id")).otherwise(F.col("leader")).alias("leader"),
        compared.alias("compared"),
    )


def _region_shingles(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(doc_id, low, high, role, start, grams)``: the shingles of each wanted region of a document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, offsets in bytetext.slices(batches):
            data = bytetext.lower(data)
            starts, ends, first = bytetext.words(data, offsets)
            grams = shingles(bytetext.span_hashes(data, starts, ends), first)
            grams = np.where(grams == 0, 0, (grams >> np.uint64(32)) | np.uint64(1)).astype(np.uint32).view(np.int32)
            text, low, high, role, start, found = [], [], [], [], [], []
            for i, regions in enumerate(rows.column("regions").to_pylist()):
                for region in regions:
                    a, b = max(region["low"], 0), min(region["high"], first[i + 1] - first[i])
                    part = grams[first[i] + a : first[i] + b]
                    text.append(i), low.append(region["low"]), high.append(region["high"])
                    role.append(region["role"]), start.append(a), found.append(part[part != 0])
            bounds = np.cumsum([0, *map(len, found)]).astype(np.int32)
            values = np.concatenate(found) if found else np.empty(0, dtype=np.int32)
            columns = [rows.column("doc_id").take(pa.array(text, pa.int64()))]
            columns += [pa.array(c, pa.int32()) for c in (low, high, role, start)]
            columns.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(values)))
            yield pa.record_batch(columns, ["doc_id", "low", "high", "role", "start", "grams"])

    # Regions of one document are distinct stretches between its own windows.
    by_doc = wanted.distinct().groupBy("doc_id").agg(F.collect_list(F.struct("low", "high", "role")).alias("regions"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return text_bytes(docs).join(by_doc, "doc_id").mapInArrow(
        run, f"doc_id {kind}, low int, high int, role int, start int, grams array<int>"
    )


def _shared(values: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether each value is among the others."""
    if not len(others):
        return np.zeros(len(values), dtype=bool)
    others = np.sort(others)
    return others[np.minimum(np.searchsorted(others, values), len(others) - 1)] == values


def _balance(shared: np.ndarray) -> np.ndarray:
    """Running sum that falls by eight for each shingle that is not shared.

    Passages at the least similarity share eight shingles for each one that either has alone, so a
    stretch may be a near-duplicate while its sum is not negative.
    """
    return np.concatenate([[0], np.cumsum(np.where(shared, 1, -8))])


def _long_enough(shared: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Whether each region has a stretch of ``_WIDTH`` shingles or more that may be a near-duplicate."""
    found = np.zeros(len(bounds) - 1, dtype=bool)
    if len(shared) < _WIDTH:
        return found
    region = np.repeat(np.arange(len(found)), np.diff(bounds))
    balance = _balance(shared)
    # Each region lies below all earlier ones, so the running minimum starts anew with it.
    drop = region * (9 * len(shared) + 1)
    lowest = np.minimum.accumulate(balance[:-1] - drop) + drop
    last = len(shared) - _WIDTH + 1
    fits = (balance[_WIDTH:] >= lowest[:last]) & (region[:last] == region[_WIDTH - 1 :])
    found[region[:last][fits]] = True
    return found


def _stretches(shared: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches that may be near-duplicates: the longest, then the densest. None if all are too short."""
    balance = _balance(shared)
    lowest = np.minimum.accumulate(balance)
    starts = np.searchsorted(-lowest, -balance)
    end = int((np.arange(len(balance)) - starts).argmax())
    start = int(starts[end])
    if end - start >= _WIDTH:
        # A passage ends in shared shingles, unless it needs its neighbours to be long enough.
        inside = np.flatnonzero(shared[start:end]) + start
        a, b = int(inside[0]), int(inside[-1]) + 1
        a = max(start, min(a, b - _WIDTH))
        yield a, min(end, max(b, a + _WIDTH))
        end = int((balance - lowest).argmax())
        yield int(np.flatnonzero(balance[: end + 1] == lowest[end])[-1]), end


def compare_regions(own: np.ndarray, source: np.ndarray, shared: np.ndarray) -> Iterator[tuple[int, int, int, int, float]]:
    """Bounds of all near-duplicate passages in both regions, with their similarity.

    ``shared`` tells which shingles of ``own`` the source has.
    """
    parts = [(0, len(own))]
    while parts:
        low, high = parts.pop()
        if high - low < _WIDTH:
            continue
        tried = []
        found = None
        for a, b in _stretches(shared[low:high]):
            tried.append((low + a, low + b))
            found = _same_passage(own, *tried[-1], source)
            if found:
                yield found
                break
        if tried:
            # What lies before and after may hold further passages.
            a, b = found[:2] if found else tried[0]
            parts += [(low, a), (b, high)]


def _same_passage(own: np.ndarray, a: int, b: int, source: np.ndarray) -> tuple[int, int, int, int, float] | None:
    if b - a < _WIDTH:
        return None
    x = None
    for c, d in _stretches(_shared(source, own[a:b])):
        if d - c >= _WIDTH:
            x, y = x or set(own[a:b].tolist()), set(source[c:d].tolist())
            both = len(x & y)
            similarity = both / (len(x) + len(y) - both)
            if similarity >= SIMILARITY:
                return a, b, c, d, similarity
    return None


def compare_all(own: pa.ListArray, source: pa.ListArray) -> Iterator[tuple[int, int, int, int, int, float]]:
    """Row, bounds and similarity of all near-duplicate passages of regions that are paired row by row.

    Most pairs share a phrase only. They are left out together, before any is looked at by itself.
    """
    bounds = [side.offsets.to_numpy().astype(np.int64) for side in (own, source)]
    values = [side.values.to_numpy() for side in (own, source)]
    group = (bounds[0][1:] + bounds[1][1:]) // COMPARED_SHINGLES
    cuts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(own)]
    for first, last in itertools.pairwise(cuts):
        ends = [side[first : last + 1] for side in bounds]
        grams = [side[cut[0] : cut[-1]] for side, cut in zip(values, ends)]
        ends = [cut - cut[0] for cut in ends]
        keys = [np.repeat(np.arange(last - first) << 32, np.diff(cut)) + side.view(np.uint32) for side, cut in zip(grams, ends)]
        shared = _shared(keys[0], keys[1])
        likely = _long_enough(shared, ends[0]) & _long_enough(_shared(keys[1], keys[0]), ends[1])
        for row in np.flatnonzero(likely).tolist():
            mine, other = (slice(cut[row], cut[row + 1]) for cut in ends)
            for found in compare_regions(grams[0][mine], grams[1][other], shared[mine]):
                yield first + row, *found


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``(doc_id, start_word, end_word, source_id, similarity)`` of passages that other documents hold.

    ``source_id`` is the first document, by id, with the passage; its own passage is listed too, as
    its own source. A passage that is near several versions has a row for each one that it was compared with; versions
    that are linked through others already are not compared. Documents without a shared passage of ``MIN_WORDS`` words have no
    row; neither do null, empty or shorter texts, nor rows without an id. Passages repeated only within
    one document do not count.
    """
    checkpoint_root(docs.sparkSession)
    with brief_shuffles(docs.sparkSession), small_batches(docs.sparkSession):
        same = _linked_passages(docs)
    own = same.select("doc_id", "start_word", "end_word", "source_id", "similarity")
    origin = same.select(
        F.col("source_id").alias("doc_id"),
        F.col("source_start").alias("start_word"),
        F.col("source_end").alias("end_word"),
        "source_id",
        F.lit(1.0).alias("similarity"),
    )
    return _merge_overlapping(own.unionByName(origin.distinct()))


def _linked_passages(docs: DataFrame) -> DataFrame:
    """Near-duplicate passages of documents and their sources, from comparisons by leader and of all that are left."""
    seeds = document_seeds(docs)
    unled = F.lit(None).cast(seeds.schema["doc_id"].dataType)
    seeds = unsettled(seeds.withColumns({"leader": unled, "compared": F.lit(False)})).checkpoint()
    # Only texts with a common seed are read again.
    docs = docs.select("doc_id", "text").join(seeds.select("doc_id").distinct(), "doc_id", "left_semi").checkpoint()
    found = []
    for _ in range(LEADERS):
        found.append(_same_passages(docs, shared_regions(_source_pairs(seeds)).checkpoint()))
        seeds = unsettled(_with_leaders(seeds, found[-1])).checkpoint()
    found.append(_same_passages(docs, shared_regions(_other_pairs(seeds)).checkpoint()))
    return functools.reduce(DataFrame.unionByName, found)


def _same_passages(docs: DataFrame, regions: DataFrame) -> DataFrame:
    """Near-duplicate passages in the regions, with their bounds in both documents.

    A region is sent once for each one that it is compared with. So that disk use grows with the regions and
    not with their pairs, each turn compares about as many pairs as there are regions.
    """
    sources = regions.select("source_id", "source_low", "source_high", F.lit(1))
    wanted = regions.select("doc_id", "low", "high", F.lit(0).alias("role")).union(sources)
    parts = _region_shingles(docs, wanted).checkpoint()
    turns = max(1, -(-regions.count() // max(1, parts.count())))
    sources = parts.where("role = 1").select(
        F.col("doc_id").alias("source_id"), *(F.col(c).alias(f"source_{c}") for c in ("low", "high", "start", "grams"))
    )
    parts = parts.where("role = 0").drop("role")
    turn = F.pmod(F.xxhash64("source_id", "source_low", "source_high"), F.lit(turns))
    found = []
    for i in range(turns):
        pairs = regions.where(turn == i).join(parts, ["doc_id", "low", "high"])
        pairs = pairs.join(sources.where(turn == i), ["source_id", "source_low", "source_high"])
        found.append(_compared(pairs).checkpoint())
    return functools.reduce(DataFrame.unionByName, found)


def _compared(pairs: DataFrame) -> DataFrame:
    """Near-duplicate passages of each pair of regions, from the shingles of both."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, found = [], []
            start, source_start = batch.column("start").to_pylist(), batch.column("source_start").to_pylist()
            for i, a, b, c, d, similarity in compare_all(batch.column("grams"), batch.column("source_grams")):
                row.append(i)
                last = SHINGLE - 1
                found.append((start[i] + a, start[i] + b + last, source_start[i] + c, source_start[i] + d + last, similarity))
            ids = [batch.column(c).take(pa.array(row, pa.int64())) for c in ("doc_id", "source_id")]
            spans = np.array(found, dtype=np.float64).reshape(-1, 5).T
            columns = [*ids, *(pa.array(s.astype(np.int32)) for s in spans[:4]), pa.array(spans[4])]
            yield pa.record_batch(columns, ["doc_id", "source_id", "start_word", "end_word", "source_start", "source_end", "similarity"])

    kind = pairs.schema["doc_id"].dataType.simpleString()
    return pairs.select("doc_id", "source_id", "start", "grams", "source_start", "source_grams").mapInArrow(
        run,
        f"doc_id {kind}, source_id {kind}, start_word int, end_word int, source_start int, source_end int, similarity double",
    )


def _merge_overlapping(spans: DataFrame) -> DataFrame:
    """Join overlapping passages of a document that have the same source; the best similarity stays."""
    earlier = Window.partitionBy("doc_id", "source_id").orderBy("start_word", "end_word")
    reached = F.max("end_word").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.when(F.col("start_word") <= reached, 0).otherwise(1)
    islands = spans.withColumn("fresh", fresh).withColumn("island", F.sum("fresh").over(earlier))
    merged = islands.groupBy("doc_id", "source_id", "island").agg(
        F.min("start_word").alias("start_word"),
        F.max("end_word").alias("end_word"),
        F.max("similarity").alias("similarity"),
    )
    return merged.select("doc_id", "start_word", "end_word", "source_id", "similarity")
