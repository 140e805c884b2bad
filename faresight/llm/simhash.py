"""Near-duplicate documents by SimHash fingerprints.

A fingerprint bit is set if most word shingles of the text have it in their hash, so similar texts
differ in few bits. Documents whose fingerprints differ in at most ``radius`` bits are linked, and
linked documents form classes.

If the bits are cut into ``radius + 3`` blocks, fingerprints within ``radius`` bits agree in at least
three of them. Each choice of three blocks and their values makes a shard, and a Burkhard-Keller tree
searches each shard: children hang from their parent by their distance to it, and a search follows only
the edges that can lead to a fingerprint within the radius. The trees grow with the corpus, so they are
built where their shard's fingerprints meet in the shuffle.

A large group of near copies can crowd a shard. Its other bits are then cut into ``radius + 4`` blocks, of
which four must agree as well. With a radius of 2 that leaves 10 free bits at most, so no tree ever holds more
than 1,024 fingerprints, whatever the size of the corpus.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresight.llm.labelled import text_bytes
from faresight.operators.graph import connected_components
from faresight.sources.storage import checkpoint_root

#: Fingerprints of a shard that one tree holds; a larger shard is split by further bits.
SHARD_LIMIT = 1000
_HASH_BLOCK = 255 * 256
_LANES = np.uint64(0x0101010101010101)
_MASK = (1 << 64) - 1


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """64-bit SimHash of the text's shingles of ``shingle`` lower-cased words, repeats included.

    A shorter text is one shingle; a text without words has the fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle, len(words))
    starts, ends = starts[: len(words) - k + 1].tolist(), ends[k - 1 :].tolist()
    ones = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for i in range(0, len(starts), _HASH_BLOCK):
        spans = zip(starts[i : i + _HASH_BLOCK], ends[i : i + _HASH_BLOCK])
        ones += _bit_counts(np.array([digest(joined[a:b], 42) for a, b in spans], dtype=np.uint64))
    return sum(1 << int(bit) for bit in np.flatnonzero(2 * ones > len(starts)))


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many hashes have each bit set: eight counters of a byte each share one 64-bit sum."""
    rows = np.zeros((-(-len(hashes) // 255), 255), dtype=np.uint64)
    rows.ravel()[: len(hashes)] = hashes
    counts = np.empty((8, 8), dtype=np.int64)
    for bit in range(8):
        sums = ((rows >> np.uint64(bit)) & _LANES).sum(axis=1, dtype=np.uint64)
        counts[:, bit] = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts.ravel()


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``(doc_id, fingerprint)`` for every row, the fingerprint as a signed 64-bit integer."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], dtype=np.uint64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(values.view(np.int64))], ["doc_id", "fingerprint"])

    docs = text_bytes(docs)
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint bigint")


def near_duplicate_classes(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row.

    ``component_id`` is the smallest document id that can be reached over links, the document
    itself included. Null and empty texts have fingerprint 0 and are linked like any other. A row
    without an id takes the class of its fingerprint, or null if no other row has that
    fingerprint; it links nothing.
    """
    if radius < 0:
        raise ValueError("radius must not be negative")
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, shingle).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).where(F.col("first").isNotNull())
    distinct = distinct.checkpoint()
    classes = connected_components(distinct.select(F.col("first").alias("node")), fingerprint_links(distinct, radius))
    named = distinct.join(classes, distinct["first"] == classes["node"]).select(
        "fingerprint", F.col("component").alias("component_id")
    )
    return marked.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def agreeing_bits(free: list[int], radius: int, agreed: int) -> list[list[int]]:
    """Choices of bits, one of which is equal in any two fingerprints that differ in ``radius`` bits at most.

    The ``free`` bits are cut into ``radius + agreed`` blocks; each choice holds ``agreed`` of them.
    """
    n = radius + agreed
    blocks = [free[len(free) * i // n : len(free) * (i + 1) // n] for i in range(n)]
    return [sum(chosen, []) for chosen in itertools.combinations(blocks, agreed)]


def _mask(bits: list[int]) -> Column:
    mask = sum(1 << b for b in bits)
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("bigint")


def fingerprint_links(distinct: DataFrame, radius: int) -> DataFrame:
    """``(src, dst)`` pairs that connect all distinct fingerprints within ``radius`` bits.

    ``distinct`` has ``fingerprint`` and ``first``, the id that stands for it. Within a shard a
    chain of links stands for all pairs, so the result grows with the fingerprints.
    """
    checkpoint_root(distinct.sparkSession)
    choices = agreeing_bits(list(range(64)), radius, 3)
    further = [agreeing_bits([b for b in range(64) if b not in bits], radius, 4) for bits in choices]
    finer = F.array(*[F.array(*[_mask(bits + more) for more in each]) for bits, each in zip(choices, further)])

    def shards(rows: DataFrame, masks: Column, *kept: str) -> DataFrame:
        rows = rows.select("fingerprint", "first", *kept, F.posexplode(masks).alias("choice", "mask"))
        return rows.withColumn("bits", F.col("fingerprint").bitwiseAND(F.col("mask")))

    placed = shards(distinct, F.array(*map(_mask, choices))).drop("mask")
    sizes = placed.groupBy("choice", "bits").count().where(F.col("count") > 1)
    # Most fingerprints are alone in their shards and go no further.
    placed = placed.join(sizes, ["choice", "bits"]).checkpoint()
    crowded = placed.where(F.col("count") > SHARD_LIMIT).select("fingerprint", "first", finer[F.col("choice")].alias("masks"))
    split = shards(crowded, F.col("masks")).groupBy("mask", "bits")
    whole = placed.where(F.col("count") <= SHARD_LIMIT).groupBy("choice", "bits")
    # Two choices of a crowded shard can amount to the same bits, so its members are a set.
    members = [rows.agg(F.collect_set(F.struct("fingerprint", "first")).alias("members")) for rows in (whole, split)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [link for members in batch.column("members").to_pylist() for link in _tree_links(members, radius)]
            src, dst = zip(*links) if links else ((), ())
            kind = batch.schema.field("members").type.value_type.field("first").type
            yield pa.record_batch([pa.array(src, kind), pa.array(dst, kind)], ["src", "dst"])

    kind = distinct.schema["first"].dataType.simpleString()
    both = members[0].select("members").unionByName(members[1].select("members"))
    return both.where(F.size("members") > 1).mapInArrow(search, f"src {kind}, dst {kind}")


def _tree_links(members: list[dict], radius: int) -> list[tuple]:
    """Links between the members of one shard: each new one to every class it is near to."""
    parent = list(range(len(members)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    values = [m["fingerprint"] & _MASK for m in members]
    children: list[dict[int, int]] = [{} for _ in members]
    links = []
    for new in range(1, len(members)):
        value, stack = values[new], [0]
        while stack:
            at = stack.pop()
            distance = (values[at] ^ value).bit_count()
            if distance <= radius and root(at) != root(new):
                parent[root(new)] = root(at)
                links.append((members[at]["first"], members[new]["first"]))
            for edge, child in children[at].items():
                if abs(edge - distance) <= radius:
                    stack.append(child)
        at = 0
        while (distance := (values[at] ^ value).bit_count()) in children[at]:
            at = children[at][distance]
        children[at][distance] = new
    return links
