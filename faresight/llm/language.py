"""Language identification by compression.

For each language a sample of its texts serves as a raw-content zstandard dictionary. A text is
compressed with every dictionary, and the language that makes it smallest wins: its dictionary
shares the most character sequences with the text. Only letters count, in lower case, so that
capitals, markup and tables do not mislead. Long texts are compressed in blocks, because the start
of a long text would otherwise take over the dictionary's part.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faresight.llm.labelled import among_smallest, text_bytes

UNKNOWN = "und"
DICTIONARY_BYTES = 256 << 10
#: A training document gives this much, or more if there are too few to fill a dictionary.
EXCERPT_CHARS = 1000
BLOCK_BYTES = 4096
LEVEL = 3


@dataclass(frozen=True)
class LanguageModel:
    """A raw-content dictionary for each language."""

    dictionaries: dict[str, bytes]

    def identify(self, docs: DataFrame, min_margin: float = 0.01) -> DataFrame:
        """``(doc_id, language, score, rejected)`` for every row, from its whole text.

        ``score`` grows from 0.5 with the saving of the best language over the next, relative to
        the text's compressed size; ``rejected`` marks savings under ``min_margin``, such as mixed
        texts or languages that were not learned. Texts without a letter, null and empty ones
        included, are ``und`` with score 0 and rejected. Equal sizes go to the first language in
        alphabetical order.
        """
        dictionaries = sorted(self.dictionaries.items())

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            compressors = [(name, _compressor(content)) for name, content in dictionaries]
            for batch in batches:
                found = [
                    _identify(text.as_py(), compressors) if letter else (UNKNOWN, 0.0, 0.0)
                    for text, letter in zip(batch.column("text"), batch.column("letter").to_pylist())
                ]
                names, scores, margins = zip(*found) if found else ((), (), ())
                yield pa.record_batch(
                    [
                        batch.column("doc_id"),
                        pa.array(names, pa.string()),
                        pa.array(scores, pa.float64()),
                        pa.array([m < min_margin for m in margins], pa.bool_()),
                    ],
                    ["doc_id", "language", "score", "rejected"],
                )

        letters = docs.select("doc_id", F.coalesce(_letters("text"), F.lit(" ")).alias("text"))
        flagged = letters.select("doc_id", F.col("text").cast("binary").alias("text"), (F.col("text") != " ").alias("letter"))
        kind = docs.schema["doc_id"].dataType.simpleString()
        return flagged.mapInArrow(run, f"doc_id {kind}, language string, score double, rejected boolean")


def fit_language(docs: DataFrame, dictionary_bytes: int = DICTIONARY_BYTES) -> LanguageModel:
    """Build a dictionary for each non-null value of ``lang`` in ``docs``.

    Each holds excerpts of the documents with the smallest id hashes, up to ``dictionary_bytes``.
    Rows without language or text are left out. Without any row left, every text is ``und``.
    """
    usable = docs.select("doc_id", "lang", "text").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r["lang"]: r["count"] for r in usable.groupBy("lang").count().collect()}
    texts = math.ceil(dictionary_bytes / EXCERPT_CHARS) * 2
    key = F.xxhash64("doc_id")
    small = [(F.col("lang") == name) & among_smallest(key, texts, n) for name, n in counts.items()]
    # The letters of whole texts, so that tables or numbers at the start of a text do not use up its share.
    size = F.lit(EXCERPT_CHARS)
    for name, n in counts.items():
        size = F.when(F.col("lang") == name, max(EXCERPT_CHARS, math.ceil(2 * dictionary_bytes / n))).otherwise(size)
    excerpts = usable.where(reduce(operator.or_, small, F.lit(False))).select(
        "doc_id", "lang", F.substring(_letters("text"), F.lit(1), size).alias("text")
    )
    ranked = excerpts.withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang").orderBy(key, "doc_id", "text"))
    )
    chosen: dict[str, dict[int, str]] = {name: {} for name in sorted(counts)}
    for row in ranked.where(F.col("rank") <= texts).collect():
        chosen[row["lang"]][row["rank"]] = row["text"]
    return LanguageModel(
        {
            name: "\n".join(dict.fromkeys(found[rank] for rank in sorted(found))).encode()[-dictionary_bytes:]
            for name, found in chosen.items()
        }
    )


def _letters(text: Column | str) -> Column:
    """The words of a text in lower case between single spaces; one space if it has no letter."""
    return F.lower(F.regexp_replace(F.concat(F.lit(" "), text, F.lit(" ")), r"[^\p{L}]+", " "))


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False, write_dict_id=False)


def _identify(text: bytes, compressors: list[tuple[str, zstandard.ZstdCompressor]]) -> tuple[str, float, float]:
    blocks = [text[i : i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]
    sizes = sorted((sum(len(c.compress(b)) for b in blocks), name) for name, c in compressors)
    if not sizes:
        return UNKNOWN, 0.0, 0.0
    best, name = sizes[0]
    margin = (sizes[1][0] - best) / sizes[1][0] if len(sizes) > 1 else 1.0
    return name, 1.0 / (1.0 + math.exp(-50.0 * margin)), margin
