"""Secrets in texts, including credentials whose parts stand apart.

Strong patterns (assigned secrets, access keys, long hexadecimal strings) count by themselves. Weak
candidates - account names, endpoints and values that merely look random - are common in harmless
text, so they count only next to their complement. The parts of a document are joined by interval:
two parts meet if both lie in the same scope, a block of text without a blank line, at most
``REACH`` characters apart. A weak secret needs an identifier or an endpoint there; an identifier
or an endpoint needs a secret.
"""

from __future__ import annotations

import bisect
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest distance between the parts of one credential, in characters.
REACH = 200
MASK = "[REDACTED]"

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "identifier", "endpoint", "value")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_IDENTIFIER = re.compile(
    r"""\b(?:user(?:name)?|login|account|client_?id|access_?key(?:_?id)?)["']?\x20?[:=]\x20?["']?[\w.@+-]{3,}""",
    re.ASCII | re.IGNORECASE,
)
_ENDPOINT = re.compile(
    r"""\b(?:[a-z][a-z0-9+]{1,15}://[^\s"'<>]{4,}|(?:host(?:name)?|server|endpoint)["']?\x20?[:=]\x20?["']?[\w.:-]{4,})""",
    re.ASCII | re.IGNORECASE,
)
_VALUE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])[A-Za-z0-9+/_-]{16,}={0,2}")
_BLANK = re.compile(r"\n[\x20\t\r]*\n")

Span = tuple[int, int, str]


def find_secrets(text: str) -> list[Span]:
    """``(start, end, kind)`` of every secret in the text, by start and then kind.

    Positions are code points, the end is exclusive. Spans of different kinds may overlap.
    """
    strong = [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    strong += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    strong += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    named = [
        (m.start(), m.end(), kind)
        for kind, pattern in (("identifier", _IDENTIFIER), ("endpoint", _ENDPOINT))
        for m in pattern.finditer(text)
    ]
    names = named + [s for s in strong if s[2] == "access"]
    weak: list[Span] = []
    if names:
        taken = _Intervals(strong + named)
        values = [(m.start(), m.end(), "value") for m in _VALUE.finditer(text)]
        values = [v for v in values if not taken.near(v, 0)]
        if named or values:
            scopes = [m.start() for m in _BLANK.finditer(text)]
            secrets = _Intervals([s for s in strong if s[2] != "access"] + values, scopes)
            weak = [s for s in named if secrets.near(s, REACH)]
            named_parts = _Intervals(names, scopes)
            weak += [v for v in values if named_parts.near(v, REACH)]
    return sorted(strong + weak, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


class _Intervals:
    """Spans by start, for finding those within reach of another span and in its scope."""

    def __init__(self, spans: list[Span], scopes: list[int] | None = None) -> None:
        self.scopes = scopes or []
        ordered = sorted(spans)
        self.starts = [s[0] for s in ordered]
        self.ends: list[int] = []
        for _, end, _ in ordered:
            self.ends.append(max(end, self.ends[-1]) if self.ends else end)

    def near(self, span: Span, reach: int) -> bool:
        """Whether any span overlaps ``span`` or lies within ``reach`` of it in the same scope."""
        k = bisect.bisect_left(self.scopes, span[0])
        low = max(span[0] - reach, self.scopes[k - 1] if k else 0)
        high = min(span[1] + reach, self.scopes[k] if k < len(self.scopes) else span[1] + reach)
        last = bisect.bisect_left(self.starts, max(high, span[0] + 1)) - 1
        return last >= 0 and self.ends[last] > low


def document_secrets(docs: DataFrame) -> DataFrame:
    """``(doc_id, secrets)`` for every row: an array of ``(start, end, kind)`` over the whole text.

    Null and empty texts have an empty array. Repeated rows and null ids are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
        for batch in batches:
            found = [
                [{"start": a, "end": b, "kind": k} for a, b, k in find_secrets(t.as_py() or "")]
                for t in batch.column("text")
            ]
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "secrets"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, secrets array<struct<start: bigint, end: bigint, kind: string>>"
    )


def redact_secrets(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with every secret in ``text`` replaced by a mask and ``n_chars`` adjusted.

    Overlapping secrets share one mask. Texts without secrets, null ones included, stay as they are.
    """

    def clean(text: str) -> str:
        parts, done = [], 0
        for start, end, _ in find_secrets(text):
            if start >= done:
                parts += [text[done:start], MASK]
            done = max(done, end)
        return "".join([*parts, text[done:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            k = batch.schema.get_field_index("text")
            column = batch.column(k)
            texts = [None if t is None else clean(t) for t in (v.as_py() for v in column)]
            yield batch.set_column(k, batch.schema.field(k), pa.array(texts, column.type))

    out = docs.mapInArrow(run, docs.schema)
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out
