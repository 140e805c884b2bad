"""Parsing exported transaction CSV lines with the declared schema.

The exported files are given as one row per line (``source_file``, ``line_number``,
``line_text``). Parsing is a pure column expression over each line, so it runs inside
whole-stage codegen on every partition with no shuffle. Lines are classified as:

* ``header``: the header line, found anywhere in a file (after dropping one trailing carriage
  return); skipped.
* ``blank``: empty or only whitespace; skipped.
* ``good``: exactly 11 comma-separated fields, integer ``step``/``isFraud``/``isFlaggedFraud``,
  non-empty ``type`` and ``nameOrig``, money fields empty or decimal numbers.
* anything else is quarantined with the first failed check as its reason.

Empty fields become NULL; text fields are kept untrimmed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faresight.schemas import CSV_HEADER, MONEY_COLUMNS, TRANSACTION_COLUMNS, TRANSACTION_SCHEMA

GOOD = "good"
HEADER = "header"
BLANK = "blank"
QUARANTINE = "quarantine"

# Quarantine reasons, in the order the checks run.
REASON_FIELD_COUNT = "wrong_field_count"
REASON_BAD_INTEGER = "bad_integer"
REASON_EMPTY_REQUIRED = "empty_required_field"
REASON_BAD_NUMBER = "bad_number"

INTEGER_FIELDS = ("step", "isFraud", "isFlaggedFraud")
REQUIRED_TEXT_FIELDS = ("type", "nameOrig")
TEXT_FIELDS = ("type", "nameOrig", "nameDest")

# An optionally signed integer, and an optionally signed decimal number with an optional
# exponent, as written by the exporter.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

FIELD_COUNT = len(TRANSACTION_COLUMNS)


def _strip_one_cr(text: Column) -> Column:
    """Drop one carriage return at the very end of the line, if there is one."""
    return F.regexp_replace(text, r"\r\z", "")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_kind``, ``reason`` and the 11 typed fields to each raw line.

    Typed fields are NULL unless the line is good. The input needs ``line_text``; every other
    column is carried along. The line is stripped and split once, in a projection of its own,
    and every check reads the split fields, so no field is re-split per check.
    """
    text = _strip_one_cr(F.col("line_text"))
    parts = F.split(F.col("_text"), ",", -1)
    split = lines.withColumn("_text", text).withColumn("_parts", parts).select(
        "*",
        F.size("_parts").alias("_n"),
        *[F.get(F.col("_parts"), i).alias(f"_f{i}") for i in range(FIELD_COUNT)],
    )
    field = {name: F.col(f"_f{i}") for i, name in enumerate(TRANSACTION_COLUMNS)}

    def empty_to_null(c: Column) -> Column:
        return F.when(c != "", c)

    def all_of(cs: list[Column]) -> Column:
        out = cs[0]
        for c in cs[1:]:
            out = out & c
        return out

    int_ok = all_of(
        [field[n].rlike(INTEGER_PATTERN) & field[n].try_cast("int").isNotNull() for n in INTEGER_FIELDS]
    )
    required_ok = all_of([field[n] != "" for n in REQUIRED_TEXT_FIELDS])
    money_ok = all_of([(field[n] == "") | field[n].rlike(DECIMAL_PATTERN) for n in MONEY_COLUMNS])
    t = F.col("_text")
    kind = (
        F.when(t == CSV_HEADER, F.lit(HEADER))
        .when(t.rlike(r"^\s*\z"), F.lit(BLANK))
        .when((F.col("_n") == FIELD_COUNT) & int_ok & required_ok & money_ok, F.lit(GOOD))
        .otherwise(F.lit(QUARANTINE))
    )
    reason = (
        F.when(F.col("_n") != FIELD_COUNT, F.lit(REASON_FIELD_COUNT))
        .when(~int_ok, F.lit(REASON_BAD_INTEGER))
        .when(~required_ok, F.lit(REASON_EMPTY_REQUIRED))
        .when(~money_ok, F.lit(REASON_BAD_NUMBER))
    )
    kinds = split.withColumn("line_kind", kind)
    good = F.col("line_kind") == GOOD
    typed = []
    for f in TRANSACTION_SCHEMA.fields:
        raw = field[f.name]
        value = empty_to_null(raw) if f.name in TEXT_FIELDS else empty_to_null(raw).try_cast(f.dataType)
        typed.append(F.when(good, value).alias(f.name))
    return kinds.select(
        *[c for c in lines.columns],
        *typed,
        "line_kind",
        F.when(F.col("line_kind") == QUARANTINE, reason).alias("reason"),
    )


def line_counts(classified: DataFrame) -> DataFrame:
    """Lines per outcome: good, skipped (headers and blanks) and quarantined."""
    kind = F.col("line_kind")
    return classified.agg(
        F.count_if(kind == GOOD).alias("good_lines"),
        F.count_if(kind.isin(HEADER, BLANK)).alias("skipped_lines"),
        F.count_if(kind == QUARANTINE).alias("quarantined_lines"),
    )
