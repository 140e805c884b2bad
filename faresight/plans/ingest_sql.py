"""DuckDB reference SQL for parsing the exported transaction CSV lines.

States the parsing rules of ``faresight.sources.csv_lines`` over ``transaction_csv_lines`` as a
view: headers and blank lines are skipped, good lines have 11 fields with integer step and
labels, non-empty type and sender, and empty or decimal money fields.
"""

from faresight.plans.fraud_sql import CLEAN_TRANSACTIONS_SQL
from faresight.plans.sqltext import r
from faresight.schemas import CSV_HEADER

_INT = "'[+-]?[0-9]+'"
_DEC = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"
_MONEY = {"amount": 3, "oldbalanceOrg": 5, "newbalanceOrig": 6, "oldbalanceDest": 8, "newbalanceDest": 9}

_PARSED = (
    "WITH l AS (SELECT source_file, line_number, regexp_replace(line_text, '\\r$', '') AS t "
    "FROM transaction_csv_lines), "
    f"p AS (SELECT source_file, line_number, string_split(t, ',') AS f FROM l WHERE t <> '{CSV_HEADER}' "
    "AND NOT regexp_full_match(t, '\\s*')), "
    "g AS (SELECT * FROM p WHERE len(f) = 11 "
    + "".join(f"AND regexp_full_match(f[{i}], {_INT}) AND TRY_CAST(f[{i}] AS INTEGER) IS NOT NULL " for i in (1, 10, 11))
    + "AND f[2] <> '' AND f[4] <> '' "
    + "".join(f"AND (f[{i}] = '' OR regexp_full_match(f[{i}], {_DEC})) " for i in _MONEY.values())
    + ")"
)


def _money(name: str, clean: bool) -> str:
    v = f"CAST(NULLIF(f[{_MONEY[name]}], '') AS DOUBLE)"
    return f"{r(v) if clean else v} AS {name}"


def _select(clean: bool) -> str:
    flag = "CAST(CAST(f[{i}] AS INTEGER) AS BOOLEAN)" if clean else "CAST(f[{i}] AS INTEGER)"
    return (
        "SELECT CAST(f[1] AS INTEGER) AS step, f[2] AS type, "
        + _money("amount", clean)
        + ", f[4] AS nameOrig, "
        + _money("oldbalanceOrg", clean)
        + ", "
        + _money("newbalanceOrig", clean)
        + ", NULLIF(f[7], '') AS nameDest, "
        + _money("oldbalanceDest", clean)
        + ", "
        + _money("newbalanceDest", clean)
        + f", {flag.format(i=10)} AS isFraud, {flag.format(i=11)} AS isFlaggedFraud"
    )


TRANSACTION_CSV_INGEST_SQL = f"{_PARSED} {_select(False)}, source_file, line_number FROM g"
TRANSACTION_CSV_TO_CLEAN_PARQUET_SQL = f"{_PARSED} {_select(True)} FROM g"
TRANSACTION_LOG_INCREMENTAL_INGEST_SQL = TRANSACTION_CSV_INGEST_SQL
STREAMING_TRANSACTION_INGEST_SQL = TRANSACTION_CSV_INGEST_SQL
TRANSACTION_LOG_MERGE_SQL = f"{TRANSACTION_CSV_TO_CLEAN_PARQUET_SQL} UNION {CLEAN_TRANSACTIONS_SQL}"
