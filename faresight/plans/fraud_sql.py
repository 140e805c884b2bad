"""DuckDB reference SQL for the transaction analyses, over ``mobile_transactions`` as a view.

Each constant states what one analysis in ``faresight.plans.fraud`` returns; the tests run it
in DuckDB and compare it with the Spark result.
"""

from faresight.plans.sqltext import pct, r, xsum, xsum_r

T = "mobile_transactions"
TX_COLS = (
    "step, type, amount, nameOrig, oldbalanceOrg, newbalanceOrig, nameDest, oldbalanceDest, "
    "newbalanceDest, isFraud, isFlaggedFraud"
)
FRAUD = "CAST(isFraud AS INTEGER) = 1"
FLAGGED = "CAST(isFlaggedFraud AS INTEGER) = 1"
CONSISTENT = "abs((oldbalanceOrg - newbalanceOrig) - amount) < 0.01"
DAY = "CAST(floor((step - 1) / 24) + 1 AS INTEGER)"

FRAUD_TRANSACTIONS_SQL = f"SELECT {TX_COLS} FROM {T} WHERE {FRAUD}"
SHORT_ACCOUNT_IDS_SQL = (
    f"SELECT {TX_COLS} FROM {T} WHERE coalesce(length(nameOrig) < 5, false) OR coalesce(length(nameDest) < 5, false)"
)
ZERO_AMOUNT_TRANSACTIONS_SQL = f"SELECT {TX_COLS} FROM {T} WHERE amount = 0"
UNCHANGED_BALANCE_TRANSACTIONS_SQL = (
    f"SELECT * FROM (SELECT {TX_COLS}, CASE WHEN amount = 0 THEN 'zero_amount' "
    "WHEN oldbalanceOrg = newbalanceOrig AND oldbalanceDest = newbalanceDest THEN 'unchanged_balances' END "
    f"AS reason FROM {T}) WHERE reason IS NOT NULL"
)
BALANCE_CONSISTENCY_FLAGS_SQL = f"SELECT {TX_COLS}, {CONSISTENT} AS balance_consistent FROM {T}"
TRANSACTION_TYPE_MIX_SQL = (
    f"WITH g AS (SELECT type, COUNT(*) AS tx_count FROM {T} GROUP BY type) "
    f"SELECT type, tx_count, {pct('tx_count', 'SUM(tx_count) OVER ()')} AS percentage FROM g "
    "ORDER BY tx_count DESC, type NULLS FIRST"
)
FRAUD_PREVALENCE_SQL = (
    f"WITH c AS (SELECT COUNT(*) FILTER (WHERE {FRAUD}) AS fraud_rows, COUNT(*) AS all_rows FROM {T}) "
    f"SELECT fraud_rows, all_rows, {pct('fraud_rows', 'all_rows', 4)} AS fraud_pct FROM c"
)
FRAUD_RATE_BY_TYPE_SQL = (
    f"WITH g AS (SELECT type, COUNT(*) AS total_transactions, COUNT(*) FILTER (WHERE {FRAUD}) AS fraud_count "
    f"FROM {T} GROUP BY type) SELECT type, total_transactions, fraud_count, "
    f"{pct('fraud_count', 'total_transactions')} AS fraud_rate_pct FROM g "
    "ORDER BY fraud_rate_pct DESC, type NULLS FIRST"
)
FRAUD_AMOUNT_BY_TYPE_SQL = f"SELECT type, {xsum_r('amount')} AS fraud_amount FROM {T} WHERE {FRAUD} GROUP BY type"
FRAUD_BY_DAY_SQL = (
    f"SELECT {DAY} AS day, COUNT(*) AS tx_count, COUNT(*) FILTER (WHERE {FRAUD}) AS fraud_count, "
    f"COUNT(*) FILTER (WHERE {FLAGGED}) AS flagged_count, "
    f"COALESCE(CAST(round(SUM(CAST(CAST(amount AS VARCHAR) AS DECIMAL(30,10))) FILTER (WHERE {FRAUD}), 2) AS DOUBLE), 0) "
    f"AS fraud_amount FROM {T} GROUP BY 1"
)
HOURLY_TRANSACTION_VOLUME_SQL = (
    f"SELECT step, type, COUNT(*) AS tx_count, {xsum('amount')} AS total_amount, "
    f"COUNT(*) FILTER (WHERE {FRAUD}) AS fraud_count FROM {T} GROUP BY 1, 2"
)
FRAUD_IMPACT_TIERS_SQL = (
    "WITH f AS (SELECT CASE WHEN amount > 1000000 THEN 'High Impact' WHEN amount > 100000 THEN 'Medium Impact' "
    f"ELSE 'Low Impact' END AS impact_level, amount FROM {T} WHERE {FRAUD}) "
    f"SELECT impact_level, COUNT(*) AS tx_count, {xsum('amount')} AS total FROM f GROUP BY 1 "
    "ORDER BY total DESC NULLS LAST, impact_level"
)
_RATIO = "CASE WHEN oldbalanceOrg = 0 THEN 0.0 ELSE amount / oldbalanceOrg END"
DEPLETION_FRAUD_PROFILE_SQL = (
    f"WITH b AS (SELECT CASE WHEN ({_RATIO}) IS NULL THEN 'unknown' WHEN ({_RATIO}) = 0 THEN 'zero' "
    f"WHEN ({_RATIO}) < 0 THEN 'negative' WHEN ({_RATIO}) < 1 THEN 'partial' WHEN ({_RATIO}) = 1 THEN 'full' "
    f"ELSE 'over' END AS band, isFraud FROM {T}) "
    f"SELECT band, COUNT(*) AS tx_count, COUNT(*) FILTER (WHERE {FRAUD}) AS fraud_count, "
    f"{pct(f'COUNT(*) FILTER (WHERE {FRAUD})', 'COUNT(*)')} AS fraud_rate_pct FROM b GROUP BY 1"
)
FLAG_PERFORMANCE_SQL = (
    f"WITH c AS (SELECT COUNT(*) FILTER (WHERE {FLAGGED}) AS flagged, COUNT(*) FILTER (WHERE {FRAUD}) AS fraud, "
    f"COUNT(*) FILTER (WHERE {FRAUD} AND {FLAGGED}) AS hit, "
    f"COUNT(*) FILTER (WHERE {FRAUD} AND CAST(isFlaggedFraud AS INTEGER) <> 1) AS missed FROM {T}) "
    f"SELECT 'Flagged and actually fraud (Precision)' AS metric, {pct('hit', 'flagged')} AS percentage FROM c "
    f"UNION ALL SELECT 'Fraud but not flagged (Miss Rate)', {pct('missed', 'fraud')} FROM c "
    f"UNION ALL SELECT 'Fraud that was flagged (Recall)', {pct('hit', 'fraud')} FROM c"
)
_RULE = "type = 'TRANSFER' AND amount > 200000"
LARGE_TRANSFER_RULE_BACKTEST_SQL = (
    f"WITH c AS (SELECT COUNT(*) FILTER (WHERE {_RULE}) AS ra, COUNT(*) FILTER (WHERE {_RULE} AND {FRAUD}) AS rt, "
    f"COUNT(*) FILTER (WHERE {FLAGGED}) AS fa, COUNT(*) FILTER (WHERE {FLAGGED} AND {FRAUD}) AS ft, "
    f"COUNT(*) FILTER (WHERE {FRAUD}) AS fraud_rows FROM {T}) "
    f"SELECT 'rule_over_200k' AS source, ra AS alerts, rt AS true_alerts, fraud_rows, "
    f"{pct('rt', 'ra')} AS precision_pct, {pct('rt', 'fraud_rows')} AS recall_pct FROM c UNION ALL "
    f"SELECT 'isFlaggedFraud', fa, ft, fraud_rows, {pct('ft', 'fa')}, {pct('ft', 'fraud_rows')} FROM c"
)
ALERT_THRESHOLD_SWEEP_SQL = (
    "WITH t AS (SELECT unnest([100000, 200000, 500000, 1000000, 2000000, 5000000]) AS threshold), "
    f"c AS (SELECT t.threshold, COUNT(*) FILTER (WHERE type = 'TRANSFER' AND amount > t.threshold) AS alerts, "
    f"COUNT(*) FILTER (WHERE type = 'TRANSFER' AND amount > t.threshold AND {FRAUD}) AS true_alerts, "
    f"COUNT(*) FILTER (WHERE {FRAUD}) AS fraud_rows FROM t, {T} GROUP BY t.threshold) "
    f"SELECT CAST(threshold AS BIGINT) AS threshold, alerts, true_alerts, {pct('true_alerts', 'alerts')} AS precision_pct, "
    f"{pct('true_alerts', 'fraud_rows')} AS recall_pct FROM c"
)
BALANCE_CONSISTENCY_COUNTS_SQL = (
    f"SELECT COUNT(*) FILTER (WHERE {FRAUD} AND NOT ({CONSISTENT})) AS fraud_inconsistent, "
    f"COUNT(*) FILTER (WHERE CAST(isFraud AS INTEGER) = 0 AND NOT ({CONSISTENT})) AS nonfraud_inconsistent, "
    f"COUNT(*) FILTER (WHERE {FRAUD} AND {CONSISTENT}) AS fraud_consistent FROM {T}"
)
_RCONS = "abs((newbalanceDest - oldbalanceDest) - amount) < 0.01"
RECIPIENT_BALANCE_CONSISTENCY_BY_TYPE_SQL = (
    f"SELECT type, isFraud, COUNT(*) FILTER (WHERE {_RCONS}) AS consistent, "
    f"COUNT(*) FILTER (WHERE NOT ({_RCONS})) AS inconsistent, COUNT(*) FILTER (WHERE ({_RCONS}) IS NULL) AS unknown "
    f"FROM {T} WHERE starts_with(nameDest, 'C') GROUP BY 1, 2"
)
MULE_ACCOUNTS_SQL = (
    f"SELECT nameDest, COUNT(*) AS fraud_count, {xsum('amount')} AS total_stolen FROM {T} WHERE {FRAUD} "
    "GROUP BY nameDest ORDER BY fraud_count DESC, total_stolen DESC NULLS LAST, nameDest NULLS FIRST LIMIT 10"
)
_EXPOSURE = (
    "e AS (SELECT nameOrig, step, CAST(SUM(s) OVER (PARTITION BY nameOrig ORDER BY step "
    "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cumulative_amount FROM "
    f"(SELECT nameOrig, step, SUM(CAST(CAST(amount AS VARCHAR) AS DECIMAL(30,10))) AS s FROM {T} GROUP BY 1, 2))"
)
TOP_CUMULATIVE_EXPOSURE_SQL = (
    f"WITH {_EXPOSURE} SELECT t.nameOrig, t.step, t.amount, e.cumulative_amount FROM {T} t "
    f"JOIN e ON t.nameOrig IS NOT DISTINCT FROM e.nameOrig AND t.step IS NOT DISTINCT FROM e.step WHERE {FRAUD} "
    "ORDER BY cumulative_amount DESC NULLS LAST, nameOrig NULLS FIRST, step NULLS FIRST, amount NULLS FIRST LIMIT 10"
)
ACCOUNT_ACTIVITY_SUMMARY_SQL = (
    f"SELECT nameOrig, COUNT(*) AS tx_count, {xsum('amount')} AS total_sent, MIN(step) AS first_step, "
    f"MAX(step) AS last_step, COUNT(DISTINCT nameDest) AS distinct_recipients, "
    f"COUNT(*) FILTER (WHERE {FRAUD}) AS fraud_count FROM {T} GROUP BY nameOrig"
)
TRANSFER_CASHOUT_CHAINS_SQL = (
    "SELECT t.nameOrig AS origin_account, t.nameDest AS mule_account, t.step AS transfer_step, "
    "c.step AS cashout_step, t.amount AS transfer_amount, c.amount AS cashout_amount, "
    f"t.isFraud AS transfer_fraud, c.isFraud AS cashout_fraud FROM {T} t JOIN {T} c "
    "ON c.nameOrig = t.nameDest AND c.step >= t.step AND c.step <= t.step + 1 "
    "WHERE t.type = 'TRANSFER' AND c.type = 'CASH_OUT'"
)
ENRICH_TRANSACTIONS_SQL = (
    f"WITH {_EXPOSURE} SELECT t.step, t.type, t.amount, t.nameOrig, t.oldbalanceOrg, t.newbalanceOrig, "
    "t.nameDest, t.oldbalanceDest, t.newbalanceDest, t.isFraud, t.isFlaggedFraud, "
    "CASE WHEN t.oldbalanceOrg = 0 THEN 0.0 ELSE t.amount / t.oldbalanceOrg END AS depletion_ratio, "
    f"e.cumulative_amount FROM {T} t LEFT JOIN e ON t.nameOrig IS NOT DISTINCT FROM e.nameOrig "
    "AND t.step IS NOT DISTINCT FROM e.step"
)
CLEAN_TRANSACTIONS_SQL = (
    f"SELECT step, type, {r('amount')} AS amount, nameOrig, {r('oldbalanceOrg')} AS oldbalanceOrg, "
    f"{r('newbalanceOrig')} AS newbalanceOrig, nameDest, {r('oldbalanceDest')} AS oldbalanceDest, "
    f"{r('newbalanceDest')} AS newbalanceDest, CAST(isFraud AS BOOLEAN) AS isFraud, "
    f"CAST(isFlaggedFraud AS BOOLEAN) AS isFlaggedFraud FROM {T}"
)
TRANSACTION_NULL_PROFILE_SQL = (
    "SELECT * FROM ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, '{ty}' AS data_type, COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count FROM {T}"
        for c, ty in [
            ("step", "int"), ("type", "string"), ("amount", "double"), ("nameOrig", "string"),
            ("oldbalanceOrg", "double"), ("newbalanceOrig", "double"), ("nameDest", "string"),
            ("oldbalanceDest", "double"), ("newbalanceDest", "double"), ("isFraud", "int"),
            ("isFlaggedFraud", "int"),
        ]
    )
    + ") ORDER BY null_count DESC, column_name"
)
TRANSACTION_COLUMNS_WITH_NULLS_SQL = (
    f"SELECT CAST(COUNT(*) FILTER (WHERE null_count > 0) AS BIGINT) AS columns_with_nulls "
    f"FROM ({TRANSACTION_NULL_PROFILE_SQL})"
)
FRAUD_FLAG_DOMAIN_SQL = f"SELECT DISTINCT isFraud, isFlaggedFraud FROM {T}"
ACCOUNT_PREFIX_PROFILE_SQL = (
    f"SELECT column_name, first_char, COUNT(*) AS row_count FROM ("
    f"SELECT 'nameOrig' AS column_name, substring(nameOrig, 1, 1) AS first_char FROM {T} UNION ALL "
    f"SELECT 'nameDest', substring(nameDest, 1, 1) FROM {T}) GROUP BY 1, 2 "
    "ORDER BY column_name, row_count DESC, first_char NULLS FIRST"
)
ACCOUNT_LENGTH_PROFILE_SQL = (
    f"SELECT column_name, CAST(str_length AS INTEGER) AS str_length, COUNT(*) AS row_count FROM ("
    f"SELECT 'nameOrig' AS column_name, length(nameOrig) AS str_length FROM {T} UNION ALL "
    f"SELECT 'nameDest', length(nameDest) FROM {T}) GROUP BY 1, 2 ORDER BY column_name, str_length NULLS FIRST"
)
DUPLICATE_TRANSACTION_RECORDS_SQL = f"SELECT {TX_COLS}, COUNT(*) AS copies FROM {T} GROUP BY ALL HAVING COUNT(*) > 1"
_CHECKS = {
    "short_id_5": "coalesce(length(nameOrig) < 5, false) OR coalesce(length(nameDest) < 5, false)",
    "short_id_4": "coalesce(length(nameOrig) < 4, false) OR coalesce(length(nameDest) < 4, false)",
    "zero_amount": "amount = 0",
    "fraud": FRAUD,
    "flagged": FLAGGED,
    "flag_out_of_domain": "isFraud IS NULL OR isFlaggedFraud IS NULL OR isFraud NOT IN (0, 1) "
    "OR isFlaggedFraud NOT IN (0, 1)",
}
TRANSACTION_QUALITY_SCAN_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS \"check\", COUNT(*) FILTER (WHERE {p}) AS matching_rows FROM {T}" for n, p in _CHECKS.items()
)
_NUMERIC = ("step", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud")
TRANSACTION_SUMMARY_STATS_SQL = " UNION ALL ".join(
    (
        f"SELECT '{c}' AS column_name, COUNT({c}) AS non_null, AVG(CAST({c} AS DOUBLE)) AS mean, "
        f"STDDEV_SAMP(CAST({c} AS DOUBLE)) AS stddev, CAST(MIN({c}) AS DOUBLE) AS min_value, "
        f"CAST(MAX({c}) AS DOUBLE) AS max_value, CAST(NULL AS VARCHAR) AS min_text, CAST(NULL AS VARCHAR) AS max_text "
        f"FROM {T}"
    )
    if c in _NUMERIC
    else (
        f"SELECT '{c}', COUNT({c}), NULL, NULL, NULL, NULL, MIN({c}), MAX({c}) FROM {T}"
    )
    for c in TX_COLS.split(", ")
)
APPROX_TOP_RECIPIENTS_SQL = (
    f"SELECT nameDest, COUNT(*) AS est_count FROM {T} WHERE nameDest IS NOT NULL GROUP BY 1 "
    f"HAVING COUNT(*) >= (SELECT COUNT(*) FROM {T}) * 0.001"
)

# Streaming results, once every row has arrived, equal these batch queries.
STREAMING_LARGE_TRANSFER_ALERTS_SQL = (
    f"SELECT step, nameOrig, nameDest, amount, isFraud FROM {T} WHERE type = 'TRANSFER' AND amount > 200000"
)
STREAMING_FRAUD_RATE_BY_TYPE_SQL = FRAUD_RATE_BY_TYPE_SQL
STREAMING_ACCOUNT_EXPOSURE_SQL = (
    f"SELECT nameOrig, COUNT(*) AS tx_count, {xsum('amount')} AS total_sent, MAX(step) AS last_step "
    f"FROM {T} GROUP BY nameOrig"
)
STREAMING_MULE_ALERTS_SQL = (
    f"SELECT nameDest, CAST(list_sort(list(step))[2] AS INTEGER) AS alert_step, COUNT(*) AS fraud_count, "
    f"{xsum('amount')} AS total_received FROM {T} WHERE {FRAUD} AND nameDest IS NOT NULL "
    "GROUP BY nameDest HAVING COUNT(*) >= 2"
)

# Networks by reachability over fraud links: each account's component is the smallest id it reaches.
FRAUD_ACCOUNT_COMPONENTS_SQL = (
    f"WITH RECURSIVE f AS (SELECT nameOrig, nameDest FROM {T} WHERE {FRAUD}), "
    "e AS (SELECT nameOrig AS a, nameDest AS b FROM f WHERE nameDest IS NOT NULL "
    "UNION SELECT nameDest, nameOrig FROM f WHERE nameDest IS NOT NULL), "
    "nodes AS (SELECT nameOrig AS node FROM f UNION SELECT nameDest FROM f WHERE nameDest IS NOT NULL), "
    "reach(node, other) AS (SELECT node, node FROM nodes UNION SELECT reach.node, e.b FROM reach JOIN e "
    "ON reach.other = e.a), "
    "comp AS (SELECT node, min(other) AS component_id FROM reach GROUP BY node) "
    "SELECT node AS account, component_id, COUNT(*) OVER (PARTITION BY component_id) AS component_size FROM comp"
)

# Chain summary stated through the pairs themselves: a row is chained when a partner exists.
MULE_CHAIN_SUMMARY_SQL = (
    f"WITH t AS (SELECT nameDest AS acct, step, amount, isFraud FROM {T} WHERE type = 'TRANSFER' AND nameDest IS NOT NULL), "
    f"c AS (SELECT nameOrig AS acct, step, amount, isFraud FROM {T} WHERE type = 'CASH_OUT' AND nameOrig IS NOT NULL), "
    "ct AS (SELECT * FROM t WHERE EXISTS (SELECT 1 FROM c WHERE c.acct = t.acct AND c.step BETWEEN t.step AND t.step + 1)), "
    "cc AS (SELECT * FROM c WHERE EXISTS (SELECT 1 FROM t WHERE t.acct = c.acct AND c.step BETWEEN t.step AND t.step + 1)), "
    f"ts AS (SELECT acct, COUNT(*) AS n, {xsum('amount')} AS amt, COUNT(*) FILTER (WHERE {FRAUD}) AS f FROM ct GROUP BY acct), "
    f"cs AS (SELECT acct, COUNT(*) AS n, {xsum('amount')} AS amt, COUNT(*) FILTER (WHERE {FRAUD}) AS f FROM cc GROUP BY acct) "
    "SELECT COALESCE(ts.acct, cs.acct) AS mule_account, COALESCE(ts.n, 0) AS chained_transfers, ts.amt AS transfer_amount, "
    "COALESCE(ts.f, 0) AS fraud_transfers, COALESCE(cs.n, 0) AS chained_cashouts, cs.amt AS cashout_amount, "
    "COALESCE(cs.f, 0) AS fraud_cashouts FROM ts FULL JOIN cs ON ts.acct = cs.acct"
)


def _earlier(what: str, where: str) -> str:
    return f"coalesce((SELECT {what} FROM {T} e WHERE {where} AND e.step < t.step), 0)"


_LAST_DAY = "e.step >= t.step - 24"
_TO_RECIPIENT = f"e.nameDest = t.nameDest AND {_LAST_DAY}"
_MONEY = xsum("e.amount")
TRANSACTION_HISTORY_FEATURES_SQL = (
    f"SELECT {TX_COLS}, {_earlier('COUNT(*)', 'e.nameOrig = t.nameOrig')} AS sender_earlier_count, "
    f"{_earlier(_MONEY, f'e.nameDest = t.nameOrig AND {_LAST_DAY}')} AS sender_received_24h, "
    + ", ".join(
        f"CASE WHEN nameDest IS NOT NULL THEN {_earlier(what, _TO_RECIPIENT)} END AS {name}"
        for name, what in (
            ("recipient_count_24h", "COUNT(*)"),
            ("recipient_senders_24h", "COUNT(DISTINCT e.nameOrig)"),
            ("recipient_received_24h", _MONEY),
        )
    )
    + f" FROM {T} t"
)
