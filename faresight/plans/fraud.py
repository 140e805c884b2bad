"""Transaction analyses: fraud prevalence, alert quality, balance checks, exposure and mules.

Every function takes the transaction log and accepts the labels as integers or booleans, since
``faresight.functions.rules.flag_value`` reads either as 0/1. ``type`` is treated as an opaque
string, so legacy spellings such as ``CASH-OUT`` stay apart from ``CASH_OUT``.

Scale notes: the reports are single-scan aggregations (several counters in one ``agg``); the
running exposure is computed on per-(sender, step) partial sums, so the window sorts at most
one row per sender and hour however many transactions a busy account makes; top-k outputs plan
as ``TakeOrderedAndProject`` without a global sort.
"""

from __future__ import annotations

import math

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faresight.functions import rules as R
from faresight.functions.numeric import EXACT, exact_sum, exact_sum_rounded, ratio_pct
from faresight.operators.profile import (
    columns_with_nulls,
    distinct_values,
    length_profile,
    null_profile,
    prefix_profile,
    summary_stats,
)
from faresight.operators.dedup import duplicate_records
from faresight.operators.shares import category_share
from faresight.schemas import MONEY_COLUMNS, TRANSACTION_COLUMNS
from faresight.sources.transactions import load_transactions

TxQuery = Callable[[SparkSession, str], DataFrame]


def _on_tx(fn: Callable[..., DataFrame]) -> TxQuery:
    """A runner that loads the transaction log under a folder and applies ``fn``."""

    def run(spark: SparkSession, base_dir: str) -> DataFrame:
        return fn(load_transactions(spark, base_dir))

    run.__name__ = f"run_{fn.__name__}"
    run.__doc__ = f"Load the transaction log under ``base_dir`` and run ``{fn.__name__}``."
    return run


def _raw(tx: DataFrame) -> DataFrame:
    return tx.select(*TRANSACTION_COLUMNS)


def _unpivot_counts(wide: DataFrame, names: Sequence[str], key: str, value: str) -> DataFrame:
    rows = F.array(*[F.struct(F.lit(n).alias(key), F.col(n).alias(value)) for n in names])
    return wide.select(F.inline(rows))


# ------------------------------------------------------------------ row filters and flags


def fraud_transactions(tx: DataFrame, fraud: bool = True) -> DataFrame:
    """Transactions labelled as fraud (or, with ``fraud=False``, as not fraud)."""
    return _raw(tx).where(R.flag_value("isFraud") == int(fraud))


def short_account_ids(tx: DataFrame, below: int = 5) -> DataFrame:
    """Transactions whose sender or recipient id is shorter than ``below`` characters."""
    return _raw(tx).where(R.short_account_id(below))


def zero_amount_transactions(tx: DataFrame) -> DataFrame:
    """Transactions that moved no money (negative zero included)."""
    return _raw(tx).where(R.zero_amount())


def unchanged_balance_transactions(tx: DataFrame) -> DataFrame:
    """Zero-amount transactions, or else those leaving both balances unchanged, with a reason."""
    unchanged = (F.col("oldbalanceOrg") == F.col("newbalanceOrig")) & (
        F.col("oldbalanceDest") == F.col("newbalanceDest")
    )
    reason = F.when(R.zero_amount(), F.lit("zero_amount")).when(unchanged, F.lit("unchanged_balances"))
    return _raw(tx).withColumn("reason", reason).where(F.col("reason").isNotNull())


def balance_consistency_flags(tx: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Every transaction with ``balance_consistent``: the sender balance fell by the amount."""
    return _raw(tx).withColumn("balance_consistent", R.balance_consistent(tolerance))


def flags_to_boolean(tx: DataFrame) -> DataFrame:
    """The two labels as booleans: 0 is false, any other value true, NULL stays NULL."""
    return tx.withColumns({c: F.col(c).cast("int").cast("boolean") for c in ("isFraud", "isFlaggedFraud")})


def round_money(tx: DataFrame, scale: int = 2) -> DataFrame:
    """The five money columns rounded half away from zero to ``scale`` places; still doubles."""
    return tx.withColumns({c: F.round(F.col(c), scale) for c in MONEY_COLUMNS})


def clean_transactions(tx: DataFrame) -> DataFrame:
    """The cleaned log: boolean labels and money rounded to cents; applying it twice is a no-op."""
    return round_money(flags_to_boolean(_raw(tx)))


def with_depletion_ratio(tx: DataFrame) -> DataFrame:
    """Adds ``depletion_ratio``: the share of the sender's balance the transaction takes."""
    return tx.withColumn("depletion_ratio", R.depletion_ratio())


def sender_step_exposure(tx: DataFrame) -> DataFrame:
    """Running money sent per sender at each step it was active: ``(nameOrig, step, cumulative_amount)``.

    Transactions are first summed per (sender, step), which Spark combines on each partition
    before shuffling; the running sum then sorts one row per sender and step, bounded by the
    number of steps in the log, so a very active sender costs no more than any other.
    """
    per_step = tx.groupBy("nameOrig", "step").agg(F.sum(F.col("amount").cast(EXACT)).alias("_s"))
    w = Window.partitionBy("nameOrig").orderBy("step").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return per_step.select("nameOrig", "step", F.sum("_s").over(w).cast("double").alias("cumulative_amount"))


def cumulative_amount(tx: DataFrame) -> DataFrame:
    """Adds the sender's running amount: the sum over its rows with ``step`` up to this row's.

    Rows of one sender in one step share the value (a RANGE frame). Fraud filters belong after
    this step, since non-fraud rows count towards the running total.
    """
    exposure = sender_step_exposure(tx)
    cond = tx["nameOrig"].eqNullSafe(exposure["nameOrig"]) & tx["step"].eqNullSafe(exposure["step"])
    return tx.join(exposure, cond, "left").select(tx["*"], exposure["cumulative_amount"])


def enrich_transactions(tx: DataFrame) -> DataFrame:
    """The enriched log: each row with its depletion ratio and its sender's running amount."""
    return cumulative_amount(with_depletion_ratio(_raw(tx))).select(
        *TRANSACTION_COLUMNS, "depletion_ratio", "cumulative_amount"
    )


# ------------------------------------------------------------------ prevalence and mix


def transaction_type_mix(tx: DataFrame) -> DataFrame:
    """Transactions per type with their share of the log, largest first."""
    return category_share(tx, "type", "tx_count", "percentage")


def fraud_prevalence(tx: DataFrame) -> DataFrame:
    """Fraud rows, all rows and the fraud percentage to four places."""
    return tx.agg(
        F.count_if(R.is_fraud()).alias("fraud_rows"), F.count(F.lit(1)).alias("all_rows")
    ).select("fraud_rows", "all_rows", ratio_pct(F.col("fraud_rows"), F.col("all_rows"), 4).alias("fraud_pct"))


def fraud_rate_by_type(tx: DataFrame) -> DataFrame:
    """Transactions, fraud count and fraud rate per type, highest rate first."""
    return (
        tx.groupBy("type")
        .agg(F.count(F.lit(1)).alias("total_transactions"), F.count_if(R.is_fraud()).alias("fraud_count"))
        .withColumn("fraud_rate_pct", ratio_pct(F.col("fraud_count"), F.col("total_transactions")))
        .orderBy(F.desc("fraud_rate_pct"), F.asc_nulls_first("type"))
    )


def fraud_amount_by_type(tx: DataFrame) -> DataFrame:
    """Money moved by fraud per type; types without fraud are absent."""
    return tx.where(R.is_fraud()).groupBy("type").agg(exact_sum_rounded("amount").alias("fraud_amount"))


def fraud_by_day(tx: DataFrame) -> DataFrame:
    """Daily volume, fraud count, alerts and fraud amount over the hourly log."""
    fraud = R.is_fraud()
    return tx.groupBy(R.log_day().alias("day")).agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.count_if(fraud).alias("fraud_count"),
        F.count_if(R.is_flagged()).alias("flagged_count"),
        F.coalesce(F.round(F.sum(F.when(fraud, F.col("amount").cast(EXACT))), 2), F.lit(0))
        .cast("double")
        .alias("fraud_amount"),
    )


def hourly_transaction_volume(tx: DataFrame) -> DataFrame:
    """Transactions, money moved and fraud count per hourly step and type."""
    return tx.groupBy("step", "type").agg(
        F.count(F.lit(1)).alias("tx_count"),
        exact_sum("amount").alias("total_amount"),
        F.count_if(R.is_fraud()).alias("fraud_count"),
    )


# Impact tiers of fraud rows by amount: above the high bound, above the medium bound, else low.
HIGH_IMPACT = 1_000_000
MEDIUM_IMPACT = 100_000


def fraud_impact_tiers(tx: DataFrame, high: float = HIGH_IMPACT, medium: float = MEDIUM_IMPACT) -> DataFrame:
    """Fraud rows per impact tier with count and total, largest total first.

    A NULL amount falls in the low tier.
    """
    amount = F.col("amount")
    tier = (
        F.when(amount > high, F.lit("High Impact"))
        .when(amount > medium, F.lit("Medium Impact"))
        .otherwise(F.lit("Low Impact"))
    )
    return (
        tx.where(R.is_fraud())
        .groupBy(tier.alias("impact_level"))
        .agg(F.count(F.lit(1)).alias("tx_count"), exact_sum("amount").alias("total"))
        .orderBy(F.desc_nulls_last("total"), "impact_level")
    )


def depletion_fraud_profile(tx: DataFrame) -> DataFrame:
    """Fraud rate by how much of the sender's balance a transaction takes."""
    ratio = R.depletion_ratio()
    band = (
        F.when(ratio.isNull(), F.lit("unknown"))
        .when(ratio == 0, F.lit("zero"))
        .when(ratio < 0, F.lit("negative"))
        .when(ratio < 1, F.lit("partial"))
        .when(ratio == 1, F.lit("full"))
        .otherwise(F.lit("over"))
    )
    return (
        tx.groupBy(band.alias("band"))
        .agg(F.count(F.lit(1)).alias("tx_count"), F.count_if(R.is_fraud()).alias("fraud_count"))
        .withColumn("fraud_rate_pct", ratio_pct(F.col("fraud_count"), F.col("tx_count")))
    )


# ------------------------------------------------------------------ alert quality


def flag_performance(tx: DataFrame) -> DataFrame:
    """Precision, miss rate and recall of the operator's alert, as percentages; one scan."""
    fraud, flagged = R.is_fraud(), R.is_flagged()
    wide = tx.agg(
        F.count_if(flagged).alias("flagged"),
        F.count_if(fraud).alias("fraud"),
        F.count_if(fraud & flagged).alias("hit"),
        F.count_if(fraud & (R.flag_value("isFlaggedFraud") != 1)).alias("missed"),
    )
    rows = F.array(
        F.struct(F.lit("Flagged and actually fraud (Precision)").alias("metric"), ratio_pct("hit", "flagged").alias("percentage")),
        F.struct(F.lit("Fraud but not flagged (Miss Rate)").alias("metric"), ratio_pct("missed", "fraud").alias("percentage")),
        F.struct(F.lit("Fraud that was flagged (Recall)").alias("metric"), ratio_pct("hit", "fraud").alias("percentage")),
    )
    return wide.select(F.inline(rows))


def large_transfer_rule_backtest(tx: DataFrame, threshold: float = 200_000) -> DataFrame:
    """The stated rule (a TRANSFER above the threshold) beside the alerts actually raised."""
    fraud = R.is_fraud()
    rule = R.large_transfer(threshold)
    flagged = R.is_flagged()
    wide = tx.agg(
        F.count_if(rule).alias("ra"),
        F.count_if(rule & fraud).alias("rt"),
        F.count_if(flagged).alias("fa"),
        F.count_if(flagged & fraud).alias("ft"),
        F.count_if(fraud).alias("fraud_rows"),
    )

    def row(name: str, alerts: str, true_alerts: str) -> Column:
        return F.struct(
            F.lit(name).alias("source"),
            F.col(alerts).alias("alerts"),
            F.col(true_alerts).alias("true_alerts"),
            F.col("fraud_rows").alias("fraud_rows"),
            ratio_pct(true_alerts, alerts).alias("precision_pct"),
            ratio_pct(true_alerts, "fraud_rows").alias("recall_pct"),
        )

    return wide.select(F.inline(F.array(row("rule_over_200k", "ra", "rt"), row("isFlaggedFraud", "fa", "ft"))))


# Amount thresholds of the transfer alert rule to compare.
SWEEP_THRESHOLDS = (100_000, 200_000, 500_000, 1_000_000, 2_000_000, 5_000_000)


def alert_threshold_sweep(tx: DataFrame, thresholds: Sequence[int] = SWEEP_THRESHOLDS) -> DataFrame:
    """Precision and recall of the transfer rule at each threshold; all thresholds in one scan."""
    fraud = R.is_fraud()
    aggs = [F.count_if(fraud).alias("_fraud")]
    for i, t in enumerate(thresholds):
        aggs += [F.count_if(R.large_transfer(t)).alias(f"a{i}"), F.count_if(R.large_transfer(t) & fraud).alias(f"t{i}")]
    wide = tx.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(int(t)).cast("bigint").alias("threshold"),
                F.col(f"a{i}").alias("alerts"),
                F.col(f"t{i}").alias("true_alerts"),
                ratio_pct(f"t{i}", f"a{i}").alias("precision_pct"),
                ratio_pct(f"t{i}", "_fraud").alias("recall_pct"),
            )
            for i, t in enumerate(thresholds)
        ]
    )
    return wide.select(F.inline(rows))


# ------------------------------------------------------------------ balance checks


def balance_consistency_counts(tx: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Fraud and non-fraud rows by sender-balance verdict; rows with a NULL verdict are skipped."""
    ok = R.balance_consistent(tolerance)
    label = R.flag_value("isFraud")
    return tx.agg(
        F.count_if((label == 1) & ~ok).alias("fraud_inconsistent"),
        F.count_if((label == 0) & ~ok).alias("nonfraud_inconsistent"),
        F.count_if((label == 1) & ok).alias("fraud_consistent"),
    )


def recipient_balance_consistency_by_type(tx: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """For customer recipients: rows whose balance rose by the amount, per type and label."""
    ok = R.recipient_consistent(tolerance)
    return (
        tx.where(F.col("nameDest").startswith("C"))
        .groupBy("type", "isFraud")
        .agg(
            F.count_if(ok).alias("consistent"),
            F.count_if(~ok).alias("inconsistent"),
            F.count_if(ok.isNull()).alias("unknown"),
        )
    )


# ------------------------------------------------------------------ accounts


def mule_accounts(tx: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` recipients of the most fraud rows, with the total they received."""
    return (
        tx.where(R.is_fraud())
        .groupBy("nameDest")
        .agg(F.count(F.lit(1)).alias("fraud_count"), exact_sum("amount").alias("total_stolen"))
        .orderBy(F.desc("fraud_count"), F.desc_nulls_last("total_stolen"), F.asc_nulls_first("nameDest"))
        .limit(k)
    )


def top_cumulative_exposure(tx: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` fraud rows whose sender had moved the most money up to that step."""
    fraud = tx.where(R.is_fraud()).select("nameOrig", "step", "amount")
    # Only the few senders with a fraud row need their running sums.
    exposure = sender_step_exposure(tx.join(fraud.select("nameOrig"), "nameOrig", "left_semi"))
    joined = fraud.join(exposure, ["nameOrig", "step"], "left")
    return (
        joined.select("nameOrig", "step", "amount", "cumulative_amount")
        .orderBy(
            F.desc_nulls_last("cumulative_amount"),
            F.asc_nulls_first("nameOrig"),
            F.asc_nulls_first("step"),
            F.asc_nulls_first("amount"),
        )
        .limit(k)
    )


def account_activity_summary(tx: DataFrame) -> DataFrame:
    """Per sender: transactions, money sent, first and last step, distinct recipients, fraud."""
    return tx.groupBy("nameOrig").agg(
        F.count(F.lit(1)).alias("tx_count"),
        exact_sum("amount").alias("total_sent"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
        F.countDistinct("nameDest").alias("distinct_recipients"),
        F.count_if(R.is_fraud()).alias("fraud_count"),
    )


def transfer_cashout_chains(tx: DataFrame) -> DataFrame:
    """Each transfer paired with a cash-out by its recipient in the same or the next step.

    The step window is turned into an equality: each transfer is emitted once for its own step
    and once for the next, and joined to cash-outs on (account, step). The join key is then as
    selective as the pattern itself, so an account that receives many transfers is only paired
    with its cash-outs in those two steps.
    """
    t = (
        tx.where((F.col("type") == "TRANSFER") & F.col("nameDest").isNotNull())
        .select(
            F.col("nameOrig").alias("origin_account"),
            F.col("nameDest").alias("mule_account"),
            F.col("step").alias("transfer_step"),
            F.col("amount").alias("transfer_amount"),
            F.col("isFraud").alias("transfer_fraud"),
        )
        .withColumn("_k", F.explode(F.array(F.col("transfer_step"), F.col("transfer_step") + 1)))
    )
    c = tx.where((F.col("type") == "CASH_OUT") & F.col("nameOrig").isNotNull()).select(
        F.col("nameOrig").alias("_acct"),
        F.col("step").alias("cashout_step"),
        F.col("amount").alias("cashout_amount"),
        F.col("isFraud").alias("cashout_fraud"),
    )
    joined = t.join(c, (t["mule_account"] == c["_acct"]) & (t["_k"] == c["cashout_step"]), "inner")
    return joined.select(
        "origin_account",
        "mule_account",
        "transfer_step",
        "cashout_step",
        "transfer_amount",
        "cashout_amount",
        "transfer_fraud",
        "cashout_fraud",
    )


def mule_chain_summary(tx: DataFrame) -> DataFrame:
    """Per recipient account: the transfers it received and cashed out within one step, and the
    cash-outs it made within one step of a received transfer, with amounts and fraud counts.

    A transfer at step s is chained when its recipient cashes out at s or s + 1; a cash-out at
    step s is chained when its account received a transfer at s - 1 or s. Each side is tested
    with a semi-join against the distinct (account, step) keys that the other side makes
    eligible, so every row is tested once and no transfer and cash-out pairs are formed: an
    account with thousands of both costs one row per row, not one per pair.
    """
    transfers = tx.where((F.col("type") == "TRANSFER") & F.col("nameDest").isNotNull()).select(
        F.col("nameDest").alias("acct"), "step", "amount", "isFraud"
    )
    cashouts = tx.where((F.col("type") == "CASH_OUT") & F.col("nameOrig").isNotNull()).select(
        F.col("nameOrig").alias("acct"), "step", "amount", "isFraud"
    )

    def eligible_keys(df: DataFrame, offsets: tuple[int, int]) -> DataFrame:
        shifted = F.explode(F.array(*[F.col("step") + o for o in offsets]))
        return df.select("acct", shifted.alias("step")).distinct()

    chained_t = transfers.join(eligible_keys(cashouts, (0, -1)), ["acct", "step"], "left_semi")
    chained_c = cashouts.join(eligible_keys(transfers, (0, 1)), ["acct", "step"], "left_semi")
    fraud = R.is_fraud()
    t_sum = chained_t.groupBy("acct").agg(
        F.count(F.lit(1)).alias("chained_transfers"),
        exact_sum("amount").alias("transfer_amount"),
        F.count_if(fraud).alias("fraud_transfers"),
    )
    c_sum = chained_c.groupBy("acct").agg(
        F.count(F.lit(1)).alias("chained_cashouts"),
        exact_sum("amount").alias("cashout_amount"),
        F.count_if(fraud).alias("fraud_cashouts"),
    )
    return t_sum.join(c_sum, "acct", "full").select(
        F.col("acct").alias("mule_account"),
        F.coalesce("chained_transfers", F.lit(0)).alias("chained_transfers"),
        "transfer_amount",
        F.coalesce("fraud_transfers", F.lit(0)).alias("fraud_transfers"),
        F.coalesce("chained_cashouts", F.lit(0)).alias("chained_cashouts"),
        "cashout_amount",
        F.coalesce("fraud_cashouts", F.lit(0)).alias("fraud_cashouts"),
    )


def approx_distinct_accounts(tx: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct senders, recipients and accounts overall, in one scan.

    One HyperLogLog sketch per column is built on every partition and merged; the overall count
    is the estimate of the union of the two sketches, so no account list is ever materialised.
    With ``lg_k`` = 14 the relative standard error is under 1%.
    """
    return tx.agg(
        F.hll_sketch_agg("nameOrig", lg_k).alias("_s"), F.hll_sketch_agg("nameDest", lg_k).alias("_d")
    ).select(
        F.hll_sketch_estimate("_s").alias("senders"),
        F.hll_sketch_estimate("_d").alias("recipients"),
        F.hll_sketch_estimate(F.hll_union("_s", "_d", True)).alias("accounts"),
    )


def approx_daily_active_senders(tx: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct senders per day of the log.

    One HyperLogLog sketch per day (DataSketches, ``lg_k`` = 14: under 1% standard error, and
    exact while a day's sketch is still in its sparse form), merged across partitions.
    """
    return tx.groupBy(R.log_day().alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("nameOrig", lg_k)).alias("active_senders")
    )


def approx_top_recipients(tx: DataFrame, support: float = 0.001) -> DataFrame:
    """Recipients receiving at least ``support`` of all transactions, with their estimated counts.

    One pass with a frequent-items sketch. At most ``2 / support`` recipients can have half the
    support, so asking for as many loses none, and ten times as many tracked items keep the error of a
    count under a quarter of the support.
    """
    most = math.ceil(2 / support)
    found = tx.agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(nameDest, {most}, {10 * most})").alias("top"))
    items = found.select("n", F.explode("top").alias("item"))
    return items.where(F.col("item.item").isNotNull() & (F.col("item.count") >= F.col("n") * support * 0.75)).select(
        F.col("item.item").alias("nameDest"), F.col("item.count").alias("est_count")
    )


def duplicate_transaction_records(tx: DataFrame) -> DataFrame:
    """Rows appearing more than once, identical in all 11 columns, with their number of copies."""
    return duplicate_records(_raw(tx))


# ------------------------------------------------------------------ profiles


def transaction_summary_stats(tx: DataFrame) -> DataFrame:
    """Summary statistics of every column, with text extremes for the string columns."""
    return summary_stats(_raw(tx), list(TRANSACTION_COLUMNS), text_extremes=True)


def transaction_null_profile(tx: DataFrame) -> DataFrame:
    return null_profile(_raw(tx))


def transaction_columns_with_nulls(tx: DataFrame) -> DataFrame:
    return columns_with_nulls(_raw(tx))


def fraud_flag_domain(tx: DataFrame) -> DataFrame:
    """Distinct (isFraud, isFlaggedFraud) pairs, to confirm both hold only 0 and 1."""
    return distinct_values(tx, ["isFraud", "isFlaggedFraud"])


def account_prefix_profile(tx: DataFrame) -> DataFrame:
    return prefix_profile(tx, ["nameOrig", "nameDest"], 1)


def account_length_profile(tx: DataFrame) -> DataFrame:
    return length_profile(tx, ["nameOrig", "nameDest"])


def transaction_quality_scan(tx: DataFrame) -> DataFrame:
    """Rows hitting each data-quality check of the log; always six rows, one scan."""
    label, alert = F.col("isFraud").cast("int"), F.col("isFlaggedFraud").cast("int")
    out_of_domain = label.isNull() | alert.isNull() | ~label.isin(0, 1) | ~alert.isin(0, 1)
    checks = {
        "short_id_5": R.short_account_id(5),
        "short_id_4": R.short_account_id(4),
        "zero_amount": R.zero_amount(),
        "fraud": R.is_fraud(),
        "flagged": R.is_flagged(),
        "flag_out_of_domain": out_of_domain,
    }
    wide = tx.agg(*[F.count_if(p).alias(n) for n, p in checks.items()])
    return _unpivot_counts(wide, list(checks), "check", "matching_rows")


# ------------------------------------------------------------------ runners

run_fraud_transactions = _on_tx(fraud_transactions)
run_short_account_ids = _on_tx(short_account_ids)
run_zero_amount_transactions = _on_tx(zero_amount_transactions)
run_unchanged_balance_transactions = _on_tx(unchanged_balance_transactions)
run_balance_consistency_flags = _on_tx(balance_consistency_flags)
run_transaction_type_mix = _on_tx(transaction_type_mix)
run_fraud_prevalence = _on_tx(fraud_prevalence)
run_fraud_rate_by_type = _on_tx(fraud_rate_by_type)
run_fraud_amount_by_type = _on_tx(fraud_amount_by_type)
run_fraud_by_day = _on_tx(fraud_by_day)
run_hourly_transaction_volume = _on_tx(hourly_transaction_volume)
run_fraud_impact_tiers = _on_tx(fraud_impact_tiers)
run_depletion_fraud_profile = _on_tx(depletion_fraud_profile)
run_flag_performance = _on_tx(flag_performance)
run_large_transfer_rule_backtest = _on_tx(large_transfer_rule_backtest)
run_alert_threshold_sweep = _on_tx(alert_threshold_sweep)
run_balance_consistency_counts = _on_tx(balance_consistency_counts)
run_recipient_balance_consistency_by_type = _on_tx(recipient_balance_consistency_by_type)
run_mule_accounts = _on_tx(mule_accounts)
run_top_cumulative_exposure = _on_tx(top_cumulative_exposure)
run_account_activity_summary = _on_tx(account_activity_summary)
run_transfer_cashout_chains = _on_tx(transfer_cashout_chains)
run_mule_chain_summary = _on_tx(mule_chain_summary)
run_approx_distinct_accounts = _on_tx(approx_distinct_accounts)
run_approx_daily_active_senders = _on_tx(approx_daily_active_senders)
run_approx_top_recipients = _on_tx(approx_top_recipients)
run_transaction_summary_stats = _on_tx(transaction_summary_stats)
run_transaction_null_profile = _on_tx(transaction_null_profile)
run_transaction_columns_with_nulls = _on_tx(transaction_columns_with_nulls)
run_fraud_flag_domain = _on_tx(fraud_flag_domain)
run_account_prefix_profile = _on_tx(account_prefix_profile)
run_account_length_profile = _on_tx(account_length_profile)
run_transaction_quality_scan = _on_tx(transaction_quality_scan)
run_duplicate_transaction_records = _on_tx(duplicate_transaction_records)


# ------------------------------------------------------------------ networks


def fraud_account_components(tx: DataFrame) -> DataFrame:
    """Accounts linked by fraudulent transactions, grouped into connected networks.

    Every fraud row links its sender and recipient; a NULL recipient leaves the sender as a node
    of its own. ``component_id`` is the smallest account id of the network in code-point order.
    """
    from faresight.operators.graph import connected_components

    f = tx.where(R.is_fraud()).select(F.col("nameOrig").alias("src"), F.col("nameDest").alias("dst"))
    nodes = f.select(F.col("src").alias("node")).unionByName(f.select(F.col("dst").alias("node")))
    nodes = nodes.where(F.col("node").isNotNull())
    comp = connected_components(nodes, f)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("account"), F.col("component").alias("component_id"), "component_size"
    )


def transfer_network_rank(tx: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of accounts over the transfer network, weighted by the number of transfers."""
    from faresight.operators.graph import pagerank

    edges = tx.where(
        (F.col("type") == "TRANSFER") & F.col("nameOrig").isNotNull() & F.col("nameDest").isNotNull()
    ).select(F.col("nameOrig").alias("src"), F.col("nameDest").alias("dst"), F.lit(1).alias("weight"))
    return pagerank(edges, damping).select(F.col("node").alias("account"), "rank")


run_fraud_account_components = _on_tx(fraud_account_components)
run_transfer_network_rank = _on_tx(transfer_network_rank)


# ------------------------------------------------------------------ history features


def transaction_history_features(tx: DataFrame, day: int = 24) -> DataFrame:
    """Every transaction with what its sender and recipient did before its step.

    ``sender_earlier_count`` covers all earlier steps; the others cover the last ``day`` steps.
    Activity is first summed per account and step, so windows hold one row per step however busy
    an account is. Distinct senders are counted by changes: a sender enters a recipient's count
    after a payment and leaves it when the payment is a day old or a newer one takes its place.
    """
    tx = _raw(tx)
    sent = tx.groupBy(F.col("nameOrig").alias("account"), "step").agg(F.count(F.lit(1)).alias("sent"))
    received = tx.groupBy(F.col("nameDest").alias("account"), "step").agg(
        F.count(F.lit(1)).alias("received"), F.sum(F.col("amount").cast(EXACT)).alias("money")
    )
    payments = tx.select("nameDest", "nameOrig", "step").dropna().distinct()
    newer = F.lead("step").over(Window.partitionBy("nameDest", "nameOrig").orderBy("step"))
    left = F.least(newer, F.col("step") + day) + 1
    payments = payments.withColumn("left", left)
    changes = (
        payments.select(F.col("nameDest").alias("account"), (F.col("step") + 1).alias("step"), F.lit(1).alias("change"))
        .unionAll(payments.select("nameDest", "left", F.lit(-1)))
        .groupBy("account", "step")
        .agg(F.sum("change").alias("change"))
    )
    activity = (
        sent.unionByName(received, allowMissingColumns=True)
        .unionByName(changes, allowMissingColumns=True)
        .dropna(subset=["account", "step"])
        .groupBy("account", "step")
        .agg(*[F.sum(c).alias(c) for c in ("sent", "received", "money", "change")])
    )
    steps = Window.partitionBy("account").orderBy("step")
    last_day = steps.rangeBetween(-day, -1)
    history = activity.select(
        "account",
        "step",
        F.sum("sent").over(steps.rangeBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.sum("received").over(last_day).alias("count"),
        F.sum("change").over(steps.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("senders"),
        F.sum("money").over(last_day).cast("double").alias("money"),
    )
    sender = history.select(
        F.col("account").alias("nameOrig"),
        "step",
        F.col("earlier").alias("sender_earlier_count"),
        F.col("money").alias("sender_received_24h"),
    )
    recipient = history.select(
        F.col("account").alias("nameDest"),
        "step",
        F.col("count").alias("recipient_count_24h"),
        F.col("senders").alias("recipient_senders_24h"),
        F.col("money").alias("recipient_received_24h"),
    )

    def or_zero(c: str) -> Column:
        return F.coalesce(c, F.lit(0)).alias(c)

    known = F.col("nameDest").isNotNull()
    return (
        tx.join(sender, ["nameOrig", "step"], "left")
        .join(recipient, ["nameDest", "step"], "left")
        .select(
            *TRANSACTION_COLUMNS,
            or_zero("sender_earlier_count"),
            or_zero("sender_received_24h"),
            *[F.when(known, or_zero(c)).alias(c) for c in recipient.columns[2:]],
        )
    )
