"""What happened to accounts over time: bursts of activity, balances that do not continue, the trail
of stolen money, and a test of amounts for invented figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faresight.functions import rules as R
from faresight.functions.numeric import EXACT
from faresight.sources.storage import checkpoint_root
from faresight.sources.transactions import load_transactions


def account_bursts(tx: DataFrame, quiet_steps: int = 24) -> DataFrame:
    """Each sender's activity in bursts that lie more than ``quiet_steps`` apart.

    Transactions are summed per sender and step first, so the window holds one row per step however
    busy a sender is.
    """
    steps = tx.groupBy("nameOrig", "step").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("amount").cast(EXACT)).alias("money")
    )
    by_step = Window.partitionBy("nameOrig").orderBy("step")
    starts = F.coalesce(F.col("step") - F.lag("step").over(by_step) > quiet_steps, F.lit(True))
    burst = F.count_if("starts").over(by_step)
    return (
        steps.withColumn("starts", starts)
        .withColumn("burst", burst)
        .groupBy("nameOrig", "burst")
        .agg(
            F.min("step").alias("start_step"),
            F.max("step").alias("end_step"),
            F.sum("n").alias("tx_count"),
            F.sum("money").cast("double").alias("total_amount"),
        )
        .drop("burst")
    )


def amount_digit_test(tx: DataFrame) -> DataFrame:
    """Chi-square test per transaction type of the first digits of amounts against Benford's law.

    Amounts of 0 have no first digit and are left out. With 8 degrees of freedom the probability of a
    larger chi-square has a closed form.
    """
    digit = F.regexp_extract(F.col("amount").cast("string"), "[1-9]", 0)
    counts = [F.count_if(F.col("digit") == str(d)) for d in range(1, 10)]
    found = (
        tx.select("type", digit.alias("digit"))
        .where(F.col("digit") != "")
        .groupBy("type")
        .agg(F.count(F.lit(1)).alias("tx_count"), F.array(*counts).alias("digit_counts"))
    )

    def part(d: int) -> Column:
        expected = F.col("tx_count") * F.log10(F.lit(1 + 1 / d))
        return (F.col("digit_counts")[d - 1] - expected) ** 2 / expected

    half = F.col("chi_square") / 2
    tail = F.exp(-half) * (1 + half + half**2 / 2 + half**3 / 6)
    return found.withColumn("chi_square", sum((part(d) for d in range(2, 10)), part(1))).withColumn("p_value", tail)


# ------------------------------------------------------------------ continuity of balances


def _postings(tx: DataFrame) -> DataFrame:
    """Both sides of every transaction: account, role, opening and closing balance. Merchants have none."""
    sides = (("sender", "nameOrig", "oldbalanceOrg", "newbalanceOrig"), ("recipient", "nameDest", "oldbalanceDest", "newbalanceDest"))
    both = F.array(
        *[
            F.struct(F.col(a).alias("account"), F.lit(role).alias("role"), F.col(o).alias("opening_balance"), F.col(c).alias("closing"))
            for role, a, o, c in sides
        ]
    )
    rows = tx.select("step", "type", "amount", F.inline(both)).dropna(subset=["account", "opening_balance", "closing"])
    return rows.where(~F.col("account").startswith("M")).withColumn("closing", _cents("closing"))


def _cents(c: str) -> Column:
    return F.round(F.round(c, 2) * 100).cast("bigint")


def balance_continuity(tx: DataFrame) -> DataFrame:
    """Postings whose opening balance is none that the account can have had before them.

    A posting may continue any other one of its own step, as their order is not known, or any one of the
    account's latest step before. ``gap`` is the distance to the nearest of their closing balances.

    Closing balances are counted per account and step, and those of a step are also listed under the
    account's next step. Each opening balance then finds its neighbours among them by sorting, so no list
    of an account's postings is ever built, and the work of a busy account is split by step.
    """
    key = ["account", "step"]
    postings = _postings(tx)
    steps = postings.select(*key).distinct()
    by_step = Window.partitionBy("account").orderBy("step")
    steps = steps.withColumn("previous_step", F.lag("step").over(by_step)).withColumn("next", F.lead("step").over(by_step))
    own = postings.groupBy(*key, "closing").agg(F.count(F.lit(1)).alias("n"))
    earlier = own.join(steps.select(*key, "next"), key).where(F.col("next").isNotNull())
    balances = own.unionByName(earlier.select("account", F.col("next").alias("step"), "closing", "n"))
    balances = balances.groupBy(*key, "closing").agg(F.sum("n").alias("n"))
    sorted_ = Window.partitionBy(*key).orderBy("closing")
    # A balance that only the posting itself leaves is no candidate; its neighbours then count.
    candidate = F.struct("closing", "n", F.lag("closing").over(sorted_).alias("below"), F.lead("closing").over(sorted_).alias("above"))
    candidates = balances.select(*key, F.col("closing").alias("at"), candidate.alias("candidate"))
    openings = postings.join(steps.where("previous_step is not null").drop("next"), key)
    posting = F.struct(*[c for c in openings.columns if c not in key])
    both = openings.select(*key, _cents("opening_balance").alias("at"), posting.alias("posting")).unionByName(
        candidates, allowMissingColumns=True
    )

    def nearest(direction: Column, beyond: str) -> Column:
        """Distance to the first candidate in one direction."""
        rows = Window.partitionBy(*key).orderBy(direction, F.col("posting").isNotNull())
        found = F.last("candidate", ignorenulls=True).over(rows.rowsBetween(Window.unboundedPreceding, 0))
        itself = (found["closing"] == F.col("posting.closing")) & (found["n"] == 1)
        return F.abs(F.col("at") - F.when(itself, found[beyond]).otherwise(found["closing"]))

    gaps = both.withColumn("low", nearest(F.col("at").asc(), "below")).withColumn("high", nearest(F.col("at").desc(), "above"))
    found = gaps.where(F.col("posting").isNotNull()).withColumn("gap", F.least("low", "high") / 100).where(F.col("gap") > 0)
    shown = ["role", "type", "amount", "opening_balance", "previous_step"]
    return found.select(*key, "gap", *[F.col(f"posting.{c}").alias(c) for c in shown]).select(
        "account", "role", "step", "type", "amount", "opening_balance", "previous_step", "gap"
    )


# ------------------------------------------------------------------ stolen money


def stolen_money_trail(tx: DataFrame) -> DataFrame:
    """Accounts that stolen money may have reached: the earliest step, and the fewest hops.

    Round ``k`` extends the trails of ``k`` hops. An account takes part again only when a longer trail
    reaches it earlier than all shorter ones, and then only with payments that this newly covers, so every
    payment is followed once at most. Each round is checkpointed; only its emptiness reaches the driver.
    """
    checkpoint_root(tx.sparkSession)
    moved = tx.where((F.col("amount") > 0) & F.col("nameDest").isNotNull())
    payments = moved.select(F.col("nameOrig").alias("payer"), F.col("nameDest").alias("account"), "step").distinct()
    payments = payments.checkpoint()
    stolen = moved.where(R.is_fraud()).groupBy(F.col("nameDest").alias("account"))
    reached = stolen.agg(F.min("step").alias("first_step"), F.lit(1).alias("hops")).checkpoint()
    # Accounts whose payments from ``since`` on, and before ``until``, have not been followed yet.
    news = reached.select(F.col("account").alias("payer"), F.col("first_step").alias("since"), F.lit(None).cast("int").alias("until"))
    hops = 1
    while not news.isEmpty():
        hops += 1
        covered = (F.col("step") >= F.col("since")) & (F.col("until").isNull() | (F.col("step") < F.col("until")))
        found = payments.join(news, "payer").where(covered).groupBy("account").agg(F.min("step").alias("found"))
        earlier = F.col("found") < F.coalesce("first_step", F.col("found") + 1)
        both = reached.join(found, "account", "full").select(
            "account",
            F.least("first_step", "found").alias("first_step"),
            F.coalesce("hops", F.lit(hops)).alias("hops"),
            F.when(earlier, F.col("found")).alias("since"),
            F.when(earlier, F.col("first_step")).alias("until"),
        )
        both = both.checkpoint()
        reached = both.select("account", "first_step", "hops")
        news = both.where(F.col("since").isNotNull()).select(F.col("account").alias("payer"), "since", "until")
    return reached


# ------------------------------------------------------------------ runners


def run_account_bursts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bursts of activity in the log under ``base_dir``."""
    return account_bursts(load_transactions(spark, base_dir))


def run_amount_digit_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """First digits of the amounts in the log under ``base_dir``."""
    return amount_digit_test(load_transactions(spark, base_dir))


def run_balance_continuity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Broken balance histories in the log under ``base_dir``."""
    return balance_continuity(load_transactions(spark, base_dir))


def run_stolen_money_trail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts that stolen money in the log under ``base_dir`` may have reached."""
    return stolen_money_trail(load_transactions(spark, base_dir))
