"""A fraud classifier trained on the labelled log and applied to later transactions.

Training uses rows up to a cut-off step; scoring uses the rest. Features come only from a
row's own columns (never its labels): the type, the amounts and balances on a log scale, and
how far each side's balance change is from the amount, which captures the account takeover
pattern of a transfer that drains the sender. The model is a gradient-boosted tree ensemble
from Spark ML, trained distributed over the partitions of the training rows.
"""

from __future__ import annotations

import logging
import os
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faresight.schemas import TRANSACTION_COLUMNS
from faresight.sources.storage import work_dir
from faresight.sources.transactions import load_transactions

log = logging.getLogger(__name__)

TRAIN_UNTIL_STEP = 600

FEATURES = (
    "is_transfer",
    "is_cash_out",
    "is_payment",
    "is_cash_in",
    "log_amount",
    "log_old_orig",
    "log_new_orig",
    "log_old_dest",
    "log_new_dest",
    "orig_gap",
    "dest_gap",
    "drains_sender",
    "sender_emptied",
    "dest_is_merchant",
)


def _log1p(c: str) -> Column:
    return F.log1p(F.greatest(F.coalesce(F.col(c), F.lit(0.0)), F.lit(0.0)))


def with_features(tx: DataFrame) -> DataFrame:
    """Adds the model's feature columns, computed from a row's own non-label columns."""
    amount = F.coalesce(F.col("amount"), F.lit(0.0))
    old_o = F.coalesce(F.col("oldbalanceOrg"), F.lit(0.0))
    new_o = F.coalesce(F.col("newbalanceOrig"), F.lit(0.0))
    old_d = F.coalesce(F.col("oldbalanceDest"), F.lit(0.0))
    new_d = F.coalesce(F.col("newbalanceDest"), F.lit(0.0))

    def signed_log(x: Column) -> Column:
        return F.signum(x) * F.log1p(F.abs(x))

    return tx.withColumns(
        {
            "is_transfer": (F.col("type") == "TRANSFER").cast("double"),
            "is_cash_out": F.col("type").isin("CASH_OUT", "CASH-OUT").cast("double"),
            "is_payment": (F.col("type") == "PAYMENT").cast("double"),
            "is_cash_in": F.col("type").isin("CASH_IN", "CASH-IN").cast("double"),
            "log_amount": _log1p("amount"),
            "log_old_orig": _log1p("oldbalanceOrg"),
            "log_new_orig": _log1p("newbalanceOrig"),
            "log_old_dest": _log1p("oldbalanceDest"),
            "log_new_dest": _log1p("newbalanceDest"),
            "orig_gap": signed_log(old_o - new_o - amount),
            "dest_gap": signed_log(new_d - old_d - amount),
            "drains_sender": ((F.abs(old_o - amount) < 0.01) & (old_o > 0)).cast("double"),
            "sender_emptied": ((new_o == 0) & (old_o > 0)).cast("double"),
            "dest_is_merchant": F.coalesce(F.col("nameDest").startswith("M"), F.lit(False)).cast("double"),
        }
    )


@dataclass
class FraudModelResult:
    scored: DataFrame
    auc: float | None
    model_path: str


def train_fraud_classifier(train: DataFrame, seed: int = 7) -> PipelineModel:
    """Fit the feature pipeline and a gradient-boosted tree classifier on labelled rows."""
    labelled = with_features(train).where(F.col("isFraud").isNotNull()).withColumn(
        "label", (F.col("isFraud").cast("int") == 1).cast("double")
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
            GBTClassifier(featuresCol="features", labelCol="label", maxIter=10, maxDepth=4, seed=seed),
        ]
    )
    return pipeline.fit(labelled)


def score_transactions(model: PipelineModel, tx: DataFrame) -> DataFrame:
    """The 11 columns of each row plus ``fraud_score``, the model's fraud probability."""
    scored = model.transform(with_features(tx))
    return scored.select(*TRANSACTION_COLUMNS, vector_to_array("probability")[1].alias("fraud_score"))


def area_under_roc(scored: DataFrame) -> float | None:
    """Area under the ROC curve of ``fraud_score`` against the label; None without both classes."""
    labelled = scored.where(F.col("isFraud").isNotNull()).select(
        F.col("fraud_score").alias("rawPrediction"), (F.col("isFraud").cast("int") == 1).cast("double").alias("label")
    )
    classes = labelled.agg(F.countDistinct("label")).first()[0]
    if classes < 2:
        return None
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(labelled)


def fraud_classifier(tx: DataFrame, model_path: str, train_until_step: int = TRAIN_UNTIL_STEP) -> FraudModelResult:
    """Train on rows up to ``train_until_step``, save the model, score the later rows.

    The area under the ROC curve on the scored rows is logged and saved beside the model.
    """
    train = tx.where(F.col("step") <= train_until_step)
    later = tx.where(F.col("step") > train_until_step)
    model = train_fraud_classifier(train)
    model.write().overwrite().save(model_path)
    scored = score_transactions(PipelineModel.load(model_path), later)
    auc = area_under_roc(scored)
    log.info("fraud classifier: area under ROC on scored rows = %s", auc)
    tx.sparkSession.createDataFrame([(auc,)], "area_under_roc double").write.mode("overwrite").json(
        os.path.join(model_path, "evaluation")
    )
    return FraudModelResult(scored, auc, model_path)


def run_fraud_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train on the log under ``base_dir``, save the model under the checkpoint folder, score later rows."""
    path = os.path.join(work_dir(spark, "fraud_classifier"), "model")
    return fraud_classifier(load_transactions(spark, base_dir), path).scored
