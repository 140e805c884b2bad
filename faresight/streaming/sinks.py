"""Sinks for streaming results, exactly once across restarts.

* Appends of row-level output use Spark's file sink: files of a micro-batch become visible
  through the sink's metadata log only once the batch commits, and a replayed batch is
  written again under the same batch id, never twice.
* Aggregations in complete mode write each result as a snapshot folder named by its batch id;
  a replay overwrites that folder. Readers take the newest finished snapshot.
* Aggregations in update mode write the changed rows of each batch into a folder named by its
  batch id (overwritten on replay); readers take each key's row from the newest batch.
* A batch counts as finished once it is recorded in the ``_epochs`` log beside the folders,
  which happens after its rows are written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

EPOCH = "batch_id"


def run_until_done(query: StreamingQuery) -> None:
    """Wait for a query started with the available-now trigger to finish."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err


def append_files(
    stream: DataFrame, output_path: str, checkpoint_path: str, partition_by: list[str] | None = None
) -> StreamingQuery:
    """Append every row of ``stream`` to a Parquet table, processing what is available now."""
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start(output_path)


def _epochs_path(output_path: str) -> str:
    return os.path.join(output_path, "_epochs")


def _write_epoch(output_path: str):
    """Write one batch's rows, then record the batch as finished.

    The record is appended only after the rows are fully written, so readers that go by the
    record never see a batch whose write was cut short; a replayed batch rewrites its folder and
    records itself again, which readers take as the same batch.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(output_path, f"{EPOCH}={batch_id}"))
        spark = batch.sparkSession
        spark.createDataFrame([(batch_id,)], f"{EPOCH} long").write.mode("append").parquet(_epochs_path(output_path))

    return write


def snapshot_files(stream: DataFrame, output_path: str, checkpoint_path: str) -> StreamingQuery:
    """Write the full result of a complete-mode aggregation after every batch."""
    return (
        stream.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(_write_epoch(output_path))
        .trigger(availableNow=True)
        .start()
    )


def changelog_files(stream: DataFrame, output_path: str, checkpoint_path: str) -> StreamingQuery:
    """Write the rows an update-mode aggregation changed in each batch."""
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(_write_epoch(output_path))
        .trigger(availableNow=True)
        .start()
    )


def _newest_finished(spark: SparkSession, output_path: str) -> int:
    return spark.read.parquet(_epochs_path(output_path)).agg(F.max(EPOCH)).first()[0]


def read_latest_snapshot(spark: SparkSession, output_path: str) -> DataFrame:
    """The newest finished snapshot written by ``snapshot_files``."""
    newest = _newest_finished(spark, output_path)
    return spark.read.parquet(output_path).where(F.col(EPOCH) == newest).drop(EPOCH)


def read_changelog(spark: SparkSession, output_path: str, keys: list[str]) -> DataFrame:
    """Each key's row from the newest finished batch that changed it, from ``changelog_files``.

    Batches run one after another, so every batch up to the newest finished one is complete.
    """
    newest = _newest_finished(spark, output_path)
    df = spark.read.parquet(output_path).where(F.col(EPOCH) <= newest)
    w = Window.partitionBy(*keys).orderBy(F.desc(EPOCH))
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", EPOCH)


def compact_changelog(spark: SparkSession, output_path: str, keys: list[str], target_path: str) -> DataFrame:
    """Write each key's newest finished row of a change log to ``target_path`` and return it.

    The compacted table holds one row per key, so consumers read it instead of every batch
    folder; the change log itself is left as it is.
    """
    latest = read_changelog(spark, output_path, keys)
    latest.write.mode("overwrite").parquet(target_path)
    return spark.read.parquet(target_path)
