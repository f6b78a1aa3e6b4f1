"""Gating bulk downloads as their log entries arrive.

Each entry is judged once, on arrival, against the latest accepted entry
that arrived before it; later entries never revise earlier decisions.
The decisions table is the state: it keeps every judged entry with its
size and digest, so the latest accepted one seeds the next batch's fold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapaudit.functions.labels import is_archive_day, utc_day
from snapaudit.operators.catalog import ACCEPTED, REJECTED, sequential_gate
from snapaudit.session import read_or_empty

DOWNLOAD_SCHEMA = ("download_id bigint, downloaded_at timestamp, archive_name string, n_bytes bigint, "
                   "sha256 string, http_status int")
DECISION_SCHEMA = ("download_id bigint, status string, previous bigint, archived boolean, n_bytes bigint, "
                   "sha256 string")


def judge_batch(spark: SparkSession, batch: DataFrame, decisions_path: str) -> DataFrame:
    """Decisions for the entries of one batch that were never judged before."""
    entries = batch.dropDuplicates(["download_id"])
    judged = read_or_empty(spark, decisions_path, DECISION_SCHEMA)
    entries = entries.join(judged.select("download_id"), "download_id", "left_anti")
    prior = (judged.where(F.col("status") == ACCEPTED).orderBy(F.col("download_id").desc()).limit(1)
             .select("download_id", "n_bytes", "sha256", F.lit(None).cast("timestamp").alias("downloaded_at"),
                     F.lit(0).alias("_seq")))
    fresh = entries.select("download_id", "n_bytes", "sha256", "downloaded_at", F.lit(1).alias("_seq"))
    seq = prior.unionByName(fresh)
    gated = sequential_gate(seq, ["_seq", "download_id"], "download_id", "n_bytes", "sha256")
    out = gated.join(fresh, "download_id")
    archived = (F.col("status") != REJECTED) & is_archive_day(utc_day(F.col("downloaded_at")))
    return out.select("download_id", "status", "previous", archived.alias("archived"), "n_bytes", "sha256")


def download_gate_stream(spark: SparkSession, entries_path: str, decisions_path: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> None:
    reader = spark.readStream.schema(DOWNLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def each_batch(batch: DataFrame, _epoch: int) -> None:
        decided = judge_batch(spark, batch, decisions_path).checkpoint()
        decided.write.mode("append").parquet(decisions_path)

    query = (reader.parquet(entries_path).writeStream.foreachBatch(each_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_decisions(spark: SparkSession, decisions_path: str) -> DataFrame:
    return spark.read.parquet(decisions_path).select("download_id", "status", "previous", "archived")
