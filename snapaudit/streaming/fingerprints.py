"""The snapshot catalog maintained while rows stream in, in any order and any batches.

Row count, size and digest are sums, so a streaming aggregation keeps
them exactly; Spark's state store checkpoints the running sums. Each
micro-batch emits the dates it updated and replaces those dates' rows in
the catalog table, which makes a replayed batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapaudit.functions.rows import canonical_row, row_hash
from snapaudit.operators.catalog import row_text_columns
from snapaudit.spec import DISCLOSURE_SPEC, SnapshotSpec


def fingerprint_stream(spark: SparkSession, rows_path: str, schema, catalog_path: str, checkpoint: str,
                       max_files_per_trigger: int | None = None, spec: SnapshotSpec = DISCLOSURE_SPEC) -> None:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    rows = reader.parquet(rows_path)
    text = canonical_row(row_text_columns(rows.columns, spec))
    sums = rows.select(spec.date, text.alias("t")).groupBy(spec.date).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.octet_length("t").cast("bigint")).alias("size"),
        F.sum(row_hash(F.col("t")).cast("decimal(38,0)")).alias("digest"))

    def replace_dates(batch: DataFrame, _epoch: int) -> None:
        out = batch.select(spec.date, "n_rows", "size", F.col("digest").cast("decimal(38,0)").alias("digest"))
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(spec.date).parquet(catalog_path))

    query = (sums.writeStream.outputMode("update").foreachBatch(replace_dates)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_catalog(spark: SparkSession, catalog_path: str, spec: SnapshotSpec = DISCLOSURE_SPEC) -> DataFrame:
    return spark.read.parquet(catalog_path).select(spec.date, "n_rows", "size", "digest")
