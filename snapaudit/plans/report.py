"""A readable report of one diff, as ordered lines.

The report is a DataFrame of (section, key, seq, line): the inputs, the
files whose row counts changed, new and dropped disclosures, and for each
affected well its row tallies and sample old and new values. Every part
is computed by the diff's own operators; ordering by (section, key, seq, line)
gives the text, which ``write_report`` stores as ordered text parts per run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapaudit.operators.keys import file_count_drift
from snapaudit.operators import pairs as P
from snapaudit.plans import diff_jobs
from snapaudit.plans.tables import SNAPSHOTS, table
from snapaudit.spec import DISCLOSURE_SPEC as S

SECTIONS = ["1 inputs", "2 file counts", "3 new disclosures", "4 dropped disclosures", "5 wells"]


def _lines(df: DataFrame, section: str, key, seq, line) -> DataFrame:
    return df.select(F.lit(section).alias("section"), key.cast("string").alias("key"),
                     seq.cast("string").alias("seq"), line.alias("line"))


def audit_report(spark: SparkSession, root: str, old_date=None, new_date=None) -> DataFrame:
    old_date, new_date, label = diff_jobs._resolve(spark, root, old_date, new_date, None)
    d, _ = diff_jobs.pair_diff(spark, root, old_date, new_date, label)
    head = spark.createDataFrame(
        [("older (left)", f"older snapshot: {old_date.isoformat()}"),
         ("newer (right)", f"newer snapshot: {new_date.isoformat()}"),
         ("run label", f"run label: {label}")], "key string, line string")
    inputs = _lines(head, SECTIONS[0], F.col("key"), F.lit(""), F.col("line"))
    tagged = P.tag_pair(table(spark, root, SNAPSHOTS), old_date, new_date, S, keep=[S.lineage], complete_keys=False)
    drift = file_count_drift(tagged, S)
    files = _lines(drift, SECTIONS[1], F.col(S.lineage), F.lit(""),
                   F.format_string("%s: %s -> %s", F.col(S.lineage),
                                   F.coalesce(F.col("old_count").cast("string"), F.lit("none")),
                                   F.col("new_count").cast("string")))
    side = d.disclosure_presence()
    new = _lines(side.where(F.col("side") == "new_only"), SECTIONS[2], F.col(S.well), F.col(S.upload),
                 F.format_string("%s :: %s", S.well, S.upload))
    gone = _lines(side.where(F.col("side") == "old_only"), SECTIONS[3], F.col(S.well), F.col(S.upload),
                  F.format_string("%s :: %s", S.well, S.upload))
    tally = d.well_row_tally()
    tallies = _lines(tally, SECTIONS[4], F.col(S.well), F.lit("0"),
                     F.format_string("%s: shared %d, old only %d, new only %d", S.well, "n_shared", "n_old_only",
                                     "n_new_only"))
    sample = d.header_diff_sample()
    values = _lines(sample, SECTIONS[4], F.col(S.well),
                    F.concat_ws("|", F.lit("1"), S.upload, "field", F.coalesce(S.line, F.lit("")),
                                F.coalesce("old_value", F.lit("")), F.coalesce("new_value", F.lit(""))),
                    F.format_string("  %s :: %s [%s] %s: %s -> %s", S.well, S.upload, "side", "field",
                                    F.coalesce("old_value", F.lit("(none)")), F.coalesce("new_value", F.lit("(none)"))))
    return inputs.unionByName(files).unionByName(new).unionByName(gone).unionByName(tallies).unionByName(values)


def write_report(report: DataFrame, path: str) -> None:
    """Store the report as ordered text: the part files, read in name order, give the lines in order.

    The global sort range-partitions the lines, so a large report is
    written by many tasks rather than funnelled through one.
    """
    report.orderBy("section", "key", "seq", "line").select("line").write.mode("overwrite").text(path)
