"""From raw documents to packed token windows.

Quality rules and a trained classifier drop poor documents, one document of
each near-duplicate group stays, passages that still repeat are cut out, and
what remains is tokenised and packed. Each stage is written as Parquet in the
shared folder and read back by the next, so a lost executor costs no more
than the stage that it worked on.

Stages carry every column of their input. Columns have neutral names inside
a stage, so no column can clash with one that an operator adds.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapaudit.llm import packing, passage_dedup, quality_classifier, quality_rules, text_dedup
from snapaudit.llm.pieces import tokenizer_path
from snapaudit.session import stage

#: Documents that travel to a Python worker at a time. Both sides hold them whole, and texts can be long.
BATCH_ROWS = 2000


BATCH_SETTING = "spark.sql.execution.arrow.maxRecordsPerBatch"


def _short_batches(spark: SparkSession) -> None:
    """Lower the session's batch size to BATCH_ROWS; a smaller one stays."""
    if not 0 < int(spark.conf.get(BATCH_SETTING)) <= BATCH_ROWS:
        spark.conf.set(BATCH_SETTING, BATCH_ROWS)


def _neutral(docs: DataFrame) -> tuple[DataFrame, str, str]:
    """``docs`` with numbered column names, and the names that stand for doc_id and text."""
    names = [f"c{i}" for i in range(len(docs.columns))]
    return docs.toDF(*names), names[docs.columns.index("doc_id")], names[docs.columns.index("text")]


def drop_repetitive(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the repetition rules."""
    _short_batches(spark)
    plain, doc, text = _neutral(docs)
    kept = quality_rules.measure(plain, doc, text, keep=tuple(plain.columns)).where("__kept")
    return kept.select(plain.columns).toDF(*docs.columns)


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones among them, finds good."""
    _short_batches(spark)
    model = quality_classifier.fit_on_labels(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    plain, _, text = _neutral(docs)
    kept = quality_classifier.score(plain, model, text).where(F.col("score") >= quality_classifier.KEEP_SCORE)
    return kept.select(plain.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    _short_batches(spark)
    plain, doc, text = _neutral(docs)
    return text_dedup.one_of_each(plain, doc, text).select(plain.columns).toDF(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that they share with others; n_chars follows the text."""
    _short_batches(spark)
    plain, doc, text = _neutral(docs)
    kept = passage_dedup.remove_repeats(plain, doc, text, as_text=True)
    cut = kept.withColumnRenamed("kept", text).select(plain.columns).toDF(*docs.columns)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else cut


def pack_windows(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in windows of fixed length, one row per piece."""
    _short_batches(spark)
    return packing.pack(docs, tokenizer_path())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", drop_repetitive),
    ("quality classifier", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_windows),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents of ``sf_dir`` through all stages; the session's batch size is afterwards what it was before."""
    docs, batch = spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.conf.get(BATCH_SETTING)
    try:
        for name, apply in STAGES:
            docs = stage(spark, apply(spark, docs, sf_dir), name.replace(" ", "-"))
    finally:
        spark.conf.set(BATCH_SETTING, batch)
    return docs
