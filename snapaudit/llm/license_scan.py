"""Licences found by the digest of their canonical text.

Known licences and notices, and the texts to scan, are brought to one form:
lower case, without copyright notices, with one spelling for equivalent words,
and with a single space for everything that is no letter or digit. Equal
digests then mean equal texts. A document is looked up as a whole and line by
line, since a notice is usually one line of a longer text.

Every step is a Spark expression or join. The table of known licences ships
with this module, so its size is fixed. Null and empty texts match nothing.
Rows that share an id share what is found in any of them.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Spellings that count as one, as (pattern, spelling used here).
SPELLINGS = [
    ("licence", "license"),
    ("sub[- ]license", "sublicense"),
    ("acknowledgement", "acknowledgment"),
    ("non[- ]?commercial", "noncommercial"),
    ("non[- ]?infringement", "noninfringement"),
    ("favour", "favor"),
    ("organisation", "organization"),
    ("share[- ]?alike", "sharealike"),
    ("https", "http"),
]
#: A line that is a copyright notice by itself: with a sign, a year or a placeholder. Other lines may begin so by the way a sentence is wrapped.
NOTICE = r"^[^\p{L}\p{N}]*(?:copyright[\s:,]*(?:(?:\(c\)|©)(?!\s*_)|\d{4}\b|[<\[{])|©|\(c\)\s*(?:copyright\b|\d{4}\b|[<\[{]))"
#: A line that is one if it opens a paragraph or follows another notice, and does not go on like a term or its definition.
COPYRIGHT = (r"^[^\p{L}\p{N}]*(?:copyright\b(?!\W*(?:holder|owner|notice|licen[cs]e|law|and\b|or\b|also\b|means\b))"
             r"|all rights reserved[^\p{L}\p{N}]*$)")
END = "END OF TERMS AND CONDITIONS"
FIRST_WORDS = r"[\p{L}\p{N}]+(?:[^\p{L}\p{N}]+[\p{L}\p{N}]+)?"


def _plain(text: Column) -> Column:
    """Lower-case text in one spelling, with a single space for all that is no letter or digit."""
    text = F.trim(F.regexp_replace(text, F.lit(r"[^\p{L}\p{N}]+"), F.lit(" ")))
    for pattern, spelling in SPELLINGS:
        text = F.regexp_replace(text, F.lit(pattern), F.lit(spelling))
    return text


def canonical(text: Column) -> Column:
    """The form in which licence texts are compared."""
    lines = F.split(F.lower(text), "\n")
    opens = lambda before: ~before.rlike(r"[\p{L}\p{N}_]") | before.rlike(f"{NOTICE}|{COPYRIGHT}")
    notice = lambda line, before: line.rlike(NOTICE) | (line.rlike(COPYRIGHT) & opens(before))
    # Nulls are left out when the lines are joined.
    kept = F.zip_with(lines, F.concat(F.array(F.lit("")), lines), lambda line, before: F.when(~notice(line, before), line))
    return _plain(F.array_join(kept, " "))


def first_word(line: Column) -> Column:
    """First canonical word of a line, read from its first two words."""
    return F.substring_index(_plain(F.lower(F.regexp_extract(line, FIRST_WORDS, 0))), " ", 1)


def known_licenses(spark: SparkSession) -> DataFrame:
    """(canonical text, license) of the licences and notices that ship with this module."""
    folder = Path(__file__).with_name("license_texts")
    # A file's name is the licence, and after "_" the variant of its text.
    rows = [(p.stem.split("_")[0], p.read_text("utf-8").strip()) for p in sorted(folder.glob("*.txt"))]
    # A licence is often given without its title line, or without the advice on its use that follows the terms.
    rows += [(name, text.split("\n", 1)[1]) for name, text in rows]
    rows += [(name, text[:text.index(END) + len(END)]) for name, text in rows if END in text]
    rows += [tuple(line.split("\t")) for line in (folder / "notices.tsv").read_text("utf-8").splitlines()]
    texts = spark.createDataFrame(rows, "license string, text string")
    return texts.select(canonical(F.col("text")).alias("text"), "license").distinct()


def scan(docs: DataFrame, licenses: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: (id, licence that the whole text is, licences named by its lines, number of such lines)."""
    # Only parts that begin like a known text are brought to canonical form.
    starts = [r[0] for r in licenses.select(F.substring_index("text", " ", 1)).distinct().collect()]
    known = licenses.select(F.sha2("text", 256).alias("digest"), "license")
    begins = lambda line: first_word(line).isin(starts)
    text, lines = F.col(text_column), F.split(text_column, "\n")
    opening = F.get(F.filter(lines, lambda line: line.rlike(r"[\p{L}\p{N}]") & ~F.lower(line).rlike(f"{NOTICE}|{COPYRIGHT}")), F.lit(0))
    whole = F.when(begins(opening), F.array(F.struct(F.lit(True).alias("whole"), text.alias("part")))).otherwise(F.array())
    single = F.transform(F.filter(lines, begins), lambda line: F.struct(F.lit(False).alias("whole"), line.alias("part")))
    parts = docs.select(F.col(id_column).alias("id"), F.explode(F.concat(whole, single)).alias("p"))
    parts = parts.select("id", "p.whole", F.sha2(canonical(F.col("p.part")), 256).alias("digest"))
    found = parts.join(F.broadcast(known), "digest").groupBy("id").agg(
        F.min(F.when(F.col("whole"), F.col("license"))).alias("whole_text"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("license")))).alias("notices"),
        F.count_if(~F.col("whole")).alias("n_notice_lines"))
    ids = docs.select(F.col(id_column).alias("id"))
    return ids.join(found, ids["id"].eqNullSafe(found["id"]), "left").select(
        ids["id"].alias(id_column), "whole_text", F.coalesce("notices", F.array().cast("array<string>")).alias("notices"),
        F.coalesce("n_notice_lines", F.lit(0)).cast("long").alias("n_notice_lines"))


def licensed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences found in every document."""
    return scan(spark.read.parquet(f"{sf_dir}/documents.parquet"), known_licenses(spark))
