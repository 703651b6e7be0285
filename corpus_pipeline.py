"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the source tables.  All but the last return the documents'
own columns.  ``run`` writes every stage's result as Parquet to the cluster's
shared folder and goes on from the written table, so a lost executor costs no
more than the running stage.

A stage that changes a text also brings ``n_chars`` up to date where the
documents have that column.  Documents that lose all their lines go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import jaccard_join, line_dedup, packing, quality_rules, secret_scan
from shelfcast.llm.queries import END_ID, VOCABULARY
from shelfcast.llm.staging import written
from shelfcast.llm.tokens import vocabulary_path


def _with_text(rows: DataFrame, text: Column) -> DataFrame:
    """The documents in struct ``row`` with another text."""
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    return rows.select(*[changed.get(name, F.col(f"row.`{name}`")).alias(name) for name in rows.schema["row"].dataType.names])


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good(docs)


def unrepeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the runs of lines that stand earlier in the corpus."""
    cut = line_dedup.cut_repeats(docs).filter("n_removed = 0 or n_removed < n_lines")
    return _with_text(cut, F.col("kept_text"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return jaccard_join.keep_one(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their credentials replaced."""
    return _with_text(secret_scan.scan(docs), F.col("redacted"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of the documents in sequences of fixed length."""
    return packing.pack(docs, vocabulary_path(VOCABULARY), END_ID)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", unrepeated_lines),
    ("n-gram Jaccard join", one_of_each_group),
    ("secret scans", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
