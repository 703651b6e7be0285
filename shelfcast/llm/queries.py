"""The operators applied to whole tables; each takes the session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import (byte_merges, embedding_dedup, fill_middle, jaccard_join, line_dedup, merge_dropout, packing,
                           quality_rules, secret_scan, spelling_variants, substring_dedup, token_planes, warc_bundles)
from shelfcast.llm.tokens import vocabulary_path

VOCABULARY = "word_bpe_49k.json"
END_ID = 2
PIECES = "piece_bpe_32k.model"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def quality_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Length, symbol, stop-word and line counts of every document, and whether it is kept."""
    judged = quality_rules.judge(_documents(spark, sf_dir).select("doc_id", "text", "lang"))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", "n_stop_words", "n_lines")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    pieces = packing.pack(_documents(spark, sf_dir), vocabulary_path(VOCABULARY), END_ID)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of all documents written as byte planes in order of id, and read back from the files."""
    files = token_planes.write(_documents(spark, sf_dir), vocabulary_path(VOCABULARY), END_ID)
    return token_planes.read(files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def embedding_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number of near-duplicates and the group of every vector, and the one vector kept of each group."""
    return embedding_dedup.link_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))


def unrepeated_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the passages that earlier documents hold."""
    cut = substring_dedup.remove_repeats(_documents(spark, sf_dir))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class, number of links and group of every document by similarity of its five-word n-grams."""
    return jaccard_join.join_similar(_documents(spark, sf_dir)).drop("group", "text_key")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All pages written as WARC records to seekable bundles, and read back from them."""
    index = warc_bundles.write(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return warc_bundles.read(index).drop("payload")


def unrepeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the runs of lines that stand earlier in the corpus."""
    cut = line_dedup.cut_repeats(_documents(spark, sf_dir).select("doc_id", "text"))
    return cut.select("row.doc_id", "n_lines", "n_removed", "kept_text")


def found_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Credentials in every document: counts by pattern, and all spans with those that match a learned format."""
    found = secret_scan.scan(_documents(spark, sf_dir).select("doc_id", "text"))
    base = F.filter("spans", lambda span: span["kind"] != secret_scan.FORMAT)
    listed = lambda spans: F.array_join(F.transform(spans, lambda span: F.concat_ws(
        ":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("row.doc_id", *map(count, secret_scan.PATTERNS), F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"), count(secret_scan.FORMAT))


def varied_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document in SentencePiece pieces with merge-dropout, and a digest of what they decode to."""
    coded = merge_dropout.encode_texts(_documents(spark, sf_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text")),
                                       vocabulary_path(PIECES))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"),
                        F.sha2("decoded", 256).alias("decoded_sha256"), F.length("decoded").cast("long").alias("n_chars"))


def byte_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document in byte-level BPE ids, and digests of the ids and of what they decode to."""
    coded = byte_merges.encode_texts(_documents(spark, sf_dir), vocabulary_path(BYTE_RANKS))
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def rearranged_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of the example and of the text it leads back to."""
    return fill_middle.transform(_documents(spark, sf_dir)).drop("output")


def word_forms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Frequent words of all documents, each with the usual spelling that it is a variant of."""
    return spelling_variants.group_variants(_documents(spark, sf_dir))
