"""Removal of repeated runs of lines, by a suffix order that is built through prefix doubling.

All lines that are not blank are numbered through the corpus, in order of
document.  The rank of a position for n lines is the first position from which
the same n lines stand; equal ranks are an interval of the corpus's suffix
array whose common prefix has at least n lines.  The rank for twice as many
lines follows from the ranks of a position and of the one n lines on.  Only
positions that share their rank go on, so the table shrinks with every doubling
and the work ends with the longest repeated run.  The first position of every
interval stays, and the lines of every later one are deleted.

A run counts from ``MIN_WORDS`` words on, be it a single line, or from
``MIN_LINES`` lines on.  So a lone bracket stays, while repeated boilerplate
and passages go.

A text that equals an earlier document's is one run from end to end.  Such
copies are settled first and never numbered, so neither large groups of copies
nor long texts with a copy add to the doubling.

All of it is built from column expressions, aggregates and joins.  Intervals
are counted before the shuffle, so a run that fills a third of the corpus
arrives as a few rows, and the join back to its copies can be split.

Defined cases: blank lines neither count nor go; a null text stays null; rows
that repeat an id and its text are one document and all stay alike; a copy
that overlaps its own first occurrence stays; rows without an id come last, so
that a document with an id keeps its lines; a very long text only adds
positions; an empty table gives no rows; other columns of the input are carried
along.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.llm.staging import settled, written

MIN_WORDS = 5
MIN_LINES = 3
WORD = r"[^\x20\x09-\x0D]"
BLANKS = r"[\x20\x09-\x0D]+"
DOCUMENT = ["doc", "text_key"]
#: What every position keeps: its number in the corpus and in its document, the lines from it on, and when a run counts.
POSITION = ["position", "at", "left", "enough"]


def split_texts(texts: DataFrame) -> DataFrame:
    """The lines of ``texts`` (``doc``, ``text_key``, ``body``) that are not blank, as digests with their numbers of words.

    ``copied`` tells whether an earlier document has the same text.
    """
    lines = F.filter(F.split("body", "\n"), lambda line: line.rlike(WORD))
    split = written(texts.select(*DOCUMENT, F.unhex(F.md5(F.col("body").cast("binary"))).alias("whole"), F.transform(lines, lambda line: F.struct(
        F.unhex(F.md5(line.cast("binary"))).alias("line"), F.size(F.array_remove(F.split(line, BLANKS), "")).alias("words"))).alias("lines")), "texts")
    place = F.struct(F.col("doc").isNull().alias("unnamed"), *DOCUMENT)
    groups = written(split.groupBy("whole").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                     .filter("first < last").drop("last"), "copied-texts")
    return split.join(groups, "whole", "left").select(*DOCUMENT, "lines", F.coalesce(F.col("first") < place, F.lit(False)).alias("copied"))


def line_positions(split: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Every line of the documents in ``split``, as a digest ``line`` with its position.

    ``enough`` is the number of lines from which on a run that begins here counts.
    """
    order = [F.col("doc").asc_nulls_last(), F.col("text_key")]
    single = split.repartitionByRange(*order).dropDuplicates(DOCUMENT).sortWithinPartitions(*order)
    each = single.select(*DOCUMENT, F.col("lines.words").alias("words"), F.size("lines").alias("count"),
                         F.posexplode("lines").alias("at", "one"))
    enough = F.lit(min_lines)
    for width in range(min_lines - 1, 0, -1):
        words = F.aggregate(F.slice("words", F.col("at") + 1, width), F.lit(0), lambda total, more: total + more)
        enough = F.when((F.col("one.words") if width == 1 else words) >= min_words, width).otherwise(enough)
    return each.select(*DOCUMENT, F.monotonically_increasing_id().alias("position"), "at", (F.col("count") - F.col("at")).alias("left"),
                       enough.alias("enough"), "one.line")


def _ranked(runs: DataFrame, *content: str) -> DataFrame:
    """The positions of ``runs`` that share their ``content`` with others, and the ``rank`` of each."""
    # Written tables on both sides of a join let Spark split the rows of a frequent run over tasks.
    intervals = written(runs.groupBy(*content).agg(F.min("position").alias("rank"), F.max("position").alias("last"))
                        .filter("rank < last").drop("last"), "intervals")
    return written(runs.join(intervals, list(content)).select(*POSITION, "rank"), "ranks")


def suffix_intervals(positions: DataFrame, min_lines: int = MIN_LINES) -> dict[int, DataFrame]:
    """Ranks of all positions in intervals of two or more, by the number of lines that these have in common.

    The numbers are 1, 2, and so on to ``min_lines``, and from there on doubled until no run repeats.
    """
    width, ranks = 1, {1: _ranked(positions, "line")}
    while not ranks[width].isEmpty():
        more = 1 if width < min_lines else width
        behind = ranks[more].select((F.col("position") - width).alias("position"), F.col("rank").alias("next"))
        runs = ranks[width].filter(F.col("left") > width).withColumnRenamed("rank", "head").join(behind, "position")
        ranks[width + more] = _ranked(runs, "head", "next")
        width += more
    return ranks


def repeated_lines(intervals: dict[int, DataFrame]) -> DataFrame:
    """The ascending numbers ``removed`` of the lines in a later copy of a run, by the ``position`` where their document begins."""
    later = reduce(DataFrame.union, [
        ranks.filter((F.col("position") >= F.col("rank") + width) & (F.col("enough") <= width))
        .select((F.col("position") - F.col("at")).alias("position"), "at", (F.col("at") + width).alias("end"))
        for width, ranks in intervals.items()])
    before = Window.partitionBy("position").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    # Each run adds only the lines behind all earlier runs, so no line comes twice.
    fresh = later.withColumn("start", F.greatest("at", F.max("end").over(before))).filter("start < end")
    return fresh.select("position", F.explode(F.sequence("start", F.col("end") - 1)).alias("line")).groupBy("position").agg(
        F.sort_array(F.collect_list("line")).alias("removed"))


def lines_to_remove(texts: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """The ascending numbers ``removed`` of the lines that go, for each document of ``texts`` that loses any."""
    split = split_texts(texts)
    words = F.aggregate("lines.words", F.lit(0), lambda total, more: total + more)
    copies = split.filter(F.col("copied") & (F.size("lines") > 0) & ((F.size("lines") >= min_lines) | (words >= min_words)))
    positions = written(line_positions(split.filter(~F.col("copied")).drop("copied"), min_lines, min_words), "lines")
    removed = repeated_lines(suffix_intervals(positions, min_lines))
    return positions.filter("at = 0").join(removed, "position").select(*DOCUMENT, "removed").union(
        copies.dropDuplicates(DOCUMENT).select(*DOCUMENT, F.sequence(F.lit(0), F.size("lines") - 1)))


def cut_repeats(docs: DataFrame, min_lines: int = MIN_LINES, doc_id: str = "doc_id", text: str = "text",
                min_words: int = MIN_WORDS) -> DataFrame:
    """The input as struct ``row`` with ``n_lines``, ``n_removed`` and ``kept_text``."""
    body = F.col(f"row.`{text}`")
    keyed = docs.select(F.struct("*").alias("row")).select(
        "row", F.col(f"row.`{doc_id}`").cast("long").alias("doc"), F.xxhash64(body).alias("text_key"))
    texts = keyed.filter(body.isNotNull()).select(*DOCUMENT, body.alias("body"))
    removed = settled(docs.sparkSession, lambda: lines_to_remove(texts, min_lines, min_words), "repeated-lines").withColumnsRenamed(
        {"doc": "removed_doc", "text_key": "removed_key"})
    joined = keyed.join(removed, F.col("doc").eqNullSafe(F.col("removed_doc"))
                        & (F.col("text_key") == F.col("removed_key")), "left").select("row", "removed")
    # From numbers among the lines that are not blank to numbers among all.
    places = F.filter(F.transform("split", lambda line, i: F.when(line.rlike(WORD), i)), lambda place: place.isNotNull())
    split = joined.withColumn("split", F.split(body, "\n")).withColumn("places", F.when(F.col("removed").isNotNull(), places)).withColumn(
        "removed", F.transform("removed", lambda line: F.get("places", line)))
    cuts = split.withColumn("cuts", F.concat(F.array(F.lit(-1)), "removed", F.array(F.size("split"))))
    kept = F.flatten(F.transform("cuts", lambda cut, i: F.slice(
        F.col("split"), cut + 2, F.greatest(F.coalesce(F.get(F.col("cuts"), i + 1), cut + 1) - cut - 1, F.lit(0)))))
    return cuts.select(
        "row", F.when(body.isNull(), 0).otherwise(F.size(F.filter("split", lambda line: line.rlike(WORD)))).cast("long").alias("n_lines"),
        F.coalesce(F.size(F.coalesce("removed", F.array().cast("array<int>"))), F.lit(0)).cast("long").alias("n_removed"),
        F.when(F.col("removed").isNull(), body).otherwise(F.array_join(kept, "\n")).alias("kept_text"))
