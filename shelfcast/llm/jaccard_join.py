"""Join of texts whose sets of word n-grams are similar, by MinHash banding and exact checks.

Texts with the same n-gram set form a class, which is compared once.  Each
class gets MinHash values in bands; classes that agree in a whole band are
candidates.  ``banding`` chooses the numbers of bands and of values in a band for
a target recall.  Candidates are not listed as pairs.  A band's classes are tied
to the least of them, which gives connected groups, and every group is compared
in the way that sends fewer n-gram sets: as a whole, which suits many copies of
a text, or band by band, which suits long chains of chance matches.  Then a pair
counts in the first band that it shares.  Either way every candidate pair is
compared on full n-gram sets.  What exceeds ``BLOCK`` classes is dealt into
blocks and compared block by block, so that no task holds a whole group.  A
comparison returns numbers of links and a spanning forest, never all pairs.

Only texts that may be candidates are shuffled: bitmaps of hashed ids filter the
scan.  They are broadcast up to ``FILTER_BYTES``; a larger filter is left out,
which costs time and no result.

Defined cases: a text of fewer words than an n-gram has one n-gram, all its
words; a null text or one without words links with nothing; repeated rows are
copies of each other; rows with equal ids are compared by their texts; an
empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import components
from shelfcast.llm.links import spanning
from shelfcast.llm.staging import written
from shelfcast.llm.texts import slices, window_hashes, window_starts, word_hashes, words
from shelfcast.session import ship_package

NGRAM = 5
SIMILARITY = 0.8
#: Share of the pairs at exactly the similarity bound that must meet in a band.
RECALL = 0.9999
#: Share of the pairs at half that similarity that may meet as well, and cost a comparison.
CHANCE = 0.1
#: Largest filter of candidates' ids, and its bits for each of them.
FILTER_BYTES, FILTER_BITS = 64 << 20, 16
#: Bits of one bitmap.
BITMAP = 1 << 15
#: Classes of a group that are held in one task, twice that for a pair of blocks.
BLOCK = 256
#: Columns of the n-gram matrix that are multiplied at a time.
COLUMNS = 1 << 14


def banding(similarity: float = SIMILARITY, recall: float = RECALL, chance: float = CHANCE) -> tuple[int, int]:
    """The least numbers of bands, and of MinHash values in each, that meet both shares.

    A pair of this similarity meets in a band with probability ``recall`` at
    least, one of half the similarity with ``chance`` at most.
    """
    for rows in count(1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-similarity ** rows)) if similarity < 1 else 1
        if 1 - (1 - (similarity / 2) ** rows) ** bands <= chance:
            return bands, rows


def ngram_sets(texts: pa.Array, size: int = NGRAM) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct n-grams of all texts, ascending within a text, and each text's bounds."""
    codes, bounds, dictionary = words(texts)
    hashes = word_hashes(dictionary)[codes]
    counts = np.diff(bounds)
    grams, inside = window_hashes(hashes, size), window_starts(bounds, size)
    found = []
    for start, count in zip(bounds[:-1].tolist(), counts.tolist()):
        if count >= size:
            found.append(np.unique(grams[start:start + count - size + 1]))
        else:
            found.append(window_hashes(hashes[start:start + count], count) if count else np.zeros(0, np.uint64))
    return np.concatenate([*found, np.zeros(0, np.uint64)]), np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int64)


def class_keys(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One key for each distinct n-gram set."""
    return np.array([xxhash.xxh3_64_intdigest(grams[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], np.uint64).view(np.int64)


def band_keys(grams: np.ndarray, bounds: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """A key for each text with n-grams and each band, equal where all MinHash values of the band are."""
    seeds = np.random.default_rng(20).integers(1, 1 << 32, (bands * rows, 2), np.uint32) | np.uint32(1)
    folded = (grams ^ (grams >> np.uint64(32))).astype(np.uint32)
    keys = np.empty((len(bounds) - 1, bands), np.uint64)
    for band in range(bands):
        key = np.full(len(bounds) - 1, band + 1, np.uint64)
        for flip, factor in seeds[band * rows:(band + 1) * rows]:
            mixed = (folded ^ flip) * factor
            mixed ^= mixed >> np.uint32(15)
            mixed *= np.uint32(0x2C1B3C6D)
            key = (key ^ np.minimum.reduceat(mixed, bounds[:-1])) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(31)
        keys[:, band] = key
    return keys.view(np.int64)


def _similar(sets: list[np.ndarray], blocks: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs with a similar set; with two blocks, only pairs across them."""
    sizes = np.array([len(x) for x in sets])
    _, columns, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    shared = uses[columns] > 1
    columns, owner = np.unique(columns[shared], return_inverse=True)[1], owner[shared]
    order = np.argsort(columns, kind="stable")
    columns, owner = columns[order], owner[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(columns[-1]) + 1 if len(columns) else 0, COLUMNS):
        part = slice(*np.searchsorted(columns, [start, start + COLUMNS]))
        matrix = np.zeros((len(sets), min(COLUMNS, int(columns[-1]) + 1 - start)), np.float32)
        matrix[owner[part], columns[part] - start] = 1
        common += matrix @ matrix.T
    common = common.astype(np.float64)
    linked = np.triu(common / (sizes[:, None] + sizes[None, :] - common) >= similarity, 1)
    if blocks.min() != blocks.max():
        linked &= blocks[:, None] != blocks[None, :]
    return np.nonzero(linked)


def _compare(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple] = {}
        current = None

        def compared() -> pa.RecordBatch:
            unit, whole, x, y = current
            keys, (blocks, copies, grams, bands) = np.array(list(held)), zip(*held.values())
            blocks, copies = np.array(blocks), np.array(copies)
            if x != y and blocks.min() == blocks.max():
                left = right = np.zeros(0, int)
            else:
                left, right = _similar([np.frombuffer(own, np.uint64) for own in grams], blocks, similarity)
            if not whole and len(left):
                keyed = np.array(bands)
                first = (keyed[left] == keyed[right]).argmax(1)
                here = keyed[left, first] == unit
                left, right = left[here], right[here]
            links = np.bincount(left, copies[right], len(keys)) + np.bincount(right, copies[left], len(keys))
            found = np.flatnonzero(links)
            return pa.RecordBatch.from_arrays(
                [pa.array(keys[found]), pa.array(links[found].astype(np.int64)),
                 pa.array(keys[spanning(len(keys), left, right)[found]])], ["class", "links", "near"])

        for batch in batches:
            for *place, block, key, copies, grams, bands in zip(*(batch[name].to_pylist() for name in (
                    "unit", "whole", "x", "y", "block", "class", "copies", "grams", "bands"))):
                if place != current:
                    if held:
                        yield compared()
                    held, current = {}, place
                held[key] = (block, copies, grams, bands)
        if held:
            yield compared()

    return run


def _may_be_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``class_id`` is among ``ids``, and a few more; all rows if the filter were too large."""
    bitmaps = math.ceil(max(ids.count(), 1) * FILTER_BITS / BITMAP)
    if bitmaps * BITMAP > FILTER_BYTES * 8:
        return docs
    place = F.pmod(F.xxhash64("class_id"), F.lit(bitmaps * BITMAP))
    held = ids.select(F.floor(place / BITMAP).alias("bitmap"), (place % BITMAP).alias("at")).groupBy("bitmap").agg(
        F.bitmap_construct_agg("at").alias("bits"))
    at = (place % BITMAP).cast("int")
    byte = F.conv(F.hex(F.substring(F.col("bits"), F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = docs.withColumn("bitmap", F.floor(place / BITMAP)).join(F.broadcast(held), "bitmap")
    return found.filter(F.floor(byte / F.pow(F.lit(2), at % 8)).cast("int") % 2 == 1).select(docs.columns)


def _places(banded: DataFrame, groups: DataFrame) -> DataFrame:
    """For each candidate ``class`` the units in which it is compared: its group, or each band that it shares.

    ``banded`` has the classes of every shared ``band``, ``groups`` the ``group``
    of each class.  A unit has a number of ``blocks``, and the class its ``block``.
    """
    blocks = F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")
    own_block = F.pmod(F.xxhash64("class"), "blocks").cast("int").alias("block")
    sets_sent = F.col("classes") * F.col("blocks")
    inside = banded.join(groups, "class")
    bands = written(inside.groupBy("group", "band").agg(F.count("*").alias("classes"), blocks), "band-sizes")
    sizes = groups.groupBy("group").agg(F.count("*").alias("classes"), blocks)
    by_band = bands.groupBy("group").agg(F.sum(sets_sent).alias("by_band"))
    ways = written(sizes.join(by_band, "group").select("group", "blocks", (sets_sent <= F.col("by_band")).alias("whole")), "group-ways")
    whole = groups.join(ways.filter("whole"), "group").select("class", F.col("group").alias("unit"), F.lit(True).alias("whole"), "blocks", own_block)
    chained = bands.join(ways.filter("not whole").select("group"), "group", "left_semi").select("band", "blocks")
    split = banded.join(chained, "band").select("class", F.col("band").alias("unit"), F.lit(False).alias("whole"), "blocks", own_block)
    return whole.union(split).groupBy("class").agg(F.collect_list(F.struct("unit", "whole", "blocks", "block")).alias("places"))


def join_similar(docs: DataFrame, similarity: float = SIMILARITY, size: int = NGRAM) -> DataFrame:
    """``doc_id``, ``class_id``, ``n_links`` and ``component_id`` for each of ``docs`` (``doc_id``, ``text``).

    ``class_id`` is the least id with the same n-gram set, ``n_links`` the number
    of other documents that are similar, copies included, and ``component_id``
    the least id in reach over links.  ``group`` is a key of the component, null
    for a text without words, and ``text_key`` a hash of the text.
    """
    ship_package(docs.sparkSession)
    bands, values = banding(similarity)

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            grams, bounds = ngram_sets(batch["text"], size)
            full = np.diff(bounds) > 0
            keys, some = class_keys(grams, bounds), np.concatenate([bounds[:-1][full], bounds[-1:]])
            signatures = pa.FixedSizeListArray.from_arrays(
                pa.array(band_keys(grams, some, bands, values).reshape(-1)), bands).cast(pa.list_(pa.int64()))
            at = pa.array(np.cumsum(full) - 1, mask=~full)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["text_key"], pa.array(keys, mask=~full), signatures.take(at)],
                                             ["doc_id", "text_key", "class", "bands"])

    rows = written(docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        signed, "doc_id long, text_key long, class long, bands array<long>"), "signatures")
    classes = written(rows.filter("class is not null").groupBy("class").agg(
        F.min("doc_id").alias("class_id"), F.count("*").alias("copies"), F.any_value("bands").alias("bands")), "classes")
    banded = classes.select("class", F.explode("bands").alias("band"))
    # Written tables on both sides of a join let Spark split the rows of a frequent key over tasks.
    meeting = written(banded.groupBy("band").agg(F.min("class").alias("least"), F.max("class").alias("most"))
                      .filter("least < most").select("band", "least"), "shared-bands")
    banded = written(banded.join(meeting, "band"), "banded")
    groups = components(banded.select(F.col("class").alias("a"), F.col("least").alias("b")).distinct())
    groups = written(groups.select(F.col("id").alias("class"), F.col("component").alias("group")), "groups")
    members = written(_places(banded.select("class", "band"), groups).join(classes, "class").withColumn(
        "bands", F.when(F.exists("places", lambda place: ~place["whole"]), F.col("bands"))), "members")

    def grams_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            grams, bounds = ngram_sets(batch["text"], size)
            own = np.flatnonzero(class_keys(grams, bounds) == batch["class"].to_numpy())
            sets = [grams[bounds[i]:bounds[i + 1]].tobytes() for i in own]
            yield pa.RecordBatch.from_arrays([*batch.drop_columns(["text"]).take(pa.array(own)).columns, pa.array(sets, pa.binary())],
                                             ["class", "copies", "bands", "places", "grams"])

    texts = _may_be_among(docs.select(F.col("doc_id").alias("class_id"), "text").filter("text is not null"), members.select("class_id"))
    sets = (texts.join(members, texts.class_id.eqNullSafe(members.class_id))
            .select("class", "copies", "bands", "places", "text")
            .mapInArrow(grams_of, "class long, copies long, bands array<long>, "
                                  "places array<struct<unit: long, whole: boolean, blocks: int, block: int>>, grams binary"))
    placed = sets.select("class", "copies", "grams", "bands", F.inline("places"))
    tiles = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "unit", "whole", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"),
        "block", "class", "copies", "grams", F.when(~F.col("whole"), F.col("bands")).alias("bands"))
    order = ["unit", "whole", "x", "y"]
    links = written(tiles.repartition(*order).sortWithinPartitions(*order)
                    .mapInArrow(_compare(similarity), "class long, links long, near long"), "links")
    joined = components(links.select(F.col("class").alias("a"), F.col("near").alias("b")))
    totals = links.groupBy("class").agg(F.sum("links").alias("links"))
    linked = written(classes.drop("bands").join(totals, "class", "left")
                     .join(joined.withColumnsRenamed({"id": "class", "component": "group"}), "class", "left")
                     .withColumn("group", F.coalesce("group", "class")), "linked")
    least = written(linked.groupBy("group").agg(F.min("class_id").alias("component_id")), "least")
    result = linked.join(least, "group").select(
        "class", "class_id", "group", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.select("doc_id", "text_key", "class").join(result, "class", "left").select(
        "doc_id", F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.when(F.col("class").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"), "group", "text_key")


def keep_one(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of similar texts: the one with the least id, or without any.

    Rows without words all stay.  The columns are those of the input.
    """
    rows = join_similar(docs)
    chosen = (rows.filter("group is not null").groupBy("group").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("unknown"), "doc_id", "text_key")).alias("chosen"))
              .select("group", F.col("chosen.doc_id").alias("chosen_id"), F.col("chosen.text_key").alias("chosen_key")))
    bare = rows.filter("group is null").select(F.lit(None).cast("long").alias("group"), F.col("doc_id").alias("chosen_id"),
                                               F.col("text_key").alias("chosen_key")).distinct()
    keyed = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("key"))
    kept = keyed.join(chosen.union(bare), F.col("id").eqNullSafe(F.col("chosen_id")) & (F.col("key") == F.col("chosen_key")))
    alone = kept.filter("group is null").select("row")
    return kept.filter("group is not null").dropDuplicates(["group"]).select("row").union(alone).select("row.*")
