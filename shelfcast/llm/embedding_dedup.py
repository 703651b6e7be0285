"""Near-duplicate vectors by cosine, from int8 tile products with exact error bounds.

The vectors are dealt into blocks, and every pair of blocks is one tile.  A
tile multiplies the int8 codes of its vectors.  For a unit vector x with code
x' and error e = |x - x'| the product of two codes differs from the cosine by
at most ``|x'| e_y + e_x``, so only pairs that may reach the threshold within
that bound are computed again, in double precision.  A tile returns the number
of links of each vector and a spanning forest of them, never the pairs.

Vectors that are equal, component by component, are compared once and count as
often as they occur.

Defined cases: a vector that is null, zero, or holds null or non-finite
components links with nothing; so do vectors of different lengths; rows that
repeat an id and its vector are one vector; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import components
from shelfcast.llm.links import spanning
from shelfcast.llm.staging import written
from shelfcast.session import ship_package

THRESHOLD = 0.95
#: Vectors in a block; a tile holds two blocks.
BLOCK = 4096
#: Rows of a tile that are multiplied at a time.
STRIP = 512
LEVELS = 127


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Int8 codes of unit vectors, their scales, the lengths of the coded vectors, and the errors' lengths."""
    scale = np.abs(unit).max(axis=1) / LEVELS
    codes = np.rint(unit / scale[:, None]).astype(np.int8)
    coded = codes * scale[:, None]
    return codes, scale, np.linalg.norm(coded, axis=1), np.linalg.norm(unit - coded, axis=1)


def tile_links(rows: np.ndarray, columns: np.ndarray, threshold: float, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs with cosine at or above ``threshold``; ``same``: rows and columns are one block.

    The codes are multiplied as float32, which is exact: a product of int8
    codes of up to 1,024 components stays below 2**24.
    """
    unit_rows = rows / np.linalg.norm(rows, axis=1)[:, None]
    unit_columns = columns / np.linalg.norm(columns, axis=1)[:, None]
    codes, scale, length, error = quantise(unit_rows)
    codes_c, scale_c, _, error_c = quantise(unit_columns)
    near = codes_c.T.astype(np.float32)
    left, right = [], []
    # The slack covers rounding of the single-precision comparison below.
    for at in range(0, len(rows), STRIP):
        part = slice(at, at + STRIP)
        product = codes[part].astype(np.float32) @ near
        product *= scale_c.astype(np.float32)
        least = (threshold - error[part] - length[part] * error_c.max() - 1e-5) / scale[part]
        i, j = np.nonzero(product >= least[:, None].astype(np.float32))
        i += at
        if same:
            i, j = i[i < j], j[i < j]
        bound = scale[i] * product[i - at, j] + length[i] * error_c[j] + error[i] + 1e-5
        i, j = i[bound >= threshold], j[bound >= threshold]
        for some in range(0, len(i), 1 << 18):
            a, b = i[some:some + (1 << 18)], j[some:some + (1 << 18)]
            linked = np.einsum("ij,ij->i", unit_rows[a], unit_columns[b]) >= threshold
            left.append(a[linked])
            right.append(b[linked])
    return (np.concatenate(left), np.concatenate(right)) if left else (np.zeros(0, int), np.zeros(0, int))


def _tile(rows: pa.Table, threshold: float) -> pa.Table:
    blocks = rows["block"].to_numpy()
    order = np.argsort(blocks, kind="stable")
    split = int((blocks == blocks.min()).sum())
    same = bool(rows["x"][0].as_py() == rows["y"][0].as_py())
    ids, copies = rows["id"].to_numpy()[order], rows["copies"].to_numpy()[order]
    vectors = np.stack(rows["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
                       .reshape(len(rows), -1)[order])
    if same:
        left, right = tile_links(vectors, vectors, threshold, True)
    elif split < len(ids):
        left, right = tile_links(vectors[:split], vectors[split:], threshold, False)
        right = right + split
    else:
        left = right = np.zeros(0, int)
    links = np.bincount(left, copies[right], len(ids)) + np.bincount(right, copies[left], len(ids))
    found = np.flatnonzero(links)
    return pa.table({"id": ids[found], "links": links[found].astype(np.int64),
                     "near": ids[spanning(len(ids), left, right)[found]]})


def link_vectors(vectors: DataFrame, threshold: float = THRESHOLD, block: int = BLOCK) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for ``vectors`` (``vec_id``, ``embedding``)."""
    spark = vectors.sparkSession
    ship_package(spark)
    vector = F.col("embedding")
    usable = (F.forall(vector, lambda x: F.coalesce((F.abs(x) < float("inf")) & ~F.isnan(x), F.lit(False)))
              & F.exists(vector, lambda x: x != 0))
    rows = vectors.select("vec_id", "embedding").distinct()
    distinct = (rows.filter(usable & F.col("vec_id").isNotNull()).groupBy("embedding")
                .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    distinct = written(distinct.select("id", "copies", F.size("embedding").alias("size"),
                                       F.col("embedding").alias("vector")), "vectors")
    sizes = distinct.groupBy("size").agg(F.ceil(F.count("*") / block).cast("int").alias("blocks"))
    dealt = distinct.join(F.broadcast(sizes), "size").withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    tiles = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "size", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"),
        "block", "id", "copies", "vector")
    found = written(tiles.groupBy("size", "x", "y").applyInArrow(
        lambda table: _tile(table, threshold), "id long, links long, near long"), "links")
    groups = components(found.select(F.col("id").alias("a"), F.col("near").alias("b")))
    totals = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = (distinct.join(totals, "id", "left").join(groups, "id", "left")
               .select(F.col("vector").alias("embedding"), "copies", "links", F.coalesce("component", "id").alias("component")))
    return rows.join(classes, "embedding", "left").select(
        "vec_id",
        F.when(usable & F.col("vec_id").isNotNull(), F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1)
        .otherwise(0).cast("long").alias("n_links"),
        F.when(usable, F.coalesce("component", "vec_id")).otherwise(F.col("vec_id")).alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
