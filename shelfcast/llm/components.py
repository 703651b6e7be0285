"""Connected components of a graph held as an edge table, by randomised contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.staging import written


def components(edges: DataFrame) -> DataFrame:
    """The component of every vertex that has an edge: ``id`` and the least id in reach, ``component``.

    ``edges`` has the columns ``a`` and ``b``.  In each round every vertex joins
    the vertex of the smallest keyed hash among itself and its neighbours, and
    the joined ones become a single vertex.  The hash key changes every round,
    so the number of vertices falls by a constant factor whatever the graph's
    shape, and chains do not need a round for each link.  Aggregates meet a
    vertex with very many edges before the shuffle, and skewed joins split it.
    """
    live = written(edges.filter("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                   .distinct(), "edges")
    labels, step = None, 0
    while not live.isEmpty():
        key = lambda name: F.struct(F.xxhash64(name, F.lit(step)).alias("hash"), F.col(name).alias("id"))
        ends = live.select(F.col("a").alias("id"), key("b").alias("near")).union(
            live.select(F.col("b").alias("id"), key("a").alias("near")))
        joined = written(ends.groupBy("id").agg(F.min("near").alias("near"))
                         .select("id", F.least("near", key("id"))["id"].alias("into")), "joined")
        labels = joined if labels is None else written(
            labels.join(joined.select(F.col("id").alias("into"), F.col("into").alias("next")), "into", "left")
            .select("id", F.coalesce("next", "into").alias("into")), "labels")
        live = written(live.join(joined.toDF("a", "x"), "a").join(joined.toDF("b", "y"), "b").filter("x <> y")
                       .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "edges")
        step += 1
    if labels is None:
        return live.select(F.col("a").alias("id"), F.col("b").alias("component"))
    # Written, so that Spark can split the rows of a giant component.
    least = written(labels.groupBy("into").agg(F.min("id").alias("component")), "components")
    return labels.join(least, "into").select("id", "component")
