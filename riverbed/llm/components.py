"""Connected components of link tables that no single machine has to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back, which cuts its lineage."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: columns ``node`` and ``root``.

    ``links`` has two columns of equal type. Nodes without a link to another node
    are not in the result. Each round hangs every node's neighbours on its smallest
    neighbour, first the larger ones, then the smaller ones; the rows never grow in
    number, and the rounds needed grow with the logarithm of the longest path.
    """
    left, right = links.columns
    pair = lambda a, b: [F.greatest(a, b).alias("node"), F.least(a, b).alias("root")]
    edges = stored(links.where(F.col(left) != F.col(right)).select(*pair(left, right)).distinct(), "links")
    before = None
    while (now := edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()) != before:
        before = now
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        larger = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        larger = larger.distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").select(F.explode(F.array(F.struct("node", "least"), F.struct(F.col("root").alias("node"), "least"))).alias("e"))
        edges = stored(smaller.select("e.node", F.col("e.least").alias("root")).where("node != root").distinct(), "links")
    return edges


def class_ids(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Name each connected class of nodes by its smallest id.

    ``nodes`` has ``node``, ``first`` (its smallest id) and ``n`` (its rows); ``links``
    has two columns of nodes. Returns ``node``, ``class_id`` and ``class_size`` in rows.
    """
    rooted = nodes.join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node"))
    heads = rooted.groupBy("root").agg(F.min("first").alias("class_id"), F.sum("n").alias("class_size"))
    return rooted.join(heads, "root").select("node", "class_id", "class_size")
