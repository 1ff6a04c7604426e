"""Connected components of links between ids.

Every round joins each node's larger neighbours to its smallest neighbour, then each
node's smaller neighbours to the smallest of them. Trees flatten into stars whose centre
is the smallest id of the component; a chain's length roughly halves each round, so the
rounds grow with the logarithm of the longest chain. There is no round limit: the links
only ever move to smaller ids, so the process ends, as soon as only stars are left.

Each round's links are written to the shared folder and read back, so lineage stays short
and a lost executor costs one round at most; the round before is deleted once it is no
longer read. Minima are combined before the shuffle, and a hot node's links meet a single
row in the joins, which adaptive execution can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.session import drop_dir, fresh_dir, measured_broadcasts


def _flat(edges: DataFrame) -> bool:
    """Whether all links lead straight to centres: no node has two smaller neighbours, or a smaller and a larger one."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return nodes.where(F.col("up") + F.col("down") > 1).agg(F.count("*")).first()[0] == 0


def linked_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); component is the smallest id
    reachable. Links with a NULL end are ignored; a link to itself gives a component of one."""
    spark = links.sparkSession
    work = fresh_dir(spark, "components")
    with measured_broadcasts(spark):
        links = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
        (links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
         .write.parquet(f"{work}/links-0"))
        edges = spark.read.parquet(f"{work}/links-0")
        loops = edges.where("u = v").select("u", "v")
        edges = edges.where("u > v")
        round_no = 0
        while not _flat(edges):
            both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
            centre = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
            # Equal links go on to the end of the round: there are no more of them than links before it.
            large = both.where("v > u").join(centre, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            centre = large.groupBy("u").agg(F.min("v").alias("m"))
            small = (large.join(centre, "u").where("v > m")
                     .select(F.col("v").alias("u"), F.col("m").alias("v"))
                     .unionByName(centre.withColumnRenamed("m", "v")).distinct())
            round_no += 1
            small.write.parquet(f"{work}/links-{round_no}")
            edges = spark.read.parquet(f"{work}/links-{round_no}")
            if round_no > 1:
                drop_dir(spark, f"{work}/links-{round_no - 1}")
    stars = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    centres = edges.select(F.col("v").alias("node"), F.col("v").alias("component"))
    alone = loops.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return (stars.unionByName(centres.distinct()).unionByName(alone)
            .groupBy("node").agg(F.min("component").alias("component")))


def connected_components(edges: DataFrame, entity: str, value: str) -> DataFrame:
    """(entity, component) for every entity of ``edges`` (entity, value); component is
    the smallest entity id reachable through shared values."""
    pairs = edges.select(entity, value)
    first = pairs.groupBy(value).agg(F.min(entity).alias("_first"))
    links = pairs.join(first, value).select(entity, "_first")
    return (linked_components(links, entity, "_first")
            .withColumnRenamed("node", entity))
