"""Connected components by alternating star contractions.

Every link is re-pointed at the smallest neighbour of its ends, first for the
larger neighbours of each node and then for the smaller ones, until each node
hangs directly on the smallest node of its component. Paths shorten
geometrically, so a chain of n nodes needs about log(n) rounds and there is no
limit on rounds. A round works on links only: each node's smallest neighbour
comes from an aggregate that combines rows before the shuffle, and no step
emits pairs of nodes or gathers a neighbourhood. Links are checkpointed to the
shared folder each round, so a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.session import stable


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m"))
    return (both.where(F.col("v") > F.col("u")).join(smallest, "u")
            .select(F.col("v").alias("u"), F.least("u", "m").alias("v")))


def _small_star(links: DataFrame) -> DataFrame:
    """``links`` point from a node to a smaller one."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(smallest, "u").where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(smallest.withColumnRenamed("m", "v")).distinct()


def linked_components(links: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """(node, component) for every node of a link; component is its smallest reachable node.

    Links with a null end are ignored; a node linked only with itself is its own component.
    """
    ends = links.select(F.col(left).alias("u"), F.col(right).alias("v")).dropna()
    ends = stable(ends.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    nodes = ends.select(F.col("u").alias("node")).union(ends.select("v")).distinct()
    current = ends.where(F.col("u") != F.col("v"))
    state = None
    while True:
        current = stable(_small_star(_large_star(current)))
        seen = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
    return (nodes.join(current.withColumnRenamed("u", "node"), "node", "left")
            .select("node", F.coalesce("v", "node").alias("component")))


def connected_components(edges: DataFrame, entity: str = "entity", key: str = "key") -> DataFrame:
    """(entity, component) for entities linked through shared keys.

    ``edges`` holds (entity, key) pairs. Each key links its entities to the
    smallest of them, so a key shared by very many entities adds one link per
    entity. The component is its smallest entity; entities without edges are
    not returned.
    """
    e = edges.select(F.col(entity).alias("e"), F.col(key).alias("k")).dropna().distinct()
    hubs = e.groupBy("k").agg(F.min("e").alias("hub"))
    found = linked_components(e.join(hubs, "k"), "e", "hub")
    return found.withColumnRenamed("node", entity)
