"""PageRank on a weighted, directed graph."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when, zeroifnull

from lakeworks.operators.joins import LookupTable
from lakeworks.workspace import iteration_store, materialize


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-5
) -> DataFrame:
    """Return each ``node`` with its ``rank``, its stationary probability under a random walk.

    ``edges`` has ``source``, ``target`` and a positive ``weight`` and is read several times. Nodes
    are taken from the sources, which must include all targets; an edge with a null target only
    declares its source. With probability ``damping`` the walk follows an edge in proportion to its
    weight. Otherwise, and always from a dangling node, it teleports to a uniformly random node.

    Every rank is within a relative ``tolerance`` of the exact value. The edges are normalised and
    their join is planned once; each iteration is a single write that also measures convergence.
    """
    edges = edges.withColumnRenamed("source", "node")
    out_weight = F.sum(when(col("target").isNotNull(), col("weight")))
    nodes = materialize(edges.groupBy("node").agg(out_weight.alias("leaving")))
    node_count, non_dangling_count = nodes.agg(count("*"), count("leaving")).first()
    if not node_count:
        return nodes.select("node", lit(0.0).alias("rank"))

    node_lookup = LookupTable(nodes, ["node"])
    transition_prob = (damping * col("weight") / col("leaving")).alias("chance")
    links = node_lookup.join(edges.filter("target IS NOT NULL"), "inner")
    join_links = node_lookup.prepare(
        materialize(links.select("node", "target", transition_prob)), "inner"
    )
    checkpoint = iteration_store(edges.sparkSession, "pagerank")

    ranks = nodes.withColumn("rank", lit(1 / node_count))
    link_mass = damping * non_dangling_count / node_count
    while True:
        contributions = join_links(ranks).selectExpr(
            "target AS node", "rank * chance AS inflow"
        )
        new_rank = zeroifnull(F.sum("inflow")) + (1 - link_mass) / node_count
        next_ranks = ranks.unionByName(contributions, allowMissingColumns=True).groupBy(
            "node"
        )
        next_ranks = next_ranks.agg(
            F.max("leaving").alias("leaving"),
            new_rank.alias("rank"),
            F.abs(new_rank - F.max("rank")).alias("change"),
        )
        metrics = Observation()
        non_dangling_mass = expr("sum(if(leaving IS NULL, 0, rank)) AS on_links")
        next_ranks = next_ranks.observe(
            metrics, non_dangling_mass, F.max("change").alias("change")
        )
        ranks = checkpoint(next_ranks.drop("change"))
        link_mass = damping * metrics.get["on_links"]
        # Once no rank changes by more than this threshold, all are within the tolerance.
        if metrics.get["change"] <= tolerance * (1 - damping) / node_count:
            return ranks.select("node", "rank")
