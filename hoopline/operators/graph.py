"""Graph operators on DataFrames: connected components, shortest paths and PageRank.

All iterate joins and aggregations until nothing changes.  Every round's table is
checkpointed to the session's shared checkpoint folder, which cuts the
lineage (plans stay small) and lets a lost executor recover from the last
checkpoint instead of recomputing every round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopline.session import ensure_checkpoint_dir, fresh_path


def _checkpoint(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Connected components of an undirected graph given by its edges.

    Alternates two steps until the edges stop changing.  The first links the
    larger neighbours of every node to its smallest neighbour, the second
    links the smaller ones; together they turn each component into a star
    around its smallest node, in a number of rounds that grows with the
    logarithm of the longest chain.  Returns ``node, component`` for every
    node that has an edge, ``component`` being the smallest node reachable.
    Rows with a NULL end are left out; loops keep their node.
    """
    given = (edges.select(F.col(a).alias("u"), F.col(b).alias("v"))
             .where(F.col("u").isNotNull() & F.col("v").isNotNull()))
    nodes = given.select(F.explode(F.array("u", "v")).alias("node")).distinct()
    links = _checkpoint(given.where("u <> v").select(
        F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = None
    while (state := _edge_state(links)) != before:
        before = state
        links = _checkpoint(_link_smaller(_link_larger(links)))
    return (nodes.join(links.select(F.col("u").alias("node"), F.col("v").alias("root")), "node", "left")
            .select("node", F.coalesce("root", "node").alias("component")))


def _edge_state(links: DataFrame) -> tuple[int, int | None]:
    """The number of edges and a hash of the set of them."""
    row = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
    return row[0], row[1]


def _link_larger(links: DataFrame) -> DataFrame:
    """Links each node's larger neighbours to the smallest of its neighbours and itself."""
    both = links.union(links.select("v", "u"))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
    return both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    """Links each node and its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(smallest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(smallest.select("u", F.col("m").alias("v"))).distinct()


def group_components(memberships: DataFrame, node: str, group: list[str]) -> DataFrame:
    """Connected components of nodes linked by sharing a group.

    ``memberships`` holds ``node`` and the ``group`` columns; two nodes are
    linked when they share a group.  Every member is linked to the smallest
    member of its group, so a group of k nodes costs k edges, never k * k
    pairs.  Returns ``node, component_id, component_size`` where
    ``component_id`` is the smallest node id of the component.
    """
    members = memberships.select(F.col(node).alias("n"), F.struct(*group).alias("g")).distinct()
    smallest = members.groupBy("g").agg(F.min("n").alias("m"))
    labels = _checkpoint(connected_components(members.join(smallest, "g"), "n", "m"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(
        F.col("node").alias(node), F.col("component").alias("component_id"), "component_size")


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tolerance: float = 1e-9,
) -> DataFrame:
    """PageRank of a weighted directed graph by power iteration.

    Nodes are the ends of the edges (N of them); edges with a NULL end are
    left out.  Each round,
    ``rank(t) = (1 - d) / N + d * (sum over u->t of rank(u) w(u,t) / W(u) + D / N)``
    where ``W(u)`` is u's total outgoing weight and ``D`` the rank held by
    nodes without outgoing edges; ranks sum to 1.  Rounds run until no rank
    changes by more than ``tolerance`` of itself.  Returns ``node, rank``.
    """
    e = (edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull())
         .groupBy(F.col(src).alias("u"), F.col(dst).alias("v")).agg(F.sum(weight).alias("w")))
    out_w = e.groupBy("u").agg(F.sum("w").alias("wu"))
    moves = _checkpoint(e.join(out_w, "u").select("u", "v", (F.col("w") / F.col("wu")).alias("p")))
    ends = F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(True).alias("has_out")),
                             F.struct(F.col("v").alias("node"), F.lit(False).alias("has_out"))))
    nodes = _checkpoint(moves.select(ends.alias("n")).groupBy("n.node").agg(F.max("n.has_out").alias("has_out")))
    n, dangling = nodes.agg(F.count(F.lit(1)), F.count_if(~F.col("has_out"))).first()
    ranks = nodes.withColumn("rank", F.lit(1.0 / max(n, 1)))
    dangling, change = dangling / max(n, 1), 1.0
    while n and change > tolerance:
        flow = (moves.join(ranks.select(F.col("node").alias("u"), "rank"), "u")
                .groupBy(F.col("v").alias("node")).agg(F.sum(F.col("rank") * F.col("p")).alias("inflow")))
        new = (1 - damping + damping * dangling) / n + damping * F.coalesce("inflow", F.lit(0.0))
        ranks = _checkpoint(ranks.join(flow, "node", "left").select(
            "node", "has_out", new.alias("rank"), F.abs(1 - F.col("rank") / new).alias("change")))
        change, dangling = ranks.agg(F.max("change"), F.coalesce(F.sum(F.when(~F.col("has_out"), F.col("rank"))), F.lit(0.0))).first()
    return ranks.select("node", "rank")


def shortest_paths(memberships: DataFrame, node: str, group: list[str], start: int | None) -> DataFrame:
    """A shortest path from ``start`` to every node, over nodes that share a group.

    Each round reaches the groups of the nodes reached last, and then all
    members of these groups, so a group of k nodes costs k rows, never k * k
    links.  Groups are left out once they are reached, and every round is
    written to the shared folder.  Returns ``node, links, path`` (the nodes
    from ``start`` on); both are NULL where no path exists.
    """
    spark = memberships.sparkSession
    left = _checkpoint(memberships.select(F.col(node).alias("node"), F.struct(*group).alias("g")).distinct())
    nodes = left.select("node").distinct()
    folder, rounds = fresh_path(spark, "paths"), 0
    reached = nodes.where(F.col("node") == F.lit(start)).select("node", F.array("node").alias("path"))
    while True:
        reached.write.parquet(f"{folder}/round={rounds}")
        last = spark.read.schema(reached.schema).parquet(f"{folder}/round={rounds}")
        if last.isEmpty():
            break
        rounds += 1
        groups = left.join(last, "node").groupBy("g").agg(F.min("node").alias("via"))
        found = left.join(groups, "g").join(last, "node", "left_anti").groupBy("node").agg(F.min("via").alias("via"))
        reached = (found.join(last.withColumnRenamed("node", "via"), "via")
                   .select("node", F.concat("path", F.array("node")).alias("path")))
        left = _checkpoint(left.join(groups, "g", "left_anti"))
    paths = spark.read.schema(reached.schema).parquet(folder)
    return nodes.join(paths, "node", "left").select("node", (F.size("path") - 1).alias("links"), "path")
