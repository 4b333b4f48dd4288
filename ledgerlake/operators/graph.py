"""Graph algorithms over a table of edges (`source`, `target`).

Neighbours are only aggregated or joined, never collected into an adjacency list, so heavily skewed graphs are
supported. Each step's result is materialized to shared storage, which truncates the query plan and limits
recomputation after an executor failure to one step.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count_if,
    expr,
    monotonically_increasing_id,
    struct,
)

from ledgerlake.operators.joins import join_dimension
from ledgerlake.sources.scratch import (
    reliable_checkpoint,
    materialize,
    make_rolling_materializer,
)

EDGES_PER_SLICE = 10_000
EDGES_PER_TASK = 1_000_000


def _assign_node_ids(edges: DataFrame) -> DataFrame:
    """Return each `node` with its degrees and an integer `id`, which is much cheaper to shuffle than a long name.

    The ids are materialized immediately, so they stay stable if a later step is recomputed.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, true, target, false) as (node, is_source)"
    )
    degrees = endpoints.groupBy("node").agg(
        count_if(~col("is_source")).alias("in_degree"),
        count_if("is_source").alias("out_degree"),
    )
    return materialize(degrees.withColumn("id", monotonically_increasing_id()))


def _join_endpoints(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join each edge to its source and target node attributes, added as the structs `tail` and `head`."""
    for join_key, struct_name in (("source", "tail"), ("target", "head")):
        edges = edges.join(
            nodes.selectExpr(
                f"node as {join_key}", f"struct(* except (node)) as {struct_name}"
            ),
            join_key,
        )
    return edges


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its undirected `component`, labelled by its minimum node, and the component `size`."""
    edges = materialize(edges.select("source", "target").distinct())
    nodes = _assign_node_ids(edges)
    id_edges = _join_endpoints(edges.filter("source != target"), nodes)
    id_edges = contract_to_stars(
        id_edges.selectExpr(
            "greatest(tail.id, head.id) as high", "least(tail.id, head.id) as low"
        )
    )
    members = nodes.join(id_edges, expr("id = high"), "left").selectExpr(
        "node", "coalesce(low, id) as centre"
    )
    components = members.groupBy("centre").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_dimension(members, components, "centre", "inner").drop("centre")


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract (`high`, `low`) integer edges into one edge from each node to the minimum node of its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never grows, and even a long chain converges in logarithmically many steps.
    """
    materialize_step = make_rolling_materializer()
    edges = materialize_step(edges)
    while not _is_star_forest(edges):
        edges = materialize_step(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame, name: str) -> DataFrame:
    return edges.groupBy(col("high").alias(name)).agg(
        F.min(edges["low"]).alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    return join_dimension(edges, _min_neighbours(edges, "low"), "low").selectExpr(
        "high", "coalesce(least, low) as low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    joined = join_dimension(edges, _min_neighbours(edges, "high"), "high", "inner")
    return joined.selectExpr(
        "if(low = least, high, low) as high", "least as low"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) as (node, is_high)")
    return (
        endpoints.groupBy("node")
        .agg(expr("bool_or(is_high) and count(*) > 1 as open"))
        .filter("open")
        .isEmpty()
    )


def earliest_arrivals(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Traverse edges in strictly increasing `time` from `origins` (a `node` column), with no hop limit.

    Returns each reachable non-origin node with the minimum `hops` and the earliest `time` over all such paths.
    Frontier k holds the nodes reached earlier in k hops than in fewer hops; only those are expanded. The
    deduplicated edges are partitioned once, with high-degree nodes salted into several slices, and only the
    frontier is shuffled for the join.
    """
    edges = materialize(
        join_dimension(
            edges, origins.selectExpr("node as target"), "target", "left_anti"
        ).distinct()
    )
    nodes = _with_slice_counts(edges)
    materialize_step = make_rolling_materializer()
    origin_edges = join_dimension(
        edges, origins.selectExpr("node as source"), "source", "left_semi"
    )
    initial_frontier = (
        origin_edges.groupBy(expr("target as node"))
        .agg(F.min("time").alias("reached"))
        .join(nodes, "node")
    )
    visited = materialize_step(
        initial_frontier.selectExpr("id", "slices", "reached", "1 as hops", "1 as wave")
    )
    with _partition_edges(edges, nodes, edges.count(), "time") as salted_edges:
        for hops in count(1):
            frontier = visited.filter(col("wave") == hops)
            if frontier.isEmpty():
                break
            arrivals = salted_edges.join(
                _replicate_per_slice(frontier, "reached"), ["id", "slice"]
            ).filter("time > reached")
            arrivals = arrivals.selectExpr(
                "head_id", "slices", "time", str(hops + 1), str(hops + 1)
            )
            earliest = F.min(struct("reached", "wave")).alias("earliest")
            best_arrivals = (
                visited.union(arrivals)
                .groupBy("id", "slices")
                .agg(earliest, F.min("hops").alias("hops"))
            )
            visited = materialize_step(
                best_arrivals.select(
                    "id", "slices", "earliest.reached", "hops", "earliest.wave"
                )
            )
    return visited.join(nodes, "id").selectExpr("node", "reached as time", "hops")


def _with_slice_counts(edges: DataFrame) -> DataFrame:
    return _assign_node_ids(edges).withColumn(
        "slices", ceil(col("out_degree") / EDGES_PER_SLICE)
    )


@contextmanager
def _partition_edges(
    edges: DataFrame, nodes: DataFrame, edge_count: int, *columns: str
) -> Iterator[DataFrame]:
    """Yield cached edges partitioned by source `id` and salt (`slice`), with the target's `head_id` and `slices`."""
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = 1 + max(
        edge_count // EDGES_PER_TASK,
        min(edge_count // EDGES_PER_SLICE, parallelism - 1),
    )
    salted_edges = _join_endpoints(
        edges.withColumn("spread", F.hash("*")), nodes
    ).selectExpr(
        "tail.id",
        "pmod(spread, tail.slices) as slice",
        "head.id as head_id",
        "head.slices",
        *columns,
    )
    salted_edges = salted_edges.repartition(num_partitions, "id", "slice").persist()
    try:
        yield salted_edges
    finally:
        salted_edges.unpersist()


def _replicate_per_slice(nodes: DataFrame, value: str) -> DataFrame:
    """Replicate each node's `value` column once per slice. A task gets no more replicated rows than edges."""
    replicated = nodes.filter("slices > 0").selectExpr(
        "id", "explode(sequence(0, slices - 1)) as slice", value
    )
    return replicated.hint("shuffle_hash")


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return the PageRank `score`, `in_degree` and `out_degree` of each `node`. Duplicate edges count once.

    A dangling node's score is redistributed across all nodes. The edges are partitioned once, with high-degree
    nodes salted into several slices, and only scores are shuffled in each iteration.
    """
    edges = materialize(edges.select("source", "target").distinct())
    nodes = _with_slice_counts(edges)
    node_count, edge_count = nodes.selectExpr(
        "greatest(count(*), 1)", "coalesce(sum(out_degree), 0)"
    ).first()

    def compute_score(base_score: float) -> Column:
        """Add a node's incoming contributions to its uniform share of the teleport and dangling-node mass."""
        return expr(f"coalesce(received, 0) + {base_score!r}d")

    contributions, base_score = (
        nodes.selectExpr("id", "slices", "0d as received").limit(0),
        1 / node_count,
    )
    with _partition_edges(edges, nodes, edge_count, "tail.out_degree") as salted_edges:
        for _ in range(iterations):
            scored_edges = salted_edges.join(
                _replicate_per_slice(contributions, "received"), ["id", "slice"], "left"
            )
            contribution_sum = F.sum(
                damping * compute_score(base_score) / col("out_degree")
            ).alias("received")
            contributions = reliable_checkpoint(
                scored_edges.groupBy(expr("head_id as id"), "slices").agg(
                    contribution_sum
                )
            )
            base_score = (
                1 - (contributions.agg(F.sum("received")).first()[0] or 0)
            ) / node_count
    scored_nodes = nodes.join(contributions.drop("slices"), "id", "left")
    return scored_nodes.select(
        "node", compute_score(base_score).alias("score"), "in_degree", "out_degree"
    )
