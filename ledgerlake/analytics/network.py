"""Graph analytics on public transfers between addresses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from ledgerlake.operators.graph import (
    connected_components,
    earliest_arrivals,
    page_rank,
)
from ledgerlake.operators.joins import join_dimension

# Shared service wallets, excluded from clustering because they would link unrelated addresses.
HUB_TYPES = ("cex", "bridge")


def get_addresses_by_label_type(labels: DataFrame, *label_types: str) -> DataFrame:
    """Return the addresses with any of the given label types."""
    return labels.filter(col("label_type").isin(*label_types)).select("address")


def _build_public_edges(transfers: DataFrame) -> DataFrame:
    public_transfers = transfers.filter(
        "tx_succeeded and sender is not null and receiver is not null"
    )
    return public_transfers.selectExpr(
        "sender as source", "receiver as target", "block_id as time"
    )


def address_clusters(transfers: DataFrame, labels: DataFrame) -> DataFrame:
    """Find connected components of the transfer graph, excluding hubs. Each cluster's ID is its minimum address."""
    edges = _build_public_edges(transfers)
    hubs = get_addresses_by_label_type(labels, *HUB_TYPES)
    for endpoint in ("source", "target"):
        with_hub_flag = join_dimension(
            edges, hubs.selectExpr(f"address as {endpoint}", "true as is_hub"), endpoint
        )
        edges = with_hub_flag.withColumn(
            endpoint, expr(f"if(is_hub, null, {endpoint})")
        ).drop("is_hub")
    # Replace hub edges with self-loops, so the non-hub address stays in the graph without being linked to others.
    edges = edges.selectExpr(
        "coalesce(source, target) as source", "coalesce(target, source) as target"
    ).dropna()
    return connected_components(edges).toDF("address", "cluster_id", "cluster_size")


def bridge_fund_tracing(transfers: DataFrame, labels: DataFrame) -> DataFrame:
    """Find addresses reachable from a bridge through coin transfers at strictly increasing block heights."""
    edges = _build_public_edges(transfers.filter("is_native and amount > 0"))
    arrivals = earliest_arrivals(
        edges, get_addresses_by_label_type(labels, "bridge").toDF("node")
    )
    return arrivals.selectExpr(
        "node as address", "hops as min_hops", "time as first_block"
    )


def address_rank(transfers: DataFrame) -> DataFrame:
    """Compute the PageRank of each address in the public transfer graph, excluding self-transfers."""
    return page_rank(
        _build_public_edges(transfers).filter("source != target")
    ).withColumnRenamed("node", "address")
