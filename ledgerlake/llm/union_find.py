"""Connected components over integer nodes: union-find within each partition, then star contraction across them."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerlake.llm.frames import prepare_workers
from ledgerlake.operators.graph import contract_to_stars

EDGE_SCHEMA = "high bigint, low bigint"
EDGES_PER_PARTITION = 1_000_000


def union_find(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return every non-root node of an edge list and its root, the smallest node in its component.

    Each iteration unions the roots of all remaining edges at once, larger under smaller, then compresses all paths.
    """
    nodes, endpoints = np.unique(np.concatenate((src, dst)), return_inverse=True)
    parents = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(parents, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        endpoints = parents[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    roots = nodes[parents]
    return nodes[nodes != roots], roots[nodes != roots]


def _union_find_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        yield pa.record_batch(
            list(union_find(edges["high"].to_numpy(), edges["low"].to_numpy())),
            ["high", "low"],
        )


def link_to_component_roots(
    edges: DataFrame, links_per_forest: int = EDGES_PER_PARTITION
) -> DataFrame:
    """Return one edge from each non-root node (`high`) to the smallest node in its component (`low`).

    The result is written to the shared directory. `edges` is scanned twice. It is repartitioned round-robin rather
    than by node, so a component of any size is spread across tasks.
    """
    prepare_workers(edges.sparkSession)
    repartitioned = edges.select("high", "low").repartition(
        1 + edges.count() // links_per_forest
    )
    return contract_to_stars(
        repartitioned.mapInArrow(_union_find_partition, EDGE_SCHEMA)
    )
