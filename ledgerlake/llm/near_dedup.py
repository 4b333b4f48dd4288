"""Cluster near-duplicate documents using SuperMinHash LSH banding, verifying candidates on their full shingle sets.

Produces the same connected components as comparing all pairs in every LSH bucket, without enumerating those pairs:

1. Documents with identical shingle sets are deduplicated into one node.
2. Each bucket's nodes are compared with its most central node, which connects most of a duplicate cluster.
3. Buckets that still span several components are unresolved. Nodes with too many unique shingles to match any other
   node are pruned, which clears out buckets caused by shared boilerplate.
4. The remaining nodes are compared in bounded-size tiles, skipping pairs within the bucket's largest component.
"""

from fractions import Fraction
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from ledgerlake.llm.arrays import segment_ids
from ledgerlake.llm.frames import (
    ROW_KEY,
    Stage,
    select_keyed_texts,
    map_groups,
    row_key,
    stepwise,
    temp_column_name,
    with_computed_columns,
)
from ledgerlake.llm.sieve import join_affected, bloom_filter_predicate
from ledgerlake.llm.superminhash import ShingleSets, band_keys, rows_per_band
from ledgerlake.llm.union_find import EDGE_SCHEMA, link_to_component_roots, union_find
from ledgerlake.operators.joins import join_dimension
from ledgerlake.sources.scratch import materialize

Numbers = TypeVar("Numbers", Column, np.ndarray)

# Approximate node and shingle limits per block. Each tile compares two blocks.
BLOCK_NODES = 400
BLOCK_SHINGLES = 1_000_000
SHINGLES_PER_PRODUCT = 2048

_SET_KEY = ["set_hash", "set_check"]


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Return each row's `doc_id`, row key, `n_shingles`, `component_id` (its component's minimum id) and `kept` flag.

    Text is split on ASCII whitespace, with A to Z lowercased. Two documents share an edge if the Jaccard similarity
    of their sets of `shingle_words`-word shingles is at least `similarity`; clusters are the connected components.
    Bands are sized so that the false negative rate for a pair exactly at the threshold is at most `miss_rate`.

    A shorter text forms a single shingle. Null and blank texts have no shingles and never match. `kept` is true when
    `doc_id` equals `component_id`, which is null only if all ids in the component are null. Duplicate rows are
    preserved; `is_first` flags rows equal to the component's first row, ordered by id (nulls last), then text hash.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    if shingle_words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "A shingle needs at least one word, and the similarity must be above 0 and at most 1."
        )
    texts = select_keyed_texts(documents)
    threshold = Fraction(similarity).limit_denominator(1_000_000)
    with stepwise(documents.sparkSession) as stage:
        sketches = stage(
            _compute_sketches(
                texts, shingle_words, rows_per_band(similarity, miss_rate)
            )
        )
        nodes = stage(_deduplicate_shingle_sets(sketches))
        members = stage(_find_candidate_buckets(nodes))
        candidates = stage(
            nodes.join(members, "node", "left_semi").select(
                "node", "first.id_hash", "first.text_hash"
            )
        )
        shingle_sets = stage(_recompute_shingle_sets(texts, candidates, shingle_words))
        components = link_to_component_roots(
            stage(_find_leader_edges(members, shingle_sets, threshold))
        )
        components = link_to_component_roots(
            components.union(
                stage(
                    _find_remaining_edges(
                        members, shingle_sets, components, threshold, stage
                    )
                )
            )
        )
        return materialize(_assign_components(sketches, nodes, components))


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    miss_rate: float = 1e-6,
) -> DataFrame:
    """Keep only the first row of each `find_near_duplicates` component, preserving all columns.

    Ties between rows with the same `doc_id` and `text` are broken arbitrarily.
    """
    assignments = find_near_duplicates(documents, shingle_words, similarity, miss_rate)
    affected = materialize(
        assignments.groupBy(*ROW_KEY, "is_first")
        .count()
        .filter("count > 1 or not is_first")
    )
    unaffected = join_affected(documents, affected.select(*ROW_KEY), "left_anti")
    tied_rows = join_affected(
        documents,
        materialize(affected.filter("is_first").select(*ROW_KEY)),
        "left_semi",
    )
    key_columns = {temp_column_name(): value for value in row_key().values()}
    return unaffected.union(
        tied_rows.withColumns(key_columns)
        .dropDuplicates(list(key_columns))
        .drop(*key_columns)
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, band_size: int
) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> tuple:
        shingle_sets = ShingleSets.of(batch, shingle_words)
        return (
            np.diff(shingle_sets.offsets),
            *shingle_sets.fingerprints(),
            band_keys(shingle_sets.signatures(), band_size),
        )

    schema = "n_shingles bigint, set_hash bigint, set_check bigint, bands array<bigint>"
    return with_computed_columns(texts, sketch_batch, schema).drop("text")


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct non-empty shingle set, with a `node` id, its `first` row and its `bands`."""
    first = F.min(
        struct(isnull("doc_id").alias("has_no_id"), "doc_id", *ROW_KEY)
    ).alias("first")
    nodes = (
        sketches.filter("n_shingles > 0")
        .groupBy(*_SET_KEY)
        .agg(first, F.first("bands").alias("bands"))
    )
    return nodes.withColumn("node", monotonically_increasing_id())


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return a row per `node` in each `bucket` of `size` 2 or more. Bands with the same nodes merge into one bucket."""
    node_bands = nodes.select("node", explode("bands").alias("band"))
    buckets = node_bands.groupBy("band").agg(
        count("*").alias("size"), bit_xor(xxhash64("node")).alias("bucket")
    )
    return (
        join_dimension(node_bands, buckets.filter("size > 1"), "band", "inner")
        .select("bucket", "size", "node")
        .distinct()
    )


def _recompute_shingle_sets(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Recompute `shingles` for the candidate nodes, which is cheaper than persisting them for the whole corpus."""

    def shingle_batch(batch: pa.Array) -> list:
        shingle_sets = ShingleSets.of(batch, shingle_words)
        return [
            pa.ListArray.from_arrays(
                shingle_sets.offsets, shingle_sets.hashes.view(np.int64)
            )
        ]

    texts = texts.filter(bloom_filter_predicate(ROW_KEY, candidates.select(*ROW_KEY)))
    candidate_texts = (
        join_dimension(texts, candidates, ROW_KEY, "inner")
        .select("node", "text")
        .distinct()
    )
    return with_computed_columns(
        candidate_texts, shingle_batch, "shingles array<bigint>"
    ).drop("text")


def _is_similar(
    intersection_size: Numbers, total_size: Numbers, threshold: Fraction
) -> Numbers:
    """Check the Jaccard threshold using exact integer arithmetic. `total_size` is the sum of both set sizes."""
    return (
        intersection_size * (threshold.denominator + threshold.numerator)
        >= total_size * threshold.numerator
    )


def _find_leader_edges(
    members: DataFrame, shingle_sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find edges between each bucket's leader and the members similar to it.

    The leader is the node whose buckets have the largest total size, which is typical of a widely copied original.
    """
    centrality = members.groupBy("node").agg(F.sum("size").alias("company"))
    leader = F.max(struct("company", "node"))["node"].alias("leader")
    leaders = (
        join_dimension(members, centrality, "node", "inner")
        .groupBy("bucket")
        .agg(leader)
    )
    pairs = (
        join_dimension(members, leaders, "bucket", "inner")
        .filter("node != leader")
        .select("node", "leader")
        .distinct()
    )
    pairs = join_dimension(
        pairs,
        shingle_sets.selectExpr("node as leader", "shingles as leading"),
        "leader",
        "inner",
    )
    intersection_size = expr("bigint(size(array_intersect(shingles, leading)))")
    total_size = expr("bigint(size(shingles)) + size(leading)")
    edges = join_dimension(pairs, shingle_sets, "node", "inner").filter(
        _is_similar(intersection_size, total_size, threshold)
    )
    return edges.selectExpr(
        "greatest(node, leader) as high", "least(node, leader) as low"
    )


def _with_roots(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = join_dimension(
        df, components.selectExpr("high as node", "low as root"), "node"
    )
    return joined.withColumn("root", coalesce("root", "node"))


def _find_remaining_edges(
    members: DataFrame,
    shingle_sets: DataFrame,
    components: DataFrame,
    threshold: Fraction,
    stage: Stage,
) -> DataFrame:
    """Find edges between components that share a bucket. Buckets of size 2 were already covered by the leader pass."""
    members = _with_roots(members.filter("size > 2").drop("size"), components)
    unresolved_buckets = (
        members.groupBy("bucket")
        .agg(expr("min(root) < max(root) as is_mixed"))
        .filter("is_mixed")
    )
    members = stage(join_dimension(members, unresolved_buckets, "bucket", "left_semi"))
    unresolved_nodes = members.select("node").distinct()
    shingle_sets = stage(
        shingle_sets.filter(bloom_filter_predicate(["node"], unresolved_nodes)).join(
            unresolved_nodes, "node", "left_semi"
        )
    )
    members = stage(
        join_dimension(
            members, _filter_candidate_nodes(shingle_sets, threshold), "node", "inner"
        )
    )
    # Shingle sets in the same bucket are similar, so sorting by bucket improves shuffle compression.
    tiles = join_dimension(
        _assign_tiles(members), shingle_sets, "node", "inner"
    ).sortWithinPartitions("bucket")
    return map_groups(
        tiles,
        ["bucket", "row", "column"],
        lambda tile: _find_tile_edges(tile, threshold),
        EDGE_SCHEMA,
    )


def _filter_candidate_nodes(shingle_sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return nodes, with `n_shingles`, whose fraction of shingles shared with other nodes is at least `threshold`."""
    by_shingle = shingle_sets.select(
        "node", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unique_shingles = by_shingle.agg(
        F.min("node").alias("node"), count("*").alias("holders")
    ).filter("holders = 1")
    unique_counts = unique_shingles.groupBy("node").agg(count("*").alias("own"))
    sizes = shingle_sets.selectExpr(
        "node", "bigint(size(shingles)) as n_shingles"
    ).join(unique_counts, "node", "left")
    n_shared = col("n_shingles") - coalesce("own", lit(0))
    return sizes.filter(
        _is_similar(n_shared, col("n_shingles") + n_shared, threshold)
    ).drop("own")


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate each bucket member to every tile (`row`, `column`) that includes its block.

    Nodes outside the bucket's largest (core) component are flagged `is_stray` and hashed into the first blocks, and
    core nodes into the rest. A tile is created for every pair of blocks with at least one non-core block.
    """
    node_weight = greatest(col("n_shingles"), lit(BLOCK_SHINGLES // BLOCK_NODES))
    component_weights = members.groupBy("bucket", "root").agg(
        F.sum(node_weight).alias("fill")
    )
    buckets = component_weights.groupBy("bucket").agg(
        F.max(struct("fill", "root")).alias("core"), F.sum("fill").alias("fill")
    )
    buckets = buckets.filter("core.fill < fill").selectExpr(
        "bucket",
        "core.root as core_root",
        f"ceil((fill - core.fill) / {BLOCK_SHINGLES}) as stray_blocks",
        f"ceil(core.fill / {BLOCK_SHINGLES}) as core_blocks",
    )
    node_blocks = join_dimension(members, buckets, "bucket", "inner").selectExpr(
        "bucket",
        "node",
        "root",
        "root != core_root as is_stray",
        "if(is_stray, pmod(xxhash64(node), stray_blocks), stray_blocks + pmod(xxhash64(node), core_blocks)) as block",
        "stray_blocks + if(is_stray, core_blocks, 0) as partners",
    )
    block_pairs = node_blocks.withColumn(
        "partner", expr("explode(sequence(0, partners - 1))")
    ).filter("partner != block")
    return block_pairs.selectExpr(
        "bucket",
        "least(block, partner) as row",
        "greatest(block, partner) as column",
        "node",
        "root",
        "is_stray",
    )


def _find_tile_edges(
    tile: pa.Table, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Compare non-core nodes with all others via incidence matrix products; return a forest over component roots."""
    shingles = tile["shingles"].combine_chunks()
    roots = tile["root"].to_numpy()
    non_core = np.flatnonzero(tile["is_stray"].to_numpy())
    sizes = shingles.value_lengths().to_numpy().astype(np.int64)
    codes = shingles.flatten().dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(codes) > 1
    rows = segment_ids(sizes)[is_shared[codes]]
    columns = np.cumsum(is_shared)[codes[is_shared[codes]]] - 1

    intersection_sizes = np.zeros((len(non_core), len(tile)), np.int64)
    n_columns = np.count_nonzero(is_shared)
    for start in range(0, n_columns, SHINGLES_PER_PRODUCT):
        incidence = np.zeros(
            (len(tile), min(SHINGLES_PER_PRODUCT, n_columns - start)), np.float32
        )
        in_chunk = (columns >= start) & (columns < start + SHINGLES_PER_PRODUCT)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersection_sizes += (incidence[non_core] @ incidence.T).astype(np.int64)
    is_match = _is_similar(intersection_sizes, sizes[non_core, None] + sizes, threshold)
    src, dst = np.nonzero(is_match & (roots[non_core, None] != roots))
    return union_find(roots[non_core[src]], roots[dst])


def _assign_components(
    sketches: DataFrame, nodes: DataFrame, components: DataFrame
) -> DataFrame:
    nodes = _with_roots(nodes.drop("bands"), components)
    first_by_component = nodes.groupBy("root").agg(F.min("first").alias("first"))
    first_by_set = join_dimension(
        nodes.drop("first"), first_by_component, "root", "inner"
    ).select(*_SET_KEY, "first")
    return join_dimension(sketches.drop("bands"), first_by_set, _SET_KEY).selectExpr(
        "doc_id",
        *ROW_KEY,
        "n_shingles",
        "coalesce(first.doc_id, doc_id) as component_id",
        "doc_id <=> component_id as kept",
        "first is null or (first.id_hash = id_hash and first.text_hash = text_hash) as is_first",
    )
