"""Exact maximum inner product search with pivot-based pruning (Mico et al., LAESA, 1994).

The pivot table stores every vector's distance to each pivot. By the triangle inequality, the largest difference
between a query's and a candidate's pivot distances is a lower bound on the distance between them, which gives an upper
bound on their inner product. Candidates are scored in order of that bound until none can reach the k-th best score.

Vectors are partitioned into blocks of bounded size, ordered by nearest pivot. A query first searches the block it would
be assigned to, then the remaining blocks in waves of increasing size, using its current k-th match as the pruning
threshold. The number of intermediate matches therefore scales with the number of waves, not the number of blocks.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_remove,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from ledgerlake.llm.arrays import concat_ranges
from ledgerlake.llm.frames import (
    arrow_schema,
    map_batches,
    record_batch,
    get_column_type,
)
from ledgerlake.sources.scratch import materialize, make_rolling_materializer

QUERIES_PER_TILE = 2048
QUERIES_PER_STEP = 32
ROWS_PER_STEP = 128
# Each wave multiplies the number of searched blocks by roughly this factor.
WAVE_GROWTH_FACTOR = 8
# Pivot distances are quantized to 16-bit integers, with this many levels up to a tile's maximum distance.
DISTANCE_LEVELS = 30_000
# Bounds are relaxed by this fraction of the squared norms, which far exceeds any rounding error.
ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class PivotTable:
    """An index of all valid vectors with their pivot distances, and the number of vectors nearest to each pivot."""

    rows: DataFrame
    pivots: np.ndarray
    cell_sizes: list[int]
    block_rows: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        n_pivots: int = 32,
        pivot_sample_size: int = 1024,
        block_rows: int = 2048,
    ) -> "PivotTable":
        """Index each `embedding` by `vec_id`, selecting well-separated pivots from `pivot_sample_size` rows.

        Rows are dropped if their id or vector is null, if a component is null or not finite, or if the squared
        norm is at least 2 ** 63. Shorter vectors are treated as zero-padded.
        """
        valid_vectors = _filter_valid_vectors(vectors)
        sample = (
            valid_vectors.orderBy(xxhash64("vec_id"), "embedding")
            .limit(pivot_sample_size)
            .toArrow()
        )
        pivots = _select_pivots(_to_matrix(sample["embedding"]).astype(float), n_pivots)
        rows = materialize(_with_pivot_distances(valid_vectors, pivots))
        cell_sizes = dict(rows.groupBy("cell").count().collect())
        return cls(
            rows,
            pivots,
            [cell_sizes.get(cell, 0) for cell in range(len(pivots))],
            block_rows,
        )

    def search(
        self, queries: DataFrame, k: int, exclude_self: bool = True
    ) -> DataFrame:
        """Return the top `k` matches per query (`vec_id`, `embedding`): `query_id`, 1-based `rank`, `vec_id`, `score`.

        Scores are inner products, and are exact 64-bit integers if both sides are integral. Ties are broken by the
        smaller id, and a query with fewer than `k` candidates returns them all. Queries are validated like indexed
        rows. Queries are deduplicated, while duplicate indexed rows are ranked separately. Other columns are
        ignored. The result is empty if there are no queries or no indexed rows.
        """
        if k < 1:
            raise ValueError("k must be at least 1.")
        queries = _with_pivot_distances(
            _filter_valid_vectors(queries).distinct(), self.pivots
        )
        queries = materialize(
            queries.withColumns(
                {"query": monotonically_increasing_id(), "block": self._block()}
            )
        )
        block_counts = queries.groupBy("block").count()
        n_queries, max_block_queries = block_counts.selectExpr(
            "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
        ).first()

        rows = self.rows.withColumn("block", self._block())
        checkpoint = make_rolling_materializer()
        null_match = lit(None).cast(f"struct<{_match_fields_ddl(queries, rows)}>")
        top_matches = checkpoint(
            _search_blocks(
                queries.withColumn("to_beat", null_match),
                rows,
                max_block_queries,
                k,
                exclude_self,
            )
        )

        n_blocks = -(-sum(self.cell_sizes) // self.block_rows)
        for is_in_wave in _iter_wave_predicates(n_blocks):
            blocks = array_remove(
                F.filter(sequence(lit(0), lit(n_blocks - 1)), is_in_wave), col("block")
            )
            probes = queries.join(
                _get_kth_matches(top_matches, k), "query", "left"
            ).withColumn("block", explode(blocks))
            wave_matches = _search_blocks(
                probes,
                rows.filter(is_in_wave(col("block"))),
                n_queries,
                k,
                exclude_self,
            )
            top_matches = checkpoint(
                _rank_top_k(top_matches.union(wave_matches), k).drop("rank")
            )
        return _rank_top_k(top_matches, k).select("query_id", "rank", "vec_id", "score")

    def _block(self) -> Column:
        """Return each row's block id: rows are ordered by cell, salted within each cell, and split into blocks."""
        start = lit(list(accumulate(self.cell_sizes, initial=0)))[col("cell")]
        size = greatest(lit(self.cell_sizes)[col("cell")], lit(1))
        return floor((start + pmod("salt", size)) / self.block_rows).cast("int")


def _iter_wave_predicates(n_blocks: int) -> Iterator[Callable[[Column], Column]]:
    """Return one predicate per wave, such that each block id matches exactly one.

    Each wave selects blocks at a regular stride, so that it samples all cells. A single block needs no waves, since
    every query searches it in the initial pass.
    """
    strides = [1]
    while strides[-1] < n_blocks:
        strides.append(strides[-1] * WAVE_GROWTH_FACTOR)
    strides = strides[-2::-1]

    def make_wave_predicate(stride: int) -> Callable[[Column], Column]:
        return (
            lambda block: coalesce(
                *(when(block % divisor == 0, divisor) for divisor in strides)
            )
            == stride
        )

    return map(make_wave_predicate, strides)


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).filter(col("rank") <= k)


def _get_kth_matches(matches: DataFrame, k: int) -> DataFrame:
    return (
        _rank_top_k(matches, k)
        .filter(col("rank") == k)
        .select("query", struct("vec_id", "score").alias("to_beat"))
    )


def _match_fields_ddl(queries: DataFrame, rows: DataFrame) -> str:
    is_integral = (
        get_column_type(queries, "embedding")
        == get_column_type(rows, "embedding")
        == "array<bigint>"
    )
    return f"vec_id {get_column_type(rows, 'vec_id')}, score {'bigint' if is_integral else 'double'}"


def _search_blocks(
    probes: DataFrame,
    rows: DataFrame,
    max_block_queries: int,
    k: int,
    exclude_self: bool,
) -> DataFrame:
    """Return each query's top matches in the `block` it probes. A tile pairs one block with a batch of queries."""
    n_batches = 1 + max_block_queries // QUERIES_PER_TILE
    probes = probes.withColumn("batch", pmod(F.hash("query"), lit(n_batches)))
    rows = rows.withColumn("batch", explode(sequence(lit(0), lit(n_batches - 1))))
    schema = f"query bigint, query_id {get_column_type(probes, 'vec_id')}, {_match_fields_ddl(probes, rows)}"
    pa_schema = arrow_schema(schema)

    def search_tile(queries: pa.Table, block: pa.Table) -> pa.Table:
        if not len(queries) or not len(block):
            return pa_schema.empty_table()
        query_idx, ids, scores = _search_tile(
            queries, block.sort_by("vec_id"), k, exclude_self
        )
        query_rows = (
            queries.select(["query", "vec_id", "to_beat"])
            .flatten()
            .combine_chunks()
            .to_batches()[0]
            .take(query_idx)
        )
        matches = record_batch(
            (query_rows["query"], query_rows["vec_id"], ids, scores), pa_schema
        )
        score_differs = pc.not_equal(matches["score"], query_rows["to_beat.score"])
        wins_tiebreak = pc.less(matches["vec_id"], query_rows["to_beat.vec_id"])
        return pa.table(
            matches.filter(pc.or_(score_differs, wins_tiebreak).fill_null(True))
        )

    tiles = probes.groupBy("block", "batch").cogroup(rows.groupBy("block", "batch"))
    return tiles.applyInArrow(search_tile, schema)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    vectors = vectors.select("vec_id", "embedding")
    is_integral = isinstance(vectors.schema[1].dataType.elementType, IntegralType)
    squared_norm = aggregate(
        "embedding", lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    valid_vectors = vectors.filter(col("vec_id").isNotNull() & (squared_norm < 2.0**63))
    return valid_vectors.withColumn(
        "embedding",
        col("embedding").cast("array<bigint>" if is_integral else "array<double>"),
    )


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    lengths = lists.value_lengths().to_numpy()
    values = lists.flatten().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=0)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=float).sum(axis=1)


def _pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    n_dims = min(vectors.shape[1], pivots.shape[1])
    products = vectors[:, :n_dims] @ pivots[:, :n_dims].T
    return np.sqrt(
        np.maximum(
            _squared_norms(vectors)[:, None] + _squared_norms(pivots) - 2 * products, 0
        )
    )


def _select_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Select the origin, whose bound is the product of the norms, then further pivots by farthest-first traversal."""
    pivots = np.zeros((1, sample.shape[1]))
    min_distances = np.full(len(sample), np.inf)
    while len(pivots) < n_pivots and min_distances.max(initial=0) > 0:
        pivots = np.vstack((pivots, sample[min_distances.argmax()]))
        min_distances = np.minimum(
            min_distances, np.linalg.norm(sample - pivots[-1], axis=1)
        )
    return pivots


def _with_pivot_distances(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def compute_distances(batch: pa.RecordBatch) -> Iterator[tuple]:
        distances = _pivot_distances(
            _to_matrix(batch["embedding"]).astype(float), pivots
        )
        distance_lists = pa.FixedSizeListArray.from_arrays(
            distances.astype(np.float32).ravel(), len(pivots)
        )
        yield batch["vec_id"], batch["embedding"], distance_lists, distances.argmin(
            axis=1
        )

    schema = f"""vec_id {get_column_type(vectors, "vec_id")}, embedding {get_column_type(vectors, "embedding")},
        distances array<float>, cell int"""
    return map_batches(vectors, compute_distances, schema).withColumn(
        "salt", xxhash64(monotonically_increasing_id())
    )


def _search_tile(
    queries: pa.Table, block: pa.Table, k: int, exclude_self: bool
) -> tuple:
    """Search a block sorted by id, in small batches of queries. Return each match's query index, id and score."""
    query_vectors = _to_matrix(queries["embedding"])
    vectors = _to_matrix(block["embedding"])
    query_sq_norms = _squared_norms(query_vectors)
    sq_norms = _squared_norms(vectors)
    n_dims = min(query_vectors.shape[1], vectors.shape[1])
    query_vectors = query_vectors[:, :n_dims]
    vectors = vectors[:, :n_dims]
    if (
        query_vectors.dtype.kind == vectors.dtype.kind == "i"
        and max(query_sq_norms.max(), sq_norms.max()) < 2**24
    ):
        # float32 represents products this small exactly and is the fastest type to multiply.
        query_vectors = query_vectors.astype(np.float32)
        vectors = vectors.astype(np.float32)
    distances = [
        _to_matrix(rows["distances"]).T.astype(float, order="C")
        for rows in (queries, block)
    ]
    scale = max(matrix.max() for matrix in distances) / DISTANCE_LEVELS or 1.0
    query_levels, levels = ((matrix / scale).astype(np.int16) for matrix in distances)
    ids = block["vec_id"].to_numpy()
    query_ids = queries["vec_id"].to_numpy()
    thresholds = (
        pc.struct_field(queries["to_beat"], "score")
        .cast(pa.float64(), safe=False)
        .fill_null(-np.inf)
        .to_numpy()
    )

    matches = []
    for start in range(0, len(queries), QUERIES_PER_STEP):
        chunk = slice(start, start + QUERIES_PER_STEP)
        min_distances = scale * _quantized_distance_lower_bounds(
            query_levels[:, chunk], levels
        )
        bounds = (
            (1 + ROUNDING_TOLERANCE) * (query_sq_norms[chunk, None] + sq_norms)
            - min_distances**2
        ) / 2
        if exclude_self:
            bounds[query_ids[chunk, None] == ids] = -np.inf
        query_idx, rows, scores = top_k_with_pruning(
            query_vectors[chunk], vectors, bounds, thresholds[chunk], k
        )
        matches.append((start + query_idx, rows, scores))
    query_idx, rows, scores = map(np.concatenate, zip(*matches, strict=True))
    return query_idx, ids[rows], scores


def _quantized_distance_lower_bounds(
    query_levels: np.ndarray, levels: np.ndarray
) -> np.ndarray:
    """Return the largest pivot distance difference per query and row, minus the maximum quantization error."""
    max_diffs = np.full((query_levels.shape[1], levels.shape[1]), 2, np.int16)
    for query_distances, row_distances in zip(query_levels, levels, strict=True):
        np.maximum(
            max_diffs, np.abs(query_distances[:, None] - row_distances), out=max_diffs
        )
    return max_diffs - 2


def top_k_with_pruning(
    queries: np.ndarray,
    vectors: np.ndarray,
    bounds: np.ndarray,
    thresholds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, row index and score of each query's top `k` rows that meet its threshold.

    Each query scores rows in batches, highest bound first, and stops when the next bound is below its k-th score.
    It continues on an equal bound, since that row could win the tie-break. A bound of -inf excludes a row.
    """
    order = np.argsort(-bounds, axis=1)
    active = np.arange(len(queries))
    thresholds = thresholds.copy()
    top_scores = np.full((len(queries), k), -np.inf)
    matches = []
    step = max(k, ROWS_PER_STEP)
    for start in range(0, len(vectors), step):
        active = active[bounds[active, order[active, start]] >= thresholds[active]]
        rows = order[active, start : start + step]
        scores = (vectors.take(rows, axis=0) @ queries[active, :, None])[..., 0]
        is_eligible = bounds[active[:, None], rows] > -np.inf
        top_scores[active] = np.partition(
            np.hstack((top_scores[active], np.where(is_eligible, scores, -np.inf))), -k
        )[:, -k:]
        thresholds[active] = np.maximum(thresholds[active], top_scores[active, 0])
        candidates = np.nonzero(is_eligible & (scores >= thresholds[active, None]))
        matches.append((active[candidates[0]], rows[candidates], scores[candidates]))
        if not len(active):
            break

    query_idx, rows, scores = map(np.concatenate, zip(*matches, strict=True))
    top_idx = np.lexsort((rows, -scores, query_idx))[
        concat_ranges(0, np.bincount(query_idx)) < k
    ]
    return query_idx[top_idx], rows[top_idx], scores[top_idx]
