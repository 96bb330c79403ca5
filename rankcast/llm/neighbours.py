"""Approximate nearest neighbour search using query-aware LSH with collision counting.

Each random projection of a block of vectors is stored as a sorted array. Windows centred on the
query's projections grow with the search radius, so hash tables never need rebuilding for wider
buckets (virtual rehashing). A vector that falls in enough windows becomes a candidate and is
verified by its exact distance (Huang et al., 2015). Every vector is indexed, and every block is
searched.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankcast.llm.frames import repartition_evenly, apply_cogrouped

_NEIGHBOURS_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class SearchConfig:
    neighbours: int = 10
    projections: int = 128
    window: float = 1.2
    """Half-width of a window, as a multiple of the search radius."""
    miss_probability: float = 0.05
    """Probability that a vector exactly at the search radius has too few collisions."""
    growth: float = 1.15
    """Minimum growth factor of the radius per iteration."""
    block_vectors: int = 8192
    block_queries: int = 8192
    seed: int = 42

    def __post_init__(self) -> None:
        if self.neighbours < 1 or self.growth <= 1 or not 0 < self.miss_probability < 1:
            raise ValueError(
                "a search needs a neighbour, a growth above 1 and a chance below 1"
            )

    @property
    def threshold(self) -> int:
        """The minimum collision count for a candidate, derived from the binomial CDF."""
        n = self.projections
        p = math.erf(self.window / math.sqrt(2))
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(
            k
            for k, probability in enumerate(cdf)
            if probability > self.miss_probability
        )


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, rules: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return each query's neighbours as ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The score is the exact
    Euclidean distance, with ties broken by the smaller id. A query never matches its own id. If
    there are fewer other vectors than requested, all of them are returned.

    Rows are skipped if the id is null, or if the vector is null, empty, all zeros or has a null or
    non-finite component. Only vectors of the same dimension are compared. Rows that share an id are
    deduplicated, keeping the smallest distance found. If either input is empty, so is the result.
    """
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    num_blocks = max(1, math.ceil(vectors.count() / rules.block_vectors))
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    num_batches = max(
        math.ceil(queries.count() / rules.block_queries),
        math.ceil(parallelism / num_blocks),
    )
    num_tasks = min(num_blocks * num_batches, 2**30)

    def assign_tiles(
        df: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        df = df.withColumn(
            bucket_col, F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(num_buckets))
        )
        df = df.withColumn(
            replica_col, F.expr(f"explode(sequence(0L, {num_replicas - 1}))")
        )
        task_id = ((F.col("block") * num_batches + F.col("batch")) % num_tasks).cast(
            "int"
        )
        return repartition_evenly(df.withColumn("task", task_id), "task", num_tasks)

    candidates_df = apply_cogrouped(
        assign_tiles(vectors, "block", num_blocks, "batch", num_batches),
        assign_tiles(queries, "batch", num_batches, "block", num_blocks),
        ["task", "block", "batch", "dimensions"],
        partial(_search_block, rules),
        "query_id long, vec_id long, score double",
    )
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    candidates_df = candidates_df.groupBy("query_id", "vec_id").agg(
        F.min("score").alias("score")
    )
    ranked_df = candidates_df.withColumn("rank", F.row_number().over(rank_window))
    ranked_df = ranked_df.filter(F.col("rank") <= rules.neighbours)
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding").cast("array<double>")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    columns = (
        F.col("vec_id").cast("long"),
        "embedding",
        F.size("embedding").alias("dimensions"),
    )
    return df.filter(is_valid).select(*columns).distinct()


class CollisionIndex:
    """An LSH index over a block of vectors, with one sorted array per random projection.

    The arrays are scaled, offset and concatenated, so one binary search covers all of them.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rules: SearchConfig):
        self.ids = ids
        self.vectors = vectors
        self.rules = rules
        self.threshold = rules.threshold
        self.verified = 0
        rng = np.random.default_rng(rules.seed)
        self.directions = rng.standard_normal((rules.projections, vectors.shape[1]))
        projected = np.nan_to_num(self.directions @ vectors.T)
        order = np.argsort(projected, axis=1)
        self.members = order.ravel().astype(np.min_scalar_type(len(ids)))
        self.extent = np.abs(projected).max() or 1.0
        self.origins = 8.0 * np.arange(rules.projections)[:, None]
        self.keys = self._keys(np.take_along_axis(projected, order, axis=1)).ravel()

    def search(self, query_id: int, query: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Widen the windows until enough neighbours are within the radius or all are verified."""
        centres = np.nan_to_num(self.directions @ query)[:, None]
        low = high = np.searchsorted(self.keys, self._keys(centres)[:, 0])
        collisions = np.zeros(len(self.ids), np.int64)
        is_visited = self.ids == query_id
        ids, scores = np.empty(0, np.int64), np.empty(0)
        radius = self._first_radius(low)
        while True:
            half_width = self.rules.window * radius
            bounds = np.searchsorted(
                self.keys, self._keys(centres + [-half_width, half_width])
            ).T
            starts, ends = (
                np.append(bounds[0], high).tolist(),
                np.append(low, bounds[1]).tolist(),
            )
            new_hits = np.concatenate(
                [self.members[span] for span in map(slice, starts, ends)]
            )
            collisions += np.bincount(new_hits, minlength=len(self.ids))
            low, high = bounds
            is_unbounded = not math.isfinite(half_width)
            candidates = np.flatnonzero(
                ((collisions >= self.threshold) | is_unbounded) & ~is_visited
            )
            if len(candidates):
                is_visited[candidates] = True
                ids, scores = self._verify(candidates, query, ids, scores)
            kth_distance = self._needed(scores)
            if kth_distance <= radius or is_visited.all():
                return ids, scores
            # Collisions grow roughly linearly with the radius, so skip radii with no candidates.
            estimated_growth = self.threshold / max(4, (collisions * ~is_visited).max())
            radius = min(
                kth_distance, radius * max(estimated_growth, self.rules.growth)
            )

    def _needed(self, scores: np.ndarray) -> float:
        """Return the k-th smallest distance so far, or infinity if fewer than k were found."""
        return scores[-1] if len(scores) == self.rules.neighbours else math.inf

    def _keys(self, projected: np.ndarray) -> np.ndarray:
        return self.origins + (projected / self.extent).clip(-2, 2)

    def _first_radius(self, positions: np.ndarray) -> float:
        """Estimate an initial radius at which a typical window covers about 1% of the block."""
        size = len(self.ids)
        last_positions = np.arange(1, len(positions) + 1) * size - 1
        near, far = (
            self.keys[np.minimum(positions + step, last_positions)]
            for step in (0, size // 200)
        )
        return float(max(np.median(far - near), 1e-9) * self.extent) or math.inf

    def _verify(
        self,
        candidates: np.ndarray,
        query: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        self.verified += len(candidates)
        kth_distance = self._needed(scores)
        differences = self.vectors[candidates]
        differences -= query
        ids = np.append(ids, self.ids[candidates])
        scores = np.append(
            scores, np.sqrt(np.square(differences, out=differences).sum(axis=1))
        )
        order = np.flatnonzero(scores <= kth_distance)
        order = order[np.lexsort((ids[order], scores[order]))]
        _, first_indices = np.unique(ids[order], return_index=True)
        top_k = order[np.sort(first_indices)[: self.rules.neighbours]]
        return ids[top_k], scores[top_k]


def _search_block(
    rules: SearchConfig, vectors: pa.Table, queries: pa.Table
) -> pa.Table:
    if not (vectors.num_rows and queries.num_rows):
        return _NEIGHBOURS_SCHEMA.empty_table()
    index = CollisionIndex(*_to_matrix(vectors), rules)
    query_ids, query_vectors = _to_matrix(queries)
    ids, scores = zip(*map(index.search, query_ids, query_vectors), strict=True)
    repeated_query_ids = np.repeat(query_ids, list(map(len, ids)))
    return pa.table(
        [repeated_query_ids, np.concatenate(ids), np.concatenate(scores)],
        schema=_NEIGHBOURS_SCHEMA,
    )


def _to_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table["embedding"].combine_chunks().flatten().to_numpy().astype(np.float64)
    return table["vec_id"].to_numpy(), values.reshape(table.num_rows, -1)
