"""Uniform random shuffle into exact-size shards, using a hypergeometric communication matrix.

Rows are first hashed into blocks. The number of rows each block sends to each shard is sampled from
its distribution under a uniformly random permutation. Each block is permuted and split by those
counts, the splits are exchanged, and each shard is permuted again (Gustedt, 2008). Executors run
only built-in Spark functions.
"""

import json
import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankcast.llm.frames import column, row_hash, with_duplicate_index, with_group_index

_MIN_BLOCKS = 256
_MAX_CELLS = 4_000_000


def shuffle_into_shards(
    df: DataFrame, shards: int, seed: int = 42, rows_per_block: int = 50_000
) -> DataFrame:
    """Assign each row a ``shard`` in ``[0, shards)`` and a zero-based ``slot`` within that shard.

    Shard sizes differ by at most one row. The result depends only on the row values and arguments,
    not on input order or partitioning, so task retries are deterministic.

    Nulls, empty texts and long texts need no special handling. Duplicate rows are assigned
    independently. Empty input returns no rows. Existing ``shard`` and ``slot`` columns are
    overwritten. Only the communication matrix is built on the driver and broadcast. It is capped at
    four million cells; once the cap is reached, blocks grow beyond ``rows_per_block``.
    """
    if not 0 < shards <= _MAX_CELLS:
        raise ValueError(f"the number of shards must be from 1 to {_MAX_CELLS}")
    df = df.drop("shard", "slot")
    n_blocks = min(
        max(_MIN_BLOCKS, math.ceil(df.count() / rows_per_block)), _MAX_CELLS // shards
    )
    row_struct = F.struct(*map(column, df.columns)).alias("row")
    keyed = with_duplicate_index(df.select(row_struct, row_hash(df, seed).alias("key")))
    block_id = F.pmod(F.xxhash64(F.lit("block"), "key", "copy"), F.lit(n_blocks))
    keyed = keyed.withColumn("block", block_id.cast("int"))
    block_counts = dict(keyed.groupBy("block").count().collect())
    matrix = sample_communication_matrix(
        [block_counts.get(block, 0) for block in range(n_blocks)], shards, seed
    )
    split_points = F.from_json(
        F.lit(json.dumps(matrix.cumsum(axis=1).tolist())), "array<array<bigint>>"
    )
    routing_table = df.sparkSession.range(1).select(
        F.posexplode(split_points).alias("block", "cuts")
    )

    def assign_shard_and_lane(ranked: DataFrame) -> DataFrame:
        """Binary search the block's split points for each rank's shard; add a ``lane`` salt."""
        ranked = ranked.withColumn("shard", F.lit(0))
        shard = F.col("shard")
        for step in (2**bit for bit in reversed(range(shards.bit_length()))):
            is_past_split = F.get("cuts", shard + step - 1) <= F.col("rank")
            ranked = ranked.withColumn(
                "shard", F.when(is_past_split, shard + step).otherwise(shard)
            )
        lane = F.pmod(
            F.hash(F.lit(seed), "block", "rank"),
            F.lit(math.ceil(4 * n_blocks / shards)),
        )
        return ranked.withColumn("lane", lane).drop("cuts")

    block_window = Window.partitionBy("block").orderBy(
        F.hash("key", "copy"), "key", "copy"
    )
    rank = F.row_number().over(block_window).cast("long") - 1
    assigned = assign_shard_and_lane(
        keyed.withColumn("rank", rank).join(F.broadcast(routing_table), "block")
    )

    # Shard and lane depend only on block and rank, so lanes can be sized without scanning the input.
    block_size = F.element_at("cuts", -1)
    ranks = F.explode(F.sequence(F.lit(0), block_size - 1))
    block_ranks = (
        routing_table.filter(block_size > 0)
        .repartition(max(1, n_blocks // 64))
        .withColumn("rank", ranks)
    )
    sort_keys = [F.xxhash64(F.lit(seed), "block", "rank"), "block", "rank"]
    return with_group_index(
        assigned, "shard", sort_keys, assign_shard_and_lane(block_ranks)
    ).select("row.*", "shard", "slot")


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned into ``shard=<n>`` directories, with each file sorted by slot."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def sample_communication_matrix(
    block_sizes: list[int], shards: int, seed: int
) -> np.ndarray:
    """Sample how many rows each block sends to each shard, drawing slots without replacement."""
    rng = np.random.default_rng(seed)
    base_size, remainder = divmod(sum(block_sizes), shards)
    free_slots = base_size + (np.arange(shards) < remainder)
    matrix = np.zeros((len(block_sizes), shards), np.int64)
    for block, size in enumerate(block_sizes):
        if size:
            matrix[block] = _sample_hypergeometric(rng, free_slots, size)
            free_slots -= matrix[block]
    return matrix


def _sample_hypergeometric(
    rng: np.random.Generator, population: np.ndarray, sample_size: int
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample from a population of any size.

    NumPy only supports populations below one billion. Sampling from a random subset has the same
    distribution as sampling from the whole population, so binomial thinning is applied first.
    """
    fraction = min(1.0, (2 * sample_size + 64) / population.sum())
    while (thinned := rng.binomial(population, fraction)).sum() < sample_size:
        continue
    return rng.multivariate_hypergeometric(thinned, sample_size)
