"""Length-bucketed batching, with bucket boundaries chosen to minimize padding."""

from bisect import bisect_left
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankcast.llm.frames import with_group_index
from rankcast.sources.scratch import stage_as_parquet

# Each bucket is salted into lanes for parallel indexing, in proportion to its sequence count.
_MIN_LANES = 1024
_LANE_ROWS = 1_000_000


@dataclass(frozen=True)
class BatchConfig:
    max_length: int = 2048
    """Maximum sequence length. Longer documents are split into multiple sequences."""
    buckets: int = 16
    token_budget: int = 65_536
    """Maximum number of tokens per batch, including padding."""
    seed: int = 42

    def __post_init__(self) -> None:
        if self.buckets < 1 or not 0 < self.max_length <= self.token_budget:
            raise ValueError(
                "there must be a bucket, and the longest sequence must fit a batch"
            )


def plan_batches(
    docs: DataFrame, length: Column, config: BatchConfig = BatchConfig()
) -> DataFrame:
    """Split documents of ``length`` tokens into sequences and assign each sequence to a batch.

    Returns one row per sequence, covering ``n_tokens`` tokens of ``doc_id`` from ``token_start``.
    A sequence is padded to the ``padded_length`` of its ``bucket`` and placed at row ``position``
    of batch ``batch_id``. Batches are numbered from 0, mix documents randomly, and are full except
    for the last one in each bucket.

    Every token belongs to exactly one sequence, regardless of document length. Documents with null
    or zero length produce no sequences. Rows with null or duplicate ids are packed normally. The
    seed determines the order of equal-length sequences. Empty input returns no rows. Other columns
    are dropped. Only the length histogram (one count per length up to the maximum) is collected to
    the driver.
    """
    lengths = stage_as_parquet(
        docs.select("doc_id", length.cast("long").alias("length")), "lengths"
    )
    token_starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(config.max_length))
    n_tokens = F.least(
        F.col("length") - F.col("token_start"), F.lit(config.max_length)
    ).cast("int")
    sequences = lengths.filter("length > 0").withColumn(
        "token_start", F.explode(token_starts)
    )
    sequences = sequences.select("doc_id", "token_start", n_tokens.alias("n_tokens"))

    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    boundaries = optimal_bucket_boundaries(histogram, config.buckets) or [
        config.max_length
    ]
    bucket_counts = np.zeros(len(boundaries), np.int64)
    for seq_length, count in histogram.items():
        bucket_counts[bisect_left(boundaries, seq_length)] += count
    batch_sizes = [config.token_budget // boundary for boundary in boundaries]
    batch_offsets = [
        0,
        *np.cumsum(np.ceil(bucket_counts / batch_sizes), dtype=np.int64).tolist(),
    ]

    def lookup_by_bucket(values: list[int]) -> Column:
        return F.lit(values)[F.col("bucket")]

    key_columns = sequences.columns
    shuffle_key = F.xxhash64(F.lit(config.seed), *key_columns)
    rows_per_lane = min(_LANE_ROWS, bucket_counts.sum() // _MIN_LANES + 1)
    lane_counts = [int(count // rows_per_lane) + 1 for count in bucket_counts]
    bucket = F.size(
        F.filter(F.lit(boundaries), lambda boundary: boundary < F.col("n_tokens"))
    )
    sequences = sequences.withColumn("bucket", bucket)
    sequences = sequences.withColumn(
        "lane", F.pmod(shuffle_key, lookup_by_bucket(lane_counts))
    )
    indexed = with_group_index(
        sequences, "bucket", [shuffle_key, *key_columns], sequences
    )
    return indexed.withColumn("capacity", lookup_by_bucket(batch_sizes)).select(
        *key_columns,
        "bucket",
        lookup_by_bucket(boundaries).alias("padded_length"),
        (lookup_by_bucket(batch_offsets) + F.expr("slot div capacity")).alias(
            "batch_id"
        ),
        (F.col("slot") % F.col("capacity")).cast("int").alias("position"),
    )


def build_padded_batches(
    plan: DataFrame, encoded: DataFrame, pad_id: int = 0
) -> DataFrame:
    """Return one row per planned batch, with ``doc_ids``, ``lengths`` and padded ``input_ids``.

    ``encoded`` must have one row of token ``ids`` per ``doc_id``. Each output row stays within the
    token budget.
    """
    ids = F.slice("ids", (F.col("token_start") + 1).cast("int"), F.col("n_tokens"))
    padding = F.array_repeat(F.lit(pad_id), F.col("padded_length") - F.col("n_tokens"))
    row = F.struct(
        "position", "doc_id", "n_tokens", F.concat(ids, padding).alias("ids")
    )
    batches = plan.join(encoded.select("doc_id", "ids"), "doc_id").groupBy("batch_id")
    return batches.agg(F.sort_array(F.collect_list(row)).alias("rows")).selectExpr(
        "batch_id",
        "rows.doc_id as doc_ids",
        "rows.n_tokens as lengths",
        "rows.ids as input_ids",
    )


def optimal_bucket_boundaries(histogram: dict[int, int], max_buckets: int) -> list[int]:
    """Return up to ``max_buckets`` padded lengths that minimize the total padded token count.

    Uses dynamic programming: ``cost[end]`` is the minimum token count for the ``end`` shortest
    lengths with the buckets added so far. Each additional bucket tries every possible split point.
    """
    lengths = sorted(histogram)
    cum_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    cost = cum_counts * [0, *lengths]
    backpointers = []
    for _ in range(min(max_buckets, len(lengths)) - 1):
        prev_cost = cost.copy()
        splits = np.zeros(len(cost), int)
        for end, boundary in enumerate(lengths, 1):
            candidate_costs = (
                prev_cost[:end] + (cum_counts[end] - cum_counts[:end]) * boundary
            )
            splits[end] = candidate_costs.argmin()
            cost[end] = candidate_costs[splits[end]]
        backpointers.append(splits)
    ends = [len(lengths)]
    for splits in reversed(backpointers):
        ends.append(splits[ends[-1]])
    return [lengths[end - 1] for end in reversed(ends) if end]
