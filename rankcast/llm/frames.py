"""DataFrame transformations shared by the corpus operators."""

import gc
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rankcast.functions.joins import ROW_OVERHEAD_BYTES, broadcast_if_small, lookup_join
from rankcast.llm.words import CHUNK_BYTES, chunks
from rankcast.sources.scratch import materialize, stage_as_parquet

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MAX_TASKS = 200_000
_LANE_BITS = 16


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping any dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns, replacing columns with the same names."""
    name = unique_column_name(df, "_fields")
    df = df.withColumn(name, struct)
    fields = df.schema[name].dataType.names
    return df.withColumns({field: F.col(name)[field] for field in fields}).drop(name)


def row_hash(df: DataFrame, *seeds: object) -> Column:
    """Hash all columns, including nulls. Types that Spark cannot hash are cast to string."""
    values = [
        (
            column(name).cast("string")
            if "map<" in dtype or "variant" in dtype
            else column(name)
        )
        for name, dtype in df.dtypes
    ]
    return F.xxhash64(*map(F.lit, seeds), *values, *map(F.isnull, values))


def with_duplicate_index(df: DataFrame) -> DataFrame:
    """Add ``copy``, a zero-based row index within each ``key``, for groups of any size.

    Duplicate rows cannot be distinguished by hashing their values, but can be by hashing ``key``
    and ``copy``. Only rows with a duplicate key are numbered. Their positions are materialized
    first, so task retries produce the same result.
    """
    first_index = F.lit(0).cast("long")
    duplicate_keys = stage_as_parquet(
        df.groupBy("key").count().where("count > 1").select("key"), "repeats"
    )
    if duplicate_keys.isEmpty():
        return df.withColumn("copy", first_index)
    duplicate_keys = with_join_hint(duplicate_keys)
    duplicates_df = lookup_join(df, duplicate_keys, ["key"], "semi")
    duplicates_df = materialize(
        duplicates_df.withColumn("position", F.monotonically_increasing_id())
    )
    duplicates_df = duplicates_df.withColumn(
        "lane", F.shiftright("position", _LANE_BITS)
    )
    indexed_df = with_group_index(
        duplicates_df, "key", ["position"], duplicates_df
    ).select(*df.columns, "slot")
    return (
        lookup_join(df, duplicate_keys, ["key"], "anti")
        .withColumn("copy", first_index)
        .union(indexed_df)
    )


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " "))


def word_count(text: Column | str) -> Column:
    """Count the words in a text, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(WORD_PATTERN)))


def with_join_hint(
    df: DataFrame, row_bytes: Column | int = ROW_OVERHEAD_BYTES
) -> DataFrame:
    """Hint a staged table for a broadcast join if it is small, or a shuffle join otherwise."""
    return broadcast_if_small(df, df.select(F.sum(F.lit(row_bytes))).first()[0] or 0)


def with_lookup_struct(
    df: DataFrame, key: Column, lookup_df: DataFrame, name: str
) -> DataFrame:
    """Left join ``lookup_df`` on its ``key`` column, adding the match as a struct (null if none).

    The join key is computed before the join, so text needed only for the key is not shuffled.
    """
    join_key = unique_column_name(df, f"{name}_key")
    struct_df = lookup_df.select(
        F.col("key").alias(join_key), F.struct(*lookup_df.columns[1:]).alias(name)
    )
    return df.withColumn(join_key, key).join(struct_df, join_key, "left").drop(join_key)


def chunked_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to size-bounded chunks of whole texts."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in chunks(texts, chunk_bytes):
                yield func(texts[chunk])
            _release_memory()

    # Mark as nondeterministic so Spark does not copy the UDF into a filter and evaluate it twice.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()


def map_text_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map chunks of rows, bounded by ``text`` size, to the columns that ``func`` returns."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch["text"], chunk_bytes):
                yield pa.record_batch(func(batch[chunk]))
            _release_memory()

    return df.mapInArrow(process_batches, schema)


def repartition_evenly(df: DataFrame, group_id_col: str, num_groups: int) -> DataFrame:
    """Distribute groups with ids in ``[0, num_groups)`` evenly across partitions."""
    return df.repartitionById(min(num_groups, _MAX_TASKS), group_id_col)


def apply_cogrouped(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Cogroup both DataFrames by ``keys`` and apply ``func`` to each pair of groups."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    # Timestamps arrive in the session time zone but must be returned in UTC.
    arrow_schema = to_arrow_schema(schema)
    cogrouped = left.groupBy(*keys).cogroup(right.toDF(*right.columns).groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda lhs, rhs: func(lhs, rhs).cast(arrow_schema), schema
    )


def with_group_index(
    df: DataFrame, group_col: str, order_by: Sequence, sizing_df: DataFrame
) -> DataFrame:
    """Add ``slot``, a zero-based row index within each group, ordered by ``lane`` and ``order_by``.

    Each group is split by ``lane`` into window partitions that are numbered independently, so a
    group can be of any size. ``sizing_df`` must have the same row count per group and lane as
    ``df``, and should be cheaper to compute.
    """
    lane_window = Window.partitionBy(group_col).orderBy("lane")
    lane_offsets = sizing_df.groupBy(group_col, "lane").count()
    lane_offsets = lane_offsets.withColumn(
        "count", F.sum("count").over(lane_window) - F.col("count")
    )
    index_in_lane = (
        F.row_number().over(Window.partitionBy(group_col, "lane").orderBy(*order_by))
        - 1
    )
    indexed_df = df.withColumn("slot", index_in_lane).join(
        lane_offsets.hint("merge"), [group_col, "lane"]
    )
    return indexed_df.withColumn("slot", F.col("slot") + F.col("count")).drop("count")


def _release_memory() -> None:
    """Free unused memory, since reused workers would retain old models and peak allocations."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
