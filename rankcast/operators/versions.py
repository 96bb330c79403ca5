"""Deduplicate, upsert and compare cut-offs that were published more than once.

Deduplication uses aggregations rather than windows, so partial aggregation reduces any number of
duplicates of a cut-off to one row per task before the shuffle.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankcast.functions.joins import lookup_join
from rankcast.operators.snapshots import LOAD_ORDER
from rankcast.schemas import (
    CUTOFF_KEY,
    CUTOFF_VALUE_COLUMNS,
    CUTOFFS,
    PUBLISHED_LIST_KEY,
    RANK_COLUMNS,
)
from rankcast.sources.scratch import materialize


def get_latest_by_id(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the highest ``id`` per key with its two ranks, even if null, and any extra aggregates."""
    ranks = [F.max_by(name, "id").alias(name) for name in RANK_COLUMNS]
    return df.groupBy(*keys).agg(F.max("id").alias("id"), *ranks, *extra_aggs)


def get_latest_by_file(valid_records: DataFrame) -> DataFrame:
    """Return each cut-off's ranks from its last record in the most recently modified file."""
    latest = F.max(F.struct(*LOAD_ORDER, *RANK_COLUMNS))
    ranks = [latest[name].alias(name) for name in RANK_COLUMNS]
    return valid_records.groupBy(*CUTOFF_KEY).agg(*ranks).select(*CUTOFF_VALUE_COLUMNS)


def apply_republished_lists(
    stored: DataFrame, validated_records: DataFrame
) -> DataFrame:
    """Apply every edition of the published lists in ``validated_records`` to the ``stored`` cut-offs.

    An edition is a file with at least one valid record for the list; ``stored`` counts as the oldest.
    A cut-off keeps its latest valid ranks if it appears in every later edition, and is dropped otherwise.
    """
    edition = F.col("edition")
    edition_key = [*PUBLISHED_LIST_KEY, "edition"]
    records = validated_records.filter("record_no > 1").withColumn(
        "edition", F.struct("modified_at", "path")
    )
    valid = records.filter("reason is null")
    invalid = records.filter("reason is not null")

    # The stored edition is represented by null, which compares as older than every file.
    edition_or_stored = F.explode(F.array(edition, F.lit(None))).alias("edition")
    newest_first = Window.partitionBy(*PUBLISHED_LIST_KEY).orderBy(edition.desc())
    editions = valid.select(*PUBLISHED_LIST_KEY, edition_or_stored).distinct()
    editions = materialize(
        editions.withColumn("later", F.row_number().over(newest_first) - 1)
    )

    version = F.struct(edition, "record_no", *RANK_COLUMNS).alias("version")
    versions = valid.unionByName(stored, allowMissingColumns=True).select(
        *CUTOFF_KEY, version
    )
    invalid_keys = lookup_join(invalid, editions, edition_key, "left_semi").select(
        *CUTOFF_KEY, edition
    )
    later_editions = F.filter(
        "garbled_in", lambda other: edition.isNull() | (other > edition)
    )
    latest = (
        versions.unionByName(invalid_keys, allowMissingColumns=True)
        .groupBy(*CUTOFF_KEY)
        .agg(
            F.max("version").alias("version"),
            F.collect_set(edition).alias("garbled_in"),
        )
        .filter("version is not null")
        .select(*CUTOFF_KEY, "version.*", "garbled_in")
        .select(
            *CUTOFF_VALUE_COLUMNS, edition, F.size(later_editions).alias("named_since")
        )
    )
    joined = lookup_join(latest, editions, edition_key, "left")
    return joined.filter(F.col("named_since") == F.zeroifnull("later")).select(
        *CUTOFF_VALUE_COLUMNS
    )


def compact(cutoffs: DataFrame) -> DataFrame:
    """Deduplicate cut-offs to their latest version, with a version count and whether ranks changed."""

    def has_multiple_values(rank_col: str) -> Column:
        is_partly_null = F.bool_or(F.isnull(rank_col)) & F.bool_or(
            F.isnotnull(rank_col)
        )
        return is_partly_null | ~F.min(rank_col).eqNullSafe(F.max(rank_col))

    version_count = F.count("*").alias("versions")
    was_corrected = reduce(or_, map(has_multiple_values, RANK_COLUMNS)).alias(
        "was_corrected"
    )
    latest = get_latest_by_id(cutoffs, CUTOFF_KEY, version_count, was_corrected)
    return latest.select(*CUTOFFS.names, "versions", "was_corrected")


def merge(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into ``target``, both unique per cut-off. Even null batch ranks overwrite.

    ``action`` is 'inserted', 'kept', 'unchanged' or 'updated'.
    """
    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "kept")
        .when(_has_same_ranks(), "unchanged")
        .otherwise("updated")
    )
    ranks = {name: F.coalesce("new", "old")[name] for name in RANK_COLUMNS}
    previous_closing_rank = F.col("old.closing_rank").alias("previous_closing_rank")
    merged = _join_versions(target, batch).withColumns(ranks)
    return merged.select(
        *CUTOFF_VALUE_COLUMNS, action.alias("action"), previous_closing_rank
    )


def find_revisions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the cut-offs that are 'added', 'withdrawn' or 'changed' in lists present on both sides.

    A list is one institute's round. A list missing from either side wasn't republished and is ignored.
    """
    joined = materialize(_join_versions(old, new))
    shared_lists = (
        joined.groupBy(*PUBLISHED_LIST_KEY)
        .agg(F.least(F.count("old"), F.count("new")).alias("rows"))
        .filter(F.col("rows") > 0)
    )
    change_type = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "withdrawn")
        .when(~_has_same_ranks(), "changed")
    )
    ranks = [
        F.col(side)[name].alias(f"{side}_{name}")
        for side in ("old", "new")
        for name in RANK_COLUMNS
    ]
    comparable = lookup_join(joined, shared_lists, PUBLISHED_LIST_KEY, "left_semi")
    return comparable.filter(change_type.isNotNull()).select(
        *CUTOFF_KEY, change_type.alias("change"), *ranks
    )


def _join_versions(old: DataFrame, new: DataFrame) -> DataFrame:
    old_ranks = old.select(*CUTOFF_KEY, F.struct(*RANK_COLUMNS).alias("old"))
    new_ranks = new.select(*CUTOFF_KEY, F.struct(*RANK_COLUMNS).alias("new"))
    return old_ranks.join(new_ranks, list(CUTOFF_KEY), "full")


def _has_same_ranks() -> Column:
    return reduce(
        and_,
        [F.col("old")[name].eqNullSafe(F.col("new")[name]) for name in RANK_COLUMNS],
    )
