"""Join helpers for nullable or skewed keys and size-based broadcast hints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 64 * 2**20

# Approximate size of a row with a few numeric columns in a broadcast table.
ROW_OVERHEAD_BYTES = 64


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a null-safe inner, left, semi or anti join on shared key columns, which may be skewed.

    Null keys match each other. A null-safe join also gets its own shuffle, whereas a plain join
    would reuse the shuffle of an adjacent aggregation on the same keys. Adaptive query execution
    can't split a shared shuffle, so a plain join would leave all rows of a hot key in one task.
    """
    aliases = {key: f"_looked_up_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def estimate_table_bytes(text: str) -> Column:
    """Return an aggregate estimating the size of a table of ``text`` plus one numeric column."""
    return F.sum(F.zeroifnull(F.octet_length(text)) + ROW_OVERHEAD_BYTES)


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if ``df`` is within the size limit, and a sort-merge join otherwise."""
    return df.hint("broadcast" if size_bytes <= BROADCAST_LIMIT_BYTES else "merge")


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes; negative means disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
