"""Prediction intervals for cut-offs, based on empirical quantiles of past forecast errors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcast.functions.joins import ROW_OVERHEAD_BYTES, broadcast_if_small
from rankcast.ml.backtests import typical_past_cutoff
from rankcast.operators.leak_free import KEY
from rankcast.operators.ordered import exact_quantiles
from rankcast.sources.scratch import materialize

INTERVAL_QUANTILES = {"low_rank": 0.1, "mid_rank": 0.5, "high_rank": 0.9}


def forecast_intervals(df: DataFrame, year: int, prior_weight: int = 50) -> DataFrame:
    """Return ``INTERVAL_QUANTILES`` bounds and a coverage flag for the model rows of ``year``.

    Each bound is the row's typical past cut-off times a quantile of the ratio of actual to typical
    cut-offs for the same round in prior years. No distribution is assumed. Per-round quantiles are
    shrunk towards the pooled quantiles of all rounds, which count as ``prior_weight`` rows.
    """
    factors = df.filter(F.col("year") < year).select(
        F.explode(F.array("round", F.lit(None))).alias("round"),
        (F.col("cutoff") / typical_past_cutoff()).alias("factor"),
    )
    # One row per round, plus a row with a null round that holds the pooled quantiles.
    quantiles = materialize(
        exact_quantiles(factors, ["round"], "factor", INTERVAL_QUANTILES)
    )
    pooled = quantiles.filter(F.col("round").isNull()).first()
    if pooled is None:
        raise ValueError(f"there are no rows before {year} to learn from")

    round_quantiles = broadcast_if_small(
        quantiles, quantiles.count() * ROW_OVERHEAD_BYTES
    )
    round_weight = F.col("row_count") / (F.col("row_count") + prior_weight)
    bounds = {
        name: typical_past_cutoff()
        * (pooled[name] + F.zeroifnull(round_weight * (F.col(name) - pooled[name])))
        for name in INTERVAL_QUANTILES
    }
    is_covered = (
        F.col("cutoff").between(F.col("low_rank"), F.col("high_rank")).alias("covered")
    )
    return (
        df.filter(F.col("year") == year)
        .join(round_quantiles, "round", "left")
        .withColumns(bounds)
        .select(*KEY, "cutoff", *INTERVAL_QUANTILES, is_covered)
    )
