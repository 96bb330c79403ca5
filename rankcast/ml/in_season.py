"""Forecast the current season's final cut-offs from the rounds published so far."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankcast.functions.joins import ROW_OVERHEAD_BYTES, broadcast_if_small
from rankcast.operators.leak_free import KEY
from rankcast.operators.ordered import exact_quantiles
from rankcast.schemas import OFFERING_ID_COLUMNS
from rankcast.sources.scratch import materialize


def forecast_last_round(cutoffs: DataFrame, year: int, last_round: int) -> DataFrame:
    """Return a ``predicted_final`` cut-off for each round of ``year`` before ``last_round``.

    Cut-offs relax between rounds by a similar factor across offerings. The forecast is therefore
    the round's cut-off times the median ratio of the final cut-off to that round's cut-off in
    prior years. The ratio defaults to 1 if there is no history for the round. ``final_cutoff``
    holds the actual value once it is available.
    """
    final_cutoff = F.max(F.when(F.col("round") == last_round, F.col("cutoff")))
    final_cutoff = final_cutoff.over(Window.partitionBy(*OFFERING_ID_COLUMNS, "year"))
    earlier_rounds = cutoffs.withColumn("final_cutoff", final_cutoff).filter(
        F.col("round") < last_round
    )
    past_factors = earlier_rounds.filter(F.col("year") < year).withColumn(
        "factor", F.expr("final_cutoff / cutoff")
    )
    median_factors = materialize(
        exact_quantiles(past_factors, ["round"], "factor", {"usual_factor": 0.5})
    )
    predicted = F.col("cutoff") * F.coalesce("usual_factor", F.lit(1.0))
    return (
        earlier_rounds.filter(F.col("year") == year)
        .join(
            broadcast_if_small(
                median_factors, median_factors.count() * ROW_OVERHEAD_BYTES
            ),
            "round",
            "left",
        )
        .select(*KEY, "cutoff", "final_cutoff", predicted.alias("predicted_final"))
    )
