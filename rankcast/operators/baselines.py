"""Baseline forecasts that need no trained model, and their evaluation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankcast.functions.colleges import college_type
from rankcast.functions.ranks import (
    weighted_mean,
    last_non_null,
    round_rank,
    years_ago_window,
)
from rankcast.functions.statistics import regression_metrics, mean_absolute_error
from rankcast.operators.history import is_excluded
from rankcast.operators.ordered import with_row_numbers
from rankcast.operators.star import select_college_names
from rankcast.schemas import OFFERING_NAME_COLUMNS, OFFERING_ID_COLUMNS
from rankcast.settings import HistoryRules, Target
from rankcast.sources.scratch import materialize

PREDICTORS = ("prev_year_closing_rank", "weighted_moving_avg")

_TIE_TOLERANCE = 1e-9
_NEGLIGIBLE_THRESHOLD = 0.001


def backtest(history: DataFrame) -> DataFrame:
    """Compute error metrics per predictor, year and college type, with an 'ALL' types subtotal."""
    id_columns = ["year", "college_type", "closing_rank"]
    forecasts = (
        history.withColumn("college_type", college_type())
        .unpivot(id_columns, list(PREDICTORS), "predictor", "forecast")
        .dropna(subset=["closing_rank", "forecast"])
    )
    group_keys = ["predictor", "year", "college_type"]
    metrics = regression_metrics(F.col("closing_rank"), F.col("forecast"))
    return (
        forecasts.groupingSets([group_keys, group_keys[:-1]], *group_keys)
        .agg(F.count("*").alias("row_count"), *metrics)
        .fillna({"college_type": "ALL"})
    )


def moving_average_forecast(
    history: DataFrame,
    target: Target = Target(),
    last_year_weight: float = HistoryRules.last_year_weight,
) -> DataFrame:
    """Forecast each offering's cut-off as the weighted average of its last two yearly means.

    Offerings are ranked from most to least selective.
    """

    def lagged_mean(years_ago: int) -> Column:
        return F.avg(
            F.when(F.col("year") == target.year - years_ago, F.col("closing_rank"))
        )

    forecast = F.when(F.min("year") == F.max("year"), lagged_mean(1)).otherwise(
        weighted_mean(lagged_mean(1), lagged_mean(2), last_year_weight)
    )
    report = history.groupBy(*OFFERING_NAME_COLUMNS).agg(
        F.lit(target.year).alias("year"),
        F.lit(target.round).alias("round"),
        round_rank(last_non_null("closing_rank")).alias(
            "historical_final_closing_rank"
        ),
        # Round to six decimals first so floating-point error cannot change how .5 is rounded.
        round_rank(F.round(forecast, 6)).alias("predicted_closing_rank"),
    )
    sort_order = [
        F.asc_nulls_last(name)
        for name in ("predicted_closing_rank", *OFFERING_NAME_COLUMNS)
    ]
    return with_row_numbers(materialize(report), sort_order, "position")


def grid_search_weights(
    yearly_means: DataFrame,
    colleges: DataFrame,
    rules: HistoryRules = HistoryRules(),
    step_percent: int = 5,
) -> DataFrame:
    """Compute the moving average's MAE per college type for each candidate last-year weight.

    All weights are evaluated in one pass. ``is_best`` marks the weight with the lowest error,
    with ties going to the smallest weight.
    """
    lag_columns = {
        name: F.max("avg_closing_rank").over(
            years_ago_window(OFFERING_ID_COLUMNS, years_ago)
        )
        for years_ago, name in enumerate(("last_year", "year_before"), start=1)
    }
    college_types = (
        select_college_names(colleges)
        .filter(~is_excluded(rules))
        .select("college_id", college_type().alias("college_type"))
    )
    forecast = weighted_mean(
        F.col("last_year"), F.col("year_before"), F.col("weight_percent") / 100
    )
    errors = (
        yearly_means.withColumns(lag_columns)
        .dropna(subset=["avg_closing_rank", *lag_columns])
        .join(college_types, "college_id")
        .withColumn(
            "weight_percent", F.explode(F.lit(list(range(0, 101, step_percent))))
        )
        .groupBy("college_type", "weight_percent")
        .agg(
            F.count("*").alias("case_count"),
            mean_absolute_error(F.col("avg_closing_rank"), forecast).alias("mae"),
        )
    )
    type_window = Window.partitionBy("college_type")
    is_lowest = F.col("mae") <= F.min("mae").over(type_window) * (1 + _TIE_TOLERANCE)
    best_weight = F.min(F.when(F.col("is_lowest"), F.col("weight_percent"))).over(
        type_window
    )
    is_best = (F.col("weight_percent") == best_weight).alias("is_best")
    return errors.withColumn("is_lowest", is_lowest).select(*errors.columns, is_best)


def fit_linear_trends(final_cutoffs: DataFrame, year: int = Target.year) -> DataFrame:
    """Fit a least-squares line to each offering's final cut-offs and extrapolate to ``year``.

    Residuals are computed per row, because the sum-of-squares shortcut suffers catastrophic
    cancellation when the points lie on a steep line.
    """
    offering_window = Window.partitionBy(*OFFERING_NAME_COLUMNS)
    fitted = final_cutoffs.withColumns(
        {
            "slope": F.regr_slope("final_cutoff", "year").over(offering_window),
            "mean_year": F.avg("year").over(offering_window),
            "mean_cutoff": F.avg("final_cutoff").over(offering_window),
        }
    )

    def predict(target_year: Column | int) -> Column:
        return F.col("mean_cutoff") + F.col("slope") * (
            target_year - F.col("mean_year")
        )

    residual = F.col("final_cutoff") - predict(F.col("year"))
    aggregates = {
        "slope": F.max("slope"),
        f"forecast_{year}": F.max(predict(year)),
        "residual_rmse": F.sqrt(F.avg(residual * residual)),
    }
    thresholded = [
        F.when(F.abs(value) < _NEGLIGIBLE_THRESHOLD, 0.0).otherwise(value).alias(name)
        for name, value in aggregates.items()
    ]
    trends = fitted.groupBy(*OFFERING_NAME_COLUMNS).agg(
        F.count("*").cast("int").alias("year_count"), *thresholded
    )
    return trends.filter(F.col("year_count") > 1)
