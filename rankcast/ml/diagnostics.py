"""Diagnostic reports on model input features."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankcast.functions.statistics import population_variance
from rankcast.ml.preprocess import Scaler
from rankcast.schemas import DOUBLE, HISTORY_MEASURES, LONG, STRING, schema
from rankcast.settings import Split
from rankcast.sources.tables import create_local_df

_SCALER_REPORT_SCHEMA = schema(
    column_name=STRING,
    filled_count=LONG,
    value_count=LONG,
    null_count=LONG,
    mean=DOUBLE,
    scale=DOUBLE,
)


def scaler_report(
    scaler: Scaler, history_df: DataFrame, imputed_df: DataFrame
) -> DataFrame:
    """Report each measure's imputed, non-null and null counts, and its fitted mean and scale."""
    count_exprs = [F.count(name).alias(name) for name in HISTORY_MEASURES]
    counts_before = history_df.agg(*count_exprs).first()
    counts_after = imputed_df.agg(*count_exprs, F.count("*").alias("rows")).first()
    rows = [
        (
            name,
            counts_after[name] - counts_before[name],
            counts_after[name],
            counts_after["rows"] - counts_after[name],
            mean,
            scale,
        )
        for (name, mean), scale in zip(
            scaler.means.items(), scaler.scales.values(), strict=True
        )
    ]
    return create_local_df(history_df.sparkSession, rows, _SCALER_REPORT_SCHEMA)


def leakage_and_drift_report(
    history_df: DataFrame, split: Split = Split()
) -> DataFrame:
    """Report each feature's correlation with the cut-off and its train-to-test mean shift.

    A correlation near 1 indicates target leakage. The shift is measured in standard deviations
    of the training values.
    """
    features = [name for name in HISTORY_MEASURES if name != "closing_rank"]
    value = F.col("value")
    label = F.col("closing_rank")
    in_train = F.col("year").isin(*split.train_years)
    in_test = F.col("year") == split.test_year
    train_value = F.when(in_train, value)
    test_value = F.when(in_test, value)
    is_complete_pair = in_train & value.isNotNull() & label.isNotNull()
    x = F.when(is_complete_pair, value)
    y = F.when(is_complete_pair, label)

    def null_fraction(condition: Column) -> Column:
        return F.avg(F.when(condition, value.isNull().cast("double")))

    stats_df = (
        history_df.unpivot(["year", "closing_rank"], features, "feature", "value")
        .groupBy("feature")
        .agg(
            F.try_divide(
                F.covar_pop(x, y),
                F.sqrt(population_variance(x) * population_variance(y)),
            ).alias("label_correlation"),
            F.avg(train_value).alias("train_mean"),
            F.avg(test_value).alias("test_mean"),
            F.try_divide(
                F.avg(test_value) - F.avg(train_value),
                F.sqrt(population_variance(train_value)),
            ).alias("mean_shift"),
            null_fraction(in_train).alias("train_null_share"),
            null_fraction(in_test).alias("test_null_share"),
        )
    )
    feature_names_df = create_local_df(
        history_df.sparkSession, zip(features), schema(feature=STRING)
    )
    return feature_names_df.join(stats_df, "feature", "left")
