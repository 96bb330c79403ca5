"""K-means clustering of offerings by cut-off trajectory."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankcast.schemas import OFFERING_NAME_COLUMNS
from rankcast.sources.scratch import materialize


def cluster_trajectories(
    final_cutoffs_df: DataFrame, years: Sequence[int], num_clusters: int = 3
) -> DataFrame:
    """Cluster the offerings that have a final cut-off in all ``years`` by trajectory shape.

    The shape features are mean-centred log cut-offs, so they ignore how selective an offering is.
    Cluster 0 is the one whose cut-offs fell most, which indicates rising demand.
    """
    feature_columns = [f"shape_{year}" for year in years]
    shapes_df = materialize(
        _build_shape_features(
            final_cutoffs_df, years, feature_columns
        ).sortWithinPartitions(*OFFERING_NAME_COLUMNS)
    )
    # MLlib's k-means fails on fewer than two distinct points.
    if shapes_df.select(*feature_columns).distinct().limit(2).count() < 2:
        assigned_df = shapes_df.withColumn("prediction", F.lit(0))
    else:
        features_df = shapes_df.withColumn(
            "features", array_to_vector(F.array(*feature_columns))
        )
        assigned_df = (
            KMeans(k=num_clusters, maxIter=100, seed=42)
            .fit(features_df)
            .transform(features_df)
        )

    # One row per cluster. Centroids come from the final assignments, not the last iteration.
    growth_window = Window.orderBy("log_growth", "prediction")
    clusters_df = (
        assigned_df.groupBy("prediction")
        .agg(
            F.avg(F.log("growth")).alias("log_growth"),
            F.array(*map(F.avg, feature_columns)).alias("mean"),
        )
        .withColumn("cluster", F.row_number().over(growth_window) - 1)
    )
    squared_diffs = [
        (F.col(name) - F.col("mean")[index]) ** 2
        for index, name in enumerate(feature_columns)
    ]
    return assigned_df.join(F.broadcast(clusters_df), "prediction").select(
        *OFFERING_NAME_COLUMNS,
        "growth",
        "cluster",
        F.sqrt(sum(squared_diffs)).alias("distance"),
    )


def _build_shape_features(
    final_cutoffs_df: DataFrame, years: Sequence[int], feature_columns: Sequence[str]
) -> DataFrame:
    pivoted_df = (
        final_cutoffs_df.groupBy(*OFFERING_NAME_COLUMNS)
        .pivot("year", list(years))
        .max("final_cutoff")
        .dropna()
    )
    # Divide before taking logs so that proportional cut-offs produce identical features.
    ratios = [F.col(str(year)) / F.col(str(years[0])) for year in years]
    log_ratios = [F.log(ratio) for ratio in ratios]
    mean = sum(log_ratios) / len(years)
    shape_features = [
        (value - mean).alias(name)
        for value, name in zip(log_ratios, feature_columns, strict=True)
    ]
    return pivoted_df.select(
        *OFFERING_NAME_COLUMNS, ratios[-1].alias("growth"), *shape_features
    )
