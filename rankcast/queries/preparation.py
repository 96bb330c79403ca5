"""Queries that preprocess the history for model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcast.functions.ranks import round_rank
from rankcast.ml import diagnostics, matrix
from rankcast.ml.preprocess import (
    INDICATORS,
    SLOT_COLUMNS,
    Z_COLUMNS,
    NameEncoder,
    Preprocessor,
    PreviousYearFill,
    Scaler,
    offering_totals,
)
from rankcast.plans import forecast
from rankcast.plans.history import export_history
from rankcast.queries import inputs
from rankcast.schemas import HISTORY_KEY
from rankcast.settings import Split
from rankcast.sources.scratch import new_scratch_path, stage_as_parquet

DECODED_NAMES = {
    "college_name": "decoded_college_name",
    "academic_program_name": "decoded_program_name",
}


def history_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, encode and standardise the exported history."""
    return _build_preprocessed_table(spark, data_dir).drop(INDICATORS)


def model_matrix_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model matrix from the stored preprocessed table."""
    location = new_scratch_path(spark, "matrix")
    forecast.write_matrix(_build_preprocessed_table(spark, data_dir), location)
    return forecast.read_matrix(spark, location).drop(INDICATORS)


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the saved encoder's one-hot columns, to map model inputs back to category names."""
    location = new_scratch_path(spark, "encoder")
    NameEncoder.fit(offering_totals(inputs.history(spark, data_dir))).save(location)
    return NameEncoder.load(spark, location).describe()


def scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean and scale the saved scaler uses to convert measures to and from z-scores."""
    history = stage_as_parquet(inputs.history(spark, data_dir), "history")
    imputed = PreviousYearFill.fit(offering_totals(history)).apply(history)
    location = f"{new_scratch_path(spark, 'scaler')}/scaler.json"
    Scaler.fit(imputed).save(spark, location)
    return diagnostics.scaler_report(Scaler.load(spark, location), history, imputed)


def holdout_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the preprocessor on the training years only, transform the test year, and decode it."""
    history = stage_as_parquet(inputs.history(spark, data_dir), "history")
    split = Split()
    train_df = history.filter(F.col("year").isin(*split.train_years))
    preprocessor = forecast.fit_preprocessor(
        train_df, new_scratch_path(spark, "preprocessor")
    )

    test_df = preprocessor.apply(history.filter(F.col("year") == split.test_year))
    for name_col, output_col in DECODED_NAMES.items():
        test_df = preprocessor.encoder.decode(test_df, name_col, output_col)
    return test_df.select(
        *HISTORY_KEY,
        *Z_COLUMNS,
        *SLOT_COLUMNS.values(),
        *DECODED_NAMES.values(),
        round_rank(preprocessor.scaler.restore(F.col(matrix.LABEL))).alias(
            "restored_closing_rank"
        ),
    )


def future_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build next year's model input by carrying forward each offering's latest values."""
    history = stage_as_parquet(inputs.history(spark, data_dir), "history")
    features = matrix.with_rank_diff(Preprocessor.fit(history).apply(history))
    return matrix.future_rows(features).drop("closing_rank")


def feature_leak_and_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's correlation with the cut-off and its drift in the test year."""
    return diagnostics.leakage_and_drift_report(inputs.history(spark, data_dir))


def _build_preprocessed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    workspace = new_scratch_path(spark, "preprocess")
    export_history(inputs.read_star_schema(spark, data_dir), f"{workspace}/history")
    forecast.preprocess_history(
        spark, f"{workspace}/history", f"{workspace}/preprocessed"
    )
    return forecast.read_preprocessed(spark, f"{workspace}/preprocessed")
