"""Single-pass ordinary least squares regression."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankcast.functions.statistics import population_variance
from rankcast.schemas import DOUBLE, LONG, STRING, schema
from rankcast.sources.tables import create_local_df

# Features are treated as collinear if their correlation matrix has an eigenvalue below this.
_RANK_TOLERANCE = 1e-11


def fit_least_squares(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Fit an intercept and one coefficient per feature, ignoring rows with missing values.

    Spark aggregates the covariances, and only the resulting small system is solved on the driver.
    The coefficients are null if there is no unique solution, whereas MLlib would silently return
    one of the possible solutions.
    """
    columns = [*features, label]
    covariance_rows = [
        F.array(
            *[
                population_variance(a) if a == b else F.covar_pop(*sorted((a, b)))
                for b in columns
            ]
        )
        for a in features
    ]
    row_count, means, covariances = (
        df.dropna(subset=columns)
        .agg(F.count("*"), F.array(*map(F.avg, columns)), F.array(*covariance_rows))
        .first()
    )
    solution = (
        _solve_normal_equations(np.array(means), np.array(covariances))
        if row_count
        else None
    )
    terms = ["intercept", *features]
    coefficients = solution or [None] * len(terms)
    return create_local_df(
        df.sparkSession,
        [
            (term, coefficient, row_count)
            for term, coefficient in zip(terms, coefficients, strict=True)
        ],
        schema(term=STRING, coefficient=DOUBLE, train_rows=LONG),
    )


def _solve_normal_equations(
    means: np.ndarray, covariances: np.ndarray
) -> list[float] | None:
    feature_cov = covariances[:, :-1]
    label_cov = covariances[:, -1]
    std_devs = np.sqrt(np.diag(feature_cov))
    if not std_devs.all():
        return None
    correlations = feature_cov / np.outer(std_devs, std_devs)
    if np.linalg.eigvalsh(correlations)[0] < _RANK_TOLERANCE:
        return None
    weights = np.linalg.solve(correlations, label_cov / std_devs) / std_devs
    return [float(means[-1] - weights @ means[:-1]), *weights.tolist()]
