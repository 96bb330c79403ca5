"""Aggregate expressions for variance and forecast error metrics."""

from pyspark.sql import Column, Row
from pyspark.sql import functions as F


def population_variance(value: Column | str) -> Column:
    """Return the population variance, forced to 0 for constants to avoid floating-point error."""
    return F.when(F.min(value) == F.max(value), 0.0).otherwise(F.var_pop(value))


def mean_absolute_error(actual: Column, predicted: Column | float) -> Column:
    return F.avg(F.abs(actual - predicted))


def regression_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return ``mae``, ``mse``, ``rmse`` and ``r2``. ``r2`` is null if ``actual`` is constant."""
    error = actual - predicted
    mse = F.avg(error * error)
    return [
        mean_absolute_error(actual, predicted).alias("mae"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        (1 - F.try_divide(mse, population_variance(actual))).alias("r2"),
    ]


def format_metrics(title: str, metrics: Row) -> str:
    """Format the four ``regression_metrics`` and any baseline errors as a single line."""
    names = ("mae", "mse", "rmse", "r2", "baseline_mae", "last_year_mae")
    values = {name: metrics[name] for name in names if name in metrics}
    formatted = (
        f"{name}={'none' if x is None else format(x, '.6g')}"
        for name, x in values.items()
    )
    return f"{title}: {' '.join(formatted)}"
