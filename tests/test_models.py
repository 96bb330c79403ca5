"""Tests that models on leak-free features forecast accurately without data from the target year."""

import json

import numpy as np
import pandas as pd
import pytest
from rankcast.ml.clusters import cluster_trajectories
from rankcast.ml.effects import fit_college_and_program_effects
from rankcast.ml.linear import fit_least_squares
from rankcast.queries import history, inputs
from rankcast.schemas import OFFERING_NAME_COLUMNS
from rankcast.sources.tables import create_local_df
from tests.builders import FINAL_CUTOFFS_SCHEMA, make_star_schema
from tests.compare import assert_same_rows, run_library_sql


@pytest.fixture(scope="module")
def features(medium_dir) -> pd.DataFrame:
    return run_library_sql(medium_dir, "leak_free_features").to_pandas()


@pytest.fixture(scope="module")
def usable(features) -> pd.DataFrame:
    return features.dropna(subset="last_year_final")


@pytest.mark.parametrize(
    ("count", "b"), [(0, "id"), (2, "id * id"), (9, "0.1"), (9, "id / 3 + 1")]
)
def test_least_squares_returns_null_coefficients_when_rank_deficient(spark, count, b):
    df = spark.range(count).selectExpr(
        "id AS a", f"double({b}) AS b", "id % 4 AS label"
    )
    expected = [(term, None, count) for term in ("intercept", "a", "b")]
    assert_same_rows(fit_least_squares(df, ["a", "b"], "label"), expected)


def compute_ridge_factors(data_dir: str) -> list[tuple]:
    cutoffs_pdf = run_library_sql(data_dir, "final_cutoffs").to_pandas()
    design = pd.get_dummies(
        cutoffs_pdf[list(OFFERING_NAME_COLUMNS)],
        prefix=["college", "program"],
        dtype=float,
    )
    log_cutoffs = np.log(cutoffs_pdf.final_cutoff)
    regularized_gram = design.T @ design + np.eye(design.shape[1])
    effects = np.linalg.solve(
        regularized_gram, design.T @ (log_cutoffs - log_cutoffs.mean())
    )
    return [
        (*name.split("_", 1), design[name].sum(), np.exp(effect))
        for name, effect in zip(design, effects, strict=True)
    ]


def test_effects_match_ridge_solution_above_direct_solver_limit(spark, messy_dir):
    effects_df = fit_college_and_program_effects(
        inputs.load_final_cutoffs(spark, messy_dir), max_direct_programs=0
    )
    assert_same_rows(effects_df, compute_ridge_factors(messy_dir))


@pytest.mark.parametrize(
    ("courses", "clusters"),
    [
        ([], []),
        ([(3, 7)], [0]),
        ([(3, 7), (30, 70), (9, 2)], [1, 1, 0]),
        ([(1, 1)] * 50 + [(1, 2), (1, 3)], [0] * 50 + [1, 2]),
    ],
)
def test_cluster_count_is_capped_by_distinct_trajectory_shapes(
    spark, courses, clusters
):
    rows = [
        (f"College {index:02}", "Civil", year, float(cutoff))
        for index, trajectory in enumerate(courses)
        for year, cutoff in zip((2023, 2024), trajectory, strict=True)
    ]
    result_df = cluster_trajectories(
        create_local_df(spark, rows, FINAL_CUTOFFS_SCHEMA), (2023, 2024)
    )
    assert [
        row.cluster for row in result_df.orderBy("college_name").collect()
    ] == clusters
