"""Test that approximate aggregates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

from pyspark.sql import functions as F

from rankcast.operators.estimates import estimate_coverage
from rankcast.queries import quality, standings
from tests.compare import assert_same_rows, run_library_sql, to_sorted_tuples


def test_quantile_rank_error_is_within_one_percent(spark, medium_dir):
    groups = to_sorted_tuples(run_library_sql(medium_dir, "sorted_cutoffs"))
    estimates = to_sorted_tuples(standings.approx_cutoff_quantiles(spark, medium_dir))
    for row, (*key, values) in zip(estimates, groups, strict=True):
        assert row[:4] == (*key, len(values))
        for q, estimate in zip((0.1, 0.5, 0.9), row[4:], strict=True):
            assert estimate in values
            assert bisect_left(values, estimate) <= (q + 0.01) * len(values)
            assert bisect_right(values, estimate) >= (q - 0.01) * len(values)


def test_distinct_counts_are_within_five_percent(spark, medium_dir):
    exact_counts = to_sorted_tuples(run_library_sql(medium_dir, "exact_coverage"))
    estimates = to_sorted_tuples(quality.approx_distinct_offerings(spark, medium_dir))
    for estimate, exact in zip(estimates, exact_counts, strict=True):
        assert estimate[:4] == exact[:4]
        assert all(abs(estimate[n] - exact[n]) <= 0.05 * exact[n] for n in (4, 5))


def test_distinct_counts_ignore_duplicates_and_row_order(spark):
    id_cols = {"college_id": F.col("id"), "academic_program_name_id": F.col("id") % 7}
    period_cols = {"year": F.lit(2024), "round": F.lit(1)}
    facts_df = spark.range(0, 30_000, 1, 1).withColumns(id_cols | period_cols)
    duplicated_df = facts_df.union(facts_df).repartition(5)
    assert_same_rows(
        estimate_coverage(duplicated_df).drop("row_count"),
        estimate_coverage(facts_df).drop("row_count"),
    )


def test_percentiles_are_within_one_point_and_monotonic(spark, data_dir):
    result_df = standings.approx_cutoff_percentile(spark, data_dir)
    final_cutoffs = run_library_sql(data_dir, "final_cutoffs").drop_columns(
        "college_type"
    )
    assert_same_rows(result_df.drop("percentile"), final_cutoffs)
    for _, year_pdf in result_df.toPandas().sort_values("final_cutoff").groupby("year"):
        exact = year_pdf.final_cutoff.rank(method="max", pct=True) * 100
        assert (year_pdf.percentile - exact).abs().max() <= 1
        assert year_pdf.percentile.is_monotonic_increasing
