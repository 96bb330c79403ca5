"""Batch processing of a log of trend requests.

A popular view has both many requests and many colleges, so joining the two would explode. Instead,
requested ranks and cut-offs are sorted together per view and scanned with a bucketed sweep line.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankcast.functions.colleges import COLLEGE_TYPES
from rankcast.functions.joins import lookup_join
from rankcast.operators.ordered import running_aggregates, top_n_per_group, log_bucket
from rankcast.operators.trends import BAND_ABOVE, BAND_BELOW, VIEW_KEY
from rankcast.sources.scratch import materialize

_REQUEST_KEY = (*VIEW_KEY, "rank_number")


def summarize_requests(
    requests: DataFrame, catalog: DataFrame, points: DataFrame
) -> DataFrame:
    """Return each distinct request with a ``status`` and, if that is 'ok', statistics of its view.

    The other statuses are 'bad_type', 'list', 'missing_argument', 'invalid_branch' and 'no_data'.
    """
    view_stats = points.groupBy(*VIEW_KEY).agg(
        F.count_distinct("college_name").alias("college_count"),
        F.count("*").alias("point_count"),
        F.array_join(
            F.sort_array(F.collect_set("year")).cast("array<string>"), ","
        ).alias("years"),
        (F.min("closing_rank") - BAND_BELOW).alias("band_low"),
    )
    requested_type = F.col("college_type")
    is_number_missing = (F.zeroifnull("branch_number") == 0) | (
        F.zeroifnull("rank_number") == 0
    )
    skip_reason = (
        F.when(~requested_type.isin(*COLLEGE_TYPES), "bad_type")
        .when(F.col("list_branches"), "list")
        .when(requested_type.isNull() | is_number_missing, "missing_argument")
        .when(F.col("listed_name").isNull(), "invalid_branch")
    )
    program_names = catalog.select(
        "branch_number", F.col("academic_program_name").alias("listed_name")
    )
    has_view = F.col("point_count").isNotNull()
    enriched = (
        requests.drop("requested_at")
        .distinct()
        .join(program_names, "branch_number", "left")
    )
    program = F.when(skip_reason.isNull(), F.col("listed_name"))
    validated = enriched.withColumn("academic_program_name", program)
    return lookup_join(validated, view_stats, VIEW_KEY, "left").select(
        "request_id",
        F.coalesce(skip_reason, F.when(has_view, "ok"), F.lit("no_data")).alias(
            "status"
        ),
        *_REQUEST_KEY,
        *view_stats.drop(*VIEW_KEY).columns,
        F.when(has_view, F.col("rank_number") + BAND_ABOVE).alias("band_high"),
    )


def get_valid_requests(summaries: DataFrame) -> DataFrame:
    """Return the view key and rank of each request that ``summarize_requests`` marks as 'ok'."""
    return materialize(
        summaries.filter(F.col("status") == "ok").select("request_id", *_REQUEST_KEY)
    )


def summarize_reachable_colleges(
    requests: DataFrame, points: DataFrame, year: int
) -> DataFrame:
    """Count the colleges each valid request's rank qualified for in ``year``, and pick the best."""
    college_cutoffs = (
        points.filter((F.col("year") == year) & (F.col("closing_rank") > 0))
        .groupBy(*VIEW_KEY, "college_name")
        .agg(F.max("closing_rank").alias("cutoff"))
    )
    # Negate ranks to sweep in descending order, so a request follows all colleges it qualifies for.
    positioned_requests = requests.withColumn(
        "position", -F.col("rank_number").cast("double")
    )
    candidate = F.when(F.col("cutoff").isNotNull(), F.struct("cutoff", "college_name"))
    sweep_events = (
        college_cutoffs.withColumn("position", -F.col("cutoff"))
        .unionByName(
            positioned_requests.select(*VIEW_KEY, "position"), allowMissingColumns=True
        )
        .groupBy(*VIEW_KEY, "position")
        .agg(F.count("cutoff").alias("reachable_count"), F.min(candidate).alias("best"))
    )
    cumulative = running_aggregates(
        sweep_events, VIEW_KEY, "position", {"reachable_count": F.sum, "best": F.min}
    )
    results = positioned_requests.join(cumulative, [*VIEW_KEY, "position"], "left")
    return lookup_join(
        results, college_cutoffs.groupBy(*VIEW_KEY).count(), VIEW_KEY, "left"
    ).select(
        "request_id",
        F.zeroifnull("count").alias("college_count"),
        "reachable_count",
        F.col("best.college_name").alias("best_college_name"),
        F.col("best.cutoff").alias("best_cutoff"),
    )


def find_nearest_colleges(
    requests: DataFrame, points: DataFrame, n: int = 5
) -> DataFrame:
    """Return the ``n`` colleges with a final cut-off nearest to each valid request's rank.

    Each college appears once, with its nearest and then earliest point. Ties are broken by name.
    """
    distance = F.abs(F.col("closing_rank") - F.col("rank_number")).alias("distance")
    nearest_per_college = (
        _nearest_on_each_side(
            requests.select(*_REQUEST_KEY).distinct(),
            _get_candidate_points(points, n),
            n,
        )
        .repartition(*_REQUEST_KEY)
        .groupBy(*_REQUEST_KEY, "college_name")
        .agg(
            F.min(F.struct(distance, "year", "opening_rank", "closing_rank")).alias(
                "nearest"
            )
        )
        .select(*_REQUEST_KEY, "college_name", "nearest.*")
    )
    top_colleges = top_n_per_group(
        nearest_per_college, _REQUEST_KEY, ["distance", "college_name"], n
    )
    return lookup_join(requests, top_colleges, _REQUEST_KEY).select(
        "request_id", "place", "college_name", "year", "closing_rank", "distance"
    )


def _get_candidate_points(points: DataFrame, n: int) -> DataFrame:
    """Keep, per view and cut-off, the earliest point of each of the first ``n`` colleges by name."""
    earliest_points = (
        points.filter(F.col("closing_rank").isNotNull())
        .groupBy(*VIEW_KEY, "closing_rank", "college_name")
        .agg(
            F.min(
                F.struct("college_name", "year", "opening_rank", "closing_rank")
            ).alias("point")
        )
    )
    candidates = top_n_per_group(
        earliest_points, [*VIEW_KEY, "closing_rank"], ["college_name"], n
    )
    return materialize(candidates.select(*VIEW_KEY, "point"))


def _nearest_on_each_side(
    queries: DataFrame, candidates: DataFrame, n: int
) -> DataFrame:
    """Return a small set of points per query that includes the ``n`` nearest colleges on each side.

    These are either in the query's own bucket or among the last colleges of the preceding buckets.
    """
    sweep_key = [*VIEW_KEY, "side"]
    bucket_key = [*sweep_key, "band"]
    queries = _expand_both_directions(queries, F.col("rank_number").cast("double"))
    points = _expand_both_directions(candidates, F.col("point.closing_rank"))

    last_points = points.groupBy(*bucket_key, "point.college_name").agg(
        F.max("position").alias("position"),
        F.max_by("point", "position").alias("point"),
    )
    bucket_tails = top_n_per_group(
        last_points, bucket_key, [F.desc("position"), "college_name"], n
    )
    # These bucket-level queries have a null position, so they sort before all points in the bucket.
    before_bucket = _last_colleges_before(
        queries.select(*bucket_key).distinct(), bucket_tails, sweep_key, n
    )
    within_bucket = _last_colleges_before(queries, points, bucket_key, n)
    return within_bucket.join(
        before_bucket.withColumnRenamed("found", "carried"), bucket_key
    ).select(*_REQUEST_KEY, F.inline(F.concat("found", "carried")))


def _expand_both_directions(df: DataFrame, rank: Column) -> DataFrame:
    """Emit each row once per sort direction, so a window over preceding rows covers both sides."""
    return (
        df.withColumn("side", F.explode(F.lit([1, -1])))
        .withColumn("position", rank * F.col("side"))
        .withColumn("band", log_bucket("position"))
    )


def _last_colleges_before(
    queries: DataFrame, points: DataFrame, keys: Sequence[str], n: int
) -> DataFrame:
    """For each query row, collect the last point of each of the ``n`` preceding distinct colleges.

    Implements a move-to-front list with one window per slot. Each point enters the first slot. The
    displaced entry shifts to the next slot, unless it is from the same college, which ends the shift.
    """
    # At equal positions, names sort descending so that smaller ones are nearer, and queries sort last.
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("band", F.asc_nulls_first("position"), F.desc_nulls_last("college"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    df = points.unionByName(queries, allowMissingColumns=True).withColumns(
        {"college": F.col("point.college_name"), "pushed": F.col("point")}
    )
    slot_cols = [f"place_{i}" for i in range(n)]
    for slot_col in slot_cols:
        should_shift = F.col("pushed").isNotNull() & (
            F.col(slot_col)["college_name"] != F.col("college")
        )
        df = df.withColumn(
            slot_col, F.last("pushed", ignorenulls=True).over(preceding_window)
        )
        df = df.withColumn("pushed", F.when(should_shift, F.col(slot_col)))
    preceding_points = F.array_compact(F.array(*slot_cols)).alias("found")
    return df.filter(F.col("point").isNull()).select(*queries.columns, preceding_points)
