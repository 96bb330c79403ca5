"""Tests row numbers, running aggregates, quantiles and connected components against references."""

from itertools import accumulate, pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankcast.operators.name_variants import find_component_min_ids, group_name_variants
from rankcast.operators.ordered import (
    exact_quantiles,
    with_row_numbers,
    running_aggregates,
    with_running_total,
)
from rankcast.schemas import DOUBLE, LONG, STRING, schema
from rankcast.sources.tables import create_local_df
from tests.builders import make_dimension
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("as_if_large")


def generate_edge_case_floats(count: int) -> list[float]:
    rng = Random(count)
    scales = [0, 1e-9, 1, 1e3, 1e12]
    return [round(rng.uniform(-1, 3), 2) * rng.choice(scales) for _ in range(count)]


def test_running_totals_accumulate_across_partitions(spark):
    df = spark.range(1000).repartition(7)
    totals_df = with_running_total(df, [F.desc("id")], F.col("id") % 3, "total")
    ids = range(999, -1, -1)
    assert_same_rows(
        totals_df, zip(ids, accumulate(row_id % 3 for row_id in ids), strict=True)
    )


def test_row_numbering_handles_empty_input(spark):
    assert with_row_numbers(spark.range(0), ["id"], "number").collect() == []


def test_running_aggregates_accumulate_across_range_buckets(spark):
    values = sorted(set(generate_edge_case_floats(600)))
    rows = [(key, value, 1, value) for key in ("a", None) for value in values]
    df = create_local_df(
        spark, rows, schema(key=STRING, value=DOUBLE, seen=LONG, least=DOUBLE)
    )
    result_df = running_aggregates(
        df, ["key"], "value", {"seen": F.sum, "least": F.min}
    )
    expected = [
        (key, value, values.index(value) + 1, values[0]) for key, value, _, _ in rows
    ]
    assert_same_rows(result_df, expected)


def test_quantiles_match_numpy(spark):
    sizes = {"a": 1, "b": 2, None: 7, "c": 3000}
    groups = {key: generate_edge_case_floats(size) for key, size in sizes.items()}
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    df = create_local_df(
        spark, [*rows, ("only null", None)], schema(key=STRING, value=DOUBLE)
    )
    quantiles = {"low": 0.0, "median": 0.5, "p90": 0.9, "high": 1.0}
    expected = [
        (key, len(values), *np.quantile(values, list(quantiles.values())))
        for key, values in groups.items()
    ]
    assert_same_rows(exact_quantiles(df, ["key"], "value", quantiles), expected)


def test_long_shuffled_chains_each_form_one_connected_component(spark):
    ids = Random(1).sample(range(400), 400)
    chains = ids[:300], ids[300:]
    edges = [edge for chain in chains for edge in pairwise(chain)]
    result_df = find_component_min_ids(
        create_local_df(spark, edges, schema(id=LONG, other=LONG))
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    assert_same_rows(result_df, expected)


def is_within_one_edit(a: str, b: str) -> bool:
    if a and b and a[0] == b[0]:
        return is_within_one_edit(a[1:], b[1:])
    return a[1:] in (b, b[1:]) or a == b[1:]


def test_name_variant_groups_match_pairwise_comparison(spark):
    rng = Random(2)
    alphabet = "abÉé .,\N{MATHEMATICAL BOLD CAPITAL A}"
    random_names = ["".join(rng.choices(alphabet, k=9)) for _ in range(70)]
    names = sorted({"", "x", "stuv", "sutv", *random_names})
    strip_punctuation = str.maketrans("", "", " ,.")
    normalized = {
        n: name.lower().translate(strip_punctuation)
        for n, name in enumerate(names, start=1)
    }
    groups = {n: {n} for n in normalized}
    for a, b in product(normalized, repeat=2):
        if is_within_one_edit(normalized[a], normalized[b]):
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])

    result_df = group_name_variants(make_dimension(spark, *names)).select(
        "id", "group_id", "group_size"
    )
    assert_same_rows(
        result_df, [(n, min(group), len(group)) for n, group in groups.items()]
    )
