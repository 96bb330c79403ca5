"""Cluster spelling variants of college names without pairwise comparisons."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankcast.functions.joins import lookup_join
from rankcast.operators.star import StarSchema
from rankcast.sources.scratch import materialize

_IGNORED_CHARACTERS = " ,."


def group_name_variants(colleges: DataFrame) -> DataFrame:
    """Return each college with the canonical id, canonical name and size of its variant group.

    Two names are linked if their edit distance is at most 1, ignoring case, spaces, commas and full
    stops. Each group is a connected component, and its member with the lowest id is canonical.
    """
    normalized_name = F.translate(F.lower("name"), _IGNORED_CHARACTERS, "")
    normalized = colleges.select("id", normalized_name.alias("key"))
    distinct_names = normalized.groupBy("key").agg(F.min("id").alias("other"))
    exact_match_edges = lookup_join(normalized, distinct_names, ["key"]).select(
        "id", "other"
    )
    edges = exact_match_edges.unionByName(
        _find_one_edit_links(distinct_names.withColumnRenamed("other", "id"))
    )

    members = colleges.join(find_component_min_ids(edges), "id", "left").select(
        "id", "name", F.coalesce("other", "id").alias("group_id")
    )
    groups = members.groupBy("group_id").agg(
        F.min_by("name", "id").alias("group_name"), F.count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["group_id"])


def merge_name_variants(star: StarSchema) -> StarSchema:
    """Return the star schema with each fact's ``college_id`` remapped to its canonical id."""
    variants = group_name_variants(star.colleges).filter(
        F.col("id") != F.col("group_id")
    )
    id_mapping = variants.select(F.col("id").alias("college_id"), "group_id")
    joined = lookup_join(star.rankings, materialize(id_mapping), ["college_id"], "left")
    rankings = joined.withColumn("college_id", F.coalesce("group_id", "college_id"))
    return star._replace(rankings=rankings.select(*star.rankings.columns))


def find_component_min_ids(edges: DataFrame) -> DataFrame:
    """Map each id in the ``(id, other)`` edges to the minimum id of its connected component.

    The minimum ids themselves get no row.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Path lengths halve with each step, and no step adds edges.
    """
    endpoints = (
        F.greatest("id", "other").alias("id"),
        F.least("id", "other").alias("other"),
    )
    edges = materialize(
        edges.filter(F.col("id") != F.col("other")).select(*endpoints).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def _find_one_edit_links(distinct_names: DataFrame) -> DataFrame:
    """Link each distinct ``key`` to the lowest id among keys that share a wildcard pattern.

    A pattern is a key with a wildcard either replacing one character or inserted at one position.
    Two keys share a pattern if and only if they are within one edit of each other. A pattern
    matches at most one key per character of the alphabet, which bounds the window partition size.
    """
    patterns = distinct_names.withColumn(
        "at", F.explode(F.sequence(F.lit(0), F.length("key")))
    )
    patterns = patterns.withColumn("width", F.explode(F.lit([0, 1])))
    offset, width = F.col("at"), F.col("width")
    prefix = F.left("key", offset)
    suffix = F.substr("key", offset + width + 1)

    def hash_pattern(seed: int) -> Column:
        return F.xxhash64(F.lit(seed), offset, prefix, suffix).alias(f"digest_{seed}")

    return (
        patterns.filter(offset + width <= F.length("key"))
        .select("id", hash_pattern(1), hash_pattern(2))
        .select(
            "id",
            F.min("id").over(Window.partitionBy("digest_1", "digest_2")).alias("other"),
        )
    )


def _min_neighbour_ids(edges: DataFrame) -> DataFrame:
    return edges.groupBy("id").agg(F.min("other").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if lower."""
    min_neighbours = _min_neighbour_ids(edges).withColumnRenamed("id", "other")
    joined = lookup_join(edges, min_neighbours, ["other"], "left")
    return joined.select("id", F.coalesce("lowest", "other").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and all its lower neighbours to its minimum neighbour."""
    source_id = F.when(F.col("other") == F.col("lowest"), F.col("id")).otherwise(
        F.col("other")
    )
    joined = lookup_join(edges, _min_neighbour_ids(edges), ["id"])
    return joined.select(
        source_id.alias("id"), F.col("lowest").alias("other")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether each ``id`` points to exactly one root and no root has an outgoing edge."""
    roots = edges.select(F.col("other").alias("id")).distinct()
    id_counts = edges.select("id").unionByName(roots).groupBy("id").count()
    return id_counts.filter(F.col("count") > 1).isEmpty()
