"""Exact similarity self-join of documents by the Jaccard similarity of their word shingles.

Jaccard distance is a metric, so pivots can partition the space into Voronoi regions that are joined
independently, with documents near a boundary replicated across it (see ``voronoi``). Regions are
split recursively by Spark until they fit in a task, then within the task until few candidate pairs
remain.

Pivots cannot separate unrelated texts, whose pairwise distances are all close to 1. The recursion
therefore starts from *candidate regions* instead of the whole corpus: groups of texts connected by
shared signatures. No link crosses a candidate region.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial, reduce
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankcast.functions.joins import lookup_join
from rankcast.llm import arrays, frames
from rankcast.llm.components import connected_components
from rankcast.llm.frames import with_join_hint
from rankcast.llm.shingle_sets import Sets, compute_signatures
from rankcast.llm.voronoi import CORE, HOME, join_regions, split_region
from rankcast.sources.scratch import stage_as_parquet

_MAX_PIVOTS = 32
_MEMBER_BYTES = 1024
_CELL_MEMBERS_SCHEMA = (
    "region bigint, key binary, copies bigint, shingles binary, role int, cell bigint"
)
_LINKS_SCHEMA = "node binary, other binary, links bigint"


@dataclass(frozen=True)
class JaccardJoinConfig:
    """Criteria for linking two documents. The last two settings affect only performance."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    region_bytes: int = 8 * 2**20
    """A region whose home members exceed this size is split across tasks."""
    common_shingles: int = 250_000
    """Number of most frequent shingles sent to every task so that signatures can avoid them."""

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_similarity <= 1:
            raise ValueError(
                "shingles need a word, and the similarity must be above 0 and up to 1"
            )

    @property
    def similarity(self) -> Fraction:
        return Fraction(self.min_similarity).limit_denominator(10**6)


def find_near_duplicates(
    docs: DataFrame, rules: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Add ``n_shingles``, ``n_links`` (the number of similar rows) and ``component_id``.

    Each document is represented by its set of distinct shingles, ignoring ASCII case. A text
    shorter than the shingle width forms a single shingle. Two rows are linked if their similarity
    is at least the minimum, and ``component_id`` is the smallest id in the connected component.

    Null or blank texts have an empty set and no links. Texts are never truncated. Duplicate rows
    link to each other. A row with a null id gets its component's id, if there is one. Empty input
    gives empty output. Other columns pass through unless an added column has the same name.
    """
    component_col = frames.unique_column_name(docs, "_class")
    count_shingles = frames.chunked_text_udf(
        lambda texts: pa.array(Sets.of_texts(texts, rules.shingle_words).sizes),
        "bigint",
    )
    counted_df = docs.withColumn("n_shingles", count_shingles("text"))
    output_columns = {
        "n_links": F.zeroifnull(F.col(component_col)["n_links"]),
        "component_id": F.coalesce(F.col(component_col)["component_id"], "doc_id"),
    }
    joined_df = frames.with_lookup_struct(
        counted_df, _text_hash(), _compute_components(docs, rules), component_col
    )
    return joined_df.withColumns(output_columns).drop(component_col)


def drop_near_duplicates(
    docs: DataFrame, rules: JaccardJoinConfig = JaccardJoinConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each component found by ``find_near_duplicates``.

    Ties, including components with only null ids, are broken by row hash. All rows with null or
    blank text are kept. The output has the same columns as ``docs``.
    """
    component_col = frames.unique_column_name(docs, "_class")
    joined_df = frames.with_lookup_struct(
        docs, _text_hash(), _compute_components(docs, rules), component_col
    )
    is_singleton = F.col(component_col).isNull()
    has_min_id = F.col("doc_id").eqNullSafe(F.col(component_col)["component_id"])
    # Ties require duplicate ids, so skip the second pass over the texts when ids are unique.
    if docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return joined_df.where(is_singleton | has_min_id).drop(component_col)
    row = F.struct(*map(frames.column, docs.columns))
    representatives = joined_df.where(~is_singleton & has_min_id).groupBy(
        F.col(component_col)["root"]
    )
    representatives = representatives.agg(
        F.min_by(row, frames.row_hash(docs)).alias("row")
    ).select("row.*")
    return joined_df.where(is_singleton).drop(component_col).union(representatives)


def _text_hash() -> Column:
    return F.substring(F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)), 1, 16)


def _compute_components(docs: DataFrame, rules: JaccardJoinConfig) -> DataFrame:
    """Return ``root``, ``n_links`` and ``component_id`` for the ``key`` of each linked text.

    Identical texts are collapsed into a single node, weighted by their count.
    """
    non_blank_df = docs.select("doc_id", "text").where(
        F.col("text").rlike(frames.WORD_PATTERN)
    )
    links = stage_as_parquet(
        _find_links(
            _build_candidate_regions(non_blank_df.select("text"), rules), rules
        ),
        "links",
    )
    nodes = (
        non_blank_df.groupBy(_text_hash().alias("node"))
        .agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"))
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(connected_components(links), "node", "left")
        .withColumn("n_links", F.col("copies") - 1 + F.zeroifnull("links"))
        .where("n_links > 0")
    )
    root = F.coalesce("root", "node").alias("root")
    nodes = stage_as_parquet(
        nodes.select(F.col("node").alias("key"), root, "first_id", "n_links"), "linked"
    )
    component_ids = nodes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = lookup_join(nodes, component_ids, ["root"]).drop("first_id")
    return with_join_hint(stage_as_parquet(components, "classes"), 128)


def _build_candidate_regions(texts: DataFrame, rules: JaccardJoinConfig) -> DataFrame:
    """Assign each distinct text that shares a signature with another to an initial region."""
    width = rules.shingle_words
    texts = texts.withColumn("node", F.xxhash64("text"))
    counts = frames.map_text_chunks(
        texts, partial(_find_frequent_shingles, width), "shingle bigint, texts bigint"
    )
    counts = counts.groupBy("shingle").agg(F.sum("texts").alias("texts"))
    common = (
        counts.orderBy(F.desc("texts"), "shingle")
        .limit(rules.common_shingles)
        .toArrow()
    )
    common = pd.Index(common["shingle"].to_numpy().view(np.uint64))

    # A chunk's output depends on its rows, so sort to make task retries form the same chunks.
    sorted_df = texts.sortWithinPartitions("node")
    signatures = frames.map_text_chunks(
        sorted_df,
        partial(_compute_chunk_signatures, rules, common),
        "signature long, node long",
    )
    edges = signatures.selectExpr(
        "node", "min(node) over (partition by signature) as other"
    )
    regions = with_join_hint(connected_components(edges)).toDF("node", "region")
    encode_shingles = frames.chunked_text_udf(
        lambda chunk: Sets.of_texts(chunk, width).to_arrow(), "binary"
    )
    distinct_texts = texts.join(regions, "node").groupBy("region", "text").count()
    return distinct_texts.select(
        "region",
        _text_hash().alias("key"),
        F.col("count").alias("copies"),
        encode_shingles("text").alias("shingles"),
        F.lit(HOME).alias("role"),
    )


def _find_frequent_shingles(width: int, chunk: pa.RecordBatch) -> dict:
    """Count the shingles that occur in more than two distinct texts of a chunk."""
    shingles, counts = np.unique_counts(
        Sets.of_texts(chunk["text"].unique(), width).values
    )
    return {"shingle": shingles[counts > 2].view(np.int64), "texts": counts[counts > 2]}


def _compute_chunk_signatures(
    rules: JaccardJoinConfig, common: pd.Index, chunk: pa.RecordBatch
) -> dict:
    """Emit each signature once per chunk to avoid hot keys in the shuffle.

    The first node with a signature represents it. The chunk's other nodes with that signature are
    connected to the representative through a synthetic signature for each pair.
    """
    shingle_sets = Sets.of_texts(chunk["text"], rules.shingle_words)
    row_indices, hashes = compute_signatures(shingle_sets, rules.similarity, common)
    codes, unique_hashes = pd.factorize(hashes)
    first_rows = np.full(len(unique_hashes), len(shingle_sets))
    np.minimum.at(first_rows, codes, row_indices)
    nodes = chunk["node"].to_numpy().view(np.uint64)
    src = nodes[row_indices]
    dst = nodes[first_rows[codes]]
    src, dst = src[src != dst], dst[src != dst]
    pair_hashes, pair_indices = np.unique(
        arrays.combine_hashes(src, dst), return_index=True
    )
    return {
        "signature": np.concatenate([unique_hashes, pair_hashes, pair_hashes]).view(
            np.int64
        ),
        "node": np.concatenate(
            [nodes[first_rows], src[pair_indices], dst[pair_indices]]
        ).view(np.int64),
    }


def _find_links(members: DataFrame, rules: JaccardJoinConfig) -> DataFrame:
    """Return ``(node, other, links)`` rows: edges spanning each component, with partial counts."""
    max_bytes = rules.region_bytes
    # Cap the size estimate so that a few members always fit in a region, however long their texts.
    member_bytes = F.least(F.length("shingles") + _MEMBER_BYTES, F.lit(max_bytes // 8))
    byte_totals = F.sum(member_bytes), F.sum(
        F.when(F.col("role") == HOME, member_bytes)
    )
    num_slices = F.ceil(byte_totals[0] / max_bytes).cast("int").alias("slices")
    num_pivots = F.when(
        byte_totals[1] > max_bytes,
        F.least(F.ceil(2 * byte_totals[1] / max_bytes), F.lit(_MAX_PIVOTS)),
    )
    link_dfs = []
    for depth in count():
        members = stage_as_parquet(members, "regions")
        if depth == 1:
            link_dfs.append(_find_core_links(members.where(F.col("role") == CORE)))
        members = members.where(F.col("role") != CORE)
        large_regions = (
            members.groupBy("region")
            .agg(num_slices, num_pivots.alias("pivots"))
            .where("slices > 1")
        )
        large_regions = stage_as_parquet(large_regions, "large-regions")
        members = members.join(with_join_hint(large_regions), "region", "left")
        link_dfs.append(_find_leaf_links(members.where("pivots is null"), rules))
        if large_regions.where("pivots is not null").isEmpty():
            break
        members = _split_regions(members.where("pivots is not null"), rules, depth)
    return reduce(DataFrame.unionByName, link_dfs)


def _split_regions(
    members: DataFrame, rules: JaccardJoinConfig, depth: int
) -> DataFrame:
    """Sample pivots for each region and assign its members to Voronoi cells, slice by slice."""
    members = members.withColumn("draw", F.xxhash64(F.lit(depth), "key"))
    pivots = (
        members.where(F.col("role") == HOME)
        .groupBy("region", "slices", F.pmod("draw", "pivots").alias("cell"))
        .agg(F.min_by("shingles", "draw").alias("shingles"))
        .withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    )
    members = members.withColumn("slice", F.pmod(F.hash("key"), "slices"))
    assign_cells = partial(split_region, float(1 - rules.similarity), depth == 0)
    assigned_df = frames.apply_cogrouped(
        members, pivots, ["region", "slice"], assign_cells, _CELL_MEMBERS_SCHEMA
    )
    return assigned_df.withColumn("region", F.xxhash64("region", "cell")).drop("cell")


def _find_leaf_links(members: DataFrame, rules: JaccardJoinConfig) -> DataFrame:
    """Self-join the regions whose home members fit in one task.

    Home members are replicated to every slice, and the others are hash-partitioned across slices.
    """
    num_slices = F.coalesce("slices", F.lit(1))
    slice_ids = F.when(F.col("role") == HOME, F.sequence(F.lit(0), num_slices - 1))
    slice_ids = slice_ids.otherwise(F.array(F.pmod(F.hash("key"), num_slices)))
    return (
        members.withColumn("slice", F.explode(slice_ids))
        .repartition("region", "slice")
        .sortWithinPartitions("region", "slice")
        .mapInArrow(partial(join_regions, rules.similarity), _LINKS_SCHEMA)
    )


def _find_core_links(core_members: DataFrame) -> DataFrame:
    """Derive links from member counts alone, since the members of a core form a clique."""
    totals = core_members.groupBy("region").agg(F.min("key"), F.sum("copies"))
    joined_df = lookup_join(
        core_members, totals.toDF("region", "other", "total"), ["region"]
    )
    return joined_df.selectExpr("key as node", "other", "total - copies as links")
