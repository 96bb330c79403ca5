"""Text scoring with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Each node is a context of up to a few words. A node is retained if its next-word distribution
diverges from that of its suffix, and each token is predicted from the longest retained suffix of
the preceding words. Distributions are smoothed by discounting, with backoff to the suffix.

The tree is stored as a DataFrame in which each word sequence is identified by a 64-bit hash, its
``key``. ``context`` is the key of the sequence without its last word, and ``suffix`` the key without
its first. A text's log probability is a sum of its sequences' weights, looked up in that DataFrame.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankcast.functions.joins import lookup_join
from rankcast.llm import arrays
from rankcast.llm.frames import repartition_evenly, map_text_chunks, chunked_text_udf
from rankcast.llm.key_filter import KeyFilter
from rankcast.llm.words import TokenizedTexts, wrap_texts, hash_words
from rankcast.sources.scratch import stage_as_parquet

# Tokens are lowercased, so no word can collide with the end-of-text marker.
END_TOKEN = b"END"

_SHARD_TOKENS = 1_000_000
_PACKED_COUNTS_SCHEMA = (
    "shard int, context array<long>, suffix array<long>, count array<int>"
)
_SEQUENCES_SCHEMA = "key long, context long, suffix long, count long"
_SCORES_SCHEMA = (
    "n_tokens long, n_known long, base_score double, score double, "
    "key array<long>, uses array<int>"
)
_PACKED_WEIGHTS_SCHEMA = (
    "shard int, key array<long>, base_gain array<double>, gain array<double>"
)
_PACKED_USES_SCHEMA = "shard int, row array<long>, key array<long>, uses array<int>"
_PACKED_GAINS_SCHEMA = "shard int, row array<long>, known array<long>, base_gain array<double>, gain array<double>"
_GAINS_SCHEMA = "row long, known long, base_gain double, gain double"

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class SuffixTreeConfig:
    max_depth: int = 3
    """Maximum number of words in a context."""
    min_count: int = 5
    """Minimum occurrences of a context or continuation, regardless of corpus size. Rarer
    continuations back off to the suffix."""
    penalty: float = 0.5
    """Pruning penalty. A context's divergence times its count must exceed this value times the
    number of continuations times log(count). 0.5 gives the Bayesian information criterion."""
    discount: float = 0.75
    head_size: int = 1_000_000
    """Maximum number of most frequent sequences to send to every task. The rest are looked up
    by shard. Affects performance only, not results."""

    def __post_init__(self) -> None:
        if not 0 < self.discount < 1:
            raise ValueError("the discount must lie between 0 and 1")


@dataclass(frozen=True)
class SuffixTree:
    rules: SuffixTreeConfig
    tokens: int
    types: int
    weights: DataFrame
    """One row per ``key``, with its ``count`` and the ``base_gain`` and ``gain`` each occurrence
    adds to an all-unknown-words baseline. The base gain is positive for unigrams and no others."""

    @classmethod
    def fit(
        cls, docs: DataFrame, rules: SuffixTreeConfig = SuffixTreeConfig()
    ) -> "SuffixTree":
        """Fit the tree in one pass per depth, on ASCII-lowercased words plus an end token."""
        texts = docs.select("text")
        count = F.col("count")
        total = F.sum("count").alias("count")
        counts_df = map_text_chunks(texts, _count_words, "key long, count long")
        vocabulary_df = stage_as_parquet(
            counts_df.groupBy("key").agg(total), "vocabulary"
        )
        num_tokens, vocabulary_size = vocabulary_df.agg(
            F.zeroifnull(F.sum(count)), F.count("*")
        ).first()
        pseudocount = _smoothing_pseudocount(rules, vocabulary_size)
        smoothed_count = count - rules.discount + pseudocount
        weights_df = vocabulary_df.withColumns(
            {
                "base_gain": F.log10(count + 1),
                "gain": F.log10(smoothed_count / pseudocount),
            }
        )
        if num_tokens and rules.max_depth > 0:
            sequences_df = _find_frequent_sequences(
                texts, vocabulary_df, num_tokens, rules
            )
            unigrams_df = vocabulary_df.withColumn(
                "probability", smoothed_count / num_tokens
            )
            node_weights_df = _compute_node_weights(
                _with_probabilities(sequences_df, unigrams_df, rules), rules
            )
            weights_df = weights_df.unionByName(
                node_weights_df.withColumn("base_gain", F.lit(0.0))
            )
            summed_df = weights_df.groupBy("key").agg(
                F.max(count), F.sum("base_gain"), F.sum("gain")
            )
            weights_df = stage_as_parquet(
                summed_df.toDF(*weights_df.columns), "weights"
            )
        return cls(rules, num_tokens, vocabulary_size, weights_df)

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

        ``score`` is the text's log10 probability under the tree, and ``base_score`` its log10
        probability under a unigram model with add-one smoothing. ``n_known`` counts the tokens
        seen in training. Both scores are 0 if the tree was fitted on an empty DataFrame.

        A null or empty text consists of the end token only. Long texts are never truncated. IDs may
        be null or non-unique, and duplicate rows are each scored. Empty input gives empty output.
        Other columns are neither read nor returned.
        """
        is_hot = _top_count_condition(self.weights, self.rules.head_size)
        head_table = self.weights.where(is_hot).drop("count").toArrow()
        tail = self.weights.where(~is_hot)
        head_weights = _HeadWeights(
            keys=pd.Index(head_table["key"].to_numpy()),
            base_gains=np.append(head_table["base_gain"].to_numpy(), 0),
            gains=np.append(head_table["gain"].to_numpy(), 0),
            tail=KeyFilter.of(tail),
            max_depth=self.rules.max_depth,
            unknown_base=np.log10(1 / (self.tokens + self.types + 1)),
            unknown=np.log10(
                _smoothing_pseudocount(self.rules, self.types) / max(self.tokens, 1)
            ),
        )
        scored_df = docs.select(
            "doc_id",
            chunked_text_udf(head_weights.score, _SCORES_SCHEMA)("text").alias(
                "scores"
            ),
        )
        # Materialize the nondeterministic row IDs so both sides of the join see the same values.
        row_id = F.monotonically_increasing_id().alias("row")
        scored_df = stage_as_parquet(
            scored_df.select(row_id, "doc_id", "scores.*"), "head-scores"
        )
        tail_gains_df = _compute_tail_gains(scored_df, tail)
        return scored_df.join(tail_gains_df, "row", "left").selectExpr(
            "doc_id",
            "n_tokens",
            "n_known + zeroifnull(known) as n_known",
            "base_score + zeroifnull(base_gain) as base_score",
            "score + zeroifnull(gain) as score",
        )


@dataclass(frozen=True)
class _HeadWeights:
    """Weights sent to every task. Both gain arrays end with a sentinel 0 for missing keys."""

    keys: pd.Index
    base_gains: np.ndarray
    gains: np.ndarray
    tail: KeyFilter
    max_depth: int
    unknown_base: float
    unknown: float

    def score(self, texts: pa.Array) -> pa.Array:
        """Return each text's head scores, plus each tail ``key`` to look up and its ``uses``."""
        words = _tokenize(texts)
        row_indices = arrays.offsets_to_row_indices(words.offsets)
        num_texts = len(texts)
        scores = words.counts * self.unknown
        tail_lookups = []
        positions = np.arange(len(row_indices))
        for depth, (keys, in_bounds) in enumerate(
            _iter_sequence_keys(words, self.max_depth)
        ):
            positions = positions[in_bounds[positions]]
            rows = row_indices[positions]
            keys = keys[positions]
            head_indices = self.keys.get_indexer(keys)
            scores += np.bincount(rows, self.gains[head_indices], num_texts)
            if depth == 0:
                base_gains = self.base_gains[head_indices]
            in_tree = head_indices >= 0
            misses = np.flatnonzero(~in_tree)
            misses = misses[self.tail.passes(keys[misses])]
            tail_lookups.append(pa.table({"row": rows[misses], "key": keys[misses]}))
            # The tree contains the suffix of each of its sequences, so only these can be extended.
            in_tree[misses] = True
            positions = positions[in_tree]
        tail_lookups = _count_distinct_rows(pa.concat_tables(tail_lookups)).sort_by(
            "row"
        )
        offsets = arrays.sizes_to_offsets(
            np.bincount(tail_lookups["row"].to_numpy(), minlength=num_texts)
        )
        return arrays.to_struct_array(
            n_tokens=words.counts,
            n_known=arrays.row_sums(base_gains > 0, words.offsets),
            base_score=arrays.row_sums(base_gains + self.unknown_base, words.offsets),
            score=scores,
            key=pa.ListArray.from_arrays(offsets, tail_lookups["key"].to_numpy()),
            uses=pa.ListArray.from_arrays(
                offsets, tail_lookups["count_all"].to_numpy().astype(np.int32)
            ),
        )


def _compute_tail_gains(scored_df: DataFrame, tail: DataFrame) -> DataFrame:
    """Sum the gains from the ``tail`` weights over the keys of each ``row``.

    Keys and weights are packed into arrays by shard for the shuffle. A task keeps one shard's
    weights in memory and streams any number of lookups against them. The resulting gains are
    packed and shuffled back by row.
    """
    num_entries = tail.count() + (scored_df.agg(F.sum(F.size("uses"))).first()[0] or 0)
    shards = num_entries // _SHARD_TOKENS + 1
    weights_df = tail.drop("count").mapInArrow(
        partial(_pack_weights, shards), _PACKED_WEIGHTS_SCHEMA
    )
    lookups_df = scored_df.select("row", "key", "uses").mapInArrow(
        partial(_pack_uses, shards), _PACKED_USES_SCHEMA
    )
    combined_df = repartition_evenly(
        weights_df.unionByName(lookups_df, allowMissingColumns=True), "shard", shards
    )
    combined_df = combined_df.withColumn(
        "turn", 2 * F.col("shard") + F.isnotnull("uses").cast("int")
    )
    gains_df = combined_df.sortWithinPartitions("turn").mapInArrow(
        partial(_look_up_gains, shards), _PACKED_GAINS_SCHEMA
    )
    grouped_gains = repartition_evenly(gains_df, "shard", shards).groupBy("shard")
    return grouped_gains.applyInArrow(
        lambda packed: _sum_per_row(_unpack(packed)), _GAINS_SCHEMA
    )


def _pack_by_shard(
    columns: dict[str, np.ndarray], partition_keys: np.ndarray, shards: int
) -> dict:
    """Pack the columns into one row of lists per non-empty shard of ``partition_keys``."""
    shard_ids = (partition_keys % shards).astype(np.min_scalar_type(shards))
    order = np.argsort(shard_ids, kind="stable")
    sizes = np.bincount(shard_ids)
    nonempty_shards = np.flatnonzero(sizes).astype(np.int32)
    as_lists = partial(
        pa.ListArray.from_arrays, arrays.sizes_to_offsets(sizes[nonempty_shards])
    )
    return {
        "shard": nonempty_shards,
        **{name: as_lists(values[order]) for name, values in columns.items()},
    }


def _unpack(packed: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
    list_columns = (
        field.name for field in packed.schema if pa.types.is_list(field.type)
    )
    return {name: pc.list_flatten(packed[name]).to_numpy() for name in list_columns}


def _to_numpy_columns(rows: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
    return {name: rows[name].to_numpy() for name in rows.column_names}


def _pack_weights(shards: int, batches: Batches) -> Batches:
    for weights in map(_to_numpy_columns, batches):
        yield pa.record_batch(_pack_by_shard(weights, weights["key"], shards))


def _pack_uses(shards: int, batches: Batches) -> Batches:
    for batch in batches:
        sizes = pc.list_value_length(batch["key"]).to_numpy()
        for row_slice in arrays.slice_by_weight(sizes, _SHARD_TOKENS):
            row_ids = np.repeat(batch["row"][row_slice].to_numpy(), sizes[row_slice])
            lookups = {"row": row_ids, **_unpack(batch[row_slice])}
            yield pa.record_batch(_pack_by_shard(lookups, lookups["key"], shards))


def _look_up_gains(shards: int, batches: Batches) -> Batches:
    """Join each shard's lookups to its weights and yield the gains.

    Input is sorted by ``turn``: even for a shard's weights, and the next value for its lookups.
    """

    def split_by_sort_key() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            sort_keys, sizes = np.unique(batch["turn"].to_numpy(), return_counts=True)
            yield from zip(
                sort_keys,
                map(batch.slice, arrays.sizes_to_offsets(sizes), sizes),
                strict=True,
            )

    expected_sort_key = None
    for sort_key, group in groupby(split_by_sort_key(), itemgetter(0)):
        group = map(itemgetter(1), group)
        if sort_key % 2 == 0:
            weights = _unpack(pa.Table.from_batches(group))
            expected_sort_key = sort_key + 1
            keys = pd.Index(weights["key"])
        elif sort_key == expected_sort_key:
            for lookups in map(_unpack, group):
                weight_indices = keys.get_indexer(lookups["key"])
                hits = np.flatnonzero(weight_indices >= 0)
                counts = lookups["uses"][hits]
                base_gains = weights["base_gain"][weight_indices[hits]]
                gains = {
                    "row": lookups["row"][hits],
                    "known": counts * (base_gains > 0),
                    "base_gain": counts * base_gains,
                    "gain": counts * weights["gain"][weight_indices[hits]],
                }
                sums = _to_numpy_columns(_sum_per_row(gains))
                yield pa.record_batch(_pack_by_shard(sums, sums["row"], shards))


def _sum_per_row(gains: dict[str, np.ndarray]) -> pa.Table:
    value_columns = [name for name in gains if name != "row"]
    grouped = pa.table(gains).group_by("row", use_threads=False)
    sums = grouped.aggregate([(name, "sum") for name in value_columns])
    return sums.rename_columns({f"{name}_sum": name for name in value_columns})


def _smoothing_pseudocount(rules: SuffixTreeConfig, vocabulary_size: int) -> float:
    """Return the root's discounted mass, split evenly over the vocabulary and one unknown word."""
    return rules.discount * vocabulary_size / (vocabulary_size + 1) or 1.0


def _find_frequent_sequences(
    texts: DataFrame, vocabulary_df: DataFrame, num_tokens: int, rules: SuffixTreeConfig
) -> DataFrame:
    """Return all sequences (context plus next word) that occur at least ``min_count`` times.

    Counts are packed by shard for the shuffle. Sharding uses the hash of the whole sequence and the
    shard count scales with the corpus, so neither common words nor more data increase shard size.
    """
    shards = num_tokens // _SHARD_TOKENS + 1
    dfs_by_depth = []
    frequent_df = vocabulary_df.where(F.col("count") >= rules.min_count)
    for depth in range(1, rules.max_depth + 1):
        count_chunk = partial(
            _count_sequences, depth, KeyFilter.of(frequent_df), shards
        )
        grouped_counts = repartition_evenly(
            map_text_chunks(texts, count_chunk, _PACKED_COUNTS_SCHEMA), "shard", shards
        ).groupBy("shard")
        summed_df = grouped_counts.applyInArrow(
            lambda shard: _sum_shard_counts(rules.min_count, shard), _SEQUENCES_SCHEMA
        )
        frequent_df = stage_as_parquet(summed_df, "sequences")
        dfs_by_depth.append(frequent_df)
    return reduce(DataFrame.unionByName, dfs_by_depth)


def _with_probabilities(
    sequences_df: DataFrame, unigrams_df: DataFrame, rules: SuffixTreeConfig
) -> DataFrame:
    """Add the context's count (``total``) and suffix (``parent``), and the probability of the last
    word given the context (``probability``) and given the parent (``expected``)."""
    contexts_df = unigrams_df.select("key", "count", F.lit(None).cast("long"))
    contexts_df = contexts_df.union(sequences_df.select("key", "count", "suffix"))
    sequences_df = lookup_join(
        sequences_df, contexts_df.toDF("context", "total", "parent"), ["context"]
    )
    probability = (F.col("count") - rules.discount) / F.col("total")
    sequences_df = stage_as_parquet(
        sequences_df.withColumn("probability", probability), "probabilities"
    )
    suffixes_df = unigrams_df.select("key", "probability").union(
        sequences_df.select("key", "probability")
    )
    sequences_df = lookup_join(
        sequences_df, suffixes_df.toDF("suffix", "expected"), ["suffix"]
    )
    return stage_as_parquet(sequences_df.drop("suffix"), "continuations")


def _prune_nodes(sequences_df: DataFrame, rules: SuffixTreeConfig) -> DataFrame:
    """Return ``total`` and ``backoff`` for each divergent ``context`` and all of its suffixes."""
    count = F.col("count")
    total = F.col("total")
    expected = F.col("expected")
    residual_count = total - F.sum(count)
    residual_expected = 1 - F.sum(expected)
    divergence = F.sum(count * F.log(count / (total * expected)))
    divergence += residual_count * F.log(
        F.greatest(residual_count, F.lit(1)) / (total * residual_expected)
    )
    contexts_df = sequences_df.groupBy("context", "parent", "total").agg(
        (divergence > rules.penalty * F.count("*") * F.log(total)).alias("diverges"),
        F.log10((1 - F.sum("probability")) / residual_expected).alias("backoff"),
    )
    contexts_df = stage_as_parquet(contexts_df, "contexts")
    retained_dfs = [contexts_df.where("diverges")]
    for _ in range(1, rules.max_depth):
        parents_df = (
            retained_dfs[-1].select(F.col("parent").alias("context")).distinct()
        )
        retained_dfs.append(lookup_join(contexts_df, parents_df, ["context"], "semi"))
    nodes_df = reduce(DataFrame.unionByName, retained_dfs).select(
        "context", "total", "backoff"
    )
    return stage_as_parquet(nodes_df.distinct(), "nodes")


def _compute_node_weights(
    sequences_df: DataFrame, rules: SuffixTreeConfig
) -> DataFrame:
    """Compute the weights of the retained nodes and their continuations.

    Each occurrence of a node adds its backoff weight, so a stored continuation's gain subtracts it.
    """
    nodes_df = _prune_nodes(sequences_df, rules)
    gain = F.log10(F.col("probability") / F.col("expected")) - F.col("backoff")
    continuations_df = lookup_join(sequences_df, nodes_df.drop("total"), ["context"])
    return continuations_df.select("key", "count", gain.alias("gain")).union(nodes_df)


def _top_count_condition(weights_df: DataFrame, limit: int) -> Column:
    """Return a filter for at most ``limit`` rows with the highest ``count``, avoiding a sort."""
    bucket = F.floor(8 * F.log2("count"))
    for bucket_id, num_rows in sorted(
        weights_df.groupBy(bucket).count().collect(), reverse=True
    ):
        limit -= num_rows
        if limit < 0:
            return bucket > bucket_id
    return F.lit(True)


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(wrap_texts(pc.ascii_lower(texts), b"", b" " + END_TOKEN))


def _iter_sequence_keys(
    words: TokenizedTexts, max_depth: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, per depth from 0, the key of the sequence ending at each token and an in-bounds mask.

    A text's end token doubles as the next text's start token, and no context extends past it.
    """
    keys = words.hashes
    context_lengths = (
        np.arange(len(keys)) - np.repeat(words.offsets[:-1], words.counts) + 1
    )
    for depth in range(max_depth + 1):
        if depth:
            keys = arrays.combine_hashes(np.roll(keys, 1), keys)
        yield keys.view(np.int64), context_lengths >= depth


def _keys(sequences: pa.Table) -> np.ndarray:
    hashes = (
        sequences[name].to_numpy().view(np.uint64) for name in ("context", "suffix")
    )
    return arrays.combine_hashes(*hashes).view(np.int64)


def _count_distinct_rows(rows: pa.Table) -> pa.Table:
    """Return the distinct rows with their number of occurrences in ``count_all``."""
    return rows.group_by(rows.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )


def _count_words(chunk: pa.RecordBatch) -> dict:
    words = _tokenize(chunk["text"])
    return {
        "key": hash_words(words.distinct).view(np.int64),
        "count": np.bincount(words.ids),
    }


def _count_sequences(
    depth: int, shorter: KeyFilter, shards: int, chunk: pa.RecordBatch
) -> dict:
    """Count a chunk's candidate sequences and pack the counts by shard.

    A sequence is never more frequent than its context or suffix, so both must pass ``shorter``.
    """
    *_, (suffixes, _), (_, in_bounds) = _iter_sequence_keys(
        _tokenize(chunk["text"]), depth
    )
    is_frequent = shorter.passes(suffixes)
    positions = np.flatnonzero(in_bounds & is_frequent & np.roll(is_frequent, 1))
    counts = _count_distinct_rows(
        pa.table({"context": suffixes[positions - 1], "suffix": suffixes[positions]})
    )
    columns = _to_numpy_columns(counts)
    columns["count"] = columns.pop("count_all").astype(np.int32)
    return _pack_by_shard(columns, _keys(counts), shards)


def _sum_shard_counts(min_count: int, packed: pa.Table) -> pa.Table:
    counts = {
        name: pc.list_flatten(packed[name]) for name in ("context", "suffix", "count")
    }
    sums = pa.table(counts).group_by(["context", "suffix"], use_threads=False)
    sums = sums.aggregate([("count", "sum")]).rename_columns({"count_sum": "count"})
    frequent = sums.filter(pc.greater_equal(sums["count"], min_count))
    return frequent.add_column(0, "key", pa.array(_keys(frequent)))
