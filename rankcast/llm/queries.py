"""Queries that run the corpus operators on a directory of ``documents`` and ``embeddings``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcast.llm import segmentation
from rankcast.llm.frames import normalize_whitespace
from rankcast.llm.jaccard_join import JaccardJoinConfig, find_near_duplicates
from rankcast.llm.language import fit_language_model
from rankcast.llm.neighbours import find_nearest_neighbours
from rankcast.llm.packing import plan_batches
from rankcast.llm.quality import apply_quality_rules
from rankcast.llm.secret_scan import find_secrets
from rankcast.llm.sharding import shuffle_into_shards
from rankcast.llm.substring_dedup import remove_repeated_passages
from rankcast.llm.suffix_tree import SuffixTree
from rankcast.sources.tables import get_input_path, repartition_for_parsing

BASE_SECRET_KINDS = "assign", "access", "hex"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(get_input_path(data_dir, name))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 35-word windows that repeat in the corpus and summarize the result per document."""
    cleaned = remove_repeated_passages(
        read_table(spark, data_dir).select("doc_id", "text"), 35
    )
    digest = F.sha2(normalize_whitespace(F.coalesce("text", F.lit(""))), 256).alias(
        "kept_sha256"
    )
    return cleaned.select("doc_id", "n_words", "n_removed", digest, "removed_spans")


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at 0.9 Jaccard similarity of word 3-grams."""
    config = JaccardJoinConfig(shingle_words=3, min_similarity=0.9)
    clusters = find_near_duplicates(_read_texts(spark, data_dir), config)
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def best_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's top four segmentations and whether the best one round-trips."""
    vocabulary = segmentation.load_vocabulary()
    encoded = segmentation.segment(_read_texts(spark, data_dir), vocabulary, n_best=4)
    n_pieces = F.array_size("ids").cast("long").alias("n_pieces")
    return encoded.select(
        "doc_id", n_pieces, "ids", "score", "alternatives", "round_trip"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle documents into 40 equal-sized shards and return each one's position and checksum.

    Shards are balanced by row count (``law`` is ``rows``). Adding a shard under this strategy
    requires a full reshuffle, so ``grown_shard`` is always null.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    docs = read_table(spark, data_dir).select("doc_id", "text")
    return shuffle_into_shards(docs, shards=40).select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 16).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a suffix tree language model trained on six of seven folds."""
    docs = _read_texts(spark, data_dir)
    held_out = _assign_fold(7) == 2
    tree = SuffixTree.fit(docs.filter(~held_out))
    return tree.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tree.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def length_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan training batches, using each document's piece count plus an EOS token as its length."""
    n_pieces = segmentation.count_pieces("text", segmentation.load_vocabulary())
    return plan_batches(_read_texts(spark, data_dir), n_pieces + 1)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four of five folds."""
    held_out = _assign_fold(5) == 0
    model = fit_language_model(read_table(spark, data_dir).filter(~held_out))
    predictions = model.predict(_read_texts(spark, data_dir))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it is kept after boilerplate removal."""
    return apply_quality_rules(
        _read_texts(spark, data_dir, "source"), host="source"
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the three base kinds."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return F.array_join(spans, ",")

    return find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_SECRET_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*BASE_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("findings")).alias("spans"),
    )


def _read_texts(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    return repartition_for_parsing(
        read_table(spark, data_dir).select("doc_id", "text", *extra_columns), "doc_id"
    )


def _assign_fold(n_folds: int) -> Column:
    """Hash ``doc_id`` to a fold. Null ids get a null fold and are excluded from training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
