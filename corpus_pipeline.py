"""Preprocess raw documents into a training batch plan.

Each stage takes ``(spark, docs, sf_dir)`` and consumes the full output of the previous stage. All
stages except the last preserve the columns of ``docs``, regardless of their names. Nulls in any
column, duplicate rows and long texts are handled as documented per stage. Empty input produces
empty output at every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankcast.llm.frames import column
from rankcast.llm.jaccard_join import JaccardJoinConfig, drop_near_duplicates
from rankcast.llm.language import UNDETERMINED, fit_language_model
from rankcast.llm.packing import plan_batches
from rankcast.llm.queries import read_table
from rankcast.llm.secret_scan import mask_secrets
from rankcast.llm.segmentation import count_pieces, load_vocabulary
from rankcast.llm.substring_dedup import remove_repeated_passages
from rankcast.session import build_session
from rankcast.sources.scratch import new_scratch_path
from rankcast.sources.tables import write_and_read_back, repartition_for_parsing

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents that are confidently classified as one of the languages in ``lang``.

    Drops null texts, texts with no letters, and texts for which no language is more likely than all
    others combined. A document's own label, null or not, is ignored when classifying it. If no
    document is labeled, there are no classes to predict, so every text with a letter is kept.

    Scores are summed over the text, so a passage common to all languages doesn't dilute them.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") > MIN_LANGUAGE_SCORE
    )
    return (
        model.predict(_nest_columns(docs), summed=True).filter(is_known).select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including identical rows, keeping the smallest id per group.

    Texts with no words are never considered duplicates and are kept.
    """
    return drop_near_duplicates(
        docs, JaccardJoinConfig(shingle_words=5, min_similarity=0.8)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of 35 or more words, and drop documents that become empty.

    All other texts, including null and empty ones, are unchanged.
    """
    cleaned_df = remove_repeated_passages(_nest_columns(docs), window=35)
    return _unnest_columns(cleaned_df.filter("n_removed = 0 or n_removed < n_words"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials, keeping all rows. Null texts and texts without credentials are unchanged."""
    return _unnest_columns(mask_secrets(_nest_columns(docs)))


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens plus an EOS token into batches. Null or empty text yields only EOS."""
    return plan_batches(docs, count_pieces("text", load_vocabulary()) + 1)


PIPELINE_STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", hide_secrets),
    ("packing", pack_batches),
]


def run(spark: SparkSession, sf_dir: str, location: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the output of the last stage.

    Each stage's output is written to ``<location>/<stage>`` and read back. ``location`` defaults to
    a new path in the shared scratch directory.
    """
    location = location or new_scratch_path(spark, "corpus")
    docs = repartition_for_parsing(read_table(spark, sf_dir), "doc_id")
    for stage_name, stage_fn in PIPELINE_STAGES:
        docs = write_and_read_back(
            stage_fn(spark, docs, sf_dir), f"{location}/{stage_name}"
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result of each stage")
    arguments = parser.parse_args()
    spark = build_session()
    run(spark, arguments.tables, arguments.output)
    for stage_name, _ in PIPELINE_STAGES:
        print(
            f"{stage_name}: {spark.read.parquet(f'{arguments.output}/{stage_name}').count()} rows"
        )


def _nest_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct to avoid name collisions with columns an operator adds."""
    return docs.select(
        "doc_id", "text", F.struct(*map(column, docs.columns)).alias("row")
    )


def _unnest_columns(df: DataFrame) -> DataFrame:
    """Restore the original columns with the new text, recomputing ``n_chars`` where it changed."""
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in df.schema["row"].dataType.names:
        new_length = F.when(F.col("text") != F.col("row.text"), F.length("text"))
        row = row.withField("n_chars", F.coalesce(new_length, "row.n_chars"))
    return df.select(row.alias("row")).select("row.*")


if __name__ == "__main__":
    main()
