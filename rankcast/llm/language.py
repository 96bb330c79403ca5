"""Language identification using whole words, with backoff to ever shorter character n-grams.

A word seen in any language is scored by its log frequency in each language. An out-of-vocabulary
word is scored by the mean over its longest known n-grams. A text is assigned the language with the
highest mean word score (Jauhiainen, Lindén and Jauhiainen, 2016). Here a word is a lowercased run
of letters.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankcast.llm import arrays
from rankcast.llm.frames import map_text_chunks, chunked_text_udf, with_struct_fields
from rankcast.llm.words import CHUNK_BYTES, TokenizedTexts, wrap_texts, hash_words
from rankcast.sources.tables import create_local_df

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000

_WHOLE_WORD_ORDER = 0
_COUNTS_SCHEMA = "lang string, order bigint, feature bigint, count bigint"
_PREDICTION_SCHEMA = "lang_pred string, score double"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language weights of each known word and n-gram, relative to an unseen feature.

    Weights are stored in CSR layout: feature ``i`` spans ``offsets[i]`` to ``offsets[i + 1]`` in
    ``speakers`` (language indices) and ``gains`` (base-10 log-likelihood ratios).
    """

    languages: list[str]
    longest: int
    features: pd.Index
    offsets: np.ndarray
    speakers: np.ndarray
    gains: np.ndarray

    def predict(self, docs: DataFrame, summed: bool = False) -> DataFrame:
        """Add ``lang_pred`` and its ``score`` from 0 to 1, predicted from the text alone.

        The score is the likelihood of an average word, normalized across languages. Texts that are
        null or contain no letters get ``und`` with score 0, as do all texts if the model has no
        languages. Texts are never truncated. Ties go to the first language by name. Rows are scored
        independently, so duplicates get the same prediction and empty input gives empty output.
        Existing columns with the same names as the added ones are replaced.

        With ``summed``, the score is the normalized likelihood of the whole text, so words that are
        equally common in all languages do not lower it. The predicted language is unaffected.
        """
        chunk_bytes = 16 * CHUNK_BYTES // max(16, len(self.languages))
        predict_udf = chunked_text_udf(
            partial(self._judge, summed), _PREDICTION_SCHEMA, chunk_bytes
        )
        return with_struct_fields(docs, predict_udf(F.make_valid_utf8("text")))

    def _judge(self, summed: bool, texts: pa.Array) -> pa.Array:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.languages:
            words = _tokenize_letters(texts)
            sums = [
                arrays.row_sums(row[words.ids], words.offsets)
                for row in self._rate(words)
            ]
            means = np.array(sums) / np.maximum(words.counts, 1)
            has_letters = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
            has_letters = has_letters.to_numpy(zero_copy_only=False)
            predictions[has_letters] = np.array(self.languages, object)[
                means.argmax(axis=0)
            ][has_letters]
            log_scores = np.array(sums) if summed else means
            scores = has_letters / (10 ** (log_scores - log_scores.max(axis=0))).sum(
                axis=0
            )
        return arrays.to_struct_array(
            lang_pred=pa.array(predictions, pa.string()), score=scores
        )

    def _rate(self, words: TokenizedTexts) -> np.ndarray:
        """Return a score matrix with one row per language and one column per distinct word."""
        word_scores = np.zeros((len(self.languages), len(words.distinct)))
        pending = np.arange(len(words.distinct))
        for order in _iter_ngram_orders(self.longest):
            word_ids, hashes = _extract_features(words.distinct.take(pending), order)
            feature_ids = self.features.get_indexer(hashes)
            word_ids = word_ids[feature_ids >= 0]
            feature_ids = feature_ids[feature_ids >= 0]
            match_counts = np.bincount(word_ids, minlength=len(pending))
            sizes = self.offsets[feature_ids + 1] - self.offsets[feature_ids]
            entries = arrays.concat_ranges(self.offsets[feature_ids], sizes)
            word_ids = np.repeat(word_ids, sizes)
            flat_indices = (
                self.speakers[entries].astype(np.int64) * word_scores.shape[1]
                + pending[word_ids]
            )
            np.add.at(
                word_scores.reshape(-1),
                flat_indices,
                self.gains[entries] / match_counts[word_ids],
            )
            pending = pending[match_counts == 0]
        return word_scores


def fit_language_model(
    docs: DataFrame, longest: int = 5, sample_bytes: int = 16 * 2**20, seed: int = 42
) -> LanguageModel:
    """Fit a model on the rows with non-null ``text`` and ``lang``.

    The model is sent to every task, so it is fitted on a random sample of whole documents.
    ``sample_bytes`` is split equally among languages, and each may exceed its budget by one
    document. All sampled words and n-grams of up to ``longest`` characters are kept without pruning.
    """
    counts = map_text_chunks(
        _sample_by_language(docs, sample_bytes, seed),
        partial(_count_features, longest),
        _COUNTS_SCHEMA,
    )
    counts = counts.groupBy("lang", "order", "feature").agg(
        F.sum("count").alias("count")
    )
    counts = (
        counts.toArrow().to_pandas(strings_to_categorical=True).sort_values("feature")
    )
    languages = sorted(counts["lang"].unique())
    language_ids = pd.Categorical(counts["lang"], languages).codes
    totals = counts.groupby([language_ids, "order"])["count"].transform("sum")
    weights = np.log10(counts["count"] / totals * 4 * totals.max()).to_numpy(np.float32)
    features, sizes = np.unique_counts(counts["feature"].to_numpy())
    offsets = arrays.sizes_to_offsets(sizes).astype(np.int32)
    return LanguageModel(
        languages, longest, pd.Index(features), offsets, language_ids, weights
    )


def _sample_by_language(docs: DataFrame, sample_bytes: int, seed: int) -> DataFrame:
    """Downsample each language to about twice its byte budget, then trim it in random order."""
    labelled_df = docs.select("lang", F.make_valid_utf8("text").alias("text"), "doc_id")
    labelled_df = labelled_df.where("lang is not null and text is not null")
    text_bytes = F.octet_length("text") + 1
    totals = labelled_df.groupBy("lang").agg(
        F.sum(text_bytes).alias("bytes"), F.count("*").alias("rows")
    )
    languages = totals.limit(MAX_LANGUAGES + 1).collect()
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    byte_budget = sample_bytes / max(1, len(languages))
    totals = F.broadcast(create_local_df(docs.sparkSession, languages, totals.schema))
    uniform_hash = F.xxhash64(F.lit(seed), "doc_id", "text") / 2.0**64 + 0.5
    candidates_df = labelled_df.join(totals, "lang").withColumn("draw", uniform_hash)
    candidates_df = candidates_df.where(
        F.col("draw") <= 2 * byte_budget / F.col("bytes") + 32 / F.col("rows")
    )
    preceding_window = (
        Window.partitionBy("lang")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sample_df = candidates_df.withColumn(
        "before", F.zeroifnull(F.sum(text_bytes).over(preceding_window))
    )
    sample_df = sample_df.where(F.col("before") < byte_budget)
    num_partitions = min(docs.sparkSession.sparkContext.defaultParallelism, 16)
    return sample_df.repartition(num_partitions, "draw").select("lang", "text")


def _count_features(longest: int, chunk: pa.RecordBatch) -> dict:
    """Count the occurrences of each feature per language in a chunk."""
    results = []
    for lang in chunk["lang"].unique():
        words = _tokenize_letters(chunk["text"].filter(pc.equal(chunk["lang"], lang)))
        word_counts = np.bincount(words.ids)
        for order in _iter_ngram_orders(longest):
            word_ids, hashes = _extract_features(words.distinct, order)
            codes, features = pd.factorize(hashes)
            counts = np.bincount(codes, word_counts[word_ids]).astype(np.int64)
            labels = pa.repeat(lang, len(counts)), pa.repeat(order, len(counts))
            results.append([*labels, pa.array(features), pa.array(counts)])
    columns = map(pa.concat_arrays, zip(*results, strict=True))
    return dict(zip(("lang", "order", "feature", "count"), columns, strict=True))


def _iter_ngram_orders(longest: int) -> Iterator[int]:
    yield _WHOLE_WORD_ORDER
    yield from range(longest, 0, -1)


def _tokenize_letters(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts(
        pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}\p{M}\s]+", " ")
    )


def _extract_features(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's word index and hash. Words are space-padded for orders above 1."""
    if order == _WHOLE_WORD_ORDER:
        return np.arange(len(words)), hash_words(words).view(np.int64)
    padded = wrap_texts(words, b" ", b" ") if order > 1 else words
    text = arrays.to_byte_buffers(padded)[0].tobytes().decode()
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64)
    offsets = arrays.sizes_to_offsets(
        pc.utf8_length(padded.view(pa.string())).to_numpy()
    )
    remaining = arrays.remaining_in_row(offsets)
    hashes = arrays.run_hashes(
        arrays.combine_hashes(code_points, order), remaining, order
    )
    return arrays.offsets_to_row_indices(offsets)[remaining >= order], hashes[
        remaining >= order
    ].view(np.int64)
