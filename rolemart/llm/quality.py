"""Document quality scoring using a small set of interpretable rules over text features."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from rolemart.llm.frames import (
    apply_text_udf,
    restore_columns,
    stash_columns,
    with_struct_fields,
)
from rolemart.llm.ragged import lengths_to_offsets, segment_ids, run_offsets, to_structs
from rolemart.llm.rules import RuleEnsemble, fit_rules
from rolemart.llm.words import ngram_hashes, split_words, to_utf8

# Each feature is a fraction of the bytes in words. Non-ASCII characters have no class, so no script is penalised.
_CHARACTER_CLASSES = {
    "upper_share": string.ascii_uppercase,
    "digit_share": string.digits,
    "stop_share": ".,;:",
    "shout_share": "!?",
    "symbol_share": "#$%&*+/<=>@\\^_`{|}~[]",
}
FEATURE_NAMES = (
    "words",
    "word_length",
    "words_per_line",
    "short_word_share",
    "long_word_share",
    "letterless_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "repeated_trigram_share",
    *_CHARACTER_CLASSES,
)
# Without labels there is no evidence of low quality, so every text gets these log odds and none is rejected.
_UNLABELLED_LOG_ODDS = 3.0


def with_quality_features(docs: DataFrame) -> DataFrame:
    """Add the ``FEATURE_NAMES`` columns, computed over the full ``text``. All are 0 for a null or blank text."""
    return with_struct_fields(
        docs,
        apply_text_udf(
            _compute_features, ", ".join(f"{name} double" for name in FEATURE_NAMES)
        ),
    )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, sample_size: int = 20_000, seed: int = 0
) -> RuleEnsemble:
    """Fit rules on a hash-based sample of at most ``sample_size`` rows from ``labels`` (``doc_id``, ``quality``).

    The sample's features are collected to the driver, but its text is not. Labels other than 0 and 1, and labels with
    no matching document, are ignored. Duplicate labels count once; conflicting labels both count.
    """
    sample_key = xxhash64(lit(seed), "doc_id")
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .select("doc_id", "quality")
        .distinct()
    )
    sampled_labels = (
        valid_labels.join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(sample_key, "quality")
        .limit(sample_size)
    )
    examples = with_quality_features(
        docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    ).drop("text")
    examples = (
        examples.orderBy(sample_key, "quality", *FEATURE_NAMES)
        .limit(sample_size)
        .toArrow()
    )
    if not len(examples):
        return RuleEnsemble(_UNLABELLED_LOG_ODDS, {})
    features = np.column_stack([examples[name] for name in FEATURE_NAMES])
    return fit_rules(
        FEATURE_NAMES, features, np.asarray(examples["quality"]).astype(int), seed
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``score``, the probability that ``text`` is of good quality. The score depends only on the text.

    A null text is scored as an empty string. Rows are scored independently, including duplicates, without a shuffle.
    Other columns pass through unless named ``score``.
    """
    features_df = with_quality_features(stash_columns(docs, text=col("text")))
    return restore_columns(
        features_df.withColumn("score", model.probability()), docs, "score"
    )


def drop_low_quality(
    docs: DataFrame, model: RuleEnsemble, threshold: float
) -> DataFrame:
    """Keep rows whose quality score is at least ``threshold``, preserving the input columns."""
    return restore_columns(
        score_quality(stash_columns(docs, text=col("text")), model).filter(
            col("score") >= threshold
        ),
        docs,
    )


def _compute_features(texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    hashes = words.hashes()
    lengths = words.ends - words.starts
    n_words = np.diff(words.offsets)
    byte_counts = np.bincount(
        segment_ids(to_utf8(texts)[1]) << 8 | words.data, minlength=len(texts) << 8
    ).reshape(-1, 256)

    def sum_per_text(values: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(values)[words.offsets])

    def divide_by_word_count(totals: np.ndarray) -> np.ndarray:
        return totals / np.maximum(n_words, 1)

    is_letter = ((words.data | 32) - np.uint8(ord("a")) < 26) | (words.data >= 128)
    repeats_previous = np.zeros(len(hashes) + 1, bool)
    repeats_previous[1:-1] = hashes[1:] == hashes[:-1]
    repeats_previous[words.offsets] = False
    distinct_word_counts, top_word_counts = _distinct_and_max_counts(
        hashes, words.offsets
    )
    trigrams, trigram_offsets = ngram_hashes(hashes, words.offsets, 3)
    features = {
        "words": n_words.astype(float),
        "word_length": divide_by_word_count(sum_per_text(lengths)),
        "words_per_line": n_words / (byte_counts[:, ord("\n")] + 1),
        "short_word_share": divide_by_word_count(sum_per_text(lengths <= 3)),
        "long_word_share": divide_by_word_count(sum_per_text(lengths >= 20)),
        "letterless_word_share": divide_by_word_count(
            sum_per_text(~np.logical_or.reduceat(is_letter, words.starts))
        ),
        "distinct_word_share": divide_by_word_count(distinct_word_counts),
        "top_word_share": divide_by_word_count(top_word_counts),
        "stutter_share": divide_by_word_count(sum_per_text(repeats_previous[:-1])),
        "repeated_trigram_share": divide_by_word_count(
            np.diff(trigram_offsets)
            - _distinct_and_max_counts(trigrams, trigram_offsets)[0]
        ),
    }
    word_bytes = np.maximum(sum_per_text(lengths), 1)
    for name, characters in _CHARACTER_CLASSES.items():
        features[name] = (
            byte_counts[:, list(characters.encode())].sum(axis=1) / word_bytes
        )
    return to_structs(**{name: features[name] for name in FEATURE_NAMES})


def _distinct_and_max_counts(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of distinct hashes and the count of its most frequent hash."""
    keys = np.sort(
        segment_ids(offsets) << 40 | (hashes >> np.uint64(24)).view(np.int64)
    )
    runs = run_offsets(keys)
    text_indices = keys[runs[:-1]] >> 40
    max_counts = np.zeros(len(offsets) - 1, np.int64)
    np.maximum.at(max_counts, text_indices, np.diff(runs))
    return np.bincount(text_indices, minlength=len(max_counts)), max_counts
