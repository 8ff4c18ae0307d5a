"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's score for a language is the sum of its feature weights: hashed character n-grams and affixes, and membership
in each language's lexicon. Learned transition weights let an ambiguous word take the language of its neighbours while
still detecting real code-switching. A document's language is the one with the highest expected share of its words.
"""

from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    create_map,
    desc,
    greatest,
    length,
    lit,
    make_valid_utf8,
    pmod,
    substring,
    xxhash64,
)

from rolemart.llm.crf import forward_backward
from rolemart.llm.frames import apply_text_udf, with_struct_fields
from rolemart.llm.ragged import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    splitmix64,
    to_lists,
    to_structs,
)
from rolemart.llm.words import code_points, ngram_hashes, split_words

UNDETERMINED = "und"

_FEATURE_BITS = 16
_GRAM_SIZES = (1, 2, 3)
# Sizes include the word boundary marker. Shorter affixes are already covered by the n-grams.
_AFFIX_SIZES = (4, 5)
_EDGE_MARK = 1
# Minimum count for a word to enter a language's lexicon. Rarer words serve as out-of-vocabulary training examples.
_MIN_LEXICON_COUNT = 3
# Texts are labelled in chains of at most this many words, like sentences in a tagger. No words are dropped.
_CHAIN_WORDS = 256
_TRAINING_STEPS = 200
_LEARNING_RATE = 0.2
# Chains per training step, words per chain, and mean number of words before a chain switches to another document.
_STEP_CHAINS = 96
_STEP_CHAIN_WORDS = 32
_MEAN_RUN_WORDS = 12


class Spellings(NamedTuple):
    """Tokenized texts, reduced to lowercase letters. ``spelling[w]`` is the vocabulary index of word ``w``."""

    spelling: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    feature: np.ndarray
    feature_owner: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Spellings":
        tokens = split_words(texts)
        encoded = tokens.strings().dictionary_encode()
        characters, character_offsets = code_points(pc.utf8_lower(encoded.dictionary))
        is_letter = np.strings.isalpha(characters.view("U1"))
        lengths = np.diff(lengths_to_offsets(is_letter)[character_offsets])
        vocab_ids = np.where(lengths > 0, np.cumsum(lengths > 0) - 1, -1)[
            np.asarray(encoded.indices)
        ]
        is_word = vocab_ids >= 0
        lengths = lengths[lengths > 0]

        padded_offsets = lengths_to_offsets(lengths + 2)
        padded = np.full(padded_offsets[-1], _EDGE_MARK, np.int64)
        padded[concat_ranges(padded_offsets[:-1] + 1, lengths)] = characters[is_letter]
        features, feature_owners = [], []
        for size in _GRAM_SIZES:
            ngrams, ngram_offsets = ngram_hashes(padded, padded_offsets, size)
            features.append(ngrams)
            feature_owners.append(segment_ids(ngram_offsets))
        for size in _AFFIX_SIZES:
            eligible_ids = np.flatnonzero(lengths + 2 >= size)
            for starts in (
                padded_offsets[eligible_ids],
                padded_offsets[eligible_ids + 1] - size,
            ):
                affixes = np.zeros(len(starts), np.int64)
                for i in range(size):
                    affixes = affixes * 0x110001 + padded[starts + i]
                features.append(splitmix64(affixes))
                feature_owners.append(eligible_ids)
        return cls(
            spelling=vocab_ids[is_word],
            offsets=lengths_to_offsets(is_word)[tokens.offsets],
            hashes=np.add.reduceat(
                splitmix64(concat_ranges(0, lengths + 2) << 32 | padded),
                padded_offsets[:-1],
            ),
            feature=(np.concatenate(features) >> np.uint64(64 - _FEATURE_BITS)).view(
                np.int64
            ),
            feature_owner=np.concatenate(feature_owners),
        )


@dataclass(frozen=True)
class LanguageModel:
    """CRF weights, one row per language. ``listed`` has a column per ``lexicon`` word and an empty one for unknowns."""

    languages: list[str]
    lexicon: pa.Array
    listed: np.ndarray
    feature_weights: np.ndarray
    lexicon_weights: np.ndarray
    transitions: np.ndarray

    def listings(self, hashes: np.ndarray) -> np.ndarray:
        return self.listed.take(
            pc.index_in(pa.array(hashes), self.lexicon).fill_null(len(self.lexicon)),
            axis=1,
        )

    def scores(
        self,
        features: np.ndarray,
        feature_owners: np.ndarray,
        lexicon_features: np.ndarray,
    ) -> np.ndarray:
        feature_scores = [
            np.bincount(feature_owners, weights[features], lexicon_features.shape[1])
            for weights in self.feature_weights
        ]
        return np.stack(feature_scores) + self.lexicon_weights @ lexicon_features

    def label(self, texts: pa.Array) -> pa.StructArray:
        words = Spellings.of(texts)
        scores = self.scores(
            words.feature, words.feature_owner, self.listings(words.hashes)
        ).astype(np.float32)
        n_words = np.diff(words.offsets)
        text_ids = segment_ids(words.offsets)
        positions = concat_ranges(0, n_words).astype(np.int32)
        chain_offsets = run_offsets(text_ids, positions // _CHAIN_WORDS)
        marginals, _ = forward_backward(
            scores.take(words.spelling, axis=1), chain_offsets, self.transitions
        )

        shares = np.stack(
            [np.bincount(text_ids, row, len(texts)) for row in marginals]
        ) / np.maximum(n_words, 1)
        lang_codes = pa.array([*self.languages, UNDETERMINED])
        word_labels = marginals.argmax(axis=0)
        span_offsets = run_offsets(text_ids, word_labels)
        first = span_offsets[:-1]
        last = span_offsets[1:] - 1
        spans = to_structs(
            start_word=positions[first],
            end_word=positions[last] + 1,
            lang=lang_codes.take(word_labels[first]),
        )
        predicted = lang_codes.take(
            np.where(n_words > 0, shares.argmax(axis=0), len(self.languages))
        )
        return to_structs(
            lang_pred=predicted,
            score=np.where(
                pc.equal(predicted, UNDETERMINED),
                0,
                shares.max(axis=0).round(4).clip(0, 1),
            ),
            lang_spans=to_lists(spans, np.searchsorted(first, words.offsets)),
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, its ``score`` (the expected share of words in that language) and ``lang_spans``.

    A span is a run of words in ``[start_word, end_word)`` with the same most likely ``lang``; only tokens containing a
    letter count as words. Text that is null or has no letters is labelled ``und`` with score 0, and ties go to the
    language that sorts first. Each row, including duplicates, is labelled independently, with no shuffle. Other
    columns pass through unless an output column has the same name.
    """
    spans_type = "array<struct<start_word int, end_word int, lang string>>"
    return with_struct_fields(
        docs,
        apply_text_udf(
            model.label, f"lang_pred string, score double, lang_spans {spans_type}"
        ),
    )


def fit_language_model(
    docs: DataFrame, sample_size: int = 3000, excerpt_chars: int = 1000, seed: int = 0
) -> LanguageModel:
    """Train a model on ``text`` and its ``lang`` label, ignoring rows with no label or no letters.

    Collects a hash-based sample of at most ``sample_size`` documents, stratified evenly by language, and takes
    ``excerpt_chars`` characters from a random offset in each. With no training data, the model always predicts ``und``.
    """
    labelled = docs.select(col("lang").cast("string"), "text").filter(
        "lang IS NOT NULL"
    )
    counts_by_lang = dict(
        labelled.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(sample_size)
    )
    lang_count = (
        create_map(*map(lit, chain(*counts_by_lang.items())))[col("lang")]
        if counts_by_lang
        else lit(0)
    )
    # Estimate each text's rank by hash within its language, which avoids a sort.
    sample_hash = xxhash64(lit(seed), "text")
    approx_rank = (sample_hash / 2.0**64 + 0.5) * lang_count
    excerpt_start = (
        pmod(sample_hash, greatest(length("text") - excerpt_chars + 1, lit(1))).cast(
            "int"
        )
        + 1
    )
    sample = (
        labelled.withColumn("standing", approx_rank)
        .filter(col("standing") * len(counts_by_lang) < sample_size)
        .withColumn(
            "text", substring(make_valid_utf8("text"), excerpt_start, excerpt_chars)
        )
        .filter(col("text").rlike(r"\p{L}"))
        .distinct()
        .orderBy("standing", "lang", "text")
        .limit(sample_size)
        .toArrow()
    )
    return _train_crf(
        Spellings.of(sample["text"]),
        sample["lang"].to_pylist(),
        np.random.default_rng(seed),
    )


def _train_crf(
    words: Spellings, text_languages: list[str], rng: np.random.Generator
) -> LanguageModel:
    """Maximize conditional likelihood with AdaGrad. Labels are per text, so splice texts to simulate code-switching."""
    languages, text_labels = np.unique(
        text_languages or [UNDETERMINED], return_inverse=True
    )
    word_labels = text_labels[segment_ids(words.offsets)]
    n_langs = len(languages)
    word_counts = np.bincount(
        word_labels * len(words.hashes) + words.spelling,
        minlength=n_langs * len(words.hashes),
    )
    membership = word_counts.reshape(n_langs, -1) >= _MIN_LEXICON_COUNT
    in_lexicon = membership.any(axis=0)
    model = LanguageModel(
        languages=languages.tolist(),
        lexicon=pa.array(words.hashes[in_lexicon]),
        listed=np.pad(membership[:, in_lexicon], ((0, 0), (0, 1))),
        feature_weights=np.zeros((n_langs, 1 << _FEATURE_BITS)),
        lexicon_weights=np.zeros((n_langs, n_langs)),
        transitions=np.zeros((n_langs, n_langs)),
    )
    lexicon_features = model.listings(words.hashes)
    features = words.feature[np.argsort(words.feature_owner, stable=True)]
    feature_counts = np.bincount(words.feature_owner)
    feature_starts = lengths_to_offsets(feature_counts)
    parameters = (model.feature_weights, model.lexicon_weights, model.transitions)
    squared_gradient_sums = [np.ones_like(parameter) for parameter in parameters]
    for _ in range(_TRAINING_STEPS if len(word_labels) else 0):
        is_switch = rng.random(_STEP_CHAINS * _STEP_CHAIN_WORDS) < 1 / _MEAN_RUN_WORDS
        run_lengths = np.diff(run_offsets(np.cumsum(is_switch)))
        batch_idx = concat_ranges(
            rng.integers(len(word_labels), size=len(run_lengths)), run_lengths
        ) % len(word_labels)
        vocab_ids = words.spelling[batch_idx]
        targets = word_labels[batch_idx].reshape(_STEP_CHAINS, -1)
        batch_features = features[
            concat_ranges(feature_starts[vocab_ids], feature_counts[vocab_ids])
        ]
        feature_owners = segment_ids(lengths_to_offsets(feature_counts[vocab_ids]))

        scores = model.scores(
            batch_features, feature_owners, lexicon_features[:, vocab_ids]
        )
        marginals, expected_transitions = forward_backward(
            scores, np.arange(_STEP_CHAINS + 1) * _STEP_CHAIN_WORDS, model.transitions
        )
        errors = (targets.ravel() == np.arange(n_langs)[:, None]) - marginals
        gradients = (
            np.stack(
                [
                    np.bincount(batch_features, row[feature_owners], 1 << _FEATURE_BITS)
                    for row in errors
                ]
            ),
            errors @ lexicon_features[:, vocab_ids].T,
            np.bincount(
                (targets[:, :-1] * n_langs + targets[:, 1:]).ravel(),
                minlength=n_langs * n_langs,
            ).reshape(n_langs, -1)
            - expected_transitions,
        )
        for parameter, gradient, squared_sum in zip(
            parameters, gradients, squared_gradient_sums, strict=True
        ):
            squared_sum += gradient**2
            parameter += _LEARNING_RATE * gradient / np.sqrt(squared_sum)
    return model
