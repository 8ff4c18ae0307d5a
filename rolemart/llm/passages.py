"""Passage-level deduplication: remove exact and near duplicates of passages in documents with a smaller id.

1. Seeds are word k-mers sampled as window minimizers, so that copies of a passage select the same seeds.
2. Each shared seed is joined to its first occurrence. A passage in a million documents therefore produces a million
   matches rather than one per document pair.
3. The matches between a document and each source are chained, and the words along each chain are aligned.
4. A seed's first occurrence may be in only a fragment of the passage, so any remaining passage-length span of shared
   seeds is matched again as a single long seed. This guarantees that no exact duplicate is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    expr,
    flatten,
    inline,
    lit,
    sort_array,
    struct,
)

from rolemart.llm.chaining import find_aligned_passages, chain_anchors
from rolemart.llm.frames import (
    document_key,
    apply_text_udf,
    restore_columns,
    stash_columns,
    split_by_key,
)
from rolemart.llm.incidence import Incidence, map_with_ngram_frequencies
from rolemart.llm.ragged import (
    from_lists,
    list_offsets,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
    batch_slices,
    to_lists,
    to_structs,
)
from rolemart.llm.words import ngram_hashes, split_words
from rolemart.operators.joins import join_summary, never_broadcast
from rolemart.sources.scratch import materialize, staged

_DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]
_PASSAGES_SCHEMA = "array<struct<start_word int, end_word int, source_id long>>"
_PASSAGES_ARROW_TYPE = pa.list_(
    pa.struct(
        {"start_word": pa.int32(), "end_word": pa.int32(), "source_id": pa.int64()}
    )
)
_WORDS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class PassageMatchConfig:
    """Thresholds for a duplicate passage: its minimum length and minimum alignment identity."""

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 7

    def __post_init__(self) -> None:
        if not (
            0 < 4 * self.seed_words <= self.min_words and 0.5 < self.min_identity <= 1
        ):
            raise ValueError(
                "a passage must be four seeds long, and min_identity above 0.5 and at most 1"
            )

    @property
    def window(self) -> int:
        """Minimizer window size in k-mers, chosen so that the shortest passage has at least three seeds."""
        return (self.min_words - self.seed_words + 1) // 3


def remove_repeated_passages(
    docs: DataFrame, config: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Remove duplicate passages from ``text``, and add ``removed_words`` and the removed ``passages``.

    A passage spans ``[start_word, end_word)`` in the original text, and ``source_id`` is an earlier document that
    contains its beginning. Words are split on ASCII whitespace and compared after ASCII lowercasing. When documents
    share ``min_words`` consecutive words, at most one keeps the full span. Duplicates within a document are retained
    unless they also occur in an earlier document. A text can become empty, but no row is dropped.

    Rows with a null id or text are unchanged. Rows with the same id and text count as one document and get the same
    result; different texts with the same id are ordered by hash. Other columns pass through unless an output column
    has the same name.
    """
    duplicates = find_repeated_passages(docs, config)
    matched, unmatched = split_by_key(
        stash_columns(docs, **document_key(), text=col("text")), duplicates
    )
    removal_result = apply_text_udf(
        _remove_spans,
        f"text string, removed_words long, passages {_PASSAGES_SCHEMA}",
        "passages",
    )
    matched = (
        matched.join(duplicates, _DOCUMENT_KEY_COLUMNS)
        .withColumn("cut", removal_result)
        .drop("text", "passages")
    )
    matched = matched.select("*", inline(array("cut"))).drop("cut")
    unmatched = unmatched.withColumns(
        {"removed_words": lit(0), "passages": array().cast(_PASSAGES_SCHEMA)}
    )
    return restore_columns(
        unmatched.unionByName(matched), docs, "text", "removed_words", "passages"
    )


def find_repeated_passages(
    docs: DataFrame, config: PassageMatchConfig = PassageMatchConfig()
) -> DataFrame:
    """Return the ``document_key`` and sorted ``passages`` of each document with duplicates. Passages may overlap."""
    with staged(
        _extract_shared_seeds(docs.filter("doc_id IS NOT NULL"), config)
    ) as seeded:
        matches = _match_first_occurrences(
            seeded.select(*_DOCUMENT_KEY_COLUMNS, inline("seeds"))
        )
        with staged(
            _align_chains(seeded, _build_chains(matches, seeded, config), config)
        ) as aligned:
            duplicates = aligned.select(*_DOCUMENT_KEY_COLUMNS, "passages").unionByName(
                _find_remaining_exact_matches(aligned, config)
            )
            sorted_passages = sort_array(flatten(collect_list("passages"))).alias(
                "passages"
            )
            return materialize(
                duplicates.filter("size(passages) > 0")
                .groupBy(*_DOCUMENT_KEY_COLUMNS)
                .agg(sorted_passages)
            )


def _find_remaining_exact_matches(
    aligned: DataFrame, config: PassageMatchConfig
) -> DataFrame:
    """Return unmatched spans that occur verbatim in an earlier document as additional ``passages``."""
    unmatched_spans = aligned.select(*_DOCUMENT_KEY_COLUMNS, inline("uncut"))
    candidates = unmatched_spans.join(
        never_broadcast(unmatched_spans.filter("borrowed").select("seed")),
        "seed",
        "semi",
    )
    passages_sql = f"transform(positions, position -> struct(position, position + {config.min_words}, source_id))"
    return _match_first_occurrences(materialize(candidates)).select(
        *_DOCUMENT_KEY_COLUMNS,
        expr(passages_sql).cast(_PASSAGES_SCHEMA).alias("passages"),
    )


def _extract_shared_seeds(docs: DataFrame, config: PassageMatchConfig) -> DataFrame:
    """Return the shared ``seeds`` and 32-bit word hashes of documents with enough shared seeds to form a chain."""

    def build_incidence(texts: pa.ChunkedArray) -> Incidence:
        words = split_words(texts)
        seeds, _, offsets = _minimizers(words.hashes(), words.offsets, config)
        return Incidence.of(seeds, offsets)

    def filter_shared_seeds(block: pa.Table, frequencies: np.ndarray) -> pa.Table:
        words = split_words(block["text"])
        hashes = words.hashes()
        seeds, positions, offsets = _minimizers(hashes, words.offsets, config)
        shared = np.flatnonzero(frequencies[np.unique(seeds, return_inverse=True)[1]])
        shared = shared[
            _clustered_seed_mask(
                segment_ids(offsets)[shared] << 32 | positions[shared], config
            )
        ]
        shared_offsets = np.searchsorted(shared, offsets)
        columns = {
            **{name: block[name] for name in _DOCUMENT_KEY_COLUMNS},
            "codes": to_lists(hashes.astype(np.int32), words.offsets),
            "seeds": _group_positions_by_seed(
                seeds[shared], positions[shared], shared_offsets
            ),
        }
        distinct_rows = np.unique(
            np.column_stack([block[name] for name in _DOCUMENT_KEY_COLUMNS]),
            axis=0,
            return_index=True,
        )[1]
        return pa.table(columns).take(
            distinct_rows[np.diff(shared_offsets)[distinct_rows] > 0]
        )

    schema = "doc_id long, text_hash int, codes array<int>, seeds array<struct<seed long, positions array<int>>>"
    return map_with_ngram_frequencies(
        docs, build_incidence, filter_shared_seeds, schema, every_repeat=False
    )


def _minimizers(
    word_hashes: np.ndarray, offsets: np.ndarray, config: PassageMatchConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hashes, positions and offsets of the window minimizers in texts of at least ``min_words`` words."""
    kmers, kmer_offsets = ngram_hashes(word_hashes, offsets, config.seed_words)
    window_counts = (np.diff(kmer_offsets) - config.window + 1) * (
        np.diff(offsets) >= config.min_words
    )
    is_window_start = np.zeros(max(len(kmers) - config.window + 1, 0), bool)
    is_window_start[concat_ranges(kmer_offsets[:-1], window_counts)] = True
    shifts = [slice(step, step + len(is_window_start)) for step in range(config.window)]
    window_min = kmers[shifts[0]].copy()
    selected = np.zeros(len(kmers), bool)
    for shift in shifts:
        np.minimum(window_min, kmers[shift], out=window_min)
    for shift in shifts:
        selected[shift] |= is_window_start & (kmers[shift] == window_min)
    selected = np.flatnonzero(selected)
    seed_offsets = np.searchsorted(selected, kmer_offsets)
    return (
        kmers[selected],
        selected - kmer_offsets[segment_ids(seed_offsets)],
        seed_offsets,
    )


def _clustered_seed_mask(
    positions: np.ndarray, config: PassageMatchConfig
) -> np.ndarray:
    """Flag seeds in clusters of nearby seeds that don't all overlap. Other seeds can't be part of a passage."""
    cluster_offsets = np.flatnonzero(
        np.diff(positions, prepend=-(1 << 32), append=1 << 62) > config.min_words
    )
    return np.repeat(
        positions[cluster_offsets[1:] - 1] - positions[cluster_offsets[:-1]]
        >= config.seed_words,
        np.diff(cluster_offsets),
    )


def _group_positions_by_seed(
    seeds: np.ndarray,
    positions: np.ndarray,
    offsets: np.ndarray,
    **extra_fields: np.ndarray,
) -> pa.ListArray:
    """Each text's distinct seeds with their ``positions``, so that a text that repeats itself makes few rows."""
    order = np.lexsort((seeds, segment_ids(offsets)))
    runs = run_offsets(segment_ids(offsets), seeds[order])
    first_indices = order[runs[:-1]]
    fields = {
        "seed": seeds[first_indices].view(np.int64),
        "positions": to_lists(positions[order].astype(np.int32), runs),
    }
    fields |= {name: values[first_indices] for name, values in extra_fields.items()}
    return to_lists(to_structs(**fields), np.searchsorted(runs, offsets))


def _match_first_occurrences(seeds: DataFrame) -> DataFrame:
    """Join each seed to its first occurrence, keeping only seeds that first occur in an earlier document."""
    first_occurrences = seeds.groupBy("seed").agg(
        F.min(struct(*_DOCUMENT_KEY_COLUMNS, col("positions")[0])).alias("first")
    )
    first_occurrences = first_occurrences.select("seed", "first.*").toDF(
        "seed", "source_id", "source_hash", "source_position"
    )
    matches = join_summary(seeds, never_broadcast(first_occurrences), ["seed"])
    return matches.filter("source_id != doc_id OR source_hash != text_hash")


def _build_chains(
    matches: DataFrame, seeded: DataFrame, config: PassageMatchConfig
) -> DataFrame:
    """Return each document's matched seed positions (``borrowed``) and ``chains``, each with a source excerpt."""

    @arrow_udf("array<struct<positions array<int>, source_positions array<int>>>")
    def chain_anchors_udf(positions: pa.Array, source_positions: pa.Array) -> pa.Array:
        (doc_pos, offsets), (source_pos, _) = from_lists(positions), from_lists(
            source_positions
        )
        anchors = (
            zip(doc_pos[a:b].tolist(), source_pos[a:b].tolist(), strict=True)
            for a, b in pairwise(offsets)
        )
        chains = [
            [
                np.int32(chain)
                for chain in chain_anchors(list(pair_anchors), config.seed_words)
            ]
            for pair_anchors in anchors
        ]
        flat_chains = [chain for pair_chains in chains for chain in pair_chains]
        position_columns = np.concatenate([np.empty((0, 2), np.int32), *flat_chains]).T
        doc_pos, source_pos = (
            to_lists(
                column.copy(), lengths_to_offsets([len(chain) for chain in flat_chains])
            )
            for column in position_columns
        )
        return to_lists(
            to_structs(positions=doc_pos, source_positions=source_pos),
            lengths_to_offsets(list(map(len, chains))),
        )

    start = f"greatest(chain.source_positions[0] - {config.min_words}, 0)"
    excerpts_sql = f"""transform(chains, chain -> named_struct(
        'source_id', source_id,
        'positions', chain.positions,
        'source_positions', transform(chain.source_positions, position -> position - {start}),
        'excerpt', slice(codes, {start} + 1, element_at(chain.source_positions, -1) + {config.min_words} - {start})
    ))"""
    anchors = expr(
        "transform(positions, at -> named_struct('position', at, 'source_position', source_position))"
    )
    # A document has at most one match per position, so every collected list is bounded by the document's length.
    return (
        matches.groupBy(*_DOCUMENT_KEY_COLUMNS, "source_id", "source_hash")
        .agg(sort_array(flatten(collect_list(anchors))).alias("anchors"))
        .withColumn(
            "chains", chain_anchors_udf("anchors.position", "anchors.source_position")
        )
        .withColumn("borrowed", col("anchors.position"))
        .join(
            never_broadcast(
                seeded.selectExpr(
                    "doc_id AS source_id", "text_hash AS source_hash", "codes"
                )
            ),
            ["source_id", "source_hash"],
        )
        .withColumn("chains", expr(excerpts_sql))
        .groupBy(*_DOCUMENT_KEY_COLUMNS)
        .agg(
            *(
                flatten(collect_list(name)).alias(name)
                for name in ("borrowed", "chains")
            )
        )
    )


def _align_chains(
    seeded: DataFrame, chained: DataFrame, config: PassageMatchConfig
) -> DataFrame:
    """Return each document's aligned ``passages`` and its remaining candidate spans (``uncut``) as long seeds."""

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in batch_slices(
                np.diff(list_offsets(batch["codes"])), _WORDS_PER_BATCH
            ):
                rows = batch[row_slice]
                passages = [
                    _extract_passages(*row, config)
                    for row in zip(rows["codes"], rows["chains"], strict=True)
                ]
                results = {
                    "passages": pa.array(passages, _PASSAGES_ARROW_TYPE),
                    "uncut": _find_unmatched_spans(rows, passages, config),
                }
                yield pa.record_batch(
                    {name: rows[name] for name in _DOCUMENT_KEY_COLUMNS} | results
                )

    unmatched_schema = (
        "array<struct<seed long, positions array<int>, borrowed boolean>>"
    )
    return (
        seeded.select(
            *_DOCUMENT_KEY_COLUMNS, "codes", flatten("seeds.positions").alias("shared")
        )
        .join(never_broadcast(chained), _DOCUMENT_KEY_COLUMNS, "left")
        .mapInArrow(
            align_batches,
            f"doc_id long, text_hash int, passages {_PASSAGES_SCHEMA}, uncut {unmatched_schema}",
        )
    )


def _extract_passages(
    word_hashes: pa.ListScalar, chains: pa.ListScalar, config: PassageMatchConfig
) -> list[tuple[int, int, int]]:
    if not chains.is_valid or not len(chains):
        return []
    words = word_hashes.values.to_numpy().tolist()
    passages = []
    for chain in chains:
        doc_pos, source_pos, source_words = (
            chain[name].values.to_numpy().tolist()
            for name in ("positions", "source_positions", "excerpt")
        )
        anchors = list(zip(doc_pos, source_pos, strict=True))
        for start, end in find_aligned_passages(
            words, source_words, anchors, config.min_words, config.min_identity
        ):
            passages.append((start, end, chain["source_id"].as_py()))
    return passages


def _find_unmatched_spans(
    rows: pa.RecordBatch,
    passages: list[list[tuple[int, int, int]]],
    config: PassageMatchConfig,
) -> pa.ListArray:
    """Find spans of ``min_words`` words that overlap no passage and have a shared seed in every window.

    Only these spans can still occur intact in two documents. In the later document, all their seeds are ``borrowed``
    (matched to an earlier document).
    """
    word_hashes, offsets = from_lists(rows["codes"])

    def empty_window_mask(flags: np.ndarray, window_size: int) -> np.ndarray:
        prefix_sums = lengths_to_offsets(flags)
        return prefix_sums[window_size:] == prefix_sums[:-window_size]

    def seed_coverage_mask(column: str) -> np.ndarray:
        positions, seed_offsets = from_lists(rows[column])
        is_seed = np.zeros(len(word_hashes), bool)
        is_seed[offsets[segment_ids(seed_offsets)] + positions] = True
        num_windows = config.min_words - config.seed_words - config.window + 2
        return empty_window_mask(empty_window_mask(is_seed, config.window), num_windows)

    is_removed = np.zeros(len(word_hashes), bool)
    for offset, doc_passages in zip(offsets, passages, strict=False):
        for start, end, _ in doc_passages:
            is_removed[offset + start : offset + end] = True
    starts = concat_ranges(offsets[:-1], np.diff(offsets) - config.min_words + 1)
    starts = starts[
        empty_window_mask(is_removed, config.min_words)[starts]
        & seed_coverage_mask("shared")[starts]
    ]
    start_offsets = np.searchsorted(starts, offsets)
    seeds = ngram_hashes(
        word_hashes.view(np.uint32), offsets[[0, -1]], config.min_words
    )[0][starts]
    positions = starts - offsets[segment_ids(start_offsets)]
    return _group_positions_by_seed(
        seeds, positions, start_offsets, borrowed=seed_coverage_mask("borrowed")[starts]
    )


def _remove_spans(texts: pa.Array, passage_lists: pa.Array) -> pa.StructArray:
    """Merge each text's overlapping passages and remove them along with their trailing whitespace."""
    words = split_words(texts)
    cleaned_texts = []
    removed_counts = []
    merged_lists = []
    text_offsets = lengths_to_offsets([len(text.as_buffer()) for text in texts])
    for row, passages in enumerate(passage_lists.to_pylist()):
        merged = passages[:1]
        for passage in passages:
            if passage["start_word"] > merged[-1]["end_word"]:
                merged.append(passage)
            merged[-1]["end_word"] = max(merged[-1]["end_word"], passage["end_word"])
        starts = np.append(
            words.starts[words.offsets[row] : words.offsets[row + 1]],
            text_offsets[row + 1],
        )
        word_bounds = [
            passage[field] for passage in merged for field in ("start_word", "end_word")
        ]
        retained_ranges = np.concatenate(
            [text_offsets[[row]], starts[word_bounds], starts[-1:]]
        ).reshape(-1, 2)
        cleaned = b"".join(
            words.data[start:end].tobytes() for start, end in retained_ranges
        )
        cleaned_texts.append(
            cleaned.rstrip() if word_bounds[-1] == len(starts) - 1 else cleaned
        )
        removed_counts.append(sum(word_bounds[1::2]) - sum(word_bounds[::2]))
        merged_lists.append(merged)
    return to_structs(
        text=pa.array(cleaned_texts, pa.string()),
        removed_words=pa.array(removed_counts, pa.int64()),
        passages=pa.array(merged_lists, _PASSAGES_ARROW_TYPE),
    )
