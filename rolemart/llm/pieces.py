"""SentencePiece BPE encoding and decoding using vectorised merge rounds.

Each task concatenates the distinct words of its texts into one symbol array. Each round merges the leftmost
lowest-rank pair of every word at once and compacts the array, until no mergeable pair remains. No shuffle is needed.
The ``sentencepiece`` library is only used to load the model; tasks receive about a megabyte of lookup tables.
"""

import heapq
import os
import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from rolemart.llm.frames import apply_text_udf, with_struct_fields
from rolemart.llm.ragged import (
    from_lists,
    list_offsets,
    lengths_to_offsets,
    to_lists,
    to_structs,
)
from rolemart.llm.words import code_points, from_utf8, to_utf8

# The character SentencePiece uses to represent a space.
_SPACE_MARK = "▁"
_NO_RANK = 1 << 30
# One round per merge is quadratic in word length, so fall back to a heap after this many rounds.
_MAX_MERGE_ROUNDS = 128
# Used to detect models that normalise text, drop spaces or aren't BPE.
_PROBE_TEXT = "  Ｔhe ﬁrst\tunbelievably   tokenised 12345 é\U000e0041 words\n "


def encode(
    docs: DataFrame, model: "PieceModel", with_decoded: bool = False
) -> DataFrame:
    """Add ``token_ids``: the ids that ``sentencepiece`` produces for the full ``text``, followed by the EOS id.

    ``with_decoded`` also adds ``decoded``, the round-tripped text. A null or empty text encodes to just the EOS id.
    Rows are encoded independently, including duplicates. Other columns pass through unless an output column has the
    same name.
    """

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = model.encode(texts)
        return (
            to_structs(token_ids=ids, decoded=model.decode(ids))
            if with_decoded
            else to_structs(token_ids=ids)
        )

    return with_struct_fields(
        docs,
        apply_text_udf(
            encode_batch, "token_ids array<int>" + ", decoded string" * with_decoded
        ),
    )


def decode(df: DataFrame, model: "PieceModel") -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, replacing any existing column of that name.

    Control ids are skipped, null lists are treated as empty, and null or out-of-vocabulary ids map to the unknown
    piece. Each byte piece that isn't part of a valid UTF-8 character becomes U+FFFD.
    """

    @arrow_udf("decoded string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return to_structs(decoded=model.decode(ids))

    return with_struct_fields(df, decode_udf("token_ids"))


@dataclass(frozen=True)
class PieceModel:
    """Lookup tables for a BPE model. Pair ``p`` has key ``pairs[p]``; index ``len(pairs)`` is the no-pair sentinel."""

    characters: pa.Array
    character_ids: np.ndarray
    byte_ids: np.ndarray
    pairs: pa.Array
    pair_ranks: np.ndarray
    pair_results: np.ndarray
    surfaces: pa.Array
    opens_word: np.ndarray
    unknown_id: int
    end_id: int

    @classmethod
    def load(
        cls, name: str = "piece_bpe_32k.model", folder: str | None = None
    ) -> "PieceModel":
        """Load a model from ``folder``, which defaults to ``$TOKENIZER_DIR``.

        The model must be BPE with byte fallback, prepend a space to the text, and apply no other normalisation.
        """
        path = os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        vocab_ids = range(processor.vocab_size())
        special_checks = (processor.is_control, processor.is_unknown, processor.is_byte)
        regular_ids = [
            piece_id
            for piece_id in vocab_ids
            if not any(check(piece_id) for check in special_checks)
        ]
        vocab = {
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " "): piece_id
            for piece_id in regular_ids
        }
        byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        characters = {
            ord(piece): piece_id for piece, piece_id in vocab.items() if len(piece) == 1
        }
        pairs = {
            vocab[piece[:split]] << 32 | vocab[piece[split:]]: piece_id
            for piece, piece_id in vocab.items()
            for split in range(1, len(piece))
            if piece[:split] in vocab and piece[split:] in vocab
        }
        ranks = np.unique(
            [-processor.get_score(piece_id) for piece_id in pairs.values()],
            return_inverse=True,
        )[1]
        surfaces = {piece_id: piece.encode() for piece, piece_id in vocab.items()}
        surfaces |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        model = cls(
            characters=pa.array(list(characters), pa.uint32()),
            character_ids=np.array([*characters.values(), -1], np.int32),
            byte_ids=np.array(byte_ids, np.int32),
            pairs=pa.array(list(pairs), pa.int64()),
            pair_ranks=np.append(ranks, _NO_RANK),
            pair_results=np.array(list(pairs.values()), np.int32),
            surfaces=pa.array(
                [surfaces.get(piece_id, b"") for piece_id in vocab_ids],
                pa.large_binary(),
            ),
            opens_word=np.isin(
                vocab_ids,
                [piece_id for piece, piece_id in vocab.items() if piece[0] == " "],
            ),
            unknown_id=processor.unk_id(),
            end_id=processor.eos_id(),
        )
        has_multiword_pieces = any(" " in piece.lstrip(" ") for piece in vocab)
        if has_multiword_pieces or model.encode(pa.array([_PROBE_TEXT]))[
            0
        ].as_py() != processor.encode(_PROBE_TEXT, add_eos=True):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback that splits at spaces and keeps the text"
            )
        return model

    def encode(self, texts: pa.Array) -> pa.ListArray:
        unescaped = pc.replace_substring(texts, _SPACE_MARK, " ")
        data, text_offsets = to_utf8(
            pc.if_else(
                pc.equal(unescaped, ""),
                "",
                pc.binary_replace_slice(unescaped, 0, 0, " "),
            )
        )
        # A word includes its leading spaces. Pieces never cross word boundaries.
        is_space = data == ord(" ")
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = from_utf8(data, word_offsets).dictionary_encode()
        ids, id_offsets = from_lists(
            self._merged(*self._symbols(words.dictionary)).take(words.indices)
        )
        offsets = id_offsets[np.searchsorted(word_offsets, text_offsets)]
        return to_lists(
            np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(len(offsets))
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = np.asarray(pc.list_flatten(id_lists).fill_null(self.unknown_id))
        ids = np.where((ids >= 0) & (ids < len(self.surfaces)), ids, self.unknown_id)
        data, piece_offsets = to_utf8(self.surfaces.take(ids))
        offsets = piece_offsets[list_offsets(id_lists)]
        # Strip the space prepended during encoding from the first non-empty piece.
        has_prefix_space = np.diff(offsets) > 0
        first_nonempty = (
            np.searchsorted(piece_offsets, offsets[:-1][has_prefix_space], "right") - 1
        )
        has_prefix_space[has_prefix_space] = self.opens_word[ids[first_nonempty]]
        raw = from_utf8(
            np.delete(data, offsets[:-1][has_prefix_space]),
            offsets - lengths_to_offsets(has_prefix_space),
        ).cast(pa.binary())
        try:
            return raw.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in raw.to_pylist()
            )
            return pa.array([re.sub("[\udc80-\udcff]", "�", text) for text in escaped])

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Split words into character symbols, falling back to bytes for out-of-vocabulary characters."""
        data, offsets = to_utf8(words)
        character_indices = pc.index_in(
            pa.array(code_points(words)[0]), self.characters
        ).fill_null(len(self.characters))
        is_lead_byte = data & 0xC0 != 0x80
        character_id = self.character_ids[np.asarray(character_indices)][
            np.cumsum(is_lead_byte) - 1
        ]
        is_symbol = is_lead_byte | (character_id < 0)
        return (
            np.where(character_id < 0, self.byte_ids[data], character_id)[is_symbol],
            lengths_to_offsets(is_symbol)[offsets],
        )

    def _merged(self, symbols: np.ndarray, word_offsets: np.ndarray) -> pa.ListArray:
        """Apply BPE merges and return each word's ids. A final symbol is stored at the index of its first character."""
        token_ids = np.full(len(symbols), -1, np.int32)
        original_indices = np.arange(len(symbols), dtype=np.int32)
        offsets = word_offsets
        pair_indices = self._pair_at(symbols, original_indices)
        pair_indices[offsets[1:] - 1] = len(self.pairs)
        for _ in range(_MAX_MERGE_ROUNDS):
            if not len(symbols):
                break
            best_merges = np.minimum.reduceat(
                self.pair_ranks[pair_indices] << 32 | np.arange(len(pair_indices)),
                offsets[:-1],
            )
            has_merge = best_merges >> 32 != _NO_RANK
            merge_positions = best_merges[has_merge] & 0xFFFFFFFF
            symbols[merge_positions] = self.pair_results[pair_indices[merge_positions]]
            lengths = np.diff(offsets)
            active = np.repeat(has_merge, lengths)
            token_ids[original_indices[~active]] = symbols[~active]
            active[merge_positions + 1] = False
            active = np.flatnonzero(active)
            symbols = symbols[active]
            original_indices = original_indices[active]
            pair_indices = pair_indices[active]
            positions_in_word = merge_positions - offsets[:-1][has_merge]
            offsets = lengths_to_offsets(lengths[has_merge] - 1)
            changed_positions = np.concatenate(
                [offsets[:-1] + positions_in_word, offsets[:-1] + positions_in_word - 1]
            )
            pair_indices[changed_positions] = self._pair_at(symbols, changed_positions)
            pair_indices[offsets[1:] - 1] = len(self.pairs)
        if len(symbols):
            ranks_and_ids = zip(
                self.pair_ranks[:-1].tolist(), self.pair_results.tolist(), strict=True
            )
            merges = dict(
                zip(self.pairs.to_numpy().tolist(), ranks_and_ids, strict=True)
            )
            for start, end in pairwise(offsets):
                token_ids[original_indices[start:end]] = _bpe_merge_with_heap(
                    symbols[start:end].tolist(), merges
                )
        return to_lists(
            token_ids[token_ids >= 0], lengths_to_offsets(token_ids >= 0)[word_offsets]
        )

    def _pair_at(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        keys = symbols[positions].astype(np.int64) << 32 | symbols.take(
            positions + 1, mode="wrap"
        )
        return np.array(
            pc.index_in(pa.array(keys), self.pairs).fill_null(len(self.pairs))
        )


def _bpe_merge_with_heap(
    symbols: list[int], merges: dict[int, tuple[int, int]]
) -> list[int]:
    """Apply the remaining merges to one very long word, in the same order as the vectorised rounds.

    A symbol that is merged into its left neighbour is set to -1.
    """
    prev_index = list(range(-1, len(symbols)))
    next_index = list(range(1, len(symbols) + 1))
    heap: list[tuple[int, int, int]] = []

    def get_pair_key(left: int) -> int:
        return (
            symbols[left] << 32 | symbols[next_index[left]]
            if left >= 0 and next_index[left] < len(symbols)
            else -1
        )

    def push_candidate(left: int) -> None:
        if (key := get_pair_key(left)) in merges:
            heapq.heappush(heap, (merges[key][0], left, key))

    for left in range(len(symbols)):
        push_candidate(left)
    while heap:
        _, left, key = heapq.heappop(heap)
        if key == get_pair_key(left):
            right = next_index[left]
            symbols[left], symbols[right] = merges[key][1], -1
            next_index[left], prev_index[next_index[right]] = next_index[right], left
            push_candidate(prev_index[left])
            push_candidate(left)
    return symbols
