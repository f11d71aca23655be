"""SentencePiece encoding and decoding. Encoding uses Viterbi search over a trie of words.

Pieces never cross word boundaries, so a worker segments only the words in a slice that are not already cached.
Sorting the words gives a depth-first traversal of their trie, so each word reuses the forward table for the
prefix it shares with the previous word. No shuffle is required.

A unigram model scores a path by the sum of its pieces' log probabilities. BPE scores are merge ranks, which are
not additive. However, a sequence of pieces is the BPE encoding if and only if every adjacent pair is the encoding
of its own concatenated text. A BPE transition therefore scores 0 if its pair meets this condition and is invalid
otherwise. This produces exactly the same ids as the sentencepiece library.
"""

import math
import sys
import uuid
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from signalbox.llm import batches
from signalbox.llm.columns import sanitize_text

# SentencePiece's word-start marker. Tasks represent it as a plain space.
_MARK = "▁"
# Penalty that sentencepiece subtracts from the minimum unigram score for an out-of-vocabulary character.
_UNKNOWN_PENALTY = 10
# Larger slices allow more prefix reuse, but a task needs about ten times the slice size in memory.
_SLICE_BYTES = 8 << 20
_DECODE_SLICE_IDS = 1 << 20
_REMEMBERED_PAIRS = 1 << 18
_REMEMBERED_WORD_BYTES = 16 << 20


class PieceModel:
    """A unigram or BPE SentencePiece model. It is serialized with each task, so executors do not need the file."""

    def __init__(self, path: str):
        self._identity = uuid.uuid4()
        self._definition = Path(path).read_bytes()
        model = sentencepiece_model_pb2.ModelProto.FromString(self._definition)
        piece_types = model.SentencePiece
        spec = model.trainer_spec
        pieces = [
            (entry.piece.replace(_MARK, " "), entry.score, entry.type)
            for entry in model.pieces
        ]
        self._ids = {
            piece: token_id
            for token_id, (piece, _, piece_type) in enumerate(pieces)
            if piece_type == piece_types.NORMAL
        }
        self._scores = {
            piece: pieces[token_id][1] for piece, token_id in self._ids.items()
        }
        if (
            spec.model_type not in (spec.UNIGRAM, spec.BPE)
            or spec.treat_whitespace_as_suffix
        ):
            raise ValueError(
                f"{path} is not a unigram or BPE model that marks the starts of words"
            )
        if any(
            piece_type in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for _, _, piece_type in pieces
        ):
            raise ValueError(f"{path} has user-defined or unused pieces")
        self._is_bpe = spec.model_type == spec.BPE
        self._unknown_score = min(self._scores.values()) - _UNKNOWN_PENALTY
        self._unknown_id = spec.unk_id
        self._byte_ids = {
            int(piece[1:-1], 16): i
            for i, (piece, _, piece_type) in enumerate(pieces)
            if piece_type == piece_types.BYTE
        }
        self._apart = self._word_boundaries()
        self._pairs = 0
        self._recent = pa.record_batch(
            {
                "word": pa.array([], pa.string()),
                "ids": pa.array([], pa.list_(pa.int32())),
            }
        )
        normalizer = model.normalizer_spec
        self._rewrites_text = (
            bool(normalizer.precompiled_charsmap) or normalizer.remove_extra_whitespaces
        )
        self._opening = " " if normalizer.add_dummy_prefix else ""

        surfaces = [
            piece.encode() if piece_type == piece_types.NORMAL else b""
            for piece, _, piece_type in pieces
        ]
        initial_surfaces = [
            surface.removeprefix(self._opening.encode()) for surface in surfaces
        ]
        for byte, token_id in self._byte_ids.items():
            surfaces[token_id] = initial_surfaces[token_id] = bytes([byte])
        surfaces[spec.unk_id] = initial_surfaces[spec.unk_id] = (
            spec.unk_surface.encode()
        )
        # Decoding table: the surface bytes of every id, followed by the variants used at the start of a text.
        self._surfaces = pa.array(surfaces + initial_surfaces)

    def __eq__(self, other: object) -> bool:
        return isinstance(other, PieceModel) and self._identity == other._identity

    def __hash__(self) -> int:
        return hash(self._identity)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        distinct = texts.dictionary_encode()
        words = batches.split_at_boundaries(
            self._normalized(distinct.dictionary), self._apart
        )
        encoded = self._encode_words(words.vocabulary).take(words.ids)
        offsets = encoded.offsets.take(np.append(0, np.cumsum(words.counts)))
        return pa.ListArray.from_arrays(offsets, encoded.values).take(distinct.indices)

    def decode(self, sequences: pa.ListArray) -> pa.Array:
        vocab_size = len(self._surfaces) // 2
        ids = sequences.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown_id)
        counts = pc.list_value_length(sequences).fill_null(0).to_numpy()
        nonempty_indices = np.flatnonzero(
            pc.binary_length(self._surfaces).to_numpy()[ids]
        )
        text_starts = np.searchsorted(nonempty_indices, np.cumsum(counts) - counts)
        ids[
            nonempty_indices[text_starts[text_starts < len(nonempty_indices)]]
        ] += vocab_size
        joined = pc.binary_join(
            batches.list_array(counts, self._surfaces.take(ids)), b""
        )
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )

    @cached_property
    def _normalize(self):
        return sentencepiece.SentencePieceProcessor(
            model_proto=self._definition
        ).normalize

    def _normalized(self, texts: pa.Array) -> pa.Array:
        if self._rewrites_text:
            texts = pa.array(
                (self._normalize(text.as_py()) for text in texts),
                pa.large_string(),
                size=len(texts),
            )
        else:
            prefix = pa.scalar(self._opening, texts.type)
            empty = pa.scalar("", texts.type)
            texts = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, empty), empty, prefix), texts, empty
            )
        return pc.replace_substring(texts, _MARK, " ")

    def _encode_words(self, vocabulary: pa.Array) -> pa.ListArray:
        """Return token ids for distinct words using an LRU cache. Evicted words are segmented again if they recur."""
        vocab_indices = (
            pc.index_in(self._recent["word"], vocabulary).fill_null(-1).to_numpy()
        )
        take_indices = np.full(len(vocabulary), -1)
        take_indices[vocab_indices[vocab_indices >= 0]] = np.flatnonzero(
            vocab_indices >= 0
        )
        cache_misses = np.flatnonzero(take_indices < 0)
        cache_misses = cache_misses[
            pc.sort_indices(vocabulary.take(cache_misses)).to_numpy()
        ]
        take_indices[cache_misses] = len(vocab_indices) + np.arange(len(cache_misses))
        segmented = self._encode_sorted(
            vocabulary.take(cache_misses).to_numpy(zero_copy_only=False)
        )
        ids = pa.concat_arrays([self._recent["ids"], segmented]).take(take_indices)

        current_entries = pa.record_batch({"word": vocabulary, "ids": ids})
        cache = pa.Table.from_batches(
            [current_entries, self._recent.filter(vocab_indices < 0)]
        )
        entry_bytes = pc.binary_length(cache["word"]).to_numpy() + 4 * (
            pc.list_value_length(cache["ids"]).to_numpy() + 2
        )
        cache = cache.slice(
            0, np.searchsorted(np.cumsum(entry_bytes), _REMEMBERED_WORD_BYTES)
        )
        self._recent = pa.record_batch(
            [column.combine_chunks() for column in cache.columns], cache.column_names
        )
        return ids

    def _word_boundaries(self) -> np.ndarray:
        """Return a mask of adjacent byte pairs that no piece spans. Words split at spaces and most punctuation."""
        is_boundary = np.zeros((256, 256), bool)
        # Without byte fallback, a run of unknown characters is one piece, so only split before a known character.
        known_bytes = [byte for byte in range(0x80) if chr(byte) in self._ids]
        is_boundary[
            :, [*range(0x80), *range(0xC0, 0x100)] if self._byte_ids else known_bytes
        ] = True
        for pair in {pair for piece in self._ids for pair in pairwise(piece.encode())}:
            is_boundary[pair] = False
        return is_boundary

    def _encode_sorted(self, words: Iterable[str]) -> pa.ListArray:
        """Encode sorted ``words`` by traversing their trie, tracking the best path to each prefix of the current word.

        At depth n, ``forward`` holds the best path's score (or its last piece for BPE), ``paths`` holds its token
        ids as a linked list shared with its prefixes, and ``min_starts`` holds the start of the longest partial piece.
        """
        step_fn, initial_state = (
            (self._bpe_step, "") if self._is_bpe else (self._unigram_step, 0.0)
        )
        forward = [initial_state]
        paths = [None]
        min_starts = [0]
        prev_word = ""
        piece_to_id, prefixes = self._ids, self._prefixes
        reversed_ids = array("i")
        word_offsets = array("i", [0])
        for word in words:
            depth = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                depth += 1
            del forward[depth + 1 :], paths[depth + 1 :], min_starts[depth + 1 :]
            min_start = min_starts[depth]
            for end in range(depth + 1, len(word) + 1):
                while min_start < end - 1 and word[min_start:end] not in prefixes:
                    min_start += 1
                start, state = step_fn(word, min_start, end, forward)
                token_id = piece_to_id.get(word[start:end])
                prefix_path = paths[start]
                paths.append(
                    self._with_unknown(word[start], prefix_path)
                    if token_id is None
                    else (token_id, prefix_path)
                )
                forward.append(state)
                min_starts.append(min_start)
            path, prev_word = paths[-1], word
            while path:
                token_id, path = path
                reversed_ids.append(token_id)
            word_offsets.append(len(reversed_ids))
        offsets = np.asarray(word_offsets)
        reverse_indices = np.repeat(
            offsets[:-1] + offsets[1:] - 1, np.diff(offsets)
        ) - np.arange(offsets[-1])
        return pa.ListArray.from_arrays(
            offsets, np.asarray(reversed_ids)[reverse_indices]
        )

    def _with_unknown(self, char: str, path: tuple | None) -> tuple:
        """Append an unknown character to ``path`` using byte fallback if available, else one unknown token per run."""
        if not self._byte_ids:
            return (
                path
                if path and path[0] == self._unknown_id
                else (self._unknown_id, path)
            )
        for byte in char.encode():
            path = (self._byte_ids[byte], path)
        return path

    def _unigram_step(
        self, word: str, min_start: int, end: int, forward: list[float]
    ) -> tuple[int, float]:
        best = (end - 1, -math.inf)
        for start in range(min_start, end):
            score = self._scores.get(
                word[start:end], self._unknown_score if start == end - 1 else None
            )
            if score is not None and forward[start] + score > best[1]:
                best = (start, forward[start] + score)
        return best

    def _bpe_step(
        self, word: str, min_start: int, end: int, forward: list[str]
    ) -> tuple[int, str]:
        """Return the first valid ``(start, piece)`` ending at ``end``, since each prefix has exactly one valid path."""
        for start in range(min_start, end - 1):
            pair_cache = self._follows.get(piece := word[start:end])
            if pair_cache is not None:
                is_valid = pair_cache.get(forward[start])
                if is_valid is None:
                    is_valid = self._survives_merging(forward[start], piece)
                    if self._pairs < _REMEMBERED_PAIRS:
                        pair_cache[sys.intern(forward[start])] = is_valid
                        self._pairs += 1
                if is_valid:
                    return start, piece
        return end - 1, word[end - 1]

    @cached_property
    def _follows(self) -> dict[str, dict[str, bool]]:
        """Per-worker cache of BPE pair validity, keyed by piece and then by preceding piece."""
        return {piece: {} for piece in self._ids}

    @cached_property
    def _prefixes(self) -> set[str]:
        return {piece[:end] for piece in self._ids for end in range(2, len(piece) + 1)}

    def _survives_merging(self, left: str, right: str) -> bool:
        """Return whether BPE-merging ``left + right`` (highest score first, leftmost on ties) ends in ``right``."""
        get_score, no_merge = self._scores.get, -math.inf
        symbols = list(left + right)
        merge_scores = [
            get_score(a + b, no_merge) for a, b in zip(symbols, symbols[1:])
        ]
        while merge_scores and (best_score := max(merge_scores)) > no_merge:
            i = merge_scores.index(best_score)
            symbols[i] += symbols.pop(i + 1)
            del merge_scores[i]
            if i:
                merge_scores[i - 1] = get_score(symbols[i - 1] + symbols[i], no_merge)
            if i < len(merge_scores):
                merge_scores[i] = get_score(symbols[i] + symbols[i + 1], no_merge)
        return symbols[-1] == right


@lru_cache(maxsize=1)
def _get_cached_model(model: PieceModel) -> PieceModel:
    """Return the worker's first copy of ``model``. Each task gets a new copy, so this keeps word and pair caches warm."""
    return model


def encode(documents: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``token_ids`` by tokenizing each row's full ``text``, without BOS or EOS tokens.

    Null or empty text produces an empty array. Duplicate rows are preserved.
    """
    encode_udf = batches.text_udf(
        lambda texts: _get_cached_model(model).encode(texts), "array<int>", _SLICE_BYTES
    )
    return documents.withColumn("token_ids", encode_udf(sanitize_text()))


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add ``text`` by decoding each row's ``token_ids`` to normalised text, with any "▁" replaced by a space.

    A null array decodes to an empty string, and control ids produce no output. Null and out-of-range ids decode
    as the unknown piece, and invalid UTF-8 bytes become U+FFFD.
    """

    def decode_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for sequences in arrays:
            for row_slice in batches.slice_by_size(
                pc.list_value_length(sequences), _DECODE_SLICE_IDS
            ):
                yield model.decode(sequences[row_slice])

    return encoded.withColumn(
        "text", F.arrow_udf(decode_batches, "string").asNondeterministic()("token_ids")
    )
