"""Helpers for processing whole texts as Arrow arrays on executors, in size-bounded slices."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20
_ROW_OVERHEAD_BYTES = 64

# Lowercases A-Z and maps non-alphanumeric ASCII characters to spaces.
_TERM_TRANSLATION_TABLE = bytes(
    ord(chr(b).lower() if chr(b).isalnum() else " ") if b < 128 else b
    for b in range(256)
)
_UNICODE_PUNCTUATION = "¡¿«»‹›‘’‚“”„…–—·、。，！？"
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """Flattened, dictionary-encoded tokens for a batch of texts."""

    vocabulary: pa.Array
    ids: np.ndarray  # vocabulary index of each token
    rows: np.ndarray  # source row index of each token
    counts: np.ndarray  # token count of each text


def slice_by_size(sizes: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive row slices whose total size, excluding the last row, is at most ``max_bytes``."""
    row_bytes = sizes.fill_null(0).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    starts = np.flatnonzero(
        np.diff((np.cumsum(row_bytes) - row_bytes) // max_bytes, prepend=-1)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*starts.tolist(), len(row_bytes)])
    )


def text_udf(
    func: Callable[[pa.Array], pa.Array], schema: str, slice_bytes: int = SLICE_BYTES
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from ``func``, which takes a slice of non-null texts and returns one value per text."""

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_size(pc.binary_length(texts), slice_bytes):
                yield func(texts[row_slice])
                # Arrow would otherwise retain freed buffers, even while the worker is idle between stages.
                pa.default_memory_pool().release_unused()

    # Mark as nondeterministic so the optimizer does not duplicate the call in every filter on its result.
    return F.arrow_udf(evaluate, schema).asNondeterministic()


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.Table],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Map each size-bounded slice of ``df`` to an Arrow table with ``func``. Requires a ``text`` column."""

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                pc.binary_length(batch["text"]), slice_bytes
            ):
                yield from func(batch[row_slice]).to_batches()

    return df.mapInArrow(evaluate, schema)


def struct_array(**fields) -> pa.StructArray:
    """Build a struct array with the given arrays as its fields."""
    return pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )


def list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of ``texts`` and their start offsets, ending with the total length."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def _build_string_array(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _encode_words(
    tokens: pa.Array, row_indices: np.ndarray, n_texts: int
) -> TokenizedTexts:
    encoded = tokens.dictionary_encode()
    vocabulary = encoded.dictionary.cast(pa.string())
    return TokenizedTexts(
        vocabulary,
        encoded.indices.to_numpy(),
        row_indices,
        np.bincount(row_indices, minlength=n_texts),
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize on ASCII whitespace, dropping empty tokens."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_nonempty = pc.greater(pc.binary_length(tokens), 0)
    return _encode_words(
        tokens.filter(is_nonempty),
        pc.list_parent_indices(token_lists).filter(is_nonempty).to_numpy(),
        len(texts),
    )


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Tokenize into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    data, offsets = get_bytes_and_offsets(texts)
    return split_words(
        _build_string_array(data.tobytes().translate(_TERM_TRANSLATION_TABLE), offsets)
    )


def split_normalized_terms(texts: pa.Array) -> TokenizedTexts:
    """Tokenize like :func:`split_terms`, then lowercase all scripts and trim Unicode punctuation from each token."""
    terms = split_terms(texts)
    normalized = pc.utf8_trim(
        pc.utf8_lower(terms.vocabulary), _UNICODE_PUNCTUATION
    ).dictionary_encode()
    return terms._replace(
        vocabulary=normalized.dictionary, ids=normalized.indices.to_numpy()[terms.ids]
    )


def split_at_boundaries(texts: pa.Array, is_boundary: np.ndarray) -> TokenizedTexts:
    """Split texts losslessly between adjacent bytes a and b wherever ``is_boundary[a, b]`` is set."""
    data, offsets = get_bytes_and_offsets(texts)
    is_token_start = np.append(is_boundary[np.roll(data, 1), data], True)
    is_token_start[offsets] = True
    token_offsets = np.flatnonzero(is_token_start)
    row_indices = np.repeat(
        np.arange(len(texts), dtype=np.int32),
        np.diff(np.searchsorted(token_offsets, offsets)),
    )
    return _encode_words(
        _build_string_array(data, token_offsets), row_indices, len(texts)
    )


def lookup_word_indices(
    tokens: TokenizedTexts, vocabulary: pa.Array, default: int
) -> np.ndarray:
    """Return each token's index in ``vocabulary``, or ``default`` for out-of-vocabulary tokens."""
    return (
        pc.index_in(tokens.vocabulary, vocabulary)
        .fill_null(default)
        .to_numpy()[tokens.ids]
    )


def hash_words(tokens: TokenizedTexts) -> np.ndarray:
    """Return a hash of each token's bytes that is stable across tasks."""
    vocabulary_bytes = tokens.vocabulary.cast(pa.binary()).to_numpy(
        zero_copy_only=False
    )
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary_bytes),
        np.uint64,
        len(vocabulary_bytes),
    )[tokens.ids]


def hash_normalized_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of each token that :func:`split_normalized_terms` would produce.

    Skipping vocabulary construction makes this much faster.
    """
    data, offsets = get_bytes_and_offsets(texts)
    data, offsets = get_bytes_and_offsets(
        pc.utf8_lower(
            _build_string_array(
                data.tobytes().translate(_TERM_TRANSLATION_TABLE), offsets
            )
        )
    )
    follows_delimiter = np.append(True, data == ord(" "))
    follows_delimiter[offsets] = True
    starts = np.flatnonzero(follows_delimiter[:-1] & (data != ord(" ")))
    terms = pc.utf8_trim(
        _build_string_array(data, np.append(starts, len(data))),
        _UNICODE_PUNCTUATION + " ",
    )
    return _hash_strings(terms), np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
    )


def _hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash strings in 8-byte chunks. The strings must not contain NUL bytes."""
    data, offsets = get_bytes_and_offsets(strings)
    uint64_windows = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def hash_chunks(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        return mix64(
            ~(
                uint64_windows[starts]
                & _LOW_BYTE_MASKS.take(stops - starts, mode="clip")
            )
        )

    hashes = hash_chunks(offsets[:-1], offsets[1:])
    long_indices = np.flatnonzero(np.diff(offsets) > 8)
    tail_counts = (offsets[long_indices + 1] - offsets[long_indices] - 1) // 8
    parent_indices = np.repeat(long_indices, tail_counts)
    tail_starts = np.cumsum(tail_counts) - tail_counts
    chunk_offsets = 8 * (
        np.arange(1, len(parent_indices) + 1) - np.repeat(tail_starts, tail_counts)
    )
    tail_hashes = mix64(
        hash_chunks(
            offsets[parent_indices] + chunk_offsets, offsets[parent_indices + 1]
        )
        + chunk_offsets.view(np.uint64)
    )
    hashes[long_indices] += np.add.reduceat(tail_hashes, tail_starts)
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective 64-bit hash (Steele, Lea and Flood, OOPSLA 2014)."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_tuples(tuples: np.ndarray) -> np.ndarray:
    """Combine well-mixed 64-bit values along the last axis into an order-sensitive hash."""
    return mix64(tuples @ (mix64(np.arange(1, tuples.shape[-1] + 1)) | np.uint64(1)))


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the sliding window of ``window_size`` values starting at each position, zero-padding at the end."""
    padded = np.append(hashes, np.zeros(window_size, np.uint64))
    return hash_tuples(
        np.lib.stride_tricks.sliding_window_view(padded, window_size)[:-1]
    )
