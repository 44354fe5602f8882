"""Dictionary encoding of the words in a batch of texts, for vectorised processing with NumPy."""

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class Words(NamedTuple):
    """Dictionary-encoded words: word ``j`` of text ``i`` is ``vocabulary[codes[bounds[i] + j]]``."""

    codes: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split non-null texts into words matching ``WORD_PATTERN``."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> "Words":
        """Dictionary-encode the direct output of a string split, dropping empty strings."""
        non_empty = pc.binary_length(lists.values).to_numpy() > 0
        bounds = lists.offsets.to_numpy()
        encoded = lists.values.filter(non_empty).dictionary_encode()
        return cls(
            encoded.indices.to_numpy(),
            encoded.dictionary,
            bounds - np.flatnonzero(~non_empty).searchsorted(bounds),
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit word hash for each entry of ``codes``, stable across batches."""
        word_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.codes]

    def total_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` by text, given one value per entry of ``codes``."""
        return np.diff(np.append(0, np.cumsum(values, dtype=np.int64))[self.bounds])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash for each sliding window of ``width`` word hashes, indexed by start position."""
    windows = np.zeros(max(len(hashes) - width + 1, 0), np.uint64)
    for offset in range(width):
        windows *= GOLDEN_GAMMA
        windows += hashes[offset : offset + len(windows)]
    return windows


class CachedWordEncoder:
    """Encodes texts as token ids word by word, calling ``encode_words`` only for cache misses.

    The cache is fixed-size and direct-mapped: each short word hashes to one slot and evicts any existing entry.
    """

    _SPELLING_BYTES, _MOST_IDS = 24, 10
    _ENTRY = np.dtype(
        [("spelling", f"S{_SPELLING_BYTES}"), ("ids", np.int32, _MOST_IDS)]
    )

    def __init__(
        self, encode_words: Callable[[list[str]], pa.ListArray], slots: int = 2**21
    ):
        self._encode_words = encode_words
        self._table = np.zeros(slots, self._ENTRY)

    def encode(self, words: Words) -> pa.ListArray:
        """Return the token ids for each text."""
        keys = _to_fixed_width_keys(words.vocabulary, self._SPELLING_BYTES)
        key_parts = keys.view(np.uint64).reshape(-1, self._SPELLING_BYTES // 8).T
        slots = (
            reduce(lambda acc, part: mix64(acc ^ part), key_parts, 0) % len(self._table)
        ).astype(np.intp)
        entries = self._table.take(slots)
        is_hit = entries["spelling"] == keys
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)

        new_words = words.vocabulary.take(misses)
        new_ids = self._encode_words(new_words.to_numpy(zero_copy_only=False).tolist())
        is_short = pc.binary_length(new_words).to_numpy() < self._SPELLING_BYTES
        is_cacheable = is_short & (new_ids.value_lengths().to_numpy() <= self._MOST_IDS)
        self._remember(
            slots[misses[is_cacheable]],
            keys[misses[is_cacheable]],
            new_ids.filter(is_cacheable),
        )

        padded = entries["ids"].take(hits, axis=0)
        cached_ids = pa.ListArray.from_arrays(
            np.append(0, np.cumsum((padded >= 0).sum(axis=1))), padded[padded >= 0]
        )
        positions = np.empty(len(slots), np.intp)
        positions[np.concatenate([hits, misses])] = np.arange(len(slots))
        ids_by_word = pa.concat_arrays([cached_ids, new_ids]).take(
            positions[words.codes]
        )
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(words.bounds), ids_by_word.values
        )

    def _remember(self, slots: np.ndarray, keys: np.ndarray, ids: pa.ListArray) -> None:
        entries = np.empty(len(slots), self._ENTRY)
        entries["spelling"], entries["ids"] = keys, -1
        entries["ids"][
            np.arange(self._MOST_IDS) < ids.value_lengths().to_numpy()[:, None]
        ] = ids.flatten().to_numpy()
        self._table.put(slots, entries)


def _to_fixed_width_keys(words: pa.Array, width: int) -> np.ndarray:
    """Build a ``width``-byte key (prefix, padding, length) per word, unique for words shorter than ``width``."""
    _, offsets_buffer, data_buffer = words.cast(pa.large_binary()).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(words) + 1)
    lengths = np.diff(offsets).clip(max=width).astype(np.uint8)
    keys = sliding_window_view(
        np.pad(np.frombuffer(data_buffer or b"", np.uint8), (0, width)), width
    )[offsets[:-1]]
    keys *= np.arange(width, dtype=np.uint8) < lengths[:, None]
    keys[:, -1] = lengths
    return keys.view(f"S{width}")[:, 0]
