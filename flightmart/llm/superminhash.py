"""Batch computation of word shingles and their SuperMinHash signatures.

See Ertl, "SuperMinHash: A New Minwise Hashing Algorithm for Jaccard Similarity Estimation" (2017).
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flightmart.llm.words import GOLDEN_GAMMA, Words, mix64, window_hashes

_FRACTION_BITS = 40
_EMPTY_SLOT = np.iinfo(np.uint64).max


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct 64-bit shingle hashes of each text as ``(hashes, offsets)``.

    The shingles of text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``. Only ASCII letters are lower-cased. A text
    with fewer than ``width`` words produces one shingle, and a text without words produces none.
    """
    words = Words.of(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    shingle_hashes = window_hashes(word_hashes, width)
    sets = [shingle_hashes[:0]]
    for start, end in pairwise(words.bounds.tolist()):
        if end - start >= width:
            sorted_hashes = np.sort(shingle_hashes[start : end - width + 1])
            sets.append(
                sorted_hashes[
                    np.concatenate(([True], sorted_hashes[1:] != sorted_hashes[:-1]))
                ]
            )
        else:
            sets.append(window_hashes(word_hashes[start:end], max(end - start, 1)))
    return np.concatenate(sets), np.cumsum([len(shingles) for shingles in sets])


def minhash_signatures(
    elements: np.ndarray, offsets: np.ndarray, n_slots: int
) -> np.ndarray:
    """Compute a SuperMinHash signature of ``n_slots`` values for each set.

    The probability that two signatures agree in a slot equals the Jaccard similarity of their sets.

    Each element seeds a Fisher-Yates shuffle of the slots. Its candidate value for the slot at rank ``j`` is ``j``
    plus a random fraction, and each slot keeps the minimum. Since no element can have the first rank in two slots,
    the estimate has lower variance than with independent hashes. Each step is vectorised over all elements, and a set
    exits early once all its slots are filled, because later ranks cannot lower a minimum.
    """
    signatures = np.full((len(offsets) - 1, n_slots), _EMPTY_SLOT)
    set_ids = np.repeat(np.arange(len(signatures)), np.diff(offsets))
    is_active = np.diff(offsets) > 0
    # Permutations are stored sparsely: step i adds `deltas[i]` to the identity permutation at `positions[i]`.
    positions = deltas = np.empty((0, len(elements)), np.int16)
    for rank in range(n_slots):
        random_bits = mix64(elements + (rank + 1) * GOLDEN_GAMMA % 2**64)
        swap_idx = (
            rank
            + (
                (random_bits >> _FRACTION_BITS) * (n_slots - rank)
                >> 64 - _FRACTION_BITS
            )
        ).astype(np.int16)
        slot = swap_idx + ((positions == swap_idx) * deltas).sum(axis=0, dtype=np.int16)
        displaced = rank + ((positions == rank) * deltas).sum(axis=0, dtype=np.int16)
        candidates = random_bits & (2**_FRACTION_BITS - 1) | (rank << _FRACTION_BITS)
        np.minimum.at(signatures.reshape(-1), set_ids * n_slots + slot, candidates)

        is_active[is_active] = signatures[is_active].max(axis=1) == _EMPTY_SLOT
        active_idx = np.flatnonzero(is_active[set_ids])
        if not len(active_idx):
            break
        elements = elements[active_idx]
        set_ids = set_ids[active_idx]
        positions = np.vstack([positions, swap_idx]).take(active_idx, axis=1)
        deltas = np.vstack([deltas, displaced - slot]).take(active_idx, axis=1)
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each signature into ``n_bands`` equal LSH bands and return one hash per band."""
    bands = signatures.reshape(len(signatures), n_bands, -1)
    keys = mix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for row in range(bands.shape[2]):
        keys = mix64(keys ^ bands[:, :, row])
    return keys


def set_digests(elements: np.ndarray, offsets: np.ndarray, seed: int) -> np.ndarray:
    """Return an order-independent 64-bit hash of each set."""
    return np.diff(
        np.append(np.uint64(0), np.cumsum(mix64(mix64(elements) + seed)))[offsets]
    )
