"""Word shingles as weighted sets: hashing, consistent weighted sampling, and exact similarity."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gridloom.llm.buffers import flat_bytes, lengths_to_offsets, ranges, splitmix64

# An odd multiplier for polynomial hashes, and its inverse modulo 2**64.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)
_NON_ASCII_SEPARATORS = r"[^\p{L}\p{N}\p{M}\x00-\x7f]+"
# Scripts written without spaces, in which each character counts as a word.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\p{M}*"
)
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])

# Each random variate comes from a lookup table indexed by a separate bit range of the shingle hash.
_TABLE_BITS = 12
# Sized so that the arrays for one batch fit in a core's CPU cache.
_SHINGLES_PER_BATCH = 256
_CELLS_PER_BATCH = 2**21


def shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per ``width`` consecutive words, and each text's offset into the hashes.

    Words are case-insensitive runs of letters and digits; in scripts without spaces, such as
    Chinese, each character is a word. A text with fewer than ``width`` words yields one shingle,
    and a text with no words yields none.
    """
    word_hashes, offsets = _word_hashes(texts)
    n_words = np.diff(offsets)
    padded_starts = offsets[:-1] + (width - 1) * np.arange(len(texts))
    padded = np.zeros(len(word_hashes) + (width - 1) * (len(texts) + 1), np.uint64)
    padded[ranges(padded_starts, n_words)] = word_hashes
    rolling_hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for shift in range(width):
        rolling_hashes = (
            rolling_hashes * np.uint64(_HASH_BASE)
            + padded[shift : shift + len(rolling_hashes)]
        )
    n_shingles = np.maximum(n_words - width + 1, np.minimum(n_words, 1))
    return splitmix64(
        rolling_hashes[ranges(padded_starts, n_shingles)]
    ), lengths_to_offsets(n_shingles)


class WeightedSampler:
    """Improved consistent weighted sampling (Ioffe, 2010), with the samples hashed into LSH bands.

    The probability that two weighted sets draw the same sample is their weighted Jaccard similarity.
    """

    def __init__(self, n_bands: int, band_width: int, seed: int):
        self._shape = n_bands, band_width
        self._seed = seed

    def samples(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return hashed ``(shingle, level)`` samples of distinct shingles with positive weights."""
        rates, log_scales, phases = self._variates
        sample_indices = np.arange(rates.shape[1])
        min_scores = np.full(len(sample_indices), np.inf, np.float32)
        signature = np.zeros(len(sample_indices), np.uint64)
        log_weights = np.log(weights, dtype=np.float32)[:, None]
        shifts = np.arange(3, dtype=np.uint64)[:, None] * _TABLE_BITS
        table_rows = ((shingles >> shifts) % 2**_TABLE_BITS).astype(np.intp)
        for start in range(0, len(shingles), _SHINGLES_PER_BATCH):
            batch = slice(start, start + _SHINGLES_PER_BATCH)
            rate = rates.take(table_rows[0, batch], axis=0)
            phase = phases.take(table_rows[1, batch], axis=0)
            level = np.floor(log_weights[batch] / rate + phase)
            score = log_scales.take(table_rows[2, batch], axis=0) - rate * (
                level - phase + 1
            )
            min_indices = score.argmin(axis=0)
            candidates = shingles[batch][min_indices] + level[
                min_indices, sample_indices
            ].astype(np.int64).view(np.uint64)
            signature = np.where(
                score[min_indices, sample_indices] < min_scores, candidates, signature
            )
            min_scores = np.minimum(score[min_indices, sample_indices], min_scores)
        return signature

    def bands(self, samples: np.ndarray) -> np.ndarray:
        """Return one key per band for each row of samples. Keys of different bands never match."""
        samples = samples.reshape(-1, *self._shape)
        keys = np.arange(self._shape[0], dtype=np.uint64)
        for position in range(self._shape[1]):
            keys = splitmix64(keys * np.uint64(_HASH_BASE) + samples[:, :, position])
        return keys.view(np.int64)

    @cached_property
    def _variates(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self._seed)
        shape = 2**_TABLE_BITS, self._shape[0] * self._shape[1]
        rates, scales = rng.standard_gamma(2, (2, *shape), np.float32)
        return rates, np.log(scales), rng.random(shape, np.float32)


def occurrence_keys(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 32-bit key per occurrence of each shingle; ``offsets`` delimit runs of equal shingles.

    With a key per occurrence, the smaller of two term frequencies is the number of shared keys.
    """
    occurrence_index = ranges(
        np.zeros(len(offsets) - 1, np.int64), np.diff(offsets)
    ).view(np.uint64)
    return (splitmix64(shingles + occurrence_index) >> 32).astype(np.uint32)


def weighted_jaccard(
    keys: np.ndarray, weights: np.ndarray, offsets: np.ndarray, n_left: int
) -> np.ndarray:
    """Return the pairwise similarities between the first ``n_left`` non-empty sets and the rest."""
    n_sets = len(offsets) - 1
    right_start = offsets[n_left]
    total_weights = np.add.reduceat(weights, offsets[:-1], dtype=np.float64)
    set_ids = np.repeat(np.arange(n_sets), np.diff(offsets))
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    present_on_side = np.zeros((2, codes.max() + 1), bool)
    present_on_side[0, codes[:right_start]] = present_on_side[
        1, codes[right_start:]
    ] = True
    is_shared = present_on_side.all(axis=0)

    shared_indices = np.flatnonzero(is_shared[codes])
    columns = (np.cumsum(is_shared) - 1)[codes[shared_indices]]
    values = np.where(shared_indices < right_start, weights[shared_indices], 1.0)
    n_columns = is_shared.sum()
    batch_size = max(1, _CELLS_PER_BATCH // n_sets)
    intersection = np.zeros((n_left, n_sets - n_left))
    for start in range(0, n_columns, batch_size):
        in_batch = (columns >= start) & (columns < start + batch_size)
        dense = np.zeros((n_sets, min(batch_size, n_columns - start)))
        dense[set_ids[shared_indices[in_batch]], columns[in_batch] - start] = values[
            in_batch
        ]
        intersection += dense[:n_left] @ dense[n_left:].T
    return intersection / (
        total_weights[:n_left, None] + total_weights[n_left:] - intersection
    )


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATORS, " "
    )
    data, offsets = flat_bytes(
        pc.replace_substring_regex(normalized, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    )
    in_word = _IS_WORD_BYTE[data]
    follows_word = np.append(False, in_word)
    follows_word[offsets] = False
    word_starts = np.flatnonzero(in_word & ~follows_word[:-1])

    def compute_powers(base: int) -> np.ndarray:
        return np.cumprod(np.broadcast_to(np.uint64(base), len(data)))

    sums = np.add.reduceat(compute_powers(_HASH_BASE) * (data * in_word), word_starts)
    return splitmix64(
        sums * compute_powers(_HASH_BASE_INVERSE)[word_starts]
    ), np.searchsorted(word_starts, offsets)
