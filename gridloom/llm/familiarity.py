"""Detect out-of-distribution text by its trigram coverage in a model's training languages.

A classifier always predicts one of its classes, even for another script or for random letters. The
fraction of in-vocabulary letter trigrams identifies such inputs, however few classes there are.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from gridloom.llm.byte_network import PADDING_BYTE

# Minimum document frequency: one occurrence per this many texts of a language, plus one more unless
# the sample is very small. This stops a mislabelled text from adding its own trigrams.
_TEXTS_PER_REQUIRED_OCCURRENCE = 200
_SMALL_SAMPLE_TEXTS = 9
_NUM_FOLDS = 4
_NUM_TRIGRAM_CODES = 2**24
_WINDOW_BATCH_SIZE = 1024


def mask_non_letters(windows: np.ndarray) -> np.ndarray:
    """Zero out each byte of the lower-case windows that cannot be part of a letter."""
    is_letter = (windows - np.uint8(ord("a")) < 26) | (
        (windows > 127) & (windows != PADDING_BYTE)
    )
    return windows * is_letter


@dataclass(frozen=True)
class TrigramVocabulary:
    """The known ``trigrams``, pooled across all languages to support mixed-language text."""

    trigrams: np.ndarray

    def count(self, windows: np.ndarray) -> np.ndarray:
        """Return the in-vocabulary and total trigram counts for each window."""
        counts = np.empty((len(windows), 2), np.int64)
        for start in range(0, len(windows), _WINDOW_BATCH_SIZE):
            batch_slice = slice(start, start + _WINDOW_BATCH_SIZE)
            codes = _encode_trigrams(windows[batch_slice])
            counts[batch_slice].T[:] = self._is_familiar(codes).sum(axis=1), (
                codes > 0
            ).sum(axis=1)
        return counts

    def _is_familiar(self, codes: np.ndarray) -> np.ndarray:
        return self._bits[codes >> 3] >> (codes & 7) & 1

    @cached_property
    def _bits(self) -> np.ndarray:
        bitmap = np.zeros(_NUM_TRIGRAM_CODES // 8, np.uint8)
        np.bitwise_or.at(
            bitmap, self.trigrams >> 3, (1 << (self.trigrams & 7)).astype(np.uint8)
        )
        return bitmap


def fit_trigram_vocabulary(
    windows: np.ndarray, window_text_ids: np.ndarray, classes: np.ndarray
) -> tuple[TrigramVocabulary, np.ndarray]:
    """Fit a trigram vocabulary and return it with the median trigram coverage of each class.

    ``window_text_ids`` maps each window to its text, and ``classes`` maps each text to its class.
    Coverage is measured on held-out texts using k-fold cross-validation.
    """
    text_ids, codes = np.divmod(
        np.unique(
            window_text_ids[:, None] * _NUM_TRIGRAM_CODES + _encode_trigrams(windows)
        ),
        _NUM_TRIGRAM_CODES,
    )
    text_ids, codes = text_ids[codes > 0], codes[codes > 0]
    min_doc_freq = 1 + np.ceil(
        (np.bincount(classes) - _SMALL_SAMPLE_TEXTS) / _TEXTS_PER_REQUIRED_OCCURRENCE
    )

    def fit_excluding_fold(fold: int | None) -> TrigramVocabulary:
        occurrences = (classes[text_ids] * _NUM_TRIGRAM_CODES + codes)[
            text_ids % _NUM_FOLDS != fold
        ]
        keys, doc_freq = np.unique(occurrences, return_counts=True)
        return TrigramVocabulary(
            np.unique(
                keys[doc_freq >= min_doc_freq[keys // _NUM_TRIGRAM_CODES]]
                % _NUM_TRIGRAM_CODES
            )
        )

    counts = np.zeros((len(windows), 2))
    for fold in range(_NUM_FOLDS):
        is_held_out = window_text_ids % _NUM_FOLDS == fold
        counts[is_held_out] = fit_excluding_fold(fold).count(windows[is_held_out])
    coverage = np.bincount(window_text_ids, counts[:, 0]) / np.bincount(
        window_text_ids, counts[:, 1]
    ).clip(min=1)
    median_coverage = [
        np.median(coverage[classes == language]) for language in np.unique(classes)
    ]
    return fit_excluding_fold(None), np.array(median_coverage)


def _encode_trigrams(windows: np.ndarray) -> np.ndarray:
    """Encode the trigram centred on each interior byte of a window, or 0 for non-letter bytes."""
    letters = mask_non_letters(windows).astype(np.int32)
    return (letters[:, :-2] << 16 | letters[:, 1:-1] << 8 | letters[:, 2:]) * (
        letters[:, 1:-1] > 0
    )
