"""Encode texts with a ``tokenizers`` vocabulary, caching the token ids of each distinct word.

A byte-level BPE pre-tokenizes a text with a fixed pattern and never merges across the splits.
Splitting a text where that pattern is guaranteed to split, and encoding the pieces separately,
therefore gives the same ids as encoding the whole text. Other tokenizers receive whole texts.
"""

import json
import re
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from gridloom.llm.buffers import flat_bytes, pack_binary, unpack_binary

_MAX_CACHED_PIECES = 2**19
_MAX_CACHED_PIECE_BYTES = 48

# A word in Latin, Greek or Cyrillic letters, which the pre-tokenizer would not split any further.
_PLAIN_WORD_PATTERN = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-џ]+")
# A byte-level vocabulary maps non-printable bytes to code points starting at 256.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_CODE_POINT = {
    byte: 256 + index for index, byte in enumerate(_UNPRINTABLE_BYTES)
}

# Byte classes. _OTHER also covers the UTF-8 lead bytes of all characters that may be whitespace.
_OTHER, _SPACE, _NEWLINE, _LETTER, _SIGN, _LEAD = range(6)
_BYTE_CLASS = np.full(256, _OTHER, np.uint8)
_BYTE_CLASS[0x21:0x7F] = _SIGN
_BYTE_CLASS[0x41:0x5B] = _BYTE_CLASS[0x61:0x7B] = _LETTER
_BYTE_CLASS[0xC3:0xE1] = _BYTE_CLASS[0xE4:0xF5] = _LEAD
_BYTE_CLASS[0x20], _BYTE_CLASS[0x0A] = _SPACE, _NEWLINE


class TextEncoder:
    """Encodes Arrow string columns with a tokenizer file. Broadcast it so workers reuse its cache.

    No special tokens are added, and any that appear in a text are encoded as ordinary text.
    """

    def __init__(self, tokenizer_path: str):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._may_cut = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not config["normalizer"]
            and all(token["special"] for token in config["added_tokens"])
        )
        self._cache: dict[bytes, bytes] = {}
        self.n_ids = max(Tokenizer.from_str(self._definition).get_vocab().values()) + 1

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        data, offsets = flat_bytes(texts)
        split_points = (
            _find_safe_splits(data, offsets) if self._may_cut else np.unique(offsets)
        )
        pieces = pack_binary(data, split_points).dictionary_encode()
        encoded = pa.array(
            self._lookup(pieces.dictionary.to_pylist()), pa.large_binary()
        )
        ids, piece_offsets = unpack_binary(encoded.take(pieces.indices), np.uint32)
        return ids, piece_offsets[np.searchsorted(split_points, offsets)]

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _lookup(self, pieces: list[bytes]) -> list[bytes]:
        if len(self._cache) > _MAX_CACHED_PIECES:
            self._cache.clear()
        encoded = list(map(self._cache.get, pieces))
        for index in [index for index, ids in enumerate(encoded) if ids is None]:
            encoded[index] = array("I", self._encode_piece(pieces[index])).tobytes()
            if len(pieces[index]) <= _MAX_CACHED_PIECE_BYTES:
                self._cache[pieces[index]] = encoded[index]
        return encoded

    def _encode_piece(self, piece: bytes) -> list[int]:
        text = piece.decode(errors="replace")
        if self._may_cut and _PLAIN_WORD_PATTERN.fullmatch(text):
            byte_level_text = piece.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            return [
                token.id for token in self._tokenizer.model.tokenize(byte_level_text)
            ]
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _find_safe_splits(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text boundaries and the positions where the byte-level pattern always splits."""
    byte_classes = _BYTE_CLASS[data]
    prev_class = byte_classes[:-1]
    next_class = byte_classes[1:]
    is_split = np.zeros(len(data) + 1, bool)
    # The last whitespace before a visible character starts a piece; a newline there is its own piece.
    is_split[:-2] = ((prev_class == _SPACE) | (prev_class == _NEWLINE)) & (
        next_class >= _LETTER
    )
    is_split[offsets - 1] = False
    is_split[1:-1] |= (prev_class == _NEWLINE) & (next_class >= _LETTER)
    is_split[1:-1] |= (prev_class == _LETTER) & (next_class == _SIGN)
    is_split[offsets] = True
    return np.flatnonzero(is_split)
