"""Tokenise batches of texts into 64-bit word hashes without creating a Python object per word."""

from string import ascii_lowercase, ascii_uppercase, whitespace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

from cabstand.llm.arrays import splitmix64, get_binary_buffers

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], dtype=np.uint64)


def build_translation_table(separators: str) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps ASCII ``separators`` to spaces."""
    replacements = ascii_lowercase + " " * len(separators)
    return bytes.maketrans(
        (ascii_uppercase + separators).encode(), replacements.encode()
    )


WHITESPACE_TABLE = build_translation_table(whitespace)


class WordBatch(NamedTuple):
    """Tokenised texts, where text ``i`` contains the words ``bounds[i]:bounds[i + 1]``.

    ``starts`` and ``ends`` are the words' byte offsets in ``data``; ``offsets`` are the texts'.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    def of(self, row: int) -> np.ndarray:
        return self.hashes[self.bounds[row] : self.bounds[row + 1]]

    def rows(self) -> np.ndarray:
        """Return the index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def characters(self, rows: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets in ``data`` to code point offsets within the texts at ``rows``."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.offsets[rows]
        return (
            byte_offsets
            - text_starts
            - continuations.searchsorted(byte_offsets)
            + continuations.searchsorted(text_starts)
        )

    def ngrams(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and hash of every ``length``-word n-gram within a text."""
        count = max(len(self.hashes) - length + 1, 0)
        ngram_hashes = self.hashes[:count]
        for offset in range(1, length):
            ngram_hashes = (
                splitmix64(ngram_hashes) + self.hashes[offset : offset + count]
            )
        rows = self.rows()
        start_indices = np.flatnonzero(rows[:count] == rows[length - 1 :])
        return start_indices, ngram_hashes[start_indices]


def _hash_words(padded: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash words of up to 16 bytes as one or two integers with SplitMix64, and longer ones with XXH64."""
    uint64_windows = np.ndarray(
        (len(padded) - 7,), dtype="<u8", buffer=padded, strides=(1,)
    )
    hashes = splitmix64(
        uint64_windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    )
    hashes += lengths.view(np.uint64)
    over_8_bytes = np.flatnonzero(lengths > 8)
    tails = uint64_windows[starts[over_8_bytes] + 8] & _LOW_BYTE_MASKS.take(
        lengths[over_8_bytes] - 8, mode="clip"
    )
    hashes[over_8_bytes] = splitmix64(splitmix64(hashes[over_8_bytes]) ^ tails)
    over_16_bytes = over_8_bytes[lengths[over_8_bytes] > 16]
    spans = zip(starts[over_16_bytes].tolist(), lengths[over_16_bytes].tolist())
    hashes[over_16_bytes] = np.fromiter(
        (xxh64_intdigest(padded[start : start + length]) for start, length in spans),
        np.uint64,
    )
    return hashes


def scan_words(texts: pa.Array, table: bytes = WHITESPACE_TABLE) -> WordBatch:
    """Tokenise and hash texts using a table from :func:`build_translation_table`. Texts must not be null."""
    text_bytes, offsets = get_binary_buffers(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    padded = text_bytes.tobytes().translate(table) + b" " * 8
    data = np.frombuffer(padded, np.uint8)
    boundaries = np.flatnonzero(np.diff(data != _SPACE, prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2]
    hashes = _hash_words(padded, starts, ends - starts)
    return WordBatch(hashes, starts.searchsorted(offsets), starts, ends, data, offsets)
