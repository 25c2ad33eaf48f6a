"""Two separate feature views of a document, for co-training classifiers.

The *content* view holds character and word frequencies, normalised to hide the document's length.
The *metadata* view describes the document without using its content: its source, its language,
and its length in characters, words and lines.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase, digits, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.llm.arrays import (
    Batches,
    to_binary_array,
    split_batches_by_bytes,
    get_binary_buffers,
)
from cabstand.llm.columns import KEY_COLUMN, KEY_FIELD, document_key, sanitize_text
from cabstand.llm.word_hashes import scan_words

VIEWS = ("content", "metadata")

_CHARACTER_CLASSES = [ascii_lowercase, ascii_uppercase, digits, *punctuation]
_CHARACTER_CLASS_MASK = np.array(
    [[chr(byte) in chars for chars in _CHARACTER_CLASSES] for byte in range(256)]
)
_WORD_HASH_BUCKETS = 128
_CONTENT_DIM = len(_CHARACTER_CLASSES) + _WORD_HASH_BUCKETS + 3

_CATEGORY_HASH_BUCKETS = 128
_LENGTH_BINS = 24
_METADATA_DIM = _CATEGORY_HASH_BUCKETS + 3 * _LENGTH_BINS


def _content_features(text_bytes: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return square roots of character class frequencies, hashed word frequencies and three repetition rates."""
    char_counts = np.bincount(text_bytes, minlength=256) @ _CHARACTER_CLASS_MASK
    word_counts = np.bincount(
        (hashes % _WORD_HASH_BUCKETS).astype(np.intp), minlength=_WORD_HASH_BUCKETS
    )
    trigrams = np.sort(hashes[:-2] * 9 + hashes[1:-1] * 3 + hashes[2:])
    repeat_counts = [
        np.count_nonzero(seq[1:] == seq[:-1])
        for seq in (hashes, np.sort(hashes), trigrams)
    ]
    word_features = np.concatenate([word_counts, repeat_counts]) / max(len(hashes), 1)
    return np.sqrt(
        np.concatenate([char_counts / max(char_counts.sum(), 1), word_features])
    )


def _length_bin_indices(
    n_chars: np.ndarray, n_words: np.ndarray, n_lines: np.ndarray
) -> np.ndarray:
    """Return feature indices for log-binned length, words per line and characters per word."""
    length_stats = np.column_stack(
        [n_chars, n_words / n_lines, n_chars / np.maximum(n_words, 1)]
    )
    bins_per_doubling = np.array([1, 2, 6])
    bins = np.minimum(
        np.log2(1 + length_stats) * bins_per_doubling, _LENGTH_BINS - 1
    ).astype(int)
    return bins + _CATEGORY_HASH_BUCKETS + _LENGTH_BINS * np.arange(3)


def _extract_feature_batches(batches: Batches) -> Batches:
    for batch in split_batches_by_bytes(batches):
        texts, row_bounds = batch["text"], np.arange(len(batch) + 1)
        words, (text_bytes, offsets) = scan_words(texts), get_binary_buffers(texts)
        content = [
            _content_features(text_bytes[offsets[i] : offsets[i + 1]], words.of(i))
            for i in row_bounds[:-1]
        ]
        n_words = np.diff(words.bounds)
        n_lines = pc.count_substring(texts, "\n").to_numpy() + 1
        category_indices = (
            batch["categories"].flatten().to_numpy().reshape(len(batch), -1)
        )
        length_indices = _length_bin_indices(
            pc.utf8_length(texts).to_numpy(), n_words, n_lines
        )
        multi_hot = np.zeros((len(batch), _METADATA_DIM), dtype=bool)
        np.put_along_axis(
            multi_hot, np.hstack([category_indices, length_indices]), True, axis=1
        )
        yield pa.record_batch(
            {
                KEY_COLUMN: batch[KEY_COLUMN],
                "n_words": n_words,
                "content": to_binary_array(
                    np.concatenate(content, dtype=np.float16), row_bounds * _CONTENT_DIM
                ),
                "metadata": to_binary_array(
                    np.packbits(multi_hot), row_bounds * _METADATA_DIM // 8
                ),
            }
        )


def extract_features(docs: DataFrame, metadata_columns: Sequence[str]) -> DataFrame:
    """Return each document's key, ``n_words`` and both views, packed for :func:`view_matrix`."""
    hashes = (
        F.xxhash64(F.lit(name), docs[name].cast("string")) for name in metadata_columns
    )
    buckets = F.array(
        *(F.pmod(value, _CATEGORY_HASH_BUCKETS) for value in hashes)
    ).cast("array<long>")
    return docs.select(
        document_key(docs).alias(KEY_COLUMN),
        buckets.alias("categories"),
        sanitize_text(),
    ).mapInArrow(
        _extract_feature_batches,
        f"{KEY_FIELD}, n_words long, content binary, metadata binary",
    )


def view_matrix(view: str, packed: pa.Array) -> np.ndarray:
    """Unpack a view into a feature matrix with one row per document."""
    data, _ = get_binary_buffers(packed)
    if view == "content":
        return data.view(np.float16).reshape(-1, _CONTENT_DIM).astype(np.float32)
    return np.unpackbits(data).reshape(-1, _METADATA_DIM).astype(np.float32)
