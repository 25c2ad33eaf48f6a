"""Encode texts as packed token ids using a byte-level BPE vocabulary in ``tiktoken`` format."""

import base64
from array import array
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tiktoken import Encoding

from cabstand.llm.arrays import (
    Batches,
    to_binary_array,
    split_batches_by_bytes,
    get_binary_buffers,
)
from cabstand.llm.chunks import CHUNK_CACHE_SIZE, SLICE_BYTES, split_chunks
from cabstand.llm.columns import KEY_COLUMN, KEY_FIELD, select_keyed_texts

# Pre-tokenization regex for byte-level BPE. Whitespace is consumed in blocks first, which does not
# change the matches but prevents very long runs from overflowing the regex engine's stack.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
    r"|(?>\s{2048}(?=\s\s))*\s+(?!\S)|\s+"
)


@dataclass(frozen=True)
class Vocabulary:
    """BPE merge ranks, also used as token ids. The next unused id is the end-of-document token."""

    ranks: dict[bytes, int]

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        entries = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    @property
    def end_id(self) -> int:
        return max(self.ranks.values()) + 1

    @property
    def dtype(self) -> np.dtype:
        return np.dtype("<u2" if self.end_id < 2**16 else "<u4")

    def encoding(self) -> Encoding:
        return Encoding(
            "corpus",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )


class _ChunkTokenCache(dict):
    """Cache of packed token ids by chunk. Keeps the first chunks seen, usually the common ones."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._encode = vocabulary.encoding().encode_ordinary
        self._code = vocabulary.dtype.char

    def __missing__(self, chunk: str) -> bytes:
        packed_ids = array(self._code, self._encode(chunk)).tobytes()
        if len(self) < CHUNK_CACHE_SIZE:
            self[chunk] = packed_ids
        return packed_ids


def tokenize(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's key and packed token ``ids``: its full text plus an end-of-document token."""
    ranks_broadcast = docs.sparkSession.sparkContext.broadcast(vocabulary.ranks)
    end_token = np.array([vocabulary.end_id], vocabulary.dtype).tobytes()

    def encode_batches(batches: Batches) -> Batches:
        cache = _ChunkTokenCache(Vocabulary(ranks_broadcast.value))
        for batch in split_batches_by_bytes(batches, SLICE_BYTES):
            chunks = split_chunks(batch["text"])
            packed_ids = pa.array(
                [*map(cache.__getitem__, chunks.distinct), end_token], pa.binary()
            )
            chunk_indices = np.insert(
                chunks.numbers, chunks.bounds[1:], len(chunks.distinct)
            )
            data, offsets = get_binary_buffers(packed_ids.take(chunk_indices))
            doc_offsets = offsets[chunks.bounds + np.arange(len(batch) + 1)]
            yield pa.record_batch(
                {
                    KEY_COLUMN: batch[KEY_COLUMN],
                    "ids": to_binary_array(data, doc_offsets),
                }
            )

    return select_keyed_texts(docs).mapInArrow(
        encode_batches, f"{KEY_FIELD}, ids binary"
    )
