"""Split texts at safe token boundaries so that duplicate chunks are tokenized only once."""

import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from cabstand.llm.arrays import to_binary_array, get_binary_buffers

SLICE_BYTES = 2**22
CHUNK_CACHE_SIZE = 2**18


def get_tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"name the folder that holds {filename}, or set TOKENIZER_DIR")
    return os.path.join(folder, filename)


class Chunks(NamedTuple):
    """Dictionary-encoded chunks. Text ``i`` is ``distinct[numbers[bounds[i] : bounds[i + 1]]]``."""

    distinct: np.ndarray
    numbers: np.ndarray
    bounds: np.ndarray


def split_chunks(texts: pa.Array) -> Chunks:
    """Split texts before each whitespace run that starts in ASCII. Texts must not be null."""
    data, offsets = get_binary_buffers(texts)
    is_space = (data == 0x20) | (data - 0x09 <= 0x0D - 0x09)
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[1:-1] = is_space[1:] > is_space[:-1]
    # The run may have started with non-ASCII whitespace, encoded as C2 xx or E1-E3 xx xx.
    is_boundary[2:-1] &= data[:-2] != 0xC2
    is_boundary[3:-1] &= data[:-3] - 0xE1 > 0xE3 - 0xE1
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = to_binary_array(data, boundaries).dictionary_encode()
    distinct = encoded.dictionary.cast(pa.string()).to_numpy(zero_copy_only=False)
    return Chunks(
        distinct, encoded.indices.to_numpy(), boundaries.searchsorted(offsets)
    )
