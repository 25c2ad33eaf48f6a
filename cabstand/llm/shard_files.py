"""The training set file format, with a shard writer and a reader that does not need Spark.

``shard-N.bin`` contains only little-endian token ids, so slot ``s`` is stored in shard
``s // shard_sequences`` at a multiple of a fixed stride. ``manifest.json`` is written last.
"""

import json
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

from cabstand.llm.arrays import (
    Batches,
    is_run_start,
    get_binary_buffers,
    rebatch_by_group,
)

MANIFEST = "manifest.json"
INDEX_SCHEMA = (
    "slot long, sequence long, shard long, byte_offset long, n_tokens long, crc32 long,"
    " doc_ids array<long>, doc_starts array<long>"
)


def _open(folder: str) -> tuple[FileSystem, str]:
    """Resolve an absolute path or URI with Arrow, mapping Hadoop's ``s3a`` scheme to ``s3``."""
    return FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def _shard_path(root: str, shard: int) -> str:
    return f"{root}/shard-{shard:07d}.bin"


@dataclass(frozen=True)
class Manifest:
    """Training set metadata. ``n_tokens`` includes end-of-document tokens but excludes padding."""

    n_tokens: int
    sequence_length: int
    shard_sequences: int
    key: int
    dtype: str
    end_id: int

    @classmethod
    def read(cls, folder: str) -> "Manifest":
        fs, root = _open(folder)
        with fs.open_input_stream(f"{root}/{MANIFEST}") as stream:
            return cls(**json.loads(stream.read()))

    @property
    def n_sequences(self) -> int:
        return -(-self.n_tokens // self.sequence_length)

    @property
    def n_shards(self) -> int:
        return -(-self.n_sequences // self.shard_sequences)

    @property
    def stride(self) -> int:
        return self.sequence_length * np.dtype(self.dtype).itemsize


def _build_index_batch(
    segments: pa.RecordBatch, data: np.ndarray, manifest: Manifest
) -> pa.RecordBatch:
    starts = np.flatnonzero(is_run_start(segments["slot"].to_numpy()))
    slots, sequences = (
        segments[name].to_numpy()[starts] for name in ("slot", "sequence")
    )
    list_offsets = pa.array(np.append(starts, len(segments)), pa.int32())
    shards, slots_in_shard = np.divmod(slots, manifest.shard_sequences)
    length = manifest.sequence_length
    return pa.record_batch(
        {
            "slot": slots,
            "sequence": sequences,
            "shard": shards,
            "byte_offset": slots_in_shard * manifest.stride,
            "n_tokens": np.minimum(length, manifest.n_tokens - sequences * length),
            "crc32": [
                zlib.crc32(row) for row in data.reshape(len(slots), manifest.stride)
            ],
            "doc_ids": pa.ListArray.from_arrays(list_offsets, segments["doc_id"]),
            "doc_starts": pa.ListArray.from_arrays(list_offsets, segments["position"]),
        }
    )


def _group_by_shard(batches: Batches) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in rebatch_by_group(batches, "slot"):
        shards = batch["shard"].to_numpy()
        for shard in np.unique(shards).tolist():
            yield shard, batch[slice(*shards.searchsorted([shard, shard + 1]))]


def write_shards(batches: Batches, folder: str, manifest: Manifest) -> Batches:
    """Stream the sorted segments of complete shards to files and yield one index row per slot.

    Each shard is written to a temporary file and renamed once complete. Every attempt writes the
    same bytes, so the write is idempotent under task retries and speculative execution.
    """
    fs, root = _open(folder)
    for shard, shard_batches in groupby(
        _group_by_shard(batches), key=lambda item: item[0]
    ):
        temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(temp_path) as stream:
            for _, segments in shard_batches:
                data, _ = get_binary_buffers(segments["ids"])
                stream.write(data)
                yield _build_index_batch(segments, data, manifest)
        fs.move(temp_path, _shard_path(root, shard))


def read_sequences(folder: str, start_slot: int = 0) -> Iterator[np.ndarray]:
    """Yield sequences in training order. Resuming at ``start_slot`` costs a single seek."""
    manifest, (fs, root) = Manifest.read(folder), _open(folder)
    first_shard, slots_to_skip = divmod(start_slot, manifest.shard_sequences)
    for shard in range(first_shard, manifest.n_shards):
        with fs.open_input_file(_shard_path(root, shard)) as stream:
            stream.seek(min(slots_to_skip * manifest.stride, stream.size()))
            while sequence := stream.read(manifest.stride):
                yield np.frombuffer(sequence, manifest.dtype)
        slots_to_skip = 0
