"""Write a corpus as token ids in training order.

Documents are concatenated into one token stream and split into fixed-length sequences. A seeded
permutation assigns each sequence a slot, and each range of slots becomes one shard. A trainer can
then read shuffled data sequentially, and the only state it needs to resume is the next slot.
"""

import json
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.llm.arrays import (
    Batches,
    to_binary_array,
    expand_ranges,
    split_batches_by_bytes,
    get_binary_buffers,
)
from cabstand.llm.columns import KEY_COLUMN
from cabstand.llm.feistel import FeistelPermutation
from cabstand.llm.shard_files import INDEX_SCHEMA, MANIFEST, Manifest, write_shards
from cabstand.llm.tables import Materializer, workspace, write_table
from cabstand.llm.token_ids import Vocabulary, tokenize
from cabstand.sources import filesystem

# The number of hash buckets (lanes) is fixed at any data size, so partitioning never affects order.
_LANE_GROUPS, _LANES_PER_GROUP = 256, 256


@dataclass(frozen=True)
class ShardLayout:
    """Shard settings. ``key`` seeds the training order and ``waves`` is the number of write passes.

    Each wave rereads the materialized tokens but shuffles only those for its own shards. The number
    of waves does not affect the output.
    """

    sequence_length: int = 2048
    shard_sequences: int = 8192
    key: int = 0
    waves: int = 2

    def __post_init__(self) -> None:
        if min(self.sequence_length, self.shard_sequences, self.waves) < 1:
            raise ValueError("lengths and waves must be positive")


def _assign_stream_offsets(
    tokenized: DataFrame, bytes_per_token: int, seed: int, store: Materializer
) -> tuple[DataFrame, int]:
    """Return the documents with their ``start`` offsets in the stream, and the total token count.

    Documents are ordered by a seeded hash. Duplicate rows are numbered first to distinguish them.
    """

    def exclusive_prefix_sum(*partition_cols: str, order_by: list) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("length").over(window) - F.col("length")

    lane = F.pmod(F.xxhash64(F.lit(seed), KEY_COLUMN), _LANE_GROUPS * _LANES_PER_GROUP)
    bucketed_docs = store(
        tokenized.withColumns(
            {"lane": lane, "length": (F.length("ids") / bytes_per_token).cast("long")}
        )
        .repartition("lane")
        .withColumn(
            "copy",
            F.row_number().over(
                Window.partitionBy("lane", KEY_COLUMN).orderBy("length")
            ),
        )
        .withColumn(
            "start",
            exclusive_prefix_sum(
                "lane",
                order_by=[F.xxhash64("copy", F.lit(seed), KEY_COLUMN), KEY_COLUMN],
            ),
        )
        .select("lane", "start", "length", "key.doc_id", "ids")
    )
    # The lane and group tables have bounded row counts, so they are always safe to broadcast.
    lanes = store(
        bucketed_docs.groupBy("lane")
        .agg(F.sum("length").alias("length"))
        .withColumn("group", F.floor(F.col("lane") / _LANES_PER_GROUP))
        .withColumn("lane_start", exclusive_prefix_sum("group", order_by=["lane"]))
    )
    groups = lanes.groupBy("group").agg(F.sum("length").alias("length"))
    groups = groups.select(
        "group", exclusive_prefix_sum(order_by=["group"]).alias("group_start")
    )
    lane_offsets = lanes.join(F.broadcast(groups), "group").select(
        "lane", "lane_start", "group_start"
    )
    start = F.col("group_start") + F.col("lane_start") + F.col("start")
    stream = bucketed_docs.join(F.broadcast(lane_offsets), "lane").select(
        "doc_id", start.alias("start"), "ids"
    )
    return stream, lanes.agg(F.sum("length")).first()[0] or 0


def _split_at_sequence_boundaries(
    batches: Batches, manifest: Manifest, shards: range
) -> Batches:
    """Split documents at sequence boundaries, assign slots and yield the segments in ``shards``."""
    length = manifest.sequence_length
    permutation = FeistelPermutation(manifest.n_sequences, manifest.key)
    for batch in split_batches_by_bytes(batches, 2**22, "ids"):
        data, offsets = get_binary_buffers(batch["ids"])
        ids = data.view(manifest.dtype)
        starts = batch["start"].to_numpy()
        offsets = offsets // ids.itemsize
        stops = starts + np.diff(offsets)
        for last_row in np.flatnonzero(stops == manifest.n_tokens):
            padding = np.full(-manifest.n_tokens % length, manifest.end_id)
            ids = np.insert(ids, offsets[last_row + 1], padding)
            offsets[last_row + 1 :] += len(padding)

        segment_counts = (stops - 1) // length - starts // length + 1
        rows = np.repeat(np.arange(len(batch)), segment_counts)
        sequences = expand_ranges(starts // length, segment_counts)
        segment_starts = np.maximum(sequences * length, starts[rows])
        slots = permutation.forward(sequences)
        shard_ids = slots // manifest.shard_sequences
        yield pa.record_batch(
            {
                "shard": shard_ids,
                "slot": slots,
                "sequence": sequences,
                "position": segment_starts % length,
                "doc_id": batch["doc_id"].take(rows),
                "ids": to_binary_array(
                    ids,
                    np.append(offsets[rows] + segment_starts - starts[rows], len(ids)),
                ),
            }
        ).filter((shards.start <= shard_ids) & (shard_ids < shards.stop))


def _write_wave(
    stream: DataFrame, shards: range, folder: str, manifest: Manifest
) -> None:
    uri = filesystem.full_uri(stream.sparkSession, folder)
    index = (
        stream.mapInArrow(
            partial(_split_at_sequence_boundaries, manifest=manifest, shards=shards),
            "shard long, slot long, sequence long, position long, doc_id long, ids binary",
        )
        .repartitionById(len(shards), (F.col("shard") - shards.start).cast("int"))
        .sortWithinPartitions("slot", "position")
        .mapInArrow(partial(write_shards, folder=uri, manifest=manifest), INDEX_SCHEMA)
    )
    write_table(index, f"{folder}/index")


def write_training_set(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    layout: ShardLayout = ShardLayout(),
) -> DataFrame:
    """Write shards, an index and a manifest to a new ``folder``, and return the index.

    The index has one row per ``slot``, with its ``sequence`` number in the stream, ``shard``,
    ``byte_offset``, ``n_tokens``, ``crc32``, and its ``doc_ids`` with their ``doc_starts``. Shards
    are written through Arrow filesystems, so ``folder`` must be accessible from every executor. The
    output bytes depend on the rows and the layout, not on input order or partitioning.

    Every document is followed by an end-of-document token, so a null or empty text produces only
    that token. Long texts span as many sequences as needed, and only the stream's last sequence is
    padded with end-of-document tokens. Null ids pass through and all duplicate rows are written.
    Empty input produces a manifest, no shards and an empty index. Other columns are ignored.
    """
    spark = docs.sparkSession
    if filesystem.list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty")
    write_table(spark.createDataFrame([], INDEX_SCHEMA).limit(0), f"{folder}/index")
    with workspace(spark) as store:
        tokenized = tokenize(docs, vocabulary)
        stream, n_tokens = _assign_stream_offsets(
            tokenized, vocabulary.dtype.itemsize, layout.key, store
        )
        sizes = layout.sequence_length, layout.shard_sequences
        manifest = Manifest(
            n_tokens, *sizes, layout.key, vocabulary.dtype.str, vocabulary.end_id
        )
        shards = range(manifest.n_shards)
        shards_per_wave = max(1, -(-manifest.n_shards // layout.waves))
        for first_shard in shards[::shards_per_wave]:
            _write_wave(
                stream,
                shards[first_shard : first_shard + shards_per_wave],
                folder,
                manifest,
            )
    filesystem.create_file(
        spark, f"{folder}/{MANIFEST}", json.dumps(asdict(manifest), indent=2)
    )
    return spark.read.parquet(f"{folder}/index")
