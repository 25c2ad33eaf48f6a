import random
import zlib
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tiktoken import Encoding

from cabstand.llm.chunks import get_tokenizer_path
from cabstand.llm.feistel import FeistelPermutation
from cabstand.llm.shard_files import Manifest, read_sequences, write_shards
from cabstand.llm.token_ids import Vocabulary
from cabstand.llm.training_order import ShardLayout, write_training_set
from cabstand.session import overriding
from tests.comparing import assert_rows, rows
from tests.llm.corpus import Doc, make_docs_df, edge_case_docs, random_text
from tests.llm.test_token_counts import EDGE_CASE_FRAGMENTS

LAYOUT = ShardLayout(sequence_length=64, shard_sequences=1500, key=7)

# The published pre-tokenization regex for byte-level BPE vocabularies.
PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 17, 1000, 4096, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, key=-3)
    values = np.arange(size)
    assert sorted(permutation.forward(values)) == values.tolist()
    assert permutation.backward(permutation.forward(values)).tolist() == values.tolist()


def test_permutation_decorrelates_adjacent_values_and_depends_on_key():
    values = np.arange(20_000)
    first, second = (FeistelPermutation(10**12, key).forward(values) for key in (0, 1))
    for x, y in ((values, first), (first[1:], first[:-1]), (first, second)):
        assert abs(np.corrcoef(x, y)[0, 1]) < 0.03
    with pytest.raises(ValueError):
        FeistelPermutation(5, 0).forward([5])


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.read(get_tokenizer_path("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def docs() -> list[Doc]:
    rng = random.Random(1)
    texts = [random_text(rng, rng.randint(1, 90)) for _ in range(60)]
    texts += ["".join(rng.choices(EDGE_CASE_FRAGMENTS, k=60)) for _ in range(200)]
    texts += [
        "\n" * count + suffix
        for count in range(2046, 2052)
        for suffix in ("", "a", " a")
    ]
    return [*map(Doc, range(len(texts)), texts), *edge_case_docs()]


@pytest.fixture(scope="module")
def written(spark, docs, vocabulary, tmp_path_factory) -> tuple[str, list[tuple]]:
    folder = str(tmp_path_factory.mktemp("shards") / "set 1")
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        index_df = write_training_set(
            make_docs_df(spark, docs), folder, vocabulary, LAYOUT
        )
    return folder, sorted(rows(index_df))


def read_stored_documents(folder: str, index: list[tuple]) -> list[tuple]:
    """Return each document's ID and tokens, recovered by inverting the permutation."""
    manifest = Manifest.read(folder)
    slots = FeistelPermutation(manifest.n_sequences, manifest.key).forward(
        np.arange(manifest.n_sequences)
    )
    tokens = np.array(list(read_sequences(folder)))[slots].ravel()
    assert (tokens[manifest.n_tokens - 1 :] == manifest.end_id).all()
    doc_id_by_offset = {
        sequence * manifest.sequence_length + start: doc_id
        for _, sequence, *_, doc_ids, starts in index
        for doc_id, start in zip(doc_ids, starts)
    }
    ends = np.flatnonzero(tokens[: manifest.n_tokens] == manifest.end_id)
    return [
        (doc_id_by_offset[start], tokens[start:end].tolist())
        for start, end in zip([0, *ends + 1], ends)
    ]


def test_stored_tokens_match_tiktoken_for_every_document(written, docs, vocabulary):
    reference = Encoding(
        "usual",
        pat_str=PRETOKENIZE_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    encode = reference.encode_ordinary
    assert_rows(
        read_stored_documents(*written),
        [(doc.doc_id, encode(doc.text or "")) for doc in docs],
    )


def test_long_whitespace_run_does_not_overflow_regex_engine(vocabulary):
    encoding = vocabulary.encoding()
    text = " " * 1_500_000 + "a"
    assert encoding.decode(encoding.encode_ordinary(text)) == text


def test_index_addresses_every_slot_at_fixed_stride(written):
    folder, index = written
    shards = [path.read_bytes() for path in sorted(Path(folder).glob("*.bin"))]
    assert len(shards) > 2 and {len(shard) for shard in shards[:-1]} == {1500 * 128}
    assert [row[0] for row in index] == list(range(sum(map(len, shards)) // 128))
    assert sum(row[4] for row in index) == Manifest.read(folder).n_tokens
    for _, _, shard, offset, _, crc32, *_ in index:
        assert zlib.crc32(shards[shard][offset : offset + 128]) == crc32


def test_reading_resumes_at_any_slot(written):
    folder, index = written
    for slot in (1, 1499, 1500, len(index) - 1, len(index), len(index) + 1):
        checksums = [zlib.crc32(sequence) for sequence in read_sequences(folder, slot)]
        assert checksums == [row[5] for row in index[slot:]]


def test_output_is_independent_of_row_order_partitioning_and_waves(
    spark, docs, vocabulary, written, tmp_path
):
    reversed_df = make_docs_df(spark, docs[::-1], partitions=1)
    single_wave_layout = replace(LAYOUT, waves=1)
    assert (
        sorted(
            rows(
                write_training_set(
                    reversed_df, str(tmp_path), vocabulary, single_wave_layout
                )
            )
        )
        == written[1]
    )


def test_failed_task_leaves_no_shard_and_retries_are_idempotent(tmp_path):
    manifest = Manifest(
        3, sequence_length=1, shard_sequences=3, key=0, dtype="<u2", end_id=9
    )
    common_columns = {"shard": [0], "position": [0], "doc_id": [1], "ids": [b"ab"]}
    batches = [
        pa.record_batch(common_columns | {"slot": [n], "sequence": [n]})
        for n in range(3)
    ]
    aborted_writer = write_shards(batches, str(tmp_path), manifest)
    next(aborted_writer)
    aborted_writer.close()
    assert not list(tmp_path.glob("*.bin"))
    for _ in range(2):
        list(write_shards(batches, str(tmp_path), manifest))
        assert [shard.read_bytes() for shard in tmp_path.glob("*.bin")] == [b"ababab"]


def test_large_vocabulary_uses_four_bytes_per_token(spark, tmp_path):
    vocabulary = Vocabulary({bytes([byte]): 70_000 + byte for byte in range(256)})
    write_training_set(
        make_docs_df(spark, [Doc(1, "ab")]), str(tmp_path), vocabulary, ShardLayout(3)
    )
    assert [ids.tolist() for ids in read_sequences(str(tmp_path))] == [
        [70_097, 70_098, 70_256]
    ]


def test_empty_input_writes_empty_dataset_that_cannot_be_overwritten(
    spark, vocabulary, tmp_path
):
    assert (
        rows(write_training_set(make_docs_df(spark, []), str(tmp_path), vocabulary))
        == []
    )
    assert list(read_sequences(str(tmp_path))) == []
    with pytest.raises(FileExistsError):
        write_training_set(make_docs_df(spark, []), str(tmp_path), vocabulary)
