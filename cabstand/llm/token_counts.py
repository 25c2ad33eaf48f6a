"""Exact token counting, with a fast path that skips BPE merges for single-token pre-tokens.

Vocabulary membership is not sufficient, because some entries are unreachable through merges. Each
entry is therefore encoded once up front, and only those that yield one token use the fast path.
"""

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from cabstand.llm.arrays import Batches, split_batches_by_bytes
from cabstand.llm.chunks import CHUNK_CACHE_SIZE, SLICE_BYTES, split_chunks
from cabstand.llm.columns import sanitize_text

# Covers the cases where some tokenizers let a token span the start of a whitespace run.
_PROBE_TEXT = "One of the  two,\n\nit's 3 45.\r\n\tÉté   !\nend \n "


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that encode to exactly one token as a standalone pre-token."""
    model = tokenizer.model
    if not isinstance(model, BPE) or model.dropout:
        raise ValueError("token counts need a BPE tokenizer without dropout")
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    strings = {entry.removesuffix(model.end_of_word_suffix or "") for entry in vocab}
    return frozenset(string for string in strings if len(model.tokenize(string)) == 1)


class TokenCounter:
    """Token counter that matches ``tokenizer`` but skips BPE merges for ``single_tokens``."""

    def __init__(self, tokenizer: Tokenizer, single_tokens: frozenset[str]) -> None:
        added_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        bpe_tokenize = tokenizer.model.tokenize
        self._tokenizer = tokenizer
        self._whole = single_tokens
        self._find_added = re.compile(
            "|".join(map(re.escape, added_tokens)) or "(?!)"
        ).search
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
        self._merged_length = lru_cache(CHUNK_CACHE_SIZE)(
            lambda pre_token: len(bpe_tokenize(pre_token))
        )
        self._known: dict[str, tuple[int, int]] = {}

    def _count_chunk(self, chunk: str) -> tuple[int, int]:
        normalized = self._normalize(chunk)
        if self._find_added(chunk) or self._find_added(normalized):
            return 0, len(self._tokenizer.encode(chunk, add_special_tokens=False))
        n_fast_path = n_merged = 0
        for pre_token, _ in self._pre_tokenize(normalized):
            if pre_token in self._whole:
                n_fast_path += 1
            else:
                n_merged += self._merged_length(pre_token)
        if len(self._known) < CHUNK_CACHE_SIZE:
            self._known[chunk] = n_fast_path, n_merged
        return n_fast_path, n_merged

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the fast-path and BPE-merged token counts for each text."""
        chunks = split_chunks(texts)
        counts = (
            self._known.get(chunk) or self._count_chunk(chunk)
            for chunk in chunks.distinct
        )
        prefix_sums = np.zeros((len(chunks.numbers) + 1, 2), np.int64)
        np.cumsum(
            np.fromiter(counts, (np.int64, 2)).take(chunks.numbers, 0),
            0,
            out=prefix_sums[1:],
        )
        return np.diff(prefix_sums[chunks.bounds], axis=0)


def _load_tokenizer(path: str) -> tuple[str, frozenset[str]]:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    single_tokens = find_single_token_strings(tokenizer)
    expected = len(tokenizer.encode(_PROBE_TEXT, add_special_tokens=False))
    if (
        tokenizer.pre_tokenizer is None
        or TokenCounter(tokenizer, single_tokens).count(pa.array([_PROBE_TEXT])).sum()
        != expected
    ):
        raise ValueError(f"the tokens of {path} do not end where white space begins")
    return tokenizer.to_str(), single_tokens


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_whole_tokens`` for each input row.

    ``n_whole_tokens`` is the number of tokens counted by the fast path. ``tokenizer_path`` is a BPE
    file in the ``tokenizers`` library's format and is read only on the driver. No BOS or EOS token
    is added, special tokens in a text are counted as that library counts them, and texts are never
    truncated. Null text is treated as empty. Null ids and duplicate rows pass through, empty input
    produces empty output, and other columns are ignored. No shuffle is required.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        _load_tokenizer(tokenizer_path)
    )

    def count_batch_tokens(batches: Batches) -> Batches:
        tokenizer_json, single_tokens = tokenizer_broadcast.value
        counter = TokenCounter(Tokenizer.from_str(tokenizer_json), single_tokens)
        for batch in split_batches_by_bytes(batches, SLICE_BYTES):
            n_fast_path, n_merged = counter.count(batch["text"]).T
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                    "n_tokens": n_fast_path + n_merged,
                    "n_whole_tokens": n_fast_path,
                }
            )

    return docs.select(F.col("doc_id").cast("long"), sanitize_text()).mapInArrow(
        count_batch_tokens,
        "doc_id long, n_bytes long, n_tokens long, n_whole_tokens long",
    )
