import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from cabstand.llm.chunks import get_tokenizer_path
from cabstand.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_strings,
)
from tests.comparing import assert_rows, physical_plan, rows
from tests.llm.corpus import Doc, make_docs_df, edge_case_docs

# Special tokens, contractions, combining marks, case-mapping edge cases and whitespace variants.
EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "<|startoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    "12",
    "the\u0301",
]
EDGE_CASE_FRAGMENTS += [
    *"\u0301İΣß😀中.  \n\r\t\x0b\x1c\x00\x85\u00a0\u1680\u2003\u2028\u3000\u200b"
]
edge_case_texts = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3), max_size=25
).map("".join)


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer(request) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(request.param))


@pytest.fixture(scope="module")
def counter(tokenizer) -> TokenCounter:
    return TokenCounter(tokenizer, find_single_token_strings(tokenizer))


@settings(deadline=None, database=None, max_examples=300)
@given(texts=st.lists(edge_case_texts, min_size=1, max_size=4))
def test_counts_match_reference_tokenizer(tokenizer, counter, texts):
    expected = [len(tokenizer.encode(text, add_special_tokens=False)) for text in texts]
    assert counter.count(pa.array(texts)).sum(axis=1).tolist() == expected


def test_vocab_entry_unreachable_by_merges_is_not_a_single_token():
    vocab = ["a", "b", "c", "bc", "ab", "abc"]
    merges = [("b", "c"), ("a", "b"), ("ab", "c")]
    tokenizer = Tokenizer(
        models.BPE({token: i for i, token in enumerate(vocab)}, merges)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    single_tokens = find_single_token_strings(tokenizer)
    assert single_tokens == set(vocab) - {"abc"}
    assert TokenCounter(tokenizer, single_tokens).count(
        pa.array(["ab bc abc a"])
    ).tolist() == [[3, 2]]


def test_counts_edge_case_docs_without_truncation_or_shuffle(spark):
    path = get_tokenizer_path("word_bpe_49k.json")
    reference = Tokenizer.from_file(path)
    docs = [*edge_case_docs(), Doc(1, "The house<|endoftext|>")]
    counts_df = count_tokens(make_docs_df(spark, docs), path)
    texts = [(doc.doc_id, doc.text or "") for doc in docs]
    expected = [
        (doc_id, len(text.encode()), len(reference.encode(text)))
        for doc_id, text in texts
    ]
    assert_rows(counts_df.drop("n_whole_tokens"), expected)
    assert "Exchange" not in physical_plan(counts_df)
    assert rows(count_tokens(make_docs_df(spark, []), path)) == []


def test_rejects_tokenizer_with_tokens_spanning_whitespace(spark, tmp_path):
    tokenizer = Tokenizer(models.BPE({"e": 0, " ": 1, "e ": 2}, [("e", " ")]))
    tokenizer.pre_tokenizer = pre_tokenizers.Punctuation()
    tokenizer.save(str(tmp_path / "spanning.json"))
    with pytest.raises(ValueError, match="white space"):
        count_tokens(make_docs_df(spark, []), str(tmp_path / "spanning.json"))
