import random
from collections import Counter

import corpus_pipeline
from cabstand.llm.chunks import get_tokenizer_path
from cabstand.llm.queries import TRAINING_VOCABULARY
from cabstand.llm.token_ids import Vocabulary
from tests.comparing import rows
from tests.llm.corpus import Doc, make_docs_df, edge_case_docs, random_text, split_words
from tests.llm.test_decontamination import make_benchmark_df
from tests.llm.test_training_order import read_stored_documents

RNG = random.Random(1)
BENCHMARK_ITEM = random_text(RNG, 30)


def run_pipeline(spark, folder, docs: list[Doc]) -> list[tuple]:
    make_docs_df(spark, docs).write.parquet(f"{folder}/documents.parquet")
    make_benchmark_df(spark, [(1, BENCHMARK_ITEM)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return rows(corpus_pipeline.run(spark, str(folder), f"{folder}/set"))


def test_output_shards_reflect_all_pipeline_stages(spark, tmp_path):
    clean_docs = [Doc(n, random_text(RNG, 1500)) for n in range(60)]
    low_quality_doc = Doc(100, random_text(RNG, 200).replace(" ", " | "))
    duplicates = [Doc(101, clean_docs[0].text), Doc(102, clean_docs[1].text + " more")]
    contaminated_doc = Doc(103, f"{random_text(RNG, 100)} {BENCHMARK_ITEM}")
    index = run_pipeline(
        spark,
        tmp_path,
        [
            *clean_docs,
            low_quality_doc,
            *duplicates,
            contaminated_doc,
            *edge_case_docs(),
        ],
    )

    decode = Vocabulary.read(get_tokenizer_path(TRAINING_VOCABULARY)).encoding().decode
    stored_counts = Counter(
        (n, decode(ids)) for n, ids in read_stored_documents(f"{tmp_path}/set", index)
    )
    first_ids = {
        doc.text: doc.doc_id for doc in reversed(clean_docs + edge_case_docs())
    }
    expected = {
        (n, text) for text, n in first_ids.items() if len(split_words(text)) >= 50
    }
    assert set(stored_counts) == expected and set(stored_counts.values()) == {1, 2}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []) == []
