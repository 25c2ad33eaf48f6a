"""Convert raw documents into binary training shards.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER

Each stage's output is materialized as Parquet and read by the next. All but the last stage preserve
their input columns, whatever their names. See each stage's operator for how it handles nulls, empty
and very long texts, ties, duplicate rows and empty tables.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from cabstand.llm.chunks import get_tokenizer_path
from cabstand.llm.decontamination import drop_contaminated
from cabstand.llm.mixing import cyclic_weights, mix_sources
from cabstand.llm.quality_rules import drop_low_quality
from cabstand.llm.queries import SOURCE_WEIGHTS, TRAINING_VOCABULARY
from cabstand.llm.simhash import drop_near_duplicates
from cabstand.llm.tables import workspace
from cabstand.llm.token_ids import Vocabulary
from cabstand.llm.training_order import write_training_set
from cabstand.operators.materialize import new_work_folder
from cabstand.session import build_session
from cabstand.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or outliers for their language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``. Null texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including the null source, to its target weight."""
    return mix_sources(docs, cyclic_weights(docs, SOURCE_WEIGHTS))


def write_shards(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, as token IDs in training order and return the index."""
    vocabulary = Vocabulary.read(get_tokenizer_path(TRAINING_VOCABULARY))
    return write_training_set(
        docs, output or new_work_folder(spark, "training-set"), vocabulary
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
    ("token_id_output", write_shards),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the training set index.

    ``output`` defaults to a new directory under the cluster's shared directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    *transform_stages, (_, write) = STAGES
    with workspace(spark) as materialize:
        for _, stage in transform_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return (
            write(spark, docs, sf_dir, output) if output else write(spark, docs, sf_dir)
        )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the training set")
    arguments = parser.parse_args()
    print(run(build_session(), arguments.data, arguments.output).count(), "sequences")
