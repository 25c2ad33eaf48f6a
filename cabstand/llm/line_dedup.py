"""Remove lines that are exact or near duplicates of an earlier line in the corpus.

Runs an exact set-similarity join over all lines:

1. Count token frequencies across the corpus and sort each line's tokens rarest first.
2. Generate candidate pairs from shared prefix tokens. Length, position and bit-signature filters
   prune nearly all of these pairs, with no false negatives.
3. Verify the remaining pairs by computing Jaccard similarity on the actual words.

Each line is first compared with only its most likely candidates. The few unresolved lines are then
compared with all of theirs, so no match is missed and no duplicate cluster expands into all pairs.
"""

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cabstand.llm import postings
from cabstand.llm.columns import (
    KEY_COLUMN,
    KEY_FIELD,
    document_key,
    select_keyed_texts,
    let,
    lower_ascii,
    split_words,
)
from cabstand.llm.tables import Materializer, workspace
from cabstand.operators.materialize import broadcast_if_small

_WORDS_PER_BUCKET = 100_000
_MIN_BUCKETS = 2048
_POSTING_LIST_KEYS = ["lanes", "token"]
_PACKED_BLOCK_FIELDS = "lanes long, bucket long, parcel binary"


@dataclass(frozen=True)
class LineDedupConfig:
    """Line deduplication settings.

    ``threshold`` is the minimum Jaccard similarity for a match, rounded to three decimals. Posting
    lists are split across tasks into shards of at most about ``max_list`` lines, which does not
    affect the results.
    """

    threshold: float = 0.8
    max_list: int = 2**16

    def __post_init__(self) -> None:
        if not 0.001 <= self.threshold <= 1 or self.max_list < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and max_list positive"
            )


def _line_position() -> Column:
    """Return a sort key that orders lines by document id (nulls last), then line number."""
    return F.struct(
        F.col("key.doc_id").isNull().alias("nameless"), KEY_COLUMN, "line_no"
    ).alias("place")


def _map_with_schema(df: DataFrame, func: Callable, schema_ddl: str) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return df.mapInArrow(partial(func, schema=to_arrow_schema(schema)), schema)


def _partition_by_bucket(blocks: DataFrame) -> DataFrame:
    return blocks.repartition("bucket").sortWithinPartitions("lanes", "bucket")


def _build_index_plan(counts: DataFrame, config: LineDedupConfig) -> postings.IndexPlan:
    """Build the index plan, aggregating token counts into a fixed-size 4 MB frequency table."""
    summed = counts.repartition("bucket").mapInArrow(
        postings.sum_counts, "bucket long, levels binary"
    )
    levels = np.zeros(postings.NUM_SLOTS, np.uint8)
    for bucket, bucket_levels in summed.collect():
        levels.reshape(-1, postings.SLOTS_PER_BUCKET)[bucket] = np.frombuffer(
            bucket_levels, np.uint8
        )
    n_buckets = max(
        _MIN_BUCKETS, postings.word_count_upper_bound(levels) // _WORDS_PER_BUCKET
    )
    broadcast_levels = counts.sparkSession.sparkContext.broadcast(levels)
    threshold = Fraction(round(config.threshold * 1000), 1000)
    return postings.IndexPlan(threshold, broadcast_levels, n_buckets, config.max_list)


def _verify_candidates(
    candidates: DataFrame,
    firsts: DataFrame,
    texts: DataFrame,
    threshold: Fraction,
    store: Materializer,
) -> DataFrame:
    """Return ``bag`` and ``place`` for candidates whose paired line is earlier and meets ``threshold``."""
    candidates = store(candidates.select("bag", "other").distinct())
    if candidates.isEmpty():
        return firsts.select("bag", "place").limit(0)
    candidate_bags = candidates.select(
        F.explode(F.array("bag", "other")).alias("bag")
    ).distinct()
    positions_by_doc = (
        firsts.join(broadcast_if_small(candidate_bags), "bag", "left_semi")
        .groupBy(F.col("place.key").alias(KEY_COLUMN))
        .agg(F.collect_list(F.struct("bag", "place")).alias("wanted"))
    )

    def attach_line_text(lines: Column) -> Column:
        return F.transform(
            "wanted",
            lambda entry: entry.withField("line", lines[entry["place"]["line_no"]]),
        )

    candidate_docs = texts.join(broadcast_if_small(positions_by_doc), KEY_COLUMN)
    lines = store(
        candidate_docs.select(
            F.inline(let(F.split("text", "\n"), attach_line_text))
        ).distinct()
    )
    tokens, other_tokens = (
        F.array_distinct(split_words(lower_ascii(F.col(name))))
        for name in ("line", "rival")
    )

    def is_similar(token_sets: Column) -> Column:
        numerator, denominator = threshold.as_integer_ratio()
        overlap = F.size(F.array_intersect(token_sets[0], token_sets[1])).cast("long")
        return (
            overlap * (numerator + denominator)
            >= (F.size(token_sets[0]) + F.size(token_sets[1])).cast("long") * numerator
        )

    return store(
        candidates.join(lines, "bag")
        .join(lines.toDF("other", "other_place", "rival"), "other")
        .where(
            (F.col("other_place") < F.col("place"))
            & let(F.array(tokens, other_tokens), is_similar)
        )
        .select("bag", "place")
    )


def _generate_probe_candidates(
    probes: DataFrame, backlog: DataFrame, plan: postings.IndexPlan
) -> DataFrame:
    """Reshard the probed posting lists by actual length and replicate each probe to every shard."""
    probe_keys = broadcast_if_small(probes.select(*_POSTING_LIST_KEYS).distinct())
    n_shards = F.ceil(F.count("*") / plan.max_list).alias("parts")
    shard_counts = broadcast_if_small(
        backlog.join(probe_keys, _POSTING_LIST_KEYS, "left_semi")
        .groupBy(*_POSTING_LIST_KEYS)
        .agg(n_shards)
    )
    sharded_postings = backlog.join(shard_counts, _POSTING_LIST_KEYS).withColumn(
        "part", F.pmod("bag", "parts") + 1
    )
    replicated_probes = probes.join(shard_counts, _POSTING_LIST_KEYS).withColumn(
        "part", F.explode(F.sequence(F.lit(1), "parts"))
    )
    combined = replicated_probes.unionByName(
        sharded_postings.withColumn("probe", F.lit(False))
    )
    return _partition_by_bucket(
        combined.withColumn("bucket", F.xxhash64("token", "part"))
    ).mapInArrow(partial(postings.all_candidates, plan=plan), "bag long, other long")


def _find_near_duplicates(
    texts: DataFrame, firsts: DataFrame, plan: postings.IndexPlan, store: Materializer
) -> DataFrame:
    """Return the positions of lines in ``firsts`` that are near duplicates of an earlier line."""
    posting_blocks = texts.mapInArrow(
        partial(postings.prefix_postings, plan=plan), _PACKED_BLOCK_FIELDS
    )
    first_pass = store(
        _map_with_schema(
            _partition_by_bucket(posting_blocks),
            partial(postings.first_candidates, plan=plan),
            f"bag long, other long, probe boolean, token long, {_PACKED_BLOCK_FIELDS}",
        )
    )
    verify = partial(
        _verify_candidates,
        firsts=firsts,
        texts=texts,
        threshold=plan.threshold,
        store=store,
    )
    confirmed = verify(first_pass.where("other IS NOT NULL"))

    backlog = first_pass.where("other IS NULL")
    unresolved = store(backlog.where("probe").join(confirmed, "bag", "left_anti"))
    remaining_candidates = _generate_probe_candidates(unresolved, backlog, plan)
    return confirmed.union(verify(remaining_candidates)).select("place")


def _find_duplicate_lines(
    texts: DataFrame, config: LineDedupConfig, store: Materializer
) -> DataFrame:
    line_fields = f"{KEY_FIELD}, line_no int, bag long, check long, repeat boolean"
    indexed = store(
        _map_with_schema(
            texts, postings.index_lines, f"{line_fields}, {_PACKED_BLOCK_FIELDS}"
        )
    )
    plan = _build_index_plan(
        indexed.where("bag IS NULL").select("bucket", "parcel"), config
    )

    # Deduplicate identical token sets up front; only the first occurrence enters the similarity join.
    sort_order = F.col("key.doc_id").asc_nulls_last(), "key.digest", "line_no"
    is_first = (
        F.rank().over(Window.partitionBy("bag", "check").orderBy(*sort_order)) == 1
    )
    lines = store(
        indexed.where("NOT repeat").select(
            "bag", _line_position(), is_first.alias("is_first")
        )
    )
    return (
        indexed.where("repeat")
        .select(_line_position())
        .union(lines.where("NOT is_first").select("place"))
        .union(_find_near_duplicates(texts, lines.where("is_first"), plan, store))
    )


def deduplicate_lines(
    docs: DataFrame, config: LineDedupConfig = LineDedupConfig()
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text`` and the ``removed_lines`` for each input row.

    Lines are split on ``\\n`` and numbered from 0. Tokens are split on ASCII whitespace, with A to Z
    lowercased. A line is removed if its similarity to any earlier line, removed or not, meets the
    threshold. Lines are ordered by document id, then line number. Texts and lines are compared
    without truncation, and lines with no tokens are always kept.

    Null and empty texts are returned unchanged. Null ids sort last, and ties on id are broken by a
    digest of the text. Duplicate rows count as one document and get identical results. Empty input
    returns no rows, and other columns are ignored.
    """
    with workspace(docs.sparkSession) as store:
        removed = broadcast_if_small(
            _find_duplicate_lines(select_keyed_texts(docs), config, store)
            .groupBy(F.col("place.key").alias(KEY_COLUMN))
            .agg(F.sort_array(F.collect_set("place.line_no")).alias("removed"))
        )

    def join_remaining_lines(lines: Column) -> Column:
        line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "removed"
        )
        return F.array_join(
            F.transform(line_numbers, lambda line_no: lines[line_no]), "\n"
        )

    deduplicated_text = let(F.split("text", "\n"), join_remaining_lines)
    return (
        docs.select(document_key(docs).alias(KEY_COLUMN), F.col("text").cast("string"))
        .join(removed, KEY_COLUMN, "left")
        .select(
            "key.doc_id",
            F.when(F.isnull("removed"), F.col("text"))
            .otherwise(deduplicated_text)
            .alias("text"),
            F.coalesce("removed", F.array()).alias("removed_lines"),
        )
    )
