"""Mix sources to target weights by pivotal dependent rounding, using only built-in Spark functions.

A source sampled at a rate of 1.4 emits each document once, and a second time with probability 0.4.
Independent Bernoulli sampling would meet the target only in expectation. Instead, documents are
paired and exchange probability mass, measured in words, until one reaches probability 0 or 1. The
undecided document moves on through a reduction tree until one per source remains. Each step
preserves the pair's total mass and both expected values, so the source's total stays on target.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.llm.columns import (
    KEY_COLUMN,
    document_key,
    let,
    hash_uniform,
    sanitize_text,
    split_words,
)
from cabstand.llm.tables import Materializer, skew_safe_left_join, without, workspace
from cabstand.operators.materialize import checkpoint
from cabstand.operators.ordering import with_row_index

# Mass is stored as a fixed-point integer so that transfers introduce no rounding error.
_MASS_PER_WORD = 2**16


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``budget`` times the corpus word count, capped at ``max_copies`` per source.

    Each node of the reduction tree processes about ``fan_in`` documents, regardless of source size.
    """

    budget: float = 1.5
    max_copies: int = 2
    seed: int = 0
    fan_in: int = 64

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_copies < 1 or self.fan_in < 2:
            raise ValueError(
                "a mix needs a budget of 0 or more, one copy, and a fan-in of two"
            )


def _source_join_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in ``pattern`` round-robin to sources sorted by code point, nulls last."""
    sources = docs.select(F.col("source").cast("string")).distinct()
    ranked = with_row_index(
        sources.withColumn("last", F.isnull("source")), ["last", "source"]
    )
    pattern_index = (F.col("row_index") % len(pattern)).cast("int")
    return ranked.select(
        "source", F.lit(list(map(float, pattern)))[pattern_index].alias("weight")
    )


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess from sources that reach their cap."""
    weight = F.col("weight")
    size = F.col("source_size")
    cap = (config.max_copies * size).cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = words_per_weight * weight >= cap
        remaining_budget, uncapped_weight = sources.agg(
            config.budget * F.sum(size) - F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= words_per_weight
        ):
            return sources.withColumn("target", F.least(cap, words_per_weight * weight))
        words_per_weight = remaining_budget / uncapped_weight


def _pivotal_step(state: Column, candidate: Column, seed: Column) -> Column:
    """Transfer mass between the pivot in ``state`` and ``candidate`` until one is decided."""
    pivot = state["holder"]
    gain = F.least(pivot["room"] - pivot["mass"], candidate["mass"])
    loss = F.least(pivot["mass"], candidate["room"] - candidate["mass"])
    pivot_gains = (
        hash_uniform(seed, pivot[KEY_COLUMN], candidate[KEY_COLUMN]) * (gain + loss)
        < loss
    )

    def build_state(decided: Column, undecided: Column) -> Column:
        selected = F.when(
            decided["mass"] > 0, F.array_append(state["won"], decided[KEY_COLUMN])
        )
        return F.struct(
            undecided.alias("holder"), selected.otherwise(state["won"]).alias("won")
        )

    def transfer_mass(delta: Column) -> Column:
        first = pivot.withField("mass", pivot["mass"] + delta)
        second = candidate.withField("mass", candidate["mass"] - delta)
        first_decided = (first["mass"] == 0) | (first["mass"] == first["room"])
        return F.when(first_decided, build_state(first, second)).otherwise(
            build_state(second, first)
        )

    return let(F.when(pivot_gains, gain).otherwise(-loss), transfer_mass)


def _reduce_tree_level(candidates: DataFrame, seed: Column) -> DataFrame:
    """Reduce each tree node to its selected keys (``won``) and remaining pivot (``holder``)."""
    node_docs = F.col("field")
    empty_keys = F.slice(node_docs, 1, 0)[KEY_COLUMN]
    initial_state = F.struct(node_docs[0].alias("holder"), empty_keys.alias("won"))
    final_state = F.aggregate(
        F.slice(node_docs, 2, F.size(node_docs)),
        initial_state,
        lambda state, doc: _pivotal_step(state, doc, seed),
    )
    return (
        candidates.groupBy("origin", "node")
        .agg(F.sort_array(F.collect_list("holder")).alias("field"))
        .select("origin", "node", F.inline(F.array(final_state)))
    )


def _sample_extra_copies(
    units: DataFrame, max_units: int, config: MixConfig, store: Materializer
) -> DataFrame:
    """Return the keys of documents whose fractional copy is rounded up."""
    capacity = F.col("size") * _MASS_PER_WORD
    mass = F.round(F.col("owed") % 1 * capacity).cast("long")
    key_hash = F.xxhash64(F.lit(config.seed), KEY_COLUMN)
    candidates = units.filter(mass > 0).select(
        "origin",
        F.pmod(key_hash, F.ceil(F.col("n_units") / config.fan_in)).alias("node"),
        F.struct(
            key_hash.alias("lot"),
            KEY_COLUMN,
            capacity.alias("room"),
            mass.alias("mass"),
        ).alias("holder"),
    )
    selected_by_level = []
    while config.fan_in ** len(selected_by_level) < max_units:
        level = store(
            _reduce_tree_level(candidates, F.lit([config.seed, len(selected_by_level)]))
        )
        selected_by_level.append(level.select(F.explode("won").alias(KEY_COLUMN)))
        candidates = level.withColumn("node", F.floor(F.col("node") / config.fan_in))
    selected_pivots = (
        candidates.select("holder.*")
        .filter(2 * F.col("mass") >= F.col("room"))
        .select(KEY_COLUMN)
    )
    return reduce(DataFrame.union, selected_by_level, selected_pivots)


def _plan_document_copies(
    docs: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each distinct document's ``n_rows``, base ``copies`` and ``n_extra`` rows to round up.

    Duplicate rows have the same size, so they need no sampling among themselves: their fractions
    sum to whole copies plus one remainder, and only that remainder enters the reduction tree.
    """
    size = F.size(split_words(sanitize_text())).cast("long").alias("size")
    doc_sizes = docs.select(
        document_key(docs, "source").alias(KEY_COLUMN), _source_join_key(), size
    )
    with workspace(docs.sparkSession) as store:
        units = store(
            doc_sizes.groupBy(KEY_COLUMN, "origin", "size").agg(
                F.count("*").alias("n_rows")
            )
        )
        units = units.withColumn("words", F.col("size") * F.col("n_rows"))
        sources = store(
            units.groupBy("origin")
            .agg(F.sum("words").alias("source_size"), F.count("*").alias("n_units"))
            .join(
                weights.groupBy(_source_join_key()).agg(
                    F.sum("weight").alias("weight")
                ),
                "origin",
                "left",
            )
            .withColumn("weight", F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(0.0)))
        )
        rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
        targets = _with_targets(sources, config).withColumn("rate", rate)
        expected_extra = F.col("rate") % 1 * F.col("n_rows")
        units = skew_safe_left_join(units, targets, "origin", "n_units").withColumn(
            "owed", expected_extra
        )
        extra_keys = _sample_extra_copies(
            units, sources.agg(F.max("n_units")).first()[0] or 0, config, store
        )
        copies = F.floor("rate").alias("copies")
        n_extra = (F.floor("owed") + F.coalesce("extra", F.lit(0))).alias("n_extra")
        return checkpoint(
            units.join(
                extra_keys.withColumn("extra", F.lit(1)), KEY_COLUMN, "left"
            ).select(
                KEY_COLUMN,
                "origin.*",
                "n_rows",
                "size",
                "source_size",
                "target",
                copies,
                n_extra,
            )
        )


def _with_duplicate_rows(
    planned_rows: DataFrame, rows: DataFrame, duplicate_plan: DataFrame
) -> DataFrame:
    """Append the ``rows`` that match ``duplicate_plan`` and compute every row's final ``copies``.

    When indexed in key order, a document's rows cover each remainder modulo ``n_rows`` once.
    This selects exactly ``n_extra`` of them without moving them all to a single task.
    """
    if not duplicate_plan.isEmpty():
        row_hash = F.xxhash64(F.struct(*rows.columns).cast("string"))
        duplicates = skew_safe_left_join(
            rows, duplicate_plan, KEY_COLUMN, "n_rows"
        ).filter("n_rows IS NOT NULL")
        indexed = with_row_index(
            duplicates.withColumn("variant", row_hash), [KEY_COLUMN, "variant"]
        )
        extra_copy = (F.col("row_index") % F.col("n_rows") < F.col("n_extra")).cast(
            "long"
        )
        planned_rows = planned_rows.union(
            indexed.withColumn("n_extra", extra_copy).select(planned_rows.columns)
        )
    return planned_rows.withColumn("copies", F.col("copies") + F.col("n_extra"))


def plan_mix(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute the number of copies of each row in the mix, given a ``weight`` per ``source``.

    Returns one row per input row: ``doc_id``, its ``size`` in words, ``source_size``, the source's
    ``target``, the words ``taken``, ``source`` and ``copies``. Each source's last undecided document
    is rounded to the nearest whole copy, so the source ends within half a document of its target.
    The result is deterministic for given rows and seed, regardless of row order or partitioning.

    Null and empty texts have size zero, and long texts are not truncated. A null source forms its
    own group, and sources without a positive weight get no copies. Null ids pass through. Duplicate
    rows are counted and rounded individually, so their ``copies`` may differ by one. Empty input
    returns no rows, and other columns are ignored.
    """
    plan = _plan_document_copies(docs, weights, config)
    keys = docs.select(document_key(docs, "source").alias(KEY_COLUMN))
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return _with_duplicate_rows(
        plan.filter("n_rows = 1"), keys, plan.filter("n_rows > 1")
    ).select(
        "key.doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate each row of ``docs`` according to :func:`plan_mix`, preserving all columns."""
    plan = _plan_document_copies(docs, weights, config).select(
        KEY_COLUMN, "n_rows", "copies", "n_extra"
    )
    rows = docs.select(
        document_key(docs, "source").alias(KEY_COLUMN), F.struct(docs["*"]).alias("row")
    )
    duplicate_plan = plan.filter("n_rows > 1")
    unique_rows = without(rows, rows[KEY_COLUMN], duplicate_plan).join(plan, KEY_COLUMN)
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return (
        _with_duplicate_rows(unique_rows, rows, duplicate_plan)
        .select("row", exploded_copies)
        .select("row.*")
    )
