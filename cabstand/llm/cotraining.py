"""Semi-supervised document quality classification using co-training.

One classifier uses content features and the other uses page metadata. In each round, both score
all unlabelled documents and pass a sample of their high-confidence predictions to the other as
pseudo-labels. Both are calibrated and then blended on a holdout set of ground-truth labels, so an
uninformative view makes no confident predictions, produces no pseudo-labels and gets no weight.
"""

import json
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.llm.arrays import Batches
from cabstand.llm.columns import KEY_COLUMN, KEY_FIELD, hash_uniform
from cabstand.llm.logistic import LogisticModel, fit_calibration, fit_logistic
from cabstand.llm.tables import Materializer, workspace
from cabstand.llm.views import VIEWS, extract_features, view_matrix
from cabstand.operators.materialize import checkpoint
from cabstand.sources import filesystem

_RIDGE_PENALTIES = {"content": 0.03, "metadata": 1.0}
_HOLDOUT_STRIDE = 4


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. They bound the training set size, as fitting runs on the driver.

    The training set is a random sample of at most ``max_labelled`` labelled documents, plus about
    ``per_round`` pseudo-labels per view in each of the ``rounds``. Pseudo-labels are sampled from
    all unlabelled documents whose calibrated class probability is at least ``confidence``.
    """

    metadata_columns: tuple[str, ...] = ("source", "lang")
    max_labelled: int = 20_000
    rounds: int = 3
    per_round: int = 1_000
    confidence: float = 0.95
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Calibrated per-view models and their ``blend``. ``taught`` counts pseudo-labels by source view."""

    metadata_columns: tuple[str, ...]
    views: dict[str, LogisticModel]
    blend: LogisticModel
    taught: dict[str, int]

    def save(self, spark: SparkSession, path: str) -> None:
        filesystem.create_file(
            spark, path, json.dumps(vars(self), default=np.ndarray.tolist)
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        saved = json.loads(filesystem.read_file(spark, path))

        def deserialize(weights: list[float], bias: float) -> LogisticModel:
            return LogisticModel(np.array(weights), bias)

        views = {view: deserialize(*params) for view, params in saved["views"].items()}
        blend = deserialize(*saved["blend"])
        return cls(tuple(saved["metadata_columns"]), views, blend, saved["taught"])


def _select_holdout(labels: np.ndarray) -> np.ndarray:
    """Return a stratified holdout mask.

    Selection starts at the second document of each class, so both splits contain both classes.
    """
    rank = np.where(labels, np.cumsum(labels), np.cumsum(~labels))
    return rank % _HOLDOUT_STRIDE == 2


def _build_training_set(
    view: str, tables: list[pa.Table]
) -> tuple[np.ndarray, np.ndarray]:
    features = [view_matrix(view, table[view].combine_chunks()) for table in tables]
    return np.vstack(features), np.concatenate(
        [table["label"].to_numpy() for table in tables]
    )


def _fit_views(
    labelled: pa.Table,
    pseudo_labelled: list[pa.Table],
    settings: CoTrainingConfig,
    previous: QualityModel | None,
) -> QualityModel:
    """Fit each view on true labels and the other view's pseudo-labels, then calibrate on the holdout.

    A view keeps its ``previous`` model if retraining increases its holdout loss.
    """
    is_holdout = _select_holdout(labelled["label"].to_numpy())
    views, log_odds, pseudo_label_counts = {}, [], {}
    for view, teacher in zip(VIEWS, reversed(VIEWS)):
        teacher_tables = [
            table.filter(table["teacher"].to_numpy() == teacher)
            for table in pseudo_labelled
        ]
        raw_model = fit_logistic(
            *_build_training_set(view, [labelled.filter(~is_holdout), *teacher_tables]),
            _RIDGE_PENALTIES[view],
        )
        x_holdout, y_holdout = _build_training_set(view, [labelled.filter(is_holdout)])
        (slope,), intercept = fit_calibration(
            raw_model.log_odds(x_holdout)[:, None], y_holdout
        )
        views[view] = LogisticModel(
            slope * raw_model.weights, float(slope * raw_model.bias + intercept)
        )
        if previous and previous.views[view].loss(x_holdout, y_holdout) < views[
            view
        ].loss(x_holdout, y_holdout):
            views[view] = previous.views[view]
        log_odds.append(views[view].log_odds(x_holdout))
        pseudo_label_counts[teacher] = sum(map(len, teacher_tables))
    blend = fit_calibration(np.column_stack(log_odds), y_holdout)
    return QualityModel(settings.metadata_columns, views, blend, pseudo_label_counts)


def _log_odds_batches(batches: Batches, views: dict[str, LogisticModel]) -> Batches:
    for batch in batches:
        log_odds = {
            view: views[view].log_odds(view_matrix(view, batch[view])) for view in VIEWS
        }
        yield pa.record_batch(
            {KEY_COLUMN: batch[KEY_COLUMN], "n_words": batch["n_words"], **log_odds}
        )


def _predict_log_odds(features: DataFrame, model: QualityModel) -> DataFrame:
    return features.mapInArrow(
        partial(_log_odds_batches, views=model.views),
        f"{KEY_FIELD}, n_words long, content double, metadata double",
    )


def _select_pseudo_labels(
    features: DataFrame, model: QualityModel, confidence: float
) -> DataFrame:
    """Return each view's confident predictions, unless the other view confidently disagrees."""
    min_log_odds = math.log(confidence / (1 - confidence))
    content, metadata = map(F.col, VIEWS)
    views_disagree = (content * metadata < 0) & (
        F.least(F.abs(content), F.abs(metadata)) >= min_log_odds
    )
    return (
        _predict_log_odds(features, model)
        .filter(~views_disagree)
        .unpivot(KEY_COLUMN, list(VIEWS), "teacher", "odds")
        .filter(F.abs("odds") >= min_log_odds)
        .select(KEY_COLUMN, "teacher", (F.col("odds") > 0).alias("label"))
    )


def _sample_pseudo_labels(
    candidates: DataFrame, quotas: dict[bool, float], seed: list[int]
) -> DataFrame:
    """Sample roughly each class's quota per view, capped at twice the combined quota."""
    fraction = F.lit(0.0)
    for teacher, label, count in (
        candidates.groupBy("teacher", "label").count().collect()
    ):
        in_stratum = (F.col("teacher") == teacher) & (F.col("label") == label)
        fraction = F.when(in_stratum, quotas[label] / count).otherwise(fraction)
    sample_key = hash_uniform(F.lit(seed), F.col("teacher"), F.col(KEY_COLUMN))
    max_rows = math.ceil(2 * len(VIEWS) * sum(quotas.values()))
    return candidates.filter(sample_key < fraction).orderBy(sample_key).limit(max_rows)


def _train(
    features: DataFrame,
    labels: DataFrame,
    settings: CoTrainingConfig,
    store: Materializer,
) -> QualityModel:
    votes = labels.groupBy("doc_id").agg(
        F.avg(F.col("quality").cast("double")).alias("vote")
    )
    majority_labels = votes.filter("vote != 0.5").select(
        "doc_id", (F.col("vote") > 0.5).alias("label")
    )
    non_empty = features.filter("n_words > 0")
    true_labels = store(
        non_empty.select(KEY_COLUMN).join(
            majority_labels, F.col("key.doc_id") == majority_labels["doc_id"]
        )
    )

    def collect_with_features(sample: DataFrame) -> pa.Table:
        grouped = non_empty.join(F.broadcast(sample), KEY_COLUMN).groupBy(
            *sample.columns
        )
        deduplicated = grouped.agg(*(F.min(view).alias(view) for view in VIEWS))
        return (
            deduplicated.withColumn("lot", F.xxhash64(*sample.columns))
            .toArrow()
            .sort_by("lot")
        )

    sample_key = F.xxhash64(F.lit(settings.seed), KEY_COLUMN)
    labelled = collect_with_features(
        true_labels.distinct().orderBy(sample_key).limit(settings.max_labelled)
    )
    # Per-round quotas preserve the class balance of the true labels and never exceed their counts.
    scale = min(1.0, settings.per_round / max(len(labelled), 1))
    n_positive = int(labelled["label"].to_numpy().sum())
    quotas = {True: scale * n_positive, False: scale * (len(labelled) - n_positive)}

    pseudo_labelled = []
    used_keys = true_labels.select(KEY_COLUMN)
    model = _fit_views(labelled, pseudo_labelled, settings, None)
    for round_index in range(settings.rounds):
        candidates = store(
            _select_pseudo_labels(non_empty, model, settings.confidence).join(
                used_keys, KEY_COLUMN, "left_anti"
            )
        )
        sampled = store(
            _sample_pseudo_labels(candidates, quotas, [settings.seed, round_index])
        )
        if sampled.isEmpty():
            break
        pseudo_labelled.append(collect_with_features(sampled))
        used_keys = used_keys.union(sampled.select(KEY_COLUMN))
        model = _fit_views(labelled, pseudo_labelled, settings, model)
    return model


def _predict_scores(features: DataFrame, model: QualityModel) -> DataFrame:
    weighted = (
        float(weight) * F.col(view) for view, weight in zip(VIEWS, model.blend.weights)
    )
    log_odds = {f"{view}_score": F.col(view) for view in VIEWS}
    blended = sum(weighted, model.blend.bias)
    log_odds["score"] = F.when(F.col("n_words") > 0, blended).otherwise(-math.inf)
    probabilities = (
        (1 / (1 + F.exp(-value))).alias(name) for name, value in log_odds.items()
    )
    scored = _predict_log_odds(features, model).select("key.doc_id", *probabilities)
    return scored.withColumn("kept", F.col("score") >= 0.5)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Score new documents with a model from :func:`cotrain`. Requires no shuffle."""
    return _predict_scores(extract_features(docs, model.metadata_columns), model)


def cotrain(
    docs: DataFrame, labels: DataFrame, settings: CoTrainingConfig = CoTrainingConfig()
) -> tuple[QualityModel, DataFrame]:
    """Train on ``labels`` (``doc_id``, ``quality`` 0 or 1) and score every row of ``docs``.

    The scores contain ``doc_id``, the per-view probabilities of good quality ``content_score`` and
    ``metadata_score``, the blended ``score``, and ``kept`` (``score >= 0.5``). Texts are read once,
    without truncation. Results do not depend on row order or partitioning.

    Texts that are null or have no words score zero and are excluded from training. Null metadata is
    treated as a distinct value. Labels with a null id or quality are ignored; duplicate labels are
    resolved by majority vote, and ties are dropped. With no labels, all texts with words score 0.5;
    with a single class, scores are biased towards it. Null ids pass through. Duplicate rows count
    once in training and get identical scores. Empty input returns no rows, and other columns are
    ignored.
    """
    with workspace(docs.sparkSession) as store:
        features = store(extract_features(docs, settings.metadata_columns))
        model = _train(features, labels, settings, store)
        return model, checkpoint(_predict_scores(features, model))
