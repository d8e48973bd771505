"""Compression-based toxicity classifier: dictionary training, calibration and document scoring.

A toxic document is mostly ordinary text, so a dictionary trained on whole toxic documents barely differs from an
ordinary one. The toxic dictionary is therefore trained only on windows strongly overrepresented in toxic documents.

Calibration has two steps, both using out-of-fold compression outcomes for every labelled text. The first bins windows
by compression gain and estimates a log-likelihood ratio per bin. The second fits a logistic regression that maps a
text's total log-likelihood ratio, and that of its highest-scoring span, to the probability that the text is toxic.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.llm.frames import (
    ColumnBatch,
    annotate,
    flat_map_chunks,
    materialise,
    sanitised_text,
)
from tillstream.llm.ragged import Ragged, prefix_sums
from tillstream.llm.toxicity.dictionaries import (
    NUM_GAIN_LEVELS,
    NUM_OUTCOMES,
    DictionaryPair,
    TextWindows,
    train_dictionary,
)
from tillstream.llm.words import build_shingle_sets
from tillstream.operators.joins import join_null_safe, broadcast_if_small, semi_join

# Inflected forms are pooled by their first four to six letters. The lengths include the window's leading space.
_STEM_LENGTHS = (5, 6, 7)
_DEDUP_SHINGLE_WORDS = 8
# Additive smoothing: the pseudocount added to both classes in each gain bin.
_PRIOR_WINDOWS = 2
_L2_PENALTY = 0.1


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Abuse is mostly single words, and in longer windows chance matches mask their small compression gain. A window is
    toxic if it or its stem is at least ``min_lift`` times as frequent in toxic texts, with a log-likelihood ratio of at
    least ``min_evidence`` against chance. Each dictionary is trained on the ``dictionary_windows`` most frequent
    windows of its class.
    """

    window_words: int = 1
    min_lift: float = 20.0
    min_evidence: float = 8.0
    dictionary_windows: int = 5000
    dictionary_bytes: int = 16_384
    folds: int = 5


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: dictionaries, per-outcome log-likelihood ratios (``evidence``) and logistic ``weights``."""

    dictionaries: DictionaryPair
    evidence: np.ndarray
    weights: np.ndarray


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the documents whose ``toxic`` value in ``labels`` is 1 or 0.

    Null ids, null labels and texts without words are ignored. An id with conflicting labels is treated as toxic. Exact
    duplicates and most near-duplicates count once. If there are no toxic examples, all scores are near 0.
    """
    examples = _build_training_examples(docs, labels, training.folds)
    *fold_pairs, dictionaries = _train_fold_dictionaries(examples, training)
    log_ratios = _fit_outcome_log_ratios(examples, fold_pairs)
    return ToxicityModel(
        dictionaries,
        log_ratios,
        _fit_logistic_weights(examples, fold_pairs, log_ratios),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add ``score``, the probability that the document is toxic, and ``predicted``, 1 if ``score >= threshold``.

    Null and empty texts score 0. The score depends only on the text. All rows and columns are preserved, except that
    existing ``score`` and ``predicted`` columns are overwritten.
    """

    def score_batch(texts: pa.Array) -> ColumnBatch:
        outcomes = model.dictionaries.outcomes(texts)
        return {
            "score": _sigmoid(_build_features(outcomes, model.evidence) @ model.weights)
            * (outcomes.sizes() > 0)
        }

    return annotate(docs, score_batch, "score double").withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, num_folds: int
) -> DataFrame:
    """Return ``text``, ``label`` and ``fold``, keeping one text per MinHash and label to drop near-duplicates."""

    def compute_minhash(texts: pa.Array) -> ColumnBatch:
        shingles = build_shingle_sets(texts, _DEDUP_SHINGLE_WORDS)
        return {
            "family": pa.array(
                np.append(shingles.values, 0)[shingles.offsets[:-1]],
                mask=shingles.sizes() == 0,
            )
        }

    labels = labels.select("doc_id", F.col("toxic").cast("int")).where(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    labels = materialise(labels.groupBy("doc_id").agg(F.max("toxic").alias("label")))
    texts = docs.select("doc_id", sanitised_text().alias("text"))
    labelled = join_null_safe(
        texts, broadcast_if_small(labels, labels.count()), "doc_id", "inner"
    )
    clusters = (
        annotate(labelled, compute_minhash, "family long")
        .dropna(subset="family")
        .groupBy("family", "label")
    )
    examples = clusters.agg(F.min("text").alias("text")).withColumn(
        "fold", F.pmod("family", F.lit(num_folds)).cast("int")
    )
    return materialise(examples.drop("family").sortWithinPartitions("fold"))


def _train_fold_dictionaries(
    examples: DataFrame, training: TrainingConfig
) -> list[DictionaryPair]:
    """Train one dictionary pair per held-out fold, followed by a final pair trained on all folds."""
    chunk_counts = flat_map_chunks(
        examples,
        partial(_count_windows, training),
        "window string, label int, fold int, texts long",
    )
    label = F.col("label")
    variants = range(training.folds + 1)

    def count_excluding_fold(fold: int, indicator: Column) -> Column:
        return F.sum(
            F.when(F.col("fold") != fold, F.col("texts") * indicator).otherwise(0)
        )

    indicators = {"toxic": label, "other": 1 - label}
    sums = [
        F.array(*[count_excluding_fold(fold, indicator) for fold in variants]).alias(
            name
        )
        for name, indicator in indicators.items()
    ]
    counts = materialise(chunk_counts.groupBy("window").agg(*sums))

    common = _explode_variants(counts).where(
        (F.col("variant") == training.folds) & (F.col("other") > F.col("toxic"))
    )
    common = (
        common.select("window", "other")
        .orderBy(F.desc("other"), "window")
        .limit(training.dictionary_windows)
    )
    ordinary_dictionary = train_dictionary(common.collect(), training.dictionary_bytes)

    rank = F.row_number().over(
        Window.partitionBy("variant").orderBy(F.desc("toxic"), "window")
    )
    ranked = _select_toxic_windows(counts, training).withColumn("place", rank)
    ranked = sorted(
        ranked.where(F.col("place") <= training.dictionary_windows).collect(),
        key=lambda row: row.place,
    )
    toxic_windows = (
        [(row.window, row.toxic) for row in ranked if row.variant == variant]
        for variant in variants
    )
    return [
        DictionaryPair(
            train_dictionary(windows, training.dictionary_bytes),
            ordinary_dictionary,
            training.window_words,
        )
        for windows in toxic_windows
    ]


def _explode_variants(counts: DataFrame) -> DataFrame:
    """Explode the ``toxic`` and ``other`` count arrays into one row per ``variant``."""
    exploded = counts.select(
        "*", F.posexplode(F.arrays_zip("toxic", "other")).alias("variant", "both")
    )
    return exploded.select(*counts.drop("toxic", "other").columns, "variant", "both.*")


def _select_toxic_windows(counts: DataFrame, training: TrainingConfig) -> DataFrame:
    """Select the windows that are overrepresented in toxic texts, either directly or through a shared stem."""
    toxic, other = F.col("toxic"), F.col("other")
    variants = range(training.folds + 1)
    sums = [
        F.array(*[F.sum(F.col(name)[variant]) for variant in variants]).alias(name)
        for name in ("toxic", "other")
    ]
    total_toxic, total_other = (
        1 + (count[-1] or 0) for count in counts.agg(*sums).first()
    )
    prior = total_toxic / (total_toxic + total_other)

    def llr_term(count: Column, expected_share: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / ((toxic + other) * expected_share))
        ).otherwise(0)

    def has_lift(lift: float) -> Column:
        return toxic * (1 - prior) >= lift * other * prior

    stems = F.array_distinct(
        F.array(
            "window", *[F.substring("window", 1, length) for length in _STEM_LENGTHS]
        )
    )
    by_stem = counts.withColumn("stem", F.explode(stems))
    is_significant = has_lift(training.min_lift) & (
        llr_term(toxic, prior) + llr_term(other, 1 - prior) >= training.min_evidence
    )
    toxic_stems = materialise(
        _explode_variants(by_stem.groupBy("stem").agg(*sums)).where(is_significant)
    )
    candidates = _explode_variants(by_stem.where(toxic[training.folds] > 0)).where(
        (toxic > 0) & has_lift(training.min_lift / 4)
    )
    return (
        semi_join(candidates, toxic_stems, ["variant", "stem"]).drop("stem").distinct()
    )


def _count_windows(training: TrainingConfig, chunk: pa.RecordBatch) -> ColumnBatch:
    """Compute the document frequency of each window in a chunk, by label and fold."""
    windows = TextWindows.of(chunk["text"], training.window_words)
    window_ids = windows.numbers.distinct()
    shape = (max(len(windows.distinct), 1), 2, training.folds)
    cells = (
        window_ids.values,
        *(window_ids.spread(chunk[name].to_numpy()) for name in ("label", "fold")),
    )
    cells, doc_counts = np.unique(
        np.ravel_multi_index(cells, shape), return_counts=True
    )
    window, label, fold = np.unravel_index(cells, shape)
    return {
        "window": pa.array(windows.distinct, pa.string()).take(window),
        "label": label,
        "fold": fold,
        "texts": doc_counts,
    }


def _compute_out_of_fold_outcomes(
    fold_pairs: Sequence[DictionaryPair], chunk: pa.RecordBatch
) -> tuple[Ragged, np.ndarray]:
    """Return a chunk's outcomes and labels, compressing each text with the pair trained without its fold."""
    folds = [
        chunk.filter(chunk["fold"].to_numpy() == fold)
        for fold in range(len(fold_pairs))
    ]
    outcomes = pa.concat_arrays(
        [
            pair.outcomes(batch["text"]).to_arrow()
            for pair, batch in zip(fold_pairs, folds)
        ]
    )
    return Ragged.from_arrow(outcomes), np.concatenate(
        [batch["label"].to_numpy() for batch in folds]
    )


def _fit_outcome_log_ratios(
    examples: DataFrame, fold_pairs: Sequence[DictionaryPair]
) -> np.ndarray:
    def count_outcomes(chunk: pa.RecordBatch) -> ColumnBatch:
        outcomes, labels = _compute_out_of_fold_outcomes(fold_pairs, chunk)
        cell, num_windows = np.unique(
            outcomes.spread(labels) * NUM_OUTCOMES + outcomes.values, return_counts=True
        )
        return {"cell": cell, "windows": num_windows}

    counts = np.zeros((2, NUM_OUTCOMES))
    for cell, num_windows in (
        flat_map_chunks(examples, count_outcomes, "cell long, windows long")
        .groupBy("cell")
        .sum("windows")
        .collect()
    ):
        counts.flat[cell] = num_windows
    priors = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    # At zero gain the compressed length is irrelevant, so both isotonic fits start from the same pooled counts.
    counts[:, ::NUM_GAIN_LEVELS] = counts[:, ::NUM_GAIN_LEVELS].sum(
        axis=1, keepdims=True
    )
    return np.concatenate(
        [
            _fit_isotonic_log_ratios(*by_gain)
            for by_gain in np.split(
                counts / priors, NUM_OUTCOMES // NUM_GAIN_LEVELS, axis=1
            )
        ]
    )


def _fit_isotonic_log_ratios(
    ordinary_counts: np.ndarray, toxic_counts: np.ndarray
) -> np.ndarray:
    """Fit toxic-to-ordinary log ratios that are non-decreasing in gain, by pooling adjacent violators."""
    blocks = []
    for block in np.column_stack(
        [ordinary_counts, toxic_counts, np.ones(len(toxic_counts))]
    ):
        while blocks and block[1] * blocks[-1][0] <= blocks[-1][1] * block[0]:
            block = block + blocks.pop()
        blocks.append(block)
    ordinary_counts, toxic_counts, widths = np.transpose(blocks)
    log_ratios = np.log(toxic_counts + _PRIOR_WINDOWS) - np.log(
        ordinary_counts + _PRIOR_WINDOWS
    )
    return np.repeat(np.maximum.accumulate(log_ratios), widths.astype(int))


def _fit_logistic_weights(
    examples: DataFrame, fold_pairs: Sequence[DictionaryPair], log_ratios: np.ndarray
) -> np.ndarray:
    """Bin the log-scaled features in Spark, then fit a logistic regression to the bin counts with Newton's method."""

    def bin_features(chunk: pa.RecordBatch) -> ColumnBatch:
        outcomes, labels = _compute_out_of_fold_outcomes(fold_pairs, chunk)
        total, max_span, _ = _build_features(outcomes, log_ratios).round(1).T
        return {"whole": total, "worst": max_span, "label": labels}

    histogram = (
        flat_map_chunks(examples, bin_features, "whole double, worst double, label int")
        .groupBy("whole", "worst", "label")
        .count()
    )
    # Add a few non-toxic pseudo-examples with zero features so the fit works even without labelled data.
    total, max_span, labels, counts = np.array(
        [(0, 0, 0, 3), *sorted(histogram.collect())], float
    ).T
    features = np.column_stack([total, max_span, np.ones(len(total))])
    weights = np.zeros(3)
    for _ in range(50):
        predicted = _sigmoid(features @ weights)
        hessian = (
            features.T * counts * predicted * (1 - predicted)
        ) @ features + _L2_PENALTY * np.eye(3)
        weights += np.linalg.solve(
            hessian,
            features.T @ (counts * (labels - predicted)) - _L2_PENALTY * weights,
        )
    return weights


def _build_features(outcomes: Ragged, log_ratios: np.ndarray) -> np.ndarray:
    """Return each text's total and maximum subarray sum of log ratios, both arcsinh-scaled, and an intercept term."""
    features = np.ones((len(outcomes), 3))
    for i in range(len(outcomes)):
        cumulative = prefix_sums(log_ratios[outcomes[i]], np.float64)
        features[i, :2] = np.arcsinh(
            [cumulative[-1], np.max(cumulative - np.minimum.accumulate(cumulative))]
        )
    return features


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
