"""A toxicity classifier trained with positive-unlabelled (PU) learning, which needs no labelled negatives.

Unlabelled data contains a known fraction of toxic text, the class *prior*. The risk on negatives is therefore the risk
on unlabelled data minus the prior times the risk on positives. This estimate goes negative when the model overfits, so
it is clamped at zero (Kiryo et al., NeurIPS 2017). The model is linear in a text's *terms*: its distinct words and
their prefixes. Features are not normalised by length, so a few insults still count in a book-length document. Long
texts only get a small length correction for terms that occur by chance.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfcast.functions.arrays import array_sum
from shelfcast.functions.names import alias_expressions
from shelfcast.llm.frames import (
    select_with_passthrough,
    extend,
    restore_passthrough_columns,
    add_pushdown_barrier,
)
from shelfcast.llm.text import let_sql, literal, extract_all_sql
from shelfcast.sources.scratch import materialize_to_parquet

STEM_LENGTHS = range(4, 9)
# The length correction is proportional to log(1 + distinct words / TYPICAL_WORD_COUNT).
TYPICAL_WORD_COUNT = 300
# A trailing space distinguishes a whole word from the prefix of a longer one.
_WORDS_SQL = f"""transform(array_distinct({extract_all_sql("lower(coalesce(text, ''))", r"[a-z\p{L}\p{M}\p{N}]{1,64}")}),
    word -> concat(word, ' '))"""
_STEM_EXPRS = (
    f"transform(filter(words, word -> length(word) > {n}), word -> left(word, {n}))"
    for n in STEM_LENGTHS
)
_TERMS_SQL = f"concat(words, {', '.join(_STEM_EXPRS)})"
_LENGTH_FEATURE_SQL = f"log1p(size(words) / {TYPICAL_WORD_COUNT})"


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training hyperparameters. Training holds at most the sample size times ``max_terms`` values in memory."""

    # Maximum number of distinct texts in each seeded training sample.
    max_positives: int = 5_000
    max_unlabelled: int = 20_000
    # Select the terms most associated with toxic texts, among those found in at least ``min_positives`` of them.
    max_terms: int = 1_000
    min_positives: int = 2
    steps: int = 400
    rate: float = 0.1
    # L1 regularisation strength, as a fraction of the risk of one false negative.
    penalty: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model with term weights, a length correction (``allowance``) and a bias (the log odds of empty text)."""

    weights: dict[str, float]
    allowance: float
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a document-level ``score`` from 0 to 1, and ``predicted``: 1 if the score is at least 0.5, else 0.

        Only the ``text`` column is read. Null or empty text is scored on the bias alone. Duplicate rows get identical
        scores, and empty input produces empty output.
        """
        weights = (
            f"from_json({literal(json.dumps(self.weights))}, 'map<string, double>')"
        )
        weight_sum = array_sum(
            f"sort_array({_matching_terms_sql(list(self.weights))})", f"{weights}[x]"
        )
        log_odds = let_sql(
            "words",
            _WORDS_SQL,
            f"{self.bias}D + {weight_sum} - {self.allowance}D * {_LENGTH_FEATURE_SQL}",
        )
        scored_df = add_pushdown_barrier(
            select_with_passthrough(docs, score=f"1 / (1 + exp(-{log_odds}))"), "score"
        )
        return restore_passthrough_columns(
            extend(scored_df, predicted="cast(score >= 0.5 AS int)"),
            docs,
            "score",
            "predicted",
        )


def fit_toxicity(
    positive_df: DataFrame,
    unlabelled_df: DataFrame,
    prior: float,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit a model on the ``text`` of toxic documents and of an unlabelled corpus whose toxic fraction is ``prior``.

    Texts are deduplicated, and nulls are treated as empty. The same texts and seed produce the same model regardless
    of row order, with ties between terms broken lexicographically. If either input is empty, the model has no term
    weights and classifies everything as non-toxic.
    """
    if not 0 < prior < 1:
        raise ValueError("the prior must be between 0 and 1")
    positive_sample_df = extend(
        _sample_distinct_texts(positive_df, config.max_positives, config.seed),
        positive="true",
    )
    unlabelled_sample_df = extend(
        _sample_distinct_texts(unlabelled_df, config.max_unlabelled, config.seed + 1),
        positive="false",
    )
    train_df = materialize_to_parquet(
        positive_sample_df.unionByName(unlabelled_sample_df)
    )
    label_counts = dict(train_df.groupBy("positive").count().collect())
    if len(label_counts) < 2:
        return ToxicityModel({}, 0.0, math.log(prior))

    terms = _select_toxic_terms(
        train_df, label_counts[True], label_counts[False], prior, config
    )
    term_to_index = f"from_json({literal(json.dumps({term: i for i, term in enumerate(terms)}))}, 'map<string, int>')"
    term_indices = (
        f"transform({_matching_terms_sql(terms)}, term -> {term_to_index}[term])"
    )
    features_df = extend(train_df, words=_WORDS_SQL).select(
        "positive",
        "draw",
        *alias_expressions(terms=term_indices, length=_LENGTH_FEATURE_SQL),
    )
    table = features_df.toArrow().sort_by(
        [("positive", "ascending"), ("draw", "ascending")]
    )
    *weights, length_correction, bias = minimise_risk(
        table, len(terms), prior, config
    ).tolist()
    return ToxicityModel(
        {term: weight for term, weight in zip(terms, weights, strict=True) if weight},
        length_correction,
        bias,
    )


def minimise_risk(
    examples: pa.Table, n_terms: int, prior: float, config: ToxicityTrainingConfig
) -> np.ndarray:
    """Minimise the non-negative PU risk under sigmoid loss and return the term weights, length correction and bias.

    ``examples`` holds the ``positive`` label, the term indices in ``terms``, and the ``length`` feature. Uses the Adam
    optimiser, with all parameters except the bias constrained to be non-negative.
    """
    terms = examples["terms"].combine_chunks()
    is_positive = examples["positive"].to_numpy()
    lengths = examples["length"].to_numpy()
    row_indices = pc.list_parent_indices(terms).to_numpy()
    term_indices = terms.flatten().to_numpy()
    pos_weights = prior * is_positive / is_positive.sum()
    neg_weights = ~is_positive / (~is_positive).sum() - pos_weights
    l1_penalty = config.penalty * pos_weights.max()
    params, first_moment, second_moment = np.zeros((3, n_terms + 2))
    for step in range(1, config.steps + 1):
        log_odds = (
            np.bincount(row_indices, params[term_indices], len(lengths))
            - params[-2] * lengths
            + params[-1]
        )
        scores = (1 + np.tanh(log_odds / 2)) / 2
        # The risk is pos_weights @ (1 - scores) + max(0, neg_weights @ scores). If the negative-class risk drops
        # below 0, take a gradient ascent step on that term instead.
        score_grads = (
            neg_weights - pos_weights if neg_weights @ scores >= 0 else -neg_weights
        )
        logit_grads = score_grads * scores * (1 - scores)
        gradient = np.append(
            np.bincount(term_indices, logit_grads[row_indices], n_terms) + l1_penalty,
            [-logit_grads @ lengths, logit_grads.sum()],
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient**2 - second_moment)
        params -= (
            config.rate
            * first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-12)
        )
        params[:-1] = np.maximum(params[:-1], 0)
    return params


def _sample_distinct_texts(docs: DataFrame, max_texts: int, seed: int) -> DataFrame:
    """Sample the distinct texts with the smallest seeded hashes. Only hashes are shuffled to find the cutoff."""
    hashed_df = docs.selectExpr(
        "coalesce(text, '') AS text", f"xxhash64({seed}, coalesce(text, '')) AS draw"
    )
    (cutoff,) = (
        hashed_df.select("draw")
        .distinct()
        .sort("draw")
        .limit(max_texts)
        .selectExpr("coalesce(max(draw), 0)")
        .first()
    )
    return hashed_df.filter(f"draw <= {cutoff}L").dropDuplicates(["draw"])


def _select_toxic_terms(
    train_df: DataFrame,
    n_positive: int,
    n_unlabelled: int,
    prior: float,
    config: ToxicityTrainingConfig,
) -> list[str]:
    """Select the terms most significantly overrepresented in toxic texts, among those that at least triple the odds."""
    terms = let_sql("words", _WORDS_SQL, f"array_distinct({_TERMS_SQL})")
    counts = train_df.select(
        "positive", *alias_expressions(term=f"explode({terms})")
    ).groupBy("term")
    counts = counts.agg(
        *alias_expressions(toxic="count_if(positive)", mixed="count_if(NOT positive)")
    )
    frequencies_df = extend(
        counts, p=f"toxic / {n_positive}", u=f"mixed / {n_unlabelled}"
    )
    candidates_df = frequencies_df.filter(
        f"toxic >= {config.min_positives} AND p * {1 + 2 * prior}D >= 3 * u"
    )
    ranked_df = extend(candidates_df, rank="(u - p) / sqrt(toxic + mixed)").sort(
        "rank", "term"
    )
    return [row.term for row in ranked_df.take(config.max_terms)]


def _matching_terms_sql(terms: list[str]) -> str:
    """Return SQL that finds the given terms in ``words``. A prefix filter prunes most words first."""
    prefix_length = STEM_LENGTHS[0]
    term_literals, prefix_literals = (
        ", ".join(sorted({literal(term[:n]) for term in ["", *terms]}))
        for n in (None, prefix_length)
    )
    candidate_words = (
        f"filter(words, word -> left(word, {prefix_length}) IN ({prefix_literals}))"
    )
    return let_sql(
        "words",
        candidate_words,
        f"filter({_TERMS_SQL}, term -> term IN ({term_literals}))",
    )
