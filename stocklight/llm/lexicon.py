"""Estimate token log-odds of toxic versus clean text from labelled documents.

A token is a case-insensitive run of letters and digits. Its terms are the token itself and its four- and six-character
prefixes, so that inflected forms share counts. A token's score is that of its most toxic term.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, lit, log, when

from stocklight.llm.arrays import (
    WIDE_SLICE_BYTES,
    to_binary_array,
    iter_row_slices,
    flatten_bytes,
    offsets_to_row_indices,
)
from stocklight.llm.segments import Segment, find_maximal_segments
from stocklight.llm.words import (
    TokenizedTexts,
    distinct_per_row,
    hash_strings,
    split_words,
)
from stocklight.storage import MaterializedFrame

NUM_FOLDS = 5
STEM_LENGTHS = (4, 6)
MAX_TERMS = 200_000

# A term gets its own score only if its log-odds reach this threshold and pass a G-test at the 0.001 significance level.
MIN_LOG_ODDS = 2.0
_MIN_G_STATISTIC = 10.83
_MIN_TOXIC_COUNT = 2
_MAX_BACKGROUND = -0.001
_COUNT_COLUMNS = [
    f"{label}_{fold}" for fold in range(NUM_FOLDS) for label in ("clean", "toxic")
]
_TOKEN_BYTES = np.array(
    [
        b if b > 127 else ord(chr(b).lower() if chr(b).isalnum() else " ")
        for b in range(256)
    ],
    "u1",
)


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of toxic ``terms`` and their ``log_odds``. All other terms share the ``background`` score."""

    terms: np.ndarray
    log_odds: np.ndarray
    background: float

    def segments(self, tokens: TokenizedTexts) -> list[list[Segment]]:
        """Return all maximal-scoring token segments in each text."""
        scores = np.zeros(len(tokens.vocabulary))
        terms = np.append(self.terms, 0)
        log_odds = np.append(self.log_odds, 0)
        for hashes, token_to_term in _hash_terms(tokens.vocabulary):
            positions = np.searchsorted(self.terms, hashes)
            scores = np.maximum(
                scores,
                np.where(terms[positions] == hashes, log_odds[positions], 0)[
                    token_to_term
                ],
            )
        hits = np.flatnonzero((scores > 0)[tokens.codes])
        hit_offsets = np.searchsorted(hits, tokens.offsets)
        positions, hit_scores = (
            hits - tokens.offsets[offsets_to_row_indices(hit_offsets)]
        ).tolist(), scores[tokens.codes[hits]].tolist()
        return [
            find_maximal_segments(
                positions[start:end], hit_scores[start:end], self.background
            )
            for start, end in zip(hit_offsets, hit_offsets[1:])
        ]


def replace_separators(texts: pa.Array) -> pa.Array:
    """Replace each non-token character with one space, preserving token positions, and lowercase ASCII letters."""
    data, offsets = flatten_bytes(
        pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    )
    return to_binary_array(_TOKEN_BYTES[data], offsets).view(pa.string())


def fit_lexicons(
    examples_df: DataFrame, prior_count: float = 1.0, max_terms: int = MAX_TERMS
) -> list[Lexicon]:
    """Fit one lexicon per held-out ``fold`` of ``examples_df`` (``text``, ``label``), followed by one on all folds.

    A token is counted once per text. The Dirichlet priors add ``prior_count`` to every term, split between the two
    classes in proportion to their sizes, so that an unseen term has log-odds of zero. The model is limited to the
    ``max_terms`` terms that are most frequent in toxic text.
    """
    partial_counts_df = examples_df.mapInArrow(
        _count_terms, ", ".join(f"{name} bigint" for name in ["term", *_COUNT_COLUMNS])
    )
    aggregated_df = partial_counts_df.groupBy("term").agg(
        *[F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    )
    holdout_folds = [*range(NUM_FOLDS), None]
    is_total = col("term").isNull()
    with MaterializedFrame(
        aggregated_df.filter(
            is_total
            | (_sum_fold_counts(aggregated_df, "toxic", None) >= _MIN_TOXIC_COUNT)
        )
    ) as materialized:
        counts_df = materialized.frame
        totals = counts_df.filter(is_total).first() or Row(
            **dict.fromkeys(_COUNT_COLUMNS, 0)
        )
        scores = array(
            *[_log_odds(counts_df, totals, fold, prior_count) for fold in holdout_folds]
        )
        scored_df = (
            counts_df.filter(~is_total)
            .withColumn("scores", scores)
            .filter(array_max("scores") > 0)
        )
        top_terms = (
            scored_df.orderBy(-_sum_fold_counts(counts_df, "toxic", None), "term")
            .limit(max_terms)
            .toArrow()
            .sort_by("term")
        )
    columns = {name: top_terms[name].to_numpy() for name in ["term", *_COUNT_COLUMNS]}
    log_odds = (
        pc.list_flatten(top_terms["scores"]).to_numpy().reshape(-1, len(holdout_folds))
    )

    def build_lexicon(fold: int | None, scores: np.ndarray) -> Lexicon:
        def background_probability(label: str) -> float:
            return 1 - _sum_fold_counts(columns, label, fold)[scores > 0].sum() / (
                _sum_fold_counts(totals, label, fold) + prior_count
            )

        background = min(
            math.log(background_probability("toxic") / background_probability("clean")),
            _MAX_BACKGROUND,
        )
        return Lexicon(columns["term"][scores > 0], scores[scores > 0], background)

    return [
        build_lexicon(fold, scores) for fold, scores in zip(holdout_folds, log_odds.T)
    ]


def _log_odds(
    counts_df: DataFrame, totals: Row, holdout_fold: int | None, prior_count: float
) -> Column:
    """Return each term's posterior log-odds, or 0 for background terms."""
    toxic_total, clean_total = (
        _sum_fold_counts(totals, label, holdout_fold) for label in ("toxic", "clean")
    )
    if not toxic_total or not clean_total:
        return lit(0.0)
    toxic_fraction = toxic_total / (toxic_total + clean_total)
    toxic_count, clean_count = (
        _sum_fold_counts(counts_df, label, holdout_fold) for label in ("toxic", "clean")
    )
    log_odds = log(toxic_count / toxic_fraction + prior_count) - log(
        clean_count / (1 - toxic_fraction) + prior_count
    )
    g_statistic = 2 * sum(
        when(
            observed > 0,
            observed * log(observed / (class_fraction * (toxic_count + clean_count))),
        ).otherwise(0)
        for observed, class_fraction in (
            (toxic_count, toxic_fraction),
            (clean_count, 1 - toxic_fraction),
        )
    )
    return when(
        (log_odds >= MIN_LOG_ODDS)
        & (g_statistic >= _MIN_G_STATISTIC)
        & (toxic_count >= _MIN_TOXIC_COUNT),
        log_odds,
    ).otherwise(0.0)


def _sum_fold_counts(
    counts: DataFrame | Row | dict, label: str, holdout_fold: int | None
) -> Column | int | np.ndarray:
    return sum(
        counts[f"{label}_{fold}"] for fold in range(NUM_FOLDS) if fold != holdout_fold
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial counts by term, fold and label for each chunk of texts. Rows with a null term hold the totals."""
    for batch in batches:
        for row_slice in iter_row_slices(
            flatten_bytes(batch["text"])[1], WIDE_SLICE_BYTES
        ):
            chunk = batch[row_slice]
            tokens = split_words(replace_separators(chunk["text"]))
            codes, offsets = distinct_per_row(tokens.codes, tokens.offsets)
            column_indices = (
                2 * chunk["fold"].to_numpy() + chunk["label"].to_numpy()
            ).astype(np.int64)[offsets_to_row_indices(offsets)]
            for hashes, token_to_term in _hash_terms(tokens.vocabulary):
                shape = len(_COUNT_COLUMNS), len(hashes)
                counts = np.bincount(
                    column_indices * len(hashes) + token_to_term[codes],
                    minlength=math.prod(shape),
                )
                counts = counts.reshape(shape)
                yield pa.record_batch([hashes, *counts], ["term", *_COUNT_COLUMNS])
                yield pa.record_batch(
                    [pa.nulls(1, pa.int64()), *counts.sum(axis=1, keepdims=True)],
                    ["term", *_COUNT_COLUMNS],
                )


def _hash_terms(tokens: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the distinct term hashes and each token's index into them, for full tokens and each prefix length."""
    normalized = pc.replace_substring(pc.utf8_lower(tokens), "ß", "ss")
    for term_type, terms in enumerate(
        [normalized, *(pc.utf8_slice_codeunits(normalized, 0, n) for n in STEM_LENGTHS)]
    ):
        encoded = terms.dictionary_encode()
        yield hash_strings(encoded.dictionary).view(
            np.int64
        ) ^ term_type, encoded.indices.to_numpy()
