"""Detect toxic passages and documents using maximum-scoring segment search.

In a long clean text, averaging token scores dilutes a single abusive paragraph, while summing them accumulates false
positives. Instead, one linear scan finds all maximal-scoring segments, and each is tested against a null model for clean
text of that length. The total surprisal of the significant segments is then calibrated to a probability.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    avg,
    ceil,
    count,
    lit,
    log1p,
    pmod,
)
from pyspark.sql.pandas.types import from_arrow_type

from stocklight.llm.arrays import SLICE_BYTES, iter_row_slices, flatten_bytes, map_texts
from stocklight.llm.labelled import sample_labelled_texts
from stocklight.llm.lexicon import (
    NUM_FOLDS,
    MIN_LOG_ODDS,
    Lexicon,
    replace_separators,
    fit_lexicons,
)
from stocklight.llm.segments import SegmentNullModel, Segment
from stocklight.llm.words import split_words
from stocklight.storage import MaterializedFrame

THRESHOLD = 0.3
MAX_LABELLED = 50_000
SIGNIFICANCE = 0.05

# Higher scores in clean text are outliers caused by a wrong label or a repeated word. A single one would flatten the
# fitted tail until no passage is significant.
_MAX_NULL_MODEL_SCORE = MIN_LOG_ODDS + 20
_BINS_PER_LOG_UNIT = 8
# The probability reaches 1 this far above the highest evidence in the labelled texts, which is low for small samples.
_CONCLUSIVE_EVIDENCE = 10.0
_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "stop": pa.int64(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)
_ASSESSMENT_TYPE = pa.struct(
    {"score": pa.float64(), "passages": pa.list_(_PASSAGE_TYPE)}
)


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity scorer. ``evidence`` and ``probability`` define a non-decreasing curve from total surprisal to score."""

    lexicon: Lexicon
    chance: SegmentNullModel
    significance: float
    evidence: Sequence[float]
    probability: Sequence[float]

    def assess(self, text: Column | str = "text") -> Column:
        """Return a struct with the text's ``score`` from 0 to 1 and all its significant ``passages``.

        A passage is ``text[start:stop]`` in code points, with its ``log_odds`` and ``p_value``. Texts are never
        truncated. A null or empty text has no passages and gets the model's lowest score.
        """
        return map_texts(
            text, self._assess, from_arrow_type(_ASSESSMENT_TYPE).simpleString()
        )

    def _assess(self, texts: pa.Array) -> pa.Array:
        normalized_texts = replace_separators(texts)
        tokens = split_words(normalized_texts)
        results = []
        for text, num_tokens, segments in zip(
            normalized_texts, tokens.counts.tolist(), self.lexicon.segments(tokens)
        ):
            significant = [
                segment
                for segment in segments
                if self.chance.p_value(segment.score, num_tokens) <= self.significance
            ]
            evidence = _sum_evidence(
                [segment.score for segment in significant],
                num_tokens,
                self.chance,
                self.significance,
            )
            passages = (
                self._passages(text.as_py(), num_tokens, significant)
                if significant
                else []
            )
            results.append(
                (np.interp(evidence, self.evidence, self.probability), passages)
            )
        return pa.array(results, _ASSESSMENT_TYPE)

    def _passages(
        self, normalized_text: str, num_tokens: int, segments: list[Segment]
    ) -> list[tuple]:
        in_token = np.frombuffer(
            f" {normalized_text} ".encode("utf-32-le"), "<u4"
        ) != ord(" ")
        starts, stops = np.flatnonzero(in_token[1:] != in_token[:-1]).reshape(-1, 2).T
        return [
            (
                starts[start],
                stops[stop - 1],
                score,
                self.chance.p_value(score, num_tokens),
            )
            for start, stop, score in segments
        ]


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    max_labelled: int = MAX_LABELLED,
    significance: float = SIGNIFICANCE,
) -> ToxicityModel:
    """Fit a model on at most ``max_labelled`` distinct texts whose ``doc_id`` has a ``label`` of 0 or 1 (toxic).

    The null model and probabilities are calibrated on out-of-fold scores. Duplicate texts and rows count once, rows
    with a null id or label are skipped, and other columns are ignored. Unless both classes are present, no passages are
    detected and every text is scored as the fraction of toxic labels, or 0 if there are no labels.
    """
    examples = sample_labelled_texts(
        documents, labels.select("doc_id", "label"), max_labelled
    )
    examples = examples.withColumn("fold", pmod("digest", NUM_FOLDS))
    *fold_lexicons, lexicon = fit_lexicons(examples)

    def score_out_of_fold(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, fold_lexicon in enumerate(fold_lexicons):
                held_out = batch.filter(batch["fold"].to_numpy() == fold)
                for row_slice in iter_row_slices(
                    flatten_bytes(held_out["text"])[1], SLICE_BYTES
                ):
                    tokens = split_words(
                        replace_separators(held_out["text"][row_slice])
                    )
                    scores = [
                        [segment.score for segment in segments]
                        for segments in fold_lexicon.segments(tokens)
                    ]
                    columns = [
                        held_out["label"][row_slice],
                        tokens.counts,
                        pa.array(scores, pa.list_(pa.float64())),
                    ]
                    yield pa.record_batch(columns, ["label", "tokens", "scores"])

    with MaterializedFrame(
        examples.mapInArrow(
            score_out_of_fold, "label int, tokens bigint, scores array<double>"
        )
    ) as scored:
        inlier_scores = F.filter("scores", lambda score: score <= _MAX_NULL_MODEL_SCORE)
        total_score = aggregate(
            inlier_scores, lit(0.0), lambda total, score: total + score
        )
        clean_totals = scored.frame.where("label = 0").agg(
            F.sum("tokens"), F.sum(F.size(inlier_scores)), F.sum(total_score)
        )
        null_model = SegmentNullModel.fitted(
            *(value or 0 for value in clean_totals.first()), least=MIN_LOG_ODDS
        )
        return ToxicityModel(
            lexicon,
            null_model,
            significance,
            *_calibrate(scored.frame, null_model, significance),
        )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged and without a shuffle."""
    return documents.where(model.assess()["score"] < threshold)


def fit_isotonic_regression(
    positive_counts: Sequence[int], bin_sizes: Sequence[int]
) -> list[float]:
    """Return a non-decreasing positive rate per bin, using the pool adjacent violators algorithm (PAVA)."""
    pools: list[tuple[int, int, int]] = []
    for pool in zip(positive_counts, bin_sizes, [1] * len(bin_sizes)):
        while pools and pools[-1][0] * pool[1] >= pool[0] * pools[-1][1]:
            pool = tuple(map(sum, zip(pools.pop(), pool)))
        pools.append(pool)
    return [
        positives / size for positives, size, num_bins in pools for _ in range(num_bins)
    ]


def _sum_evidence(
    scores: Sequence[float],
    num_tokens: int,
    null_model: SegmentNullModel,
    significance: float,
) -> float:
    return sum(
        max(null_model.surprise(s, num_tokens), 0.0)
        for s in scores
        if null_model.p_value(s, num_tokens) <= significance
    )


def _calibrate(
    scored_df: DataFrame, null_model: SegmentNullModel, significance: float
) -> tuple[list[float], list[float]]:
    """Fit the evidence-to-probability curve. Bins are log-spaced, so at most a few hundred rows are collected."""

    @arrow_udf("double")
    def compute_evidence(scores: pa.Array, token_counts: pa.Array) -> pa.Array:
        examples = zip(scores.to_pylist(), token_counts.to_pylist())
        return pa.array(
            [_sum_evidence(*example, null_model, significance) for example in examples],
            pa.float64(),
        )

    evidence_df = scored_df.withColumn("evidence", compute_evidence("scores", "tokens"))
    bins = evidence_df.groupBy(ceil(_BINS_PER_LOG_UNIT * log1p("evidence")))
    rows = sorted(bins.agg(avg("evidence"), F.sum("label"), count("*")).collect())
    if not rows:
        return [0.0], [0.0]
    _, evidence, toxic_counts, bin_sizes = zip(*rows)
    return [*evidence, evidence[-1] + _CONCLUSIVE_EVIDENCE], [
        *fit_isotonic_regression(toxic_counts, bin_sizes),
        1.0,
    ]
