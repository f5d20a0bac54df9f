"""Score text toxicity using fuzzy lexicon matches weighted by their context.

A text's evidence is the sum of its weighted matches. A logistic model maps evidence and length to a score,
because a few borderline words are a stronger signal in a short text than in a long one.
"""

import math
import re
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    exp,
    greatest,
    length,
    lit,
    log,
    when,
)

from tunemart.llm.arrays import blocks
from tunemart.llm.examples import sample_labelled_documents
from tunemart.llm.expressions import null_to_empty
from tunemart.llm.term_matcher import LOOKALIKE_DIGITS, LOOKALIKE_LETTERS, TermMatcher
from tunemart.llm.toxic_lexicon import Lexicon, learn_lexicon
from tunemart.storage.scratch import materialize, release

WINDOW_CHARS = 80
# Weight multipliers for a term that is quoted, in reported speech, negated, or addressed to the reader.
QUOTED = 0.2
REPORTED = 0.4
NEGATED = 0.4
ADDRESSED = 2.0

_OPEN_QUOTE = re.compile(r"""(?<!\w)["“„«‘'](?:(?<=«) )?(?:\w[^"“”„«»]*)?\Z""")
_CLOSE_QUOTE = re.compile(r"""[^"“”„«»]*?(?:(?<!\s)["”“’']|»)(?!\w)""")
_REPORTING = re.compile(
    r"\b(?:call(?:ed|s)|quote[ds]|said|says|wrote|(?:insult|slur|term|word)s?)\W+(?:\w+\W+){0,3}\Z"
)
_NEGATION = re.compile(r"(?:\bnot|\bnever|n['’]t)\s+(?:\w+\s+){0,2}\Z")
_SECOND_PERSON = re.compile(r"\b(?:you|your|yourself)\W+(?:\w+\W+){0,3}\Z")
_LOOKALIKE_TRANSLATION = str.maketrans(LOOKALIKE_DIGITS, LOOKALIKE_LETTERS)
_FINDINGS_TYPE = pa.struct(
    [("evidence", pa.float64()), ("words", pa.list_(pa.string()))]
)
_PRIOR_STRENGTH = 0.1
_FITTING_STEPS = 2000


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, the base rate for texts without evidence, and logistic coefficients (intercept, log evidence, log length)."""

    lexicon: Lexicon
    base_rate: float = 0.0
    curve: tuple[float, ...] = (0.5, 2.0, 0.0)


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Fit a model to at most ``max_examples`` of the ``labels`` (``doc_id``, ``label``), where 1 is toxic."""
    sample = materialize(sample_labelled_documents(documents, labels, max_examples))
    lexicon = learn_lexicon(sample)
    evidence = _findings_column(lexicon)["evidence"]
    examples = sample.select(
        "label", when(evidence > 0, array(*_feature_columns(evidence))).alias("inputs")
    ).collect()
    release(sample)

    unmatched = [row.label for row in examples if not row.inputs]
    matched = np.array(
        sorted([row.label, *row.inputs] for row in examples if row.inputs)
    ).reshape(-1, 4)
    return ToxicityModel(
        lexicon,
        sum(unmatched) / (len(unmatched) + 1),
        _fit_logistic_regression(matched[:, 1:], matched[:, 0]),
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1 and the matched ``abusive_words``, based only on each row's ``text``.

    Texts are not truncated and no shuffle is needed. Texts without a match, including null and empty ones, get the base rate.
    """
    findings = _findings_column(model.lexicon)
    logit = sum(
        weight * feature
        for weight, feature in zip(
            model.curve, _feature_columns(findings["evidence"]), strict=True
        )
    )
    score = when(findings["evidence"] > 0, 1 / (1 + exp(-logit))).otherwise(0.0)
    return documents.withColumns(
        {
            "score": greatest(score, lit(model.base_rate)),
            "abusive_words": findings["words"],
        }
    )


def context_weight(before: str, after: str) -> float:
    """Return a term's weight given the lower-case text before and after it on the same line, or 1 if no cue applies."""
    quoted = before.startswith(">") or (
        _OPEN_QUOTE.search(before) and _CLOSE_QUOTE.match(after)
    )
    cues = (
        (quoted, QUOTED),
        (_REPORTING.search(before), REPORTED),
        (_NEGATION.search(before), NEGATED),
    )
    if discounts := [weight for cue, weight in cues if cue]:
        return math.prod(discounts)
    return ADDRESSED if _SECOND_PERSON.search(before) else 1.0


def _findings_column(lexicon: Lexicon) -> Column:
    @arrow_udf("evidence double, words array<string>")
    def detect_abuse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = TermMatcher(sorted({match.term for match in lexicon.severity}))
        for texts in batches:
            findings = [
                row
                for block in blocks(texts)
                for row in _compute_evidence(texts[block].to_pylist(), matcher, lexicon)
            ]
            yield pa.array(findings, _FINDINGS_TYPE)

    return detect_abuse(null_to_empty("text"))


def _compute_evidence(
    texts: Sequence[str], matcher: TermMatcher, lexicon: Lexicon
) -> list[dict]:
    """Return each text's evidence and matched words, counting each distinct word once at its highest weight."""
    lowered = [text.lower() for text in texts]
    joined = "\n".join(lowered)
    end_offsets = list(accumulate(len(text) + 1 for text in lowered))
    weights_by_text: list[dict[str, float]] = [{} for _ in texts]
    for start, end, match in matcher.find(joined):
        word = joined[start:end]
        severity = lexicon.severity.get(match)
        if (
            not severity
            or word.isdigit()
            or word.translate(_LOOKALIKE_TRANSLATION) in lexicon.harmless
        ):
            continue
        before = joined[max(start - WINDOW_CHARS, 0) : start].rpartition("\n")[2]
        after = joined[end : end + WINDOW_CHARS].partition("\n")[0]
        weights = weights_by_text[bisect_right(end_offsets, start)]
        weights[word] = max(
            weights.get(word, 0.0),
            -math.log1p(-severity) * context_weight(before, after),
        )
    return [
        {"evidence": sum(weights.values(), 0.0), "words": sorted(weights)}
        for weights in weights_by_text
    ]


def _feature_columns(evidence: Column) -> list[Column]:
    return [lit(1.0), log(evidence), log(length("text") / 1000)]


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[float, ...]:
    """Fit a logistic regression with L2 regularization towards the default coefficients.

    Steps use an upper bound on the Hessian, so they cannot overshoot.
    """
    weights = prior = np.array(ToxicityModel.curve)
    inv_hessian_bound = np.linalg.inv(
        features.T @ features / 4 + _PRIOR_STRENGTH * np.eye(len(prior))
    )
    for _ in range(_FITTING_STEPS):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        weights = weights + inv_hessian_bound @ (
            features.T @ (labels - probabilities) - _PRIOR_STRENGTH * (weights - prior)
        )
    return tuple(weights.tolist())
