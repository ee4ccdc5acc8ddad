"""Expressions for smoothing, losses, entropy and likelihoods."""

from __future__ import annotations

import math
from collections.abc import Iterable

from funnelcast.functions.sql import double, quote_identifier
from funnelcast.schema import DECISION_THRESHOLD

MIN_PROBABILITY = 2.0**-52
COMPARISON_DECIMALS = 12

# Store probability sums as decimals so that additions and retractions accumulate no rounding error.
EXACT_SUM_TYPE = "DECIMAL(38, 24)"

# Coefficients of 1/z, 1/z^3, 1/z^5, ... in Stirling's series, and the minimum z at which the series is accurate.
STIRLING_COEFFICIENTS = (1 / 12, -1 / 360, 1 / 1260, -1 / 1680, 1 / 1188)
STIRLING_START = 10


def bdeu(
    count: str,
    total: str,
    num_combinations: str,
    prior_weight: str = "1D",
    num_states: str = "2",
) -> str:
    """Compute the BDeu estimate for a state seen ``count`` times in the ``total`` rows of a parent combination.

    The prior weight is spread uniformly over all cells of the table (Heckerman, Geiger and Chickering, 1995),
    so an unobserved parent combination gets a uniform distribution.
    """
    prior = f"({prior_weight}) / ({num_combinations})"
    return f"IF(({total}) > 0, (({count}) + {prior} / ({num_states})) / (({total}) + {prior}), 1D / ({num_states}))"


def combination_count(columns: Iterable[str]) -> str:
    """Build an aggregate for the product of the column cardinalities, as a double because it can exceed 2^63."""
    return " * ".join(
        ["1D", *(f"count(DISTINCT {quote_identifier(name)})" for name in columns)]
    )


def round_for_comparison(value: str) -> str:
    """Round a value so that ties do not depend on floating-point summation order."""
    return f"round({value}, {COMPARISON_DECIMALS})"


def predicted_class(score: str, threshold: float = DECISION_THRESHOLD) -> str:
    """Classify a score as 1 if it is at or above the threshold, otherwise 0."""
    return f"CAST({score} >= {double(threshold)} AS INT)"


def squared_error(score: str, positives: str, negatives: str) -> str:
    """Compute the total squared error of rows with the same score."""
    return f"(({positives}) * (1 - {score}) * (1 - {score}) + ({negatives}) * {score} * {score})"


def log_loss(score: str, positives: str, negatives: str) -> str:
    """Compute the total log loss, in nats, of rows with the same score. Probabilities are clipped to keep it finite."""

    def clipped_neg_log(probability: str) -> str:
        low = double(MIN_PROBABILITY)
        high = double(1 - MIN_PROBABILITY)
        return f"-ln(least(greatest({probability}, {low}), {high}))"

    return f"(({positives}) * {clipped_neg_log(score)} + ({negatives}) * {clipped_neg_log(f'1 - {score}')})"


def entropy_bits(probability: str) -> str:
    """Compute the binary entropy in bits."""
    p = f"({probability})"
    return f"IF({p} > 0 AND {p} < 1, -{p} * log2({p}) - (1 - {p}) * log2(1 - {p}), 0D)"


def mutual_information_bits(weight: str, positive_weight: str) -> str:
    """Aggregate over a feature's states to compute its mutual information with a binary label, in bits.

    The form H(label) - H(label | feature) needs no per-feature total on each row, which avoids a window function.
    """
    label_entropy = entropy_bits(f"sum({positive_weight}) / sum({weight})")
    conditional_entropy = f"sum({weight} * {entropy_bits(f'{positive_weight} / {weight}')}) / sum({weight})"
    return (
        f"IF(count(*) > 1, greatest({label_entropy} - {conditional_entropy}, 0D), 0D)"
    )


def log_gamma(value: str) -> str:
    """Approximate ln(gamma(x)) for positive x, since Spark has no built-in for it.

    Shifts the argument up with the recurrence gamma(x + 1) = x gamma(x), then applies Stirling's series.
    """
    z = f"({value} + {STIRLING_START}D)"
    series = " + ".join(
        f"{double(c)} / pow({z}, {2 * i + 1})"
        for i, c in enumerate(STIRLING_COEFFICIENTS)
    )
    rising_factorial = " * ".join(
        f"({value} + {offset}D)" for offset in range(STIRLING_START)
    )
    return f"(({z} - 0.5D) * ln({z}) - {z} + {double(math.log(2 * math.pi) / 2)} + {series} - ln({rising_factorial}))"
