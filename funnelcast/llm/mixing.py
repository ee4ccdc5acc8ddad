"""Sample a corpus to target token proportions by source, language and topic using iterative proportional fitting.

Token counts are aggregated per cell, where a cell is one combination of dimension values. Raking (Deming and Stephan,
1940) then scales the cells to each dimension's targets in turn until all marginals converge. Each document's sampling
probability is its cell's fitted token count divided by the cell's observed token count.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from funnelcast.llm.frames import (
    attach,
    document_key,
    unique_column_name,
    checkpoint_reliably,
)
from funnelcast.llm.text import NON_WHITESPACE_PATTERN, count_matches
from funnelcast.plans.storage import Materialized, materialize

# Keywords for a few broad topics, used for corpora without topic labels.
TOPIC_KEYWORDS = {
    "legal": ("License", "Copyright", "rights reserved"),
    "technical": ("password", "api_key", "http"),
    "correspondence": ("@", "Dear "),
}
GENERAL_TOPIC = "general"


def cued_topic(cues: Mapping[str, Sequence[str]] = TOPIC_KEYWORDS) -> Column:
    """Return the first topic with a keyword in ``text``, or ``GENERAL_TOPIC`` if none matches or the text is null.

    Each keyword uses a separate regex because Java only applies its fast substring search to literal patterns.
    """
    matches = (
        when(col("text").rlike(re.escape(kw)), topic)
        for topic, keywords in cues.items()
        for kw in keywords
    )
    return coalesce(*matches, lit(GENERAL_TOPIC))


@dataclass(frozen=True)
class Marginal:
    """Target distribution for one dimension, read from the column ``name`` or computed by ``derive``.

    If set, ``weights`` are normalized over the values present in the data; unlisted values and nulls get zero weight.
    Otherwise, each weight is the value's token count raised to ``exponent``: 1 preserves the distribution and 0 makes
    it uniform.
    """

    name: str
    weights: Mapping[str, float] | None = None
    exponent: float = 1.0
    derive: Callable[[], Column] | None = None

    @property
    def value(self) -> Column:
        """Column expression for this dimension."""
        return self.derive() if self.derive else col(self.name)


@dataclass(frozen=True)
class Mixture:
    """Target marginals for a sample containing ``token_share`` of the corpus's tokens.

    Raking stops when every marginal's relative error is within ``tolerance``, or after ``max_sweeps`` iterations.
    """

    marginals: Sequence[Marginal] = (
        Marginal("source", exponent=0.5),
        Marginal("lang", exponent=0.7),
        Marginal("topic", exponent=0.9, derive=cued_topic),
    )
    token_share: float = 0.5
    tolerance: float = 1e-3
    max_sweeps: int = 30
    seed: int = 42

    def __post_init__(self) -> None:
        weights = [
            weight
            for marginal in self.marginals
            for weight in (marginal.weights or {}).values()
        ]
        if (
            not self.marginals
            or not 0 < self.token_share <= 1
            or min(weights, default=0) < 0
            or self.max_sweeps < 1
        ):
            raise ValueError(
                "A mixture needs a marginal, a sweep, no negative weight and a share above 0 up to 1."
            )

    @property
    def cell(self) -> Column:
        """Struct of all dimension values, identifying the row's cell."""
        return struct(
            *(marginal.value.alias(marginal.name) for marginal in self.marginals)
        )

    @property
    def draw(self) -> Column:
        """Pseudorandom value in [0, 1), hashed from the seed, ID and text so it is deterministic across retries."""
        return shiftrightunsigned(xxhash64(lit(self.seed), document_key()), 11) / float(
            1 << 53
        )


@dataclass(frozen=True)
class RakingResult:
    """The ``tokens`` and ``probability`` per ``cell``, with the final iteration's maximum relative error (``miss``)."""

    cells: Materialized
    sweeps: int
    miss: float


def compute_mixture_sampling(
    documents: DataFrame, mixture: Mixture = Mixture()
) -> DataFrame:
    """Return each row's ``doc_id``, dimensions, ``n_tokens`` (word count), ``probability`` and ``sampled`` flag.

    Sampling is without replacement, so probabilities are capped at 1. A dimension value with too few tokens to meet
    its target is included in full, and a saturated cell's shortfall is redistributed to the other cells.

    Null is treated as a regular dimension value. Texts that are null or contain no words have zero tokens and are
    never sampled. IDs may be null or duplicated; every row is counted, and rows with the same ID and text get the same
    random value. Texts are never truncated, empty input produces empty output, and other input columns are ignored.
    """
    token_counts = checkpoint_reliably(count_document_tokens(documents, mixture))
    joined = attach(
        token_counts, col("cell"), calibrate(token_counts, mixture).cells, "fitted"
    )
    probability = when(col("n_tokens") > 0, col("fitted.probability")).otherwise(0.0)
    is_sampled = col("draw") < probability
    return joined.select(
        "doc_id",
        "cell.*",
        "n_tokens",
        probability.alias("probability"),
        is_sampled.alias("sampled"),
    )


def sample_mixture(documents: DataFrame, mixture: Mixture = Mixture()) -> DataFrame:
    """Return the unmodified rows selected by ``compute_mixture_sampling``, with the same edge-case handling."""
    fitted_col = unique_column_name(documents, "fitted")
    joined = attach(
        documents,
        mixture.cell,
        calibrate(count_document_tokens(documents, mixture), mixture).cells,
        fitted_col,
    )
    return joined.where(
        col("text").rlike(NON_WHITESPACE_PATTERN)
        & (mixture.draw < col(fitted_col)["probability"])
    ).drop(fitted_col)


def count_document_tokens(
    documents: DataFrame, mixture: Mixture = Mixture()
) -> DataFrame:
    """Return each row's ``doc_id``, ``cell``, ``n_tokens`` and ``draw``."""
    n_tokens = count_matches("text", NON_WHITESPACE_PATTERN).alias("n_tokens")
    return documents.select(
        "doc_id", mixture.cell.alias("cell"), n_tokens, mixture.draw.alias("draw")
    )


def calibrate(token_counts: DataFrame, mixture: Mixture = Mixture()) -> RakingResult:
    """Fit sampling probabilities to the mixture by raking rows of ``cell`` and ``n_tokens``.

    The input is scanned once; each iteration reads only the aggregated cells.
    """
    totals = token_counts.groupBy("cell").agg(F.sum("n_tokens").alias("tokens"))
    cells = materialize(
        totals.where("tokens > 0").withColumn("rate", lit(float(mixture.token_share)))
    )
    for index, marginal in enumerate(mixture.marginals):
        cells = materialize(
            _with_target_tokens(cells, marginal, mixture.token_share, f"target{index}")
        )

    for iteration in range(1, mixture.max_sweeps + 1):
        raked = cells.view(cells.frame.withColumn("miss", lit(0.0)))
        for index, marginal in enumerate(mixture.marginals):
            raked = cells.bounding(_rake(raked, marginal, col(f"target{index}")))
        cells = materialize(raked.frame, miss="coalesce(max(miss), 0)")
        if cells.measures["miss"] <= mixture.tolerance:
            break
    fitted = cells.frame.select(
        "cell", "tokens", least("rate", lit(1.0)).alias("probability")
    )
    return RakingResult(cells.view(fitted), iteration, cells.measures["miss"])


def _with_marginal_sums(
    cells: Materialized, group_key: Column, **exprs: Column
) -> DataFrame:
    """Add a ``sums`` struct containing each expression summed over the cells with the same ``group_key``.

    A window moves all of a key's cells into one task, so it is only used when the table's measured size is small.
    """
    if cells.small:
        sums = (
            F.sum(expr).over(Window.partitionBy(group_key)).alias(name)
            for name, expr in exprs.items()
        )
        return cells.frame.withColumn("sums", struct(*sums))
    sums = (F.sum(expr).alias(name) for name, expr in exprs.items())
    totals = cells.frame.groupBy(group_key.alias("value")).agg(*sums)
    return attach(cells.frame, group_key, materialize(totals), "sums")


def _with_target_tokens(
    cells: Materialized, marginal: Marginal, token_share: float, output_col: str
) -> DataFrame:
    """Add the target token count for each cell's value in one dimension, capped at that value's available tokens."""
    value = col("cell")[marginal.name]
    if marginal.weights is None:
        weight = F.pow("tokens", lit(marginal.exponent))
    else:
        weight_cases = (
            when(col("value") == key, float(share))
            for key, share in marginal.weights.items()
        )
        weight = coalesce(*weight_cases, lit(0.0))
    totals = (
        cells.frame.groupBy(value.alias("value"))
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("weight", weight)
    )
    totals = materialize(
        totals, tokens="coalesce(sum(tokens), 0)", weight="coalesce(sum(weight), 0)"
    )
    target = least(
        col("own.weight") * _tokens_per_weight(totals, token_share), "own.tokens"
    )
    return (
        attach(cells.frame, value, totals, "own")
        .withColumn(output_col, target)
        .drop("own")
    )


def _tokens_per_weight(totals: Materialized, token_share: float) -> float:
    """Compute the tokens allocated per unit of weight after redistributing the shortfall of saturated values.

    This makes every dimension's targets sum to the same token budget, which raking needs in order to converge.
    """
    budget = token_share * totals.measures["tokens"]
    scale = budget / (totals.measures["weight"] or 1)
    while True:
        is_saturated = col("weight") * scale >= col("tokens")
        sums = F.sum(when(is_saturated, col("tokens"))), F.sum(
            when(~is_saturated, col("weight"))
        )
        allocated, remaining_weight = totals.frame.agg(*sums).first()
        if (
            not allocated
            or not remaining_weight
            or (budget - allocated) / remaining_weight <= scale * (1 + 1e-12)
        ):
            return scale
        scale = (budget - allocated) / remaining_weight


def _rake(cells: Materialized, marginal: Marginal, target: Column) -> DataFrame:
    """Scale sampling rates towards one dimension's targets. Saturated cells (rate >= 1) cannot supply more tokens."""
    rate, tokens = col("rate"), col("tokens")
    with_sums = _with_marginal_sums(
        cells,
        col("cell")[marginal.name],
        drawn=tokens * least(rate, lit(1.0)),
        growing=when(rate < 1, tokens * rate).otherwise(0.0),
    )
    expected = col("sums.drawn")
    unsaturated = col("sums.growing")
    factor = 1 + try_divide(
        target - expected, when(target > expected, unsaturated).otherwise(expected)
    )
    relative_error = when(
        factor.isNotNull(), F.abs(target - expected) / greatest(target, expected)
    )
    updates = {
        "rate": rate * coalesce(factor, lit(1.0)),
        "miss": greatest("miss", relative_error),
    }
    return with_sums.withColumns(updates).drop("sums")
