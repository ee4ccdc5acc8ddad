"""Quality filters with adaptive thresholds per language and source.

Outliers are detected with Tukey fences, placed a multiple of the interquartile range (IQR) outside each group's
quartiles. Unlike a fixed percentile cutoff, this removes nothing from a clean group, and the thresholds are robust
until low-quality documents make up a quarter of the group.
"""

from __future__ import annotations

import string
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    map_from_entries,
    size,
    struct,
    try_divide,
    when,
)

from funnelcast.llm import sketches
from funnelcast.llm.batches import map_texts
from funnelcast.llm.frames import (
    attach,
    document_key,
    checkpoint_reliably,
    anti_join_keys,
)
from funnelcast.llm.text import WHITE_SPACE
from funnelcast.plans.storage import materialize

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_capitals",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)

SYMBOLS = b"#*$%&|<>"
CAPITALS = string.ascii_uppercase.encode()
# Whitespace and UTF-8 continuation bytes.
NON_WORD_BYTES = WHITE_SPACE.encode() + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class Signal:
    """A ratio of two ``COUNT_COLUMNS``. ``min_spread`` is a floor on the IQR, which is often zero."""

    name: str
    numerator: str
    denominator: str
    min_spread: float
    two_sided: bool = False

    @property
    def value(self) -> Column:
        """Column expression for the ratio, which is null for a text with no words."""
        return try_divide(self.numerator, self.denominator)


SIGNALS = (
    Signal("word_length", "word_chars", "n_words", 0.5, two_sided=True),
    Signal("symbols", "n_symbols", "word_chars", 0.01),
    Signal("capitals", "n_capitals", "word_chars", 0.05),
    Signal("duplicate_lines", "n_dup_lines", "n_lines", 0.125),
    Signal("repeated_words", "n_repeat_words", "n_words", 0.1),
)


@dataclass(frozen=True)
class QualityRules:
    """Two global base rules, plus outlier fences ``fence_width`` IQRs outside each signal's quartiles.

    A (language, source) group with fewer than ``min_group`` documents falls back to language-level quartiles, or to
    corpus-level quartiles if the language is also too small.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    signals: Sequence[Signal] = SIGNALS
    fence_width: float = 4.0
    min_group: int = 50


def count_text(text: bytes) -> tuple[int, ...]:
    """Compute the ``COUNT_COLUMNS`` values for one UTF-8 text, splitting words on ASCII whitespace.

    Blank lines are ignored, and a line is a duplicate if it equals an earlier line. A word counts as repeated if it
    belongs to a word trigram that appears more than once, including the first occurrence.
    """
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    starts = (
        [i for i, trigram in enumerate(trigrams) if counts[trigram] > 1]
        if len(counts) < len(trigrams)
        else []
    )
    return (
        len(words),
        len(text.translate(None, NON_WORD_BYTES)),
        len(text) - len(text.translate(None, SYMBOLS)),
        len(text) - len(text.translate(None, CAPITALS)),
        len(lines),
        len(lines) - len(set(lines)),
        sum(
            min(3, next_start - start)
            for start, next_start in zip(starts, [*starts[1:], len(words)])
        ),
    )


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``document`` key, ``doc_id``, ``lang``, ``source`` and ``COUNT_COLUMNS``, along with:

    - ``base_failed``: whether the text has too few words or too many repeated words;
    - ``outliers``: signals outside the fences for its language and source, computed from rows passing the base rules;
    - ``kept``: whether the row passes the base rules and has no outliers.

    Null or empty texts have no words and therefore fail. A null language or source is treated as a regular group, and
    bounds are inclusive. Every row is counted and evaluated individually, even if its ID is null or duplicated. Texts
    are never truncated, empty input produces empty output, and other input columns are ignored.
    """
    stats = checkpoint_reliably(compute_text_stats(documents, rules))
    fences = materialize(compute_fences(sketch_signals(stats, rules), rules))
    result = attach(stats, struct("lang", "source"), fences, "group")

    def flag_outlier(signal: Signal) -> Column:
        bounds = col("group.fences")[signal.name]
        return when(
            (signal.value < bounds["low"]) | (signal.value > bounds["high"]),
            signal.name,
        )

    result = result.withColumn(
        "outliers", array_compact(array(*map(flag_outlier, rules.signals)))
    ).drop("group")
    return result.withColumn("kept", ~col("base_failed") & (size("outliers") == 0))


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the unmodified rows that pass ``evaluate_quality``, with the same edge-case handling."""
    rejected = (
        evaluate_quality(documents, rules)
        .where("NOT kept")
        .select(struct("document", "lang", "source"))
    )
    return anti_join_keys(
        documents,
        struct(document_key().alias("document"), "lang", "source"),
        checkpoint_reliably(rejected),
    )


def compute_text_stats(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's keys, group, ``COUNT_COLUMNS`` and ``base_failed``. This is the only pass over the texts."""
    texts = documents.select(
        document_key().alias("document"), "doc_id", "lang", "source", "text"
    )
    stats = map_texts(
        texts,
        lambda batch: zip(*map(count_text, batch)),
        ", ".join(f"{name} BIGINT" for name in COUNT_COLUMNS),
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    return stats.withColumn(
        "base_failed", (col("n_words") < rules.min_words) | is_repetitive
    )


def sketch_signals(stats: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Build a quantile sketch per language, source and signal. Sketches can be stored and merged across loads."""
    pairs = (
        struct(lit(signal.name).alias("signal"), signal.value.alias("value"))
        for signal in rules.signals
    )
    signal_values = stats.where("NOT base_failed").select(
        "lang", "source", inline(array(*pairs))
    )
    return sketches.build_sketch(signal_values, ["lang", "source", "signal"], "value")


def compute_fences(
    signal_sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute ``fences``, a map from signal to ``low`` and ``high`` bounds, for each (language, source) ``group``."""
    merged = materialize(sketches.merge(signal_sketches, ["lang", "source", "signal"]))

    def get_quartiles(*group_cols: str) -> DataFrame:
        estimates = sketches.estimate_quantiles(
            sketches.merge(merged.frame, group_cols), group_cols, lower=0.25, upper=0.75
        )
        return estimates.select(
            struct(*group_cols).alias("key"),
            struct("n", "lower", "upper").alias("quartiles"),
        )

    levels = get_quartiles("lang", "source", "signal").select("key.*", "quartiles")
    levels = attach(
        levels,
        struct("lang", "signal"),
        merged.bounding(get_quartiles("lang", "signal")),
        "language",
    )
    levels = attach(
        levels, struct("signal"), merged.bounding(get_quartiles("signal")), "corpus"
    )
    candidate_levels = col("quartiles"), col("language.quartiles")
    eligible_levels = (
        when(level["n"] >= rules.min_group, level) for level in candidate_levels
    )
    quartiles = coalesce(*eligible_levels, "corpus.quartiles")

    def compute_bounds(signal: Signal) -> Column:
        margin = rules.fence_width * greatest(
            quartiles["upper"] - quartiles["lower"], lit(signal.min_spread)
        )
        low = quartiles["lower"] - margin if signal.two_sided else lit(0.0)
        bounds = struct(low.alias("low"), (quartiles["upper"] + margin).alias("high"))
        return when(col("signal") == signal.name, bounds)

    entries = collect_list(
        struct("signal", coalesce(*map(compute_bounds, rules.signals)))
    )
    return levels.groupBy(struct("lang", "source").alias("group")).agg(
        map_from_entries(entries).alias("fences")
    )
