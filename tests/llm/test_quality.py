"""Test text statistics against brute force, quantile sketch accuracy, and per-group outlier thresholds."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelcast.llm import sketches
from funnelcast.llm.quality import count_text, evaluate_quality, drop_low_quality
from tests.llm.corpora import (
    to_sorted_tuples,
    generate_words,
    generate_sentence,
    table,
    with_conflicting_columns,
)


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([*"aaAb é😀\xa0#|\n\n\t\x0b\x1c", "a a ", "a\n"])).map(
        "".join
    )
)
def test_counts_match_brute_force(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    trigrams = [words[start : start + 3] for start in range(len(words) - 2)]
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for offset in range(3)
    }
    n_symbols, n_uppercase = len(re.findall("[#*$%&|<>]", text)), len(
        re.findall("[A-Z]", text)
    )
    n_duplicate_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    expected = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_uppercase,
        len(lines),
        n_duplicate_lines,
        len(repeated_positions),
    )
    assert count_text(text.encode()) == expected


def test_merged_sketches_match_single_sketch_and_are_accurate(spark):
    rng = random.Random(3)
    values = [0.0] * 150 + [rng.lognormvariate(0, 2) for _ in range(851)]
    df = table(
        spark,
        [(i % 4, value) for i, value in enumerate([*values, None])],
        "load INT, value DOUBLE",
    )
    merged = sketches.merge(sketches.build_sketch(df, ["load"], "value"), [])
    assert to_sorted_tuples(merged) == to_sorted_tuples(
        sketches.build_sketch(df, [], "value")
    )
    n, *quantiles = sketches.estimate_quantiles(
        merged, [], low=0.1, middle=0.5, high=0.99
    ).first()
    assert n == len(values)
    assert quantiles == pytest.approx(
        np.quantile(values, [0.1, 0.5, 0.99], method="inverted_cdf"), rel=0.0101
    )


def make_symbol_heavy_text(seed):
    return " ".join(f"<{word}>" for word in generate_words(seed, 80))


@pytest.mark.usefixtures("either_size")
def test_outlier_thresholds_are_per_source_with_fallback_for_small_groups(spark):
    # The low-quality documents below are synthetic.
    valid_rows = [(i, generate_sentence(i, 80), "en", "news") for i in range(200)]
    valid_rows += [
        (300 + i, make_symbol_heavy_text(i), "en", "markup") for i in range(55)
    ]
    valid_rows += [
        valid_rows[0],
        (None, generate_sentence("x", 50), None, None),
        (400, generate_sentence("long", 100_000), "xx", "news"),
    ]
    low_quality_rows = [
        (300, make_symbol_heavy_text(0), "en", "news"),
        (0, generate_sentence(0, 80).upper(), "en", "news"),
        (500, make_symbol_heavy_text(1), "en", "tiny"),
        (501, make_symbol_heavy_text(2), None, None),
        (502, generate_sentence("x", 49), "en", "news"),
        (503, "again and again " * 30, "en", "news"),
        (504, None, "en", "news"),
        (505, "", "yy", "empty"),
    ]
    documents = with_conflicting_columns(
        table(spark, valid_rows + low_quality_rows),
        "document group kept n_words _unwanted",
    )
    filtered = drop_low_quality(documents)
    assert filtered.columns == documents.columns
    assert to_sorted_tuples(filtered.select(filtered.columns[:4])) == to_sorted_tuples(
        valid_rows
    )


def test_allows_at_most_half_repeated_words(spark):
    repeated_words = generate_words("twice", 15) * 2
    rows = [
        (1, " ".join(repeated_words + generate_words("rest", 30))),
        (2, " ".join(repeated_words + generate_words("rest", 29))),
    ]
    actual = evaluate_quality(table(spark, rows)).select(
        "doc_id", "n_repeat_words", "base_failed", "kept"
    )
    assert to_sorted_tuples(actual) == [(1, 30, False, True), (2, 30, True, False)]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(table(spark, [])).isEmpty()
