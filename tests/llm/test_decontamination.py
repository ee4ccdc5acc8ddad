"""Tests for winnowing-based decontamination against a brute-force n-gram reference."""

import random
import re

import pytest
from pyspark.sql.functions import split

from funnelcast.llm.decontamination import (
    Winnowing,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    to_sorted_tuples,
    generate_words,
    generate_sentence,
    table,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_ngram_overlap(text, items, width):
    doc_words = words(text)
    hits = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = words(item_text)
        size = min(width, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
            if item_words
        }
        for start in (
            start
            for start in range(len(doc_words))
            if tuple(doc_words[start : start + size]) in ngrams
        ):
            hits.update(range(start, start + size))
            matched_ids.add(item_id)
    spans = list(
        zip(
            sorted(i for i in hits if i - 1 not in hits),
            sorted(i + 1 for i in hits if i + 1 not in hits),
        )
    )
    return len(doc_words), len(hits), spans, sorted(matched_ids - {None}), bool(hits)


def assert_matches_reference(spark, rows, items, width=10):
    documents_df = with_conflicting_columns(
        table(spark, rows), "words document n_hit _overlap start places"
    )
    results = find_contamination(
        documents_df, table(spark, items, ITEMS_SCHEMA), width
    ).collect()
    actual = (
        (
            r.doc_id,
            r.n_words,
            r.n_hit,
            list(map(tuple, r.spans)),
            r.item_ids,
            r.contaminated,
        )
        for r in results
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (doc_id, *reference_ngram_overlap(text, items, width)) for doc_id, text in rows
    )


@pytest.mark.usefixtures("either_size")
def test_matches_reference_on_injected_passages_and_edge_cases(spark):
    item_words = generate_words("item", 40)
    items = [
        (2, " ".join(item_words)),
        (10, " ".join(item_words[20:])),
        (10, " ".join(item_words[20:])),
        (3, "Éclair, tiny item!"),
    ]
    items += [(None, generate_sentence("anonymous", 12)), (4, None), (5, " ?! ")]
    rows = [
        (
            start,
            f"{generate_sentence(start, start)} {' '.join(item_words[start : start + 10])}",
        )
        for start in range(32)
    ]
    rows += [
        (40, "; ".join(item_words).upper()),
        (40, "ÉCLAIR tiny-item, éclair tiny item"),
        (None, generate_sentence("anonymous", 11)),
        (41, f"{generate_sentence('long', 60_000)} {' '.join(item_words[:12] * 2)}"),
        rows[3],
        (42, None),
        (43, ""),
    ]
    assert_matches_reference(spark, rows, items)


def test_finds_all_matches_with_frequent_hash_ties(spark):
    rng = random.Random(5)
    items = [
        (item_id, " ".join(rng.choices("ab", k=rng.randint(6, 9))))
        for item_id in range(8)
    ] + [(9, "c " * 9)]
    rows = [(doc_id, " ".join(rng.choices("ab", k=60))) for doc_id in range(30)] + [
        (99, "c " * 50)
    ]
    assert_matches_reference(spark, rows, items, width=7)


def test_winnowing_keeps_about_a_third_of_the_positions(spark):
    words_df = table(spark, [(1, generate_sentence(1, 5000))]).select(
        "doc_id", split("text", " ").alias("words")
    )
    assert Winnowing(10).fingerprints(words_df, "doc_id").count() == pytest.approx(
        5000 / 3, rel=0.05
    )


def test_handles_empty_inputs(spark):
    assert_matches_reference(spark, [(1, generate_sentence(1, 20))], [])
    assert_matches_reference(spark, [], [(1, generate_sentence(1, 20))])


def test_drops_only_contaminated_row_when_ids_are_duplicated(spark):
    rows = [
        (1, generate_sentence("item", 10), "en", "web"),
        (1, generate_sentence("item", 9), "en", "web"),
        (None, None, None, None),
    ]
    clean_df = drop_contaminated(
        table(spark, rows),
        table(spark, [(1, generate_sentence("item", 30))], ITEMS_SCHEMA),
    )
    assert to_sorted_tuples(clean_df) == to_sorted_tuples(rows[1:])
