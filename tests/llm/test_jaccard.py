"""Test the Jaccard join, similarity search and connected components against brute-force references."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from funnelcast.llm import divide_skip
from funnelcast.llm.components import connected_components
from funnelcast.llm.jaccard import (
    JaccardJoin,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpora import (
    to_sorted_tuples,
    generate_words,
    generate_sentence,
    table,
    with_conflicting_columns,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def find_connected_components(edges):
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(rows, join):
    shingle_sets = [
        (doc_id, shingles(text, join.shingle_words)) for doc_id, text in rows
    ]
    pairs = combinations(
        [
            (doc_id, shingle_set)
            for doc_id, shingle_set in shingle_sets
            if shingle_set and doc_id is not None
        ],
        2,
    )
    threshold = join.ratio
    roots = find_connected_components(
        (id_a, id_b)
        for (id_a, a), (id_b, b) in pairs
        if (overlap := len(a & b)) >= threshold * (len(a) + len(b) - overlap)
    )
    return to_sorted_tuples(
        (doc_id, len(shingle_set), roots.get(doc_id, doc_id))
        for doc_id, shingle_set in shingle_sets
    )


def make_near_duplicates(seed):
    """Generate documents by successive small edits, so many pairs fall just above or below the similarity threshold."""
    rng, texts = random.Random(seed), []
    for cluster_id, (cluster_size, length) in enumerate(
        [(120, 70), (30, 40), (10, 200), (2, 60), (1, 60)]
    ):
        versions = [
            generate_words("boilerplate", 25) + generate_words(cluster_id, length)
        ]
        for i in range(cluster_size - 1):
            words = list(rng.choice(versions))
            for _ in range(rng.randint(0, 3)):
                pos = rng.randrange(len(words))
                words[pos : pos + rng.randint(0, 2)] = generate_words(
                    rng.randrange(20), rng.randint(0, 1)
                )
            versions.append(words[: len(words) - rng.choice([0, 0, 5])])
        texts += versions
    texts += [
        generate_words("boilerplate", 25) + generate_words(("tail", i), i)
        for i in range(12)
    ]
    return list(zip(rng.sample(range(1000), len(texts)), map(" ".join, texts)))


@settings(deadline=None, database=None)
@given(
    st.lists(st.sets(st.integers(0, 11), min_size=1), min_size=1, max_size=12),
    st.sets(st.integers(0, 13), min_size=1),
    st.fractions(Fraction(1, 10), 1, max_denominator=20),
    st.sampled_from([divide_skip.PROBE_COST, 0.5, 100]),
)
def test_search_finds_all_similar_sets_for_any_probe_cost(
    sets, query, threshold, probe_cost
):
    sets = sorted(sets, key=len)
    index = divide_skip.InvertedIndex([np.array(sorted(members)) for members in sets])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(divide_skip, "PROBE_COST", probe_cost)
        actual = list(
            index.similar(np.array(sorted(query)), threshold, list(range(len(sets))))
        )
    is_similar = [
        len(candidate) <= len(query)
        and len(candidate & query) >= threshold * len(candidate | query)
        for candidate in sets
    ]
    assert actual == np.flatnonzero(is_similar).tolist()


def test_groups_match_brute_force_with_edge_cases(spark):
    join = JaccardJoin(4, 0.85)
    words = generate_words("line", 23)
    rows = make_near_duplicates(1) + [
        (2000, " ".join(words)),
        (2001, "\t\n".join(words[:20]).upper()),
        (2002, " ".join(words[4:])),
        (2003, "Two words"),
        (2004, " two  WORDS "),
        (2005, "École"),
        (2006, "école"),
        (2007, None),
        (2008, None),
        (2009, " "),
        (2010, " "),
        (None, "Two words"),
        (2011, generate_sentence("long", 60_000)),
        (2012, generate_sentence("long", 52_000)),
        (2013, "école"),
        (2013, "école"),
        (2013, "Two words"),
    ]
    documents = with_conflicting_columns(
        table(spark, rows), "node label shingles group component_id"
    )
    assert to_sorted_tuples(
        near_duplicate_groups(documents, join)
    ) == brute_force_clusters(rows, join)


@pytest.mark.usefixtures("either_size")
def test_groups_match_brute_force_when_split_across_cells(spark):
    join = JaccardJoin(cell_sets=7)
    rows = make_near_duplicates(2)
    assert to_sorted_tuples(
        near_duplicate_groups(table(spark, rows), join)
    ) == brute_force_clusters(rows, join)


def test_counts_each_link_once_across_cells_and_duplicates(spark):
    join, rows = JaccardJoin(cell_sets=9), make_near_duplicates(3)
    rows += [
        rows[0],
        (None, rows[0][1]),
        (2000, None),
        (2001, ""),
        (2002, "Two words"),
        (2003, "two WORDS"),
    ]
    rows += [(2003, rows[1][1])]
    shingle_sets = {
        (doc_id, frozenset(shingles(text, join.shingle_words)))
        for doc_id, text in rows
        if doc_id is not None
    }
    link_counts = Counter()
    for (id_a, a), (id_b, b) in combinations(shingle_sets, 2):
        if a and len(a & b) >= join.ratio * len(a | b):
            link_counts.update([id_a, id_b])
    actual = near_duplicate_groups(
        with_conflicting_columns(table(spark, rows), "links n_links weight"),
        join,
        count_links=True,
    )
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        (*row, link_counts[row[0]]) for row in brute_force_clusters(rows, join)
    )


def test_keeps_one_document_per_group(spark):
    kept_rows = [
        (1, generate_sentence(1, 100)),
        (3, generate_sentence(3, 50)),
        (3, "other text"),
    ]
    kept_rows += [(None, generate_sentence(1, 100)), (5, None), (6, None)]
    duplicate_rows = [
        (2, generate_sentence(1, 95)),
        (2, generate_sentence(1, 95)),
        (3, generate_sentence(3, 50)),
        (4, generate_sentence(1, 100)),
    ]
    documents = with_conflicting_columns(
        table(spark, kept_rows + duplicate_rows), "row document count member"
    )
    deduplicated = drop_near_duplicates(documents)
    assert deduplicated.columns == documents.columns
    assert to_sorted_tuples(deduplicated.select("doc_id", "text")) == to_sorted_tuples(
        kept_rows
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(4).sample(range(100), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 230)),
        (700, 700),
    ]
    actual = connected_components(table(spark, edges, "one BIGINT, other BIGINT")).frame
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        pair for pair in find_connected_components(edges).items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize("count_links", [False, True])
def test_empty_input_returns_no_groups(spark, count_links):
    assert near_duplicate_groups(table(spark, []), count_links=count_links).isEmpty()
