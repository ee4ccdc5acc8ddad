"""Test raking against a dense reference implementation, and samples against their sampling probabilities."""

import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from funnelcast.llm.mixing import (
    Marginal,
    Mixture,
    compute_mixture_sampling,
    sample_mixture,
)
from tests.llm.corpora import (
    to_sorted_tuples,
    generate_sentence,
    table,
    with_conflicting_columns,
)

SOURCES = {"web": 0.5, "books": 0.3, "code": 0.2}
LANGS = {"en": 0.6, "fr": 0.4}


def generate_corpus(n_documents=3000):
    rng = random.Random(2)
    for doc_id in range(n_documents):
        source = rng.choices(list(SOURCES), [7, 2, 1])[0]
        text = "word " * rng.randint(1, 20)
        yield doc_id, text, (
            "fr" if rng.random() < 0.2 + 0.1 * (source == "books") else "en"
        ), source


def expected_tokens(rows, column):
    totals = Counter()
    for row in rows:
        totals[row[column]] += row.n_tokens * row.probability
    return totals


@pytest.mark.usefixtures("either_size")
def test_probabilities_match_dense_raking(spark):
    rows = list(generate_corpus())
    token_counts = np.zeros((len(SOURCES), len(LANGS)))
    for _, text, lang, source in rows:
        token_counts[list(SOURCES).index(source), list(LANGS).index(lang)] += len(
            text.split()
        )
    fitted = token_counts.copy()
    budget = 0.2 * token_counts.sum()
    for _ in range(100):
        fitted *= (budget * np.array(list(SOURCES.values())) / fitted.sum(axis=1))[
            :, None
        ]
        fitted *= budget * np.array(list(LANGS.values())) / fitted.sum(axis=0)

    result = compute_mixture_sampling(
        table(spark, rows),
        Mixture([Marginal("source", SOURCES), Marginal("lang", LANGS)], 0.2),
    ).collect()
    expected_rates = dict(zip(product(SOURCES, LANGS), (fitted / token_counts).ravel()))
    assert {(row.source, row.lang): row.probability for row in result} == pytest.approx(
        expected_rates, rel=1e-3
    )
    assert sum(row.n_tokens for row in result if row.sampled) == pytest.approx(
        budget, rel=0.1
    )


def test_small_source_is_fully_sampled_and_others_fill_budget(spark):
    marginals = [
        Marginal("source", {"web": 1, "code": 1, "absent": 5}),
        Marginal("lang", {"en": 3, "fr": 1}),
    ]
    result = compute_mixture_sampling(
        table(spark, generate_corpus()), Mixture(marginals, 0.4)
    ).collect()
    budget = 0.4 * sum(row.n_tokens for row in result)
    code_tokens = sum(r.n_tokens for r in result if r.source == "code")
    by_source = {"code": code_tokens, "web": budget - code_tokens, "books": 0}
    assert expected_tokens(result, "source") == pytest.approx(by_source, rel=3e-3)
    assert expected_tokens(result, "lang") == pytest.approx(
        {"en": 0.75 * budget, "fr": 0.25 * budget}, rel=3e-3
    )


def test_sampling_with_edge_cases_is_independent_of_partitioning(spark):
    rows = [
        *generate_corpus(300),
        (None, "a b", None, None),
        (1000, None, "en", "web"),
        (1001, " \n", "xx", "void"),
    ]
    rows += [(1002, generate_sentence(1, 50_000) + " Copyright", "en", "web"), rows[0]]
    documents = with_conflicting_columns(
        table(spark, rows), "cell topic probability _fitted draw"
    )
    mixture = Mixture(max_sweeps=2)
    result = compute_mixture_sampling(documents, mixture).collect()
    by_id = {row.doc_id: row for row in result}
    assert len(result) == len(rows) and by_id[None].probability > 0
    assert by_id[1000].probability == by_id[1001].probability == 0
    assert (by_id[1002].topic, by_id[1002].n_tokens) == ("legal", 50_001)
    sample = sample_mixture(documents.repartition(5), mixture)
    assert sample.columns == documents.columns
    assert to_sorted_tuples(sample.select("doc_id")) == to_sorted_tuples(
        (row.doc_id,) for row in result if row.sampled
    )


def test_handles_empty_input_and_rejects_invalid_token_share(spark):
    assert compute_mixture_sampling(table(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="share"):
        Mixture(token_share=1.5)
