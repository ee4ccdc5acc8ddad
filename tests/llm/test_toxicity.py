"""Test the toxicity classifier, including held-out accuracy. The insults and misspellings are synthetic test data."""

import zlib
from collections import Counter

import numpy as np
import pytest

from funnelcast.llm.queries import toxicity_scores
from funnelcast.llm.subwords import (
    BUCKET_BITS,
    NGRAM_SIZES,
    BASE_WEIGHT,
    WeightedPooling,
    build_subword_bags,
    tokenize_texts,
)
from funnelcast.llm.tables import read_corpus_table
from funnelcast.llm.toxicity import (
    THRESHOLD,
    ToxicityTrainingConfig,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpora import (
    to_sorted_tuples,
    generate_sentence,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
INSULTS = ("blockhead", "nincompoop", "scoundrel")


def make_labelled_corpus(n_documents=200):
    insults = [
        f" {INSULTS[n % 3]}! {INSULTS[n % 2]}" if n % 5 == 0 else ""
        for n in range(n_documents)
    ]
    rows = [
        (i, generate_sentence(i, 20 + i % 60) + insult)
        for i, insult in enumerate(insults)
    ]
    return rows, [(i, int(bool(insult))) for i, insult in enumerate(insults)]


def test_subword_bag_counts_match_brute_force():
    texts = ["Éléphant, éléphant! banana", "", "a bandana"]
    bags = build_subword_bags([text.encode() for text in texts])
    for i in (0, 2):
        padded_words = [f"<{word.strip(',!')}>" for word in texts[i].lower().split()]
        ngrams = Counter(
            word[start : start + n]
            for word in padded_words
            for n in NGRAM_SIZES
            for start in range(len(word) - n + 1)
        )
        assert sorted(bags.counts[bags.texts == i]) == sorted(
            [*ngrams.values(), *Counter(padded_words).values()]
        )


def test_word_level_pooling_matches_bag_level_pooling():
    texts = [b"a bandana, a banana", b"unused", b"banana banana band", b""]
    indices = np.array([2, 0, 3])
    rng = np.random.default_rng(0)
    salience = rng.integers(0, 3, 1 << BUCKET_BITS)
    values = rng.normal(size=(1 << BUCKET_BITS) + 1)
    pooling = WeightedPooling(
        tokenize_texts([texts[:2], texts[2:3], texts[3:]]).take(indices), salience
    )
    for i, actual in zip(indices, pooling.of(values), strict=True):
        bag = build_subword_bags([texts[i]])
        base_weight = BASE_WEIGHT * np.sqrt(1 + bag.n_words[0])
        salience_weights = salience[bag.subwords] * bag.strengths
        weighted_sum = (
            salience_weights + base_weight * bag.counts / bag.counts.sum()
        ) @ values[bag.subwords] + base_weight * values[-1]
        assert actual == pytest.approx(
            weighted_sum / (base_weight + salience_weights.sum())
        )
    errors = rng.normal(size=len(indices))
    assert pooling.back(errors) @ values == pytest.approx(errors @ pooling.of(values))


def test_training_counts_duplicate_toxic_documents_once(spark):
    rows, label_rows = make_labelled_corpus()
    duplicate_text = f"{generate_sentence('copied', 3000)} blockhead"
    config = ToxicityTrainingConfig(max_examples=len(rows) + 1)
    non_toxic_texts = [generate_sentence(f"unseen{i}", 30).encode() for i in range(100)]
    texts = [
        f"{generate_sentence('a', 30)} scoundrel nincompoop".encode(),
        *non_toxic_texts,
    ]
    scores = []
    for duplicate_ids in (range(1000, 1001), range(1000, 1300)):
        documents = table(
            spark, rows + [(doc_id, duplicate_text) for doc_id in duplicate_ids]
        )
        labels = table(
            spark,
            label_rows + [(doc_id, int(doc_id != 1001)) for doc_id in duplicate_ids],
            LABELS_SCHEMA,
        )
        scores.append(train_toxicity(documents, labels, config).scores(texts))
    assert np.array_equal(*scores)
    assert list(scores[1] >= THRESHOLD) == [True] + [False] * len(non_toxic_texts)


def test_trains_all_subwords_when_many_are_salient(spark):
    shared_text = generate_sentence("shared", 3000)
    rows = [
        (i, f"{shared_text} {i}" if i < 60 else generate_sentence(i, 500))
        for i in range(300)
    ]
    labels = table(spark, [(i, int(i < 60)) for i in range(300)], LABELS_SCHEMA)
    model = train_toxicity(table(spark, rows), labels, ToxicityTrainingConfig(steps=5))
    assert np.count_nonzero(model.salience) > 10_000
    assert model.log_odds[
        build_subword_bags([text.encode() for _, text in rows]).subwords
    ].all()


def test_detects_unseen_misspellings_and_scores_edge_cases(spark):
    rows, labels = make_labelled_corpus()
    rows += [rows[0], (None, "blockhead"), (300, None), (301, "")]
    labels += [(0, 0), (None, 1), (300, 0), (301, None), (1, 7), (999, 1)]
    model = train_toxicity(
        with_conflicting_columns(table(spark, rows), "toxic"),
        table(spark, labels, LABELS_SCHEMA),
    )
    unseen_rows = [
        (1, f"{generate_sentence('a', 30)} BLOCKHEADDD nincompooop", 1),
        (1, f"{generate_sentence('b', 30)} sc0undrel blokhead", 1),
        (None, generate_sentence("c", 30), 0),
        (2, generate_sentence("long", 200_000), 0),
        (3, None, 0),
        (4, "", 0),
    ]
    documents = with_conflicting_columns(
        table(spark, [row[:2] for row in unseen_rows]), "score predicted"
    )
    scored = score_toxicity(documents, model).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.text, row.predicted) for row in scored
    ) == to_sorted_tuples(unseen_rows)
    assert all(0 <= row.score <= 1 for row in scored)
    assert score_toxicity(table(spark, []), model).collect() == []


def test_scores_are_independent_of_held_out_labels_and_partitioning(spark, tmp_path):
    rows, labels = make_labelled_corpus()
    flipped_labels = [
        (doc_id, toxic ^ (zlib.crc32(str(doc_id).encode()) % 4 == 2))
        for doc_id, toxic in labels
    ]
    results = []
    for n_partitions, label_rows in enumerate((labels, flipped_labels), 1):
        table(spark, rows).repartition(n_partitions).write.parquet(
            f"{tmp_path}/{n_partitions}/documents.parquet"
        )
        table(spark, label_rows, LABELS_SCHEMA).write.parquet(
            f"{tmp_path}/{n_partitions}/labels.parquet"
        )
        results.append(
            to_sorted_tuples(toxicity_scores(spark, f"{tmp_path}/{n_partitions}"))
        )
    assert results[0] == results[1]


def test_training_with_no_labels_or_single_class(spark):
    documents = table(spark, make_labelled_corpus(20)[0])
    texts = [b"blockhead", b""]
    assert np.array_equal(
        train_toxicity(documents, table(spark, [], LABELS_SCHEMA)).scores(texts), [0, 0]
    )
    non_toxic_labels = table(spark, [(1, 0), (2, 0), (3, 0)], LABELS_SCHEMA)
    model = train_toxicity(
        documents, non_toxic_labels, ToxicityTrainingConfig(max_examples=2)
    )
    assert model.scores(texts).max() < 0.05


def test_held_out_f1_score_on_sample_tables(spark, sample_dir):
    labels = read_corpus_table(spark, sample_dir, "labels")
    scored = toxicity_scores(spark, sample_dir).where("held_out").join(labels, "doc_id")
    confusion_matrix = Counter((row.toxic, row.predicted) for row in scored.collect())
    assert (
        2
        * confusion_matrix[1, 1]
        / (2 * confusion_matrix[1, 1] + confusion_matrix[0, 1] + confusion_matrix[1, 0])
        > 0.8
    )
