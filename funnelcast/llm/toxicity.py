"""Bag-of-subwords toxicity classifier. Misspellings share character n-grams, and thus embeddings, with known words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, sqrt, try_divide, xxhash64

from funnelcast.llm.batches import (
    CHUNK_BYTES,
    make_text_udf,
    iter_text_chunks,
    with_text_as_bytes,
)
from funnelcast.llm.frames import (
    prepare_join_side,
    select_keyed_texts,
    checkpoint_reliably,
)
from funnelcast.llm.subwords import (
    BUCKET_BITS,
    SubwordModel,
    build_subword_bags,
    fit,
    tokenize_texts,
)
from funnelcast.plans.expansion import repartition_across_cores

THRESHOLD = 0.3

# Documents with more words than this are downweighted, so one long document cannot mark all its words as toxic.
VOTING_WORDS = 500

# A subword is salient if its weighted toxic rate exceeds the base rate by this many standard errors.
STANDARD_ERRORS = 3.0
MIN_TOXIC_VOTES = 2.0


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings. At most ``max_examples`` distinct labelled texts are sampled by a seeded hash of their IDs.

    Weighted subword counts are aggregated on the cluster. The full texts are then fetched to the driver to train on
    all their subwords.
    """

    max_examples: int = 20_000
    dimensions: int = 8
    steps: int = 300
    seed: int = 42


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> SubwordModel:
    """Train a classifier on ``labels`` (doc_id, toxic), using each document's full text as the only input.

    Labels with a null ID or a value other than 0 or 1 are ignored. Duplicate IDs become one example, which uses the
    text with the highest hash and is toxic if any of its labels is. Duplicate texts also become one example, which
    is toxic if at least half of their IDs are. Null text is treated as empty. With no examples, all scores are 0.
    """
    examples = checkpoint_reliably(_sample_examples(documents, labels, config))
    salience = _compute_salience(examples)
    targets = (
        examples.select("doc_id", "toxic")
        .toArrow()
        .sort_by("doc_id")["toxic"]
        .to_numpy()
    )
    if not len(targets):
        return SubwordModel(
            salience, np.append(np.zeros_like(salience), np.float32(-np.inf))
        )
    tokenized = tokenize_texts(_fetch_text_chunks(examples))
    return fit(
        tokenized, targets, salience, config.dimensions, config.steps, seed=config.seed
    )


def score_toxicity(
    documents: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a 0-1 ``score`` for each row's full text, and ``predicted``, which is 1 when ``score >= threshold``.

    Null text is scored as empty, and identical texts get identical scores regardless of other columns. No shuffle is
    needed, empty input yields empty output, and existing ``score`` and ``predicted`` columns are overwritten.
    """
    scored = documents.withColumn(
        "score", make_text_udf(model.scores, "DOUBLE")("text")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _sample_examples(
    documents: DataFrame, labels: DataFrame, config: ToxicityTrainingConfig
) -> DataFrame:
    """Sample examples and repartition them across all cores. The limit makes their labels safe to broadcast.

    Texts are deduplicated by hash before sampling, so duplicates cannot displace other texts.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)")
    labels_by_id = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    texts = select_keyed_texts(documents)
    sampled = (
        texts.groupBy(col("document.doc_id").alias("doc_id"))
        .agg(F.max("document.text_hash").alias("text_hash"))
        .join(prepare_join_side(labels_by_id), "doc_id")
        .groupBy("text_hash")
        .agg(
            F.min("doc_id").alias("doc_id"),
            (avg("toxic") >= 0.5).cast("int").alias("toxic"),
        )
        .orderBy(xxhash64(lit(config.seed), "doc_id"), "doc_id")
        .limit(config.max_examples)
    )
    examples = texts.select("document.*", "text").join(
        broadcast(checkpoint_reliably(sampled)), ["doc_id", "text_hash"]
    )
    return repartition_across_cores(
        examples.groupBy("doc_id", "toxic").agg(F.max("text").alias("text")), "doc_id"
    )


def _fetch_text_chunks(examples: DataFrame) -> Iterator[list[bytes]]:
    """Yield texts in ``doc_id`` order, in chunks of about ``CHUNK_BYTES``, to avoid holding them all in memory."""
    chunk, chunk_bytes = [], 0
    for (text,) in (
        with_text_as_bytes(examples).orderBy("doc_id").select("text").toLocalIterator()
    ):
        if chunk_bytes >= CHUNK_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
        chunk.append(text)
        chunk_bytes += len(text)
    yield chunk


def _compute_salience(examples: DataFrame) -> np.ndarray:
    """Compute each hash bucket's association with toxicity, or 0 if there is no significant positive association.

    Salience is the squared log odds ratio at the Wilson lower bound of a subword's toxic rate. It prevents pooling
    from diluting a few abusive words, even with only a few dozen toxic examples.
    """
    subword_counts = checkpoint_reliably(
        with_text_as_bytes(examples)
        .mapInArrow(_count_votes, "subword BIGINT, toxic DOUBLE, votes DOUBLE")
        .groupBy("subword")
        .agg(
            F.round(F.sum("toxic"), 6).alias("toxic"),
            F.round(F.sum("votes"), 6).alias("votes"),
        )
    )
    base_rate = subword_counts.select(
        try_divide(F.sum("toxic"), F.sum("votes"))
    ).scalar()
    rate = col("toxic") / col("votes")
    z2_over_n = STANDARD_ERRORS**2 / col("votes")
    lower_bound = (
        rate
        + z2_over_n / 2
        - sqrt(z2_over_n * rate * (1 - rate) + z2_over_n * z2_over_n / 4)
    ) / (1 + z2_over_n)
    odds_ratio = try_divide(
        lower_bound * (1 - base_rate), (1 - lower_bound) * base_rate
    )
    candidates = subword_counts.where(col("toxic") >= MIN_TOXIC_VOTES)
    salient = candidates.withColumn("odds_ratio", odds_ratio).where("odds_ratio > 1")
    table = salient.select("subword", "odds_ratio").toArrow()
    salience = np.zeros(1 << BUCKET_BITS, np.float32)
    salience[table["subword"].to_numpy()] = np.log(table["odds_ratio"].to_numpy()) ** 2
    return salience


def _count_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each subword's total and toxic weighted counts within a partition, before the shuffle."""
    counts_by_label = np.zeros(2 << BUCKET_BITS)
    for chunk in iter_text_chunks(batches):
        bags = build_subword_bags(chunk["text"].to_pylist())
        doc_weights = VOTING_WORDS / np.maximum(bags.n_words, VOTING_WORDS)
        np.add.at(
            counts_by_label,
            2 * bags.subwords + chunk["toxic"].to_numpy()[bags.texts],
            doc_weights[bags.texts] * bags.strengths,
        )
    toxic_counts = counts_by_label[1::2]
    total_counts = counts_by_label[::2] + counts_by_label[1::2]
    seen = np.flatnonzero(total_counts)
    yield pa.record_batch(
        {"subword": seen, "toxic": toxic_counts[seen], "votes": total_counts[seen]}
    )
