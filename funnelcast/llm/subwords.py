"""Hashed character n-gram features and a fastText-style embedding classifier (Joulin et al., 2017)."""

from __future__ import annotations

import string
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from funnelcast.llm.batches import HASH_MULTIPLIER

NGRAM_SIZES = range(3, 8)
BUCKET_BITS = 22

# Pooling weight split uniformly across a text's subwords, scaled by the square root of its word count.
BASE_WEIGHT = 10.0

# Number of distinct words hashed per batch, to keep intermediate arrays small.
WORDS_PER_BATCH = 1 << 13


class SubwordBags(NamedTuple):
    """Sparse count matrix in COO format (``texts``, ``subwords``, ``counts``), sorted by text index."""

    texts: np.ndarray
    subwords: np.ndarray
    counts: np.ndarray
    n_words: np.ndarray

    @property
    def strengths(self) -> np.ndarray:
        """Sublinear term frequencies, so one repeated word contributes less than several distinct words."""
        return 1 + np.log(self.counts)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts. Storing subwords once per distinct word is far more compact than ``SubwordBags``.

    ``tokens`` holds word IDs, segmented into texts by the lengths in ``n_words``. ``subwords`` is segmented into
    words by the lengths in ``sizes``.
    """

    n_words: np.ndarray
    tokens: np.ndarray
    sizes: np.ndarray
    subwords: np.ndarray

    def take(self, indices: np.ndarray) -> TokenizedTexts:
        """Select the texts at ``indices`` and reindex their vocabulary."""
        word_ids, tokens = np.unique(
            self.tokens[_segment_positions(self.n_words, indices)], return_inverse=True
        )
        return TokenizedTexts(
            self.n_words[indices],
            tokens,
            self.sizes[word_ids],
            self.subwords[_segment_positions(self.sizes, word_ids)],
        )

    def renumbered(self, id_map: np.ndarray) -> TokenizedTexts:
        """Return a copy with subword IDs remapped through ``id_map``."""
        return self._replace(subwords=id_map.take(self.subwords).astype(np.intp))

    def only(self, indices: np.ndarray) -> TokenizedTexts:
        """Keep only the ``subwords`` entries at ``indices``, which must be in ascending order."""
        sizes = np.diff(np.searchsorted(indices, np.cumsum(self.sizes)), prepend=0)
        return TokenizedTexts(self.n_words, self.tokens, sizes, self.subwords[indices])

    def bags(self) -> SubwordBags:
        """Count subword occurrences per text."""
        text_ids = np.repeat(_segment_ids(self.n_words), self.sizes[self.tokens])
        pairs, counts = np.unique(
            text_ids << 32 | self.subwords[_segment_positions(self.sizes, self.tokens)],
            return_counts=True,
        )
        return SubwordBags(pairs >> 32, pairs & (1 << 32) - 1, counts, self.n_words)


def tokenize_texts(chunks: Iterable[list[bytes]]) -> TokenizedTexts:
    """Tokenize one or more chunks of UTF-8 texts into words and hash their subwords into buckets.

    Each word is lowercased, stripped of leading and trailing punctuation, and wrapped in boundary markers. Its
    subwords are the word itself and its character n-grams with lengths in ``NGRAM_SIZES``.
    """
    n_words, encoded = [], []
    for chunk in chunks:
        word_lists = pc.utf8_split_whitespace(
            pc.utf8_lower(pa.array([text.decode(errors="replace") for text in chunk]))
        )
        n_words.append(pc.list_value_length(word_lists).to_numpy())
        encoded.append(
            pc.ascii_trim(word_lists.flatten(), string.punctuation).dictionary_encode()
        )
    tokens = pa.concat_arrays(encoded)
    if len(encoded) > 1:
        # Arrow's pool would otherwise retain the merged chunks' memory, which the subword arrays need.
        encoded.clear()
        pa.default_memory_pool().release_unused()
    padded_lengths = pc.utf8_length(tokens.dictionary).to_numpy().astype(np.int64) + 2
    sizes = 1 + sum(np.maximum(padded_lengths - size + 1, 0) for size in NGRAM_SIZES)
    buckets = np.empty(sizes.sum(), np.int32)
    offset = 0
    for start in range(0, len(sizes), WORDS_PER_BATCH):
        word_ids, subwords = _hash_subwords(
            tokens.dictionary.slice(start, WORDS_PER_BATCH).to_pylist()
        )
        buckets[offset : offset + len(word_ids)] = (
            np.sort(word_ids << BUCKET_BITS | subwords) & (1 << BUCKET_BITS) - 1
        )
        offset += len(word_ids)
    return TokenizedTexts(
        np.concatenate(n_words), tokens.indices.to_numpy(), sizes, buckets
    )


def build_subword_bags(texts: list[bytes]) -> SubwordBags:
    """Tokenize UTF-8 texts and count the subwords in each."""
    return tokenize_texts([texts]).bags()


class WeightedPooling:
    """Per-text weighted average pooling over a table with one row per subword and a final bias row.

    A base weight that grows with the square root of the word count is split uniformly across subword occurrences,
    and the bias receives that same total weight. Each subword's ``salience`` adds extra weight, so a few informative
    subwords are not diluted in a long text.
    """

    def __init__(self, tokenized: TokenizedTexts, salience: np.ndarray) -> None:
        self.words = tokenized
        self.size = len(salience) + 1
        self.token_texts = _segment_ids(tokenized.n_words)
        self.salient = tokenized.only(
            np.flatnonzero(salience.take(tokenized.subwords) > 0)
        ).bags()
        base_weights = BASE_WEIGHT * np.sqrt(1.0 + tokenized.n_words)
        salient_weights = salience[self.salient.subwords] * self.salient.strengths
        total_weights = base_weights + self._by_text(
            self.salient.texts, salient_weights
        )
        self.bias_shares, self.salient_shares = (
            base_weights / total_weights,
            salient_weights / total_weights[self.salient.texts],
        )
        self.even_shares = self.bias_shares / np.maximum(
            self._by_text(self.token_texts, tokenized.sizes[tokenized.tokens]), 1
        )

    def of(self, table: np.ndarray) -> np.ndarray:
        """Compute the weighted average of ``table`` values for each text (forward pass)."""
        starts = np.cumsum(self.words.sizes) - self.words.sizes
        word_sums = np.add.reduceat(
            table.take(self.words.subwords).astype(float), starts
        )
        uniform_term = self.even_shares * self._by_text(
            self.token_texts, word_sums[self.words.tokens]
        )
        salient_term = self._by_text(
            self.salient.texts, self.salient_shares * table[self.salient.subwords]
        )
        return uniform_term + salient_term + self.bias_shares * table[-1]

    def back(self, errors: np.ndarray) -> np.ndarray:
        """Backpropagate per-text errors to the table rows (the transpose of ``of``)."""
        word_grads = np.bincount(
            self.words.tokens, (self.even_shares * errors)[self.token_texts]
        )
        uniform_grads = np.bincount(
            self.words.subwords, np.repeat(word_grads, self.words.sizes), self.size - 1
        )
        row_grads = np.append(uniform_grads, self.bias_shares @ errors)
        np.add.at(
            row_grads,
            self.salient.subwords,
            self.salient_shares * errors[self.salient.texts],
        )
        return row_grads

    def _by_text(self, text_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, values, len(self.words.n_words))


@dataclass(frozen=True)
class SubwordModel:
    """Linear softmax classifier over subword embeddings combined by ``WeightedPooling``.

    The model is linear up to the logits, so each embedding is stored as its projected ``log_odds``. Both ``log_odds``
    and ``salience`` cover all hash buckets, so the model size is independent of the training data.
    """

    salience: np.ndarray
    log_odds: np.ndarray

    def scores(self, texts: list[bytes]) -> np.ndarray:
        """Return the probability of class 1 for each text."""
        return _sigmoid(
            WeightedPooling(tokenize_texts([texts]), self.salience).of(self.log_odds)
        )


def fit(
    tokenized: TokenizedTexts,
    labels: np.ndarray,
    salience: np.ndarray,
    dimensions: int = 8,
    steps: int = 300,
    batch_size: int = 256,
    learning_rate: float = 0.05,
    seed: int = 42,
) -> SubwordModel:
    """Jointly train embeddings and softmax on cross-entropy loss, using mini-batch Adam with learning rate decay.

    Embeddings are initialized to zero. Unseen buckets would never be updated, so their embeddings are not allocated.
    """
    rng = np.random.default_rng(seed)
    seen = np.zeros(len(salience) + 1, bool)
    seen[tokenized.subwords] = seen[-1] = True
    bucket_to_row = np.cumsum(seen, dtype=np.int32) - 1
    seen_salience = salience[seen[:-1]]
    embeddings = np.zeros((dimensions, seen.sum()), np.float32)
    output_weights = rng.normal(0, dimensions**-0.5, (dimensions, 2)).astype(np.float32)
    row_moments = np.zeros((2, seen.sum()), np.float32)
    output_moments = np.zeros((2, *output_weights.shape))

    def compute_log_odds() -> np.ndarray:
        return np.einsum(
            "d,dr->r", output_weights[:, 1] - output_weights[:, 0], embeddings
        )

    for step in range(1, steps + 1):
        batch_indices = rng.choice(
            len(labels), min(batch_size, len(labels)), replace=False
        )
        pooling = WeightedPooling(
            tokenized.take(batch_indices).renumbered(bucket_to_row), seen_salience
        )
        error = (
            _sigmoid(pooling.of(compute_log_odds())) - labels[batch_indices]
        ) / len(batch_indices)
        # With two classes, a row's gradient is a scalar times a common vector, so its dimensions share Adam moments.
        row_grads = pooling.back(error).astype(np.float32)
        output_grads = np.outer(np.einsum("dr,r->d", embeddings, row_grads), [-1, 1])
        step_size = learning_rate * (1 - (step - 1) / steps)
        update = step_size * _adam_direction(row_grads, row_moments, step)
        for dimension, sign in zip(
            embeddings, np.sign(output_weights[:, 1] - output_weights[:, 0])
        ):
            dimension -= sign * update
        output_weights -= step_size * _adam_direction(
            output_grads, output_moments, step
        )
    bucket_log_odds = np.zeros(len(seen), np.float32)
    bucket_log_odds[seen] = compute_log_odds()
    return SubwordModel(salience, bucket_log_odds)


def _adam_direction(gradient: np.ndarray, moments: np.ndarray, step: int) -> np.ndarray:
    """Update the moment estimates in place and return the bias-corrected Adam direction."""
    first_moment, second_moment = moments
    first_moment += 0.1 * (gradient - first_moment)
    second_moment += 0.001 * (gradient**2 - second_moment)
    return (
        first_moment
        / (1 - 0.9**step)
        / (np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8)
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to the positive-class probability, equivalent to a two-class softmax."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def _segment_positions(lengths: np.ndarray, segment_ids: np.ndarray) -> np.ndarray:
    """Return the concatenated element positions of the selected segments, given consecutive segment lengths."""
    positions = np.repeat(
        np.cumsum(lengths)[segment_ids] - np.cumsum(lengths[segment_ids]),
        lengths[segment_ids],
    )
    positions += np.arange(len(positions))
    return positions


def _hash_subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of word IDs and subword hash buckets. Hashing is vectorized across all words."""
    code_points = np.frombuffer(
        "".join(f"<{word}>" for word in words).encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    char_to_word = np.repeat(
        np.arange(len(words)), np.fromiter(map(len, words), np.int64) + 2
    )
    hashes = code_points * HASH_MULTIPLIER
    word_hashes = np.full(len(words), HASH_MULTIPLIER)
    id_hash_pairs = [(np.arange(len(words)), word_hashes)]
    for size in range(2, NGRAM_SIZES.stop):
        hashes = (
            hashes[:-1] ^ hashes[:-1] >> np.uint64(32) ^ code_points[size - 1 :]
        ) * HASH_MULTIPLIER
        if size in NGRAM_SIZES:
            valid_starts = np.flatnonzero(
                char_to_word[: len(hashes)] == char_to_word[size - 1 :]
            )
            id_hash_pairs.append((char_to_word[valid_starts], hashes[valid_starts]))
    np.add.at(word_hashes, *id_hash_pairs[1])
    word_ids, digests = map(np.concatenate, zip(*id_hash_pairs))
    return word_ids, (digests >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
