"""Find passages of benchmark items in training documents by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Both sides are fingerprinted with the minimum k-gram hash of each sliding window of words. Identical windows have
identical fingerprints, so the fingerprint join has no false negatives despite using only a third of the positions.
Each match is then expanded to its surrounding windows, which are compared exactly to eliminate false positives.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    explode,
    flatten,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from funnelcast.llm.frames import (
    attach,
    document_key,
    prepare_join_side,
    select_keyed_texts,
    bloom_prefilter,
    unique_column_name,
    checkpoint_reliably,
    anti_join_keys,
)
from funnelcast.llm.text import (
    ascii_lower,
    count_matches,
    extract_matches,
    null_to_empty,
    index_range,
)
from funnelcast.plans.storage import Materialized, materialize

WINDOW_WORDS = 10

# Matches a run of ASCII letters, digits and non-ASCII characters. The excluded characters are listed individually
# because Java's regex engine checks those with a single table lookup, but checks ranges sequentially.
WORD_PATTERN = (
    "[^"
    + "".join(rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


@dataclass(frozen=True)
class Winnowing:
    """A fingerprinting scheme that detects every shared sequence of at least ``guarantee`` words."""

    guarantee: int

    @property
    def gram_words(self) -> int:
        """The k-gram size: long enough to be selective, short enough to fit several k-grams in a window."""
        return self.guarantee // 2 + 1

    @property
    def choices(self) -> int:
        """The number of k-grams per window, which is also how many adjacent windows can select the same k-gram."""
        return self.guarantee - self.gram_words + 1

    def fingerprints(self, df: DataFrame, key_col: str) -> DataFrame:
        """Return each ``fingerprint`` of ``words``, with the offset of the ``first`` window that selects it."""
        hashes = col("hashes")
        # Encode the position in the low bits to distinguish identical k-grams within a window.
        position_bits = self.choices.bit_length()

        def encode_position(gram_hash: Column, start: Column) -> Column:
            return shiftleft(gram_hash, position_bits).bitwiseOR(
                start.bitwiseAND((1 << position_bits) - 1)
            )

        def emit_if_changed(minimum: Column, previous: Column) -> Column:
            return when(minimum == previous, None).otherwise(
                shiftright(minimum, position_bits)
            )

        word_hashes = df.select(
            key_col, transform("words", lambda word: xxhash64(word)).alias("hashes")
        )
        grams = _combine_sliding_windows(
            word_hashes,
            self.gram_words,
            lambda left, right, width: shiftleft(left, width).bitwiseXOR(right),
        )
        grams = grams.withColumn("hashes", transform(hashes, encode_position))
        minima = _combine_sliding_windows(
            grams,
            self.choices,
            lambda left, right, _: when(left < right, left).otherwise(right),
        )
        selected = zip_with(
            hashes, concat(array(lit(None).cast("long")), hashes), emit_if_changed
        )
        return minima.select(
            key_col, posexplode(selected).alias("first", "fingerprint")
        ).dropna(subset=["fingerprint"])


def _combine_sliding_windows(
    df: DataFrame, width: int, combine: Callable[[Column, Column, int], Column]
) -> DataFrame:
    """Combine every ``width`` consecutive ``hashes``, doubling the window at each step. Partial windows are null."""
    hashes, current_width = col("hashes"), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        shifted = F.slice(hashes, step + 1, size(hashes))
        df = df.withColumn(
            "hashes",
            zip_with(
                hashes, shifted, lambda left, right: combine(left, right, current_width)
            ),
        )
        current_width += step
    return df


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Annotate every row of ``documents`` with its overlap with ``benchmark`` (item_id, text).

    Words are matches of ``WORD_PATTERN`` after ASCII lowercasing. A window is ``window_words`` consecutive words of an
    item, or the whole item if it is shorter. A document word is a hit if it lies inside an occurrence of a window.
    Adds ``n_words``, ``n_hit``, the maximal ``spans`` of hits (zero-based word offsets, end exclusive), the sorted
    ``item_ids`` of the matching items, and ``contaminated``.

    Null or empty text has no words, on either side. Items with a null id still produce hits but are not listed, and
    duplicate items count once. Each document row is evaluated on its own text, even if its id is null or duplicated.
    Texts are never truncated. An empty benchmark produces no hits, an empty corpus produces an empty result, and
    input columns with the same names as the added columns are overwritten.
    """
    overlap_col = unique_column_name(documents, "overlap")
    with_counts = documents.withColumn("n_words", count_matches("text", WORD_PATTERN))
    overlap = col(overlap_col)
    output_columns = {
        "n_hit": coalesce(overlap["n_hit"], lit(0)),
        "spans": coalesce(overlap["spans"], array()),
        "item_ids": coalesce(overlap["item_ids"], array()),
        "contaminated": overlap.isNotNull(),
    }
    items = _tokenize_benchmark(benchmark, window_words)
    windows = _build_benchmark_windows(items.frame)
    overlaps = checkpoint_reliably(
        _summarise_occurrences(
            checkpoint_reliably(
                _find_occurrences(documents, items, windows, window_words)
            ),
            windows,
        )
    )
    return (
        attach(with_counts, document_key(), overlaps, overlap_col)
        .withColumns(output_columns)
        .drop(overlap_col)
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return, unchanged, the rows that ``find_contamination`` would not flag. Edge cases are handled the same way."""
    items = _tokenize_benchmark(benchmark, window_words)
    occurrences = _find_occurrences(
        documents, items, _build_benchmark_windows(items.frame), window_words
    )
    return anti_join_keys(
        documents,
        document_key(),
        checkpoint_reliably(occurrences.select("document").distinct()),
    )


def _tokenize() -> Column:
    return extract_matches(ascii_lower(null_to_empty("text")), WORD_PATTERN).alias(
        "words"
    )


def _extract_passage(start: Column, length: Column) -> Column:
    return array_join(F.slice("words", start + 1, length), " ")


def _tokenize_benchmark(benchmark: DataFrame, window_words: int) -> Materialized:
    """Materialize each item's ``words`` and window ``length``, recording the distinct lengths as a measure."""
    if window_words < 1:
        raise ValueError("A window needs at least one word.")
    items = benchmark.select("item_id", _tokenize()).withColumn(
        "length", least(size("words"), lit(window_words))
    )
    return materialize(items.where("length > 0"), lengths="collect_set(length)")


def _build_benchmark_windows(items: DataFrame) -> Materialized:
    """Materialize each distinct window as a ``passage``, with the ``item_ids`` that contain it."""
    starts = index_range(size("words") - col("length") + 1)
    passages = explode(
        transform(starts, lambda start: _extract_passage(start, col("length")))
    )
    windows = items.select("item_id", passages.alias("passage"))
    return materialize(
        windows.groupBy("passage").agg(
            sort_array(collect_set("item_id")).alias("item_ids")
        )
    )


def _group_lengths_by_scheme(
    lengths: list[int], window_words: int
) -> dict[Winnowing, list[int]]:
    """Group window lengths by winnowing scheme. Halving the guarantee limits the extra passes for short items."""
    schemes: dict[Winnowing, list[int]] = {}
    for length in sorted(lengths) or [window_words]:
        guarantee = window_words
        while guarantee > length:
            guarantee //= 2
        schemes.setdefault(Winnowing(guarantee), []).append(length)
    return schemes


def _find_candidate_windows(
    texts: DataFrame, items: DataFrame, scheme: Winnowing
) -> DataFrame:
    """Return the ``start`` and ``length`` of document windows whose prefix may match an item, based on fingerprints."""
    item_fingerprints = materialize(
        scheme.fingerprints(items, "length").select("fingerprint", "length").distinct()
    )
    matches = scheme.fingerprints(
        texts.select("document", _tokenize()), "document"
    ).join(prepare_join_side(item_fingerprints), "fingerprint")
    starts = explode(sequence("first", col("first") + scheme.choices - 1))
    return matches.select("document", starts.alias("start"), "length")


def _find_occurrences(
    documents: DataFrame, items: Materialized, windows: Materialized, window_words: int
) -> DataFrame:
    """Return the ``document``, ``start``, ``end`` and ``passage`` of every exact match of a benchmark window."""
    texts = select_keyed_texts(documents)
    hits = (
        _find_candidate_windows(
            texts, items.frame.where(col("length").isin(lengths)), scheme
        )
        for scheme, lengths in _group_lengths_by_scheme(
            list(items.measures["lengths"]), window_words
        ).items()
    )
    spans = collect_set(struct("start", "length")).alias("places")
    candidate_spans = checkpoint_reliably(
        reduce(DataFrame.unionByName, hits).groupBy("document").agg(spans)
    )
    candidate_passages = transform(
        F.filter(
            "places", lambda span: span["start"] + span["length"] <= size("words")
        ),
        lambda span: struct(
            span["start"].alias("start"),
            (span["start"] + span["length"]).alias("end"),
            _extract_passage(span["start"], span["length"]).alias("passage"),
        ),
    )
    candidates = bloom_prefilter(texts, col("document"), candidate_spans).join(
        prepare_join_side(candidate_spans), "document"
    )
    candidates = candidates.select("document", "places", _tokenize())
    benchmark_passages = prepare_join_side(
        windows.view(windows.frame.select("passage"))
    )
    return candidates.select("document", inline(candidate_passages)).join(
        benchmark_passages, "passage", "left_semi"
    )


def _summarise_occurrences(occurrences: DataFrame, windows: Materialized) -> DataFrame:
    """Aggregate occurrences per ``document`` into merged ``spans``, their word count ``n_hit``, and ``item_ids``."""
    window_spec = Window.partitionBy("document").orderBy("start", "end")
    previous_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = (
        occurrences.select("document", "start", "end")
        .distinct()
        .withColumn("opens", coalesce(col("start") > previous_max_end, lit(True)))
        .withColumn("span", count_if("opens").over(window_spec))
        .groupBy("document", "span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy("document")
        .agg(
            F.sum(col("end") - col("start")).alias("n_hit"),
            sort_array(collect_list(struct("start", "end"))).alias("spans"),
        )
    )
    # Adjacent windows usually belong to the same items, so deduplicate the id arrays before flattening them.
    item_ids = sort_array(array_distinct(flatten(collect_set("item_ids"))))
    matched_items = (
        occurrences.join(prepare_join_side(windows), "passage")
        .groupBy("document")
        .agg(item_ids.alias("item_ids"))
    )
    return spans.join(matched_items.hint("merge"), "document")
