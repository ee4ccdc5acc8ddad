"""Detect each file's licence from its notices, falling back to the licence file in its nearest ancestor directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_repeat,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    explode,
    flatten,
    get,
    inline,
    lit,
    log,
    max_by,
    regexp_count,
    sha2,
    shiftleft,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from funnelcast.llm.frames import (
    attach,
    prepare_join_side,
    unique_column_name,
    checkpoint_reliably,
)
from funnelcast.llm.text import (
    ascii_lower,
    split_lines,
    extract_matches,
    null_to_empty,
    index_range,
)
from funnelcast.plans.storage import materialize

MIN_SIMILARITY = 0.45

# The SPDX value for a licence that could not be determined.
UNKNOWN_LICENSE = "NOASSERTION"

# Common licence file names, such as LICENSE, COPYING.txt and LICENSE-MIT.
LICENSE_FILE_PATTERN = r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:[-_][a-z0-9-]+(?:\.\d+)?)?(?:\.(?:txt|md|rst|lesser))?$"

# Keywords that flag a line as possibly part of a licence notice.
NOTICE_KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|rights reserved|permission|redistribut|warrant|public domain|free software"

# Keyword lines, or their enclosing blocks, are merged into one notice if at most this many lines separate them.
MAX_NOTICE_GAP = 3

# Comment prefixes in common languages, excluding C preprocessor directives.
COMMENT_START_PATTERN = (
    r"\A[\s\x{FEFF}]*(?:/[/*]|[*;%!']|--|<!--|\(\*|\{-|\"{3}|\.\. |(?i:rem|dnl)\b"
    r"|#(?!(?:include|import|define|undef|pragma|if|ifn?def|else|endif)\b))"
)

# Matches one line with its line feed, or all lines of a block comment up to its closing delimiter or the end of text.
LINE_OR_COMMENT_PATTERN = (
    r"(?s)(?:[ \t\x{FEFF}]*+(?:"
    + "|".join(
        rf"{opening}.*?(?:{closing}|(?=\n\z))"
        for opening, closing in (
            (r"/\*", r"\*/"),
            ("<!--", "-->"),
            (r"\(\*\s", r"\*\)"),
            ("(\"{3}|'{3})", r"\1"),
        )
    )
    + r"))?[^\n]*+\n"
)


def scan_licenses(
    files: DataFrame, templates: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Match ``files`` (path, text) against ``templates`` (license, text), adding licence columns and dropping ``text``.

    Notices are located anywhere in a file by keyword. Keyword lines are compared both alone and with their enclosing
    paragraphs and comment blocks; a licence file is also compared as a whole. The best match with a cosine similarity
    of at least ``min_similarity`` sets the file's own licence, but a passage never overrides an enclosing passage that
    matches a different licence. A file without its own licence inherits from the nearest ancestor directory that has
    licence files. Multiple licences are combined with AND, and a licence file that matches no template counts as
    ``UNKNOWN_LICENSE`` and still shadows those higher up. Paths are slash-separated and start with the repository.

    Adds ``license``, ``license_origin`` (own or inherited), ``license_similarity`` (the minimum, if several) and
    ``license_directory`` (the directory inherited from); all are null for a file without a licence.

    Null or empty text has no notice. Files with a null path are excluded from inheritance. Template ties are broken by
    licence name. Each row is matched on its own text, even if its path is duplicated. Text is never truncated. Empty
    inputs produce no rows or no licences, and input columns with the same names as the added ones are overwritten.
    """
    passages_col, own_col, inherited_col = (
        unique_column_name(files, base_name)
        for base_name in ("passages", "own", "above")
    )
    is_license_file = coalesce(col("path").rlike(LICENSE_FILE_PATTERN), lit(False))
    file_passages = checkpoint_reliably(
        _with_passages(files, is_license_file, passages_col).drop("text")
    )

    digest = unhex(sha2(to_json(passages_col), 256))
    contents = file_passages.where(size(passages_col) > 0).select(
        digest.alias("content"), passages_col
    )
    best_matches = checkpoint_reliably(
        _detect_file_licenses(
            contents.select("content", inline(passages_col)).distinct(),
            templates,
            min_similarity,
        )
    )
    # Most files have no notice and would share one join key, so exclude them from the join to avoid skew.
    without_notices = file_passages.where(size(passages_col) == 0)
    matched = (
        attach(
            file_passages.where(size(passages_col) > 0), digest, best_matches, own_col
        )
        .unionByName(without_notices, True)
        .drop(passages_col)
    )

    license_files = matched.where(is_license_file).select(
        _directory_parts().alias("directory"), col(own_col).alias("own")
    )
    nearest_licenses = _find_nearest_licenses(
        file_passages.select(_directory_parts().alias("directory")).distinct(),
        license_files,
    )
    own_match = col(own_col)
    inherited_match = col(inherited_col)["nearest"]
    output_columns = {
        "license": coalesce(own_match["license"], inherited_match["license"]),
        "license_origin": when(own_match.isNotNull(), "own").when(
            inherited_match.isNotNull(), "inherited"
        ),
        "license_similarity": coalesce(
            own_match["similarity"], inherited_match["similarity"]
        ),
        "license_directory": when(
            own_match.isNull(), array_join(inherited_match["directory"], "/")
        ),
    }
    return (
        attach(matched, _directory_parts(), nearest_licenses, inherited_col)
        .withColumns(output_columns)
        .drop(own_col, inherited_col)
    )


def find_best_templates(passages: DataFrame, templates: DataFrame) -> DataFrame:
    """For each ``content``, return the ``license`` and ``similarity`` of the best template match across its texts.

    Uses TF-IDF over word unigrams and bigrams: (1 + ln count) times the smoothed IDF. IDF is computed from the
    templates only, so a file's licence never depends on other input files. Out-of-vocabulary terms are weighted like
    the rarest ones. Vectors are stored as (term, weight) rows, so the join only pairs vectors that share a term.
    """
    distinct_templates = materialize(
        templates.select("license", "text").dropna().distinct()
    )
    template_terms = _compute_term_weights(
        distinct_templates.frame.select(_text_key("license").alias("template"), "text"),
        "template",
    )

    def compute_idf(doc_frequency: Column) -> Column:
        return 1 + log((1 + distinct_templates.rows) / (1 + doc_frequency))

    term_idf = materialize(
        template_terms.groupBy("term").agg(compute_idf(count("*")).alias("idf"))
    )

    def build_unit_vectors(terms: DataFrame, key_col: str) -> DataFrame:
        weight = col("weight") * coalesce("idf", compute_idf(lit(1)))
        norm = sqrt(F.sum(weight * weight).over(Window.partitionBy(key_col)))
        with_idf = terms.join(prepare_join_side(term_idf), "term", "left")
        return with_idf.select(key_col, "term", (weight / norm).alias(f"in_{key_col}"))

    template_vectors = materialize(build_unit_vectors(template_terms, "template"))
    # Repartition by passage once so that term counts, norms and dot products need no further shuffle.
    partitioned_passages = passages.select(
        _text_key("content").alias("passage"), "text"
    ).repartition("passage")
    cosine = F.round(F.sum(col("in_passage") * col("in_template")), 9)
    return (
        build_unit_vectors(
            _compute_term_weights(partitioned_passages, "passage"), "passage"
        )
        .join(prepare_join_side(template_vectors), "term")
        .groupBy("passage", "template")
        .agg((-cosine).alias("distance"))
        .groupBy("passage.content")
        .agg(F.min(struct("distance", "template.license")).alias("best"))
        .select("content", "best.license", (-col("best.distance")).alias("similarity"))
    )


def _detect_file_licenses(
    passages: DataFrame, templates: DataFrame, min_similarity: float
) -> DataFrame:
    """For each ``content``, return the ``license`` and ``similarity`` of its best-matching passage.

    Passages that conflict with an enclosing passage are ignored, because one licence can contain another: without its
    third clause, BSD-3-Clause closely matches BSD-2-Clause.
    """
    keyed_passages = passages.select(
        struct("content", "first", "last").alias("content"), "text"
    )
    matches = find_best_templates(keyed_passages, templates).where(
        col("similarity") >= min_similarity
    )
    running_window = Window.partitionBy("content").orderBy("first")
    outermost_match = F.max(struct("last", -col("first"), "license")).over(
        running_window
    )
    return (
        matches.select("content.*", "license", "similarity")
        .withColumn("widest", outermost_match["license"])
        .where("license = widest")
        .groupBy("content")
        .agg(
            F.min(struct((-col("similarity")).alias("distance"), "license")).alias(
                "best"
            )
        )
        .select("content", "best.license", (-col("best.distance")).alias("similarity"))
    )


def _with_passages(
    files: DataFrame, include_full_text: Column, output_col: str
) -> DataFrame:
    """Add each file's candidate passages as (first, last, text), where first and last are line numbers.

    Seeds are spans of nearby keyword lines. Each is emitted on its own, since a short notice can appear inside a long
    paragraph, and also expanded to its enclosing paragraphs, comment blocks and paragraphs within comments. Where
    ``include_full_text`` is true, the entire file is emitted as a passage too.
    """
    base_names = "lines cues seeds worded commented both paragraphs blocks sections runs around".split()
    temp_cols = [unique_column_name(files, base_name) for base_name in base_names]
    (
        lines,
        keyword_spans,
        seeds,
        text_mask,
        comment_mask,
        comment_text_mask,
        *expanded_cols,
        runs,
        enclosing_spans,
    ) = temp_cols
    n_lines = size(lines)
    has_keyword = size(keyword_spans) > 0

    keyword_indices = F.filter(
        index_range(n_lines), lambda i: col(lines)[i].rlike(NOTICE_KEYWORD_PATTERN)
    )
    rows = (
        files.withColumn(lines, split_lines("text"))
        .withColumn(keyword_spans, transform(keyword_indices, lambda i: _span(i, i)))
        .withColumn(seeds, _merge_nearby_spans(col(keyword_spans)))
        .withColumn(
            text_mask,
            when(
                has_keyword, transform(lines, lambda line: line.rlike(r"[\p{L}\p{N}]"))
            ),
        )
        .withColumn(comment_mask, when(has_keyword, _comment_mask("text")))
        .withColumn(
            comment_text_mask,
            zip_with(
                text_mask,
                comment_mask,
                lambda has_text, is_comment: has_text & is_comment,
            ),
        )
    )

    def expand_seed(seed: Column) -> Column:
        return _span(
            col(enclosing_spans)[seed["first"]]["first"],
            col(enclosing_spans)[seed["last"]]["last"],
        )

    for mask_col, spans_col in zip(
        (text_mask, comment_mask, comment_text_mask), expanded_cols, strict=True
    ):
        rows = (
            rows.withColumn(runs, when(has_keyword, _group_marked_lines(col(mask_col))))
            .withColumn(
                enclosing_spans,
                flatten(
                    transform(runs, lambda run: array_repeat(run, _span_length(run)))
                ),
            )
            .withColumn(spans_col, transform(seeds, expand_seed))
        )

    def with_text(span: Column) -> Column:
        return span.withField(
            "text",
            array_join(F.slice(lines, span["first"] + 1, _span_length(span)), "\n"),
        )

    full_text_spans = when(
        include_full_text, array(_span(lit(0), n_lines - 1))
    ).otherwise(array())
    all_spans = concat(
        full_text_spans,
        seeds,
        *expanded_cols,
        *(_merge_nearby_spans(col(spans_col)) for spans_col in expanded_cols),
    )
    return rows.withColumn(
        output_col, transform(_deduplicate_spans(all_spans), with_text)
    ).drop(*temp_cols)


def _comment_mask(text_col: str) -> Column:
    """Return a boolean array indicating whether each line is part of a comment."""

    def build_chunk_mask(chunk: Column) -> Column:
        return array_repeat(
            chunk.rlike(COMMENT_START_PATTERN), regexp_count(chunk, lit("\n"))
        )

    return flatten(
        transform(
            extract_matches(concat(text_col, lit("\n")), LINE_OR_COMMENT_PATTERN),
            build_chunk_mask,
        )
    )


def _span(first: Column, last: Column) -> Column:
    return struct(first.cast("int").alias("first"), last.cast("int").alias("last"))


def _span_length(span: Column) -> Column:
    return span["last"] - span["first"] + 1


def _group_marked_lines(mask: Column) -> Column:
    """Group consecutive lines flagged in ``mask`` into spans. Every other line gets a single-line span."""

    def find_boundaries(step: int) -> Column:
        return F.filter(
            index_range(size(mask)),
            lambda i: ~(mask[i] & get(mask, i + step)).eqNullSafe(True),
        )

    return zip_with(find_boundaries(-1), find_boundaries(1), _span)


def _merge_nearby_spans(spans: Column) -> Column:
    """Merge sorted spans that are separated by at most ``MAX_NOTICE_GAP`` lines."""

    def exceeds_max_gap(left: Column, right: Column) -> Column:
        return coalesce(right["first"] - left["last"] > MAX_NOTICE_GAP + 1, lit(True))

    start_spans = F.filter(
        spans, lambda span, i: exceeds_max_gap(get(spans, i - 1), span)
    )
    end_spans = F.filter(
        spans, lambda span, i: exceeds_max_gap(span, get(spans, i + 1))
    )
    return zip_with(
        start_spans, end_spans, lambda start, end: _span(start["first"], end["last"])
    )


def _deduplicate_spans(spans: Column) -> Column:
    """Remove duplicate spans. They are packed into longs first, since Spark deduplicates structs pairwise."""
    packed_spans = transform(
        spans, lambda span: shiftleft(span["first"].cast("long"), 32) + span["last"]
    )
    return transform(
        array_distinct(packed_spans),
        lambda packed: _span(shiftright(packed, 32), packed % (1 << 32)),
    )


def _text_key(key_col: str) -> Column:
    return struct(key_col, xxhash64("text").alias("text_hash"))


def _compute_term_weights(texts: DataFrame, key_col: str) -> DataFrame:
    words = col("words")
    bigrams = transform(
        index_range(size(words) - 1), lambda i: concat_ws(" ", words[i], words[i + 1])
    )
    return (
        texts.select(
            key_col,
            extract_matches(ascii_lower(col("text")), "[a-z0-9]+").alias("words"),
        )
        .select(key_col, explode(concat(words, bigrams)).alias("term"))
        .groupBy(key_col, "term")
        .agg((1 + log(count("*"))).alias("weight"))
    )


def _directory_parts() -> Column:
    """Return the directory components of ``path``, starting from the root."""
    return extract_matches("path", "([^/]++)/", 1)


def _find_nearest_licenses(
    directories: DataFrame, license_files: DataFrame
) -> DataFrame:
    """For each ``directory``, return the ``nearest`` ancestor (or itself) that has licence files, with its licences."""
    license_expr = array_join(
        sort_array(collect_set(coalesce("own.license", lit(UNKNOWN_LICENSE)))), " AND "
    )
    directory_licenses = license_files.groupBy(col("directory").alias("ancestor")).agg(
        license_expr.alias("license"), F.min("own.similarity").alias("similarity")
    )
    ancestors = transform(
        index_range(size("directory") + 1), lambda depth: F.slice("directory", 1, depth)
    )
    ancestor_license = struct(
        col("ancestor").alias("directory"), "license", "similarity"
    )
    return checkpoint_reliably(
        directories.select("directory", explode(ancestors).alias("ancestor"))
        .join(prepare_join_side(checkpoint_reliably(directory_licenses)), "ancestor")
        .groupBy("directory")
        .agg(max_by(ancestor_license, size("ancestor")).alias("nearest"))
    )
