"""Simple DuckDB reference implementations of the corpus queries. Each covers the output columns it can reproduce."""

SECRET_COUNTS = r"""
SELECT doc_id,
    len(list_filter(
        regexp_extract_all(
            text, '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2
        ),
        lambda found: length(found) >= 12
    )) AS n_assign,
    len(list_filter(regexp_extract_all(text, 'AKIA[A-Z0-9]+'), lambda found: length(found) >= 18)) AS n_access,
    len(list_filter(regexp_extract_all(text, '[0-9a-f]+'), lambda found: length(found) >= 16)) AS n_hex,
    sha256(text) AS blob_id
FROM (SELECT doc_id, coalesce(text, '') AS text FROM documents)
"""

NUMBERED_TEXTS_CTE = """
texts AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text FROM documents)
"""


def _ascii_lower_sql(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _passages_sql(table: str, ngram_size: int) -> str:
    """Build a subquery that expands each row's ``words`` into n-grams (``passage``) with start positions (``place``).

    N-grams near the end of a row may contain fewer than ``ngram_size`` words.
    """
    return f"""(
        SELECT row_no, place, list(word) OVER (
            PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING
        ) AS passage
        FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM {table})
    )"""


BENCHMARK_OVERLAP = rf"""
WITH {NUMBERED_TEXTS_CTE},
split AS (SELECT *, regexp_extract_all({_ascii_lower_sql("text")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM texts),
items AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, item_id,
        regexp_extract_all({_ascii_lower_sql("text")}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM benchmark
),
windows AS MATERIALIZED (
    SELECT item_id, passage, len(passage) AS width FROM items JOIN {_passages_sql("items", 10)} USING (row_no)
    WHERE len(passage) = 10 OR place = 1
),
places AS (
    SELECT row_no, place, passage[:width] AS passage FROM {_passages_sql("split", 10)}, (SELECT DISTINCT width FROM windows)
),
hits AS (SELECT row_no, item_id, unnest(range(place, place + width)) AS word FROM places JOIN windows USING (passage)),
totals AS (
    SELECT row_no, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(item_id::VARCHAR))) AS item_ids
    FROM hits GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(item_ids), 0) AS n_items,
    sha256(coalesce(array_to_string(item_ids, ','), '')) AS items_sha256, n_hit IS NOT NULL AS contaminated
FROM split LEFT JOIN totals USING (row_no)
"""

QUALITY_COUNTS = rf"""
WITH {NUMBERED_TEXTS_CTE},
split AS (
    SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(text, chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM texts
),
repeated AS (SELECT * FROM {_passages_sql("split", 3)} QUALIFY count(*) OVER (PARTITION BY row_no, passage) > 1),
covered AS (
    SELECT row_no, count(DISTINCT word) AS n
    FROM (SELECT row_no, unnest(range(place, place + 3)) AS word FROM repeated) GROUP BY row_no
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row_no)
"""

JACCARD_GROUPS = rf"""
WITH RECURSIVE {NUMBERED_TEXTS_CTE},
split AS (SELECT row_no, regexp_extract_all({_ascii_lower_sql("text")}, '[^\x20\x09-\x0D]+') AS words FROM texts),
shingles AS MATERIALIZED (
    SELECT DISTINCT row_no, passage FROM {_passages_sql("split", 4)} WHERE len(passage) = 4 OR place = 1
),
sets AS MATERIALIZED (
    SELECT row_no, doc_id, count(passage) AS size FROM texts LEFT JOIN shingles USING (row_no) GROUP BY ALL
),
postings AS (SELECT * FROM sets JOIN shingles USING (row_no)),
links AS MATERIALIZED (
    SELECT one.doc_id AS one, other.doc_id AS other
    FROM postings one JOIN postings other ON one.passage = other.passage AND one.doc_id != other.doc_id
    GROUP BY one.row_no, other.row_no, one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
),
reached AS (
    SELECT one AS doc_id, other FROM links
    UNION SELECT doc_id, links.other FROM reached JOIN links ON reached.other = links.one
)
SELECT doc_id, size AS n_shingles, least(doc_id, smallest) AS component_id
FROM sets LEFT JOIN (SELECT doc_id, min(other) AS smallest FROM reached GROUP BY doc_id) USING (doc_id)
"""

DEDUPLICATED_LINES = rf"""
WITH {NUMBERED_TEXTS_CTE},
lines AS (
    SELECT row_no, doc_id, unnest(string_split(text, chr(10))) AS line,
        generate_subscripts(string_split(text, chr(10)), 1) AS place
    FROM texts
),
keyed AS (
    SELECT *, {_ascii_lower_sql(r"regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g')")} AS line_key FROM lines
),
judged AS (
    SELECT *, length(line_key) >= 10 AND count(DISTINCT doc_id) OVER same >= 2
        AND doc_id IS DISTINCT FROM min(doc_id) OVER same AS dropped
    FROM keyed WINDOW same AS (PARTITION BY line_key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged GROUP BY row_no, doc_id
"""
