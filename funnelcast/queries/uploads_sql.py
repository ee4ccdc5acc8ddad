"""DuckDB reference SQL for the queries over uploaded files."""

from funnelcast.schema import FLAGS, SIGNALS, TEXT_SIGNALS

_PARSED = """
fielded AS (
    SELECT file_id, line_no, CASE
        WHEN line_text != '' AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+')
        THEN list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
            lambda field: if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
        )
    END AS fields
    FROM session_csv_lines
), headers AS (SELECT file_id, any_value(fields) FILTER (line_no = 1) AS names FROM fielded GROUP BY ALL),
records AS (
    SELECT *, coalesce(len(fields) = len(names), false) AS well_formed
    FROM fielded JOIN headers USING (file_id) WHERE line_no > 1
)"""


def _parse_flag_sql(name: str) -> str:
    field = f"fields[list_position(names, '{name}')]"
    return f"CASE WHEN {field} IN ('0', '0.0', 'False') THEN 0 WHEN {field} IN ('1', '1.0', 'True') THEN 1 END"


SCAN_LABELLED_CSV = f"""
WITH {_PARSED}
SELECT file_id, line_no,
    {", ".join(f"nullif(fields[list_position(names, '{name}')], '') AS {name}" for name in TEXT_SIGNALS)},
    {", ".join(f"{_parse_flag_sql(name)} AS {name}" for name in (*FLAGS, "intent"))}
FROM records WHERE well_formed AND intent IS NOT NULL
"""

CSV_FILE_REPORT = f"""
WITH {_PARSED}, verdicts AS (SELECT file_id, well_formed, {_parse_flag_sql("intent")} AS intent FROM records)
SELECT file_id, coalesce(list_contains(names, 'intent'), false) AS has_intent,
    concat_ws(',', {", ".join(f"if(list_contains(names, '{name}'), '{name}', NULL)" for name in SIGNALS)}) AS features,
    count(well_formed) AS data_lines, count(*) FILTER (NOT well_formed) AS malformed_lines,
    count(intent) FILTER (well_formed) AS good_lines,
    count(*) FILTER (well_formed AND intent IS NULL) AS unlabelled_lines,
    count(*) FILTER (well_formed AND intent = 1) AS positives
FROM headers LEFT JOIN verdicts USING (file_id) GROUP BY file_id, names
"""

CSV_COLUMN_TYPES = rf"""
WITH {_PARSED},
named AS (SELECT file_id, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS column_name FROM headers),
cells AS (
    SELECT file_id, generate_subscripts(fields, 1) AS column_no, nullif(unnest(fields), '') AS cell
    FROM records WHERE well_formed
)
SELECT file_id, named.column_no, column_name, count(cell) AS value_count, CASE
        WHEN count(cell) = 0 THEN 'empty'
        WHEN bool_and(cell IN ('True', 'False')) THEN 'boolean'
        WHEN bool_and(regexp_full_match(cell, '[+-]?\d+')) THEN 'integer'
        WHEN bool_and(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')) THEN 'double'
        ELSE 'string'
    END AS inferred_type, inferred_type IN ('boolean', 'string') AS is_categorical
FROM named LEFT JOIN cells USING (file_id, column_no) GROUP BY file_id, named.column_no, column_name
"""
