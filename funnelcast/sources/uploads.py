"""Parse and validate uploaded session CSV files, stored as rows of ``(file_id, line_no, line_text)``.

Every file has its own header in line 1. Headers are joined to the data lines, so no file is collected into a single
partition and one large upload parallelizes as well as many small ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from funnelcast.functions.csv_text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    parse_flag,
    quoted_fields,
)
from funnelcast.functions.sql import alias_expressions, text, string_array_literal
from funnelcast.plans.joins import lookup_join
from funnelcast.plans.storage import materialize
from funnelcast.schema import LABEL, SIGNALS, TEXT_SIGNALS

KNOWN_COLUMNS = (*SIGNALS, LABEL)

NO_LABEL_COLUMN_ERROR = f"the file must contain a binary column named '{LABEL}'"
NO_HEADER_ERROR = "the file's header is missing or malformed"


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into typed signals, a label and a validation result.

    ``problem`` gives the reason a line cannot be used for training and is null for valid lines; ``malformed``
    distinguishes unparseable lines from those that only lack a label. Duplicate column names resolve to the first
    occurrence.
    """
    position_exprs = (
        f"CAST(array_position(names, '{name}') - 1 AS INT) AS {name}_at"
        for name in KNOWN_COLUMNS
    )
    file_layouts = materialize(
        _parse_headers(lines).selectExpr(
            "file_id", "size(names) AS width", *position_exprs
        )
    )

    def build_value_expr(name: str) -> str:
        field = f"get(fields, {name}_at)"
        return f"nullif({field}, '')" if name in TEXT_SIGNALS else parse_flag(field)

    error_expr = f"""CASE
        WHEN width IS NULL THEN {text(NO_HEADER_ERROR)}
        WHEN line_text = '' THEN 'the line is empty'
        WHEN fields IS NULL THEN 'the quoting is broken'
        WHEN size(fields) != width THEN 'the field count differs from the header'
        WHEN {LABEL}_at < 0 THEN {text(NO_LABEL_COLUMN_ERROR)}
        WHEN {build_value_expr(LABEL)} IS NULL THEN 'the label is not 0 or 1'
    END"""
    return lookup_join(_parse_records(lines), file_layouts, ["file_id"]).selectExpr(
        "file_id",
        "line_no",
        "line_text",
        *(f"{build_value_expr(name)} AS {name}" for name in KNOWN_COLUMNS),
        "width IS NULL OR fields IS NULL OR size(fields) != width AS malformed",
        f"{error_expr} AS problem",
    )


def refused_files(lines: DataFrame) -> DataFrame:
    """Return the files that lack a valid header or a label column, with the rejection reason."""
    return (
        _known_columns_by_file(lines)
        .where(f"NOT coalesce(array_contains(known, '{LABEL}'), false)")
        .selectExpr(
            "file_id",
            f"IF(known IS NULL, {text(NO_HEADER_ERROR)}, {text(NO_LABEL_COLUMN_ERROR)}) AS problem",
        )
    )


def file_report(lines: DataFrame) -> DataFrame:
    """Summarize each file: whether it has a label column, its signals, and line counts by validation result."""
    count_exprs = {
        "data_lines": "count(*)",
        "malformed_lines": "count_if(malformed)",
        "good_lines": "count_if(problem IS NULL)",
        "unlabelled_lines": "count_if(problem IS NOT NULL AND NOT malformed)",
        "positives": f"count_if(problem IS NULL AND {LABEL} = 1)",
    }
    line_counts = (
        parse_lines(lines).groupBy("file_id").agg(*alias_expressions(**count_exprs))
    )
    return (
        _known_columns_by_file(lines)
        .join(line_counts, "file_id", "left")
        .selectExpr(
            "file_id",
            f"coalesce(array_contains(known, '{LABEL}'), false) AS has_intent",
            f"concat_ws(',', array_remove(known, '{LABEL}')) AS features",
            *(f"coalesce({name}, 0) AS {name}" for name in count_exprs),
        )
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values, returning one row per file and column."""
    headers = materialize(_parse_headers(lines))
    column_counts = headers.bounding(
        headers.frame.selectExpr("file_id", "size(names) AS width")
    )
    values = (
        lookup_join(_parse_records(lines), column_counts, ["file_id"])
        .selectExpr(
            "file_id",
            "posexplode(IF(size(fields) = width, fields, NULL)) AS (position, value)",
        )
        .where("value != ''")
    )
    # Bitmask of the value types seen in a column: 1 boolean, 2 integer, 4 other number, 8 anything else.
    type_mask_expr = f"""bit_or(CASE
        WHEN value IN ('True', 'False') THEN 1
        WHEN value IN ('0', '1') OR value RLIKE {text(INTEGER_PATTERN)} THEN 2
        WHEN value RLIKE {text(DECIMAL_PATTERN)} THEN 4
        ELSE 8
    END)"""
    type_expr = f"decode({type_mask_expr}, 1, 'boolean', 2, 'integer', 4, 'double', 6, 'double', 'string')"
    types = values.groupBy("file_id", "position").agg(
        *alias_expressions(value_count="count(*)", found=type_expr)
    )
    return (
        headers.frame.selectExpr(
            "file_id", "posexplode(names) AS (position, column_name)"
        )
        .join(types, ["file_id", "position"], "left")
        .selectExpr(
            "file_id",
            "position + 1 AS column_no",
            "column_name",
            "coalesce(value_count, 0) AS value_count",
            "coalesce(found, 'empty') AS inferred_type",
            "coalesce(found IN ('boolean', 'string'), false) AS is_categorical",
        )
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    headers = lines.where("line_no = 1").selectExpr(
        "file_id", f"{quoted_fields('line_text')} AS names"
    )
    return headers.where("names IS NOT NULL")


def _parse_records(lines: DataFrame) -> DataFrame:
    return lines.where("line_no > 1").selectExpr(
        "*", f"{quoted_fields('line_text')} AS fields"
    )


def _known_columns_by_file(lines: DataFrame) -> DataFrame:
    """Return the known columns in each file's header, in ``KNOWN_COLUMNS`` order, or null without a valid header."""
    known_df = _parse_headers(lines).selectExpr(
        "file_id",
        f"array_intersect({string_array_literal(KNOWN_COLUMNS)}, names) AS known",
    )
    return lines.select("file_id").distinct().join(known_df, "file_id", "left")
