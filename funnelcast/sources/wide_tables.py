"""Read and write CPTs in wide CSV format, represented as rows of ``(<table keys>, line_no, line_text)``::

device,desktop,desktop,mobile,mobile        one line per parent
used_search,0,1,0,1
intent_state,,,,                            the marker line
0,0.9,0.7,0.95,0.8                          one line per state of the node
1,0.1,0.3,0.05,0.2
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from funnelcast.functions.csv_text import (
    to_csv_field,
    parse_decimal,
    plain_fields,
    quoted_fields,
)
from funnelcast.functions.sql import quote_identifiers, alias_expressions, text
from funnelcast.plans.joins import lookup_join
from funnelcast.plans.storage import materialize
from funnelcast.schema import LABEL, NO_PARENTS

# Lines are built and parsed in chunks of this many columns, to limit both the number and size of shuffled rows.
COLUMNS_PER_CHUNK = 256


def wide_lines(cells: DataFrame, node: str, by: Sequence[str] = ()) -> DataFrame:
    """Format dense CPTs of any width as CSV lines, keyed by ``by`` and ``line_no``.

    ``cells`` has ``parents``, ``parent_states``, ``combination_no``, ``state``, ``state_no`` and ``prob``; both
    indexes are 0-based. The header lines are derived from the cells of the first state. A field is quoted only
    if it contains a comma, a quote or a line break.
    """

    def build_line_expr(line_no: str, label: str, fields: str) -> str:
        return f"struct({line_no} AS line_no, {to_csv_field(label)} AS label, array_join({fields}, ',') AS piece)"

    parent_line = build_line_expr(
        "i + 1L",
        "parent",
        f"transform(entries, entry -> {to_csv_field('entry.heading[i]')})",
    )
    padding = (
        f"array_repeat(IF(size(parents) = 0, {text(NO_PARENTS)}, ''), size(entries))"
    )
    marker_line = build_line_expr("size(parents) + 1L", text(f"{node}_state"), padding)
    state_line = build_line_expr(
        "size(parents) + 2L + state_no", "state", "entries.cell"
    )
    header_lines = f"IF(state_no = 0, array_append(transform(parents, (parent, i) -> {parent_line}), {marker_line}), array())"
    entry_expr = """struct(
        combination_no, coalesce(CAST(prob AS STRING), '') AS cell, IF(state_no = 0, parent_states, NULL) AS heading
    )"""
    keys = quote_identifiers(by)
    return (
        cells.groupBy(
            *keys,
            *alias_expressions(strip=f"combination_no div {COLUMNS_PER_CHUNK}"),
            "state_no",
            "state",
        )
        .agg(
            *alias_expressions(
                parents="first(parents)",
                entries=f"sort_array(collect_list({entry_expr}))",
            )
        )
        .selectExpr(
            *keys, "strip", f"inline(array_append({header_lines}, {state_line}))"
        )
        .groupBy(*keys, "line_no")
        .agg(
            *alias_expressions(
                line_text="concat_ws(',', first(label), sort_array(collect_list(struct(strip, piece))).piece)"
            )
        )
    )


def write_wide_csv(lines: DataFrame, path: str) -> None:
    """Write one table's ``wide_lines`` output as text, sorted by line number."""
    lines.orderBy("line_no").select("line_text").write.mode("overwrite").text(path)


def positive_position_expr(label: str, position: str) -> str:
    """Build a SQL aggregate over a variable's states that returns the position of the positive (purchase) state.

    Picks the first state labelled '1', then the first maximum if all labels are numeric, and otherwise the last state.
    """
    numeric_label = parse_decimal(label)
    argmax_expr = f"IF(count({numeric_label}) = count(*), max_by({position}, struct({numeric_label}, -{position})), NULL)"
    return f"coalesce(min({position}) FILTER (WHERE {label} = '1'), {argmax_expr}, max({position}))"


class WideTables:
    """Parse wide-format tables and validate their structure. Invalid tables appear only in ``skipped``.

    Lines are split on every comma unless ``quoting`` is set, which enables quoted fields.
    """

    def __init__(
        self,
        lines: DataFrame,
        by: Sequence[str] = (),
        node: str = LABEL,
        quoting: bool = False,
    ) -> None:
        self._by = list(by)
        self._keys = quote_identifiers(by)
        split_expr = (quoted_fields if quoting else plain_fields)("line_text")
        parsed = lines.selectExpr(
            *self._keys, "line_no", f"{split_expr} AS fields"
        ).selectExpr("*", "fields[0] AS label")
        is_marker = f"label = {text(f'{node}_state')}"
        error_expr = f"""CASE
            WHEN count(fields) < count(*) THEN 'a line is malformed'
            WHEN min(size(fields)) != max(size(fields)) THEN 'the lines differ in their field counts'
            WHEN count_if({is_marker}) != 1 THEN {text(f'not exactly one line starts with {node}_state')}
        END"""
        marker_expr = f"min(line_no) FILTER (WHERE {is_marker})"
        self._shapes = materialize(
            parsed.groupBy(*self._keys).agg(
                *alias_expressions(marker=marker_expr, problem=error_expr)
            )
        )
        self._lines = lookup_join(parsed, self._shapes, by).where("problem IS NULL")

    def skipped(self) -> DataFrame:
        """Return the tables that failed validation, with the reason."""
        return self._shapes.frame.where("problem IS NOT NULL").drop("marker")

    def cells(self) -> DataFrame:
        """Unpivot to one row per state line and column, with the column's parents and their states in line order."""
        offsets_expr = f"IF(size(fields) > 1, sequence(1, size(fields) - 1, {COLUMNS_PER_CHUNK}), array())"
        chunks_expr = f"transform({offsets_expr}, start -> struct(start, slice(fields, start + 1, {COLUMNS_PER_CHUNK}) AS strip))"
        chunks = self._lines.selectExpr(
            *self._keys, "line_no", "marker", "label", f"inline({chunks_expr})"
        )
        # Transpose the parent lines' chunks into one array of parent states per column.
        transpose_expr = "transform(above[0].strip, (unused, i) -> transform(above, line -> line.strip[i]))"
        headers = materialize(
            chunks.where("line_no < marker")
            .groupBy(*self._keys, "start")
            .agg(
                *alias_expressions(
                    above="sort_array(collect_list(struct(line_no, label, strip)))"
                )
            )
            .selectExpr(
                *self._keys,
                "start",
                "above.label AS parents",
                f"{transpose_expr} AS headings",
            )
        )
        return (
            lookup_join(chunks.where("line_no > marker"), headers, [*self._by, "start"])
            .selectExpr("*", "coalesce(headings, array()) AS heading")
            .selectExpr(
                "*", "posexplode(arrays_zip(strip, heading)) AS (position, cell)"
            )
            .selectExpr(
                *self._keys,
                "line_no",
                "start + position AS column_no",
                "label AS state",
                "coalesce(parents, array()) AS parents",
                "coalesce(cell.heading, array()) AS parent_states",
                f"{parse_decimal('cell.strip')} AS prob",
            )
        )

    def positive_cells(self) -> DataFrame:
        """Return the probability of the positive (purchase) state, one row per table column."""
        state_lines = self._lines.where("line_no > marker")
        positive_lines = state_lines.groupBy(*self._keys).agg(
            *alias_expressions(positive=positive_position_expr("label", "line_no"))
        )
        return (
            lookup_join(state_lines, self._shapes.bounding(positive_lines), self._by)
            .where("line_no = positive")
            .selectExpr(
                *self._keys,
                "label",
                "posexplode(slice(fields, 2, size(fields))) AS (position, cell)",
            )
            .selectExpr(
                *self._keys,
                "position + 1 AS column_no",
                "label AS positive_state",
                f"{parse_decimal('cell')} AS p_positive",
            )
        )
