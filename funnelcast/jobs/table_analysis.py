"""Analyse, explain and convert exported intent tables. None of these jobs needs the sessions or a fitted model."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from funnelcast.functions.sql import quote_identifiers, alias_expressions
from funnelcast.functions.states import combination_label
from funnelcast.jobs.reporting import logger, set_aside
from funnelcast.operators.explain import TOP_FEATURES, Explanation
from funnelcast.operators.exported_tables import (
    IS_POSITIVE,
    STATE_COLUMN,
    LongTables,
    build_matrix_cells,
    parent_edges,
)
from funnelcast.operators.metrics import (
    USABLE,
    probability_quality,
    reliability_bins,
    round_metrics,
    score_histogram,
)
from funnelcast.plans.actions import run_concurrently
from funnelcast.plans.joins import lookup_join
from funnelcast.plans.storage import materialize
from funnelcast.schema import KEY, LABEL
from funnelcast.sources.artifacts import Artifacts
from funnelcast.sources.files import write_csv, write_document, write_table
from funnelcast.sources.wide_tables import WideTables, wide_lines


def build_inventory(artifacts: Artifacts) -> DataFrame:
    """Return the row counts of each model's exports and whether they are sufficient for ``run_analysis``."""
    keys = artifacts.long_tables.keys
    long_counts = artifacts.long_tables.rows.groupBy(*keys).agg(
        *alias_expressions(long_rows="count(*)", cells=f"count_if({IS_POSITIVE})")
    )
    wide_counts = artifacts.wide_lines.groupBy(*keys).agg(
        *alias_expressions(wide_lines="count(*)")
    )
    prediction_counts = artifacts.predictions.groupBy(*keys).agg(
        *alias_expressions(
            prediction_rows="count(*)",
            usable_predictions=f"count_if({USABLE})",
            sessions=f"count(DISTINCT {KEY})",
        )
    )
    count_columns = (
        "long_rows",
        "wide_lines",
        "prediction_rows",
        "usable_predictions",
        "sessions",
    )
    totals = {name: f"coalesce(sum({name}), 0)" for name in count_columns}
    return (
        long_counts.unionByName(wide_counts, allowMissingColumns=True)
        .unionByName(prediction_counts, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            *alias_expressions(
                **totals,
                analysable="coalesce(sum(usable_predictions) > 0 AND sum(cells) > 0, false)",
            )
        )
    )


def run_analysis(artifacts: Artifacts, output: str) -> DataFrame:
    """Write each model's top features, effects, first parent's sensitivity, metrics and reliability curve.

    Returns one summary row per model that has both a table and usable predictions.
    """
    tables = artifacts.long_tables
    predictions = artifacts.predictions
    explanation, metrics, _ = run_concurrently(
        predictions.sparkSession,
        lambda: Explanation(tables),
        lambda: materialize(
            probability_quality(score_histogram(predictions, tables.by), tables.by)
        ),
        lambda: _report_sizes(artifacts, output),
    )
    _write_reports(
        output,
        top_features=explanation.ranking(TOP_FEATURES),
        marginal_effects=explanation.effects(),
        sensitivity=explanation.first_parent_sensitivity(),
        metrics=round_metrics(metrics.frame),
        reliability=reliability_bins(predictions, tables.by),
    )
    return lookup_join(explanation.summary(), metrics, tables.by, "inner").drop(
        "positives"
    )


def run_explainer(tables: LongTables, output: str) -> DataFrame:
    """Write each model's overall mean, feature ranking, effects and edges.

    Returns the states of each model's most informative feature, ranked by their expected probability.
    """
    explanation = Explanation(tables)
    column_mapping = {"delta_vs_overall": "marginal_effect_vs_overall"}
    effects = (
        explanation.effects()
        .withColumnsRenamed(column_mapping)
        .orderBy(*tables.keys, "list_no")
    )
    _write_reports(
        output,
        overall=round_metrics(explanation.overall()),
        feature_ranking=explanation.ranking(),
        marginal_effects=effects,
        edges=parent_edges(tables),
    )
    return explanation.top_feature_sensitivity().withColumnsRenamed(column_mapping)


def run_long_to_wide(tables: LongTables, output: str) -> DataFrame:
    """Write each table as wide-format CSV lines and return the matrix cells."""
    cells = materialize(build_matrix_cells(tables)).frame
    write_table(wide_lines(cells, LABEL, tables.by), f"{output}/wide_lines")
    return cells.selectExpr(
        *tables.keys,
        f"state AS {STATE_COLUMN}",
        "CAST(combination_no + 1 AS INT) AS column_no",
        f"{combination_label('parents', 'parent_states')} AS column_label",
        "prob",
    )


def run_wide_to_long(
    lines: DataFrame, by: Sequence[str], output: str, quoting: bool = False
) -> DataFrame:
    """Write and return wide tables as long-format CSV rows, quarantining unparseable tables with the reason.

    Archived lines are never quoted. Enable ``quoting`` to read lines written by ``run_long_to_wide``.
    """
    tables = WideTables(lines, by, quoting=quoting)
    long_rows = tables.cells().selectExpr(
        *quote_identifiers(by),
        "line_no",
        "column_no",
        f"state AS {STATE_COLUMN}",
        f"{combination_label('parents', 'parent_states')} AS parent_states",
        "prob",
    )
    written, _ = run_concurrently(
        lines.sparkSession,
        lambda: write_csv(long_rows, f"{output}/long_rows.csv"),
        lambda: set_aside(tables.skipped(), "unreadable tables", f"{output}/skipped"),
    )
    return written


def _report_sizes(artifacts: Artifacts, output: str) -> None:
    inputs = {
        "long_rows": artifacts.long_tables.rows,
        "wide_lines": artifacts.wide_lines,
        "predictions": artifacts.predictions,
    }
    row_counts = {name: df.count() for name, df in inputs.items()}
    logger.info("Input sizes: %s", row_counts)
    write_document(
        artifacts.predictions.sparkSession, row_counts, f"{output}/input_sizes.json"
    )


def _write_reports(output: str, **reports: DataFrame) -> None:
    spark = next(iter(reports.values())).sparkSession
    run_concurrently(
        spark,
        *(
            partial(write_csv, df, f"{output}/{name}.csv")
            for name, df in reports.items()
        ),
    )
