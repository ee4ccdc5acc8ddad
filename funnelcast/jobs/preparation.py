"""Prepare training tables and save the artifacts needed to apply the same preprocessing to new sessions."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from funnelcast.jobs.reporting import logger, quarantine_unlabelled
from funnelcast.operators.discretize import (
    compute_float_edges,
    with_bins,
    with_string_states,
)
from funnelcast.operators.sessions import normalize_signal_names, filter_labelled
from funnelcast.operators.split import assign_holdout
from funnelcast.operators.states import (
    ordered_states,
    profile_columns,
    with_ordinal_codes,
)
from funnelcast.plans.actions import run_concurrently
from funnelcast.schema import HELD_OUT_SHARE, KEY, LABEL, SEED
from funnelcast.sources.files import write_document, write_table
from funnelcast.sources.outputs import edges_path
from funnelcast.sources.tables import SIGNAL_COLUMNS

PREVIEW_ROWS = 5


def run_inspection(sessions: DataFrame) -> DataFrame:
    """Log the sessions with the smallest ids, and return the table's profile."""
    # Collect the ids first so the scan of all columns can skip nearly every row group.
    preview_ids = [
        key
        for (key,) in sessions.select(KEY).orderBy(KEY).limit(PREVIEW_ROWS).collect()
    ]
    for session in (
        sessions.where(sessions[KEY].isin(preview_ids))
        .orderBy(KEY)
        .limit(PREVIEW_ROWS)
        .collect()
    ):
        logger.info("%s", session.asDict())
    return profile_columns(sessions)


def run_discretization(
    sessions: DataFrame, features: Sequence[str], output: str
) -> DataFrame:
    """Return all sessions with float features binned at the labelled sessions' quartiles and the rest as strings.

    The bin edges are written to ``edges.json`` so that ``with_bins`` can apply them to new sessions.
    """
    bin_edges = compute_float_edges(filter_labelled(sessions), features)
    write_document(sessions.sparkSession, bin_edges, edges_path(output))
    return with_string_states(
        with_bins(sessions, bin_edges),
        [name for name in features if name not in bin_edges],
    )


def run_label_encoding(
    sessions: DataFrame, features: Sequence[str], output: str
) -> DataFrame:
    """Add a dense ``<feature>_code`` per feature, in sorted order, and write the mappings to the ``codes`` table."""
    states = ordered_states(sessions, features)
    stored_codes = write_table(states.frame, f"{output}/codes")
    return with_ordinal_codes(sessions, states.view(stored_codes), features)


def run_split(
    sessions: DataFrame, output: str, share: float = HELD_OUT_SHARE, seed: int = SEED
) -> DataFrame:
    """Assign each labelled session a ``subset``, 'train' or 'validation', and quarantine the unlabelled ones."""
    split, _ = run_concurrently(
        sessions.sparkSession,
        lambda: assign_holdout(filter_labelled(sessions), share, seed),
        lambda: quarantine_unlabelled(sessions, output),
    )
    return split.selectExpr(
        "* EXCEPT (held_out)", "IF(held_out, 'validation', 'train') AS subset"
    )


def merge_source(
    sessions: DataFrame,
    origin: str,
    output: str,
    column_mapping: Mapping[str, str] | None = None,
) -> None:
    """Write one tracker's labelled sessions to the merged table using the canonical signal names.

    Each source overwrites its own partition, so the merge is idempotent.
    """
    if not re.fullmatch(r"\w+", origin):
        raise ValueError(
            f"An origin names a folder and must be a single word, not '{origin}'."
        )
    renamed = normalize_signal_names(filter_labelled(sessions), column_mapping or {})
    run_concurrently(
        sessions.sparkSession,
        lambda: write_table(renamed, f"{output}/sessions/origin={origin}"),
        lambda: quarantine_unlabelled(sessions, f"{output}/set_aside/{origin}"),
    )


def read_merged(spark: SparkSession, output: str) -> DataFrame:
    """Read the sessions from all merged sources, including their ``origin``."""
    schema = f"{KEY} BIGINT, {SIGNAL_COLUMNS}, {LABEL} INT, origin STRING"
    merged = spark.read.schema(schema).parquet(f"{output}/sessions")
    return merged.selectExpr("origin", "* EXCEPT (origin)")
