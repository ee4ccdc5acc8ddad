"""Ingest uploaded CSV files and train one network per file."""

from __future__ import annotations

from pyspark.sql import DataFrame

from funnelcast.jobs.reporting import compute_quality_metrics, set_aside
from funnelcast.operators.inference import score
from funnelcast.operators.network import (
    count_patterns,
    build_dense_cpts,
    fit_funnel,
    to_long_format,
)
from funnelcast.operators.split import assign_holdout
from funnelcast.plans.actions import run_concurrently
from funnelcast.schema import HELD_OUT_SHARE, LABEL, SEED, SIGNALS
from funnelcast.sources.files import write_table
from funnelcast.sources.uploads import KNOWN_COLUMNS, parse_lines, refused_files

FILE_KEY = ("file_id",)


def run_ingestion(lines: DataFrame, output: str) -> DataFrame:
    """Parse each line once into the typed ``lines`` table and return the partition of accepted sessions.

    An invalid upload does not block the others. Rejected lines and files are recorded, with the reason, in the
    ``verdict=quarantined`` partition and the ``refused_files`` table.
    """
    parsed = parse_lines(lines).selectExpr(
        *FILE_KEY,
        "line_no",
        *KNOWN_COLUMNS,
        "IF(problem IS NULL, NULL, line_text) AS line_text",
        "problem",
        "IF(problem IS NULL, 'accepted', 'quarantined') AS verdict",
    )
    written, _ = run_concurrently(
        lines.sparkSession,
        lambda: write_table(parsed, f"{output}/lines", partition_by=["verdict"]),
        lambda: set_aside(
            refused_files(lines),
            f"files without a column named '{LABEL}'",
            f"{output}/refused_files",
        ),
    )
    return written.where("verdict = 'accepted'").select(
        *FILE_KEY, "line_no", *KNOWN_COLUMNS
    )


def run_upload_networks(
    lines: DataFrame, output: str, seed: int = SEED, share: float = HELD_OUT_SHARE
) -> DataFrame:
    """Split each file, fit the funnel on its available signals, and return the held-out predictions.

    All files are processed in a single query plan keyed by ``file_id``, as are the written predictions, metrics and
    intent tables. A signal with no training values is excluded from that file's network.
    """
    split = assign_holdout(
        run_ingestion(lines, output), share, seed, key="line_no", by=FILE_KEY
    )
    counts = count_patterns(split, [*FILE_KEY, *SIGNALS, LABEL, "held_out"])
    networks = fit_funnel(
        counts.where("NOT held_out"), by=FILE_KEY, drop_unobserved=True
    )

    def evaluate() -> DataFrame:
        scored = score(
            networks, split.where("held_out"), counts.frame.where("held_out")
        )
        written = write_table(
            scored.selectExpr(*FILE_KEY, "line_no", "p_intent", f"{LABEL} AS y"),
            f"{output}/predictions",
        )
        write_table(compute_quality_metrics(written, FILE_KEY), f"{output}/metrics")
        return written

    predictions, _ = run_concurrently(
        lines.sparkSession,
        evaluate,
        lambda: write_table(
            to_long_format(build_dense_cpts(networks, LABEL), LABEL, SIGNALS, FILE_KEY),
            f"{output}/intent_tables",
        ),
    )
    return predictions
