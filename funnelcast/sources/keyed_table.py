"""A Parquet table that supports upserts in steps numbered 0, 1, 2, ..., for batch loads and micro-batches.

Each step writes one directory, ``steps-<first>-<last>``, and never modifies an earlier one, so retrying a failed step
is idempotent and readers never see a partial write. Most directories hold one step's changed rows. Every 16th step
compacts the changes of the last 16, every 256th those of the last 256, and so on, which keeps both read and write
amplification logarithmic in the number of steps. A directory superseded by a later compaction can be deleted.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from funnelcast.functions.sql import quote_identifiers, alias_expressions
from funnelcast.plans.joins import filter_by_keys
from funnelcast.plans.ordering import get_latest_rows
from funnelcast.plans.storage import Materialized, materialize
from funnelcast.sources.files import glob_paths

STEPS_PER_MERGE = 16


@dataclass(frozen=True)
class KeyedTable:
    """A table with primary key ``keys``. A row that fails the ``keep`` predicate is a tombstone that deletes its key.

    Data skipping works best for lookups when the first key column increases over time.
    """

    spark: SparkSession
    path: str
    columns: str
    keys: Sequence[str]
    keep: str = "true"
    steps_per_merge: int = STEPS_PER_MERGE

    def read(
        self, before: int | None = None, only: Materialized | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one ``before`` a step, optionally filtered to the keys in ``only``."""
        step_dirs = self._folders(before)
        if not step_dirs:
            return self.spark.createDataFrame([], self.columns).limit(0)
        df = self._scan(step_dirs)
        if only is not None:
            df = filter_by_keys(
                df, only, [key for key in self.keys if key in only.frame.columns]
            )
        if len(step_dirs) > 1:
            df = get_latest_rows(df, self.keys, ["_step"])
        return df.where(self.keep).drop("_step")

    def upsert(self, changes: DataFrame, step: int) -> None:
        """Update or insert rows. ``changes`` must contain at most one row per key."""
        span = 1
        while (step + 1) % (span * self.steps_per_merge) == 0:
            span *= self.steps_per_merge
        first_step = step + 1 - span
        df = changes.selectExpr("*", f"{step}L AS _step")
        if first_step < step:
            df = get_latest_rows(
                self._scan(self._folders(step, first_step)).unionByName(df),
                self.keys,
                ["_step"],
            )
        if first_step == 0:
            df = df.where(self.keep)
        (
            df.sortWithinPartitions(*quote_identifiers(self.keys))
            .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
            .parquet(f"{self.path}/steps-{first_step}-{step}", mode="overwrite")
        )

    def add(self, deltas: DataFrame, step: int, **agg_overrides: str) -> None:
        """Aggregate ``deltas`` into the stored rows by key. Columns are summed unless listed in ``agg_overrides``."""
        agg_exprs = {
            name: agg_overrides.get(name, f"sum({name})")
            for name in deltas.columns
            if name not in self.keys
        }

        def aggregate_by_key(df: DataFrame) -> DataFrame:
            return df.groupBy(*quote_identifiers(self.keys)).agg(
                *alias_expressions(**agg_exprs)
            )

        changes = aggregate_by_key(deltas)
        if step > 0:
            batch_totals = materialize(changes)
            changes = aggregate_by_key(
                self.read(before=step, only=batch_totals).unionByName(
                    batch_totals.frame
                )
            )
        self.upsert(changes, step)

    def _scan(self, step_dirs: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(f"{self.columns}, _step BIGINT").parquet(
            *step_dirs
        )

    def _folders(self, before: int | None, since: int = 0) -> list[str]:
        """List the committed directories that cover each step in ``[since, before)`` exactly once.

        If ``before`` is None, the range extends through the last committed step.
        """
        success_markers = glob_paths(self.spark, f"{self.path}/steps-*/_SUCCESS")
        step_ranges = (
            re.search(r"steps-(\d+)-(\d+)/_SUCCESS$", marker).groups()
            for marker in success_markers
        )
        start_by_end = {int(end): int(start) for start, end in step_ranges}
        end = max(start_by_end, default=-1) if before is None else before - 1
        step_dirs = []
        while end >= since:
            if end not in start_by_end:
                raise FileNotFoundError(
                    f"Step {end} of the table {self.path} is missing."
                )
            step_dirs.append(f"{self.path}/steps-{start_by_end[end]}-{end}")
            end = start_by_end[end] - 1
        return step_dirs
