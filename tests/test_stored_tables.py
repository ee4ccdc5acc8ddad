"""Incrementally updated tables stay correct when steps are retried or interrupted."""

import pytest

from funnelcast.jobs import incremental
from funnelcast.jobs.incremental import IncrementalIntentTable
from funnelcast.queries import fitting_sql
from funnelcast.sources.keyed_table import KeyedTable
from funnelcast.sources.literals import literal_table
from funnelcast.sources.tables import read_table
from tests.comparing import assert_same_rows, run_sql
from tests.odd_data import read_rows

STOCK_SCHEMA = "item STRING, amount BIGINT"


def test_totals_are_correct_across_compactions_and_retried_steps(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        STOCK_SCHEMA,
        ["item"],
        keep="amount > 0",
        steps_per_merge=2,
    )
    assert_same_rows(table.read(), [])
    deltas = [
        [("a", 1), ("a", 1), (None, 5), ("b", 1)],
        [("a", -2), ("c", 1)],
        [(None, 1)],
        [("a", 7), ("b", -1)],
    ]
    deltas += [[("c", -1)], [], [("d", 2)]]
    for step in (0, 1, 2, 2, 3, 3, 4, 5, 6):
        table.add(literal_table(spark, deltas[step], STOCK_SCHEMA), step)
    assert_same_rows(table.read(before=2), [(None, 5), ("b", 1), ("c", 1)])
    assert_same_rows(table.read(before=4), [(None, 6), ("a", 7), ("c", 1)])
    assert_same_rows(table.read(), [(None, 6), ("a", 7), ("d", 2)])
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {
        "steps-0-3",
        "steps-4-5",
        "steps-6-6",
    }


def test_uncommitted_step_is_not_visible_to_readers(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), STOCK_SCHEMA, ["item"])
    for step in (0, 1):
        table.upsert(literal_table(spark, [("a", step)], STOCK_SCHEMA), step)
    (tmp_path / "steps-1-1" / "_SUCCESS").unlink()
    assert_same_rows(table.read(), [("a", 0)])
    with pytest.raises(FileNotFoundError, match="Step 1"):
        table.read(before=2)


def test_interrupted_load_resumes_without_double_counting(
    spark, data_dir, tmp_path, monkeypatch
):
    sessions = read_table(spark, data_dir, "web_sessions")
    load_dates = sorted(
        {row["loaded_on"] for row in read_rows(data_dir, "web_sessions")}
    )
    table = IncrementalIntentTable(spark, str(tmp_path))
    table.merge(sessions, load_dates[:30])
    after_first_load = table.read().toArrow()

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(incremental, "write_document", raise_interrupted)
        table.merge(sessions, load_dates[30:50])
    table.merge(sessions, load_dates[:30])
    assert table.merged_days() == set(load_dates[:30])
    assert_same_rows(table.read(), after_first_load)

    IncrementalIntentTable(spark, str(tmp_path)).catch_up(sessions, loads=1)
    assert_same_rows(
        table.read(), run_sql(fitting_sql.INTENT_CPT_INCREMENTAL, data_dir)
    )
