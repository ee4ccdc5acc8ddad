"""DuckDB reference SQL for the data preparation queries."""

from funnelcast.queries.shared_sql import (
    DAILY_SESSIONS,
    LABELLED_SESSIONS,
    SIGNAL_LIST,
    latest_messages_sql,
    split_ctes,
    state_rows_sql,
)
from funnelcast.schema import SIGNALS, TRACKER_COLUMN_MAPPING


def quartile_bin_sql(column: str, train: str) -> str:
    """Build an expression that bins a float column by the quartiles of its finite values in ``train``."""
    inner_edges = f"""(
        SELECT list_filter(list_distinct(quartiles), lambda edge: edge > low AND edge < high) FROM (
            SELECT quantile_cont({column}, [0.25, 0.5, 0.75]) AS quartiles, min({column}) AS low, max({column}) AS high
            FROM {train} WHERE isfinite({column})
        )
    )"""
    bin_index = " + ".join(
        f"coalesce({inner_edges}[{i}] < {column}, false)::INT" for i in (1, 2, 3)
    )
    return f"CASE WHEN isfinite({column}) THEN {bin_index} END"


SESSIONS_FROM_EVENTS = f"SELECT * FROM {DAILY_SESSIONS}"

UNIFY_VOCABULARIES = f"""
SELECT 'web' AS origin, session_id, {SIGNAL_LIST}, intent FROM {LABELLED_SESSIONS}
UNION
SELECT 'behaviour', session_id, {", ".join(TRACKER_COLUMN_MAPPING.get(name, name) for name in SIGNALS)}, intent
FROM behaviour_sessions WHERE intent IN (0, 1)
"""

SELECT_FEATURES = f"SELECT session_id, {SIGNAL_LIST}, intent FROM {LABELLED_SESSIONS}"

TABLE_PROFILE = """
WITH cleaned AS (
    SELECT * REPLACE (
        if(isnan(dwell_seconds), NULL, dwell_seconds) AS dwell_seconds,
        if(isnan(cart_value), NULL, cart_value) AS cart_value
    ) FROM web_sessions
), counted AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM cleaned) ON COLUMNS(*) INTO NAME column_name VALUE non_null)
SELECT column_name, ordinal_position::INT AS column_no,
    CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
        ELSE lower(data_type) END AS data_type,
    (SELECT count(*) FROM web_sessions) AS row_count, non_null,
    (SELECT count(*) FROM web_sessions) - non_null AS missing
FROM counted JOIN information_schema.columns USING (column_name) WHERE table_name = 'web_sessions'
"""

STATE_DOMAINS = f"""
SELECT feature AS variable_name, state, row_number() OVER (PARTITION BY feature ORDER BY state) - 1 AS ordinal,
    count(*) AS sessions
FROM {state_rows_sql(LABELLED_SESSIONS, [*SIGNALS, "logged_in", "page_views", "campaign", "intent"])} GROUP BY feature, state
"""

FEED_STATE_DRIFT = f"""
WITH sides AS (
    SELECT {SIGNAL_LIST}, false AS live FROM {LABELLED_SESSIONS}
    UNION ALL SELECT {SIGNAL_LIST}, true FROM {latest_messages_sql("session_feed")}
), counted AS (
    SELECT feature, state, count(*) FILTER (NOT live) AS train_rows, count(*) FILTER (live) AS live_rows
    FROM {state_rows_sql("sides", SIGNALS)} GROUP BY ALL
)
SELECT *, train_rows / nullif(sum(train_rows) OVER (PARTITION BY feature), 0) AS train_share,
    live_rows / nullif(sum(live_rows) OVER (PARTITION BY feature), 0) AS live_share, train_rows = 0 AS is_unknown
FROM counted
"""

DISCRETIZE_SESSIONS = f"""
SELECT session_id, {", ".join(f"{name}::VARCHAR AS {name}" for name in SIGNALS)},
    logged_in::INT::VARCHAR AS logged_in, page_views::VARCHAR AS page_views,
    {quartile_bin_sql("dwell_seconds", LABELLED_SESSIONS)} AS dwell_bin, {quartile_bin_sql("cart_value", LABELLED_SESSIONS)} AS cart_bin, intent
FROM web_sessions
"""

LABEL_ENCODE = """
SELECT session_id,
    if(traffic_source IS NULL, NULL, dense_rank() OVER (ORDER BY traffic_source NULLS LAST) - 1) AS traffic_source_code,
    if(device IS NULL, NULL, dense_rank() OVER (ORDER BY device NULLS LAST) - 1) AS device_code,
    if(campaign IS NULL, NULL, dense_rank() OVER (ORDER BY campaign NULLS LAST) - 1) AS campaign_code
FROM web_sessions
"""

STRATIFIED_SPLIT = f"""
WITH {split_ctes(LABELLED_SESSIONS)}
SELECT session_id, intent, if(held_out, 'validation', 'train') AS subset FROM split
"""
