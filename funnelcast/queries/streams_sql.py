"""DuckDB reference SQL for the final output of the streaming queries, computed in batch over the full feed."""

from funnelcast.queries.shared_sql import (
    FINAL_LABELS,
    FUNNEL_GRAPH_EDGES,
    HAS_ALL_SIGNALS,
    LABELLED_SESSIONS,
    SCORED_MESSAGES,
    intent_table_sql,
    latest_messages_sql,
    network_scores_sql,
    network_ctes,
)

STREAM_SCORE_SESSIONS = f"""
WITH {network_ctes(LABELLED_SESSIONS, FUNNEL_GRAPH_EDGES, 1)}
SELECT DISTINCT message_id, session_id, p_intent FROM {network_scores_sql("session_feed")}
"""

STREAM_LATEST_SCORES = f"""
SELECT session_id, message_id, sent_at, model_id, p_intent FROM {latest_messages_sql(SCORED_MESSAGES)}
"""

STREAM_HOURLY_INTENT = f"""
SELECT shop_id, date_trunc('hour', sent_at) AS hour_start, count(*) AS messages, count(p_intent) AS scored,
    count(*) FILTER (p_intent >= 0.5) AS high_intent, avg(p_intent) AS mean_p
FROM {SCORED_MESSAGES} WHERE shop_id IS NOT NULL GROUP BY ALL
"""

STREAM_HIGH_INTENT_SESSIONS = f"""
SELECT * FROM (
    SELECT session_id, message_id, sent_at, shop_id, p_intent,
        row_number() OVER (PARTITION BY session_id ORDER BY sent_at, message_id) - 1 AS messages_before
    FROM {SCORED_MESSAGES}
) WHERE p_intent >= 0.5 QUALIFY messages_before = min(messages_before) OVER (PARTITION BY session_id)
"""

STREAM_LIVE_QUALITY = f"""
SELECT model_id, sent_at::DATE AS sent_on, count(*) AS sessions, avg(p_intent) AS mean_pred, avg(intent) AS emp_rate,
    avg(pow(p_intent - intent, 2)) AS brier
FROM {latest_messages_sql(SCORED_MESSAGES)} JOIN {FINAL_LABELS} USING (session_id) WHERE p_intent IS NOT NULL GROUP BY ALL
"""

STREAM_CPT_REFRESH = f"""
WITH live AS (
    SELECT * FROM {latest_messages_sql("session_feed")} JOIN {FINAL_LABELS} USING (session_id) WHERE {HAS_ALL_SIGNALS}
)
SELECT * EXCLUDE (q) FROM {intent_table_sql("live")}
"""
