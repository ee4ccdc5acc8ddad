"""DuckDB reference SQL for the fitting queries."""

from itertools import combinations

from funnelcast.queries.shared_sql import (
    COMPLETE_SESSIONS,
    FUNNEL_GRAPH_EDGES,
    LABELLED_SESSIONS,
    LABELLED_BEHAVIOUR,
    SIGNAL_LIST,
    combination_count_sql,
    pointwise_information_sql,
    intent_table_sql,
    network_ctes,
    state_rows_sql,
)
from funnelcast.schema import BEHAVIOUR_EDGES, SIGNALS

FIT_FUNNEL_NETWORK = (
    f"WITH {network_ctes(LABELLED_SESSIONS, FUNNEL_GRAPH_EDGES, 1)} SELECT * FROM cells"
)

FIT_CUSTOM_NETWORK = (
    f"WITH {network_ctes(LABELLED_BEHAVIOUR, BEHAVIOUR_EDGES, 10)} SELECT * FROM cells"
)

INTENT_CPT_DENSE = f"""
WITH {network_ctes(LABELLED_SESSIONS, FUNNEL_GRAPH_EDGES, 1)}
SELECT dense_rank() OVER (ORDER BY {", ".join(f"{name}::VARCHAR" for name in sorted(SIGNALS))}) - 1 AS combination_no,
    intent::VARCHAR AS intent_state, {", ".join(f"{name}::VARCHAR AS {name}" for name in SIGNALS)}, n, prob
FROM cpt_intent
"""

CPT_NO_PARENTS = f"""
SELECT state::VARCHAR AS intent_state, (count(*) FILTER (intent = state) + 0.5) / (count(*) + 1) AS prob
FROM {LABELLED_SESSIONS}, (SELECT unnest([0, 1]) AS state) GROUP BY state
"""

INTENT_CPT_PER_SHOP = f"""
SELECT shop_id, {SIGNAL_LIST}, n, positives, q::BIGINT AS q, (positives + 0.5 / q) / (n + 1 / q) AS p_intent
FROM (SELECT shop_id, {SIGNAL_LIST}, count(*) AS n, sum(intent)::BIGINT AS positives FROM {COMPLETE_SESSIONS} GROUP BY ALL)
JOIN (SELECT shop_id, {combination_count_sql(SIGNALS)} AS q FROM {COMPLETE_SESSIONS} GROUP BY ALL) USING (shop_id)
"""

INTENT_CPT_MANY_STATES = f"SELECT * FROM {intent_table_sql(LABELLED_SESSIONS, ['shop_id', 'campaign', 'page_views', *SIGNALS])}"

INTENT_CPT_INCREMENTAL = f"""
SELECT {SIGNAL_LIST}, n, positives, last_loaded_on, p_intent FROM {intent_table_sql(COMPLETE_SESSIONS)}
JOIN (SELECT {SIGNAL_LIST}, max(loaded_on) AS last_loaded_on FROM {COMPLETE_SESSIONS} GROUP BY ALL) USING ({SIGNAL_LIST})
"""

OBSERVED_MUTUAL_INFORMATION = f"""
WITH states AS (
    SELECT *, 1 AS weight FROM {state_rows_sql(LABELLED_SESSIONS, [*SIGNALS, "logged_in", "page_views", "campaign", "shop_id"])}
)
SELECT *, row_number() OVER (ORDER BY round(mi_bits, 12) DESC, feature)::INT AS feature_rank FROM (
    SELECT feature, sum(w)::BIGINT AS sessions, count(DISTINCT state) AS state_count, sum(w * bits) / sum(w) AS mi_bits
    FROM {pointwise_information_sql("states", "feature", "state", "intent")} GROUP BY ALL
)
"""

_SIGNAL_PAIRS = " UNION ALL ".join(
    f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, {a}::VARCHAR AS a, {b}::VARCHAR AS b, intent, count(*) AS weight "
    f"FROM {LABELLED_SESSIONS} WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY ALL"
    for a, b in combinations(sorted(SIGNALS), 2)
)

SIGNAL_DEPENDENCIES = f"""
WITH pairs AS ({_SIGNAL_PAIRS})
SELECT * FROM (
    SELECT feature_a, feature_b, sum(w)::BIGINT AS sessions, sum(w * bits) / sum(w) AS mi_bits
    FROM {pointwise_information_sql("pairs", "feature_a, feature_b", "a", "b")} GROUP BY ALL
) JOIN (
    SELECT feature_a, feature_b, sum(w * bits) / sum(w) AS mi_given_intent_bits
    FROM {pointwise_information_sql("pairs", "feature_a, feature_b, intent", "a", "b")} GROUP BY ALL
) USING (feature_a, feature_b)
"""
