"""DuckDB reference SQL for the scoring queries."""

from funnelcast.queries.preparation_sql import quartile_bin_sql
from funnelcast.queries.shared_sql import (
    COMPLETE_SESSIONS,
    DAILY_SESSIONS,
    FUNNEL_GRAPH_EDGES,
    LABELLED_SESSIONS,
    LABELLED_BEHAVIOUR,
    SIGNAL_LIST,
    joint_match_condition,
    metrics_sql,
    network_scores_sql,
    network_ctes,
    evidence_match_condition,
    split_ctes,
    state_rows_sql,
    table_scores_sql,
)
from funnelcast.schema import BEHAVIOUR_EDGES, FLAGS, SIGNALS

_ATTRIBUTES = (
    "filtering_actions",
    "search_use",
    "checkout_behaviour",
    "basket_activity",
)
_FULL_FUNNEL = network_ctes(LABELLED_SESSIONS, FUNNEL_GRAPH_EDGES, 1)
_SPLIT_BEHAVIOUR_NETWORK = (
    f"{split_ctes(LABELLED_BEHAVIOUR)}, {network_ctes('train', BEHAVIOUR_EDGES, 10)}"
)

FUNNEL_NETWORK_JOB = f"""
WITH {split_ctes(LABELLED_SESSIONS)}, {network_ctes("train", FUNNEL_GRAPH_EDGES, 1)}
SELECT session_id, p_intent, intent AS y FROM {network_scores_sql("held")}
"""

EVENT_SESSIONS_JOB = f"""
WITH {split_ctes(f"(SELECT * FROM {DAILY_SESSIONS} WHERE segment IS NOT NULL)", "user_id, session_date")}
SELECT user_id, session_date, session_id, p_intent, y
FROM {table_scores_sql("held", "train", ["viewed", "clicked", "signed_up", "had_error", "prior_purchaser", "segment"])}
"""

ATTRIBUTE_TABLE_JOB = f"""
WITH {_SPLIT_BEHAVIOUR_NETWORK}
SELECT feature AS attribute, CASE state WHEN '0' THEN 'No' WHEN '1' THEN 'Yes' ELSE state END AS attribute_value,
    round_even(sum(p * intent) / sum(p), 2) AS intent_high, round_even(sum(p * (1 - intent)) / sum(p), 2) AS intent_low
FROM {state_rows_sql("joint", _ATTRIBUTES)} GROUP BY feature, state
"""

EXPLICIT_NETWORK_REPORT_JOB = f"""
WITH {_SPLIT_BEHAVIOUR_NETWORK}, scored AS (
    SELECT 'BayesNet' AS model, round(p_intent, 12) AS p_intent, intent AS y FROM {network_scores_sql("held", _ATTRIBUTES)}
)
SELECT model, tn, fp, fn, tp, round_even(accuracy, 4) AS accuracy, round_even(precision_score, 4) AS precision_score,
    round_even(recall, 4) AS recall, round_even(f1, 4) AS f1, round_even(auroc, 4) AS roc_auc,
    round_even(aupr, 4) AS pr_auc, round_even(log_loss, 4) AS log_loss, round_even(brier, 4) AS brier
FROM {metrics_sql("scored", "model")}
"""

SCORE_FULL_EVIDENCE = f"""
WITH {split_ctes(COMPLETE_SESSIONS)}
SELECT session_id, p_intent, y FROM {table_scores_sql("held", "train")}
"""

SCORE_WITH_BINNED_FLOATS = f"""
WITH {split_ctes(f"(SELECT * FROM {COMPLETE_SESSIONS} WHERE isfinite(dwell_seconds) AND isfinite(cart_value))")},
binned AS MATERIALIZED (
    SELECT *, {quartile_bin_sql("dwell_seconds", "train")} AS dwell_bin, {quartile_bin_sql("cart_value", "train")} AS cart_bin
    FROM split
), binned_train AS (SELECT * FROM binned WHERE NOT held_out)
SELECT session_id, dwell_bin, cart_bin, y, p_intent
FROM {table_scores_sql("binned", "binned_train", [*SIGNALS, "dwell_bin", "cart_bin"])} WHERE held_out
"""

SCORE_MISSING_EVIDENCE = f"""
WITH {_FULL_FUNNEL}
SELECT session_id, {" + ".join(f"({name} IS NULL)::INT" for name in SIGNALS)} AS missing_signals, p_intent
FROM {network_scores_sql("web_sessions")}
"""

SCORE_EXPLICIT_NETWORK = f"""
WITH {network_ctes(LABELLED_BEHAVIOUR, BEHAVIOUR_EDGES, 10)}
SELECT DISTINCT session_id, p_intent, (round(p_intent, 12) >= 0.5)::INT AS y_pred
FROM {network_scores_sql("behaviour_sessions", _ATTRIBUTES)}
"""

_GUESSES = " UNION ALL ".join(
    f"SELECT e.*, '{name}' AS feature, joint.{name}::VARCHAR AS state, sum(p) AS mass "
    f"FROM evidence e JOIN joint ON {joint_match_condition()} WHERE e.{name} IS NULL GROUP BY ALL"
    for name in SIGNALS
)

MISSING_SIGNAL_POSTERIORS = f"""
WITH {_FULL_FUNNEL}, evidence AS (SELECT DISTINCT {SIGNAL_LIST} FROM web_sessions), guesses AS ({_GUESSES})
SELECT session_id, feature, state, mass / sum(mass) OVER (PARTITION BY session_id, feature) AS prob
FROM web_sessions JOIN guesses ON {evidence_match_condition("web_sessions", "guesses")}
"""

FUNNEL_ATTRIBUTE_POSTERIORS = f"""
WITH {_FULL_FUNNEL}
SELECT * FROM (
    SELECT feature, state, sum(p) AS p_state, sum(p * intent) / sum(p) AS p_intent
    FROM {state_rows_sql("joint", SIGNALS)} GROUP BY ALL
) JOIN (
    SELECT feature, state, count(*) AS sessions, avg(intent) AS observed_rate
    FROM {state_rows_sql(LABELLED_SESSIONS, SIGNALS)} GROUP BY ALL
) USING (feature, state)
"""

SESSION_SCORE_REASONS = f"""
WITH {_FULL_FUNNEL}, whole AS MATERIALIZED (SELECT * FROM {network_scores_sql("web_sessions")} WHERE known),
hidden AS MATERIALIZED (
    SELECT session_id, p_intent AS p_whole, feature, state,
        {", ".join(f"if(feature = '{name}', NULL, {name}) AS {name}" for name in SIGNALS)}
    FROM {state_rows_sql("whole", SIGNALS)}
)
SELECT session_id, p_whole AS p_intent, feature AS top_feature, state AS top_state, partial.p_intent AS p_without
FROM {network_scores_sql("hidden")} AS partial
QUALIFY row_number() OVER (
    PARTITION BY session_id ORDER BY round(abs(partial.p_intent - p_whole), 12) DESC, feature
) = 1
"""

WHAT_IF_RESCORE = f"""
WITH {_FULL_FUNNEL}, forced AS MATERIALIZED (
    SELECT scenario_id, p_intent AS p_before, {", ".join(f"coalesce(w.{name}, s.{name}) AS {name}" for name in SIGNALS)}
    FROM {network_scores_sql("web_sessions")} s, what_if_scenarios w
)
SELECT scenario_id, count(*) AS sessions, avg(p_before) AS mean_before, avg(p_intent) AS mean_after,
    count(*) FILTER (round(p_before, 12) < 0.5 AND round(p_intent, 12) >= 0.5) AS crossed_up,
    count(*) FILTER (round(p_before, 12) >= 0.5 AND round(p_intent, 12) < 0.5) AS crossed_down
FROM {network_scores_sql("forced")} GROUP BY ALL
"""

_SWITCHED = " UNION ALL ".join(
    f"SELECT * REPLACE ({value} AS {flag}), '{flag}' AS feature, {value} AS switch FROM {COMPLETE_SESSIONS}"
    for flag in FLAGS
    for value in (0, 1)
)

TOGGLE_EFFECTS = f"""
SELECT feature, count(*) FILTER (switch = 1) AS sessions, avg(p_intent) FILTER (switch = 1) AS mean_on,
    avg(p_intent) FILTER (switch = 0) AS mean_off, mean_on - mean_off AS effect
FROM {table_scores_sql(f"({_SWITCHED})", COMPLETE_SESSIONS)} GROUP BY feature
"""

TOP_SESSIONS_PER_SHOP = f"""
WITH {_FULL_FUNNEL}
SELECT shop_id, row_number() OVER (
        PARTITION BY shop_id ORDER BY round(p_intent, 12) DESC, started_at DESC NULLS LAST, session_id
    )::INT AS shop_rank, session_id, p_intent
FROM {network_scores_sql("web_sessions")} WHERE shop_id IS NOT NULL AND intent = 0 QUALIFY shop_rank <= 20
"""
