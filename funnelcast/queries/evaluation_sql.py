"""DuckDB reference SQL for the evaluation queries."""

from funnelcast.queries.shared_sql import (
    COMPLETE_SESSIONS,
    FINAL_LABELS,
    FOLD_EXPR,
    HAS_ALL_SIGNALS,
    LOG_LOSS,
    SCORED_MESSAGES,
    SIGNAL_LIST,
    USABLE_PREDICTIONS,
    metrics_sql,
    combination_count_sql,
    latest_messages_sql,
    split_ctes,
    state_rows_sql,
    table_scores_sql,
)
from funnelcast.schema import SIGNALS

_PER_MODEL = metrics_sql(USABLE_PREDICTIONS, "model_id")
_SESSION_SCORES = """(
    SELECT model_id, session_id, max(p_intent) AS p_intent FROM past_predictions WHERE p_intent BETWEEN 0 AND 1
    GROUP BY ALL
)"""

PROBABILITY_METRICS = (
    f"SELECT model_id, n, positives, auroc, aupr, brier FROM {_PER_MODEL}"
)

CLASSIFICATION_SUMMARY = f"""
SELECT model_id, tn, fp, fn, tp, accuracy, precision_score, recall, f1,
    auroc AS roc_auc, aupr AS pr_auc, log_loss, brier
FROM {_PER_MODEL}
"""

THRESHOLD_PREDICT = (
    f"SELECT *, (p_intent >= 0.5)::INT AS y_pred FROM {USABLE_PREDICTIONS}"
)

RELIABILITY_CURVE = f"""
WITH binned AS (
    SELECT *, least(len(list_filter(range(11), lambda i: i * 0.1::DOUBLE <= p_intent)) - 1, 9)::INT AS bin_no
    FROM {USABLE_PREDICTIONS}
)
SELECT model_id, bin_no, bin_no * 0.1::DOUBLE AS bin_left, (bin_no + 1) * 0.1::DOUBLE AS bin_right, count(*) AS n,
    avg(p_intent) AS mean_pred, avg(y) AS emp_rate
FROM binned GROUP BY model_id, bin_no
"""

THRESHOLD_CURVE = f"""
WITH points AS (
    SELECT DISTINCT model_id, dense_rank() OVER falling AS point_no, p_intent AS threshold,
        (sum(y) OVER falling)::BIGINT AS tp, (sum(1 - y) OVER falling)::BIGINT AS fp,
        sum(y) OVER model AS positives, sum(1 - y) OVER model AS negatives
    FROM {USABLE_PREDICTIONS}
    WINDOW model AS (PARTITION BY model_id), falling AS (PARTITION BY model_id ORDER BY p_intent DESC)
)
SELECT model_id, point_no, threshold, tp, fp, tp / (tp + fp) AS precision_score,
    tp / greatest(positives, 1) AS recall, fp / greatest(negatives, 1) AS fp_rate, 2 * tp / (tp + fp + positives) AS f1,
    row_number() OVER (PARTITION BY model_id ORDER BY f1 DESC, threshold DESC) = 1 AS is_best
FROM points
"""

METRICS_BY_SEGMENT = f"""
WITH joined AS (SELECT * FROM {USABLE_PREDICTIONS} JOIN web_sessions USING (session_id))
SELECT model_id, feature AS dimension, state AS segment, n, mean_pred, emp_rate, brier, auroc
FROM {metrics_sql(state_rows_sql("joined", ["traffic_source", "device", "shop_id"]), "model_id, feature, state")}
"""

PAIRED_MODEL_COMPARISON = f"""
WITH kept AS (
    SELECT *, (p_intent >= 0.5) = (y = 1) AS is_right FROM {USABLE_PREDICTIONS}
    QUALIFY row_number() OVER (PARTITION BY model_id, session_id ORDER BY p_intent DESC, y DESC) = 1
)
SELECT a.model_id AS model_a, b.model_id AS model_b, count(*) AS sessions,
    avg(pow(a.p_intent - a.y, 2)) AS brier_a, avg(pow(b.p_intent - b.y, 2)) AS brier_b,
    count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
    count(*) FILTER (b.is_right AND NOT a.is_right) AS only_b_right
FROM kept a JOIN kept b ON a.session_id = b.session_id AND a.model_id < b.model_id GROUP BY ALL
"""

SELECT_AND_WEIGHT = f"""
SELECT *, p_intent / sum(p_intent) OVER (PARTITION BY model_id) AS weight FROM {_SESSION_SCORES} WHERE p_intent >= 0.5
"""

VISITOR_INTENT_ROLLUP = f"""
SELECT model_id, visitor_id, count(*) AS sessions, avg(p_intent) AS mean_p, max(p_intent) AS max_p,
    first(session_id ORDER BY started_at DESC NULLS LAST, session_id DESC) AS latest_session_id,
    first(p_intent ORDER BY started_at DESC NULLS LAST, session_id DESC) AS latest_p
FROM {_SESSION_SCORES} JOIN web_sessions USING (session_id) WHERE visitor_id IS NOT NULL GROUP BY ALL
"""

_SWEPT = " UNION ALL ".join(
    f"SELECT {weight}::DOUBLE AS prior_weight, p_intent, y FROM {table_scores_sql('held', 'train', weight=weight)}"
    for weight in (0.1, 1, 10, 100, 1000)
)

PRIOR_WEIGHT_SWEEP = f"""
WITH {split_ctes(COMPLETE_SESSIONS)}
SELECT *, row_number() OVER (ORDER BY round(log_loss, 12), prior_weight) = 1 AS is_best FROM (
    SELECT prior_weight, count(*) AS sessions, {LOG_LOSS} AS log_loss, avg(pow(p_intent - y, 2)) AS brier
    FROM ({_SWEPT}) GROUP BY ALL
)
"""

_CROSS_SCORED = " UNION ALL ".join(
    f"SELECT * FROM {table_scores_sql('folded', f'(SELECT * FROM folded WHERE fold != {fold})')} WHERE fold = {fold}"
    for fold in range(5)
)

CROSS_VALIDATE_NETWORK = f"""
WITH folded AS MATERIALIZED (SELECT *, ({FOLD_EXPR})::INT AS fold FROM {COMPLETE_SESSIONS}), scored AS ({_CROSS_SCORED})
SELECT fold, exact.n AS sessions, exact.log_loss, exact.brier, tied.auroc FROM {metrics_sql("scored", "fold")} exact
JOIN {metrics_sql("(SELECT * REPLACE (round(p_intent, 12) AS p_intent) FROM scored)", "fold")} tied USING (fold)
"""

WEEKLY_BACKTEST = f"""
WITH dated AS (
    SELECT *, date_trunc('week', started_at)::DATE AS week_start FROM {COMPLETE_SESSIONS} WHERE started_at IS NOT NULL
),
training AS MATERIALIZED (
    SELECT monday AS week_start, {SIGNAL_LIST}, intent FROM (SELECT DISTINCT week_start AS monday FROM dated)
    JOIN dated ON started_at < monday AND loaded_on <= monday
), scored AS (
    SELECT *, coalesce((k + 0.5 / q) / (n + 1 / q), 0.5) AS p FROM dated
    JOIN (SELECT week_start, count(*) AS train_rows, {combination_count_sql(SIGNALS)} AS q FROM training GROUP BY ALL)
        USING (week_start)
    LEFT JOIN (SELECT week_start, {SIGNAL_LIST}, count(*) AS n, sum(intent) AS k FROM training GROUP BY ALL)
        USING (week_start, {SIGNAL_LIST})
)
SELECT week_start, train_rows, count(*) AS sessions, count(*) FILTER (n IS NULL) AS unseen, avg(p) AS mean_pred,
    avg(intent) AS emp_rate, avg(pow(p - intent, 2)) AS brier
FROM scored GROUP BY ALL
"""

CALIBRATION_ERROR_BY_WEEK = f"""
WITH binned AS (
    SELECT model_id, date_trunc('week', started_at)::DATE AS week_start, p_intent, y,
        least(len(list_filter(range(11), lambda i: i * 0.1::DOUBLE <= p_intent)) - 1, 9) AS bin_no
    FROM {USABLE_PREDICTIONS} JOIN web_sessions USING (session_id) WHERE started_at IS NOT NULL
)
SELECT model_id, week_start, count(*) AS n, avg(p_intent) AS mean_pred, avg(y) AS emp_rate, avg(abs(gap)) AS ece
FROM (SELECT *, avg(p_intent - y) OVER (PARTITION BY model_id, week_start, bin_no) AS gap FROM binned) GROUP BY ALL
"""

DECISION_TIME_REPLAY = f"""
WITH snapshots AS (
    SELECT model_id, elapsed_seconds, p_intent, intent AS y
    FROM (SELECT *, min(sent_at) OVER (PARTITION BY session_id) AS landed_at FROM {SCORED_MESSAGES})
    JOIN {FINAL_LABELS} USING (session_id)
    JOIN (SELECT unnest([0, 30, 60, 120, 300, 600]) AS elapsed_seconds)
        ON sent_at <= landed_at + to_seconds(elapsed_seconds)
    QUALIFY row_number() OVER (PARTITION BY session_id, elapsed_seconds ORDER BY sent_at DESC, message_id DESC) = 1
), compared AS (SELECT * REPLACE (round(p_intent, 12) AS p_intent) FROM snapshots WHERE p_intent IS NOT NULL),
totals AS (
    SELECT model_id, elapsed_seconds, count(*) AS sessions, count(p_intent) AS scored,
        avg(pow(p_intent - y, 2)) AS brier
    FROM snapshots WHERE model_id IS NOT NULL GROUP BY ALL
)
SELECT totals.*, auroc
FROM totals LEFT JOIN {metrics_sql("compared", "model_id, elapsed_seconds")} USING (model_id, elapsed_seconds)
"""

RETRAIN_AND_PROMOTE_JOB = f"""
WITH live AS (
    SELECT * EXCLUDE (p_intent), p_intent AS p_saved
    FROM {latest_messages_sql(SCORED_MESSAGES)} JOIN {FINAL_LABELS} USING (session_id)
    WHERE {HAS_ALL_SIGNALS} AND p_intent IS NOT NULL
)
SELECT model_id, count(y) AS sessions, avg(pow(p_saved - y, 2)) AS brier_saved,
    avg(pow(p_intent - y, 2)) AS brier_candidate,
    coalesce(round(brier_candidate, 12) < round(brier_saved, 12), false) AS promoted
FROM (SELECT DISTINCT model_id FROM past_cpt_long) LEFT JOIN {table_scores_sql("live", COMPLETE_SESSIONS)} USING (model_id)
GROUP BY model_id
"""
