"""DuckDB reference SQL for the queries over exported CPTs."""

from funnelcast.queries.shared_sql import (
    FUNNEL_GRAPH_EDGES,
    LABELLED_SESSIONS,
    SCORED_MESSAGES,
    SIGNAL_LIST,
    USABLE_PREDICTIONS,
    metrics_sql,
    pointwise_information_sql,
    network_ctes,
    evidence_match_condition,
    split_ctes,
    state_rows_sql,
)
from funnelcast.schema import SIGNALS


def _explanation_ctes(positive_rows: str) -> str:
    """Build the ``overall``, ``ranking`` and ``effects`` CTEs from rows with ``model_id``, the signals and ``prob``."""
    return f"""
    positive AS MATERIALIZED {positive_rows}, long_states AS {state_rows_sql("positive", SIGNALS)},
    overall AS (SELECT model_id, count(*) AS cells, avg(prob) AS overall_p FROM positive GROUP BY ALL),
    outcomes AS (SELECT *, unnest([0, 1]) AS outcome, unnest([1 - prob, prob]) AS weight FROM long_states),
    ranking AS (
        SELECT *,
            row_number() OVER (PARTITION BY model_id ORDER BY round(mi_bits, 12) DESC, feature)::INT AS feature_rank
        FROM (
            SELECT model_id, feature, sum(w * bits) / sum(w) AS mi_bits
            FROM {pointwise_information_sql("outcomes", "model_id, feature", "state", "outcome")} GROUP BY ALL
        )
    ), effects AS (
        SELECT *, n / sum(n) OVER (PARTITION BY model_id, feature) AS row_share,
            expected_p_intent_1 - overall_p AS delta_vs_overall,
            row_number() OVER (PARTITION BY model_id ORDER BY feature, state)::INT AS list_no,
            row_number() OVER (
                PARTITION BY model_id, feature ORDER BY round(expected_p_intent_1, 12) DESC, state
            )::INT AS state_rank
        FROM (
            SELECT model_id, feature, state, count(*) AS n, avg(prob) AS expected_p_intent_1
            FROM long_states GROUP BY ALL
        )
        JOIN overall USING (model_id) JOIN ranking USING (model_id, feature)
    )"""


def _number(column: str) -> str:
    is_decimal = (
        rf"regexp_full_match({column}, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')"
    )
    return f"CASE WHEN {is_decimal} AND isfinite(TRY_CAST({column} AS DOUBLE)) THEN TRY_CAST({column} AS DOUBLE) END"


_POSITIVE_ROWS = "(SELECT * FROM past_cpt_long WHERE intent_state IN ('1', '1.0'))"
_ARCHIVE = _explanation_ctes(_POSITIVE_ROWS)

_WIDE_CELLS = """
fielded AS (SELECT *, string_split(line_text, ',') AS fields, fields[1] AS head FROM past_cpt_wide_lines),
lines AS (
    SELECT * FROM fielded JOIN (
        SELECT model_id, min(line_no) FILTER (head = 'intent_state') AS marker FROM fielded GROUP BY model_id
        HAVING count(DISTINCT len(fields)) = 1 AND count(*) FILTER (head = 'intent_state') = 1
    ) USING (model_id)
), cells AS (
    SELECT model_id, line_no, marker, head, generate_subscripts(fields[2:], 1)::INT AS column_no,
        unnest(fields[2:]) AS cell
    FROM lines
)"""

ARTIFACT_INVENTORY = f"""
SELECT model_id, (SELECT count(*) FROM past_cpt_long t WHERE t.model_id = m.model_id) AS long_rows,
    (SELECT count(*) FROM past_cpt_wide_lines t WHERE t.model_id = m.model_id) AS wide_lines,
    (SELECT count(*) FROM past_predictions t WHERE t.model_id = m.model_id) AS prediction_rows,
    (SELECT count(*) FROM {USABLE_PREDICTIONS} t WHERE t.model_id = m.model_id) AS usable_predictions,
    (SELECT count(DISTINCT session_id) FROM past_predictions t WHERE t.model_id = m.model_id) AS sessions,
    model_id IN (
        SELECT model_id FROM {USABLE_PREDICTIONS} INTERSECT SELECT model_id FROM {_POSITIVE_ROWS}
    ) AS analysable
FROM (
    SELECT model_id FROM past_cpt_long UNION SELECT model_id FROM past_cpt_wide_lines
    UNION SELECT model_id FROM past_predictions
) m
"""

CPT_EXPORT_AUDIT = f"""
SELECT model_id, {" + ".join(f"(count({name}) > 0)::INT" for name in SIGNALS)} AS parent_count,
    {" * ".join(f"greatest(count(DISTINCT {name}), 1)" for name in SIGNALS)} AS expected_combinations,
    count(*) AS found_combinations, count(*) FILTER (abs(total - 1) > 1e-6) AS bad_sums,
    count(*) FILTER (low = 0.5 AND high = 0.5) AS uninformed,
    found_combinations = expected_combinations AND bad_sums = 0 AS is_valid
FROM (
    SELECT model_id, {SIGNAL_LIST}, sum(prob) AS total, min(prob) AS low, max(prob) AS high
    FROM past_cpt_long GROUP BY ALL
)
GROUP BY model_id
"""

_LABEL_PARTS = ", ".join(
    f"if(count({name}) OVER model > 0, concat('{name}=', {name}), NULL)"
    for name in sorted(SIGNALS)
)

CPT_LONG_TO_WIDE = f"""
WITH matrix_columns AS (
    SELECT *,
        row_number() OVER (
            model ORDER BY {", ".join(f"{name} NULLS FIRST" for name in sorted(SIGNALS))}
        )::INT AS column_no,
        concat_ws('|', {_LABEL_PARTS}) AS heading
    FROM (SELECT DISTINCT model_id, {SIGNAL_LIST} FROM past_cpt_long) WINDOW model AS (PARTITION BY model_id)
)
SELECT c.model_id, l.intent_state, column_no, coalesce(nullif(heading, ''), '<no_parents>') AS column_label, prob
FROM matrix_columns c JOIN (SELECT DISTINCT model_id, intent_state FROM past_cpt_long) l USING (model_id)
LEFT JOIN past_cpt_long t ON t.model_id = c.model_id AND t.intent_state = l.intent_state AND {evidence_match_condition("t", "c")}
"""

CPT_WIDE_TO_LONG = f"""
WITH {_WIDE_CELLS}
SELECT model_id, line_no, column_no, head AS intent_state, coalesce(heading, '<no_parents>') AS parent_states,
    {_number("cell")} AS prob
FROM cells LEFT JOIN (
    SELECT model_id, column_no, string_agg(head || '=' || cell, '|' ORDER BY line_no) AS heading
    FROM cells WHERE line_no < marker GROUP BY ALL
) USING (model_id, column_no)
WHERE line_no > marker
"""

CPT_POSITIVE_STATE = f"""
WITH {_WIDE_CELLS}, states AS (
    SELECT model_id, line_no, head, {_number("head")} AS amount,
        bool_and(amount IS NOT NULL) OVER (PARTITION BY model_id) AS all_numbers
    FROM lines WHERE line_no > marker
), chosen AS (
    SELECT model_id, line_no FROM states QUALIFY row_number() OVER (
        PARTITION BY model_id
        ORDER BY head = '1' DESC, if(all_numbers, amount, 0) DESC, if(all_numbers OR head = '1', line_no, -line_no)
    ) = 1
)
SELECT model_id, column_no, head AS positive_state, {_number("cell")} AS p_positive
FROM cells JOIN chosen USING (model_id, line_no)
"""

CPT_POSITIVE_SLICE = (
    f"SELECT model_id, {SIGNAL_LIST}, prob AS p_intent_1 FROM {_POSITIVE_ROWS}"
)

CPT_OVERALL_MEAN = f"WITH {_ARCHIVE} SELECT * FROM overall"

DIRECT_PARENTS = f"""
SELECT model_id, feature AS parent_node, 'intent' AS child_node, count(DISTINCT state) AS state_count
FROM {state_rows_sql("past_cpt_long", SIGNALS)} GROUP BY ALL
"""

MUTUAL_INFORMATION_RANKING = (
    f"WITH {_ARCHIVE} SELECT * FROM ranking WHERE feature_rank <= 10"
)

MARGINAL_EFFECTS = f"""
WITH {_ARCHIVE}
SELECT model_id, feature, state, row_share, expected_p_intent_1, overall_p, delta_vs_overall, list_no FROM effects
"""

EFFECTS_PREVIEW = f"{MARGINAL_EFFECTS} WHERE list_no <= 20"

SENSITIVITY_TABLE = f"""
WITH {_ARCHIVE}
SELECT model_id, state, expected_p_intent_1, delta_vs_overall, state_rank FROM effects WHERE feature = 'traffic_source'
"""

CPT_ANALYSIS_JOB = f"""
WITH {_ARCHIVE}
SELECT model_id, overall_p, feature AS top_feature, mi_bits AS top_mi_bits, n, auroc, aupr, brier
FROM overall JOIN {metrics_sql(USABLE_PREDICTIONS, "model_id")} USING (model_id)
LEFT JOIN (SELECT * FROM ranking WHERE feature_rank = 1) USING (model_id)
"""

CPT_EXPLAINER_JOB = f"""
WITH {_ARCHIVE}
SELECT model_id, feature, mi_bits, state, expected_p_intent_1,
    delta_vs_overall AS marginal_effect_vs_overall, state_rank
FROM effects WHERE feature_rank = 1
"""

FIT_THEN_EXPLAIN_JOB = f"""
WITH {split_ctes(LABELLED_SESSIONS)}, {network_ctes("train", FUNNEL_GRAPH_EDGES, 1)},
{_explanation_ctes(f"(SELECT 0 AS model_id, {SIGNAL_LIST}, prob FROM cpt_intent WHERE intent = 1)")}
SELECT feature, state, expected_p_intent_1, delta_vs_overall, mi_bits FROM effects
"""

SCORE_WITH_SAVED_CPT = (
    f"SELECT message_id, session_id, model_id, p_intent FROM {SCORED_MESSAGES}"
)
