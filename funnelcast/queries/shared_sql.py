"""DuckDB SQL fragments shared by the reference queries.

The SQL favours readability over speed and shares no code with the Spark operators, so each validates the other.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import pairwise

from funnelcast.schema import FUNNEL_STEPS, SIGNALS

SIGNAL_LIST = ", ".join(SIGNALS)
HAS_ALL_SIGNALS = " AND ".join(f"{name} IS NOT NULL" for name in SIGNALS)
FUNNEL_GRAPH_EDGES = (*pairwise(FUNNEL_STEPS), *((name, "intent") for name in SIGNALS))

LABELLED_SESSIONS = "(SELECT * FROM web_sessions WHERE intent IN (0, 1))"
COMPLETE_SESSIONS = (
    f"(SELECT * FROM web_sessions WHERE intent IN (0, 1) AND {HAS_ALL_SIGNALS})"
)
LABELLED_BEHAVIOUR = "(SELECT * FROM behaviour_sessions WHERE intent IN (0, 1))"
USABLE_PREDICTIONS = (
    "(SELECT * FROM past_predictions WHERE y IN (0, 1) AND p_intent BETWEEN 0 AND 1)"
)
FOLD_EXPR = "('0x' || md5('42:fold:' || session_id)[:8])::BIGINT % 5"
LOG_LOSS = "avg(-ln(least(greatest(if(y = 1, p_intent, 1 - p_intent), pow(2, -52)), 1 - pow(2, -52))))"

DAILY_SESSIONS = """(
    WITH days AS (
        SELECT user_id, ts::DATE AS session_date, min(event_id) AS session_id, list(event_type) AS types
        FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
    ), first_purchases AS (
        SELECT user_id, min(session_date) AS bought_on FROM days WHERE list_contains(types, 'purchase') GROUP BY ALL
    )
    SELECT user_id, session_date, session_id,
        list_contains(types, 'view')::INT AS viewed, list_contains(types, 'click')::INT AS clicked,
        list_contains(types, 'signup')::INT AS signed_up, list_contains(types, 'error')::INT AS had_error,
        coalesce(bought_on < session_date, false)::INT AS prior_purchaser,
        c_mktsegment AS segment, c_acctbal AS balance, list_contains(types, 'purchase')::INT AS intent
    FROM days LEFT JOIN first_purchases USING (user_id) LEFT JOIN customer ON c_custkey = user_id
)"""

FINAL_LABELS = """(
    SELECT session_id, intent FROM session_outcomes
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY reported_at DESC, outcome_id DESC) = 1
        AND intent IN (0, 1)
)"""

SCORED_MESSAGES = f"""(
    WITH cells AS (
        SELECT *, {", ".join(f"count({name}) OVER (PARTITION BY model_id) > 0 AS has_{name}" for name in SIGNALS)}
        FROM past_cpt_long QUALIFY intent_state IN ('1', '1.0')
    ), messages AS (SELECT DISTINCT * FROM session_feed),
    scores AS (
        SELECT message_id, avg(prob) AS p_intent FROM messages m JOIN cells c USING (model_id)
        WHERE {" AND ".join(f"(NOT has_{name} OR c.{name} = m.{name}::VARCHAR)" for name in SIGNALS)} GROUP BY ALL
    )
    SELECT * FROM messages LEFT JOIN scores USING (message_id)
)"""


def latest_messages_sql(messages: str) -> str:
    """Build a subquery that selects the latest message for each session."""
    window_spec = "PARTITION BY session_id ORDER BY sent_at DESC, message_id DESC"
    return f"(SELECT * FROM {messages} QUALIFY row_number() OVER ({window_spec}) = 1)"


def state_rows_sql(source: str, features: Iterable[str]) -> str:
    """Build a subquery that unpivots non-null features to ``feature`` and ``state``, keeping all ``source`` columns."""
    selects = (
        f"SELECT *, '{name}' AS feature, {name}{'::INT' if name == 'logged_in' else ''}::VARCHAR AS state "
        f"FROM {source} WHERE {name} IS NOT NULL"
        for name in features
    )
    return f"({' UNION ALL '.join(selects)})"


def split_ctes(source: str, tie_breakers: str = "session_id") -> str:
    """Build the ``split``, ``train`` and ``held`` CTEs for a stratified 80/20 split."""
    return f"""
    sized AS (
        SELECT *, count(*) OVER () AS all_rows, count(*) OVER (PARTITION BY intent) AS own_rows,
            row_number() OVER (PARTITION BY intent ORDER BY md5('42:split:' || session_id), {tie_breakers}) AS place
        FROM {source}
    ), claimed AS (SELECT *, (all_rows + 4) // 5 * own_rows AS claim FROM sized),
    split AS MATERIALIZED (
        SELECT * EXCLUDE (all_rows, own_rows, place, claim),
            place <= claim // all_rows + (2 * (claim % all_rows) - intent >= all_rows)::INT AS held_out
        FROM claimed
    ), train AS (SELECT * FROM split WHERE NOT held_out), held AS (SELECT * FROM split WHERE held_out)"""


def combination_count_sql(parents: Iterable[str]) -> str:
    """Build an aggregate expression for the product of the parents' cardinalities."""
    return " * ".join(f"count(DISTINCT {name})::DOUBLE" for name in parents)


def intent_table_sql(
    train: str, parents: Sequence[str] = SIGNALS, weight: float = 1
) -> str:
    """Build a subquery for the observed intent table cells, with ``n``, ``positives``, ``q`` and ``p_intent``."""
    return f"""(
        SELECT *, (positives + 0.5 * {weight} / q) / (n + {weight} / q) AS p_intent
        FROM (
            SELECT {", ".join(parents)}, count(*) AS n, sum(intent)::BIGINT AS positives FROM {train}
            WHERE {" AND ".join(f"{name} IS NOT NULL" for name in parents)} GROUP BY ALL
        ), (SELECT {combination_count_sql(parents)} AS q FROM {train})
    )"""


def table_scores_sql(
    source: str, train: str, parents: Sequence[str] = SIGNALS, weight: float = 1
) -> str:
    """Build a subquery that scores ``source`` with an intent table fitted on ``train``.

    Adds ``y``, ``p_intent`` and ``unseen``, which flags parent combinations absent from the table.
    """
    return f"""(
        SELECT r.*, intent AS y, t.n IS NULL AS unseen, coalesce(t.p_intent, 0.5) AS p_intent
        FROM {source} r LEFT JOIN {intent_table_sql(train, parents, weight)} t USING ({", ".join(parents)})
    )"""


def network_ctes(train: str, edges: Sequence[tuple[str, str]], weight: float) -> str:
    """Build the CTEs that fit a Bayesian network on ``train``.

    ``cpt_<node>`` is each node's dense conditional probability table (CPT), ``cells`` is the union of the CPTs,
    and ``joint`` is the joint distribution.
    """
    nodes = sorted({name for edge in edges for name in edge})
    ctes = ["states_intent AS (SELECT unnest([0, 1]) AS intent)"]
    ctes += [
        f"states_{name} AS (SELECT DISTINCT {name} FROM {train} WHERE {name} IS NOT NULL)"
        for name in nodes
        if name != "intent"
    ]
    cell_selects, cpt_joins = [], []
    for node in nodes:
        parents = sorted(parent for parent, child in edges if child == node)
        family_columns = ", ".join([*parents, node])
        ctes.append(f"""cpt_{node} AS MATERIALIZED (
            SELECT {family_columns}, coalesce(seen, 0) AS n, {weight}::DOUBLE / count(*) OVER () AS prior,
                (n + prior) / (sum(coalesce(seen, 0)) OVER combination + prior * count(*) OVER combination) AS prob
            FROM (SELECT * FROM {", ".join(f"states_{name}" for name in [*parents, node])})
            LEFT JOIN (SELECT {family_columns}, count(*) AS seen FROM {train} GROUP BY ALL) USING ({family_columns})
            WINDOW combination AS (PARTITION BY {", ".join(parents) or "true"})
        )""")
        parent_states_expr = (
            " || '|' || ".join(f"'{name}=' || {name}" for name in parents)
            or "'<no_parents>'"
        )
        cell_selects.append(
            f"SELECT '{node}' AS node, {parent_states_expr} AS parent_states, {node}::VARCHAR AS state, n, prob FROM cpt_{node}"
        )
        cpt_joins.append(f"JOIN cpt_{node} USING ({family_columns})")
    ctes.append(f"cells AS ({' UNION ALL '.join(cell_selects)})")
    ctes.append(f"""joint AS MATERIALIZED (
        SELECT grid.*, {" * ".join(f"cpt_{name}.prob" for name in nodes)} AS p
        FROM (SELECT * FROM {", ".join(f"states_{name}" for name in nodes)}) grid {" ".join(cpt_joins)}
    )""")
    return ", ".join(ctes)


def joint_match_condition(features: Iterable[str] = SIGNALS) -> str:
    """Build the join condition between evidence ``e`` and ``joint``, where null evidence matches any state."""
    return " AND ".join(
        f"(e.{name} IS NULL OR e.{name} = joint.{name})" for name in features
    )


def evidence_match_condition(
    left: str, right: str, features: Iterable[str] = SIGNALS
) -> str:
    """Build a null-safe equality condition between ``left`` and ``right`` on ``features``."""
    return " AND ".join(
        f"{left}.{name} IS NOT DISTINCT FROM {right}.{name}" for name in features
    )


def network_scores_sql(source: str, features: Sequence[str] = SIGNALS) -> str:
    """Build a subquery that scores ``source`` using the ``joint`` CTE.

    Adds ``p_intent`` and ``known``, which is true when every observed value is a state of the network.
    """
    return f"""(
        SELECT r.*, s.posterior IS NOT NULL AS known, coalesce(s.posterior, 0.5) AS p_intent
        FROM {source} r LEFT JOIN (
            SELECT e.*, sum(p * joint.intent) / sum(p) AS posterior
            FROM (SELECT DISTINCT {", ".join(features)} FROM {source}) e JOIN joint ON {joint_match_condition(features)}
            GROUP BY ALL
        ) s ON {evidence_match_condition("r", "s", features)}
    )"""


def metrics_sql(predictions: str, group_by: str) -> str:
    """Build a subquery for per-group metrics from ``p_intent`` and ``y``; AUROC uses the rank sum of the positives."""
    return f"""(
        SELECT {group_by}, count(*) AS n, sum(y)::BIGINT AS positives, avg(p_intent) AS mean_pred, avg(y) AS emp_rate,
            (sum(y * mid_rank) - positives * (positives + 1) / 2) / nullif(positives * (n - positives), 0) AS auroc,
            avg(share_above) FILTER (y = 1) AS aupr, avg(pow(p_intent - y, 2)) AS brier, {LOG_LOSS} AS log_loss,
            count(*) FILTER (y = 0 AND p_intent < 0.5) AS tn, count(*) FILTER (y = 0 AND p_intent >= 0.5) AS fp,
            count(*) FILTER (y = 1 AND p_intent < 0.5) AS fn, count(*) FILTER (y = 1 AND p_intent >= 0.5) AS tp,
            (tn + tp) / n AS accuracy, coalesce(tp / nullif(tp + fp, 0), 0) AS precision_score,
            coalesce(tp / nullif(tp + fn, 0), 0) AS recall, coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
        FROM (
            SELECT {group_by}, p_intent, y, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank,
                avg(y) OVER (PARTITION BY {group_by} ORDER BY p_intent DESC) AS share_above
            FROM {predictions} WINDOW rising AS (PARTITION BY {group_by} ORDER BY p_intent)
        ) GROUP BY {group_by}
    )"""


def pointwise_information_sql(
    source: str, group_by: str, x_column: str, y_column: str
) -> str:
    """Build a subquery for each value pair's total weight ``w`` and pointwise mutual information ``bits``, per group.

    ``source`` must have a ``weight`` column.
    """
    return f"""(
        SELECT *, log2(w * sum(w) OVER (PARTITION BY {group_by}) / sum(w) OVER (PARTITION BY {group_by}, {x_column})
            / sum(w) OVER (PARTITION BY {group_by}, {y_column})) AS bits
        FROM (SELECT {group_by}, {x_column}, {y_column}, sum(weight)::DOUBLE AS w FROM {source} GROUP BY ALL) WHERE w > 0
    )"""
