"""Schema-valid edge-case rows. All of them, including the malformed CSV lines, are synthetic test data."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from funnelcast.schema import FLAGS, SIGNALS, TRACKER_COLUMN_MAPPING
from funnelcast.sources.tables import SCHEMAS, table_path
from tests.brute_force import split_hash

DEFAULT_SIGNALS = {
    "traffic_source": "ads",
    "device": "mobile",
    **dict.fromkeys(FLAGS, 0),
}

# The last two strings sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_STRINGS = (
    "",
    " padded ",
    'say "hi", twice',
    "two\nlines",
    "back\\slash ${x}",
    "～",
    "\U0001f6d2",
)

# A local time that does not exist in the tests' time zone because of the DST transition.
DST_GAP_TIMESTAMP = datetime(2025, 3, 30, 2, 30)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def write_with_edge_cases(source_dir: str, output_dir: Path) -> None:
    """Copy every table to the output directory with its edge-case rows appended."""
    edge_case_rows = {
        "web_sessions": _make_web_sessions(),
        "behaviour_sessions": _make_behaviour_sessions(),
        "session_csv_lines": _make_line_records("file_id", _UPLOADS),
        "session_feed": _make_messages(),
        "session_outcomes": _make_outcomes(),
        "past_predictions": _make_predictions(),
        "past_cpt_long": _make_long_cpts(),
        "past_cpt_wide_lines": _make_line_records("model_id", _WIDE_CPTS),
        "network_edges": _make_edges(),
        "what_if_scenarios": [
            {"scenario_id": 99, "scenario_name": "all forced", **DEFAULT_SIGNALS}
        ],
        "events": _make_events(),
        "customer": [{"c_custkey": 9001}, {"c_custkey": 9002, "c_mktsegment": ""}],
    }
    for name in SCHEMAS:
        table = pq.read_table(table_path(source_dir, name))
        extended = pa.concat_tables(
            [table, pa.Table.from_pylist(edge_case_rows[name], table.schema)]
        )
        pq.write_table(extended, table_path(str(output_dir), name))


def _make_web_sessions() -> list[dict]:
    base_row = {
        **DEFAULT_SIGNALS,
        "shop_id": 1,
        "started_at": DST_GAP_TIMESTAMP,
        "loaded_on": date(2025, 3, 31),
        "intent": 0,
    }
    overrides = [
        dict.fromkeys(SIGNALS),
        {**dict.fromkeys(SIGNALS), "intent": None},
        {"traffic_source": "only unlabelled", "device": None, "intent": 2},
        {"viewed_shipping": 10, "intent": 1},
        {"viewed_shipping": 10, "used_search": None},
        {"dwell_seconds": math.inf, "cart_value": -math.inf, "page_views": -3},
        {"dwell_seconds": math.nan, "cart_value": -0.0},
        {"started_at": None, "shop_id": None},
        {"started_at": datetime(2024, 12, 30), "loaded_on": date(2024, 12, 1)},
        {"started_at": datetime(2025, 6, 1, 23, 59, 59), "loaded_on": date(2025, 6, 2)},
        *({"device": ' a,"b"\nc '} for _ in range(3)),
        *({"campaign": text} for text in EDGE_CASE_STRINGS),
    ]
    return [
        {**base_row, "session_id": -i, **override}
        for i, override in enumerate(overrides)
    ]


def _make_behaviour_sessions() -> list[dict]:
    """Build rows where duplicates of one session make up a third of the table and span the train/test split boundary."""
    min_hash_id = min(range(100), key=split_hash)
    base_row = {
        "traffic_source": "ads",
        "device": "mobile",
        **dict.fromkeys(TRACKER_COLUMN_MAPPING.values(), 0),
        "intent": 0,
    }
    return [
        *[{**base_row, "session_id": min_hash_id}] * 600,
        *(
            {**base_row, "session_id": 200 + i, "checkout_behaviour": 7}
            for i in range(5)
        ),
        {**base_row, "session_id": 300, "search_use": 3, "intent": None},
        {"session_id": 301, "intent": 1},
    ]


_UPLOADS = {
    901: [None, "1,ads"],
    902: ['"intent,device', "1,mobile"],
    903: ["", "1"],
    904: ["intent", "1", "", '""', "0", "True", "0.0", " 1", "1.00", '"1"', "0,"],
    905: [
        'device,intent,device,"note, quoted",,used_search',
        'mobile,1,desktop,"a ""b"", c",-1,True',
        '" mobile",0,x,,+2,?',
        '"",1,x,"",3.,1.0',
        'mo"bile,1,x,y,4,0',
        '"mobile"x,1,x,y,5,0',
        'tablet,0,x,"' + 'long, ""text"" ' * 20_000 + '",.5e3,0',
        '"\U0001f6d2",1,x,y,6,0',
        'mobile,1,x,"cut short',
    ],
    906: ["intent,device", "1,mobile"],
    907: [
        "intent,traffic_source,used_search,applied_filters",
        *(f"{n % 2},s{n % 3},,{n % 5 // 3}" for n in range(30)),
    ],
}

_WIDE_CPTS = {
    901: ["intent_state,<no_parents>", "5,0.25", "10,0.5", "1e1,0.25"],
    902: ["device,a,a", "intent_state,,", "2,1e-3, 0.5", "1,NaN,1e999", "1,0.1,0.2"],
    903: ["device,a", "intent_state,", "9,1d", "x,-.5", "3,"],
    904: ["intent_state,<no_parents>", "intent_state,"],
    905: ["device,a,b", "intent_state,,"],
    906: ["intent_state", "1"],
    907: ["device,a", "1,0.5"],
}


def _make_line_records(
    id_column: str, files: dict[int, list[str | None]]
) -> list[dict]:
    return [
        {id_column: file_id, "line_no": line_no, "line_text": line}
        for file_id, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
        if line is not None
    ]


def _make_long_cpts() -> list[dict]:
    rows = [
        (901, "1", None, None, 0.75),
        (901, "1.0", None, None, 0.25),
        (902, "0", "ads", None, 1.0),
        (903, "1", "ads", "mobile", 1.0),
        (903, "1", "ads", None, 0.0),
        (903, "1", "", "mobile", 0.0),
        (903, "0", None, "desktop", 0.5),
        *((904, "1", text, None, 0.5) for text in EDGE_CASE_STRINGS),
    ]
    return [
        dict(zip(("model_id", "intent_state", "traffic_source", "device", "prob"), row))
        for row in rows
    ]


def _make_predictions() -> list[dict]:
    rng = random.Random(7)
    edge_case_scores = (
        0.0,
        -0.0,
        0.1,
        0.3,
        0.5,
        0.6,
        0.7,
        1.0,
        1.0,
        5e-324,
        math.nan,
        math.inf,
        -0.1,
        None,
    )
    score_offsets = [rng.random() for _ in range(400)]
    rows = [
        *((901, i // 2, score, i % 2) for i, score in enumerate(edge_case_scores)),
        *((902, i, 0.25, 0) for i in range(3)),
        *(
            (903, session_id, 0.75, label)
            for session_id, label in ((0, 1), (0, 0), (1, 1), (2, None))
        ),
        *(
            (904, i, 0.5 + offset * 1e-7, int(rng.random() < offset))
            for i, offset in enumerate(score_offsets)
        ),
        (905, 0, math.nan, 1),
    ]
    return [dict(zip(("model_id", "session_id", "p_intent", "y"), row)) for row in rows]


def _make_messages() -> list[dict]:
    """Build skewed messages: one session makes up a third of the feed, with duplicate and out-of-order timestamps."""
    base_row = {
        **DEFAULT_SIGNALS,
        "shop_id": 1,
        "received_at": DST_GAP_TIMESTAMP,
        "sent_at": DST_GAP_TIMESTAMP,
    }
    hot_key_rows = [
        {
            **base_row,
            "message_id": i,
            "session_id": 1,
            "model_id": 903,
            "sent_at": DST_GAP_TIMESTAMP - timedelta(minutes=i // 3),
            "traffic_source": "ads" if i % 150 == 10 else "",
        }
        for i in range(400)
    ]
    model_ids = (901, 902, 904, 999, None)
    other_rows = [
        {**base_row, "message_id": 500 + i, "session_id": 2 + i, "model_id": model_id}
        for i, model_id in enumerate(model_ids)
    ]
    return [
        *hot_key_rows,
        *other_rows,
        *other_rows,
        {**other_rows[0], **dict.fromkeys(SIGNALS), "message_id": 600, "session_id": 9},
    ]


def _make_outcomes() -> list[dict]:
    outcomes = [
        (1, 1, 0),
        (2, 1, 1),
        (3, 2, 1),
        (4, 2, None),
        (5, 9, 0),
        (5, 9, 0),
        (6, 77, 1),
        (7, 3, 2),
    ]
    return [
        {
            "reported_at": DST_GAP_TIMESTAMP,
            **dict(zip(("outcome_id", "session_id", "intent"), row)),
        }
        for row in outcomes
    ]


def _make_edges() -> list[dict]:
    edges = [
        (901, None, None),
        (902, "intent", "device"),
        (902, "device", "intent"),
        (903, "intent", "device"),
    ]
    return [
        dict(zip(("graph_id", "parent_node", "child_node"), edge)) for edge in edges
    ]


def _make_events() -> list[dict]:
    """Build events that reuse one event ID across many days, so their sessions tie in the train/test split order."""
    min_hash_id = min(range(100), key=split_hash)
    tied_events = [
        {
            "event_id": min_hash_id,
            "ts": DST_GAP_TIMESTAMP + timedelta(days=day),
            "user_id": 9002,
            "event_type": event_type,
        }
        for day, event_type in enumerate(["view", "Purchase", None, "purchase"] * 40)
    ]
    edge_case_rows = [
        (1, None, 9001),
        (2, DST_GAP_TIMESTAMP, None),
        (3, DST_GAP_TIMESTAMP, 9001),
        (4, DST_GAP_TIMESTAMP, 9003),
    ]
    return [
        *tied_events,
        *(
            {"event_type": "purchase", **dict(zip(("event_id", "ts", "user_id"), row))}
            for row in edge_case_rows
        ),
    ]
