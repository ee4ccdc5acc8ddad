"""Shared column names, predefined network structures and default settings."""

KEY = "session_id"
LABEL = "intent"

# Session signal columns, in canonical order. Null means "not observed".
TEXT_SIGNALS = ("traffic_source", "device")
FLAGS = (
    "prior_purchaser",
    "used_search",
    "applied_filters",
    "added_to_cart",
    "reached_checkout",
    "viewed_shipping",
)
SIGNALS = TEXT_SIGNALS + FLAGS

# The steps of the purchase funnel, first to last.
FUNNEL_STEPS = (
    "traffic_source",
    "used_search",
    "applied_filters",
    "added_to_cart",
    "reached_checkout",
)

# Maps each flag to its column name in the behaviour tracker.
TRACKER_COLUMN_MAPPING = {
    "prior_purchaser": "purchase_history",
    "used_search": "search_use",
    "applied_filters": "filtering_actions",
    "added_to_cart": "basket_activity",
    "reached_checkout": "checkout_behaviour",
    "viewed_shipping": "shipping_research",
}

# Manually specified (parent, child) edges over the tracker's columns. Intent is modelled as a cause of behaviour.
BEHAVIOUR_EDGES = (
    ("filtering_actions", "search_use"),
    ("filtering_actions", "basket_activity"),
    ("search_use", "basket_activity"),
    ("checkout_behaviour", "basket_activity"),
    ("intent", "basket_activity"),
)

# Equivalent sample sizes of the BDeu prior, for the funnel network and for custom graphs.
FUNNEL_PRIOR_WEIGHT = 1.0
CUSTOM_GRAPH_PRIOR_WEIGHT = 10.0

SEED = 42
HELD_OUT_SHARE = 0.2
DECISION_THRESHOLD = 0.5

# Labels in exported tables: the header of a root node's only column, and the positive (purchase) states.
NO_PARENTS = "<no_parents>"
POSITIVE_STATES = ("1", "1.0")
