"""The command line: one command per job."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from funnelcast.jobs.batch_scoring import run_batch_scoring
from funnelcast.jobs.boosted_trees import (
    SHORT_RUN,
    TRACKER_FEATURES,
    run_boosted_trees,
    run_encoded_trees,
)
from funnelcast.jobs.drawn_networks import run_attribute_table, run_network_report
from funnelcast.jobs.event_sessions import run_event_sessions
from funnelcast.jobs.fit_then_explain import run_explaining_stage, run_fitting_stage
from funnelcast.jobs.funnel_network import run_funnel_network
from funnelcast.jobs.incremental import IncrementalIntentTable
from funnelcast.jobs.node_export import run_node_export
from funnelcast.jobs.promotion import run_promotion
from funnelcast.jobs.reporting import logger
from funnelcast.jobs.table_analysis import run_analysis, run_explainer
from funnelcast.jobs.uploads import run_upload_networks
from funnelcast.operators.exported_tables import LongTables
from funnelcast.operators.graphs import Edge
from funnelcast.operators.trees import BoostingSettings
from funnelcast.queries import (
    evaluation,
    exports,
    fitting,
    preparation,
    scoring,
    streams,
    trees,
    uploads,
)
from funnelcast.schema import (
    BEHAVIOUR_EDGES,
    CUSTOM_GRAPH_PRIOR_WEIGHT,
    FUNNEL_PRIOR_WEIGHT,
    HELD_OUT_SHARE,
    LABEL,
    SEED,
    SIGNALS,
)
from funnelcast.session import build_session
from funnelcast.sources.artifacts import (
    MODEL_KEYS,
    read_archived_tables,
    read_archive,
    read_export,
)
from funnelcast.sources.files import require_paths, write_csv, write_table
from funnelcast.sources.networks import read_long_table
from funnelcast.sources.outputs import long_table_path
from funnelcast.sources.sessions import FORMATS, read_sessions
from funnelcast.sources.tables import read_table, stream_table
from funnelcast.streaming.learning import LiveIntentTable, LiveQuality
from funnelcast.streaming.monitoring import (
    HighIntentMoments,
    HourlyIntent,
    LatestScores,
)
from funnelcast.streaming.scoring import NetworkScores, TreeScores

QUERIES = {
    name: query
    for module in (
        preparation,
        uploads,
        fitting,
        scoring,
        exports,
        evaluation,
        trees,
        streams,
    )
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
MODEL_STREAMS = {"network-scores": NetworkScores, "tree-scores": TreeScores}
VIEW_STREAMS = {
    "latest-scores": LatestScores,
    "hourly-intent": HourlyIntent,
    "high-intent": HighIntentMoments,
}


def main(arguments: Sequence[str] | None = None) -> None:
    """Run one command."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(options.log.upper())
    options.run(build_session(), options)


def build_parser() -> ArgumentParser:
    """The parser of all commands. Each one's help is the docstring of the function that runs it."""
    parser = ArgumentParser(
        prog="funnelcast", description="Estimate, evaluate and explain purchase intent."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[SparkSession, Namespace], None], *groups: Callable
    ) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        added.add_argument(
            "--output",
            required=True,
            help="folder for the results; a rerun replaces or resumes them",
        )
        added.add_argument("--log", default="INFO", help="log level")
        for add_group in groups:
            add_group(added)
        return added

    funnel = command(funnel_network, _session_options)
    funnel.add_argument(
        "--share",
        type=float,
        default=HELD_OUT_SHARE,
        help="share of sessions to hold out",
    )
    funnel.add_argument(
        "--prior-weight",
        type=float,
        default=FUNNEL_PRIOR_WEIGHT,
        help="equivalent sample size",
    )
    command(export_nodes, _input_options).add_argument(
        "--nodes", nargs="+", help="nodes to export; by default all"
    )
    promotion = command(promote)
    for name in ("sessions", "feed", "outcomes", "models"):
        promotion.add_argument(
            f"--{name}", required=True, help=f"Parquet table of the {name}"
        )
    boosted = command(
        boosted_trees,
        _session_options,
        lambda added: _add_tree_options(added, BoostingSettings()),
    )
    boosted.add_argument(
        "--no-calibration",
        action="store_true",
        help="keep the trees' own probabilities",
    )
    command(
        encoded_trees,
        _session_options,
        lambda added: _add_tree_options(added, SHORT_RUN),
    )
    command(attribute_table, _session_options, _graph_options)
    command(network_report, _session_options, _graph_options)
    command(fit_then_explain, lambda added: _session_options(added, required=False))
    command(score, _input_options).add_argument(
        "--trained", required=True, help="output folder of a training job"
    )
    command(analyse, _export_options)
    command(explain, _export_options)
    command(upload_networks, _table_options, _seed_option)
    command(event_sessions, _table_options, _seed_option)
    command(merge_loads, _table_options)
    live = command(stream, _table_options)
    live.add_argument(
        "name",
        choices=[*MODEL_STREAMS, *VIEW_STREAMS, "live-quality", "live-intent-table"],
    )
    live.add_argument(
        "--interval",
        help="such as '30 seconds'; without it the stream stops once it has caught up",
    )
    command(query, _table_options).add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="%(choices)s"
    )
    return parser


def funnel_network(spark: SparkSession, options: Namespace) -> None:
    """Fit the funnel network; export held-out predictions, metrics and the intent table."""
    sessions = _sessions(spark, options, SIGNALS)
    run_funnel_network(
        sessions, options.output, options.seed, options.share, options.prior_weight
    )


def export_nodes(spark: SparkSession, options: Namespace) -> None:
    """Fit the funnel network to all labelled sessions; export any nodes' tables as wide and long CSV."""
    run_node_export(_sessions(spark, options, SIGNALS), options.output, options.nodes)


def promote(spark: SparkSession, options: Namespace) -> None:
    """Retrain the intent table and publish it for the saved models that it beats on their live sessions."""
    paths = (options.sessions, options.feed, options.outcomes, options.models)
    require_paths(spark, *paths)
    *inputs, models = map(spark.read.parquet, paths)
    run_promotion(*inputs, LongTables(models, MODEL_KEYS), options.output)


def boosted_trees(spark: SparkSession, options: Namespace) -> None:
    """Train and calibrate boosted trees; export predictions, metrics, importances and the model."""
    sessions = _sessions(spark, options, options.features or SIGNALS)
    run_boosted_trees(
        sessions,
        options.output,
        _build_boosting_settings(options),
        not options.no_calibration,
        options.features,
    )


def encoded_trees(spark: SparkSession, options: Namespace) -> None:
    """Label-encode behaviour sessions, train trees, classify the held-out ones and report accuracy."""
    features = options.features or TRACKER_FEATURES
    run_encoded_trees(
        _sessions(spark, options),
        options.output,
        _build_boosting_settings(options),
        features,
    )


def attribute_table(spark: SparkSession, options: Namespace) -> None:
    """Fit a drawn graph and tabulate intent given each single attribute value."""
    run_attribute_table(
        _sessions(spark, options),
        options.output,
        options.edges,
        options.prior_weight,
        options.seed,
    )


def network_report(spark: SparkSession, options: Namespace) -> None:
    """Fit a drawn graph and report its classification metrics on held-out sessions."""
    run_network_report(
        _sessions(spark, options),
        options.output,
        options.edges,
        options.prior_weight,
        options.seed,
    )


def fit_then_explain(spark: SparkSession, options: Namespace) -> None:
    """Export the intent table and explain it from that file; without --data, only explain."""
    if options.data:
        run_fitting_stage(
            _sessions(spark, options, SIGNALS), options.output, options.seed
        )
    run_explaining_stage(spark, options.output)


def score(spark: SparkSession, options: Namespace) -> None:
    """Score sessions with the model that funnel-network or boosted-trees saved."""
    sessions = read_sessions(
        spark, options.data, options.format, options.schema, needs_label=False
    )
    run_batch_scoring(sessions, options.trained, options.output)


def analyse(spark: SparkSession, options: Namespace) -> None:
    """Rank features, compute effects and check the predictions of exported models."""
    artifacts = (
        read_export(spark, options.exports)
        if options.exports
        else read_archive(spark, options.tables)
    )
    write_csv(run_analysis(artifacts, options.output), f"{options.output}/summary.csv")


def explain(spark: SparkSession, options: Namespace) -> None:
    """Show how the most informative feature of exported tables moves the purchase probability."""
    if options.exports:
        tables = read_long_table(spark, long_table_path(options.exports, LABEL))
    else:
        tables = read_archived_tables(spark, options.tables)
    write_csv(
        run_explainer(tables, options.output), f"{options.output}/top_feature.csv"
    )


def upload_networks(spark: SparkSession, options: Namespace) -> None:
    """Take in the uploaded CSV files and fit, score and export a network for each."""
    run_upload_networks(
        read_table(spark, options.tables, "session_csv_lines"),
        options.output,
        options.seed,
    )


def event_sessions(spark: SparkSession, options: Namespace) -> None:
    """Build daily sessions from the event log and score the held-out ones."""
    events, customers = (
        read_table(spark, options.tables, name) for name in ("events", "customer")
    )
    run_event_sessions(events, customers, options.output, options.seed)


def merge_loads(spark: SparkSession, options: Namespace) -> None:
    """Merge the days of web sessions that a stored intent table does not have yet."""
    IncrementalIntentTable(spark, options.output).catch_up(
        read_table(spark, options.tables, "web_sessions")
    )


def stream(spark: SparkSession, options: Namespace) -> None:
    """Start or resume a streaming job over the session feed."""
    name = options.name
    tables = options.tables
    output = options.output
    interval = options.interval
    messages = stream_table(spark, tables, "session_feed")
    if name in MODEL_STREAMS:
        scores = MODEL_STREAMS[name](spark, output)
        scores.train_once(read_table(spark, tables, "web_sessions"))
        running = scores.start(messages, interval)
    elif name in VIEW_STREAMS:
        running = VIEW_STREAMS[name](spark, output).start(
            messages, read_archived_tables(spark, tables), interval
        )
    elif name == "live-quality":
        outcomes = stream_table(spark, tables, "session_outcomes")
        running = LiveQuality(spark, output).start(
            messages, outcomes, read_archived_tables(spark, tables), interval
        )
    else:
        outcomes = stream_table(spark, tables, "session_outcomes")
        running = LiveIntentTable(spark, output).start(messages, outcomes, interval)
    running.awaitTermination()


def query(spark: SparkSession, options: Namespace) -> None:
    """Run a ready-made query and write its result as Parquet."""
    write_table(
        QUERIES[options.name](spark, options.tables), f"{options.output}/{options.name}"
    )


def _seed_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--seed", type=int, default=SEED, help="seed of splits, folds and trees"
    )


def _input_options(parser: ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--data", required=required, help="the sessions: a path or the name of a table"
    )
    parser.add_argument(
        "--format",
        choices=FORMATS,
        help="by default CSV or Parquet, going by the file names",
    )
    parser.add_argument(
        "--schema", help="columns in DDL, which saves inferring the types of CSV files"
    )


def _session_options(parser: ArgumentParser, required: bool = True) -> None:
    _input_options(parser, required)
    _seed_option(parser)


def _table_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--tables", required=True, help="folder of the platform's Parquet tables"
    )


def _export_options(parser: ArgumentParser) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--exports", help="output folder of one funnel-network run")
    source.add_argument(
        "--tables",
        help="folder of the platform's Parquet tables, for all archived models",
    )


def _graph_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--edges",
        nargs="+",
        type=_edge,
        default=BEHAVIOUR_EDGES,
        metavar="PARENT:CHILD",
    )
    parser.add_argument(
        "--prior-weight",
        type=float,
        default=CUSTOM_GRAPH_PRIOR_WEIGHT,
        help="equivalent sample size",
    )


def _add_tree_options(parser: ArgumentParser, defaults: BoostingSettings) -> None:
    parser.add_argument(
        "--features", nargs="+", help="columns to train on, instead of the signals"
    )
    parser.add_argument(
        "--rounds", type=int, default=defaults.rounds, help="trees to train"
    )
    parser.add_argument(
        "--depth", type=int, default=defaults.depth, help="levels per tree"
    )
    parser.add_argument(
        "--rate", type=float, default=defaults.learning_rate, help="learning rate"
    )
    parser.add_argument(
        "--penalty",
        type=float,
        default=defaults.l2_penalty,
        help="L2 penalty on leaf values",
    )
    parser.add_argument(
        "--bins",
        type=int,
        default=defaults.bins,
        help="the most bins per feature, up to 255",
    )
    parser.add_argument(
        "--trees-per-pass",
        type=int,
        help="trees fitted to the same gradients; by default 1 / rate",
    )


def _edge(argument: str) -> Edge:
    parent, _, child = argument.partition(":")
    if not parent or not child:
        raise ArgumentTypeError(f"'{argument}' is not of the form PARENT:CHILD")
    return parent, child


def _sessions(
    spark: SparkSession, options: Namespace, features: Sequence[str] | None = None
) -> DataFrame:
    return read_sessions(
        spark, options.data, options.format, options.schema, features=features
    )


def _build_boosting_settings(options: Namespace) -> BoostingSettings:
    return BoostingSettings(
        options.rounds,
        options.depth,
        options.rate,
        options.penalty,
        options.seed,
        options.bins,
        options.trees_per_pass,
    )
