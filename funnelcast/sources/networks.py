"""Save and load fitted networks, and export their conditional probability tables (CPTs) as CSV."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from funnelcast.functions.csv_text import RECORD_PATTERN, quoted_fields
from funnelcast.functions.sql import quote_identifier, text
from funnelcast.operators.discretize import Edges
from funnelcast.operators.exported_tables import STATE_COLUMN, LongTables
from funnelcast.operators.layout import NetworkLayout
from funnelcast.operators.network import (
    Network,
    build_dense_cpts,
    to_long_format,
    get_parents,
)
from funnelcast.plans.actions import run_concurrently
from funnelcast.plans.ordering import with_running_totals
from funnelcast.plans.storage import materialize
from funnelcast.sources.files import (
    read_bundle,
    read_csv,
    read_document,
    require_paths,
    write_bundle,
    write_csv,
)
from funnelcast.sources.outputs import long_table_path, wide_table_path
from funnelcast.sources.wide_tables import wide_lines, write_wide_csv


def network_document_path(path: str) -> str:
    """Return the path of the network's manifest, which exists only once a save has completed."""
    return f"{path}/network.json"


def save_network(network: Network, path: str, bin_edges: Edges | None = None) -> None:
    """Atomically overwrite the network at ``path``, together with its features' bin edges."""
    layout = network.layout
    spark = network.cells.frame.sparkSession
    manifest = {
        "variables": {
            "features": layout.features,
            "target": layout.target,
            "by": layout.by,
        },
        "prior_weight": network.prior_weight,
        "bin_edges": bin_edges or {},
    }
    tables = {
        "layout": layout.table.frame,
        "states": layout.states.frame,
        "cells": network.cells.frame,
    }
    write_bundle(spark, manifest, tables, network_document_path(path))


def load_network(spark: SparkSession, path: str) -> Network:
    """Load and materialize a saved network, so its source files can safely be overwritten."""
    manifest, tables = read_bundle(spark, network_document_path(path))
    layout = NetworkLayout.of(
        tables["layout"], materialize(tables["states"]), **manifest["variables"]
    )
    return Network(layout, manifest["prior_weight"], materialize(tables["cells"]))


def load_bin_edges(spark: SparkSession, path: str) -> Edges:
    """Load the bin edges used to discretize a saved network's continuous features."""
    return read_document(spark, network_document_path(path))["bin_edges"]


def export_long_table(network: Network, node: str, output_dir: str) -> DataFrame:
    """Write one node's dense CPT as long-format CSV and return a DataFrame that reads it back."""
    long_df = to_long_format(
        build_dense_cpts(network, node),
        node,
        get_parents(network.layout, node),
        network.layout.by,
    )
    return write_csv(long_df, long_table_path(output_dir, node))


def export_tables(
    network: Network, nodes: Sequence[str], output_dir: str, alphabetical: bool = False
) -> None:
    """Export the CPTs of the given nodes, including root nodes, as sorted long-format and wide-format CSV.

    The wide format has one line per state and sorts parents by name. The long format sorts parents by name if
    ``alphabetical`` is set, and otherwise uses feature order.
    """
    if network.layout.by:
        raise ValueError("A wide CSV file holds the table of a single network.")
    dense_cpts = materialize(build_dense_cpts(network, *nodes)).frame
    writes = []
    for node in dict.fromkeys(nodes):
        cells = dense_cpts.where(f"node = {text(node)}")
        parents = get_parents(network.layout, node)
        sorted_cells = cells.orderBy("state_no", "combination_no")
        long_df = to_long_format(
            sorted_cells, node, sorted(parents) if alphabetical else parents
        )
        writes.append(partial(write_csv, long_df, long_table_path(output_dir, node)))
        writes.append(
            partial(
                write_wide_csv,
                wide_lines(cells, node),
                wide_table_path(output_dir, node),
            )
        )
    run_concurrently(dense_cpts.sparkSession, *writes)


def read_exported_fields(
    spark: SparkSession, parent_counts: Mapping[str, int], export_dir: str
) -> DataFrame:
    """Read the output of ``export_tables`` as one row per CSV field.

    ``parent_counts`` maps each node to its number of parents. Rows have ``node``, ``layout``, 1-based ``record_no``
    and ``field_no``, and either ``prob`` or ``field_text``.
    """
    file_dfs = (
        spark.read.text(get_path(export_dir, node), wholetext=True).selectExpr(
            f"{text(node)} AS node",
            f"'{layout}' AS layout",
            f"{num_parents} AS parents",
            "_metadata.file_name",
            "value",
        )
        for node, num_parents in parent_counts.items()
        for layout, get_path in (("long", long_table_path), ("wide", wide_table_path))
    )
    # Deduplicate the header, which is repeated in every long-format part file.
    records = materialize(
        reduce(DataFrame.union, file_dfs)
        .selectExpr(
            "*",
            f"posexplode(regexp_extract_all(value, {text(RECORD_PATTERN)}, 1)) AS (place, record)",
        )
        .selectExpr(
            "* EXCEPT (file_name, value)",
            "IF(layout = 'long' AND place = 0, '', file_name) AS part",
        )
        .distinct()
    )
    is_probability = "IF(layout = 'long', record_no > 1 AND i = parents + 1, record_no > parents + 1 AND i > 0)"
    return (
        with_running_totals(
            records, ["node", "layout"], ["part", "place"], record_no="1"
        )
        .selectExpr("*", f"posexplode({quoted_fields('record')}) AS (i, field)")
        .selectExpr(
            "node",
            "layout",
            "record_no",
            "i + 1L AS field_no",
            f"IF({is_probability}, NULL, field) AS field_text",
            f"IF({is_probability}, double(field), NULL) AS prob",
        )
    )


def read_long_table(spark: SparkSession, path: str) -> LongTables:
    """Read an exported intent table, deriving the schema from its header: ``prob`` as double, the rest as strings."""
    require_paths(spark, path)
    columns = read_csv(spark, path).columns
    if not {STATE_COLUMN, "prob"} <= set(columns):
        raise ValueError(f"{path} must have the columns {STATE_COLUMN} and prob.")
    schema = ", ".join(
        f"{quote_identifier(name)} {'DOUBLE' if name == 'prob' else 'STRING'}"
        for name in columns
    )
    return LongTables(read_csv(spark, path, schema))
