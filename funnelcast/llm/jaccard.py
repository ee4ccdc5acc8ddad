"""Group near-duplicate documents using an exact Jaccard self-join on word shingles.

Every link (similar pair) is found by a T-occurrence search (``divide_skip``) within a cell, a partition of bounded
size. Spark co-locates each similar pair in some cell, unless it is already connected, while shuffling few shingle sets:

1. Prefilter. Prune documents with too many unique shingles to match any other. This removes most of a corpus.
2. Exact deduplication. Identical sets collapse into one node, so exact duplicates add no further cost.
3. Prefix filtering. Similar sets share one of their rarest shingles (Chaudhuri et al., 2006; Xiao et al., 2008).
4. Home cell search. Nodes are blocked by anchor, the most representative node that shares a prefix shingle with them.
   A large block is salted across cells with the anchor replicated to each, so a cluster is connected in linear time.
5. Probing. Each node is sent to the other node groups in which its prefix still allows a match.
6. Connected components over all links.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    reverse,
    row_number,
    struct,
    to_json,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from funnelcast.llm.batches import HASH_MULTIPLIER, map_texts
from funnelcast.llm.components import connected_components
from funnelcast.llm.divide_skip import merge_similar_clusters, sum_neighbour_weights
from funnelcast.llm.frames import (
    attach,
    document_key,
    prepare_join_side,
    bloom_prefilter,
    checkpoint_reliably,
    anti_join_keys,
)
from funnelcast.llm.text import index_range
from funnelcast.plans.storage import Materialized

# The prefilter samples enough shingles to prune a document if this fraction of the sample is unique to it.
PRUNE_FRACTION = 0.6


@dataclass(frozen=True)
class JaccardJoin:
    """Join settings. Documents link if their ``shingle_words``-word shingle sets have similarity >= ``threshold``.

    A cell indexes at most roughly ``cell_sets`` sets or ``cell_shingles`` shingles, and is probed by as many. These
    two limits bound a task's memory and runtime; they never affect the result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    cell_sets: int = 128
    cell_shingles: int = 500_000

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.cell_sets, self.cell_shingles) < 1
            or not 0 < self.ratio <= 1
        ):
            raise ValueError(
                "Sizes must be positive, and the threshold above 0 and at most 1."
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so that boundary cases are decided with exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


class Candidates(NamedTuple):
    """Distinct shingle sets that may have a link (``nodes``), with their document mapping (``copies``), prefix
    shingles (``prefixes``) and home cell search results (``homes``).
    """

    nodes: DataFrame
    copies: DataFrame
    prefixes: DataFrame
    homes: DataFrame


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return a text's sorted, distinct 64-bit shingle hashes. A text with too few words forms a single shingle."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    width = max(1, min(shingle_words, len(word_hashes)))
    hashes = np.zeros(len(word_hashes) - width + 1, np.uint64)
    for offset in range(width):
        hashes = (hashes ^ word_hashes[offset : offset + len(hashes)]) * HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    hashes = np.sort(hashes.view(np.int64))
    return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def near_duplicate_groups(
    documents: DataFrame, config: JaccardJoin = JaccardJoin(), count_links: bool = False
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Text is split on ASCII whitespace and ASCII-lowercased. No link is missed and group size is not capped; the only
    approximation is that shingles are compared by 64-bit hash. The threshold is inclusive.

    ``count_links`` adds ``n_links``, the number of other documents directly linked to this one. An id with several
    distinct shingle sets counts as that many documents here, and gets the sum of their links. Counting must also
    compare all pairs within a cluster of distinct near-duplicates, which takes quadratic time, spread across cells.

    Null text or text without words has no shingles and no links. Rows that share an id are treated as one document,
    which can link through any of its texts. Rows with a null id are excluded from matching and get a null component.
    Text is never truncated, empty input produces empty output, and other input columns are ignored.
    """
    samples = checkpoint_reliably(_sample_shingles(documents, config))
    candidates = _find_candidates(documents, samples, config)
    joined = attach(
        samples, col("doc_id"), _find_components(candidates, config), "group"
    )
    groups = joined.select(
        "doc_id", "n_shingles", coalesce("group.root", "doc_id").alias("component_id")
    )
    if not count_links:
        return groups
    with_counts = attach(
        groups,
        col("doc_id"),
        checkpoint_reliably(_count_links(candidates, config)),
        "links",
    )
    return with_counts.select(
        *groups.columns, coalesce("links.n_links", lit(0)).alias("n_links")
    )


def drop_near_duplicates(
    documents: DataFrame, config: JaccardJoin = JaccardJoin()
) -> DataFrame:
    """Keep the rows with the smallest id in each group, unchanged. See ``near_duplicate_groups`` for matching rules.

    Rows with the same id and text are deduplicated. All rows with a null id are kept.
    """
    candidates = _find_candidates(
        documents, checkpoint_reliably(_sample_shingles(documents, config)), config
    )
    non_root_ids = _find_components(candidates, config).frame.select("member")
    repeated_ids = checkpoint_reliably(
        documents.groupBy("doc_id")
        .count()
        .where("count > 1 AND doc_id IS NOT NULL")
        .select("doc_id")
    )
    unique_rows = anti_join_keys(
        documents, col("doc_id"), non_root_ids.union(repeated_ids)
    )
    if repeated_ids.isEmpty():
        return unique_rows
    retained_ids = checkpoint_reliably(repeated_ids.subtract(non_root_ids))
    rows = bloom_prefilter(documents, col("doc_id"), retained_ids)
    rows = rows.select(
        "doc_id", document_key().alias("document"), struct("*").alias("row")
    )
    canonical_row = min_by("row", xxhash64(to_json("row"))).alias("row")
    return unique_rows.union(
        rows.join(prepare_join_side(retained_ids), "doc_id")
        .groupBy("document")
        .agg(canonical_row)
        .select("row.*")
    )


def _find_candidates(
    documents: DataFrame, samples: DataFrame, config: JaccardJoin
) -> Candidates:
    """Prefilter the documents, deduplicate their shingle sets, select prefixes and search the home cells."""
    candidate_ids = checkpoint_reliably(_prefilter_candidates(samples, config))
    texts = bloom_prefilter(
        documents.select("doc_id", "text"), col("doc_id"), candidate_ids
    )
    texts = texts.join(prepare_join_side(candidate_ids), "doc_id")
    sets = map_texts(
        texts,
        lambda batch: [[shingle_set(text, config.shingle_words) for text in batch]],
        "shingles ARRAY<BIGINT>",
    )
    sets = checkpoint_reliably(
        sets.withColumn(
            "digest", struct(xxhash64("shingles"), xxhash64(reverse("shingles")))
        )
    )
    distinct_sets = sets.groupBy("digest").agg(
        F.min("doc_id").alias("label"), first("shingles").alias("shingles")
    )
    nodes = checkpoint_reliably(
        distinct_sets.withColumn("node", monotonically_increasing_id())
    )
    doc_nodes = sets.select("digest", "doc_id").join(
        nodes.select("digest", "node", "label").hint("merge"), "digest"
    )

    prefixes = checkpoint_reliably(_select_prefixes(nodes, config))
    home_results = checkpoint_reliably(
        _search_cells(
            _assign_home_cells(prefixes, config).join(
                prepare_join_side(nodes.drop("digest")), "node"
            ),
            config,
        )
    )
    return Candidates(nodes, doc_nodes, prefixes, home_results)


def _find_components(candidates: Candidates, config: JaccardJoin) -> Materialized:
    """Return each ``member`` id that is connected to a smaller id, with the ``root`` of its component."""
    nodes, doc_nodes, prefixes, home_results = candidates
    probe_results = _search_cells(
        _with_shingles(
            checkpoint_reliably(_assign_probe_cells(prefixes, home_results, config)),
            nodes,
        ),
        config,
    )
    links = home_results.select("label", "merged").union(
        probe_results.select("label", "merged")
    )
    return connected_components(links.union(doc_nodes.select("doc_id", "label")))


def _count_links(candidates: Candidates, config: JaccardJoin) -> DataFrame:
    """Return ``n_links`` for each candidate ``doc_id``.

    Nodes are weighted by their document count. Links are aggregated within each cell, so pairs are never shuffled.
    """
    nodes, doc_nodes, prefixes, home_results = candidates
    threshold = config.ratio

    def count_cell_links(cell: pa.Table) -> pa.Table:
        sets = [shingles.values.to_numpy() for shingles in cell["shingles"]]
        columns = (cell[name].to_numpy() for name in ("node", "weight", "indexed"))
        return pa.table(
            {
                "node": cell["node"],
                "n_links": sum_neighbour_weights(sets, *columns, threshold),
            }
        )

    distinct_doc_nodes = checkpoint_reliably(
        doc_nodes.select("node", "doc_id").distinct()
    )
    weights = checkpoint_reliably(
        distinct_doc_nodes.groupBy("node").agg(count("*").alias("weight"))
    )
    cells = checkpoint_reliably(
        _assign_probe_cells(prefixes, home_results, config, every_pair=True).join(
            prepare_join_side(weights), "node"
        )
    )
    partial_counts = (
        _with_shingles(cells, nodes)
        .groupBy("cell")
        .applyInArrow(count_cell_links, "node BIGINT, n_links BIGINT")
    )
    total_links = F.sum("n_links").alias("n_links")
    links_per_node = checkpoint_reliably(
        partial_counts.union(weights.select("node", col("weight") - 1))
        .groupBy("node")
        .agg(total_links)
    )
    return (
        distinct_doc_nodes.join(prepare_join_side(links_per_node), "node")
        .groupBy("doc_id")
        .agg(total_links)
    )


def _with_shingles(cells: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join each node's ``shingles`` onto the checkpointed cells. A Bloom filter avoids shuffling most unused nodes."""
    filtered_nodes = bloom_prefilter(
        nodes.select("node", "shingles"), col("node"), cells.select("node")
    )
    return cells.join(prepare_join_side(filtered_nodes), "node")


def _sample_shingles(documents: DataFrame, config: JaccardJoin) -> DataFrame:
    """Return each row's ``n_shingles`` and a ``sample`` of its shingles, using the same hash range for all rows."""
    sample_fraction = min(1.0, max(0.05, (1 - config.threshold) / PRUNE_FRACTION))
    max_hash = math.floor(Fraction(sample_fraction) * (2**64 - 1)) - 2**63

    def sample_batch(batch: list[bytes]) -> tuple[list[int], list[np.ndarray]]:
        sets = [shingle_set(text, config.shingle_words) for text in batch]
        return [len(shingles) for shingles in sets], [
            shingles[shingles <= max_hash] for shingles in sets
        ]

    return map_texts(
        documents.select("doc_id", "text"),
        sample_batch,
        "n_shingles BIGINT, sample ARRAY<BIGINT>",
    )


def _prefilter_candidates(samples: DataFrame, config: JaccardJoin) -> DataFrame:
    """Return the ids of documents that may have a link.

    Sampling is consistent across rows, so a shingle sampled only once cannot contribute to any overlap. A document is
    pruned only if its remaining shingles cannot reach the threshold. Ids with multiple rows are never pruned.
    """
    valid_samples = samples.where("doc_id IS NOT NULL AND n_shingles > 0")
    postings = valid_samples.select("doc_id", explode("sample").alias("shingle"))
    shingle_counts = postings.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("times")
    )
    singletons = shingle_counts.where("times = 1").selectExpr(
        "doc_id", "0L AS size", "0 AS texts", "1 AS own"
    )
    totals = singletons.unionByName(
        valid_samples.selectExpr(
            "doc_id", "n_shingles AS size", "1 AS texts", "0 AS own"
        )
    )
    totals = totals.groupBy("doc_id").agg(
        *(F.sum(name).alias(name) for name in ("size", "texts", "own"))
    )
    can_match = config.ratio.denominator * (
        col("size") - col("own")
    ) >= config.ratio.numerator * col("size")
    return totals.where(can_match | (col("texts") > 1)).select("doc_id")


def _select_prefixes(nodes: DataFrame, config: JaccardJoin) -> DataFrame:
    """Select each node's prefix: enough of its rarest shingles to include the first one it shares with any match.

    ``reach`` is the size of the largest matching set for which the shingle can be the first shared one. ``oddity`` is
    the mean inverse frequency of a node's shingles, which is lowest for the text a cluster's duplicates derive from.
    """
    num = config.ratio.numerator
    denom = config.ratio.denominator
    postings = nodes.select("node", explode("shingles").alias("shingle"))
    shared_shingles = checkpoint_reliably(
        postings.groupBy("shingle")
        .agg(count("*").alias("holders"))
        .where("holders > 1")
    )
    node_window = Window.partitionBy("node")
    ranked = (
        postings.join(prepare_join_side(shared_shingles), "shingle", "left")
        .fillna({"holders": 1})
        .withColumns(
            {
                "size": count("*").over(node_window),
                "oddity": avg(1 / col("holders")).over(node_window),
                "rank": row_number().over(node_window.orderBy("holders", "shingle")),
            }
        )
    )
    return ranked.where(
        f"holders > 1 AND {denom} * (size - rank + 1) >= {num} * size"
    ).selectExpr(
        "node",
        "size",
        "oddity",
        "shingle",
        f"{num + denom} * (size - rank + 1) div {num} - size AS reach",
    )


def _required_cell_count(config: JaccardJoin) -> Column:
    """Return an aggregate expression for the number of cells needed to hold a group of nodes."""
    return ceil(
        greatest(count("*") / config.cell_sets, F.sum("size") / config.cell_shingles)
    ).cast("int")


def _salt(salt_count_col: str) -> Column:
    return pmod(F.hash("node"), col(salt_count_col))


def _assign_home_cells(prefixes: DataFrame, config: JaccardJoin) -> DataFrame:
    """Assign each node to one salted cell of its anchor's block, and replicate the anchor to all of those cells."""
    shingle_anchors = checkpoint_reliably(
        prefixes.groupBy("shingle").agg(
            F.min(struct("oddity", "node")).alias("typical")
        )
    )
    node_anchors = checkpoint_reliably(
        prefixes.join(prepare_join_side(shingle_anchors), "shingle")
        .groupBy("node", "size")
        .agg(F.min("typical")["node"].alias("anchor"))
    )
    is_anchor = col("node") == col("anchor")
    blocks = checkpoint_reliably(
        node_anchors.groupBy("anchor").agg(
            _required_cell_count(config).alias("salts"), F.max(is_anchor).alias("own")
        )
    )
    members = node_anchors.join(prepare_join_side(blocks), "anchor").withColumns(
        {"salt": _salt("salts"), "at_home": lit(True)}
    )
    anchors = blocks.withColumn("node", col("anchor")).withColumn(
        "salt", explode(index_range(col("salts")))
    )
    anchors = anchors.where(~col("own") | (col("salt") != _salt("salts")))
    return members.unionByName(anchors, allowMissingColumns=True).select(
        array("anchor", "salt").alias("cell"),
        "node",
        "size",
        "anchor",
        "salts",
        "at_home",
        lit(True).alias("indexed"),
        lit(True).alias("asking"),
        is_anchor.alias("leads"),
    )


def _assign_probe_cells(
    prefixes: DataFrame,
    home_results: DataFrame,
    config: JaccardJoin,
    every_pair: bool = False,
) -> DataFrame:
    """Build the cells in which nodes probe the groups that may still contain a match of equal or smaller size.

    A group (``team``) is a block whose pairs are all resolved: compared in one cell, or connected through the anchor.
    Nodes of a salted block that were not connected to its anchor form a second group, which must also probe itself.
    With ``every_pair``, all groups probe themselves so that already connected pairs are compared too.
    """
    is_unresolved = (col("salts") > 1) & ~col("led")
    group_id = (2 * col("anchor") + is_unresolved.cast("int")).alias("team")
    members = home_results.where("at_home").select(
        "node", "size", group_id, col("merged").alias("label")
    )
    postings = checkpoint_reliably(
        prefixes.drop("oddity").join(
            members.select("node", "team").hint("merge"), "node"
        )
    )
    size_bounds = checkpoint_reliably(
        postings.where("reach >= size")
        .groupBy("shingle", col("team").alias("host"))
        .agg(F.min("size").alias("smallest"), F.max("reach").alias("farthest"))
    )
    probes = checkpoint_reliably(
        postings.join(prepare_join_side(size_bounds), "shingle")
        .where("true" if every_pair else "host != team OR team % 2 = 1")
        .where("smallest <= least(size, reach) AND size <= farthest")
        .select("node", col("host").alias("team"))
        .distinct()
        .join(members.drop("team").hint("merge"), "node")
    )
    index_shard_counts = members.groupBy("team").agg(
        _required_cell_count(config).alias("shards")
    )
    probe_shard_counts = probes.groupBy("team").agg(
        _required_cell_count(config).alias("shifts")
    )
    grid_sizes = prepare_join_side(
        checkpoint_reliably(
            index_shard_counts.join(probe_shard_counts.hint("merge"), "team")
        )
    )
    index_side = members.join(grid_sizes, "team").withColumns(
        {"shard": _salt("shards"), "indexed": lit(True)}
    )
    probe_side = probes.join(grid_sizes, "team").withColumns(
        {"shift": _salt("shifts"), "indexed": lit(False)}
    )
    index_side = index_side.withColumn("shift", explode(index_range(col("shifts"))))
    probe_side = probe_side.withColumn("shard", explode(index_range(col("shards"))))
    return index_side.unionByName(probe_side).select(
        array("team", "shard", "shift").alias("cell"),
        "node",
        "label",
        "indexed",
        (~col("indexed")).alias("asking"),
        lit(False).alias("leads"),
    )


def _search_cells(cells: DataFrame, config: JaccardJoin) -> DataFrame:
    """Run the similarity search in each cell, adding ``merged`` (the row's cluster label) and ``led`` (whether that
    cluster contains the anchor row, flagged by ``leads``). A cluster that contains the anchor takes its label.
    """
    threshold = config.ratio

    def search_cell(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("leads", "descending"), ("label", "ascending")])
        labels = cell["label"].to_numpy()
        is_anchor = cell["leads"].to_numpy()
        _, first_rows, label_indices = np.unique(
            labels, return_index=True, return_inverse=True
        )
        sets = [shingles.values.to_numpy() for shingles in cell["shingles"]]
        is_indexed = cell["indexed"].to_numpy()
        is_probe = cell["asking"].to_numpy()
        roots = merge_similar_clusters(
            sets, first_rows[label_indices], is_indexed, is_probe, threshold
        )
        result = cell.drop_columns(["cell", "shingles"])
        return result.append_column("merged", pa.array(labels[roots])).append_column(
            "led", pa.array(is_anchor[roots])
        )

    output_template = cells.drop("cell", "shingles").withColumns(
        {"merged": col("label"), "led": col("leads")}
    )
    return cells.groupBy("cell").applyInArrow(
        search_cell, output_template.schema.toNullable()
    )
