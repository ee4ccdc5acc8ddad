"""Predefined corpus queries. Each takes a Spark session and a data directory and applies one operator to a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    transform,
)

from funnelcast.llm.decontamination import find_contamination
from funnelcast.llm.extraction import extract_main_text
from funnelcast.llm.jaccard import JaccardJoin, near_duplicate_groups
from funnelcast.llm.line_dedup import drop_repeated_lines
from funnelcast.llm.mixing import compute_mixture_sampling
from funnelcast.llm.quality import evaluate_quality
from funnelcast.llm.secret_scan import BASE_RULES, ScanLedger, scan_history
from funnelcast.llm.tables import read_corpus_table
from funnelcast.llm.text import null_to_empty
from funnelcast.llm.toxicity import score_toxicity, train_toxicity
from funnelcast.plans.storage import unique_folder_path


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secret spans as ``kind:start:end``, with counts and a hash of the base rule findings."""
    documents = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    scanned = scan_history(
        documents, ScanLedger(spark, unique_folder_path(spark, "secret-ledger"))
    ).versions
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        spans = transform(
            findings,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
        "blob_id",
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching benchmark items."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return find_contamination(
        documents, read_corpus_table(spark, sf_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics, quality filter result and signals that are outliers for its group."""
    return evaluate_quality(read_corpus_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        array_join("outliers", ",").alias("outliers"),
    )


def mixture_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampling probability and flag for a 50% token sample with less source/language skew."""
    return compute_mixture_sampling(read_corpus_table(spark, sf_dir, "documents"))


def jaccard_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with Jaccard similarity >= 0.85 on four-word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, sf_dir, "documents"), JaccardJoin(4, 0.85)
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Drop lines that also occur in a document with a lower ID; return line counts and a hash of the remaining text."""
    deduped = drop_repeated_lines(read_corpus_table(spark, sf_dir, "documents"))
    return deduped.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, ads, comments and markup."""
    return extract_main_text(read_corpus_table(spark, sf_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 25% ``held_out`` split."""
    documents = read_corpus_table(spark, sf_dir, "documents")
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 4 == 2, lit(False))
    model = train_toxicity(
        documents, read_corpus_table(spark, sf_dir, "labels").where(~held_out)
    )
    return score_toxicity(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )
