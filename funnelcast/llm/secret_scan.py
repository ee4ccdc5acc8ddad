"""Incrementally scan all file versions for credentials, processing each distinct blob once per rule version.

Blobs are content-addressed by SHA-256. A ledger records the scanned (blob, rule version) pairs and their match
offsets, but never the secrets themselves. New commits therefore only require scanning their new blobs, and changing
a rule only reruns that rule.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    inline,
    length,
    lit,
    lower,
    posexplode_outer,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
)

from funnelcast.llm.frames import (
    attach,
    prepare_join_side,
    bloom_prefilter,
    unique_column_name,
    checkpoint_reliably,
)
from funnelcast.llm.text import extract_matches, null_to_empty
from funnelcast.sources.files import glob_paths, write_document


@dataclass(frozen=True)
class Rule:
    """A detection rule that reports the leftmost, non-overlapping matches of a Java regex.

    The pattern must not match the empty string. Matches whose capture ``group`` is shorter than ``min_chars`` are
    dropped. A finding always spans the whole match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1

    @property
    def version(self) -> str:
        """Hash of every field that affects matching, so changing any of them invalidates cached findings."""
        return hashlib.sha256(
            f"{self.group}:{self.min_chars}:{self.pattern}".encode()
        ).hexdigest()[:16]


# Credential assignments, cloud access key IDs and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# The base rules plus the standard formats for PEM private keys, JSON Web Tokens and passwords in URLs.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]*PRIVATE KEY-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}+"),
    Rule("url_password", r"://[^\s:/@]++:([^\s/@]++)@", 1, 6),
)

LEDGER_SCHEMA = "blob_id BINARY, rule_version STRING, spans ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


@dataclass(frozen=True)
class ScanLedger:
    """Log of completed scans, one row per blob and rule version, stored in a directory accessible to all executors.

    Each run appends a batch that becomes visible only once its commit marker is written, so partial writes are ignored.
    """

    spark: SparkSession
    folder: str

    def read(self) -> DataFrame:
        """Read all committed batches."""
        markers = glob_paths(self.spark, f"{self.folder}/batch-*.json")
        if not markers:
            return self.spark.range(0).selectExpr(
                f"inline(CAST(NULL AS ARRAY<STRUCT<{LEDGER_SCHEMA}>>))"
            )
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(
            *(path.removesuffix(".json") for path in markers)
        )

    def add(self, scan_results: DataFrame, rules: Sequence[Rule]) -> None:
        """Write a batch, then a commit marker that maps each rule version to its definition."""
        batch_path = f"{self.folder}/batch-{uuid.uuid4().hex}"
        scan_results.write.parquet(batch_path)
        write_document(
            self.spark,
            {rule.version: vars(rule) for rule in rules},
            f"{batch_path}.json",
        )


@dataclass(frozen=True)
class SecretScan:
    """Scan result containing the file ``versions`` with their findings and the number of new (blob, rule) scans."""

    versions: DataFrame
    scanned_pairs: int


def scan_history(
    file_versions: DataFrame, ledger: ScanLedger, rules: Sequence[Rule] = RULES
) -> SecretScan:
    """Scan the ``text`` of each file version for secrets, skipping (blob, rule) pairs already in the ledger.

    Every row is returned without ``text``, keeping its other columns (such as path and commit) and adding ``blob_id``
    and ``findings``. Findings are (kind, start, end) structs sorted by start and then rule order. Offsets are in code
    points, with an exclusive end.

    Null text is treated as an empty blob. Other columns do not affect the scan and may be null or duplicated;
    identical texts get identical findings. Texts are never truncated, empty input produces empty output, and existing
    ``blob_id`` or ``findings`` columns are overwritten.
    """
    if not rules or len({rule.version for rule in rules}) < len(rules):
        raise ValueError("Give at least one rule, and no rule twice.")
    hashed = file_versions.withColumn(
        "blob_id", unhex(sha2(null_to_empty("text"), 256))
    )
    metadata = checkpoint_reliably(hashed.drop("text"))
    pending = checkpoint_reliably(_find_unscanned_pairs(metadata, ledger, rules))
    n_pairs = pending.select(F.sum(size("rule_versions"))).first()[0] or 0
    if n_pairs:
        blobs = _select_pending_blobs(
            hashed.select("blob_id", null_to_empty("text").alias("text")), pending
        )
        ledger.add(_scan(blobs, rules), rules)

    lookup_col = unique_column_name(metadata, "found")
    joined = attach(
        metadata,
        col("blob_id"),
        checkpoint_reliably(_findings_by_blob(ledger, rules)),
        lookup_col,
    )
    updates = {
        "blob_id": lower(F.hex("blob_id")),
        "findings": coalesce(col(lookup_col)["findings"], array()),
    }
    return SecretScan(joined.withColumns(updates).drop(lookup_col), n_pairs)


def _find_unscanned_pairs(
    metadata: DataFrame, ledger: ScanLedger, rules: Sequence[Rule]
) -> DataFrame:
    """Return the blobs that still need scanning, each with its pending ``rule_versions``."""
    scanned = (
        ledger.read().groupBy("blob_id").agg(collect_set("rule_version").alias("seen"))
    )
    pending_versions = array_except(
        lit([rule.version for rule in rules]), coalesce("seen", array())
    )
    blobs = (
        metadata.select("blob_id")
        .distinct()
        .join(scanned.hint("merge"), "blob_id", "left")
    )
    return blobs.select("blob_id", pending_versions.alias("rule_versions")).where(
        size("rule_versions") > 0
    )


def _select_pending_blobs(texts: DataFrame, pending: DataFrame) -> DataFrame:
    """Return one text per pending blob.

    Duplicates are combined map-side, and a Bloom prefilter avoids shuffling unrelated texts for small updates.
    """
    deduped = bloom_prefilter(texts, col("blob_id"), pending).dropDuplicates(
        ["blob_id"]
    )
    return deduped.join(prepare_join_side(pending), "blob_id")


def _scan(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply each blob's pending rules and return ledger rows. End offsets are running sums of gap and match lengths."""
    rule_results = (
        when(
            array_contains("rule_versions", rule.version),
            struct(
                lit(rule.version).alias("rule_version"),
                _match_lengths(rule).alias("lengths"),
            ),
        )
        for rule in rules
    )
    matches = blobs.select(
        "blob_id", inline(array_compact(array(*rule_results)))
    ).select(
        "blob_id", "rule_version", posexplode_outer("lengths").alias("ordinal", "piece")
    )
    window = (
        Window.partitionBy("blob_id", "rule_version")
        .orderBy("ordinal")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = matches.withColumn(
        "end", F.sum(col("piece.gap") + col("piece.length")).over(window)
    )
    span = struct((col("end") - col("piece.length")).alias("start"), "end")
    spans = sort_array(collect_list(when(col("piece.accepted"), span)))
    return with_offsets.groupBy("blob_id", "rule_version").agg(spans.alias("spans"))


def _match_lengths(rule: Rule) -> Column:
    """Return the preceding ``gap``, ``length`` and ``accepted`` flag for each match in ``text``."""
    segments = arrays_zip(
        split("text", rule.pattern).alias("gap"),
        extract_matches("text", rule.pattern).alias("match"),
        extract_matches("text", rule.pattern, rule.group).alias("value"),
    )
    lengths = transform(
        F.filter(segments, lambda segment: segment["match"].isNotNull()),
        lambda segment: struct(
            length(segment["gap"]).alias("gap"),
            length(segment["match"]).alias("length"),
            (length(segment["value"]) >= rule.min_chars).alias("accepted"),
        ),
    )
    return when(col("text").rlike(rule.pattern), lengths)


def _findings_by_blob(ledger: ScanLedger, rules: Sequence[Rule]) -> DataFrame:
    """Return sorted ``findings`` for each blob that matches the given rules, deduplicating repeated scans."""
    versions = [rule.version for rule in rules]
    kinds = lit([rule.kind for rule in rules])
    rule_index = array_position(lit(versions), col("rule_version")).cast("int") - 1
    current_scans = ledger.read().where(col("rule_version").isin(versions))
    spans = current_scans.select("blob_id", rule_index.alias("rank"), inline("spans"))
    findings = transform(
        sort_array(collect_set(struct("start", "rank", "end"))),
        lambda span: struct(
            kinds[span["rank"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
        ),
    )
    return spans.groupBy("blob_id").agg(findings.alias("findings"))
