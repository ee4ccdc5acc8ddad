"""Test secret scanning against brute force, and incremental scans using the ledger. All credentials here are fake."""

import hashlib
import re
from dataclasses import replace

import pytest

from funnelcast.llm.queries import secret_findings
from funnelcast.llm.secret_scan import BASE_RULES, RULES, ScanLedger, scan_history
from tests.llm.corpora import (
    to_sorted_tuples,
    generate_sentence,
    table,
    with_conflicting_columns,
)

FILE_VERSIONS_SCHEMA = "path STRING, commit INT, text STRING"
ACCESS_KEY = "AKIA" + "MADEUP00" * 2
HEX_KEY = "0123456789abcdef01"
TEXTS = [
    f"é😀 password={HEX_KEY} then {ACCESS_KEY}",
    'API_KEY" : "made.up-value_123" and Token=short',
    'token=token="swallowedbythefailingmatch"',
    f"{ACCESS_KEY[:17]} {ACCESS_KEY[:18]} {HEX_KEY[:15]} {HEX_KEY[:16]}",
    f"{HEX_KEY}\n" * 3000 + generate_sentence(1, 50_000) + f" secret:{'x' * 12}",
    "ſecret=notplainasciiatall",
    "",
    None,
]


def brute_force_scan(text):
    patterns = [
        (
            "assign",
            r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            2,
            12,
        ),
        ("access", r"AKIA[A-Z0-9]+", 0, 18),
        ("hex", r"[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_chars in patterns
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_chars
    ]
    return sorted(spans, key=lambda span: span[1])


def findings(scan):
    return to_sorted_tuples(
        (row.path, row.commit, list(map(tuple, row.findings)))
        for row in scan.versions.collect()
    )


@pytest.mark.usefixtures("either_size")
def test_findings_match_brute_force_for_every_file_version(spark, tmp_path):
    rows = [(f"file{i}", 1, text) for i, text in enumerate(TEXTS)]
    rows += [rows[0], ("file0", 2, TEXTS[1]), (None, None, TEXTS[0])]
    versions = with_conflicting_columns(
        table(spark, rows, FILE_VERSIONS_SCHEMA),
        "blob_id findings _found spans rule_versions",
    )
    scan = scan_history(versions, ScanLedger(spark, str(tmp_path)), BASE_RULES)
    assert findings(scan) == to_sorted_tuples(
        (path, commit, brute_force_scan(text)) for path, commit, text in rows
    )
    assert scan.scanned_pairs == (len(TEXTS) - 1) * len(BASE_RULES)
    assert {"_found", "spans"} <= set(scan.versions.columns)


def test_incremental_scan_processes_only_new_blobs_and_changed_rules(spark, tmp_path):
    ledger, history = ScanLedger(spark, str(tmp_path)), [
        ("a", 1, TEXTS[0]),
        ("b", 1, TEXTS[3]),
    ]
    assert (
        scan_history(
            table(spark, history, FILE_VERSIONS_SCHEMA), ledger, BASE_RULES
        ).scanned_pairs
        == 6
    )
    (tmp_path / "batch-unfinished").mkdir()
    (tmp_path / "batch-unfinished" / "part-0.parquet").write_text(
        "a write that was cut short"
    )

    history += [("moved", 2, TEXTS[0]), ("b", 2, TEXTS[1])]
    incremental_scan = scan_history(
        table(spark, history, FILE_VERSIONS_SCHEMA), ledger, BASE_RULES
    )
    assert incremental_scan.scanned_pairs == 3
    assert findings(incremental_scan) == to_sorted_tuples(
        (path, commit, brute_force_scan(text)) for path, commit, text in history
    )

    stricter_rules = [*BASE_RULES[:2], replace(BASE_RULES[2], min_chars=17)]
    stricter_scan = scan_history(
        table(spark, history, FILE_VERSIONS_SCHEMA), ledger, stricter_rules
    )
    assert stricter_scan.scanned_pairs == 3
    assert ("b", 1, [("access", 18, 36)]) in findings(stricter_scan)


def test_query_lists_all_spans_and_hashes_base_rule_spans(spark, tmp_path):
    text = f"db://user:madeuppass@host {HEX_KEY} -----BEGIN PRIVATE KEY----- eyJmadeup00.eyJmadeup00.madeup00"
    table(spark, [(7, text)]).write.parquet(str(tmp_path / "documents.parquet"))
    row = secret_findings(spark, str(tmp_path)).first()
    assert row.spans == "url_password:2:21,hex:26:44,private_key:45:72,web_token:73:105"
    assert row[:5] == (7, 0, 0, 1, hashlib.sha256(b"hex:26:44").hexdigest())


def test_handles_empty_history_and_rejects_duplicate_rules(spark, tmp_path):
    scan = scan_history(
        table(spark, [], FILE_VERSIONS_SCHEMA), ScanLedger(spark, str(tmp_path))
    )
    assert (findings(scan), scan.scanned_pairs) == ([], 0)
    with pytest.raises(ValueError, match="twice"):
        scan_history(
            table(spark, [], FILE_VERSIONS_SCHEMA),
            ScanLedger(spark, str(tmp_path)),
            [RULES[0], RULES[0]],
        )
