"""Tests for secret scanning. All credentials in this file are fake."""

import hashlib
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lanecast.llm.queries import secret_findings
from lanecast.llm.secret_scan import (
    BASE_RULES,
    DEFAULT_RULES,
    Rule,
    read_ledger,
    scan_secrets,
)
from lanecast.session import temporary_defaults
from tests.llm.corpus import documents, sort_rows, edge_case_rows

ACCESS = "AKIA" + "EXAMPLE0" * 2
HEX = "0123456789abcdef" * 2


@pytest.mark.parametrize(
    "text, expected",
    [
        ('{"API_Key" : "abc.def"}', [("assign", 'API_Key" : "abc.def')]),
        ("password=short token:longer", [("assign", "token:longer")]),
        ("ſecret=abcdefgh toKen=abcdefgh password\t=abcdefgh", []),
        (f"{ACCESS[:-1]} x{ACCESS}Z9y", [("access", f"{ACCESS}Z9")]),
        (f"{HEX[:23]} {HEX.upper()} g{HEX[:24]}g", [("hex", HEX[:24])]),
        (
            "see ftp://me:not-real@example.com and http://example.com:80/a@b",
            [("url_password", "://me:not-real@")],
        ),
        (
            "a eyJexample0.eyJexample1.example2.",
            [("jwt", "eyJexample0.eyJexample1.example2")],
        ),
        ("Bearer of news, Bearer " + "x" * 20, [("bearer", "Bearer " + "x" * 20)]),
        ("ghp_short ghp_" + "X" * 36, [("service_token", "ghp_" + "X" * 36)]),
        (
            "-----BEGIN RSA PRIVATE KEY----- cut off",
            [("private_key", "-----BEGIN RSA PRIVATE KEY-----")],
        ),
    ],
)
def test_rules_match_expected_spans(text, expected):
    assert [
        (rule.kind, text[start:end])
        for rule in DEFAULT_RULES
        for start, end in rule.spans(text)
    ] == expected


@given(
    st.lists(
        st.sampled_from(["AKIA", "AB12CD", "0a1b2c3d", "9", " ", "z"]), max_size=40
    ).map("".join)
)
def test_regex_quantifiers_are_equivalent_to_filtering_by_min_length(text):
    for rule, pattern, min_length in zip(
        BASE_RULES[1:], ["AKIA[A-Z0-9]+", "[0-9a-f]+"], [20, 24]
    ):
        assert list(rule.spans(text)) == [
            match.span()
            for match in re.finditer(pattern, text)
            if len(match[0]) >= min_length
        ]


def test_scans_only_new_blobs_and_rule_versions(spark, tmp_path):
    def scan(rows, rules):
        versions = spark.createDataFrame(rows, "path string, revision int, text string")
        results = scan_secrets(
            versions, str(tmp_path), ("path", "revision"), rules
        ).collect()
        scan_counts = Counter(
            (row.blob, rule)
            for row in read_ledger(spark, str(tmp_path)).collect()
            for rule in row.rules
        )
        assert set(scan_counts.values()) == {1}
        return {
            (row.path, row.revision): [tuple(finding) for finding in row.findings]
            for row in results
        }, len(scan_counts)

    history = [
        ("a", 1, f"pin 1234 {HEX}"),
        ("a", 2, "pin 12"),
        ("copy", 1, f"pin 1234 {HEX}"),
    ]
    rules = [BASE_RULES[2], Rule("pin", r"pin \d{4}")]
    pin_and_hex_findings = [("pin", 0, 8), ("hex", 9, 41)]
    expected_initial = {
        ("a", 1): pin_and_hex_findings,
        ("a", 2): [],
        ("copy", 1): pin_and_hex_findings,
    }
    assert scan(history, rules) == scan(history, rules) == (expected_initial, 4)

    history += [("a", 3, HEX), ("moved", 1, "pin 12")]
    short_pin_findings = [("pin", 0, 6)]
    expected_updated = expected_initial | {
        ("a", 2): short_pin_findings,
        ("moved", 1): short_pin_findings,
        ("a", 3): [("hex", 0, 32)],
    }
    assert scan(history, [rules[0], Rule("pin", r"pin \d+")]) == (
        expected_updated,
        4 + 2 + 2,
    )


def test_incremental_scan_covers_all_new_versions_without_broadcast_join(
    spark, tmp_path
):
    old_rows = [(doc_id, f"version {doc_id}") for doc_id in range(500)]
    new_rows = [
        (doc_id, f"{HEX} of {doc_id}") for doc_id in [None, 7, *range(500, 530)]
    ]
    scan_secrets(documents(spark, old_rows), str(tmp_path))
    with temporary_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows = scan_secrets(
            documents(spark, old_rows + new_rows), str(tmp_path)
        ).collect()
    assert Counter(row.doc_id for row in rows if row.findings) == Counter(
        doc_id for doc_id, _ in new_rows
    )
    assert (
        len(rows)
        == read_ledger(spark, str(tmp_path)).count()
        == len(old_rows + new_rows)
    )


def test_report_uses_code_point_offsets_and_hashes_only_base_findings(spark, tmp_path):
    documents(spark, [f"🙂é token='{HEX}' ftp://a:b@c {ACCESS}", None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    base_spans = "assign:3:42,hex:10:42,access:56:76"
    all_spans = "assign:3:42,hex:10:42,url_password:47:54,access:56:76"
    assert sorted(secret_findings(spark, str(tmp_path)).collect()) == [
        (0, 1, 1, 1, hashlib.sha256(base_spans.encode()).hexdigest(), all_spans),
        (1, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]


def test_scans_edge_case_rows(spark, odd_docs, tmp_path):
    long_text = "eyJ" * 200_000 + f" {ACCESS}"
    docs = odd_docs.unionByName(
        documents(spark, [(None, long_text)] * 2), allowMissingColumns=True
    )
    rows = scan_secrets(docs, str(tmp_path)).collect()
    expected = [(row[0], []) for row in edge_case_rows()] + [
        (None, [("access", 600_001, 600_021)])
    ] * 2
    assert sort_rows(
        (row.doc_id, [tuple(finding) for finding in row.findings]) for row in rows
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(no_docs, tmp_path):
    assert scan_secrets(no_docs, str(tmp_path)).collect() == []
