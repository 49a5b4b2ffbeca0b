"""Test secret scanning against a Python regex reference. All credentials are fake test data."""

import hashlib
import random
import re

from gridloom.llm import queries
from gridloom.llm.secret_scan import (
    BASE_RULES,
    LEDGER_SCHEMA,
    SecretRule,
    read_ledger,
    scan_history,
)
from gridloom.plans.workspace import create_local_frame
from tests.frames import collect_rows
from tests.llm import corpora
from tests.llm.corpora import documents, make_table_df

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_RULES = {
    "assign": (ASSIGNMENT_PATTERN, 2, 8),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}
FRAGMENTS = [
    "token",
    "Api_Key",
    "AKIA",
    "ABCDEF12",
    "0123456789abcdef",
    *" :='\"é\U0001f600\n",
]
VERSIONS_SCHEMA = "path string, commit int, text string"


def base_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in SECRET_RULES.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_findings(df) -> list[tuple]:
    return [(*row[:-1], list(map(tuple, row[-1]))) for row in collect_rows(df)]


def test_edge_case_and_random_texts_match_reference(spark, tmp_path, nothing_is_small):
    rng = random.Random(0)
    texts = [
        None,
        "",
        "token: token : abcdefghij",
        "é " * 500_000 + "secret=abcdefgh " * 20_000,
    ]
    texts += ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(300)]
    docs_df = documents(spark, texts + texts[4:50])
    docs_df = docs_df.union(docs_df.filter("doc_id = 9")).union(
        make_table_df(spark, "documents", [[None] * 5])
    )
    docs_df = corpora.with_clashing_columns(docs_df)
    findings_df = scan_history(docs_df, f"{tmp_path}/ledger", rules=BASE_RULES)
    assert collect_findings(findings_df) == [
        (row[0], base_spans(row[1])) for row in collect_rows(docs_df)
    ]


def test_scans_only_new_text_and_rule_pairs(spark, tmp_path):
    ledger_path = f"{tmp_path}/ledger"
    key_cols = ["path", "commit"]
    secret_text = "password = 'not-a-real-one'"
    history = [("a", 1, secret_text), ("a", 2, "clean"), ("b", 2, secret_text)]

    def scan(rows: list[tuple], rules: tuple[SecretRule, ...]) -> tuple[list, int]:
        results = collect_findings(
            scan_history(
                create_local_frame(spark, rows, VERSIONS_SCHEMA),
                ledger_path,
                key_cols,
                rules,
            )
        )
        return [findings for *_, findings in results], read_ledger(
            spark, ledger_path
        ).count()

    assign_findings = [("assign", 0, 26)]
    assert scan(history, BASE_RULES) == ([assign_findings, [], assign_findings], 2 * 3)
    assert scan(history, BASE_RULES)[1] == 2 * 3
    assert (
        scan([*history, ("c", 3, secret_text), ("d", 3, "new")], BASE_RULES)[1] == 3 * 3
    )
    revised_rules = (SecretRule("assign", "clean"), *BASE_RULES[1:])
    assert scan(history, revised_rules) == ([[], [("assign", 0, 5)], []], 3 * 3 + 2)


def test_reuses_and_deduplicates_ledger_findings(spark, tmp_path):
    entry = (
        hashlib.sha256(b"clean").digest(),
        BASE_RULES[2].version,
        [{"start": 1, "end": 2}],
    )
    create_local_frame(spark, [entry, entry], LEDGER_SCHEMA).write.parquet(
        f"{tmp_path}/ledger"
    )
    findings_df = scan_history(documents(spark, ["clean"]), f"{tmp_path}/ledger")
    assert collect_findings(findings_df) == [(0, [("hex", 1, 2)])]


def test_additional_rules_and_empty_tables(spark, tmp_path):
    assert scan_history(documents(spark, []), f"{tmp_path}/ledger").isEmpty()
    kind_by_text = {
        "-----BEGIN RSA PRIVATE KEY-----": "private_key",
        "ghp_" + "X" * 36: "service_token",
        "eyJxxxxxxxx.eyJxxxxxxxx.xxxxxxxx": "web_token",
        "db://user:madeup@host.test": "url_password",
    }
    findings = collect_findings(
        scan_history(documents(spark, kind_by_text), f"{tmp_path}/ledger")
    )
    assert [(n, kind) for n, spans in findings for kind, *_ in spans] == [
        *enumerate(kind_by_text.values())
    ]


def test_sample_documents_match_reference(spark, sample_dir):
    expected = []
    for row in corpora.read_table_rows(sample_dir, "documents"):
        spans = base_spans(row["text"])
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in SECRET_RULES)
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append((row["doc_id"], *counts, digest, serialized_spans))
    assert collect_rows(queries.secret_findings(spark, sample_dir)) == sorted(expected)
