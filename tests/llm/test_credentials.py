"""Tests for secret detection and redaction. All keys, tokens and passwords are fake."""

import random
import re
from hashlib import sha256

from starloom.llm import queries
from starloom.llm.credentials import find_secrets, redact
from tests.llm.plain import documents
from tests.support import sort_rows, collect_sorted_rows

HEX = "0123456789abcdef"
ACCESS = "AKIAMADEUP12345678"
OPAQUE = "Zq8Lm3Xw7Rt5Yp2Kv9Hn4Js6Gu"
SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
ASSIGNMENT_PATTERN = (
    rf"""(?ai)(?:{SECRET_NAME_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
BASE_RULES = (
    ("assign", ASSIGNMENT_PATTERN, 12),
    ("access", "(AKIA[A-Z0-9]+)", 18),
    ("hex", "([0-9a-f]+)", 16),
)


def test_base_rule_spans_match_python_regex_reference(spark, tmp_path):
    rng = random.Random(4)
    fragments = [
        "Token",
        "api_key",
        "PASSWD",
        "ſecret",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "é😀",
        "x",
    ]
    fragments += ["AKIA", HEX, HEX[1:], ACCESS, ACCESS[:-1], "token=", "secret = '"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)]
    rows = [
        *enumerate([*texts, None, "", f"é token={HEX} " * 20_000]),
        (None, HEX),
        (0, ACCESS),
    ]
    rows += rows[:5]
    expected = []
    for doc_id, text in rows:
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, min_length) in enumerate(BASE_RULES)
            for match in re.finditer(pattern, text or "")
            if len(match[1]) >= min_length
        )
        counts = (
            sum(span[1] == rule_index for span in spans) for rule_index in range(3)
        )
        serialized_spans = ",".join(span[2] for span in spans)
        expected.append(
            (doc_id, *counts, sha256(serialized_spans.encode()).hexdigest())
        )

    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_sorted_rows(queries.document_secrets(spark, str(tmp_path)))
    assert [row[:5] for row in actual] == sort_rows(expected)


def test_assignment_span_starts_at_variable_name(spark, tmp_path):
    documents(spark, [(1, f"😀 Token = '{HEX}'")]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    secrets_df = queries.document_secrets(spark, str(tmp_path))
    assert collect_sorted_rows(secrets_df, "spans") == [("assign:2:27,hex:11:27",)]


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    example_text = f"token={HEX}x {OPAQUE}"
    leaked_text = f"token=y{HEX[1:]} {OPAQUE[::-1]}"
    rows = [(doc_id, example_text, "en", f"owner{doc_id % 3}") for doc_id in range(5)]
    rows += [(doc_id, leaked_text, "en", "one owner") for doc_id in range(10, 40)]
    rows += [
        (50, "password: your_password_here"),
        (51, "ftp://me:k3y-w0rd9@host.example"),
    ]
    rows += [(52, f"{ACCESS} " * 9, "en", "owner0"), (53, f"secret={OPAQUE}A")]
    secrets_df = find_secrets(documents(spark, rows)).filter(
        "doc_id IN (0, 10) OR doc_id >= 50"
    )
    actual_df = secrets_df.select(
        "doc_id", "kind", "repositories", "owners", "verdict"
    ).distinct()
    assert collect_sorted_rows(actual_df) == [
        (0, "assign", 5, 3, "example"),
        (0, "hex", 5, 3, "example"),
        (10, "assign", 30, 1, "live"),
        (10, "opaque", 30, 1, "live"),
        (50, "assign", 1, 1, "placeholder"),
        (51, "url_password", 1, 1, "live"),
        (52, "access", 1, 1, "live"),
        (53, "assign", 1, 1, "live"),
    ]


def test_redaction_masks_only_secrets(spark):
    format_pem = "-----BEGIN PRIVATE KEY-----\n{}\n-----END".format
    expected_by_input = {
        f'é😀 token = "x{HEX}y" and {ACCESS}{HEX}': 'é😀 token = "[SECRET]" and [SECRET]',
        f"{HEX} ñ " * 20_000: "[SECRET] ñ " * 20_000,
        format_pem(f"{OPAQUE}\n{OPAQUE}=="): format_pem("[SECRET]"),
        "token: short": "token: short",
        "": "",
        None: None,
    }
    docs_df, expected_df = (
        documents(spark, [(doc_id, text) for text in texts for doc_id in (None, 1, 1)])
        for texts in (expected_by_input, expected_by_input.values())
    )
    actual_df = redact(docs_df, find_secrets(docs_df))
    assert actual_df.columns == docs_df.columns and collect_sorted_rows(
        actual_df
    ) == collect_sorted_rows(expected_df)
