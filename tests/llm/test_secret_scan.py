"""Tests for secret detection and masking. All credentials in this file are fake."""

import hashlib
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from corpusflow.llm.queries import secret_findings
from corpusflow.llm.secret_scan import find_secrets, mask_secrets, scan_secrets
from tests.llm.corpora import EDGE_CASE_ROWS, documents, check_and_drop_passthrough
from tests.support import assert_same_rows, records, omit_columns

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    "token",
    "API_Key",
    "paſſwd",
    "toKen",
    "=",
    ": ",
    '"',
    " ",
    "\n",
    "🙂",
    "abc",
]
FRAGMENTS += ["AKIA", "Q7Q7Q7Q7", "0123456789ab", "+", "${", "<a>", "</a>", "'", "\\"]


def find_pattern_spans(text: str) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in RULES
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def literals(text: str) -> list[str]:
    return [
        text[finding.start : finding.end]
        for finding in find_secrets(text)
        if finding.kind == "literal"
    ]


@given(st.lists(st.sampled_from(FRAGMENTS), min_size=10, max_size=80).map("".join))
def test_pattern_matches(text):
    actual = [
        finding[:3] for finding in find_secrets(text) if finding.kind != "literal"
    ]
    assert actual == find_pattern_spans(text)


@pytest.mark.parametrize(
    "source, expected",
    [
        ('dbPwd = "tr0ub4dor & 3"', ["tr0ub4dor & 3"]),
        ('{"client_secret": "s3!cr#t", "user": "someone1"}', ["s3!cr#t"]),
        ("signing_key: str = 'k#9 zz 11'", ["k#9 zz 11"]),
        ('env["AUTH"] = b"x9$kk2Lm"', ["x9$kk2Lm"]),
        ("'passphrase' => 'open sesame'", ["open sesame"]),
        ("accessKey := `zX81kk#`", ["zX81kk#"]),
        ("<Password>hunter2!</Password>", ["hunter2!"]),
        ('<add key="SmtpPassword" value="m4il!pw"/>', ["m4il!pw"]),
        ("- name: DB_PASSWORD\n  value: p0stgres#1", ["p0stgres#1"]),
        ('url = "Server=db1;Pwd=Zx9!qq;Port=5"', ["Zx9!qq"]),
        (
            'a = "Zq1"\nb = "9#x"\nc = a + b\nunused = "Yy7#zz"\nsecret = c',
            ["Zq1", "9#x"],
        ),
        ('HEAD=Zq1-77\nexport APP_TOKEN="${HEAD}:tail"', ["Zq1-77", ":tail"]),
        ('a = "old#1234"\na = "new#1234"\npassword = a', ["new#1234"]),
        ("script = `pwd = 'Zq1' + '9#x'`", ["Zq1", "9#x"]),
        ('password = read_password("vault/1")', []),
        ('password_file = "/run/pw/1.txt"; tokenizer = "bpe-32k!"', []),
        ('password = "${FROM_VAULT}"; secret = "changeme"; pwd = "********"', []),
        ('if password == "guess#12": pass', []),
        ("Here is the key: patience", []),
    ],
)
def test_detects_secret_literals_by_data_flow(source, expected):
    assert literals(source) == expected


@pytest.mark.parametrize(
    "unit",
    ['a="', "a=a+a\n", "<a>", "x:", "token ", 'k="""', "a=${", "= ", "x=||", "token=+"],
)
def test_pathological_text_takes_linear_time(unit):
    start_time = time.process_time()
    find_secrets('a="x"\n' + unit * 50_000)
    assert time.process_time() - start_time < 10


def test_scanning_and_masking_handle_edge_cases(spark):
    padding = "🙂 word " * 300_000
    text = f'{padding}token = "{"3f" * 20}" and AKIA{"Q7" * 8}, pwd: "a b#c 12"'
    docs = documents(spark, [*EDGE_CASE_ROWS, (1, text)])
    *clean_rows, flagged_row = check_and_drop_passthrough(scan_secrets(docs))
    assert clean_rows == [
        {"doc_id": doc_id, "text": t, "secrets": []} for doc_id, t in EDGE_CASE_ROWS
    ]
    kinds = [finding["kind"] for finding in flagged_row["secrets"]]
    assert kinds == ["assign", "hex", "literal", "access", "literal"]
    assert flagged_row["secrets"][0]["start"] == len(padding)
    masked = [row["text"] for row in check_and_drop_passthrough(mask_secrets(docs))]
    assert masked[:-1] == [text for _, text in EDGE_CASE_ROWS]
    assert masked[-1] == f'{padding}token = "[SECRET]" and [SECRET], pwd: "[SECRET]"'
    assert check_and_drop_passthrough(scan_secrets(documents(spark, []))) == []


def test_secret_findings_on_sample_data(spark, sample):
    actual = records(secret_findings(spark, sample.dir))
    expected = []
    spans_by_doc = {row["doc_id"]: row["spans"].split(",") for row in actual}
    for doc in sample.rows("documents"):
        spans = find_pattern_spans(doc["text"])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert set(formatted_spans) <= set(spans_by_doc[doc["doc_id"]])
        counts = {
            f"n_{kind}": sum(span[0] == kind for span in spans) for kind, *_ in RULES
        }
        digest = hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        expected.append({"doc_id": doc["doc_id"], **counts, "base_sha256": digest})
    assert_same_rows([omit_columns(row, "spans") for row in actual], expected)
