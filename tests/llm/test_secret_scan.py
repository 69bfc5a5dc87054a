"""Tests for pattern-based and novelty-based secret detection. All credentials in this file are fake."""

import string
from hashlib import sha256
from random import Random

import pytest

from tallylake.llm import queries
from tallylake.llm.secret_scan import (
    NOVEL_KIND,
    find_secrets,
    build_identifier_dictionary,
    scan_text,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_conflicting_columns,
)

SOURCE_TEMPLATE = "import settings\n\ndef connect(warehouse_quota_ledger):\n    {}\n    return client.open(timeout=30)\n"
SECRET_TEMPLATES = [
    'signing_key = "{}"',
    "Authorization: Bearer {}",
    "url = 'db://admin:{}@host/x'",
    "load('ghp_{}')",
]
NON_SECRET_LINES = [
    "key = settings.DEFAULT_ENCRYPTION_KEY_NAME",
    "auth = AuthenticationProviderFactory()",
    'private_key = "replace-with-your-private-key"',
    "cache_key = warehouse_quota_ledger.name",
    'key = "xxxxxxxxxxxxxxxxxxxxxxxx"',
    "credentials = load_service_account_credentials(path)",
    "the key to internationalization",
]


@pytest.fixture(scope="module")
def dictionary(spark):
    return build_identifier_dictionary(
        documents(
            spark,
            [random_text(Random(0), 3000), "load national organization inter", None],
        )
    )


def find_secret_spans(text: str, dictionary: bytes) -> list[tuple]:
    return [span[:3] for span in scan_text(text, dictionary, 0.75)]


def random_secret(rng: Random) -> str:
    return "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 64))
    )


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("API_KEY' : 'aaaa-aaaa-aa", [("assign", 0, 24)]),
        ("token=aaaa-aaaa-a", []),
        ("token=secret: aaaa-aaaa-aaaa", []),
        ("to\N{KELVIN SIGN}en=aaaa-aaaa-aa", []),
        ("\U0001f600 AKIA" + "Z" * 14 + " AKIA" + "Z" * 13, [("access", 2, 20)]),
        ("a" * 15 + " " + "A" * 16 + " " + "a" * 16, [("hex", 33, 49)]),
        ("passwd=" + "0" * 16, [("assign", 0, 23), ("hex", 7, 23)]),
    ],
)
def test_patterns_match_expected_spans(dictionary, text, expected):
    assert find_secret_spans(text, dictionary) == expected


@pytest.mark.parametrize("place", SECRET_TEMPLATES)
def test_flags_random_strings_in_sensitive_contexts_as_novel(dictionary, place):
    rng = Random(1)
    secrets = [random_secret(rng) for _ in range(200)]
    texts = [SOURCE_TEMPLATE.format(place.format(secret)) * 2 for secret in secrets]
    matches = [
        [
            text[start:end]
            for kind, start, end in find_secret_spans(text, dictionary)
            if kind == NOVEL_KIND
        ]
        for text in texts
    ]
    assert (
        sum(
            len(spans) == 2 and spans[0].endswith(secret)
            for spans, secret in zip(matches, secrets)
        )
        >= 196
    )


@pytest.mark.parametrize(
    "line", [*NON_SECRET_LINES, f"image = '{random_secret(Random(2))}'"]
)
def test_ignores_identifiers_placeholders_and_non_sensitive_contexts(dictionary, line):
    assert find_secret_spans(SOURCE_TEMPLATE.format(line), dictionary) == []


def test_secret_repeated_across_documents_is_still_novel(spark):
    docs = documents(
        spark,
        [SOURCE_TEMPLATE.format(SECRET_TEMPLATES[0].format(random_secret(Random(3))))]
        * 50,
    )
    assert {
        row.spans[0].kind
        for row in find_secrets(docs, build_identifier_dictionary(docs)).collect()
    } == {NOVEL_KIND}


def test_query_counts_and_lists_spans_over_full_text(spark, tmp_path):
    padding = "word " * 500_000
    texts = [
        f"{padding}password={'1f' * 8} bearer {random_secret(Random(4))[:20]}",
        *EDGE_CASE_TEXTS,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    secret_row, *clean_rows = sorted(
        queries.document_secrets(spark, str(tmp_path)).collect()
    )
    offset = len(padding)
    pattern_spans = f"assign:{offset}:{offset + 25},hex:{offset + 9}:{offset + 25}"
    assert secret_row == (
        0,
        1,
        0,
        1,
        sha256(pattern_spans.encode()).hexdigest(),
        f"{pattern_spans},novel:{offset + 33}:{offset + 53}",
        1,
    )
    assert [row[1:] for row in clean_rows] == [
        (0, 0, 0, sha256().hexdigest(), "", 0)
    ] * len(EDGE_CASE_TEXTS)


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark, dictionary):
    docs = with_conflicting_columns(documents(spark, ["a" * 16]), "spans part count")
    assert [
        len(row.spans) for row in find_secrets(docs.union(docs), dictionary).collect()
    ] == [1, 1]
    assert (
        find_secrets(
            docs.limit(0), build_identifier_dictionary(docs.limit(0))
        ).collect()
        == []
    )
