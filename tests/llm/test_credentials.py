"""Tests for secret scanning. All keys, passwords, accounts and hosts in this file are fake."""

from random import Random

import pytest

from fieldstrata.llm import credentials, queries
from fieldstrata.sources.store import set_down
from tests.llm import plain
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    cells,
    documents,
    sort_rows,
    with_colliding_columns,
)
from tests.support import get_query_plan

ACCESS = "AKIA" + "MADEUP00" * 2
HEX = "0123456789abcdef"
OPAQUE = "MadeUp/0pAque+Value/ForTests"

# Input text -> expected findings. A leading asterisk marks a linked finding.
CASES = {
    "password=short1": [],
    "user=ana at https://db.example.org": [],
    f"password=short1 {OPAQUE}": [],
    "user=ana password=short1": ["*account user=ana", "*short_secret password=short1"],
    "🌧 passwd: 'abcd'\nhost = db.example.org": [
        "*short_secret passwd: 'abcd",
        "*endpoint host = db.example.org",
    ],
    f"{ACCESS} {OPAQUE}": [f"*access {ACCESS}", f"*opaque {OPAQUE}"],
    f"{ACCESS}\n \n{OPAQUE}": [f"access {ACCESS}"],
    "[a]\nlogin: ana\n[b]\nsecret: abcd\nuser: bob": [
        "*short_secret secret: abcd",
        "*account user: bob",
    ],
    "user=ana"
    + " " * 200
    + "token=abcd": ["*account user=ana", "*short_secret token=abcd"],
    "user=ana" + " " * 201 + "token=abcd": [],
    f"user=ana {HEX * 60} login=bob": [
        "*account user=ana",
        f"*hex {HEX * 60}",
        "*account login=bob",
    ],
    f"https://example.org/{HEX}": [f"hex {HEX}"],
    "token: secret: abcdefghijklm": [],
}


def filter_strong_spans(spans: list[dict]) -> list[tuple]:
    return [
        (span["kind"], span["start"], span["end"])
        for span in spans
        if span["kind"] in credentials.STRONG_KINDS
    ]


def test_weak_matches_require_nearby_complementary_match(spark):
    result_df = credentials.find_secrets(documents(spark, list(enumerate(CASES))))
    assert CASES == {
        text: [
            f"{'*' * span['linked']}{span['kind']} {text[span['start'] : span['end']]}"
            for span in spans
        ]
        for text, spans in cells(result_df, "text", "spans")
    }


def test_strong_spans_match_reference(spark):
    random = Random(8)
    fragments = [
        "token",
        "API_KEY",
        "apikey",
        "Passwd",
        "ſecret",
        "=",
        ": ",
        " ",
        '"',
        "'",
        "\n",
        "é🌧",
    ]
    fragments += ["AKIA", "A1B2C3D", "abcdef01", "abcdef01", "xyz.xyz", "user="]
    texts = [
        "".join(random.choices(fragments, k=random.randrange(40))) for _ in range(1_500)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(texts),
        *[(None, HEX)] * 2,
        (4, ACCESS),
        (9, LONG_TEXT + f" user=ana {HEX}" * 3_000),
    ]
    actual = cells(
        credentials.find_secrets(with_colliding_columns(documents(spark, rows))),
        "doc_id",
        "text",
        "spans",
        "`a.b`",
    )
    assert [row[:2] for row in actual] == sort_rows(rows)
    assert all(
        filter_strong_spans(spans) == plain.find_strong_secrets(text)
        and extra == "clash"
        for _, text, spans, extra in actual
    )


def test_sample_counts_and_digests_match_reference(spark, sample_dir, sample_texts):
    actual = cells(queries.secret_spans(spark, sample_dir), "*")
    assert len(actual) == len(sample_texts)
    for doc_id, *counts, digest, spans in actual:
        expected = [
            f"{kind}:{start}:{end}"
            for kind, start, end in plain.find_strong_secrets(sample_texts[doc_id])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected)
            for kind in ("assign", "access", "hex")
        ]
        assert digest == plain.sha256(",".join(expected)) and set(expected) <= set(
            spans.split(",")
        )


def test_redact_replaces_each_merged_span_once(spark):
    expected = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        HEX: "#",
        f'🌧 token = "{HEX}zz" é {HEX}{ACCESS}.': '🌧 #" é #.',
        "user=ana password=short1 end": "# # end",
        f"\ufeff{HEX}\ufeff\x00\U0010ffff{HEX}\ufffe": "\ufeff#\ufeff\x00\U0010ffff#\ufffe",
    }
    redacted_df = credentials.redact(
        with_colliding_columns(documents(spark, list(enumerate(expected)))), "#"
    )
    assert cells(redacted_df, "doc_id", "text") == list(enumerate(expected.values()))


def test_redacts_every_checksum_in_long_listing(spark):
    listing = "".join(f"{number:032x}  é{number}.txt\n" for number in range(50_000))
    [(text,)] = cells(credentials.redact(documents(spark, [(1, listing)]), "#"), "text")
    assert text.splitlines() == [f"#  é{number}.txt" for number in range(50_000)]


def test_plans_have_no_python_udfs_or_cross_joins(odd_docs, monkeypatch):
    plans = []
    monkeypatch.setattr(
        credentials,
        "set_down",
        lambda df: plans.append(get_query_plan(df)) or set_down(df),
    )
    plans.append(get_query_plan(credentials.redact(odd_docs)))
    assert not any(
        keyword in plan
        for plan in plans
        for keyword in ("Python", "Arrow", "Cartesian", "NestedLoop")
    )


@pytest.mark.parametrize("operator", [credentials.find_secrets, credentials.redact])
def test_empty_input_returns_no_rows(no_docs, operator):
    assert operator(no_docs).collect() == []
