"""Tests for the indexed secret scan against a full regex scan. All credentials here are fake."""

import hashlib
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import jobs
from martwright.llm.secret_scan import (
    RULES,
    Rule,
    find_candidates,
    find_secrets,
    build_trigram_index,
)
from martwright.llm.trigram_queries import build_trigram_query
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
)
from tests.support import make_df, sort_rows, collect_sorted, sample_data_dir

PATTERNS = [
    *(rule.pattern.replace("++", "+").replace("}+", "}") for rule in RULES),
    r"ab(cd|e)?fg+hij",
    r"(foo|ba[rz]){2,}x*yz",
    r"a{3}b{2,5}(c|)d",
    r"(abc.def|gh)i(?!x)jkl",
    r"x(y(abc)+z)?w[^a]uvw",
]


def reference_secret_scan(rows, rules=RULES):
    for doc_id, text in rows:
        spans = [
            (match.start(), rule_index, rule.kind, match.end())
            for rule_index, rule in enumerate(rules)
            for match in re.finditer(rule.pattern, text or "", re.ASCII)
            if len(match[rule.group]) >= rule.min_length
        ]
        yield doc_id, sorted(spans)


def run_secret_scan(spark, rows, rules=RULES):
    result = find_secrets(documents(spark, rows), rules).collect()
    return sort_rows((doc_id, list(map(tuple, secrets))) for doc_id, secrets in result)


@pytest.mark.parametrize("pattern", PATTERNS)
@settings(max_examples=25, deadline=None, database=None, derandomize=True)
@given(data=st.data())
def test_every_match_satisfies_its_trigram_query(pattern, data):
    match_strategy = st.from_regex(
        re.compile(pattern, re.ASCII),
        fullmatch=True,
        alphabet=st.characters(codec="ascii"),
    )
    text = data.draw(match_strategy).lower()
    assert all(
        any(trigram in text for trigram in clause)
        for clause in build_trigram_query(pattern)
    )


def test_only_rules_without_required_trigrams_need_full_scan():
    assert [rule.kind for rule in RULES if not rule.query()] == ["hex"]
    assert build_trigram_query(r"AKIA\w+") == [{"aki"}, {"kia"}]
    assert (
        build_trigram_query(r"abc|d")
        == build_trigram_query(r"abc\p{L}")
        == build_trigram_query("[a[b]]cde")
        == []
    )


def test_trigram_index_prunes_candidates(spark):
    texts = make_df(
        spark, "key long, text string", [(1, "aki kIa"), (2, "aki"), (3, "toke ken")]
    )
    postings = build_trigram_index(texts, ["aki", "kia", "tok", "oke", "ken"])
    assert collect_sorted(find_candidates(postings, RULES)) == [(1, [1]), (3, [0])]


def test_matches_reference_on_random_fragments_and_edge_cases(large_spark):
    rng = random.Random(4)
    fragments = (
        "password PASSWD secret Token api_key apiKey = : \" ' AKIA ABCDEF0123".split()
    )
    fragments += ["é", "🙂", "İ", "ſecret"]
    fragments += [" ", "\n", "0123456789abcdef", "deadbeef", " = ", "x/y+z.-_"]
    rows = [(n, "".join(rng.choices(fragments, k=40))) for n in range(300)]
    rows += [
        (301, "token=secret: consumed-by-the-short-match"),
        (
            302,
            f"ghp_{'x' * 36} xoxb-{'1' * 10} AIza{'z' * 35} sk_live_{'q' * 16} Bearer {'t' * 20}",
        ),
        (
            303,
            "-----BEGIN TEST PRIVATE KEY----- db://me:made-up@host "
            "eyJmadeupone.eyJmadeuptwo.signature",
        ),
        (
            304,
            generate_text(1, 50_000)
            + " token: not-a-real-token," * 20_000
            + "f" * 100_000,
        ),
        *make_edge_case_rows(
            "🙂 passwd='not-a-real-one' AKIA0000000000000 AKIA00000000000000"
        ),
    ]
    actual = run_secret_scan(large_spark, rows)
    assert actual == sort_rows(reference_secret_scan(rows))
    assert {span[2] for _, spans in actual for span in spans} == {
        rule.kind for rule in RULES
    }


def test_finds_secrets_when_all_rules_need_full_scan(spark):
    assert run_secret_scan(spark, [(1, "a 12 b")], [Rule("pin", r"\d+")]) == [
        (1, [(2, 0, "pin", 4)])
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_secret_scan(spark, []) == []


def test_job_matches_reference_on_sample_data(spark):
    expected = []
    for doc_id, spans in reference_secret_scan(
        load_sample_rows("documents", "doc_id", "text")
    ):
        formatted_spans = [
            (rule, f"{kind}:{start}:{end}") for start, rule, kind, end in spans
        ]
        counts = [
            sum(rule == rule_index for rule, _ in formatted_spans)
            for rule_index in range(3)
        ]
        base_spans = ",".join(
            text for rule, text in formatted_spans if rule < 3
        ).encode()
        all_spans = ",".join(text for _, text in formatted_spans)
        expected.append(
            (doc_id, *counts, hashlib.sha256(base_spans).hexdigest(), all_spans)
        )
    assert collect_sorted(
        jobs.secret_scan(spark, sample_data_dir("sf0.01"))
    ) == sort_rows(expected)
