"""Tests that token counts match the ``tokenizers`` library."""

import os
import random

import pytest
from tokenizers import Tokenizer

from martwright.llm import jobs
from martwright.llm.bpe import Merges
from martwright.llm.token_counts import with_token_counts
from tests.llm.corpora import (
    assert_columns_pass_through,
    documents,
    make_edge_case_rows,
    generate_text,
    load_sample_rows,
)
from tests.support import sort_rows, collect_sorted, sample_data_dir


def reference_token_counts(tokenizer_file, rows):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_file)
    )
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for _, text in rows
    ]


@pytest.mark.parametrize("file", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_counts_match_tokenizers_library(spark, file):
    rng = random.Random(6)
    fragments = "the It's 'LL aaaaa 123 ΟΔΟΣ İ e\u0301 \u0301 🙂 中文 ...".split()
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    fragments += [
        "<|startoftext|>",
        "</w>",
        *" \t\n\r\0\x1c\x85\u00a0\u2003\u200b\u3000",
        " ",
        "  ",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(1, 14)))) for n in range(880)
    ]
    rows += [
        (881, "".join(map(chr, range(0xD800)))),
        (882, "a" * 100_001),
        (883, generate_text(1, 60_000)),
    ]
    rows += make_edge_case_rows("Some text")
    result = with_token_counts(documents(spark, rows), file)
    expected = [
        (doc_id, count)
        for (doc_id, _), count in zip(rows, reference_token_counts(file, rows))
    ]
    assert collect_sorted(result, "doc_id", "n_tokens") == sort_rows(expected)
    assert_columns_pass_through(result)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, rows):
    result = with_token_counts(documents(spark, rows), "word_bpe_49k.json")
    assert collect_sorted(result, "n_tokens") == [(0,)] * len(rows)


def test_rejects_out_of_order_merges():
    model = {
        "type": "BPE",
        "vocab": {"a": 0, "aa": 1, "aaa": 2},
        "merges": ["aa a", "a a"],
    }
    with pytest.raises(ValueError, match="rank after"):
        Merges.of(model, ["a"])


def test_job_matches_reference_on_sample_data(spark):
    rows = load_sample_rows("documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()), count, count > 2048)
        for (doc_id, text), count in zip(
            rows, reference_token_counts("word_bpe_49k.json", rows)
        )
    ]
    assert collect_sorted(
        jobs.token_counts(spark, sample_data_dir("sf0.01"))
    ) == sort_rows(expected)
