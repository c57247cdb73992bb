"""Tests for token counts against the Hugging Face ``tokenizers`` library."""

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from reeltally.llm import queries, token_counts
from reeltally.llm.token_counts import MergeTable, count_tokens
from tests.llm.corpus import make_documents_df, generate_prose, read_sample_rows
from tests.support import collect_sorted_rows

# Fragments that exercise the different pre-tokenization boundaries.
FRAGMENTS = [
    *"  \n\t\r\x0b\x1c\x85\xa0\u2003\u3000'.,<|aZ9é雾🙂\u0301²\0",
    "'s",
    "'ll",
    " the",
    "aa",
]


@pytest.fixture(scope="module")
def merges():
    return MergeTable.load(queries.TOKENIZER)


def reference_token_counts(texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    )
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def generate_random_texts(fragments):
    rng = random.Random(0)
    return ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)]


def test_counts_match_reference_with_special_tokens_and_small_cache(
    merges, monkeypatch
):
    monkeypatch.setattr(token_counts, "_REMEMBERED_PIECES", 50)
    texts = generate_random_texts([*FRAGMENTS, "<|endoftext|>", "<|endoftext"])
    assert merges.count_texts(pa.array(texts)).tolist() == reference_token_counts(texts)


def test_unicode_character_classes_match_reference(merges):
    code_points = [*range(1, 0xD800, 3), *range(0xE000, 0x34000, 7)]
    texts = [f"{chr(code_point)}'s {chr(code_point)}" for code_point in code_points]
    assert merges.count_texts(pa.array(texts)).tolist() == reference_token_counts(texts)


def test_tiktoken_rank_file_counts_match_reference():
    texts = generate_random_texts(FRAGMENTS)
    ranks = MergeTable.load(queries.TOKENIZER.replace(".json", ".tiktoken"))
    assert ranks.count_texts(pa.array(texts)).tolist() == reference_token_counts(texts)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_rejects_unsupported_tokenizers(name):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        MergeTable.load(name)


def test_handles_edge_case_rows_and_empty_input(spark, merges):
    rows = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "ab" * 100_000),
        (4, "é"),
        (4, "é"),
    ]
    rows += [(5, (generate_prose(random.Random(0), 50) + "\n") * 2000)]
    counts = reference_token_counts(text for _, text in rows)
    expected = [
        (doc_id, len((text or "").encode()), n)
        for (doc_id, text), n in zip(rows, counts)
    ]
    assert (
        collect_sorted_rows(count_tokens(make_documents_df(spark, rows), merges))
        == expected
    )
    assert collect_sorted_rows(count_tokens(make_documents_df(spark, []), merges)) == []


def test_query_matches_reference_on_sample_data(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(sample_dir, "documents")
    }
    counts = zip(texts, reference_token_counts(texts.values()), strict=True)
    expected = sorted(
        (doc_id, len(texts[doc_id].encode()), count, count > 512)
        for doc_id, count in counts
    )
    assert (
        collect_sorted_rows(queries.document_token_counts(spark, sample_dir))
        == expected
    )
