"""Test the n-gram model against a dictionary-based modified Kneser-Ney reference."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from reeltally.llm import ngram_counting, perplexity, queries
from reeltally.llm.hash_arrays import HashArray
from reeltally.llm.ngram_model import NgramModel
from reeltally.llm.packed_counts import Counts
from tests.llm.corpus import make_documents_df, split_ascii_words, read_sample_rows
from tests.support import collect_sorted_rows

BEGIN, END, UNSEEN = " begin", " end", " unseen"


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for length in range(order, 0, -1):
            n = Counter(counts.values())
            self.discounts[length] = [0, 0.5, 1, 1.5]
            if all(n[k] for k in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                estimates = [k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)]
                if min(estimates) > 0:
                    self.discounts[length] = [0, *estimates]
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        tokens = [BEGIN] * (self.order - 1) + split_ascii_words(text) + [END]
        return list(zip(*(tokens[start:] for start in range(self.order)), strict=False))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.followers[()]) + 1)
        counts = self.followers[ngram[:-1]]
        discount = self.discounts[len(ngram)]
        if not counts:
            return self.probability(ngram[1:])
        count = counts.get(ngram[-1], 0)
        backoff_mass = sum(discount[min(c, 3)] for c in counts.values())
        discounted_count = count - discount[min(count, 3)]
        return (discounted_count + backoff_mass * self.probability(ngram[1:])) / sum(
            counts.values()
        )

    def score(self, text):
        ngram_counts = Counter(self.grams(text))
        return sum(
            count * math.log10(self.probability(ngram))
            for ngram, count in ngram_counts.items()
        )


def generate_skewed_texts(seed, count):
    rng = random.Random(seed)
    sizes = (rng.randrange(60) for _ in range(count))
    return [
        " ".join(f"w{int(rng.paretovariate(0.6))}" for _ in range(size))
        for size in sizes
    ]


@pytest.mark.parametrize("size", [0, 1, 50_000])
def test_memory_mapped_hash_array_finds_exactly_the_stored_keys(tmp_path, size):
    rng = np.random.default_rng(size)
    hashes = np.unique(rng.integers(2**64, size=2 * size + 1, dtype=np.uint64))
    counts = rng.integers(1, 40, size=(2, size))
    HashArray.of(hashes[1::2], counts).write(str(tmp_path / "array"))
    actual = HashArray.read(str(tmp_path / "array")).look_up(hashes)
    assert np.array_equal(actual[:, 1::2], counts) and not actual[:, 0::2].any()


def test_packed_counts_are_summed_by_key_after_round_trip():
    words = np.array([[0, 127, 128, 2**64 - 1, 127]], np.uint64)
    _, blocks = Counts(words, np.array([[1, 2, 2**40, 4, 5]])).packed(
        np.array([0, 0, 3, 3, 3])
    )
    totals = Counts.unpacked([pa.record_batch({"block": blocks})], length=1, numbers=1)
    actual = dict(
        zip(totals.words[0].tolist(), totals.numbers[0].tolist(), strict=True)
    )
    assert actual == {0: 1, 127: 7, 128: 2**40, 2**64 - 1: 4}


@pytest.mark.parametrize("order", [1, 3, 4])
def test_scores_match_reference_with_hot_cold_and_unencoded_words(
    spark, monkeypatch, order
):
    monkeypatch.setattr(ngram_counting, "SHARD_TOKENS", 500)
    monkeypatch.setattr(ngram_counting, "CODED_WORDS", 30)
    training_texts = [
        *generate_skewed_texts(0, 120),
        None,
        "",
        "W1\tÉ\x0bé x",
        "w1 w2",
        "w1 w2",
    ]
    model = ngram_counting.train(
        make_documents_df(spark, enumerate(training_texts)), order
    )
    assert (
        model.hot_words > 1 < model.cold_shards
        and NgramModel.load(model.location) == model
    )

    reference = ReferenceModel(training_texts, order)
    context = ("w1", "w2", "w1")[: order - 1]
    probabilities = [
        reference.probability((*context, word))
        for word in [*reference.followers[()], UNSEEN]
    ]
    assert sum(probabilities) == pytest.approx(1)

    texts = [
        *training_texts[-20:],
        *generate_skewed_texts(1, 20),
        "never seen",
        "w1 " * 3000,
    ]
    docs = make_documents_df(
        spark, [(None, "w1"), (-1, "w3"), (-1, "w3"), *enumerate(texts)]
    )
    mmap_scores = collect_sorted_rows(perplexity.score(docs, model))
    expected = [reference.score(text) for text in ["w1", "w3", "w3", *texts]]
    assert [row[4] for row in mmap_scores] == pytest.approx(expected, rel=1e-9)
    monkeypatch.setattr(perplexity, "BUNDLE_BYTES", 1000)
    monkeypatch.setattr(perplexity, "LOT_SHARDS", 2)
    assert (
        collect_sorted_rows(perplexity.score(docs, model, max_mapped_bytes=0))
        == mmap_scores
    )


def test_skips_memory_mapping_when_model_exceeds_file_limit(spark, monkeypatch):
    docs = make_documents_df(
        spark, [*enumerate(generate_skewed_texts(0, 30)), (30, "w1 " * 70_000)]
    )
    model = ngram_counting.train(docs)
    mmap_scores = collect_sorted_rows(perplexity.score(docs, model))
    monkeypatch.setattr(perplexity, "MAX_MAPPED_FILES", 5)
    monkeypatch.delattr(perplexity, "_score_mapped")
    assert collect_sorted_rows(perplexity.score(docs, model)) == mmap_scores
    assert (
        collect_sorted_rows(perplexity.score(make_documents_df(spark, []), model)) == []
    )


def test_scores_text_exceeding_batch_and_shard_size(spark):
    docs = make_documents_df(spark, [(1, "a b c " * 400_000)])
    ((_, num_tokens, num_known, _, score, _),) = collect_sorted_rows(
        perplexity.score(docs, ngram_counting.train(docs))
    )
    assert num_tokens == num_known == 1_200_001 and -20 < score < 0


def test_empty_corpus_trains_model_with_only_unknown_token(spark, tmp_path):
    empty_docs = make_documents_df(spark, [])
    model = ngram_counting.train(empty_docs, location=str(tmp_path / "model"))
    assert collect_sorted_rows(perplexity.score(empty_docs, model)) == []
    assert collect_sorted_rows(
        perplexity.score(make_documents_df(spark, [(1, "a")]), model)
    ) == [(1, 2, 0, 0, 0, 1)]
    with pytest.raises(FileExistsError):
        ngram_counting.train(empty_docs, location=str(tmp_path / "model"))


def test_query_excludes_held_out_documents_from_training(spark, sample_dir):
    tokens = {
        d["doc_id"]: [*split_ascii_words(d["text"]), END]
        for d in read_sample_rows(sample_dir, "documents")
    }
    held_out_ids = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out_ids for token in tokens[doc_id]
    )
    total = counts.total()

    def build_expected_row(doc_id):
        frequencies = np.array([counts[token] for token in tokens[doc_id]])
        unigram_score = pytest.approx(
            np.log10((frequencies + 1) / (total + len(counts) + 1)).sum()
        )
        return (
            doc_id,
            doc_id in held_out_ids,
            len(frequencies),
            np.count_nonzero(frequencies),
            total,
            unigram_score,
        )

    rows = collect_sorted_rows(queries.language_model_scores(spark, sample_dir))
    assert [row[:6] for row in rows] == [
        build_expected_row(doc_id) for doc_id in sorted(tokens)
    ]
    assert sum(row[6] - row[5] for row in rows if not row[1]) > 0
