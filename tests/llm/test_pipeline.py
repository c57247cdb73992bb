"""Test the corpus pipeline end to end on synthetic documents that exercise each stage."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from reeltally.sources.tables import table_path
from reeltally.sources.versions import get_latest_version
from tests.llm.corpus import make_documents_df, generate_prose, table


def write_corpus(spark, data_dir, docs, items):
    docs.write.parquet(table_path(data_dir, "documents"))
    table(spark, items, "item_id long, text string").write.parquet(
        table_path(data_dir, "benchmark")
    )
    return str(data_dir)


@pytest.fixture
def received(monkeypatch):
    """Record the count of each document ID in every stage's input."""
    ids_by_stage = {}

    def instrument_stage(name, stage):
        def run(spark, docs, sf_dir):
            ids_by_stage[name] = Counter(
                row.doc_id for row in docs.select("doc_id").collect()
            )
            return stage(spark, docs, sf_dir)

        return name, run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [instrument_stage(*s) for s in corpus_pipeline.STAGES],
    )
    return ids_by_stage


def test_pipeline_applies_every_stage(spark, tmp_path, received):
    rng = random.Random(0)
    item = generate_prose(rng, 30)
    sources = ["a", "b", None]
    rows = [(n, generate_prose(rng, 100), "xx", sources[n % 3]) for n in range(120)]
    rows += [(200, None), (201, ""), (202, "1 2 3", "xx"), (203, rows[0][1]), rows[2]]
    rows += [
        (204, rows[1][1] + " more"),
        (205, f"{generate_prose(rng, 70)} {item}", "xx", "a"),
    ]
    rows += [(None, generate_prose(rng, 100), None, "a")]
    docs = make_documents_df(spark, rows)
    result = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, docs, [(1, item)])
    )

    assert sorted(received["language_id"] - received["near_dedup"]) == [200, 201, 202]
    assert sorted(received["near_dedup"] - received["decontamination"]) == [2, 203, 204]
    assert sorted(received["decontamination"] - received["mixing"]) == [205]
    assert result.columns == [*docs.columns, "shard", "slot"]
    output_rows = result.collect()
    assert Counter(row.doc_id for row in output_rows) == received["sharding"]
    expected_counts = {"a": 121 * 5 / 8, "b": 121 * 2 / 8, None: 121 / 8}
    assert Counter(row.source for row in output_rows) == pytest.approx(
        expected_counts, abs=1
    )
    assert len({(row.shard, row.slot) for row in output_rows}) == len(output_rows)


def test_empty_corpus_runs_through_all_stages(spark, tmp_path, monkeypatch, received):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda name: spark)
    data_dir = write_corpus(
        spark, tmp_path, make_documents_df(spark, []), [(1, "one two three four")]
    )
    corpus_pipeline.main([data_dir, str(tmp_path / "shards")])
    assert (
        len(received) == 5
        and get_latest_version(spark, str(tmp_path / "shards")).number == 0
    )
