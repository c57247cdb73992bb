"""Tests for weighted shard assignment and minimal record movement when resharding."""

from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse
from zlib import crc32

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reeltally.llm import queries
from reeltally.llm.sharding import (
    NUM_STRIPES,
    assign_shards,
    shard_for_key,
    write_shards,
)
from reeltally.operators import skew
from tests.llm.corpus import max_task_share, make_documents_df, read_sample_rows
from tests.support import collect_sorted_rows, settings


def assert_contiguous_slots(rows):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_shard_sizes_match_weights_and_keys_move_only_to_or_from_changed_shard(spark):
    weight_configs = ([1, 2, 5], [1, 2, 5, 2], [1, 0, 5])
    rows = (
        spark.range(20_000)
        .select(*(shard_for_key("id", weights) for weights in weight_configs))
        .collect()
    )
    for weights, shards in zip(weight_configs, zip(*rows, strict=True), strict=True):
        shares = [shards.count(shard) / len(rows) for shard in range(len(weights))]
        assert shares == pytest.approx(
            [weight / sum(weights) for weight in weights], abs=0.015
        )
    assert all(after_add in (before, 3) for before, after_add, _ in rows)
    assert all(
        (before == after_remove) == (before != 1) for before, _, after_remove in rows
    )


@pytest.mark.parametrize("weights", [[], [0, 0], [1, -1]])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        shard_for_key("id", weights)


def test_slots_are_contiguous_and_independent_of_partitioning(spark):
    rows = [
        *enumerate(["text"] * 500),
        (1, "text"),
        (1, None),
        (None, ""),
        (2, "x" * 10**6),
    ]
    docs_df = make_documents_df(spark, rows).withColumn("slot", F.lit("old"))
    assigned_df = assign_shards(docs_df, [1, 3])
    assert assigned_df.columns == [*docs_df.columns[:-1], "shard", "slot"]
    assert Counter(row[:2] for row in collect_sorted_rows(assigned_df)) == Counter(rows)
    assert_contiguous_slots(assigned_df.collect())
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_sorted_rows(
            assign_shards(docs_df.repartition(7), [1, 3])
        ) == collect_sorted_rows(assigned_df)


def test_duplicate_records_get_widely_spaced_slots(spark):
    duplicated_df = spark.range(999).select((F.col("id") % 333).alias("doc_id"))
    rows = assign_shards(duplicated_df, [1]).collect()
    assert_contiguous_slots(rows)
    gaps = [b.slot - a.slot for a, b in pairwise(sorted(rows)) if a.doc_id == b.doc_id]
    assert len(gaps) == 666 and min(gaps) >= 999 // NUM_STRIPES - 1


@pytest.mark.usefixtures("as_if_large")
def test_salting_hot_keys_reduces_skew_and_preserves_results(spark, monkeypatch):
    rows = [
        *enumerate(["text"] * 600),
        *[(None, "same")] * 900,
        *((7, str(n)) for n in range(900)),
    ]
    docs_df = make_documents_df(spark, rows)
    salted_df = assign_shards(docs_df, [1, 1])
    monkeypatch.setattr(skew, "ROWS_PER_SALT", len(rows))
    unsalted_df = assign_shards(docs_df, [1, 1])
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(unsalted_df)
    assert max_task_share(salted_df) < 0.2 < 0.35 < max_task_share(unsalted_df)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(assign_shards(make_documents_df(spark, []), [1, 1])) == []
    )


def test_written_shards_are_sorted_by_slot(spark, tmp_path):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assigned_df = assign_shards(spark.range(900), [1, 1], key="id")
        output_dir = Path(urlparse(write_shards(assigned_df, str(tmp_path))).path)
    shards = [
        pq.read_table(sorted(output_dir.glob(f"shard={n}/*.parquet"))) for n in (0, 1)
    ]
    assert all(shard["slot"].to_pylist() == list(range(len(shard))) for shard in shards)
    assert sum(map(len, shards)) == 900


def test_query_returns_shard_metadata_for_every_document(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_sample_rows(sample_dir, "documents")
    }
    rows = sorted(queries.document_shards(spark, sample_dir).collect())
    expected = [
        (doc_id, len(text) + 1, crc32(text), "key")
        for doc_id, text in sorted(texts.items())
    ]
    assert [row[:4] for row in rows] == expected
    assert {row.shard for row in rows} == set(range(8))
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {8}
    assert_contiguous_slots(rows)
