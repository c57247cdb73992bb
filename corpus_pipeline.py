"""Build a sharded training corpus from raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the data directory containing the ``documents`` and ``benchmark`` tables. Every stage
except the last preserves its input columns, and empty input produces empty output.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reeltally.llm import language_id
from reeltally.llm.decontamination import drop_contaminated
from reeltally.llm.mixing import mix
from reeltally.llm.near_duplicates import drop_near_duplicates
from reeltally.llm.queries import SHARD_WEIGHTS, read_texts, source_weights
from reeltally.llm.sharding import assign_shards, write_shards
from reeltally.session import build_session
from reeltally.sources.scratch import Workspace
from reeltally.sources.tables import read_table_as_stored


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled documents and drop texts that clearly match no known language.

    Null texts and texts without letters are dropped. Unlabelled documents use the same filter.
    """
    return language_id.filter_by_language(docs, language_id.train(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one document with the lowest id per group.

    Texts without words and rows with a null id pass through unchanged.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table_as_stored(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each source, including null, has its target share of words.

    A document appears at most three times, and all copies share its id.
    """
    return mix(docs, source_weights(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``shard`` and ``slot``. Rows with the same id (even null) share a shard."""
    return assign_shards(docs, SHARD_WEIGHTS)


STAGES = [
    ("language_id", identify_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is checkpointed to shared storage, so executor loss recomputes at most one
    stage. Each checkpoint is deleted once the next one has been written.
    """
    workspace = Workspace(spark, "corpus")
    docs = read_texts(spark, sf_dir)
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = workspace.save(stage(spark, docs, sf_dir))
        if stage_index > 0:
            workspace.release(previous_docs)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and publish its shards."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="where to publish the shards")
    options = parser.parse_args(argv)
    sharded_df = run(build_session("corpus pipeline"), options.data_dir)
    print(f"Published {write_shards(sharded_df, options.output)}")


if __name__ == "__main__":
    main()
