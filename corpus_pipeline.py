"""Pipeline that turns raw documents into balanced shards of training text.

Each stage consumes the previous stage's output. All but the last preserve the `documents` schema.
Every stage processes very long texts without truncation, passes extra columns through regardless of
their names, and returns an empty result for empty input.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from equisift.llm.decontamination import drop_contaminated
from equisift.llm.frames import materialize
from equisift.llm.mixing import CorpusMix, prose_ratio
from equisift.llm.near_dedup import drop_near_duplicates
from equisift.llm.quality import drop_low_quality
from equisift.llm.queries import (
    N_SHARDS,
    DEFAULT_MIX_CONFIG,
    document_site_columns,
    train_default_classifier,
    table,
)
from equisift.llm.sharding import assign_shards
from equisift.session import create_session
from equisift.toolkit.scratch import ScratchFolderTracker

SHUFFLE_SEED = 0


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects, including null texts and texts with no words.

    A null source or language is a valid site key, and duplicate rows are kept or dropped together.
    """
    classifier = train_default_classifier(docs, table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, classifier, document_site_columns())


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates, linked by 80% word 5-gram overlap.

    Duplicate rows collapse to one. Rows with a null id or no words never match another row.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text.

    Null texts and texts with no words are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents so each source reaches its target share of words.

    Null is a valid source, a null text counts as zero words, and duplicate rows are sampled alike.
    """
    return CorpusMix(docs, DEFAULT_MIX_CONFIG, prose_ratio()).documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a unique (shard, slot), in a random order that spreads duplicates apart.

    A null text has size 1. An input column `size`, `shard` or `slot` gets a leading underscore.
    """
    return assign_shards(docs, N_SHARDS, SHUFFLE_SEED)


STAGES = [
    ("quality", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output.

    Once an output is materialized, the stage's scratch tables and the previous output are released.
    """
    docs = table(spark, sf_dir, "documents")
    previous_output_tracker = ScratchFolderTracker(spark)
    for name, stage in STAGES:
        with ScratchFolderTracker(spark) as stage_tracker:
            result = stage(spark, docs, sf_dir)
        with ScratchFolderTracker(spark) as output_tracker:
            docs = materialize(result, name)
        stage_tracker.release()
        previous_output_tracker.release()
        previous_output_tracker = output_tracker
    return docs


def main() -> None:
    """Run the pipeline and write the result as Parquet, partitioned by `shard`."""
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "--inputs", required=True, help="folder of <table>.parquet inputs"
    )
    parser.add_argument("--output", required=True, help="new folder for the shards")
    args = parser.parse_args()
    shards = run_pipeline(create_session(), args.inputs).sortWithinPartitions(
        "shard", "slot"
    )
    shards.write.partitionBy("shard").parquet(args.output)


if __name__ == "__main__":
    main()
