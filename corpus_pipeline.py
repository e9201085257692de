"""Five-stage pipeline that turns raw documents into a sharded training mix.

Each stage takes the SparkSession, the previous stage's output and the input table directory.
All stages preserve every input column, regardless of its name. They handle nulls in any column,
duplicate rows and texts of any length, and return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from gatelag.llm.decontamination import decontaminate
from gatelag.llm.mixing import mix_documents
from gatelag.llm.quality import Resampler, build_target_from_labels
from gatelag.llm.queries import (
    BENCHMARK_WINDOW_WORDS,
    MIX_SETTINGS,
    NEAR_DEDUP_SETTINGS,
    SHARD_SETTINGS,
)
from gatelag.llm.sharding import shard_documents
from gatelag.llm.shuffles import materialize
from gatelag.llm.simhash import drop_near_duplicates
from gatelag.operators.frames import repartition_if_small
from gatelag.queries.inputs import table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample towards the documents marked good in `labels`, retaining the same fraction.

    Null and blank texts are dropped first. If no document is labelled, all rows are retained.
    """
    docs = repartition_if_small(docs)
    target, keep_fraction = build_target_from_labels(
        docs, table(spark, sf_dir, "labels")
    )
    return Resampler.fit(docs, target).select(docs, keep_fraction)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash, keeping one row with the smallest id per cluster.

    Null and blank texts form a single cluster.
    """
    return drop_near_duplicates(repartition_if_small(docs), NEAR_DEDUP_SETTINGS)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from `benchmark`. Null and blank texts are retained."""
    benchmark_df = table(spark, sf_dir, "benchmark")
    return decontaminate(
        repartition_if_small(docs), benchmark_df, "documents", BENCHMARK_WINDOW_WORDS
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled documents appear as duplicate rows.

    Null is treated as a separate source. Null and blank texts have no words and are dropped.
    """
    return mix_documents(docs, MIX_SETTINGS, position_column=None)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a `shard` and a `slot` within it, overwriting those columns if present."""
    return shard_documents(docs, SHARD_SETTINGS)


PIPELINE_STAGES = [
    ("quality", keep_good_documents),
    ("near_dedup", keep_one_near_copy),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output as Parquet."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
