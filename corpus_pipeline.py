"""Pipeline that converts raw documents into token files for training.

Each stage takes the Spark session, the previous stage's output, and the data directory.
All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbside.llm import decontamination, jaccard_join, language_id, mixing
from kerbside.llm.queries import SOURCE_WEIGHTS, write_and_list_tokens, read_table
from kerbside.llm.workspace import Workspace
from kerbside.sources.scratch import new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no confident match to a labelled language."""
    return language_id.filter_known_languages(docs, language_id.train(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each group of exact or near duplicates."""
    return jaccard_join.drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the `benchmark` table in `sf_dir`."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights. Repeated documents share an ID."""
    return mixing.mixed_documents(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    )


def write_token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write bit-packed token files to shared scratch storage and list their documents."""
    return write_and_list_tokens(docs, new_scratch_path(spark, "tokens"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_files", write_token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each intermediate result."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with Workspace(spark) as workspace:
        for _, stage in intermediate_stages:
            docs = workspace.stage(stage(spark, docs, sf_dir))
        return final_stage(spark, docs, sf_dir)
