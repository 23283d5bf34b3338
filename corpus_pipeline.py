"""Build token files from raw documents: filter, deduplicate, decontaminate, mix and encode.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory.
Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from windvane.llm import (
    decontamination,
    jobs,
    mixing,
    near_duplicates,
    quality_rules,
    recipe,
)
from windvane.llm.corpus import Corpus, configure_for_text
from windvane.llm.frames import pin
from windvane.llm.tokenizing import token_count


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules for their language and source."""
    configure_for_text(spark)
    return quality_rules.drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document from each group of exact and near duplicates."""
    configure_for_text(spark)
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the corpus's benchmark."""
    return decontamination.drop_contaminated(docs, Corpus(spark, sf_dir).benchmark())


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so token proportions match the recipe's weights."""
    n_tokens = token_count(configure_for_text(spark), recipe.load_encoder())
    return mixing.mix_documents(docs, recipe.build_mixture(), n_tokens)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write bit-packed token files and return each document's offset, length and checksum."""
    configure_for_text(spark)
    return jobs.write_and_audit_tokens(docs)


PIPELINE_STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus, materializing each output as Parquet in the shared directory."""
    docs = Corpus(spark, sf_dir).documents()
    for name, stage in PIPELINE_STAGES:
        docs = pin(stage(spark, docs, sf_dir), name)
    return docs
