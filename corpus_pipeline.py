"""Corpus preparation pipeline: quality filtering, near-deduplication, decontamination, source mixing and tokenization.

Each stage takes a session, the previous stage's output and the corpus directory. All but the last return input rows
with the schema unchanged. The handling of nulls, empty texts and duplicate rows is documented on each stage's operator
in ``tieout.llm``; no stage fails on such rows or on an empty table.
"""

from pyspark.sql import DataFrame, SparkSession

from tieout.llm.corpus import SOURCE_WEIGHTS, Corpus
from tieout.llm.decontamination import drop_contaminated
from tieout.llm.mixing import mix_sources, round_robin_weights
from tieout.llm.near_dedup import drop_near_duplicates
from tieout.llm.quality import drop_low_quality
from tieout.llm.queries import export_tokens
from tieout.plans.staging import materialize, new_scratch_path

# Config key for a new token file output directory. If unset, the files last only until the application exits.
OUTPUT_SETTING = "spark.tieout.tokens.dir"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained on the corpus labels."""
    return drop_low_quality(docs, Corpus(spark, sf_dir).training_labels)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with the corpus benchmark."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. Each document appears zero to three times."""
    return mix_sources(docs, round_robin_weights(SOURCE_WEIGHTS))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return each document's location and checksum, read back from those files."""
    return export_tokens(
        docs, spark.conf.get(OUTPUT_SETTING, None) or new_scratch_path(spark, "tokens")
    )


PIPELINE_STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    df = Corpus(spark, sf_dir).documents
    for _, stage in PIPELINE_STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df
