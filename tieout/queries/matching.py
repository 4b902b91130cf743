"""Matching queries within and across the report's match key groups."""

from pyspark.sql import DataFrame, SparkSession

from tieout.operators import cases, offsets, pairing, splits
from tieout.operators.report import compare, build_entries
from tieout.sources.dataset import Dataset


def fill_level_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match fills to transactions one-to-one, keeping the unmatched rows from each side."""
    return pairing.match_one_to_one(build_entries(*Dataset(spark, data_dir).sides))


def multi_pass_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match fills to transactions with progressively looser rules, so analysts only review what no rule matches."""
    return pairing.match_multi_pass(build_entries(*Dataset(spark, data_dir).sides))


def quantity_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate fill quantities to transactions in FIFO order, to trace many-to-many matches by lot."""
    return pairing.allocate_quantities(build_entries(*Dataset(spark, data_dir).sides))


def split_fill_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each break's rows into balanced groups and the residual rows that cause the difference."""
    return splits.find_balanced_groups(build_entries(*Dataset(spark, data_dir).sides))


def hidden_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find offsetting errors within matched groups by comparing the two sides at each price."""
    return offsets.find_hidden_offsets(build_entries(*Dataset(spark, data_dir).sides))


def offsetting_break_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find breaks that offset each other because a trade was booked with the wrong date, counterparty or direction."""
    return offsets.find_offsetting_breaks(compare(*Dataset(spark, data_dir).sides))


def counterparty_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each counterparty's aliases from both sides under a proposed canonical name."""
    return cases.cluster_counterparty_aliases(
        build_entries(*Dataset(spark, data_dir).sides)
    )
