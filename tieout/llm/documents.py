"""Helpers to select an operator's input columns from a DataFrame and join its results back to the original rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tieout.plans.groups import join_null_safe
from tieout.plans.joins import MATCHING_JOINS
from tieout.plans.sieve import Sieve
from tieout.plans.staging import Staged, measure, collect_stats

# Composite document key used within operators. The variant is a content hash that distinguishes rows sharing an id.
KEY = ("doc_id", "variant")


def select_with_original_row(rows: DataFrame, **column_types: str) -> DataFrame:
    """Select and cast the given columns, keeping the original record in a ``row`` struct.

    If a column name is duplicated, the first occurrence is used.
    """
    aliases = [f"c{i}" for i in range(len(rows.columns))]
    cast_cols = (
        F.col(aliases[rows.columns.index(name)]).cast(dtype).alias(name)
        for name, dtype in column_types.items()
    )
    return rows.toDF(*aliases).select(*cast_cols, F.struct(*aliases).alias("row"))


def select_texts(docs: DataFrame, *label_cols: str) -> DataFrame:
    """Select ``KEY``, ``text`` (with nulls replaced by empty strings) and ``label_cols`` cast to strings."""
    return select_keyed_rows(docs, *label_cols).drop("row")


def select_keyed_rows(docs: DataFrame, *label_cols: str) -> DataFrame:
    """Select the same columns as ``select_texts``, plus the original record as a ``row`` struct."""
    df = select_with_original_row(
        docs, doc_id="bigint", text="string", **dict.fromkeys(label_cols, "string")
    )
    return df.withColumn("text", F.coalesce("text", F.lit(""))).withColumn(
        "variant", F.xxhash64("text", *label_cols)
    )


def restore_original_rows(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Expand the ``row`` struct from ``select_keyed_rows`` back into the original columns of ``docs``."""
    return rows.select("row.*").toDF(*docs.columns)


def doc_sort_key() -> Column:
    """Return a sort key that orders documents by ``KEY``, with null ids last."""
    return F.struct(F.isnull("doc_id").alias("is_unnamed"), *KEY)


def join_documents(
    rows: DataFrame, lookup: DataFrame | Staged, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``lookup``, which must be unique on ``KEY``, shuffling as little text as possible.

    The lookup table is broadcast if its measured size is small enough. Otherwise a ``Sieve`` prefilter keeps
    unmatched rows out of the shuffle.
    """
    staged = lookup if isinstance(lookup, Staged) else measure(lookup)
    if staged.fits_in(1):
        return join_null_safe(rows, F.broadcast(staged.rows), KEY, how)
    prefilter = Sieve.of(staged, rows, KEY)
    joined_df = join_null_safe(
        prefilter.possible(rows) if prefilter else rows,
        staged.rows.hint("merge"),
        KEY,
        how,
    )
    if not prefilter or how in MATCHING_JOINS:
        return joined_df
    return joined_df.unionByName(prefilter.impossible(rows), allowMissingColumns=True)


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``KEY`` is not in ``excluded_df``."""
    return restore_original_rows(
        join_documents(
            select_keyed_rows(docs), excluded_df.select(*KEY).distinct(), "left_anti"
        ),
        docs,
    )


def select_deduplicated_rows(
    docs: DataFrame, dedup_results: DataFrame, *label_cols: str
) -> DataFrame:
    """Return one row for each document flagged as ``kept``.

    ``dedup_results`` must provide the ``kept`` flag and the input row count ``n_rows`` for every ``KEY``.
    """
    affected_keys = measure(
        dedup_results.filter("NOT kept OR n_rows > 1").select(*KEY, "kept"),
        repeated="count_if(kept)",
    )
    keyed_df = select_keyed_rows(docs, *label_cols)
    unique_df = join_documents(keyed_df, affected_keys, "left_anti").select("row")
    if affected_keys.figures["repeated"]:
        duplicates = join_documents(
            keyed_df, collect_stats(affected_keys.rows.filter("kept")), "left_semi"
        )
        unique_df = unique_df.union(
            duplicates.groupBy(*KEY).agg(F.min_by("row", F.to_json("row"))).drop(*KEY)
        )
    return restore_original_rows(unique_df, docs)
