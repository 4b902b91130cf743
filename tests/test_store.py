"""Test that commits are atomic and that upserts give the same result as a full table rewrite."""

import re
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.building import make_df, write_parquet
from tests.comparing import values
from tests.sizing import setting
from tieout.sources import store as store_module
from tieout.sources.store import Store, Table
from tieout.sources.tables import read_table

SCORES = Table(
    "scores",
    {"name": "string", "score": "int"},
    ("name",),
    {"origin": "string"},
    key_has_nulls=True,
)
NOTES = Table("notes", SCORES.schema)


@pytest.fixture
def rows(spark):
    return lambda scores: make_df(
        spark, (dict(zip(SCORES.schema, row)) for row in scores.items()), SCORES.schema
    )


def test_unwritten_table_is_empty(spark, location):
    df = Store(spark, location).read(SCORES)
    assert (df.dtypes, df.count()) == (list(SCORES.schema.items()), 0)


def test_upserts_replace_by_key(spark, location, rows):
    for scores in ({"a": 1, "b": 1, None: 1}, {"b": 2, None: 2, "c": 2}, {"b": None}):
        Store(spark, location).commit(SCORES.upsert(rows(scores)))
    store = Store(spark, location)
    assert values(store.read(SCORES)) == [(None, 2), ("a", 1), ("b", None), ("c", 2)]
    assert values(store.look_up(SCORES, rows({"b": 0, None: 0, "z": 0}))) == [
        (None, 2, None),
        ("b", None, None),
    ]


def test_lookup_pushes_down_key_range_filter(spark, location, rows, capsys):
    store = Store(spark, location)
    store.commit(SCORES.append(rows(dict.fromkeys("gfedcba", 1)).coalesce(1)))
    assert [row.name for row in store.read(SCORES).collect()] == list("abcdefg")
    matched_df = store.look_up(SCORES, rows({"b": 0, "d": 0}))
    matched_df.explain("formatted")
    assert (
        "GreaterThanOrEqual(name,b), LessThanOrEqual(name,d)" in capsys.readouterr().out
    )
    assert values(matched_df, "name") == [("b",), ("d",)]
    assert store.look_up(SCORES, rows({})).isEmpty()


def test_small_writes_are_merged_without_rewriting_base_files(
    spark, location, rows, monkeypatch
):
    monkeypatch.setattr(store_module, "MERGED_PARTS", 2)
    store = Store(spark, location)
    for name in "aba":
        batch_df = rows({name: store.version}).withColumn("origin", F.lit("feed"))
        store.commit(SCORES.upsert(batch_df), NOTES.append(batch_df))
    scores_df = store.read(SCORES, bookkeeping=True)
    notes_df = store.read(NOTES)
    assert values(scores_df) == [("a", 2, "feed"), ("b", 1, "feed")]
    assert values(notes_df) == [("a", 0), ("a", 2), ("b", 1)]
    for df in (scores_df, notes_df):
        assert sorted(
            folder.name[0] for folder in {Path(path).parent for path in df.inputFiles()}
        ) == ["1", "3"]


def test_write_amplification_is_bounded_across_many_commits(
    spark, location, rows, monkeypatch
):
    monkeypatch.setattr(store_module, "MERGED_PARTS", 3)
    store = Store(spark, location)
    for i in range(28):
        store.commit(NOTES.append(rows({"a": i})))
        assert len({Path(path).parent for path in store.read(NOTES).inputFiles()}) <= 7
    assert values(store.read(NOTES), "score") == [(i,) for i in range(28)]
    rows_written = sum(
        pq.read_metadata(file).num_rows
        for file in Path(location).glob("notes/*/*.parquet")
    )
    assert rows_written == 28 + 6 * 3 + 2 * 9 + 27


def test_compacted_base_is_joined_without_shuffle(
    spark, location, rows, as_if_huge, capsys
):
    table = replace(SCORES, key_has_nulls=False)
    store = Store(spark, location)
    store.commit(table.append(rows({"a": 1, "b": 1, "c": 1})))
    with setting(spark, "spark.sql.shuffle.partitions", "3"):
        store.compact(table)
    store.commit()
    assert (store.version, store.written_in(table)) == (2, 1)
    store.commit(table.upsert(rows({"b": 2, "d": 2})))

    # A later session reads the bucket spec from the commit, even if the table is not registered in its catalog.
    for catalog_table in spark.catalog.listTables(pattern="tieout_scores_*"):
        spark.sql(f"DROP TABLE {catalog_table.name}")
    store = Store(spark, location)
    full_df = store.read(table)
    matched_df = store.look_up(table, rows({"a": 0, "b": 0})).drop("origin")
    for df in (full_df, matched_df):
        df.explain()
        join_to_scan = re.search(
            r"Join .*?Bucketed: true", capsys.readouterr().out, re.DOTALL
        )[0]
        assert "Exchange" not in join_to_scan
    assert values(full_df) == [("a", 1), ("b", 2), ("c", 1), ("d", 2)]
    assert values(matched_df) == [("a", 1), ("b", 2)]


def test_failed_write_aborts_entire_commit(spark, location, rows):
    Store(spark, location).commit(SCORES.replace(rows({"a": 1})), notes={"position": 1})
    failing_df = spark.range(1).selectExpr(
        "'b' AS name", "INT(raise_error('disk full')) AS score"
    )
    with pytest.raises(Exception, match="disk full"):
        Store(spark, location).commit(
            SCORES.replace(rows({"a": 2})),
            NOTES.append(failing_df),
            notes={"position": 2},
        )
    store = Store(spark, location)
    assert (values(store.read(SCORES)), store.notes, store.written_in(NOTES)) == (
        [("a", 1)],
        {"position": 1},
        0,
    )


def test_second_concurrent_writer_is_rejected(spark, location):
    first_writer = Store(spark, location)
    second_writer = Store(spark, location)
    first_writer.commit(notes={"writer": 1})
    with pytest.raises(FileExistsError):
        second_writer.commit(notes={"writer": 2})
    assert Store(spark, location).notes == {"writer": 1}


def test_latest_version_is_found_for_any_commit_count(spark, location):
    for version in range(10):
        store = Store(spark, location)
        assert store.version == version
        store.commit()


def test_external_data_is_read_in_place_and_never_modified(
    spark, location, rows, tmp_path
):
    path = str(tmp_path / "scores")
    rows({"a": 1}).write.partitionBy("name").parquet(path)
    store = Store(spark, location)
    store.adopt(SCORES, path)
    store.commit()
    store.commit(SCORES.upsert(rows({"a": 2})))
    store.commit(SCORES.append(rows({"b": 3})))
    assert values(read_table(spark, location, SCORES)) == [("a", 2), ("b", 3)]
    assert values(read_table(spark, path, SCORES)) == [("a", 1)]


def test_read_fails_on_missing_path_table_or_column(spark, location, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_table(spark, location, SCORES)
    Store(spark, location).commit()
    with pytest.raises(FileNotFoundError):
        read_table(spark, location, SCORES)
    other_table = write_parquet(
        tmp_path / "other.parquet", [{"name": "a"}], {"name": "string"}
    )
    with pytest.raises(AnalysisException, match="score"):
        read_table(spark, other_table, SCORES)
