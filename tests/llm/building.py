"""Builders for small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple
from unittest.mock import patch

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tieout.llm.batches import ddl_to_arrow_schema

SYLLABLES = "ka lo mi ne su ta ri vo pe da ün é zho bra".split()

# Column names that the operators use internally, plus some that need special handling in Spark.
CONFLICTING_COLUMN_NAMES = "variant row size key copies n_rows kept score node bucket spans words ids target a.b `q` TEXT c0".split()


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    source: str | None = "web"


def generate_text(seed: object, n_words: int) -> str:
    """Generate sentences of synthetic words, determined by the seed."""
    rng = random.Random(repr(seed))
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


def replace_random_words(text: str, seed: object, n_replacements: int) -> str:
    """Replace ``n_replacements`` randomly chosen words with new ones."""
    rng = random.Random(repr(seed))
    words = text.split()
    for i in rng.sample(range(len(words)), n_replacements):
        words[i] = f"w{rng.getrandbits(40)}"
    return " ".join(words)


def make_edge_case_docs(first_id: int = 9000) -> list[Doc]:
    """Build documents covering nulls in each column, empty, blank and very long texts, and duplicate rows and IDs."""
    texts = [
        None,
        "",
        " \t\n",
        "?!",
        "Single",
        "\U0001d11e \x00 İK ß",
        generate_text("long", 30_000),
        "x" * 100_000,
    ]
    duplicate_doc = Doc(first_id + 20, generate_text("twice", 70))
    return [
        *(Doc(first_id + i, text) for i, text in enumerate(texts)),
        duplicate_doc,
        duplicate_doc,
        Doc(first_id + 21, generate_text("one meaning", 60), None),
        Doc(first_id + 21, generate_text("another meaning", 60), None),
        Doc(None, generate_text("unnamed", 60)),
        Doc(None, generate_text("also unnamed", 60), None),
        Doc(None, duplicate_doc.text),
    ]


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from tuples and a DDL schema."""
    arrow_schema = ddl_to_arrow_schema(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def documents(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Create a documents DataFrame with extra columns that expose column name collisions."""
    extra_cols = (F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return table(spark, docs, "doc_id bigint, text string, source string").select(
        "*", *extra_cols
    )


def collect_docs(df: DataFrame) -> list[Doc]:
    """Collect a filter's output as documents, asserting that it preserved the input columns."""
    assert df.columns == [*Doc._fields, *CONFLICTING_COLUMN_NAMES]
    rows = df.collect()
    assert all(list(row[3:]) == CONFLICTING_COLUMN_NAMES for row in rows)
    return [Doc(*row[:3]) for row in rows]


def id_rank(doc_id: int | None) -> tuple[bool, int]:
    """Return a sort key that orders IDs with nulls last."""
    return doc_id is None, doc_id or 0


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def recorded_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written as Parquet within the block."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(get_physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield plans
