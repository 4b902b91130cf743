"""A directory with one Parquet table per source: the ledger, transactions, both feeds, archived files and reviews."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tieout import schemas
from tieout.plans.staging import new_scratch_path
from tieout.sources.feeds import read_fill_feed, read_message_feed
from tieout.sources.store import Store, Table


@dataclass(frozen=True)
class Dataset:
    """The tables in ``folder``, each named ``<table>.parquet`` and read with its declared schema."""

    spark: SparkSession
    folder: str

    def path(self, table_name: str) -> str:
        """Return the table's Parquet path."""
        return f"{self.folder.rstrip('/')}/{table_name}.parquet"

    @property
    def ledger(self) -> DataFrame:
        """The bank's stored fills."""
        return self._read("clearing_trades", schemas.LEDGER_SCHEMA)

    @property
    def transactions(self) -> DataFrame:
        """The exchange's stored transactions."""
        return self._read("exchange_trades", schemas.TRANSACTION_SCHEMA)

    @property
    def sides(self) -> tuple[DataFrame, DataFrame]:
        """The ledger and the transactions."""
        return self.ledger, self.transactions

    @property
    def fill_feed(self) -> DataFrame:
        """Incoming fills with unparsed string fields."""
        return read_fill_feed(self.spark, self.path("bank_fills"))

    @property
    def message_feed(self) -> DataFrame:
        """Incoming exchange messages with unparsed string fields."""
        return read_message_feed(self.spark, self.path("exchange_feed"))

    @property
    def file_archive(self) -> DataFrame:
        """The bank's CSV files, one per row."""
        return self._read("fill_files", schemas.FILE_ARCHIVE_SCHEMA)

    @property
    def reviews(self) -> DataFrame:
        """Break causes labeled by analysts."""
        return self._read("break_reviews", schemas.REVIEW_SCHEMA)

    def new_store(self, *tables: Table) -> str:
        """Create a scratch store seeded with ``tables`` and return its location, for jobs that must not modify the originals."""
        store = Store(self.spark, new_scratch_path(self.spark, "store"))
        for table in tables:
            store.adopt(table, self.path(table.name))
        store.commit()
        return store.location

    def _read(self, table_name: str, schema: schemas.Schema) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(schema)).parquet(
            self.path(table_name)
        )
