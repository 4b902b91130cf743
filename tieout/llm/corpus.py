"""Corpus settings and readers for the documents, labels, benchmark and conversations Parquet tables."""

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Holdout split: one third of the documents, whose labels are never used for training.
HOLDOUT_CONDITION = "crc32(CAST(doc_id AS string)) % 3 <=> 1"

# Mixing weights, assigned to sources round-robin.
SOURCE_WEIGHTS = (1, 2, 3)

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1


def get_tokenizer_path(folder: str | None = None) -> str:
    """Return the tokenizer path in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@dataclass(frozen=True)
class Corpus:
    """Reader for the corpus tables stored in ``folder`` as ``<table>.parquet``."""

    spark: SparkSession
    folder: str

    @property
    def documents(self) -> DataFrame:
        """The documents table, which includes ``doc_id``, ``text`` and ``source``."""
        return self._read("documents")

    @property
    def training_labels(self) -> DataFrame:
        """Document labels (``doc_id``, ``quality``), excluding the holdout split."""
        return self._read("labels").filter(f"NOT ({HOLDOUT_CONDITION})")

    @property
    def benchmark(self) -> DataFrame:
        """Benchmark items (``item_id``, ``text``) that must be excluded from training data."""
        return self._read("benchmark")

    @property
    def conversations(self) -> DataFrame:
        """Conversation turns (``conv_id``, ``turn``, ``role``, ``text``)."""
        return self._read("conversations")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder.rstrip('/')}/{table}.parquet")
