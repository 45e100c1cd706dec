"""The four published tables: sentences and the word, pattern and hashtag indexes."""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postloom import schemas
from postloom.execution import create_literal_df, is_small_input, union_all
from postloom.operators.postings import WHOLE, IndexLayout
from postloom.schemas import DAY, PATTERN_WORDS
from postloom.sources.catalog import CatalogTable
from postloom.sources.locations import Location
from postloom.sources.tables import PartitionedTable

SENTENCES = "sentences"
WORD_INDEX = "word_index"
PATTERN_INDEX = "pattern_index"
HASHTAG_INDEX = "hashtag_index"

# Each index's schema (with unsplit posting lists) and the term columns its files are sorted by.
_INDEXES = {
    WORD_INDEX: (schemas.WORD_INDEX, ["word"]),
    PATTERN_INDEX: (schemas.PATTERN_INDEX, PATTERN_WORDS),
    HASHTAG_INDEX: (schemas.HASHTAG_INDEX, ["word"]),
}
TABLE_NAMES = [SENTENCES, *_INDEXES]
INDEX_OF_KIND = {"word": WORD_INDEX, "pattern": PATTERN_INDEX, "hashtag": HASHTAG_INDEX}

# Duplicates compress very well, and a small file is read by one task regardless of its row count.
_SENTENCES_PER_FILE = 250_000


@dataclass(frozen=True)
class Provenance:
    """The inputs that a published day partition was built from.

    ``files`` holds the raw file names. ``recipe`` identifies the build settings, and is ``None``
    if the partition is not derived from those files alone.
    """

    files: frozenset[str] = frozenset()
    recipe: str | None = None


class Warehouse:
    """One directory per table under ``path``, registered in the catalog if ``database`` is set.

    A day partition is published once a marker file in its directory records its provenance. The
    marker is written last, even for an empty partition, and persists independently of the catalog.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        database: str | None = None,
        table_type: type[PartitionedTable] = PartitionedTable,
        layout: IndexLayout = WHOLE,
    ):
        self.spark = spark
        self.path = path
        self.database = database
        self.layout = layout
        sentences = table_type(
            spark,
            f"{path}/{SENTENCES}",
            schemas.SENTENCES,
            rows_per_file=_SENTENCES_PER_FILE,
        )
        self.tables = {SENTENCES: sentences} | {
            name: table_type(
                spark, f"{path}/{name}", layout.schema(schema), sort_by=term_cols
            )
            for name, (schema, term_cols) in _INDEXES.items()
        }

    def origin(self, name: str, day: str) -> Provenance | None:
        """Return a day's provenance, or ``None`` if it is missing, partially written or stale."""
        try:
            metadata = json.loads(self._marker(name, day).read_text() or "")
        except json.JSONDecodeError:
            return None
        return Provenance(frozenset(metadata["files"]), metadata["recipe"])

    def is_published(self, name: str, day: str) -> bool:
        return self.origin(name, day) is not None

    def was_published(self, name: str, day: str) -> bool:
        """Return whether the day has been published, even if it is now marked as stale."""
        return self._marker(name, day).exists()

    def published_days(self, name: str) -> list[str]:
        return [
            day
            for day in self.tables[name].partitions()
            if self.is_published(name, day)
        ]

    def mark_stale(self, name: str, days: Iterable[str]) -> None:
        """Mark day partitions for rebuild. Their rows remain readable in the meantime."""
        for day in days:
            if self.was_published(name, day):
                self._marker(name, day).write_text("stale")

    def publish(
        self, name: str, df: DataFrame, provenances: Mapping[str, Provenance]
    ) -> None:
        """Overwrite and publish the given day partitions. Large inputs are not shuffled."""
        self.tables[name].replace(df, list(provenances), cluster=is_small_input(df))
        self.mark_published(name, provenances)

    def mark_published(self, name: str, provenances: Mapping[str, Provenance]) -> None:
        """Register fully written day partitions in the catalog and write their markers."""
        self.register(name, list(provenances))
        for day, provenance in provenances.items():
            metadata = {"files": sorted(provenance.files), "recipe": provenance.recipe}
            self._marker(name, day).write_text(json.dumps(metadata))

    def register(self, name: str, days: Sequence[str]) -> None:
        """Register day directories in place as partitions of the catalog table."""
        if days and (catalog_table := self._named(name)):
            catalog_table.register(days, earlier=lambda: self.published_days(name))

    def sync_catalog(self) -> None:
        """Register all published partitions, in case the catalog is new or has lost them."""
        for name in TABLE_NAMES:
            self.register(name, self.published_days(name))

    def register_stored_days(self) -> None:
        """Register all day partitions, including externally written ones without a marker."""
        for name, table in self.tables.items():
            self.register(name, table.partitions())

    def read(self, name: str) -> DataFrame:
        """Read a full table, through the catalog if it is registered there."""
        table = self._named(name)
        return table.read() if table and table.exists() else self.tables[name].read()

    def entries(self, details: Sequence[str] = ()) -> DataFrame:
        """Union all four tables into a common schema: table_name, yymmdd, term, cnt, id, rtcnt.

        ``details`` lists extra columns to select after term. They are null if a table lacks them.
        """
        entries_df = union_all(
            self._with_term(name, self.read(name)).withColumn("table_name", F.lit(name))
            for name in TABLE_NAMES
        )
        return entries_df.select("table_name", *self._entry_columns(details))

    def lines(self) -> DataFrame:
        """Return every raw line of the tables (TSV format only): table_name, yymmdd, line."""
        return union_all(
            table.verbatim().read().select(F.lit(name).alias("table_name"), "*")
            for name, table in self.tables.items()
        )

    def term_index(self, days: Sequence[str] | None = None) -> DataFrame:
        """Union the three indexes into a common schema: kind, yymmdd, term, cnt, id, rtcnt."""
        indexes_df = union_all(
            self._with_term(name, self.tables[name].read(days)).withColumn(
                "kind", F.lit(kind)
            )
            for kind, name in INDEX_OF_KIND.items()
        )
        return indexes_df.select("kind", *self._entry_columns())

    def partition_totals(self, days: Sequence[str] | None = None) -> DataFrame:
        """Return totals per partition, including empty ones: table_name, yymmdd, n_rows, rtcnt."""
        partitions = [
            (name, day)
            for name, table in self.tables.items()
            for day in (table.partitions() if days is None else table.stored(days))
        ]
        keys_df = create_literal_df(
            self.spark, partitions, f"table_name string, {DAY} string"
        )
        table_dfs = [
            table.read(days).select(DAY, "rtcnt", F.lit(name).alias("table_name"))
            for name, table in self.tables.items()
        ]
        return (
            union_all([union_all(table_dfs).withColumn("row", F.lit(1)), keys_df])
            .groupBy("table_name", DAY)
            .agg(F.count("row").alias("n_rows"), F.sum("rtcnt").alias("rtcnt"))
        )

    def _entry_columns(self, details: Sequence[str] = ()) -> list[str]:
        return [DAY, "term", *details, *self.layout.keys, *schemas.POSTINGS.names]

    def _with_term(self, name: str, df: DataFrame) -> DataFrame:
        term_cols = self.tables[name].sort_by
        return df.withColumn(
            "term", F.concat_ws(" ", *term_cols) if term_cols else F.col("mess")
        )

    def _named(self, name: str) -> CatalogTable | None:
        return (
            CatalogTable(self.tables[name], self.database, name)
            if self.database
            else None
        )

    def _marker(self, name: str, day: str) -> Location:
        return self.tables[name].folder(day) / "_PUBLISHED"
