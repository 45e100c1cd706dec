"""TSV tables partitioned by day, with no header, quoting or escaping.

Spark's CSV writer cannot be configured to preserve every quote, backslash and space, and its reader
parses numbers more leniently than the legacy format, so the jobs handle the files as plain text.
"""

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from postloom.functions.dates import format_hhmmss
from postloom.functions.values import (
    format_field,
    is_blank,
    parse_field,
    replace_with_spaces,
)
from postloom.schemas import RAW_POSTS, STRING, record
from postloom.sources.tables import ROWS_PER_RAW_FILE, PartitionedTable


def format_line(schema: StructType) -> Column:
    """Serialize the schema's columns as a TSV line. Embedded tabs and line breaks become spaces."""
    values = [
        format_hhmmss(F.col(name)) if name == "time" else F.col(name)
        for name in schema.names
    ]
    return F.concat_ws(
        "\t", *[replace_with_spaces(format_field(value), "\t\r\n") for value in values]
    )


def parse_lines(
    lines: DataFrame, schema: StructType, keep_tail: bool = False
) -> DataFrame:
    """Replace ``line`` with its parsed, typed columns. Missing and invalid fields become null.

    Extra fields are dropped, or kept as part of the last field if ``keep_tail`` is set.
    """
    split_df = lines.withColumn(
        "_fields", F.split("line", "\t", len(schema) if keep_tail else -1)
    )
    parsed_cols = {
        field.name: parse_field(F.get("_fields", position), field.dataType)
        for position, field in enumerate(schema)
    }
    return split_df.withColumns(parsed_cols).drop("line", "_fields")


class LineTable(PartitionedTable):
    """A partitioned table with one text column, ``line``. LF is the only line separator."""

    def _load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        return reader.schema(self.schema).text(paths, lineSep="\n")

    def _save(self, writer: DataFrameWriter, path: str) -> None:
        writer.text(path)


class TsvTable(LineTable):
    """A partitioned TSV table with typed columns. CR is also treated as a line separator."""

    # Quoting cannot be disabled, so the quote character is set to CR, which no line can contain.
    sql_format = r"csv OPTIONS (sep '\t', lineSep '\n', quote '\r', escape '\r')"

    def verbatim(self) -> LineTable:
        schema = record(**dict.fromkeys(self.partition_by, STRING), line=STRING)
        return LineTable(
            self.spark, self.path, schema, self.partition_by, self.rows_per_file
        )

    @property
    def _fields(self) -> StructType:
        return StructType(
            [field for field in self.schema if field.name not in self.partition_by]
        )

    def _load(self, reader: DataFrameReader, paths: list[str]) -> DataFrame:
        lines = reader.schema(self.verbatim().schema).text(paths)
        return parse_lines(lines.filter(~is_blank(F.col("line"))), self._fields)

    def _encode(self, df: DataFrame) -> DataFrame:
        return df.select(format_line(self._fields).alias("line"), *self.partition_by)


def raw_tsv_table(
    spark: SparkSession, path: str, rows_per_file: int = ROWS_PER_RAW_FILE
) -> TsvTable:
    """Return the raw table in the legacy TSV format, with ten fields per line."""
    return TsvTable(spark, path, RAW_POSTS, rows_per_file=rows_per_file)
