"""Tables and CSV extracts: read by path, overwrite, append, export and preview.

Tables default to Parquet; pass ``fmt="delta"`` where the Delta connector is on
the classpath (``overwriteSchema`` is then set so an overwrite also replaces the
schema, as a Parquet overwrite always does).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# CSV dialect of every extract: RFC 4180 quoting, UTF-8, microsecond UTC timestamps.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}
# The reader would turn a quoted empty field ("") into null, like an unquoted empty one; reading it as
# this marker first keeps empty strings and nulls apart.
_EMPTY_MARK = "\u0000"


def read_table(spark: SparkSession, path: str, fmt: str = "parquet", schema: StructType | None = None) -> DataFrame:
    """The latest version of a table, by path."""
    reader = spark.read.format(fmt)
    if schema is not None and fmt != "delta":
        reader = reader.schema(schema)
    return reader.load(path)


def read_result(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """A table that a stream maintains; empty, with its declared columns, while no record has arrived."""
    try:
        return read_table(spark, path, fmt, schema).select(*schema.fieldNames())
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise


def overwrite_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> None:
    """Replace a table's rows and schema."""
    writer = df.write.format(fmt).mode("overwrite")
    if fmt == "delta":
        writer = writer.option("overwriteSchema", "true")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rows to a table (never to a folder a streaming sink owns)."""
    df.write.format(fmt).mode("append").save(path)


def export_csv(df: DataFrame, path: str, order_by: list | None = None) -> None:
    """Overwrite ``path`` with one headed CSV data file holding ``df``.

    ``repartition(1)`` rather than ``coalesce(1)``: the upstream plan keeps its
    parallelism and only the final, already aggregated rows meet in one writer.
    """
    single = df.repartition(1)
    if order_by:
        single = single.sortWithinPartitions(*order_by)
    single.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def export_csv_parts(df: DataFrame, path: str, parts: int, order_by: list | None = None) -> None:
    """Overwrite ``path`` with ``parts`` headed CSV files, split by range of ``order_by``."""
    split = df.repartitionByRange(parts, *order_by) if order_by else df.repartition(parts)
    split.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_extract(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV extract folder with a declared schema.

    Every ``*.csv`` part is read and other files are ignored. A folder that does
    not exist, or holds no CSV file, gives an empty DataFrame of the same schema.
    """
    try:
        raw = (
            spark.read.schema(schema)
            .options(**CSV_OPTIONS)
            .option("multiLine", "true")
            .option("mode", "FAILFAST")
            .option("emptyValue", _EMPTY_MARK)
            .option("pathGlobFilter", "*.csv")
            .csv(path)
        )
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return spark.createDataFrame([], schema)
        raise
    return raw.select(*[
        F.when(F.col(f.name) == F.lit(_EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in schema.fields
    ])


def preview(df: DataFrame, rows: int = 20) -> DataFrame:
    """A short look at a table: up to ``rows`` rows, full width, nothing truncated."""
    return df.limit(rows)
