"""Readers for files landed outside the warehouse: rows, CSV, multi-line JSON, Avro and partitioned trees."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from feedframe.functions.columns import is_json_object

# Spark ships Avro as an external module; where the short name is not registered the class name still loads it.
AVRO = "avro"
AVRO_CLASS = "org.apache.spark.sql.avro.AvroFileFormat"

# Writing: no trimming, quotes doubled; Spark writes NULL as an empty field and the empty string as "". A file whose
# values may hold line breaks is read by one task, so files are kept to a bounded number of rows.
CSV_WRITE_OPTIONS = {
    "header": True,
    "lineSep": "\n",
    "maxRecordsPerFile": 1_000_000,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Reading: an unquoted empty field is NULL, a quoted one the empty string (the sentinel never occurs in data).
CSV_READ_OPTIONS = {
    "header": True,
    "lineSep": "\n",
    "multiLine": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "\u0000\u0001null\u0001",
}
# Written for NULL when every value is quoted, where an empty field can no longer mean NULL.
CSV_NULL_MARKER = "\\N"


def resolve_format(fmt: str) -> str:
    """Map ``avro`` to its data source class name, which loads whether or not the short name is registered."""
    return AVRO_CLASS if fmt == AVRO else fmt


def from_rows(spark: SparkSession, rows: Iterable[tuple], schema: StructType | str | list[str]) -> DataFrame:
    """A table from tuples; column names given, types inferred or declared."""
    return spark.createDataFrame(list(rows), schema)


def from_records(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    """A table from dicts; keys become columns."""
    from pyspark.sql import Row

    return spark.createDataFrame([Row(**dict(r)) for r in records])


def read_csv(spark: SparkSession, path: str, header: bool = False, schema: StructType | str | None = None) -> DataFrame:
    """CSV as text columns (``_c0``, ``_c1``... without a header), values kept exactly, empty and NULL distinct."""
    reader = spark.read.options(**{**CSV_READ_OPTIONS, "header": header})
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def read_csv_exact(spark: SparkSession, path: str, schema: StructType | str, base_path: str | None = None) -> DataFrame:
    """Read CSV written by :mod:`feedframe.sources.sinks` back with its header and the source types.

    With ``base_path`` the ``key=value`` folders between it and ``path`` become columns.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).schema(schema)
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.csv(path)


def read_quoted_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV written with every value quoted and NULL as ``\\N``; the text ``\\N`` has one more backslash there."""
    read = spark.read.options(**{**CSV_READ_OPTIONS, "nullValue": CSV_NULL_MARKER}).schema(schema).csv(path)
    return on_text_columns(read, lambda c: F.when(c.rlike(r"^\\{2,}N\z"), F.substring(c, 2, 2147483647)).otherwise(c))


def on_text_columns(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """Apply ``change`` to every text column."""
    return df.select(*[change(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name) for f in df.schema])


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Multi-line JSON documents, one per file; pass a schema at scale to skip the inference pass."""
    reader = spark.read.option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def json_strings_to_table(df: DataFrame, col: str, schema: StructType | str, keep: Iterable[str] = ()) -> DataFrame:
    """Parse a column of JSON documents with a schema; text that is not as a whole one valid JSON object gives NULL in ``doc``."""
    return df.select(*keep, F.when(is_json_object(col), F.from_json(F.col(col), schema)).alias("doc"))


def read_avro(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    reader = spark.read.format(resolve_format(AVRO))
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def read_partitioned(
    spark: SparkSession,
    path: str,
    fmt: str = AVRO,
    where: str | None = None,
    base_path: str | None = None,
    schema: StructType | str | None = None,
    leading: Mapping[str, int] | None = None,
) -> DataFrame:
    """Read a ``key=value`` tree; the keys become columns and a ``where`` on them prunes folders.

    A ``where`` prunes after the whole tree is listed. ``leading`` gives whole numbers for the first keys, in order: only their
    folders are listed, however the number is written (``7``, ``007``).
    Without a schema Spark infers key types (``007`` reads as 7 only as an integer); give one to fix them.
    Reading a subfolder exposes only the deeper keys unless ``base_path`` names the root.
    """
    reader = spark.read.format(resolve_format(fmt))
    if base_path:
        reader = reader.option("basePath", base_path)
    if schema is not None:
        reader = reader.schema(schema)
    if leading:
        # The pattern may match a few more folders (0017 for 7); the comparison of the typed keys drops them.
        folders = "/".join(f"{k}={{{v},[-+0]*{abs(v)}}}" for k, v in leading.items())
        try:
            df = reader.option("basePath", base_path or path).load(f"{path.rstrip('/')}/{folders}")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            df = reader.load(path)
        for k, v in leading.items():
            df = df.where(F.col(k) == F.lit(v))
    else:
        df = reader.load(path)
    return df.where(where) if where else df
