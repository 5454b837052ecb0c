"""Writers: partitioned trees, per-table CSV exports, quoted CSV and partitioned text reports.

CSV is written so that reading it back with :func:`feedframe.sources.files.read_csv_exact` gives the same rows:
no trimming of values, quotes escaped by doubling, empty strings written quoted and NULLs as empty fields.
Nothing here shuffles except where a layout of files needs it; no writer funnels a table through one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedframe.functions.columns import group_key
from feedframe.session import shuffle_partitions
from feedframe.sources.files import AVRO, CSV_NULL_MARKER, CSV_WRITE_OPTIONS, on_text_columns, resolve_format

# Rows per written file that a folder is split into when it is large.
ROWS_PER_FILE = 1_000_000
# Folders with the same parent that one task writes, so that they share that parent's creation.
FOLDERS_PER_TASK = 100
# Avro blocks carry their own checksums (with snappy, the default), so a local disk needs no checksum file beside each data
# file: without Hadoop's native library every new file and folder there costs a process that sets its permissions.
# Other file systems ignore these options.
AVRO_WRITE_OPTIONS = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}


def spread_for_folders(
    df: DataFrame, by: Sequence[str], rows_per_file: int = ROWS_PER_FILE, folders_per_task: int = FOLDERS_PER_TASK
) -> DataFrame:
    """Hash rows on the folder keys plus per-folder salts, over the session's shuffle width.

    Each folder is split into ``ceil(rows / rows_per_file)`` pieces, from a count per folder. A hot folder is therefore
    written by as many tasks as its size needs, a small folder by one task into one file, and all tasks write at once; a
    write straight from a few input splits would make one task create every folder in turn.

    Small folders below the same parent go to the same task, up to ``folders_per_task`` folders or ``rows_per_file`` rows:
    each task creates the parents of its folders anew. Only large folders and parents are joined back (null-safely), so
    those tables are small enough to be broadcast unless very many are large.
    """
    n = shuffle_partitions(df.sparkSession)
    parents, last = list(by[:-1]), F.col(by[-1])
    counts = df.groupBy(group_key(parents).alias("__pk"), group_key(by).alias("__fk")).agg(F.count(F.lit(1)).alias("__rows"))
    pieces = counts.select("__fk", F.ceil(F.col("__rows") / F.lit(rows_per_file)).alias("__pieces")).where("__pieces > 1")
    keyed = df.withColumn("__fk", group_key(by)).join(pieces, "__fk", "left")
    hashable = [F.col(f.name) for f in df.schema.fields if not isinstance(f.dataType, T.MapType)]
    salt = F.pmod(F.xxhash64(*hashable), F.coalesce("__pieces", F.lit(1)))
    if not parents:
        return keyed.repartition(n, last, salt).drop("__fk", "__pieces")
    needed = F.greatest(F.count(F.lit(1)) / F.lit(folders_per_task), F.sum("__rows") / F.lit(rows_per_file))
    groups = counts.groupBy("__pk").agg(F.ceil(needed).alias("__groups")).where("__groups > 1")
    keyed = keyed.withColumn("__pk", group_key(parents)).join(groups, "__pk", "left")
    group = F.pmod(F.xxhash64(last), F.coalesce("__groups", F.lit(1)))
    return keyed.repartition(n, *parents, group, salt).drop("__fk", "__pieces", "__pk", "__groups")


def write_tables(
    tables: Mapping[str, DataFrame], path: str, fmt: str = "parquet", mode: str = "errorifexists"
) -> dict[str, str]:
    """Write each table into its own folder ``<path>/<name>``; returns the folders."""
    out = {}
    for name, df in tables.items():
        target = f"{path.rstrip('/')}/{name}"
        writer = df.write.mode(mode).format(resolve_format(fmt))
        if fmt == "csv":
            writer = writer.options(**CSV_WRITE_OPTIONS)
        writer.save(target)
        out[name] = target
    return out


def write_partitioned(df: DataFrame, path: str, by: Sequence[str], fmt: str = AVRO, mode: str = "errorifexists") -> str:
    """Write ``df`` as ``key=value`` folders of ``by``; error-if-exists by default, or ``append``.

    Rows are spread with :func:`spread_for_folders`: a hot folder is written by as many tasks as its size needs,
    and no task creates every folder in turn.
    """
    (
        spread_for_folders(df, by)
        .write.mode(mode)
        .format(resolve_format(fmt))
        .options(**(AVRO_WRITE_OPTIONS if fmt == AVRO else {}))
        .partitionBy(*by)
        .save(path)
    )
    return path


def write_partitioned_text(df: DataFrame, path: str, by: Sequence[str], col: str = "message", mode: str = "append") -> str:
    """Append one text column as text files under ``key=value`` folders; a rerun adds files, never replaces."""
    (
        spread_for_folders(df.select(F.col(col).cast("string").alias("value"), *by), by)
        .write.mode(mode)
        .partitionBy(*by)
        .text(path)
    )
    return path


def export_tables_csv(tables: Mapping[str, DataFrame], path: str, feed: str | None = None) -> dict[str, str]:
    """UTF-8 CSV with a header per table, one folder per table under ``<path>/<feed>/`` (an empty table too)."""
    base = f"{path.rstrip('/')}/{feed}" if feed else path
    return write_tables(tables, base, fmt="csv")


def export_by_feed(
    tables: Mapping[str, DataFrame],
    path: str,
    feed: str,
    workflow: str,
    control_table: str | None = None,
    control_folder: str = "CONTROL_RECORD",
) -> dict[str, str]:
    """CSV under ``feed=<feed>/workflow=<workflow>`` folders; the control table goes under ``<control_folder>/``.

    A single data table is written at ``path`` itself; several go to one folder each. Returns, per table, the
    partition folder written.
    """
    out = {}
    data_tables = [n for n in tables if n != control_table]
    ordered = data_tables + [n for n in tables if n == control_table]
    for name in ordered:
        df = tables[name]
        if name == control_table:
            root = f"{path.rstrip('/')}/{control_folder}"
        elif len(data_tables) == 1:
            root = path.rstrip("/")
        else:
            root = f"{path.rstrip('/')}/{name}"
        (
            df.withColumns({"feed": F.lit(feed), "workflow": F.lit(workflow)})
            .write.mode("errorifexists")
            .options(**CSV_WRITE_OPTIONS)
            .partitionBy("feed", "workflow")
            .csv(root)
        )
        out[name] = f"{root}/feed={feed}/workflow={workflow}"
    return out


def write_quoted_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """CSV with a header and every value quoted, quotes doubled, NULL written as ``\\N``.

    A text of backslashes and ``N`` gets one more backslash, so that it cannot be taken for NULL.
    """
    marked = on_text_columns(df, lambda c: F.when(c.rlike(r"^\\+N\z"), F.concat(F.lit("\\"), c)).otherwise(c))
    marked.write.mode(mode).options(**CSV_WRITE_OPTIONS, quoteAll=True, nullValue=CSV_NULL_MARKER).csv(path)
    return path
