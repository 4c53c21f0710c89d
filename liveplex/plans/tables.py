"""Cell tables, exports and catalog tables.

Cell tables are Parquet datasets partitioned by ``family`` (one folder per
broadcast), so a scan of one broadcast prunes every other folder and a reload
of some broadcasts rewrites only their folders. Inside each family, files are
written range-partitioned and sorted by key, which keeps a file one
contiguous key range, as a bulk loader expects.

A cell table that is read across many broadcasts can be partitioned by
``start_day`` instead, the day on which a broadcast started. Most broadcasts are
short, and a folder for each costs more time than its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHAT_CELL_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("n_messages", T.IntegerType()),
    T.StructField("messages", T.ArrayType(T.StringType())),
    T.StructField("family", T.StringType()),
])

GIFT_CELL_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("ts", T.LongType()),
    T.StructField("amount", T.IntegerType()),
    T.StructField("family", T.StringType()),
])

AVRO_PROVIDERS = ("avro", "org.apache.spark.sql.avro.AvroFileFormat")


def write_parallelism(df: DataFrame) -> int:
    """Number of write tasks: the session's shuffle parallelism.

    Given explicitly so adaptive execution does not merge a partitioned
    write into a few tasks that then create every partition folder serially.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def epoch_day(ms: str) -> Column:
    """Days from the epoch to a time in milliseconds, given as bigint or its text; any bigint has one."""
    return F.floor(F.col(ms).cast("bigint") / 86_400_000).cast("bigint")


def _sorted_for_write(cells: DataFrame, *before: str) -> DataFrame:
    """Range-partition on (family, key), or on ``before`` these, and sort, so files are sorted key ranges."""
    return (cells.repartitionByRange(write_parallelism(cells), *before, "family", "key")
            .sortWithinPartitions(*before, "family", "key", "qualifier"))


def write_cells(cells: DataFrame, path: str, part: str = "family") -> None:
    """Replace the cell table at ``path`` with ``cells`` (a rerun never duplicates).

    ``part`` is what partitions it: ``family`` or ``start_day``.
    """
    if part == "start_day":
        cells = _sorted_for_write(cells.withColumn(part, epoch_day("family")), part)
    else:
        cells = _sorted_for_write(cells)
    (cells.write.mode("overwrite")
     .option("partitionOverwriteMode", "static")
     .partitionBy(part).parquet(path))


def reload_families(cells: DataFrame, path: str) -> None:
    """Overwrite only the family partitions present in ``cells``.

    Other partitions' files are left untouched (dynamic partition overwrite).
    """
    (_sorted_for_write(cells).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy("family").parquet(path))


def read_chat_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read a chat cell table; ``family`` stays text thanks to the declared schema."""
    return (spark.read.schema(CHAT_CELL_SCHEMA).parquet(path)
            .select("key", "family", "qualifier", "ts", "n_messages", "messages"))


def read_chat_cells_of_days(spark: SparkSession, path: str, days: DataFrame) -> DataFrame:
    """Cells of a table partitioned by ``start_day``, for the days in that column of ``days`` alone."""
    schema = T.StructType([*CHAT_CELL_SCHEMA.fields, T.StructField("start_day", T.LongType())])
    return (spark.read.schema(schema).parquet(path)
            .join(F.broadcast(days.select("start_day").distinct()), "start_day", "left_semi")
            .select("key", "family", "qualifier", "ts", "n_messages", "messages"))


def read_gift_cells(spark: SparkSession, path: str) -> DataFrame:
    """Read a gift cell table."""
    return (spark.read.schema(GIFT_CELL_SCHEMA).parquet(path)
            .select("key", "family", "qualifier", "ts", "amount"))


def create_cell_table(cells: DataFrame, name: str) -> None:
    """Create a managed cell table with one partition per family present.

    Fails, leaving the existing table untouched, when ``name`` exists.
    """
    (_sorted_for_write(cells).write.mode("errorifexists")
     .partitionBy("family").saveAsTable(name))


def export_parquet(df: DataFrame, path: str, order: list[str]) -> None:
    """Replace ``path`` with gzip Parquet globally sorted by ``order``.

    The global sort range-partitions the rows, so part files are in ascending
    order and each is sorted.
    """
    (df.orderBy(*order).write.mode("overwrite")
     .option("compression", "gzip").parquet(path))


def create_external_table(spark: SparkSession, name: str, schema_ddl: str,
                          location: str, fmt: str = "avro") -> str:
    """Create an external table (data survives a drop) at ``location``.

    For Avro the short source name is tried first, then the built-in class.
    Returns the provider used.
    """
    providers = AVRO_PROVIDERS if fmt == "avro" else (fmt,)
    last_error = None
    for provider in providers:
        try:
            spark.sql(f"CREATE TABLE {name} ({schema_ddl}) USING `{provider}` "
                      f"LOCATION '{location}'")
            return provider
        except Exception as error:  # the short name is not registered everywhere
            last_error = error
    raise last_error


def insert_into(df: DataFrame, name: str) -> None:
    """Append rows to an existing table (by position, as SQL INSERT INTO does)."""
    df.write.insertInto(name)


def materialize(df: DataFrame, name: str) -> None:
    """Create-table-as-select; fails if the table exists."""
    df.write.mode("errorifexists").saveAsTable(name)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table or view if it exists; an external table keeps its files."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def list_tables(spark: SparkSession, database: str | None = None) -> DataFrame:
    """Tables and views of a database, as a DataFrame."""
    return spark.sql(f"SHOW TABLES IN {database}" if database else "SHOW TABLES")


def fresh_database(spark: SparkSession, name: str, location: str) -> str:
    """Create a database stored at ``location`` for one run's tables."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{location}'")
    return name


def family_of_day(day: str):
    """Predicate on ``family``: the broadcast started on UTC ``day`` (YYYY-MM-DD)."""
    start = F.col("family").cast("bigint")
    return F.to_date(F.timestamp_add("MILLISECOND", start,
                                     F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"))) == F.lit(day).cast("date")


def delete_where(df: DataFrame, predicate) -> DataFrame:
    """Rows that survive deleting those matching ``predicate`` (NULL counts as no match).

    Write the result to a new location, or with :func:`insert_partitioned`
    over the partitions it covers.
    """
    return df.where(~F.coalesce(predicate, F.lit(False)))


def insert_partitioned(df: DataFrame, path: str, by: list[str]) -> None:
    """Write ``df`` partitioned by ``by``, replacing only the partitions it holds."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(path))


def sort_by_key(df: DataFrame) -> DataFrame:
    """Global ascending order on the row key, then viewer, then broadcast."""
    return df.orderBy("key", *[c for c in ("userId", "bStartTime", "qualifier", "family")
                               if c in df.columns])


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read a whole index table written by the index builds."""
    return spark.read.parquet(path)
