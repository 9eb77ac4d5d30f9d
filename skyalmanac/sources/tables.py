"""Helpers for reading, overwriting and appending to Parquet tables."""

import re
import uuid
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyalmanac.plans.parallel import run_concurrently
from skyalmanac.sources import storage
from skyalmanac.sources.schemas import SCHEMAS

# Entries Spark writes to a table directory: data files, partition directories and hidden metadata.
_TABLE_ENTRY_PATTERN = re.compile(r"part-.*\.parquet|\w+=.*|[._].*")
_APPEND_STAGING_DIR = "_appends"
_WRITTEN_MARKER_PREFIX = "_WRITTEN_"


def table_path(root: str, name: str) -> str:
    """Return the path of table ``name`` under a root directory."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a table, using its declared schema if it has one."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(root, name))


def load_tables(
    spark: SparkSession, root: str, names: Iterable[str], cache: bool = False
) -> dict[str, DataFrame]:
    """Read tables and register each as a temporary view of the same name.

    Caching is off by default because it loads whole tables, while a query may need only a few columns and row groups.
    """
    tables = {name: read_table(spark, root, name) for name in names}
    for name, df in tables.items():
        (df.cache() if cache else df).createOrReplaceTempView(name)
    return tables


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` and read it back. Raise ``FileExistsError`` if unrelated files are present."""
    spark = rows.sparkSession
    unexpected = [
        name
        for name in storage.list_entry_names(spark, path)
        if not _TABLE_ENTRY_PATTERN.fullmatch(name)
    ]
    if unexpected:
        raise FileExistsError(
            f"{path} is not a table that Spark wrote: it holds {unexpected[0]}"
        )
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def write_tables(tables: Mapping[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Concurrently overwrite several tables under one root and read them back."""
    spark = next(iter(tables.values())).sparkSession
    write_fns = [
        partial(write_table, df, table_path(root, name)) for name, df in tables.items()
    ]
    return dict(zip(tables, run_concurrently(spark, write_fns)))


def append_table(rows: DataFrame, path: str, files: int | None = None) -> None:
    """Append rows to a table, optionally limiting the number of new files to ``files``."""
    (rows.repartition(files) if files else rows).write.mode("append").parquet(path)


def append_idempotent(
    rows: DataFrame, path: str, idempotency_key: str, file_per: Sequence[str] = ()
) -> None:
    """Append rows to an unpartitioned table exactly once per idempotency key.

    Files are fully written to a hidden staging directory named after the key, then moved into the table as
    ``part-<key>-*``. The directory is retained as a commit record, so a retry only moves the remaining files.
    Each task writes one file per value of the ``file_per`` columns, which are stored in the file name, not the data.
    """
    spark = rows.sparkSession
    staging_path = f"{path}/{_APPEND_STAGING_DIR}/{idempotency_key}"
    if storage.list_entry_names(spark, path, "{*=*,_spark_metadata}"):
        raise FileExistsError(
            f"{path} is partitioned or belongs to a file sink, so readers would miss appended rows"
        )
    if marker := storage.find_entry_with_prefix(
        spark, staging_path, _WRITTEN_MARKER_PREFIX
    ):
        attempt_id = marker.removeprefix(_WRITTEN_MARKER_PREFIX)
    else:
        attempt_id = uuid.uuid4().hex
        rows.write.partitionBy(*file_per).parquet(f"{staging_path}/{attempt_id}")
        storage.touch(spark, f"{staging_path}/{_WRITTEN_MARKER_PREFIX}{attempt_id}")

    def publish_files(directory: str, prefix: str) -> None:
        for name in storage.list_entry_names(spark, directory, "{*=*,part-*}"):
            if "=" in name:
                publish_files(
                    f"{directory}/{name}", f"{prefix}-{name.partition('=')[2]}"
                )
            else:
                storage.move(
                    spark,
                    f"{directory}/{name}",
                    f"{path}/{name.replace('part', prefix, 1)}",
                )

    publish_files(f"{staging_path}/{attempt_id}", f"part-{idempotency_key}")
