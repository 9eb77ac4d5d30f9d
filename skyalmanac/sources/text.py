"""Readers that load raw text into DataFrames.

Lines have the columns ``file_name``, ``line_no`` (1-based per file) and ``line_text``; documents have ``file_name``
and ``full_text``. Both are read from text files or from an *archive*, a Parquet table of such rows that avoids
listing and opening millions of small files. Files are identified by base name, so a source with duplicate file
names is rejected.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyalmanac.sources import storage
from skyalmanac.sources.schemas import LINES_SCHEMA, SCHEMAS
from skyalmanac.sources.tables import table_path

UTF8 = "UTF-8"
SPLIT_KEY_COLUMNS = ["file_name", "split_start"]
_ARCHIVE_BYTES_PER_TASK = 200_000
_MIN_REPARTITION_SPEEDUP = 2
_MAX_BROADCAST_SPLITS = 2_000_000
_FILE_NAMES_PER_TASK = 20_000
_MIN_PARTITIONS_KEY = "spark.sql.files.minPartitionNum"


def find_archive(spark: SparkSession, source: str, archive_name: str) -> str | None:
    """Return the archive path (``source`` itself or ``archive_name`` under it), or ``None`` for a text source."""
    if source.rstrip("/").endswith(".parquet"):
        return source.rstrip("/")
    path = table_path(source, archive_name)
    return (
        path
        if storage.is_folder(spark, source) and storage.exists(spark, path)
        else None
    )


def _read_archive(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read an archive, repartitioning it if the scan would leave most cores idle.

    Spark sizes splits by bytes on disk, but a megabyte of compressed lines takes seconds to parse. Only archives
    with few splits are shuffled.
    """
    df = spark.read.schema(schema).parquet(path)
    num_cores = spark.sparkContext.defaultParallelism
    num_splits = df.rdd.getNumPartitions()
    if num_splits * _MIN_REPARTITION_SPEEDUP > num_cores:
        return df
    num_tasks = min(
        num_cores, storage.total_bytes(spark, path) // _ARCHIVE_BYTES_PER_TASK
    )
    return (
        df.repartition(num_tasks)
        if num_tasks >= max(num_splits, 1) * _MIN_REPARTITION_SPEEDUP
        else df
    )


def file_options(spark: SparkSession, path: str, files: str) -> dict[str, str]:
    """Return reader options that recursively match the ``files`` glob. A single-file path is not filtered."""
    return (
        {}
        if storage.is_file(spark, path)
        else {"pathGlobFilter": files, "recursiveFileLookup": "true"}
    )


def _decode_file_name(encoded_name: Column) -> Column:
    return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B"))).alias(
        "file_name"
    )


def base_name() -> Column:
    """Return the decoded base name of the input file, which Spark reports percent-encoded."""
    return _decode_file_name(F.col("_metadata.file_name"))


def decoded(encoding: str) -> Column:
    """Decode a text scan's ``value`` column. The text source passes raw bytes through regardless of encoding."""
    return (
        F.make_valid_utf8("value")
        if encoding == UTF8
        else F.decode(F.col("value").cast("binary"), encoding)
    )


def file_name_matches(files: str) -> Column:
    """Match ``file_name`` against a ``*``/``?`` glob. Nulls match, as a single-file archive may omit the name."""
    like_pattern = files.translate(
        str.maketrans({"*": "%", "?": "_", "%": r"\%", "_": r"\_", "\\": r"\\"})
    )
    return F.col("file_name").isNull() | F.col("file_name").like(like_pattern)


def require_unique_names(files: DataFrame) -> int:
    """Return the number of files, raising ``ValueError`` if any ``file_name`` is duplicated."""
    counts_df = files.groupBy("file_name").count()
    num_files, duplicate = counts_df.agg(
        F.count("*"), F.min(F.when(F.col("count") > 1, F.col("file_name")))
    ).first()
    if duplicate is not None:
        raise ValueError(
            f"several files are named {duplicate}; read their folders one at a time"
        )
    return num_files


def _list_scan_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``file_name`` of every input file of a scan, including empty files, which produce no rows.

    Spark's file index for the scan is parallelized inside the JVM, so no file names pass through Python.
    """
    spark = scan_df.sparkSession
    scala = scan_df.sparkSession._jvm.scala
    paths = scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan_df._jdf.inputFiles()
    )
    num_tasks = paths.size() // _FILE_NAMES_PER_TASK + 1
    paths_rdd = spark._jsc.parallelize(
        scala.collection.JavaConverters.seqAsJavaList(paths), num_tasks
    )
    paths_ds = spark._jsparkSession.createDataset(
        paths_rdd.rdd(), spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_ds.toDF(), spark).select(
        _decode_file_name(F.substring_index("value", "/", -1))
    )


def with_split_position(df: DataFrame) -> DataFrame:
    """Add a ``place`` column that increases within each split. The lines must come directly from a text scan."""
    return (
        df.withColumn("place", F.monotonically_increasing_id())
        if "split_start" in df.columns
        else df
    )


def extract_lines_with_split_start(scan_df: DataFrame, encoding: str) -> DataFrame:
    """Select ``file_name``, ``line_text`` and the ``split_start`` byte offset from a text scan."""
    split_start = F.col("_metadata.file_block_start").alias("split_start")
    return scan_df.select(
        base_name(), decoded(encoding).alias("line_text"), split_start
    )


def number_lines(lines_df: DataFrame, broadcast_splits: bool = False) -> DataFrame:
    """Derive ``line_no`` from ``split_start`` and ``place`` unless already numbered. Requires all lines of each file.

    The first pass counts the lines per split, which gives the second pass each split's line offset. Spark prunes the
    first pass from any query that does not use ``line_no``.
    """
    if "place" not in lines_df.columns:
        return lines_df
    sizes_df = lines_df.groupBy(*SPLIT_KEY_COLUMNS).agg(
        F.count("*").alias("_size"), F.min("place").alias("_first")
    )
    cumulative_lines = F.sum("_size").over(
        Window.partitionBy("file_name").orderBy("split_start")
    )
    splits_df = sizes_df.withColumn("_before", cumulative_lines - F.col("_size"))

    index = F.col("place") - F.col("_first")
    modified_error = F.raise_error(
        F.concat("file_name", F.lit(" changed while it was being read"))
    )
    line_no = F.when(
        (index >= 0) & (index < F.col("_size")), F.col("_before") + index + 1
    ).otherwise(modified_error)
    other_cols = [
        name for name in lines_df.columns if name not in (*SPLIT_KEY_COLUMNS, "place")
    ]
    joined_df = lines_df.join(
        F.broadcast(splits_df) if broadcast_splits else splits_df,
        SPLIT_KEY_COLUMNS,
        "left",
    )
    return joined_df.select("file_name", line_no.alias("line_no"), *other_cols)


def _scan_in_fixed_splits(spark: SparkSession, path: str, files: str) -> DataFrame:
    """Create a text scan with deterministic splits, regardless of how many executors are active when it runs.

    Splits depend on the configuration of the session that created the scan, so it is built in a cloned session.
    """
    cloned_session = spark._jsparkSession.cloneSession()
    parallelism = str(spark.sparkContext.defaultParallelism)
    cloned_session.conf().set(
        _MIN_PARTITIONS_KEY, spark.conf.get(_MIN_PARTITIONS_KEY, None) or parallelism
    )
    scan_jdf = (
        cloned_session.read().options(file_options(spark, path, files)).text(path)
    )
    dataset_cls = spark._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(
        dataset_cls.ofRows(spark._jsparkSession, scan_jdf.logicalPlan()), spark
    )


def scan_lines(
    spark: SparkSession,
    path: str,
    files: str = "*",
    encoding: str = UTF8,
    numbered: bool = True,
) -> DataFrame:
    """Read the lines of a text file, or of the files matching ``files`` under a directory or glob.

    Large files are read in parallel splits. If ``numbered`` is false, :func:`number_lines` is left to the caller.
    """
    scan_df = _scan_in_fixed_splits(spark, path, files)
    # Upper bound: each split either fills a task or is the last split of its file.
    max_splits = (
        require_unique_names(_list_scan_files(scan_df)) + scan_df.rdd.getNumPartitions()
    )
    lines_df = with_split_position(extract_lines_with_split_start(scan_df, encoding))
    return (
        number_lines(lines_df, max_splits <= _MAX_BROADCAST_SPLITS)
        if numbered
        else lines_df
    )


def scan_documents(
    spark: SparkSession, path: str, files: str = "*", encoding: str = UTF8
) -> DataFrame:
    """Read each text file into a single row, including empty files."""
    options = file_options(spark, path, files)
    scan_df = spark.read.options(**options).text(path, wholetext=True)
    all_files_df = _list_scan_files(scan_df)
    require_unique_names(all_files_df)
    # This scan opens no files but, like any other scan, skips zero-byte ones.
    non_empty_files_df = (
        spark.read.options(**options)
        .format("binaryFile")
        .load(path)
        .select(base_name())
    )
    empty_files_df = all_files_df.join(
        non_empty_files_df, "file_name", "left_anti"
    ).withColumn("full_text", F.lit(""))
    return scan_df.select(base_name(), decoded(encoding).alias("full_text")).union(
        empty_files_df
    )


def skip_header(lines_df: DataFrame, n: int) -> DataFrame:
    """Drop the first ``n`` lines of each file."""
    return lines_df.filter(F.col("line_no") > n)


def split_documents(docs_df: DataFrame) -> DataFrame:
    """Split each document on line feeds into numbered lines. A trailing line feed yields an empty last line."""
    lines_df = docs_df.select(
        "file_name",
        F.posexplode(F.split("full_text", "\n")).alias("_index", "line_text"),
    )
    return lines_df.select(
        "file_name", (F.col("_index") + 1).cast("long").alias("line_no"), "line_text"
    )


def read_lines(
    spark: SparkSession,
    source: str,
    archive_name: str,
    files: str = "*",
    encoding: str = UTF8,
    numbered: bool = True,
) -> DataFrame:
    """Read the lines of files matching ``files`` from the source's archive, falling back to its text files."""
    path = find_archive(spark, source, archive_name)
    if path is None:
        return scan_lines(spark, source, files, encoding, numbered)
    lines_df = _read_archive(spark, path, LINES_SCHEMA)
    return lines_df if files == "*" else lines_df.filter(file_name_matches(files))


def read_whole_files(
    spark: SparkSession,
    source: str,
    archive_name: str,
    files: str = "*",
    encoding: str = UTF8,
) -> DataFrame:
    """Read each file whole and split it on line feeds, as :func:`split_documents` does.

    Archives are already split into lines, so only each file's empty trailing line is added, with a null ``line_no``.
    """
    if find_archive(spark, source, archive_name) is None:
        return split_documents(scan_documents(spark, source, files, encoding))
    line = F.struct("line_no", "line_text")
    trailing_line = F.struct(
        F.lit(None).cast("long").alias("line_no"), F.lit("").alias("line_text")
    )
    line_structs = F.when(
        F.col("line_no") == 1, F.array(line, trailing_line)
    ).otherwise(F.array(line))
    return read_lines(spark, source, archive_name, files).select(
        "file_name", F.inline(line_structs)
    )


def read_documents(spark: SparkSession, source: str, encoding: str = UTF8) -> DataFrame:
    """Read documents from the source's ``text_files`` archive, falling back to its text files."""
    path = find_archive(spark, source, "text_files")
    if path is None:
        return scan_documents(spark, source, encoding=encoding)
    return _read_archive(spark, path, SCHEMAS["text_files"]).select(
        "file_name", "full_text"
    )


def read_file_names(
    spark: SparkSession, source: str, archive_name: str, files: str = "*"
) -> DataFrame:
    """Return a source's distinct ``file_name`` values, including empty files, without reading file contents."""
    if path := find_archive(spark, source, archive_name):
        return (
            spark.read.schema("file_name string")
            .parquet(path)
            .filter(file_name_matches(files))
            .distinct()
        )
    return _list_scan_files(
        spark.read.options(**file_options(spark, source, files)).text(source)
    ).distinct()
