"""Read and extract tar archives of compressed per-minute files.

An *archive* row has ``archive_name``, ``archive_year``, ``archive_month`` and either the tar file's bytes as
``content`` or its location as ``path``. Listing an archive's members is cheap and runs in one task. Decompression
is expensive and is distributed across the cluster, so a large archive does not cause a straggler task.
"""

from collections.abc import Callable
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    desc,
    left,
    length,
    lit,
    octet_length,
    posexplode_outer,
    split,
    substr,
    substring_index,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wordkin.functions.text import percent_decode
from wordkin.operators.grouping import top_per_group
from wordkin.sources import files, unpacking
from wordkin.sources.scratch import materialize

MONTH_COLUMNS = ["archive_year", "archive_month"]
COMPRESSED_BYTES_PER_TASK = 32 << 20

_ORIGIN_SCHEMA = "archive_name STRING, archive_year INT, archive_month INT, kind STRING, member STRING"
_MEMBER_SCHEMA = (
    f"{_ORIGIN_SCHEMA}, path STRING, offset BIGINT, size BIGINT, data BINARY"
)
RECORD_SCHEMA = f"{_ORIGIN_SCHEMA}, line_no BIGINT, line STRING"


def find_archives(
    spark: SparkSession, pattern: str, year: int, month: int
) -> DataFrame:
    """List the tar files at a path or glob, tagged with the given month. Contents are not read, so no size limit applies."""
    return (
        spark.read.format("binaryFile")
        .load(pattern)
        .select(
            substring_index("path", "/", -1).alias("archive_name"),
            lit(year).alias("archive_year"),
            lit(month).alias("archive_month"),
            col("_metadata.file_path").alias("path"),
        )
    )


def read_archive_records(archives: DataFrame) -> DataFrame:
    """Return one record per archive, compressed member and line. ``kind`` holds the record type and read status."""
    return _decompress_to_records(
        _read_members(archives, unpacking.COMPRESSED_SUFFIX), _ORIGIN_SCHEMA
    )


def select_lines(records: DataFrame) -> DataFrame:
    return records.where(col("kind") == unpacking.LINE).drop("kind")


def select_errors(records: DataFrame) -> DataFrame:
    """Return the records for invalid tar archives and members that fail to decompress."""
    return records.where(
        col("kind").isin(unpacking.BAD_ARCHIVE, unpacking.BAD_FILE)
    ).drop("line_no", "line")


def count_by_month(records: DataFrame) -> DataFrame:
    kinds_by_metric = {
        "n_archives": [unpacking.ARCHIVE, unpacking.BAD_ARCHIVE],
        "bad_archives": [unpacking.BAD_ARCHIVE],
        "n_files": [unpacking.FILE],
        "bad_files": [unpacking.BAD_FILE],
        "n_lines": [unpacking.LINE],
    }
    return records.groupBy(MONTH_COLUMNS).agg(
        *(
            count_if(col("kind").isin(kinds)).alias(metric)
            for metric, kinds in kinds_by_metric.items()
        )
    )


def unpack(archives: DataFrame, root: str) -> int:
    """Extract every member, still compressed, to ``root/<archive>/<member>`` and return the number written.

    If several members have the same path, the last one is kept, matching tar's behaviour.
    """
    spark = archives.sparkSession
    files.make_directory(spark, root)
    members = _read_members(archives, suffix="").where(col("kind") == unpacking.FILE)
    deduplicated_members = top_per_group(
        members, ["archive_name", "member"], [desc("offset")], 1
    )
    write_member = partial(
        unpacking.write_member, root=quote(files.qualify_path(spark, root), safe="/:@")
    )
    return _flat_map(deduplicated_members, write_member, "member STRING").count()


def read_tree(spark: SparkSession, root: str) -> DataFrame:
    """Recursively read the compressed files under ``root`` as ``(file_path, kind, line_no, line)`` records."""
    compressed_files = spark.read.format("binaryFile").load(
        root, recursiveFileLookup=True, pathGlobFilter=f"*{unpacking.COMPRESSED_SUFFIX}"
    )
    relative_path = substr("path", lit(len(files.qualify_path(spark, root)) + 2))
    members = compressed_files.select(
        percent_decode(relative_path).alias("file_path"),
        lit(unpacking.FILE).alias("kind"),
        col("length").alias("size"),
        col("content").alias("data"),
    )
    return _decompress_to_records(members, "file_path STRING, kind STRING")


def _read_members(archives: DataFrame, suffix: str) -> DataFrame:
    """List the members and repartition based on total compressed size, since row size does not reflect the workload."""
    members = _flat_map(
        archives, partial(unpacking.list_members, suffix=suffix), _MEMBER_SCHEMA
    )
    if "path" in archives.columns:
        members = sizes = materialize(members)
    else:
        sizes = archives.select(octet_length("content").alias("size"))
    n_tasks = (sizes.select(F.sum("size")).first()[0] or 0) // COMPRESSED_BYTES_PER_TASK
    n_cores = archives.sparkSession.sparkContext.defaultParallelism
    return members.repartition(max(n_tasks, n_cores), "archive_name", "member")


def _decompress_to_records(members: DataFrame, origin_schema: str) -> DataFrame:
    """Return the ``origin_schema`` columns plus ``(line_no, line)``. Python only decompresses; the JVM splits lines."""
    blocks = _flat_map(
        members, unpacking.read_blocks, f"{origin_schema}, line_no BIGINT, block STRING"
    )
    lines = blocks.select(
        "*", posexplode_outer(split("block", "\n")).alias("n_before", "raw")
    )
    line = left("raw", length("raw") - col("raw").endswith("\r").cast("int"))
    records = lines.withColumns(
        {"line_no": col("line_no") + col("n_before"), "line": line}
    )
    return records.where("raw IS NULL OR raw NOT IN ('', '\\r')").drop(
        "block", "n_before", "raw"
    )


def _flat_map(df: DataFrame, expand_row: Callable, schema: str) -> DataFrame:
    output_schema = StructType.fromDDL(schema)
    return df.mapInArrow(
        unpacking.make_arrow_flat_map(expand_row, to_arrow_schema(output_schema)),
        output_schema,
    )
