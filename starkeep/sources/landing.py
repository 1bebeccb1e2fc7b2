"""Read delivered text files, and restore deliveries from an archive of raw lines.

A delivery is a folder. Each file in it is either a plain file with any line ending, or a
`file_name=<name>` partition folder of part files, as written by `restore_deliveries`.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, regexp_replace, translate

from starkeep.sources.files import HadoopFileSystem
from starkeep.spec import LOADED_AT

FILE_NAME = "file_name"
RAW_TEXT = "raw_text"

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def list_delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `file_name` of every file delivered to `folder`, without opening the files."""
    return (
        _read_with_file_name(spark, folder, "binaryFile", _FILE_SCHEMA)
        .select(FILE_NAME)
        .distinct()
    )


def read_delivered_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `raw_text` and `file_name` of every line delivered to `folder`."""
    return _read_with_file_name(spark, folder, "text", f"{RAW_TEXT} string")


def restore_deliveries(lines_df: DataFrame, folder: str) -> dict[datetime, str]:
    """Write archived lines back to text files, unless `folder` already exists.

    Returns each delivery's folder by load time, oldest first. Large files are split into part
    files, so that no single task has to write a whole one.
    """
    fs = HadoopFileSystem(lines_df.sparkSession, folder)
    if not fs.exists(folder):
        delivery = translate(col(LOADED_AT).cast("string"), " -:", "T").alias(
            "delivery"
        )
        # Readers strip a byte order mark at the start of a file; prepend a newline to preserve it.
        line = regexp_replace(RAW_TEXT, f"^{_BYTE_ORDER_MARK}", "\n$0").alias(RAW_TEXT)
        output_df = lines_df.select(delivery, FILE_NAME, line).hint(
            "rebalance", "delivery", FILE_NAME
        )
        temp_folder = f"{folder}-{uuid.uuid4().hex}"
        output_df.write.partitionBy("delivery", FILE_NAME).text(
            temp_folder, lineSep="\n"
        )
        fs.move(temp_folder, folder)
    return {
        datetime.fromisoformat(name.removeprefix("delivery=")): f"{folder}/{name}"
        for name in sorted(fs.names_in(folder))
    }


def _read_with_file_name(
    spark: SparkSession, folder: str, file_format: str, schema: str
) -> DataFrame:
    df = spark.read.load(folder, file_format, schema)
    if FILE_NAME not in df.columns:
        # Spark URI-encodes the name. Escape plus signs so that they are not decoded as spaces.
        file_name = expr("url_decode(replace(_metadata.file_name, '+', '%2B'))")
        return df.withColumn(FILE_NAME, file_name)
    partitioned_df = spark.read.load(
        folder, file_format, f"{schema}, {FILE_NAME} string", lineSep="\n"
    )
    # Partition folder names do not distinguish an empty string from null.
    return partitioned_df.fillna({FILE_NAME: ""})
