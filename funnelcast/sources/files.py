"""I/O helpers for Parquet tables, CSV exports and small JSON documents on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

# RFC 4180 with a header row and no whitespace trimming.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Spark reads a quoted empty field as null unless nullValue is overridden; an unquoted empty field is still null.
CSV_READ_OPTIONS = {**CSV_OPTIONS, "nullValue": "\0null\0", "enforceSchema": "false"}


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a path or glob pattern."""
    file_system, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    ]


def require_paths(spark: SparkSession, *paths: str) -> None:
    """Fail fast with a ``FileNotFoundError`` that lists every missing input path."""
    missing = [path for path in paths if not glob_paths(spark, path)]
    if missing:
        raise FileNotFoundError(f"Missing input: {', '.join(missing)}")


def first_data_file(spark: SparkSession, pattern: str) -> str:
    """Return the name of the first non-hidden file found recursively, or an empty string if there is none."""
    for match in glob_paths(spark, pattern):
        file_system, path = _resolve_hadoop_path(spark, match)
        files = file_system.listFiles(path, True)
        while files.hasNext():
            name = files.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return name
    return ""


def write_table(
    rows: DataFrame, path: str, partition_by: list[str] | None = None
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads it back."""
    rows.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", partition_by
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_csv(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the CSV directory at ``path`` and return a DataFrame that reads it back."""
    rows.write.options(**CSV_OPTIONS).csv(path, mode="overwrite")
    return read_csv(rows.sparkSession, path, rows.schema)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a CSV export in FAILFAST mode, preserving empty, padded and multi-line strings.

    Without a schema, all columns are read as strings.
    """
    # multiLine makes files unsplittable, so enable it only when string columns may contain quoted line breaks.
    has_strings = not isinstance(schema, StructType) or any(
        isinstance(field.dataType, StringType) for field in schema
    )
    return spark.read.options(**CSV_READ_OPTIONS).csv(
        path, schema=schema, multiLine=has_strings, mode="FAILFAST"
    )


def write_document(spark: SparkSession, content: Any, path: str) -> None:
    """Atomically overwrite a small JSON file, such as a model's settings or a job's metrics."""
    parent_dir, _, name = path.rpartition("/")
    file_system, target_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{parent_dir or '.'}/_{name}.{uuid.uuid4().hex}"
    )
    stream = file_system.create(temp_path)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileUtil.rename(file_system, temp_path, target_path, rename_options)


def read_document(spark: SparkSession, path: str) -> Any:
    """Read a JSON file written by ``write_document``."""
    require_paths(spark, path)
    file_system, source_path = _resolve_hadoop_path(spark, path)
    stream = file_system.open(source_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def new_version_id() -> str:
    """Generate a unique version directory name. Readers ignore the directory until a manifest references it."""
    return f"version-{uuid.uuid4().hex}"


def write_bundle(
    spark: SparkSession,
    content: dict[str, Any],
    tables: Mapping[str, DataFrame],
    path: str,
) -> None:
    """Atomically replace a JSON manifest and its tables. An interrupted write leaves the previous bundle intact."""
    version = new_version_id()
    for name, df in tables.items():
        df.write.parquet(f"{path.rpartition('/')[0]}/{version}/{name}")
    schemas = {name: df.schema.toDDL() for name, df in tables.items()}
    write_document(spark, {**content, "version": version, "tables": schemas}, path)


def read_bundle(
    spark: SparkSession, path: str
) -> tuple[dict[str, Any], dict[str, DataFrame]]:
    """Read the manifest and tables most recently committed by ``write_bundle``."""
    manifest = read_document(spark, path)
    version_dir = f"{path.rpartition('/')[0]}/{manifest['version']}"
    tables = {
        name: spark.read.schema(schema).parquet(f"{version_dir}/{name}")
        for name, schema in manifest["tables"].items()
    }
    return manifest, tables


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path. PySpark exposes both only through its JVM gateway."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
