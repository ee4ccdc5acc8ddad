"""Read sessions from Parquet, CSV files with headers, or a catalog table."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from funnelcast.functions.sql import quote_identifiers, alias_expressions
from funnelcast.functions.states import is_continuous
from funnelcast.plans.expansion import replicate_rows
from funnelcast.plans.storage import materialize
from funnelcast.schema import FLAGS, KEY, LABEL
from funnelcast.sources.files import CSV_READ_OPTIONS, first_data_file, require_paths

FORMATS = ("parquet", "csv", "table")


def read_sessions(
    spark: SparkSession,
    source: str,
    source_format: str | None = None,
    schema: StructType | str | None = None,
    needs_label: bool = True,
    features: Collection[str] | None = None,
) -> DataFrame:
    """Read sessions, ensuring they have a key column and, if ``needs_label`` is set, a label column.

    Without ``source_format``, files with ``.csv`` in their names are read as CSV and all others as Parquet. CSV headers
    are validated against ``schema``; without one, schema inference takes an extra pass. If ``session_id`` is missing,
    a deterministic surrogate key is derived from the row content, independent of ordering and partitioning.

    Jobs read their input several times, so parsed CSV rows and generated keys are checkpointed. If ``features`` is
    given, all other columns except the key and label are pruned first.
    """
    if source_format not in (None, *FORMATS):
        raise ValueError(
            f"Unknown format '{source_format}'; choose one of {', '.join(FORMATS)}."
        )
    if source_format != "table":
        require_paths(spark, source)
        source_format = source_format or (
            "csv" if ".csv" in first_data_file(spark, source).lower() else "parquet"
        )
    sessions = _read(spark, source, source_format, schema)
    if needs_label and LABEL not in sessions.columns:
        raise ValueError(f"{source} must contain a binary column named '{LABEL}'.")
    if source_format == "csv" and schema is None:
        sessions = _with_integer_flags(sessions)
    columns = quote_identifiers(
        name
        for name in sessions.columns
        if features is None or name in (KEY, LABEL, *features)
    )
    if KEY not in sessions.columns:
        return materialize(_with_surrogate_keys(sessions, columns)).frame
    return (
        materialize(sessions.select(*columns)).frame
        if source_format == "csv"
        else sessions.select(*columns)
    )


def _with_surrogate_keys(sessions: DataFrame, columns: list[str]) -> DataFrame:
    """Select ``columns`` and add a surrogate key that hashes the full row and its index among duplicate rows."""
    hashed = sessions.selectExpr(*columns, "xxhash64(to_json(struct(*))) AS _content")
    indexed = replicate_rows(
        hashed.groupBy(*columns, "_content").agg(
            *alias_expressions(_copies="count(*)")
        ),
        "_copies",
        "_copy",
    )
    return indexed.selectExpr(f"xxhash64(_content, _copy) AS {KEY}", *columns)


def _read(
    spark: SparkSession,
    source: str,
    source_format: str,
    schema: StructType | str | None,
) -> DataFrame:
    if source_format == "table":
        return spark.table(source)
    if source_format == "csv":
        return spark.read.options(**CSV_READ_OPTIONS).csv(
            source, schema, inferSchema=schema is None, mode="FAILFAST"
        )
    return spark.read.load(source, source_format, schema)


def _with_integer_flags(sessions: DataFrame) -> DataFrame:
    """Cast float flag columns to int if all their non-null values are 0 or 1.

    Flags with nulls are often exported as 0.0 and 1.0. Treated as continuous, both values would fall into one bin.
    """
    float_flags = [
        column.name
        for column in sessions.schema
        if column.name in FLAGS and is_continuous(column)
    ]
    if not float_flags:
        return sessions
    is_binary = sessions.selectExpr(
        *(f"bool_and({name} IN (0, 1)) AS {name}" for name in float_flags)
    ).first()
    return sessions.withColumns(
        {name: sessions[name].cast("int") for name in float_flags if is_binary[name]}
    )
