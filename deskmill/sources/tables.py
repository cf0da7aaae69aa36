"""Helpers for Parquet inputs and small configuration tables."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deskmill.locations import Location, literal_glob
from deskmill.schemas import TABLES
from deskmill.session import configure_session


def table_path(folder: str, name: str) -> str:
    """Return the path of a table under ``folder``. The table may be a single file or a folder of files."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table using its schema from ``schemas.TABLES``."""
    return (
        configure_session(spark)
        .read.schema(TABLES[name])
        .parquet(literal_glob(table_path(folder, name)))
    )


def read_parquet(
    spark: SparkSession, path: str, schema: str | None = None
) -> DataFrame:
    """Read a Parquet file or folder, raising ``FileNotFoundError`` if it is missing."""
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"{path} does not exist.")
    reader = configure_session(spark).read
    return (reader.schema(schema) if schema else reader).parquet(literal_glob(path))


def collect_within_limit(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect a small DataFrame to the driver, or return None if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def literal_rows(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame with its rows embedded in the query plan, so reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct_type.names, row)) for row in rows],
        to_arrow_schema(struct_type),
    )
    return spark.createDataFrame(table, struct_type)
