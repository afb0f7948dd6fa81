"""Transfer small, model-sized datasets between Spark and the driver, with size-checked collects."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from versewood.errors import SizeLimitError


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising ``SizeLimitError`` rather than truncating above ``limit``."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise SizeLimitError(f"There are more than {limit} {description}")
    return rows


def to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Convert tuples to an Arrow table with the given Spark schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame via Arrow, so it has size statistics and needs no Python worker."""
    return spark.createDataFrame(to_arrow_table(rows, schema))
