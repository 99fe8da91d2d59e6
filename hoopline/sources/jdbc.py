"""Exporting published tables to an external relational database over JDBC.

Spark writes each table in parallel, one connection per task, with
batched inserts; the target columns get the declared widths of the
warehouse instead of the driver's default text type.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from hoopline.schemas import DEFAULT_WIDTH, FINAL_WIDTHS


def declared_column_types(df: DataFrame, widths: Mapping[str, int], default_width: int = DEFAULT_WIDTH) -> str:
    """``createTableColumnTypes`` for the text columns of a table: ``VARCHAR(n)`` by declared width."""
    return ", ".join(f"{f.name} VARCHAR({widths.get(f.name, default_width)})"
                     for f in df.schema.fields if isinstance(f.dataType, T.StringType))


def jdbc_sink(df: DataFrame, url: str, table: str, properties: Mapping[str, str],
              widths: Mapping[str, int] | None = None, batch_size: int = 10_000,
              mode: str = "overwrite") -> None:
    """Writes one table to a relational database in batches, with declared column types."""
    writer = df.write.mode(mode).option("batchsize", batch_size)
    types = declared_column_types(df, widths or {})
    if types:
        writer = writer.option("createTableColumnTypes", types)
    writer.jdbc(url, table, properties=dict(properties))


def export_tables(tables: Mapping[str, DataFrame], url: str, properties: Mapping[str, str],
                  batch_size: int = 10_000) -> None:
    """Writes every published table to the database under its own name."""
    for name, df in tables.items():
        jdbc_sink(df, url, name, properties, FINAL_WIDTHS.get(name, {}), batch_size)
