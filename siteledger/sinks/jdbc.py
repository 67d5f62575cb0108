"""Loading a consolidated table into a JDBC target over JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

# Rows per insert batch.
BATCH_ROWS = 1000


def column_types_clause(types: Mapping[str, str]) -> str:
    """The ``createTableColumnTypes`` option text for declared column types."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in types.items())


def write_jdbc(df: DataFrame, url: str, table: str, options: Mapping[str, str] | None = None,
               column_types: Mapping[str, str] | None = None, batch_rows: int = BATCH_ROWS,
               table_options: str | None = None) -> None:
    """Replace ``table`` with the rows of ``df``, inserting ``batch_rows`` per batch.

    ``column_types`` declares the created columns' SQL types; ``options``
    carries the driver, user and password. Each task inserts its partition
    over its own connection.
    """
    writer = (df.write.format("jdbc").mode("overwrite").option("url", url)
              .option("dbtable", table).option("batchsize", batch_rows))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types_clause(column_types))
    if table_options:
        writer = writer.option("createTableOptions", table_options)
    writer.options(**(options or {})).save()
