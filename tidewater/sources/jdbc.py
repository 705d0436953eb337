"""Relational sinks over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def sink_jdbc(df: DataFrame, url: str, table: str, mode: str = "append",
              properties: dict | None = None, string_type: str | None = None) -> None:
    """Append (or write with ``mode``) rows to a relational table.

    Appends are not idempotent: running twice adds the rows twice.
    ``string_type`` sets the column type used for strings when the table is
    created (for example ``VARCHAR(255)`` where the default is a CLOB).
    """
    props = dict(properties or {})
    if string_type:
        cols = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
        if cols:
            props["createTableColumnTypes"] = ", ".join(f"{c} {string_type}" for c in cols)
    df.write.jdbc(url=url, table=table, mode=mode, properties=props)


def read_jdbc(spark, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """Read a relational table."""
    return spark.read.jdbc(url=url, table=table, properties=properties or {})
