"""Input and result tables by catalog name.

Inputs can live in any database of the session's catalog, under their own names or mapped
ones.  Result tables are replaced whole; their files lie where the caller says, so a table
can be replaced in a later session that starts with an empty catalog.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from hhreach.sources.sinks import output_root
from hhreach.sources.tables import INPUT_TABLES, Inputs, table_path


def named_inputs(spark: SparkSession, database: str, names: Mapping[str, str] | None = None,
                 tables: tuple[str, ...] = INPUT_TABLES) -> Inputs:
    """Input ``tables`` of ``database``; ``names`` maps those that are called otherwise there."""
    names = names or {}
    return Inputs.of(spark, **{t: spark.table(f"`{database}`.`{names.get(t, t)}`") for t in tables})


def register_folder(spark: SparkSession, data_dir: str, tables: tuple[str, ...] = INPUT_TABLES) -> str:
    """Give the Parquet tables of a folder names in a database of its own; return the database."""
    database = f"hhreach_{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name in tables:
        table = f"`{database}`.`{name}`"
        if spark.catalog.tableExists(table):
            spark.catalog.refreshTable(table)
        else:
            spark.catalog.createTable(f"{database}.{name}", path=table_path(data_dir, name), source="parquet")
    return database


def replace_named_table(df: DataFrame, database: str, name: str, output_dir: str | None = None) -> DataFrame:
    """Write ``df`` as the whole content of ``database.name`` and return the table."""
    spark = df.sparkSession
    path = f"{(output_dir or output_root(spark)).rstrip('/')}/{database}/{name}"
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(f"`{database}`.`{name}`")
    return spark.table(f"`{database}`.`{name}`").select(*df.columns)


def _discard(spark: SparkSession, table: str) -> None:
    """Empty a table that a replacement left over, then forget its name."""
    spark.createDataFrame([], spark.table(table).schema).write.insertInto(table, overwrite=True)
    spark.sql(f"DROP TABLE {table}")


def finish_swap(spark: SparkSession, database: str, name: str) -> None:
    """Complete a ``swap_named_table`` that was stopped; does nothing after a whole one."""
    current, new, old = (f"`{database}`.`{name}{suffix}`" for suffix in ("", "_new", "_old"))
    if spark.catalog.tableExists(old):
        if spark.catalog.tableExists(new):
            spark.sql(f"ALTER TABLE {new} RENAME TO {current}")
        _discard(spark, old)
    elif spark.catalog.tableExists(new):
        _discard(spark, new)


def swap_named_table(df: DataFrame, database: str, name: str, output_dir: str | None = None) -> DataFrame:
    """Replace ``database.name`` by ``df``, which may read that table, and return the table.

    The rows are written once, as a table of their own that then takes the name; the old rows
    are removed after that.  Wherever a run stops, ``finish_swap`` leads to one whole table.
    """
    spark = df.sparkSession
    finish_swap(spark, database, name)
    current, new, old = (f"`{database}`.`{name}{suffix}`" for suffix in ("", "_new", "_old"))
    root = f"{(output_dir or output_root(spark)).rstrip('/')}/{database}/{name}"
    # Two folders take turns, so files of a stopped write are replaced by the next one.
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {current}").where("col_name = 'Location'").first()["data_type"]
    path = f"{root}/b" if location.endswith(f"/{database}/{name}/a") else f"{root}/a"
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(new)
    spark.sql(f"ALTER TABLE {current} RENAME TO {old}")
    finish_swap(spark, database, name)
    return spark.table(current)
