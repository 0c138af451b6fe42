"""Input table access.

Each input is one Parquet dataset (a file or a folder of files) named after
the table under a data folder.  Reads are lazy: only the columns and rows a
job uses leave the scan, because Catalyst prunes columns and pushes filters
into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES: tuple[str, ...] = (
    "persons",
    "subcampaigns",
    "campaigns",
    "attributed_transactions",
    "campaign_dim",
    "opportunities",
    "impressions_display",
    "impressions_dsp",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one input table from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


class Inputs:
    """Lazily opened input tables of one data folder, by table name.

    Tables can also be supplied directly (``Inputs.of``), which is how tests
    and incremental jobs hand in DataFrames that were built elsewhere.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None = None,
                 frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = dict(frames or {})

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Inputs":
        return cls(spark, None, frames)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.data_dir is None:
                raise KeyError(f"input table {name!r} was not supplied")
            self._frames[name] = read_table(self.spark, self.data_dir, name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "data_dir"):
            raise AttributeError(name)
        return self[name]

    def replace(self, **frames: DataFrame) -> "Inputs":
        merged = dict(self._frames)
        merged.update(frames)
        return Inputs(self.spark, self.data_dir, merged)

    def names(self, wanted: Iterable[str]) -> dict[str, DataFrame]:
        return {n: self[n] for n in wanted}
