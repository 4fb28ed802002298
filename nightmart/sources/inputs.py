"""Input table reader for all clients, and the two containers used to pass tables between jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from nightmart.operators.combine import stack
from nightmart.sources.schemas import ADS, BOOKINGS, INPUT_SCHEMAS, SETTINGS_TABLES, WEB


@dataclass(frozen=True)
class ClientSettings:
    """Client configuration: deployments, source tables and quality check settings."""

    deployments: DataFrame
    source_tables: DataFrame
    check_settings: DataFrame


@dataclass(frozen=True)
class DailyTables:
    """The raw layer: one DataFrame per source category, with the rows of all its tables."""

    web: DataFrame
    ads: DataFrame
    bookings: DataFrame

    def by_category(self) -> dict[str, DataFrame]:
        return {WEB: self.web, ADS: self.ads, BOOKINGS: self.bookings}

    def each(self, func: Callable[[DataFrame], DataFrame]) -> "DailyTables":
        """Apply the same transformation to all three tables."""
        return DailyTables(*map(func, self.by_category().values()))

    def source_dates(self) -> DataFrame:
        """Return the client, table, category and date of every raw row across all categories."""
        return stack(
            df.select(
                "client_id",
                "table_name",
                lit(category).alias("source_category"),
                "source_date",
            )
            for category, df in self.by_category().items()
        )


@dataclass(frozen=True)
class InputTables:
    """Reads input tables from a directory with one `NAME.parquet` file or subdirectory per table."""

    spark: SparkSession
    folder: str
    draft: bool = False
    """Read the draft version of each settings table instead of the live one."""

    def __getitem__(self, table: str) -> DataFrame:
        if self.draft and table in SETTINGS_TABLES:
            table = f"draft_{table}"
        reader = self.spark.read.schema(INPUT_SCHEMAS[table])
        return reader.parquet(f"{self.folder}/{table}.parquet")

    def settings(self) -> ClientSettings:
        return ClientSettings(*(self[name] for name in SETTINGS_TABLES))

    def daily(self) -> DailyTables:
        return DailyTables(self[WEB], self[ADS], self[BOOKINGS])
