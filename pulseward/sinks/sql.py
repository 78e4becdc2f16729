"""Append-only SQL tables of readings, in the Spark catalog or in a JDBC database."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.storage.folders import qualify_path

MAX_BED_LENGTH = 10
_SQL_TYPES = {
    "bed_number": f"VARCHAR({MAX_BED_LENGTH})",
    "ts": "TIMESTAMP",
    "heart_rate": "INTEGER",
}


@dataclass(frozen=True)
class TableLayout:
    """A table's default name and an ordered mapping from its columns to their source columns in the readings."""

    table: str
    columns: Mapping[str, str]

    def declaration(self) -> str:
        """Return the column definitions for `CREATE TABLE`."""
        return ", ".join(
            f"`{name}` {_SQL_TYPES[source]}" for name, source in self.columns.items()
        )

    def from_readings(self, readings: DataFrame) -> DataFrame:
        """Select and rename reading columns to match the table schema."""
        return readings.select(*self.columns.values()).toDF(*self.columns)

    def to_readings(self, table_df: DataFrame) -> DataFrame:
        """Rename table columns back to the reading column names."""
        return (
            table_df.select(*self.columns)
            .toDF(*self.columns.values())
            .select(*_SQL_TYPES)
        )


SENSOR_DATA_LAYOUT = TableLayout(
    "sensor_data",
    {"time": "ts", "bed_number": "bed_number", "heart_rate": "heart_rate"},
)
HEART_RATE_DATA_LAYOUT = TableLayout(
    "heart_rate_data",
    {"bed_number": "bed_number", "timestamp": "ts", "heart_rate": "heart_rate"},
)


def fits_bed_column() -> Column:
    """Return a predicate that is true when `bed_number` is null or within the column's length limit."""
    return F.coalesce(F.length("bed_number"), F.lit(0)) <= MAX_BED_LENGTH


@dataclass(frozen=True)
class CatalogTable:
    """A Parquet table in the session catalog. Requires no database server."""

    spark: SparkSession
    name: str
    layout: TableLayout

    def append(self, readings: DataFrame) -> None:
        """Insert the readings as is, creating the table if it does not exist."""
        create_sql = f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.layout.declaration()}) USING parquet"
        self.spark.sql(create_sql, {"name": self.name})
        self.layout.from_readings(readings).write.insertInto(self.name)

    def read(self) -> DataFrame:
        """Return the stored readings."""
        return self.layout.to_readings(self.spark.table(self.name))


@dataclass(frozen=True)
class JdbcTable:
    """A JDBC table that must be reachable from all executors. `options` holds the credentials.

    Each task inserts its rows in one transaction. A task lost just after committing inserts duplicates on retry.
    """

    spark: SparkSession
    name: str
    layout: TableLayout
    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16

    def append(self, readings: DataFrame) -> None:
        """Insert the readings in batches, creating the table if it does not exist."""
        properties = {
            "createTableColumnTypes": self.layout.declaration(),
            "batchsize": "10000",
            "numPartitions": str(self.max_connections),
            **self.options,
        }
        self.layout.from_readings(readings).write.jdbc(
            self.url, self.name, "append", properties
        )

    def read(self) -> DataFrame:
        """Read the stored readings over parallel connections, range-partitioned by `heart_rate`."""
        table_df = self.spark.read.jdbc(
            self.url,
            self.name,
            column="heart_rate",
            lowerBound=50,
            upperBound=146,
            numPartitions=self.max_connections,
            properties={"fetchsize": "10000", **self.options},
        )
        return self.layout.to_readings(table_df)


def open_tables(
    spark: SparkSession,
    database: str,
    layouts: Mapping[str, TableLayout],
    location: str,
) -> dict[str, CatalogTable | JdbcTable]:
    """Return the named tables of `database`: a JDBC URL, or a catalog database created at `location` if missing."""
    if database.startswith("jdbc:"):
        return {
            name: JdbcTable(spark, name, layout, database)
            for name, layout in layouts.items()
        }
    create_sql = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location"
    spark.sql(
        create_sql,
        {"name": database, "location": unquote(qualify_path(spark, location))},
    )
    return {
        name: CatalogTable(spark, f"{database}.{name}", layout)
        for name, layout in layouts.items()
    }
