"""Managed tables in the session's catalog."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakeworks.workspace import make_temp_path, make_unique_name


@dataclass(frozen=True)
class CatalogDatabase:
    """A database of managed Parquet tables that users query by name."""

    spark: SparkSession
    name: str

    @classmethod
    def open(
        cls, spark: SparkSession, name: str, location: str | None = None
    ) -> "CatalogDatabase":
        """Return the database, creating it at ``location`` or in the warehouse if needed."""
        statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER({name})"
        if location is None:
            spark.sql(statement, name=name)
        else:
            spark.sql(statement + " LOCATION {location}", name=name, location=location)
        return cls(spark, name)

    @classmethod
    def scratch(cls, spark: SparkSession, prefix: str) -> "CatalogDatabase":
        """Create a uniquely named database in the shared temporary directory."""
        return cls.open(spark, make_unique_name(prefix), make_temp_path(spark, prefix))

    def replace(self, table: str, df: DataFrame) -> None:
        """Create or overwrite a table with the schema and data of ``df``."""
        df.write.format("parquet").mode("overwrite").saveAsTable(f"{self.name}.{table}")

    def read(self, table: str, partition_column: str | None = None) -> DataFrame:
        """Read a table by name. Files are read in parallel, so ``partition_column`` is ignored."""
        return self.spark.table(f"{self.name}.{table}")
