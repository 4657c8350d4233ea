"""CLI commands for the ATM jobs. ``options_file`` holds JDBC options such as the password."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeworks.plans.atm import extracts, relational, star, warehouse
from lakeworks.plans.atm.incremental import StarSchemaStore
from lakeworks.sources.catalog import CatalogDatabase
from lakeworks.sources.jdbc import JdbcDatabase
from lakeworks.sources.options import read_options
from lakeworks.sources.text_files import read_lines


def ingest(
    spark: SparkSession,
    url: str,
    table: str,
    target: str,
    split_by: str = "day",
    connections: int = 8,
    options_file: str | None = None,
) -> None:
    """Copy the transactions from a JDBC table to a folder of headerless CSV."""
    source = JdbcDatabase(spark, url, read_options(options_file), connections)
    extracts.ingest_transactions(source, table, target, split_by)


def infer_types(spark: SparkSession, extract: str) -> DataFrame:
    """Compare an extract's inferred column types with the declared schema."""
    return extracts.compare_inferred_types(spark, extract).orderBy("position")


def validate(
    spark: SparkSession, extract: str, table: str, quarantine: str
) -> DataFrame:
    """Split an extract into a typed table and a quarantine, and count rows by validation result."""
    validation_results = extracts.validate_extract(
        read_lines(spark, extract), table, quarantine
    )
    return validation_results.groupBy("verdict", "bad_column").count()


def export_star(
    spark: SparkSession,
    extract: str,
    output: str,
    ingested: bool = False,
    single_file: bool = False,
) -> None:
    """Build four dimension tables and a fact table from a CSV extract, and export them as CSV.

    Use --ingested for the output of ingest, whose fields may contain line breaks.
    """
    star_schema = star.build_star(extracts.read_extract(spark, extract, ingested))
    warehouse.export_star(star_schema, output, single_file)


def load_warehouse(
    spark: SparkSession, exported: str, target: str, options_file: str | None = None
) -> DataFrame:
    """Load an exported star schema into a catalog database or a JDBC URL, and verify it."""
    if target.startswith("jdbc:"):
        database = JdbcDatabase(spark, target, read_options(options_file))
    else:
        database = CatalogDatabase.open(spark, target)
    return warehouse.load_warehouse(exported, database)


def load_relational(
    spark: SparkSession, exported: str, url: str, options_file: str | None = None
) -> None:
    """Atomically load an exported star schema into JDBC tables with enforced key constraints."""
    relational.load_relational_star(
        exported, JdbcDatabase(spark, url, read_options(options_file))
    )


def add_extract(
    spark: SparkSession,
    extract: str,
    store: str,
    load_id: str | None = None,
    ingested: bool = False,
) -> None:
    """Append a CSV extract to a stored star schema, unless it has already been loaded."""
    StarSchemaStore(spark, store).load(
        extracts.read_extract(spark, extract, ingested), load_id
    )


def analyse(
    spark: SparkSession,
    exported: str,
    attributes: Sequence[str],
    condition: str = "true",
) -> DataFrame:
    """Count and sum the exported facts that match a SQL condition, grouped by attributes."""
    return star.analyse(
        warehouse.read_exported_star(spark, exported), attributes, condition
    )
