"""Readers and writers for headerless CSV, JSON Lines and plain text files."""

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    from_csv,
    monotonically_increasing_id,
    split,
)
from pyspark.sql.types import StringType, StructField, StructType

from lakeworks.functions.parsing import parse_as
from lakeworks.operators.numbering import add_row_number
from lakeworks.session import use_utc
from lakeworks.workspace import make_unique_name

LINE_SCHEMA = "line_id bigint, line_text string"
# Exported fields may contain line breaks, so files are not splittable. Size each for one task.
ROWS_PER_FILE = 500_000

# Quotes are escaped by doubling, backslashes are literal and whitespace is not trimmed.
_CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_EXPORT_DIALECT = {**_CSV_DIALECT, "lineSep": "\n"}
_EXPORT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read raw input CSV, mapping fields to the schema by position.

    Blank lines are skipped. Empty, missing and unparseable fields become null; extra fields are
    ignored. Values are cast with ``parse_as``, since Spark would accept ``12d`` or ``NaN`` as
    numbers. Each line is one record, so large files are splittable and a line truncated inside
    quotes does not corrupt other records.
    """
    use_utc(spark)
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    string_schema = StructType(
        [StructField(name, StringType()) for name in target_schema.names]
    )
    raw_df = spark.read.schema(string_schema).options(**_CSV_DIALECT).csv(path)
    fields_to_cast = [
        field for field in target_schema if field.dataType != StringType()
    ]
    return raw_df.withColumns(
        {f.name: parse_as(raw_df[f.name], f.dataType) for f in fields_to_cast}
    )


def parse_csv(line: Column | str, schema: str) -> Column:
    """Parse a column of CSV lines into a struct, assuming all fields are valid."""
    return from_csv(line, schema, _CSV_DIALECT)


def read_csv_as_text(spark: SparkSession, path: str, num_columns: int) -> DataFrame:
    """Read raw input CSV as ``num_columns`` string columns named ``_c0``, ``_c1`` and so on.

    By default Spark infers the column count from the first line, which may be truncated.
    """
    return read_csv(
        spark, path, ", ".join(f"_c{index} string" for index in range(num_columns))
    )


def export_csv(
    df: DataFrame,
    path: str,
    single_file: bool = False,
    quote_all: bool = False,
    rows_per_file: int = ROWS_PER_FILE,
) -> int:
    """Overwrite a directory with headerless CSV that round-trips through ``read_exported_csv``.

    ``single_file`` is for small results whose consumer cannot read multiple part files.
    ``quote_all`` protects a leading string column, since readers strip an unquoted byte order mark
    at the start of a file. It also writes nulls as empty strings. Returns the number of rows
    written.
    """
    df = df.repartition(1) if single_file else df
    observation = Observation()
    writer = df.observe(observation, count("*").alias("rows")).write.options(
        **_EXPORT_DIALECT
    )
    writer = writer.option("maxRecordsPerFile", 0 if single_file else rows_per_file)
    writer.csv(
        path, "overwrite", quoteAll=quote_all, timestampFormat=_EXPORT_TIME_FORMAT
    )
    return observation.get["rows"]


def read_exported_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    keep_empty_strings: bool = True,
) -> DataFrame:
    """Read a directory written by ``export_csv``, including multiline fields.

    The export writes null as an empty field and an empty string as ``""``. If
    ``keep_empty_strings`` is false, both are read as null, as they are for raw input CSV.
    """
    use_utc(spark)
    # Spark only distinguishes the two if ``nullValue`` is a sentinel that no field contains.
    null_sentinel = make_unique_name("null") if keep_empty_strings else ""
    reader = spark.read.schema(schema).options(**_EXPORT_DIALECT)
    return reader.csv(path, multiLine=True, nullValue=null_sentinel)


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a directory of JSON Lines. For streaming sink output, only committed files are read."""
    use_utc(spark)
    return spark.read.schema(schema).json(path)


def write_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a directory with JSON Lines and return a DataFrame that reads it back."""
    df.write.mode("overwrite").json(path, ignoreNullFields=False)
    return read_json_lines(df.sparkSession, path, df.schema)


def read_lines(spark: SparkSession, path: str, has_line_ids: bool = False) -> DataFrame:
    """Read text files as ``line_id`` and ``line_text``, including blank lines.

    Lines are numbered from 1 across all files, in file name order. With ``has_line_ids``, the ID
    is instead parsed from a tab-delimited prefix on each line.
    """
    use_utc(spark)
    text_df = spark.read.text(path)
    if has_line_ids:
        parts = split("value", "\t", 2)
        return text_df.select(
            parts[0].cast("bigint").alias("line_id"), parts[1].alias("line_text")
        )
    with_position_df = text_df.select(
        col("value").alias("line_text"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("arrival"),
    )
    order_by = ["file_path", "file_block_start", "arrival"]
    return add_row_number(with_position_df, order_by, "line_id").select(
        "line_id", "line_text"
    )
