"""Console output for DataFrames."""

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat_ws, lit, make_valid_utf8, replace

_SEPARATOR = " | "


def print_rows(df: DataFrame, limit: int | None = None) -> None:
    """Print a header followed by all rows, or the first ``limit``, without truncating values.

    Unlike ``show``, this fetches one partition at a time, as pages of text compressed on the
    executors, so it can print a DataFrame of any size.
    """
    cells = [coalesce(df[name].cast("string"), lit("NULL")) for name in df.columns]
    line = replace(concat_ws(_SEPARATOR, *cells), lit("\n"), lit("\\n"))
    lines_df = df.select(make_valid_utf8(line).alias("line"))
    print(_SEPARATOR.join(df.columns))
    for (page,) in _compress_pages(
        lines_df if limit is None else lines_df.limit(limit)
    ).toLocalIterator():
        print(zlib.decompress(page).decode())


def _compress_pages(lines_df: DataFrame) -> DataFrame:
    """Concatenate each Arrow batch of lines into one compressed ``page``, preserving order."""

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            text = "\n".join(batch["line"].to_pylist())
            yield pa.record_batch({"page": [zlib.compress(text.encode())]})

    return lines_df.mapInArrow(compress, "page binary")
