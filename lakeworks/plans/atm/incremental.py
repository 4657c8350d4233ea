"""Incremental, idempotent batch loads into a stored star schema."""

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, to_json, xxhash64

from lakeworks.operators.audit import AuditError
from lakeworks.plans.atm.star import (
    FACT,
    FOREIGN_KEYS,
    KEYS,
    SCHEMAS,
    Star,
    build_dimensions,
    build_fact,
    extend,
)
from lakeworks.plans.atm.warehouse import flag_orphans
from lakeworks.session import run_concurrently
from lakeworks.sources.folders import Folder
from lakeworks.sources.parquet import read_parquet, write_parquet


def compute_content_hash(df: DataFrame) -> str:
    """Return a content hash of a batch that is independent of row order and file layout."""
    row_hash = xxhash64(to_json(struct("*"))).cast("decimal(28,0)")
    row_count, checksum = df.agg(count("*"), F.sum(row_hash)).first()
    return f"rows{row_count}_sum{checksum or 0}"


class StarSchemaStore:
    """A star schema stored as five append-only Parquet tables, partitioned by load id.

    A load is committed only once it is verified and recorded. Until then ``read`` ignores its
    partitions, and a retry overwrites them. Loads must run one at a time.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        self._ledger = Folder(spark, f"{folder}/finished_loads")

    def loads(self) -> list[str]:
        """Return the ids of the committed loads."""
        return self._ledger.names()

    def read(self, load_ids: Sequence[str] | None = None) -> Star:
        """Return each table's rows for ``load_ids``, which defaults to all committed loads."""
        load_ids = self.loads() if load_ids is None else load_ids
        if not load_ids:
            return {}
        return {
            name: read_parquet(
                self._spark, f"{self._folder}/{name}", f"{schema}, load_id string"
            )
            .filter(col("load_id").isin(*load_ids))
            .drop("load_id")
            for name, schema in SCHEMAS.items()
        }

    def load(self, transactions: DataFrame, load_id: str | None = None) -> DataFrame:
        """Append a batch, unless it has already been loaded, and return its fact rows.

        Existing dimension members keep their surrogate keys, and keys for new members and facts
        continue from the current maximum. A batch is identified by ``load_id``, which defaults to
        its content hash.
        """
        load_id = load_id or compute_content_hash(transactions)
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", load_id):
            raise ValueError(
                f"A load id must be usable as a folder name, unlike {load_id!r}"
            )
        if load_id not in self.loads():
            self._write(transactions, load_id)
            self._verify(load_id)
            self._ledger.write_note(load_id, [])
        return self.read([load_id])[FACT]

    def _write(self, transactions: DataFrame, load_id: str) -> None:
        existing_tables = self.read()
        max_fact_id = (
            existing_tables[FACT].agg(F.max(KEYS[FACT])).first()[0]
            if existing_tables
            else None
        )
        new_members = build_dimensions(transactions, existing_tables)
        facts = build_fact(
            transactions, extend(existing_tables, new_members), (max_fact_id or 0) + 1
        )
        writes = [
            partial(write_parquet, df, f"{self._folder}/{name}/load_id={load_id}")
            for name, df in {**new_members, FACT: facts}.items()
        ]
        run_concurrently(self._spark, *writes)

    def _verify(self, load_id: str) -> None:
        full_star = self.read([*self.loads(), load_id])
        staged_star = self.read([load_id])

        def require_no_orphans(table: str) -> None:
            orphan_count = (
                flag_orphans({**full_star, table: staged_star[table]}, table)
                .filter("is_orphan")
                .count()
            )
            if orphan_count:
                raise AuditError(
                    f"Load {load_id} would leave {orphan_count} orphaned rows in {table}"
                )

        run_concurrently(
            self._spark, *(partial(require_no_orphans, table) for table in FOREIGN_KEYS)
        )
