"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

The leading bits of a text's hash key select a directory slot, and the slot points to a bucket:
a Parquet folder with one entry per distinct text. An overfull bucket is split on its next bit, and
the directory doubles if that exceeds the global depth. Each task handles a key range. It chains
texts that share a key and compares their bytes, so a hash collision never merges different texts.

Files are immutable. Each batch writes the affected buckets as a new generation and then publishes
a new directory, so a lost executor or an aborted job leaves the index unchanged.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, length, sha2, shiftright, unhex
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_64_intdigest

from lakeworks.llm.corpus import select_unique_documents, text_hash, text_or_empty
from lakeworks.llm.texts import chunk_slices, map_text_batches
from lakeworks.operators.joins import LookupTable
from lakeworks.session import get_shuffle_partitions
from lakeworks.sources.folders import Folder
from lakeworks.workspace import as_table, make_temp_path, make_unique_name

_KEY_BITS = 63
# Caps the directory at about a million slots. Beyond that, buckets grow and tasks stream them.
_MAX_DEPTH = 20
_ENTRY_OVERHEAD = 64
_CHUNK_BYTES = 1 << 22
_NO_FILES = "-"
_ENTRY_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "content": pa.binary(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
    }
)
_STORED_ENTRY_SCHEMA = pa.schema(
    [*_ENTRY_SCHEMA, ("digest", pa.binary()), ("n_bytes", pa.int64())]
)


@dataclass(frozen=True)
class Directory:
    """Maps each slot to its bucket's local depth and the generation that holds its files."""

    depths: np.ndarray
    generations: np.ndarray

    @property
    def depth(self) -> int:
        """The global depth: the number of key bits that select a slot."""
        return len(self.depths).bit_length() - 1

    @property
    def buckets(self) -> np.ndarray:
        """The bucket id of each slot: a 1 bit followed by the bucket's key prefix."""
        return (len(self.depths) + np.arange(len(self.depths))) >> (
            self.depth - self.depths
        )

    def bucket_loads(self, loads: np.ndarray) -> np.ndarray:
        """Return each slot's bucket load, given ``loads`` per equal key range (a slot or finer)."""
        buckets = self.buckets
        return np.bincount(buckets, loads.reshape(len(buckets), -1).sum(axis=1))[
            buckets
        ]

    def split(self, loads: np.ndarray, capacity: int) -> "Directory":
        """Split buckets until they fit ``capacity`` or reach the granularity of ``loads``."""
        overfull = (self.bucket_loads(loads) > capacity) & (
            1 << self.depths < len(loads)
        )
        if not overfull.any():
            return self
        depths = self.depths + overfull
        generations = self.generations
        if depths.max() > self.depth:
            depths = depths.repeat(2)
            generations = generations.repeat(2)
        return Directory(depths, generations).split(loads, capacity)

    def locations(self, slots: np.ndarray | slice = slice(None)) -> dict[int, str]:
        """Return a mapping from bucket id to generation for the given slots."""
        return dict(zip(self.buckets[slots].tolist(), self.generations[slots]))

    def to_lines(self) -> list[str]:
        """Serialize the directory as one line per bucket, in key order."""
        return [
            f"{bucket.bit_length() - 1} {name}"
            for bucket, name in self.locations().items()
        ]

    @classmethod
    def from_lines(cls, lines: list[str]) -> "Directory":
        """Deserialize a directory from the output of ``to_lines``."""
        depths, generations = zip(*map(str.split, lines))
        depths = np.array(depths, np.int64)
        slot_counts = 1 << (depths.max() - depths)
        return cls(
            depths.repeat(slot_counts),
            np.array(generations, object).repeat(slot_counts),
        )


class TextIndex:
    """An index of all distinct texts ingested so far, with each one's count and largest ``doc_id``.

    Texts are equal if they are identical after lower-casing A-Z; null counts as empty. A bucket is
    split when it exceeds ``bucket_bytes`` of text. Keys use ``hash_bits`` of the hash, which must
    stay the same for the lifetime of an index. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        bucket_bytes: int = 8 << 20,
        hash_bits: int = _KEY_BITS,
    ) -> None:
        self._spark, self._path = spark, path
        self._bucket_bytes = bucket_bytes
        self._hash_bits = hash_bits
        self._versions = Folder(spark, f"{path}/directory")

    def directory(self) -> Directory:
        """Return the latest fully published directory."""
        versions = map(self._versions.read_note, reversed(self._versions.names()))
        return Directory.from_lines(next(filter(None, versions), [f"0 {_NO_FILES}"]))

    def entries(self) -> DataFrame:
        """Return ``key``, ``content``, ``keep_id``, ``group_size``, ``digest`` and ``n_bytes``."""
        return self._read(self.directory().locations())

    def add(self, docs: DataFrame) -> DataFrame:
        """Upsert a batch of documents and return the updated duplicate group of each row.

        The columns are ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and
        ``text_hash``. Every row is counted, including duplicate rows, and rows with the same text
        and id get the same result. A null id is kept only if its text has no non-null id.
        """
        doc_keys = as_table(_compute_hash_keys(docs, self._hash_bits), "text_keys")
        old_directory = self.directory()
        affected_slots = _bytes_per_key_range(doc_keys, old_directory.depth) > 0
        existing = self._read(old_directory.locations(affected_slots))

        sizes = (
            doc_keys.select("key", "n_bytes")
            .union(existing.select("key", "n_bytes"))
            .distinct()
        )
        loads = _bytes_per_key_range(sizes, self._finest_depth(old_directory, sizes))
        directory = old_directory.split(loads, self._bucket_bytes)
        rewritten_slots = (old_directory.bucket_loads(affected_slots) > 0).repeat(
            1 << (directory.depth - old_directory.depth)
        )
        generation = make_unique_name("generation")
        generations = directory.generations.copy()
        generations[rewritten_slots] = _NO_FILES
        generations[directory.bucket_loads(loads) > 0] = generation
        directory = Directory(directory.depths, generations)

        incoming = _pre_aggregate(docs, self._hash_bits)
        self._write(
            incoming.union(existing.select(_ENTRY_SCHEMA.names)), directory, generation
        )
        self._versions.write_note(
            f"{len(self._versions.names()):010d}", directory.to_lines()
        )

        groups = self._read(directory.locations(rewritten_slots))
        groups = LookupTable(
            groups.select("key", "digest", "keep_id", "group_size"), ["key", "digest"]
        )
        return groups.join(doc_keys).selectExpr(
            "doc_id",
            "keep_id",
            "group_size",
            "doc_id <=> keep_id AS kept",
            "lower(hex(digest)) AS text_sha256",
            "text_hash",
        )

    def _finest_depth(self, directory: Directory, sizes: DataFrame) -> int:
        """Return a depth at which buckets are on average less than a quarter full.

        Splitting further would only isolate single texts large enough to fill a bucket.
        """
        slot = shiftright("key", _KEY_BITS - directory.depth)
        loads = sizes.groupBy(slot).agg(
            F.sum(col("n_bytes") + _ENTRY_OVERHEAD).alias("load")
        )
        max_load = loads.agg(F.max("load")).first()[0] or 0
        return min(
            directory.depth + (4 * max_load // self._bucket_bytes).bit_length(),
            _MAX_DEPTH,
        )

    def _read(self, locations: dict[int, str]) -> DataFrame:
        schema = from_arrow_schema(_STORED_ENTRY_SCHEMA)
        paths = [
            f"{self._path}/{generation}/bucket={bucket}"
            for bucket, generation in locations.items()
            if generation != _NO_FILES
        ]
        return self._spark.read.schema(schema).parquet(*paths)

    def _write(self, entries: DataFrame, directory: Directory, generation: str) -> None:
        """Repartition entries by key range, merge duplicates and write the buckets."""
        buckets = directory.buckets
        bucket_indices = np.cumsum(np.diff(buckets, prepend=buckets[0]) != 0)
        num_partitions = min(
            get_shuffle_partitions(self._spark), int(bucket_indices[-1]) + 1
        )
        slot_lookup = {
            "slot": np.arange(len(buckets)),
            "bucket": buckets,
            "owner": (
                bucket_indices * num_partitions // (bucket_indices[-1] + 1)
            ).astype(np.int32),
        }
        slot_lookup = broadcast(self._spark.createDataFrame(pa.table(slot_lookup)))
        join_condition = shiftright("key", _KEY_BITS - directory.depth) == col("slot")

        partitioned = (
            entries.join(slot_lookup, join_condition)
            .repartitionById(num_partitions, "owner")
            .select(_ENTRY_SCHEMA.names)
        )
        merged = partitioned.sortWithinPartitions("key").mapInArrow(
            _merge_hash_chains, partitioned.schema
        )
        merged = merged.join(slot_lookup, join_condition).select(
            *_ENTRY_SCHEMA.names,
            unhex(sha2("content", 256)).alias("digest"),
            length("content").cast("bigint").alias("n_bytes"),
            "bucket",
        )
        merged.write.parquet(
            f"{self._path}/{generation}", partitionBy="bucket", compression="zstd"
        )


def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Return the result of ``TextIndex.add`` for a new temporary index on shared storage."""
    spark = docs.sparkSession
    return TextIndex(spark, make_temp_path(spark, "text_index")).add(docs)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping all columns of exactly one row with the largest ``doc_id``."""
    kept_groups = (
        exact_duplicate_groups(docs).where("kept").groupBy("text_sha256", "doc_id")
    )
    return select_unique_documents(
        docs, kept_groups.agg(F.max("text_hash").alias("text_hash"))
    )


@dataclass(slots=True)
class _Entry:
    key: int
    content: bytes
    keep_id: int | None = None
    group_size: int = 0

    def count(self, doc_id: int | None, num_rows: int) -> None:
        if self.keep_id is None or (doc_id is not None and doc_id > self.keep_id):
            self.keep_id = doc_id
        self.group_size += num_rows


def _to_record_batch(entries: Iterable[_Entry]) -> pa.RecordBatch:
    entries = list(entries)
    columns = {
        name: [getattr(entry, name) for entry in entries]
        for name in _ENTRY_SCHEMA.names
    }
    return pa.record_batch(columns, schema=_ENTRY_SCHEMA)


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    return pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()


def _key(content: bytes, hash_bits: int) -> int:
    return xxh3_64_intdigest(content) >> (64 - hash_bits) << (_KEY_BITS - hash_bits)


def _compute_hash_keys(docs: DataFrame, hash_bits: int) -> DataFrame:
    """Return each row's ``key`` and size, and the ``digest`` that resolves key collisions."""

    def hash_texts(texts: pa.Array) -> pa.Array:
        rows = [
            (_key(c, hash_bits), sha256(c).digest(), len(c))
            for c in _normalize_texts(texts)
        ]
        return pa.StructArray.from_arrays(
            list(zip(*rows)), ["key", "digest", "n_bytes"]
        )

    hash_struct = map_text_batches(
        hash_texts, "key bigint, digest binary, n_bytes bigint"
    ).alias("facts")
    return docs.select("doc_id", text_hash(), hash_struct).select(
        "doc_id", "text_hash", "facts.*"
    )


def _bytes_per_key_range(sizes: DataFrame, depth: int) -> np.ndarray:
    """Return the total bytes in each of the ``2 ** depth`` equal key ranges."""
    by_range = sizes.groupBy(shiftright("key", _KEY_BITS - depth))
    range_ids, totals = (
        by_range.agg(F.sum(col("n_bytes") + _ENTRY_OVERHEAD)).toArrow().columns
    )
    return np.bincount(range_ids.to_numpy(), totals.to_numpy(), 1 << depth)


def _pre_aggregate(docs: DataFrame, hash_bits: int) -> DataFrame:
    """Combine rows into entries map-side, so a frequent text is shuffled once per task.

    An entry stays buffered as long as its text appears in each consecutive input chunk.
    """

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered: dict[bytes, _Entry] = {}
        for batch in batches:
            for chunk in chunk_slices(batch["text"], _CHUNK_BYTES):
                stale, buffered = buffered, {}
                doc_ids = batch["doc_id"][chunk].to_pylist()
                for doc_id, content in zip(
                    doc_ids, _normalize_texts(batch["text"][chunk])
                ):
                    if content not in buffered:
                        entry = stale.pop(content, None)
                        buffered[content] = entry or _Entry(
                            _key(content, hash_bits), content
                        )
                    buffered[content].count(doc_id, 1)
                yield _to_record_batch(stale.values())
        yield _to_record_batch(buffered.values())

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return texts.mapInArrow(combine, from_arrow_schema(_ENTRY_SCHEMA))


def _merge_hash_chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge entries sorted by key, carrying only the current key's chain between batches."""
    chain: list[_Entry] = []
    for batch in batches:
        completed = []
        for key, content, keep_id, group_size in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            if chain and chain[0].key != key:
                completed += chain
                chain = []
            entry = next(
                (candidate for candidate in chain if candidate.content == content), None
            )
            if entry is None:
                chain.append(entry := _Entry(key, content))
            entry.count(keep_id, group_size)
        yield _to_record_batch(completed)
    yield _to_record_batch(chain)
