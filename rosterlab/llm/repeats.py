"""Find duplicate fingerprints in a large corpus where most fingerprints are unique."""

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from rosterlab.llm.arrays import list_array, mix_hash, occurrences, run_starts
from rosterlab.session import get_shuffle_partitions

Batches = Iterator[pa.RecordBatch]

_RECORDS_PER_BATCH = 400_000
# Splitting a batch into more packed rows than this would leave too few records in each.
_MAX_PACKED_ROWS = 8192
# Map-side record state: locally unique, the representative of a duplicate key, or an extra copy.
_ALONE, _WITNESS, _FURTHER = range(3)


def find_duplicate_records(
    df: DataFrame,
    make_records: Callable[[pa.RecordBatch], Batches],
    schema: str,
    expected_records: int,
) -> DataFrame:
    """Return the records generated from `df` whose 64-bit `key` column is not unique.

    Records are shuffled to their buckets as packed rows of arrays (`parcels`), which is far cheaper
    than one row per record. `expected_records` only sizes the buckets. If there are too many
    buckets to fill the packed rows, records are first shuffled by bucket range and then repacked.

    To avoid skew, a map task that sees a key several times sends one representative to the key's
    bucket and salts the rest to spread them evenly.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    n_buckets = max(4 * n_partitions, expected_records // _RECORDS_PER_BATCH)
    range_size = math.ceil(n_buckets / _MAX_PACKED_ROWS)
    record_schema = f"{schema}, state TINYINT"

    def bucket_and_pack(batches: Batches) -> Batches:
        for records in _rebatch(
            chunk for batch in batches for chunk in make_records(batch)
        ):
            records, buckets = _assign_buckets(records, n_buckets)
            if range_size > 1:
                records = records.append_column("bucket", pa.array(buckets))
            yield _pack_records(records, buckets // range_size)

    # Sort deterministically so that a retried task sends every record to the same bucket.
    sorted_df = df.sortWithinPartitions(*df.columns)
    if range_size == 1:
        packed_df = sorted_df.mapInArrow(bucket_and_pack, _packed_schema(record_schema))
    else:
        salt = pmod(
            xxhash64("key"), lit(math.ceil(4 * n_partitions / _MAX_PACKED_ROWS))
        )
        packed_df = (
            sorted_df.mapInArrow(
                bucket_and_pack, _packed_schema(f"{record_schema}, bucket BIGINT")
            )
            .repartition("address", salt)
            .sortWithinPartitions("address")
            .mapInArrow(_repack_by_bucket, _packed_schema(record_schema))
        )
    return packed_df.groupBy("address").applyInArrow(_keep_duplicates, schema)


def _assign_buckets(
    records: pa.RecordBatch, n_buckets: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the records with a `state` column added, and each record's bucket."""
    keys = records["key"].to_numpy()
    is_duplicate, is_representative = occurrences(keys)
    state = np.select(
        [~is_duplicate, is_representative], [_ALONE, _WITNESS], _FURTHER
    ).astype(np.int8)
    salted_keys = keys + np.where(is_representative, 0, np.arange(len(keys)))
    buckets = mix_hash(salted_keys.view(np.uint64)) % np.uint64(n_buckets)
    return records.append_column("state", pa.array(state)), buckets.view(np.int64)


def _repack_by_bucket(parcels: Batches) -> Batches:
    for records in _rebatch(map(_unpack_records, parcels)):
        yield _pack_records(
            records.drop_columns("bucket"), records["bucket"].to_numpy()
        )


def _keep_duplicates(parcels: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered = []
    for records in map(_unpack_records, parcels):
        is_extra_copy = records["state"].to_numpy() == _FURTHER
        buffered.append(records.filter(~is_extra_copy))
        yield records.filter(is_extra_copy).drop_columns("state")
    records = pa.concat_batches(buffered)
    is_duplicate, _ = occurrences(records["key"].to_numpy())
    is_representative = records["state"].to_numpy() == _WITNESS
    yield records.filter(is_duplicate | is_representative).drop_columns("state")


def _rebatch(batches: Iterable[pa.RecordBatch]) -> Batches:
    """Coalesce the input into batches of about `_RECORDS_PER_BATCH` records."""
    buffered, n_buffered = [], 0
    for records in batches:
        buffered.append(records)
        n_buffered += len(records)
        if n_buffered >= _RECORDS_PER_BATCH:
            yield pa.concat_batches(buffered)
            buffered, n_buffered = [], 0
    if n_buffered:
        yield pa.concat_batches(buffered)


def _packed_schema(record_schema: str) -> str:
    fields = StructType.fromDDL(record_schema)
    array_fields = (
        f"{field.name} ARRAY<{field.dataType.simpleString()}>" for field in fields
    )
    return ", ".join(["address BIGINT", *array_fields])


def _pack_records(records: pa.RecordBatch, shuffle_keys: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(shuffle_keys, kind="stable")
    starts = np.flatnonzero(run_starts(shuffle_keys[order]))
    bounds = np.append(starts, len(records))
    lists = [list_array(column, bounds) for column in records.take(order).columns]
    return pa.record_batch(
        [shuffle_keys[order[starts]], *lists], ["address", *records.schema.names]
    )


def _unpack_records(parcels: pa.RecordBatch) -> pa.RecordBatch:
    lists = parcels.drop_columns("address")
    return pa.record_batch(
        [column.flatten() for column in lists.columns], lists.schema.names
    )
