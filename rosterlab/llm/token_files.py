"""Store a tokenized corpus as ORC files that support parallel scans and lookups by document.

`tokens/` has one row per document, sorted by ascending doc_id within and across files. ORC stores
the token ids with integer run-length encoding, in stripes that tasks read independently. Stripe
statistics, row indexes and Bloom filters on doc_id enable data skipping for lookups.

Each row stores its token offset within its shard, and `shards/` stores each shard's offset in the
corpus. Every text is therefore tokenized once, and no task waits for another's token counts.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count

from rosterlab.llm.arrays import lengths_to_offsets
from rosterlab.llm.documents import KEY, key_columns
from rosterlab.llm.runtime import prepare_executors, distribute_file
from rosterlab.llm.tokenizing import get_library_encoder
from rosterlab.sources.scratch import Workspace

_TOKENS_SCHEMA = (
    "doc_id BIGINT, shard INT, start_in_shard BIGINT, n_tokens BIGINT, ids ARRAY<INT>"
)
_SHARDS_SCHEMA = "shard INT, n_documents BIGINT, n_tokens BIGINT, shard_start BIGINT"


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    stripe_bytes: int = 16 << 20,
    row_index_stride: int = 1000,
) -> None:
    """Write each document's token ids, followed by `end_id`, to a new folder at `path`.

    A null or empty text yields only `end_id`. All rows are written: rows that share a doc_id are
    adjacent and ordered by text hash, and a null doc_id sorts last. Empty input gives empty files.
    A very long text is still a single row, so its stripe can exceed `stripe_bytes`.
    """
    spark = docs.sparkSession
    tokenizer_file = distribute_file(docs.sparkSession, tokenizer_path)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.scalar(TaskContext.get().partitionId(), pa.int32())
        token_offset = 0
        for batch in batches:
            ids = get_library_encoder(tokenizer_file.local_path())(
                batch["text"], end_id
            )
            lengths = ids.value_lengths().cast(pa.int64())
            starts = token_offset + lengths_to_offsets(lengths.to_numpy())
            token_offset = starts[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].cast(pa.int64()),
                    "shard": pa.repeat(shard, len(batch)),
                    "start_in_shard": starts[:-1],
                    "n_tokens": lengths,
                    "ids": ids,
                }
            )

    orc_options = {
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": 256,
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
    }
    sorted_docs = (
        docs.select(*key_columns(), "doc_id", "text")
        .repartitionByRange(*KEY)
        .sortWithinPartitions(*KEY)
    )
    with Workspace(spark):
        sorted_docs.mapInArrow(tokenize, _TOKENS_SCHEMA).write.options(
            **orc_options
        ).orc(f"{path}/tokens")
    shards = (
        spark.read.schema(_TOKENS_SCHEMA)
        .orc(f"{path}/tokens")
        .groupBy("shard")
        .agg(count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens"))
        .selectExpr(
            "*", "sum(n_tokens) OVER (ORDER BY shard) - n_tokens AS shard_start"
        )
    )
    shards.write.orc(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (its global token offset), `n_tokens` and `ids`.

    Filters on doc_id are pushed down to ORC. Only one row per shard is broadcast. Reading an
    incomplete write fails because `shards/` is missing.
    """
    shards = prepare_executors(spark).read.schema(_SHARDS_SCHEMA).orc(f"{path}/shards")
    return (
        spark.read.schema(_TOKENS_SCHEMA)
        .orc(f"{path}/tokens")
        .join(broadcast(shards.select("shard", "shard_start")), "shard")
        .selectExpr(
            "doc_id", "shard_start + start_in_shard AS start", "n_tokens", "ids"
        )
    )
