"""Run corpus-wide phrase lookups without exploding each phrase into its own row.

Documents are hash-partitioned into *buckets* of a few megabytes, and phrases into *shards*. A
bucket sends each shard one row, a *message*, whose binary columns hold its distinct phrases as
short fingerprints, and the shard responds in the same format. Each phrase therefore costs only a
few bytes of shuffle, and even a hot phrase found in a third of all documents is sent to its shard
only once per bucket.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from kinsift.llm.arrays import to_binary_array, find_run_offsets, to_utf8_buffer
from kinsift.llm.memory import releasing
from kinsift.session import get_shuffle_partitions
from kinsift.sources.shipping import ship_library

# Worker memory is about 30x a bucket's text size. Larger buckets batch more values per message.
BUCKET_BYTES_SETTING = "spark.kinsift.llm.bucketBytes"
BUCKET_BYTES = 6 << 20

_BYTES_PER_ROW = 64
_HALF_HASH_BITS = np.uint64(32)


@dataclass(frozen=True)
class DocumentBuckets:
    """Bucketed rows with ``doc_id`` and ``text``. All steps of a query reuse one shuffle."""

    rows: DataFrame
    n_shards: int

    @classmethod
    def of(cls, docs: DataFrame) -> DocumentBuckets:
        spark = docs.sparkSession
        ship_library(spark)
        row_bytes = coalesce(octet_length("text"), lit(0)).cast("long") + _BYTES_PER_ROW
        n_bytes = docs.agg(F.sum(row_bytes)).first()[0] or 0
        min_buckets = math.ceil(
            n_bytes / int(spark.conf.get(BUCKET_BYTES_SETTING, str(BUCKET_BYTES)))
        )
        n_buckets, n_shards = (
            max(n, get_shuffle_partitions(spark))
            for n in (min_buckets, min_buckets // 3)
        )
        doc_hash = xxhash64(coalesce("doc_id", xxhash64("text")))
        return cls(docs.withColumn("bucket", pmod(doc_hash, lit(n_buckets))), n_shards)

    def ask(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each bucket."""
        return self.rows.groupBy("bucket").applyInArrow(releasing(func), schema)

    def receive(
        self,
        responses: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str | StructType,
    ) -> DataFrame:
        """Cogroup each bucket, sorted by id and text, with its ``responses`` and apply ``func``."""

        def apply_sorted(docs: pa.Table, messages: pa.Table) -> pa.Table:
            return func(
                docs.sort_by([("doc_id", "ascending"), ("text", "ascending")]), messages
            )

        cogrouped = self.rows.groupBy("bucket").cogroup(responses.groupBy("bucket"))
        return cogrouped.applyInArrow(releasing(apply_sorted), schema)


def apply_per_shard(
    requests: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to the request messages of each shard."""
    return requests.groupBy("shard").applyInArrow(releasing(func), schema)


def hash_to_shard(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    return ((hashes >> _HALF_HASH_BITS) * np.uint64(n_shards)) >> _HALF_HASH_BITS


def make_shard_keys(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Return keys with each hash's shard in the high 32 bits and its fingerprint in the low 32."""
    return hash_to_shard(hashes, n_shards) << _HALF_HASH_BITS | hashes.astype(np.uint32)


def pack_messages(
    key_column: str, destinations: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Build one message per destination, packing its values from each column in input order."""
    is_sorted = np.all(destinations[1:] >= destinations[:-1])
    order = slice(None) if is_sorted else np.argsort(destinations, kind="stable")
    destinations = destinations[order]
    offsets = find_run_offsets(destinations)
    payloads = {
        name: to_binary_array(values[order], offsets)
        for name, values in columns.items()
    }
    return pa.table(
        {key_column: destinations[offsets[:-1]].astype(np.int64), **payloads}
    )


def pack_for_shards(
    docs: pa.Table, shards: np.ndarray, **columns: np.ndarray
) -> pa.Table:
    """Build one message per shard, tagged with the bucket of ``docs`` as the sender."""
    messages = pack_messages("shard", shards, **columns)
    return messages.add_column(
        0, "bucket", docs["bucket"].take(np.zeros(len(messages), np.int64))
    )


def unpack_values(messages: pa.Table, column: str, dtype: type) -> np.ndarray:
    """Return the values of ``column`` across all messages as a flat array."""
    return np.require(to_utf8_buffer(messages[column])[0].view(dtype), requirements="A")


def get_value_offsets(messages: pa.Table, column: str, dtype: type) -> np.ndarray:
    """Return the offsets of each message's values in the array returned by ``unpack_values``."""
    return to_utf8_buffer(messages[column])[1] // np.dtype(dtype).itemsize


def get_sender_buckets(messages: pa.Table, column: str, dtype: type) -> np.ndarray:
    """Return the source bucket of each value."""
    return np.repeat(
        messages["bucket"].to_numpy(),
        np.diff(get_value_offsets(messages, column, dtype)),
    )
