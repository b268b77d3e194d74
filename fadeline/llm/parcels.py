"""Pack large numbers of tiny rows so that Spark groups and shuffles a few hundred at a time.

Shuffling a row costs about the same whether it holds one token or many. Rows are therefore sharded
by key, and rows from the same batch and shard are serialized into one Spark row, called a parcel.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from fadeline.llm.batches import to_arrow_schema, map_slices, offsets

COLUMNS = "shard long, start long, n_rows long, content binary"
SCHEMA = pa.schema(
    {"shard": "int64", "start": "int64", "n_rows": "int64", "content": "binary"}
)
SHARDS = 256
ROWS_PER_GROUP = 1 << 18

_PARCEL_BYTES = 32 << 10
_SLICE_BYTES = 6 << 20


def pack(columns: Sequence, schema: pa.Schema, shard_ids: np.ndarray) -> list[pa.Array]:
    """Serialize `columns` of `schema` into parcel `COLUMNS`, given a shard ID for each row."""
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    rows = pa.record_batch(list(columns), schema=schema).take(order)
    shard_offsets = offsets(np.bincount(shard_ids)).tolist()
    packed = []
    max_rows = 1 + _PARCEL_BYTES * len(rows) // max(1, rows.nbytes)
    for shard, (shard_start, shard_end) in enumerate(
        zip(shard_offsets, shard_offsets[1:])
    ):
        for start in range(shard_start, shard_end, max_rows):
            n_rows = min(max_rows, shard_end - start)
            packed.append(
                (
                    shard,
                    start,
                    n_rows,
                    rows.slice(start, n_rows).serialize().to_pybytes(),
                )
            )
    return pa.array(packed, pa.struct(SCHEMA)).flatten()


@dataclass(frozen=True)
class Parcels:
    """A DataFrame of parcels (`COLUMNS`) whose serialized rows conform to `schema`."""

    frame: DataFrame
    schema: pa.Schema

    def rows(self) -> DataFrame:
        """Unpack the parcels into individual rows."""
        return self._map(lambda batch: batch.columns)

    def loads(self) -> DataFrame:
        """Return the row count (`n_rows`) of each `shard`."""
        return self.frame.groupBy("shard").agg(F.sum("n_rows").alias("n_rows"))

    def totals(self) -> DataFrame:
        """Group by the first column and sum the rest, pre-aggregating shards in bounded slices."""
        key, *value_cols = self.schema.names

        def pre_aggregate(batch: pa.RecordBatch) -> list[pa.Array]:
            groups = pa.table(batch).group_by(key, use_threads=False)
            sums = groups.aggregate([(name, "sum") for name in value_cols])
            return [
                sums[name].combine_chunks()
                for name in (key, *(f"{col}_sum" for col in value_cols))
            ]

        partitioned = self.frame.repartition("shard").sortWithinPartitions("shard")
        partial_sums = Parcels(partitioned, self.schema)._map(pre_aggregate)
        return partial_sums.groupBy(key).agg(
            *(F.sum(name).alias(name) for name in value_cols)
        )

    def look_up(
        self,
        lookup: "Parcels",
        key: str,
        shard_sizes: pa.Table,
        project: Callable,
        output_ddl: str,
    ) -> DataFrame:
        """Left join on `key` to `lookup`, which must have the same sharding and unique keys.

        `project` takes a batch of rows and the aligned lookup rows (null where unmatched) and
        returns the columns of the schema `output_ddl`. `shard_sizes` gives the approximate `n_rows`
        of every non-empty `shard`. Large shards are salted into groups of about `ROWS_PER_GROUP`
        rows, regardless of key distribution.
        """
        left_schema = self.schema
        right_schema = lookup.schema
        output_schema = to_arrow_schema(output_ddl)

        def join_group(left: pa.Table, right: pa.Table) -> pa.Table:
            if not len(left):
                return output_schema.empty_table()
            rows = _unpack(left["content"], left_schema)
            lookup_rows = _unpack(right["content"], right_schema)
            matches = lookup_rows.take(
                pc.index_in(rows[key], value_set=lookup_rows[key])
            )
            return pa.table(list(project(rows, matches)), schema=output_schema)

        n_salts = ceil(F.col("n_rows") / ROWS_PER_GROUP).alias("parts")
        salt_counts = broadcast(
            self.frame.sparkSession.createDataFrame(shard_sizes).select(
                "shard", n_salts
            )
        )

        def salt_and_group(df: DataFrame, salt):
            salted = df.join(salt_counts, "shard").select(
                "shard", salt.alias("salt"), "content"
            )
            return salted.groupBy("shard", "salt")

        salted_rows = salt_and_group(
            self.frame, pmod(xxhash64("start", "content"), "parts")
        )
        replicated_lookup = salt_and_group(
            lookup.frame, explode(sequence(lit(0), F.col("parts") - 1))
        )
        return salted_rows.cogroup(replicated_lookup).applyInArrow(
            join_group, output_ddl
        )

    def _map(self, transform: Callable) -> DataFrame:
        schema = self.schema
        return map_slices(
            self.frame.select("content"),
            lambda batch: transform(_unpack(batch["content"], schema)),
            from_arrow_schema(schema).simpleString(),
            "content",
            _SLICE_BYTES,
        )


def _unpack(payloads: pa.Array | pa.ChunkedArray, schema: pa.Schema) -> pa.RecordBatch:
    batches = [
        pa.ipc.read_record_batch(payload, schema) for payload in payloads.to_pylist()
    ]
    return (
        pa.concat_batches(batches)
        if batches
        else pa.RecordBatch.from_pylist([], schema)
    )
