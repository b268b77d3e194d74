from collections import Counter

import numpy as np
import pyarrow as pa

from fadeline.llm import parcels
from fadeline.llm.parcels import Parcels
from tests.llm.support import simulate_large_input, collect_row_counts


def make_parcels(spark, keys, values):
    schema = pa.schema({"key": "int64", "value": "int64"})
    table = pa.table(
        parcels.pack([keys, values], schema, keys % 4), schema=parcels.SCHEMA
    )
    return Parcels(spark.createDataFrame(table), schema)


def test_packs_rows_into_batches_and_sums_exactly(spark):
    values = np.arange(200_000)
    packed_rows = make_parcels(spark, values % 7, values)
    assert packed_rows.frame.count() < 200
    with simulate_large_input(spark):
        assert sorted(packed_rows.totals().collect()) == [
            (k, values[k::7].sum()) for k in range(7)
        ]


def test_hot_key_lookup_uses_bounded_groups(spark, monkeypatch):
    keys = np.concatenate([np.full(200_000, 4), np.arange(8)])
    packed_rows = make_parcels(spark, keys, np.zeros_like(keys))
    lookup_table = make_parcels(spark, np.array([1, 4, 9]), np.array([10, 40, 90]))
    monkeypatch.setattr(parcels, "ROWS_PER_GROUP", 10_000)

    def build_output_columns(batch, matches):
        return [batch["key"], matches["value"], np.full(len(batch), len(batch))]

    result = packed_rows.look_up(
        lookup_table,
        "key",
        packed_rows.loads().toArrow(),
        build_output_columns,
        "k long, v long, n long",
    )
    expected = Counter((key, {1: 10, 4: 40}.get(key)) for key in keys.tolist())
    assert collect_row_counts(result, "k", "v") == expected
    assert result.agg({"n": "max"}).first()[0] < 40_000
