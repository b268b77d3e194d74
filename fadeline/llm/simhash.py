"""Near-duplicate detection with SimHash: group fingerprints within a small Hamming distance.

Fingerprints are deduplicated first, so exact duplicates add no comparisons. If the bits are split
into `radius + 1` bands, two fingerprints within the radius match on at least one band, which serves
as the bucket key. Oversized buckets are split again on their remaining bits without losing any
matches. Fingerprints in a bucket are compared using bit slicing, and each task emits only a
spanning forest of the resulting edges.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    row_number,
    struct,
)

from fadeline.llm import tables
from fadeline.llm.batches import as_bytes, sliced_udf
from fadeline.llm.bit_slices import BITS, unpack_bits, find_hamming_pairs
from fadeline.llm.components import EDGE_SCHEMA, connected_components, contract_edges

SEED = 42

_BUCKET_KEY = ["mask", "bits"]
_VOTE_BATCH_SIZE = np.iinfo(np.uint16).max


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """Compute the SimHash as a signed long: the bitwise majority of the word shingles' XXH64s.

    Words are split on ASCII whitespace and A-Z is lowercased. A text shorter than one shingle is
    treated as a single shingle. Null or blank text has fingerprint 0. Tied bits resolve to 0.
    """

    def fingerprint_batch(texts):
        return np.array(
            [_fingerprint(text, shingle) for text in as_bytes(texts)], np.int64
        )

    return sliced_udf(fingerprint_batch, "long")(text.cast("string"))


def near_duplicate_groups(
    docs: DataFrame,
    shingle: int = 3,
    radius: int = 2,
    *,
    bucket_size: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, `fingerprint` and `component_id` of every row.

    Fingerprints are connected if they differ in at most `radius` bits. `component_id` is the
    smallest id in the connected component, and is null only if all of its ids are null. All texts
    without words form one group. Duplicate rows are preserved. `bucket_size` limits the work per
    task and does not affect the result.
    """
    groups = _groups(docs, shingle, radius, bucket_size, id_col, text_col)
    return groups.select(col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle: int = 3,
    radius: int = 2,
    *,
    bucket_size: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep exactly one row per group from `near_duplicate_groups`, choosing the smallest id."""
    groups = _groups(docs, shingle, radius, bucket_size, id_col, text_col)
    tmp_col = tables.unique_column_name(docs, "kept")
    min_keys = (
        groups.groupBy("root")
        .agg(F.min(struct(*tables.DOCUMENT_KEY)).alias(tmp_col))
        .drop("root")
    )
    doc, version = tables.document_key(id_col, text_col)
    candidates = docs.join(
        min_keys,
        (doc == min_keys[tmp_col].doc) & (version == min_keys[tmp_col].version),
    )
    window = Window.partitionBy(tmp_col).orderBy(col(id_col).asc_nulls_last())
    return (
        candidates.withColumn(tmp_col, row_number().over(window))
        .filter(col(tmp_col) == 1)
        .drop(tmp_col)
    )


def _groups(docs, shingle, radius, bucket_size, id_col, text_col) -> DataFrame:
    if not 0 <= radius < BITS or bucket_size < 2**radius:
        raise ValueError(
            "radius must be within 0 to 63, and bucket_size at least 2 ** radius"
        )
    fingerprints = tables.store(
        docs.select(
            col(id_col).cast("long").alias("id"),
            *tables.document_key(id_col, text_col),
            fingerprint(col(text_col), shingle).alias("fingerprint"),
        )
    )
    distinct = tables.store(
        fingerprints.groupBy("fingerprint").agg(
            F.min("id").alias("id"), count("*").alias("uses")
        )
    )
    buckets = _assign_buckets(distinct.select("fingerprint"), radius, bucket_size)
    sorted_buckets = buckets.repartition(*_BUCKET_KEY).sortWithinPartitions(
        *_BUCKET_KEY, "fingerprint"
    )
    edges = sorted_buckets.mapInArrow(
        lambda batches: _link_buckets(batches, radius), EDGE_SCHEMA
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")

    root_lookup = distinct.join(roots, "fingerprint", "left")
    root_lookup = root_lookup.select(
        "fingerprint", coalesce("root", "fingerprint").alias("root"), "uses"
    )
    members = tables.store(
        tables.skew_aware_join(
            fingerprints, tables.store(root_lookup), ["fingerprint"], ["doc"]
        )
    )
    group_stats = members.groupBy("root").agg(
        F.min("id").alias("first"), count("*").alias("uses")
    )
    group_stats = tables.store(group_stats.filter("uses > 1"))
    joined = tables.skew_aware_join(members, group_stats, ["root"], ["doc"], "left")
    return joined.withColumn("component_id", coalesce("first", "id"))


def _fingerprint(text: bytes, shingle: int) -> int:
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[offset:] for offset in range(min(shingle, len(words)))))
    digests = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    hashes = np.fromiter(digests, np.uint64)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        votes += unpack_bits(hashes[start : start + _VOTE_BATCH_SIZE]).sum(
            axis=0, dtype=np.uint16
        )
    return np.packbits(2 * votes > len(hashes), bitorder="little").view(np.int64)[0]


def _assign_buckets(
    fingerprints: DataFrame, radius: int, bucket_size: int
) -> DataFrame:
    """Replicate distinct fingerprints into small buckets so any pair within `radius` shares one.

    The loop terminates because each level fixes more bits, and a bucket with `n` free bits has at
    most `2 ** n` members.
    """
    members, masks, finalized = (
        fingerprints.withColumn("mask", _signed_long_literal(0)),
        [0],
        [],
    )
    while True:
        refined_masks = {mask: _refine_mask(mask, radius) for mask in masks}
        mask_lookup = map_from_arrays(
            array(*map(_signed_long_literal, refined_masks)),
            array(
                *(
                    array(*map(_signed_long_literal, children))
                    for children in refined_masks.values()
                )
            ),
        )
        members = members.withColumn("mask", explode(mask_lookup[col("mask")]))
        members = members.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))
        if len(masks) > 1:
            members = tables.store(members.distinct())
        sizes = members.groupBy(_BUCKET_KEY).agg(count("*").alias("uses"))
        oversized = tables.store(sizes.filter(col("uses") > bucket_size))
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalized, members)
        flagged = tables.store(
            tables.skew_aware_join(
                members, oversized, _BUCKET_KEY, ["fingerprint"], "left"
            )
        )
        finalized.append(flagged.filter("uses IS NULL").drop("uses"))
        members = flagged.filter("uses IS NOT NULL").drop("uses")
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]


def _refine_mask(mask: int, radius: int) -> list[int]:
    """Split the unset bits into `radius + 1` disjoint bands and return `mask` extended by each."""
    free_bits = [1 << bit for bit in range(BITS) if not mask >> bit & 1]
    return [mask | sum(free_bits[band :: radius + 1]) for band in range(radius + 1)]


def _signed_long_literal(bits: int) -> Column:
    return lit((bits + 2**63) % 2**64 - 2**63).cast("long")


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges within sorted buckets, buffering each batch's last, possibly partial, bucket."""
    pending = np.empty((0, 3), np.int64)
    for batch in batches:
        batch_rows = np.column_stack(
            [batch[name] for name in (*_BUCKET_KEY, "fingerprint")]
        )
        rows = np.concatenate([pending, batch_rows])
        in_last_bucket = (rows[:, :2] == rows[-1, :2]).all(axis=1)
        pending = rows[in_last_bucket]
        yield _spanning_links(rows[~in_last_bucket], radius)
    yield _spanning_links(pending, radius)


def _spanning_links(rows: np.ndarray, radius: int) -> pa.RecordBatch:
    fingerprints = np.ascontiguousarray(rows[:, 2])
    ends = np.append(
        np.flatnonzero((rows[1:, :2] != rows[:-1, :2]).any(axis=1)) + 1, len(rows)
    )
    nodes = roots = fingerprints[:0]
    for left, right in find_hamming_pairs(
        fingerprints, np.repeat(ends, np.diff(ends, prepend=0)), radius
    ):
        nodes, roots = contract_edges(
            np.append(nodes, fingerprints[left]), np.append(roots, fingerprints[right])
        )
    return pa.record_batch([nodes, roots], ["node", "root"])
