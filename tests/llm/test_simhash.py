import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from fadeline.llm.bit_slices import find_hamming_pairs
from fadeline.llm.components import connected_components
from fadeline.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    simulate_large_input,
    assert_extra_columns_preserved,
    collect_row_counts,
    create_documents_df,
    generate_random_text,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return components


def reference_simhash_clusters(rows):
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if (a ^ b).bit_count() <= 2
    ]
    components = reference_connected_components(fingerprints, edges)
    docs_with_ids = [
        (doc_id, fp)
        for (doc_id, _), fp in zip(rows, fingerprints)
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in docs_with_ids
                    if other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for (doc_id, _), fp in zip(rows, fingerprints)
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(2)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one",
        "É b",
        "é  B",
        "a\x0bb c",
        generate_random_text(rng, 70_000, 3),
    ]
    for _ in range(3):
        words = generate_random_text(rng, 500).split()
        for _ in range(25):
            words[rng.randrange(500)] = generate_random_text(rng, 1)
            texts.append(" ".join(words))
    texts += texts[-3:]
    base_rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    return [
        *base_rows,
        base_rows[5],
        (None, texts[20]),
        (None, "all alone"),
        (None, "all alone"),
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 7])
def test_bit_sliced_hamming_pairs_match_brute_force(radius):
    rng = random.Random(radius)
    centers = [rng.getrandbits(64) for _ in range(3)]
    bit_flips = (rng.sample(range(64), rng.randrange(5)) for _ in range(300))
    fingerprints = [
        rng.choice(centers) ^ sum(1 << bit for bit in bits) for bits in bit_flips
    ]
    end_indices = np.repeat([1, 64, 70, 300], [1, 63, 6, 230])
    pair_batches = find_hamming_pairs(
        np.array(fingerprints, np.uint64), end_indices, radius
    )
    assert sorted(pair for batch in pair_batches for pair in zip(*batch)) == [
        (i, j)
        for i in range(300)
        for j in range(i + 1, end_indices[i])
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


def test_finds_connected_components_across_partitions(spark):
    nodes = random.Random(3).sample(range(-100, 100), 90)
    edges = [*zip(nodes[:40], nodes[1:41]), *((nodes[50], leaf) for leaf in nodes[51:])]
    result = connected_components(
        spark.createDataFrame(edges, "node long, root long"), 20
    )
    components = reference_connected_components(nodes, edges)
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert sorted(map(tuple, result.collect())) == sorted(expected)


@pytest.mark.parametrize("bucket_size", [4096, 10])
def test_groups_match_brute_force_across_bucket_sizes(spark, rows, bucket_size):
    with simulate_large_input(spark):
        docs = with_conflicting_columns(create_documents_df(spark, rows))
        groups = near_duplicate_groups(docs, bucket_size=bucket_size).collect()
    expected = reference_simhash_clusters(rows)
    assert Counter(
        (doc_id, fp % 2**64, group_id) for doc_id, fp, group_id in groups
    ) == Counter(expected)
    assert (
        len({group_id for _, _, group_id in expected})
        < len({fp for _, fp, _ in expected}) - 20
    )


def test_keeps_exactly_one_row_per_group(spark, rows):
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert collect_row_counts(deduped_df, "doc_id") == Counter(
        {(group_id,) for _, _, group_id in reference_simhash_clusters(rows)}
    )
    assert_extra_columns_preserved(deduped_df)


def test_empty_table(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []
