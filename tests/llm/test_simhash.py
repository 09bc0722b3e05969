import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
import xxhash

from firmatlas.llm.jobs import near_duplicate_groups
from firmatlas.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    simhash_groups,
    with_fingerprints,
)
from tests.llm.support import (
    assert_input_columns_preserved,
    collect_by_id,
    make_documents_df,
    generate_prose,
    with_colliding_columns,
)
from tests.support import rows_of

UINT64_MASK = (1 << 64) - 1


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(vertices, edges) -> set[frozenset]:
    components = {vertex: frozenset([vertex]) for vertex in vertices}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return set(components.values())


def reference_close_pairs(values, max_distance: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in values
        for b in values
        if a < b and ((a ^ b) & UINT64_MASK).bit_count() <= max_distance
    ]


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one  TWO",
        "a b c d",
        "É é\xa0x y\x0bz",
        "a a a a a b",
        generate_prose(1, 30_000),
    ]
    fingerprints = collect_by_id(
        with_fingerprints(make_documents_df(spark, list(enumerate(texts)))),
        "fingerprint",
    )
    assert [fingerprints[doc_id] & UINT64_MASK for doc_id in range(len(texts))] == list(
        map(fingerprint, texts)
    )


@pytest.mark.parametrize("distance, long_above", [(3, 64), (3, 2), (1, 8), (6, 30)])
def test_edges_yield_same_connected_components_as_brute_force(
    spark, distance, long_above
):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(100)] + [
        rng.getrandbits(14) << 3 for _ in range(200)
    ]
    for _ in range(600):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        )
    values = {value - (value >> 63 << 64) for value in values}
    edges_df = find_near_duplicate_edges(
        spark.createDataFrame([(v,) for v in values], "fingerprint long"),
        distance,
        long_above,
    )
    assert reference_components(values, edges_df.collect()) == reference_components(
        values, reference_close_pairs(values, distance)
    )


def test_skewed_bucket_is_distributed_across_tasks(spark):
    values = set(random.Random(1).sample(range(1 << 24), 1500))
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    edges = (
        find_near_duplicate_edges(fingerprints_df, block_size=100)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert reference_components(
        values, [edge[:2] for edge in edges]
    ) == reference_components(values, reference_close_pairs(values, 3))
    assert max(Counter(edge.task for edge in edges).values()) < len(edges) / 3


def test_edge_case_rows_are_grouped_by_text(spark):
    text = generate_prose(1, 50)
    rows = [
        (4, text),
        (4, text),
        (2, text.upper()),
        (None, text),
        (None, "alone"),
        (7, None),
        (6, ""),
        (8, " "),
    ]
    groups = rows_of(
        simhash_groups(with_colliding_columns(make_documents_df(spark, rows))),
        "doc_id",
        "component_id",
    )
    assert groups == [
        (2, 2),
        (4, 2),
        (4, 2),
        (6, 6),
        (7, 6),
        (8, 6),
        (None, 2),
        (None, None),
    ]


def test_keeps_one_document_per_group(spark, many_tasks):
    long_text = generate_prose(1, 5000)
    rows = (
        [(n, f"{long_text} {n}") for n in range(10, 40)]
        + [(1, generate_prose(2, 99))] * 2
        + [(None, long_text), (3, None), (5, "")]
    )
    deduped_df = drop_near_duplicates(
        with_colliding_columns(make_documents_df(spark, rows))
    )
    assert rows_of(deduped_df, "doc_id") == [(1,), (3,), (10,), (None,)]
    assert_input_columns_preserved(deduped_df, [])


def test_empty_input(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_groups_match_brute_force_on_sample_documents(spark, sample_tables):
    docs = pq.read_table(f"{sample_tables}/documents.parquet").to_pydict()
    fingerprints = dict(zip(docs["doc_id"], map(fingerprint, docs["text"])))
    expected = []
    for component in reference_components(
        fingerprints.values(), reference_close_pairs(set(fingerprints.values()), 3)
    ):
        member_ids = [
            doc_id for doc_id, value in fingerprints.items() if value in component
        ]
        expected += [
            (doc_id, f"{fingerprints[doc_id]:016x}", min(member_ids))
            for doc_id in member_ids
        ]
    assert rows_of(near_duplicate_groups(spark, sample_tables)) == sorted(expected)
