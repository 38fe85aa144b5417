"""Test SimHash fingerprints, near-duplicate edges and connected components against brute force."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from terrafold.kernels.graphs import component_labels
from terrafold.llm import queries, simhash
from terrafold.llm.components import find_connected_components
from tests.llm.support import (
    documents,
    ids,
    make_documents,
    make_edge_case_rows,
    get_sample_folder,
    read_sample_rows,
    table,
)


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 4] for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    bits = np.array(hashes, np.uint64)[:, None] >> np.arange(
        64, dtype=np.uint64
    ) & np.uint64(1)
    return sum(1 << bit for bit in range(64) if 2 * bits[:, bit].sum() > len(hashes))


def brute_force_components(fingerprints, max_distance):
    fingerprints = np.array(fingerprints, np.uint64)
    return component_labels(
        len(fingerprints),
        *np.nonzero(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
        ),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text(" \t\n\x0b\x1c\xa0aAbÉé😀", max_size=40), max_size=6))
def test_fingerprints_match_reference(texts):
    actual = (
        simhash.fingerprints(pa.array(texts, pa.string())).to_numpy().view(np.uint64)
    )
    assert actual.tolist() == list(map(fingerprint, texts))


def test_near_duplicate_groups_match_brute_force_on_sample_corpus(spark):
    rows = sorted(read_sample_rows("documents"), key=lambda row: row["doc_id"])
    fingerprints = [fingerprint(row["text"]) for row in rows]
    roots = brute_force_components(fingerprints, 4)
    expected = [
        (row["doc_id"], f"{fp:016x}", rows[root]["doc_id"])
        for row, fp, root in zip(rows, fingerprints, roots)
    ]
    assert (
        sorted(
            row[:3]
            for row in queries.near_duplicate_groups(
                spark, get_sample_folder()
            ).collect()
        )
        == expected
    )
    assert len(set(roots)) < len(set(fingerprints))


@pytest.mark.parametrize("distance, limit", [(4, 20_000), (3, 2_000_000), (1, 1)])
def test_hamming_ball_components_match_brute_force_within_task_limit(
    spark, monkeypatch, distance, limit
):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    for _ in range(250):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
        )
    signed = np.unique(np.array(fingerprints, np.uint64).view(np.int64))
    original_meet = simhash._meet

    def meet_with_size_check(free_bits, max_distance, key, rows):
        remaining_radii = (max_distance + 1) // 2 - np.bitwise_count(
            (rows["fingerprint"] ^ rows["stem"]).view(np.uint64)
        )
        assert (
            not free_bits
            or sum(
                len(simhash._bit_flip_masks(free_bits, int(radius)))
                for radius in remaining_radii
            )
            <= limit
        )
        return original_meet(free_bits, max_distance, key, rows)

    with monkeypatch.context() as patch:
        patch.setattr(simhash, "_meet", meet_with_size_check)
        edges_df = simhash.find_near_duplicate_edges(
            table(spark, "fingerprint long", zip(signed.tolist())), distance, limit
        )
    a, b = np.searchsorted(signed, np.array(edges_df.collect())).T
    expected = brute_force_components(signed.view(np.uint64), distance)
    assert component_labels(len(signed), a, b).tolist() == expected.tolist()


def test_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(2).sample(range(-100, 100), 200)
    edges = [
        *zip(path, path[1:]),
        *((5000, leaf) for leaf in range(1000, 1400)),
        (7000, 7000),
    ]
    roots = find_connected_components(table(spark, "a long, b long", edges)).collect()
    expected = [(node, -100) for node in range(-99, 100)] + [
        (node, 1000) for node in (*range(1001, 1400), 5000)
    ]
    assert sorted(map(tuple, roots)) == expected


def test_handles_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (8, make_edge_case_rows()[8][1].upper() + " and one more word"),
    ]
    corpus_df = documents(spark, rows)
    actual = simhash.find_near_duplicates(corpus_df).collect()
    assert ids(actual) == ids(rows)
    assert ids(
        row for row in actual if row.fingerprint == "0" * 16 and row.component_id == 1
    ) == [1, 2, 3]
    deduplicated_df = simhash.drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert (
        ids(deduplicated_df.collect())
        == ids(row for row in actual if row.kept)
        == [1, 4, 5, 5, 6, 7, None]
    )


def test_handles_empty_input(spark):
    assert simhash.find_near_duplicates(make_documents(spark, [])).collect() == []
