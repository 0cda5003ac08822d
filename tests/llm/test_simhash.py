from itertools import combinations, pairwise
from random import Random

import numpy as np
import pytest

from cashtide.llm import simhash
from cashtide.llm.components import find_connected_components
from cashtide.llm.queries import simhash_components
from cashtide.llm.simhash import SimHashSettings, build_covering_masks
from tests.llm.support import (
    documents,
    reference_connected_components,
    reference_fingerprint,
    generate_text,
    with_extra_columns,
)
from tests.support.compare import run_sql, collect_sorted_tuples
from tests.support.rows import make_df


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
@pytest.mark.parametrize("fixed", [0, build_covering_masks(3)[0], -(2**5)])
def test_masks_cover_every_difference_within_hamming_radius(radius, fixed):
    masks = np.array(build_covering_masks(radius, fixed))
    free_bits = [1 << bit for bit in range(64) if not fixed >> bit & 1]
    differences = np.array(
        [to_signed_int64(sum(bits)) for bits in combinations(free_bits, radius)]
    )
    assert (differences[:, None] & masks == 0).any(axis=1).all()
    assert (masks & fixed == fixed).all() and fixed not in masks


@pytest.mark.parametrize(
    "text",
    [
        "",
        " \t",
        "one",
        "One  two",
        "a b c d",
        "É\xa0é\x1cx \vA\fB\rC",
        generate_text(1, 70_000),
    ],
    ids=len,
)
def test_fingerprint_is_strict_bitwise_majority_of_shingle_hashes(text):
    assert SimHashSettings().fingerprint(text.encode()) == to_signed_int64(
        reference_fingerprint(text)
    )


@pytest.mark.parametrize(
    "settings",
    [SimHashSettings(), SimHashSettings(bucket_limit=40), SimHashSettings(radius=1)],
)
def test_clustering_matches_brute_force_on_dense_clusters_and_chains(spark, settings):
    rng = Random(1)

    def flip_random_bits(bits: int, count: int) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))

    centre = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(40):
        chain.append(
            flip_random_bits(chain[-1], settings.radius + (rng.random() < 0.1))
        )
    dense_cluster = [flip_random_bits(centre, rng.randint(0, 6)) for _ in range(1500)]
    fingerprints = dict(
        enumerate([*chain, *dense_cluster, *(rng.getrandbits(64) for _ in range(300))])
    )
    fingerprints_df = make_df(
        spark,
        "id int, fingerprint bigint",
        [(n, to_signed_int64(b)) for n, b in fingerprints.items()],
    )
    actual_df = simhash.cluster_fingerprints(fingerprints_df, settings).select(
        "id", "component_id"
    )
    assert dict(collect_sorted_tuples(actual_df)) == reference_connected_components(
        fingerprints, settings.radius
    )


def test_component_root_is_min_node_for_path_and_star_graphs(spark):
    path = Random(2).sample(range(1, 200), 199)
    edges = [*pairwise(path), *((5000, n) for n in range(1000, 2000)), (7, 7), (-1, -1)]
    roots = dict(
        collect_sorted_tuples(
            find_connected_components(make_df(spark, "a bigint, b bigint", edges * 2))
        )
    )
    star_nodes = [*range(1001, 2000), 5000]
    assert roots == dict.fromkeys(range(2, 200), 1) | dict.fromkeys(star_nodes, 1000)


def test_groups_edge_case_rows_and_keeps_one_per_group(spark):
    long_text = generate_text(3, 30_000)
    rows = [
        (4, None),
        (2, ""),
        (9, " \n"),
        (7, long_text),
        (5, long_text + " more"),
        (None, long_text.upper()),
    ]
    rows += [
        (8, "said twice"),
        (8, "said twice"),
        (None, "no name"),
        (None, "No  name"),
    ]
    docs_df = with_extra_columns(
        documents(spark, rows), "rank id fingerprint component_id"
    )
    assert collect_sorted_tuples(
        simhash.find_near_duplicate_groups(docs_df).drop("fingerprint")
    ) == [
        *[(None, None), (None, None), (None, 5)],
        *[(2, 2), (4, 2), (5, 5), (7, 5), (8, 8), (8, 8), (9, 2)],
    ]
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduped_df.select("doc_id", "rank")) == [
        (n, "extra") for n in (None, 2, 5, 8)
    ]


def test_empty_input_returns_no_rows(spark):
    assert simhash.drop_near_duplicates(documents(spark, [])).collect() == []


def test_sample_document_components_match_reference(spark, tiny_dir):
    rows = run_sql(tiny_dir, "FROM documents ORDER BY doc_id")
    fingerprints = {row["doc_id"]: reference_fingerprint(row["text"]) for row in rows}
    expected = [
        (n, f"{fingerprints[n]:016x}", root)
        for n, root in reference_connected_components(fingerprints).items()
    ]
    assert collect_sorted_tuples(simhash_components(spark, tiny_dir)) == expected
