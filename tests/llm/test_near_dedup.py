import math
import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tagloom.llm import minhash, queries
from tagloom.llm.components import connected_components
from tagloom.llm.minhash import NearDuplicateSettings
from tagloom.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    sort_rows,
    generate_text,
    collect_sorted_rows,
)

RESULT_COLUMNS = "doc_id", "n_shingles", "component_id", "kept"


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def reference_near_dedup(rows, size):
    shingles = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(words[i : i + size])
            for i in range(max(1, len(words) - size + 1))
            if words
        }
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(shingles, 2)
    )
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and 100 * n >= 80 * (len(shingles[a]) + len(shingles[b]) - n)
    ]
    return sort_rows(
        (i, len(shingles[i]), root, i == root)
        for i, root in reference_connected_components(shingles, edges).items()
    )


def edited(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_query_matches_brute_force(spark, data_dir, given_documents):
    assert collect_sorted_rows(
        queries.near_duplicates(spark, data_dir), *RESULT_COLUMNS
    ) == reference_near_dedup(given_documents, 4)


def test_oversized_buckets_miss_no_pairs_near_threshold(spark, no_small_tables):
    base = generate_text("base", 150)
    variants = [edited(base, seed, 3) for seed in range(12)]
    texts = [
        edited(variant, f"{i}{variant}", i % 4)
        for variant in variants
        for i in range(8)
    ]
    chain = [generate_text("chain", 100)]
    for step in range(25):
        chain.append(edited(chain[-1], step, 2))
    boundary_words = generate_text("boundary", 14).split()
    texts += [
        *chain,
        " ".join(boundary_words),
        " ".join(boundary_words[:12]),
        " ".join(boundary_words[3:]),
        "A b",
        "a\tB\n",
        "a b c",
        "É",
        "é",
    ]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))

    result_df = find_near_duplicates(
        documents(spark, rows),
        NearDuplicateSettings(block_documents=8, max_pivot_passes=2),
    )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == reference_near_dedup(
        rows, 5
    )


def test_edge_case_rows(spark):
    rows = [
        *make_edge_case_rows(),
        (9, generate_text("no id", 30)),
        (8, edited(generate_text("long", 150_000), 0, 50)),
    ]
    docs = documents(spark, rows, clashing=True)
    duplicates_df = find_near_duplicates(docs).filter("component_size > 1 OR NOT kept")
    assert collect_sorted_rows(
        duplicates_df, "doc_id", "component_id", "kept"
    ) == sort_rows(
        [
            (4, 4, True),
            (4, 4, True),
            (6, 6, True),
            (8, 6, False),
            (9, 9, True),
            (None, 9, False),
        ]
    )

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == sort_rows(
        (i,) for i in (1, 2, 3, None, 4, 5, 5, 6, -7, 2**62, 9)
    )


def test_empty_table(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0


def test_pruning_false_negative_rate_is_close_to_target():
    settings = NearDuplicateSettings(miss_probability=1e-4)
    false_negative_rate = sum(
        math.comb(n, m) * 0.8**m * 0.2 ** (n - m)
        for n, min_matches in settings.min_matches.items()
        for m in range(min_matches)
    )
    assert 1e-5 < false_negative_rate < 3e-4 and settings.band_miss_probability < 4e-6


def test_pruning_drops_dissimilar_pair_and_keeps_similar_pair():
    base = generate_text("base", 400)
    settings = NearDuplicateSettings()
    shingle_counts, signatures = minhash.sketch(
        pa.array([base, edited(base, 1, 8), edited(base, 2, 40)]), settings
    ).flatten()
    nodes = np.arange(3)
    is_left = np.array([True, False, False])
    tile_members = {
        "tile": ["t"] * 3,
        "node": nodes,
        "root": nodes,
        "left": is_left,
        "right": ~is_left,
        "band": [0] * 3,
    }
    candidates = minhash.prune_candidate_pairs(
        pa.table(
            {**tile_members, "n_shingles": shingle_counts, "signature": signatures}
        ),
        settings,
    )
    assert candidates.select(["node", "partners"]).to_pydict() == {
        "node": [0, 1],
        "partners": [[1], []],
    }


@pytest.mark.parametrize("links_at_once", [10, 1000])
def test_connected_components_on_long_path_and_random_graph(
    spark, tmp_path, links_at_once
):
    rng = random.Random(3)
    edges = [(i + 1, i) for i in range(60)]
    edges += [
        tuple(sorted(rng.sample(range(100, 400), 2), reverse=True)) for _ in range(200)
    ]
    rng.shuffle(edges)
    roots = connected_components(
        spark.createDataFrame(edges, "node long, root long"),
        str(tmp_path),
        links_at_once,
    )
    expected = reference_connected_components(range(400), edges)
    assert collect_sorted_rows(roots) == sort_rows(
        (node, root) for node, root in expected.items() if node != root
    )
