"""Test that near-duplicate groups match a brute-force pairwise comparison."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from farmcredit.llm.arrays.minhash import Similarity, compute_sketches
from farmcredit.llm.components import find_connected_components
from farmcredit.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.expected import collect_rows
from tests.llm.samples import (
    WORD,
    assert_other_columns_preserved,
    documents,
    make_edge_case_rows,
    make_prose,
    count_by_columns,
    with_clashing_columns,
)

TRIGRAM_SIMILARITY = Similarity(shingle_words=3, threshold=0.85)


def shingles(text, width):
    words = WORD.findall((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_groups(rows, width, threshold_pct):
    shingle_sets, groups = [shingles(text, width) for _, text in rows], [
        {idx} for idx in range(len(rows))
    ]
    for i, shingle_set in enumerate(shingle_sets):
        for j in range(i):
            if (
                shingle_set
                and j not in groups[i]
                and 100 * len(shingle_set & shingle_sets[j])
                >= threshold_pct * len(shingle_set | shingle_sets[j])
            ):
                merged = groups[i] | groups[j]
                groups = [
                    merged if idx in merged else group
                    for idx, group in enumerate(groups)
                ]
    min_ids = [
        min({rows[idx][0] for idx in group} - {None}, default=None) for group in groups
    ]
    return Counter(
        (doc_id, len(shingle_set), min_id, doc_id == min_id)
        for (doc_id, _), shingle_set, min_id in zip(rows, shingle_sets, min_ids)
    )


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def make_overlapping_rows():
    """Build a large cluster straddling the threshold, a chain of cumulative edits, and texts that share a passage."""
    rng = random.Random(7)
    chain = [make_prose("chain", 90)]
    for _ in range(40):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    cluster = [
        apply_random_edits(make_prose("crowd", 90), rng.choice([0, 1, 1, 2, 2, 3]), rng)
        for _ in range(250)
    ]
    shared_passage_texts = [
        make_prose("passage", 60) + " " + make_prose(seed, 9) for seed in range(40)
    ]
    boundary_texts = [
        make_prose("edge", 22),
        make_prose("edge", 19),
        make_prose("past the edge", 22),
        make_prose("past the edge", 18),
    ]
    texts = [
        *chain,
        *cluster,
        *shared_passage_texts,
        *boundary_texts,
        "Two words",
        "two\nWORDS",
        "two",
        "É a",
        "é a",
        "",
        "",
    ]
    rng.shuffle(texts)
    return [*make_edge_case_rows(), *enumerate(texts, 100)]


@pytest.mark.parametrize("block_bytes", [2**21, 25_000])
def test_groups_match_brute_force(spark, block_bytes):
    rows = make_overlapping_rows()
    results = collect_rows(
        find_near_duplicates(
            with_clashing_columns(documents(spark, rows)),
            TRIGRAM_SIMILARITY,
            block_bytes,
        )
    )
    assert count_by_columns(
        results, "doc_id", "n_shingles", "component_id", "kept"
    ) == reference_groups(rows, 3, 85)


def test_keeps_one_row_per_group(spark):
    rng = random.Random(8)
    rows = [
        *make_edge_case_rows(),
        *(
            (doc_id, apply_random_edits(make_prose("crowd", 200), 1, rng))
            for doc_id in range(100, 300)
        ),
    ]
    results = collect_rows(
        drop_near_duplicates(
            with_clashing_columns(documents(spark, rows)), block_bytes=20_000
        )
    )
    assert Counter(row["doc_id"] for row in results) == Counter(
        [1, 2, 3, 4, 5, 5, None, None, -(2**62), 2**62, 7, 100]
    )
    assert_other_columns_preserved(results)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_near_duplicates(documents(spark, []))) == []


def test_pruning_thresholds_match_posterior():
    grid = np.linspace(0, 1, 200_001)[1:-1]
    max_miss_probability = (
        TRIGRAM_SIMILARITY.miss_probability / 2 / len(TRIGRAM_SIMILARITY.looks)
    )

    def compute_duplicate_posterior(n_matches, n_compared):
        density = np.exp(
            n_matches * np.log(grid) + (n_compared - n_matches) * np.log1p(-grid)
        )
        return density[grid >= 0.85 + 0.15 / 256].sum() / density.sum()

    assert TRIGRAM_SIMILARITY.looks[-1][0].stop == math.prod(TRIGRAM_SIMILARITY.banding)
    for batch, min_matches in TRIGRAM_SIMILARITY.looks:
        assert (
            compute_duplicate_posterior(min_matches - 1, batch.stop)
            < max_miss_probability
            <= compute_duplicate_posterior(min_matches, batch.stop)
        )


def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs():
    texts = [
        make_prose(seed, n_words) for seed in range(1000) for n_words in (42, 36, 20)
    ]
    sizes, signatures, buckets = compute_sketches(pa.array(texts), TRIGRAM_SIMILARITY)
    assert sizes.tolist() == [40, 34, 18] * 1000
    assert (buckets[0::3] == buckets[1::3]).any(axis=1).all()
    for i in range(0, len(texts), 3):
        assert TRIGRAM_SIMILARITY.survivors(
            signatures, i, np.array([i + 1, i + 2])
        ).tolist() == [i + 1]


def test_connected_components_of_shuffled_paths(spark):
    nodes = random.Random(9).sample(range(1000), 48)
    paths = [nodes[:40], nodes[40:]]
    edges = [(max(pair), min(pair)) for path in paths for pair in zip(path, path[1:])]
    components = collect_rows(
        find_connected_components(
            spark.createDataFrame(edges, "child long, parent long")
        )
    )
    assert count_by_columns(components, "child", "parent") == Counter(
        (node, min(path)) for path in paths for node in sorted(path)[1:]
    )
