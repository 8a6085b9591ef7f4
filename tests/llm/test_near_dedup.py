"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_df,
    generate_text,
)
from tests.support import settings, to_sorted_tuples, values
from wardlens.llm import near_dedup
from wardlens.llm.lsh_forest import MinHasher
from wardlens.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from wardlens.llm.shingles import JaccardRule


def brute_force_near_duplicates(texts, percent):
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}
        )
    labels = np.arange(len(shingle_sets))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and labels[i] != labels[j] and 100 * len(a & b) >= percent * len(a | b):
            labels[labels == max(labels[i], labels[j])] = min(labels[i], labels[j])
    return [
        (i, len(shingles), label, i == label)
        for i, (shingles, label) in enumerate(zip(shingle_sets, labels))
    ]


@pytest.fixture(scope="module")
def texts():
    """Generate small clusters, an edit chain and a large cluster straddling the threshold."""
    rng = random.Random(10)
    samples = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "É b c", "é b c", "A  b\nC", "a b c"]
    for n_words in (8, 40, 150, 400, 5000) * 5:
        base = generate_text(rng, n_words)
        samples += [
            apply_random_edits(rng, base, rng.randrange(2 + n_words // 50))
            for _ in range(3)
        ]
    samples.append(generate_text(rng, 200))
    for _ in range(40):
        samples.append(apply_random_edits(rng, samples[-1], 2))
    base = generate_text(rng, 150)
    samples += [apply_random_edits(rng, base, rng.randint(2, 4)) for _ in range(250)]
    rng.shuffle(samples)
    return samples


@pytest.mark.parametrize("percent", [80, 85, 100])
def test_connected_components_match_brute_force(spark, texts, percent):
    actual = find_near_duplicates(create_df(spark, texts), JaccardRule(percent))
    assert to_sorted_tuples(actual) == brute_force_near_duplicates(texts, percent)


def test_results_are_independent_of_partition_and_batch_boundaries(
    spark, texts, as_if_huge
):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        deduped_ids = values(
            drop_near_duplicates(create_df(spark, texts), JaccardRule(85)), "doc_id"
        )
    assert sorted(deduped_ids) == [
        row[0] for row in brute_force_near_duplicates(texts, 85) if row[3]
    ]


def test_large_near_duplicate_cluster_needs_few_comparisons(spark, monkeypatch):
    rng = random.Random(1)
    pair_counts = []
    original_confirmed = near_dedup._confirmed

    def count_and_confirm(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_dedup, "_confirmed", count_and_confirm)
    base = generate_text(rng, 120)
    docs = create_df(spark, [f"{base} visitor {i}" for i in range(3000)])
    assert set(values(find_near_duplicates(docs), "component_id")) == {0}
    assert sum(pair_counts) < 3 * 3000


def test_jaccard_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(24)]
    for n_words, component in ((21, 0), (20, 1)):
        docs = create_df(spark, [" ".join(words), " ".join(words[:n_words])])
        assert (
            to_sorted_tuples(find_near_duplicates(docs, JaccardRule(85)))[1][2]
            == component
        )


def test_handles_duplicate_rows_and_null_ids(spark):
    rows = [
        (2, "a"),
        (2, "a"),
        (None, "A"),
        (2, "b"),
        (None, "c"),
        (None, "C"),
        (7, ""),
        (8, ""),
    ]
    docs = create_df(spark, rows)
    assert to_sorted_tuples(find_near_duplicates(docs).drop("n_shingles")) == [
        *[(2, 2, True)] * 3,
        (7, 7, True),
        (8, 8, True),
        (None, 2, False),
        *[(None, None, True)] * 2,
    ]
    deduped = drop_near_duplicates(docs).selectExpr("doc_id", "lower(text)")
    assert to_sorted_tuples(deduped) == [
        (2, "a"),
        (2, "b"),
        (7, ""),
        (8, ""),
        (None, "c"),
    ]


def test_minhash_match_rate_approximates_jaccard_similarity():
    rng = np.random.default_rng(3)
    hasher = MinHasher(JaccardRule())
    matches = []
    for _ in range(200):
        shingles = rng.integers(0, 2**64, 100, np.uint64)
        sig_a, sig_b = (
            np.frombuffer(hasher(s), np.uint8) for s in (shingles[:90], shingles[10:])
        )
        matches.append(sig_a == sig_b)
    assert np.mean(matches) == pytest.approx(0.8, abs=0.01)
    assert np.reshape(matches, (-1, 6)).all(axis=1).mean() == pytest.approx(
        0.8**6, abs=0.02
    )
