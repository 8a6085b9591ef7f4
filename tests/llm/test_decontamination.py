"""Tests for benchmark contamination detection against a brute-force reference."""

import math
import random
import re

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_df,
    generate_text,
)
from tests.support import to_sorted_tuples, values
from wardlens.llm.decontamination import (
    ContainmentRule,
    find_benchmark_leaks,
    drop_contaminated,
)


def shingles(text, width):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_leaks(texts, items, rule):
    shingle_sets = [
        [shingles(text, rule.width) for text in dataset] for dataset in (texts, items)
    ]
    return [
        (doc_id, item_id, len(item_set), len(item_set & doc_set))
        for doc_id, doc_set in enumerate(shingle_sets[0])
        for item_id, item_set in enumerate(shingle_sets[1])
        if item_set and 100 * len(item_set & doc_set) >= rule.percent * len(item_set)
    ]


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(9)
    items = [
        generate_text(rng, n)
        for n in (2, 5, 6, 7, 8, 9, 12, 13, 20, 21, 36, 37, 70, 140, 600)
    ]
    texts = [generate_text(rng, 200) for _ in range(20)]
    for item in items * 6:
        words = item.split()
        prefix = " ".join(words[: rng.randint(len(words) // 2, len(words))])
        leak = (
            apply_random_edits(rng, prefix, rng.randrange(2))
            if rng.random() < 0.7
            else item
        )
        texts.append(
            f"{generate_text(rng, rng.choice([0, 30, 2000]))} {leak} {generate_text(rng, 10)}"
        )
    return texts, items


@pytest.mark.parametrize(
    "rule", [ContainmentRule(), ContainmentRule(100, 3), ContainmentRule(25, 8)]
)
def test_leaks_match_brute_force(spark, planted, rule):
    texts, items = planted
    leaks = find_benchmark_leaks(
        create_df(spark, texts), create_df(spark, items, "benchmark"), rule
    )
    expected = brute_force_leaks(texts, items, rule)
    assert (
        len(expected) > 20 and to_sorted_tuples(leaks.drop("containment")) == expected
    )


def test_drops_contaminated_documents_without_broadcast(spark, planted, as_if_huge):
    texts, items = planted
    clean_docs = drop_contaminated(
        create_df(spark, texts), create_df(spark, items, "benchmark")
    )
    contaminated_ids = {
        row[0] for row in brute_force_leaks(texts, items, ContainmentRule())
    }
    assert (
        set(values(clean_docs, "doc_id")) == set(range(len(texts))) - contaminated_ids
    )


def test_matching_ignores_case_punctuation_and_whitespace(spark):
    item = "What is the boiling point of water at sea level?"
    texts = [
        "Q1: WHAT is the *boiling* point\n\nof water, at sea-level...",
        "What is the time?",
    ]
    leaks = find_benchmark_leaks(
        create_df(spark, texts), create_df(spark, [item], "benchmark")
    )
    assert to_sorted_tuples(leaks) == [(0, 0, 6, 6, 1.0)]


def test_handles_edge_case_items_and_duplicate_rows(spark):
    items = [
        (1, None),
        (2, "?!"),
        (3, "word"),
        (3, "word"),
        (None, "one two three four five"),
    ]
    docs = [
        *EDGE_CASE_TEXTS,
        "a word among others",
        *[(None, "so one two three four five")] * 2,
    ]
    leaks = find_benchmark_leaks(
        create_df(spark, docs), create_df(spark, items, "benchmark")
    )
    assert to_sorted_tuples(leaks.select("doc_id", "item_id")) == [
        (4, 3),
        (None, None),
        (None, None),
    ]
    assert drop_contaminated(
        create_df(spark, docs), create_df(spark, [], "benchmark")
    ).count() == len(docs)


def test_short_signatures_guarantee_recall_and_signature_length_is_capped():
    rule = ContainmentRule()
    for size in range(1, 65):
        length, min_matches = rule.tuning((size - 1).bit_length())
        assert min(length, size) - (size - math.ceil(size / 2)) >= min_matches
    assert rule.tuning(10) == rule.tuning(30) and rule.tuning(30)[0] < 64
