"""Test substring deduplication against a brute-force sliding-window reference."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    apply_random_edits,
    create_df,
    generate_text,
)
from tests.support import settings, to_sorted_tuples
from wardlens.llm.hashing import mix64
from wardlens.llm.recompression import find_window_anchors
from wardlens.llm.substring_dedup import remove_repeats


def brute_force_substring_dedup(texts, window):
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        words, removed_indices = (text or "").encode().split(), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            removed_indices |= (
                set(range(start, start + window)) if ngram in seen else set()
            )
            seen.add(ngram)
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_indices
        ]
        results.append((doc_id, len(words), len(removed_indices), remaining_words))
    return results


def found(spark, texts, window):
    deduped_df = remove_repeats(create_df(spark, texts), window)
    deduped_df = deduped_df.select("doc_id", "n_words", "n_removed", "text")
    return [
        (*row[:3], (row[3] or "").encode().split())
        for row in to_sorted_tuples(deduped_df)
    ]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    base = generate_text(rng, 300)
    passage = generate_text(rng, 60).split()
    docs = [
        *EDGE_CASE_TEXTS,
        base,
        base,
        "a " * 19,
        "a " * 20,
        "a " * 100,
        "a b " * 50,
        "a b c " * 700,
    ]
    docs += [apply_random_edits(rng, base, rng.randrange(12)) for _ in range(25)]
    for length in [*range(15, 26), 60] * 3:
        start = rng.randrange(61 - length)
        docs.append(
            " ".join(
                [
                    generate_text(rng, 25),
                    *passage[start : start + length],
                    generate_text(rng, 9),
                ]
            )
        )
    docs += [" ".join(rng.choices("ab", [6, 1], k=400)) for _ in range(10)]
    docs += [
        f"{generate_text(rng, 40_000)} {base}",
        " ".join([generate_text(rng, 30)] * 3),
    ]
    rng.shuffle(docs)
    return docs


@examples(deadline=None)
@given(st.lists(st.integers(0, 2), max_size=120), st.integers(0, 9), st.integers(1, 25))
def test_identical_windows_have_same_relative_anchor(symbols, shift, window):
    symbols = symbols + [7] * shift + symbols[shift:]
    starts, ends = find_window_anchors(
        mix64(np.array(symbols, np.uint64) + np.uint64(1)), window
    )
    assert len(starts) == max(len(symbols) - window + 1, 0)
    anchor_by_window = {}
    for offset, (start, end) in enumerate(zip(starts, ends)):
        anchor = start - offset, end - offset
        assert 0 <= anchor[0] < anchor[1] <= window
        assert (
            anchor_by_window.setdefault(
                tuple(symbols[offset : offset + window]), anchor
            )
            == anchor
        )


def test_anchors_are_sparse_and_meet_minimum_width():
    starts, ends = find_window_anchors(mix64(np.arange(50_000, dtype=np.uint64)), 20)
    assert np.count_nonzero(np.diff(starts)) < 50_000 / 6 and min(ends - starts) >= 7


@pytest.mark.parametrize("window", [1, 5, 20, 50])
def test_dedup_matches_brute_force(spark, texts, window):
    assert found(spark, texts, window) == brute_force_substring_dedup(texts, window)


def test_dedup_is_independent_of_batch_size_and_join_strategy(spark, texts, as_if_huge):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        assert found(spark, texts, 20) == brute_force_substring_dedup(texts, 20)


def test_preserves_whitespace_around_removed_spans(spark):
    deduped_df = remove_repeats(
        create_df(spark, ["a b c", " Title\n\na  b\tc\nend \n", None]), 3
    )
    assert collect_by_doc_id(deduped_df, "text") == {
        0: "a b c",
        1: " Title\n\nend \n",
        2: None,
    }
    assert collect_by_doc_id(deduped_df, "removed") == {
        0: [],
        1: [{"start": 1, "end": 4}],
        2: [],
    }


@pytest.mark.parametrize("partitions", [1, 8])
def test_handles_duplicate_rows_and_null_ids(spark, partitions):
    rows = (
        [(5, "a b c")] * 3 + [(None, "a b c d")] * 2 + [(6, "x y z 1"), (6, "x y z 2")]
    )
    deduped_df = remove_repeats(create_df(spark, rows, partitions=partitions), 3)
    expected = [*[(5, 0)] * 3, (6, 0), (6, 3), *[(None, 3)] * 2]
    assert to_sorted_tuples(deduped_df.select("doc_id", "n_removed")) == expected
