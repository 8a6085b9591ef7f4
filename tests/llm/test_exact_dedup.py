"""Tests for exact deduplication and the Misra-Gries summary used to find frequent digests."""

import random
import re
from collections import Counter

import pytest

from tests.llm.support import create_df
from tests.support import get_executed_plan, to_sorted_tuples
from wardlens.llm.exact_dedup import (
    drop_exact_copies,
    find_exact_duplicates,
    aggregate_frequent_digests,
    text_digest,
)
from wardlens.llm.frequent_items import misra_gries


@pytest.mark.parametrize("counters", [1, 4, 30])
def test_misra_gries_counts_are_within_error_bound(spark, counters):
    rng = random.Random(counters)
    items = [int(rng.paretovariate(0.7)) for _ in range(3000)]
    df = spark.createDataFrame([(item,) for item in items], "item long").repartition(7)
    estimates = dict(to_sorted_tuples(misra_gries(df, "item", counters)))
    max_error = len(items) / (counters + 1)
    assert len(estimates) <= counters
    assert all(
        n - max_error <= estimates.get(item, 0) <= n
        for item, n in Counter(items).items()
    )


@pytest.mark.parametrize("partitions", [1, 9])
def test_misra_gries_finds_frequent_digest_at_end_of_input(spark, partitions):
    item_expr = "cast(if(id < 2600, string(id), 'hot') AS binary) AS item"
    df = spark.range(3000, numPartitions=partitions).selectExpr(item_expr)
    assert dict(to_sorted_tuples(misra_gries(df, "item", 7)))[b"hot"] == 400


@pytest.mark.parametrize("counters", [0, 10_000])
def test_misra_gries_rejects_invalid_number_of_counters(spark, counters):
    with pytest.raises(ValueError, match="counters"):
        misra_gries(spark.range(3), "id", counters)


def test_normalization_only_collapses_ascii_whitespace(spark):
    texts = ["a b", "a \t\n\v\f\r b", "a b", " a b", "\na  b", "A b", None, "", " "]
    result = find_exact_duplicates(create_df(spark, texts)).select("keep_id", "doc_id")
    assert [
        keep_id
        for keep_id, _ in sorted(to_sorted_tuples(result), key=lambda row: row[1])
    ] == [*(0, 0, 2, 3, 3, 5, 6, 6, 8)]


@pytest.mark.parametrize("counters", [1, 3, 100])
def test_results_do_not_depend_on_which_digests_are_frequent(spark, counters):
    rows = [(i, "hot" if i % 3 else f"text {i % 50}") for i in range(300, 0, -1)]
    groups = {text: [i for i, other in rows if other == text] for _, text in rows}
    expected = [
        (i, min(groups[t]), len(groups[t]), i == min(groups[t])) for i, t in rows
    ]
    docs = create_df(spark, rows)
    assert to_sorted_tuples(
        find_exact_duplicates(docs, counters).drop("text_sha256")
    ) == sorted(expected)
    deduped = drop_exact_copies(docs, counters).select("doc_id", "text")
    assert to_sorted_tuples(deduped) == sorted(
        (min(ids), text) for text, ids in groups.items()
    )


def test_hot_digest_uses_broadcast_join_without_python_udfs(spark):
    docs = create_df(spark, ["hot" if i % 3 == 1 else str(i) for i in range(300)])
    hot_digests = aggregate_frequent_digests(
        docs.select("doc_id", text_digest().alias("digest")), 5
    )
    assert to_sorted_tuples(hot_digests.drop("digest")) == [(1, 100)]
    plan = get_executed_plan(find_exact_duplicates(docs, 5))
    assert re.search("BroadcastHashJoin.*LeftAnti", plan)
    assert not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize("counters", [1, 100])
def test_handles_duplicate_rows_and_null_ids(spark, counters):
    docs = create_df(
        spark, [(2, "a"), (2, "a"), (None, "a"), (2, "b"), (None, "c"), (None, "c")]
    )
    assert to_sorted_tuples(
        find_exact_duplicates(docs, counters).drop("text_sha256")
    ) == [
        (2, 2, 1, True),
        *[(2, 2, 3, True)] * 2,
        (None, 2, 3, False),
        *[(None, None, 2, True)] * 2,
    ]
    deduped = drop_exact_copies(docs, counters).select("doc_id", "text")
    assert to_sorted_tuples(deduped) == [(2, "a"), (2, "b"), (None, "c")]
