"""Tests for Poisson resampling of sources to target weights."""

import math
import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_df
from tests.support import assert_rows_equal, get_executed_plan, to_sorted_tuples, values
from wardlens.llm.mixing import mix_sources, poisson_quantile, compute_repetition_rates


@pytest.fixture
def lopsided(spark):
    source = "CASE WHEN id < 9000 THEN 'web' WHEN id < 11000 THEN 'books' END AS source"
    return spark.range(0, 12_000, 1, 4).selectExpr(
        "id AS doc_id", "'ten chars.' AS text", source
    )


def reference_poisson_quantile(mean, probability):
    pmf = (
        math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in range(10**6)
    )
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)


def test_poisson_quantile_matches_reference(spark):
    probabilities = (1e-9, 0.01, 0.3, 0.5, 0.77, 0.9999, 1 - 1e-8)
    cases = [
        (mean, p)
        for mean in (1e-6, 0.3, 1.0, 7.5, 120.0, 5000.0)
        for p in probabilities
    ]
    df = spark.createDataFrame([*cases, (0.0, 0.999)], "mean double, p double")
    actual = df.withColumn("count", poisson_quantile(F.col("mean"), F.col("p")))
    assert_rows_equal(
        actual,
        [
            *((*case, reference_poisson_quantile(*case)) for case in cases),
            (0.0, 0.999, 0),
        ],
    )


def test_sources_match_target_weights_with_poisson_counts(lopsided):
    mixed = mix_sources(
        lopsided, {"web": 1, "books": 2, None: 1, "absent": 9}, epochs=2
    ).toPandas()
    sizes = mixed.source.fillna("none").value_counts()
    for source, expected in {"web": 6000, "books": 12_000, "none": 6000}.items():
        assert abs(sizes[source] - expected) < 4 * math.sqrt(expected)
    counts = np.bincount(mixed.doc_id, minlength=12_000)
    assert counts[9000:11_000].var() == pytest.approx(6, rel=0.15)
    assert (counts[:9000] == 0).mean() == pytest.approx(math.exp(-2 / 3), abs=0.02)
    assert (mixed.groupby("doc_id")["copy"].max() + 1).tolist() == counts[
        counts > 0
    ].tolist()


def test_mix_is_shuffled_and_deterministic_for_a_given_seed(lopsided):
    mixed = mix_sources(lopsided)
    order = values(mixed, "doc_id")
    assert abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.05
    assert abs(np.corrcoef(order[1:], order[:-1])[0, 1]) < 0.05
    assert to_sorted_tuples(mix_sources(lopsided.repartition(7))) == to_sorted_tuples(
        mixed
    )
    assert Counter(values(mix_sources(lopsided, seed=1), "doc_id")) != Counter(order)
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(mixed)
    )


def test_skewed_source_mix_is_unchanged_without_broadcast(lopsided, request):
    expected = to_sorted_tuples(mix_sources(lopsided))
    request.getfixturevalue("as_if_huge")
    assert to_sorted_tuples(mix_sources(lopsided)) == expected


def test_partitions_are_balanced_and_sample_full_input_despite_skew(
    lopsided, as_if_huge
):
    skewed_docs = lopsided.withColumn(
        "doc_id", F.least("doc_id", F.lit(8000))
    ).repartition(32)
    by_partition = mix_sources(skewed_docs, temperature=1, epochs=2).groupBy(
        F.spark_partition_id()
    )
    _, sizes, min_ids = zip(
        *to_sorted_tuples(by_partition.agg(F.count("*"), F.min("doc_id")))
    )
    assert len(sizes) == 8 and max(sizes) < sum(sizes) / 5 and max(min_ids) < 100


def test_rates_apply_temperature_and_skip_sources_without_text(spark):
    rows = [
        (1, "x" * 90, None, "a"),
        (2, "x" * 10, None, None),
        (3, None, None, "blank"),
    ]
    expected = [("a", 90, 0.75, 75 / 90), (None, 10, 0.25, 2.5), ("blank", 0, 0.0, 0.0)]
    assert_rows_equal(compute_repetition_rates(create_df(spark, rows)), expected)
    assert mix_sources(create_df(spark, rows), {}).isEmpty()
    with pytest.raises(ValueError, match="not negative"):
        compute_repetition_rates(create_df(spark, rows), {"a": -1})


def test_single_document_can_be_upsampled_thousands_of_times(spark):
    copies = sorted(
        values(mix_sources(create_df(spark, ["only"]), epochs=3000), "copy")
    )
    assert copies == list(range(len(copies))) and abs(len(copies) - 3000) < 250


def test_duplicate_rows_get_same_copy_count(spark):
    single = values(mix_sources(create_df(spark, [(None, "x")]), epochs=9), "copy")
    duplicated = values(
        mix_sources(create_df(spark, [(None, "x")] * 2), epochs=9), "copy"
    )
    assert single and sorted(duplicated) == sorted(single * 2)
