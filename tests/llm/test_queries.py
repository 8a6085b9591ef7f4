"""Tests for every query, operator and pipeline stage on sample, edge-case and empty corpora."""

import random
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    apply_random_edits,
    create_df,
    generate_text,
    write_corpus,
)
from tests.support import settings, to_sorted_tuples, values
from wardlens.llm import corpus, queries, queries_sql
from wardlens.llm.batches import get_tokenizer_path
from wardlens.llm.exact_dedup import drop_exact_copies
from wardlens.llm.language import fit_languages, identify_languages
from wardlens.llm.mixing import mix_sources
from wardlens.llm.secret_scan import find_secrets
from wardlens.llm.substring_dedup import remove_repeats
from wardlens.llm.token_counts import count_tokens
from wardlens.llm.toxicity import fit_toxicity, score_toxicity
from wardlens.scratch import stage_to_parquet

# Expected leading columns of each query's output schema.
EXPECTED_SCHEMAS = {
    "token_shards": "doc_id:bigint,start:bigint,n_tokens:bigint,ids_crc32:bigint",
    "token_counts": "doc_id:bigint,n_tokens:bigint",
    "exact_duplicates": "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256",
    "secret_spans": "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string",
    "toxicity_scores": "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    "source_mix": "doc_id:bigint,text:string,lang:string,source:string,n_chars:bigint",
    "document_languages": "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    "repeated_passages": "doc_id:bigint,n_words:bigint,n_removed:bigint,kept_sha256:string",
    "contaminated_documents": "doc_id:bigint,item_id:bigint",
    "near_duplicates": "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean",
}
QUERIES_WITH_SQL = [
    name for name in EXPECTED_SCHEMAS if hasattr(queries_sql, name.upper())
]


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    """Write clean documents (IDs below 100), then duplicates, a benchmark leak and edge cases."""
    rng = random.Random(11)
    item = generate_text(rng, 30)
    langs = ("ka", "ol", "ka", None)
    rows = [
        (i, generate_text(rng, 120, langs[i % 4] or "ka"), langs[i % 4], "web")
        for i in range(90)
    ]
    rows += [(i, generate_text(rng, 120), "ka", None) for i in range(90, 99)]
    rows += [(99, generate_text(rng, 30_000), "ka", "books"), (100, *rows[0][1:])]
    rows += [
        (101, apply_random_edits(rng, rows[1][1], 1), "ol"),
        (102, f"{generate_text(rng, 500)} {item}", "ka"),
    ]
    rows += [(200 + i, text, None, "odd") for i, text in enumerate(EDGE_CASE_TEXTS * 2)]
    labels = [(0, 1, 1), (2, None, 0), (3, 1, None), (200, 0, 1), (999, 0, 0)]
    tables = {"documents": rows, "labels": labels, "benchmark": [item, None, ""]}
    return write_corpus(tmp_path_factory.mktemp("odd-corpus"), **tables)


@pytest.fixture(scope="module")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


def create_df_with_conflicting_columns(spark):
    """Create edge-case, duplicate and null rows with column names that operators also use."""
    text = generate_text(random.Random(1), 60)
    rows = [
        *EDGE_CASE_TEXTS,
        *[(50, text, "ka", "web")] * 2,
        (None, text),
        (None, None),
    ]
    extra_cols = {name: F.lit(name) for name in CONFLICTING_COLUMNS} | {
        "a.b`": F.create_map(F.lit(1), F.lit(2))
    }
    return create_df(spark, rows).withColumns(extra_cols)


def assert_columns_preserved(result, replaced=()):
    preserved = [name for name in CONFLICTING_COLUMNS if name not in replaced]
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    assert set(to_sorted_tuples(stage_to_parquet(result).select(*preserved))) == {
        tuple(preserved)
    }


@pytest.mark.parametrize("source", ["medium_dir", "odd_corpus"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_results_match_reference_sql(spark, request, name, source):
    data_dir = request.getfixturevalue(source)
    result = getattr(queries, name)(spark, data_dir)
    assert_matches_sql(result, getattr(queries_sql, name.upper()), data_dir)


@pytest.mark.parametrize("name", EXPECTED_SCHEMAS)
def test_empty_corpus_returns_expected_schema_and_no_rows(spark, empty_corpus, name):
    df = getattr(queries, name)(spark, empty_corpus)
    assert (
        df.schema.simpleString().startswith(f"struct<{EXPECTED_SCHEMAS[name]}")
        and not df.collect()
    )


@pytest.mark.parametrize(
    "name", sorted(set(EXPECTED_SCHEMAS) - {"source_mix", *QUERIES_WITH_SQL})
)
def test_each_edge_case_document_yields_one_row_without_nulls(spark, odd_corpus, name):
    result = getattr(queries, name)(spark, odd_corpus).toArrow()
    all_ids = values(corpus.documents(spark, odd_corpus), "doc_id")
    assert sorted(result["doc_id"].to_pylist()) == all_ids
    assert not any(column.null_count for column in result.columns)


@pytest.mark.parametrize("name", ["toxicity_scores", "document_languages"])
def test_held_out_labels_do_not_leak_into_predictions(spark, small_dir, tmp_path, name):
    docs = corpus.documents(spark, small_dir)
    labels = corpus.labels(spark, small_dir)
    wrong_lang = F.when(corpus.in_fold(2, 4), "xx").otherwise(F.col("lang"))
    wrong_label = F.when(corpus.in_fold(1, 3), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    docs = docs.withColumns({"lang": wrong_lang, "source": F.lit("other")})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.withColumn("toxic", wrong_label).write.parquet(f"{tmp_path}/labels.parquet")
    before, after = (
        getattr(queries, name)(spark, str(path)) for path in (small_dir, tmp_path)
    )
    assert sorted(before.collect()) == sorted(after.collect())


@pytest.mark.parametrize(
    "operator, replaced",
    [
        (drop_exact_copies, ()),
        (remove_repeats, ()),
        (find_secrets, ["secrets"]),
        (partial(mix_sources, epochs=5), ["copy", "shuffle_key"]),
        (
            lambda docs: count_tokens(
                docs, get_tokenizer_path(queries.PIECE_VOCABULARY)
            ),
            ["n_tokens"],
        ),
        (
            lambda docs: identify_languages(docs, fit_languages(docs)),
            ["lang_pred", "score", "rejected"],
        ),
        (
            lambda docs: score_toxicity(
                docs, fit_toxicity(docs.withColumn("toxic", F.lit(0)))
            ),
            ["score"],
        ),
    ],
)
def test_operators_overwrite_only_their_output_columns(spark, operator, replaced):
    assert_columns_preserved(
        operator(create_df_with_conflicting_columns(spark)), replaced
    )


@pytest.mark.parametrize("huge", [False, True])
@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES[:-1]).values())
def test_stages_preserve_input_schema(spark, request, odd_corpus, stage, huge):
    if huge:
        request.getfixturevalue("as_if_huge")
    docs = create_df_with_conflicting_columns(spark)
    result = stage(spark, docs, odd_corpus)
    assert result.dtypes == docs.dtypes
    assert_columns_preserved(result)


def test_token_output_stage_writes_every_row(spark, odd_corpus):
    docs = create_df_with_conflicting_columns(spark)
    index = corpus_pipeline.write_tokens(spark, docs, odd_corpus)
    assert Counter(values(index, "doc_id")) == Counter(values(docs, "doc_id"))


def test_token_files_reflect_every_pipeline_stage(spark, odd_corpus, tmp_path):
    docs = corpus.documents(spark, odd_corpus)
    stage_id_counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage_to_parquet(stage(spark, docs, odd_corpus))
        stage_id_counts.append(Counter(values(docs, "doc_id")))
    lang_filtered, deduped, decontaminated, mixed = stage_id_counts
    assert set(range(103)) <= set(lang_filtered) and not {200, 201, 202, 209} & set(
        lang_filtered
    )
    assert {i for i in lang_filtered - deduped if i < 200} == {100, 101}
    assert set(deduped - decontaminated) == {102}
    assert set(mixed) < set(decontaminated) and max(mixed.values()) > 1

    with settings(spark, {"spark.wardlens.tokenFolder": str(tmp_path)}):
        index = corpus_pipeline.run(spark, odd_corpus)
    order = values(index.orderBy("start"), "doc_id")
    assert Counter(order) == mixed and order != sorted(order)
    total_bytes = sum(file.stat().st_size for file in tmp_path.glob("shards/*.ids"))
    assert total_bytes == 2 * sum(values(index, "n_tokens"))


def test_pipeline_handles_empty_corpus(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
