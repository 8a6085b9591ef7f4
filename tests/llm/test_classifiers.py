"""Tests for the language and toxicity models on held-out texts. All insults are synthetic."""

import random
import zlib
from itertools import product

import numpy as np
import pytest

from tests.llm.support import (
    SYLLABLES,
    collect_by_doc_id,
    apply_random_edits,
    create_df,
    generate_text,
)
from tests.support import to_sorted_tuples, values
from wardlens.llm import corpus, queries
from wardlens.llm.crf import ChainTagger
from wardlens.llm.language import fit_languages, identify_languages
from wardlens.llm.toxicity import fit_toxicity, score_toxicity
from wardlens.llm.training import sample_by_label

TOXIC_WORDS = ("blargh", "Snivwit", "zögnut")
CYRILLIC = str.maketrans("abdeghiklnorstuv", "абдегхиклнорстув")


def insert_toxic_words(rng, text, count):
    words = text.split()
    for _ in range(count):
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS))
    return " ".join(words)


def flagged(spark, model, texts):
    scored = score_toxicity(create_df(spark, texts), model)
    spans = collect_by_doc_id(scored, "toxic_spans")
    scores = collect_by_doc_id(scored, "score")
    assert all(0 <= score <= 1 for score in scores.values())
    return [
        (scores[i] >= 0.7, [text[span["start"] : span["end"]] for span in spans[i]])
        for i, text in enumerate(texts)
    ]


def test_sample_is_bounded_and_independent_of_duplicates_and_partitioning(spark):
    rows = [(f"{i:010d}", "big") for i in range(500)] + [("x" * 10, "big")] * 500
    rows += [("rare", "small"), (None, "small"), ("", "small"), ("no label", None)]
    examples = spark.createDataFrame(rows, "text string, label string")
    sample = to_sorted_tuples(sample_by_label(examples, "label", 95))
    assert sorted(row[1] for row in set(sample)) == ["big"] * 10 + ["small"]
    assert (
        to_sorted_tuples(sample_by_label(examples.repartition(5), "label", 95))
        == sample
    )


def test_crf_marginals_match_brute_force():
    rng = np.random.default_rng(5)
    for transition in (-4.0, 0.0, 6.0):
        tagger = ChainTagger(rng.normal(0, 2, 50), -2.0, transition)
        features = rng.integers(0, 50, (2, 10))
        linked = np.arange(10) % 7 != 0
        tag_sequences = np.array(list(product((0, 1), repeat=10)))
        pairs = tag_sequences[:, :-1] * tag_sequences[:, 1:] * linked[1:]
        emissions = tagger.weights[features].sum(axis=0) + tagger.bias
        potentials = np.exp(tag_sequences @ emissions + transition * pairs.sum(axis=1))
        unary, pairwise = tagger.marginals_with_pairs(features, linked)
        assert unary == pytest.approx(
            potentials @ tag_sequences / potentials.sum(), rel=1e-5
        )
        assert pairwise == pytest.approx(
            potentials @ pairs / potentials.sum(), rel=1e-5
        )
        assert tagger.marginals(features, linked) == pytest.approx(unary)


def test_learns_toxic_words_from_document_labels(spark):
    rng = random.Random(5)
    duplicated_text = insert_toxic_words(
        rng, f"{generate_text(rng, 90, 'ol')} bystander", 3
    )
    rows = [(generate_text(rng, 80), 0) for _ in range(400)] + [
        (None, 1),
        ("blargh", None),
    ]
    rows += [(insert_toxic_words(rng, generate_text(rng, 80), 2), 1) for _ in range(60)]
    rows += [(apply_random_edits(rng, duplicated_text, 1), 1) for _ in range(100)]
    model = fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    long_text = generate_text(rng, 150_000)
    texts = [
        "😀 İ you ZÖGNUT, ka (snivwit)",
        f"{long_text} blargh blargh",
        long_text,
        "bystander " * 3,
        None,
    ]
    expected = [
        (True, ["ZÖGNUT", "snivwit"]),
        (True, ["blargh blargh"]),
        *[(False, [])] * 3,
    ]
    assert flagged(spark, model, texts) == expected


def test_learns_toxic_phrases_of_benign_words_from_span_labels(spark):
    rng, rows = random.Random(6), []
    for _ in range(300):
        prefix = generate_text(rng, 10)
        suffix = generate_text(rng, 10)
        rows.append(
            (f"{prefix} damp turnip {suffix}", 1, [(len(prefix) + 1, len(prefix) + 12)])
        )
        rows.append(
            (
                f"{generate_text(rng, 9)} damp {generate_text(rng, 9)} turnip {generate_text(rng, 3)}",
                0,
                [],
            )
        )
    schema = "text string, toxic int, marked array<struct<start: long, end: long>>"
    model = fit_toxicity(spark.createDataFrame(rows, schema), spans="marked")
    texts = ["ka damp turnip ki", "ka damp ki turnip"]
    assert flagged(spark, model, texts) == [(True, ["damp turnip"]), (False, [])]


@pytest.mark.parametrize("rows", [[], [("fine words", 0)], [("?", 1), ("!", 0)]])
def test_flags_nothing_when_training_data_has_no_toxic_words(spark, rows):
    model = fit_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert flagged(spark, model, ["", "blargh " * 5000]) == [(False, [])] * 2


def test_toxicity_precision_and_recall_on_held_out_documents(spark, large_dir):
    scored = queries.toxicity_scores(spark, large_dir).drop("toxic_spans").toPandas()
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % i) % 3 == 1 for i in scored.doc_id
    ]
    assert scored.predicted.eq(scored.score >= 0.7).all()
    held_out = scored[scored.held_out].merge(corpus.labels(spark, large_dir).toPandas())
    true_pos = (held_out.predicted & held_out.toxic).sum()
    assert (
        true_pos >= 0.9 * held_out.toxic.sum()
        and true_pos >= 0.95 * held_out.predicted.sum()
    )


def test_learns_multi_script_languages_and_rejects_unknown_languages(spark):
    rng = random.Random(7)

    def make_samples(count, n_words):
        latin = [
            (generate_text(rng, n_words, lang), lang)
            for lang in ("ka", "ol")
            for _ in range(count)
        ]
        return latin + [
            (generate_text(rng, n_words, "ol").translate(CYRILLIC), "ol")
            for _ in range(count)
        ]

    train_rows = [
        *make_samples(40, 150),
        (None, "xx"),
        ("123", "xx"),
        (generate_text(rng, 99, "ie"), None),
    ]
    model = fit_languages(spark.createDataFrame(train_rows, "text string, lang string"))
    assert set(model.languages) == {"ka", "ol"} and model.languages.count("ol") > 1

    known = [*make_samples(5, 4), *make_samples(5, 300), *make_samples(1, 100_000)]
    unknown = [
        generate_text(rng, 200, "ie"),
        "日本語のテキスト",
        None,
        "",
        "12 + 34 = 46",
        "́",
    ]
    docs = create_df(
        spark, [text and text.upper() for text in [*dict(known), *unknown]]
    )
    predictions = identify_languages(docs, model)
    actual = to_sorted_tuples(
        predictions.select("doc_id", "lang_pred", "score", "rejected")
    )
    assert [(row[1], row[3]) for row in actual[: len(known)]] == [
        (lang, False) for _, lang in known
    ]
    assert all(row[1] in SYLLABLES and row[3] for row in actual[len(known) : -4])
    assert [row[1:] for row in actual[-4:]] == [("und", 0.0, True)] * 4


@pytest.mark.parametrize(
    "taught, lang", [([], "und"), ([(1, "one single text", "en")], "en")]
)
def test_rejects_only_non_text_with_minimal_training_data(spark, taught, lang):
    model = fit_languages(create_df(spark, taught))
    predictions = identify_languages(create_df(spark, ["some other text", "42"]), model)
    assert collect_by_doc_id(predictions, "lang_pred") == {0: lang, 1: "und"}
    assert collect_by_doc_id(predictions, "rejected") == {0: False, 1: True}


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    scored = queries.document_languages(spark, medium_dir).toPandas()
    scored = scored.merge(corpus.documents(spark, medium_dir).toPandas())
    assert scored.held_out.tolist() == [
        zlib.crc32(b"%d" % i) % 4 == 2 for i in scored.doc_id
    ]
    assert scored.score.between(0, 1).all() and scored.rejected.mean() < 0.002
    assert (scored.lang == scored.lang_pred)[scored.held_out].mean() >= 0.99
    assert len(scored) == len(values(corpus.documents(spark, medium_dir), "doc_id"))
