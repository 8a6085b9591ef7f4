"""Test token counts against the SentencePiece and Hugging Face unigram tokenizers."""

import random
from itertools import product
from pathlib import Path

import pytest
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto
from tokenizers import models

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_df,
    generate_text,
)
from wardlens.llm import corpus, queries, token_counts
from wardlens.llm.batches import get_tokenizer_path
from wardlens.llm.token_counts import WORD_MARK, UnigramCounter, count_tokens

Piece = ModelProto.SentencePiece


def build_unigram_model(scores, byte_fallback):
    """Build a serialized unigram model from a synthetic piece-to-score mapping."""
    model = ModelProto()
    model.trainer_spec.byte_fallback = byte_fallback
    model.normalizer_spec.remove_extra_whitespaces = False
    model.pieces.add(piece="<unk>", type=Piece.UNKNOWN)
    for byte in range(256 * byte_fallback):
        model.pieces.add(piece=f"<0x{byte:02X}>", type=Piece.BYTE)
    model.pieces.extend(
        Piece(piece=piece, score=score) for piece, score in scores.items()
    )
    return model.SerializeToString()


@pytest.fixture(scope="module")
def expected_count():
    model_bytes = Path(get_tokenizer_path(queries.PIECE_VOCABULARY)).read_bytes()
    pieces = [
        (entry.piece, entry.score)
        for entry in ModelProto.FromString(model_bytes).pieces
    ]
    unigram = models.Unigram(pieces, unk_id=0, byte_fallback=True)
    processor = SentencePieceProcessor(model_proto=model_bytes)
    return lambda text: len(unigram.tokenize(processor.normalize(text or "")))


@pytest.mark.parametrize("byte_pieces", [False, True])
@pytest.mark.parametrize("across_words", [False, True])
@pytest.mark.parametrize("seed", range(5))
def test_counts_match_sentencepiece_for_ties_and_unknown_characters(
    seed, across_words, byte_pieces
):
    rng = random.Random(seed)
    suffix_chars = "abc" + WORD_MARK * across_words
    pieces = [
        "".join(p)
        for n in (1, 2, 3)
        for p in product("abc" + WORD_MARK, *[suffix_chars] * n)
    ]
    # Length-based scores create ties between segmentations with different token counts.
    vocab = [*rng.sample(pieces, 40), "a", "b", WORD_MARK]
    scores = {piece: -len(piece) - rng.randrange(2) for piece in vocab}
    model = build_unigram_model(scores, byte_pieces)
    counter = UnigramCounter(model)
    processor = SentencePieceProcessor(model_proto=model)
    texts = [
        "".join(rng.choices("aaabbbcc  é", k=rng.randrange(40))) for _ in range(500)
    ]
    assert list(map(counter.count, texts)) == list(map(len, processor.encode(texts)))


def test_word_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(token_counts, "REMEMBERED_WORDS", 10)
    counter = UnigramCounter(build_unigram_model({"a": -1, WORD_MARK: -1}, False))
    assert counter.count(" ".join("a" * n for n in range(1, 100))) == sum(range(2, 101))
    assert len(counter) <= 10


def test_counts_tokens_in_edge_case_and_long_texts(spark, expected_count):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" * 50_000,
        " " * 70 + "x",
        generate_text(random.Random(2), 100_000),
        "𠀀𠀁",
    ]
    counts_df = count_tokens(
        create_df(spark, texts), get_tokenizer_path(queries.PIECE_VOCABULARY)
    )
    assert collect_by_doc_id(counts_df, "n_tokens") == dict(
        enumerate(map(expected_count, texts))
    )


def test_token_counts_query_covers_every_document(spark, small_dir, expected_count):
    texts = collect_by_doc_id(corpus.documents(spark, small_dir), "text")
    expected = {doc_id: expected_count(text) for doc_id, text in texts.items()}
    assert (
        collect_by_doc_id(queries.token_counts(spark, small_dir), "n_tokens")
        == expected
    )
