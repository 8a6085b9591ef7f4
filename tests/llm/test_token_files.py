"""Round-trip tests for token files, using full-text tokenization as the reference."""

import math
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    create_df,
    generate_text,
    table,
)
from tests.support import to_sorted_tuples, values
from wardlens.llm import corpus, queries, token_encoder
from wardlens.llm.batches import get_tokenizer_path
from wardlens.llm.elias_fano import EliasFano
from wardlens.llm.token_encoder import TokenEncoder
from wardlens.llm.token_files import TokenShard, read_token_files, write_token_files

FRAGMENTS = [" ", "  ", "\n", "\n\n", "\t", "\r", " ", " ", "　", "\x1c", "\x00"]
FRAGMENTS += [
    "a",
    "The",
    "é",
    "日本",
    "😀",
    "1",
    "'s",
    "'",
    ".",
    ",",
    "!?",
    "-",
    "<",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return get_tokenizer_path(queries.BYTE_LEVEL_TOKENIZER)


@pytest.fixture(scope="module")
def encoder(path):
    return TokenEncoder(Path(path).read_text("utf-8"), 0)


@pytest.fixture(scope="module")
def ids_of(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def stored(spark, output_dir):
    rows = to_sorted_tuples(
        read_token_files(spark, str(output_dir)).select(
            "start", "doc_id", "n_tokens", "ids"
        )
    )
    assert [row[0] for row in rows] == [0, *accumulate(row[2] for row in rows)][:-1]
    return [(doc_id, np.frombuffer(ids, "<u4").tolist()) for _, doc_id, _, ids in rows]


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 3) | st.integers(0, 2**50), max_size=40), st.integers(1, 30)
)
def test_elias_fano_round_trip_and_range_access(gaps, repeats):
    expected = list(accumulate(gaps * repeats))
    encoded = EliasFano.from_bytes(EliasFano.of(expected).to_bytes())
    assert list(encoded) == expected
    if len(expected) > 2:
        assert encoded.between(1, len(expected) - 1).tolist() == expected[1:-1]


def test_elias_fano_size_is_near_optimal():
    offsets = np.cumsum(np.random.default_rng(1).geometric(1 / 1300, 100_000))
    bits_per_offset = 8 * len(EliasFano.of(offsets).to_bytes()) / len(offsets)
    assert bits_per_offset < math.log2(offsets[-1] / len(offsets)) + 2.2


def test_elias_fano_rejects_decreasing_values_and_truncated_data():
    with pytest.raises(ValueError, match="rise"):
        EliasFano.of([3, 2])
    with pytest.raises(ValueError, match="whole"):
        EliasFano.from_bytes(EliasFano.of(range(0, 900, 9)).to_bytes()[:-1])


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_piecewise_encoding_matches_full_text_tokenization(encoder, ids_of, texts):
    ids, counts = encoder.encode(pa.array(["skipped", *texts])[1:])
    actual = [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert actual == list(map(ids_of, texts))


def test_cache_eviction_does_not_change_token_ids(encoder, ids_of, monkeypatch):
    monkeypatch.setattr(token_encoder, "REMEMBERED_BYTES", 2000)
    for text in (generate_text(random.Random(seed), 100) for seed in range(10)):
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)


def test_documents_round_trip_in_id_order_across_shards(
    spark, path, ids_of, tmp_path, as_if_huge
):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 200_000),
        *(generate_text(rng, n) for n in range(120)),
    ]
    rows = [(2**40 - 7 * i if i % 2 else -i, text) for i, text in enumerate(texts)]
    rows += [rows[-1], (None, "no id")]
    write_token_files(create_df(spark, rows), f"{tmp_path}/a b", path, shard_ids=600)
    assert len(list(tmp_path.glob("a b/shards/*.ids"))) > 25
    sorted_rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    assert stored(spark, tmp_path / "a b") == [
        (i, ids_of(text)) for i, text in sorted_rows
    ]


def test_unsorted_shard_preserves_input_order_and_is_readable_without_spark(
    spark, path, ids_of, tmp_path
):
    rows = [(i, f"text {i}") for i in random.Random(2).sample(range(700), 700)]
    docs_df = spark.createDataFrame(table(rows)).coalesce(1)
    write_token_files(docs_df, str(tmp_path), path, sort_by_id=False)
    (shard_name,) = values(spark.read.parquet(f"{tmp_path}/manifest"), "name")
    shard = TokenShard(f"{tmp_path}/shards", shard_name, 2)
    assert shard.doc_ids().to_pylist() == [i for i, _ in rows]
    assert [shard[i].tolist() for i in (0, 256, 699)] == [
        ids_of(rows[i][1]) for i in (0, 256, 699)
    ]


def test_ignores_uncommitted_shards_and_rejects_overwrite(
    spark, path, ids_of, tmp_path
):
    (tmp_path / "shards").mkdir()
    # Simulate a partial shard left by an executor that failed mid-write.
    (tmp_path / "shards/000000-0000-lost.ids").write_bytes(b"\1\2\3")
    write_token_files(create_df(spark, ["one"]), str(tmp_path), path)
    with pytest.raises(FileExistsError):
        write_token_files(create_df(spark, ["two"]), str(tmp_path), path)
    assert stored(spark, tmp_path) == [(0, ids_of("one"))]


def test_supports_other_tokenizers_and_32_bit_ids(spark, tmp_path):
    path = get_tokenizer_path("word_bpe_49k.json")
    write_token_files(
        create_df(spark, EDGE_CASE_TEXTS), str(tmp_path), path, end_id=70_000
    )
    encode = Tokenizer.from_file(path).encode
    expected = [
        [*encode(text or "", add_special_tokens=False).ids, 70_000]
        for text in EDGE_CASE_TEXTS
    ]
    assert stored(spark, tmp_path) == list(enumerate(expected))


def test_token_shards_query_returns_document_offsets_and_checksums(
    spark, small_dir, ids_of
):
    expected, offset = [], 0
    for doc_id, text in sorted(
        collect_by_doc_id(corpus.documents(spark, small_dir), "text").items()
    ):
        ids = np.array(ids_of(text), "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids.tobytes())))
        offset += len(ids)
    assert to_sorted_tuples(queries.token_shards(spark, small_dir)) == expected
