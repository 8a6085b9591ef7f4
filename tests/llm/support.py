"""Helpers for building small test corpora. All texts, insults and credentials are synthetic."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import to_sorted_tuples

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
            "n_chars": pa.int64(),
        }
    ),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}

SYLLABLES = {
    "ka": "ka ki ku mo na ri shi ta to ya ze ko mi su".split(),
    "ol": "ol br en dr ul ast orn ig eth vel und sk ar".split(),
    "ie": "iè pé qui eau ço lle ain ré ou ge fa ché".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r ",
    "word",
    "Word  word\nWORD",
    "a b c\u0085d\x1ce",
    "İstanbul ß ǅ K 😀 日本語 é",
    "\x00 nul \x00",
    "12 34 !? --",
]

# Names of the output and intermediate columns used by the operators.
CONFLICTING_COLUMNS = (
    "score Digest keep_id node component first_id rank tie cuts outcome text_key words rate copy "
    "n_copies first_copy shuffle_key place n_tokens secrets rejected lang_pred size lot count "
    "tasks group_hash _salt _right_0 fingerprint_a"
).split()


def generate_text(rng: random.Random, n_words: int, lang: str = "ka") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` random word substitutions, insertions or deletions to the text."""
    words = text.split(" ")
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        new_word = f"x{rng.randrange(10**6)}"
        words[pos : pos + 1] = rng.choice([[new_word], [new_word, words[pos]], []])
    return " ".join(words)


def table(rows, name="documents") -> pa.Table:
    """Build an Arrow table from tuples (padded with nulls) or texts (using the index as ID)."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    schema = SCHEMAS[name]
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(spark, rows, name="documents", partitions=3):
    return spark.createDataFrame(table(rows, name)).repartition(partitions)


def write_corpus(folder, **tables) -> str:
    for name in SCHEMAS:
        pq.write_table(table(tables.get(name, []), name), f"{folder}/{name}.parquet")
    return str(folder)


def collect_by_doc_id(df, column):
    return dict(zip(*df.select("doc_id", column).toArrow().to_pydict().values()))


def assert_matches_sql(actual, query, data_dir):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.sql(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        expected = pa.table(conn.sql(query))
    actual = actual.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)
