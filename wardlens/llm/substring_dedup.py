"""Exact substring deduplication using shared recompression symbols as anchors.

Shuffling a hash for every window would move several times the size of the corpus. Instead:

1. Recompression assigns each window an anchor, which identical windows share. The range from an
   anchor's first window to its last forms a *segment*, giving about one row per six words.
2. Segments are grouped by anchor. A segment with a unique anchor has no duplicates. If a segment
   has the same words as an earlier one, all its windows are duplicates.
3. Where different segments share an anchor, such as at the edges of a duplicated passage, their
   windows are verified individually.

Segments and windows are compared using 128 bits of hash. Each task resolves its segments locally
first and emits one row per anchor, so a passage that occurs in most documents does not cause skew.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.columns import get_unused_column_name
from wardlens.llm.batches import slice_by_bytes
from wardlens.llm.corpus import spread, text_or_empty
from wardlens.llm.hashing import RangeHashes, mix64, hash_words
from wardlens.llm.recompression import find_window_anchors
from wardlens.operators.joins import KeySet, look_up
from wardlens.scratch import stage_to_parquet

WINDOW_SIZE = 20

_DOCUMENT_KEY = ["rank", "tie"]
_OPEN, _UNSURE, _REPEAT = 0, 1, 2

# Sentinel that replaces the hash of a segment already resolved within its task.
_RESOLVED = 0

_SEGMENT_DTYPE = np.dtype(
    [(name, "i8") for name in ("anchor", "segment", *_DOCUMENT_KEY)]
    + [("start", "i4"), ("n_windows", "i4"), ("state", "i1")]
)
_SEGMENT_SCHEMA = "anchor long, segment long, rank long, tie long, start int, n_windows int, state byte"
_IS_WHITESPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def remove_repeats(docs: DataFrame, window: int = WINDOW_SIZE) -> DataFrame:
    """Remove from ``text`` every word in a window that duplicates an earlier window.

    Words are split on ASCII whitespace and compared exactly. Earlier means in a document with a
    smaller id, or at a lower offset in the same document; windows are evaluated on the original
    input. Each word is removed with its trailing whitespace, and everything else is preserved. Adds
    ``n_words`` (before removal), ``n_removed`` and ``removed``, the zero-based, end-exclusive
    (``start``, ``end``) ranges of removed words.

    Null text stays null and has no words. Different texts with the same id are ordered by hash.
    Rows with the same id and text are treated as one document and get the same result.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    join_keys = [get_unused_column_name(docs, key) for key in _DOCUMENT_KEY]
    ranges_col = get_unused_column_name(docs, "cuts")
    keyed = spread(docs).withColumns(dict(zip(join_keys, _build_document_key(docs))))
    duplicates = _find_duplicate_ranges(
        keyed.select(*join_keys, _valid_utf8_text()).toDF(*_DOCUMENT_KEY, "text"),
        window,
    )
    duplicates = duplicates.toDF(*join_keys, ranges_col)
    joined = look_up(keyed, duplicates, join_keys, "left")

    result_col = get_unused_column_name(joined, "outcome")
    remove_udf = F.arrow_udf(
        _remove_ranges_from_texts, "text string, n_words long, n_removed long"
    )
    ranges = F.coalesce(
        ranges_col, F.array().cast(duplicates.schema[ranges_col].dataType)
    )
    deduplicated = joined.withColumn(
        result_col, F.explode(F.array(remove_udf(_valid_utf8_text(), ranges)))
    )
    output_cols = {
        "text": F.coalesce(F.col(result_col)["text"], "text"),
        "n_words": F.col(result_col)["n_words"],
        "n_removed": F.col(result_col)["n_removed"],
        "removed": ranges,
    }
    return deduplicated.withColumns(output_cols).drop(
        *join_keys, ranges_col, result_col
    )


def _find_duplicate_ranges(texts: DataFrame, window: int) -> DataFrame:
    """Return the word ranges to remove for each document that contains duplicates."""
    segments = texts.mapInArrow(partial(_generate_segments, window), _SEGMENT_SCHEMA)
    flagged = stage_to_parquet(_group_segments_by_document(segments))

    candidates = flagged.where(F.size("unsure") > 0).select(*_DOCUMENT_KEY, "unsure")
    candidate_texts = (
        KeySet(candidates, _DOCUMENT_KEY).members(texts).dropDuplicates(_DOCUMENT_KEY)
    )
    window_hashes = candidate_texts.join(
        candidates.hint("merge"), _DOCUMENT_KEY
    ).mapInArrow(
        partial(_hash_candidate_windows, window),
        "digest binary, rank long, tie long, start long",
    )
    # Join back only each window's first occurrence, to avoid a skewed join on frequent windows.
    first_occurrences = (
        window_hashes.groupBy("digest")
        .agg(F.min(F.struct(*_DOCUMENT_KEY, "start")).alias("first"))
        .select("first.*")
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.collect_list("start").alias("firsts"))
    )
    schema = "rank long, tie long, removed array<struct<start: long, end: long>>"
    resolved = flagged.join(first_occurrences, _DOCUMENT_KEY, "left")
    return stage_to_parquet(
        resolved.mapInArrow(partial(_merge_duplicate_ranges, window), schema)
    )


def _valid_utf8_text() -> Column:
    return F.make_valid_utf8(text_or_empty())


def _build_document_key(docs: DataFrame) -> list[Column]:
    """Build a two-column composite key that identifies and orders the documents.

    If the ids are unique, the tiebreaker is a constant 0 that takes no space in a compressed shuffle.
    """
    rank = F.coalesce(F.col("doc_id").cast("long"), F.lit(np.iinfo(np.int64).max))
    has_unique_ids = docs.groupBy(rank).count().where("count > 1").isEmpty()
    return [
        rank,
        F.lit(0).cast("long") if has_unique_ids else F.xxhash64(text_or_empty()),
    ]


def _to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def _generate_segments(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        segments = [
            _segment_documents(batch[chunk], window)
            for chunk in slice_by_bytes(batch["text"])
        ]
        resolved = _resolve_segments_in_batch(np.concatenate(segments))
        yield pa.record_batch({name: resolved[name] for name in _SEGMENT_DTYPE.names})


def _segment_documents(docs: pa.RecordBatch, window: int) -> np.ndarray:
    words_by_doc = [text.split() for text in _to_utf8_bytes(docs["text"])]
    word_hashes = hash_words(list(chain.from_iterable(words_by_doc)))
    word_counts = np.array([len(words) for words in words_by_doc])
    doc_idx = np.repeat(np.arange(len(word_counts)), word_counts)

    anchor_starts, anchor_ends = find_window_anchors(word_hashes, window)
    window_starts = np.flatnonzero(
        doc_idx[: len(anchor_starts)] == doc_idx[window - 1 :]
    )
    anchors = (anchor_starts * window + anchor_ends)[window_starts]
    anchor_order = np.argsort(anchors, kind="stable")
    group_bounds = np.flatnonzero(np.diff(anchors[anchor_order], prepend=-1, append=-1))
    segment_starts = window_starts[anchor_order[group_bounds[:-1]]]
    n_windows = window_starts[anchor_order[group_bounds[1:] - 1]] - segment_starts + 1

    hash_range = RangeHashes(word_hashes)
    segments = np.zeros(len(segment_starts), _SEGMENT_DTYPE)
    segments["anchor"] = hash_range(
        anchor_starts[segment_starts], anchor_ends[segment_starts]
    ).view(np.int64)
    segments["segment"] = hash_range(
        segment_starts, segment_starts + n_windows + window - 1
    ).view(np.int64)
    for key in _DOCUMENT_KEY:
        segments[key] = docs[key].to_numpy()[doc_idx[segment_starts]]
    segments["start"] = (
        segment_starts - (np.cumsum(word_counts) - word_counts)[doc_idx[segment_starts]]
    )
    segments["n_windows"] = n_windows
    return segments


def _resolve_segments_in_batch(segments: np.ndarray) -> np.ndarray:
    """Flag duplicates within the batch, and re-key all but the first segment of each anchor."""
    _, anchor_idx, counts = np.unique(
        segments["anchor"], return_inverse=True, return_counts=True
    )
    shared_idx = np.flatnonzero(counts[anchor_idx] > 1)
    sort_keys = ("anchor", "segment", *_DOCUMENT_KEY, "start")
    shared_idx = shared_idx[
        np.lexsort([segments[key][shared_idx] for key in reversed(sort_keys)])
    ]
    shared = segments[shared_idx]

    def is_group_start(*fields: str) -> np.ndarray:
        changed = np.any(
            [shared[field][1:] != shared[field][:-1] for field in fields], axis=0
        )
        return np.append(True, changed)[: len(shared)]

    new_anchor = is_group_start("anchor")
    new_segment = is_group_start(*sort_keys[:2])
    new_position = is_group_start(*sort_keys)
    group_ids = np.cumsum(new_anchor)
    shared["state"][
        new_segment & (np.bincount(group_ids, new_segment)[group_ids] > 1)
    ] = _UNSURE
    shared["state"][new_position & ~new_segment] = _REPEAT
    salt = mix64((shared["tie"] + shared["rank"]).view(np.uint64)).view(np.int64)
    shared["anchor"] = np.where(new_anchor, shared["anchor"], salt + shared["start"])
    shared["segment"][~new_anchor] = _RESOLVED
    segments[shared_idx] = shared
    return np.delete(segments, shared_idx[~new_position])


def _group_segments_by_document(segments: DataFrame) -> DataFrame:
    """Collect each document's ``repeated`` and ``unsure`` segments as packed (start, n_windows)."""
    position_cols = [*_DOCUMENT_KEY, "start"]
    segment = F.col("segment")
    anchor_window = Window.partitionBy("anchor").orderBy(segment, *position_cols)
    unbounded_window = anchor_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    previous_position = F.struct(
        *(F.lag(name).over(anchor_window).alias(name) for name in position_cols)
    )
    is_duplicate = (
        (segment != _RESOLVED)
        & (segment == F.lag(segment).over(anchor_window))
        & (F.struct(*position_cols) != previous_position)
    )
    is_ambiguous = F.min(segment).over(unbounded_window) != F.max(segment).over(
        unbounded_window
    )
    is_ambiguous |= F.max("state").over(unbounded_window) != _OPEN
    state = F.when(is_duplicate | (F.col("state") == _REPEAT), _REPEAT).when(
        is_ambiguous, _UNSURE
    )
    flagged = segments.withColumn("state", state).where("state IS NOT NULL")

    def collect_segments(target_state: int) -> Column:
        packed = F.shiftleft(F.col("start").cast("long"), 32) + F.col("n_windows")
        return F.collect_set(F.when(F.col("state") == target_state, packed))

    return flagged.groupBy(*_DOCUMENT_KEY).agg(
        collect_segments(_REPEAT).alias("repeated"),
        collect_segments(_UNSURE).alias("unsure"),
    )


def _window_starts(segments: pa.ListScalar) -> np.ndarray:
    segment_starts, n_windows = np.divmod(segments.values.to_numpy(), 2**32)
    offsets = np.cumsum(n_windows) - n_windows
    return np.repeat(segment_starts - offsets, n_windows) + np.arange(n_windows.sum())


def _hash_candidate_windows(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[chunk] for batch in batches for chunk in slice_by_bytes(batch["text"])
    ):
        starts = list(map(_window_starts, docs["unsure"]))
        digests = [
            xxhash.xxh3_128_digest(b" ".join(words[start : start + window]))
            for words, doc_starts in zip(
                map(bytes.split, _to_utf8_bytes(docs["text"])), starts
            )
            for start in doc_starts.tolist()
        ]
        doc_idx = np.repeat(np.arange(len(docs)), list(map(len, starts)))
        keys = {key: docs[key].take(doc_idx) for key in _DOCUMENT_KEY}
        yield pa.record_batch(
            {"digest": digests, **keys, "start": np.concatenate(starts)}
        )


def _merge_duplicate_ranges(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    ranges_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
    for batch in batches:
        removed = []
        for duplicates, candidates, first_starts in zip(
            batch["repeated"], batch["unsure"], batch["firsts"]
        ):
            verified = _window_starts(candidates)
            if first_starts.is_valid:
                verified = verified[
                    ~np.isin(verified, first_starts.values.to_numpy(), kind="table")
                ]
            starts = np.sort(np.append(_window_starts(duplicates), verified))
            gaps = np.flatnonzero(np.diff(starts) > window)
            first_starts, last_starts = [*starts[:1], *starts[gaps + 1]], [
                *starts[gaps],
                *starts[-1:],
            ]
            removed.append(
                [
                    (first, last + window)
                    for first, last in zip(first_starts, last_starts)
                ]
            )
        ranges = batch.select(_DOCUMENT_KEY).append_column(
            "removed", pa.array(removed, ranges_type)
        )
        yield ranges.filter(pa.array(map(bool, removed), pa.bool_()))


def _remove_ranges_from_texts(texts: pa.Array, removed: pa.Array) -> pa.Array:
    result_type = pa.struct(
        {"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}
    )
    results = (
        map(
            _remove_word_ranges,
            _to_utf8_bytes(texts[chunk]),
            removed[chunk].to_pylist(),
        )
        for chunk in slice_by_bytes(texts)
    )
    return pa.array(list(chain.from_iterable(results)), result_type)


def _remove_word_ranges(
    text: bytes, ranges: list[dict]
) -> tuple[bytes | None, int, int]:
    """Return the remaining text (None if unchanged), original word count and removed word count."""
    if not ranges:
        return None, len(text.split()), 0
    is_whitespace = _IS_WHITESPACE.take(np.frombuffer(b" " + text, np.uint8))
    offsets = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
    )
    bounds = [
        0,
        *(offsets[span[field]] for span in ranges for field in ("start", "end")),
        len(text),
    ]
    remaining_text = b"".join(
        text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return (
        remaining_text,
        len(offsets) - 1,
        sum(span["end"] - span["start"] for span in ranges),
    )
