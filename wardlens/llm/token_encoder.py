"""Batch encoding with a ``tokenizers`` model, tokenizing each distinct word only once.

A byte-level tokenizer pre-tokenizes text with a fixed regex and never merges across the splits.
Some split points can be detected from two adjacent bytes. Splitting there gives the same ids as
encoding the whole text, and most of the pieces are duplicates. Other tokenizers fall back to
encoding whole texts.
"""

import os
import re
import string
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, models, pre_tokenizers

from wardlens.llm.batches import slice_by_bytes

# The encoder clears its piece cache once the cached text exceeds this size.
REMEMBERED_BYTES = 24 * 1024 * 1024

_PUNCTUATION = ".,;:!?"

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_MAY_START_A_BLANK = b"\xc2\xe1\xe2\xe3"

_BYTES_PER_CALL = 64 * 1024
_PIECES_PER_STRING = 128


class TokenEncoder:
    """Encoder that loads a tokenizer from a JSON string and appends ``end_id`` to every text."""

    def __init__(self, tokenizer_json: str, end_id: int):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        vocabulary = tokenizer.get_vocab()
        added_tokens = tokenizer.get_added_tokens_decoder()
        n_ids = max(end_id, *vocabulary.values()) + 1
        self._end_id = end_id
        self.id_type = np.dtype("<u2" if n_ids <= 2**16 else "<u4")

        self._can_cut = _is_byte_level(tokenizer) and all(
            map(_is_never_split, added_tokens.values())
        )
        self._token_bytes = np.zeros(n_ids, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        unsafe_bytes = _MAY_START_A_BLANK + bytes(
            token.content.encode()[0] for token in added_tokens.values()
        )
        self._starts_word = ~_build_byte_mask(bytes(range(ord(" ") + 1)) + unsafe_bytes)
        self._is_alphanumeric = _build_byte_mask(
            (string.ascii_letters + string.digits).encode()
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text counts for one or more non-null texts."""
        texts = texts.cast(pa.string())
        ids, ends = (
            self._encode_by_piece(texts) if self._can_cut else self._encode_whole(texts)
        )
        return np.insert(ids, ends, self._end_id), np.diff(ends, prepend=0) + 1

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = [np.empty(0, self.id_type)]
        counts = []
        encode = self._tokenizer.encode_batch_fast
        for chunk in slice_by_bytes(texts, _BYTES_PER_CALL):
            id_lists = [
                encoding.ids
                for encoding in encode(
                    texts[chunk].to_pylist(), add_special_tokens=False
                )
            ]
            ids.append(np.fromiter(chain.from_iterable(id_lists), self.id_type))
            counts += map(len, id_lists)
        return np.concatenate(ids), np.cumsum(counts)

    def _encode_by_piece(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces, counts = [], []
        for chunk in slice_by_bytes(texts):
            bounds, is_split = self._safe_cuts(texts[chunk])
            is_split[bounds] = True
            split_points = np.flatnonzero(is_split)
            pieces.append(_view_with_offsets(texts[chunk], split_points))
            counts.append(np.diff(np.searchsorted(split_points, bounds)))
        dict_array = pa.chunked_array(pieces).dictionary_encode().combine_chunks()
        encoded = self._recall(dict_array.dictionary).take(dict_array.indices)
        ends = encoded.offsets.to_numpy()[np.cumsum(np.concatenate(counts))]
        return encoded.values.to_numpy(), ends

    def _forget(self) -> None:
        self._seen = pa.array([], pa.string())
        self._seen_ids = pa.array([], pa.list_(pa.from_numpy_dtype(self.id_type)))

    def _recall(self, pieces: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct pieces, encoding only the cache misses."""
        cache_idx = np.full(len(pieces), -1)
        hit_idx = pc.index_in(self._seen, pieces)
        cache_idx[hit_idx.drop_null().to_numpy()] = np.flatnonzero(hit_idx.is_valid())
        miss_idx = np.flatnonzero(cache_idx < 0)
        if len(miss_idx):
            cache_idx[miss_idx], uncached = len(self._seen) + np.arange(
                len(miss_idx)
            ), pieces.take(miss_idx)
            self._seen_ids = pa.concat_arrays(
                [self._seen_ids, self._encode_distinct(uncached)]
            )
            self._seen = pa.concat_arrays([self._seen, uncached])
        ids = self._seen_ids.take(cache_idx)
        if self._seen.nbytes > REMEMBERED_BYTES:
            self._forget()
        return ids

    def _encode_distinct(self, pieces: pa.Array) -> pa.ListArray:
        """Return each piece's ids, encoding pieces that meet at a safe split point as one string."""
        bounds, is_safe = self._safe_cuts(pieces)
        is_split = ~is_safe[bounds]
        is_split[::_PIECES_PER_STRING] = True
        ids, _ = self._encode_whole(_view_with_offsets(pieces, bounds[is_split]))
        offsets = np.searchsorted(np.cumsum(self._token_bytes[ids]), bounds, "right")
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def _safe_cuts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return text offsets and a mask of guaranteed token starts in the concatenated bytes."""
        offsets = _offsets(texts)
        content = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ]
        is_boundary, is_safe = np.zeros((2, len(content) + 1), bool)
        is_boundary[offsets - offsets[0]] = True
        space_idx = np.flatnonzero(
            (content[:-1] == ord(" ")) | (content[:-1] == ord("\n"))
        )
        space_idx = space_idx[
            self._starts_word[content[space_idx + 1]] & ~is_boundary[space_idx + 1]
        ]
        is_safe[space_idx] = is_safe[space_idx[content[space_idx] == ord("\n")] + 1] = (
            True
        )
        pre_punct_idx = np.flatnonzero(
            np.any([content[1:] == ord(char) for char in _PUNCTUATION], axis=0)
        )
        is_safe[pre_punct_idx[self._is_alphanumeric[content[pre_punct_idx]]] + 1] = True
        return offsets - offsets[0], is_safe


def _offsets(texts: pa.Array) -> np.ndarray:
    return np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset)


def _view_with_offsets(texts: pa.Array, split_points: np.ndarray) -> pa.Array:
    """Return a zero-copy view of the string data with new element offsets."""
    offsets = pa.py_buffer((split_points + _offsets(texts)[0]).astype(np.int32))
    return pa.Array.from_buffers(
        pa.string(), len(split_points) - 1, [None, offsets, texts.buffers()[2]]
    )


def _is_byte_level(tokenizer: Tokenizer) -> bool:
    """Check for byte-level BPE with the default regex and tokens that map exactly to input bytes."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and None not in map(model.token_to_id, pre_tokenizer.alphabet())
    )


def _is_never_split(token) -> bool:
    is_context_sensitive = token.lstrip or token.rstrip or token.single_word
    return not is_context_sensitive and not re.search(
        f"[^!-~]|[{_PUNCTUATION}]", token.content
    )


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))
