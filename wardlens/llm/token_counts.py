"""Unigram token counting without materialising the tokens.

An Aho-Corasick automaton finds every vocabulary piece that occurs in a word. A Viterbi pass tracks
only the best score and its piece count at each position, so it needs no lattice, back-pointers or
list of ids.

Counts match the Unigram model of the ``tokenizers`` library. Scores are summed in double precision,
and ties are broken in favour of the path with the longest last piece. An out-of-vocabulary
character scores 10 below the lowest-scoring piece. It costs one token per UTF-8 byte if the model
has byte fallback; otherwise consecutive unknown characters count as one token. SentencePiece uses
the same rules but sums in single precision, so rounding may lead it to a different segmentation.
"""

import heapq
import math
import re
from functools import partial
from operator import itemgetter
from pathlib import Path

import ahocorasick
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from wardlens.llm.batches import annotate

WORD_MARK = "\u2581"
UNKNOWN_PENALTY = 10.0

# Limits of the per-task count cache: number of entries, and word length in characters.
REMEMBERED_WORDS = 500_000
REMEMBERED_LENGTH = 64

_WORD = re.compile(f"{WORD_MARK}+[^{WORD_MARK}]*|[^{WORD_MARK}]+")


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add ``n_tokens``, excluding BOS and EOS tokens. The count is 0 for null or empty text.

    ``model_path`` is a SentencePiece model, which supplies the normalisation, the pieces and their
    scores. A BPE model is also treated as a unigram vocabulary, so the count reflects its
    best-scoring segmentation rather than its merges. Executors do not need a copy of the file.
    """
    return annotate(
        docs, partial(UnigramCounter, Path(model_path).read_bytes()), "n_tokens long"
    )


class UnigramCounter(dict):
    """Cache of token counts by word, computed lazily on first lookup."""

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        ids = range(processor.get_piece_size())
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
            processor.is_byte,
        )
        regular_ids = [i for i in ids if not any(check(i) for check in special_checks)]
        scores = dict(
            zip(processor.id_to_piece(regular_ids), processor.get_score(regular_ids))
        )

        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score, 1))
        self._pieces.make_automaton()
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._has_bytes = any(map(processor.is_byte, ids))
        self._splits_into_words = WORD_MARK in scores and all(
            map(_WORD.fullmatch, scores)
        )

    def __call__(self, texts: list[str]) -> list[tuple[int]]:
        return [(self.count(text),) for text in texts]

    def count(self, text: str) -> int:
        """Count the tokens in a text, word by word if no piece can cross a word boundary."""
        normalized = self._processor.normalize(text)
        words = _WORD.findall(normalized) if self._splits_into_words else [normalized]
        return sum(map(self.__getitem__, words))

    def __missing__(self, word: str) -> int:
        count = self._viterbi(word)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        if len(word) <= REMEMBERED_LENGTH:
            self[word] = count
        return count

    def _viterbi(self, word: str) -> int:
        # Entry i describes the best path ending at character i; the last entry is the empty path.
        best_scores = [-math.inf] * len(word) + [0.0]
        counts = [0] * (len(word) + 1)
        transitions = self._pieces.iter(word)
        if not self._characters.issuperset(word):
            transitions = heapq.merge(
                transitions, self._unknown_steps(word), key=itemgetter(0)
            )
        last_unknown_idx = None
        # Transitions are ordered by end index, longest first, so a strict comparison keeps the
        # longest piece on ties.
        for end_idx, (length, score, n_tokens) in transitions:
            score += best_scores[end_idx - length]
            if score > best_scores[end_idx]:
                if n_tokens is None:
                    n_tokens = int(last_unknown_idx != end_idx - 1)
                    last_unknown_idx = end_idx
                best_scores[end_idx], counts[end_idx] = (
                    score,
                    counts[end_idx - length] + n_tokens,
                )
        return counts[len(word) - 1]

    def _unknown_steps(self, word: str):
        for i, character in enumerate(word):
            if character not in self._characters:
                n_tokens = len(character.encode()) if self._has_bytes else None
                yield i, (1, self._unknown_score, n_tokens)
