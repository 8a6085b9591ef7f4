"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF tags each word based on the word itself, its prefixes and the adjacent tags. A document's
marginals sum to its expected number of toxic words, which logistic calibration maps to a score.
Consecutive words with a marginal of at least 0.5 form a toxic span.

Training needs word-level labels. Annotated spans are used where available. Otherwise, weak labels
are derived from the document label: every word in a non-toxic document is non-toxic, and a word in
a toxic document is toxic if it, or one of its prefixes, occurs almost only in toxic documents.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.batches import annotate, slice_by_bytes
from wardlens.llm.crf import SLOT_BITS, ChainTagger
from wardlens.llm.hashing import (
    GOLDEN_RATIO_64,
    RangeHashes,
    code_points,
    build_case_folding_table,
    mix64,
)
from wardlens.llm.training import sample_by_label
from wardlens.operators.joins import look_up
from wardlens.scratch import stage_to_parquet

# Approximate training sample size per class (toxic and non-toxic), in characters.
SAMPLE_CHARACTERS = 10_000_000

# Approximate number of labelled documents per class to draw the sample from.
LABELLED_ROWS = 200_000

PREFIX_LENGTHS = (4, 5, 6)

# A toxicity cue is assumed to be this many times as frequent in toxic as in non-toxic documents.
CUE_RATIO = 100.0

# Marginals below this are excluded from a document's sum so that length alone cannot make it toxic.
NEGLIGIBLE_THRESHOLD = 0.05

_WORD_CHARACTERS = r"[\p{L}\p{M}\p{N}]"
_BYTES_PER_STEP = 96 * 1024


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse CRF weights and the logistic calibration parameters for document scores."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float
    transition: float
    intercept: float
    slope: float


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, rows_per_label: int = LABELLED_ROWS
) -> DataFrame:
    """Hash-sample up to about ``rows_per_label`` documents per class, as ``text`` and ``toxic``.

    The labels are downsampled first so they can be broadcast, which avoids shuffling the corpus.
    """
    valid_labels = labels.select("doc_id", "toxic").dropna().distinct()
    counts = stage_to_parquet(valid_labels.groupBy("toxic").count())
    is_sampled = F.pmod(F.xxhash64("doc_id"), F.col("count")) < rows_per_label
    sampled = stage_to_parquet(
        look_up(valid_labels, counts, ["toxic"]).where(is_sampled).drop("count")
    )
    return look_up(docs.select("doc_id", "text"), sampled, ["doc_id"]).drop("doc_id")


def fit_toxicity(
    examples: DataFrame,
    spans: str | None = None,
    sample_characters: int = SAMPLE_CHARACTERS,
    epochs: int = 3,
    min_steps: int = 200,
) -> ToxicityModel:
    """Fit a model on ``text`` and ``toxic`` (0 or 1), sampling ``sample_characters`` per class.

    ``spans`` optionally names a column of annotated (``start``, ``end``) character ranges; where it
    is null, weak word labels are derived. Rows missing a label or text are dropped, and exact and
    near duplicates count once. Training runs for ``epochs`` passes or ``min_steps`` updates,
    whichever is longer. With no toxic examples, the model flags nothing as toxic.
    """
    spans_col = (
        F.col(spans)
        if spans
        else F.lit(None).cast("array<struct<start: long, end: long>>")
    )
    prepared = examples.select(
        F.make_valid_utf8("text").alias("text"),
        (F.col("toxic").cast("int") == 1).alias("toxic"),
        spans_col.alias("marked"),
    )
    sample = sample_by_label(prepared, "toxic", sample_characters).toArrow()
    examples = _TrainingBatches(
        sample.sort_by([("lot", "ascending"), ("toxic", "ascending")])
    )
    tags = examples.word_labels()
    toxic_prior = (sum(map(np.count_nonzero, tags)) + 0.5) / (
        sum(map(len, tags)) + 1000
    )
    steps = islice(cycle(enumerate(tags)), max(epochs * len(tags), min_steps))
    tagger = ChainTagger.fit(
        (examples.training_batch(*step) for step in steps), toxic_prior
    )

    evidence = [
        batch.evidence(tagger.marginals(batch.features, batch.linked))
        for batch in examples
    ]
    calibration = _fit_calibration_curve(
        np.concatenate([[], *evidence]), np.concatenate([[], *examples.toxic])
    )
    slots = np.flatnonzero(tagger.weights).astype(np.int32)
    return ToxicityModel(
        slots, tagger.weights[slots], tagger.bias, tagger.transition, *calibration
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1) and ``toxic_spans``, a list of (``start``, ``end``, ``peak``).

    Offsets are in code points, and the end is exclusive. ``peak`` is the span's largest marginal.
    Null texts and texts without words get no spans and the model's minimum score.
    """
    output_schema = (
        "score double, toxic_spans array<struct<start: long, end: long, peak: double>>"
    )
    return annotate(docs, partial(_ToxicityScorer, model), output_schema)


class _WordFeatures:
    """A tokenised batch of texts, with each word's document index, offsets and hashed features."""

    def __init__(self, texts: Sequence[str], folding_table: np.ndarray):
        letters = folding_table.take(code_points(" ".join(["", *texts, ""])))
        is_letter = letters != 0
        boundaries = np.flatnonzero(is_letter[1:] != is_letter[:-1]) + 1
        starts = boundaries[::2].copy()
        ends = boundaries[1::2].copy()
        doc_offsets = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.n_texts = len(texts)
        self.document = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, doc_offsets))
        )
        self.linked = np.diff(self.document, prepend=-1) == 0
        self.starts, self.ends = (
            starts - doc_offsets[self.document],
            ends - doc_offsets[self.document],
        )

        hash_range = RangeHashes(letters)
        feature_ends = [
            ends,
            *(np.minimum(starts + length, ends) for length in PREFIX_LENGTHS),
        ]
        hashes = np.array(
            [hash_range(starts, range_ends) for range_ends in feature_ends]
        )
        salts = mix64(np.arange(len(feature_ends), dtype=np.uint64))[:, None]
        self.features = ((hashes ^ salts) * GOLDEN_RATIO_64 >> (64 - SLOT_BITS)).view(
            np.int64
        )

    def evidence(self, marginals: np.ndarray) -> np.ndarray:
        """Return ``log1p`` of each document's expected number of toxic words."""
        word_indices = np.flatnonzero(marginals >= NEGLIGIBLE_THRESHOLD)
        return np.log1p(
            np.bincount(
                self.document[word_indices], marginals[word_indices], self.n_texts
            )
        )

    def spans(self, marginals: np.ndarray) -> list[list[tuple[int, int, float]]]:
        """Return each document's spans of consecutive words with a marginal of at least 0.5."""
        spans_by_doc = [[] for _ in range(self.n_texts)]
        for i in np.flatnonzero(marginals >= 0.5):
            spans = spans_by_doc[self.document[i]]
            start = self.starts[i]
            peak = marginals[i]
            if self.linked[i] and marginals[i - 1] >= 0.5:
                start, _, previous_peak = spans.pop()
                peak = max(peak, previous_peak)
            spans.append((int(start), int(self.ends[i]), float(peak)))
        return spans_by_doc


class _ToxicityScorer:
    def __init__(self, model: ToxicityModel):
        self._model = model
        self._folding = build_case_folding_table(_WORD_CHARACTERS)
        weights = np.zeros(2**SLOT_BITS, np.float32)
        weights[model.slots] = model.weights
        self._tagger = ChainTagger(weights, model.bias, model.transition)

    def __call__(self, texts: list[str]) -> Iterator[tuple]:
        words = _WordFeatures(texts, self._folding)
        marginals = self._tagger.marginals(words.features, words.linked)
        scores = _logistic(
            self._model.intercept + self._model.slope * words.evidence(marginals)
        )
        return zip(scores.tolist(), words.spans(marginals))


class _TrainingBatches:
    """Mini-batches of the training sample. Texts are re-tokenised on each pass to save memory."""

    def __init__(self, sample: pa.Table):
        self._folding = build_case_folding_table(_WORD_CHARACTERS)
        seen_hashes = set()
        batches = (
            sample[row_slice]
            for row_slice in slice_by_bytes(sample["text"], _BYTES_PER_STEP)
        )
        self._parts = [
            batch.filter(self._are_original(batch, seen_hashes)) for batch in batches
        ]
        self.toxic = [
            np.array(batch["toxic"].to_pylist(), bool) for batch in self._parts
        ]

    def __iter__(self) -> Iterator[_WordFeatures]:
        return map(self._words, self._parts)

    def word_labels(self) -> list[np.ndarray]:
        """Return one boolean array per batch that marks its toxic words."""
        strengths, threshold = self._cue_strengths()
        labels = []
        for words, batch, toxic in zip(self, self._parts, self.toxic):
            strength = strengths[words.features]
            has_cue = (strength.max(axis=0) >= threshold) & (strength[0] > -threshold)
            tags = toxic[words.document] & has_cue
            for doc_index, annotated_spans in enumerate(batch["marked"].to_pylist()):
                if annotated_spans is not None:
                    in_doc = words.document == doc_index
                    tags[in_doc] = False
                    for span in annotated_spans:
                        tags |= (
                            in_doc
                            & (words.starts < span["end"])
                            & (words.ends > span["start"])
                        )
            labels.append(tags)
        return labels

    def training_batch(
        self, batch_index: int, tags: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return features, links and tags, excluding toxic documents with no word tagged toxic."""
        words = self._words(self._parts[batch_index])
        has_toxic_word = np.bincount(words.document[tags], minlength=words.n_texts) > 0
        mask = (has_toxic_word | ~self.toxic[batch_index])[words.document]
        return words.features[:, mask], words.linked[mask], tags[mask]

    def _words(self, batch: pa.Table) -> _WordFeatures:
        return _WordFeatures(batch["text"].to_pylist(), self._folding)

    def _are_original(self, batch: pa.Table, seen_hashes: set) -> list[bool]:
        """Flag texts that are not near duplicates of earlier ones, using MinHash on word trigrams.

        Without this, every rare word in a heavily duplicated toxic text would look like a cue.
        """
        words, is_original = self._words(batch), []
        word_hashes = words.features[0].view(np.uint64)
        for tokens in np.split(
            word_hashes, np.searchsorted(words.document, range(1, words.n_texts))
        ):
            trigrams = mix64(
                (tokens[:-2] * GOLDEN_RATIO_64 + tokens[1:-1]) * GOLDEN_RATIO_64
                + tokens[2:]
            )
            sketch = set(np.sort(trigrams)[:12].tolist())
            is_original.append(2 * len(sketch & seen_hashes) <= len(sketch))
            seen_hashes |= sketch
        return is_original

    def _cue_strengths(self) -> tuple[np.ndarray, float]:
        """Return each feature's log-likelihood ratio of being a cue, and the decision threshold.

        A document contributes at most three distinct words to a feature's count. The threshold
        rises with the number of features to correct for multiple testing.
        """
        class_counts = np.zeros((2, 2**SLOT_BITS), np.float32)
        for words, toxic in zip(self, self.toxic):
            keys = words.document << SLOT_BITS | words.features
            first_indices = np.unique(keys[0], return_index=True)[1]
            unique_keys, counts = np.unique(keys[:, first_indices], return_counts=True)
            doc_index, slot = np.divmod(unique_keys, 2**SLOT_BITS)
            np.add.at(
                class_counts,
                (toxic[doc_index].astype(int), slot),
                np.minimum(counts, 3),
            )
        toxic_share = float((class_counts[1].sum() + 1) / (class_counts.sum() + 2))
        log_lift = np.float32(np.log(CUE_RATIO * toxic_share + 1 - toxic_share))
        strengths = (
            class_counts[1] * (np.float32(np.log(CUE_RATIO)) - log_lift)
            - class_counts[0] * log_lift
        )
        return strengths, float(np.log(np.count_nonzero(class_counts[1] > 1) + 2))


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _fit_calibration_curve(
    evidence: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit a logistic regression with Newton's method and return its intercept and slope.

    Two soft-labelled pseudo-observations, with zero and two toxic words, keep the coefficients
    finite when the data is perfectly separable or contains only one class.
    """
    evidence = np.append(evidence, np.log1p([0, 2]))
    labels = np.append(labels, [0.05, 0.95])
    design = np.column_stack([np.ones(len(labels)), evidence])
    coefficients = np.zeros(2)
    for _ in range(200):
        fitted = _logistic(design @ coefficients)
        hessian = design.T @ (design * (fitted * (1 - fitted))[:, None])
        step = np.linalg.solve(hessian, design.T @ (labels - fitted))
        coefficients += step / max(np.abs(step).max() / 2, 1)
        if np.abs(step).max() < 1e-8:
            return float(coefficients[0]), float(coefficients[1])
    raise ArithmeticError("the score curve did not converge")
