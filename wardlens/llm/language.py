"""Language identification with a nearest-centroid classifier.

Each text is represented as an L2-normalised TF-IDF vector of hashed character n-grams. Training
examples are clustered per language with spherical k-means, so a language with several scripts or
styles gets a centroid for each. The centroid with the highest cosine similarity gives the label.

A text is rejected if it is much further from that centroid than the language's training examples
are. Distance is the squared tangent of the angle. Texts with few distinct n-grams are far from
every centroid, so the rejection threshold increases as the n-gram count decreases.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.columns import get_unused_column_name
from wardlens.llm.batches import annotate
from wardlens.llm.hashing import code_points, build_case_folding_table
from wardlens.llm.training import sample_by_label
from wardlens.scratch import stage_to_parquet

UNDETERMINED = "und"

# Approximate training sample size per language, in characters.
SAMPLE_CHARACTERS = 2_000_000

# Rejection threshold, as a multiple of the typical centroid distance for a text of that length.
TOLERANCE = 16.0

MAX_NGRAM_LENGTH = 3
NGRAM_HASH_BITS = 16

# Caps the model size: it is shipped to every task, and each centroid takes 256 KB.
MAX_CENTROIDS = 1024

# A cluster below this fraction of a language's examples is more likely label noise than a variant.
MIN_CLUSTER_FRACTION = 0.1

_DIMENSIONS = 2**NGRAM_HASH_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_INVERSE_COSINE = 1e4


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid model in which column i of ``centroids`` belongs to ``languages[i]``.

    The typical distance to centroid i is ``radii[i, 0] + radii[i, 1] / m`` for m distinct n-grams.
    """

    idf: np.ndarray
    languages: Sequence[str]
    centroids: np.ndarray
    radii: np.ndarray


def fit_languages(
    examples: DataFrame, n_clusters: int = 4, sample_characters: int = SAMPLE_CHARACTERS
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, sampling about ``sample_characters`` per language.

    Rows with no language or no letters are ignored, and duplicate texts count once. ``n_clusters``
    is per language, and is reduced if needed to keep the model within ``MAX_CENTROIDS``.
    """
    valid_df = examples.select(
        F.make_valid_utf8("text").alias("text"), F.col("lang").cast("string")
    )
    valid_df = valid_df.where(F.col("text").rlike(r"\p{L}"))
    sample = stage_to_parquet(sample_by_label(valid_df, "lang", sample_characters))
    n_examples, n_languages = sample.agg(F.count("*"), F.count_distinct("lang")).first()
    if n_languages > MAX_CENTROIDS:
        raise ValueError(
            f"{n_languages} languages would need over {MAX_CENTROIDS} centroids"
        )
    n_clusters = min(n_clusters, MAX_CENTROIDS // max(n_languages, 1))

    partial_counts = sample.select("text").mapInArrow(
        _document_frequencies, "gram long, n long"
    )
    doc_counts = partial_counts.groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(_DIMENSIONS)
    frequencies[doc_counts["gram"].to_numpy()] = doc_counts["n"].to_numpy()
    idf = (1 + np.log((1 + n_examples) / (1 + frequencies))).astype(np.float32)

    def fit_group(language_examples: pa.Table) -> pa.Table:
        return _fit_language(language_examples, idf, n_clusters)

    schema = "lang string, cluster long, centroid binary, radius array<double>"
    centroid_rows = sorted(
        sample.groupBy("lang").applyInArrow(fit_group, schema).collect()
    )
    centroids = np.frombuffer(
        b"".join(row.centroid for row in centroid_rows), np.float32
    )
    return LanguageModel(
        idf,
        [row.lang for row in centroid_rows],
        centroids.reshape(len(centroid_rows), _DIMENSIONS).T.copy(),
        np.array([row.radius for row in centroid_rows]),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, tolerance: float = TOLERANCE
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (cosine similarity from 0 to 1) and ``rejected`` columns.

    A text beyond ``tolerance`` times the typical distance is rejected, but is still labelled with
    the nearest language. Ties are broken alphabetically. A text with no letters is labelled
    ``und``, scores 0 and is rejected. A model fitted on no examples also labels all other texts
    ``und``, but does not reject them.
    """
    schema = "lang_pred string, score double, rejected boolean"
    return annotate(docs, partial(_LanguageIdentifier, model, tolerance), schema)


def drop_rejected(
    docs: DataFrame, model: LanguageModel, tolerance: float = TOLERANCE
) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejects, leaving the rest unchanged."""
    temp_cols = [
        get_unused_column_name(docs, name)
        for name in ("lang_pred", "score", "rejected")
    ]
    schema = "{} string, {} double, {} boolean".format(*temp_cols)
    predictions = annotate(docs, partial(_LanguageIdentifier, model, tolerance), schema)
    return predictions.where(~F.col(temp_cols[-1])).drop(*temp_cols)


class _NgramVectoriser:
    """Builds sparse vectors of hashed letter n-grams, padding each word with a space."""

    def __init__(self):
        self._letters = build_case_folding_table(r"[\p{L}\p{M}]")

    def counts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        letters = self._letters.take(code_points(f" {text} "))
        letters = letters[
            np.append(True, (letters[1:] | letters[:-1]) != 0)
        ] + np.uint32(1)
        hashes = [letters * _HASH_MULTIPLIER]
        for n in range(1, MAX_NGRAM_LENGTH):
            prefix_hashes = hashes[-1][:-1]
            hashes.append(
                ((prefix_hashes >> 15) ^ prefix_hashes ^ letters[n:]) * _HASH_MULTIPLIER
            )
        hashes[0] = hashes[0][letters > 1]
        return np.unique(
            np.concatenate(hashes) >> (32 - NGRAM_HASH_BITS), return_counts=True
        )

    def unit_vector(self, text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ngrams, counts = self.counts(text)
        weights = (1 + np.log(counts.astype(np.float32))) * idf.take(ngrams)
        return ngrams, weights / (np.linalg.norm(weights) or 1)


class _LanguageIdentifier:
    def __init__(self, model: LanguageModel, tolerance: float):
        self._model = model
        self._tolerance = tolerance
        self._grams = _NgramVectoriser()

    def __call__(self, texts: list[str]) -> Iterator[tuple[str, float, bool]]:
        return map(self._identify, texts)

    def _identify(self, text: str) -> tuple[str, float, bool]:
        model = self._model
        has_letter = any(map(str.isalpha, text))
        if not has_letter or not model.languages:
            return UNDETERMINED, 0.0, not has_letter
        ngrams, weights = self._grams.unit_vector(text, model.idf)
        cosines = weights @ model.centroids.take(ngrams, axis=0)
        nearest = int(cosines.argmax())
        cosine, (intercept, slope) = (
            min(float(cosines[nearest]), 1.0),
            model.radii[nearest],
        )
        threshold = min(
            self._tolerance * (intercept + slope / len(ngrams)), _MAX_INVERSE_COSINE
        )
        return model.languages[nearest], cosine, bool(_distance(cosine) >= threshold)


def _distance(cosine):
    return np.maximum(cosine, 1 / _MAX_INVERSE_COSINE) ** -2.0 - 1


def _document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    vectoriser = _NgramVectoriser()
    frequencies = np.zeros(_DIMENSIONS, np.int64)
    for batch in batches:
        for text in batch["text"].to_pylist():
            frequencies[vectoriser.counts(text)[0]] += 1
    ngrams = np.flatnonzero(frequencies)
    yield pa.record_batch({"gram": ngrams, "n": frequencies[ngrams]})


def _fit_language(examples: pa.Table, idf: np.ndarray, n_clusters: int) -> pa.Table:
    """Fit one language's centroids and the radius coefficients that they share."""
    vectorise = partial(_NgramVectoriser().unit_vector, idf=idf)
    vectors = _SparseRows(
        list(map(vectorise, examples.sort_by("lot")["text"].to_pylist()))
    )
    labels = _spherical_k_means(vectors, n_clusters)
    sums = vectors.sums(labels)
    norms = np.linalg.norm(sums, axis=1)

    # Use leave-one-out distances, so each example is scored as an unseen text would be.
    dot_products = vectors.products(sums)[labels, np.arange(len(labels))]
    leave_one_out_norms = np.sqrt(
        np.maximum(norms[labels] ** 2 - 2 * dot_products + 1, 1)
    )
    distances = np.maximum(_distance((dot_products - 1) / leave_one_out_norms), 0.1)
    radius = [float(np.median(distances)), float(np.median(distances * vectors.sizes))]
    centroids = (sums / np.maximum(norms, 1)[:, None]).astype(np.float32)
    return pa.table(
        {
            "lang": examples["lang"][: len(sums)],
            "cluster": np.arange(len(sums)),
            "centroid": [centroid.tobytes() for centroid in centroids],
            "radius": [radius] * len(sums),
        }
    )


class _SparseRows:
    """Sparse matrix built from one (indices, weights) pair per row."""

    def __init__(self, vectors: list[tuple[np.ndarray, np.ndarray]]):
        self.sizes = np.array([len(ngrams) for ngrams, _ in vectors])
        self._rows = np.repeat(np.arange(len(vectors)), self.sizes)
        self._grams, self._weights = map(np.concatenate, zip(*vectors))

    def sums(self, group_ids: np.ndarray) -> np.ndarray:
        """Sum each group's rows into a dense vector. Group ids must be consecutive from 0."""
        flat_indices = group_ids[self._rows] * _DIMENSIONS + self._grams
        totals = np.bincount(
            flat_indices, self._weights, (group_ids.max() + 1) * _DIMENSIONS
        )
        return totals.reshape(-1, _DIMENSIONS)

    def products(self, dense: np.ndarray) -> np.ndarray:
        """Return the dot product of each dense vector with each row."""
        terms = (vector.take(self._grams) * self._weights for vector in dense)
        return np.array(
            [np.bincount(self._rows, term, len(self.sizes)) for term in terms]
        )


def _spherical_k_means(vectors: _SparseRows, n_clusters: int) -> np.ndarray:
    """Return cluster labels, iterating until the mean cosine similarity converges.

    Assumes the vectors are in random order. Members of undersized clusters are reassigned.
    """
    labels = np.arange(len(vectors.sizes)) % n_clusters
    prev_score = -np.inf
    while True:
        sums = vectors.sums(labels)
        sizes = np.bincount(labels)
        keep_mask = sizes >= min(
            max(MIN_CLUSTER_FRACTION * len(labels), 2), sizes.max()
        )
        norms = np.maximum(np.linalg.norm(sums[keep_mask], axis=1), 1)
        cosines = vectors.products(sums[keep_mask]) / norms[:, None]
        score = cosines.max(axis=0).mean()
        if keep_mask.all() and score <= prev_score + 1e-5:
            return labels
        labels = np.unique(cosines.argmax(axis=0), return_inverse=True)[1]
        prev_score = score
