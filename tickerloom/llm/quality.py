"""Score text quality with weighted k-nearest neighbours (k-NN) over labelled documents.

Each text is a bag of hashed terms of three types: words, word shapes (case, digits and attached
symbols), and the distance to each word's previous occurrence. The last two distinguish all-caps
text, menus and keyword stuffing from prose in any language. Latent semantic analysis reduces the
term vectors to low-dimensional vectors, which are compared by cosine similarity.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tickerloom.llm.batches import (
    limit_batch_bytes,
    to_code_points,
    hash_strings,
    map_characters,
    mix64,
    offsets_to_segment_ids,
    split_words,
)
from tickerloom.llm.corpus import hash_to_unit_interval, select_texts, with_text_results
from tickerloom.operators.joins import prefiltered_join

_WORD_TERMS = 512
_SHAPE_TERMS = 496
_GAP_TERMS = 15
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + _GAP_TERMS + 1
_TEXTS_PER_BLOCK = 256
_NUM_NEIGHBOURS = 15
# Added to the cosine distance so that one identical text cannot dominate all other neighbours.
_MIN_DISTANCE = 0.05
_DISTANCE_POWERS = (0, 1, 2, 3)
# Sample limit for the leave-one-out cross-validation that selects the distance power.
_MAX_LEAVE_ONE_OUT_SAMPLES = 2048


@dataclass(frozen=True)
class QualityModel:
    """A fitted k-NN quality model.

    Attributes:
        projection: Maps a term vector to its latent vector. Includes the IDF term weights.
        vectors: The unit-length latent vector of each labelled document.
        labels: The corresponding labels, from 0 to 1.
        distance_power: The exponent used for inverse distance weighting.
        empty_score: The mean label of the labelled texts without words, or 0 if there are none.
    """

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    distance_power: int
    empty_score: float


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    dimensions: int = 32,
) -> QualityModel:
    """Fit the latent space to labelled documents and project them into it.

    `labels` has `doc_id` and `quality`, 0 or 1. Null labels and labels without a matching document
    are ignored, and multiple labels for one document are averaged. Duplicate documents count once.
    The distance weighting is selected by leave-one-out cross-validation on the same labels.

    Args:
        max_examples: The maximum number of training documents, sampled by a hash of their ids. It
            bounds both the data collected to the driver (4 KB each) and the broadcast size.
    """
    texts = select_texts(documents)
    sampled_labels = (
        labels.select("doc_id", "quality")
        .dropna()
        .groupBy("doc_id")
        .avg("quality")
        .toDF("doc_id", "label")
        .join(texts, "doc_id", "left_semi")
        .orderBy(hash_to_unit_interval("doc_id"), "doc_id")
        .limit(max_examples)
    )

    def vectorize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_bytes(batches):
            features = pa.array(
                [vector.tobytes() for vector in vectorize_texts(batch["text"])],
                pa.binary(),
            )
            yield batch.drop_columns("text").append_column("bag", features)

    examples = prefiltered_join(texts, sampled_labels, "doc_id")
    examples = examples.mapInArrow(
        vectorize_batches, "doc_id long, label double, bag binary"
    )
    examples = (
        examples.groupBy("doc_id", "label")
        .agg({"bag": "min"})
        .toArrow()
        .sort_by("doc_id")
    )
    features = np.frombuffer(b"".join(examples[2].to_pylist()), np.float32).reshape(
        -1, _NUM_TERMS
    )

    idf = 1 + np.log(
        (1 + len(features)) / (1 + np.count_nonzero(features, 0)), dtype=np.float32
    )
    tfidf = _normalize_rows(features * idf)
    _, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    projection = (
        idf[:, None] * eigenvectors[:, ::-1][:, : min(dimensions, len(features))]
    )
    vectors = _normalize_rows(features @ projection)
    train_labels = examples["label"].to_numpy()
    empty_text_labels = train_labels[features[:, -1] > 0]
    empty_score = empty_text_labels.mean() if len(empty_text_labels) else 0.0
    return QualityModel(
        projection,
        vectors,
        train_labels,
        _select_distance_power(vectors, train_labels),
        empty_score,
    )


def score_quality(
    documents: DataFrame, model: QualityModel, neighbours: int = _NUM_NEIGHBOURS
) -> DataFrame:
    """Add `score`, the similarity-weighted mean label of each full text's nearest neighbours.

    Every text is compared with every labelled vector, in blocks and without a shuffle. Ties with
    the k-th neighbour are included. Null, empty and blank texts get the mean label of the labelled
    texts without words, or 0 if there are none. Any other text with no similar example gets the
    overall mean label, or 0.5 if there are no labels. Every row is returned, including duplicates,
    and empty input gives an empty result. A long text uses up to about 30 times its size in memory.
    """
    sc = documents.sparkSession.sparkContext
    broadcast_model = sc.broadcast((model.projection, model.vectors, model.labels))
    power = model.distance_power
    empty_score = model.empty_score

    def score_batch(texts: pa.Array) -> list[pa.Array]:
        projection, vectors, labels = broadcast_model.value
        features = vectorize_texts(texts)
        blocks = np.array_split(
            _normalize_rows(features @ projection),
            len(features) // _TEXTS_PER_BLOCK + 1,
        )
        predictions = [
            predict_weighted_knn(block @ vectors.T, labels, neighbours, power)
            for block in blocks
        ]
        return [
            pa.array(
                np.where(features[:, -1] > 0, empty_score, np.concatenate(predictions))
            )
        ]

    return with_text_results(documents, score_batch, score="double")


def predict_weighted_knn(
    similarities: np.ndarray, labels: np.ndarray, neighbours: int, power: int
) -> np.ndarray:
    """Return each row's weighted mean label over its nearest neighbours with positive similarity.

    Each weight is the cosine similarity divided by the distance raised to `power`, so closer
    examples have more influence.
    """
    if not len(labels):
        return np.full(len(similarities), 0.5)
    kth_index = max(len(labels) - neighbours, 0)
    thresholds = np.maximum(np.partition(similarities, kth_index)[:, [kth_index]], 1e-6)
    rows, neighbour_ids = np.divmod(
        np.flatnonzero(similarities >= thresholds), len(labels)
    )
    weights = (
        similarities[rows, neighbour_ids]
        / (1 - similarities[rows, neighbour_ids] + _MIN_DISTANCE) ** power
    )
    weight_sums = np.bincount(rows, weights, len(similarities))
    weighted_label_sums = np.bincount(
        rows, weights * labels[neighbour_ids], len(similarities)
    )
    return np.divide(
        weighted_label_sums,
        weight_sums,
        out=np.full(len(similarities), labels.mean()),
        where=weight_sums > 0,
    )


def vectorize_texts(texts: pa.Array) -> np.ndarray:
    """Return the square roots of each text's term counts. The last term flags texts with no words."""
    words = split_words(texts)
    text_indices = offsets_to_segment_ids(words.offsets)
    word_hashes = hash_strings(pc.ascii_lower(words.vocabulary))
    counts = [
        np.bincount(
            text_indices * num_buckets + terms, minlength=len(texts) * num_buckets
        ).reshape(-1, num_buckets)
        for num_buckets, terms in (
            (_WORD_TERMS, (word_hashes % _WORD_TERMS).astype(int)[words.codes]),
            (
                _SHAPE_TERMS,
                (_hash_word_shapes(words.vocabulary) % _SHAPE_TERMS).astype(int)[
                    words.codes
                ],
            ),
            (_GAP_TERMS, _compute_repeat_gaps(words.codes, text_indices)),
        )
    ]
    return np.sqrt(
        np.column_stack([*counts, np.diff(words.offsets) == 0]), dtype=np.float32
    )


def _select_distance_power(vectors: np.ndarray, labels: np.ndarray) -> int:
    """Return the distance power with the lowest leave-one-out squared error."""
    holdout_indices = np.arange(
        0, len(labels), len(labels) // _MAX_LEAVE_ONE_OUT_SAMPLES + 1
    )
    errors = np.zeros(len(_DISTANCE_POWERS))
    for rows in np.array_split(
        holdout_indices, len(holdout_indices) // _TEXTS_PER_BLOCK + 1
    ):
        similarities = vectors[rows] @ vectors.T
        similarities[np.arange(len(rows)), rows] = -1
        predictions = np.array(
            [
                predict_weighted_knn(similarities, labels, _NUM_NEIGHBOURS, power)
                for power in _DISTANCE_POWERS
            ]
        )
        errors += ((predictions - labels[rows]) ** 2).sum(1)
    return _DISTANCE_POWERS[errors.argmin()]


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash the character classes of each word's first character and last two characters."""
    code_points = to_code_points(words)
    space_indices = np.flatnonzero(code_points == ord(" "))
    first = space_indices[:-1] + 1
    last = space_indices[1:] - 1
    boundary_chars = code_points[np.concatenate([first, last - 1, last])]
    first_class, penultimate_class, last_class = map_characters(
        boundary_chars, _character_class
    ).reshape(3, -1)
    return mix64(first_class << 42 | penultimate_class << 21 | last_class)


def _character_class(char: str) -> int:
    if char.isalpha():
        return ord("A" if char.isupper() else "a")
    return ord("0" if char.isdigit() else char)


def _compute_repeat_gaps(codes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Return the bit length of each word's distance to its previous occurrence in the same text.

    First occurrences get 0.
    """
    sorted_positions = (
        np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes))) & 0xFFFFFFFF
    )
    previous = sorted_positions[:-1]
    current = sorted_positions[1:]
    is_repeat = (codes[previous] == codes[current]) & (
        text_indices[previous] == text_indices[current]
    )
    gaps = np.zeros(len(codes), int)
    gaps[current[is_repeat]] = np.frexp((current - previous)[is_repeat])[1]
    return np.minimum(gaps, _GAP_TERMS - 1)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. Rows that contain only rounding noise are set to zero."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return np.divide(matrix, norms, out=np.zeros_like(matrix), where=norms > 1e-3)
