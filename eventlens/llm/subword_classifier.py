"""Classifies documents by the averaged vectors of their words and character n-grams.

Every word, and every run of a few characters within it, has a learnt vector, found through
a hash. A document is the mean of its vectors, and a softmax over the classes turns that mean
into a score. Vectors and output weights are learnt together from labelled documents by
stochastic gradient descent, one document a step. Once learnt, a document's output is also
the mean of its features' outputs, so that scoring adds up one number per feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from eventlens.llm.spans import gram_hashes, mix, running_sums, span_hashes

SLOTS = 2**18
VECTOR_LENGTH = 8
# Lengths of the character runs within words; the space on either side of a word counts.
GRAMS = (3, 4)
# The model is fitted on a sample of at most so many labelled documents, and on at most so
# many different features of each; that bounds what reaches Spark's driver.
TRAINING_DOCUMENTS = 4_000
TRAINING_FEATURES = 4_096
EPOCHS = 5
RATE = 1.0
SEED = 7
# Texts are read in pieces of at most so many characters, cut between words where possible.
PIECE = 2**17

SPACES = np.array([0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D], np.uint32)


@dataclass
class Model:
    """A vector for every slot, and the output weights and biases of labels 0 and 1."""

    vectors: np.ndarray
    weights: np.ndarray
    biases: np.ndarray


def features(text: str) -> Iterator[np.ndarray]:
    """The slots of all words and character runs of a text, piece by piece.

    A word longer than a piece counts as several.
    """
    letters = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    start = 0
    while start < len(letters):
        stop = min(start + PIECE, len(letters))
        if stop < len(letters):
            spaces = np.flatnonzero(np.isin(letters[start:stop], SPACES))
            stop = start + int(spaces[-1]) + 1 if len(spaces) else stop
        yield _slots(letters[start:stop])
        start = stop


def _slots(letters: np.ndarray) -> np.ndarray:
    data = np.full(len(letters) + 2, 0x20, np.uint32)
    data[1:-1] = letters
    space = np.isin(data, SPACES)
    data[space] = 0x20
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    sums = running_sums(data)
    whole = span_hashes(sums, edges[::2], edges[1::2])
    # Pairs are told apart by their difference, so a word right after itself is one feature.
    found = [whole, mix(whole[1:] - whole[:-1])]
    spaces = np.append(0, np.cumsum(space))
    for n in GRAMS:
        # Only the first and the last character of a run may be a space.
        inside = spaces[n - 1 : -1] == spaces[1 : len(spaces) - n + 1]
        found.append((gram_hashes(sums, n) + np.uint64(n))[inside])
    return (np.concatenate(found) & np.uint64(SLOTS - 1)).astype(np.int64)


def _counted(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The different slots of a text and their shares, at most ``TRAINING_FEATURES`` of them."""
    slots, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for piece in features(text):
        slots, places = np.unique(np.append(slots, piece), return_inverse=True)
        counts = np.bincount(places, np.append(counts, np.ones(len(piece))), len(slots))
    if len(slots) > TRAINING_FEATURES:
        chosen = np.random.default_rng(SEED).choice(len(slots), TRAINING_FEATURES, replace=False)
        slots, counts = slots[chosen], counts[chosen]
    return slots.astype(np.int32), (counts / max(counts.sum(), 1)).astype(np.float32)


def fit(documents: list[tuple[np.ndarray, np.ndarray, int]]) -> Model:
    """Learns from ``(slots, shares, label)`` of every document, one at a time."""
    rng = np.random.default_rng(SEED)
    vectors = rng.uniform(-1 / VECTOR_LENGTH, 1 / VECTOR_LENGTH, (SLOTS, VECTOR_LENGTH)).astype(np.float32)
    model = Model(vectors, np.zeros((2, VECTOR_LENGTH), np.float32), np.zeros(2, np.float32))
    steps = EPOCHS * len(documents)
    for step in range(steps):
        if step % len(documents) == 0:
            order = rng.permutation(len(documents))
        slots, shares, label = documents[order[step % len(documents)]]
        rate = np.float32(RATE * (1 - step / steps))
        mean = shares @ model.vectors[slots]
        output = np.exp(model.weights @ mean + model.biases)
        slope = output / output.sum()
        slope[label] -= 1
        pull = slope @ model.weights
        model.weights -= rate * np.outer(slope, mean)
        model.biases -= rate * slope / 10
        model.vectors[slots] -= rate * np.outer(shares, pull)
    return model


def train(documents: DataFrame, labels: DataFrame, label_col: str, usable: Column | None = None, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Fits the model on at most ``TRAINING_DOCUMENTS`` labelled documents.

    ``usable`` is a condition on ``labels`` that says which may be learnt from. Rows with a
    NULL id, text or label are not. An id labelled twice has the larger label, and an id
    with several texts is learnt from the first in order. Without any usable label all
    scores are 0.5.
    """
    known = labels.where(usable) if usable is not None else labels
    known = known.select(F.col(id_col).alias("id"), (F.col(label_col) > 0).cast("int").alias("label")).dropna().groupBy("id").agg(F.max("label").alias("label"))
    # The limit bounds what is sent to every task.
    known = known.orderBy(F.xxhash64("id"), "id").limit(TRAINING_DOCUMENTS)
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()
    chosen = texts.join(F.broadcast(known), "id").groupBy("id").agg(F.min("text").alias("text"), F.first("label").alias("label"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_counted(text) for text in batch["text"].to_pylist()]
            packed = [pa.array([part[i].tobytes() for part in found], pa.binary()) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch["place"], *packed, batch["label"]], ["place", "slots", "shares", "label"])

    counted = chosen.select(F.xxhash64("id").alias("place"), "text", "label").mapInArrow(count, "place long, slots binary, shares binary, label int")
    rows = sorted(counted.collect(), key=lambda row: (row["place"], bytes(row["slots"])))
    return fit([(np.frombuffer(row["slots"], np.int32), np.frombuffer(row["shares"], np.float32), row["label"]) for row in rows])


def score_documents(documents: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` for every row: how likely its label is 1, from 0 to 1.

    Every whole text is scored. NULL, empty and blank texts have no feature and get the
    score of the biases alone. Only the two named columns are read.
    """
    towards = (model.vectors @ (model.weights[1] - model.weights[0])).astype(np.float32)
    bias = float(model.biases[1] - model.biases[0])
    sent = documents.sparkSession.sparkContext.broadcast(towards)
    chosen = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def evidence(text: str) -> float:
        total = count = 0
        for slots in features(text):
            total, count = total + float(sent.value[slots].sum(dtype=np.float64)), count + len(slots)
        return total / max(count, 1) + bias

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([evidence(text.as_py() or "") for text in batch["text"]], np.float64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(1 / (1 + np.exp(-found)))], ["id", "score"])

    schema = StructType([chosen.schema["id"], StructField("score", DoubleType())])
    return chosen.mapInArrow(run, schema).withColumnRenamed("id", id_col)
