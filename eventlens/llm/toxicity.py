"""Toxicity by multiple-instance learning: sentences are judged, only documents are labelled.

A sentence scores through a logistic model of its words. A document is toxic if any of its
sentences is, so its score combines theirs by noisy-or: one minus the product of the
chances that each is harmless. The model is trained through that product from document
labels alone, and the sentence scores then tell where a document offends.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StringType, StructField, StructType

from eventlens.llm.spans import running_sums, slices, span_hashes, text_bytes, words
from eventlens.session import stored

# Labelled documents that the model is fitted on; more labels are sampled down to it.
TRAINING_DOCUMENTS = 10_000
# Words are also known by their first bytes, so that inflected forms share what is learnt.
STEM_BYTES = (4, 5)
SLOTS = 2**20
MIN_DOCUMENTS = 3
STEPS = 150
RATE = 0.1
SHRINK = 2e-5
# Standard deviations from chance at which a slot is worth a weight.
CLEARLY = 3.0
# What is known of a part of the labelled texts, as packed arrays.
KINDS = {"slots": np.int32, "sentence": np.int32, "text": np.int32, "labels": np.int8}
# First words of a part that tell its place among the others.
ORDER_WORDS = 64

# Everything in ASCII but letters and digits ends a word; these also end a sentence.
NOT_A_WORD = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
SENTENCE_END = np.isin(np.arange(256), [ord(c) for c in ".!?\n"])


def sentence_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words and stems of every sentence, as slots of the model.

    Returns a row of slots for each word, a word right after itself left out, and the
    sentence of each; then the text, first byte and last byte of each sentence. A text
    without a word has one empty sentence.
    """
    data, bounds = text_bytes(pc.ascii_lower(texts))
    ends = SENTENCE_END[data]
    full = bounds[1:] > bounds[:-1]
    ends[bounds[1:][full] - 1] = True
    last = np.flatnonzero(ends) + 1
    starts, stops = words(data, bounds, NOT_A_WORD)
    sentence = np.searchsorted(last, starts, "right")
    sums = running_sums(data)
    whole = span_hashes(sums, starts, stops)
    new = np.ones(len(starts), bool)
    new[1:] = (whole[1:] != whole[:-1]) | (sentence[1:] != sentence[:-1])
    stems = [span_hashes(sums, starts[new], np.minimum(starts[new] + n, stops[new])) + np.uint64(n) for n in STEM_BYTES]
    slots = (np.stack([whole[new], *stems]) & np.uint64(SLOTS - 1)).astype(np.int32)
    begin = np.append(0, last)[:-1]
    text = np.searchsorted(bounds, begin, "right") - 1
    silent = np.flatnonzero(~full)
    return slots, sentence[new], np.append(text, silent), np.append(begin - bounds[text], silent * 0), np.append(last - bounds[text], silent * 0)


def noisy_or(evidence: np.ndarray, bias: float, text: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
    """Each sentence's score and each document's, from the summed weights of each sentence."""
    score = 1 / (1 + np.exp(-(bias + evidence)))
    return score, -np.expm1(np.bincount(text, np.log1p(-np.minimum(score, 1 - 1e-12)), texts))


def telling_slots(parts: DataFrame) -> np.ndarray:
    """The slots that toxic documents hold clearly more or less often than others, counted where the documents are."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                slots, sentence, text, labels = _read(row)
                seen = np.unique(slots.reshape(1 + len(STEM_BYTES), -1).astype(np.int64) * len(labels) + text[sentence])
                known, starts = np.unique(seen // len(labels), return_index=True)
                toxic = np.append(0, np.cumsum(labels[seen % len(labels)], dtype=np.int64))
                ends = np.append(starts, len(seen))[1:]
                yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(ends - starts), pa.array(toxic[ends] - toxic[starts])], ["slot", "held", "toxic"])

    texts, toxic = parts.agg(F.sum("n_texts"), F.sum("n_toxic")).first()
    share = (toxic or 0) / (texts or 1)
    counted = parts.select(*KINDS).mapInArrow(count, "slot long, held long, toxic long").groupBy("slot").agg(F.sum("held").alias("held"), F.sum("toxic").alias("toxic"))
    chance = CLEARLY * F.sqrt(F.col("held") * F.lit(share) * F.lit(1 - share) + 1e-9)
    clear = counted.where((F.col("held") >= MIN_DOCUMENTS) & (F.abs(F.col("toxic") - F.col("held") * F.lit(share)) >= chance))
    return np.array([row.slot for row in clear.select("slot").collect()], np.int64)


def _read(part: dict[str, bytes]) -> tuple[np.ndarray, ...]:
    """The arrays of a part: the slots and sentence of its words, the text of its sentences, the label of its texts."""
    return tuple(np.frombuffer(part[name], kind) for name, kind in KINDS.items())


def fit(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, float]:
    """Weights per slot and the bias, by gradient steps through the noisy-or.

    Each part has its telling slots and the sentence of each, the text of its sentences and
    the label of its texts.
    """
    chosen: list[list[np.ndarray]] = [[], [], [], []]
    sentences = texts = 0
    for slots, sentence, text, labels in parts:
        for column, values in zip(chosen, (slots, sentence + sentences, text + texts, labels), strict=True):
            column.append(values)
        sentences, texts = sentences + len(text), texts + len(labels)
    slots, sentence, text, labels = map(np.concatenate, chosen)
    known, slots = np.unique(slots, return_inverse=True)
    values, mean, spread = np.zeros(len(known) + 1), 0.0, 0.0
    values[-1] = -5.0
    for step in range(1, STEPS + 1):
        evidence = np.bincount(sentence, values[slots], len(text))
        score, document = noisy_or(evidence, values[-1], text, len(labels))
        pull = np.where(labels == 1, -(1 - document) / np.maximum(document, 1e-9), 1.0)[text] * score / len(labels)
        slope = np.append(np.bincount(slots, pull[sentence], len(known)) + SHRINK * values[:-1], pull.sum())
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        values = values - RATE * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    weights = np.zeros(SLOTS)
    weights[known] = values[:-1]
    return weights, float(values[-1])


def train(documents: DataFrame, labels: DataFrame, usable: Column | None = None, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> tuple[np.ndarray, float]:
    """Fits the model on at most ``TRAINING_DOCUMENTS`` labelled documents.

    ``usable`` is a condition on ``labels`` that says which may be learnt from. Rows with a
    NULL id, text or label are not; an id labelled twice counts as toxic if either says so.
    Without any usable label the model calls nothing toxic.
    """
    known = labels.where(usable) if usable is not None else labels
    known = known.select(F.col(id_col).alias("id"), F.col(label_col).alias("label")).dropna().groupBy("id").agg(F.max("label").alias("label"))
    known = known.orderBy(F.xxhash64("id"), "id").limit(TRAINING_DOCUMENTS)
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna()

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                slots, sentence, text, _, _ = sentence_features(part["text"])
                label = part["label"].to_numpy(zero_copy_only=False)
                packed = [x.astype(kind).tobytes() for x, kind in zip((slots, sentence, text, label), KINDS.values(), strict=True)]
                columns = [*(pa.array([x], pa.binary()) for x in packed), pa.array([len(label)]), pa.array([int(label.sum())])]
                yield pa.RecordBatch.from_arrays(columns, [*KINDS, "n_texts", "n_toxic"])

    packed_columns = ", ".join(f"{name} binary" for name in KINDS)
    # The limit above bounds what is sent to every task.
    parts = texts.join(F.broadcast(known), "id").select("text", "label").mapInArrow(features, f"{packed_columns}, n_texts long, n_toxic long")
    parts = stored(parts, "toxicity-words")
    telling = telling_slots(parts)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked = np.zeros(SLOTS, bool)
        marked[telling] = True
        for batch in batches:
            for row in batch.to_pylist():
                slots, sentence, text, labels = _read(row)
                kept = marked[slots]
                packed = [slots[kept], np.tile(sentence, 1 + len(STEM_BYTES))[kept], text, labels]
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in (*packed, slots[:ORDER_WORDS])], [*KINDS, "start"])

    # Only telling words come back, in an order that doesn't depend on which task ends first.
    chosen = parts.select(*KINDS).mapInArrow(choose, f"{packed_columns}, start binary").collect()
    if not chosen:
        return np.zeros(SLOTS), -20.0
    return fit([_read(part.asDict()) for part in sorted(chosen, key=lambda part: (bytes(part.start), bytes(part.slots)))])


def score_documents(documents: DataFrame, model: tuple[np.ndarray, float], text_col: str = "text", sentence_score: float = 0.5) -> DataFrame:
    """``documents`` with ``score`` and ``offending``, the sentences that score ``sentence_score`` or more.

    Every whole text is scored, NULL and empty ones as one empty sentence. Columns of
    ``documents`` named like the new ones are replaced.
    """
    weights, bias = model
    spark = documents.sparkSession
    used = np.flatnonzero(weights)
    sent = spark.sparkContext.broadcast((used, weights[used], bias))
    kept = documents.drop("score", "offending")
    schema = StructType([*kept.schema, StructField("score", DoubleType()), StructField("offending", ArrayType(StringType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used, values, bias = sent.value
        weights = np.zeros(SLOTS)
        weights[used] = values
        for batch in batches:
            for part in slices(batch, text_col):
                slots, sentence, text, begin, end = sentence_features(part[text_col])
                each, score = noisy_or(np.bincount(sentence, weights[slots].sum(axis=0), len(text)), bias, text, len(part))
                found: list[list[str]] = [[] for _ in range(len(part))]
                current = -1
                for i in np.flatnonzero((each >= sentence_score) & (end > begin)):
                    # Sentences come in the order of their texts.
                    if text[i] != current:
                        current, whole = text[i], part[text_col][int(text[i])].as_py().encode()
                    found[current].append(whole[begin[i] : end[i]].decode().strip())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(score), pa.array(found, pa.list_(pa.string()))], names=schema.names)

    return kept.mapInArrow(run, schema)
