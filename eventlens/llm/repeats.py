"""Finds the windows of a corpus that also start in an earlier document.

Documents are written down in slices of bounded size. A slice sorts its distinct keys and
deals them out to buckets as sorted runs; a bucket merges its runs and tells each slice
what it found out about each key, such as whether an earlier document has it. A key is sent
once per slice however often it occurs, so text that a third of all documents share costs
no more than any other.

Two rounds keep the exchange small. The first sends only anchors: of all short grams in a
window, the one with the smallest hash. Equal windows have equal anchors in equal places, so
a window whose anchor occurs once can't repeat. The second round sends what is left.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.llm.spans import slices, text_bytes
from eventlens.session import stored

LAST = 2**63 - 1
BUCKET_BYTES = 24 * 1024 * 1024
# Texts are written once and moved once, so packing them tightly pays.
TEXT_LEVEL = 3
# Leading bytes of an anchor that are sent. Two anchors that agree in these are only looked at more closely.
ANCHOR_BYTES = 5
# The keys of a slice in order, without repeats, and the earliest document of each.
Run = tuple[np.ndarray, np.ndarray]


def write_slices(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``slice, ids, bounds, texts``: the documents in pieces that fit a task many times over.

    The texts of a slice are one compressed value, so that moving them costs little.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text"):
                number += 1
                data, bounds = text_bytes(part["text"])
                texts = pa.Codec("zstd", TEXT_LEVEL).compress(data.tobytes(), asbytes=True)
                columns = [pa.array([number]), pa.array([part["id"].to_pylist()], pa.list_(pa.int64())), pa.array([bounds], pa.list_(pa.int64())), pa.array([texts])]
                yield pa.RecordBatch.from_arrays(columns, ["slice", "ids", "bounds", "texts"])

    rows = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return stored(rows.mapInArrow(run, "slice long, ids array<long>, bounds array<long>, texts binary"), "text-slices")


def read_slice(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a slice's texts, and where each text starts, with the end last."""
    bounds = batch["bounds"][row].values.to_numpy()
    packed = batch["texts"][row].as_py()
    return np.frombuffer(pa.decompress(packed, int(bounds[-1]), "zstd", asbytes=True), np.uint8), bounds


def places(ids: pa.ListScalar) -> np.ndarray:
    """Document ids as numbers to compare, NULL last."""
    return np.array([LAST if i is None else i for i in ids.as_py()], np.int64)


def distinct_run(keys: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct keys, the earliest owner of each, how often each occurs, and each key's place among them."""
    known, inverse, count = np.unique(keys, return_inverse=True, return_counts=True)
    first = np.full(len(known), LAST, np.int64)
    np.minimum.at(first, inverse, owners)
    return known, first, count, inverse


def anchors(grams: np.ndarray, reach: int) -> np.ndarray:
    """For each window of ``reach`` grams, where the smallest gram hash in it stands; the first of equal ones."""
    least, at, width = grams, np.arange(len(grams)), 1
    while width < reach:
        step = min(width, reach - width)
        later = least[step:] < least[:-step]
        least, at = np.where(later, least[step:], least[:-step]), np.where(later, at[step:], at[:-step])
        width += step
    return at


def buckets(slices_written: DataFrame) -> int:
    """Buckets of bounded size for this much text."""
    size = slices_written.select(F.element_at("bounds", -1).alias("n")).agg(F.sum("n")).first()[0]
    return max((size or 0) // BUCKET_BYTES + 1, slices_written.sparkSession.sparkContext.defaultParallelism)


def _parts(keys: np.ndarray, deal: Callable[[np.ndarray, int], np.ndarray], n_buckets: int) -> Iterator[tuple[int, np.ndarray]]:
    """The places of a run's keys in each bucket that gets any."""
    bucket = deal(keys, n_buckets)
    order = np.argsort(bucket, kind="stable")
    used, starts = np.unique(bucket[order], return_index=True)
    # Without any key there is still one part, an empty one, which belongs to no bucket.
    return zip(used.tolist(), np.split(order, starts[1:]), strict=False)


def exchange(
    written: DataFrame,
    make_run: Callable[[pa.RecordBatch, int], Run],
    pack: Callable[[np.ndarray], bytes],
    merge: Callable[[list[bytes], list[np.ndarray]], list[np.ndarray]],
    deal: Callable[[np.ndarray, int], np.ndarray],
    n_buckets: int,
) -> DataFrame:
    """``slice, found``: what ``merge`` found out about each key of a slice, as bits.

    ``merge`` gets all runs of a bucket and returns one truth value, or one row of them,
    for each key of each run. ``deal`` gives each key's bucket; ``found_keys`` reads the
    answer.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                keys, first = make_run(batch, row)
                rows = []
                for bucket, at in _parts(keys, deal, n_buckets):
                    # Few documents own many keys, so keys point into a short list of owners.
                    owners, owner = np.unique(first[at], return_inverse=True)
                    rows.append((bucket, batch["slice"][row].as_py(), owners.tobytes(), owner.astype(np.min_scalar_type(len(owners))).tobytes(), pack(keys[at])))
                kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
                columns = zip(*rows, strict=True) if rows else [()] * 5
                yield pa.RecordBatch.from_arrays([pa.array(list(c), kind) for c, kind in zip(columns, kinds, strict=True)], ["bucket", "slice", "owners", "owner", "keys"])

    def answer(runs: pd.DataFrame) -> pd.DataFrame:
        owners = [np.frombuffer(x, np.int64) for x in runs["owners"]]
        firsts = [known[np.frombuffer(x, np.min_scalar_type(len(known)))] for known, x in zip(owners, runs["owner"], strict=True)]
        bits = [np.packbits(found).tobytes() for found in merge(list(runs["keys"]), firsts)]
        return pd.DataFrame({"slice": runs["slice"], "bucket": runs["bucket"], "bits": bits})

    sent = written.mapInArrow(send, "bucket int, slice long, owners binary, owner binary, keys binary")
    answers = sent.groupBy("bucket").applyInPandas(answer, "slice long, bucket int, bits binary")
    return answers.groupBy("slice").agg(F.collect_list(F.struct("bucket", "bits")).alias("found"))


def found_keys(keys: np.ndarray, found: list[dict] | None, deal: Callable[[np.ndarray, int], np.ndarray], n_buckets: int, width: int = 1) -> np.ndarray:
    """What an exchange found out about the keys of a run: a row of ``width`` truth values for each."""
    bits, marked = {part["bucket"]: part["bits"] for part in found or ()}, np.zeros((len(keys), width), bool)
    for bucket, at in _parts(keys, deal, n_buckets):
        marked[at] = np.unpackbits(np.frombuffer(bits[bucket], np.uint8), count=len(at) * width).reshape(-1, width)
    return marked


def pack_anchors(keys: np.ndarray) -> bytes:
    """The leading bytes of sorted 64-bit keys, first all first ones, which hardly differ within a bucket."""
    return keys.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :ANCHOR_BYTES].T.tobytes()


def in_other_runs(packed: list[bytes], _: list[np.ndarray]) -> list[np.ndarray]:
    """Which packed anchors of each run another run has as well; a few more may be named."""
    leading = np.concatenate([np.frombuffer(p, np.uint8).reshape(ANCHOR_BYTES, -1) for p in packed], axis=1)
    keys = np.zeros(leading.shape[1], np.int64)
    for byte in leading:
        keys = keys << 8 | byte
    _, inverse, count = np.unique(keys, return_inverse=True, return_counts=True)
    return np.split(count[inverse] > 1, np.cumsum([len(p) // ANCHOR_BYTES for p in packed])[:-1])


def in_earlier_documents(packed: list[bytes], firsts: list[np.ndarray]) -> list[np.ndarray]:
    """Which 64-bit keys of each run have an earlier owner in another run."""
    owners = np.concatenate(firsts)
    _, first, _, inverse = distinct_run(np.concatenate([np.frombuffer(p, np.uint64) for p in packed]), owners)
    return np.split(first[inverse] < owners, np.cumsum([len(owner) for owner in firsts])[:-1])


def deal_hashes(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Deals evenly spread keys out by range."""
    return ((keys >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(np.int64)
