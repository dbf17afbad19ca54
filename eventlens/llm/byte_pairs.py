"""Byte-level BPE encoding and decoding, long texts in overlapping chunks.

A text is cut into pre-tokens by a pattern and each pre-token is encoded on its own. A text
longer than a chunk is cut into chunks that overlap, which tasks pre-tokenise in parallel.
The first pre-tokens of a chunk may be wrong, as it can begin in the middle of one; but
matching only looks ahead, so once a boundary agrees with one of the chunk before, all
later ones do. There the two are stitched together. Decoding joins the raw bytes of the
tokens.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from eventlens.llm.spans import slices
from eventlens.llm.vocabulary import SPLIT_PATTERN

CHUNK_CHARS = 65_536
OVERLAP_CHARS = 4_096
# Pre-tokens whose ids a task remembers before it starts afresh.
REMEMBERED_PIECES = 200_000


class _Pieces(dict):
    """Packed ids by pre-token, encoded when first asked for."""

    def __init__(self, encoding: tiktoken.Encoding) -> None:
        self.encoding = encoding

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        ids = self[piece] = np.array(self.encoding.encode_ordinary(piece), np.int32).tobytes()
        return ids


class Codec:
    """Encodes and decodes with one vocabulary; tables are built once in each Python process."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks, self.pattern = ranks, pattern

    def __getstate__(self) -> tuple[dict[bytes, int], str]:
        return self.ranks, self.pattern

    def __setstate__(self, state: tuple[dict[bytes, int], str]) -> None:
        self.__init__(*state)

    @cached_property
    def _split(self):
        return regex.compile(self.pattern)

    @cached_property
    def _pieces(self) -> _Pieces:
        return _Pieces(tiktoken.Encoding("ranks", pat_str=self.pattern, mergeable_ranks=self.ranks, special_tokens={}))

    @cached_property
    def _bytes(self) -> np.ndarray:
        tokens = np.full(max(self.ranks.values(), default=0) + 1, b"", object)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        return tokens

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self._pieces.__getitem__, self._split.findall(text))), np.int32)

    def encode_chunk(self, text: str, last: bool) -> tuple[np.ndarray, list[int], list[int]]:
        """Ids of a chunk, the boundaries of its pre-tokens and how many ids precede each.

        The last pre-token of a chunk that isn't a text's last may go on behind it, so it is left out.
        """
        found = self._split.findall(text)
        if not last:
            del found[-1:]
        ids = [self._pieces[piece] for piece in found]
        return np.frombuffer(b"".join(ids), np.int32), list(accumulate(map(len, found), initial=0)), list(accumulate((len(i) // 4 for i in ids), initial=0))

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(self._bytes[ids].tolist())


def encode_texts(documents: DataFrame, ranks: dict[bytes, int], text_col: str = "text", pattern: str = SPLIT_PATTERN, chunk: int = CHUNK_CHARS, overlap: int = OVERLAP_CHARS) -> DataFrame:
    """``documents`` with ``ids``, the tokens of every whole text.

    NULL and empty texts have no tokens. A column already named ``ids`` is replaced. Texts
    of up to ``chunk`` characters are encoded where they are read; only longer ones are
    dealt out in chunks. Where two chunks never agree on a boundary, because one pre-token
    spans their whole overlap, the text is encoded in one go.
    """
    codec = documents.sparkSession.sparkContext.broadcast(Codec(ranks, pattern))
    kept = documents.drop("ids")
    schema = StructType([*kept.schema, StructField("ids", ArrayType(IntegerType()))])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = codec.value.encode
        for batch in batches:
            for part in slices(batch, text_col):
                found = [encode(text or "") for text in part[text_col].to_pylist()]
                ids = pa.ListArray.from_arrays(np.cumsum([0, *map(len, found)], dtype=np.int32), np.concatenate(found))
                yield pa.RecordBatch.from_arrays([*part.columns, ids], names=schema.names)

    length = F.coalesce(F.length(text_col), F.lit(0))
    short = kept.where(length <= chunk).mapInArrow(whole, schema)
    rest = kept.where(length > chunk).withColumn("_row", F.struct(*kept.columns))
    starts = F.sequence(F.lit(0), F.length(text_col) - 1, F.lit(chunk))
    chunks = rest.select(
        F.xxhash64("_row").alias("text_key"), F.length(text_col).alias("total"), F.col(text_col).alias("whole_text"), F.explode(starts).alias("start")
    ).select("text_key", "total", "start", F.substring("whole_text", F.col("start") + 1, F.lit(chunk + overlap)).alias("text"))

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                rows = [
                    codec.value.encode_chunk(text, start + chunk + overlap >= total)
                    for text, start, total in zip(part["text"].to_pylist(), part["start"].to_pylist(), part["total"].to_pylist(), strict=True)
                ]
                arrays = [pa.array(column, pa.list_(pa.int32())) for column in zip(*rows, strict=True)]
                yield pa.RecordBatch.from_arrays([part["text_key"], part["start"], *arrays], ["text_key", "start", "ids", "ends", "before"])

    dealt = chunks.dropDuplicates(["text_key", "start"]).repartition("text_key", "start")
    encoded = dealt.mapInArrow(encode_chunks, "text_key long, start int, ids array<int>, ends array<int>, before array<int>")
    stitched = encoded.groupBy("text_key").applyInPandas(_stitch, "text_key long, ids array<int>")
    long = rest.withColumn("text_key", F.xxhash64("_row")).drop("_row").join(stitched, "text_key", "left").drop("text_key")
    never = long.where(F.col("ids").isNull()).drop("ids").mapInArrow(whole, schema)
    return short.unionByName(long.where(F.col("ids").isNotNull())).unionByName(never)


def _stitch(chunks: pd.DataFrame) -> pd.DataFrame:
    """The ids of one text from its chunks; none if two chunks never agree on a boundary."""
    chunks = chunks.sort_values("start")
    joined: list[np.ndarray] = []
    ids = ends = before = None
    first = 0
    for start, next_ids, next_ends, next_before in zip(chunks["start"], chunks["ids"], chunks["ends"], chunks["before"], strict=True):
        next_ends = np.asarray(next_ends) + start
        if ids is not None:
            _, here, there = np.intersect1d(ends, next_ends, return_indices=True)
            here, there = here[before[here] >= first], there[before[here] >= first]
            if not len(here):
                return pd.DataFrame({"text_key": chunks["text_key"].iloc[:1], "ids": [None]})
            joined.append(ids[first : before[here[0]]])
            first = int(np.asarray(next_before)[there[0]])
        ids, ends, before = np.asarray(next_ids), next_ends, np.asarray(next_before)
    joined.append(ids[first:])
    return pd.DataFrame({"text_key": chunks["text_key"].iloc[:1], "ids": [np.concatenate(joined)]})


def decode_ids(encoded: DataFrame, ranks: dict[bytes, int], ids_col: str = "ids") -> DataFrame:
    """``encoded`` with ``decoded``, the bytes that the ids stand for; NULL ids give none."""
    codec = encoded.sparkSession.sparkContext.broadcast(Codec(ranks))
    kept = encoded.drop("decoded")
    schema = StructType([*kept.schema, StructField("decoded", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                none = np.zeros(0, np.int32)
                decoded = pa.array([codec.value.decode(none if ids.values is None else ids.values.to_numpy()) for ids in part[ids_col]], pa.binary())
                yield pa.RecordBatch.from_arrays([*part.columns, decoded], names=schema.names)

    return kept.mapInArrow(run, schema)
