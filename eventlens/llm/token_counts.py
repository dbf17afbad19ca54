"""Greedy longest-match token counts in time linear in the text.

The vocabulary is a trie with failure links. When a word leaves the trie, the link of the
state it stands in leads to where the rest of the match goes on, and a count stored with
the link says how many pieces were completed on the way. A word's pieces are thus counted
in one pass over its bytes, and no piece is ever cut out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventlens.llm.spans import slices

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Words whose counts a task remembers before it starts afresh.
REMEMBERED_WORDS = 200_000


class LongestMatch:
    """Counts the pieces of words under greedy longest match."""

    def __init__(self, tokens: list[bytes]) -> None:
        self.tokens = tokens
        self.counts: dict[str, int] = {}

    def __getstate__(self) -> list[bytes]:
        return self.tokens

    def __setstate__(self, tokens: list[bytes]) -> None:
        self.__init__(tokens)
        self.build()

    def build(self) -> None:
        """Children by (state, byte); per state its failure link and the pieces that taking it completes."""
        children: dict[int, int] = {}
        ends, order = [False], [(0, 0, 0)]
        for token in sorted(self.tokens, key=len):
            state = 0
            for byte in token:
                key = state << 8 | byte
                if key not in children:
                    children[key] = len(ends)
                    ends.append(False)
                    order.append((state, byte, len(ends) - 1))
                state = children[key]
            ends[state] = True
        link, pieces, depth = [-1] * len(ends), [0] * len(ends), [0] * len(ends)
        for parent, _, state in order[1:]:
            depth[state] = depth[parent] + 1
        for parent, byte, state in sorted(order[1:], key=lambda step: depth[step[2]]):
            if ends[state]:
                link[state], pieces[state] = 0, 1
                continue
            at, done = link[parent], pieces[parent]
            while at >= 0 and (at << 8 | byte) not in children:
                done += pieces[at]
                at = link[at]
            if at >= 0:
                link[state], pieces[state] = children[at << 8 | byte], done
        self.children, self.link, self.pieces = children, link, pieces

    def count(self, word: bytes) -> int:
        """Pieces of ``word``; a word that the vocabulary can't spell is one piece."""
        children, link, pieces, state, done = self.children, self.link, self.pieces, 0, 0
        for byte in word:
            while (after := children.get(state << 8 | byte)) is None:
                if link[state] < 0:
                    return 1
                done += pieces[state]
                state = link[state]
            state = after
        while state:
            if link[state] < 0:
                return 1
            done += pieces[state]
            state = link[state]
        return done

    def count_text(self, text: str) -> tuple[int, int]:
        """Words and pieces of a text; each word is matched with a space before it."""
        found, counts, total = WORD.findall(text), self.counts, 0
        if len(counts) > REMEMBERED_WORDS:
            counts.clear()
        for word in found:
            if (pieces := counts.get(word)) is None:
                pieces = counts[word] = self.count(b" " + word.encode())
            total += pieces
        return len(found), total


def count_pieces(documents: DataFrame, ranks: dict[bytes, int], text_col: str = "text") -> DataFrame:
    """``documents`` with ``n_words`` and ``n_pieces`` of every whole text.

    Words are runs without white space. NULL and empty texts count zero. Columns of
    ``documents`` named like the new ones are replaced.
    """
    matcher = documents.sparkSession.sparkContext.broadcast(LongestMatch(list(ranks)))
    kept = documents.drop("n_words", "n_pieces")
    schema = StructType([*kept.schema, StructField("n_words", LongType()), StructField("n_pieces", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        match = matcher.value
        for batch in batches:
            for part in slices(batch, text_col):
                counted = [match.count_text(text or "") for text in part[text_col].to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(column, pa.int64()) for column in zip(*counted, strict=True))], names=schema.names)

    return kept.mapInArrow(run, schema)


def token_report(counted: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per document with its counts and the pieces per word."""
    return counted.select(id_col, "n_words", "n_pieces", F.round(F.try_divide("n_pieces", "n_words"), 6).alias("pieces_per_word"))
