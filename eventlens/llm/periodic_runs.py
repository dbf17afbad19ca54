"""Finds passages that repeat the same words over and over, and keeps one period of each.

A run is a stretch of words that repeats with a fixed period, such as a menu line printed
thirty times. For every possible period, the words one period apart are compared at grid
points one period apart, which is about n log n comparisons for n words. How far two places
agree comes from a sorted sample of the suffixes: the sampled places follow a difference
cover, so that any two places are both sampled after at most ``COVER_PERIOD - 1`` further
words. Those few words are compared one by one, and the rest is a minimum over the common
prefixes of sampled neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from eventlens.llm.spans import WHITE_SPACE, slices, text_bytes, words

# Every difference modulo the period is the difference of two members of the cover.
COVER_PERIOD = 13
COVER = np.array([0, 1, 3, 9])
# A run holds at least this many words and this many periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4
# Grid points looked at together.
GRID_POINTS = 2_000_000

RUN = StructType([StructField(name, LongType()) for name in ("start", "length", "period")])


def _meeting_table() -> np.ndarray:
    """Steps from two residues until both are in the cover."""
    residues = np.arange(COVER_PERIOD)
    covered = np.isin((residues[:, None] + residues) % COVER_PERIOD, COVER)
    return (covered[:, None] & covered).argmax(axis=2)


MEETING = _meeting_table()


class CommonExtensions:
    """Tells for many pairs of places at once how many values agree from there on.

    The last value must occur nowhere else, so that no two suffixes are equal.
    """

    def __init__(self, values: np.ndarray) -> None:
        self.values = np.concatenate([values.astype(np.uint32) + 1, np.zeros(2 * COVER_PERIOD, np.uint32)])
        places = (np.arange(0, len(values), COVER_PERIOD)[:, None] + COVER).ravel()
        places = places[places < len(values)]
        blocks = np.lib.stride_tricks.sliding_window_view(self.values, COVER_PERIOD)[places]
        _, rank = np.unique(np.ascontiguousarray(blocks).view(f"S{4 * COVER_PERIOD}").ravel(), return_inverse=True)
        # A step of one period is a step of len(COVER) samples; each level doubles the step.
        levels = [rank]
        while rank.max() + 1 < len(rank):
            following = np.zeros(len(rank), np.int64)
            step = len(COVER) << (len(levels) - 1)
            following[:-step] = rank[step:] + 1
            _, rank = np.unique(rank * (len(rank) + 1) + following, return_inverse=True)
            levels.append(rank)
        self.rank = rank
        self.least = _minima(self._neighbour_prefixes(places, levels))

    def _neighbour_prefixes(self, places: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
        """Common prefix lengths of the sampled suffixes next to each other in sorted order."""
        order = np.argsort(levels[-1])
        one, other = order[:-1].copy(), order[1:].copy()
        length = np.zeros(len(one), np.int64)
        for level in range(len(levels) - 1, -1, -1):
            same = levels[level][one] == levels[level][other]
            length += same * (COVER_PERIOD << level)
            one += same * (len(COVER) << level)
            other += same * (len(COVER) << level)
        equal = np.ones(len(one), bool)
        for i in range(COVER_PERIOD):
            equal &= self.values[places[one] + i] == self.values[places[other] + i]
            length += equal
        return length

    def __call__(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Equal values from each place of ``one`` and the different one of ``other`` on."""
        steps = MEETING[one % COVER_PERIOD, other % COVER_PERIOD]
        length, equal = np.zeros(len(one), np.int64), np.ones(len(one), bool)
        for i in range(COVER_PERIOD - 1):
            near = i < steps
            equal &= ~near | (self.values[one + np.minimum(i, steps)] == self.values[other + np.minimum(i, steps)])
            length += near & equal
        far = np.flatnonzero(equal)
        ranks = [self.rank[_sample(places[far] + steps[far])] for places in (one, other)]
        low, high = np.minimum(*ranks), np.maximum(*ranks)
        level = np.frexp(high - low)[1] - 1
        length[far] += np.minimum(self.least[level, low], self.least[level, high - (1 << level)])
        return length


def _sample(places: np.ndarray) -> np.ndarray:
    """Numbers of the samples at places in the cover."""
    return places // COVER_PERIOD * len(COVER) + np.searchsorted(COVER, places % COVER_PERIOD)


def _minima(values: np.ndarray) -> np.ndarray:
    """Row ``k`` has the least of the ``2**k`` values from each place on."""
    rows = np.zeros((max(len(values).bit_length(), 1), len(values)), np.int64)
    rows[0] = values
    for k in range(1, len(rows)):
        half, count = 1 << (k - 1), len(values) - (1 << k) + 1
        rows[k, :count] = np.minimum(rows[k - 1, :count], rows[k - 1, half : half + count])
    return rows


def _ranges(sizes: np.ndarray) -> np.ndarray:
    """0 to size - 1 for every size, one after another."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def runs_of_words(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Rows of ``(start, length, period)``, by start, of the runs within each text.

    Text ``i`` has the ``sizes[i]`` values from ``starts[i]`` on, followed by one that
    occurs nowhere else.
    """
    found = [np.zeros((0, 3), np.int64)]
    if not (sizes >= LEAST_WORDS).any():
        return found[0]
    extensions = CommonExtensions(values)
    periods = np.where(sizes >= LEAST_WORDS, sizes // LEAST_PERIODS, 0)
    text, period = np.repeat(np.arange(len(sizes)), periods), _ranges(periods) + 1
    # Three further places one period apart must lie in the text.
    points = (sizes[text] - 1) // period - 2
    part = np.cumsum(points) // GRID_POINTS
    for group in np.split(np.arange(len(text)), np.flatnonzero(np.diff(part)) + 1):
        q = np.repeat(period[group], points[group])
        first = np.repeat(starts[text[group]], points[group])
        place = first + _ranges(points[group]) * q
        for i in range(LEAST_PERIODS - 1):
            same = values[place + i * q] == values[place + (i + 1) * q]
            q, first, place = q[same], first[same], place[same]
        ahead = extensions(place, place + q)
        # The first grid point of a run still has more than two periods of equal words
        # ahead, and fewer than one behind it.
        enough = ahead > (LEAST_PERIODS - 2) * q
        q, first, place, ahead = q[enough], first[enough], place[enough], ahead[enough]
        inner = place - q >= first
        inner[inner] = extensions(place[inner] - q[inner], place[inner]) >= q[inner]
        q, first, place, ahead = q[~inner], first[~inner], place[~inner], ahead[~inner]
        low, high = np.zeros(len(q), np.int64), np.minimum(q - 1, place - first)
        while (low < high).any():
            middle = (low + high + 1) // 2
            reached = extensions(place - middle, place - middle + q) >= middle
            low, high = np.where(reached, middle, low), np.where(reached, high, middle - 1)
        length = low + q + ahead
        long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * q)
        found.append(np.stack([place - low, length, q], axis=1)[long])
    runs = np.concatenate(found)
    # A stretch also repeats with the multiples of its period; the smallest counts.
    runs = runs[np.lexsort(runs.T[[2, 1, 0]])]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[new]
    return runs[np.lexsort(runs.T[[1, 2, 0]])]


def _numbered_words(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A number for every word, the same for equal words only."""
    lengths = end - begin
    letters = data[np.repeat(begin, lengths) + _ranges(lengths)]
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int64)
    whole = pa.Array.from_buffers(pa.large_binary(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])
    return whole.dictionary_encode().indices.to_numpy()


def _collapse(texts: pa.Array) -> tuple[np.ndarray, pa.Array, pa.Array]:
    """Word counts, runs and what is left of a few texts."""
    data, bounds = text_bytes(texts)
    begin, end = words(data, bounds)
    edges = np.searchsorted(begin, bounds)
    sizes = np.diff(edges)
    # One value that occurs nowhere else follows every text.
    starts = edges[:-1] + np.arange(len(sizes))
    values = np.zeros(len(begin) + len(sizes), np.int64)
    is_word = np.ones(len(values), bool)
    is_word[starts + sizes] = False
    values[is_word] = _numbered_words(data, begin, end)
    values[~is_word] = len(begin) + np.arange(len(sizes))
    runs = runs_of_words(values, starts, sizes)
    owner = np.searchsorted(starts, runs[:, 0], "right") - 1

    # Words after a run's first period go.
    change = np.zeros(len(values) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change)[:-1][is_word] == 0
    text = np.repeat(np.arange(len(sizes)), sizes)[kept]
    begin, lengths = begin[kept], (end - begin)[kept] + 1
    # The byte after each word becomes the space before the next; a text's last word has none.
    data = np.append(np.where(WHITE_SPACE[data], np.uint8(32), data), np.uint8(32))
    last = np.append(text[1:] != text[:-1], True)[: len(text)]
    after = np.repeat(begin, lengths) + _ranges(lengths)
    letters = data[after]
    ends = np.cumsum(lengths) - 1
    letters[ends] = 32
    letters = np.delete(letters, ends[last])
    offsets = np.append(0, np.cumsum(np.bincount(text, lengths - last, len(sizes)))).astype(np.int32)
    left = pa.Array.from_buffers(pa.string(), len(sizes), [None, pa.py_buffer(offsets), pa.py_buffer(letters)])

    runs[:, 0] -= starts[owner]
    places = np.searchsorted(owner, np.arange(len(sizes) + 1)).astype(np.int32)
    listed = pa.ListArray.from_arrays(pa.array(places), pa.StructArray.from_arrays([pa.array(column) for column in runs.T.copy()], RUN.names))
    return sizes, listed, left


def collapse_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's ``(id, n_words, runs, collapsed)``, one row for each row.

    ``runs`` lists start, length and period, in words, of every longest stretch that repeats
    with a smallest period at least four times over at least six words; ``collapsed`` has
    the words that no run repeats, joined by one space. NULL and empty texts have no words
    and an empty ``collapsed``. Repeated rows and NULL ids are answered like any other. Only
    the two named columns are read, so further ones cannot clash. A text is handled whole in
    one task, in about 200 bytes of memory for each of its words.
    """
    schema = StructType([StructField("n_words", LongType()), StructField("runs", ArrayType(RUN)), StructField("collapsed", StringType())])
    chosen = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    out = StructType([chosen.schema["id"], *schema])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sizes, runs, left = _collapse(part["text"])
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(sizes), runs, left], names=out.names)

    return chosen.mapInArrow(run, out).withColumnRenamed("id", id_col)
