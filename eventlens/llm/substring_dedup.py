"""Removes repeated runs of words and of bytes from every document but the earliest.

Word runs are compared by 64-bit fingerprints. Byte runs are compared as they are, by the
suffixes that start at their anchors: each slice sorts its own and sends them front-coded,
every one as the length it shares with the one before and the rest. The sorted runs meet in
a loser tree that keeps what each contender shares with the last winner, so no shared prefix
is compared again.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from eventlens.llm.repeats import anchors, buckets, deal_hashes, distinct_run, exchange, found_keys, in_earlier_documents, in_other_runs, pack_anchors, places, read_slice, write_slices
from eventlens.llm.spans import gram_hashes, mix, running_sums, span_hashes, words

SHORTEST_GRAM = 16


class _Windows:
    """The windows of one slice, where each starts and its document; and their anchors, each for a row of windows."""

    def __init__(self, batch: pa.RecordBatch, row: int, size: int, gram: int, by_word: bool) -> None:
        self.size, self.gram = size, gram
        self.place = places(batch["ids"][row])
        self.data, self.bounds = read_slice(batch, row)
        sums = running_sums(self.data)
        if by_word:
            self.starts, self.ends = words(self.data, self.bounds)
            first = np.searchsorted(self.starts, self.bounds)
            sums = running_sums(span_hashes(sums, self.starts, self.ends))
        else:
            first = self.bounds
        self.first, self.sums, total = first, sums, int(first[-1])
        count = np.maximum(np.diff(first) - size + 1, 0)
        self.document = np.repeat(np.arange(len(count)), count)
        self.at = np.arange(count.sum()) + np.repeat(first[:-1] - np.append(0, np.cumsum(count))[:-1], count)
        hashes = gram_hashes(sums, gram)
        anchor_at = anchors(hashes, size - gram + 1)[self.at] if len(self.at) else self.at
        new = np.diff(anchor_at, prepend=-1) != 0
        self.anchor_of = np.cumsum(new) - 1
        self.anchor_at, self.anchor_document = anchor_at[new], self.document[new]
        # An anchor is the smallest hash, so anchors crowd at small numbers; mixing spreads them again.
        self.anchor = mix(hashes[self.anchor_at] + np.uint64(1))

    def keep(self, chosen: np.ndarray) -> None:
        """Keeps the chosen anchors and their windows."""
        windows = chosen[self.anchor_of]
        self.at, self.document = self.at[windows], self.document[windows]
        self.anchor_at, self.anchor_document = self.anchor_at[chosen], self.anchor_document[chosen]


class _WordRuns:
    """Compares windows of words by 64-bit fingerprints."""

    def __init__(self, windows: _Windows) -> None:
        self.windows = windows
        hashes = span_hashes(windows.sums, windows.at, windows.at + windows.size)
        self.keys, self.first, _, self.inverse = distinct_run(hashes, windows.place[windows.document])

    def repeated(self, elsewhere: np.ndarray) -> np.ndarray:
        """Where windows start that also start earlier, in another document or in their own."""
        at, document, inverse = self.windows.at, self.windows.document, self.inverse
        again = elsewhere[inverse, 0] | (self.first[inverse] < self.windows.place[document])
        own = np.lexsort((at, document, inverse))
        again[own[1:][(np.diff(inverse[own]) == 0) & (np.diff(document[own]) == 0)]] = True
        return at[again]


class _ByteRuns:
    """Compares windows of bytes by the suffixes that start at their anchors.

    A key holds the text from the anchor on, as far as a window reaches; then the text
    before it, backwards; then how long both are, as a document may end sooner. One key
    so stands for all windows around its anchor.
    """

    def __init__(self, windows: _Windows) -> None:
        size, before = windows.size, windows.size - windows.gram
        self.at, document = windows.anchor_at, windows.anchor_document
        self.place = windows.place[document]
        left = np.minimum(self.at - windows.bounds[document], before)
        right = np.minimum(windows.bounds[document + 1] - self.at, size)
        self.whole = _whole_windows(left, right, size, before)
        around = np.lib.stride_tricks.sliding_window_view(np.pad(windows.data, (before, size)), before + size)[self.at]
        after = around[:, before:] * (np.arange(size) < right[:, None])
        ahead = around[:, :before][:, ::-1] * (np.arange(before) < left[:, None])
        lengths = np.stack([left, right], axis=1).astype(np.uint16).view(np.uint8)
        # NumPy drops zero bytes at the end of a string, so every key ends in a one.
        table = np.concatenate([after, ahead, lengths, np.ones((len(left), 1))], axis=1, dtype=np.uint8, casting="unsafe")
        self.keys, self.first, _, self.inverse = distinct_run(table.view(f"S{table.shape[1]}").ravel(), self.place)

    def repeated(self, elsewhere: np.ndarray) -> np.ndarray:
        """Where windows start that an earlier document has as well."""
        found = elsewhere[self.inverse] | (self.first[self.inverse] < self.place)[:, None]
        row, back = np.nonzero(found & self.whole)
        return self.at[row] - back


def _whole_windows(left: np.ndarray, right: np.ndarray, size: int, before: int) -> np.ndarray:
    """For each anchor and each number of bytes up to ``before``: does a window that starts so far ahead of it fit?"""
    back = np.arange(before + 1)
    return (left[:, None] >= back) & (right[:, None] >= size - back)


def _remove(documents: DataFrame, size: int, gram: int, by_word: bool, id_col: str, text_col: str) -> DataFrame:
    written = write_slices(documents, id_col, text_col)
    n_buckets = buckets(written)
    if by_word:
        make_runs, pack, merge, deal, width = _WordRuns, np.ndarray.tobytes, in_earlier_documents, deal_hashes, 1
    else:
        make_runs, pack, width = _ByteRuns, front_code, size - gram + 1
        merge, deal = partial(merge_suffixes, size=size, before=size - gram), partial(_deal_strings, length=gram)

    def anchor_run(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray]:
        known = np.unique(_Windows(batch, row, size, gram, by_word).anchor)
        # Whose they are doesn't matter yet.
        return known, np.zeros(len(known), np.int64)

    def candidates(batch: pa.RecordBatch, row: int) -> tuple[_Windows, _WordRuns | _ByteRuns]:
        """A slice's windows, and the runs of those whose anchor some other document has."""
        windows = _Windows(batch, row, size, gram, by_word)
        known, first, count, inverse = distinct_run(windows.anchor, windows.anchor_document)
        last = np.zeros(len(first), np.int64)
        np.maximum.at(last, inverse, windows.anchor_document)
        shared = found_keys(known, batch["anchors"][row].as_py(), deal_hashes, n_buckets)[:, 0]
        windows.keep((shared | (count > 1 if by_word else last > first))[inverse])
        return windows, make_runs(windows)

    def candidate_run(batch: pa.RecordBatch, row: int) -> tuple[np.ndarray, np.ndarray]:
        runs = candidates(batch, row)[1]
        return runs.keys, runs.first

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                windows, runs = candidates(batch, row)
                elsewhere = found_keys(runs.keys, batch["found"][row].as_py(), deal, n_buckets, width)
                yield _report(batch["ids"][row].values, windows, runs.repeated(elsewhere), by_word)

    anchors_found = exchange(written, anchor_run, pack_anchors, in_other_runs, deal_hashes, n_buckets)
    with_anchors = written.join(anchors_found.withColumnRenamed("found", "anchors"), "slice", "left")
    found = exchange(with_anchors, candidate_run, pack, merge, deal, n_buckets)
    return with_anchors.join(found, "slice", "left").mapInArrow(cut, f"{id_col} long, n_units long, n_removed long, n_spans long, kept binary, kept_sha256 string")


def _report(ids: pa.Array, windows: _Windows, repeated: np.ndarray, by_word: bool) -> pa.RecordBatch:
    """One row per document: what is left of it without the windows that start at ``repeated``."""
    total = int(windows.first[-1])
    cover = np.zeros(total + 1, np.int64)
    np.add.at(cover, repeated, 1)
    np.add.at(cover, repeated + windows.size, -1)
    gone, rows = np.cumsum(cover)[:total] > 0, []
    for a, z in zip(windows.first[:-1], windows.first[1:], strict=True):
        lost = gone[a:z]
        if by_word:
            kept = b" ".join(windows.data[s:e].tobytes() for s, e in zip(windows.starts[a:z][~lost], windows.ends[a:z][~lost], strict=True))
        else:
            kept = windows.data[a:z][~lost].tobytes()
        spans = int(lost[:1].sum() + (lost[1:] & ~lost[:-1]).sum())
        rows.append((int(z - a), int(lost.sum()), spans, kept, hashlib.sha256(kept).hexdigest()))
    columns = zip(*rows, strict=True) if rows else [()] * 5
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
    arrays = [ids, *(pa.array(list(column), kind) for column, kind in zip(columns, kinds, strict=True))]
    return pa.RecordBatch.from_arrays(arrays, ["id", "n_units", "n_removed", "n_spans", "kept", "kept_sha256"])


def remove_repeated_words(documents: DataFrame, size: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cuts every word in a run of ``size`` words that also starts earlier.

    Earlier means in a document with a smaller id, NULL last, or in the same row before.
    Returns the id, ``n_units`` (words), ``n_removed``, ``n_spans``, ``kept`` (the words
    left, joined by spaces) and its SHA-256. Words are runs without white space. Runs are
    judged on the input. Rows that repeat an id don't count as earlier than each other.
    NULL texts are empty.
    """
    return _remove(documents, size, max(size // 3, 1), True, id_col, text_col)


def remove_repeated_bytes(documents: DataFrame, size: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cuts every byte in a run of ``size`` bytes that also starts in a document with a smaller id.

    Returns the same columns as ``remove_repeated_words``, with bytes for units; ``kept``
    may end in the middle of a character. Repeats within a document stay.
    """
    return _remove(documents, size, min(SHORTEST_GRAM, size), False, id_col, text_col)


def _deal_strings(keys: np.ndarray, n_buckets: int, length: int) -> np.ndarray:
    """Deals strings out by a hash of their first ``length`` bytes."""
    if not len(keys):
        return np.zeros(0, np.int64)
    heads = keys.view(np.uint8).reshape(len(keys), -1)[:, :length].ravel()
    starts = np.arange(len(keys)) * length
    # Anchors have the smallest hashes, so these are mixed once more to spread them.
    return deal_hashes(mix(span_hashes(running_sums(heads), starts, starts + length) + np.uint64(1)), n_buckets)


def front_code(keys: np.ndarray) -> bytes:
    """Sorted strings of one length as shared lengths and rests, compressed."""
    table = np.frombuffer(keys.tobytes(), np.uint8).reshape(len(keys), -1)
    differs = np.ones((len(keys), table.shape[1]), bool)
    differs[1:] = table[1:] != table[:-1]
    shared = differs.argmax(axis=1)
    shared[0] = 0
    rest = table[np.arange(table.shape[1]) >= shared[:, None]]
    coded = shared.astype(np.uint16).tobytes() + rest.tobytes()
    return np.array([len(keys), table.shape[1], len(coded)], np.int64).tobytes() + pa.compress(coded, "zstd", asbytes=True)


def read_front_coded(packed: bytes) -> Iterator[tuple[bytes, int]]:
    """The strings of a run, one by one, and what each shares with the one before."""
    count, size, length = np.frombuffer(packed, np.int64, 3).tolist()
    coded = pa.decompress(packed[24:], length, "zstd", asbytes=True)
    at, last = 2 * count, b""
    for known in array("H", coded[:at]):
        last = last[:known] + coded[at : at + size - known]
        at += size - known
        yield last, known


def merge_order(runs: list[Iterator[tuple[bytes, int]]]) -> Iterator[tuple[int, bytes, int]]:
    """All strings of sorted runs in order: run, string, and length shared with the string before.

    A loser tree holds one string of each run with the length it shares with the last
    winner. The one that shares more comes first; bytes are only compared, from there on,
    between two that share the same.
    """
    width = 1 << max(len(runs) - 1, 0).bit_length()
    heads = [next(run, (b"", -1)) for run in runs] + [(b"", -1)] * (width - len(runs))
    strings, shared, losers = [string for string, _ in heads], [known for _, known in heads], [-1] * width

    def compare(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of two that share the same; the loser then knows what it shares with the winner."""
        x, y, common = strings[a], strings[b], shared[a]
        if x == y:
            shared[b] = len(x)
            return a, b
        while x[common] == y[common]:
            common += 1
        if x[common] > y[common]:
            a, b = b, a
        shared[b] = common
        return a, b

    def play(a: int, b: int) -> tuple[int, int]:
        if shared[a] == shared[b] >= 0:
            return compare(a, b)
        return (a, b) if shared[a] >= shared[b] else (b, a)

    level = list(range(width))
    while len(level) > 1:
        half = len(level) // 2
        games = [play(level[2 * i], level[2 * i + 1]) for i in range(half)]
        for i, (_, loser) in enumerate(games):
            losers[half + i] = loser
        level = [winner for winner, _ in games]
    winner = level[0]
    while shared[winner] >= 0:
        yield winner, strings[winner], shared[winner]
        strings[winner], shared[winner] = next(runs[winner], (b"", -1))
        node, known = (winner + width) // 2, shared[winner]
        while node:
            other = losers[node]
            if shared[other] > known:
                winner, losers[node], known = other, winner, shared[other]
            elif shared[other] == known >= 0:
                winner, losers[node] = compare(winner, other)
            node //= 2


def merge_suffixes(packed: list[bytes], firsts: list[np.ndarray], size: int, before: int) -> list[np.ndarray]:
    """Merges runs of suffixes and tells which windows around each anchor an earlier document has.

    In the merged order, suffixes that share a window's end stand together, and the shared
    lengths tell where such a group ends. The same holds for the bytes before the anchors
    once those are sorted. Windows are equal if both groups are.
    """
    run, shared, rest = array("q"), array("q"), bytearray()
    for number, string, known in merge_order([read_front_coded(p) for p in packed]):
        run.append(number)
        shared.append(known)
        rest += string[size:]
    # Each run's strings come in their own order, so this is where each of them stands.
    place = np.argsort(np.frombuffer(run, np.int64), kind="stable")
    first = np.empty(len(place), np.int64)
    first[place] = np.concatenate(firsts)
    table = np.frombuffer(rest, np.uint8).reshape(len(place), -1)
    left, right = np.ascontiguousarray(table[:, before : before + 4]).view(np.uint16).T
    whole, earlier = _whole_windows(left, right, size, before), np.zeros((len(place), before + 1), bool)

    by_left = np.argsort(np.ascontiguousarray(table).view(f"S{table.shape[1]}").ravel())
    ahead = table[by_left, :before]
    differs = np.ones((len(place), before + 1), bool)
    differs[1:, :before] = ahead[1:] != ahead[:-1]
    same_left, same_right = differs.argmax(axis=1), np.frombuffer(shared, np.int64)
    left_group = np.empty(len(place), np.int64)
    for back in range(before + 1):
        left_group[by_left] = np.cumsum(same_left < back)
        group = left_group * (len(place) + 1) + np.cumsum(same_right < size - back)
        rows = np.flatnonzero(whole[:, back])
        rows = rows[np.argsort(group[rows])]
        starts = np.flatnonzero(np.diff(group[rows], prepend=-1))
        if len(rows):
            least = np.minimum.reduceat(first[rows], starts)
            earlier[rows, back] = np.repeat(least, np.diff(starts, append=len(rows))) < first[rows]
    return np.split(earlier[place], np.cumsum([len(first) for first in firsts])[:-1])
