"""Token counts against a plain greedy match, and byte-pair round trips against the tokenizer library."""

from __future__ import annotations

import re

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlens.llm.byte_pairs import Codec, decode_ids, encode_texts
from eventlens.llm.token_counts import LongestMatch, count_pieces
from eventlens.llm.vocabulary import SPLIT_PATTERN, read_ranks

# Invented texts that cross every kind of boundary.
TEXTS = [
    None,
    "",
    " ",
    "a",
    "It's  done.\n\n  We'll see 1234 <|endoftext|> ok",
    "naïve façade — 日本語 テスト 🙂🙂  x",
    "x" * 500,
    "  \n " * 90 + "end",
    "one two  three\n\n\nfour " * 60,
    "one two  three\n\n\nfour " * 60,
]


@pytest.fixture(scope="module")
def ranks():
    return read_ranks("byte_bpe_multi_50k.tiktoken")


def greedy(word: bytes, tokens) -> int:
    at = count = 0
    while at < len(word):
        at += next(n for n in range(len(word) - at, 0, -1) if word[at : at + n] in tokens)
        count += 1
    return count


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("abc", min_size=1, max_size=5), max_size=12), st.text("abc", min_size=1, max_size=30))
def test_automaton_equals_plain_greedy_match(tokens, word):
    known = [b"a", b"b", b"c", *(t.encode() for t in tokens)]
    match = LongestMatch(known)
    match.build()
    assert match.count(word.encode()) == greedy(word.encode(), set(known))


def test_word_outside_the_vocabulary_is_one_piece():
    match = LongestMatch([b"ab"])
    match.build()
    assert [match.count(w) for w in (b"abab", b"aba", b"x", b"abx")] == [2, 1, 1, 1]


def test_counts_of_whole_texts(spark, ranks):
    rows = [(i, text, 5) for i, text in enumerate(TEXTS)]
    counted = count_pieces(spark.createDataFrame(rows, "doc_id long, text string, n_words int"), ranks).collect()
    for row in counted:
        found = re.findall(r"[^\x20\x09-\x0D]+", TEXTS[row.doc_id] or "")
        assert (row.n_words, row.n_pieces) == (len(found), sum(greedy(b" " + w.encode(), ranks) for w in found))
    assert len(counted) == len(TEXTS)


@pytest.mark.parametrize("chunk,overlap", [(65_536, 4_096), (50, 25), (7, 5)])
def test_ids_equal_the_tokenizer_library(spark, ranks, chunk, overlap):
    library = tiktoken.Encoding("test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    table = spark.createDataFrame([(i, text, 0) for i, text in enumerate(TEXTS)], "doc_id long, text string, ids int")
    encoded = decode_ids(encode_texts(table, ranks, chunk=chunk, overlap=overlap), ranks).collect()
    assert sorted(row.doc_id for row in encoded) == list(range(len(TEXTS)))
    for row in encoded:
        text = TEXTS[row.doc_id] or ""
        assert list(row.ids) == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_empty_table(spark, ranks):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert decode_ids(encode_texts(table, ranks), ranks).collect() == []
    assert count_pieces(table, ranks).collect() == []


def test_codec_decodes_what_it_encodes(ranks):
    codec = Codec(ranks)
    assert codec.decode(codec.encode("Ünïcode  and\ttabs")) == "Ünïcode  and\ttabs".encode()
