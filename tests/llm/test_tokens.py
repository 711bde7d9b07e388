"""Tokenising operators against the tokenizers library."""

from __future__ import annotations

import hashlib
import random
import zlib
from array import array

import numpy as np
import pytest
from tokenizers import Tokenizer

from statstar.llm import bpe, packed_ids, token_counts, token_files
from statstar.llm.pieces import tokenizer_path

BYTES, WORDS = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("word_bpe_49k.json")

# Made up for the tests: white space of all kinds, contractions, scripts, special tokens, long runs.
ODD_TEXTS = [
    None, "", " ", "  two  spaces \n\n end ", "don't I'LL she's", "naïve café ½ ²", "日本語 ñandú ΣΑΣ İx", "é recomposed",
    "<|endoftext|> inside <|startoftext|>", "a" * 5000, "ab" * 700, "\x00\x1c \x85\xa0　x", "🙂🙂 12345 ’quoted’", "same", "same",
]


def _texts() -> list[str | None]:
    pick = random.Random(7)
    signs = "aabehot' \n1½é́ß<|>.,-_日\t\xa0"
    return ODD_TEXTS + ["".join(pick.choice(signs) for _ in range(pick.randint(0, 60))) for _ in range(1500)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "x", 1) for k, text in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, n_tokens int").repartition(5)


def _ids(path: str, text: str | None) -> list[int]:
    return Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids


def test_encoding_equals_the_library():
    library, own, back = Tokenizer.from_file(BYTES), bpe.PrefixEncoder(BYTES), bpe.Decoder(BYTES)
    for text in [t or "" for t in _texts()] + list(library.get_vocab())[::7]:
        ids = library.encode(text, add_special_tokens=False).ids
        assert array("I", own.encode(text)).tolist() == ids
        assert back.decode(own.encode(text)) == library.decode(ids, skip_special_tokens=False)


def test_round_trip_digests(docs):
    rows = {r.doc_id: r for r in bpe.round_trip(docs, BYTES).collect()}
    assert len(rows) == len(_texts())
    for doc_id, text in enumerate(ODD_TEXTS):
        ids = _ids(BYTES, text)
        assert rows[doc_id].n_tokens == len(ids)
        assert rows[doc_id].ids_sha256 == hashlib.sha256(array("I", ids).tobytes()).hexdigest()
        assert rows[doc_id].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_token_counts_equal_the_library(docs):
    library = Tokenizer.from_file(WORDS)
    for row in token_counts.count_tokens(docs, WORDS, limit=10).collect():
        text = _texts()[row.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), n, n > 10)


def test_every_character_counts_as_in_the_library():
    library, own = Tokenizer.from_file(WORDS), token_counts.TokenCounter(WORDS)
    for code in [*range(0xD800), *range(0xE000, 0x11000), *range(0x1F300, 0x1FA00)]:
        text = f"{chr(code)}'s 12{chr(code)} a{chr(code)}b"
        assert own.count(text) == len(library.encode(text, add_special_tokens=False).ids), hex(code)


@pytest.mark.parametrize("n", [0, 1, 59, 61, 511, 512, 513, 5000])
@pytest.mark.parametrize("top", [1, 2, 300, 49408, 2**33, 2**63])
def test_packing_round_trip(n, top):
    ids = np.random.default_rng(n).integers(0, top, n, dtype=np.uint64)
    ids[n // 2 : n // 2 + 70] = 0
    if n > 500:
        ids[[3, 4, 400]] = 2**64 - 1, 2**60, 2**60 - 1
    words, blocks = packed_ids.pack(ids)
    assert (packed_ids.unpack(words, blocks, n) == ids).all()


def test_token_files_hold_one_ordered_stream(docs):
    library, start = Tokenizer.from_file(WORDS), 0
    rows = sorted(token_files.tokenize_to_files(docs, WORDS).collect())
    assert len(rows) == len(_texts())
    for row, text in zip(rows, _texts()):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(array("I", ids).tobytes()))
        start += len(ids)


def test_empty_tables(docs):
    none = docs.limit(0)
    assert bpe.round_trip(none, BYTES).count() == 0
    assert token_counts.count_tokens(none, WORDS).count() == 0
    assert token_files.tokenize_to_files(none, WORDS).count() == 0


def test_columns_of_ids_decode_to_their_texts(docs):
    encoded = bpe.encode_texts(docs.where("doc_id < 15"), BYTES)
    rows = encoded.select("doc_id", bpe.decode_ids("ids", BYTES).alias("text")).collect()
    assert {r.doc_id: r.text for r in rows} == {k: text or "" for k, text in enumerate(ODD_TEXTS)}
