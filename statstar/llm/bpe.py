"""Exact byte-level BPE encoding by dynamic programming over prefixes, and decoding.

BPE gives every prefix of a piece exactly one last token.  For each prefix, an
automaton over the vocabulary lists the tokens that end there; the right one is
the token that follows the last token of the remaining prefix without a merge
across their border.  Following the last tokens back from the end gives the
ids, in time linear in the piece's length.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from functools import cache

import ahocorasick
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statstar.llm.pieces import ByteLevelSplitter, PieceMemo, byte_characters

_NEVER = 1 << 60


def _read(path: str) -> tuple[dict[str, int], dict[bytes, int], list[tuple[bytes, bytes]]]:
    """Special tokens, other tokens as bytes, and merges of a vocabulary file."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    special = {token["content"]: token["id"] for token in stored["added_tokens"]}
    byte_of = {char: byte for byte, char in byte_characters().items()}
    as_bytes = lambda token: bytes(map(byte_of.__getitem__, token))
    tokens = {as_bytes(token): n for token, n in stored["model"]["vocab"].items() if token not in special}
    merges = (merge if isinstance(merge, list) else merge.split(" ") for merge in stored["model"]["merges"])
    return special, tokens, [(as_bytes(left), as_bytes(right)) for left, right in merges]


class Decoder:
    """Texts of the ids of one byte-level vocabulary file."""

    def __init__(self, path: str):
        special, tokens, _ = _read(path)
        self._token_bytes = {n: token for token, n in tokens.items()}
        self._token_bytes |= {n: text.encode() for text, n in special.items()}

    def decode(self, ids: bytes) -> str:
        """Text of ids, special tokens included; broken UTF-8 shows as U+FFFD."""
        return b"".join(map(self._token_bytes.__getitem__, array("I", ids))).decode(errors="replace")


class PrefixEncoder:
    """Ids of texts for one byte-level vocabulary file."""

    def __init__(self, path: str):
        _, vocabulary, merges = _read(path)
        self._splitter = ByteLevelSplitter(path)
        self._merge_rank: dict[tuple[int, int], int] = {}
        self._halves: dict[int, tuple[int, int]] = {}
        self._rank: dict[int, int] = {}
        for rank, (left, right) in enumerate(merges):
            pair = vocabulary[left], vocabulary[right]
            self._merge_rank[pair] = rank
            whole = vocabulary[left + right]
            if whole not in self._halves:
                self._halves[whole], self._rank[whole] = pair, rank
        self._automaton = ahocorasick.Automaton()
        for token, number in vocabulary.items():
            if len(token) == 1 or number in self._halves:
                self._automaton.add_word(token.decode("latin-1"), (number, len(token)))
        self._automaton.make_automaton()
        self._length = {number: len(token) for token, number in vocabulary.items()}
        self._edges: tuple[dict, dict] = ({}, {})
        self._fits: dict[int, bool] = {}
        self._memo = PieceMemo(self._encode_piece, size=120_000)

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """Tokens that form one edge of ``token`` as it grows, each with the rank
        of the merge that takes it up; side 0 is the left edge, 1 the right."""
        known = self._edges[side].get(token)
        if known is None:
            known, whole, taken = [], token, _NEVER
            while True:
                known.append((whole, taken))
                if whole not in self._halves:
                    break
                taken, whole = self._rank[whole], self._halves[whole][side]
            known.reverse()
            self._edges[side][token] = known
        return known

    def _compatible(self, left: int, right: int) -> bool:
        """Whether BPE leaves the two tokens as they are when they meet."""
        met = left << 32 | right
        fits = self._fits.get(met)
        if fits is not None:
            return fits
        ends, starts = self._edge(left, 1), self._edge(right, 0)
        i = j = 0
        while True:
            (a, a_taken), (b, b_taken) = ends[i], starts[j]
            across = self._merge_rank.get((a, b), _NEVER)
            # Equal ranks merge from left to right.
            if across < a_taken and across <= b_taken:
                fits = False
                break
            if a_taken == b_taken == _NEVER:
                fits = True
                break
            if a_taken <= b_taken:
                i += 1
            else:
                j += 1
        if len(self._fits) >= 250_000:
            self._fits.clear()
        self._fits[met] = fits
        return fits

    def _encode_piece(self, piece: str) -> bytes:
        text = piece.encode().decode("latin-1")
        last = [-1] * (len(text) + 1)
        for end, (token, length) in self._automaton.iter(text):
            if last[end + 1] < 0:
                start = end + 1 - length
                if start == 0 or last[start] >= 0 and self._compatible(last[start], token):
                    last[end + 1] = token
        ids, end = [], len(text)
        while end:
            ids.append(last[end])
            end -= self._length[last[end]]
        return array("I", reversed(ids)).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers."""
        ids = []
        for special, pieces in self._splitter.pieces(text):
            if special:
                ids.append(array("I", [self._splitter.special[pieces[0]]]).tobytes())
            else:
                ids.extend(map(self._memo.__getitem__, pieces))
        return b"".join(ids)


@cache
def encoder(path: str) -> PrefixEncoder:
    """The encoder of a vocabulary file, built once in each Python process."""
    return PrefixEncoder(path)


@cache
def decoder(path: str) -> Decoder:
    """The decoder of a vocabulary file, built once in each Python process."""
    return Decoder(path)


def encode_texts(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids of every text: (id_col, ids), ids as little-endian unsigned 32-bit integers.

    A null or empty text has no ids.  Other columns are left out; repeated rows
    are encoded each on their own.
    """

    def encode_batches(batches):
        for batch in batches:
            ids = [encoder(path).encode(text or "") for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], [id_col, "ids"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(encode_batches, f"`{id_col}` {id_type}, ids binary")


def decode_ids(ids: Column | str, path: str) -> Column:
    """Text of a column of encoded ids; null for null."""

    @F.pandas_udf("string")
    def decode(column: pd.Series) -> pd.Series:
        return column.map(decoder(path).decode, na_action="ignore")

    return decode(ids)


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """Encode and decode every document; digests of both sides and the token count.

    Columns: doc_id, n_tokens, ids_sha256, decoded_sha256.  Ids and decoded texts
    stay inside the task that makes them.
    """

    def digest_batches(batches):
        for batch in batches:
            rows = []
            for text in batch.column(1).to_pylist():
                ids = encoder(path).encode(text or "")
                decoded = decoder(path).decode(ids).encode()
                rows.append((len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded).hexdigest()))
            sizes, of_ids, of_texts = zip(*rows) if rows else ((), (), ())
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_texts, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(digest_batches, schema)
