"""Token counts of texts without making their ids.

The length of a text in tokens is the sum, over its distinct pre-tokens, of the
tokens each of them takes times its frequency in the text.  Every process works
out a distinct pre-token once and joins these counts to the frequencies of its
documents in memory, so nothing is shuffled.
"""

from __future__ import annotations

from collections import Counter
from functools import cache

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statstar.llm.pieces import PieceMemo, WordEndVocabulary

CONTEXT_TOKENS = 2048


class TokenCounter:
    """Counts the tokens of texts for one word-end vocabulary file."""

    def __init__(self, path: str):
        self._vocabulary = WordEndVocabulary(path)
        self._counts = PieceMemo(lambda piece: len(self._vocabulary.ids_of_piece(piece)))

    def count(self, text: str | None) -> int:
        pieces = self._vocabulary.pieces(text or "")
        if pieces is None:
            return len(self._vocabulary.ids_of_text(text))
        return sum(times * self._counts[piece] for piece, times in Counter(pieces).items())


@cache
def counter(path: str) -> TokenCounter:
    """The counter of a vocabulary file, built once in each Python process."""
    return TokenCounter(path)


def token_count(text: Column | str, path: str) -> Column:
    """Number of tokens of each text; 0 for a null or empty one."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([counter(path).count(text) for text in texts], dtype="int64")

    return count(text)


def count_tokens(docs: DataFrame, path: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Size of every document: doc_id, n_bytes, n_tokens, over_limit (more than ``limit``)."""
    sized = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count("text", path).alias("n_tokens"),
    )
    return sized.withColumn("over_limit", F.col("n_tokens") > limit)
