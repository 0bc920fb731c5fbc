"""Byte-level BPE encoding and decoding with the ranks of a local file.

Long texts are cut before they reach the tokenizer's pattern, at places where
the pattern always starts a new match: white space that follows something
else.  The pieces' ids in a row are the text's ids, while the matcher's memory
stays that of one piece.  Ids decode to raw bytes, which need not be valid
text on their own.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read_table

# What the rank files were made with; every match is encoded on its own.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE = 50_000
_BREAK = re.compile(r"(?<=\S)[ \n]")
# White space as the pattern sees it; the matcher runs out of stack on longer runs.
SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_SPACE = re.compile(f"[{SPACE}]{{10000,}}")


@lru_cache(maxsize=2)
def encoding(ranks: bytes):
    import tiktoken
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("local", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def pieces(text: str, size: int = PIECE) -> Iterator[str]:
    """``text`` in parts of about ``size`` that can be encoded one by one."""
    begin = 0
    while len(text) - begin > size:
        found = _BREAK.search(text, begin + size)
        if not found:
            break
        yield text[begin:found.start()]
        begin = found.start()
    yield text[begin:]


def encode_text(bpe, text: str) -> np.ndarray:
    """Ids of a whole text, as one call on all of it would give."""
    found, begin = [np.zeros(0, dtype=np.uint32)], 0
    for run in _LONG_SPACE.finditer(text):
        # One match takes the run, but for its last character if text follows.
        end = run.end() - (run.end() < len(text))
        found += [bpe.encode_to_numpy(p, disallowed_special=()) for p in pieces(text[begin:run.start()])]
        found.append(np.array(bpe._encode_single_piece(text[run.start():end]), dtype=np.uint32))
        begin = end
    found += [bpe.encode_to_numpy(p, disallowed_special=()) for p in pieces(text[begin:])]
    return np.concatenate(found).astype("<u4")


def with_token_ids(docs: DataFrame, ranks: bytes, column: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of ``text`` as little-endian unsigned 32-bit integers.

    ``ranks`` is the content of a rank file.  A null text counts as empty.
    Rows and other columns stay as they are; one called ``column`` is replaced.
    """
    schema = docs.drop(column).schema.add(column, "binary")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = encoding(ranks)
        for batch in batches:
            yield batch.assign(**{column: [
                encode_text(bpe, t).tobytes() if isinstance(t, str) else b"" for t in batch["text"]]})

    return docs.drop(column).mapInPandas(run, schema)


def decoded(token_ids: str, ranks: bytes) -> Column:
    """The raw bytes that a column of :func:`with_token_ids` stands for."""

    @F.pandas_udf("binary")
    def decode(column: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = encoding(ranks)
        for ids in column:
            yield pd.Series([bpe.decode_bytes(np.frombuffer(i, "<u4").tolist()) for i in ids], dtype=object)

    return decode(token_ids)


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as f:
        return f.read()


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length and digests of every document's ids, and of the bytes they decode to."""
    ranks = read_ranks()
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_token_ids(docs, ranks).select(
        "doc_id", F.floor(F.length("token_ids") / 4).alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(decoded("token_ids", ranks), 256).alias("decoded_sha256"))
