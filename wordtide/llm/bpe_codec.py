"""Encode texts to byte-level BPE ids and decode ids to bytes, with tiktoken and a local rank file.

Long texts are never handed to the library whole: they are cut before spaces, where the split
pattern always cuts (see ``pieces``), so each match of the pattern is still encoded separately.
Ids decode to raw bytes, since one token may end inside a character.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordtide.llm.pieces import Memo, as_written, cut_at_spaces, shared_file
from wordtide.llm.token_counts import SPLIT_PATTERN


def load_encoding(rank_file: bytes) -> tiktoken.Encoding:
    """A tiktoken encoding from a rank file's lines of a token in base64 and its rank."""
    lines = (line.split() for line in rank_file.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode_texts(docs: DataFrame, rank_path: str, text: str = "text", into: str = "ids") -> DataFrame:
    """Add the ids of each whole text as an integer array; special tokens' strings are ordinary text.

    A null or empty text gives an empty array. An existing column named ``into`` is replaced.
    """
    ranks = shared_file(docs.sparkSession, rank_path)

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = load_encoding(ranks.value)
        memo = Memo(lambda piece: array("i", encoding.encode_ordinary(as_written(piece))).tobytes())
        for texts in batches:
            encoded = []
            for t in texts:
                encoded.append(b"".join(map(memo.__getitem__, cut_at_spaces(t.as_py()))))
                memo.trim()
            yield int_lists(encoded)

    return docs.withColumn(into, ids_of(F.coalesce(F.col(text), F.lit(""))))


def decode_ids(docs: DataFrame, rank_path: str, ids: str = "ids", into: str = "decoded") -> DataFrame:
    """Add the bytes that each array of ids stands for; a null array gives no bytes.

    An id outside the vocabulary fails the job, as it would in the library.
    """
    ranks = shared_file(docs.sparkSession, rank_path)

    @F.arrow_udf("binary")
    def bytes_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoding = load_encoding(ranks.value)
        for lists in batches:
            offsets, values = lists.offsets.to_pylist(), lists.values.to_numpy()
            yield pa.array([encoding.decode_bytes(values[a:b].tolist()) for a, b in zip(offsets, offsets[1:])],
                           pa.binary())

    return docs.withColumn(into, bytes_of(F.coalesce(F.col(ids), F.array().cast("array<int>"))))


def int_lists(rows: list[bytes]) -> pa.ListArray:
    """An Arrow list column from each row's 32-bit integers as bytes."""
    ends = [0]
    for row in rows:
        ends.append(ends[-1] + len(row) // 4)
    values = pa.Array.from_buffers(pa.int32(), ends[-1], [None, pa.py_buffer(b"".join(rows))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)
