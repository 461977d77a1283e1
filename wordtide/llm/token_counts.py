"""Count the tokens of texts by byte-pair merging, without producing token ids.

Every piece between the tokenizer's split points starts as a linked list of bytes. A heap yields
the adjacent pair of lowest rank, the pair becomes one symbol, and its new neighbours enter the
heap. The count is the number of first symbols minus the number of merges. The merge list and the
special tokens come from a ``tokenizers`` JSON file with byte-level BPE.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.llm.pieces import Memo, as_written, cut_at_spaces, shared_file

# The split pattern of byte-level BPE, as its published vocabularies need it.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_SYMBOL, _POSITION = (1 << 20) - 1, (1 << 40) - 1


def byte_of_letter() -> dict[str, int]:
    """Which byte each letter of a byte-level vocabulary stands for.

    Bytes that print as themselves in Latin-1 keep their character; the others take the code
    points from 256 on, in order.
    """
    printable = [b for b in range(256) if chr(b).isprintable() and b != ord(" ")]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def merged_length(symbols: list[int], merges: dict[int, int]) -> int:
    """How many symbols are left once no adjacent pair can merge; ``symbols`` is used up.

    ``merges`` maps a pair of symbols, packed as ``left << 20 | right``, to ``rank << 20 | merged``.
    """
    n = left = len(symbols)
    get = merges.get
    heap = [found << 40 | i for i, (a, b) in enumerate(zip(symbols, symbols[1:]))
            if (found := get(a << 20 | b)) is not None]
    heapify(heap)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    while heap:
        entry = heappop(heap)
        found, i = entry >> 40, entry & _POSITION
        j = after[i]
        # Out of date if either symbol has changed since. Symbols that were merged away are -1.
        if j == n or get(symbols[i] << 20 | symbols[j]) != found:
            continue
        symbols[i] = merged = found & _SYMBOL
        symbols[j] = -1
        after[i] = k = after[j]
        left -= 1
        if k < n:
            before[k] = i
            if (found := get(merged << 20 | symbols[k])) is not None:
                heappush(heap, found << 40 | i)
        if i and (found := get(symbols[before[i]] << 20 | merged)) is not None:
            heappush(heap, found << 40 | before[i])
    return left


class TokenCounter:
    """Counts a text's tokens as the ``tokenizers`` library does, special tokens in the text included."""

    def __init__(self, tokenizer_json: bytes):
        spec = json.loads(tokenizer_json)
        number = byte_of_letter()  # of each symbol; merged symbols follow the 256 bytes
        self.merges = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = merge.split(" ") if isinstance(merge, str) else merge
            merged = number.setdefault(a + b, len(number))
            self.merges[number[a] << 20 | number[b]] = rank << 20 | merged
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special)) or r"(?!)")
        self.split = regex.compile(SPLIT_PATTERN)
        self.words = Memo(self._count_word)
        self.pieces = Memo(self._count_piece)

    def _count_word(self, word: str) -> int:
        return merged_length(list(word.encode()), self.merges)

    def _count_piece(self, piece: str) -> int:
        if piece.isalpha():
            return self.words[as_written(piece)]
        total = 0
        for k, part in enumerate(self.special.split(as_written(piece))):
            total += (k > 0) + sum(map(self.words.__getitem__, self.split.findall(part)))
        return total

    def count(self, text: str) -> int:
        total = sum(map(self.pieces.__getitem__, cut_at_spaces(text)))
        self.pieces.trim()
        self.words.trim()
        return total


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", limit: int = 1024) -> DataFrame:
    """Add n_bytes, n_tokens and over_limit (more than ``limit`` tokens) to each row.

    The whole text counts, without begin or end tokens. A null text counts as empty: 0 bytes and 0
    tokens. Columns of these names that the input already has are replaced; all others stay.
    """
    vocabulary = shared_file(docs.sparkSession, tokenizer_path)

    @F.arrow_udf("long")
    def n_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = TokenCounter(vocabulary.value)
        for texts in batches:
            yield pa.array([counter.count(t.as_py()) for t in texts], pa.int64())

    whole: Column = F.coalesce(F.col(text), F.lit(""))
    return (docs.withColumns({"n_bytes": F.octet_length(whole).cast("long"), "n_tokens": n_tokens(whole)})
            .withColumn("over_limit", F.col("n_tokens") > limit))
