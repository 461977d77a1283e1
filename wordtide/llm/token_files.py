"""Store tokenized documents as Parquet files that can be read selectively.

A row is a document: its id, the number of its tokens, where they start, and the ids as a list
column. Files follow ascending document ids, each covering a range. The ids use dictionary
encoding (a vocabulary is small), the sorted numbers delta encoding; row groups are of a set size,
and page indexes let a reader skip to the documents it wants, or read the numbers without the ids.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from wordtide.llm.bpe_codec import int_lists
from wordtide.llm.pieces import START, as_written, cut_at_spaces, shared_file
from wordtide.llm.token_counts import byte_of_letter

# Pieces of text whose ids a worker remembers, some 200 bytes each; it forgets them all beyond this number.
MEMO_PIECES = 1_000_000
# Texts cut into pieces at the same time: what bounds a task's memory.
TEXTS_AT_ONCE = 500
# Pieces handed to the library as one text: a call per piece costs more than the piece.
PIECES_PER_TEXT = 64


class PieceEncoder:
    """Encodes texts piece by piece with a ``tokenizers`` tokenizer of byte-level BPE.

    A piece with no space but the one before it has a first token that starts with a space, and no other
    such token. These pieces are encoded joined, and their ids are cut where a token starts with a space.
    A piece that ends in white space would run into the next one, and is encoded alone.
    """

    def __init__(self, tokenizer_json: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(tokenizer_json.decode())
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        space = next(letter for letter, byte in byte_of_letter().items() if byte == ord(" "))
        self.opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens[[i for token, i in vocabulary.items() if token.startswith(space)]] = True
        self.memo: dict[str, bytes] = {}

    def _ids(self, texts: list[str]) -> Iterator[array]:
        return (array("I", found.ids) for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False))

    def encode_texts(self, texts: list[str]) -> list[bytes]:
        """Every text's ids as 32-bit integers."""
        cut = [cut_at_spaces(t) for t in texts]
        self.memo.update(self.encode(list(set(chain.from_iterable(cut)).difference(self.memo))))
        found = [b"".join(map(self.memo.__getitem__, pieces)) for pieces in cut]
        if len(self.memo) > MEMO_PIECES:
            self.memo.clear()
        return found

    def encode(self, pieces: list[str]) -> Iterator[tuple[str, bytes]]:
        """Each piece with its ids as 32-bit integers; the order of the pieces may change."""
        plain, others = [], []
        for piece in pieces:
            alone = not piece or piece[0] == START or " " in piece or piece[-1].isspace()
            (others if alone else plain).append(piece)
        yield from zip(others, (ids.tobytes() for ids in self._ids(list(map(as_written, others)))), strict=True)
        groups = [plain[at:at + PIECES_PER_TEXT] for at in range(0, len(plain), PIECES_PER_TEXT)]
        for group, ids in zip(groups, self._ids(["".join(map(as_written, group)) for group in groups]), strict=True):
            cuts = (np.flatnonzero(self.opens[np.frombuffer(ids, np.uint32)]) * 4).tolist()
            whole = ids.tobytes()
            yield from zip(group, map(whole.__getitem__, map(slice, cuts, [*cuts[1:], len(whole)])), strict=True)


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str, *, key: str = "doc_id", text: str = "text",
                      end_id: int = 0, row_group_bytes: int = 32 << 20, page_bytes: int = 1 << 20) -> None:
    """Encode every whole text, append ``end_id`` and write the ids in ascending order of ``key``.

    A null text is an empty one and gives ``end_id`` alone. Rows with equal keys are all kept, in
    the order of their texts; null keys come first. Other columns of ``docs`` are not stored.
    """
    vocabulary = shared_file(docs.sparkSession, tokenizer_path)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, start = PieceEncoder(vocabulary.value), TaskContext.get().partitionId(), 0
        end = end_id.to_bytes(4, "little")
        for batch in (whole.slice(at, TEXTS_AT_ONCE) for whole in batches for at in range(0, len(whole), TEXTS_AT_ONCE)):
            rows = [ids + end for ids in encoder.encode_texts(batch.column(1).to_pylist())]
            sizes = [len(r) // 4 for r in rows]
            starts = []
            for size in sizes:
                starts.append(start)
                start += size
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([part] * len(rows), pa.int32()), pa.array(starts, pa.int64()),
                 pa.array(sizes, pa.int64()), int_lists(rows)],
                ["doc_id", "part", "part_start", "n_tokens", "tokens"])

    ordered = (docs.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
               .repartitionByRange("doc_id", F.xxhash64("text")).sortWithinPartitions("doc_id", F.xxhash64("text")))
    (ordered.mapInArrow(encoded, "doc_id long, part int, part_start long, n_tokens long, tokens array<int>")
     .write.option("compression", "zstd").option("parquet.writer.version", "PARQUET_2_0")
     .option("parquet.block.size", row_group_bytes).option("parquet.page.size", page_bytes)
     .option("parquet.enable.dictionary", "false").option("parquet.enable.dictionary#tokens.list.element", "true")
     .parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: doc_id, start (ids of all documents before it), n_tokens, tokens.

    Starts are kept per file and shifted by the files before; that needs one number per file.
    """
    stored = spark.read.parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))
              .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shift")))
    # One row per file, a few bytes each: always small enough to send to every task.
    return (stored.join(F.broadcast(shifts), "part")
            .select("doc_id", (F.col("part_start") + F.col("shift")).alias("start"), "n_tokens", "tokens"))


@F.arrow_udf(T.LongType())
def ids_crc32(lists: pa.Array) -> pa.Array:
    """The unsigned CRC-32 of each list's ids as little-endian 32-bit integers."""
    offsets, values = lists.offsets.to_pylist(), lists.values.to_numpy().astype("<u4")
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(offsets, offsets[1:])], pa.int64())
