"""Cut a text where a byte-level tokenizer always cuts, and remember what each piece gave.

The split pattern of byte-level BPE never matches across a space that follows a non-space
character, and special tokens hold no space. So a text may be cut before each such space, the
pieces tokenized one by one, and the results joined: the same tokens as from the whole text.
Natural text repeats its words, so most pieces are answered from memory, and no piece handed to a
library is longer than the longest run without such a space.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable

# Marks a text's first piece, which has no space before it. A lone surrogate never occurs in UTF-8.
START = "\ud800"
_SPACE_AFTER_SPACE = re.compile(r"\s ")
_CUT = re.compile(r"(?<=\S) ")


def cut_at_spaces(text: str) -> list[str]:
    """The pieces of a text, each without the space before it; the first is marked by ``START``."""
    pieces = _CUT.split(text) if _SPACE_AFTER_SPACE.search(text) else text.split(" ")
    pieces[0] = START + pieces[0]
    return pieces


class Memo(dict):
    """Results by key, made on first use and forgotten once there are more than ``most``."""

    def __init__(self, make: Callable[[str], object], most: int = 400_000):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key: str):
        found = self[key] = self.make(key)
        return found

    def trim(self) -> None:
        if len(self) > self.most:
            self.clear()


def as_written(piece: str) -> str:
    """A piece as it stands in its text, with the space before it."""
    return piece[1:] if piece.startswith(START) else " " + piece


def vocabulary_path(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def shared_file(spark, path: str):
    """The bytes of a vocabulary file (a few MB, whatever the data), read once and sent to all workers."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())
