"""Token ids packed into fixed-length sequences for training.

Every document becomes token ids and one end token.  Documents longer than a
sequence are split without loss; the pieces are packed by best-fit decreasing:
longest first, each into the sequence with the least room that still holds it,
found by a segment tree over the rooms of the open sequences.  Each task packs
its own documents in bounded batches, so nothing is shuffled and a lost task is
simply repeated.

Defined results: a null or empty text is its end token alone; null ids stay
null; repeated rows are packed each time; an empty table gives an empty
result.  Columns other than id and text are not read.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.llm.common import text_or_empty

#: How the byte-pair ranks expect a text to be split, but for runs of white
#: space before a word: their last character goes with the word.  ``RUN`` cuts
#: them off first, because a look-ahead in this pattern would double the time.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+"""
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
RUN = re.compile(f"(?<![{SPACE}])([{SPACE}]+)(?=[{SPACE}][^{SPACE}])")
RANKS = "byte_bpe_50k.tiktoken"

SCHEMA = (
    "ids binary, n_tokens int, cu_seqlens array<int>, resets array<int>,"
    " doc_ids array<long>, doc_offsets array<long>"
)


class RoomTree:
    """Open sequences by the room they have left; finds the tightest fit in O(log length)."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.open = [0] * (2 * self.leaves)
        self.bins: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, room: int, which: int, step: int = 1) -> None:
        if step > 0:
            self.bins[room].append(which)
        node = room + self.leaves
        while node:
            self.open[node] += step
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, sequence) with the least room of at least ``size``."""
        node = size + self.leaves
        while not self.open[node]:
            while node & 1:  # a right child: everything to its right lies above
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        room = node - self.leaves
        self.add(room, 0, -1)
        return room, self.bins[room].pop()


def best_fit_decreasing(sizes: list[int], length: int) -> list[list[int]]:
    """Pack pieces of ``sizes`` (1 to ``length``) into sequences; returns the pieces of each."""
    packed: list[list[int]] = []
    tree = RoomTree(length)
    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fit = tree.take(sizes[piece])
        if fit is None:
            fit = (length, len(packed))
            packed.append([])
        room, which = fit
        packed[which].append(piece)
        if room > sizes[piece]:
            tree.add(room - sizes[piece], which)
    return packed


@lru_cache(maxsize=2)
def encoding(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file's content; built once per worker."""
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})


def token_ids(words: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a whole text."""
    return [i for part in RUN.split(text) for i in words.encode_ordinary(part)]


def _batch(pieces: list[tuple[int | None, int, np.ndarray]], length: int, end: int) -> pa.RecordBatch:
    columns: list[list] = [[] for _ in range(6)]
    for chosen in best_fit_decreasing([len(p[2]) for p in pieces], length):
        bounds = np.cumsum([0, *(len(pieces[i][2]) for i in chosen)])
        ids = np.full(length, end, dtype=pieces[0][2].dtype)
        ids[: bounds[-1]] = np.concatenate([pieces[i][2] for i in chosen])
        row = (
            ids.tobytes(), int(bounds[-1]), bounds.tolist(), bounds[:-1].tolist(),
            [pieces[i][0] for i in chosen], [pieces[i][1] for i in chosen],
        )
        for column, value in zip(columns, row):
            column.append(value)
    ints, longs = pa.list_(pa.int32()), pa.list_(pa.int64())
    types = (pa.binary(), pa.int32(), ints, ints, longs, longs)
    names = ["ids", "n_tokens", "cu_seqlens", "resets", "doc_ids", "doc_offsets"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def pack_tokens(
    docs: DataFrame, ranks_file: str | None = None, length: int = 2048, batch_tokens: int = 4_000_000,
    doc_id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Packed sequences of ``length`` token ids, one per row.

    ``ids`` holds the ids in little-endian bytes, two each if the vocabulary
    allows and else four, filled up with the end token after ``n_tokens``.
    ``cu_seqlens`` are the cumulative lengths of the segments, ``resets`` the
    places where position ids start again at 0.  ``doc_ids`` and
    ``doc_offsets`` say which document, and from which of its tokens on, each
    segment holds.  ``ranks_file`` is a byte-pair rank file, by default the one
    in the folder that TOKENIZER_DIR names; its free next id is the end token.
    """
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoding(ranks.value)
        end = words.max_token_value + 1
        kind = np.dtype("<u2" if end < 2**16 else "<u4")
        pieces, waiting = [], 0
        for batch in batches:
            for key, body in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*token_ids(words, body.as_py()), end], dtype=kind)
                for start in range(0, len(ids), length):
                    pieces.append((key, start, ids[start : start + length]))
                waiting += len(ids)
                if waiting >= batch_tokens:
                    yield _batch(pieces, length, end)
                    pieces, waiting = [], 0
        if pieces:
            yield _batch(pieces, length, end)

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), text_or_empty(text).alias("text")).mapInArrow(pack, SCHEMA)
