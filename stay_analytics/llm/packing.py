"""Pack token ids into training sequences by the sum-of-squares rule.

Documents arrive one by one. A level array counts the open sequences by how
full they are. Each document goes where the sum of squared counts grows
least, which keeps many fill levels available, so that later documents find a
sequence they complete. What is still open at the end of a task is joined by
cutting documents.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from stay_analytics.llm.words import blocks, text_frame

RANKS_FILE = "byte_bpe_50k.tiktoken"
SEQUENCE_TOKENS = 1024
END_ID = 0
# Open sequences kept in a task; beyond it the fullest are joined and written.
OPEN_SEQUENCES = 4096

# The published split pattern of the byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def added_tokens(path: str) -> dict[str, int]:
    """The vocabulary's added tokens, from the .json file beside the file of ranks."""
    with open(f"{os.path.splitext(path)[0]}.json", encoding="utf-8") as vocabulary:
        return {token["content"]: token["id"] for token in json.load(vocabulary)["added_tokens"]}


def load_encoder(path: str, added: dict[str, int] | None = None):
    """Byte-level BPE from a file of ranks, with added tokens if given."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added or {})


class Packer:
    """Online packing of pieces into sequences of ``size`` tokens.

    A piece is (doc_id, start, ids, doc_tokens). Methods return finished
    sequences as lists of pieces.
    """

    def __init__(self, size: int) -> None:
        self.size = size
        self.count = np.zeros(size + 1, np.int64)
        self.open: list[list[list[tuple]]] = [[] for _ in range(size + 1)]

    def _level(self, length: int) -> int:
        """The fill level to add to; 0 opens a sequence.

        Going from level h to h + length changes the sum of squared counts by
        2 count[h + length] + 1 at one end and 1 - 2 count[h] at the other.
        New and full sequences aren't counted.
        """
        levels = self.count[: self.size - length + 1]
        change = 2 * self.count[length:] + 1
        change[-1] = 0
        change[1:] += 1 - 2 * levels[1:]
        change[1:][levels[1:] == 0] = np.iinfo(np.int64).max
        return int(change.argmin())

    def add(self, piece: tuple) -> list[list[tuple]]:
        length = len(piece[2])
        if length == self.size:
            return [[piece]]
        level = self._level(length)
        pieces = []
        if level:
            pieces = self.open[level].pop()
            self.count[level] -= 1
        pieces.append(piece)
        if level + length == self.size:
            return [pieces]
        self.open[level + length].append(pieces)
        self.count[level + length] += 1
        return []

    def drain(self) -> Iterator[list[tuple]]:
        """Join all open sequences by cutting pieces.

        The rest that fills no sequence is cut to powers of two, which need no
        padding.
        """
        left = [piece for level in reversed(self.open) for pieces in level for piece in pieces]
        self.count[:] = 0
        self.open = [[] for _ in range(self.size + 1)]
        total = sum(len(piece[2]) for piece in left)
        sizes = [self.size] * (total // self.size) + [1 << b for b in reversed(range(self.size.bit_length())) if (total % self.size) >> b & 1]
        left.reverse()
        for size in sizes:
            pieces, room = [], size
            while room:
                doc_id, start, ids, doc_tokens = left.pop()
                pieces.append((doc_id, start, ids[:room], doc_tokens))
                if len(ids) > room:
                    left.append((doc_id, start + room, ids[room:], doc_tokens))
                room -= min(room, len(ids))
            yield pieces


def _rows(sequences: list[list[tuple]], first_id: int) -> pa.RecordBatch:
    rows = []
    for sequence_id, pieces in enumerate(sequences, first_id):
        offset = 0
        for doc_id, start, ids, doc_tokens in pieces:
            rows.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes()), doc_tokens, sequence_id, offset))
            offset += len(ids)
    names = [column.split()[0] for column in PIECE.split(", ")]
    return pa.record_batch([pa.array(column, pa.int64()) for column in zip(*rows)], names)


def _pack_task(ranks_path: str, size: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = load_encoder(ranks_path, added_tokens(ranks_path)), Packer(size)
        # Sequences are numbered within their task, which comes first in the id.
        next_id = TaskContext.get().partitionId() << 33
        for batch in blocks(batches):
            done = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.append(encoder.encode_to_numpy(text, allowed_special="all").astype("<u4"), np.uint32(END_ID))
                for start in range(0, len(ids), size):
                    done += packer.add((doc_id, start, ids[start : start + size], len(ids)))
            if sum(packer.count) > OPEN_SEQUENCES:
                done += packer.drain()
            if done:
                yield _rows(done, next_id)
                next_id += len(done)
        if done := list(packer.drain()):
            yield _rows(done, next_id)

    return pack


def pack_documents(docs: DataFrame, ranks_path: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut and pack all documents into sequences of ``size`` tokens, a power of two.

    A document is its token ids and one end id; null text is only the end id.
    One row per piece: its place in the document (``start``, ``length``) and in
    the sequence (``sequence_id``, ``offset``), and a checksum of its ids as
    little-endian 32-bit integers. Each task fills its sequences completely,
    but for at most a few short ones whose lengths are powers of two.

    Repeated rows are packed as often as they occur; an empty table gives no
    rows. The vocabulary's added tokens, such as <|endoftext|>, are
    found in the text and have one id each.
    """
    return text_frame(docs).mapInArrow(_pack_task(ranks_path, size), PIECE)


def pack_documents_job(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack every document in a folder of tables."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), os.path.join(folder, RANKS_FILE))
