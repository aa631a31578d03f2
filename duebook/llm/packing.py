"""Pack tokenised documents into training sequences of several context sizes.

Documents are cut into whole longest windows, and what is left of each is routed to the tier
of the smallest context size that holds it. Each tier is packed by itself; the gap behind a
document is filled from shorter tiers, largest fitting piece first, and the last bit by
cutting one. Only the end of a task's input can leave a sequence that nothing fills; it is cut
into ever smaller powers of two, so that no sequence needs padding. Finished sequences are dealt to step groups of equal token counts.

All of it happens while a partition streams by, in pools of bounded size, without a shuffle.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from bisect import bisect_left, insort
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duebook.llm.words import return_memory
from duebook.session import ship_package

TIERS = (2048, 1024, 512, 256)
# Tokens and documents that are packed together, and tokens of one step group.
POOL_TOKENS = 1 << 22
POOL_DOCUMENTS = 20_000
GROUP_TOKENS = 1 << 17
# Words whose ids a task remembers.
REMEMBERED_WORDS = 400_000

# The vocabulary's way to cut a text into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ADJACENT = re.compile(r"\s\s")
BLANK = re.compile(r"(?<=\S) (?=\S)")


class WordTokenizer(dict):
    """Token ids of a text as little-endian 32-bit integers, remembering those of frequent words.

    A byte-level vocabulary never joins a word to the blank before the next one, so a text can be
    cut there and its words looked up. Special tokens in a text are ordinary text.
    """

    def __init__(self, ranks_file: str):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines)}
        self._encode = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def _ids(self, text: str) -> bytes:
        return np.array(self._encode(text), dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self._ids(" " + word)
        if len(word) <= 64:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        words = BLANK.split(text) if ADJACENT.search(text) else text.split(" ")
        return self._ids(words[0]) + b"".join(map(self.__getitem__, words[1:]))


Piece = tuple[int, int, int]  # length, document, start


class Packer:
    """Packs pieces of documents into full sequences of the tiers' sizes."""

    def __init__(self, tiers: tuple[int, ...] = TIERS):
        self.tiers = sorted(tiers)
        self.held: list[Piece] = []

    def tier_of(self, length: int) -> int:
        """The smallest context size that holds so many tokens."""
        return self.tiers[bisect_left(self.tiers, length)]

    def pack(self) -> list[list[Piece]]:
        """Full sequences from the held pieces; what nothing could fill stays held."""
        pieces, out = sorted(self.held), []
        while pieces:
            sequence = [pieces.pop()]
            gap = self.tier_of(sequence[0][0]) - sequence[0][0]
            while gap and pieces:
                fitting = bisect_left(pieces, (gap + 1,))
                length, document, start = pieces.pop(max(0, fitting - 1))
                if length > gap:
                    insort(pieces, (length - gap, document, start + gap))
                    length = gap
                sequence.append((length, document, start))
                gap -= length
            if gap:
                self.held = sequence
                return out
            out.append(sequence)
        self.held = []
        return out

    def finish(self) -> list[list[Piece]]:
        """All sequences; the last pieces are cut to ever smaller powers of two."""
        out = self.pack()
        left = sum(length for length, _, _ in self.held)
        while left:
            sequence, gap = [], 1 << (left.bit_length() - 1)
            left -= gap
            while gap:
                length, document, start = self.held.pop()
                if length > gap:
                    self.held.append((length - gap, document, start + gap))
                    length = gap
                sequence.append((length, document, start))
                gap -= length
            out.append(sequence)
        return out


class StepGroups:
    """Deals sequences to groups of equal token counts, so that tiers are spread evenly.

    Several groups are open at a time and each sequence goes to the emptiest one.
    """

    def __init__(self, tokens: int = GROUP_TOKENS, open_groups: int = 4):
        self.tokens, self.next = tokens, open_groups
        self.open = [(0, g) for g in range(open_groups)]

    def place(self, length: int) -> int:
        used, group = heapq.heappop(self.open)
        if used + length >= self.tokens:
            heapq.heappush(self.open, (0, self.next))
            self.next += 1
        else:
            heapq.heappush(self.open, (used + length, group))
        return group


def pack_documents(docs: DataFrame, ranks_file: str | None = None, end_id: int = 1, tiers: tuple[int, ...] = TIERS,
                   id_col: str = "doc_id", text_col: str = "text", pool_tokens: int = POOL_TOKENS, group_tokens: int = GROUP_TOKENS) -> DataFrame:
    """Tokenise documents, end each with ``end_id``, and pack them into sequences.

    ``ranks_file`` is a byte-level vocabulary as a list of tokens and ranks; by default
    ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names. It must be readable at
    that path on every executor. Returns one row per piece of a document: the id, ``start`` (ids
    of the document before the piece), ``length``, ``ids`` (little-endian 32-bit integers), ``doc_tokens``, ``sequence_id``, ``offset`` (within
    the sequence), ``tier`` (the sequence's context size) and ``step_group``. Every id lies in
    exactly one piece. A null or empty text is its end id alone; repeated rows are packed each
    for itself; rows without an id are packed too. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    path = ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    end = np.array([end_id], dtype="<u4").tobytes()
    id_type = docs.schema[id_col].dataType

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, packer, groups = WordTokenizer(path), Packer(tiers), StepGroups(group_tokens)
        window = packer.tiers[-1]
        base, sequence_id, id_type = TaskContext.get().partitionId() << 40, 0, None
        rests: dict[int, tuple[object, int, bytes]] = {}  # by document: its id, its tokens, the ids of its last ones

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 3, pa.int32(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

        def rows_of(sequences: list[list[Piece]]) -> Iterator[tuple]:
            nonlocal sequence_id
            for sequence in sequences:
                total, offset = sum(length for length, _, _ in sequence), 0
                group = base + groups.place(total)
                for length, document, start in sequence:
                    doc_id, tokens, ids = rests[document]
                    at = 4 * (start - tokens) + len(ids)
                    yield doc_id, start, length, ids[at : at + 4 * length], tokens, base + sequence_id, offset, packer.tier_of(total), group
                    offset += length
                sequence_id += 1

        def batches_of(sequences: list[list[Piece]]) -> Iterator[pa.RecordBatch]:
            rows = rows_of(sequences)
            while part := list(islice(rows, 2000)):
                yield batch_of(part)

        n = held = 0
        for batch in batches:
            id_type = batch.schema.field(0).type
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokenizer.encode(text.as_py() or "") + end
                tokens = len(ids) // 4
                rest = tokens % window
                rests[n] = doc_id, tokens, ids
                if tokens >= window:
                    yield from batches_of([[(window, n, at)] for at in range(0, tokens - rest, window)])
                if rest:
                    rests[n] = doc_id, tokens, ids[-4 * rest :]
                    packer.held.append((rest, n, tokens - rest))
                    held += rest
                else:
                    del rests[n]
                if held >= pool_tokens or len(packer.held) >= POOL_DOCUMENTS:
                    yield from batches_of(packer.pack())
                    rests = {d: rests[d] for _, d, _ in packer.held}
                    held = sum(length for length, _, _ in packer.held)
                n += 1
        yield from batches_of(packer.finish())
        rests.clear()
        tokenizer.clear()
        return_memory()

    names = [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "tier", "step_group"]
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(pack, f"`{id_col}` {id_type.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, tier int, step_group long")
