"""Pack documents into fixed-length token sequences, in order.

The token stream of a run of documents is cut into windows of at most the
sequence length.  Cuts at document ends are free, cuts at sentence ends and
elsewhere cost a penalty in tokens, and a dynamic programme picks the cuts
with the least padding plus penalties.  The best start of a window is the
minimum of a sliding range, kept in a monotone queue, so every possible cut is
handled once.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

END_ID = 2
SEQUENCE = 4096
SENTENCE_PENALTY = 16
BREAK_PENALTY = 64
BREAK_EVERY = 64
RUN_TOKENS = 1 << 20
SLICE_BYTES = 4 << 20
WORDS_KEPT = 300_000
ACCENTED = "ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
LATIN = re.compile(f"[a-z{ACCENTED}]+")
BYTE_LEVEL = ByteLevel(add_prefix_space=False, use_regex=False)
SENTENCE_ENDS = (".", "!", "?", "...", "!!", '."')
PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
PIECE_TYPES = [pa.binary() if p.endswith("binary") else pa.int64() for p in PIECES.split(", ")]


class WordTokenizer:
    """Token ids of texts under a tokenizer that never looks across white space, keeping the ids of known words.

    Words are split at ASCII white space and A-Z lower-cased first, which such
    a tokenizer does itself; texts with special tokens go to it as they are.
    """

    def __init__(self, model: bytes):
        self.tokenizer = Tokenizer.from_buffer(model)
        special = sorted(self.tokenizer.get_added_tokens_decoder().items())
        self.separator_id, self.separator = special[-1][0], special[-1][1].content
        self.marks = {token.content[:2] for _, token in special}
        self.known: dict[str, bytes] = {}
        self.byte_names = {ord(c): BYTE_LEVEL.pre_tokenize_str(c)[0][0] for c in ACCENTED}
        vocabulary = self.tokenizer.get_vocab()
        self.marks_after = {m: np.array([vocabulary[m + "</w>"]], dtype=np.uint32).tobytes() for m in ",.!?" if m + "</w>" in vocabulary}
        self.sentence_ends = np.array(sorted(vocabulary[e + "</w>"] for e in SENTENCE_ENDS if e + "</w>" in vocabulary), dtype=np.uint32)

    def encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of lower-case words.

        A word of Latin letters is one unit for the tokenizer's model, and a
        mark behind it is another.  All other words are encoded in one call,
        told apart by a special token.
        """
        pieces, others = [], []
        tokenize = self.tokenizer.model.tokenize
        for at, word in enumerate(words):
            stem, mark = (word[:-1], self.marks_after[word[-1]]) if word[-1:] in self.marks_after else (word, b"")
            if LATIN.fullmatch(stem):
                unit = stem if stem.isascii() else stem.translate(self.byte_names)
                pieces.append(array("I", [t.id for t in tokenize(unit)]).tobytes() + mark)
            else:
                pieces.append(b"")
                others.append(at)
        if others:
            joined = self.tokenizer.encode_batch_fast([self.separator.join([words[at] for at in others])], add_special_tokens=False)
            ids = np.array(joined[0].ids, dtype=np.uint32)
            cuts = np.flatnonzero(ids == self.separator_id) * ids.itemsize
            data = ids.tobytes()
            for at, start, end in zip(others, [0, *(cuts + ids.itemsize).tolist()], [*cuts.tolist(), len(data)], strict=True):
                pieces[at] = data[start:end]
        return pieces

    def encode_all(self, texts: pa.Array) -> list[np.ndarray]:
        """Ids of each text; null texts are empty."""
        texts = pc.fill_null(texts, "")
        special = np.zeros(len(texts), dtype=bool)
        for mark in self.marks:
            special |= pc.match_substring(texts, mark).to_numpy(zero_copy_only=False)
        words = pc.ascii_split_whitespace(pc.ascii_lower(pc.if_else(pa.array(special), "", texts)))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        index = coded.indices.to_numpy(zero_copy_only=False)
        pieces = list(map(self.known.get, distinct))
        if new := [at for at, piece in enumerate(pieces) if piece is None]:
            if len(self.known) > WORDS_KEPT:
                self.known = {}
            again = (np.bincount(index, minlength=len(distinct)) > 1).tolist()
            for at, piece in zip(new, self.encode_words([distinct[at] for at in new]), strict=True):
                pieces[at] = piece
                if again[at]:  # most words that occur once do not come back
                    self.known[distinct[at]] = piece
        lengths = np.array([len(p) for p in pieces], dtype=np.int32) // 4
        starts = np.cumsum(lengths, dtype=np.int32) - lengths
        sizes = lengths[index]
        ends = np.cumsum(sizes, dtype=np.int32)
        ids = np.frombuffer(b"".join(pieces), dtype=np.uint32)[np.repeat(starts[index] - (ends - sizes), sizes) + np.arange(sizes.sum(), dtype=np.int32)]
        word_ends = words.offsets.to_numpy() - words.offsets[0].as_py()
        cuts = np.concatenate([[0], ends])[word_ends]
        out = [ids[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
        for row in np.flatnonzero(special):
            out[row] = self.encode(texts[int(row)].as_py())
        return out


@lru_cache(maxsize=1)
def word_tokenizer(model: bytes) -> WordTokenizer:
    """The tokenizer of this Python worker; the words it knows serve all its tasks."""
    return WordTokenizer(model)


def best_cuts(places: np.ndarray, penalties: np.ndarray, sequence: int = SEQUENCE) -> list[int]:
    """Cuts with the least padding plus penalties, from the first to the last place.

    ``places`` are the rising positions where the stream may be cut, no two
    neighbours more than ``sequence`` apart.  With f(j) the least cost up to
    place p_j, f(j) = sequence - p_j + penalty_j + min(f(i) + p_i) over the
    places at most ``sequence`` before it.
    """
    at, cost = places.tolist(), penalties.tolist()
    previous = [0] * len(at)
    queue: deque[tuple[float, int]] = deque([(at[0], 0)])
    for j in range(1, len(at)):
        while at[queue[0][1]] < at[j] - sequence:
            queue.popleft()
        value, previous[j] = queue[0]
        value += sequence + cost[j]  # f(j) + p_j
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, j))
    cuts = [len(at) - 1]
    while cuts[-1]:
        cuts.append(previous[cuts[-1]])
    return [at[j] for j in reversed(cuts)]


def cut_places(ids: np.ndarray, ends: np.ndarray, sentence_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a stream of documents may be cut, with penalties; ``ends`` are the documents' ends in it."""
    penalties = np.full(len(ids) + 1, -1)
    penalties[::BREAK_EVERY] = BREAK_PENALTY
    penalties[np.flatnonzero(np.isin(ids, sentence_ends)) + 1] = SENTENCE_PENALTY
    penalties[ends] = 0
    penalties[0] = 0
    places = np.flatnonzero(penalties >= 0)
    return places, penalties[places]


def power_cuts(start: int, end: int, sequence: int) -> list[int]:
    """Cuts of the last stretch of a stream into lengths that are powers of two and need no padding."""
    cuts = [start]
    while cuts[-1] < end:
        cuts.append(cuts[-1] + min(sequence, 1 << (end - cuts[-1]).bit_length() - 1))
    return cuts


class Packer:
    """Packs documents one after the other; holds at most a run of tokens and one document."""

    def __init__(self, sentence_ends: np.ndarray, sequence: int, first_id: int):
        self.sentence_ends, self.sequence, self.next_id = sentence_ends, sequence, first_id
        self.waiting: list[tuple[object, np.ndarray, int]] = []  # (row, all its ids, how many are packed)
        self.tokens = 0

    def add(self, row: object, ids: np.ndarray) -> Iterator[tuple]:
        self.waiting.append((row, ids, 0))
        self.tokens += len(ids)
        if self.tokens >= RUN_TOKENS:
            yield from self.pack(last=False)

    def pack(self, last: bool) -> Iterator[tuple]:
        """Pieces of the waiting documents; all but the last window, unless ``last``."""
        if not self.waiting:
            return
        stream = np.concatenate([ids[done:] for _, ids, done in self.waiting])
        ends = np.cumsum([len(ids) - done for _, ids, done in self.waiting])
        cuts = best_cuts(*cut_places(stream, ends, self.sentence_ends), self.sequence)
        if last:
            cuts = [*cuts[:-2], *power_cuts(cuts[-2], cuts[-1], self.sequence)]
        else:
            cuts.pop()
        document, begin = 0, 0
        for start, end in zip(cuts[:-1], cuts[1:], strict=True):
            at = start
            while at < end:
                row, ids, done = self.waiting[document]
                to = min(end, int(ends[document]))
                piece = stream[at:to]
                yield row, done + at - begin, to - at, piece.astype("<u4").tobytes(), len(ids), self.next_id, at - start
                if to == ends[document]:
                    document, begin = document + 1, to
                at = to
            self.next_id += 1
        rest = self.waiting[document:]
        if rest:
            row, ids, done = rest[0]
            rest[0] = (row, ids, done + cuts[-1] - begin)
        self.waiting, self.tokens = rest, len(stream) - cuts[-1]


def pack(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", sequence: int = SEQUENCE) -> DataFrame:
    """Cut and pack the token ids of every row, in the table's order, into sequences of at most ``sequence`` ids.

    A row's ids are its text's, then an end id.  Returns one row per piece:
    (``id_col``, start, length, ids, doc_tokens, sequence_id, offset), with the
    piece's ids as little-endian 32-bit integers.
    Each partition fills sequences of its own; its last, short one is cut into
    lengths that are powers of two, so that nothing of it is padded.  Null and
    blank texts hold the end id alone, repeated rows are packed again, and an
    empty table gives no pieces.  The tokenizer file is sent to the executors.
    """
    context = docs.sparkSession.sparkContext
    with open(tokenizer_path, "rb") as file:
        model = context.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(model.value)
        packer = Packer(words.sentence_ends, sequence, TaskContext.get().partitionId() << 40)

        def frame(pieces: list[tuple]) -> pa.RecordBatch:
            columns = list(zip(*pieces, strict=True))
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [id_type, *PIECE_TYPES], strict=True)], names=names)

        end = np.array([END_ID], dtype=np.uint32)
        for batch in batches:
            id_type = batch.schema.field(0).type
            for part in slices(batch):
                pieces = [
                    p
                    for row, ids in zip(part.column(0).to_pylist(), words.encode_all(part.column(1)), strict=True)
                    for p in packer.add(row, np.concatenate([ids, end]))
                ]
                if pieces:
                    yield frame(pieces)
        if pieces := list(packer.pack(last=True)):
            yield frame(pieces)

    rows = docs.select(id_col, text_col)
    id_sql = rows.schema[0].dataType.simpleString()
    names = [id_col, *(p.split()[0] for p in PIECES.split(", "))]
    return rows.mapInArrow(run, f"`{id_col}` {id_sql}, {PIECES}")


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``SLICE_BYTES`` of text each, one row at least."""
    sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes) // SLICE_BYTES
    starts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(part)]
    for a, b in zip(starts[:-1], starts[1:], strict=True):
        if b > a:
            yield batch.slice(a, b - a)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 4,096 tokens, with a checksum of each piece's ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    pieces = pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
