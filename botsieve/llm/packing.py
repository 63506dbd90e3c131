"""Packs tokenised examples into training sequences under several limits at once.

Each task packs the examples it reads: no shuffle, and nothing outside the task's own
pool of open pieces is kept. A sequence has limits on its tokens, its segments and its
loss-bearing tokens. The piece put in next is the one whose demand on the three limits
has the largest dot product with what the sequence has left; when none fits whole, a
piece is cut to fill the gap.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from botsieve.sources.tables import read_table

POOL_PIECES = 1024      # open pieces a task holds before it packs them
CACHED_WORDS = 400_000  # words whose ids a worker keeps
LINE_WORDS = 64         # new words that are encoded as one line
TEXT_CHARS = 500_000    # texts are split into words until they hold this much together

_WORD_AND_MARKS = re.compile(r"([^\W\d_]+)([!-/:-@\[-`{-~]+)")


class WordTokenizer:
    """Token ids as little-endian 32-bit bytes, each distinct word encoded once per worker.

    For tokenizers that always split at blanks and line ends, as those with word ends do;
    this is checked on a sample when the tokenizer is loaded.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        parts = self._encode(["Ab", "cd.,", "Ab cd.,\nAb", "cd", ".,", "ab"])
        if parts[2] != parts[0] + parts[1] + parts[0]:
            raise ValueError("the tokenizer joins words across white space")
        self.marks_apart = parts[1] == parts[3] + parts[4]
        self.one_case = parts[0] == parts[5]
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.ids: dict[str, bytes] = {"": b""}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> Iterator[tuple[str, bytes]]:
        """Encode words of letters as lines of many words, cut where a token ends a word.

        A line with another number of word ends than words is encoded word by word.
        """
        lines = [words[at:at + LINE_WORDS] for at in range(0, len(words), LINE_WORDS)]
        for line, ids in zip(lines, self._encode([" ".join(line) for line in lines])):
            ends = (4 * (np.flatnonzero(self.ends_word[np.frombuffer(ids, "<u4")]) + 1)).tolist()
            if len(ends) == len(line) and ends[-1] == len(ids):
                yield from zip(line, [ids[a:b] for a, b in zip([0, *ends], ends)])
            else:
                yield from zip(line, self._encode(line))

    def _learn(self, words: set[str]) -> None:
        """Encode new words; a plain word with marks behind it shares the ids of the bare word."""
        parts = {}
        for w in words:
            split = _WORD_AND_MARKS.fullmatch(w) if self.marks_apart else None
            base, marks = split.groups() if split else (w, "")
            parts[w] = (base.lower() if self.one_case and base.isascii() else base, marks)
        new = {p for pair in parts.values() for p in pair}.difference(self.ids)
        letters = [w for w in new if w.isalpha()]
        others = [w for w in new if not w.isalpha()]
        self.ids.update(self._encode_words(letters))
        self.ids.update(zip(others, self._encode(others)))
        for w, (base, marks) in parts.items():
            self.ids[w] = self.ids[base] + self.ids[marks]

    def _encode_some(self, texts: list[str]) -> Iterator[bytes]:
        split = [text.replace("\n", " ").split(" ") for text in texts]
        new = set().union(*split).difference(self.ids)
        if new and len(self.ids) > CACHED_WORDS:
            self.ids = {"": b""}
            new = set().union(*split)
        self._learn(new)
        for words in split:
            yield b"".join(map(self.ids.__getitem__, words))

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        some, chars = [], 0
        for text in texts:
            some.append(text)
            chars += len(text)
            if chars >= TEXT_CHARS:
                yield from self._encode_some(some)
                some, chars = [], 0
        yield from self._encode_some(some)


_loaded: dict[int, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    key = hash(definition)
    if key not in _loaded:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _loaded.clear()
        _loaded[key] = WordTokenizer(definition)
    return _loaded[key]


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""
    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


@dataclass
class Piece:
    """Tokens [start, end) of one example; those from ``loss_from`` on bear loss."""
    row: object
    tokens: bytes
    start: int
    end: int
    loss_from: int

    def loss(self) -> int:
        return max(0, self.end - max(self.start, self.loss_from))

    def cut(self, tokens: int, loss_tokens: int) -> int:
        """The end of the longest beginning that fits."""
        return min(self.end, self.start + tokens, max(self.start, self.loss_from) + loss_tokens)


class Packer:
    """Fills sequences from a pool of pieces; ``packed`` lists (piece, start, end, sequence, offset)."""

    def __init__(self, limits: Limits, first_sequence: int):
        self.limits, self.next = limits, first_sequence
        self.pool: list[Piece] = []
        self.packed: list[tuple[Piece, int, int, int, int]] = []

    def add(self, piece: Piece) -> None:
        self.pool.append(piece)

    def _take(self, piece: Piece, end: int, offset: int) -> int:
        self.packed.append((piece, piece.start, end, self.next, offset))
        offset += end - piece.start
        piece.start = end
        return offset

    def pack(self, last: bool) -> None:
        """Fill sequences until the pool can't fill another one, or to the end if ``last``."""
        pool, room = self.pool, np.array([self.limits.tokens, self.limits.segments, self.limits.loss_tokens])
        need = np.array([[p.end - p.start, 1, p.loss()] for p in pool], np.int64).reshape(-1, 3)
        open_ = np.ones(len(pool), bool)
        tokens = int(need[:, 0].sum())
        while tokens and (last or tokens >= 8 * self.limits.tokens):
            left, offset = room.copy(), 0
            while left[0] > 0 and left[1] > 0:
                fits = open_ & (need <= left).all(1)
                if fits.any():
                    score = np.where(fits, (need / room) @ (left / room), -1.0)
                    k = int(score.argmax())
                else:
                    parts = open_ & (need[:, 0] > 0)
                    if not parts.any():
                        break
                    k = int(np.where(parts, need[:, 0], -1).argmax())
                piece = pool[k]
                end = piece.cut(int(left[0]), int(left[2]))
                if end == piece.start:
                    break
                before = np.array([end - piece.start, 1, need[k, 2]])
                offset = self._take(piece, end, offset)
                before[2] -= piece.loss()
                need[k] = [piece.end - piece.start, 1, piece.loss()]
                open_[k] = need[k, 0] > 0
                left -= before
            tokens -= offset
            self.next += 1
        self.pool = [p for p in pool if p.end > p.start]
        self.split_short()

    def split_short(self) -> None:
        """Turn sequences of odd length into sequences whose lengths are powers of two."""
        left: dict[int, int] = {}
        for _, a, b, sequence, _ in self.packed:
            left[sequence] = left.get(sequence, 0) + b - a
        odd = {s for s, n in left.items() if n < self.limits.tokens and n & (n - 1)}
        done = []
        part: dict[int, tuple[int, int, int]] = {}      # by sequence: its open part's number, length and fill
        for piece, a, b, sequence, offset in self.packed:
            if sequence not in odd:
                done.append((piece, a, b, sequence, offset))
                continue
            while a < b:
                number, size, filled = part.get(sequence) or (self._new(), 1 << (left[sequence].bit_length() - 1), 0)
                end = min(b, a + size - filled)
                done.append((piece, a, end, number, filled))
                filled, left[sequence], a = filled + end - a, left[sequence] - (end - a), end
                part[sequence] = (number, size, filled)
                if filled == size:
                    del part[sequence]
        self.packed = done

    def _new(self) -> int:
        self.next += 1
        return self.next - 1


def pack_examples(examples: DataFrame, tokenizer_path: str, limits: Limits = Limits(), end_id: int = 2,
                  id_col: str = "doc_id", text_col: str = "text", prompt_col: str | None = None) -> DataFrame:
    """Tokenise texts and pack them into sequences; one row per piece of a text.

    Columns: the id, start (the example's tokens before the piece), length, token_ids
    (little-endian 32-bit ids), doc_tokens, sequence_id and offset in the sequence.
    ``end_id`` closes every example. With ``prompt_col``, the prompt's tokens come first
    and bear no loss. Every token lies in exactly one piece. A task's last sequences may
    be short; their lengths are powers of two.

    A null text or prompt is empty, so such an example is its end token alone. Repeated
    rows are packed as often as they occur. An empty table gives an empty table.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = examples.sparkSession.sparkContext.broadcast(file.read())   # the size of one vocabulary
    columns = [F.col(id_col).alias("id"), F.col(text_col).alias("body")]
    columns += [F.col(prompt_col).alias("prompt")] if prompt_col else []
    rows = examples.select(*columns)
    kind = rows.schema["id"].dataType.simpleString()
    end = np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        packer = Packer(limits, TaskContext.get().partitionId() << 33)
        id_type = None

        def out() -> pa.RecordBatch:
            packed, packer.packed = packer.packed, []
            return pa.RecordBatch.from_arrays([
                pa.array([p.row for p, *_ in packed], id_type), pa.array([a for _, a, *_ in packed], pa.int64()),
                pa.array([b - a for _, a, b, *_ in packed], pa.int64()),
                pa.array([p.tokens[4 * a:4 * b] for p, a, b, *_ in packed], pa.binary()),
                pa.array([len(p.tokens) // 4 for p, *_ in packed], pa.int64()),
                pa.array([s for *_, s, _ in packed], pa.int64()), pa.array([o for *_, o in packed], pa.int64())],
                ["id", "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            id_type = batch.schema.field("id").type
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                texts = [x or "" for x in part["body"].to_pylist()]
                prompts = [x or "" for x in part["prompt"].to_pylist()] if prompt_col else [""] * len(texts)
                for row, prompt, ids in zip(part["id"].to_pylist(), tokenizer.encode(prompts), tokenizer.encode(texts)):
                    tokens = prompt + ids + end
                    packer.add(Piece(row, tokens, 0, len(tokens) // 4, len(prompt) // 4))
                if len(packer.pool) >= POOL_PIECES:
                    packer.pack(last=False)
                if packer.packed:
                    yield out()
        if id_type is not None:
            packer.pack(last=True)
            yield out()

    return rows.mapInArrow(pieces, f"id {kind}, start long, length long, token_ids binary, doc_tokens long, "
                                   "sequence_id long, offset long").withColumnRenamed("id", id_col)


def packed_documents(spark: SparkSession, folder: str, tokenizer_folder: str | None = None) -> DataFrame:
    """All documents as training sequences of up to 4096 tokens: where each piece of a document lies."""
    path = os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_examples(read_table(spark, folder, "documents").select("doc_id", "text"), path)
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
