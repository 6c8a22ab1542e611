"""Subword encoding and decoding with a SentencePiece BPE model.

The model's file gives the pieces and their scores. Encoding works on many
words at a time: their characters lie in one flat array, and each round
merges, in every word at once, the best-scored pair of neighbours, until no
pair in any word makes a piece. Words are encoded once per task and looked up
from then on.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
#: A word: the spaces before it and all up to the next space. Pieces never
#: span two words, as none has a space after another character. Endless runs
#: of spaces, which merge from the left in pieces of 16, are cut in blocks.
WORD = re.compile(f"{SPACE}{{4096}}(?={SPACE}{{4096}})|{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Characters encoded at a time, and words remembered by a task.
BLOCK, REMEMBERED = 1 << 20, 1 << 19


def _one_byte_later(error: UnicodeError) -> tuple[str, int]:
    """Each byte that is no UTF-8 becomes one replacement character."""
    return "\N{REPLACEMENT CHARACTER}", error.start + 1


codecs.register_error("each-byte", _one_byte_later)


class PairTable:
    """Pairs of symbols and the piece that each makes, for arrays of pairs."""

    def __init__(self, pairs: np.ndarray, pieces: np.ndarray) -> None:
        # Hashed without chains: pairs that find their place taken go to the
        # next, smaller table, until all have one.
        self.tables, bits, factor = [], 20, 0x9E3779B97F4A7C15
        while len(pairs):
            shift = np.uint64(64 - bits)
            slot, first = np.unique((pairs * np.uint64(factor)) >> shift, return_index=True)
            keys, values = np.zeros(1 << bits, np.uint64), np.zeros(1 << bits, np.int32)
            keys[slot], values[slot] = pairs[first], pieces[first]
            self.tables.append((np.uint64(factor), shift, keys, values))
            pairs, pieces = np.delete(pairs, first), np.delete(pieces, first)
            bits, factor = 16, factor * 5 % 2**64

    @staticmethod
    def key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.uint64) << np.uint64(21)) | right.astype(np.uint64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece of each pair, -1 where it makes none."""
        key = self.key(left, right)
        found = np.full(len(key), -1, np.int32)
        for factor, shift, keys, values in self.tables:
            slot = (key * factor) >> shift
            hit = keys[slot] == key
            found[hit] = values[slot[hit]]
        return found


class PieceModel:
    """The vocabulary of a model file. Symbols are the ids of pieces, and
    for characters that are no piece, their code points after the last id."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.size = len(model)
        names = [model.id_to_piece(i) for i in range(self.size)]
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.bytes = [self._spoken(name, model, i) for i, name in enumerate(names)]
        symbols = {name: i for i, name in enumerate(names)
                   if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        self.char = np.arange(0x110000, dtype=np.int32) + self.size
        for name, piece in symbols.items():
            if len(name) == 1:
                self.char[ord(name)] = piece
        symbol = lambda part: symbols.get(part, self.char[ord(part)] if len(part) == 1 else None)
        made = [(left, right, piece) for name, piece in symbols.items() for cut in range(1, len(name))
                if (left := symbol(name[:cut])) is not None
                and (right := symbol(name[cut:])) is not None]
        left, right, piece = np.array(made, np.int64).T
        self.pairs = PairTable(PairTable.key(left, right), piece)
        # 0 for the best score; equal scores share a rank; the last is no piece's.
        scores = np.array([model.get_score(i) for i in range(self.size)])
        rank = np.unique(-scores, return_inverse=True)[1]
        self.worst = self.size
        self.rank = np.append(rank, self.worst).astype(np.int32)

    @staticmethod
    def _spoken(name: str, model, i: int) -> bytes:
        if model.is_control(i):
            return b""
        if model.is_unknown(i):
            return " \N{DOUBLE QUESTION MARK} ".encode()
        return bytes([int(name[3:5], 16)]) if model.is_byte(i) else name.replace(SPACE, " ").encode()

    def _made(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """What the symbols at ``at`` make with their next ones in the word."""
        after = np.minimum(at + 1, len(symbols) - 1)
        made = self.pairs.find(symbols[at], symbols[after])
        made[(word[at] != word[after]) | (after == at)] = -1
        return made

    def merge(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of words (numbered, ascending) as far as they go.

        Every round takes the best pair of each word, wherever it occurs in
        it: from the left, up to where the new piece would merge again before
        its turn had come to the next one.
        """
        done = [(symbols[:0], word[:0])]
        made = self._made(symbols, word, np.arange(len(symbols)))
        while len(symbols):
            rank = self.rank[made]
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(word)))
            merging = best < self.worst
            if not merging.all():
                done.append((symbols[~merging], word[~merging]))
                symbols, word, made, rank, best = (
                    x[merging] for x in (symbols, word, made, rank, best))
            pick = np.flatnonzero(rank == best)
            # Of pairs that overlap, every other one from the left.
            place = np.arange(len(pick))
            run = np.where(np.diff(pick, prepend=-2) != 1, place, 0)
            pick = pick[(place - np.maximum.accumulate(run)) % 2 == 0]
            pick = pick[self._in_turn(symbols, word, pick, made[pick])]
            symbols[pick] = made[pick]
            keep = np.ones(len(symbols), bool)
            keep[pick + 1] = False
            symbols, word, made = symbols[keep], word[keep], made[keep]
            at = pick - np.arange(len(pick))  # where the new pieces are now
            made[at] = self._made(symbols, word, at)
            at = at[at > 0] - 1
            made[at] = self._made(symbols, word, at)
        symbols, word = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        return symbols[order], word[order]

    def _in_turn(self, symbols: np.ndarray, word: np.ndarray, pick: np.ndarray,
                 made: np.ndarray) -> np.ndarray:
        """Which merges come before any that they bring about."""
        first = np.diff(word[pick], prepend=-1) != 0
        if first.all():
            return first
        before = np.where(np.diff(pick, prepend=-3) == 2, np.roll(made, 1), symbols[pick - 1])
        after = np.minimum(pick + 2, len(symbols) - 1)
        left, right = self.pairs.find(before, made), self.pairs.find(made, symbols[after])
        left[(pick == 0) | (word[pick - 1] != word[pick])] = -1
        right[(after != pick + 2) | (word[after] != word[pick])] = -1
        again = np.minimum(self.rank[left], self.rank[right]) <= self.rank[made]
        earlier = np.cumsum(again) - again
        return earlier == np.maximum.accumulate(np.where(first, earlier, 0))

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in a row, and how many each word has."""
        chars = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ids, word = self.merge(self.char[chars], np.repeat(np.arange(len(words), dtype=np.int32), lengths))
        lost = np.flatnonzero(ids >= self.size)  # characters without a piece: their bytes
        if len(lost):
            spelled = [[self.byte_ids[b] for b in chr(c).encode()] for c in (ids[lost] - self.size).tolist()]
            times = np.ones(len(ids), np.int64)
            times[lost] = list(map(len, spelled))
            ids, word, unknown = (np.repeat(x, times) for x in (ids, word, ids >= self.size))
            ids[unknown] = np.concatenate(spelled)
        return ids, np.bincount(word, minlength=len(words))

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space that encoding puts first."""
        spoken = b"".join(map(self.bytes.__getitem__, ids.tolist()))
        spaced = len(ids) and self.bytes[ids[0]].startswith(b" ") and ids[0] not in self.byte_ids
        return spoken[1 if spaced else 0:].decode("utf-8", "each-byte")


class Numbers(dict):
    """Numbers words from 0 as they are first looked up."""

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self)
        return number


class Encoder:
    """Encodes texts and remembers the words it has seen."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self.forget()

    def forget(self) -> None:
        self.number = Numbers()
        self.ids, self.lengths = np.empty(0, np.int32), np.empty(0, np.int64)

    def learn(self, words: list[str]) -> None:
        """Encode words that were numbered last, in their order."""
        ids, lengths, size, first = [self.ids], [self.lengths], 0, 0
        for i, word in enumerate(words, 1):
            size += len(word)
            if size >= BLOCK or i == len(words):
                more = self.model.encode_words([SPACE + w for w in words[first:i]])
                ids.append(more[0])
                lengths.append(more[1])
                size, first = 0, i
        self.ids, self.lengths = np.concatenate(ids, dtype=np.int32), np.concatenate(lengths)

    @staticmethod
    def words(text: str) -> list[str]:
        """The words of a text, each without the space that it starts with."""
        if not text:
            return []
        if text[0] != " " and "  " not in text and SPACE not in text:
            return text.split(" ")
        return [word[1:] for word in WORD.findall(SPACE + text.replace(" ", SPACE))]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text's begin and end."""
        if len(self.number) > REMEMBERED:
            self.forget()
        split = list(map(self.words, texts))
        sizes = list(map(len, split))
        seen = len(self.number)
        number = np.fromiter(map(self.number.__getitem__, chain.from_iterable(split)), np.int64, sum(sizes))
        self.learn(list(islice(self.number, seen, None)))
        # Line up the stored ids of each word.
        lengths, starts = self.lengths[number], (np.cumsum(self.lengths) - self.lengths)[number]
        ends = np.cumsum(lengths)
        ids = self.ids[np.arange(lengths.sum()) + np.repeat(starts - ends + lengths, lengths)]
        return ids, np.r_[0, np.r_[0, ends][np.cumsum(sizes)]]


@lru_cache(maxsize=2)
def model_at(path: str) -> PieceModel:
    """The model of a file, read once per Python worker."""
    return PieceModel(path)


def encode_texts(texts: DataFrame, key: str, text: str, model_path: str) -> DataFrame:
    """Whole texts as piece ids, without marks for begin and end.

    Returns a row per input row: the key under its own name and ``ids``, an
    array, empty for a null or empty text. ``model_path`` must be readable on
    every executor.
    """
    rows = texts.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    key_type = rows.schema["key"].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model_at(model_path))
        for batch in batches:
            for start in range(0, len(batch), 256):  # bounds what a long batch holds at once
                part = batch.slice(start, 256)
                ids, ends = encoder.encode(part["text"].to_pylist())
                ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays([part["key"], ids], ["key", "ids"])

    return rows.mapInArrow(encode, f"key {key_type}, ids array<int>").withColumnRenamed("key", key)


def decoder(model_path: str):
    """A column function: arrays of piece ids to their texts."""

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        model = model_at(model_path)
        return ids.map(model.decode)

    return decode
