"""Encoding and decoding with a merge-type (BPE) sentencepiece model.

A text is a chain of characters. Every adjacent pair that the vocabulary
knows as one piece stands on an agenda ordered by the piece's score, then by
place. The best pair is merged, its new neighbours join the agenda, and so on
until no pair is left. Characters that the vocabulary lacks become bytes.

Where no piece holds a blank after another character, no merge crosses the
start of a word. A task then encodes each word, with the blanks before it,
once. All new words of an Arrow batch take their best merge together, step by
step, and the result is checked against the sentencepiece library in one call.
A difference stops the job, because tokens that a model was not trained on are
worse than none.
"""

from __future__ import annotations

import os
import re
from functools import cache
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from sparkmart.llm.tables import map_batches, named, table
from sparkmart.llm.words import text_batches

MODEL_FILE = "piece_bpe_32k.model"
BLANK = "▁"  # stands for a space inside pieces
KNOWN_WORDS = 500_000

SHORT = 64  # characters up to which words are merged together
NEVER = 1 << 40  # the order of pairs that are no piece

# Ways to cut a text, finer first: words with the blanks before them, or not at all.
CUTS = [re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+"), re.compile("(?s:.+)")]


@cache
def _library(model: str):
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=model)


class PieceEncoder:
    """Encodes whole texts; remembers about KNOWN_WORDS words."""

    def __init__(self, model: str):
        self.library = library = _library(model)
        self._size = library.get_piece_size()
        special = (library.is_byte, library.is_control, library.is_unknown, library.is_unused)
        self._pieces = {library.id_to_piece(i): i for i in range(self._size) if not any(kind(i) for kind in special)}
        self._scores = {piece: library.get_score(i) for piece, i in self._pieces.items()}
        self._cut = next(cut for cut in CUTS if all(len(cut.findall(piece)) == 1 for piece in self._pieces))
        self._bytes = [library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        # Symbols are numbered by piece; other characters follow by code point.
        self._characters = np.arange(self._size, self._size + 0x110000)
        for piece in filter(lambda p: len(p) == 1, self._pieces):
            self._characters[ord(piece)] = self._pieces[piece]
        place = {score: k for k, score in enumerate(sorted(set(self._scores.values()), reverse=True))}
        pairs = sorted(
            (self._symbol(piece[:k]) << 32 | self._symbol(piece[k:]), place[self._scores[piece]], number)
            for piece, number in self._pieces.items()
            for k in range(1, len(piece))
            if all(len(part) == 1 or part in self._pieces for part in (piece[:k], piece[k:]))
        )
        self._pairs, self._order, self._merged = np.array(pairs, dtype=np.int64).reshape(-1, 3).T.copy()
        self._forget()

    def _symbol(self, text: str) -> int:
        return int(self._characters[ord(text)]) if len(text) == 1 else self._pieces[text]

    def _forget(self) -> None:
        # The end id counts as the word "", which no text has.
        self._known = {"": 0}
        self._ids = np.array([self.library.eos_id()], dtype=np.int32)
        self._ends = np.array([0, 1])

    def _short(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(word number, symbol) in order, for words no longer than SHORT."""
        symbol = self._characters[np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        order, merged = np.empty_like(symbol), np.empty_like(symbol)

        def look_up(left: np.ndarray) -> None:
            """Put the pairs that begin at `left` on the agenda."""
            right = np.minimum(left + 1, len(symbol) - 1)
            pair = symbol[left] << 32 | symbol[right]
            at = np.minimum(np.searchsorted(self._pairs, pair), len(self._pairs) - 1)
            known = (self._pairs[at] == pair) & (word[left] == word[right]) & (left < right)
            order[left], merged[left] = np.where(known, self._order[at], NEVER), self._merged[at]

        look_up(np.arange(len(symbol)))
        done = []
        while len(symbol):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            count = np.diff(first, append=len(symbol))
            best = np.minimum.reduceat(order * SHORT + np.arange(len(symbol)) - np.repeat(first, count), first)
            going = best < NEVER
            kept = np.repeat(going, count)
            done.append((word[~kept], symbol[~kept]))
            at = (first + best % SHORT)[going]
            symbol[at] = merged[at]
            kept[at + 1] = False
            at = np.cumsum(kept)[at] - 1
            word, symbol, order, merged = word[kept], symbol[kept], order[kept], merged[kept]
            look_up(at)
            look_up(at[at > 0] - 1)
        word, symbol = map(np.concatenate, zip(*done, strict=True))
        place = np.argsort(word, kind="stable")
        return word[place], symbol[place]

    def _long(self, word: str) -> np.ndarray:
        """The symbols of one word of any length."""
        scores, end = self._scores, len(word)
        symbols = list(word)
        before, after = list(range(-1, end - 1)), list(range(1, end + 1))
        agenda = [(-scores[pair], k, pair) for k in range(end - 1) if (pair := word[k : k + 2]) in scores]
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            right = after[left]
            if right >= end or not symbols[left] or symbols[left] + symbols[right] != pair:
                continue  # one of the two has been merged with another symbol
            symbols[left], symbols[right] = pair, ""
            after[left] = following = after[right]
            if following < end:
                before[following] = left
            for first, second in ((before[left], left), (left, following)):
                if first >= 0 and second < end and (joined := symbols[first] + symbols[second]) in scores:
                    heappush(agenda, (-scores[joined], first, joined))
        return np.array([self._symbol(s) for s in symbols if s])

    def _merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and the number of ids of each."""
        parts = []
        if short := [k for k, w in enumerate(words) if len(w) <= SHORT]:
            word, symbol = self._short([words[k] for k in short])
            parts.append((np.array(short)[word], symbol))
        for k, w in enumerate(words):
            if len(w) > SHORT:
                symbol = self._long(w)
                parts.append((np.full(len(symbol), k), symbol))
        word, symbol = map(np.concatenate, zip(*parts, strict=True))
        place = np.argsort(word, kind="stable")
        word, symbol = word[place], symbol[place]
        unknown = np.flatnonzero(symbol >= self._size)
        if len(unknown):
            as_bytes = [chr(c).encode() for c in symbol[unknown] - self._size]
            repeats = np.ones(len(symbol), dtype=np.int64)
            repeats[unknown] = [len(b) for b in as_bytes]
            word, symbol = np.repeat(word, repeats), np.repeat(symbol, repeats)
            symbol[symbol >= self._size] = [self._bytes[b] for b in b"".join(as_bytes)]
        return symbol.astype(np.int32), np.bincount(word, minlength=len(words))

    def _learn(self, words: list[str]) -> None:
        """Encode new words, and compare them with the library. It puts a blank
        before every text, so each word is given to it without its first one."""
        ids, counts = self._merge(words)
        checked = self.library.encode([w[1:] for w in words], num_threads=1)
        for k, word in enumerate(words):
            if word == BLANK:  # for an empty text the library gives no ids
                checked[k] = [self._pieces[BLANK]]
        if not np.array_equal(np.fromiter(chain.from_iterable(checked), np.int32), ids):
            raise ValueError("token ids differ from those of the sentencepiece library")
        first = len(self._ends) - 1
        self._known.update(zip(words, range(first, first + len(words)), strict=True))
        self._ids = np.concatenate([self._ids, ids])
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(counts)])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of whole texts in a row, each closed by the end id, and
        where each text begins. Null and empty texts have the end id alone."""
        if len(self._known) > KNOWN_WORDS:
            self._forget()
        cut = [[*self._cut.findall(BLANK + t.replace(" ", BLANK)), ""] if t else [""] for t in texts]
        if new := set(chain.from_iterable(cut)) - self._known.keys():
            self._learn(list(new))
        word = np.fromiter(map(self._known.__getitem__, chain.from_iterable(cut)), np.int64)
        starts, counts = self._ends[word], np.diff(self._ends)[word]
        ends = np.append(0, np.cumsum(counts))
        ids = self._ids[np.arange(ends[-1]) + np.repeat(starts - ends[:-1], counts)]
        return ids, ends[np.append(0, np.cumsum([len(c) for c in cut], dtype=np.int64))]


def encode_pieces(df: DataFrame, model: str, text: str = "text", tokens: str = "tokens", decoded: str | None = None) -> DataFrame:
    """`df` with the token ids of column `text`, closed by the end id, instead
    of the text.

    Null and empty texts give the end id alone. With `decoded`, a column of
    that name holds the text that the ids decode to. Other columns pass
    through; a column that has one of the new names is replaced."""
    new = [StructField(tokens, ArrayType(IntegerType(), False))]
    if decoded:
        new.append(StructField(decoded, StringType()))
    kept = [c for c in df.columns if c not in (text, tokens, decoded)]

    def encoded(batches):
        encoder = PieceEncoder(model)
        for batch in text_batches(batches, text):
            ids, bounds = encoder.encode(batch.column(text).to_pylist())
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), ids)
            columns = [batch.column(c) for c in kept] + [lists]
            if decoded:
                columns.append(pa.array(encoder.library.decode(lists.to_pylist(), num_threads=1), pa.string()))
            yield pa.RecordBatch.from_arrays(columns, names=kept + [f.name for f in new])

    schema = StructType([df.schema[c] for c in kept] + new)
    return map_batches(df.select(*map(named, kept), named(text)), encoded, schema)


def decode_pieces(df: DataFrame, model: str, tokens: str = "tokens", text: str = "text") -> DataFrame:
    """`df` with the text of column `tokens` instead of the ids (null: empty)."""
    kept = [c for c in df.columns if c not in (text, tokens)]

    def decoded(batches):
        for batch in batches:
            texts = _library(model).decode([ids or [] for ids in batch.column(tokens).to_pylist()], num_threads=1)
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in kept] + [pa.array(texts, pa.string())], names=[*kept, text])

    schema = StructType([df.schema[c] for c in kept] + [StructField(text, StringType())])
    return map_batches(df.select(*map(named, kept), named(tokens)), decoded, schema)


def run_piece_digests(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Per document: its token count with the end id, a digest of its token ids
    and a digest of the text they decode to. Null texts count as empty;
    repeated documents give repeated rows."""
    model = os.path.join(folder or os.environ["TOKENIZER_DIR"], MODEL_FILE)
    encoded = encode_pieces(table(spark, data_dir, "documents").select("doc_id", "text"), model, decoded="decoded")
    return encoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("tokens", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
