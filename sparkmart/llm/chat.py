"""Conversations as token sequences with a loss mask.

A turn is encoded segment by segment and framed by ids above the vocabulary:

    TURN role TEXT text END

The framing ids cannot come out of a text, and strings in a text that look
like control tokens are escaped as well, so the sequence can also be printed
with the tokens' names and parsed again. The loss mask covers the texts of
assistant turns: +1 where such a text begins, -1 where it ends, summed up.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkmart.llm.bpe import token_lists
from sparkmart.llm.vocabulary import END_OF_TEXT_ID, decode, encode
from sparkmart.llm.words import text_batches

TURN, TEXT, END = END_OF_TEXT_ID + 1, END_OF_TEXT_ID + 2, END_OF_TEXT_ID + 3
NAMES = {TURN: "<|turn|>", TEXT: "<|text|>", END: "<|end|>"}
LEARNED_ROLE = "assistant"

# Control strings: <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>> and <|name|>,
# with any backslashes after the first character.
_CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\]|</?SYS>>|\|\w+\|>)")


def escape(text: str) -> str:
    """Put a backslash (one more, if there are some) into control strings."""
    return _CONTROL.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    """The text that `escape` was given."""
    return _CONTROL.sub(lambda m: m[1] + m[2][:-1] + m[3], text)


def encode_turns(df: DataFrame, folder: str) -> DataFrame:
    """The turns (conv_id, turn, role, text) with their framed tokens and the
    change of the loss mask at every token. Null roles and texts are empty."""

    def framed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, "text"):
            tokens, masks = [], []
            for role, text in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist(), strict=True):
                role_ids, text_ids = encode(escape(role or ""), folder), encode(escape(text or ""), folder)
                tokens.append(np.concatenate([[TURN], role_ids, [TEXT], text_ids, [END]]).astype(np.int32))
                change = np.zeros(len(tokens[-1]), dtype=np.int32)
                if role == LEARNED_ROLE and len(text_ids):
                    change[len(role_ids) + 2] += 1
                    change[-1] -= 1
                masks.append(change)
            yield pa.RecordBatch.from_arrays([*batch.columns, token_lists(tokens), token_lists(masks)], names=["conv_id", "turn", "role", "text", "tokens", "change"])

    types = [df.schema[c].dataType.simpleString() for c in ("conv_id", "turn")]
    schema = f"conv_id {types[0]}, turn {types[1]}, role string, text string, tokens array<int>, change array<int>"
    return df.select("conv_id", "turn", "role", "text").mapInArrow(framed, schema)


def format_conversations(df: DataFrame, folder: str) -> DataFrame:
    """The token sequences of all conversations, one row per turn: conv_id,
    place (0, 1, ... by turn), start (the tokens before it), tokens, loss.

    Turns with equal numbers are ordered by role and text. Turns are
    encoded where they lie; a conversation's turns are then streamed in order
    with running sums, so its length is not bounded by memory."""

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, place, start, level = object(), 0, 0, 0
        for batch in batches:
            places, starts, masks = [], [], []
            tokens = batch.column("tokens")
            for conv, n, change in zip(batch.column("conv_id").to_pylist(), tokens.value_lengths().to_pylist(), batch.column("change"), strict=True):
                if conv != now:
                    now, place, start, level = conv, 0, 0, 0
                sums = level + np.cumsum(change.values.to_numpy())
                places.append(place)
                starts.append(start)
                masks.append((sums > 0).astype(np.int32))
                place, start, level = place + 1, start + n, int(sums[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(places, pa.int64()), pa.array(starts, pa.int64()), tokens, token_lists(masks)],
                names=["conv_id", "place", "start", "tokens", "loss"],
            )

    turns = encode_turns(df, folder).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    conv_type = df.schema["conv_id"].dataType.simpleString()
    return turns.select("conv_id", "tokens", "change").mapInArrow(assemble, f"conv_id {conv_type}, place bigint, start bigint, tokens array<int>, loss array<int>")


def read_turn(tokens: np.ndarray, loss: np.ndarray, folder: str) -> tuple[str, str, str, int]:
    """(role, text, text under the loss mask, printed length) of a turn."""
    text_at = int(np.flatnonzero(tokens == TEXT)[0])
    role, text = decode(tokens[1:text_at].tolist(), folder), decode(tokens[text_at + 1 : -1].tolist(), folder)
    learned = decode(tokens[loss > 0].tolist(), folder)
    return unescape(role), unescape(text), unescape(learned), len(role) + len(text) + sum(map(len, NAMES.values()))


def conversation_digests(formatted: DataFrame, folder: str) -> DataFrame:
    """Per conversation, read back from its tokens: n_turns, digest of roles
    and texts, length and digest of the text under the loss mask, and the
    length of the printed form."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        now, state = object(), None

        def rows(done: list[tuple]) -> pa.RecordBatch:
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)], names=names)

        def finished() -> tuple:
            return now, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]

        for batch in batches:
            done = []
            for conv, tokens, loss in zip(batch.column("conv_id").to_pylist(), batch.column("tokens"), batch.column("loss"), strict=True):
                if conv != now:
                    if state:
                        done.append(finished())
                    now, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                role, text, learned, printed = read_turn(tokens.values.to_numpy(), loss.values.to_numpy(), folder)
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += printed
            if done:
                yield rows(done)
        if state:
            yield rows([finished()])

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.mapInArrow(digest, "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
