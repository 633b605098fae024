"""Chat turns as token ids with a loss mask.

A turn becomes start, role, separator, text, end. The three marks are ids
behind the vocabulary and are put between separately encoded segments, so no
text can produce one. Where a text or role holds the string of a control mark,
it is escaped as well, reversibly, so that the turns written out as text are
just as clear. The mask covers the texts of one role, by default the
assistant's, and no mark.

Each turn is a row of its own and is encoded where it lies: a conversation of
any length needs no memory, and its tokens are those of its turns in order.
A null role or text counts as empty.
"""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.tokens import PlainTokenizer, plain_tokenizer, tokenizer_file
from ordermart.llm.words import slices

#: How the marks are written as text; their ids follow the vocabulary's in this order.
MARKS = ("<|im_start|>", "<|im_sep|>", "<|im_end|>")
LEARNED = "assistant"
#: Characters that are encoded at a time.
SLICE = 1 << 20


def escape(text: str) -> str:
    r"""Put a backslash into each `<|`, and one more where there are some: `<\|`."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def assemble(roles: list[str], texts: list[str], tokenizer: PlainTokenizer, learned: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids and loss mask of all turns end to end, and the n + 1 bounds between turns."""
    segments = tokenizer.encode([escape(s) for pair in zip(roles, texts) for s in pair])
    start, separator, end = (np.array([tokenizer.size + k], np.uint32) for k in range(len(MARKS)))
    pieces = [p for role, text in zip(segments[::2], segments[1::2]) for p in (start, role, separator, text, end)]
    bounds = np.append(0, np.cumsum([len(p) for p in pieces]))
    changes = np.zeros(bounds[-1] + 1, np.int8)
    covered = np.array([role == learned for role in roles], bool)
    np.add.at(changes, bounds[3::5][covered], 1)
    np.add.at(changes, bounds[4::5][covered], -1)
    ids = np.concatenate(pieces) if pieces else np.empty(0, np.uint32)
    return ids.astype(np.int32), np.cumsum(changes[:-1]) > 0, bounds[::5]


def format_turns(turns: DataFrame, path: str, learned: str = LEARNED) -> DataFrame:
    """`conv_id`, `turn`, `ids` and `loss_mask` of each turn (conv_id, turn, role, text)."""
    types = dict(turns.dtypes)

    def encode(batches):
        tokenizer = plain_tokenizer(path)
        for batch in batches:
            roles, texts = (batch[c].fill_null("").to_pylist() for c in ("role", "text"))
            for part in slices(np.array([len(t) for t in texts]), SLICE):
                ids, mask, bounds = assemble(roles[part], texts[part], tokenizer, learned)
                offsets = pa.array(bounds, pa.int32())
                rows = batch.slice(part.start, part.stop - part.start)
                yield pa.record_batch({
                    "conv_id": rows["conv_id"],
                    "turn": rows["turn"],
                    "ids": pa.ListArray.from_arrays(offsets, pa.array(ids)),
                    "loss_mask": pa.ListArray.from_arrays(offsets, pa.array(mask)),
                })

    schema = f"conv_id {types['conv_id']}, turn {types['turn']}, ids array<int>, loss_mask array<boolean>"
    return turns.select("conv_id", "turn", "role", "text").mapInArrow(encode, schema)


def read_turns(formatted: DataFrame, path: str) -> DataFrame:
    """Role and text of each formatted turn, its text under the loss mask, and its length written out."""
    types = dict(formatted.dtypes)

    def decode(batches):
        tokenizer = plain_tokenizer(path)
        separator, marks = tokenizer.size + 1, sum(map(len, MARKS))
        for batch in batches:
            roles, texts, learned, chars = [], [], [], []
            for ids, mask in zip(batch["ids"], batch["loss_mask"]):
                ids, mask = (x.values.to_numpy(zero_copy_only=False) for x in (ids, mask))
                middle = int(np.argmax(ids == separator))
                role, text = tokenizer.text(ids[1:middle].tolist()), tokenizer.text(ids[middle + 1 : -1].tolist())
                roles.append(unescape(role))
                texts.append(unescape(text))
                learned.append(unescape(tokenizer.text(ids[mask].tolist())))
                chars.append(len(role) + len(text) + marks)
            yield pa.record_batch({
                "conv_id": batch["conv_id"], "turn": batch["turn"], "role": pa.array(roles, pa.string()), "text": pa.array(texts, pa.string()),
                "learned": pa.array(learned, pa.string()), "chars": pa.array(chars, pa.int64()),
            })

    schema = f"conv_id {types['conv_id']}, turn {types['turn']}, role string, text string, learned string, chars bigint"
    return formatted.select("conv_id", "turn", "ids", "loss_mask").mapInArrow(decode, schema)


class Digest:
    """Hashes of one conversation, fed turn by turn."""

    schema = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"

    def __init__(self, conv_id):
        self.conv_id = conv_id
        self.turns = self.loss_chars = self.chars = 0
        self.whole, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, role: str, text: str, learned: str, chars: int) -> None:
        self.turns += 1
        self.loss_chars += len(learned)
        self.chars += chars
        self.whole.update(f"{role}\n{text}\n".encode())
        self.loss.update(learned.encode())

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.whole.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Digests of each conversation from its turns as `read_turns` gives them.

    Turns follow their number, null first; equal numbers follow role and text.
    Each task hashes its conversations turn by turn and holds none as a whole.
    """
    schema = f"conv_id {dict(turns.dtypes)['conv_id']}, {Digest.schema}"
    names = [column.split()[0] for column in schema.split(", ")]

    def digest(batches):
        current = None
        for batch in batches:
            done, conv_type = [], batch.schema.field("conv_id").type
            for conv_id, *turn in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text", "learned", "chars"))):
                if current is None or conv_id != current.conv_id:
                    done += [current.row()] if current else []
                    current = Digest(conv_id)
                current.add(*turn)
            if done:
                yield table(done, conv_type)
        if current:
            yield table([current.row()], conv_type)

    def table(rows, conv_type):
        conv_ids, *others = zip(*rows)
        return pa.record_batch([pa.array(conv_ids, conv_type), *map(pa.array, others)], names)

    together = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return together.mapInArrow(digest, schema)


def formatted_conversations(turns: DataFrame, path: str | None = None) -> DataFrame:
    """What each conversation reads like after it was formatted: digests of all turns and of what is learned."""
    path = path or tokenizer_file("byte_bpe_50k.tiktoken")
    return conversation_digests(read_turns(format_turns(turns, path), path))
