"""Format conversations as token sequences with a loss mask, and read them back.

A turn is ``<|turn|>role<|text|>content<|end|>``.  The three control marks are reserved token ids that
no text can produce: role and content are encoded separately and the ids are spliced in between, so
tokens never merge across a boundary.  Where a text itself contains something that looks like a
control mark, it is escaped, so that the decoded text is as easy to take apart as the ids.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.groups import shuffle_partitions
from landfall.session import keep

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: How the rank file's vocabulary splits text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The splitting pattern gives up on white space of about a million characters, so long runs are encoded in parts.
_LONG_SPACE = re.compile(r"(\s{1000})")

TOKENS = "conv_id bigint, place bigint, turn bigint, role string, first_token bigint, token_ids array<int>, loss_mask array<boolean>"


def escape(text: str) -> str:
    """``text`` with one more backslash in everything that could be read as a control mark."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """The inverse of :func:`escape`."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


class Vocabulary:
    """A byte-level vocabulary from a rank file's contents, with the three control marks on top."""

    def __init__(self, ranks: bytes):
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.turn, self.text, self.end = (max(merges.values()) + k for k in (1, 2, 3))
        marks = {TURN: self.turn, TEXT: self.text, END: self.end}
        self.encoding = tiktoken.Encoding("chat", pat_str=SPLIT, mergeable_ranks=merges, special_tokens=marks)

    def encode(self, text: str) -> list[int]:
        """The token ids of ``text``, with whatever looks like a control mark escaped."""
        return [token for part in _LONG_SPACE.split(escape(text)) for token in self.encoding.encode_ordinary(part)]

    def encode_turn(self, role: str, text: str, learn: bool) -> tuple[np.ndarray, np.ndarray]:
        """A turn's token ids, and which of them count for the loss: the content's, if ``learn``."""
        role_ids, text_ids = self.encode(role), self.encode(text)
        ids = np.array([self.turn, *role_ids, self.text, *text_ids, self.end], dtype=np.int32)
        # +1 where the content begins and -1 behind its end: the running sum is the mask.
        steps = np.zeros(len(ids) + 1, dtype=np.int8)
        steps[len(role_ids) + 2] += learn
        steps[len(ids) - 1] -= learn
        return ids, np.cumsum(steps[:-1]).astype(bool)

    def decode_turn(self, ids: np.ndarray) -> tuple[str, str]:
        """The role and text of one turn's token ids."""
        middle = int(np.flatnonzero(ids == self.text)[0])
        return unescape(self.encoding.decode(ids[1:middle].tolist())), unescape(self.encoding.decode(ids[middle + 1 : -1].tolist()))


@functools.lru_cache(maxsize=2)
def _vocabulary(ranks: bytes) -> Vocabulary:
    return Vocabulary(ranks)


def format_turns(conversations: DataFrame, ranks: bytes, learn_roles: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """The token ids and loss mask of every turn, with the columns of :data:`TOKENS`.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``ranks`` is the content of a rank
    file.  A conversation's sequence is its turns' ids in order of ``place``; ``first_token`` is the offset of the
    turn in it.  It stays one row a turn, so a conversation may be of any length.  Null roles and texts
    are empty; null turns come first, ties are ordered by role and text, and repeated rows are
    repeated turns.  Rows with a null ``conv_id`` form one conversation.  The result is written to the checkpoint folder.
    """

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Counts within the task; ``leads`` marks the task's first conversation, which an earlier task may have begun.
        task, row, leads = TaskContext.get().partitionId(), 0, True
        conv, places, offset, vocabulary = object(), 0, 0, _vocabulary(ranks)
        for batch in batches:
            pairs = zip(batch["role"].to_pylist(), batch["text"].to_pylist(), strict=True)
            turns = [vocabulary.encode_turn(role, text, role in learn_roles) for role, text in pairs]
            at, first, leading = [], [], []
            for k, (now, (ids, _)) in enumerate(zip(batch["conv_id"].to_pylist(), turns, strict=True), row):
                if now != conv:
                    leads = k == 0
                    conv, places, offset = now, 0, 0
                at.append(places)
                first.append(offset)
                leading.append(leads)
                places, offset = places + 1, offset + len(ids)
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array(at, pa.int64()), batch["turn"], batch["role"], pa.array(first, pa.int64()),
                 pa.array([t[0] for t in turns], pa.list_(pa.int32())), pa.array([t[1] for t in turns], pa.list_(pa.bool_())),
                 pa.array([task] * len(at), pa.int32()), pa.array(range(row, row + len(at)), pa.int64()), pa.array(leading, pa.bool_())],
                names=["conv_id", "place", "turn", "role", "first_token", "token_ids", "loss_mask", "_task", "_row", "_leads"])
            row += len(at)

    empty = F.lit("")
    rows = conversations.select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.col("turn").cast("bigint").alias("turn"),
        F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    # Ranges of turns, so that a conversation which holds a third of all turns is spread over a third of the tasks.
    order = ["conv_id", "turn", "role", "tie", "_id"]
    marked = rows.withColumns({"tie": F.md5("text"), "_id": F.monotonically_increasing_id()})
    ranged = marked.repartitionByRange(shuffle_partitions(rows), *order)
    placed = keep(ranged.sortWithinPartitions(*order).mapInArrow(place, f"{TOKENS}, _task int, _row bigint, _leads boolean"))
    before = F.broadcast(_begun_before(placed))
    begun = lambda name: F.when(F.col("_leads"), F.col(f"_{name}")).otherwise(0) + F.col(name)
    return placed.join(before, "_task").select(
        "conv_id", begun("place").alias("place"), "turn", "role", begun("first_token").alias("first_token"), "token_ids", "loss_mask")


def _begun_before(placed: DataFrame) -> DataFrame:
    """For each task, the turns (``_place``) and tokens (``_first_token``) that earlier tasks hold of its first conversation."""
    end = F.struct("conv_id", (F.col("place") + 1).alias("turns"), (F.col("first_token") + F.size("token_ids")).alias("tokens"))
    # One row a task, whatever the turns.
    tasks = placed.groupBy("_task").agg(F.min_by(F.struct("conv_id"), "_row").alias("first"), F.max_by(end, "_row").alias("last")).orderBy("_task")
    carried, conv, turns, tokens = [], object(), 0, 0
    for task, first, last in tasks.collect():
        if first["conv_id"] != conv:
            turns, tokens = 0, 0
        carried.append((task, turns, tokens))
        if last["conv_id"] != first["conv_id"]:
            turns, tokens = 0, 0
        conv, turns, tokens = last["conv_id"], turns + last["turns"], tokens + last["tokens"]
    return placed.sparkSession.createDataFrame(carried, "_task int, _place bigint, _first_token bigint")


def read_back(turns: DataFrame, ranks: bytes) -> DataFrame:
    """Every turn's ``role`` and ``text``, the text under its loss mask and the length of its written form.

    Takes the result of :func:`format_turns` and uses only token ids and masks.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks)
        for batch in batches:
            out = {"role": [], "text": [], "learned": [], "chars": []}
            for ids, mask in zip(batch["token_ids"], batch["loss_mask"], strict=True):
                ids, mask = ids.values.to_numpy(), mask.values.to_numpy(zero_copy_only=False)
                role, text = vocabulary.decode_turn(ids)
                out["role"].append(role)
                out["text"].append(text)
                out["learned"].append(unescape(vocabulary.encoding.decode(ids[mask].tolist())))
                out["chars"].append(len(vocabulary.encoding.decode(ids.tolist())))
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], batch["place"], *(pa.array(out[k], pa.string()) for k in ("role", "text", "learned")),
                 pa.array(out["chars"], pa.int64())],
                names=["conv_id", "place", "role", "text", "learned", "chars"])

    return turns.select("conv_id", "place", "token_ids", "loss_mask").mapInArrow(
        decode, "conv_id bigint, place bigint, role string, text string, learned string, chars bigint")


DIGESTS = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
)


def conversation_digests(read: DataFrame) -> DataFrame:
    """One row per conversation from :func:`read_back`: counts and digests of what its tokens say.

    ``turns_sha256`` covers role, newline, text, newline of every turn; ``loss_sha256`` the text under the loss
    mask.  Turns stream through the hashes in order, so a conversation is never held whole; a digest can't be shared out, so one
    task hashes all of a conversation.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state = object(), None
        schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                            ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
        row = lambda: dict(zip(schema.names, (conv, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]),
                               strict=True))
        for batch in batches:
            done = []
            for now, _, role, text, learned, chars in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now != conv:
                    if state:
                        done.append(row())
                    conv, state = now, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
                state[2] += len(learned)
                state[3].update(learned.encode())
                state[4] += chars
            yield pa.RecordBatch.from_pylist(done, schema=schema)
        if state:
            yield pa.RecordBatch.from_pylist([row()], schema=schema)

    return read.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(digest, DIGESTS)
