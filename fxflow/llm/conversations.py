"""Chat formatting with shared beginnings stored once.

Conversations that begin with the same turns share those turns' tokens.  A
pack is a piece of the tree of all conversations, written depth-first: every
turn's tokens appear once, with the position they have in their conversation,
and with the intervals of earlier tokens (their ancestors') that they attend to.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxflow.llm.common import stored
from fxflow.llm.tokens import encoder

OPEN, CLOSE = "<s>", "</s>"
_CONTROL = re.compile(r"([<\[])(\\*)(/?s>|/?INST\]|\|endoftext\|>)")
_ESCAPED = re.compile(r"([<\[])\\(\\*)(/?s>|/?INST\]|\|endoftext\|>)")
_TURN = re.compile(f"{OPEN}(.*?)\n(.*?){CLOSE}", re.S)


def escape(text: str) -> str:
    """Put a backslash into control strings, so that none is left; ``unescape`` undoes it exactly."""
    return _CONTROL.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def _role_out(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role_in(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


_PACK = ("pack string, input_ids array<int>, position_ids array<int>,"
         " segments array<struct<start:int,end:int,parent:int,loss_start:int,loss_end:int,"
         "ancestors:array<struct<start:int,end:int>>>>,"
         " conversations array<struct<conv_id:long,segment:int>>")


_GROUP_BYTES = 4 << 20  # of packs that are read at once


class _Pack:
    """The part of the tree written so far, and the path to its last conversation."""

    def __init__(self, encode):
        self.encode, self.ids, self.positions = encode, [], []
        self.segments, self.conversations, self.path, self.n_ids = [], [], [], 0
        self.depth = []  # tokens from the conversation's start to each segment's end

    def _add(self, role: str, text: str) -> None:
        parent = self.path[-1][1] if self.path else -1
        parts = [self.encode(x) for x in (f"{OPEN}{_role_out(role)}\n", escape(text), CLOSE)]
        n = [len(x) // 4 for x in parts]
        start, position, ancestors = self.n_ids, 0, []
        if parent >= 0:
            above = self.segments[parent]
            position = self.depth[parent]
            ancestors = [dict(x) for x in above["ancestors"]]
            if ancestors and ancestors[-1]["end"] == above["start"]:
                ancestors[-1]["end"] = above["end"]
            else:
                ancestors.append({"start": above["start"], "end": above["end"]})
        learns = role == "assistant"
        self.segments.append({
            "start": start, "end": start + sum(n), "parent": parent,
            "loss_start": start + n[0] if learns else start, "loss_end": start + n[0] + n[1] if learns else start,
            "ancestors": ancestors})
        self.depth.append(position + sum(n))
        self.ids.append(np.frombuffer(b"".join(parts), "<u4").astype(np.int32))
        self.positions.append(np.arange(position, position + sum(n), dtype=np.int32))
        self.n_ids += sum(n)
        self.path.append(((role, text), len(self.segments) - 1))

    def add(self, conv_id, turns: list[tuple[str, str]]) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            self._add(role, text)
        self.conversations.append({"conv_id": conv_id, "segment": self.path[-1][1]})

    def row(self) -> dict:
        first = self.conversations[0]["conv_id"]
        return {"pack": f"{first}", "input_ids": np.concatenate(self.ids), "position_ids": np.concatenate(self.positions),
                "segments": self.segments, "conversations": self.conversations}


def _packs(vocabulary: str, pack_tokens: int, pack_conversations: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, pack = encoder(vocabulary).encode, None
        for batch in batches:
            for conv_id, turns in zip(batch["conv_id"], batch["turns"]):
                if pack and (pack.n_ids >= pack_tokens or len(pack.conversations) >= pack_conversations):
                    yield pd.DataFrame([pack.row()])
                    pack = None
                if not pack:
                    pack = _Pack(encode)
                pack.add(None if pd.isna(conv_id) else int(conv_id), [(t["role"], t["text"]) for t in turns])
        if pack:
            yield pd.DataFrame([pack.row()])
    return run


def prefix_tree_packs(turns: DataFrame, vocabulary: str, pack_tokens: int = 8192, pack_conversations: int = 256,
                      id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                      text_col: str = "text") -> DataFrame:
    """Format every conversation and write the tree of all of them as packs.

    Turns are put in order of ``turn_col``, null turns last, ties by role and
    text; repeated rows stay repeated turns.  Null roles and texts are empty, rows with a null id make one
    conversation of their own, an empty table gives no packs, and other columns
    are ignored.  Tokens under a segment's ``loss_start`` to ``loss_end`` are the
    text of an assistant turn.  A pack ends with the conversation that fills
    ``pack_tokens`` tokens or ``pack_conversations`` conversations, so a beginning
    that very many conversations share is written once in each pack, not gathered
    in one task.
    """
    blank = F.lit("")
    ordered = F.sort_array(F.collect_list(F.struct(
        F.col(turn_col).isNull().alias("unplaced"), F.col(turn_col).alias("turn"), F.coalesce(role_col, blank).alias("role"),
        F.coalesce(text_col, blank).alias("text"))))
    # Turn by turn, a hash of each: sorted by this path, neighbours share the longest beginnings.
    step = lambda t: F.substring(F.sha1(F.concat_ws("\n", t["role"], t["text"])), 1, 16)
    said = F.transform(ordered, lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    conversations = (turns.groupBy(F.col(id_col).alias("conv_id")).agg(said.alias("turns"))
                     .withColumn("path", F.array_join(F.transform("turns", step), "")))
    in_tree_order = conversations.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return stored(in_tree_order.select(F.col("conv_id").cast("string"), "turns")  # pandas rounds large ids beside missing ones
                  .mapInPandas(_packs(vocabulary, pack_tokens, pack_conversations), _PACK), "chat-packs", _GROUP_BYTES)


def _summaries(vocabulary: str):
    def read(row) -> Iterator[dict]:
        decode, ids, segments = encoder(vocabulary).decode, row.input_ids, row.segments
        for conversation in row.conversations:
            at = conversation["segment"]
            last = segments[at]
            seen = [*last["ancestors"], last]
            text = decode(np.concatenate([ids[x["start"]:x["end"]] for x in seen]))
            turns = [(_role_in(role), unescape(body)) for role, body in _TURN.findall(text)]
            learned = []
            while at >= 0:
                segment = segments[at]
                learned.append(unescape(decode(ids[segment["loss_start"]:segment["loss_end"]])))
                at = segment["parent"]
            learned = "".join(reversed(learned))
            conv_id = conversation["conv_id"]
            yield {"conv_id": conv_id and int(conv_id), "n_turns": len(turns),
                   "turns_sha256": hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode("utf-8")).hexdigest(),
                   "loss_chars": len(learned), "loss_sha256": hashlib.sha256(learned.encode("utf-8")).hexdigest(),
                   "formatted_chars": len(text)}

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                yield pd.DataFrame(list(read(row)), dtype=object).astype({"conv_id": "Int64"})
    return run


def conversation_digests(packs: DataFrame, vocabulary: str) -> DataFrame:
    """Read every conversation back from the packs' tokens and return its digest."""
    as_text = lambda c: F.struct(c["conv_id"].cast("string").alias("conv_id"), c["segment"].alias("segment"))
    packs = packs.select("input_ids", "segments", F.transform("conversations", as_text).alias("conversations"))
    return packs.mapInPandas(_summaries(vocabulary), (
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))
