"""Chat conversations as prefix trees, so shared first turns are trained on once.

Conversations are sorted by their turns. In that order every conversation shares
with its predecessor the longest beginning it shares with any before it, so one
scan emits each turn of the tree once, depth first. A very common first turn is
spread over many tasks by the sort; each of them repeats only the turns that its
first conversation needs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grainwise.llm.storage import map_arrow, stored
from grainwise.llm.tokens import ID_TYPE, TokenIds, default_tokenizer

HEAD, TAIL = "<|{}|>\n", "<|end|>\n"
_TURN = re.compile(r"<\|(.*?)\|>\n(.*?)<\|end\|>\n", re.DOTALL)
TREE = (
    "conv_id bigint, tree_id bigint, node int, text string, ids array<int>, start bigint, "
    "position bigint, attention array<struct<start: bigint, end: bigint>>, ancestors array<int>, "
    "loss_chars array<int>, loss_ids array<int>"
)


def escape(text: str) -> str:
    """Keep a text from holding ``<|`` or ``|>``; ``unescape`` gives it back."""
    return re.sub(r"\|(\\*)>", r"|\\\1>", re.sub(r"<(\\*)\|", r"<\\\1|", text))


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", re.sub(r"\|\\(\\*)>", r"|\1>", text))


def parse(formatted: str) -> list[tuple[str, str]]:
    """Role and text of every turn of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


class TreeWriter:
    """Turns sorted conversations into tree nodes, one tree after another.

    Only the turns of the latest conversation are held, so a tree may grow to any size.
    """

    def __init__(self, token_ids: TokenIds, first_tree: int):
        self.token_ids = token_ids
        self.tree, self.size, self.nodes = first_tree - 1, 0, 0
        self.path: list[tuple[tuple[str, str], dict]] = []
        self.rows: list[dict] = []

    def add(self, conv_id: int, turns: list[tuple[str, str]]) -> None:
        shared = 0
        for (known, _), turn in zip(self.path, turns):
            if known != turn:
                break
            shared += 1
        if not shared:
            self.tree, self.size, self.nodes = self.tree + 1, 0, 0
        del self.path[shared:]
        for role, text in turns[shared:]:
            self.path.append(((role, text), self.node(role, text)))
        self.rows.append({"conv_id": conv_id, "tree_id": self.tree, "node": self.path[-1][1]["node"]})

    def node(self, role: str, text: str) -> dict:
        parts = [HEAD.format(escape(role)), escape(text), TAIL]
        ids = [np.frombuffer(self.token_ids.encode(part), ID_TYPE) for part in parts]
        head, body = len(ids[0]), len(ids[0]) + len(ids[1])
        parent = self.path[-1][1] if self.path else None
        end = self.size + sum(map(len, ids))
        seen = [dict(span) for span in parent["attention"]] if parent else []
        if seen and seen[-1]["end"] == self.size:
            seen[-1]["end"] = end
        else:
            seen.append({"start": self.size, "end": end})
        row = {
            "tree_id": self.tree,
            "node": self.nodes,
            "text": "".join(parts),
            "ids": np.concatenate(ids).astype(np.int32),
            "start": self.size,
            "position": parent["position"] + len(parent["ids"]) if parent else 0,
            "attention": seen,
            "ancestors": [*parent["ancestors"], self.nodes] if parent else [self.nodes],
        }
        if role == "assistant":
            row["loss_chars"] = [len(parts[0]), len(parts[0]) + len(parts[1])]
            row["loss_ids"] = [head, body]
        self.size, self.nodes = end, self.nodes + 1
        self.rows.append(row)
        return row


def chat_trees(
    turns: DataFrame,
    conv_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    tokenizer: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Format conversations and merge those that begin alike.

    Returns two tables. ``nodes`` has one row per turn of a tree: its formatted
    ``text`` and token ``ids``, the place of its first token in the tree's sequence
    (``start``) and its first position id (``position``, which counts the tokens of
    earlier turns only), the intervals of the sequence that its tokens may attend
    to, its ``ancestors`` with itself, and the part under the loss mask, which is
    the text of an assistant's turn, in characters and in tokens of the row.
    ``members`` names the last node of every conversation.

    Turns follow the turn number; rows that share one all stay, in the order of
    role and text. NULL roles and texts count as empty. Every row without a
    conversation id is a conversation of its own.
    """
    path = tokenizer or default_tokenizer()
    turn = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    )
    said = turns.select(F.col(conv_col).cast("bigint").alias("conv_id"), turn.alias("said"))
    known = said.where("conv_id IS NOT NULL").groupBy("conv_id")
    single = said.where("conv_id IS NULL").select("conv_id", F.array("said").alias("turns"))
    ordered = (
        known.agg(F.sort_array(F.collect_list("said")).alias("turns"))
        .unionByName(single)
        .withColumn("order", F.transform("turns", lambda t: F.xxhash64(t.role, t.text)))
        .repartitionByRange("order", "conv_id")
        .sortWithinPartitions("order", "conv_id")
        .select("conv_id", "turns.role", "turns.text")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        writer = TreeWriter(TokenIds(path), TaskContext.get().partitionId() << 40)
        names = [field.split()[0] for field in re.split(r", (?=\w+ )", TREE)]
        for batch in batches:
            for conv_id, roles, texts in zip(*(c.to_pylist() for c in batch.columns)):
                writer.add(conv_id, list(zip(roles, texts)))
                if len(writer.rows) >= 1_000:
                    yield {name: [row.get(name) for row in writer.rows] for name in names}
                    writer.rows.clear()
        yield {name: [row.get(name) for row in writer.rows] for name in names}

    rows = stored(map_arrow(ordered, write, TREE), "chat-trees")
    nodes = rows.where("text IS NOT NULL").drop("conv_id")
    members = rows.where("text IS NULL").select("conv_id", "tree_id", "node")
    return nodes, members


def read_conversations(nodes: DataFrame, members: DataFrame) -> DataFrame:
    """Formatted ``text`` of every conversation and its characters under the loss mask.

    Each distinct conversation is put together once, then given to all that share it.
    """
    wanted = members.select("tree_id", F.col("node").alias("last")).distinct()
    last = nodes.select("tree_id", F.col("node").alias("last"), "ancestors")
    steps = wanted.join(last, ["tree_id", "last"]).select(
        "tree_id", "last", F.explode("ancestors").alias("node")
    )
    part = F.struct("node", "text", "loss_chars")
    whole = (
        steps.join(nodes.select("tree_id", "node", "text", "loss_chars"), ["tree_id", "node"])
        .groupBy("tree_id", "last")
        .agg(F.sort_array(F.collect_list(part)).alias("parts"))
        .select(
            "tree_id",
            F.col("last").alias("node"),
            F.array_join("parts.text", "").alias("text"),
            F.transform(
                F.filter("parts", lambda p: p.loss_chars.isNotNull()),
                lambda p: F.substring(p.text, p.loss_chars[0] + 1, p.loss_chars[1] - p.loss_chars[0]),
            ).alias("loss_texts"),
        )
    )
    return members.join(whole, ["tree_id", "node"]).select("conv_id", "text", "loss_texts")
