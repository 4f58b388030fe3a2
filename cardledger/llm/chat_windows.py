"""Conversations as training windows within a token budget.

Prefix sums of turn tokens place every turn in its conversation, so a conversation can be cut into
stretches without reading it in order. Tokens are counted over a turn as it is written, marks included. Within a
stretch, whole turns fill windows up to the budget; a turn longer than the budget gets a window of its own,
and no other window exceeds it. Every later window repeats the conversation's
first system turn and as many of the latest turns as the history allowance holds, as far as they fit. Only assistant
texts that a window shows for the first time count for the loss; repeated ones are masked.

The template marks turns as ``<|im_start|>role\\ntext<|im_end|>\\n``. Inside roles and texts ``<|``
becomes ``<\\|``, and one more backslash is put in where some stand there already, so no text can
forge a mark and every text can be restored. Line breaks in roles are escaped too.

Only the four columns named are read; others may have any name. An empty table has no windows. NULL roles and texts count as empty. Turns with equal numbers follow by role and text. Turns without
a conversation id form one conversation.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.llm.bpe import encoder
from cardledger.llm.storage import python_tasks, stored
from cardledger.llm.textbytes import slices

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM, HISTORY, OWN = 0, 1, 2
_TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.S)
WINDOWS = "conv_id long, start long, text string, repeated int, loss array<struct<begin:int,end:int>>"


def escape(text: str) -> str:
    """Make control strings harmless."""
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _role_back(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def written(role: str, text: str) -> tuple[str, str, str]:
    """A turn in the template: its opening, its text and its end."""
    return f"{START}{_role(role)}\n", escape(text), f"{END}\n"


def turn_tokens(role: Column, text: Column, tokenizer: str) -> Column:
    """The number of ids of each turn as written."""
    @F.arrow_udf("long")
    def count(roles: pa.Array, texts: pa.Array) -> pa.Array:
        found = [np.empty(0, np.int64)]
        for part in slices(pa.RecordBatch.from_arrays([roles, texts], ["role", "text"]), "text"):
            turns = ["".join(written(r.as_py(), t.as_py())) for r, t in zip(*part.columns)]
            found.append(encoder(tokenizer).encode(pa.array(turns, pa.string()))[1])
        return pa.array(np.concatenate(found))

    return count(role, text)


def _window(repeated: list[dict], own: list[dict]) -> dict:
    text, loss = "", []
    for k, turn in enumerate(repeated + own):
        opening, body, end = written(turn["role"], turn["text"])
        text += opening
        if k >= len(repeated) and turn["role"] == "assistant":
            loss.append({"begin": len(text), "end": len(text) + len(body)})
        text += body + end
    return {"conv_id": own[0]["conv_id"], "start": own[0]["start"], "text": text, "repeated": len(repeated), "loss": loss}


def pack(turns: list[dict], budget: int, history: int) -> Iterator[dict]:
    """Fill windows with the turns of one stretch, which come by ``kind`` and then in order."""
    system = next((t for t in turns if t["kind"] == SYSTEM), None)
    before = [t for t in turns if t["kind"] == HISTORY]
    own: list[dict] = []
    repeated: list[dict] = []

    def context(first: dict) -> list[dict]:
        fixed = [system] if system and system["start"] < first["start"] and system["n"] + first["n"] <= budget else []
        room, recent = min(history, budget - first["n"] - sum(t["n"] for t in fixed)), []
        for t in reversed(before):
            room -= t["n"]
            if room < 0 or (system and t["start"] == system["start"]):
                break
            recent.insert(0, t)
        return fixed + recent

    for turn in (t for t in turns if t["kind"] == OWN):
        if own and sum(t["n"] for t in repeated + own) + turn["n"] > budget:
            yield _window(repeated, own)
            before, own = before + own, []
        if not own:
            repeated = context(turn)
        own.append(turn)
    if own:
        yield _window(repeated, own)


def placed(turns: DataFrame, tokenizer: str) -> DataFrame:
    """Turns with ``n``, their tokens, and ``start``, the tokens of the conversation before them."""
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("n", turn_tokens(F.col("role"), F.col("text"), tokenizer)).withColumn("part", F.floor(F.col("turn") / 1024))
    sums = rows.groupBy("conv_id", "part").agg(F.sum("n").alias("total"))
    before = F.sum("total").over(Window.partitionBy("conv_id").orderBy("part")) - F.col("total")
    sums = sums.select(F.col("conv_id").alias("c"), F.col("part").alias("p"), before.alias("before"))
    within = F.sum("n").over(Window.partitionBy("conv_id", "part").orderBy("turn", "role", "text")
                             .rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    same = F.col("conv_id").eqNullSafe(F.col("c")) & F.col("part").eqNullSafe(F.col("p"))
    return (rows.withColumn("within", within).join(sums, same)
            .select("conv_id", "role", "text", "n", (F.col("before") + F.col("within")).alias("start")))


def chat_windows(turns: DataFrame, folder: str, budget: int = 2048, history: int = 512, tokenizer: str | None = None) -> DataFrame:
    """Format ``turns`` (``conv_id, turn, role, text``) as windows of at most ``budget`` tokens.

    ``folder`` (shared storage) takes the turns with their places, which several steps read.
    A window has its conversation, the tokens before it (``start``), its ``text``, how many leading
    turns it repeats and the character ranges that count for the loss.
    """
    python_tasks(turns.sparkSession)
    stretch = 16 * budget
    tokenizer = tokenizer or f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    rows = stored(placed(turns, tokenizer), f"{folder}/turns").withColumn("stretch", F.floor(F.col("start") / stretch))
    own = rows.withColumn("kind", F.lit(OWN))
    last = (F.col("stretch") + 1) * stretch - F.col("start") <= history
    recent = rows.where(last).withColumn("stretch", F.col("stretch") + 1).withColumn("kind", F.lit(HISTORY))
    system = (rows.where("role = 'system'").groupBy("conv_id").agg(F.min(F.struct("start", "role", "text", "n")).alias("s"))
              .select(F.col("conv_id").alias("c"), "s"))
    stretches = rows.select("conv_id", "stretch").distinct()
    system = stretches.join(system, F.col("conv_id").eqNullSafe(F.col("c"))).select(
        "conv_id", "s.role", "s.text", "s.n", "s.start", "stretch", F.lit(SYSTEM).alias("kind"))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("conv_id", pa.int64()), ("start", pa.int64()), ("text", pa.string()), ("repeated", pa.int32()),
                            ("loss", pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32())])))])
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, group in groupby(rows, lambda r: (r["conv_id"], r["stretch"])):
            yield pa.RecordBatch.from_pylist(list(pack(list(group), budget, history)), schema)

    return (own.unionByName(recent).unionByName(system).repartition("conv_id", "stretch")
            .sortWithinPartitions("conv_id", "stretch", "kind", "start", "role", "text").mapInArrow(fill, WINDOWS))


def turns_of(text: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a window."""
    return [(_role_back(role), unescape(body)) for role, body in _TURN.findall(text)]


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What each conversation's windows hold, to compare with its source.

    Windows are read in order: ``turns_sha256`` covers role and text of every turn that is not a
    repetition, each followed by a line break, ``loss_sha256`` all text that counts for the loss.
    """
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
                        ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for conv, group in groupby(rows, lambda r: r["conv_id"]):
            n, chars, size, turns, loss = 0, 0, 0, hashlib.sha256(), hashlib.sha256()
            for w in group:
                for role, text in turns_of(w["text"])[w["repeated"]:]:
                    n += 1
                    turns.update(f"{role}\n{text}\n".encode())
                for span in w["loss"]:
                    text = unescape(w["text"][span["begin"]:span["end"]])
                    chars += len(text)
                    loss.update(text.encode())
                size += len(w["text"])
            row = (conv, n, turns.hexdigest(), chars, loss.hexdigest(), size)
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row))], schema)

    return windows.repartition("conv_id").sortWithinPartitions("conv_id", "start").mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
