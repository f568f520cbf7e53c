"""Chat transcripts rebuilt from event logs and rendered as training text.

A log row is an event of one message of one conversation:

* ``delta`` appends its text to the message,
* ``edit`` replaces the message's text by its own,
* ``regenerate`` discards the text so far and starts again with its own.

The events of a message, by sequence number, fold into its final text, and a
conversation's messages follow each other by their first sequence number. Each
message is rendered as one segment of the conversation's text, marked with its
role; assistant texts lie under the loss mask. Control strings inside texts
are escaped, and ``unescape`` restores them.

A null text counts as empty, a null role as an empty role. Messages with equal
first numbers are ordered by role, text and message id. Repeated events are
folded as often as they occur. Conversations without an id form one group.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"

ESCAPED = re.compile(r"<\\(\\*)\|")
SEGMENT = re.compile(r"<\|im_start\|>(.*)\n(.*)<\|im_end\|>\n", re.DOTALL)


def escape(text: Column) -> Column:
    """One more backslash between ``<`` and ``|``, so that no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: str) -> str:
    """The text before ``escape``."""
    return ESCAPED.sub(lambda m: f"<{m[1]}|", text)


def fold_messages(events: DataFrame) -> DataFrame:
    """The final ``role`` and ``text`` of every message of ``events`` (conv_id, message, seq, kind, role, text)."""
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"))
    logs = events.groupBy("conv_id", "message").agg(F.min("seq").alias("seq"), F.max("role").alias("role"), F.sort_array(F.collect_list(event)).alias("log"))
    last_reset = F.array_max(F.transform(F.filter("log", lambda e: e.kind != "delta"), lambda e: e.seq))
    valid = F.filter("log", lambda e: last_reset.isNull() | (e.seq >= last_reset))
    return logs.select("conv_id", "message", "seq", F.coalesce("role", F.lit("")).alias("role"), F.array_join(F.transform(valid, lambda e: e.text), "").alias("text"))


def format_chats(events: DataFrame) -> DataFrame:
    """One row per message: conv_id, its order (``seq``, ``message``), ``segment`` and the loss mask in it.

    A conversation's text is its segments in order. The mask is ``loss_start``
    and ``loss_length`` in characters of the segment; 0 characters for other
    roles than the assistant. Line breaks and backslashes in a role are escaped.
    """
    role = F.replace(F.replace("role", F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n"))
    head = F.concat(F.lit(TURN_START), escape(role), F.lit("\n"))
    body = escape(F.col("text"))
    learned = F.col("role") == "assistant"
    return fold_messages(events).select(
        "conv_id",
        "seq",
        "message",
        F.concat(head, body, F.lit(TURN_END)).alias("segment"),
        F.length(head).alias("loss_start"),
        F.when(learned, F.length(body)).otherwise(0).alias("loss_length"),
    )


def read_segment(segment: str) -> tuple[str, str]:
    """The role and text that a segment was rendered from."""
    role, text = SEGMENT.fullmatch(segment).groups()
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role)), unescape(text)


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums and digests of conversations whose segments arrive in order; only the running digests are kept."""
    done: list[dict] = []
    current = None
    for batch in batches:
        for row in batch.to_pylist():
            if current is None or row["conv_id"] != current["conv_id"]:
                if current:
                    done.append(_finished(current))
                current = {"conv_id": row["conv_id"], "n_turns": 0, "turns": hashlib.sha256(), "loss_chars": 0, "loss": hashlib.sha256(), "formatted_chars": 0}
            role, text = read_segment(row["segment"])
            learned = unescape(row["segment"][row["loss_start"] : row["loss_start"] + row["loss_length"]])
            current["n_turns"] += 1
            current["turns"].update(f"{role}\n{text}\n".encode("utf-8", "surrogatepass"))
            current["loss_chars"] += len(learned)
            current["loss"].update(learned.encode("utf-8", "surrogatepass"))
            current["formatted_chars"] += len(row["segment"])
        if done:
            yield pa.RecordBatch.from_pylist(done)
            done = []
    if current:
        yield pa.RecordBatch.from_pylist([_finished(current)])


def _finished(current: dict) -> dict:
    return {
        "conv_id": current["conv_id"],
        "n_turns": current["n_turns"],
        "turns_sha256": current["turns"].hexdigest(),
        "loss_chars": current["loss_chars"],
        "loss_sha256": current["loss"].hexdigest(),
        "formatted_chars": current["formatted_chars"],
    }


def summarise_chats(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: turns, characters, and SHA-256 digests of all turns and of the learned text.

    Segments stream through a task in order, so a very long conversation takes
    time but no memory.
    """
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "seq", "segment", "message")
    return ordered.select("conv_id", "segment", "loss_start", "loss_length").mapInArrow(
        _summaries, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
