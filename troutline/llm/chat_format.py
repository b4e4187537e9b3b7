r"""Chat turns as training text with a loss mask.

A conversation becomes ``<|im_start|>role\ntext<|im_end|>\n`` per turn. Inside
texts the opening of a control string, ``<|``, is written ``<\|`` (and ``<\|``
as ``<\\|``, and so on), so no text can forge a turn and every text can be
read back exactly. The loss mask covers the texts of assistant turns.

Each batch is assembled by column: the lengths of all headers, texts and
footers give cumulative offsets, and gathers of bounded size copy every byte
into a preallocated Arrow buffer.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from troutline.llm.common import map_batches

START, END = "<|im_start|>", "<|im_end|>"
FOOTER = f"{END}\n"
TRAINED_ROLE = "assistant"
COPY_BYTES = 1 << 20  # gathered at a time: the indices take 24 bytes per byte
CHAT_COLUMNS = "part int, n_turns long, formatted string, loss array<struct<start: long, end: long>>"


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _header(role: str) -> str:
    flat = role.replace("\\", "\\\\").replace("\n", "\\n")
    return START + re.sub(r"<(\\*)\|", r"<\1\\|", flat) + "\n"


def _role(flat: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(flat))


def assemble(roles: list[str], texts: pa.Array, first: np.ndarray) -> tuple[pa.Array, list[list[dict]]]:
    """Formatted conversations and their loss spans (characters, end exclusive).

    ``first`` holds the row where each conversation begins, starting with 0.
    """
    n = len(roles)
    body = pc.replace_substring_regex(texts, r"<(\\*)\|", r"<\1\\|")
    data = np.frombuffer(body.buffers()[2] or b"", np.uint8)
    at = np.frombuffer(body.buffers()[1], np.int32)[body.offset : body.offset + n + 1].astype(np.int64)
    kinds = {role: _header(role) for role in dict.fromkeys(roles)}
    names = {role: i for i, role in enumerate(kinds)}
    fixed = [h.encode() for h in kinds.values()] + [FOOTER.encode()]
    ends = np.cumsum([0, *map(len, fixed)])
    source = np.concatenate([np.frombuffer(b"".join(fixed), np.uint8), data])

    which = np.fromiter((names[r] for r in roles), np.int64, n)
    sizes = np.stack([np.diff(ends)[which], np.diff(at), np.full(n, len(FOOTER))], 1).ravel()
    origin = np.stack([ends[which], ends[-1] + at[:-1], np.full(n, ends[-2])], 1).ravel()
    target = np.concatenate([[0], np.cumsum(sizes)])
    buffer = pa.allocate_buffer(int(target[-1]))
    out, move = np.frombuffer(buffer, np.uint8), origin - target[:-1]
    for a in range(0, int(target[-1]), COPY_BYTES):
        b = min(a + COPY_BYTES, int(target[-1]))
        i, j = np.searchsorted(target, a, "right") - 1, np.searchsorted(target, b)
        widths = np.diff(np.clip(target[i : j + 1], a, b))
        out[a:b] = source[np.arange(a, b) + np.repeat(move[i:j], widths)]
    offsets = np.append(target[:-1:3][first], target[-1]).astype(np.int32)
    chats = pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), buffer)

    heads = np.array([len(h) for h in kinds.values()])[which]
    chars = pc.utf8_length(body).to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.concatenate([[0], np.cumsum(heads + chars + len(FOOTER))])
    spans = []
    for a, b in zip(first, [*first[1:], n]):
        base = starts[a]
        spans.append(
            [
                {"start": int(starts[i] + heads[i] - base), "end": int(starts[i] + heads[i] + chars[i] - base)}
                for i in range(a, b)
                if roles[i] == TRAINED_ROLE
            ]
        )
    return chats, spans


def format_chats(turns: DataFrame, conv_col: str = "conv_id", max_bytes: int = 32 << 20) -> DataFrame:
    """One row per conversation: ``conv_col, part, n_turns, formatted, loss``.

    ``turns`` has ``conv_col``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns are ordered by ``turn``, null first, then role and
    text, and repeated rows are repeated turns. A null role or text is empty;
    rows without a conversation id form one conversation. ``loss`` lists
    character spans of ``formatted``. Rows are sorted on disk and streamed: a
    conversation beyond ``max_bytes`` continues in further parts, which follow
    each other in the same partition, so no task holds one whole.
    """
    kind = turns.schema[conv_col].dataType.simpleString()
    rows = (
        turns.selectExpr(f"`{conv_col}` as id", "turn", "coalesce(role, '') as role", "coalesce(text, '') as text")
        .repartition("id")
        .sortWithinPartitions("id", "turn", "role", "text")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        held, part, current = None, 0, None

        def emit(t: pa.Table) -> list:
            nonlocal part, current
            ids = t["id"].to_pylist()
            first = [i for i in range(len(ids)) if i == 0 or ids[i] != ids[i - 1]]
            chats, spans = assemble(t["role"].to_pylist(), t["text"].combine_chunks(), np.array(first))
            parts = [0] * len(first)
            if part and ids[0] == current:
                parts[0] = part
            part, current = parts[-1] + 1, ids[-1]
            return [[ids[i] for i in first], parts, np.diff([*first, len(ids)]), chats, spans]

        for b in batches:
            t = pa.Table.from_batches([b])
            held = pa.concat_tables([held, t]).combine_chunks() if held is not None else t
            ids = held["id"].to_pylist()
            last = next((i for i in range(len(ids) - 1, 0, -1) if ids[i - 1] != ids[-1]), 0)
            if held["text"].nbytes > max_bytes:
                last = len(ids)
            if last:
                yield emit(held.slice(0, last))
                held = held.slice(last) if last < len(ids) else None
        if held is not None:
            yield emit(held)

    return map_batches(rows, run, f"`{conv_col}` {kind}, {CHAT_COLUMNS}")


def read_chat(formatted: str) -> Iterator[tuple[str, str]]:
    """The turns of a formatted text as (role, text)."""
    for block in formatted.split(START)[1:]:
        role, _, text = block.partition("\n")
        yield _role(role), unescape(text[: -len(FOOTER)])


def chat_digests(chats: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Checksums of formatted conversations, read back from their text.

    Returns ``conv_col, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars``. Takes the result of ``format_chats`` as it comes: the
    parts of a long conversation are digested in order, one at a time.
    """
    kind = chats.schema[conv_col].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        state = None
        for b in batches:
            done = []
            for r in b.to_pylist():
                if r["part"] == 0:
                    if state:
                        done.append(state)
                    state = [r[conv_col], 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                for role, text in read_chat(r["formatted"]):
                    state[1] += 1
                    state[2].update(f"{role}\n{text}\n".encode())
                for span in r["loss"]:
                    text = unescape(r["formatted"][span["start"] : span["end"]])
                    state[3] += len(text)
                    state[4].update(text.encode())
                state[5] += len(r["formatted"])
            if done:
                yield _columns(done)
        if state:
            yield _columns([state])

    schema = (
        f"`{conv_col}` {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
        "formatted_chars long"
    )
    return map_batches(chats, run, schema)


def _columns(states: list[list]) -> list:
    return [list(c) for c in zip(*([s[0], s[1], s[2].hexdigest(), s[3], s[4].hexdigest(), s[5]] for s in states))]
