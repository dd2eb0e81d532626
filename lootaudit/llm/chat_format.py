"""Render conversations for training and mask the text that carries the loss.

A whole conversation is rendered once and encoded once with character offsets.  The
tokens under the loss are found by binary search of the sorted token offsets for
each assistant turn.  Turn marks are single tokens, so a turn's text always starts
and ends at a token border.

Template, for each turn::

    <|im_start|>ROLE<|im_text|>TEXT<|im_end|>

A text may hold anything, control strings included: inside texts and roles ``<|``
becomes ``<\\|``, and a ``<`` followed by backslashes and ``|`` gets one more backslash.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lootaudit.llm.bpe import load_tokenizer

#: Formatted text that a task holds before it passes it on.
BATCH_CHARS = 200_000

START, TEXT, END = "<|im_start|>", "<|im_text|>", "<|im_end|>"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int, bool]]]:
    """The rendered conversation and each turn's text span, with whether it carries the loss."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = f"{START}{escape(role)}{TEXT}", escape(text)
        spans.append((at + len(head), at + len(head) + len(body), role == "assistant"))
        parts += [head, body, END]
        at += len(head) + len(body) + len(END)
    return "".join(parts), spans


def parse(rendered: str) -> list[tuple[str, str]]:
    """The turns of a rendered conversation."""
    turns = []
    for piece in rendered.split(START)[1:]:
        role, _, text = piece.removesuffix(END).partition(TEXT)
        turns.append((unescape(role), unescape(text)))
    return turns


def loss_tokens(offsets: list[tuple[int, int]], spans: list[tuple[int, int, bool]]) -> list[tuple[int, int]]:
    """For each loss span, the range of tokens that overlap it; ``offsets`` must be sorted."""
    starts = [a for a, _ in offsets]
    ends = [b for _, b in offsets]
    ranges = []
    for a, b, loss in spans:
        if loss and a < b:
            ranges.append((bisect_left(ends, a + 1), bisect_left(starts, b)))
    return ranges


def masked_text(rendered: str, offsets: list[tuple[int, int]], ranges: list[tuple[int, int]]) -> str:
    """All text under the mask, read back from the token offsets and unescaped."""
    return "".join(unescape(rendered[offsets[a][0] : offsets[b - 1][1]]) for a, b in ranges if a < b)


def format_conversations(conversations: DataFrame, tokenizer_json: str) -> DataFrame:
    """One row per ``conv_id``: ``n_turns``, ``formatted``, ``token_ids`` and ``loss_mask``.

    Also returns ``loss_ranges``, pairs of token positions, and ``loss_text``, the text
    that those tokens cover.  ``tokenizer_json`` is the content of a byte-level
    tokenizer file of the tokenizers library; the three marks get ids after its own.

    Turns are ordered by ``turn`` (nulls first), then role and text, so ties have a
    fixed order; repeated rows are repeated turns.  A null role or text counts as
    empty.  Rows without a conv_id form one conversation.  Other columns are not used.

    A conversation is one training example and is rendered by one task; Spark sorts the
    rows before.
    """
    model = conversations.sparkSession.sparkContext.broadcast(tokenizer_json)
    rows = conversations.select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.col("turn").cast("bigint").alias("turn"),
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def conversation_turns(batches) -> Iterator[tuple[int | None, list[tuple[str, str]]]]:
        own, turns = None, []
        for batch in batches:
            for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
                if turns and conv != own:
                    yield own, turns
                    turns = []
                own = conv
                turns.append((role, text))
        if turns:
            yield own, turns

    def format_all(batches):
        from tokenizers import AddedToken

        tokenizer = load_tokenizer(model.value)
        tokenizer.encode_special_tokens = False
        tokenizer.add_special_tokens([AddedToken(mark, normalized=False, special=True) for mark in (START, TEXT, END)])
        rows, size = [], 0
        for conv, turns in conversation_turns(batches):
            rendered, spans = render(turns)
            encoded = tokenizer.encode(rendered, add_special_tokens=False)
            ranges = loss_tokens(encoded.offsets, spans)
            mask = [False] * len(encoded.ids)
            for a, b in ranges:
                mask[a:b] = [True] * (b - a)
            row = {
                "conv_id": conv,
                "n_turns": len(turns),
                "formatted": rendered,
                "token_ids": encoded.ids,
                "loss_mask": mask,
                "loss_ranges": [list(r) for r in ranges],
                "loss_text": masked_text(rendered, encoded.offsets, ranges),
            }
            rows.append(row)
            size += len(rendered)
            if size > BATCH_CHARS:
                yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)

    return ordered.mapInArrow(
        format_all,
        "conv_id bigint, n_turns bigint, formatted string, token_ids array<int>, loss_mask array<boolean>, "
        "loss_ranges array<array<int>>, loss_text string",
    )


_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("formatted", pa.string()),
        ("token_ids", pa.list_(pa.int32())),
        ("loss_mask", pa.list_(pa.bool_())),
        ("loss_ranges", pa.list_(pa.list_(pa.int32()))),
        ("loss_text", pa.string()),
    ]
)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Hashes of the turns and the loss text, read back from formatted conversations.

    ``turns_sha256`` covers role, newline, text, newline for each turn.
    """

    def digest(batches):
        import hashlib

        for batch in batches:
            rows = []
            for conv, text, loss in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_text")), strict=True):
                turns = parse(text)
                whole = "".join(f"{role}\n{said}\n" for role, said in turns)
                sums = [hashlib.sha256(t.encode()).hexdigest() for t in (whole, loss)]
                rows.append((conv, len(turns), sums[0], len(loss), sums[1], len(text)))
            columns = list(zip(*rows, strict=True)) if rows else [[]] * 6
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], _DIGEST_NAMES)

    schema = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    return formatted.select("conv_id", "formatted", "loss_text").mapInArrow(digest, schema)


_DIGEST_NAMES = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
