"""Formats conversations as training sequences, validated by a render/parse round trip."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeferry.functions.arithmetic import int_div
from lakeferry.llm.batches import Columns, map_batches, slice_text_batches, transposed
from lakeferry.llm.chat_template import ChatTemplate
from lakeferry.scaling import join_null_safe, broadcast_if_small_with_metrics

_SEQUENCE_SCHEMA = """conv_id bigint, section bigint, part int, n_turns int, text string,
    loss_spans array<struct<start: bigint, end: bigint>>"""
_SUMMARY_SCHEMA = """conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string,
    formatted_chars bigint"""
_ROWS_PER_BATCH = 64


def format_conversations(
    conversations: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    section_turns: int = 1024,
    sequence_chars: int = 1 << 20,
) -> DataFrame:
    """Render sequences with ``conv_id``, ``section``, ``part``, ``n_turns``, ``text`` and ``loss_spans``.

    Loss spans are code point offsets that cover exactly the text of the ``template.learner`` role.
    A conversation normally becomes one sequence, flagged as ``whole``. Oversized conversations are
    partitioned across tasks into sections of ``section_turns`` turn numbers, and a new part starts at the
    first turn after reaching ``sequence_chars``. Turns are never truncated or dropped.

    Rows are ordered by ``turn`` with nulls last, then by role and text. Duplicate rows are kept as repeated
    turns. A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input returns an empty result.
    """
    turns = conversations.select(
        F.col("conv_id").cast("bigint"),
        int_div(F.col("turn").cast("bigint"), section_turns).alias("section"),
        "turn",
        *[
            F.expr(f"make_valid_utf8(coalesce(string({name}), '')) AS {name}")
            for name in ("role", "text")
        ],
    )

    def build_sequences(df: DataFrame, whole: bool) -> DataFrame:
        sorted_df = df.repartition("conv_id", "section").sortWithinPartitions(
            "conv_id", "section", F.asc_nulls_last("turn"), "role", "text"
        )
        rendered_df = map_batches(
            sorted_df.drop("turn"),
            partial(_format_batches, template, sequence_chars),
            _SEQUENCE_SCHEMA,
        )
        return rendered_df.withColumn("whole", F.lit(whole))

    oversized_ids, metrics = broadcast_if_small_with_metrics(
        _find_oversized_conversations(turns, sequence_chars)
    )
    if not metrics["rows"]:
        return build_sequences(turns, whole=True)
    # The `whole` flag is a literal in each branch, so filtering on it prunes the other branch.
    regular_df, oversized_df = (
        join_null_safe(turns, oversized_ids, ["conv_id"], how)
        for how in ("left_anti", "left_semi")
    )
    return build_sequences(regular_df, whole=True).union(
        build_sequences(oversized_df, whole=False)
    )


def audit_sequences(
    sequences: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return one audit row per conversation, computed only from the formatted text and loss spans.

    ``turns_sha256`` hashes the role and text, each followed by a line feed, of the ``n_turns`` parsed turns.
    ``loss_chars`` and ``loss_sha256`` describe the unescaped text under the loss mask. Conversations flagged
    as ``whole`` need no extra shuffle. Hashing is sequential, so the sequences of any other conversation
    are streamed through a single task without being held in memory.
    """
    split_df = sequences.where("NOT whole").repartition("conv_id")
    sorted_df = split_df.sortWithinPartitions(
        "conv_id", F.asc_nulls_last("section"), "part"
    )
    combined_df = (
        sequences.where("whole")
        .union(sorted_df)
        .select("conv_id", "text", "loss_spans")
    )
    return map_batches(
        combined_df, partial(_summarize_batches, template), _SUMMARY_SCHEMA
    )


def _find_oversized_conversations(turns: DataFrame, sequence_chars: int) -> DataFrame:
    """Return the ``conv_id`` of each conversation that may need more than one sequence."""
    has_multiple_sections = F.expr(
        "min(section) < max(section) OR count(section) BETWEEN 1 AND count(*) - 1"
    )
    size_bytes = F.sum(F.octet_length("role") + F.octet_length("text") + 1)
    flagged_df = turns.groupBy("conv_id").agg(
        (has_multiple_sections | (size_bytes > sequence_chars)).alias("huge")
    )
    return flagged_df.where("huge").select("conv_id")


def _format_batches(
    template: ChatTemplate, sequence_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    sequences = (
        (*section_key, part, *_render_sequence(template, turns))
        for section_key, rows in groupby(_iter_rows(batches), itemgetter(0, 1))
        for part, turns in enumerate(
            _parts(map(itemgetter(2, 3), rows), sequence_chars)
        )
    )
    return map(transposed, batched(sequences, _ROWS_PER_BATCH))


def _parts(
    turns: Iterable[tuple[str, str]], sequence_chars: int
) -> Iterator[list[tuple[str, str]]]:
    part, size = [], 0
    for role, text in turns:
        if size >= sequence_chars:
            yield part
            part, size = [], 0
        part.append((role, text))
        size += len(role) + len(text) + 1
    yield part


def _render_sequence(template: ChatTemplate, turns: list[tuple[str, str]]) -> tuple:
    """Render turns, then parse the full text to validate the round trip and derive the loss spans."""
    text = template.begin + "".join(template.render(*turn) for turn in turns)
    parsed = template.parse(text) or []
    if [turn[:2] for turn in parsed] != turns:
        raise ValueError(
            "the template's control strings are ambiguous where two turns meet"
        )
    return (
        len(turns),
        text,
        [(turn.start, turn.end) for turn in parsed if turn.role == template.learner],
    )


def _summarize_batches(
    template: ChatTemplate, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    summaries = (
        (conv_id, *_summarize_conversation(template, rows))
        for conv_id, rows in groupby(_iter_rows(batches), itemgetter(0))
    )
    return map(transposed, batched(summaries, _ROWS_PER_BATCH))


def _summarize_conversation(
    template: ChatTemplate, sequences: Iterable[tuple]
) -> tuple:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    turn_count = loss_chars = formatted_chars = 0
    for conv_id, text, spans in sequences:
        turns = template.parse(text)
        if turns is None:
            raise ValueError(f"conversation {conv_id} doesn't follow the template")
        loss_text = "".join(
            template.unescape(text[span["start"] : span["end"]]) for span in spans
        )
        turns_digest.update(
            "".join(f"{turn.role}\n{turn.text}\n" for turn in turns).encode()
        )
        loss_digest.update(loss_text.encode())
        turn_count += len(turns)
        loss_chars += len(loss_text)
        formatted_chars += len(text)
    return (
        turn_count,
        turns_digest.hexdigest(),
        loss_chars,
        loss_digest.hexdigest(),
        formatted_chars,
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in slice_text_batches(batches):
        yield from zip(*batch.to_pydict().values())
