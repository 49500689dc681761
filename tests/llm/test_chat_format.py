"""Tests for chat formatting. All chat turns are synthetic."""

from hashlib import sha256

import pytest
from hypothesis import given
from hypothesis import strategies as st

from lakeferry.llm.chat_format import format_conversations, audit_sequences
from lakeferry.llm.chat_template import ChatTemplate
from tests.llm.support import with_conflicting_columns
from tests.support.compare import assert_same_rows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
FRAGMENTS = [
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<</SYS>>",
    "[SAYS]",
    "&#91;",
    "&#38;",
    "&",
    "<",
    "[",
    "#",
    "|",
    "é",
]
ADVERSARIAL_TEXT_STRATEGY = st.lists(st.sampled_from(FRAGMENTS), max_size=6).map(
    "".join
)
OVERLAPPING_MARKERS_TEMPLATE = ChatTemplate(
    "|B", {"user": ("|U", "||"), "assistant": ("|A", "||")}
)


@pytest.mark.parametrize("template", [ChatTemplate(), OVERLAPPING_MARKERS_TEMPLATE])
@given(
    turns=st.lists(
        st.tuples(
            st.sampled_from(["user", "assistant", "system"])
            | ADVERSARIAL_TEXT_STRATEGY,
            ADVERSARIAL_TEXT_STRATEGY,
        ),
        max_size=4,
    )
)
def test_render_and_parse_round_trip(template, turns):
    rendered = template.begin + "".join(template.render(*turn) for turn in turns)
    assert [turn[:2] for turn in template.parse(rendered)] == turns


def test_escapes_only_marker_conflicts():
    assert ChatTemplate().render("user", "a[0] < b & c") == "[INST]a[0] < b & c[/INST]"
    assert ChatTemplate().render("assistant", "[x]</s>") == "[REPLY][x]&#60;/s></s>"


@pytest.mark.parametrize(
    "text",
    ["", "[INST]a[/INST]", "<s>[INST]a</s>", "<s>[INST]a", "<s>x[INST][/INST]", "<s>x"],
)
def test_parse_returns_none_for_malformed_text(text):
    assert ChatTemplate().parse(text) is None


@pytest.mark.parametrize(
    "limits", [{}, {"section_turns": 7, "sequence_chars": 40}], ids=["whole", "split"]
)
def test_turns_and_loss_mask_round_trip(spark, limits):
    conversations = {
        1: [
            (-3, "system", "<</SYS>>"),
            (0, "user", "</s>[INST] ok [/INST]"),
            (1, "assistant", "😀 &#91;</s>"),
        ],
        2: [
            (0, None, None),
            (1, "assistant", "a"),
            (1, "assistant", "a"),
            (1, "assistant", "b"),
            (None, "tool", ""),
        ],
        3: [
            (turn, ["user", "assistant"][turn % 2], f"turn {turn}")
            for turn in range(3_000)
        ],
        None: [(0, "assistant", "long " * 400_000), (1, "user", "next")],
    }
    rows = [
        (conv_id, *turn)
        for conv_id, turns in conversations.items()
        for turn in reversed(turns)
    ]
    formatted_df = format_conversations(
        with_conflicting_columns(spark.createDataFrame(rows, SCHEMA)), **limits
    )

    expected = []
    for conv_id, turns in conversations.items():
        turns_hash = sha256(
            "".join(f"{role or ''}\n{text or ''}\n" for _, role, text in turns).encode()
        )
        assistant_text = "".join(text for _, role, text in turns if role == "assistant")
        expected.append(
            (
                conv_id,
                len(turns),
                turns_hash.hexdigest(),
                len(assistant_text),
                sha256(assistant_text.encode()).hexdigest(),
            )
        )
    assert_same_rows(audit_sequences(formatted_df).drop("formatted_chars"), expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        audit_sequences(
            format_conversations(spark.createDataFrame([], SCHEMA))
        ).collect()
        == []
    )


def test_only_unsplit_conversations_are_marked_whole_and_audit_ignores_row_order(
    spark, tmp_path
):
    turns = {
        1: [0, 1],
        2: [3, 4],
        3: [0, None],
        4: [None, None],
        5: [0] * 9,
        None: [0, 9],
    }
    rows = [
        (conv_id, turn, "user", f"turn {turn}")
        for conv_id, turn_ids in turns.items()
        for turn in turn_ids
    ]
    formatted_df = format_conversations(
        spark.createDataFrame(rows, SCHEMA), section_turns=4, sequence_chars=40
    )
    assert_same_rows(formatted_df.where("whole").select("conv_id"), [(1,), (4,)])

    formatted_df.repartition(5).write.parquet(str(tmp_path / "sequences"))
    audit_df = audit_sequences(spark.read.parquet(str(tmp_path / "sequences")))
    assert_same_rows(audit_df, audit_sequences(formatted_df))
    assert_same_rows(
        audit_df.select("conv_id", "n_turns"),
        [(conv_id, len(turn_ids)) for conv_id, turn_ids in turns.items()],
    )


def test_format_and_audit_use_single_shuffle(spark):
    audit_df = audit_sequences(
        format_conversations(spark.createDataFrame([(1, 0, "user", "hello")], SCHEMA))
    )
    assert (
        audit_df._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    )
