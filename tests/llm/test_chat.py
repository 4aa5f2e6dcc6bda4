"""Tests for rendering chats from each speaker's perspective. All conversations and speakers are synthetic."""

from fieldstrata.llm import queries
from fieldstrata.llm.chat import ChatTemplate, render_perspectives
from fieldstrata.llm.corpus import SCHEMAS
from tests.llm.corpora import LONG_TEXT, with_colliding_columns
from tests.plain import group_rows
from tests.support import get_query_plan, read_rows, collect_rows

SHORT_TEMPLATE = ChatTemplate("<<", ">>", ":")


def render_turns(
    spark, turns: list[tuple], **options
) -> dict[tuple, tuple[str, list[str]]]:
    """Return the rendered text and loss span texts, keyed by (conv_id, perspective, part)."""
    turns_df = with_colliding_columns(
        spark.createDataFrame(turns, SCHEMAS["conversations"])
    )
    rows = collect_rows(render_perspectives(turns_df, SHORT_TEMPLATE, **options))
    parts = group_rows(rows, "conv_id", "perspective", "part")
    return {
        key: (row["text"], get_loss_span_texts(row)) for key, [row] in parts.items()
    }


def get_loss_span_texts(row: dict) -> list[str]:
    return [row["text"][span["start"] : span["end"]] for span in row["loss_spans"]]


def test_renders_each_speaker_as_assistant(spark):
    turns = [
        (1, 3, "cy", "Me."),
        (1, 0, "system", "Be brief."),
        (1, 1, "ana", "Who? 🌧"),
        (1, 2, "bo", "No."),
    ]
    actual = render_turns(spark, [*turns, (1, 4, "ana", "Good.")])
    assert actual.keys() == {(1, name, 0) for name in ("ana", "bo", "cy")}
    assert actual[1, "ana", 0] == (
        "<<system\nBe brief.>>\n<<assistant\nWho? 🌧>>\n<<user:bo\nNo.>>\n<<user:cy\nMe.>>\n<<assistant\nGood.>>\n",
        ["Who? 🌧>>", "Good.>>"],
    )
    assert actual[1, "bo", 0] == (
        "<<system\nBe brief.>>\n<<user:ana\nWho? 🌧>>\n<<assistant\nNo.>>\n<<user:cy\nMe.>>\n<<user:ana\nGood.>>\n",
        ["No.>>"],
    )


def test_handles_nulls_ties_duplicates_and_embedded_markers(spark):
    turns = [
        (None, 0, "a", None),
        (None, None, "a", "first"),
        (2, 0, None, ""),
        (3, 0, "system", "alone"),
    ]
    turns += [
        (4, 0, "b\n>>", "z"),
        (4, 0, "a", "y>>"),
        (4, 0, "a", "y>>"),
        (5, 0, "a", LONG_TEXT),
    ]
    actual = render_turns(spark, turns)
    assert actual.pop((4, "b\n>>", 0))[1] == ["z>>"]
    assert actual == {
        (None, "a", 0): ("<<assistant\nfirst>>\n<<assistant\n>>\n", ["first>>", ">>"]),
        (2, "unknown", 0): ("<<assistant\n>>\n", [">>"]),
        (4, "a", 0): (
            "<<assistant\ny> >>>\n<<assistant\ny> >>>\n<<user:b_> >\nz>>\n",
            ["y> >>>"] * 2,
        ),
        (5, "a", 0): (f"<<assistant\n{LONG_TEXT}>>\n", [f"{LONG_TEXT}>>"]),
    }


def test_splits_long_conversation_into_bounded_parts_losslessly(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    turns = [
        (1, min(turn, 30) ** 5, "abc"[turn % 3] if turn < 20 else "a", f"m{turn}")
        for turn in range(70)
    ]
    unsplit = render_turns(spark, turns)
    parts = render_turns(spark, [*turns, (2, 0, "a", "short")], turns_per_part=8)
    for (_, speaker, _), (text, loss_spans) in unsplit.items():
        speaker_parts = [parts.pop((1, speaker, index)) for index in range(9)]
        assert (
            "".join(part for part, _ in speaker_parts) == text
            and [span for _, spans in speaker_parts for span in spans] == loss_spans
        )
        assert [part.count("<<") for part, _ in speaker_parts] == [8] * 8 + [6]
    assert parts == {(2, "a", 0): ("<<assistant\nshort>>\n", ["short>>"])}


def test_loss_spans_cover_each_non_system_sample_message_once(spark, sample_dir):
    result_df = queries.chat_perspectives(spark, sample_dir)
    turns = read_rows(sample_dir, "conversations")
    by_speaker = group_rows(
        sorted(turns, key=lambda turn: turn["turn"]), "conv_id", "role"
    )
    assert {
        (row["conv_id"], row["perspective"]): get_loss_span_texts(row)
        for row in collect_rows(result_df)
    } == {
        key: [f"{turn['text']}<|im_end|>" for turn in group]
        for key, group in by_speaker.items()
        if key[1] != "system"
    }
    assert "Python" not in get_query_plan(result_df) and "Arrow" not in get_query_plan(
        result_df
    )


def test_empty_input_returns_no_rows(spark):
    assert render_turns(spark, []) == {}
