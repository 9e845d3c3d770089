"""Tests for dialogue perspective rotation against hand-written expected output. All chat turns are synthetic."""

import pandas as pd

from casalens.llm import jobs
from casalens.llm.perspectives import rotate_perspectives
from tests.llm.texts import CONFLICTING_COLUMNS, has_native_plan

END_OF_TURN = "<|im_end|>"


def turns(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, speaker string, text string"
    ).coalesce(2)
    return df.selectExpr("*", *(f"1 AS {name}" for name in CONFLICTING_COLUMNS))


def get_loss_span_texts(view) -> list[str]:
    return [view.text[span.start : span.end] for span in view.loss_spans]


def test_each_of_three_speakers_becomes_the_assistant(spark):
    rows = [
        (1, 3, "Cy Lee", "Me too"),
        (1, 0, "system", "Be kind"),
        (1, 1, "Ana", "Hi 😀"),
        (1, 2, "Bo", "Hello"),
    ]
    rows.append((1, 4, "Bo", END_OF_TURN))
    views = {
        view.perspective: view
        for view in rotate_perspectives(turns(spark, rows)).collect()
    }
    assert set(views) == {"Ana", "Bo", "Cy Lee"}
    assert views["Bo"].text == (
        "<|im_start|>system\nBe kind<|im_end|>\n"
        "<|im_start|>user name=Ana\nHi 😀<|im_end|>\n"
        "<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>user name=Cy_Lee\nMe too<|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|><|im_end|>\n"
    )
    assert (
        get_loss_span_texts(views["Bo"]) == [f"Hello{END_OF_TURN}", END_OF_TURN * 2]
        and views["Bo"].n_loss_chars == 35
    )
    assert get_loss_span_texts(views["Ana"]) == [
        f"Hi 😀{END_OF_TURN}"
    ] and get_loss_span_texts(views["Cy Lee"]) == [f"Me too{END_OF_TURN}"]


def test_loss_spans_cover_each_non_system_sample_turn_exactly_once(spark, sample):
    views = jobs.chat_perspectives(spark, sample)
    input_turns = (
        pd.read_parquet(f"{sample}/conversations.parquet")
        .sort_values("turn")
        .query("role != 'system'")
    )
    expected = (
        (input_turns.text + END_OF_TURN)
        .groupby([input_turns.conv_id, input_turns.role])
        .agg(list)
        .to_dict()
    )
    assert {
        (view.conv_id, view.perspective): get_loss_span_texts(view)
        for view in views.collect()
    } == expected
    assert has_native_plan(views)


def test_splits_long_conversation_into_complete_ordered_episodes(spark, as_if_large):
    rows = [(None, 1000 * (i // 3), "Ana", f"{i:03}") for i in range(95)] + [
        (2, 0, "Bo", "short")
    ]
    views = (
        rotate_perspectives(turns(spark, rows[::-1]), max_turns=10)
        .orderBy("conv_id", "episode")
        .collect()
    )
    assert [view.n_turns for view in views] == [10] * 9 + [5, 1]
    assert [text for view in views for text in get_loss_span_texts(view)] == [
        row[3] + END_OF_TURN for row in rows
    ]


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "z" * 500_000
    rows = [
        (1, None, None, None),
        (1, 5, " ", long_text),
        (1, 5, "Bo", ""),
        (1, 5, "Bo", ""),
        (2, 0, "system", "Alone"),
    ]
    views = rotate_perspectives(turns(spark, rows)).collect()
    assert {view.perspective: get_loss_span_texts(view) for view in views} == {
        "unknown": [END_OF_TURN, long_text + END_OF_TURN],
        "Bo": [END_OF_TURN, END_OF_TURN],
        None: [],
    }
    assert rotate_perspectives(turns(spark, [])).isEmpty()
