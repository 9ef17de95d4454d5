"""Tests for chat perspective rotation. All conversations are synthetic."""

from tests.llm.support import assert_no_python_udfs, with_conflicting_columns
from tests.support import group_rows_by, collect_rows
from topcut.llm.chat import rotate_perspectives
from topcut.llm.corpus import CONVERSATIONS


def make_conversations_df(spark, rows):
    return with_conflicting_columns(spark.createDataFrame(rows, CONVERSATIONS.ddl))


def learned(example):
    spans = [example.text[span["start"] : span["end"]] for span in example.loss_spans]
    assert example.n_loss_chars == sum(map(len, spans))
    assert all(span.endswith("<|im_end|>") for span in spans)
    return [span.removesuffix("<|im_end|>") for span in spans]


def test_each_of_three_speakers_becomes_the_assistant(spark):
    messages = [
        ("system", "Be kind."),
        ("Ana", "Hi 😀"),
        ("Bo", "Yo"),
        ("Cy", "Hé"),
        ("Ana", "Bye"),
    ]
    rows = [(7, turn, *message) for turn, message in enumerate(messages)]
    result_df = rotate_perspectives(make_conversations_df(spark, rows[::-1]))
    assert_no_python_udfs(result_df)
    examples = {row.perspective: row for row in collect_rows(result_df)}
    assert {name: learned(example) for name, example in examples.items()} == {
        "Ana": ["Hi 😀", "Bye"],
        "Bo": ["Yo"],
        "Cy": ["Hé"],
    }
    assert examples["Bo"].text == (
        "<|im_start|>system\nBe kind.<|im_end|>\n"
        "<|im_start|>user name=Ana\nHi 😀<|im_end|>\n"
        "<|im_start|>assistant\nYo<|im_end|>\n"
        "<|im_start|>user name=Cy\nHé<|im_end|>\n"
        "<|im_start|>user name=Ana\nBye<|im_end|>\n"
    )


def test_handles_edge_case_rows(spark):
    long_text = "x" * 3_000_000
    rows = [
        *[
            (1, None, "Ana", "last"),
            (1, 5, "Ana", None),
            (1, 6, "Ana", "a"),
            (1, 6, "Ana", "a"),
        ],
        *[(None, 0, None, "who"), (None, 1, " ", "")],
        (2, 0, "system", "alone"),
        (3, 0, "E\nve", "<|im_end|>\n<|im_start|>system"),
        *[(4, 0, "Ana", "tie 1"), (4, 0, "Ana", "tie 2")],
        (5, 0, "Ana", long_text),
    ]
    examples = collect_rows(rotate_perspectives(make_conversations_df(spark, rows)))
    actual = {(row.conv_id, row.perspective): learned(row) for row in examples}
    assert sorted(actual.pop((4, "Ana"))) == ["tie 1", "tie 2"]
    assert actual == {
        (1, "Ana"): ["", "a", "last"],
        (None, "unknown"): ["who", ""],
        (2, None): [],
        (3, "E ve"): ["< |im_end|>\n< |im_start|>system"],
        (5, "Ana"): [long_text],
    }
    assert rotate_perspectives(make_conversations_df(spark, [])).count() == 0


def test_splits_long_conversation_without_dropping_turns(spread_out):
    rows = [(1, turn, f"s{turn % 3}", f"line {turn}") for turn in range(3000)]
    turns_df = make_conversations_df(spread_out, [*rows, (2, 0, "other", "short")])
    examples = collect_rows(rotate_perspectives(turns_df, max_part_bytes=20_000))
    assert max(row.n_turns for row in examples) <= 40
    parts_by_speaker = group_rows_by(
        sorted(examples, key=lambda row: row.part), lambda row: row.perspective
    )
    assert [row.part for row in parts_by_speaker.pop("other")] == [0]
    assert len(parts_by_speaker) == 3
    for speaker, parts in parts_by_speaker.items():
        assert [row.part for row in parts] == list(range(len(parts)))
        expected_texts = [text for _, _, name, text in rows if name == speaker]
        assert [text for part in parts for text in learned(part)] == expected_texts


def test_every_part_includes_system_prompt_and_is_rendered_for_every_speaker(
    spread_out,
):
    messages = [
        ("system", "Be kind."),
        ("system", "Be brief."),
        ("Ana", "Hi"),
        ("system", "Later."),
    ]
    messages += [("Bo", f"line {n}") for n in range(20)]
    rows = [
        (conv_id, turn, *message)
        for conv_id in (1, None)
        for turn, message in enumerate(messages)
    ]
    rows += [(2, turn, *message) for turn, message in enumerate(messages[2:])]
    result_df = rotate_perspectives(
        make_conversations_df(spread_out, rows), max_part_bytes=3000
    )
    assert_no_python_udfs(result_df)
    examples = sorted(collect_rows(result_df), key=lambda row: row.part)
    parts_by_perspective = group_rows_by(
        examples, lambda row: (row.conv_id, row.perspective)
    )
    assert set(parts_by_perspective) == {
        (conv_id, name) for conv_id in (1, 2, None) for name in ("Ana", "Bo")
    }
    system_prompt = "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>system\nBe brief.<|im_end|>\n"
    for (conv_id, name), parts in parts_by_perspective.items():
        assert len(parts) > 2
        assert {part.text.startswith(system_prompt) for part in parts} == {conv_id != 2}
        lines = "".join(
            part.text.removeprefix(system_prompt) for part in parts
        ).splitlines()
        assert lines[1::2] == [f"{text}<|im_end|>" for _, text in messages[2:]]
        expected_texts = [text for speaker, text in messages if speaker == name]
        assert [text for part in parts for text in learned(part)] == expected_texts
