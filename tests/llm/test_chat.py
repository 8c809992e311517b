import random

from tests.llm.corpus import make_df, read_table_rows, with_conflicting_columns
from tests.support import rows
from windowaudit.llm.chat import ChatTemplate, deduplicate_and_render
from windowaudit.llm.jobs import render_conversations

# All conversation turns in this file are synthetic.
PLAIN_TEMPLATE = ChatTemplate("", ":", ";")


def make_turns_df(spark, turns):
    return with_conflicting_columns(
        make_df(
            spark, turns, conv_id="int64", turn="int64", role="string", text="string"
        )
    )


def test_drops_duplicate_and_prefix_conversations_across_parts(spark):
    rng = random.Random(10)
    chats = {
        n: [(rng.choice("uua"), rng.choice("xxxy")) for _ in range(rng.randint(1, 7))]
        for n in range(300)
    }
    turns = [
        (conv_id, i * (1 + conv_id % 3), *turn)
        for conv_id, chat in chats.items()
        for i, turn in enumerate(chat)
    ]
    rng.shuffle(turns)
    expected = {}
    for conv_id, chat in chats.items():
        duplicate_ids = [other_id for other_id in chats if chats[other_id] == chat]
        if conv_id == duplicate_ids[0] and not any(
            other[:-1][: len(chat)] == chat for other in chats.values()
        ):
            expected[conv_id, len(chat), len(duplicate_ids)] = "".join(
                f"{role}:{text};" for role, text in chat
            )

    actual = {}
    for conv_id, _, n_turns, n_copies, text in rows(
        deduplicate_and_render(
            make_turns_df(spark, turns), PLAIN_TEMPLATE, part_turns=4
        )
    ):
        actual[conv_id, n_turns, n_copies] = (
            actual.get((conv_id, n_turns, n_copies), "") + text
        )
    assert actual == expected and 20 < len(expected) < 200


def test_handles_edge_case_turns(spark):
    long_text = "word " * 200_000
    turns = [
        (1, 0, "user", "hi"),
        (1, 0, "user", "hi"),
        (1, None, None, None),
        (1, -1, "system", ""),
    ]
    turns += [
        (2, 5, "unknown", ""),
        (3, 0, "ab", "c"),
        (4, 0, "a", "bc"),
        (5, 0, "user", long_text),
    ]
    turns += [
        (None, 0, "u", "x"),
        (6, 0, "u", "p"),
        (6, 0, "u", "q"),
        (7, 1, "u", "q"),
        (7, 1, "u", "p"),
    ]
    *actual, tied_row = rows(
        deduplicate_and_render(make_turns_df(spark, turns), PLAIN_TEMPLATE)
    )
    assert actual == [
        (1, 0, 3, 1, "unknown:;system:;user:hi;"),
        (3, 0, 1, 1, "ab:c;"),
        (4, 0, 1, 1, "a:bc;"),
        (5, 0, 1, 1, f"user:{long_text};"),
    ]
    assert tied_row in [(6, 0, 2, 2, "u:p;u:q;"), (6, 0, 2, 2, "u:q;u:p;")]


def test_empty_table(spark):
    assert rows(deduplicate_and_render(make_turns_df(spark, []))) == []


def test_job_renders_chatml(spark, small_feed):
    expected = {}
    for conv_id, _, role, text in sorted(
        read_table_rows(small_feed, "conversations", "conv_id", "turn", "role", "text")
    ):
        expected[conv_id] = (
            expected.get(conv_id, "") + f"<|im_start|>{role}\n{text}<|im_end|>\n"
        )
    assert (
        dict(rows(render_conversations(spark, small_feed), "conv_id", "text"))
        == expected
    )
