"""Test conversation repair against a reference search over edit scripts, using synthetic turns."""

import hashlib
import random
from itertools import groupby, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit

from gridloom.llm import conversations
from gridloom.llm.conversations import repair_conversations, transcript_digests
from gridloom.llm.role_parser import EditCosts, RoleParser
from tests.frames import collect_rows
from tests.llm.corpora import make_table_df, with_clashing_columns
from tests.llm.plain_repair import expected_repair, min_cost_repair, find_violations


def random_rows(conv_id: int | None, length: int) -> list[tuple]:
    rng, rows = random.Random(str(conv_id)), []
    for turn in range(length):
        role = rng.choice(
            [*[("user", "assistant")[turn % 2]] * 4, "user", "system", "tool", None]
        )
        text = rng.choice(
            [*[f"Line {turn}."] * 5, f"cut {turn}", "Again!\n", " \t", "", None]
        )
        turn_number = rng.choice([*[2 * turn] * 8, 2 * turn + 2, None])
        rows += [(conv_id, turn_number, role, text)] * rng.choice([1, 1, 1, 1, 3])
    return rows


def assert_repaired(result: conversations.RepairResult, rows: list[tuple]) -> None:
    reports = {row[0]: row[1:] for row in collect_rows(result.report)}
    turns = {
        key: list(group)
        for key, group in groupby(collect_rows(result.turns), lambda row: row[0])
    }
    digests = dict(transcript_digests(result.turns).collect())
    assert reports.keys() == {row[0] for row in rows}
    assert digests.keys() == turns.keys()
    for conv_id, report in reports.items():
        expected_report, repaired = expected_repair(
            [row[1:] for row in rows if row[0] == conv_id]
        )
        assert report == expected_report
        expected_turns = [(turn, *message) for turn, message in enumerate(repaired)]
        assert [row[1:4] for row in turns.get(conv_id, [])] == expected_turns
        if repaired:
            transcript = "\n".join(map(":".join, repaired))
            assert digests[conv_id] == hashlib.sha256(transcript.encode()).hexdigest()


def test_parser_finds_min_cost_edit_script_for_all_short_sequences():
    parser = RoleParser()
    templates = [
        *product(["system", "user", "assistant", "tool"], ["{}.", "{}"]),
        ("user", ""),
    ]
    for sequence in (
        sequence
        for length in range(4)
        for sequence in product(templates, repeat=length)
    ):
        rows = [
            (turn, role, text.format(turn))
            for turn, (role, text) in enumerate(sequence)
        ]
        [best] = parser.parse(
            zip((role[0] for role, _ in sequence), find_violations(rows))
        ).values()
        assert (best.cost, best.audit) == min_cost_repair(rows)[:2]


def test_edit_costs_determine_chosen_edits():
    tokens = [("u", None), ("u", None), ("a", None)]
    for costs, audit in ((EditCosts(), "KIKK"), (EditCosts(delete=2), "DKK")):
        assert [best.audit for best in RoleParser(costs).parse(tokens).values()] == [
            audit
        ]
    with pytest.raises(ValueError):
        EditCosts(insert=0)


def test_repairs_example_conversation(spark):
    turns = [
        (0, "system", "Be brief."),
        (1, "user", "Hi"),
        (1, "user", "Hi"),
        (4, "tool", "Hello!"),
    ]
    df = make_table_df(
        spark, "conversations", [(7, *row) for row in [*turns, (5, "user", "Bye.")]]
    )
    result = repair_conversations(df)
    assert collect_rows(result.report) == [(7, 2, 0, 1, 1, 3, 8, "KKDRKI")]
    assert collect_rows(result.turns.drop("conv_id")) == [
        (0, "system", "Be brief.", "K", 0),
        (1, "user", "Hi", "K", 1),
        (2, "assistant", "Hello!", "R", 4),
        (3, "user", "Bye.", "K", 5),
        (4, "assistant", "", "I", None),
    ]


@pytest.mark.parametrize("segment_rows", [1, 7, 4096])
def test_repair_is_independent_of_segment_size(spark, nothing_is_small, segment_rows):
    lengths = {**{n: 1 + n % 9 for n in range(120)}, None: 12, -5: 90}
    rows = [
        row
        for conv_id, length in lengths.items()
        for row in random_rows(conv_id, length)
    ]
    df = make_table_df(spark, "conversations", random.Random(0).sample(rows, len(rows)))
    assert_repaired(repair_conversations(df, segment_rows=segment_rows), rows)


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None, None),
        (2, None, "user", "b?"),
        (2, None, "user", "a. "),
        (3, -3, "upset", "long " * 400_000 + "end!\v\f\r"),
        (3, 9, "Assistant", "Да."),
        *(
            (4, turn, role, f"{turn}.")
            for turn, role in enumerate(["E", "X", "$", "C"])
        ),
        (5, 0, "system", "Alone."),
    ]
    df = with_clashing_columns(make_table_df(spark, "conversations", rows))
    assert_repaired(repair_conversations(df.withColumn("fault", lit(1))), rows)


def test_rows_with_same_turn_and_role_are_ordered_by_full_text(spark):
    texts = ["same opening " * 500 + f"{n}{'.' * (n % 2)}" for n in range(8)]
    rows = [
        (conv_id, turn, "user", t)
        for conv_id, turn in ((1, 0), (None, None))
        for t in texts
    ]
    rows += [(1, 1, "user", texts[3]), (1, 2, "assistant", "Done.")]
    assert_repaired(
        repair_conversations(make_table_df(spark, "conversations", rows[::-1])), rows
    )


def test_gap_count_is_null_on_int64_overflow(spark):
    df = make_table_df(
        spark, "conversations", [(0, -(2**63), "u", "a."), (0, 2**63 - 1, "a", "b.")]
    )
    assert collect_rows(repair_conversations(df).report) == [
        (0, None, 0, 0, 0, 0, 0, "KK")
    ]


def test_long_conversation_is_parsed_in_bounded_segments(spark, monkeypatch):
    segment_sizes = []
    original_edit = conversations._edit

    def edit_spy(segments, parser):
        segment_sizes.extend(
            size for (size,) in segments.select(F.size("rows")).collect()
        )
        return original_edit(segments, parser)

    monkeypatch.setattr(conversations, "_edit", edit_spy)
    role_expr = "if(id % 2 = 0, 'user', 'assistant') AS role"
    df = (
        spark.range(20_000)
        .filter("id <> 9001")
        .selectExpr("1L AS conv_id", "id AS turn", role_expr)
    )
    result = repair_conversations(df.withColumn("text", concat("turn", lit("."))))
    assert collect_rows(result.report) == [
        (1, 1, 0, 0, 0, 1, 2, "K" * 9001 + "I" + "K" * 10_998)
    ]
    assert max(segment_sizes) <= 4096 and sum(segment_sizes) == 19_999


def test_handles_empty_table(spark):
    assert_repaired(repair_conversations(make_table_df(spark, "conversations", [])), [])
