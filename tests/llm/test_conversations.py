"""Tests for conversation repair. All turns are synthetic."""

import random
from itertools import product

import pytest

from creditloom.llm.conversations import (
    repair_conversations,
    build_repair_report,
    extract_repaired_turns,
)
from creditloom.llm.repair_grammar import END, FINISHED, START, EditCosts, ChartParser
from creditloom.runtime import checkpoint, create_local_df
from tests.llm import repair_by_search as search
from tests.llm.made_up_corpus import bag

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ["user", "assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\x0b\x0c\r\n",
    "Same.",
    "Cut off",
    "Asked? \x0b\n",
    "Ends in a wide space. ",
    "😀!",
]


def generate_turns(conv_id, length, rng):
    return [
        (
            conv_id,
            rng.choice([2 * position, 2 * position, 2 * position + 1, 7, None]),
            rng.choice(ROLES),
            rng.choice(
                [
                    rng.choice(EDGE_CASE_TEXTS),
                    f"Turn {position}.",
                    f"Turn {rng.randrange(length)}!",
                ]
            ),
        )
        for position in range(length)
    ]


def test_chart_parser_minimises_cost_and_breaks_ties_lexicographically():
    rng = random.Random(0)
    parser = ChartParser(EditCosts())
    sequences = [
        "".join(symbols)
        for length in range(4)
        for symbols in product("suaoSUAOx", repeat=length)
    ]
    sequences += [
        "".join(rng.choices("suauauaoSUAOx", k=rng.randint(4, 40))) for _ in range(60)
    ] + ["ua" * 80 + "u"]
    for sequence in sequences:
        faults = [
            "blank" if symbol == "x" else "truncated" if symbol.isupper() else None
            for symbol in sequence
        ]
        expected = search.find_min_cost_repair(
            [(0, symbol.lower(), "") for symbol in sequence], faults
        )
        assert parser.parse(sequence + END)[START, FINISHED] == expected[:2], sequence


def test_edit_costs_determine_the_chosen_repair():
    def parse_with_costs(**costs):
        return ChartParser(EditCosts(**costs)).parse("uua" + END)[START, FINISHED]

    assert (
        parse_with_costs(),
        parse_with_costs(insert=9),
        parse_with_costs(insert=3),
    ) == ((2, "KIKK"), (3, "DKK"), (3, "DKK"))
    with pytest.raises(ValueError, match="negative"):
        EditCosts(insert=-1)


def test_repairs_example_conversation(spark):
    turns = [
        (0, "system", "Help."),
        (1, "user", "Hi?"),
        (2, "user", "Hi?"),
        (4, "user", "Hello"),
        (5, "user", "So?"),
    ]
    (row,) = repair_conversations(
        create_local_df(spark, [(1, *turn) for turn in turns], SCHEMA)
    ).collect()
    # KKDRKI also costs 8, but loses the lexicographic tie-break.
    assert row[:-1] == (1, 0, True, 1, 0, 1, 1, 3, 8, "KKDDR")
    assert row.repaired == [*turns[:2], (5, "assistant", "So?")]


@pytest.mark.parametrize("section_turns", [512, 5])
def test_repair_of_edge_case_rows_is_independent_of_section_size(spark, section_turns):
    rng = random.Random(1)
    rows = [
        row
        for conv_id in [*range(60), None]
        for row in generate_turns(conv_id, rng.randint(1, 11), rng)
    ]
    rows += [*generate_turns(100, 90, rng), *rows[:9], *[(101, None, None, None)] * 12]
    rows += [
        (102, 1, "user", "very long " * 200_000),
        (102, 2**40, "assistant", "Yes."),
    ]
    conflicting_cols = (
        f"1 AS {name}"
        for name in (
            "id",
            "section",
            "place",
            "seen",
            "cell",
            "audit",
            "n_turns",
            "turns",
        )
    )
    turns = (
        create_local_df(spark, rows, SCHEMA)
        .repartition(3)
        .selectExpr("*", *conflicting_cols)
    )

    sections = checkpoint(repair_conversations(turns, section_turns=section_turns))
    expected = search.group_and_sort_turns(rows)
    assert bag(build_repair_report(sections)) == bag(
        search.expected_report_row(*conversation) for conversation in expected.items()
    )
    conv_sections = sections.filter("conv_id = 100").orderBy("section").collect()
    assert len(conv_sections) == -(-90 // section_turns)
    repaired = search.find_min_cost_repair(
        expected[100], search.detect_faults(expected[100])
    )[2]
    assert [
        tuple(turn) for section in conv_sections for turn in section.repaired
    ] == list(repaired)
    assert bag(extract_repaired_turns(sections)) == bag(
        (conv_id, position, role, text, given_turn)
        for conv_id, conv_turns in expected.items()
        for position, (given_turn, role, text) in enumerate(
            search.find_min_cost_repair(conv_turns, search.detect_faults(conv_turns))[2]
        )
    )


def test_skewed_conversation_is_repaired_in_bounded_sections(spark):
    role = "IF(id % 2 = 0, 'user', 'assistant') AS role"
    text = "concat('Turn ', id, '.') AS text"
    turns = (
        spark.range(40_000)
        .filter("id != 25001")
        .selectExpr("1L AS conv_id", "id AS turn", role, text)
    )
    sections = checkpoint(repair_conversations(turns))
    assert sections.selectExpr("max(size(repaired))").first()[0] == 513
    (row,) = build_repair_report(sections).collect()
    assert (row.gaps, row.illegal, row.cost, row.audit) == (
        1,
        1,
        2,
        "K" * 25_001 + "I" + "K" * 14_998,
    )
    renumbered = extract_repaired_turns(sections)
    assert bag(renumbered.filter("NOT turn <=> given_turn")) == bag(
        [(1, 25_001, "assistant", "", None)]
    )


def test_handles_empty_table(spark):
    sections = repair_conversations(create_local_df(spark, [], SCHEMA))
    assert not bag(build_repair_report(sections)) and not bag(
        extract_repaired_turns(sections)
    )
