"""Tests for which benchmark item variants count as contamination. Items and names are fictional."""

from functools import partial

import pytest
from pyspark.sql.functions import lit

from landfall.llm import decontamination
from landfall.llm.decontamination import flag_contamination, to_template
from tests.llm.corpus import (
    LONG_DOC_WORD_COUNT,
    collect_by_doc_id,
    create_documents_from_texts,
    create_edge_case_documents,
    collect_edge_case_results,
    generate_text,
    words,
)
from tests.made_up import columns

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market and buys {3} apples for {1}. If {1} gives {0} half of the "
    "apples, how many does {0} carry on the {2} {4} home?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Tom", "Ann", 5, 12, "km")
REWORDED_ITEM = QUESTION_TEMPLATE.format("Maria", "Li", 3, 20, "miles")
SHORT_ITEM = "What is the capital of Borduria?"


@pytest.fixture
def items(spark):
    texts = [
        BENCHMARK_ITEM,
        BENCHMARK_ITEM,
        SHORT_ITEM,
        "1 2 3 4 5 6 7 8 9",
        "Why not?",
        None,
        "",
    ]
    return columns(spark, item_id=[1, 1, 2, 3, 4, 5, 6], text=texts)


def test_replaces_names_numbers_and_units_with_typed_placeholders(spark):
    tokens = "The Émile ran 1,200.5 Miles and Two hours for $ 3 in a NASA day".split()
    (template,) = spark.range(1).select(to_template(lit(tokens))).first()
    assert " ".join(template) == (
        "the <name> ran <num> <unit> and <num> <unit> for <unit> <num> in a nasa day"
    )


@pytest.mark.parametrize("broadcast_windows", [0, 1000])
def test_flags_verbatim_and_reparameterised_items(
    spark, items, monkeypatch, configure, broadcast_windows
):
    broadcast_with_limit = partial(
        decontamination.broadcast_if_small, max_rows=broadcast_windows
    )
    monkeypatch.setattr(decontamination, "broadcast_if_small", broadcast_with_limit)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    cases = [
        (
            f"{generate_text(30, 1)} {BENCHMARK_ITEM}\n{generate_text(30, 2)}",
            [1],
            False,
        ),
        (BENCHMARK_ITEM.upper().replace(" ", " | "), [1], False),
        (QUESTION_TEMPLATE.format("Maria", "Li", "2.5", "thirty", "miles"), [1], True),
        (" ".join(BENCHMARK_ITEM.split()[:14]), [1], False),
        (f"{BENCHMARK_ITEM} {SHORT_ITEM.replace('Borduria', 'Arcadia')}", [1, 2], True),
        (REWORDED_ITEM.replace("If Li gives Maria", "If Bob gives Eve"), [], False),
        (REWORDED_ITEM.replace("Li", "Maria"), [], False),
        (REWORDED_ITEM.replace("the 3 miles", "the 9 miles"), [], False),
        # The same inconsistent substitutions, but next to verbatim spans of 14, 16 and 28 tokens.
        (BENCHMARK_ITEM.replace("If Ann gives Tom", "If Bob gives Eve"), [1], False),
        (QUESTION_TEMPLATE.format("Tom", "Tom", 5, 12, "km"), [1], False),
        (BENCHMARK_ITEM.replace("the 5 km", "the 9 km"), [1], False),
        (" ".join(BENCHMARK_ITEM.split()[:11]), [], False),
        ("9 8 7 6 5 4 3 2 1. Why not?", [], False),
        (generate_text(200, 3), [], False),
    ]
    rows = collect_by_doc_id(
        flag_contamination(
            create_documents_from_texts(spark, [case[0] for case in cases]), items
        )
    )
    actual = [
        (row.text, row.item_ids, row.reparameterised) for _, row in sorted(rows.items())
    ]
    assert actual == cases
    assert rows[0].matched_tokens == len(BENCHMARK_ITEM.split())


def test_matches_items_with_mostly_numbers_and_names(spark):
    race_template = "{} ran {} km, {} ran {} km and {} ran {} km. Who ran farthest?"
    arithmetic_item = "What is 12 + 35 - 7 * 4 / 2?"
    race_item = race_template.format("Tom", 5, "Ann", 7, "Bob", 9)
    squares = [str(n * n) for n in range(20)]
    items_df = columns(
        spark, item_id=[1, 2, 3], text=[arithmetic_item, race_item, " ".join(squares)]
    )
    cases = [
        (
            f"{generate_text(9, 1)} {arithmetic_item} {generate_text(9, 2)}",
            [1],
            7,
            False,
        ),
        (race_item, [2], 16, False),
        (race_item.title(), [2], 16, False),
        (race_template.format("Eve", 2, "Li", 3, "Max", 4), [2], 16, True),
        (", ".join(squares[3:16]), [3], 13, False),
        (", ".join(squares[3:15]), [], 0, False),
        (" ".join(reversed(squares)), [], 0, False),
        (race_template.format("Eve", 2, "Eve", 3, "Eve", 4), [], 0, False),
        ("What is 1, 2, 3, 4, 5?", [], 0, False),
    ]
    rows = collect_by_doc_id(
        flag_contamination(
            create_documents_from_texts(spark, [case[0] for case in cases]), items_df
        )
    )
    assert [(row.text, *row[-3:]) for _, row in sorted(rows.items())] == cases


def test_handles_edge_case_rows(spark):
    texts = [
        " ".join(words(LONG_DOC_WORD_COUNT, "long")[-20:]),
        generate_text(20, "twice"),
    ]
    items_df = columns(spark, item_id=[None, 2], text=texts)
    rows = collect_edge_case_results(
        flag_contamination(create_edge_case_documents(spark), items_df)
    )
    assert {case: row.item_ids for case, row in rows.items() if row.contaminated} == {
        "long": [],
        "repeated row": [2],
        "copy": [2],
        "copy without id": [2],
    }


def test_handles_empty_input(spark, items):
    assert (
        flag_contamination(create_documents_from_texts(spark, []), items).collect()
        == []
    )
    assert (
        not flag_contamination(
            create_documents_from_texts(spark, [BENCHMARK_ITEM]), items.limit(0)
        )
        .first()
        .contaminated
    )
