"""Test line deduplication against hand-written expected results."""

import pytest

from funnelcast.llm.line_dedup import drop_repeated_lines
from tests.llm.corpora import to_sorted_tuples, table, with_conflicting_columns

FOOTER = "Subscribe to our letter"


def run_line_dedup(spark, rows, **options):
    documents = with_conflicting_columns(
        table(spark, [row[:2] for row in rows]),
        "line document _lines _dropped n_lines position",
    )
    return to_sorted_tuples(
        drop_repeated_lines(documents, **options).select(
            "doc_id", "text", "n_lines", "n_dropped"
        )
    )


@pytest.mark.usefixtures("either_size")
def test_keeps_repeated_line_only_in_first_document(spark):
    unique_lines = [f"line number {i}" for i in range(20_000)]
    rows = [
        (
            1,
            f"{FOOTER}\nnine char\n{FOOTER}\nÉtagère bleue",
            f"{FOOTER}\nnine char\n{FOOTER}\nÉtagère bleue",
            4,
            0,
        ),
        (
            2,
            f"a\n \t{FOOTER.upper()}\r\n nine char \n\nétagère bleue\n",
            "a\n nine char \n\nétagère bleue\n",
            6,
            1,
        ),
        (3, FOOTER, "", 1, 1),
        (3, FOOTER, "", 1, 1),
        (
            3,
            f"only this id has it\n{FOOTER}\xa0",
            f"only this id has it\n{FOOTER}\xa0",
            2,
            0,
        ),
        (
            3,
            "only this id has it\n😀😀😀😀😀\nten chars!",
            "only this id has it\n😀😀😀😀😀\nten chars!",
            3,
            0,
        ),
        (4, "😀😀😀😀😀\nten chars!", "😀😀😀😀😀", 2, 1),
        (None, f"{FOOTER}\nonly this id has it", "only this id has it", 2, 1),
        (5, None, None, 1, 0),
        (6, "", "", 1, 0),
        (
            7,
            f"\n{FOOTER}\n".join(unique_lines),
            "\n".join(unique_lines),
            39_999,
            19_999,
        ),
    ]
    assert run_line_dedup(spark, rows) == to_sorted_tuples(
        (doc_id, *expected) for doc_id, _, *expected in rows
    )


def test_higher_min_documents_with_keep_first_disabled(spark):
    rows = [
        (1, f"{FOOTER}\nshared by just two"),
        (2, f"shared by just two\n{FOOTER}"),
        (3, FOOTER),
    ]
    expected = [
        (1, "shared by just two", 2, 1),
        (2, "shared by just two", 2, 1),
        (3, "", 1, 1),
    ]
    assert run_line_dedup(spark, rows, min_documents=3, keep_first=False) == expected


def test_empty_input_returns_no_rows(spark):
    assert run_line_dedup(spark, []) == []
