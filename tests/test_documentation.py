"""Tests that the query documentation stays in sync with the code."""

from pathlib import Path

from emberlake import queries


def test_every_query_is_documented_with_its_docstring_summary():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    expected_rows = (
        f"| `{name}` | {query.__doc__.splitlines()[0]} |"
        for name, query in queries.discover_queries().items()
    )
    assert [row for row in expected_rows if row not in docs_text] == []
