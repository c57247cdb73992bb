"""Tests that the query guide documents every registered query."""

import re
from pathlib import Path

from reeltally.queries.registry import QUERIES


def test_guide_lists_every_query_once():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert sorted(re.findall(r"(?m)^\| `(\w+)` \|", guide)) == sorted(QUERIES)
