"""Test that the documentation stays in sync with the query registry."""

from __future__ import annotations

import re
from pathlib import Path
from tremorgrid.registry import discover_queries

REPO_ROOT = Path(__file__).resolve().parent.parent


def test_readme_links_every_query_to_its_module():
    readme_links = dict(
        re.findall(
            r"^\| \[`(\w+)`\]\((.*?)\.py\)",
            (REPO_ROOT / "README.md").read_text("utf-8"),
            re.MULTILINE,
        )
    )
    assert readme_links == {
        name: query.__module__.replace(".", "/")
        for name, query in discover_queries().items()
    }
