"""Drawings, option lists, objects and templates hide their own content only."""

from __future__ import annotations

import pytest

from oddsforge.llm import html


@pytest.mark.parametrize("hidden", [
    "<svg/>", "<svg viewBox='0 0 1 1' />", "<svg><title>icon</title><text>drawn</text></svg>", "<select><option>one<option>two",
    "<select><option>one</select>", "<svg><path d=''>", "<div><object data=x>no plug-in</div>", "<div><template><p>later</p></div>",
    "<object><div>no plug-in</div></object>", "<svg><foreignObject><div>drawn</div></foreignObject></svg>", "</svg>"])
def test_text_after_hidden_content_stays(hidden):
    page = f"<body><article><p>First part.</p>{hidden}<p>Second part.</p></article><footer>us</footer>"
    assert html.main_text(page) == "First part. Second part."
