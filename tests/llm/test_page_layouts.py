"""Articles in page layouts whose wrappers or attributes could hide them; all pages are made up."""

import pytest

from stationlake.llm import page_text
from tests.llm.made_texts import prose

STORY = [prose(i, 40) for i in range(4)]
PARAGRAPHS = "".join(f"<p>{p}</p>" for p in STORY)
MENU = '<ul class="main-nav"><li><a href=/>Home</a><li><a href=/a>About</a></ul>'
SIDE = '<div class="sidebar"><a href=/b>More</a> <a href=/c>stories</a></div>'

LAYOUTS = {
    "wrapper with a sidebar": f"<div class='content with-sidebar'><article>{PARAGRAPHS}</article>{SIDE}</div>",
    "site with a fixed header": f"{MENU}<div class='site has-fixed-header'><main>{PARAGRAPHS}</main></div>",
    "main inside a marked wrapper": f"{MENU}<div id=header-wrapper class='header'><main>{PARAGRAPHS}</main></div>",
    "apostrophe in an unquoted value": f"{MENU}<article><p title=Bob's>{STORY[0]}</p>{PARAGRAPHS[len(STORY[0]) + 7:]}</article>",
    "greater sign in a quoted value": f"<article><p title = 'a > b' data-x=\"it's\">{STORY[0]}</p>{PARAGRAPHS[len(STORY[0]) + 7:]}</article>{SIDE}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_article_is_kept_whole_and_alone(spark, layout):
    pages = spark.createDataFrame([(1, "u", f"<html><body>{LAYOUTS[layout]}</body></html>")], "page_id long, url string, html string")
    assert page_text.extract_text(pages).first().text == " ".join(STORY)
