"""Main text of pages with several sections, lists, tables and broken markup. All pages are made up for these tests."""

import time

import pytest

from tillroll.llm.html_text import main_text

MENU = "<ul><li><a href=/a>Home</a></li><li><a href=/b>Shop</a></li><li><a href=/c>Help</a></li></ul>"
LONG = "The kiln is heated slowly over two days, then left to cool before the cups are taken out."
SHORT = "Glazes differ."
SECTIONS = (
    f"<h1>Pottery</h1><section><h2>Firing</h2><p>{LONG}</p><p>{LONG}</p></section>"
    f"<section><h2>Glazing</h2><p>{SHORT}</p><blockquote><p>Test every glaze.</p></blockquote></section>"
    "<section><h2>Sizes</h2><table><tr><th>Cup<th>Height<tr><td>Small<td>8 cm</table></section>"
    "<ul><li><a href=/1>Clay types</a><li><a href=/2>Kilns compared</a></ul>"
    f"<section><p>{LONG}</p></section>"
)
TEXT = (
    f"Pottery Firing {LONG} {LONG} Glazing {SHORT} Test every glaze. Sizes Cup Height Small 8 cm"
    f" Clay types Kilns compared {LONG}"
)


@pytest.mark.parametrize(
    "page",
    [
        f"<body>{MENU}<article>{SECTIONS}</article>{MENU}</body>",
        f"<body><header>Shop</header><div>{MENU}<main><div>{SECTIONS}</div></main></div></body>",
        f"<body><div class=page><div class=text>{SECTIONS}</div></div><footer>About us</footer></body>",
        f"<body>{MENU}<div>{SECTIONS}</div>{MENU}</body>",
    ],
    ids=["article", "main", "wrapped", "unmarked"],
)
def test_all_sections_are_kept_and_menus_are_not(page):
    assert main_text(page) == TEXT


def test_sources_at_the_end_of_an_article_are_kept():
    page = f"<article><h1>Cups</h1><p>{LONG}</p><h2>Sources</h2><ul><li><a href=/k>Kiln book</a></ul></article>{MENU}"
    assert main_text(page) == f"Cups {LONG} Sources Kiln book"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<article><p title=it's>One</p><p>Two isn't</p></article>", "One Two isn't"),
        ("<article><p title='a > b'>One</p></article>", "One"),
        ("<article><p><b>One<p>Two</article>", "One Two"),
        ("<article><p>One</p></article><p class=", "One"),
        ("<article><p>One</b></span> more</p></article>", "One more"),
    ],
    ids=["apostrophe", "quoted sign", "open tags", "cut tag", "stray ends"],
)
def test_broken_markup(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("part", ["<p>some text here</p>", "<div><b>", "<b><p>x", "<a ", "</i><div>", "<p class='"])
def test_time_grows_in_proportion_to_length(part):
    def seconds(times):
        start = time.process_time()
        main_text("<i>" + part * times)
        return time.process_time() - start

    seconds(1000)
    assert seconds(80_000) < 30 * max(seconds(8_000), 0.01)
