"""Articles inside layout wrappers, and their linked headings, are kept. All pages are made up."""

import time

import pytest

from contrail.llm.html_text import grow_tree, labelled_blocks, main_text

FIRST, SECOND = "The river rose by two metres in a single night. " * 4, "People in the valley moved their boats to the hill. " * 4
ARTICLE = f"<p>{FIRST}</p><p>{SECOND}</p>"
MENU = '<div class="main-menu"><a href="/">Home</a> <a href="/b">News</a></div>'
SIDEBAR = '<div class="sidebar"><p>Our shop is open every day from nine to five.</p></div>'
TEXT = f"{FIRST.strip()}\n{SECOND.strip()}"


@pytest.fixture(scope="module")
def tree():
    return grow_tree(labelled_blocks())


@pytest.mark.parametrize(
    "page",
    [
        f'<body>{MENU}<div class="content with-sidebar">{ARTICLE}{SIDEBAR}</div></body>',
        f'<body>{MENU}<div class="content with-sidebar"><article>{ARTICLE}</article>{SIDEBAR}</div></body>',
        f'<body>{MENU}<div class="elementor-widget"><p>{FIRST}</p></div><div class="elementor-widget"><p>{SECOND}</p></div>{SIDEBAR}</body>',
        f'<body><div class="with-sidebar">{ARTICLE}</div><div id="comments"><p>{FIRST * 5}</p></div></body>',
        f"<body><form>{MENU}{ARTICLE}{SIDEBAR}</form></body>",
        f"<html><head><title>River</title><meta charset=utf-8><body>{MENU}{ARTICLE}{SIDEBAR}</body></html>",
    ],
)
def test_wrapped_article_is_kept(tree, page):
    assert main_text(page, tree) == TEXT


def test_linked_heading_is_kept(tree):
    page = f'<body>{MENU}<article><p>{FIRST}</p><h2><a href="#b">After the flood</a></h2><p>{SECOND}</p></article></body>'
    assert main_text(page, tree) == f"{FIRST.strip()}\nAfter the flood\n{SECOND.strip()}"


@pytest.mark.parametrize(
    "page, lines",
    [
        ("<article><p>{first}</p><p>The road stays closed until May.</p></article><footer><a>Privacy policy</a></footer>", ["The road stays closed until May."]),
        ('<article><p>{first}</p><p><a href="/map">See the map of the valley</a></p><p>{second}</p></article>', ["See the map of the valley", "{second}"]),
        ('<article><p>{first}</p><div class="share-price"><p>{second}</p></div><div id="related-work"><p>Ice did the same in 1950.</p></div></article>', ["{second}", "Ice did the same in 1950."]),
        ('<div><p>{first}</p></div><div class="reader-comments"><p>{second}{second}{second}</p></div>', []),
        ("<div>We use cookies to improve this site. <button>Accept</button></div><div><p>{first}</p><p>{second}</p></div>", ["{second}"]),
        ('<article><p title="5" wide">{first}</p><p>The end.</article>', ["The end."]),
        ('<article><p>{first}</p></article><ul class="relatedPosts"><li><a href="/a">Snow in June</a></li><li><a href="/b">A new bridge</a></li></ul>', []),
    ],
)
def test_only_the_article_is_kept(tree, page, lines):
    texts = dict(first=FIRST.strip(), second=SECOND.strip())
    expected = [texts["first"], *(line.format(**texts) for line in lines)]
    assert main_text(f"<body>{MENU}{page.format(**texts)}</body>", tree).split("\n") == expected


@pytest.mark.parametrize("piece", ["<a ", "<script ", "<p class='", '<p x="1', "<b", "<!", "</", "<div class=ad>", "&#", "<a href=>"])
def test_broken_markup_takes_linear_time(tree, piece):
    begun = time.process_time()
    main_text(f"<p>{FIRST}</p>" + piece * 100_000, tree)
    assert time.process_time() - begun < 5
