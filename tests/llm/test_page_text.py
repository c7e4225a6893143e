"""Page texts where markup misleads; all pages are made up for the test."""

from __future__ import annotations

from ledgerspark.llm.boilerplate import extract_main_text


def test_class_words_and_forms_around_the_text_do_not_remove_it(spark):
    story = "A long story that fills most of the page and has its own words number"
    wraps = [
        '<div class="elementor-widget">{}</div>', '<article class="post comments-open">{}</article>',
        '<div id="content" class="with-sidebar">{}</div>', "<form>{}</form>",
    ]
    pages = [(i, f"http://a{i}.example/", w.format(f"<p>{story} {i}</p><div class='share'>Share</div>")) for i, w in enumerate(wraps)]
    parts = "".join(f'<div class="elementor-widget">Part {i} of the story</div>' for i in range(5))
    pages.append((4, "http://b.example/", parts))
    rows = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert [rows[i] for i in range(4)] == [f"{story} {i}" for i in range(4)]
    assert rows[4] == "\n".join(f"Part {i} of the story" for i in range(5))


def test_repeated_runs_go_from_marked_articles_but_copies_stay(spark):
    notice = "Follow us for more news every day"
    pages = [(i, "http://a.example/", f"<article><p>{' '.join(f'word{i}x{j}' for j in range(20))}</p><p>{notice}</p></article>") for i in range(4)]
    pages += [(10 + i, "http://b.example/", f"<nav>Menu {i}</nav><article>The same article on several pages of a site</article>") for i in range(4)]
    rows = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert all(rows[i] == " ".join(f"word{i}x{j}" for j in range(20)) for i in range(4))
    assert all(rows[10 + i] == "The same article on several pages of a site" for i in range(4))


def test_shared_quotations_teasers_and_unclosed_buttons_cost_no_text(spark):
    quotation = "All that glitters is not gold, as the old saying of the sea has it."
    pages = []
    for i in range(4):
        own = [f"Paragraph {j} of article {i} tells something new." for j in range(5)]
        own.insert(i + 1, quotation)
        pages.append((i, "http://a.example/", "<nav>Menu</nav><article>" + "".join(f"<p>{t}</p>" for t in own) + "<p>Read on.</p>" * (2 * i) + "</article>"))
    long = "The page itself has a long text that nobody has marked. " * 5
    pages.append((4, "http://b.example/", f"<div>{long}</div><article>Teaser card</article>"))
    pages.append((5, "http://c.example/", "<p>Before</p><button>Press<p>After the button that nobody closed</p>"))
    pages += [(6, None, None), (7, "http://c.example/", "<script>never closed <p>no text</p>"), (8, "x", "<div>" * 300 + "deep" + "word " * 200_000)]
    rows = {r["page_id"]: r["text"] for r in extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    for i in range(4):
        assert quotation in rows[i].split("\n") and rows[i].count("tells something new") == 5
    assert rows[4] == f"{long.strip()}\nTeaser card"
    assert rows[5].startswith("Before") and rows[5].endswith("After the button that nobody closed")
    assert (rows[6], rows[7], len(rows[8].split())) == ("", "", 200_000)
