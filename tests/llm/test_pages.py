"""Main text of made-up pages."""

import time

from sluice.llm.html_text import extract_text, main_text

LONG = "A sentence, with commas, that is long enough to count as text of an article, and then some more of it."


def test_article_without_page_furniture():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a = "</p><p>no";</script></head><body class="has-sidebar">
    <header><a href=/>Home</a></header><nav><ul><li><a href=/a>A</a><li><a href=/b>B</a></ul></nav><div class="cookie-notice">We use cookies, of course, yes.</div>
    <div id="content"><h1>Head&eacute;r &amp; more</h1><p>{LONG}<p><b>Bold <i>and</b> open.<br>next   line<ul><li>one<li>two</ul>
    <div class="ad">Buy, buy, buy, buy this thing, now, today.</div><blockquote>{LONG}</blockquote><form><p>{LONG}<input></form></div>
    <section class="comments"><p>{LONG} {LONG} {LONG}</p></section><aside>{LONG}</aside><footer>&copy; x</footer>"""
    assert main_text(page) == f"Headér & more\n\n{LONG}\n\nBold and open. next line\n\none\n\ntwo\n\n{LONG}"


def test_neighbours_join_and_link_lists_go():
    links = "".join(f"<li><a href={i}>Another story to read {i}</a></li>" for i in range(9))
    page = f"<body><div><div><p>{LONG}</p><p>{LONG}</p></div><div><p>{LONG}</p></div><ul>{links}</ul></div></body>"
    assert main_text(page) == "\n\n".join([LONG] * 3)


def test_wrappers_around_the_page_stay():
    inside = f"<div class=sidebar>{LONG}</div><p>{LONG}</p><p>{LONG}</p><select><option>{LONG}</select><input><button>Send</button>"
    for page in (f"<body><form id=aspnetForm>{inside}</form>", f"<form><article>{inside}</article></form>", f'<div class="content no-sidebar">{inside}</div><p>Imprint</p>'):
        assert main_text(page) == f"{LONG}\n\n{LONG}"


def test_odd_pages(spark):
    rows = [(1, None), (2, ""), (3, "plain words"), (4, "<p"), (5, "<script>x"), (6, "a < b &am"), (7, "<div>" * 3000 + "<p>deep"), (8, "</p></div>x</b>")]
    got = {r["page_id"]: (r["text"], r["n_chars"]) for r in extract_text(spark.createDataFrame(rows, "page_id long, html string")).collect()}
    assert got == {1: ("", 0), 2: ("", 0), 3: ("plain words", 11), 4: ("", 0), 5: ("", 0), 6: ("a < b &am", 9), 7: ("deep", 4), 8: ("x", 1)}


def test_stray_quotes_and_short_ends_keep_the_article():
    for tag in ('<p class="x"">', "<p title=it's>", "<p title = 'a>b' \">"):
        assert main_text(f"{tag}{LONG}</p><p>{LONG}</p><p>{LONG}</p>") == "\n\n".join([LONG] * 3)
    assert main_text(f"<body><div><p>{LONG}</p><p>{LONG}</p></div><p>A short end.</p><p>Imprint</p>") == f"{LONG}\n\n{LONG}\n\nA short end."


def test_no_advert_stays_however_long():
    advert = f"<div class=ad-slot><p>{LONG} {LONG} {LONG}</p></div>"
    assert main_text(f"<body><div>{advert}<p>{LONG}</p></div>") == LONG


def test_time_grows_with_the_page_only():
    """Made-up broken pages: stray ends, and blocks inside ever more open elements."""
    for page in ("<div>" * 60_000 + "</p>" * 60_000, "<b>" * 60_000 + "<div>" * 60_000):
        start = time.process_time()
        assert main_text(page + "x") == "x"
        assert time.process_time() - start < 20


def test_repeated_rows_other_columns_and_no_rows(spark):
    pages = spark.createDataFrame([(1, f"<p>{LONG}", "old", 7)] * 2, "page_id long, html string, text string, n_chars int")
    assert [tuple(r) for r in extract_text(pages).select("text", "n_chars").collect()] == [(LONG, len(LONG))] * 2
    assert extract_text(pages.limit(0)).count() == 0
