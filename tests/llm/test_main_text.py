"""Main text of pages written for the test."""

from __future__ import annotations

from tillpoint.llm.main_text import extract_main_text, main_text

STORY = "It was the best of times and it was the worst of times, as they say in the book that all of us have read by now."
MENU = '<nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="site-header">Welcome</div>'


def test_article_only():
    page = f"""<html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head><body class="no-sidebar">{MENU}
    <div id="cookie-notice"><p>{STORY}</p></div><article><header><h1>A &amp; B</h1></header><p><b>{STORY}<br><p>Short
      line &euro;5.</p><div class="ad">Buy</div><form><p>Sign up</p></form></article>
    <section class="comments"><p>{STORY}</p></section><aside>{STORY}</aside><footer>&copy; x</footer></body></html>"""
    assert main_text(page) == f"A & B\n{STORY}\nShort line €5."


def test_rules_without_an_article():
    links = "".join(f'<a href="/{i}">the other page of the site</a> ' for i in range(9))
    page = f"<body><h2>Title</h2><p>{STORY}</p><p>Short one.</p><p>{STORY}</p><div>{links}</div><p>zxcv {'qwrt ' * 30}</p><p>Imprint</p></body>"
    assert main_text(page) == f"Title\n{STORY}\nShort one.\n{STORY}"


def test_article_is_one_sign_among_others():
    links = "".join(f'<li><a href="/{i}">the other page of the site</a></li>' for i in range(9))
    teaser = '<article><a href="/next">Read the next story of the week</a></article>'
    assert main_text(f"<div><p>{STORY}</p><p>{STORY}</p></div>{teaser}") == f"{STORY}\n{STORY}"
    assert main_text(f"<article><p>{STORY}</p><ul>{links}</ul></article>") == STORY
    # Made-up words stand for a language without known stop words.
    foreign = "zxcv qwrt plok mnji " * 8
    assert main_text(f"<article><p>{foreign}</p><p>{foreign}</p></article><p>Imprint</p>") == "\n".join([foreign.strip()] * 2)
    assert main_text(f"<div><p>{foreign}</p><p>{foreign}</p></div>{teaser}") == "\n".join([foreign.strip()] * 2)


def test_end_tags_left_out():
    ad = '<p class="ad">Buy <b>now</b>'
    assert main_text(f"<article>{ad}<p>{STORY}</p><p>{STORY}</p></article>") == f"{STORY}\n{STORY}"
    assert main_text(f"<div><div>{ad}</div>{STORY}<p>{STORY}</div>") == f"{STORY}\n{STORY}"
    assert main_text(f"<article><p>{STORY}{ad}</article><div>{ad}</p></div>") == STORY
    assert main_text(f"<html><head><title>T</title><meta charset=utf-8><body><p>{STORY}") == STORY


def test_wrapper_with_a_telling_name():
    assert main_text(f'<div class="header-layout"><main><p>{STORY}</p></main></div>') == STORY


def test_odd_pages(spark):
    pages = [None, "", "just text", "<p>", "<!-- open", "<script>x", "&#0;&bogus;", "<p>a<p>b</div></p>", "<" * 2000, "<p>" + "long " * 100_000]
    df = spark.createDataFrame([(i, None, p, "t") for i, p in enumerate(pages)], "page_id int, url string, html string, text string")
    got = {r.page_id: r.text for r in extract_main_text(df).collect()}
    assert len(got) == len(pages) and got[0] == got[1] == got[5] == "" and got[2] == "just text" and got[7] == "a\nb"
    assert len(got[9]) == 499_999
    assert extract_main_text(df.where("false")).count() == 0
