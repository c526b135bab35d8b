"""The pages are made up for the tests."""

import time

from lakewright.llm import templates
from lakewright.llm.templates import extract_articles
from lakewright.llm.warc import assemble_captures, read_records, write_captures

PAGE = """<!DOCTYPE html><html><head><title>T {n}</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<header><a href="/">Site</a></header><nav><ul><li>Menu {n}</li></ul></nav><div class="cookie-notice">We use cookies</div>
<div id="content"><h1>Head {n}</h1><p>First &amp; <b>bold {n}</b>,
  same&nbsp;block<br>line<p>Second {n} is a longer paragraph with more words.<form><input value=">">Search</form>
<!-- <p>hidden</p> --></div><aside>Side {n}</aside><section class='comments'><p>Nice {n}</p></section>
<footer>&copy; Site</footer></body></html>"""


def pages(spark, rows):
    return spark.createDataFrame([(i, u, h, "x", "y") for i, u, h in rows],
                                 "page_id long, url string, html string, host string, digest string")


def test_articles_without_what_surrounds_them(spark):
    rows = [(i, f"https://a.example/{i}", PAGE.format(n=i)) for i in range(12)]
    rows += [(20, None, None), (21, "https://b.example", ""), (22, "https://b.example/x", "plain < text"),
             (23, "https://c.example/", PAGE.format(n=23))]
    got = {r.page_id: r.article_text for r in extract_articles(pages(spark, rows)).collect()}
    for i in [*range(12), 23]:
        assert got[i] == (f"Head {i}\n\nFirst & bold {i}, same block line\n\n"
                          f"Second {i} is a longer paragraph with more words.")
    assert (got[20], got[21], got[22]) == ("", "", "plain < text")
    assert extract_articles(pages(spark, [])).count() == 0


def articles(spark, htmls):
    rows = [(i, f"https://a.example/{i}", page) for i, page in enumerate(htmls)]
    found = {r.page_id: r.article_text for r in extract_articles(pages(spark, rows)).collect()}
    return [found[i] for i in range(len(rows))]


def test_each_page_is_matched_to_the_template_of_its_own_layout(spark, words):
    texts = [" ".join(words(40)) for _ in range(40)]
    news = ('<div class="top"><ul><li>Start<li>Offers</ul></div><div class="story"><div class="body"><p>{}</p>'
            '<div class="hint"><p>All times are local</p></div></div></div>')
    shop = '<section><div class="strip">Free delivery</div><div class="goods"><div class="about"><p>{}</p></div></div></section>'
    assert articles(spark, [(news, shop)[i % 2].format(t) for i, t in enumerate(texts)]) == texts


def test_wrappers_around_the_article_are_no_asides(spark, words):
    text, short = " ".join(words(80)), "<div class='comments'><article class='comment'><p>Nice</p></article></div>"
    wrapped = [f'<div class="content-sidebar-wrap"><article><p>{text}</p></article><div class="sidebar">Side</div></div>{short}',
               f'<form action="/"><nav>Menu</nav><main><p>{text}</p></main>{short}</form>',
               f'<div class="has-comments"><p>{text}</p>{short}</div>']
    for page in wrapped:
        assert articles(spark, [page]) == [text]


def test_copies_of_one_article_keep_their_paragraphs(spark, words):
    text, quote = " ".join(words(60)), " ".join(words(20))
    copies = [f'<div class="line">Offer {" ".join(words(4))}</div><div class="body"><p>{text}</p><blockquote>{quote}</blockquote></div>'
              for _ in range(30)]
    others = [" ".join(words(60)) for _ in range(2)]
    got = articles(spark, copies + [f'<div class="line">Offer</div><div class="body"><p>{t}</p></div>' for t in others])
    assert got == [f"{text}\n\n{quote}"] * 30 + others


def test_captures_come_back_whole(spark, scratch):
    long = "WARC/1.1\r\n\r\nContent-Length: 5\r\n\r\né" * 9
    rows = [(3, "https://a.example/ b", long), (1, None, long), (2, "https://a.example/2", long), (4, "u", "tiny"),
            (5, "u", "tiny"), (6, "u", None), (7, "u", "x" * 3_000_000), (None, "u", long)]
    write_captures(pages(spark, rows), f"{scratch}/archives")
    captures = assemble_captures(read_records(spark, f"{scratch}/archives")).collect()
    assert len(captures) == len(rows) and all(c.request for c in captures)
    found = {}
    for capture in captures:
        fields = dict(line.split(": ") for line in capture.metadata.payload.decode().splitlines())
        found[fields.get("page_id")] = (capture.response.record_type, fields.get("refers_to"),
                                        capture.response.payload.decode(), capture.response.content_length)
    size = len(long.encode())
    assert found == {"1": ("response", None, long, size), "2": ("revisit", "1", "", size), "3": ("revisit", "1", "", size),
                     None: ("revisit", "1", "", size), "4": ("response", None, "tiny", 4), "5": ("response", None, "tiny", 4),
                     "6": ("response", None, "", 0), "7": ("response", None, "x" * 3_000_000, 3_000_000)}


def test_no_pages(spark, scratch):
    write_captures(pages(spark, []), f"{scratch}/none")
    assert assemble_captures(read_records(spark, f"{scratch}/none")).count() == 0


def test_template_tells_the_article_where_names_say_nothing(spark, words, monkeypatch):
    """Everything around the article changes from page to page, and no name or tag gives it away."""
    texts = [" ".join(words(90)) for _ in range(6)]
    htmls = [f'<div class="ka"><p>{" ".join(words(5))}</p></div><div class="kb"><p>{text}</p><div class="kc"><p>Written by us</p></div></div>'
             f'<div class="kd"><p>{" ".join(words(6))}</p></div>' for text in texts]
    assert articles(spark, htmls) == texts
    monkeypatch.setattr(templates, "PAGES", 100)
    assert not set(articles(spark, htmls)) & set(texts)


def test_a_class_without_one_order_is_no_template(spark, words):
    parts = [f'<div class="k{'abc'[i]}"><p>Part {i} of all pages</p></div>' for i in range(3)]
    orders = [parts, parts[::-1]] * 3
    htmls = ["".join(order) + f"<p>{' '.join(words(60))}</p>" for order in orders]
    assert all("Part 1 of all pages" in text for text in articles(spark, htmls))


def test_broken_pages_take_linear_time():
    for piece in ("<a ", "</script ", '<a "', "<!-", "<script>", '<p title=">', "<div <"):
        begin = time.process_time()
        templates._blocks(piece * (1_000_000 // len(piece)) + ">")
        templates._blocks("<script>" + piece * (1_000_000 // len(piece)))
        assert time.process_time() - begin < 5
