"""Main text of made-up web pages whose articles are known."""

from __future__ import annotations

import random
import re

from trailhouse.llm.page_text import Part, absorb, extract_main_text, extraction, page_text, page_wrapper, read_page

WORDS = "the river stone carried light over quiet fields while people walked along old paths".split()


def sentence(draw, n=12):
    return " ".join(draw.choices(WORDS, k=n)).capitalize() + "."


def article(seed, paragraphs=4):
    draw = random.Random(seed)
    return [sentence(draw, 5), *(sentence(draw, draw.randint(3, 40)) for _ in range(paragraphs))]


NAV = '<nav><ul><li><a href="/a">Home</a><li><a href="/b">News</a></ul></nav>'
MARKED = """<!DOCTYPE html><HTML><head><title>T &amp; t</title><style>p{{margin:0}}</style><script>var t="<article><p>no</p>";</script></head><body>
{nav}<header>Site name</header><div class="cookie-notice">We use cookies. <button>Accept</button></div>
<article class="post-{k}"><header><h1>{title}</h1></header>{body}<aside>Aside</aside><div class="share-links">Share</div><form>Your mail <input name="m"></form></article>
<section id="comments"><article class="comment"><p>First!</p></article></section><aside class="sidebar"><p>More to read</p></aside><footer>&copy; site</footer></body></HTML>"""
PLAIN = """<html><body><div class="top"><div><a href="/1">Start</a> <a href="/2">About</a></div></div>
<div class="x1"><h1>{title}</h1>{body}<div>All rights belong to their owners</div></div>
<div class="advert"><p>Buy now</p></div><div class="footer">Imprint</div></body></html>"""


def page(template, k, paragraphs=4):
    title, *rest = article(k, paragraphs)
    return template.format(nav=NAV, k=k, title=title, body="".join(f"<p>{p}</p>\n" for p in rest)), "\n".join([title, *rest])


def test_articles_of_two_templates(spark):
    rows, expected = [], {}
    for k in range(60):
        html, text = page(MARKED if k % 2 else PLAIN, k, paragraphs=1 if k % 7 == 0 else 5)
        rows.append((k, f"https://{'news' if k % 2 else 'Blog'}.example.org/{k}", html, "own"))
        expected[k] = text
    odd = [(100, None, page(MARKED, 100)[0], ""), (101, "https://news.example.org/", None, ""), (102, "https://news.example.org/", "", ""), (103, "no host", "just text", "")]
    table = spark.createDataFrame(rows + odd + rows[:1], "page_id long, url string, html string, text string")
    found = extract_main_text(table).collect()
    assert len(found) == 65
    texts = {r.page_id: r.text for r in found}
    assert {k: texts[k] for k in expected} == expected
    assert texts[100] == page(MARKED, 100)[1] and texts[101] == texts[102] == "" and texts[103] == "just text"
    assert extract_main_text(table.limit(0)).isEmpty()


def written(part: Part) -> str:
    inner = " ".join(map(written, part.items))
    name = part.label if part.label[:1] in "(#" else f"<{part.label}>"
    return f"{name}{f'[{inner}]' if inner else ''}{'?' if part.optional else ''}{'+' if part.repeated else ''}"


def test_mismatches_become_optional_and_repeated_groups():
    pages = [
        "<ul><li>a<li>b</ul><dl><dt>x<dd>1</dl>",
        "<h2>New</h2><ul><li>c</ul><dl><dt>x<dd>2<dt>y<dd>3</dl>",
    ]
    first, second = (page_wrapper(read_page(p)[0]) for p in pages)
    assert written(absorb(first, second)).removeprefix("<>") == "[<h2>[#]? <ul>[<li>[#]+] <dl>[(dt dd)[<dt>[#] <dd>[#]]+]]"


def test_white_space_references_and_broken_markup():
    html = "<article><P title='a > b'>Tom &amp;amp; <i>Jer</i>ry&nbsp; \n said<br>5 < 6 &#8364;<p>next<!-- <p>no</p> --> one<div>un<b>closed</article>outside"
    assert page_text(html) == "Tom &amp; Jerry said 5 < 6 €\nnext one\nunclosed"
    assert page_text("<article><script>if (a<b) '</p>'</script>seen<style>no") == "seen"


def test_long_and_deeply_nested_pages():
    paragraphs = article(1, 20_000)
    assert page_text("<main>" + "".join(f"<p>{p}" for p in paragraphs) + "</main>") == "\n".join(paragraphs)
    assert page_text("<article>" + "<div>" * 5000 + "deep" + "</div>" * 5000 + "<p>after</article><p>out") == "deep\nafter"
    assert page_text('<p title="' * 3000 + ">x") is not None


def test_menus_inside_the_article_are_left_out_once_several_pages_have_them():
    draw = random.Random(4)
    build = lambda k: f"<article><p>{sentence(draw)}</p><ul><li><a href=1>Part {k}</a><li><a href=2>Next</a></ul></article>"
    pages = [build(k) for k in range(5)]
    wrapper = page_wrapper(read_page(pages[0])[0])
    for html in pages[1:]:
        wrapper = absorb(wrapper, page_wrapper(read_page(html)[0]))
    assert page_text(pages[0], extraction(wrapper)) == re.search("<p>(.*?)</p>", pages[0])[1]
