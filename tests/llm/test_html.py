import pytest

from movegraph.llm.html import extract

# Made-up pages in the shapes that templates produce.
MENU = "<nav><ul><li><a href='/a'>Home page</a></li><li><a href='/b'>All the news</a></li></ul></nav>"
FOOT = "<footer>&copy; 2024 site &middot; imprint</footer>"
LONG = "A sentence that is long enough to weigh something on any page that it stands on. " * 3


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        ("<p>Short</p>", "Short"),
        (f"<body>{MENU}<article><h1>T</h1><p>a <b>b</b>c &amp; d<br>e\n\t f<p>Last.</article>{FOOT}</body>", "T a bc & d e f Last."),
        (f"<title>x</title><script>var t='</p>';</script><style>p{{}}</style><article><p>kept</article>{FOOT}", "kept"),
        (f"<article><p>one</p><aside>see also</aside><form><p>Mail</p></form><div class='ad-box ad'>Buy</div><p>two</p></article><section id='comments'><p>{LONG}</p></section>", "one two"),
        (f"{MENU}<div class=content><h2>Title</h2><p>{LONG}</p><p>end</p></div><div class='cookie-notice'>We use cookies</div>{FOOT}", f"Title {LONG}end"),
        ("<article><p>unclosed <b>bold <p>next &lt;tag&gt; &eacute;</p>", "unclosed bold next <tag> é"),
        ("<article><p title='a > b'>x<!-- <p>no</p> -->y</p></article>", "xy"),
        ("<nav><a>only</a></nav>", ""),
        (f"<div class='content-sidebar-wrap'><article><p>{LONG}</p></article><div class='sidebar'>Buy</div></div>{FOOT}", LONG.strip()),
        (f"<div>Intro</div><div class='has-sidebar'><div id='page-widget'><p>{LONG}</p></div><div class='share'>Share this</div></div>", f"Intro {LONG.strip()}"),
        (f"<article>Teaser</article><div class='has-sidebar'><article><p>{LONG}</p></article></div>", f"Teaser {LONG.strip()}"),
        (f"<script>'<article>'</script><!-- <main> --><div><p>{LONG}</p></div>", LONG.strip()),
        (f"<div><p>{LONG}</p></div><article><p>A reader's view</p></article>", LONG.strip()),
        (f"<article><p>{LONG}</p><article><p>A reader's view</p></article></article>", LONG.strip()),
        (f"<html><head><title>x</title><meta charset=utf-8><body><p>{LONG}</p>", LONG.strip()),
        (f"<head><link rel=icon href=x><div><p>{LONG}</div>", LONG.strip()),
        (f"<ul><li hidden>no<li>{LONG}<li>yes <b>too</b></ul>", f"{LONG}yes too"),
        (f"<p hidden>no<p>{LONG}<table><tr><td hidden>no<td>cell</table>", f"{LONG}cell"),
        (f"<p title=it's>{LONG}</p><p id='a' title = \"it's > that\">end", f"{LONG}end"),
        (f"<div><a href=a>Start</a></div><div><a href=b>All news</a></div><div>Home</div><div><p>{LONG}</p></div><p>Copyright 2024 Example</p>", LONG.strip()),
        (f"<div>Offers</div><h1>Title</h1><article><p>{LONG}</p></article><p>Copyright 2024</p><p>Our team</p>", f"Title {LONG.strip()}"),
    ],
)
def test_main_text(page, text):
    assert extract(page) == text


def test_unfinished_tags_take_no_time():
    assert extract("<p " + "a='b' " * 20_000) == ""
    assert len(extract("<li>item " * 20_000)) == 99_999


def test_long_articles_are_whole():
    body = "".join(f"<p>Paragraph {i}.</p>" for i in range(5000))
    assert extract(f"{MENU}<article>{body}</article>{FOOT}") == " ".join(f"Paragraph {i}." for i in range(5000))
