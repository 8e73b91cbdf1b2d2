import itertools
import math
import time

from landfall.llm.dom import parse_page
from landfall.llm.extract import content_marginals, element_features, extract_text, main_text, train
from landfall.llm.layouts import labelled_pages

WEIGHTS = train(labelled_pages())

#: Made-up pages in layouts the model wasn't trained on, with the text a reader would call the article.
PAGES = [
    ("""<html><head><title>No</title></head><body class="home"><div class="siteHeader"><span>Logo</span></div>
     <div class="page-content"><h1>Title &amp; more</h1><p>First&nbsp;line<br>goes on.<p>Second <i>para</i>graph.</div>
     <div class="rightSidebar"><p>Most read today and other things.</p></div><div class="gdpr-popup">We use cookies to do things.</div>
     <footer><p>All rights reserved.</p></footer>""", "Title & more\nFirst line goes on.\nSecond paragraph."),
    ("""<body><nav><a href=/>Home</a></nav><article><p>Short.</p><div class="user-comments"><p>What a long and thoughtful remark this is.</p>
     </div><form action="/s"><p>Your name, please.</p><button>Send</button></form><p>End.</p></article></body>""", "Short.\nEnd."),
    ("<p>No structure at all.", "No structure at all."),
    ("<div><ul><li>One<li>Two</ul><table><tr><td>3<td>4</table></div>", "One\nTwo\n3\n4"),
    ("<p>a &lt;b&gt; c</p><script>if (a < b) { x = '</p>' }</script><!-- <p>no</p> --><style>p{}</style><p hidden>no</p>", "a <b> c"),
    ("plain text only", "plain text only"), ("", ""), (None, ""), ("<p title='a>b'>in", "in"), ("</div></p><b>x", "x"), ("<nav><p>menu</nav>", ""),
    # Wrappers whose names tell what else is on the page.
    ("""<div class="layout with-sidebar"><div class="post"><h1>One</h1><p>Two.</p></div><div class="sidebar"><p>Most read.</p></div></div>""", "One\nTwo."),
    ("""<div class="page-wrapper header-fixed"><h1>One</h1><p>Two.</p></div><div class="footer">Rights.</div>""", "One\nTwo."),
    ("""<div class="post-with-comments"><p>Two.</p><div class="comments"><p>I disagree.</p></div></div>""", "Two."),
    # Parts of an article that look like something else.
    ("""<article><p>Zero.</p><section><h2>One</h2><p>Two.</p></section><h2>Sources</h2><ul><li><a href="/a">First source</a><li><a href="/b">Second source</a></ul>
     </article>""", "Zero.\nOne\nTwo.\nSources\nFirst source\nSecond source"),
    ("""<article><h2 id="comments-on-the-law">On the law</h2><p>Two.</p></article>""", "On the law\nTwo."),
    ("""<h1 title="The hidden river">River</h1><p data-note="display: none">Two.</p><p style="display:none">no</p>""", "River\nTwo."),
    ("<title-bar>Bar</title-bar><p>One.</p><iframe-wrap><p>Two.</p></iframe-wrap>", "Bar\nOne.\nTwo."), ("<p>One.<!-- never closed", "One."),
]


def test_broken_markup_takes_no_time():
    begun = time.perf_counter()
    for piece in ("<a ", "<div></p>", "<p", "</", "<!", '<a "', "<div><p></ul>"):
        parse_page(piece * (300_000 // len(piece)))
    assert time.perf_counter() - begun < 30


def test_unseen_layouts():
    for source, text in PAGES:
        assert main_text(source, WEIGHTS) == text, source


def test_held_out_texts_of_the_layouts():
    for source in labelled_pages(copies=2, seed=500):
        page, labels = parse_page(source), []
        for element in page.elements:
            labels.append(element.parent < 0 or (labels[element.parent] and "drop" not in element.attributes))
        marginals, _ = content_marginals([e.parent for e in page.elements], element_features(page), WEIGHTS)
        assert [marginals[e] >= 0.5 for e, _ in page.blocks] == [labels[e] for e, _ in page.blocks]


def test_marginals_equal_those_summed_over_all_choices():
    page = parse_page("<div class=ad><p>one</p></div><article><p>two<p>three</article>")
    parents, features = [e.parent for e in page.elements], element_features(page)
    weights = {"tag p": 0.4, "named advert": -1.5, "tag article": 1.0, "plain 11": 0.7, "plain 00": 0.9, "marked 10": -0.3}
    total, sums = 0.0, [0.0] * len(parents)
    for choice in itertools.product((0, 1), repeat=len(parents)):
        score = sum(weights.get(f, 0) * y for y, (found, _) in zip(choice, features, strict=True) for f in found)
        score += sum(weights.get(f"{features[k][1]} {choice[parents[k]]}{choice[k]}", 0) for k in range(1, len(parents)))
        total += math.exp(score)
        sums = [s + y * math.exp(score) for s, y in zip(sums, choice, strict=True)]
    marginals, _ = content_marginals(parents, features, weights)
    assert all(abs(m - s / total) < 1e-9 for m, s in zip(marginals, sums, strict=True))


def test_table_of_pages(spark):
    table = spark.createDataFrame([(k, html, "x") for k, (html, _) in enumerate(PAGES)] + [(0, PAGES[0][0], "x")], "page_id int, html string, text string")
    out = extract_text(table).collect()
    assert sorted((r.page_id, r.text) for r in out) == sorted([(k, text) for k, (_, text) in enumerate(PAGES)] + [(0, PAGES[0][1])])
    assert extract_text(table.limit(0)).collect() == []
