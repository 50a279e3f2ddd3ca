import os
import random

import numpy as np

from starling.llm import main_text, mixing, token_counts

PAGE = """<html><head><title>T</title><style>p{}</style></head><body class="with-sidebar"><nav><ul><li><a href="/">Home</a></li></ul></nav>
<div class="cookie-notice"><div>We use cookies</div></div><article><h1>Head &amp; <b>tail</b></h1><p>First  line<br>goes on.
<p>Second&nbsp;one, <a href="x">linked</a>.</p><script>if (a < b) "</p>"</script><form><p>Name</p></form><p>Third.</p><div id="comments"><p>Nice!</p></div></article>
<aside>More</aside><footer>&copy; me</footer></body></html>"""


def test_article_text_without_its_surroundings():
    assert main_text.main_text(PAGE) == "Head & tail\nFirst line goes on.\nSecond one, linked.\nThird."
    loose = PAGE.replace("article>", "div>").replace("<p>Third.", f"<p>{'Long text. ' * 20}")
    assert main_text.main_text(loose).startswith("Head & tail\nFirst line") and "Home" not in main_text.main_text(loose)
    assert main_text.main_text("") == main_text.main_text("<nav>x</nav>") == main_text.main_text("<script>") == ""
    assert main_text.main_text("just text") == "just text"


def test_marked_wrappers_and_omitted_end_tags_lose_no_article():
    long = "Long text of the article. " * 10
    text = long.strip()
    for page in (f'<div class="layout with-sidebar"><p>{long}</div>', f'<main class="has-sidebar"><p>{long}</main>',
                 f'<div class="sidebar-page"><nav>Menu</nav><p>{long}</div><footer>Us</footer>', f'<form id="search"><article>{long}</article></form>',
                 f'<p class="notice">Note<p>{long}', f'<ul><li class="ad">Buy<li>{long}</ul>', f'<table><tr><td class="menu">Menu<td>{long}</table>'):
        assert main_text.main_text(page) == text
    assert main_text.main_text(f'<div class="ad">{long}</div><article>Short.</article>') == "Short."


def test_blocks_between_the_bounds_of_a_text_are_kept():
    long = "Long text of the article. " * 10
    text, asides = long.strip(), '<div class="share">Share</div><div class="ad">Buy</div><form>Letter</form>'
    assert main_text.main_text(f"<article><h1>Head</h1>{asides}<p>{long}{asides}<p>End.</article>") == f"Head\n{text}\nEnd."
    sources = "".join(f'<li><a href="{i}">Source {i}</a>' for i in range(4))
    page = f'<h1><a href="/">Head</a></h1>{asides}<p>{long}<h2><a href="x">Linked</a></h2><ul>{sources}</ul><p>{long}'
    assert main_text.main_text(page).split("\n") == ["Head", text, "Linked", *(f"Source {i}" for i in range(4)), text]


def test_text_ends_where_its_length_dives():
    long = "Long text of the article. " * 10
    text = long.strip()
    for page in (f"<div><h1>Head</h1><p>{long}<p>End.</div><p>(c) Us", f"<div><h1>Head</h1><div>{long}</div><div>End.</div></div><div>(c) Us</div>",
                 f"<p>We store {long[:90]}<article><h1>Head</h1><p>{long}<p>End.</article><p>(c) Us", f"<body><h1>Head</h1><p>{long}<p>End.</body>"):
        assert main_text.main_text(page) == f"Head\n{text}\nEnd."
    # an article element without much text gives way to the text beside it
    assert main_text.main_text(f'<article><a href="x">Teaser</a></article><div><p>{long}<p>{long}</div>') == f"{text}\n{text}"


def test_articles_keep_their_headers_and_what_they_say_of_menus():
    long = "Long text of the article. " * 10
    page = f"""<article><header><h1>Head</h1></header><div class="entry-header"><h2>Part</h2></div><p class="search-engines">Engines.
        <div class="menu-of-the-day">Soup.</div><p>{long}</p><div class="comment-list"><p>Nice!</div><div class="ad">Buy</div></article>"""
    assert main_text.main_text(page) == f"Head\nPart\nEngines.\nSoup.\n{long.strip()}"


def test_pages_without_html(spark):
    pages = spark.createDataFrame([(1, "u", None), (1, "u", PAGE), (2, None, "")], "page_id INT, url STRING, html STRING")
    assert sorted(r["n_chars"] for r in main_text.extract_main_text(pages).collect()) == [0, 0, len(main_text.main_text(PAGE))]


def test_tokens_that_cross_a_boundary_go_to_the_larger_part():
    assert token_counts.attribute(np.array([3, 4, 2]), np.array([4, 9])).tolist() == [1, 2]
    assert token_counts.attribute(np.array([3, 4, 2]), np.array([5, 5, 9])).tolist() == [2, 0, 1]
    assert token_counts.attribute(np.array([], np.int64), np.array([0])).tolist() == [0]


def test_section_counts_add_up(spark, documents):
    vocabulary = token_counts.read_vocabulary(spark, f"file://{os.environ['TOKENIZER_DIR']}")
    texts = ["One line.\nAnother: é\n\n last", "", None, "\n", "x" * 50_000]
    rows = token_counts.count_section_tokens(documents(texts), vocabulary).orderBy("doc_id", "section").collect()
    encoder = token_counts.Encoder(vocabulary)
    for i, text in enumerate(texts):
        own, text = [r for r in rows if r["doc_id"] == i], text or ""
        assert len(own) == text.count("\n") + 1 and own[-1]["end"] == len(text)
        assert all(a["end"] == b["start"] for a, b in zip(own, own[1:]))
        assert sum(r["n_tokens"] for r in own) == own[0]["doc_tokens"] == len(encoder.token_lengths(text))


def test_long_white_space_gives_the_same_tokens(monkeypatch):
    monkeypatch.setattr(token_counts, "LONG_SPACE", 5)
    with open(f"{os.environ['TOKENIZER_DIR']}/{token_counts.VOCABULARY}", "rb") as file:
        encoder = token_counts.Encoder(file.read())
    draw = random.Random(9)
    for _ in range(2000):
        text = "".join(draw.choice(["a", "b1", ".", "é", *[draw.choice(" \n\t\r\xa0\u2003\x1c") * draw.randint(1, 12)] * 4]) for _ in range(draw.randint(0, 9)))
        assert encoder.token_lengths(text).tolist() == encoder.lengths[encoder.encoding.encode_ordinary(text)].tolist()
    for space in ("\n", " ", " \t"):
        assert encoder.token_lengths(f"a{space * 1_000_000}b").sum() == len(space) * 1_000_000 + 2


def test_mix_meets_its_targets(spark, documents):
    rows = [(i, "w " * (1 + i * 7 % 40), source) for i, source in enumerate(["a"] * 600 + ["b"] * 200 + ["c"] * 40 + [None] * 100)]
    mixed = mixing.mix_sources(documents([*rows, (5000, None, "a"), (5001, "", "empty"), rows[0]]).selectExpr("*", "'x' AS size"))
    found = mixed.select("doc_id", "source", "size", "source_size", "target", "copies", "taken").collect()
    assert len(found) == 943 and sorted(map(str, found)) == sorted(map(str, mixed.select(*found[0].__fields__).collect()))
    sources = {r["source"]: r for r in found}
    sizes = {s: r["source_size"] for s, r in sources.items()}
    total = sum(sizes.values())
    # weights by name: a 1, b 2, c 3, empty 1, none 2; c and empty stop at three times their size
    rest = total - 3 * sizes["c"]
    expected = {"a": rest / 5, "b": rest * 2 / 5, "c": 3 * sizes["c"], "empty": 0, None: rest * 2 / 5}
    if expected[None] > 3 * sizes[None]:
        left = rest - 3 * sizes[None]
        expected |= {None: 3 * sizes[None], "a": left / 3, "b": left * 2 / 3}
    for source, target in expected.items():
        assert abs(sources[source]["target"] - target) < 1e-6
        assert abs(sum(r["taken"] for r in found if r["source"] == source) - target) <= 80
    assert all(0 <= r["copies"] <= 3 for r in found)
    assert mixing.emit_copies(mixed).count() == sum(r["copies"] for r in found)
    assert mixing.mix_sources(documents(["x"]).limit(0)).count() == 0
