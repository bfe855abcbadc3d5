from fleetpulse.llm.main_text import LABELLED_BLOCKS, extract_main_text

WORDS = "some words of an article that goes on for a while and tells of many things "
# Invented pages with their main text.
PAGES = {
    f"""<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a href=/>Home</a></nav>
    <div class="ad">{WORDS}</div><article><h1>A &amp; B</h1><p><b>Bold</b>er&nbsp;text<br>next  line<p>Sh is.</p>
    <aside>{WORDS}</aside></article><footer>&copy; x</footer>""": "A & B Bolder text next line Sh is.",
    f"""<body><div id=header>{WORDS}</div><ul><li><a href=a>One</a><li><a href=b>Two</a></ul><div>{WORDS * 3}</div>
    <div>{WORDS * 2}</div><div class='cookie-notice'>{WORDS}</div><form>Name <input name=a></form>
    <section id="comments"><p>{WORDS}</p></section></body>""": (WORDS * 5).strip(),
    f"<article title='a > b'>{WORDS}<!-- <p>no</p> --> 1 < 2 <style>p{{}}</style></article": WORDS + "1 < 2",
    f"<main><p>{WORDS}</main><footer>{WORDS * 4}</footer>": WORDS.strip(),
    f"""<article>{WORDS}<svg class="x" /><svg-icon></svg-icon><p>{WORDS}</p><button-group><button type=submit>Send
    </button></button-group>{WORDS}<svg><title/><svg><text>no</text></svg><style/><text>no</text></svg><select-box>{WORDS}
    </select-box><button>{WORDS}<template><p>no</p></template><button>no</button>{WORDS}<math/><script src=a />{WORDS}
    <style>no</style ><script-x>{WORDS}</script-x><script>no</article>""": (WORDS * 8).strip(),
    f'<body class="single has-sidebar"><p>{WORDS * 3}</p><p>{WORDS * 3}</p></body>': (WORDS * 6).strip(),
    f'<article>{WORDS}</article><section id="comments"><article>{WORDS}</article></section>': WORDS.strip(),
    f'<main>{WORDS}</main><footer><div class="text">Copyright notice {WORDS}</div></footer>': WORDS.strip(),
    f'<nav><div class="main"><a href=/>Shop</a></div></nav><p>{WORDS * 3}</p><p>{WORDS * 4}</p>': (WORDS * 7).strip(),
    f'<article>na<span class="hl">me</span> {WORDS}<span class="ad">no</span></article>': f"name {WORDS}".strip(),
    "": "",
    None: "",
    "<p": "",
    "<article>" + "<div>x</div>" * 5000 + "</article>": " ".join(["x"] * 5000),
}


def test_extracts_articles(spark):
    rows = [(i, "u", page, "x") for i, page in enumerate(PAGES)] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_main_text(pages).collect()
    assert len(found) == len(rows)
    expected = list(PAGES.values())
    for row in found:
        assert row.text == expected[row.page_id]
        assert row.n_chars == len(row.text)
    assert extract_main_text(pages.limit(0)).count() == 0
    assert {len(x) for x in LABELLED_BLOCKS} == {8}
