"""Tests for wrapper inference and article extraction on synthetic sites with known article text."""

import random
from collections import Counter
from functools import partial, reduce
from html import escape
from html.parser import HTMLParser
from itertools import product

import pytest

from cotaste.llm.articles import article_text
from cotaste.llm.main_text import extract_main_text, infer_wrappers
from cotaste.llm.markup import read_page
from cotaste.llm.queries import page_texts
from cotaste.llm.wrappers import Part, fold_repeats, generalise, prune_rare_parts
from tests.llm.corpus import generate_text, add_conflicting_columns
from tests.support import rows, table

PAGE_SCHEMA = "page_id bigint, url string, html string"

# Page templates, ranging from semantic markup to containers with meaningless or missing class names.
LAYOUTS = {
    "semantic": """<header><h1>The Daily Site</h1><nav>{menu}</nav></header><div class="cookie-notice">{fixed}</div>
        <main><article><header><h1>{title}</h1><p>{teaser}</p></header>{body}<div class="ad-slot">{teaser}</div>
        <form><label>{fixed}</label></form></article><section id="comments">{comments}</section></main>
        <aside><p>{teaser}</p></aside><footer>{fixed}</footer>""",
    "opaque": """<div class="qa">{menu}</div>{notice}<div class="qb"><div class="qc"><h1>{title}</h1>
        <div class="qd">{body}<div class="qe">{fixed}</div></div></div>
        <div class="qf"><h3>More</h3>{menu}<p>{teaser}</p></div></div>
        <div class="qg">{comments}</div><div class="qh">{fixed}</div>""",
    "split": """<div class="top">{menu}</div><div class="w"><div class="t"><h1>{title}</h1></div>{sections}
        <div class="k">{comments}</div></div><div class="end">{fixed}</div>""",
    "inserts": """<article><h1>{title}</h1><div class="by">{name}</div>{sections}</article><div>{comments}</div>""",
    "nameless": "<div>{menu}</div>{notice}<div><h1>{title}</h1>{body}</div><div>{comments}</div><div><p>{fixed}</div>",
    "table": """<form><table><tr><td colspan=2>{fixed}<tr><td>{menu}<td><h1>{title}</h1>{body}{menu}<td>{teaser}
        <tr><td>{fixed}</table></form>""",
}


def one_line(draw, words):
    return " ".join(generate_text(draw, words).split())


def generate_page(draw, layout):
    make_line = partial(one_line, draw)
    templates = ["<p>{}</p>"] * 5 + [
        "<p><b>{}",
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
        "<blockquote><p>{}</p></blockquote>",
    ]
    title = make_line(5)
    blocks = [make_line(draw.randint(15, 60)) for _ in range(draw.randint(1, 12))]
    html = LAYOUTS[layout].format(
        title=title,
        body="".join(
            (draw.choice(templates) if i else templates[0]).format(text)
            for i, text in enumerate(blocks)
        ),
        sections=f"<div class=z>{make_line(3)}</div>".join(
            f"<div class=s><p>{text}</div>" for text in blocks
        ),
        name=make_line(2),
        menu="<ul>"
        + "".join(f"<li><a href='/{i}'>{make_line(4)}</a>" for i in range(6))
        + "</ul>",
        comments="".join(
            f"<div class=r><h4>{make_line(1)}</h4><p>{make_line(25)}</p></div>"
            for _ in range(draw.randint(0, 9))
        ),
        notice=draw.choice(["", "<div>We are closed on Sunday.</div>"]),
        fixed="All rights reserved by the owners of this site, who repeat that at length on every page. "
        * 4,
        teaser=make_line(10),
    )
    return (
        f"<!DOCTYPE html><html><head><title>{title}</title></head><body>{html}",
        "\n".join([title, *blocks]),
    )


def infer_page_pattern(*pages):
    return reduce(generalise, map(read_page, pages)).pattern()


def test_mismatches_generalise_to_text_fields_optionals_and_repeats():
    pages = (
        "<h1>Shop</h1><h2>Tea</h2><ul><li>a<li>b</ul>",
        "<h1>Shop</h1><p>Sale</p><h2>Jam</h2><ul><li>c</ul>",
    )
    assert (
        infer_page_pattern(*pages)
        == "<page> <h1> #fixed </> (<p> #text </>)? <h2> #text </> <ul> (<li> #text </>)+ </> </>"
    )
    pages = "<dt>a<dd>b", "<dt>c<dd>d<dt>e<dd>f<dt>g<dd>h", ""
    assert infer_page_pattern(*pages) == "<page> (<dt> #text </> <dd> #text </>)* </>"


def test_pruning_bounds_wrapper_size_and_keeps_most_frequent_parts():
    wrapper = reduce(
        generalise,
        (
            read_page(f"<div class='{'x' * size}'>a</div><p>{size}")
            for size in range(1, 30)
        ),
    )
    prune_rare_parts(wrapper, 3)
    assert Part.from_json(wrapper.to_json()).pattern() == "<page> <p> #text </> </>"


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a &amp;lt; b&#x21;&nbsp; \n c<b>d</b>e<br>f < g", "a &lt; b! cde\nf < g"),
        (
            "<script>x='</p>'</script><!-- <p>no --><P title='a>b'>yes<style>p{}</style><span hidden>no</span>",
            "yes",
        ),
        (
            "<nav><a href='/'>Home</a></nav><article></article><footer>Legal</footer>",
            "",
        ),
        ("just text", "just text"),
        ("<p>cut <a href='unfinished", "cut"),
        ("<div>" * 5000 + "deep", "deep"),
        (
            "<article>" + "<p>a<h2>b</h2><p>c<ul><li>d</ul>" * 5000,
            "\n".join("abcd" * 5000),
        ),
        (f"<p>&#{'9' * 5000};&#{'0' * 5000}65;", "\N{REPLACEMENT CHARACTER}A"),
    ],
    ids=[
        "references",
        "hidden",
        "no article",
        "no markup",
        "truncated",
        "deep",
        "long",
        "long references",
    ],
)
def test_extracts_full_text_from_single_page(html, text):
    assert article_text(read_page(html), read_page(html)) == text


@pytest.mark.parametrize(
    "entry",
    ["<li><p class={0}>{0}</p></li>", "<dt>{0}</dt><dd><p class={0}>{0}</p></dd>"],
)
def test_extracts_all_entries_from_long_heterogeneous_list(entry):
    names = ["".join(letters) for letters in product("qvwxz", repeat=6)]
    page = read_page("<article>" + "".join(map(entry.format, names)))
    assert list(dict.fromkeys(article_text(page, page).split("\n"))) == names


def test_extracts_exact_article_text_for_all_layouts(cramped):
    rng = random.Random(1)
    hosts = [layout for layout in LAYOUTS for _ in range(40)]
    cases = [
        (f"https://{layout}.example/{i}", *generate_page(rng, layout))
        for i, layout in enumerate(hosts)
    ]
    cases += [
        cases[0],
        cases[50],
        cases[50],
        (None, "<p>x", "x"),
        ("::", "", ""),
        (cases[0][0], None, ""),
    ]
    pages = [(i or None, *page) for i, page in enumerate(cases)] * 2
    pages_df = add_conflicting_columns(
        table(cramped, [page[:3] for page in pages], PAGE_SCHEMA),
        "host",
        "text",
        "wrapper",
    )
    wrappers_df = infer_wrappers(pages_df, fan_in=5)
    assert [row[0] for row in rows(wrappers_df)] == [
        "",
        *sorted(f"{layout}.example" for layout in LAYOUTS),
    ]
    assert Counter(rows(extract_main_text(pages_df, wrappers_df))) == Counter(
        (page[0], page[1], page[3]) for page in pages
    )


@pytest.mark.parametrize("fan_in", [256, 12])
def test_removes_per_layout_boilerplate_on_host_with_many_layouts(spark, fan_in):
    # Synthetic site with 125 layouts, whose pages share more than 4,000 parts in total.
    rng, cases = random.Random(3), []
    for name in map("".join, product("qvwxz", repeat=3)):
        menu = "".join(
            f"<div class={name}{letter}><a href=/>{letter}</a></div>"
            for letter in "bcdfghjklmnpqrs"
        )
        for _ in range(6):
            title, body = (
                " ".join(generate_text(rng, n_words).split()) for n_words in (5, 60)
            )
            article = f"<div class=qc><h1>{title}</h1><p>{body}</p><blockquote>Printed by {name}.</blockquote></div>"
            cases.append(
                (f"<div class={name}>{menu}{article}</div>", f"{title}\n{body}")
            )
    pages_df = table(
        spark,
        [(i, "http://a.example", html) for i, (html, _) in enumerate(cases)],
        PAGE_SCHEMA,
    )
    texts = [
        row[2]
        for row in rows(extract_main_text(pages_df, infer_wrappers(pages_df, fan_in)))
    ]
    assert (
        sum(text != expected for text, (_, expected) in zip(texts, cases, strict=True))
        == 0
    )


def test_duplicate_pages_keep_article_and_empty_input_returns_no_rows(spark):
    html, text = generate_page(random.Random(2), "semantic")
    duplicates_df = table(
        spark, [(i, "http://a.example", html) for i in range(9)], PAGE_SCHEMA
    )
    assert {row[2] for row in rows(extract_main_text(duplicates_df))} == {text}
    assert rows(extract_main_text(table(spark, [], PAGE_SCHEMA))) == []


def encode_as_letters(number):
    return "q" + str(number).translate(str.maketrans("0123456789", "bcdfghjklm"))


def extract_site_texts(html_pages):
    wrapper = Part.from_json(reduce(generalise, map(read_page, html_pages)).to_json())
    assert wrapper.pattern().startswith("<page>")
    return [article_text(read_page(html), wrapper) for html in html_pages]


@pytest.mark.parametrize("depth", [5, 70, 5000])
def test_nesting_depth_does_not_affect_extracted_text(depth):
    rng = random.Random(4)
    html_pages, texts = zip(*(generate_page(rng, "semantic") for _ in range(3)))
    assert extract_site_texts(
        [html.replace("<body>", "<body>" + "<div>" * depth) for html in html_pages]
    ) == list(texts)


@pytest.mark.parametrize("length", [2, 5, 37])
def test_folds_repeated_group_of_any_length(length):
    group = "".join(f"<p class={encode_as_letters(i)}>text" for i in range(length))
    group_pattern = " ".join(
        f"<p.{encode_as_letters(i)}> #text </>" for i in range(length)
    )
    assert (
        infer_page_pattern(f"<h1>top</h1>{group * 3}")
        == f"<page> <h1> #text </> ({group_pattern})+ </>"
    )


def test_fold_repeats_removes_all_tandem_repeats_and_preserves_text():
    rng = random.Random(5)
    for _ in range(200):
        motif = rng.choices("abcdef", k=rng.randint(1, 12))
        tokens = [
            *rng.choices("abc", k=20),
            *motif * rng.randint(1, 4),
            *rng.choices("abc", k=20),
        ]
        folded = fold_repeats(
            [Part(f"#{token}", blocks=[(i, token)]) for i, token in enumerate(tokens)]
        )
        labels = [part.label for part in folded]
        assert not any(
            labels[a:b] == labels[b : 2 * b - a]
            for b in range(len(labels))
            for a in range(b)
        )
        assert sorted(
            block for part in Part("", folded).walk() for block in part.blocks
        ) == list(enumerate(tokens))


def test_long_class_names_differing_only_in_suffix_are_not_merged():
    assert "+" not in infer_page_pattern(
        "".join(
            f"<div><div class={'q' * 60}{suffix}>text</div></div>" for suffix in "xy"
        )
    )


@pytest.mark.parametrize(
    "hidden",
    [
        "<span hidden>x <span>y</span> z</span>",
        "<a href=/ style='display:none'>x<br>y</a>",
    ],
)
def test_excludes_all_descendants_of_hidden_element(hidden):
    assert extract_site_texts([f"<p>a {hidden} b<p>c <i hidden>never closed<p>d"]) == [
        "a b\nc\nd"
    ]


@pytest.mark.parametrize("pages", [1, 30])
@pytest.mark.parametrize(
    "frame",
    [
        "<article class='post comments-open'>{}</article>{}",
        "<div class='entry share-enabled'>{}</div>{}",
        "<div class=content-sidebar-wrap><div class=text>{}</div>{}</div>",
        "<article class='post {2}'>{0}</article>{1}",
    ],
)
def test_keeps_long_variable_text_despite_boilerplate_class_name(frame, pages):
    rng = random.Random(6)
    html_pages = []
    expected = []
    make_line = partial(one_line, rng)
    for i in range(pages):
        title, *body = [make_line(5), make_line(50), make_line(60)] if i != 7 else [""]
        article = f"<h2>{title}</h2>" + "".join(
            f"<p>{text}</p><div class=ad>{make_line(9)}</div>" for text in body
        )
        comments = "".join(
            f"<div class=r><p>{make_line(40)}</p></div>"
            for _ in range(rng.randint(1, 12))
        )
        boilerplate = f"<div class=sidebar><p>{make_line(30)}</p></div><div id=comments>{comments}</div>"
        html_pages.append(
            "<div>A site</div>"
            + frame.format(article, boilerplate, "comments-open" * (i % 3 == 0))
        )
        expected.append("\n".join([title, *body]))
    actual = extract_site_texts(html_pages)
    assert actual[:7] + actual[8:] == expected[:7] + expected[8:] and actual[7:8] in (
        [],
        [""],
        ["A site"],
    )


def test_wrapper_size_is_independent_of_layout_and_page_count(spark):
    make_line = partial(one_line, random.Random(7))
    cases = []
    for n_pages, kind in product((300, 3000), ("layouts", "slugs")):
        for i in range(n_pages):
            name = encode_as_letters(i // 5 if kind == "layouts" else i)
            title = make_line(5)
            body = make_line(30)
            article = f"<div class=z><h1>{title}</h1><p>{body}</p><blockquote>Printed here.</blockquote></div>"
            cases.append(
                (
                    f"http://{kind}.{n_pages}",
                    f"<div id={name}>{article}</div>",
                    f"{title}\n{body}",
                )
            )
    pages_df = table(
        spark, [(i, *page[:2]) for i, page in enumerate(cases)], PAGE_SCHEMA
    )
    wrapper_sizes = {
        (row.host, len(Part.from_json(row.wrapper).walk()))
        for row in infer_wrappers(pages_df).collect()
    }
    assert len(wrapper_sizes) == 4 and {size for _, size in wrapper_sizes} == {
        len(read_page(cases[0][1]).walk())
    }
    assert [row[2] for row in rows(extract_main_text(pages_df))] == [
        page[2] for page in cases
    ]


class ReferenceArticleParser(HTMLParser):
    """Extract the text of a page's ``article`` element using the standard library's HTML parser."""

    def __init__(self, source):
        super().__init__()
        self.blocks, self.open = [""], Counter()
        self.feed(source or "")
        self.close()
        self.text = "\n".join(
            filter(None, (" ".join(block.split()) for block in self.blocks))
        )

    def handle_starttag(self, tag, attrs, delta=1):
        self.open[tag] += delta
        if tag not in ("a", "b", "i", "script"):
            self.blocks.append("")

    def handle_endtag(self, tag):
        self.handle_starttag(tag, [], -1)

    def handle_data(self, data):
        if self.open["article"] and not any(
            self.open[tag] for tag in ("script", "aside", "form")
        ):
            self.blocks[-1] += data


def test_page_texts_query_matches_reference_parser(spark, medium_dir, tmp_path):
    rng = random.Random(8)
    templates = [
        "<p>{} <i>{}</i>",
        "<p>{}<br>{}</p>",
        "<h3>{}</h3><p>{}</p>",
        "<ol><li>{}<li>{}</ol>",
    ]
    templates += [
        "<p>{}<script>'{}'</script></p>",
        "<p>{}</p><aside>{}</aside>",
        "<form>{}<!-- {} --></form>",
    ]

    def generate_blocks(count):
        texts = (
            escape(f"{generate_text(rng, 12, 'cc')} <&> \t'") for _ in range(2 * count)
        )
        return "".join(rng.choices(templates, k=count)).format(*texts)

    pages = rows(spark.read.parquet(f"{medium_dir}/pages.parquet"))
    for i in range(200):
        article = f"<article><h1>{one_line(rng, 4)}</h1>{generate_blocks(rng.randint(1, 30))}</article>"
        pages.append(
            (
                -1 - i,
                "http://made.example",
                f"<nav>{generate_blocks(2)}</nav>{article}<footer>{generate_blocks(2)}",
            )
        )
    table(spark, pages, PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    expected = [
        (page_id, url, ReferenceArticleParser(html).text)
        for page_id, url, html in sorted(pages)
    ]
    assert rows(page_texts(spark, str(tmp_path))) == [
        (*row, len(row[2])) for row in expected
    ]
