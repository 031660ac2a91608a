"""Tests for HTML main text extraction. All pages are synthetic."""

import html
import re
from collections import Counter, defaultdict

import pytest

from riverloom.llm import html_extraction, jobs
from riverloom.llm.html_tokens import tokenize
from tests.llm.support import (
    generate_random_words,
    read_sample_rows,
    with_clashing_columns,
)


def create_pages_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(3)
    )


def make_site_rows(host, bodies, first_id=0):
    return [
        (first_id + index, f"https://{host}/{index}", body)
        for index, body in enumerate(bodies)
    ]


def extract_page_texts(spark, rows):
    return dict(
        html_extraction.extract_main_text(create_pages_df(spark, rows))
        .select("page_id", "text")
        .collect()
    )


def generate_random_text(word_count, seed):
    return " ".join(generate_random_words(word_count, seed))


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            "<p>a <b>b</b>c\n d<br>e<P>f &amp; &lt;g&gt;&nbsp;&#233;",
            ["a bc d e", "f & <g> é"],
        ),
        (
            '<script>x="</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">1 < 2',
            ["1 < 2"],
        ),
        (
            "<ul><li>a<li>b</ul></div>c<hr>d<table><tr><td>e<td>f<tr><td>g<br> <br>h",
            list("abcdefgh"),
        ),
        (
            "<p>a<button>no</button><span class='ad'>no</span>b<svg/>c<script>never closed",
            ["abc"],
        ),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"]),
        ("a&#" + "9" * 5000 + ";b&#xD800;", ["a\ufffdb\ufffd"]),
    ],
    ids=["inline", "hidden", "unclosed", "furniture", "deep", "impossible references"],
)
def test_tokenize_extracts_text_blocks(markup, blocks):
    assert [token.text for token in tokenize(markup) if token.text] == blocks


def test_full_page_wrapper_is_not_treated_as_boilerplate():
    page = "<form><div class=sidebar-left><h1>Title</h1><p>Body<div id=userComments>No</div></div><nav>Home</form>"
    assert [token.text for token in tokenize(page) if token.prose_chars] == [
        "Title",
        "Body",
    ]


def test_removes_template_text_without_markup_hints(spark, without_broadcasts):
    legal_text = generate_random_text(400, "legal")
    shared_quote = "A line that some articles quote."
    articles = [
        [
            generate_random_text(3, n),
            *(generate_random_text(40, f"{n} {i}") for i in range(n % 4)),
            *[shared_quote] * (n % 3 == 0),
        ]
        for n in range(24)
    ]
    bodies = [
        f"<body><div class=a>{legal_text}</div><div class=b>Today: {generate_random_text(12, -n)}</div>"
        f"<div id=post{n}><h1>{title}</h1><p>Print this page</p>{''.join(f'<p>{text}' for text in paragraphs)}</div>"
        + "".join(
            f"<div class=c><h4>Reader {i}</h4><p>{generate_random_text(25, n * i)}</div>"
            for i in range(n % 7)
        )
        for n, (title, *paragraphs) in enumerate(articles)
    ]
    actual = extract_page_texts(
        spark,
        make_site_rows("a.example", bodies)
        + make_site_rows("lone.example", bodies[:1], 100),
    )
    assert actual.pop(100) == "\n\n".join(
        [articles[0][0], "Print this page", shared_quote]
    )
    assert actual == {
        page_id: "\n\n".join(article) for page_id, article in enumerate(articles)
    }


# Markup placed between a page's banner and its legal block. {a}, {b} and {c} are article paragraphs, and {x} and {y}
# are other text that varies per page. Sections enclosed in a pair of | markers are excluded from the expected article.
PAGE_TEMPLATES = {
    "lead outside the body": "<main><h1>{title}</h1><p>{a}</p><div class=body><p>{b}<p>{c}</div></main>",
    "head beside the body": "<div class=head><h1>{title}</h1><p>By {name}</div><div class=body><p>{b}<p>{c}</div>",
    "topic in a class": "<article class='post category-social'><h1>{title}</h1><p>{a}<p><a href=x>{name}</a></article>",
    "comments in a class": "<div class='post comments-open'><h1>{title}</h1><p>{a}</p>"
    "|<div id=comments>{x}</div>|</div>",
    "topic in an id": "<article><h1>{title}</h1><p>{a}<section id=related-work><h2>Related work</h2><p>{b}</section>"
    "|<section class=related-posts><h2>More</h2><p>{x}</section>"
    "<div class='share social-x'>Share {name}</div>|</article>",
    "teaser": "|<article><h2>{name}</h2><p>{x}</article>|<div class=story><h1>{title}</h1><p>{a}<p>{b}</div>",
    "teaser within": "<main><h1>{title}</h1><div><p>{a}<p>{b}</div>|<article><h1>{name}</h1><p>{x}</article>|</main>",
    "recipe": "<div><h1>{title}</h1><h2>Ingredients</h2><ul><li>Salt<li>{name}</ul><p><b>Tools</b><p>{a}"
    "<h2>Method</h2><p>Heat the oven first.<p>{b}</div>",
    "flat": "<h1>{title}</h1><p>{a}<p>{b}<table><tr><td>{name}</table>|<div class=c><p>{x}<p>{y}<p>{x} {y}</div>|",
    "long lead": "<main><h1>{title}</h1><p>{a}<p>{b}</p><article><p>{c}<p>{x}<p>{y}</article></main>",
    "table": "<table><tr>|<td>{name}|<td><h1>{title}</h1><p>{a}<p>{b}|<td>{x}|</table>",
    "tagged": "|<div><h1>Site</h1></div>|<article class='post tag-ads'><h1>{title}</h1><p>{a}</article>",
    "advert as article": "<div><h1>{title}</h1><p>{a}</div>|<article class=ad><h1>{name}</h1><p>{x}</article>|",
    "references": "<div><h2>{title}</h2><p>{a}<section id=related-work><h3>Related work</h3><p>{b}"
    "<ul><li><a href=x>{name}</a></ul></section></div>",
    "own header": "<div class=post><header><h1>{title}</h1></header><div class=t>{a}</div><div class=t>{b}</div></div>",
}


def render_page(layout, seed):
    """Render ``layout`` with random text and return the page HTML and its expected article text."""
    values = {
        key: generate_random_text(3 if len(key) > 1 else 30, f"{seed} {key}")
        for key in ("title", "name", *"abcxy")
    }
    content = layout.format(**values)
    blocks = re.split("<[^>]*>", "".join(content.split("|")[::2]))
    boilerplate = f"<header><h1>The Site</h1></header><div class=top>{generate_random_text(20, 0)}</div><div>{generate_random_text(300, 1)}</div>"
    page = f"<body>{boilerplate}{content.replace('|', '')}<div class=end>{generate_random_text(12, 2)}</div>"
    return page, "\n\n".join(filter(None, blocks))


def test_extracts_full_article_for_every_layout_and_host_size(spark):
    cases = [
        (name, size, index)
        for name in PAGE_TEMPLATES
        for size in (1, 2, 4, 5, 20)
        for index in range(size)
    ]
    rendered = [render_page(PAGE_TEMPLATES[case[0]], case) for case in cases]
    rows = [
        (n, f"http://{size}.{name.replace(' ', '-')}/", rendered[n][0])
        for n, (name, size, _) in enumerate(cases)
    ]
    actual = extract_page_texts(spark, rows)
    assert {
        case[:2] for n, case in enumerate(cases) if actual[n] != rendered[n][1]
    } == set()


def test_job_needs_template_to_remove_boilerplate_only_detectable_across_pages(
    spark, tmp_path, monkeypatch
):
    notice = "<div>Readers like you keep this site going.</div>"
    legal_text = f"<p class=small>{generate_random_text(200, 3)}"
    layout = f"<article><h1>{{title}}</h1><p>{{a}}</p>|{notice}|<p>{{b}}|{legal_text}|</article>"
    rendered = [render_page(layout, seed) for seed in (1, 2)]
    create_pages_df(
        spark, make_site_rows("a.example", [page for page, _ in rendered])
    ).write.parquet(str(tmp_path / "pages.parquet"))

    def count_correct_pages():
        return sum(
            row.text == rendered[row.page_id][1]
            for row in jobs.page_texts(spark, str(tmp_path)).collect()
        )

    assert count_correct_pages() == 2
    original_deduce_templates = html_extraction.deduce_templates
    monkeypatch.setattr(
        html_extraction,
        "deduce_templates",
        lambda *args: original_deduce_templates(*args).limit(0),
    )
    assert count_correct_pages() == 0


def test_equivalence_classes_group_tokens_by_occurrence_vector(spark):
    def render_body(n):
        reviews = "".join(
            f"<dl><dt>Rating<dd>{generate_random_text(2, 100 * n + i)}</dl>"
            for i in range(n % 4)
        )
        sale = "<div class=sale><h2>Sale</h2></div>" * (n % 3 == 0)
        return f"<body><h1>{generate_random_text(3, n)}</h1>{sale}<h3>Reviews</h3>{reviews}"

    role_counts = [
        Counter(token.role for token in tokenize(render_body(n))) for n in range(12)
    ]
    roles_by_vector = defaultdict(set)
    for role in set().union(*role_counts):
        roles_by_vector[tuple(page_counts[role] for page_counts in role_counts)].add(
            role
        )
    expected = {
        frozenset(roles)
        for vector, roles in roles_by_vector.items()
        if sum(map(bool, vector)) > 1
    }
    classes = html_extraction.deduce_templates(
        create_pages_df(spark, make_site_rows("a.example", map(render_body, range(12))))
    ).collect()
    assert {frozenset(row.roles) for row in classes} == expected and len(expected) == 3


def test_equivalence_classes_must_be_ordered_and_nested(spark):
    def render_body(n):
        unordered_tags = (
            ["<h2></h2>", "<h3></h3>"][:: 1 if n % 4 else -1]
            if n % 2 == 0
            else ["", ""]
        )
        overlapping_tags = ["<h4></h4>", "<h5></h5>"] if n % 3 == 0 else ["", ""]
        items = "".join(
            f"<li>{generate_random_text(5, 10 * n + i)}</li>" for i in range(1 + n % 5)
        )
        return f"<body>{''.join(unordered_tags)}{overlapping_tags[0]}<ul>{items}</ul>{overlapping_tags[1]}</body>"

    classes = html_extraction.deduce_templates(
        create_pages_df(spark, make_site_rows("a.example", map(render_body, range(30))))
    ).collect()
    body_role, list_role, item_role, *_ = (
        token.role for token in tokenize("<body><ul><li>")
    )
    expected = {
        (0, (body_role, list_role, -list_role, -body_role)),
        (list_role, (item_role, -item_role)),
    }
    assert {(row.parent, tuple(row.roles)) for row in classes} == expected


def test_handles_pages_without_template_and_edge_case_rows(spark):
    semantic_html = (
        "<title>t</title><header>Site</header><nav>Home</nav><div id='cookie-notice'>We use cookies</div>"
        "<article><header><h1>Title</h1></header><div class='ad'>Buy</div><p>Body <a href=x>link</a></p>"
        f"<form>Sign up</form><section class=comments><article>{generate_random_text(99, 1)}</article></section></article>"
        f"<aside>{generate_random_text(99, 2)}</aside><footer>Legal</footer>"
    )
    long_text = generate_random_text(200_000, 3)
    rows = [
        (1, None, semantic_html),
        (2, "no url", None),
        (3, "http://b.example", ""),
        (4, None, "bare text"),
    ]
    rows += [
        (None, "http://b.example", "<nav>menu</nav>"),
        (5, "http://b.example", f"<p>{long_text}"),
    ]
    rows += make_site_rows(
        "copies.example", ["<nav>menu</nav><div><p>same</div>"] * 6, 10
    )
    expected = {
        1: "Title\n\nBody link",
        2: "",
        3: "",
        4: "bare text",
        None: "",
        5: long_text,
    }
    result = (
        html_extraction.extract_main_text(create_pages_df(spark, rows + rows[-1:]))
        .select("page_id", "text")
        .collect()
    )
    assert (
        dict(result) == expected | dict.fromkeys(range(10, 16), "same")
        and len(result) == len(rows) + 1
    )
    assert extract_page_texts(spark, []) == {}


def test_job_extracts_article_from_every_sample_page(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    expected = []
    for page in read_sample_rows(data_dir, "pages"):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(jobs.page_texts(spark, data_dir).collect()) == sorted(expected)
