"""Test wrapper inference on handwritten pages and text extraction on synthetic sites with known articles."""

import html
import random
import re

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from feedgauge.llm import extraction, plans, wrappers
from feedgauge.llm.markup import parse_page
from feedgauge.session import setting
from tests.builders import frame
from tests.compare import assert_rows
from tests.llm.texts import generate_text, read_sample_table

PAGES_SCHEMA = "page_id long, url string, html string"
LAYOUTS = {
    "semantic": """<header><h1>Site</h1></header><nav>{menu}</nav><main><article><header><h1>{title}</h1></header>{body}
        <aside>{aside}</aside></article><section id=comments>{comments}</section></main><footer>{aside}</footer>""",
    "named": """<div id=top>{menu}</div><div class='cookieNotice'>{aside}</div><div class='wrap has-sidebar'>
        <div class=story><h1>{title}</h1><div class=ad-slot>{aside}</div>{body}<form><p>Your name<input></form></div>
        <div class=sidebar><p>{aside}</div></div><div class=comment-list>{comments}</div>""",
    "obfuscated": """<div class=x1>{menu}</div><div class=x2><h1>{title}</h1><div class=x3>{body}
        <div class=x4>Tell your friends about this story</div></div></div><div class=x5><p>{aside}</div>
        <div class=x6>{comments}</div>""",
    "nameless": "<div>{menu}</div><div>{aside}</div><div><h1>{title}</h1>{body}</div><div>{comments}</div><div>©</div>",
    "blog": """<div class=b1>{menu}</div><div class=b2><div class=post-header><h1>{title}</h1></div>{body}
        <div class=b3>{comments}</div></div>""",
    "plain": "<div><p>{aside}</div><div>{menu}</div><h2>{title}</h2><div>{body}</div><div><p>{aside}</div>",
    "tabular": "<table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{aside}<tr><td>All rights reserved</table>",
}


def merge_pages(*pages):
    merged, *rest = (wrappers.build_wrapper(parse_page(page)) for page in pages)
    for wrapper in rest:
        merged.absorb(wrappers.WrapperNode.from_json(wrapper.to_json()))
    return merged


def extract_texts(pages):
    return extraction.extract_main_text(pages, extraction.infer_wrappers(pages)).select(
        "page_id", "text"
    )


def make_page(layout, seed):
    rng = random.Random(seed)
    sizes = [6, *rng.choices(range(20, 60), k=rng.randint(2, 9))]
    title, *blocks = (generate_text(rng.random(), size) for size in sizes)
    block_templates = [
        "<p>{}</p>",
        "<p>{}",
        "<h2>{}</h2>",
        "<ul><li>{}</ul>",
        "<blockquote><p>{}</blockquote>",
    ]
    sections = {
        "title": title,
        "body": "".join(
            template.format(block)
            for template, block in zip(
                ["<p>{}", *rng.choices(block_templates, k=9)], blocks
            )
        ),
        "menu": "<ul>"
        + "".join(
            f"<li><a href=/{n}>{generate_text(n, 2)}</a>"
            for n in range(rng.randint(3, 8))
        )
        + "</ul>",
        "aside": generate_text(rng.random(), 15),
        "comments": "".join(
            f"<div class=y><p>{generate_text(rng.random(), 40)}</div>"
            for _ in range(rng.randint(0, 9))
        ),
    }
    return LAYOUTS[layout].format(**sections), "\n".join([title, *blocks])


@pytest.mark.parametrize(
    ("pages", "expected"),
    [
        (["<h1>A</h1><p>Hi", "<h1>B</h1><p>Hi"], "<h1>[slot]</><p>[literal]</>"),
        (["<h1>A</h1><p>x", "<p>x"], "(<h1>[literal]</>)?<p>[literal]</>"),
        (["<ul><li>a</ul>", "<ul><li>b<li>c</ul>"], "<ul>(<li>[slot]</>)+</>"),
        (["<div>a</div><div>b</div>"] * 2, "<div>[literal]</><div>[literal]</>"),
        (["<div>a</div>", "<div>a</div><div>b</div><div>c</div>"], "(<div>[slot]</>)*"),
        (
            ["<dt>k<dd>1", "<dt>k<dd>2<dt>k<dd>3"],
            "((<dt>[literal]</>)?(<dd>[slot]</>)?)+",
        ),
    ],
)
def test_merge_generalizes_mismatches_to_slots_optionals_and_repeats(pages, expected):
    assert str(merge_pages(*pages)) == f"<page>{expected}</>"


def test_large_wrapper_keeps_all_nodes_and_unmatched_content_is_extracted():
    class_names = [
        "".join(random.Random(seed).choices("qwxz", k=12)) for seed in range(2400)
    ]
    pages = [
        "<article>"
        + "".join(f"<p class={name}>{name}" for name in class_names[offset::2])
        for offset in (0, 1)
    ]
    assert str(merge_pages(*pages)).count("<p.") >= len(set(class_names))
    for wrapper in (merge_pages(*pages), merge_pages(pages[0])):
        assert (
            extraction.extract_page_text(parse_page(pages[1]), wrapper).split()
            == class_names[1::2]
        )


def test_removes_boilerplate_from_large_layouts():
    class_names = [
        "".join(random.Random(seed).choices("qwxz", k=12)) for seed in range(1100)
    ]
    bodies = [
        "".join(f"<p class={name}>{name}{page_id}" for name in class_names)
        for page_id in range(3)
    ]
    pages = [f"<article>{body}<p class=k>Share this" for body in bodies]
    wrapper = wrappers.WrapperNode.from_json(merge_pages(*pages).to_json())
    assert extraction.extract_page_text(parse_page(pages[0]), wrapper).split() == [
        f"{name}0" for name in class_names
    ]


def test_extracts_articles_from_all_layouts(spark):
    cases = [
        (f"https://{layout}.example/{seed}", *make_page(layout, seed))
        for layout in LAYOUTS
        for seed in range(25)
    ]
    cases += [
        (f"https://both.example/{seed}", *make_page([*LAYOUTS][seed % 3], seed))
        for seed in range(30)
    ]
    cases += [
        (None, *make_page("semantic", 1)),
        ("https://once.example", *make_page("named", 2)),
    ]
    pages = frame(
        spark,
        [(page_id, url, page) for page_id, (url, page, _) in enumerate(cases)],
        PAGES_SCHEMA,
    ).repartition(4)
    assert_rows(
        extract_texts(pages),
        [(page_id, article) for page_id, (_, _, article) in enumerate(cases)],
    )


def test_shuffle_join_spreads_skewed_host_across_tasks_without_changing_output(spark):
    cases = [
        (f"https://hot.example/{seed}", *make_page("obfuscated", seed))
        for seed in range(200)
    ]
    cases += [(None, *make_page("semantic", seed)) for seed in range(20)]
    cases += [("https://once.example", *make_page("named", 2))]
    pages = frame(
        spark,
        [(page_id, url, page) for page_id, (url, page, _) in enumerate(cases)],
        PAGES_SCHEMA,
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        texts = extraction.extract_main_text(
            pages, extraction.infer_wrappers(pages), 0, pages_per_part=5
        )
        actual = (
            texts.withColumn("task", spark_partition_id())
            .toPandas()
            .sort_values("page_id")
        )
    assert actual.text.tolist() == [article for _, _, article in cases]
    assert actual.task.value_counts().max() < len(cases) / 2


def test_extracts_article_blocks_from_sample_pages(spark, data_dir):
    expected = []
    for row in read_sample_table(data_dir, "pages"):
        blocks = re.split(
            r"</?(?:p|h1|br|b)>",
            re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1],
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert_rows(plans.page_texts(spark, data_dir), expected)


def test_handles_edge_cases_and_malformed_html(spark):
    # The malformed HTML is synthetic test data.
    cases = {
        None: "",
        "": "",
        "<nav>only a menu</nav><script>x = '<p>no</p>'</script><!-- <p>no -->": "",
        "just\n text &amp;lt; &#x1F600;&nbsp;1 < 2": "just text &lt; 😀 1 < 2",
        "<P title='a>b'>in<B>line</b><br>next<p hidden>no<p>cut <a href='": "inline\nnext\ncut",
        "<div><div>short</div><div>a much longer paragraph</div></div>": "short\na much longer paragraph",
        "<div>" * 5000 + "deep": "deep",
        "<p>&#" + "9" * 5000 + ";": "�",
        "".join(f"<p>long {n}" for n in range(20_000)): "\n".join(
            f"long {n}" for n in range(20_000)
        ),
    }
    rows = [
        (page_id, f"http://site{page_id}.example", page)
        for page_id, page in enumerate(cases)
    ]
    duplicate_template = (
        "<h1>Same</h1><p>on every page<footer>while this longer footer counts to {}"
    )
    duplicates = [
        (None, "http://copies.example", duplicate_template.format(i // 2))
        for i in range(4)
    ]
    pages = frame(spark, rows + duplicates, PAGES_SCHEMA).withColumns(
        {name: lit(0) for name in ("text", "host", "wrapper")}
    )
    assert_rows(
        extract_texts(pages),
        [*enumerate(cases.values()), *[(None, "Same\non every page")] * 4],
    )


def test_empty_input_returns_no_texts(spark):
    assert extract_texts(frame(spark, [], PAGES_SCHEMA)).isEmpty()
