"""Article text and web archives of made-up pages."""

from __future__ import annotations

import gzip
import io
import json

import pytest

from tablewright.llm import main_text, warc
from tablewright.llm.labelled_pages import labelled_pages
from tablewright.llm.page_blocks import read_blocks


def test_labels_of_unseen_pages():
    model = main_text.default_model()
    right = total = 0
    for rows, labels in map(main_text.as_sequence, labelled_pages(100, seed=77)):
        right += sum(a == b for a, b in zip(model.decode(rows), labels))
        total += len(labels)
    assert right > 0.97 * total


def test_text_of_a_page():
    page = ('<html><head><title>No</title><script>var a="</p>";</script></head><body><nav><a href="/">Home</a></nav><article><h1>Tea &amp; cake</h1>'
            '<p>First <b>bold</b>\n  words&nbsp;here.<p>Second<br>line is a bit longer.</article><footer>&copy; Someone</footer>')
    assert main_text.main_blocks(page, main_text.default_model()) == ["Tea & cake", "First bold words here.", "Second line is a bit longer."]
    assert main_text.main_blocks("", main_text.default_model()) == []


@pytest.mark.parametrize("start", ["<body>", "", "<body><noscript>No</noscript>"])
def test_a_head_may_lack_its_end_tag(start):
    text = "<article><h1>Tea &amp; cake</h1><p>First words of a page that are long enough to be read.</p></article>"
    page = f"<html><head><title>No</title><noscript><img src=x>No</noscript><meta charset=utf-8>\n{start}{text}"
    want = ["Tea & cake", "First words of a page that are long enough to be read."]
    assert main_text.main_blocks(page, main_text.default_model()) == want
    assert [b[0] for b in read_blocks("<head><title>No</title>Bare text<p>and more")] == ["Bare text", "and more"]


def test_archive_round_trip(spark):
    pages = [(1, "u1", "<p>é</p>"), (2, "u2", "<p>é</p>"), (3, None, None), (4, "u4", ""), (5, "u\r\n5", "a\r\n\r\nb"), (None, "u6", "x")]
    rows = {r.page_id: r for r in warc.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert len(rows) == 6
    assert (rows[1].record_type, rows[1].refers_to, rows[1].payload_bytes) == ("revisit", 2, 9)
    assert (rows[3].record_type, rows[3].refers_to) == ("revisit", 4)
    assert rows[2].payload == "<p>é</p>" and rows[5].payload == "a\r\n\r\nb" and rows[None].payload == "x"
    assert rows[4].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_normalised_members_open_alone():
    records = [warc.make_record(i, "u", b"x" * (i * 700_000), None) for i in range(4)]
    out, index = io.BytesIO(), io.BytesIO()
    assert warc.normalise(io.BytesIO(gzip.compress(b"".join(records))), out, index) == 4
    for record, line in zip(records, index.getvalue().splitlines()):
        place = json.loads(line)
        assert gzip.decompress(out.getvalue()[place["offset"] : place["offset"] + place["length"]]) == record
    with pytest.raises(ValueError):
        warc.normalise(io.BytesIO(gzip.compress(records[1][:-9])), io.BytesIO(), io.BytesIO())


SENTENCES = [f"This is sentence number {i} of the article, which tells us about the river and the town near it." for i in range(5)]


@pytest.mark.parametrize("page", [
    '<p class="notice">We use cookies.<div class="article">{}</div>',
    '<table><tr><td class="sidebar"><a href="/">Home</a><td class="content">{}</table>',
    '<ul class="nav"><li><a href="/">Home</a><li><a href="/b">News</a></ul><article>{}</article>',
    '<dl class="menu"><dt>Home<dd><a href="/">Start</a></dl><article>{}</article>',
    '<select><option>One<option>Two</select><article>{}</article>',
])
def test_end_tags_may_be_left_out(page):
    html = f"<html><body>{page.format(''.join(f'<p>{s}' for s in SENTENCES))}</body></html>"
    assert main_text.main_blocks(html, main_text.default_model()) == SENTENCES


def test_a_cell_closes_only_cells_of_its_own_table():
    blocks = read_blocks('<table><tr><td class="content"><table><tr><td>inner<td>next</table>outer<td>last</table>')
    assert [(text, "content" in above.marks) for text, _, above in blocks] == [("inner", True), ("next", True), ("outer", True), ("last", False)]


def test_what_lies_above_a_block_does_not_grow_with_the_page():
    for page in ("<table><tr>" + "<td>cell" * 20_000, "<div>text" * 20_000 + "</b>" * 20_000):
        blocks = read_blocks(page)
        assert len(blocks) == 20_000 and len(blocks[-1][2].places) <= 1
