"""Tests for the HTML and PDF parsers. All inputs, including corrupt ones, are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests import plain
from tests.samples import PAGES, make_pdf, make_pdf_from_streams
from tests.support import rows
from tidepress.session import create_local_df
from tidepress.sources.html import extract_page_fields, parse_page
from tidepress.sources.pdf import extract_pdf_text
from tidepress.sources.pdf_text import read_pages

hypothesis_settings = settings(
    max_examples=300, deadline=None, database=None, derandomize=True
)

HTML_FRAGMENTS = (
    "<p>|</p>|<p/>|<div>|</div>|<b>|</b>|<br>|<span>|</span>|<span class='author x'>|<time>|</time>"
    "|<meta name=author content=A>|<script>|</script>|<!-- <p> -->|one| two |&amp;"
    "|<P title='a>b' hidden>|</P >|<STYLE media=all>|</style >|<script src=x />|<scripted>|<br/>"
    '|<time CONTENT = "&lt;it\'s">|<span class=author content>|<!DOCTYPE x>|<?php ?>|< 3|&#x41|&no'
    "|<p data-src=/news/>|<span class=author data-u=/by/jo/>|<script src=/a/>|<p id='a'/>"
    "|<![CDATA[x>y]]>"
).split("|")


def make_pdf_df(spark, **contents):
    return create_local_df(spark, "file_path string, content binary", contents.items())


def append_pdf_objects(pdf, *objects):
    """Return the PDF with the given objects appended, numbered from 90."""
    serialized = b"".join(
        b"%d 0 obj %s endobj\n" % item for item in enumerate(objects, 90)
    )
    return pdf.replace(b"trailer", serialized + b"trailer")


def stream(data, header=b""):
    return b"<< /Length %d %s >>\nstream\n%s\nendstream" % (len(data), header, data)


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (PAGES["six"], ("0   1   2   3   4", None, "now")),
        (PAGES["unclosed"], ("ab b", "By A & B", None)),
        (PAGES["meta"], ("N/A", "", "2025-03-05T23:30-04:00")),
        (PAGES["script"], ("xyz\xa0No5 March 2025", "Yes", "5 March 2025")),
        (PAGES["bare"], (None, None, None)),
        ("<p></p>", ("", None, None)),
        ("<![strange[ x ]]><p>still read</p>", ("still read", None, None)),
    ],
)
def test_parse_page_extracts_fields(html, expected):
    assert parse_page(html) == expected


@hypothesis_settings
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40).map("".join))
def test_single_pass_parser_matches_tree_based_reference(html):
    content, author, published = parse_page(html)
    fields = zip(
        (author, published, content), ("Unknown", "Unknown", "No content found")
    )
    actual = tuple(default if value is None else value for value, default in fields)
    assert actual == plain.scrape(200, html, None)


def test_trailing_slash_in_attribute_value_does_not_close_tag():
    page = "<p data-src=/news/>Lead text</p><span class=author data-u=/by/jo/>Jo</span>"
    assert parse_page(page) == ("Lead text", "Jo", None)


def test_cdata_is_excluded_from_text():
    assert parse_page("<p>a<![CDATA[x>y]]>b</p>")[0] == "ab"


def test_oversized_character_reference_becomes_replacement_character(spark):
    # The page is deliberately corrupted for the test.
    pages_df = create_local_df(
        spark, "html string", [(f"<p>a&#{'9' * 5000};&#{'0' * 5000}98;</p>",)]
    )
    [(page,)] = rows(pages_df.select(extract_page_fields(F.col("html"))))
    assert page["content"] == "a\ufffdb"


@hypothesis_settings
@given(st.lists(st.text("ab ()\\%é“€\n"), max_size=4), st.booleans())
def test_pdf_text_round_trip(pages, compress):
    assert read_pages(make_pdf(*pages, compress=compress)) == pages


@pytest.mark.parametrize(
    ("program", "expected"),
    [
        (b"[(Bal) -8 (lot) 250.5 ( box)] TJ", "Ballot box"),
        (rb"(a (nested) \(b\) \\ \2234 \q) Tj", "a (nested) (b) \\ “4 q"),
        (b"(joined \\\nline) Tj", "joined line"),
        (b"<48 69 2> Tj % (comment) Tj\n", "Hi "),
        (b"9 9 Td (a) Tj 5 0 Td (b) Tj 0 -14 Td (c) Tj (d) ' T*", "ab\nc\nd"),
        (b"(T* endstream 7 0 obj) Tj", "T* endstream 7 0 obj"),
        (b"(a) Tj BI /W 1 /IM true ID \xff(] EI (b) Tj", "ab"),
    ],
)
def test_pdf_text_operators(program, expected):
    assert read_pages(make_pdf_from_streams([program])) == [expected]


def test_corrupt_pdfs_produce_error_rows(spark):
    valid_pdf = make_pdf("ab", "", "cd", compress=True)
    corrupt_pdfs = {
        "empty": b"",
        "cut": valid_pdf[:-10],
        "headless": valid_pdf[5:],
        "hollow": b"%PDF-1.4\n%%EOF",
        "garbled": valid_pdf.replace(b"stream\nx", b"stream\n?"),
        "cyclic": valid_pdf.replace(b"/Kids [4", b"/Kids [2"),
        "encrypted": valid_pdf.replace(b"/Root", b"/Encrypt 3 0 R /Root"),
        "unclosed": make_pdf_from_streams([b"(lost Tj"]),
        "other font": make_pdf_from_streams(
            [b"<0001> Tj"], font=b"/Encoding /Identity-H"
        ),
    }
    files_df = make_pdf_df(spark, good=valid_pdf, **corrupt_pdfs)
    results = {path: fields for path, *fields in rows(extract_pdf_text(files_df))}
    assert results.pop("good") == [True, 3, "abcd", None]
    assert results.keys() == corrupt_pdfs.keys()
    assert all(
        fields[:3] == [False, None, None] and fields[3] for fields in results.values()
    )


def test_extract_pdf_text_accepts_custom_page_reader(spark):
    files_df = make_pdf_df(spark, a=b"x|y")
    result_df = extract_pdf_text(files_df, lambda content: content.decode().split("|"))
    assert rows(result_df) == [("a", True, 2, "xy", None)]


def test_lone_surrogate_from_custom_reader_does_not_fail_job(spark):
    result_df = extract_pdf_text(make_pdf_df(spark, a=b""), lambda _: ["x\ud83dy"])
    assert rows(result_df) == [("a", True, 1, "x?y", None)]


def test_fuzzed_pdfs_produce_one_row_per_file(spark):
    rng = random.Random(0)
    tokens = b"BT q Q cm Tm Td TD TL Tf T* Tj TJ ' (a) [(b)] <41> /F1 null 0 -2.5 1 1 1 1".split()
    files = {}
    for n in range(1500):
        corrupt_pdf = bytearray(make_pdf("ab\ncd", "ef"))
        for _ in range(3):
            corrupt_pdf[rng.randrange(len(corrupt_pdf))] = rng.choice(
                b"()[]<>/ 09-R\xff"
            )
        files[f"bytes{n}"] = bytes(corrupt_pdf)
        content_stream = b" ".join(
            [*rng.choices(tokens, k=n % 9), b"9" * 400, b"TL (a) ' (b) Tj"]
        )
        files[f"program{n}"] = make_pdf_from_streams([content_stream])
    results = rows(extract_pdf_text(make_pdf_df(spark, **files)))
    assert sorted(row[0] for row in results) == sorted(files)
    outcomes = {
        (readable, text is None, error is None)
        for _, readable, _, text, error in results
    }
    assert outcomes == {(True, False, True), (False, True, False)}


def test_embedded_font_is_decoded_with_tounicode_cmap():
    font = b"/Subtype /Type0 /Encoding /Identity-H /ToUnicode 90 0 R /DescendantFonts [91 0 R]"
    unicode_map = stream(
        b"1 beginbfchar <0001> <00660069> endbfchar "
        b"2 beginbfrange <0002> <0003> <03B1> <0004> <0005> [<0078> <D83DDE42>] endbfrange"
    )
    content_stream = (
        b"BT /F1 10 Tf <00010002> Tj 20 0 Td <0003> Tj 9 0 Td <00040005> Tj ET"
    )
    widths = b"<< /W [1 [1500 500] 3 5 200] >>"
    pdf = append_pdf_objects(
        make_pdf_from_streams([content_stream], font=font), unicode_map, widths
    )
    assert read_pages(pdf) == ["fiαβx🙂"]


def test_object_stream_updates_override_earlier_objects():
    obj_stream = stream(
        b"92 0 2 5 null << /Kids [6 0 R 4 0 R] >>", b"/Type /ObjStm /N 2 /First 9"
    )
    assert read_pages(append_pdf_objects(make_pdf("first", "second"), obj_stream)) == [
        "second",
        "first",
    ]


def test_parses_offset_header_and_deeply_nested_parentheses():
    nested = b"(" * 500 + b"x" + b")" * 500
    assert read_pages(b" " * 5000 + make_pdf_from_streams([b"(%s) Tj" % nested])) == [
        nested.decode()
    ]


def test_large_stream_is_decompressed_and_parsed_in_chunks():
    text_operators = (
        b"(one (two) three) Tj <2041> Tj [(b) 12.5 (c)] TJ %% (no) Tj\nT* " * 40_000
    )
    content_stream = text_operators + (b" " * 2**19 + b"q ") * 520 + b"(end) Tj"
    expected = "one (two) three Abc\n" * 40_000 + "end"
    assert read_pages(make_pdf_from_streams([content_stream], compress=True)) == [
        expected
    ]


def test_form_xobject_text_is_extracted_in_drawing_order():
    pdf = make_pdf_from_streams([b"(a) Tj T* /Form Do /Image Do (d) Tj"])
    pdf = pdf.replace(
        b"/Font <<", b"/XObject << /Form 90 0 R /Image 91 0 R >> /Font <<"
    )
    form = stream(b"(b) Tj (c) '", b"/Subtype /Form")
    image = stream(b"(x) Tj", b"/Subtype /Image")
    assert read_pages(append_pdf_objects(pdf, form, image)) == ["a\nb\ncd"]
