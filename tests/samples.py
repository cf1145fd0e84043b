"""Small test datasets covering edge cases. All names, addresses and corrupt files are synthetic."""

import json
import random
import zlib
from datetime import date, datetime, timedelta, timezone

from tidepress.plans.trending.landing import FIELDS

START = datetime(2025, 3, 1, tzinfo=timezone.utc)
HEADER = ",".join(FIELDS)


def timestamp_at(seconds: float) -> datetime:
    """Return `START` offset by the given number of seconds."""
    return START + timedelta(seconds=seconds)


def make_pdf_from_streams(
    streams: list[bytes], compress: bool = False, font: bytes = b""
) -> bytes:
    """Build a PDF with one page per content stream, storing the page objects in reverse order."""
    page_refs = b" ".join(b"%d 0 R" % (4 + 2 * page) for page in range(len(streams)))
    resources = b"/Resources << /Font << /F1 3 0 R >> >>"
    objects = {
        1: b"<< /Type /Catalog /Pages 2 0 R >>",
        2: b"<< /Type /Pages /Kids [%s] /Count %d %s >>"
        % (page_refs, len(streams), resources),
        3: b"<< /Type /Font %s >>"
        % (font or b"/Subtype /Type1 /Encoding /WinAnsiEncoding"),
    }
    for page, stream in reversed(list(enumerate(streams))):
        body = zlib.compress(stream) if compress else stream
        header = b"/Length %d %s" % (
            len(body),
            b"/Filter /FlateDecode" if compress else b"",
        )
        objects[4 + 2 * page] = b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (
            5 + 2 * page
        )
        objects[5 + 2 * page] = b"<< %s>>\nstream\n%s\nendstream" % (header, body)
    serialized = b"".join(b"%d 0 obj\n%s\nendobj\n" % item for item in objects.items())
    return (
        b"%PDF-1.4\n"
        + serialized
        + b"trailer\n<< /Root 1 0 R >>\nstartxref\n0\n%%EOF\n"
    )


def make_pdf(*pages: str, compress: bool = False) -> bytes:
    """Build a PDF from the given page texts."""

    def encode_line(line: str) -> bytes:
        return b"(%s) Tj" % b"".join(b"\\%03o" % byte for byte in line.encode("cp1252"))

    page_ops = [b" T* ".join(map(encode_line, page.split("\n"))) for page in pages]
    return make_pdf_from_streams(
        [b"BT /F1 9 Tf 14 TL %s ET" % ops for ops in page_ops], compress
    )


def generate_topic_texts(per_theme: int, seed: int) -> list[tuple[int, str]]:
    """Generate `(topic, text)` pairs for five topics, each with 20 words sharing a distinct first letter."""
    rng = random.Random(seed)
    vocabularies = [
        [f"{letter}or{suffix}o" for suffix in "abcdefghijklmnopqrst"]
        for letter in "vwxyz"
    ]
    return [
        (topic, " ".join(rng.choices(words, k=40) + ["common", "the"] * 3))
        for _ in range(per_theme)
        for topic, words in enumerate(vocabularies)
    ]


def _make_history_rows() -> list[tuple]:
    """Generate rows with low-cardinality keys and values so that duplicates and ties are common."""
    choice = random.Random(1).choice
    dates = [
        date(2020, 8, 12),
        date(2021, 12, 31),
        date(2022, 1, 1),
        date(2023, 12, 31),
        None,
    ]
    dates += [date(2024, 1, 1), date(2024, 4, 1), date(2024, 4, 1), date(2024, 12, 31)]
    video_ids = [
        None,
        "",
        "#NAME?",
        ' "#name?" ',
        "\t#NAME?",
        "V1",
        *(f"v{n}" for n in range(30)),
    ]
    titles = [
        None,
        "",
        "doubts",
        "bts HAUL",
        "Outfit\nlookbook",
        'sneaker, "shoes"',
        "🙂",
        "ｚ",
    ]
    categories = [
        None,
        "",
        " ",
        "\t",
        "music",
        "Music Lessons",
        "gaming+",
        "HowTo & Style",
        "Tier",
    ]
    counts = [None, 0, -1, 3, 29, 100, 100, 2**40]
    return [
        (
            f"id{row_index * 7919 % 1500}",
            choice(video_ids),
            choice(titles),
            choice(dates),
            "c",
            choice([None, "", "  ", "\t", "One", "one"]),
            choice([None, 3, 10, 20, 24, 26, 29, 100]),
            choice(categories),
            choice(dates),
            choice(counts),
            choice(counts),
            0,
            choice(counts),
            choice(["US", "US", "US", "IN", "DE"]),
        )
        for row_index in range(1500)
    ] + [
        (
            "lone",
            None,
            None,
            None,
            None,
            None,
            None,
            None,
            date(2021, 1, 1),
            *[None] * 4,
            "NZ",
        )
    ]


def _make_line_rows() -> list[tuple]:
    choice = random.Random(2).choice
    dates = [
        "2024-05-01T23:30:00-04:00",
        "2024-05-01",
        "2024-05-02x",
        "2023-01-01",
        "",
    ] * 3
    dates += ["2024-02-30", " 2024-05-01", "2024-5-1"]
    counts = [
        "7",
        "7",
        "",
        "N/A",
        '"1,204"',
        "12.5",
        "-12.5",
        "1e3",
        " 42 ",
        "\t4",
        "9" * 24,
        ".5",
    ]
    titles = ["plain", '""', '"a, ""b""\nc"', "back\\", " spaced ", "é🙂"]

    def make_record() -> str:
        fields = [
            choice(["v1", "v2", "v3", "", "#NAME?", '"""#name?"""']),
            choice(titles),
            choice(dates),
            "c",
            choice(["One", " "]),
            choice(["20", "20.0", "26", "10", "17", "99", "", "n/a"]),
            choice(dates),
            choice(counts),
            choice(counts),
            "0",
            choice(counts),
            "extra",
        ]
        return ",".join(fields[: choice([11, 11, 11, 8, 12])])

    updates = [
        f"v{n},new,2024-03-01,c,One,26,2024-04-01,{choice(counts)},1,0,1"
        for n in range(30)
    ]
    files = {
        "drop_1/US_video_trending_data.csv": [make_record() for _ in range(150)]
        + ["", "  ", HEADER],
        "drop 2/US_video_trending_data.csv": [*updates, *updates, " ,", '""'],
        "drop 2/DE_trending_data.csv": [make_record() for _ in range(80)],
        "drop 2/FR_x_trending_data.csv": ["#NAME?,only broken"],
        "drop 2/IN_video_trending_data.CSV": [make_record()],
        "drop 2/US_video_trending_data.csv.bak": [make_record()],
    }
    lines = [
        (path, line_no, START, text)
        for path, records in files.items()
        for line_no, text in enumerate([HEADER, *records], 1)
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def _make_category_entry(category_id: object, title: object) -> dict:
    return {"id": category_id, "snippet": {"title": title}}


_CATEGORY_FILES = [
    (
        "a_b/US_category_id.json",
        json.dumps(
            {
                "items": [
                    _make_category_entry("20", "Gaming"),
                    _make_category_entry(20, "Games"),
                    _make_category_entry(25.5, "Howto"),
                    _make_category_entry("17", " "),
                    _make_category_entry("word", "No"),
                    _make_category_entry(None, "No"),
                    _make_category_entry(True, "No"),
                    {"id": 10},
                    [1],
                    "text",
                ]
            }
        ),
    ),
    (
        "DE_category_id.json",
        json.dumps(
            [
                _make_category_entry(" 20 ", "Gaming"),
                _make_category_entry(17, None),
                {"x": 1},
            ]
        ),
    ),
    (
        "again/DE_category_id.json",
        json.dumps({"items": {"a": _make_category_entry(17, "music"), "b": 5}}),
    ),
    (
        "IN_category_id.json",
        json.dumps({"first": _make_category_entry("3", "Gaming"), "kind": "list"}),
    ),
    (
        "FR_category_id.json",
        json.dumps({"items": None, "other": _make_category_entry(1, "No")}),
    ),
    ("GB_category_id.json", '{"items": [{"id": "20", "snip'),
    ("JP_category_id.json", ""),
    ("US_category_id.json.bak", json.dumps([_make_category_entry(20, "Backup")])),
]

PAGES = {
    "six": "".join(f"<P> {n} </P>" for n in range(6))
    + "<TIME datetime='2025-01-01'>now</TIME>",
    "unclosed": "<div><p>a<p>b</p></div>c<span class='x author'> By <b>A &amp; B</b></span>",
    "meta": "<meta name=author><span class=author>Hidden</span><p>N/A</p>"
    "<meta property='article:published_time' content=' 2025-03-05T23:30-04:00 '>",
    "script": "<!-- <p>no</p> --><p>x<script>'</p><p>'</script><style>p{}</style>y<br>z&nbsp;"
    "<meta name=Author content=No><span class=author content=Yes>No</span><time>5 March 2025",
    "bare": "no paragraphs",
    "empty": "",
    "null": None,
}


def _responses() -> list[tuple]:
    choice = random.Random(3).choice
    responses = [
        *(
            (f"https://example.org/{name}", timestamp_at(0), 200, html, None)
            for name, html in PAGES.items()
        ),
        ("https://example.org/gone", timestamp_at(0), 200, "<p>old</p>", None),
        ("https://example.org/gone", timestamp_at(0), 404, "<p>not found</p>", None),
        (
            "https://example.org/slow",
            timestamp_at(10),
            200,
            "<p>partial</p>",
            "timed out",
        ),
        ("https://example.org/odd", timestamp_at(10), None, None, None),
        ("", timestamp_at(10), 200, "<p>nowhere</p>", None),
    ]
    responses += [
        (
            "https://example.org/live",
            timestamp_at(choice(range(0, 90_000, 900))),
            200,
            f"<p>{n}</p>",
            None,
        )
        for n in range(40)
    ]
    return [(response_id, *response) for response_id, response in enumerate(responses)]


_URLS = [None, "", "N/A", *(f"https://example.org/{name}" for name in PAGES)]
_URLS += [
    f"https://example.org/{name}"
    for name in ("gone", "slow", "odd", "new", *["live"] * 6)
]


def _make_request_rows() -> list[tuple]:
    choice = random.Random(4).choice
    offsets = [
        half_hour * 1800 + jitter
        for half_hour in range(-2, 60)
        for jitter in (-1e-6, 0, 0, 1e-6)
    ]
    return [
        (1000 - n, choice(_URLS), timestamp_at(choice(offsets[:24] + offsets)))
        for n in range(400)
    ]


def _make_batch_rows() -> list[tuple]:
    choice = random.Random(5).choice
    field_values = {
        "title": [
            None,
            "",
            "null",
            "SOLAR panels",
            'a "solar"\nmarket,\\',
            "solar mar",
        ],
        "url": _URLS,
        "source": [
            None,
            "text",
            {},
            {"name": None},
            {"name": "Daily"},
            {"name": "daily "},
        ],
        "description": [None, "supermarkets", "ket", "é🙂"],
    }

    def make_article() -> object:
        article = {
            key: choice(values)
            for key, values in field_values.items()
            if choice(range(8))
        }
        return choice([article] * 12 + [None, "text", [article]])

    payloads = [
        json.dumps({"articles": [make_article() for _ in range(14)]}) for _ in range(12)
    ]
    payloads += [
        None,
        "",
        '{"articles": [{"title": "cut',
        '{"articles": {"a": {}}}',
        "[]",
        "null",
    ]
    request_params = [("general", "us", "en")] * 3 + [
        (None, None, "en"),
        ("general", "us", None),
    ]
    return [
        (
            100 - n,
            timestamp_at(choice([-1, 0, 1800, 3600, 50_000])),
            *choice(request_params),
            payload,
        )
        for n, payload in enumerate(payloads)
    ]


def _make_article_rows() -> list[tuple]:
    choice = random.Random(6).choice
    values = [
        None,
        "",
        "NA",
        " NA",
        "none",
        "#N/A N/A",
        '"',
        '""x\\',
        "a,\r\nb\r",
        " é🙂 ",
        "#x",
    ]
    dates = [
        "2025-03-02T23:30:00-04:00",
        "2025-03-04 00:10+09:30",
        "2025-03-03T01:02:03.456Z",
        "2025-03-05",
        "March 5, 2025",
        "Mar 5, 2025",
        "5 March 2025",
        "2025-03-05 23:59",
        "1969-12-31T23:59:59",
        "2025-02-30",
        "February 30, 2025",
        "now",
        "10:30",
        "2025",
        None,
    ]
    phrases = [
        "Solar Farms",
        "solar farm",
        "farm's",
        "FARM'S",
        "'tis",
        "the",
        "2025",
        "90's",
    ]
    phrases += [
        "glass",
        "glas",
        "rock'n'roll",
        "x_1",
        "dogs'",
        "Its",
        "New York",
        "Unavailable",
    ]
    return [
        (
            500 - n,
            choice([*values, "long " * 40]),
            choice([*_URLS[:6], *map(str, range(90))]),
            choice(values),
            choice(values),
            choice(dates),
            choice(values),
            choice([None, *[" ".join(choice(phrases) for _ in range(20))] * 5]),
        )
        for n in range(150)
    ]


def _texts() -> list[tuple]:
    choice = random.Random(7).choice
    words = "Voters, (votes) e-mail 2025 “poll” café ox oxen wolves axes men's women GEESE".split()
    words += (
        "the its ares parties boxes glasses bus ass s ΒΕΛΜΟΡ 모란 ﬁre café x_y".split()
    )
    words += [
        "ballot papers",
        "ballot paper",
        "very very very",
        "a​b",
        "...",
        "polls",
        "poll",
    ]
    separators = [" ", " ", "\t", " ", "　", "\x1f", "\x85", "\r\n"]
    texts = [
        "".join(choice(words) + choice(separators) for _ in range(choice(range(25))))
        for _ in range(80)
    ]
    return list(
        enumerate([None, "", "   ", "the THE", *texts, texts[0], "rare " * 300])
    )


_UPLOADS = {
    "plain.pdf": make_pdf("Voters (and oxen)\ncafé “poll” \\", "", "s and boxes"),
    "with space + 100%.pdf": make_pdf("the wolves\n\nvote", compress=True),
    "copy.pdf": make_pdf("the wolves\n\nvote", compress=True),
    "_hidden: é.pdf": make_pdf("geese"),
    "no_text.pdf": make_pdf_from_streams([b"0.9 g 40 40 515 760 re f"]),
    "cut.pdf": make_pdf("lost")[:-30],
    "empty.pdf": b"",
    "page.pdf": b"<html>not found</html>",
    "upper.PDF": make_pdf("skipped"),
    "folder/nested.pdf": make_pdf("skipped"),
}

EDGE_CASE_TABLES = {
    "trending_history": _make_history_rows(),
    "trending_lines": _make_line_rows(),
    "category_files": _CATEGORY_FILES,
    "feed_batches": _make_batch_rows(),
    "page_responses": _responses(),
    "page_requests": _make_request_rows(),
    "saved_articles": _make_article_rows(),
    "submission_files": [(path, START, content) for path, content in _UPLOADS.items()],
    "submission_texts": _texts(),
    "stop_words": [("the",), ("the",), ("its",), ("are",), ("and",), ("men's",)],
    "noun_lexicon": [
        *(
            (noun, None)
            for noun in "voter vote vote wolf woman party box glass glasses".split()
        ),
        *((noun, None) for noun in "are it bu bus ax axe paper".split()),
        ("ox", "oxen"),
        ("axis", "axes"),
        ("axon", "axes"),
        ("goose", "geese"),
        ("goose", "geese"),
    ],
}
