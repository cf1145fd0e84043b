"""Simple, unoptimized Python reference implementations for results that SQL cannot express."""

import json
import re
import string
import zlib
from collections import Counter, defaultdict
from datetime import datetime, timezone
from html.parser import HTMLParser
from xml.etree.ElementTree import Element, SubElement

import numpy as np

from tests.support import read_table_rows
from tidepress.functions.text import MISSING_MARKERS
from tidepress.plans.corpus.lexicon import NOUN_SUFFIX_RULES


class _ReferenceHTMLParser(HTMLParser):
    def __init__(self, html: str):
        super().__init__()
        self.root = Element("document")
        self.path = [self.root]
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        element = SubElement(
            self.path[-1], tag, {key: value or "" for key, value in attrs}
        )
        if tag not in ("meta", "br", "img"):
            self.path.append(element)

    def handle_endtag(self, tag):
        depths = [
            depth for depth, element in enumerate(self.path) if element.tag == tag
        ]
        if depths:
            del self.path[depths[-1] :]

    def handle_data(self, data):
        if self.path[-1].tag not in ("script", "style"):
            SubElement(self.path[-1], "#text").text = data


def scrape(
    status: int | None, html: str | None, error: str | None
) -> tuple[str, str, str]:
    """`(author, published_date, content)` of one response."""
    if error is not None or status != 200:
        return (
            "Unknown",
            "Unknown",
            "Unavailable" if error is None else f"Error fetching: {error}",
        )
    root = _ReferenceHTMLParser(html or "").root

    def get_first_value(elements: list[Element]) -> str:
        values = [e.get("content", "".join(e.itertext())).strip() for e in elements]
        return values[0] if values else "Unknown"

    bylines = [
        span for span in root.iter("span") if "author" in span.get("class", "").split()
    ]
    date_meta_tags = root.findall(".//meta[@property='article:published_time']")
    paragraphs = ["".join(p.itertext()) for p in root.iter("p")]
    return (
        get_first_value(root.findall(".//meta[@name='author']") + bylines),
        get_first_value(date_meta_tags + root.findall(".//time")),
        " ".join(paragraphs[:5]).strip() if paragraphs else "No content found",
    )


def listings(data_dir: str) -> list[dict]:
    """Flatten feed batches into one record per article with its batch columns, in feed order."""
    records = []
    for batch_id, fetched_at, *request_params, payload in sorted(
        read_table_rows(data_dir, "feed_batches")
    ):
        try:
            articles = json.loads(payload)["articles"]
        except (TypeError, ValueError, KeyError):
            continue
        for article_pos, article in enumerate(
            articles if isinstance(articles, list) else []
        ):
            if isinstance(article, dict):
                source = article.get("source")
                records.append(
                    {
                        "key": (batch_id, article_pos),
                        "fetched_at": fetched_at,
                        "asked": request_params,
                        "title": article.get("title", "No Title"),
                        "url": article.get("url", ""),
                        "source": (source if isinstance(source, dict) else {}).get(
                            "name", "Unknown"
                        ),
                        "description": article.get(
                            "description", "No description available"
                        ),
                    }
                )
    return records


def responses_by_url(data_dir: str) -> dict[str, list[tuple]]:
    """Group `(fetched_at, response_id, status, html, error)` tuples by URL."""
    by_url = defaultdict(list)
    for response_id, url, fetched_at, *response_fields in read_table_rows(
        data_dir, "page_responses"
    ):
        by_url[url].append((fetched_at, response_id, *response_fields))
    return by_url


def enrich_articles(data_dir: str, predicate=lambda listing: True) -> list[tuple]:
    """Return `(batch_id, article_pos)` and the seven article fields for listings matching `predicate`."""
    responses = responses_by_url(data_dir)
    articles = []
    for listing in filter(predicate, listings(data_dir)):
        latest_response = max(
            responses[listing["url"]], default=(None, None, None, None, "no response")
        )
        author, published_date, content = scrape(*latest_response[2:])
        listing_fields = (
            *listing["key"],
            listing["title"],
            listing["url"],
            listing["source"],
        )
        articles.append(
            (*listing_fields, author, published_date, listing["description"], content)
        )
    return articles


def clean_articles(articles: list[tuple]) -> list[tuple]:
    """Clean `enrich_articles` rows: fill missing values, parse dates and deduplicate by URL."""
    by_url = {}
    for article in articles:
        row = [
            "Unknown" if value is None or value in MISSING_MARKERS else value
            for value in article
        ]
        row[6] = _parse_timestamp(row[6])
        by_url.setdefault(row[3], tuple(row))
    return list(by_url.values())


def _parse_timestamp(text: str) -> datetime | None:
    for fmt in (None, "%B %d, %Y", "%b %d, %Y", "%d %B %Y"):
        try:
            parsed = (
                datetime.strptime(text, fmt) if fmt else datetime.fromisoformat(text)
            )
        except ValueError:
            continue
        return parsed.replace(tzinfo=parsed.tzinfo or timezone.utc).astimezone(
            timezone.utc
        )
    return None


def read_pdf_pages(data_dir: str) -> dict[str, list[str] | None]:
    """Return each uploaded PDF's page texts, or None if unreadable. Only supports the test files' layout."""
    return {
        path: (
            _pages(content)
            if content.startswith(b"%PDF-") and b"%%EOF" in content
            else None
        )
        for path, _, content in read_table_rows(data_dir, "submission_files")
        if path.endswith(".pdf") and "/" not in path
    }


def _pages(content: bytes) -> list[str]:
    pages = []
    for page_id in re.findall(
        rb"(\d+) 0 R", re.search(rb"/Kids \[(.*?)\]", content)[1]
    ):
        stream_id = re.search(rb"\n%s 0 obj\n.*?/Contents (\d+)" % page_id, content)[1]
        header = re.search(
            rb"\n%s 0 obj\n<< /Length (\d+)(.*)\nstream\n" % stream_id, content
        )
        body = content[header.end() : header.end() + int(header[1])]
        body = zlib.decompress(body) if b"Flate" in header[2] else body
        tokens = re.findall(rb"\(((?:\\.|[^\\()])*)\)|(T\*)", body)
        raw_text = b"".join(b"\n" if new_line else text for text, new_line in tokens)
        unescaped = re.sub(rb"\\([()])", rb"\1", raw_text).decode("unicode_escape")
        pages.append(unescaped.encode("latin-1").decode("cp1252"))
    return pages


def read_pdf_texts(data_dir: str) -> dict[str, str]:
    """Return the text of each readable PDF, keyed by path."""
    return {
        path: "".join(pages)
        for path, pages in read_pdf_pages(data_dir).items()
        if pages
    }


def clean_tokens(data_dir: str, texts: list[str]) -> list[list[str]]:
    """Tokenize each text, drop stop words and lemmatize by looking up candidate singular forms."""
    stop_words = {word for (word,) in read_table_rows(data_dir, "stop_words")}
    irregular_lemmas = defaultdict(set)
    for lemma, form in read_table_rows(data_dir, "noun_lexicon"):
        irregular_lemmas[form].add(lemma)
    nouns = set().union(*irregular_lemmas.values())

    def lemmatize(word: str) -> str:
        regular_lemmas = {
            word.removesuffix(old) + new
            for old, new in NOUN_SUFFIX_RULES
            if word.endswith(old)
        }
        candidates = ({word} | irregular_lemmas.get(word, regular_lemmas)) & nouns
        return min(candidates, key=lambda noun: (len(noun), noun), default=word)

    tokenized = (
        [token.strip(string.punctuation) for token in t.lower().split()] for t in texts
    )
    return [
        [lemmatize(word) for word in words if word.isalpha() and word not in stop_words]
        for words in tokenized
    ]


def most_common(values: list, k: int) -> list[tuple]:
    """Return the `k` most frequent `(value, count)` pairs, breaking ties by ascending value."""
    return sorted(Counter(values).items(), key=lambda item: (-item[1], item[0]))[:k]


def to_dense_matrix(entries: list[tuple], row_keys: list) -> tuple[np.ndarray, list]:
    """Convert `(row key, column key, value)` entries to a dense matrix and its sorted column keys."""
    column_keys = sorted({column for _, column, _ in entries})
    row_index, column_index = (
        {key: n for n, key in enumerate(keys)} for keys in (row_keys, column_keys)
    )
    dense = np.zeros((len(row_index), len(column_index)))
    for row, column, value in entries:
        dense[row_index[row], column_index[column]] = value
    return dense, column_keys


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return the squared Euclidean distance from each point to each centroid."""
    return np.array(
        [np.square(points - centroid).sum(axis=1) for centroid in centroids]
    ).T


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Return the centroid of each cluster, ordered by label."""
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def best_kmeans_cost(points: np.ndarray, k: int) -> float:
    """Return the lowest cost across ten randomly initialized k-means runs."""
    costs = []
    for seed in range(10):
        centroids = np.random.default_rng(seed).choice(points, k, replace=False)
        for _ in range(15):
            centroids = cluster_means(
                points, squared_distances(points, centroids).argmin(axis=1)
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


def likelihood_gain(
    counts: np.ndarray, topics: np.ndarray, refit: bool = False
) -> float:
    """Return the per-token log-likelihood gain of fitted document-topic mixtures over a one-topic baseline."""
    counts = counts[counts.sum(axis=1) > 0]
    doc_topics = np.full((len(counts), len(topics)), 1 / len(topics))
    for _ in range(200):
        count_ratios = counts / (doc_topics @ topics + 1e-300)
        if refit:
            topics = topics * (doc_topics.T @ count_ratios)
            topics /= topics.sum(axis=1, keepdims=True)
        doc_topics = doc_topics * (count_ratios @ topics.T)
        doc_topics /= doc_topics.sum(axis=1, keepdims=True)
    unigram_probs = counts.sum(axis=0) / counts.sum()
    return float(
        (counts * np.log((doc_topics @ topics + 1e-300) / unigram_probs)).sum()
        / counts.sum()
    )
