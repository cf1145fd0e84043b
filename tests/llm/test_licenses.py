"""Test license scanning against a naive phrase search."""

import random
import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan, rows, read_table_rows
from tidepress.llm.licenses import (
    NAME_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
    scan_licenses,
)
from tidepress.llm.queries import document_licenses

PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def reference_license_row(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    labels_by_pos = {
        pos: label
        for phrase, label in PHRASES.items()
        for pos in range(len(words))
        if words[pos : pos + len(phrase.split())] == phrase.split()
    }
    bounds = min(labels_by_pos, default=None), max(labels_by_pos, default=None)
    return (
        doc_id,
        len(words),
        len(labels_by_pos),
        *bounds,
        ",".join(sorted(set(labels_by_pos.values()))),
    )


def matches(spark, texts, **options):
    results = sorted(
        rows(scan_licenses(documents(spark, texts), **options)["doc_id", "licenses"])
    )
    return [
        [(m["label"], m["first_word"], m["score"]) for m in doc_matches]
        for _, doc_matches in results
    ]


def test_license_names_match_naive_phrase_search(spark, sample_dir, tmp_path):
    rng = random.Random(0)
    tokens = (
        "MIT mit License license. licenses Apache General public, MİT é".split()
        + [" ", "\n"]
    )
    texts = [" ".join(rng.choices(tokens, k=n % 40)) for n in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000) + " MIT-license",
        "mit license " * 5000,
    ]
    texts += [row[1] for row in read_table_rows(sample_dir, "documents")]
    records = [*enumerate(texts), (None, "MIT License"), (None, "MIT License")]
    documents(spark, records).write.parquet(str(tmp_path / "documents.parquet"))
    actual = rows(document_licenses(spark, str(tmp_path)))
    assert_same_rows(
        [row[:6] for row in actual],
        [reference_license_row(*record) for record in records],
    )
    for *_, name_labels, all_labels, score in actual:
        assert (
            set(name_labels.split(",")) - {""} <= set(all_labels.split(","))
            and 0 <= score <= 1
        )
    assert {"cc-by-nc", "proprietary"} <= {row[6] for row in actual}


def test_each_template_matches_its_own_text(spark):
    templates = NAME_TEMPLATES + NOTICE_TEMPLATES
    for template, doc_matches in zip(
        templates, matches(spark, [f"x {t.wording} y" for t in templates])
    ):
        assert (template.label, 1.0) in [
            (label, score) for label, _, score in doc_matches
        ]


def test_fuzzy_match_tolerates_edits_but_requires_key_phrases(spark):
    notice_text = NOTICE_TEMPLATES[0].wording
    edited, missing_key_phrase, key_phrases_only = matches(
        spark,
        [
            notice_text.replace("to any person", "by Jo to anyone at all"),
            notice_text.replace("free of charge", "for a fee"),
            f"Permission is hereby granted free of charge {'x ' * 20} without restriction",
        ],
    )
    [(label, first_word, score)] = edited
    assert (label, first_word) == ("mit", 0) and 0.8 < score < 1
    assert missing_key_phrase == key_phrases_only == []


def test_custom_templates(spark):
    assert matches(
        spark, ["a WTFPL b"], templates=[LicenseTemplate("own", "wtfpl")]
    ) == [[("own", 1, 1)]]
    with pytest.raises(ValueError, match="not part of"):
        matches(
            spark, ["a"], templates=[LicenseTemplate("own", "some words", ("other",))]
        )


def test_preserves_columns_and_avoids_shuffles_and_udfs(spark):
    assert rows(scan_licenses(documents(spark, []))) == []
    scanned_df = scan_licenses(
        with_conflicting_columns(
            spark.range(2).selectExpr("'x' AS text", "1 AS n_words")
        )
    )
    assert_conflicting_columns_preserved(scanned_df)
    assert scanned_df.columns.count("n_words") == 1
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(scanned_df))
