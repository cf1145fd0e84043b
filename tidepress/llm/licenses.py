"""Detect license notices using a positional inverted index of their rarest tokens.

Each template is indexed by two anchors: the tokens in its first key phrase with the lowest
document frequency. Only anchor tokens are looked up for each file. When both occur at the expected
relative offset, the key phrases are verified and the rest of the template is scored. Matching runs
as a single column expression per file, so no text is shuffled.
"""

import math
import re
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepress.llm.frames import ascii_lower, let

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class LicenseTemplate:
    """The text of a license notice and the key phrases that must match token for token.

    If `key_phrases` is empty, the full `wording` is used as the only key phrase.
    """

    label: str
    wording: str
    key_phrases: tuple[str, ...] = ()


# Licenses mentioned by name.
NAME_TEMPLATES = (
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("gpl", "General Public License"),
)

# Grant clauses and identifying notices for common licenses.
NOTICE_TEMPLATES = (
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "without restriction",
        ("permission is hereby granted", "free of charge", "without restriction"),
    ),
    LicenseTemplate(
        "apache", "www.apache.org/licenses/LICENSE-2.0", ("apache.org/licenses",)
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("redistribution and use", "source and binary forms"),
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with "
        "or without fee is hereby granted",
        ("permission to use, copy, modify", "with or without fee"),
    ),
    LicenseTemplate("gpl", "GNU GPL"),
    LicenseTemplate(
        "lgpl", "GNU Lesser General Public License", ("lesser general public license",)
    ),
    LicenseTemplate(
        "agpl", "GNU Affero General Public License", ("affero general public license",)
    ),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("epl", "Eclipse Public License"),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("unencumbered software", "public domain"),
    ),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("proprietary", "All rights reserved"),
)


def tokenize_license_text(text: Column) -> Column:
    """Lowercase A-Z and split the text into tokens on non-alphanumeric ASCII characters."""
    return F.regexp_extract_all(
        ascii_lower(F.coalesce(text, F.lit(""))), F.lit(_WORD), 0
    )


def scan_licenses(
    files: DataFrame,
    templates: Sequence[LicenseTemplate] = NAME_TEMPLATES + NOTICE_TEMPLATES,
    min_score: float = 0.6,
    text: str = "text",
) -> DataFrame:
    """Add `n_words` and `licenses`, an array of all matches ordered by position in the text.

    Each match has a `template` index, a `label`, `first_word` (the zero-based position of its
    first key phrase) and a `score`. The score is the IDF-weighted fraction of template tokens
    found within a quarter of the template's length of their expected positions.

    Null or empty text has no tokens or matches, and long text is never truncated. Every row,
    including duplicates, is kept and counted as a file. Existing output columns are overwritten.
    """
    if not templates:
        raise ValueError("There must be at least one template.")
    tokens = tokenize_license_text(F.col(text))
    vocabulary = sorted({token for t in templates for token in _tokenize(t.wording)})
    index = _TemplateIndex(
        templates, _compute_idf(files.select(tokens.alias("words")), vocabulary)
    )
    # Stage the tokens in `licenses`, since that column is about to be overwritten.
    return files.withColumn("licenses", tokens).withColumns(
        {
            "n_words": F.size("licenses").cast("bigint"),
            "licenses": let(
                F.col("licenses"),
                lambda file_tokens: index.matches(file_tokens, min_score),
            ),
        }
    )


def _tokenize(text: str) -> list[str]:
    return re.findall(_WORD, text.encode().lower().decode())


def _compute_idf(files: DataFrame, vocabulary: list[str]) -> dict[str, float]:
    """Compute each vocabulary token's IDF, collecting only one count per token to the driver."""
    present_tokens = F.array_intersect("words", F.lit(vocabulary))
    # Append an empty sentinel token to every file to get the total file count in the same pass.
    counts_df = (
        files.select(F.explode(F.array_append(present_tokens, "")).alias("word"))
        .groupBy("word")
        .count()
    )
    doc_freq = dict(counts_df.collect())
    return {
        t: 1 + math.log((1 + doc_freq.get("", 0)) / (1 + doc_freq.get(t, 0)))
        for t in vocabulary
    }


def _literal_struct(**fields) -> Column:
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


class _TemplateIndex:
    """Templates and the posting lists of their anchor tokens, stored as query plan literals.

    All offsets are relative to the start of a template's first key phrase.
    """

    def __init__(self, templates: Sequence[LicenseTemplate], idf: dict[str, float]):
        entries, postings = [], defaultdict(list)
        for template_id, template in enumerate(templates):
            template_tokens = _tokenize(template.wording)
            phrases = [_tokenize(phrase) for phrase in template.key_phrases] or [
                template_tokens
            ]
            starts = [self._place(phrase, template_tokens) for phrase in phrases]
            tokens_by_idf = sorted(
                enumerate(phrases[0]), key=lambda item: -idf[item[1]]
            )
            for is_rarest, (offset, token) in zip((True, False), tokens_by_idf * 2):
                postings[token].append(
                    _literal_struct(
                        template=template_id, offset=offset, is_rarest=is_rarest
                    )
                )
            weighted_tokens = [
                _literal_struct(word=token, offset=pos - starts[0], idf=idf[token])
                for pos, token in enumerate(template_tokens)
            ]
            phrase_structs = [
                _literal_struct(words=p, offset=pos - starts[0])
                for p, pos in zip(phrases, starts)
            ]
            entries.append(
                _literal_struct(
                    label=template.label,
                    slack=len(template_tokens) // 4,
                    wording=F.array(*weighted_tokens),
                    phrases=F.array(*phrase_structs),
                )
            )
        self._size = len(entries)
        self._templates = F.array(*entries)
        self._anchors = list(postings)
        self._postings = F.map_from_arrays(
            F.lit(self._anchors),
            F.array(*(F.array(*posting_list) for posting_list in postings.values())),
        )

    @staticmethod
    def _place(phrase: list[str], template_tokens: list[str]) -> int:
        for start in range(len(template_tokens)):
            if phrase and template_tokens[start : start + len(phrase)] == phrase:
                return start
        raise ValueError(
            f"The key phrase {' '.join(phrase)!r} is not part of its template."
        )

    def matches(self, tokens: Column, min_score: float) -> Column:
        """Return the verified matches in a file's tokens that score at least `min_score`."""

        def score_candidate(candidate: Column) -> Column:
            template_id = F.pmod(candidate, self._size).cast("int")
            start = F.floor(candidate / self._size).cast("int")
            template = self._templates[template_id]
            score = F.when(
                _contains_key_phrases(tokens, start, template),
                _score_match(tokens, start, template),
            )
            return _literal_struct(
                template=template_id,
                label=template["label"],
                first_word=start.cast("bigint"),
                score=score,
            )

        scored_candidates = F.transform(self._candidates(tokens), score_candidate)
        return F.filter(scored_candidates, lambda match: match["score"] >= min_score)

    def _candidates(self, tokens: Column) -> Column:
        """Return `start * num_templates + template_id` wherever both anchors agree on a start."""

        def lookup_postings(pos: Column) -> Column:
            return F.transform(
                self._postings[tokens[pos]],
                lambda posting: _literal_struct(
                    candidate=(pos - posting["offset"]).cast("bigint") * self._size
                    + posting["template"],
                    is_rarest=posting["is_rarest"],
                ),
            )

        def intersect_hits(hits: Column) -> Column:
            primary_hits = F.filter(
                hits, lambda hit: hit["is_rarest"] & (hit["candidate"] >= 0)
            )
            secondary_hits = F.filter(hits, lambda hit: ~hit["is_rarest"])
            return F.array_intersect(
                primary_hits["candidate"], secondary_hits["candidate"]
            )

        anchor_positions = F.filter(
            F.sequence(F.lit(0), F.size(tokens)),
            lambda pos: F.get(tokens, pos).isin(self._anchors),
        )
        return F.sort_array(
            let(
                F.flatten(F.transform(anchor_positions, lookup_postings)),
                intersect_hits,
            )
        )


def _nearby_positions(pos: Column, tolerance: Column) -> Column:
    return F.sequence(pos - tolerance, pos + tolerance)


def _contains_key_phrases(tokens: Column, start: Column, template: Column) -> Column:
    """Check that the first key phrase is at `start` and the rest are near their expected offsets."""

    def occurs_at(phrase: Column, pos: Column) -> Column:
        span = F.slice(tokens, pos + 1, F.size(phrase["words"]))
        return F.when(pos >= 0, span == phrase["words"]).otherwise(False)

    def occurs_nearby(phrase: Column) -> Column:
        positions = _nearby_positions(start + phrase["offset"], template["slack"])
        return F.exists(positions, lambda pos: occurs_at(phrase, pos))

    return occurs_at(template["phrases"][0], start) & F.forall(
        template["phrases"], occurs_nearby
    )


def _score_match(tokens: Column, start: Column, template: Column) -> Column:
    def occurs_nearby(expected: Column) -> Column:
        positions = _nearby_positions(start + expected["offset"], template["slack"])
        return F.exists(
            positions, lambda pos: F.get(tokens, pos).eqNullSafe(expected["word"])
        )

    def sum_idf(weighted_tokens: Column) -> Column:
        return F.aggregate(
            weighted_tokens["idf"], F.lit(0.0), lambda acc, idf: acc + idf
        )

    return sum_idf(F.filter(template["wording"], occurs_nearby)) / sum_idf(
        template["wording"]
    )
