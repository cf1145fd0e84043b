"""Test subword tokenization against SentencePiece and brute-force segmentation."""

import os
import random

import pytest
import sentencepiece

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows, read_table_rows
from tidepress.llm.pieces import NORMAL, UNKNOWN, Vocabulary, decode, encode
from tidepress.llm.queries import load_default_vocabulary, document_pieces
from tidepress.session import create_local_df


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sentencepiece.SentencePieceProcessor(model_file=path)


@pytest.fixture(scope="module")
def vocabulary():
    return load_default_vocabulary()


def test_document_token_ids_match_sentencepiece(spark, sample_dir, library):
    result_df = document_pieces(spark, sample_dir)
    expected_ids = {
        row[0]: library.encode(row[1])
        for row in read_table_rows(sample_dir, "documents")
    }
    assert sorted(rows(result_df)) == [
        (n, expected_ids[n], len(expected_ids[n]), True) for n in sorted(expected_ids)
    ]
    assert get_physical_plan(result_df).count(
        "encode_texts("
    ) == 1 and "Exchange" not in get_physical_plan(result_df)


def test_edge_case_texts_match_sentencepiece_and_round_trip(spark, vocabulary, library):
    rng = random.Random(0)
    tokens = [
        piece.replace("▁", " ")
        for piece, _, piece_type in vocabulary.pieces
        if piece_type == NORMAL
    ]
    edge_cases = [
        " ",
        " " * 19,
        "\n",
        "\t",
        "\r",
        "\0",
        "𓀀",
        "<s>",
        "<0x41>",
        "aaaa",
        "===",
        "\ufffd",
    ]
    texts = [
        "".join(
            rng.choice(rng.choice([tokens, tokens[:400], edge_cases]))
            for _ in range(n % 12)
        )
        for n in range(4000)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        generate_text(1, 100_000),
        "ab" * 50_000,
        " " * 1001,
        "same",
        "same",
    ]
    round_trip_df = decode(
        encode(documents(spark, texts), vocabulary), vocabulary, text="back"
    )
    actual = rows(round_trip_df["text", "ids", "back"])
    assert len(actual) == len(texts)
    for text, ids, decoded in actual:
        assert (
            ids == (None if text is None else library.encode(text)) and decoded == text
        )


def test_decodes_edge_case_token_ids(spark, vocabulary, library):
    id_lists = [
        None,
        [],
        [1, *library.encode("a▁b"), 2],
        [0],
        [None, -1, 10**6],
        [3 + 0xFF],
    ]
    df = create_local_df(spark, "ids array<int>", [(ids,) for ids in id_lists])
    actual = [text for _, text in rows(decode(df, vocabulary))]
    assert actual == [None, "", "a b", "⁇ ", "⁇  ⁇  ⁇ ", "\ufffd"]


def test_unigram_model_returns_most_likely_segmentation(spark, any_size):
    rng = random.Random(1)
    tokens = "▁ a b ▁a ▁b ab ba aa abb bab ▁ab aaba".split()
    scores = {token: -rng.uniform(1, 6) for token in tokens}
    pieces = (
        ("<unk>", 0.0, UNKNOWN),
        *((token, scores[token], NORMAL) for token in tokens),
    )

    def list_segmentations(suffix):
        prefixes = [token for token in tokens if suffix.startswith(token)]
        return [
            [prefix, *tail]
            for prefix in prefixes
            for tail in list_segmentations(suffix[len(prefix) :])
        ] or [[]]

    samples = ["".join(rng.choices("aab ", k=1 + n % 10)) for n in range(200)] + [
        "a??b"
    ]
    ids_by_text = dict(
        rows(
            encode(documents(spark, samples), Vocabulary(pieces, False))["text", "ids"]
        )
    )
    assert ids_by_text.pop("a??b").count(0) == 1
    for text, ids in ids_by_text.items():
        normalized, actual_tokens = "▁" + text.replace(" ", "▁"), [
            pieces[n][0] for n in ids
        ]
        best_score = max(
            sum(map(scores.get, segmentation))
            for segmentation in list_segmentations(normalized)
        )
        assert "".join(actual_tokens) == normalized and sum(
            map(scores.get, actual_tokens)
        ) == pytest.approx(best_score)


def test_rejects_piece_spanning_word_boundary():
    with pytest.raises(ValueError, match="reaches over"):
        Vocabulary((("a▁b", 0.0, NORMAL),), is_bpe=True)


def test_handles_empty_input_and_preserves_columns(spark, vocabulary):
    assert rows(decode(encode(documents(spark, []), vocabulary), vocabulary)) == []
    encoded_df = encode(
        with_conflicting_columns(documents(spark, [(None, "a"), (1, None), (2, "")])),
        vocabulary,
    )
    assert_conflicting_columns_preserved(decode(encoded_df, vocabulary))
    assert rows(encode(encoded_df, vocabulary)) == rows(encoded_df)
