"""SentencePiece encoding and decoding, using a Viterbi search that reuses common word prefixes.

Each task splits its texts into words starting with the whitespace marker and sorts the distinct
words, which is equivalent to a depth-first traversal of their trie. The search keeps one state per
character of the current word, so only the suffix that differs is recomputed for the next word.

For unigram models, a path's score is the sum of its pieces' log probabilities. BPE scores are
merge ranks and are not additive. The only valid BPE path is the one where re-encoding the text of
each adjacent pair of pieces yields the same pair, so all other transitions are disallowed.
"""

import os
import struct
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepress.llm.batches import (
    lengths_to_offsets,
    iter_row_slices,
    iter_text_slices,
    utf8_buffers,
)

SPACE_MARK = "▁"

# Piece type enum values from the SentencePiece model format.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

_TRIE_BYTES = 1 << 23
_WORDS_PER_BATCH = 1 << 13
_SLICE_SIZE = 1 << 18
_MAX_CACHED_PAIRS = 1 << 19


@dataclass(frozen=True)
class Vocabulary:
    """A SentencePiece vocabulary: the text, score and type of each piece, ordered by ID."""

    pieces: tuple[tuple[str, float, int], ...]
    is_bpe: bool
    adds_space: bool = True

    @classmethod
    def read(cls, path: str | os.PathLike) -> "Vocabulary":
        """Load a local BPE or unigram `.model` file. The model must not normalize text."""
        with open(path, "rb") as file:
            model = list(_iter_protobuf_fields(file.read()))
        # Field numbers and defaults follow the SentencePiece protobuf schema.
        pieces = tuple(
            (
                p[1].decode(),
                struct.unpack("<f", p.get(2, bytes(4)))[0],
                p.get(3, NORMAL),
            )
            for p in (
                dict(_iter_protobuf_fields(value))
                for field_num, value in model
                if field_num == 1
            )
        )
        trainer, normalizer = (
            dict(_iter_protobuf_fields(dict(model).get(field_num, b"")))
            for field_num in (2, 3)
        )
        model_type = trainer.get(3, 1)
        normalizes_text = normalizer.get(2) or normalizer.get(4, 1)
        if model_type not in (1, 2) or normalizes_text:
            raise ValueError(
                "Only BPE and unigram models that don't normalise text are supported."
            )
        return cls(
            pieces, is_bpe=model_type == 2, adds_space=bool(normalizer.get(3, 1))
        )

    def __post_init__(self):
        for piece, _, piece_type in self.pieces:
            if piece_type not in (NORMAL, UNKNOWN, CONTROL, BYTE):
                raise ValueError(
                    f"The user-defined or unused piece {piece!r} is not supported."
                )
            if SPACE_MARK in piece.lstrip(SPACE_MARK):
                raise ValueError(
                    f"The piece {piece!r} reaches over the start of a word."
                )


def encode(
    docs_df: DataFrame, vocabulary: Vocabulary, text="text", ids="ids"
) -> DataFrame:
    """Add or overwrite `ids` with the piece IDs of the full text, without BOS or EOS tokens.

    Null text gives null and empty text gives an empty array. Out-of-vocabulary characters use byte
    fallback, or the unknown piece if the model has no byte pieces. Keeps all rows, with no shuffle.
    """
    get_codec = _broadcast_codec(docs_df.sparkSession, vocabulary)

    @F.arrow_udf("array<int>")
    def encode_texts(texts: pa.Array) -> pa.Array:
        chunks = iter_text_slices(texts, _TRIE_BYTES, len(texts))
        return _concat_arrays(get_codec().encode(texts[chunk]) for chunk in chunks)

    # Mark the UDF as nondeterministic so Spark does not re-evaluate it for each column reference.
    return docs_df.withColumn(ids, encode_texts.asNondeterministic()(text))


def decode(
    docs_df: DataFrame, vocabulary: Vocabulary, ids="ids", text="text"
) -> DataFrame:
    """Add or overwrite `text` with the string decoded from the piece IDs in `ids`.

    This is the inverse of `encode`, except that U+2581 decodes to a space. Null arrays give null
    and control pieces are skipped. Null and unknown IDs decode to U+2047 surrounded by spaces, and
    invalid UTF-8 bytes decode to U+FFFD.
    """
    get_codec = _broadcast_codec(docs_df.sparkSession, vocabulary)

    @F.arrow_udf("string")
    def decode_lists(id_lists: pa.Array) -> pa.Array:
        chunks = iter_row_slices(id_lists.offsets.to_numpy(), _SLICE_SIZE)
        return _concat_arrays(get_codec().decode(id_lists[chunk]) for chunk in chunks)

    return docs_df.withColumn(text, decode_lists.asNondeterministic()(ids))


def encode_and_verify(
    docs_df: DataFrame, vocabulary: Vocabulary, text="text"
) -> DataFrame:
    """Add or overwrite `ids` (as in `encode`) and `round_trip`, true if they decode to the input.

    Both steps run in one Python worker to avoid sending the IDs to another. Nulls round-trip.
    """
    get_codec = _broadcast_codec(docs_df.sparkSession, vocabulary)
    output_cols = ["ids", "round_trip"]

    def verify_chunk(texts: pa.Array) -> pa.Array:
        id_lists = get_codec().encode(texts)
        chunks = iter_row_slices(id_lists.offsets.to_numpy(), _SLICE_SIZE)
        is_equal = _concat_arrays(
            pc.equal(get_codec().decode(id_lists[chunk]), texts[chunk])
            for chunk in chunks
        )
        return pa.StructArray.from_arrays(
            [id_lists, pc.coalesce(is_equal, texts.is_null())], output_cols
        )

    @F.arrow_udf("ids array<int>, round_trip boolean")
    def verify_texts(texts: pa.Array) -> pa.Array:
        chunks = iter_text_slices(texts, _TRIE_BYTES, len(texts))
        return _concat_arrays(verify_chunk(texts[chunk]) for chunk in chunks)

    result_df = docs_df.withColumn("ids", verify_texts.asNondeterministic()(text))
    return result_df.withColumns({name: F.col("ids")[name] for name in output_cols})


def _concat_arrays(chunks: Iterator[pa.Array]) -> pa.Array:
    """Concatenate the chunks, releasing unused Arrow memory after each one is computed."""
    arrays = []
    for chunk in chunks:
        arrays.append(chunk)
        pa.default_memory_pool().release_unused()
    return pa.concat_arrays(arrays)


def _broadcast_codec(spark: SparkSession, vocabulary: Vocabulary):
    """Return a getter that caches one codec per Python worker for the broadcast's lifetime."""
    broadcast = spark.sparkContext.broadcast({"vocabulary": vars(vocabulary)})

    def get_codec() -> _Codec:
        if "codec" not in broadcast.value:
            broadcast.value["codec"] = _Codec(
                Vocabulary(**broadcast.value["vocabulary"])
            )
        return broadcast.value["codec"]

    return get_codec


class _Codec:
    """Encodes and decodes Arrow arrays. Uses a plain space as the whitespace marker internally."""

    def __init__(self, vocabulary: Vocabulary):
        self._is_bpe = vocabulary.is_bpe
        self._lead = " " * vocabulary.adds_space
        self._scores = [score for _, score, _ in vocabulary.pieces]
        self._texts = [
            piece.replace(SPACE_MARK, " ") for piece, _, _ in vocabulary.pieces
        ]
        self._ids = {}
        self._byte_ids = {}
        self._unknown = 0
        piece_bytes = []
        for piece_id, (text, (_, _, piece_type)) in enumerate(
            zip(self._texts, vocabulary.pieces)
        ):
            if piece_type == NORMAL:
                self._ids[text] = piece_id
                piece_bytes.append(text.encode())
            elif piece_type == BYTE:
                self._byte_ids[int(text[1:-1], 16)] = piece_id
                piece_bytes.append(bytes([int(text[1:-1], 16)]))
            elif piece_type == UNKNOWN:
                self._unknown = piece_id
                piece_bytes.append(" ⁇ ".encode())
            else:
                piece_bytes.append(b"")
        self._spellings = pa.array(piece_bytes, pa.large_binary())

        # Map each piece prefix to the pieces that are suffixes of it, longest first.
        prefixes = {text[:stop] for text in self._ids for stop in range(len(text) + 1)}
        entries = {text: (len(text), piece_id) for text, piece_id in self._ids.items()}
        self._endings = {
            prefix: [
                entries[prefix[i:]] for i in range(len(prefix)) if prefix[i:] in entries
            ]
            for prefix in prefixes
        }
        self._may_follow: dict[int, bool] = {}

    def encode(self, texts: pa.Array) -> pa.Array:
        words, word_offsets = self._marked_words(texts)
        order = pc.sort_indices(words.dictionary).to_numpy()
        batches = (
            order[i : i + _WORDS_PER_BATCH]
            for i in range(0, len(order), _WORDS_PER_BATCH)
        )
        sorted_words = chain.from_iterable(
            words.dictionary.take(batch).to_pylist() for batch in batches
        )
        encoded_words = (
            self._walk_trie(sorted_words).take(np.argsort(order)).take(words.indices)
        )
        offsets = encoded_words.offsets.take(word_offsets)
        return pa.ListArray.from_arrays(
            offsets, encoded_words.values, mask=texts.is_null()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_known = (ids >= 0) & (ids < len(self._spellings))
        piece_bytes = self._spellings.take(np.where(is_known, ids, self._unknown))
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        rows = pa.LargeListArray.from_arrays(
            offsets, piece_bytes, mask=id_lists.is_null()
        )
        joined = pc.binary_join(rows, pa.scalar(b"", pa.large_binary())).to_pylist()
        texts = [
            (
                None
                if raw is None
                else raw.decode(errors="replace").removeprefix(self._lead)
            )
            for raw in joined
        ]
        return pa.array(texts, pa.string())

    def _marked_words(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Return all words, including their leading spaces, and each text's offset into them."""
        data, bounds = utf8_buffers(pc.replace_substring(texts, SPACE_MARK, " "))
        has_text = np.diff(bounds) > 0
        if self._lead:
            data = np.insert(data, bounds[:-1][has_text], 32)
            bounds = bounds + lengths_to_offsets(has_text)
        is_word_start = np.append(data == 32, True)
        is_word_start[1:-1] &= data[:-1] != 32
        is_word_start[bounds] = True
        offsets = np.flatnonzero(is_word_start)
        words = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
        )
        return words.dictionary_encode(), np.searchsorted(offsets, bounds)

    def _walk_trie(self, sorted_words: Iterable[str]) -> pa.Array:
        """Return each word's IDs. `path[n]` is the best segmentation of its first `n` characters.

        Each state holds the length and ID of the last piece (-1 if none), the cumulative score,
        and the longest suffix of those characters that is also a prefix of some piece.
        """
        suffix_index = self._endings
        step = self._merge_step if self._is_bpe else self._unigram_step
        path = [(0, -1, 0.0, "")]
        prev_word = ""
        ids = array("i")
        offsets = array("i", [0])
        for word in sorted_words:
            prefix_len = 0
            for curr_char, prev_char in zip(word, prev_word):
                if curr_char != prev_char:
                    break
                prefix_len += 1
            del path[prefix_len + 1 :]
            suffix = path[-1][3]
            for char in word[prefix_len:]:
                suffix += char
                while suffix not in suffix_index:
                    suffix = suffix[1:]
                path.append(step(path, suffix_index[suffix], suffix))
            ids.fromlist(self._backtrack(word, path))
            offsets.append(len(ids))
            prev_word = word
        return pa.ListArray.from_arrays(np.asarray(offsets), np.asarray(ids))

    def _unigram_step(
        self, path: list[tuple], candidates: list[tuple], suffix: str
    ) -> tuple:
        best = None
        for length, piece_id in candidates:
            score = path[-length][2] + self._scores[piece_id]
            if best is None or score > best[2]:
                best = length, piece_id, score, suffix
        return best or (1, -1, path[-1][2], suffix)

    def _merge_step(
        self, path: list[tuple], candidates: list[tuple], suffix: str
    ) -> tuple:
        for length, piece_id in candidates:
            prev_id = path[-length][1]
            is_valid = self._may_follow.get(cache_key := prev_id << 32 | piece_id)
            if is_valid is None:
                if len(self._may_follow) >= _MAX_CACHED_PAIRS:
                    self._may_follow.clear()
                texts = [self._texts[i] for i in (prev_id, piece_id) if i >= 0]
                is_valid = self._may_follow[cache_key] = (
                    self._merged("".join(texts)) == texts
                )
            if is_valid:
                return length, piece_id, 0.0, suffix
        return 1, -1, 0.0, suffix

    def _merged(self, text: str) -> list[str]:
        """Apply BPE merges to the text of two pieces, highest score first and leftmost on ties."""
        symbols = list(text)
        ids = self._ids
        scores = self._scores
        while merges := [
            (-scores[ids[joined]], pos)
            for pos, joined in enumerate(map(str.__add__, symbols, symbols[1:]))
            if joined in ids
        ]:
            pos = min(merges)[1]
            symbols[pos] += symbols.pop(pos + 1)
        return symbols

    def _backtrack(self, word: str, path: list[tuple]) -> list[int]:
        ids, stop = [], len(word)
        while stop:
            length, piece_id, _, _ = path[stop]
            if piece_id >= 0:
                ids.append(piece_id)
            elif self._byte_ids:
                ids += [
                    self._byte_ids[byte] for byte in reversed(word[stop - 1].encode())
                ]
            elif ids[-1:] != [self._unknown]:
                ids.append(self._unknown)
            stop -= length
        return ids[::-1]


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    stream = iter(message)

    def read_varint(byte: int) -> int:
        return byte if byte < 128 else byte - 128 + 128 * read_varint(next(stream))

    for first_byte in stream:
        field_num, wire_type = divmod(read_varint(first_byte), 8)
        if wire_type == 0:
            yield field_num, read_varint(next(stream))
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint(next(stream))
            yield field_num, bytes(next(stream) for _ in range(size))
