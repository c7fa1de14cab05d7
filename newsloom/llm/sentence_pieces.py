"""SentencePiece encoding and decoding. The library loads the model and normalises text; ``viterbi`` segments it."""

import codecs
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col
from sentencepiece import SentencePieceProcessor

from newsloom.llm.buffers import (
    split_by_size,
    rebatch_texts,
    to_code_point_buffers,
    array_from_buffers,
    lengths_to_offsets,
    to_utf8_buffers,
)
from newsloom.llm.columns import unique_column_name, sanitize_text
from newsloom.llm.viterbi import NO_PIECE, BpeTransitions, Segmenter, UnigramTransitions
from newsloom.llm.word_cache import BATCH_BYTES, WordCache

#: SentencePiece's whitespace marker and the decoded form of the unknown piece.
SPACE_MARK = "▁"
UNKNOWN_TEXT = " ⁇ "

_IDS_PER_BATCH = 1 << 20


class PieceModel:
    """An array-backed unigram or BPE SentencePiece model. User-defined symbols get no special treatment."""

    def __init__(self, serialized: bytes):
        self.library = processor = SentencePieceProcessor(model_proto=serialized)
        piece_ids = list(range(processor.get_piece_size()))
        pieces = [
            piece.replace(SPACE_MARK, " ") for piece in processor.id_to_piece(piece_ids)
        ]
        self.unknown = processor.unk_id()
        self.adds_space = processor.normalize("a").startswith(SPACE_MARK)

        vocab, byte_ids, piece_bytes = {}, {}, []
        for piece_id, piece in enumerate(pieces):
            if processor.is_byte(piece_id):
                piece_bytes.append(bytes([int(piece[1:-1], 16)]))
                byte_ids[piece_bytes[-1][0]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                piece_bytes.append(
                    UNKNOWN_TEXT.encode() if piece_id == self.unknown else b""
                )
            else:
                piece_bytes.append(piece.encode())
                if not processor.is_unused(piece_id):
                    vocab[piece] = piece_id
        self.spellings = pa.array(piece_bytes, pa.large_binary())
        self.byte_ids = np.array(
            [byte_ids[byte] for byte in sorted(byte_ids)], np.int32
        )

        # Infer the model type: BPE scores are integer merge ranks, while unigram scores are log probabilities.
        scores = np.array(processor.get_score(piece_ids))
        is_bpe = np.array_equal(scores, scores.round())
        transitions = (
            BpeTransitions(vocab, scores)
            if is_bpe
            else UnigramTransitions(vocab, scores, self.unknown)
        )
        self.segmenter = Segmenter(transitions, self.unknown)

    @classmethod
    def load(cls, path: str | Path) -> "PieceModel":
        """Load a ``.model`` file on the driver. The model is serialised with the tasks, so executors need no copy."""
        return cls(Path(path).read_bytes())

    def normalize(self, texts: pa.Array) -> pa.Array:
        """Apply the model's normalisation, replacing whitespace markers with plain spaces."""
        normalized = map(self.library.normalize, texts.to_pylist())
        return pa.array(
            [text.replace(SPACE_MARK, " ") for text in normalized], pa.string()
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode normalised words as piece ids, using byte fallback for unknown characters if the model supports it."""
        code_points, offsets = to_code_point_buffers(words)
        ids_by_end = self.segmenter.segment(code_points, offsets)
        counts = (ids_by_end != NO_PIECE).astype(np.int64)
        unknown_indices = np.flatnonzero(ids_by_end == self.unknown)
        if len(self.byte_ids):
            counts[unknown_indices] = 1 + np.searchsorted(
                [0x80, 0x800, 0x10000], code_points[unknown_indices], side="right"
            )
        ids = np.repeat(ids_by_end, counts)
        if len(self.byte_ids):
            fallback_bytes = (
                code_points[unknown_indices].tobytes().decode("utf-32-le").encode()
            )
            ids[ids == self.unknown] = self.byte_ids[
                np.frombuffer(fallback_bytes, np.uint8)
            ]
        return pa.ListArray.from_arrays(lengths_to_offsets(counts)[offsets], ids)

    def fuse_unknowns(self, id_lists: pa.ListArray) -> pa.ListArray:
        """Collapse consecutive unknown pieces into one, including across word boundaries."""
        if len(self.byte_ids):
            return id_lists
        ids = id_lists.values.to_numpy()
        offsets = id_lists.offsets.to_numpy()
        keep_mask = np.ones(len(ids) + 1, bool)
        keep_mask[1:-1] = (ids[1:] != self.unknown) | (ids[:-1] != self.unknown)
        keep_mask[offsets] = True
        return pa.ListArray.from_arrays(
            lengths_to_offsets(keep_mask[:-1])[offsets], ids[keep_mask[:-1]]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(self.unknown).to_numpy()
        data, offsets = to_utf8_buffers(
            self.spellings.take(
                np.where((ids < 0) | (ids >= len(self.spellings)), self.unknown, ids)
            )
        )
        row_offsets = lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0))
        codecs.register_error("replace_bytes", lambda error: ("�", error.start + 1))
        byte_strings = array_from_buffers(
            data, offsets[row_offsets], pa.large_binary()
        ).to_pylist()
        texts = (
            byte_string.decode(errors="replace_bytes") for byte_string in byte_strings
        )
        return pa.array(
            [text.removeprefix(" ") if self.adds_space else text for text in texts],
            pa.string(),
        )


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Add or replace ``ids`` (the full text's piece ids) and ``lossless`` (whether the text round-trips exactly).

    The ids match SentencePiece's own output. Encoding is lossy if normalisation changes the text, if a character is
    out of vocabulary and the model has no byte fallback, or if the text contains U+2581, which decodes as a space.
    Null text is treated as empty and has no ids. Rows are encoded independently, without a shuffle, and other columns
    pass through.
    """

    @arrow_udf("ids array<int>, lossless boolean")
    def viterbi_encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        cache = WordCache(model.encode_words)
        for texts in rebatch_texts(batches, BATCH_BYTES):
            ids = model.fuse_unknowns(cache.encode(model.normalize(texts)))
            yield pa.StructArray.from_arrays(
                [ids, pc.equal(model.decode(ids), texts)], ["ids", "lossless"]
            )

    encoded_col = unique_column_name(docs, "encoded")
    encoded = docs.withColumn(encoded_col, viterbi_encode(sanitize_text()))
    return encoded.withColumns(
        {field: col(encoded_col)[field] for field in ("ids", "lossless")}
    ).drop(encoded_col)


def decode(encoded: DataFrame, model: PieceModel) -> DataFrame:
    """Add or replace ``text`` by decoding each row's ``ids``.

    A null array decodes to an empty string, and control pieces are skipped. Null and out-of-vocabulary ids decode as
    the unknown piece, and each invalid UTF-8 byte is replaced with U+FFFD.
    """

    @arrow_udf("string")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in batches:
            for row_slice in split_by_size(
                pc.list_value_length(id_lists), _IDS_PER_BATCH
            ):
                yield model.decode(id_lists[row_slice])

    return encoded.withColumn("text", decode_ids("ids"))
