"""Encode and decode text with a SentencePiece BPE model, using vectorized merges over flat arrays.

Pieces never cross a word boundary, so words are encoded independently, and each distinct word only once per slice.
Each round finds the best pair in every word with one segmented minimum, merges them all at once and compacts the
arrays. Token ids match those of the ``sentencepiece`` library, which is used only to parse the model.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from speclink.llm.batches import (
    apply_arrow_udf,
    sizes_to_offsets,
    apply_text_udf,
    make_list_array,
    slice_by_size,
    unused_column_name,
    sanitize_text,
)
from speclink.llm.words import TokenizedTexts, from_bytes, to_bytes

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

_SPACE_MARKER = "\u2581"
_NO_PIECE = -1
# A word needs up to one merge round per character, so long words are merged in windows of this many characters.
_MERGE_WINDOW_SIZE = 256


@dataclass(frozen=True)
class SentencePieceModel:
    """A BPE vocabulary stored as lookup arrays. Its size doesn't depend on the data, and every task gets a copy."""

    character_ids: (
        np.ndarray
    )  # indexed by code point; the last entry covers all larger code points
    pair_keys: np.ndarray  # sorted: left id << 32 | right id
    pair_ids: np.ndarray  # merged piece id for each pair
    ranks: (
        np.ndarray
    )  # merge rank by id, lowest merged first; the last entry is for _NO_PIECE
    byte_ids: np.ndarray
    is_control: np.ndarray
    surfaces: (
        pa.Array
    )  # decoded bytes by id: all mid-text forms, followed by all start-of-text forms
    adds_space: bool
    unknown_id: int
    start_id: int
    end_id: int


def _check_supported(proto: ModelProto, normal_pieces: dict[str, int]) -> None:
    normalizer = proto.normalizer_spec
    piece_types = ModelProto.SentencePiece
    requirements = {
        "the BPE type": proto.trainer_spec.model_type == TrainerSpec.BPE,
        "byte fallback": proto.trainer_spec.byte_fallback,
        "identity normalisation": not (
            normalizer.precompiled_charsmap
            or proto.denormalizer_spec.precompiled_charsmap
        ),
        "white space kept and escaped": normalizer.escape_whitespaces
        and not normalizer.remove_extra_whitespaces,
        "no user-defined or unused pieces": all(
            p.type not in (piece_types.USER_DEFINED, piece_types.UNUSED)
            for p in proto.pieces
        ),
        "spaces only at the start of pieces": all(
            _SPACE_MARKER not in text.lstrip(_SPACE_MARKER) for text in normal_pieces
        ),
        "a piece for every character of a piece": set("".join(normal_pieces))
        <= normal_pieces.keys(),
    }
    if unmet := [
        requirement for requirement, is_met in requirements.items() if not is_met
    ]:
        raise ValueError(f"The model is not supported; it must have {', '.join(unmet)}")


def load_model(path: str | None = None) -> SentencePieceModel:
    """Load a ``.model`` file, by default from ``TOKENIZER_DIR``. Raise ``ValueError`` for unsupported models."""
    proto = ModelProto.FromString(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)).read_bytes()
    )
    piece_types = ModelProto.SentencePiece
    trainer = proto.trainer_spec
    adds_space = proto.normalizer_spec.add_dummy_prefix
    piece_to_id = {piece.piece: piece_id for piece_id, piece in enumerate(proto.pieces)}
    normal_pieces = {
        piece.piece: piece_to_id[piece.piece]
        for piece in proto.pieces
        if piece.type == piece_types.NORMAL
    }
    _check_supported(proto, normal_pieces)

    code_point_to_id = {
        ord(text.replace(_SPACE_MARKER, " ")): piece_id
        for text, piece_id in normal_pieces.items()
        if len(text) == 1
    }
    character_ids = np.full(max(code_point_to_id) + 2, trainer.unk_id, np.int32)
    character_ids[list(code_point_to_id)] = list(code_point_to_id.values())
    pairs = sorted(
        (normal_pieces[text[:split]] << 32 | normal_pieces[text[split:]], piece_id)
        for text, piece_id in normal_pieces.items()
        for split in range(1, len(text))
        if text[:split] in normal_pieces and text[split:] in normal_pieces
    )
    pair_keys, pair_ids = zip(*pairs, (np.iinfo(np.int64).max, _NO_PIECE))

    def decode_piece(piece: ModelProto.SentencePiece, is_first: bool) -> bytes:
        if piece.type == piece_types.BYTE:
            return bytes([int(piece.piece[1:-1], 16)])
        if piece.type == piece_types.NORMAL:
            return (
                piece.piece.replace(_SPACE_MARKER, " ")
                .removeprefix(" " * (is_first and adds_space))
                .encode()
            )
        return (
            trainer.unk_surface.encode() if piece.type == piece_types.UNKNOWN else b""
        )

    return SentencePieceModel(
        character_ids=character_ids,
        pair_keys=np.array(pair_keys, np.int64),
        pair_ids=np.array(pair_ids, np.int32),
        ranks=np.unique(
            [*(-piece.score for piece in proto.pieces), np.inf], return_inverse=True
        )[1],
        byte_ids=np.array(
            [piece_to_id[f"<0x{byte:02X}>"] for byte in range(256)], np.int32
        ),
        is_control=np.array(
            [piece.type == piece_types.CONTROL for piece in proto.pieces]
        ),
        surfaces=pa.array(
            [
                decode_piece(piece, is_first)
                for is_first in (False, True)
                for piece in proto.pieces
            ],
            pa.binary(),
        ),
        adds_space=adds_space,
        unknown_id=trainer.unk_id,
        start_id=trainer.bos_id,
        end_id=trainer.eos_id,
    )


def _lookup_merged_ids(
    model: SentencePieceModel, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    keys = left.astype(np.int64) << 32 | right
    indices = np.searchsorted(model.pair_keys, keys)
    return np.where(
        model.pair_keys[indices] == keys, model.pair_ids[indices], _NO_PIECE
    )


def _apply_bpe_merges(
    model: SentencePieceModel, symbols: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Apply BPE to words of the given sizes. Store each piece id at its first character and ``_NO_PIECE`` elsewhere."""
    pieces = symbols.copy()
    positions = np.arange(len(symbols))
    merged_ids = _lookup_merged_ids(model, symbols, np.roll(symbols, -1))
    starts = np.cumsum(sizes) - sizes
    merged_ids[starts - 1] = _NO_PIECE
    while len(sizes):
        # Break rank ties by position, so each word merges its leftmost best pair.
        best = (
            np.minimum.reduceat(
                model.ranks[merged_ids] << 32 | np.arange(len(positions)), starts
            )
            & 0xFFFFFFFF
        )
        can_merge = merged_ids[best] != _NO_PIECE
        best = best[can_merge]
        pieces[positions[best]], pieces[positions[best + 1]] = (
            merged_ids[best],
            _NO_PIECE,
        )

        is_active = np.repeat(can_merge, sizes)
        is_active[best + 1] = False
        merge_offsets = best - starts[can_merge]
        sizes = sizes[can_merge] - 1
        positions = positions[is_active]
        merged_ids = merged_ids[is_active]
        starts = np.cumsum(sizes) - sizes

        best = starts + merge_offsets
        merged_ids[best] = _NO_PIECE
        changed = np.concatenate(
            [best[merge_offsets > 0] - 1, best[merge_offsets < sizes - 1]]
        )
        merged_ids[changed] = _lookup_merged_ids(
            model, pieces[positions[changed]], pieces[positions[changed + 1]]
        )
    return pieces


def _merge_long_word(model: SentencePieceModel, symbols: np.ndarray) -> np.ndarray:
    """Apply BPE to one word in overlapping windows, in linear time and with the same result as merging it whole.

    A piece sequence is a text's encoding if and only if every adjacent pair is the encoding of its own text.
    Two windows can therefore be joined if the second starts with a piece that the first has at the same position.
    """

    @lru_cache(maxsize=256)
    def merge_window(window: bytes) -> np.ndarray:
        word = np.frombuffer(window, symbols.dtype)
        return _apply_bpe_merges(model, word, np.array([len(word)]))

    pieces = np.full_like(symbols, _NO_PIECE)
    for offset in range(0, len(symbols), _MERGE_WINDOW_SIZE):
        overlap = 16
        while True:
            start = max(0, offset - overlap)
            while start and pieces[start] == _NO_PIECE:
                start -= 1
            merged = merge_window(
                symbols[start : offset + _MERGE_WINDOW_SIZE].tobytes()
            )
            if start == 0 or merged[0] == pieces[start]:
                break
            overlap *= 2
        pieces[start : offset + _MERGE_WINDOW_SIZE] = merged
    return pieces


def _encode_words(model: SentencePieceModel, words: pa.Array) -> pa.ListArray:
    offsets, data = to_bytes(words)
    char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
    symbols = model.character_ids.take(
        np.frombuffer(str(data, "utf-8").encode("utf-32-le"), np.uint32), mode="clip"
    )
    starts = np.searchsorted(char_offsets, offsets)
    sizes = np.diff(starts)

    pieces = np.empty_like(symbols)
    is_short = sizes <= _MERGE_WINDOW_SIZE
    in_short_word = np.repeat(is_short, sizes)
    pieces[in_short_word] = _apply_bpe_merges(
        model, symbols[in_short_word], sizes[is_short]
    )
    for word_slice in map(slice, starts[:-1][~is_short], starts[1:][~is_short]):
        pieces[word_slice] = _merge_long_word(model, symbols[word_slice])

    # Byte fallback: encode out-of-vocabulary characters as one id per byte.
    ids_by_byte = np.full(len(data), _NO_PIECE, np.int32)
    ids_by_byte[char_offsets] = pieces
    is_unknown = np.repeat(
        symbols == model.unknown_id, np.diff(char_offsets, append=len(data))
    )
    ids_by_byte[is_unknown] = model.byte_ids[data[is_unknown]]
    token_positions = np.flatnonzero(ids_by_byte != _NO_PIECE)
    return make_list_array(
        np.searchsorted(token_positions, offsets), ids_by_byte[token_positions]
    )


def _pretokenize(model: SentencePieceModel, texts: pa.Array) -> TokenizedTexts:
    """Split texts into words before each run of spaces."""
    texts = pc.replace_substring(texts, _SPACE_MARKER, " ")
    if model.adds_space:
        texts = pc.binary_join_element_wise(
            pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
        )
    offsets, data = to_bytes(texts)
    is_space = data == ord(" ")
    is_boundary = np.append(is_space, True) & np.append(True, ~is_space)
    is_boundary[offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    words = from_bytes(word_offsets, data).dictionary_encode()
    return TokenizedTexts(
        np.searchsorted(word_offsets, offsets),
        words.indices.to_numpy(),
        words.dictionary,
    )


def _encode(
    model: SentencePieceModel, add_start: bool, add_end: bool, texts: pa.Array
) -> pa.Array:
    words = _pretokenize(model, texts)
    ids_by_word = _encode_words(model, words.spellings).take(words.codes)
    ids = ids_by_word.flatten().to_numpy()
    offsets = ids_by_word.offsets.to_numpy()[words.bounds]
    if add_start:
        ids = np.insert(ids, offsets[:-1], model.start_id)
        offsets = offsets + np.arange(len(offsets))
    if add_end:
        ids = np.insert(ids, offsets[1:], model.end_id)
        offsets = offsets + np.arange(len(offsets))
    return make_list_array(offsets, ids)


def _decode_utf8_lossy(data: bytes) -> str:
    return re.sub("[\udc80-\udcff]", "\ufffd", data.decode("utf-8", "surrogateescape"))


def _decode(model: SentencePieceModel, sequences: pa.Array) -> pa.Array:
    vocab_size = len(model.is_control)
    offsets = sizes_to_offsets(sequences.value_lengths().fill_null(0).to_numpy())
    ids = sequences.flatten().fill_null(model.unknown_id).to_numpy()
    ids = np.where((ids >= 0) & (ids < vocab_size), ids, model.unknown_id)

    is_control = model.is_control[ids]
    non_control_positions = np.flatnonzero(np.append(~is_control, True))
    first_positions = non_control_positions[
        np.searchsorted(non_control_positions, offsets[:-1])
    ]
    ids[first_positions[first_positions < offsets[1:]]] += vocab_size

    # A UTF-8 character cannot span a control token, so validate the segments between control tokens separately.
    token_offsets, data = to_bytes(model.surfaces.take(ids))
    segment_offsets = np.union1d(offsets, np.flatnonzero(is_control))
    segments = from_bytes(token_offsets[segment_offsets], data).view(pa.binary())
    try:
        segments = segments.cast(pa.string())
    except pa.ArrowInvalid:
        segments = pa.array(map(_decode_utf8_lossy, segments.to_pylist()), pa.string())
    return pc.binary_join(
        make_list_array(np.searchsorted(segment_offsets, offsets), segments), ""
    )


def encode(
    text: Column | str,
    model: SentencePieceModel,
    add_start: bool = False,
    add_end: bool = True,
) -> Column:
    """Encode each text as token ids, without truncation. Null or empty text yields only the requested BOS/EOS ids."""
    if (add_start and model.start_id < 0) or (add_end and model.end_id < 0):
        raise ValueError("The model has no such start or end id")
    return apply_text_udf(
        partial(_encode, model, add_start, add_end), "array<int>", text
    )


def decode(ids: Column | str, model: SentencePieceModel) -> Column:
    """Decode token ids to text. A null list yields empty text; null or out-of-range ids map to the unknown token.

    Decoding reverses encoding, except that U+2581, the SentencePiece space marker, is decoded as a space.
    """

    def decode_batch(sequences: pa.Array) -> pa.Array:
        sizes = 4 * sequences.value_lengths().fill_null(0).to_numpy()
        return pa.concat_arrays(
            [
                _decode(model, sequences[batch_slice])
                for batch_slice in slice_by_size(sizes)
            ]
        )

    return apply_arrow_udf(
        decode_batch,
        "string",
        (col(ids) if isinstance(ids, str) else ids).try_cast("array<int>"),
    )


def encode_and_decode(
    documents: DataFrame, model: SentencePieceModel, text_column: str = "text"
) -> DataFrame:
    """Replace the text column with its EOS-terminated ``token_ids`` and the text ``decoded`` from them.

    Equivalent to ``encode`` followed by ``decode``, but uses one Python worker and holds one slice's results at a time.
    Existing columns with those two names are overwritten, and all others pass through.
    """
    replaced_columns = {text_column.lower(), "token_ids", "decoded"}
    passthrough_fields = [
        field
        for field in documents.schema
        if field.name.lower() not in replaced_columns
    ]
    temp_column = unused_column_name(documents, "whole_text")
    sanitized = documents.withColumn(temp_column, sanitize_text(text_column)).drop(
        *replaced_columns
    )

    def round_trip_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slice_by_size(
                pc.binary_length(batch[temp_column]).to_numpy()
            ):
                ids = _encode(
                    model,
                    False,
                    model.end_id >= 0,
                    batch[temp_column][batch_slice].cast(pa.string()),
                )
                encoded = (
                    batch[batch_slice]
                    .drop_columns(temp_column)
                    .append_column("token_ids", ids)
                )
                yield encoded.append_column("decoded", _decode(model, ids))

    return sanitized.mapInArrow(
        round_trip_batches,
        StructType(
            [
                *passthrough_fields,
                *StructType.fromDDL("token_ids array<int>, decoded string"),
            ]
        ),
    )
