"""SentencePiece encoding with seeded BPE-dropout, and decoding."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topupflow.llm import arrays
from topupflow.llm.merges import MergeTable, mix64
from topupflow.llm.tasks import apply_arrow_function

DEFAULT_MODEL = "piece_bpe_32k.model"

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_CODE_POINTS = 0x110000
# The first code points that take 2, 3 and 4 bytes in UTF-8.
_UTF8_LENGTH_THRESHOLDS = (0x80, 0x800, 0x10000)
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
# Detects unsupported models: one that normalises, trims whitespace or is not BPE encodes this differently.
_PROBE_TEXT = (
    "  The ﬁrst\tUNNORMALISED  sentence, with １２ digits and überraschungen.\n"
)


class PieceModel:
    """A SentencePiece BPE model with byte fallback and no normalisation.

    ``path`` is a file on the driver and defaults to ``DEFAULT_MODEL`` in the ``TOKENIZER_DIR`` directory.
    The model is broadcast; its size depends only on the vocabulary and is a few megabytes.
    """

    def __init__(self, path: str | None = None):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        self.unknown = processor.unk_id()
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        self.character_ids = np.full(_CODE_POINTS, self.unknown, np.int32)
        pieces = {}
        piece_bytes = [b""] * processor.get_piece_size()
        for piece_id in range(len(piece_bytes)):
            text = processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                piece_bytes[piece_id] = bytes([int(text.strip("<>"), 16)])
            elif not (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_unused(piece_id)
            ):
                pieces[text], piece_bytes[piece_id] = (
                    piece_id,
                    processor.get_score(piece_id),
                ), text.encode()
                if len(text) == 1:
                    self.character_ids[ord(text)] = piece_id
        self.merges = MergeTable(pieces)
        self.contents = pa.array(piece_bytes, pa.binary())
        probe_ids = self.encode(
            [_PROBE_TEXT], np.zeros(1, np.uint64), dropout=0
        ).to_pylist()
        if self.unknown in self.byte_ids or probe_ids != processor.encode(
            [_PROBE_TEXT]
        ):
            raise ValueError(
                "the model must be of the merge type, with byte fallback and without normalisation"
            )

    def encode(
        self, texts: list[str], keys: np.ndarray, dropout: float
    ) -> pa.ListArray:
        """Encode texts to piece ids. The batch is merged as one sequence, delimited by unmergeable separators."""
        prefixed = ["\0 " + text if text else "\0" for text in texts]
        starts = arrays.sizes_to_offsets(map(len, prefixed))
        joined = "".join(prefixed) + "\0"
        code_points = arrays.to_code_points(joined)
        symbols = self.character_ids.take(code_points).astype(np.int64)
        symbols[starts] = self.unknown
        # Positions are offset from each text's own key, so its encoding is independent of the rest of the batch.
        base_offsets = np.append(mix64(keys), np.uint64(0)) - starts.astype(np.uint64)
        position_keys = np.repeat(
            base_offsets, np.diff(starts, append=len(joined))
        ) + np.arange(len(joined), dtype=np.uint64)
        self.merges.merge(symbols, position_keys * _GOLDEN_GAMMA, dropout)
        symbols[starts] = -1
        piece_positions = np.flatnonzero(symbols >= 0)
        ids, sizes = self._with_byte_fallback(
            symbols[piece_positions], code_points[piece_positions]
        )
        offsets = np.concatenate([[0], np.cumsum(sizes)])[
            np.searchsorted(piece_positions, starts)
        ]
        return pa.ListArray.from_arrays(offsets, ids.astype(np.int32))

    def _with_byte_fallback(
        self, symbols: np.ndarray, code_points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace unknown symbols with their UTF-8 byte pieces. Return the ids and the number of ids per symbol."""
        is_unknown = symbols == self.unknown
        sizes = np.ones(len(symbols), np.int64)
        sizes[is_unknown] += np.searchsorted(
            _UTF8_LENGTH_THRESHOLDS, code_points[is_unknown], side="right"
        )
        utf8_bytes = code_points[is_unknown].tobytes().decode("utf-32-le").encode()
        ids = np.repeat(symbols, sizes)
        ids[ids == self.unknown] = self.byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        return ids, sizes

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(self.unknown).to_numpy()
        piece_bytes = self.contents.take(
            np.where((0 <= ids) & (ids < len(self.contents)), ids, self.unknown)
        )
        offsets = arrays.sizes_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, piece_bytes), b"")
        return pa.array(
            [text.removeprefix(" ") for text in arrays.to_string_list(joined)],
            pa.string(),
        )


def encode_pieces(
    docs: DataFrame,
    model: PieceModel,
    dropout: float = 0.1,
    seed: int = 0,
    key: Column | str = "doc_id",
) -> DataFrame:
    """Encode each full text into a ``piece_ids`` column, skipping each merge with probability ``dropout``.

    Dropout depends only on ``seed``, the row's ``key`` and its text, so task retries and duplicate rows give
    the same ids, while a different seed gives a different segmentation. Without dropout the ids match
    SentencePiece, except that a literal U+2581 uses byte fallback, because it would otherwise decode to a space.

    Null text gives null, empty text gives an empty array, and a null key is treated like any other key.
    Special tokens are never produced. Empty input gives an empty result. No shuffle is required.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must be between 0 and 1")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def encode(texts: pa.Array, keys: pa.Array) -> list[pa.Array]:
        ids = broadcast_model.value.encode(
            arrays.to_string_list(texts), keys.to_numpy().view(np.uint64), dropout
        )
        return [pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())]

    return apply_arrow_function(
        docs,
        encode,
        ["text", F.xxhash64(F.lit(seed).cast("bigint"), key)],
        "piece_ids array<int>",
    )


def decode_pieces(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``piece_ids`` into a ``decoded`` column. The round trip is lossless regardless of dropout.

    A null array gives null. Special, null and unknown ids are skipped, and invalid UTF-8 bytes become U+FFFD.
    """
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def decode(id_lists: pa.Array) -> list[pa.Array]:
        return [
            pc.if_else(
                id_lists.is_valid(), broadcast_model.value.decode(id_lists), None
            )
        ]

    return apply_arrow_function(df, decode, ["piece_ids"], "decoded string")
