"""Byte-level BPE tokenization of text batches using a ``.tiktoken`` rank file."""

from __future__ import annotations

import base64
import os
from array import array
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken

from riskloom.llm.arrays import lengths_to_offsets, concat_ranges
from riskloom.llm.texts import TextBatch

DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization regex that the 50k byte-level vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = b" \t\n\v\f\r\xc2\xe1\xe2\xe3"
_MAX_CACHE_ENTRIES = 300_000
_MAX_CACHED_PIECE_LENGTH = 64


@dataclass(frozen=True)
class Vocabulary:
    """Mapping from token bytes to rank. The id after the highest rank marks end of document."""

    ranks: dict[bytes, int]

    @classmethod
    def load(cls, rank_file: str | None = None) -> Vocabulary:
        """Load a local rank file, defaulting to ``DEFAULT_RANK_FILE`` under ``$TOKENIZER_DIR``."""
        path = Path(rank_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
        lines = map(bytes.split, path.read_bytes().splitlines())
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    @property
    def end_of_document(self) -> int:
        return max(self.ranks.values()) + 1

    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "byte_bpe",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=self.ranks,
            special_tokens={},
        )


class BatchEncoder:
    """Encoder that matches ``tiktoken`` output exactly and caches the ids of frequent words.

    Texts are split just before each word's leading space, since no token crosses that boundary.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._encoding = vocabulary.encoding()
        self._remembered = lru_cache(_MAX_CACHE_ENTRIES)(self._packed_ids)

    def _packed_ids(self, piece: str) -> bytes:
        return array("I", self._encoding.encode_ordinary(piece)).tobytes()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        texts = TextBatch.of(column)
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[:-2] = (texts.data[:-1] == ord(" ")) & ~texts.is_one_of(
            _WHITESPACE_LEAD_BYTES
        )[1:]
        is_boundary[texts.bounds] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = (
            TextBatch(texts.data, piece_offsets)
            .to_arrow(pa.large_string())
            .dictionary_encode()
        )

        encoded = [
            (
                self._remembered(piece)
                if len(piece) <= _MAX_CACHED_PIECE_LENGTH
                else self._packed_ids(piece)
            )
            for piece in pieces.dictionary.to_numpy(zero_copy_only=False)
        ]
        ids = np.frombuffer(b"".join(encoded), np.uint32)
        piece_indices = pieces.indices.to_numpy()
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded)) // ids.itemsize
        tokens = ids[
            concat_ranges(
                lengths_to_offsets(lengths)[piece_indices], lengths[piece_indices]
            )
        ]
        return (
            tokens,
            lengths_to_offsets(lengths[piece_indices])[
                np.searchsorted(piece_offsets, texts.bounds)
            ],
        )
