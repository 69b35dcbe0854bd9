"""Text tokenization on Spark executors."""

import json
import os
import string
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from fundsift.llm.arrays import unflatten_bytes, decode_utf8, flatten_bytes
from fundsift.llm.word_cache import WordCache

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
END_ID = 0

_WORDS_PER_CALL = 200


def _build_byte_mask(members: bytes | list[int]) -> bytes:
    """Build a translation table that maps ``members`` to 1 and all other bytes to 0."""
    return bytes(byte in members for byte in range(256))


_WHITESPACE = _build_byte_mask(b" \n")
_PUNCTUATION = _build_byte_mask(b",.:;!?")
_ALPHANUMERIC = _build_byte_mask((string.ascii_letters + string.digits).encode())
# Lead bytes of one-, two- and three-byte UTF-8 characters that cannot be whitespace.
_NON_WHITESPACE_LEAD_BYTES = (
    _build_byte_mask([*range(0x21, 0x7F)]),
    _build_byte_mask([*range(0xC3, 0xE0)]),
    _build_byte_mask([0xE0, *range(0xE4, 0xF0)]),
)


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0..len(data) where the byte-level pre-tokenizer always splits."""
    text = data.tobytes()

    def match_bytes(byte_class: bytes) -> np.ndarray:
        return np.frombuffer(text.translate(byte_class), bool)

    ends_non_whitespace = np.zeros(len(data), bool)
    for shift, lead_bytes in enumerate(_NON_WHITESPACE_LEAD_BYTES):
        ends_non_whitespace[shift:] |= match_bytes(lead_bytes)[
            : max(len(data) - shift, 0)
        ]
    is_alphanumeric = match_bytes(_ALPHANUMERIC)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = ends_non_whitespace[:-1] & match_bytes(_WHITESPACE)[1:]
    is_start[1:-1] |= is_alphanumeric[:-1] & match_bytes(_PUNCTUATION)[1:]
    is_start[2:-1] |= (
        ends_non_whitespace[:-2] & (data[1:-1] == ord("\n")) & is_alphanumeric[2:]
    )
    return is_start


def _encodes_words_independently(config: dict) -> bool:
    """Return whether the tokenizer encodes a word to the same ids regardless of context."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not config["model"].get("dropout")
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or _find_word_boundaries(
                np.frombuffer(token["content"].encode(), np.uint8)
            ).any()
            for token in config["added_tokens"]
        )
    )


class Encoder:
    """A ``tokenizers`` wrapper that appends ``end_id`` to each text and adds no other token.

    When it cannot affect the ids, texts are split into words and each distinct word is encoded
    once, which is several times faster. Ids are uint16 if the vocabulary fits, otherwise uint32.
    """

    def __init__(self, definition: str, end_id: int = END_ID) -> None:
        self._definition = definition
        self._by_word = _encodes_words_independently(json.loads(definition))
        max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
        self.id_type = np.dtype("<u2" if max_id < 1 << 16 else "<u4")
        self._ending = np.array([end_id], self.id_type).tobytes()

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, as Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _known(self) -> WordCache:
        return WordCache()

    def _word_ids(self, words: pa.Array) -> pa.Array:
        texts, ids, counts = decode_utf8(words), [], [0]
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = texts[start : start + _WORDS_PER_CALL]
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            batch_ids = [encoding.ids for encoding in encodings]
            ids.append(np.fromiter(chain.from_iterable(batch_ids), self.id_type))
            counts += map(len, batch_ids)
        return unflatten_bytes(
            np.concatenate(ids), np.cumsum(counts) * self.id_type.itemsize
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each UTF-8 text as the raw bytes of an ``id_type`` array."""
        data, offsets = flatten_bytes(texts)
        is_start = (
            _find_word_boundaries(data)
            if self._by_word
            else np.zeros(len(data) + 1, bool)
        )
        is_start[offsets] = True
        starts = np.flatnonzero(is_start)
        ids, word_offsets = flatten_bytes(
            self._known.map(unflatten_bytes(data, starts), self._word_ids)
        )
        bounds = word_offsets[np.searchsorted(starts, offsets)].tolist()
        return [
            ids[start:end].tobytes() + self._ending for start, end in pairwise(bounds)
        ]


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str | None, end_id: int
) -> Broadcast:
    """Broadcast an :class:`Encoder` to the executors, where its word cache is reused across tasks.

    ``tokenizer_file`` defaults to ``DEFAULT_TOKENIZER`` in the ``$TOKENIZER_DIR`` directory.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    return spark.sparkContext.broadcast(
        Encoder(path.read_text(encoding="utf-8"), end_id)
    )
