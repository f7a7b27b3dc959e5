"""Encode texts with a ``tokenizers`` vocabulary, tokenizing each distinct word only once.

A byte-level BPE never merges across pre-tokenizer boundaries. Some of those can be detected from
ASCII bytes alone, so texts can be split there and the segments encoded separately, producing
identical token ids. As most words recur, this is several times faster than encoding whole texts.
All other tokenizer types fall back to encoding whole texts.
"""

import json
from collections.abc import Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from holdlake.llm.arrays import flatten_list_array, to_list_array, lengths_to_offsets
from holdlake.llm.workers import to_utf8_bytes

TOKEN_IDS = pa.list_(pa.int32())
# Maximum size of each worker's cache of encoded segments.
MEMORY_BYTES = 1 << 26

_PIECES_PER_RUN = 64
# Separator token. No segment contains it, as a space after a visible character forces a split.
_JOINT = "~ ~"
_OTHER, _MARK, _ALPHANUMERIC, _SPACE, _LINE_BREAK = range(5)


def _classify_byte(byte: int) -> int:
    if 0x21 <= byte <= 0x7E:
        return _ALPHANUMERIC if chr(byte).isalnum() else _MARK
    return {" ": _SPACE, "\n": _LINE_BREAK}.get(chr(byte), _OTHER)


_KINDS = bytes(map(_classify_byte, range(256)))
_SENTENCE_MARKS = bytes(chr(byte) in ".,;:!?)" for byte in range(256))


class Encoder:
    """Encodes texts with the tokenizer defined by ``tokenizer_json``, adding no special tokens.

    A special token's literal string within a text is encoded as that token (the library default),
    unless ``specials_as_text`` is set.
    """

    def __init__(self, tokenizer_json: str, *, specials_as_text: bool = False):
        self._definition = tokenizer_json
        self._specials_as_text = specials_as_text
        self._by_pieces = _is_plain_byte_level(json.loads(tokenizer_json))
        self._known_pieces = pa.array([], pa.binary())
        self._known_ids = pa.array([], TOKEN_IDS)

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Return the token ids of each UTF-8 text."""
        if not self._by_pieces:
            return self._encode_each(texts)
        segments, offsets = _cut(texts)
        dict_array = segments.dictionary_encode()
        ids, segment_offsets = flatten_list_array(
            self._recall(dict_array.dictionary).take(dict_array.indices)
        )
        return to_list_array(ids, segment_offsets[offsets])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self._specials_as_text
        if self._by_pieces:
            tokenizer.add_tokens([AddedToken(_JOINT, normalized=False)])
        return tokenizer

    def _recall(self, segments: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct segments, caching new ones until the cache is full."""
        match_indices = (
            pc.index_in(self._known_pieces, value_set=segments).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(segments), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        uncached = segments.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._known_pieces) + np.arange(
            len(uncached)
        )
        ids = pa.concat_arrays(
            [self._known_ids, self._encode_pieces(to_utf8_bytes(uncached))]
        )
        if self._known_pieces.nbytes + uncached.nbytes + ids.nbytes <= MEMORY_BYTES:
            self._known_pieces, self._known_ids = (
                pa.concat_arrays([self._known_pieces, uncached]),
                ids,
            )
        return ids.take(cache_indices)

    def _encode_pieces(self, segments: Sequence[bytes]) -> pa.ListArray:
        """Encode segments in batches joined by a separator token, then drop the separators."""
        batches = [
            _JOINT.encode().join([*segments[start : start + _PIECES_PER_RUN], b""])
            for start in range(0, len(segments), _PIECES_PER_RUN)
        ]
        ids, _ = flatten_list_array(self._encode_each(batches))
        sep_indices = np.flatnonzero(ids == self._tokenizer.token_to_id(_JOINT))
        return to_list_array(
            np.delete(ids, sep_indices),
            lengths_to_offsets(np.diff(sep_indices, prepend=-1) - 1),
        )

    def _encode_each(self, texts: Sequence[bytes]) -> pa.ListArray:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        encodings = (encode([text.decode(errors="replace")])[0] for text in texts)
        return pa.array(
            [np.array(encoding.ids, np.int32) for encoding in encodings], TOKEN_IDS
        )


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        not config.get("normalizer")
        and not config["model"].get("dropout")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(
            len(_cut([token["content"].encode()])[0]) == 1
            and token["content"] == token["content"].strip().strip(_JOINT)
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )


def _cut(texts: Sequence[bytes]) -> tuple[pa.Array, np.ndarray]:
    """Split texts into segments, returning all segments and each text's offset into them."""
    data = b"".join(texts)
    text_offsets = lengths_to_offsets(list(map(len, texts)))
    byte_classes = np.frombuffer(data.translate(_KINDS), np.uint8)
    is_visible = (byte_classes == _MARK) | (byte_classes == _ALPHANUMERIC)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (byte_classes[1:] >= _SPACE)
    is_boundary[:-2] |= (byte_classes[:-1] == _SPACE) & is_visible[1:]
    is_boundary[2:-1] |= (
        is_visible[:-2] & (byte_classes[1:-1] == _LINE_BREAK) & is_visible[2:]
    )
    # Any punctuation ends a word, but special tokens contain some, so split on sentence marks only.
    is_sentence_mark = np.frombuffer(data.translate(_SENTENCE_MARKS), bool)
    is_boundary[1:-1] |= (byte_classes[:-1] == _ALPHANUMERIC) & is_sentence_mark[1:]
    is_boundary[text_offsets] = True
    segment_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    buffers = [None, pa.py_buffer(segment_offsets), pa.py_buffer(data)]
    segments = pa.Array.from_buffers(pa.binary(), len(segment_offsets) - 1, buffers)
    return segments, np.searchsorted(segment_offsets, text_offsets.astype(np.int32))
