"""Tokenizers that encode each distinct pre-token only once.

A pre-token is a text segment, usually a word with its leading space, whose tokens do not depend on
the surrounding context. Texts are split only where that is guaranteed, and the underlying tokenizer
library encodes the segments, so the results match the library's output on whole texts.
"""

import json
import os
import string
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# Per-worker memory budget for caching the token ids of pre-tokens.
MEMO_BYTES = 48 << 20

# UTF-8 leading bytes of control characters and of all whitespace characters.
MAYBE_BLANK = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"

# Byte-level vocabularies map non-printable bytes to characters starting at U+0100.
BYTE_LETTERS = {
    code: 256 + index for index, code in enumerate([*range(33), *range(127, 161), 173])
}

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"

# Appending this protobuf fragment to a SentencePiece model disables normalizer_spec.add_dummy_prefix.
NO_LEADING_SPACE = b"\x1a\x02\x18\x00"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of tokenizer file ``name`` in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str) -> "JsonTokenizer | PieceTokenizer":
    """Load a SentencePiece ``.model`` file or a Hugging Face tokenizers ``.json`` file."""
    return (
        SentencePieceTokenizer(path) if path.endswith(".model") else JsonTokenizer(path)
    )


class JsonTokenizer:
    """A Hugging Face tokenizer that does not add special tokens, truncate or pad.

    Special tokens that appear in a text map to their ids, matching the library's default. Texts are
    split only for plain byte-level tokenizers; otherwise each text is a single pre-token.
    """

    def __init__(self, path: str):
        config_json = Path(path).read_text(encoding="utf-8")
        self.library = Tokenizer.from_str(config_json)
        self.library.no_truncation()
        self.library.no_padding()
        self.vocabulary_size = self.library.get_vocab_size()
        config = json.loads(config_json)
        self.special = [token["content"].encode() for token in config["added_tokens"]]
        byte_level_config = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        pre_tokenizer = config["pre_tokenizer"] or {}
        self.cuttable = (
            not config["normalizer"]
            and all(
                pre_tokenizer.get(name) == value
                for name, value in byte_level_config.items()
            )
            and not any(special.decode().strip().isalpha() for special in self.special)
        )
        self.known = pa.array([], pa.binary())
        self.known_ids = pa.array([], pa.list_(pa.uint32()))

    def split(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Split each UTF-8 text into pre-tokens."""
        data, starts = _concatenate(texts)
        split_mask = np.zeros(len(data) + 1, bool)
        if self.cuttable:
            # The last whitespace character before a word starts a token, and also ends it unless it is a space.
            is_nonblank = np.append(~_byte_mask(data, MAYBE_BLANK), False)
            is_nonblank[starts] = False
            codes = np.frombuffer(data, np.uint8)
            is_last_newline = (codes == ord("\n")) & is_nonblank[1:]
            split_mask[:-1] = is_last_newline | (codes == ord(" ")) & is_nonblank[1:]
            split_mask[1:] |= is_last_newline
            # A token that contains letters never extends past the last letter.
            is_letter = _byte_mask(data, string.ascii_letters.encode())
            split_mask[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (codes[1:] < 0x80)
            for text, start in zip(texts, starts):
                if any(special in text for special in self.special):
                    split_mask[start : start + len(text)] = False
        return _split_segments(data, starts, split_mask)

    def count(self, pre_tokens: pa.Array) -> pa.Array:
        """Count the tokens in each pre-token."""
        return self._library_ids(pre_tokens).value_lengths()

    def encode(
        self, texts: Sequence[bytes], end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each text, and the count per text."""
        pre_tokens = self.split(texts)
        dict_encoded = pre_tokens.values.dictionary_encode()
        ids = self._remembered_ids(dict_encoded.dictionary).take(dict_encoded.indices)
        text_offsets = ids.offsets.to_numpy()[pre_tokens.offsets.to_numpy()]
        return (
            np.insert(ids.values.to_numpy(), text_offsets[1:], end_id),
            np.diff(text_offsets) + 1,
        )

    def _remembered_ids(self, distinct_pre_tokens: pa.Array) -> pa.ListArray:
        while self.known.nbytes + self.known_ids.nbytes > MEMO_BYTES:
            # Evict the newer half of the cache, since frequent words tend to appear early.
            half = len(self.known) // 2
            self.known, self.known_ids = self.known[:half], self.known_ids[:half]
        input_indices = (
            pc.index_in(self.known, distinct_pre_tokens).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_pre_tokens), -1)
        cache_indices[input_indices[cache_hits]] = cache_hits
        cache_misses = distinct_pre_tokens.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.known) + np.arange(
            len(cache_misses)
        )
        self.known = pa.concat_arrays([self.known, cache_misses])
        self.known_ids = pa.concat_arrays(
            [self.known_ids, self._library_ids(cache_misses)]
        )
        return self.known_ids.take(cache_indices)

    def _library_ids(self, pre_tokens: pa.Array) -> pa.ListArray:
        tokenize = self.library.model.tokenize

        def encode_pre_token(pre_token: bytes) -> list[int]:
            text = pre_token.decode(errors="replace")
            if self.cuttable and text.removeprefix(" ").isalpha():
                # The library would not split a plain word further, so pass it directly to the model.
                return [
                    token.id
                    for token in tokenize(
                        pre_token.decode("latin-1").translate(BYTE_LETTERS)
                    )
                ]
            return self.library.encode(text, add_special_tokens=False).ids

        return pa.array(
            map(encode_pre_token, pre_tokens.to_numpy(zero_copy_only=False)),
            self.known_ids.type,
        )


class SentencePieceTokenizer:
    """A SentencePiece tokenizer that does not add BOS or EOS tokens.

    Texts are split between any two bytes that are never adjacent within a piece. This requires a model
    with byte fallback and no normalisation; otherwise each text is a single pre-token.
    """

    def __init__(self, path: str):
        self.library = processor = SentencePieceProcessor(model_file=path)
        ids = range(processor.get_piece_size())
        probe = " A\N{LATIN SMALL LIGATURE FI}  \t"
        preserves_text = processor.normalize(probe) == f" {probe}".replace(
            " ", SPACE_MARK
        )
        self.cuttable = preserves_text and any(map(processor.is_byte, ids))
        self.apart = np.ones((256, 256), bool)
        self.apart[:, 0x80:0xC0] = False
        for piece in processor.id_to_piece(
            [i for i in ids if not processor.is_byte(i)]
        ):
            codes = list(piece.replace(SPACE_MARK, " ").encode())
            self.apart[codes[:-1], codes[1:]] = False
        if self.cuttable:
            # Disable the model's dummy prefix; split() adds the leading space once per text instead.
            model_proto = processor.serialized_model_proto() + NO_LEADING_SPACE
            self.library = SentencePieceProcessor(model_proto=model_proto)

    def split(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Split each UTF-8 text into pre-tokens."""
        if self.cuttable:
            texts = [
                text and b" " + text.replace(SPACE_MARK.encode(), b" ")
                for text in texts
            ]
        data, starts = _concatenate(texts)
        split_mask = np.zeros(len(data) + 1, bool)
        if self.cuttable:
            codes = np.frombuffer(data, np.uint8)
            split_mask[1:-1] = self.apart.take(
                codes[:-1].astype(np.uint16) << 8 | codes[1:]
            )
        return _split_segments(data, starts, split_mask)

    def count(self, pre_tokens: pa.Array) -> pa.Array:
        """Count the pieces in each pre-token."""
        texts = [
            token.decode(errors="replace")
            for token in pre_tokens.to_numpy(zero_copy_only=False)
        ]
        return pa.array(map(len, self.library.encode(texts, num_threads=1)), pa.int32())


def _byte_mask(data: bytes, byte_values: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(code in byte_values for code in range(256))), bool
    )


def _concatenate(texts: Sequence[bytes]) -> tuple[bytes, np.ndarray]:
    return b"".join(texts), np.cumsum([0, *map(len, texts)])


def _split_segments(
    data: bytes, starts: np.ndarray, split_mask: np.ndarray
) -> pa.ListArray:
    """Return a zero-copy view of ``data`` as a list of segments per text."""
    split_mask[starts] = True
    offsets = np.flatnonzero(split_mask)
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    segments = pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
    return pa.ListArray.from_arrays(np.searchsorted(offsets, starts), segments)
