"""Encode text as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
import re
import string
from array import array
from functools import cached_property
from pathlib import Path

from tokenizers import Tokenizer

_WORD_CACHE_SIZE = 700_000
# ASCII punctuation, excluding characters that can start a contraction or a special token.
_PUNCTUATION = re.escape(string.punctuation.replace("'", "").replace("<", ""))
_PLAIN_WORD = re.compile(f"([{_PUNCTUATION}]*)([A-Za-zÀ-ÖØ-öø-ÿ]+)([{_PUNCTUATION}]*)")
_PROBE_TEXT = "The  Straße,\tcafé!?\nIt's ÉTÉ... 42 x-y: (unbelievably);"


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file. ``directory`` defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes text as the tokenizer's ids, packed as little-endian uint32, without special tokens.

    The vocabulary is serialized with the encoder, so executors do not need the file.
    """

    def __init__(self, path: str):
        self._definition = Path(path).read_text(encoding="utf-8")

    def __call__(self, text: bytes) -> bytes:
        if self._words is None:
            return _encode_with_tokenizer(self._tokenizer, text.decode())
        return b"".join(map(self._words.__getitem__, text.split()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _words(self) -> "_WordIds | None":
        """Per-word cache, or None unless tokens end at word boundaries and ignore case and spacing."""
        if not getattr(self._tokenizer.model, "end_of_word_suffix", None):
            return None
        cache = _WordIds(self._tokenizer)
        probe_ids = b"".join(cache[word] for word in _PROBE_TEXT.encode().split())
        return (
            cache
            if probe_ids == _encode_with_tokenizer(self._tokenizer, _PROBE_TEXT)
            else None
        )


class _WordIds(dict):
    """Lazily populated cache of token ids by word.

    Plain words bypass the normalizer and pre-tokenizer, which are slower than the model itself.
    Variants that differ only in case or surrounding punctuation reuse the lowercase word's entry.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._segment = tokenizer.model.tokenize
        pre_tokenize = getattr(
            tokenizer.pre_tokenizer, "pre_tokenize_str", lambda char: [[char]]
        )
        self._spelling = [chr(code) for code in range(0xC0)]
        self._spelling += [pre_tokenize(chr(code))[0][0] for code in range(0xC0, 0x100)]

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if not (match := _PLAIN_WORD.fullmatch(text)):
            ids = _encode_with_tokenizer(self._tokenizer, text)
        elif (normalized := match[2].lower()) != text:
            ids = (
                self[match[1].encode()]
                + self[normalized.encode()]
                + self[match[3].encode()]
            )
        else:
            tokens = self._segment(
                text if text.isascii() else text.translate(self._spelling)
            )
            ids = array("I", [token.id for token in tokens]).tobytes()
        if len(self) >= _WORD_CACHE_SIZE:
            self.clear()
        self[word] = ids
        return ids


def _encode_with_tokenizer(tokenizer: Tokenizer, text: str) -> bytes:
    return array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
