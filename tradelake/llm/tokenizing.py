"""Encode full texts as token ids using a ``tokenizers`` vocabulary file."""

import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import tiktoken
from tokenizers import Tokenizer

TOKEN_ID = np.dtype("<u4")
CHUNK_CHARS = 1 << 14
# The regex a byte-level pre-tokenizer uses to split text before BPE merges are applied.
_BYTE_LEVEL_SPLIT = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_WORD_END = re.compile(r"\S(?=[ \n])")


class Encoder(NamedTuple):
    """Produces the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``. Its fields can be broadcast.

    Plain byte-level BPE vocabularies use tiktoken's merge loop, which is several times faster because it does not
    track offsets. All other vocabularies fall back to ``tokenizers``.
    """

    tokenizer: Tokenizer
    fast: tiktoken.Encoding | None
    added_tokens: list[str]

    @classmethod
    def from_file(cls, vocabulary_file: str) -> "Encoder":
        """Load a vocabulary, disabling any truncation or padding configured in the file."""
        tokenizer = Tokenizer.from_file(vocabulary_file)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        config = json.loads(tokenizer.to_str())
        ranks = _merge_ranks(config)
        fast = ranks and tiktoken.Encoding(
            "own", pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}
        )
        return cls(
            tokenizer, fast, [token["content"] for token in config["added_tokens"]]
        )

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids for a text of any length."""
        return np.concatenate(
            [
                self._encode(chunk)
                for chunk in (_split_into_chunks(text) if self.fast else [text])
            ]
        )

    def _encode(self, chunk: str) -> np.ndarray:
        # tiktoken does not handle added tokens, and takes quadratic time on very long words.
        if (
            self.fast
            and len(chunk) < 2 * CHUNK_CHARS
            and not any(token in chunk for token in self.added_tokens)
        ):
            return self.fast.encode_to_numpy(chunk, disallowed_special=())
        return np.array(
            self.tokenizer.encode(chunk, add_special_tokens=False).ids, TOKEN_ID
        )


def _split_into_chunks(text: str) -> Iterator[str]:
    """Split text into chunks at word boundaries, where the pre-tokenizer would split it anyway."""
    start = 0
    while word_end := _WORD_END.search(text, start + CHUNK_CHARS):
        yield text[start : word_end.end()]
        start = word_end.end()
    yield text[start:]


def _merge_ranks(config: dict) -> dict[bytes, int] | None:
    """Map token bytes to ids, or return None unless the vocabulary is plain byte-level BPE with ids in merge order."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex"),
    ]
    unsupported += [
        model.get(option)
        for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    ]
    unsupported += [
        token[option]
        for token in config["added_tokens"]
        for option in ("lstrip", "rstrip")
    ]
    unsupported += [
        _WORD_END.search(token["content"]) for token in config["added_tokens"]
    ]
    if (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported
    ):
        return None
    # Printable bytes map to themselves, and the rest map to characters starting at U+0100.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    char_to_byte = {chr(byte): byte for byte in printable}
    char_to_byte |= {
        chr(0x100 + i): byte
        for i, byte in enumerate(sorted(set(range(256)) - set(printable)))
    }
    merged_tokens = [left + right for left, right in model["merges"]]
    ids = [model["vocab"][token] for token in merged_tokens]
    if ids != sorted(set(ids)) or not char_to_byte.keys() <= model["vocab"].keys():
        return None
    return {
        bytes(map(char_to_byte.get, token)): model["vocab"][token]
        for token in (*char_to_byte, *merged_tokens)
    }
