"""Fast encoding with a byte-level BPE tokenizer file."""

from __future__ import annotations

import json
import os

import tiktoken
from tokenizers import Tokenizer

# How byte-level BPE cuts a text into words before it merges bytes.
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: itself if printable, else one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class ByteEncoder:
    """Token ids of texts, as the tokenizers library gives them for the file, without special tokens added.

    Plain byte-level vocabularies, whose ids follow the order of their merges,
    are handed to tiktoken, which is several times faster.  Texts that hold a
    special string, and all texts of other tokenizers, go through the library
    itself.
    """

    def __init__(self, content: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.library = Tokenizer.from_str(content)
        self.library.no_truncation()
        self.library.no_padding()
        file = json.loads(content)
        self.special = [token["content"] for token in file["added_tokens"]]
        self.fast = self._byte_level(file)

    def _byte_level(self, file: dict) -> tiktoken.Encoding | None:
        model, cut = file["model"], file["pre_tokenizer"] or {}
        plain = (model["type"] == "BPE" and file["normalizer"] is None and cut.get("type") == "ByteLevel"
                 and cut.get("use_regex", True) and not cut.get("add_prefix_space")
                 and not any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix",
                                                    "byte_fallback", "ignore_merges")))
        if not plain:
            return None
        byte = byte_characters()
        pairs = [pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"]]
        merged = [model["vocab"][a + b] for a, b in pairs]
        if merged != sorted(merged):
            return None
        ranks = {bytes(byte[c] for c in token): k for token, k in model["vocab"].items() if token not in self.special}
        return tiktoken.Encoding("file", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str | None) -> list[int]:
        if not text:
            return []
        if self.fast is None or any(special in text for special in self.special):
            return self.library.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)
