"""Token ids of texts by a public tokenizer file, for use inside tasks.

A ``Vocabulary`` holds the file's bytes and travels to the executors with the
function that uses it, so tasks need no access to the file. The coder is built
once per task.

Byte-level BPE files whose ids follow the merge order encode to the same ids
with tiktoken, which is several times faster; all others use the library of
their kind (tokenizers for ``.json``, sentencepiece for ``.model``).
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable, Sequence

# Split pattern of byte-level BPE with use_regex, written so that no branch is tried twice.
BYTE_LEVEL_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def byte_of_symbol() -> dict[str, int]:
    """Byte-level BPE writes each byte as one printable character: itself, or the next one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + k): b for k, b in enumerate(hidden)}


class Vocabulary:
    """A tokenizer file: its bytes, kind and digest."""

    def __init__(self, path: str):
        with open(path, "rb") as f:
            self.content = f.read()
        self.kind = os.path.splitext(path)[1]
        self.digest = hashlib.sha256(self.content).hexdigest()

    def largest_id(self) -> int:
        """The largest id that the encoder can give."""
        if self.kind == ".model":
            import sentencepiece

            return sentencepiece.SentencePieceProcessor(model_proto=self.content).get_piece_size() - 1
        from tokenizers import Tokenizer

        return max(Tokenizer.from_str(self.content.decode()).get_vocab(with_added_tokens=True).values())

    def encoder(self) -> Callable[[list[str]], list[Sequence[int]]]:
        """A function from texts to their ids, without added begin, end or padding."""
        if self.kind == ".model":
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_proto=self.content)
            return lambda texts: model.encode(texts, num_threads=1) if texts else []
        fast = self._byte_level_encoder()
        if fast:
            return fast
        from tokenizers import Tokenizer

        coder = Tokenizer.from_str(self.content.decode())
        coder.no_truncation()
        coder.no_padding()
        return lambda texts: [coder.encode(t, add_special_tokens=False).ids for t in texts]

    def _byte_level_encoder(self) -> Callable[[list[str]], list[Sequence[int]]] | None:
        """The tiktoken form of a plain byte-level BPE file, or None where it would not give the same ids."""
        spec = json.loads(self.content)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        plain = (model["type"] == "BPE" and split.get("type") == "ByteLevel" and split.get("use_regex") and not split.get("add_prefix_space")
                 and not spec["normalizer"] and not any(model.get(k) for k in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")))
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if not plain or any(t["lstrip"] or t["rstrip"] or t["single_word"] or t["normalized"] for t in spec["added_tokens"]):
            return None
        vocab = model["vocab"]
        merged = [vocab["".join(m) if isinstance(m, list) else m.replace(" ", "")] for m in model["merges"]]
        if merged != list(range(256, 256 + len(merged))):
            return None
        import tiktoken

        symbols = byte_of_symbol()
        ranks = {bytes(symbols[c] for c in token): k for token, k in vocab.items() if token not in added}
        coder = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=added)
        return lambda texts: [coder.encode_to_numpy(t, allowed_special="all") for t in texts]
