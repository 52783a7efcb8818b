"""Token ids of texts under a public byte-pair vocabulary."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache

import numpy as np

#: How byte-level vocabularies of this family split a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def vocabulary(path: str | None = None) -> str:
    """The contents of a tokenizer file; ``$TOKENIZER_DIR/byte_bpe_50k.json`` by default."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def _byte_of_letter() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a printable letter: itself
    where it is printable in Latin-1, else the next letter from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@lru_cache(maxsize=2)
def encoder(spec: str) -> Callable[[str], np.ndarray]:
    """Text to ids (unsigned 32-bit), as the ``tokenizers`` library gives them
    without adding special tokens; one that a text names gets its own id.

    Where the merges stand in order of their ids, as in the usual byte-level
    files, ``tiktoken`` gives the same ids several times faster and is used.
    """
    model = json.loads(spec)
    vocab, merges = model["model"]["vocab"], model["model"].get("merges", [])
    pairs = [m.split(" ") if isinstance(m, str) else m for m in merges]
    pre = model.get("pre_tokenizer") or {}
    added = {t["content"]: t["id"] for t in model.get("added_tokens") or []}
    simple = not any(t.get(k) for t in model.get("added_tokens") or [] for k in ("single_word", "lstrip", "rstrip")) and not any(
        a != b and a.startswith(b) for a in added for b in added)
    if (pre.get("type") == "ByteLevel" and not pre.get("add_prefix_space") and model.get("normalizer") is None and simple
            and all(vocab.get(a + b) == 256 + i for i, (a, b) in enumerate(pairs))):
        import tiktoken

        letters = _byte_of_letter()
        ranks = {bytes(letters[c] for c in token): i for token, i in vocab.items() if i < 256 + len(pairs)}
        encoding = tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)
        return lambda text: encoding.encode_to_numpy(text, allowed_special="all")
    from tokenizers import Tokenizer

    own = Tokenizer.from_str(spec)
    return lambda text: np.array(own.encode(text, add_special_tokens=False).ids, np.uint32)

