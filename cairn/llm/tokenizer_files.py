"""Reading byte-level BPE tokenizer files and cutting texts where no token can cross."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

from tokenizers import Tokenizer

# Unicode White_Space, which the byte-level split pattern reads as \s.
_SPACE = (r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000")
_LETTERS = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff"

#: White space with the visible characters after it, or with letters only where a mark
#: follows them. The split pattern never joins a visible character with white space
#: behind it, nor a letter with a mark, so a text's tokens are its pieces' tokens.
PIECE = re.compile(f"[{_SPACE}]*[{_LETTERS}]+(?=[.,;:!?#$%&*)])|[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+")
#: A piece that the split pattern leaves whole.
PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a ``.json`` file, loaded once per Python worker, encoding on one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(maxsize=2)
def load_spec(path: str) -> dict:
    """The file's settings as a dictionary."""
    with open(path, encoding="utf-8") as file:
        return json.load(file)


def cuts_at_space(path: str) -> bool:
    """Whether texts may be cut into ``PIECE`` matches without changing their tokens.

    True for plain byte-level BPE: the split pattern is on, nothing is put before or
    taken from the text, and no added token has white space in or around it.
    """
    spec = load_spec(path)
    split = spec.get("pre_tokenizer") or {}
    plain = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
             and not split.get("add_prefix_space", True) and spec.get("normalizer") is None)
    return plain and all(
        not (t["lstrip"] or t["rstrip"] or t["single_word"]) and len(PIECE.findall(t["content"])) == 1
        and t["content"] == t["content"].strip() for t in spec.get("added_tokens", []))
