"""Byte-level BPE vocabularies and the pieces of text that they encode one by one."""

from __future__ import annotations

import json
import re
import sys
from functools import cache

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

#: Unicode's white space (the property White_Space).
WHITE = "\t-\r \x85\xa0  -     　"


def _ranges(kind: str, last: int) -> str:
    """The code points up to ``last`` of a general category's letter, as a character class.

    The tokenizers library says which they are, since its Unicode version decides.
    """
    signs = "".join(chr(c) for c in range(last + 1) if not 0xD800 <= c < 0xE000)
    runs = [r for r, _ in Split(Regex(rf"\p{{{kind}}}+"), "removed", invert=True).pre_tokenize_str(signs)]
    # Runs of neighbours; the gap of the surrogates holds no letters or numbers beside it.
    return "".join(f"{re.escape(r[0])}-{re.escape(r[-1])}" for r in runs)


@cache
def _pattern(last: int) -> re.Pattern:
    """English contractions, words, numbers, other signs and white space, with one space before.

    The classes are spelled out because ``re`` has no letter property. Up to U+FFFF a class
    is a table lookup; beyond, it is a search, so ordinary texts use the shorter classes.
    """
    letters, numbers = _ranges("L", last), _ranges("N", last)
    return re.compile(f" ?[{letters}]+|'(?:s|t|re|ve|m|ll|d)| ?[{numbers}]+"
                      f"| ?[^{WHITE}{letters}{numbers}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+")


_BEYOND = re.compile("[\U00010000-\U0010ffff]")


def pieces(text: str) -> list[str]:
    """The pieces of ``text``, which joined give the text again. No merge crosses a piece."""
    return _pattern(sys.maxunicode if _BEYOND.search(text) else 0xFFFF).findall(text)


class Vocabulary:
    """A byte-level BPE vocabulary file (the JSON format of the tokenizers library).

    ``pairs`` maps (left id << 32 | right id) to (rank, id of the merged token). ``tokens`` has
    the bytes of each id. ``specials`` are strings that a text may hold as single tokens.
    """

    def __init__(self, content: str):
        data = json.loads(content)
        model, split = data["model"], data["pre_tokenizer"]
        if (model["type"], split["type"], split["add_prefix_space"]) != ("BPE", "ByteLevel", False):
            raise ValueError("a byte-level BPE vocabulary without prefix space is needed")
        # The format writes bytes as printable characters: those that print stand for
        # themselves, the rest follow from U+0100 on, in order.
        prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in prints]
        byte_of = {chr(b): b for b in prints} | {chr(256 + i): b for i, b in enumerate(others)}
        vocab = model["vocab"]
        self.tokens = {i: bytes(byte_of[c] for c in token) for token, i in vocab.items()
                       if all(c in byte_of for c in token)}
        self.byte_ids = [0] * 256
        for c, b in byte_of.items():
            self.byte_ids[b] = vocab[c]
        self.pairs = {}
        for rank, merge in enumerate(model["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            self.pairs[vocab[left] << 32 | vocab[right]] = (rank, vocab[left + right])
        self.specials = {t["content"]: t["id"] for t in data["added_tokens"]}
        self.tokens |= {i: text.encode() for text, i in self.specials.items()}
        if self.specials:
            longest_first = sorted(self.specials, key=len, reverse=True)
            self._special = re.compile("|".join(map(re.escape, longest_first)))

    def segments(self, text: str) -> tuple[list[str], list[int]]:
        """The stretches between special strings, and the ids of the specials between them."""
        if not self.specials or not self._special.search(text):
            return [text], []
        found = [self.specials[s] for s in self._special.findall(text)]
        return self._special.split(text), found


def share_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """The file's text (a few MB), read on the driver and sent to every executor once."""
    with open(path, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


@cache
def vocabulary(content: str) -> Vocabulary:
    """The parsed vocabulary, built once in each Python worker."""
    return Vocabulary(content)
