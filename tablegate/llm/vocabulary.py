"""A byte-level BPE vocabulary file: its tokens, its merges, and merging by rank."""

from __future__ import annotations

import heapq
import json
import os
import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import pandas as pd
from tokenizers import Regex, normalizers, pre_tokenizers

# Code points that \s matches in the tokenizers' patterns: Unicode's White_Space property.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in `folder`, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 bytes stand for themselves; the others take the code points from 256 on.
    """
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


@cache
def newer_characters() -> tuple[dict[str, str], dict[int, str]]:
    """What the tokenizers library knows of characters that Python's Unicode tables lack.

    The category, L or N, of letters and numbers, and the lower case of capitals, by code point.
    All are below 0x40000, as Unicode has assigned no letters beyond.
    """
    unknown = "".join(filter(lambda c: unicodedata.category(c) == "Cn", map(chr, range(0x40000))))
    categories = {}
    for category in "LN":
        rest = pre_tokenizers.Split(Regex(rf"\p{{{category}}}+"), "removed").pre_tokenize_str(unknown)
        categories |= dict.fromkeys(set(unknown).difference(*(piece for piece, _ in rest)), category)
    lower = normalizers.Lowercase().normalize_str(unknown)
    return categories, {ord(a): b for a, b in zip(unknown, lower, strict=True) if a != b}


def category(character: str) -> str:
    """The first letter of the character's Unicode category, as the tokenizers library sees it."""
    return newer_characters()[0].get(character) or unicodedata.category(character)[0]


def character_ranges(wanted: str, last: int = sys.maxunicode) -> str:
    """The characters up to `last` whose Unicode category starts with `wanted`, as ranges for a regex set."""
    out, start = [], None
    for code in range(last + 2):
        inside = code <= last and category(chr(code)) == wanted
        if inside and start is None:
            start = code
        elif not inside and start is not None:
            out.append(f"{chr(start)}-{chr(code - 1)}")
            start = None
    return "".join(out)


def parts(batches: Iterator[pd.Series], rows: int = 256) -> Iterator[pd.Series]:
    """The same rows in shorter batches, so that a task holds few results at a time."""
    for batch in batches:
        for start in range(0, max(len(batch), 1), rows):
            yield batch.iloc[start:start + rows]


def token_texts(content: bytes) -> list[str]:
    """The text of every token of a tokenizer file, by id."""
    spec = json.loads(content)
    ids = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    texts = [""] * (1 + max(ids.values()))
    for text, i in ids.items():
        texts[i] = text
    return texts


class Vocabulary:
    """Tokens and merges of a tokenizer file in the JSON format of the tokenizers library."""

    PAIR_BITS = 20
    TOKEN_MASK = (1 << PAIR_BITS) - 1
    NO_MERGE = 1 << 62

    def __init__(self, content: bytes):
        spec = json.loads(content)
        model = spec["model"]
        self.ids: dict[str, int] = model["vocab"]
        self.suffix: str = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.texts = token_texts(content)
        self.merges: dict[int, int] = {}  # rank and joined token, by pair
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[self.pair(self.ids[left], self.ids[right])] = self.pair(rank, self.ids[left + right])
        self._letters = dict(enumerate(byte_letters()))

    def pair(self, left: int, right: int) -> int:
        return left << self.PAIR_BITS | right

    def spell(self, word: str) -> str:
        """The word's UTF-8 bytes in the vocabulary's letters."""
        return word.encode().decode("latin-1").translate(self._letters)

    def symbols(self, spelled: str, ends_word: bool = True) -> list[int]:
        """One token id per letter; the last one carries the end-of-word mark, if there is one."""
        out = [self.ids[c] for c in spelled]
        if ends_word and self.suffix and spelled:
            out[-1] = self.ids[spelled[-1] + self.suffix]
        return out

    def merge(self, symbols: list[int]) -> list[int]:
        """Join adjacent symbols, lowest rank first and leftmost among equals, until no merge applies."""
        if len(symbols) > 50:
            return self._merge_long(symbols)
        bits, known, none = self.PAIR_BITS, self.merges.get, self.NO_MERGE
        ids = list(symbols)
        offers = [known(a << bits | b, none) for a, b in zip(ids, ids[1:])]
        while offers and (best := min(offers)) != none:
            i = offers.index(best)
            ids[i:i + 2] = [best & self.TOKEN_MASK]
            del offers[i]
            if i:
                offers[i - 1] = known(ids[i - 1] << bits | ids[i], none)
            if i < len(offers):
                offers[i] = known(ids[i] << bits | ids[i + 1], none)
        return ids

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """The same with a queue of offers, so that the time stays near the word's length."""
        ids, n = list(symbols), len(symbols)
        following, previous = list(range(1, n + 1)), list(range(-1, n - 1))

        def offers(*lefts: int):
            for left in lefts:
                if left >= 0 and (right := following[left]) < n:
                    if (found := self.merges.get(self.pair(ids[left], ids[right]))) is not None:
                        yield found >> self.PAIR_BITS, left, ids[left], ids[right], found & self.TOKEN_MASK

        queue = list(offers(*range(n - 1)))
        heapq.heapify(queue)
        while queue:
            _, left, a, b, joined = heapq.heappop(queue)
            right = following[left]
            if ids[left] != a or right >= n or ids[right] != b:
                continue  # one of the two has been joined meanwhile
            ids[left], ids[right] = joined, -1
            following[left] = following[right]
            if following[left] < n:
                previous[following[left]] = left
            for offer in offers(previous[left], left):
                heapq.heappush(queue, offer)
        return [i for i in ids if i >= 0]

    def spelled(self, token: int) -> tuple[str, bool]:
        """The letters of a token, and whether it ends a word."""
        text = self.texts[token]
        if self.suffix and text.endswith(self.suffix) and text != self.suffix:
            return text[: -len(self.suffix)], True
        return text, not self.suffix

    def stable(self, *tokens: int) -> bool:
        """Whether merging the letters of these adjacent tokens gives the same tokens back."""
        symbols = []
        for token in tokens:
            text, ends = self.spelled(token)
            symbols += self.symbols(text, ends)
        return self.merge(symbols) == list(tokens)
