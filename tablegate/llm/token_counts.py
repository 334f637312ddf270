"""Token counts from a byte-level BPE vocabulary compiled to finite-state transducers.

Two deterministic transducers count the tokens of a text without building them:

* The *splitter* reads character classes and marks where words start.  Texts are joined to one
  long stream that is cut into chunks.  Every chunk is run from every state at once, which gives
  a map from entry state to exit state; a parallel prefix scan composes these maps and so yields
  each chunk's true entry state.
* The *counter* reads the letters of a word.  A state holds, for every place where a token that
  is still unfinished may have begun, the last token before it; each transition is annotated
  with the change in the number of tokens.  Transitions are compiled when first needed.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablegate.llm.vocabulary import Vocabulary, byte_letters, category, parts, read_tokenizer, tokenizer_file
from tablegate.sources.tables import table_path

WORD_CACHE = 400_000     # counted words a worker remembers
STATE_CACHE = 100_000    # compiled counter states a worker keeps
PAIR_CACHE = 2_000_000   # checked token pairs a worker keeps
SLICE_CHARS = 1_000_000  # characters that go through the splitter at a time
CHUNK = 128              # characters in a chunk of the splitter's stream

# Character classes of the splitter.  STMD, RV, E and L are the lower-case letters of the
# contractions 's 't 'm 'd 're 've 'll, which are words of their own.
BLANK, SPACE, STMD, RV, E, L, LETTER, NUMBER, QUOTE, OTHER, END, PAD = range(12)

# States of the splitter: what the open word consists of.  QUOTED: an apostrophe that starts a
# word; QUOTED_RV and QUOTED_L: followed by r or v, or by l; CLOSED: the next character starts a word.
CLOSED, AFTER_BLANK, AFTER_SPACE, LETTERS, NUMBERS, OTHERS, QUOTED, QUOTED_RV, QUOTED_L = range(9)
HERE, BEFORE = 1, 2  # marks: a word starts at this character, at the one before it


def splitter() -> tuple[np.ndarray, np.ndarray]:
    """Next state and marks by (state, class)."""
    step, marks = np.zeros((9, 12), np.uint8), np.zeros((9, 12), np.uint8)
    opened = {BLANK: AFTER_BLANK, SPACE: AFTER_SPACE, NUMBER: NUMBERS, QUOTE: QUOTED, OTHER: OTHERS, END: CLOSED}
    for state in range(9):
        for kind in range(11):
            to, mark = opened.get(kind, LETTERS), HERE  # unless stated otherwise, a word starts here
            letter = kind in (STMD, RV, E, L, LETTER)
            if state in (AFTER_BLANK, AFTER_SPACE) and kind in (BLANK, SPACE):
                mark = 0
            elif state == AFTER_BLANK and kind != END:  # the last blank before a word belongs to it
                to, mark = (OTHERS if kind == QUOTE else to), BEFORE
            elif state == AFTER_SPACE and kind != END:  # any other white space there stands alone
                mark = BEFORE | HERE
            elif state == LETTERS and letter or state == NUMBERS and kind == NUMBER:
                mark = 0
            elif state in (OTHERS, QUOTED) and kind in (QUOTE, OTHER):
                to, mark = OTHERS, 0
            elif state == QUOTED and kind in (STMD, RV, L):
                to, mark = {STMD: CLOSED, RV: QUOTED_RV, L: QUOTED_L}[kind], 0
            elif (state, kind) in ((QUOTED_RV, E), (QUOTED_L, L)):
                to, mark = CLOSED, 0
            elif state in (QUOTED_RV, QUOTED_L):  # no contraction: letters began one character ago
                mark = BEFORE | HERE * (not letter)
            step[state, kind], marks[state, kind] = to, mark
        step[state, PAD] = state
    return step, marks


def character_classes() -> np.ndarray:
    """The class of every code point."""
    kinds = np.full(sys.maxunicode + 1, OTHER, np.uint8)
    for code in range(sys.maxunicode + 1):
        if (kind := category(chr(code))) in "LN":
            kinds[code] = LETTER if kind == "L" else NUMBER
    # Unicode's White_Space property
    kinds[[*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = SPACE
    for letters, kind in ((" ", BLANK), ("stmd", STMD), ("rv", RV), ("e", E), ("l", L), ("'", QUOTE)):
        kinds[[ord(c) for c in letters]] = kind
    return kinds


def compose_prefixes(maps: np.ndarray) -> np.ndarray:
    """For every row of state maps, the composition of all rows up to it, in log2(rows) passes."""
    maps, reach = maps.copy(), 1
    while reach < len(maps):
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], 1)
        reach *= 2
    return maps


class TokenCounter:
    """Counts tokens of texts; keeps compiled transitions and counted words between batches.

    A state of the counter is a tuple of whole numbers, one for each place where an unfinished
    token may have begun.  Each packs the trie node of the letters since then, 1 + the last
    token before (0: none), and how many tokens the letters since then add, plus `EVEN`.
    """

    COUNT_BITS, NODE_SHIFT = 10, 30
    EVEN = 1 << COUNT_BITS - 1

    def __init__(self, content: bytes):
        self.vocabulary = v = Vocabulary(content)
        self._kinds = character_classes()
        self._step, self._marks = splitter()
        self._special = re.compile("|".join(map(re.escape, v.special))) if v.special else None
        self._grow_trie()
        self._words: dict[bytes | int, int] = {}
        self._stable: dict[int, bool] = {}
        self._reset()

    def _grow_trie(self) -> None:
        """All tokens as paths of bytes: children by node and byte, the token and fertility of each node."""
        as_byte = {letter: i for i, letter in enumerate(byte_letters())}
        self._children: dict[int, int] = {}
        self._token, self._parent = [-1], [True]
        for text, token in self.vocabulary.ids.items():
            if not all(c in as_byte for c in text):
                continue
            node = 0
            for letter in text:
                self._parent[node] = True
                edge = node << 8 | as_byte[letter]
                if (node := self._children.get(edge, 0)) == 0:
                    node = self._children[edge] = len(self._token)
                    self._token.append(-1)
                    self._parent.append(False)
            self._token[node] = token

    def _reset(self) -> None:
        start = (self.EVEN,)
        self._states, self._numbers, self._moves = [start], {start: 0}, {}

    def _fits(self, before: int, token: int) -> bool:
        """Whether `token` can follow token `before - 1` in an encoding, or start a word if that is -1."""
        pair = self.vocabulary.pair(before, token)
        if (fits := self._stable.get(pair)) is None:
            if len(self._stable) > PAIR_CACHE:
                self._stable.clear()
            fits = self._stable[pair] = self.vocabulary.stable(*(before - 1, token)[not before:])
        return fits

    def _compile(self, state: int, letter: int) -> tuple[int, int]:
        """The transition on a byte: next state and change in the number of tokens.

        Of the tokens that end at this byte, exactly one can follow the last token before it.
        """
        rest, count, shift = (1 << self.NODE_SHIFT) - 1, (1 << self.COUNT_BITS) - 1, self.NODE_SHIFT
        last, change, open_ = -1, 0, []
        for place in self._states[state]:
            if node := self._children.get(place >> shift << 8 | letter):
                if last < 0 <= self._token[node] and self._fits((place & rest) >> self.COUNT_BITS, self._token[node]):
                    last, change = self._token[node], 1 + self.EVEN - (place & count)
                if self._parent[node]:
                    open_.append(node << shift | place & rest)
        key = (*[place + change for place in open_], last + 1 << self.COUNT_BITS | self.EVEN)
        if (number := self._numbers.get(key)) is None:
            number = self._numbers[key] = len(self._states)
            self._states.append(key)
        self._moves[state << 8 | letter] = move = (number, change)
        return move

    def count_word(self, word: bytes) -> int:
        if len(self._states) > STATE_CACHE:
            self._reset()
        state, total, moves = 0, 0, self._moves.get
        for letter in word:
            state, change = moves(state << 8 | letter) or self._compile(state, letter)
            total += change
        return total

    def word_starts(self, kinds: np.ndarray) -> np.ndarray:
        """Positions in a stream of character classes at which words start."""
        n = len(kinds)
        chunks = np.full((-(-n // CHUNK), CHUNK), PAD, np.uint8)
        chunks.ravel()[:n] = kinds
        columns = np.ascontiguousarray(chunks.T)
        maps = np.tile(np.arange(len(self._step), dtype=np.uint8), (len(chunks), 1))
        for column in columns:
            maps = self._step[maps, column[:, None]]
        state = np.r_[np.uint8(CLOSED), compose_prefixes(maps)[:-1, CLOSED]]
        marks = np.empty_like(columns)
        for i, column in enumerate(columns):
            marks[i] = self._marks[state, column]
            state = self._step[state, column]
        marks = marks.T.ravel()[:n]
        starts = marks & HERE
        starts[:-1] |= marks[1:] >> 1
        return np.flatnonzero(starts)

    def _count_words(self, stream: bytes, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Tokens of the words at these places of a stream of bytes.

        Words of up to 7 bytes are looked up as numbers: their bytes below their length.
        """
        known, out = self._words, np.empty(len(starts), np.int64)
        if len(known) > WORD_CACHE:
            known.clear()
        short = sizes < 8
        eights = np.ndarray(len(stream), "<u8", stream + b"\0" * 8, strides=(1,))
        size = sizes[short].astype(np.uint64)
        keys = eights[starts[short]] & (np.uint64(1) << np.uint64(8) * size) - np.uint64(1) | size << np.uint64(56)
        distinct, where = np.unique(keys, return_inverse=True)
        distinct = distinct.tolist()
        counts = list(map(known.get, distinct))
        for i, found in enumerate(counts):
            if found is None:
                key = distinct[i]
                counts[i] = known[key] = self.count_word(key.to_bytes(8, "little")[:key >> 56])
        out[short] = np.array(counts, np.int64)[where]
        long_starts = starts[~short]
        words = [stream[a:b] for a, b in zip(long_starts.tolist(), (long_starts + sizes[~short]).tolist())]
        counts = list(map(known.get, words))
        for i, found in enumerate(counts):
            if found is None:
                word = words[i]
                counts[i] = known[word] = self.count_word(word)
        out[~short] = counts
        return out

    def _count_slice(self, texts: list[str]) -> np.ndarray:
        parts = [self._special.split(t) if self._special else [t] for t in texts]
        pieces = np.fromiter(map(len, parts), np.int64, len(parts))
        joined = "".join([p + "\0" for split in parts for p in split])
        sizes = np.fromiter((len(p) + 1 for split in parts for p in split), np.int64, pieces.sum())
        ends = np.cumsum(sizes) - 1
        kinds = self._kinds[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
        kinds[ends] = END
        starts = self.word_starts(kinds)
        starts = starts[kinds[starts] != END]
        # a word ends where the next one starts, at the latest where its piece of text ends
        owner = np.searchsorted(ends, starts)
        stops = np.minimum(np.r_[starts[1:], len(joined)], ends[owner])
        stream = joined.encode()
        if len(stream) > len(joined):  # from places of characters to places of bytes
            places = np.flatnonzero(np.frombuffer(stream, np.uint8) & 0xC0 != 0x80)
            starts, stops = places[starts], places[stops]
        each = self._count_words(stream, starts, stops - starts)
        text_of = np.repeat(np.arange(len(texts)), pieces)
        # the strings of special tokens, at which a text was split, are one token each
        return pieces - 1 + np.bincount(text_of[owner], each, len(texts)).astype(np.int64)

    def count(self, texts: list[str | None]) -> np.ndarray:
        """The number of tokens of every text; a null text has none."""
        out, start = [np.empty(0, np.int64)], 0
        while start < len(texts):
            part, size = [], 0
            while start < len(texts) and size < SLICE_CHARS:
                part.append(texts[start] or "")
                size += len(part[-1]) + 1
                start += 1
            out.append(self._count_slice(part))
        return np.concatenate(out)


_counters: dict[int, TokenCounter] = {}


def _counter(content: bytes) -> TokenCounter:
    """This worker's counter for a tokenizer file; kept between tasks."""
    key = hash(content)
    if key not in _counters:
        _counters[key] = TokenCounter(content)
    return _counters[key]


def count_tokens(docs: DataFrame, tokenizer: str, text: str = "text", tokens: str = "n_tokens") -> DataFrame:
    """Add column `tokens`: how many tokens the text has, as a long.

    A null or empty text has none.  The string of a special token inside a text counts as one
    token.  Other columns and repeated rows pass unchanged; a column that already has the name
    `tokens` is replaced.
    """
    content = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = _counter(content.value)
        for texts in parts(batches, 1024):
            yield pd.Series(counter.count(texts.tolist()))

    return docs.withColumn(tokens, counted(F.col(f"`{text}`")))


def document_token_counts(spark: SparkSession, tables: str, tokenizer: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether its tokens exceed a context of `limit`."""
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    counted = count_tokens(docs, tokenizer or tokenizer_file("byte_bpe_50k.json"))
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
