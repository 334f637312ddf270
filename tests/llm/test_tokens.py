"""BPE encoding, decoding and token counts against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tablegate.llm.bpe import SpeculativeEncoder, decode, encode, encode_and_decode, join_tokens
from tablegate.llm.token_counts import TokenCounter, count_tokens
from tablegate.llm.vocabulary import read_tokenizer, tokenizer_file

# Pieces that are strung together to texts made up for these tests.
PIECES = ["a", "e", "th", "ing", "<|endoftext|>", "</w>", "'", "'s", "'re", "'v", "ll", "r", "'RE", " ", "  ", "\n", "\t", "É", "Σ",
          "İ", "½", "²", "٣", "漢", "😀", "́", "\x1c", "\x85", "　", "ǅ", "_", "-", "123", "\0", "𝒳", "]", "\\"]


def made_up_texts(count: int) -> list:
    rng = random.Random(7)
    return ["".join(rng.choices(PIECES, k=rng.randint(0, 14))) for _ in range(count)]


@pytest.fixture(scope="module")
def words():
    path = tokenizer_file("word_bpe_49k.json")
    return Tokenizer.from_file(path), SpeculativeEncoder(read_tokenizer(path))


def test_encoder_equals_the_library(words):
    library, ours = words
    texts = [*made_up_texts(3000), "ab" * 20_000, "a" * 5_001]
    want = [np.array(e.ids, "<u4").tobytes() for e in library.encode_batch(texts, add_special_tokens=False)]
    assert ours.encode(texts) == want
    for packed in want[:500]:
        ids = np.frombuffer(packed, "<u4").tolist()
        assert join_tokens(packed, ours.vocabulary.texts) == library.decode(ids, skip_special_tokens=False)


def test_counter_equals_the_library():
    path = tokenizer_file("byte_bpe_50k.json")
    texts = [*made_up_texts(3000), "ab" * 20_000, " " * 5_001 + "a", ""]
    want = [len(e.ids) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    assert TokenCounter(read_tokenizer(path)).count(texts).tolist() == want


def test_every_character_is_split_as_by_the_library(words):
    library, ours = words
    texts = [f"{c} a{c}b {c}'ll {c}1" for c in map(chr, range(0x110000)) if not "\ud800" <= c <= "\udfff"]
    got, want = ours.encode(texts), library.encode_batch(texts, add_special_tokens=False)
    assert [t for t, a, b in zip(texts, got, want) if a != np.array(b.ids, "<u4").tobytes()] == []
    path = tokenizer_file("byte_bpe_50k.json")
    got, want = TokenCounter(read_tokenizer(path)).count(texts).tolist(), Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert [t for t, a, b in zip(texts, got, want) if a != len(b.ids)] == []


def test_columns_pass_and_nulls_are_empty(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 5), (3, "Hello there", 5), (3, "Hello there", 5), (None, "Hello", None)],
                                 "doc_id long, text string, n_tokens int")
    path = tokenizer_file("word_bpe_49k.json")
    rows = decode(encode(docs, path), path).collect()
    assert sorted((r.doc_id or 0, len(r.token_ids), r.decoded, r.n_tokens) for r in rows) == [
        (0, 4, "hello</w>", None), (1, 0, "", 5), (2, 0, "", 5), (3, 8, "hello</w> there</w>", 5), (3, 8, "hello</w> there</w>", 5)]
    assert sorted(encode_and_decode(docs, path).collect(), key=str) == sorted(rows, key=str)
    counted = count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
    assert counted.columns == docs.columns
    assert sorted(r.n_tokens for r in counted.collect()) == [0, 0, 1, 2, 2]
    assert count_tokens(docs.limit(0), tokenizer_file("byte_bpe_50k.json")).count() == 0


def test_tokenizer_folder_is_a_parameter():
    assert tokenizer_file("x.json", "/folder") == "/folder/x.json"
    assert tokenizer_file("x.json").startswith(os.environ["TOKENIZER_DIR"])
