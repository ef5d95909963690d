"""BPE encoding and decoding against the tokenizers library.  All texts are made up for the tests."""

import os
import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from loomstat.llm.bpe import FragmentEncoder, decode_bpe, encode_bpe, read_tokenizer

PARTS = ["it's", " we'll", "?'s", "''re", "'", '"', " ", "  ", "\t", "\n\n", " ", "　", " ", "\x85", "\x1c", "a", "Zoë", "42", "½",
         "漢字", "\U0001F9FF", "é", "...", "=====", " word", "word,", "x y", "<|endoftext|>", "<|endo", "​", "\x00", "नमस्ते", "مرحبا"]


def library():
    tokenizer = Tokenizer.from_str(read_tokenizer(None)[1])
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def odd_texts():
    rng = random.Random(12)
    made = ["".join(rng.choices(PARTS, k=rng.randrange(1, 30))) for _ in range(3000)]
    return made + [None, "", "no" * 50_000, "many words, " * 30_000, "漢" * 20_000]


def test_ids_equal_the_librarys():
    texts, encoder, tokenizer = odd_texts(), FragmentEncoder(read_tokenizer(None)[1]), library()
    for _ in range(2):  # the second time from the kept fragments
        ids, ends = encoder.encode(pa.array(texts, pa.string()))
        for text, a, b in zip(texts, ends, ends[1:]):
            assert ids[a:b].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids


def test_round_trip_of_a_table(spark):
    texts, tokenizer = odd_texts()[-300:], library()
    table = spark.createDataFrame([(i if i else None, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    for row in decode_bpe(encode_bpe(table.repartition(3))).collect():
        text = texts[row.doc_id or 0] or ""
        assert row.ids == tokenizer.encode(text, add_special_tokens=False).ids
        assert row.decoded == text == tokenizer.decode(row.ids, skip_special_tokens=False)
    assert decode_bpe(encode_bpe(table.limit(0))).collect() == []


def test_ids_that_break_characters_decode_as_in_the_library(spark):
    rng, tokenizer = random.Random(5), library()
    lists = [[rng.randrange(50_257) for _ in range(20)] for _ in range(200)]
    got = decode_bpe(spark.createDataFrame(list(enumerate(lists)), "doc_id long, ids array<int>")).collect()
    assert all(r.decoded == tokenizer.decode(lists[r.doc_id], skip_special_tokens=False) for r in got)


def test_other_tokenizers_are_refused(spark):
    with pytest.raises(ValueError, match="byte-level"):
        FragmentEncoder(read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))[1])
