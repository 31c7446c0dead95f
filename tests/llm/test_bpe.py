"""The encoder against the tokenizers library, and exact round trips."""

import os
import random

import pytest
from tokenizers import Tokenizer

from tidygrid.llm.bpe import decode_documents, encode_documents


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_the_library_and_decode_gives_the_text(spark, vocabulary):
    rng = random.Random(7)
    signs = [chr(c) for c in [*range(32, 500), 0x4E00, 0x1F600, 0x1C89, 9, 10, 0x85]]
    texts = ["", " ", "a", "don't  stop\n\n  now ", "a" * 5000, "漢字かな 😀👨‍👩‍👧 \x00\x1c",
             "<|endoftext|>one <|endoftext|>  two", " leading", "tail \n", "word " * 3000]
    texts += ["".join(rng.choices("abehtnoirs  '", k=80)) for _ in range(200)]
    texts += ["".join(rng.choices(signs, k=80)) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, Token_Ids int")
    rows = {r.doc_id: r for r in decode_documents(encode_documents(docs, vocabulary), vocabulary).collect()}
    library = Tokenizer.from_file(vocabulary)
    for i, t in enumerate(texts):
        assert rows[i].token_ids == library.encode(t, add_special_tokens=False).ids, repr(t[:50])
        assert rows[i].decoded == t


def test_null_text_and_empty_table(spark, vocabulary):
    docs = spark.createDataFrame([(None, None), (1, None)], "doc_id long, text string")
    assert [r.text for r in encode_documents(docs, vocabulary, decoded="text").collect()] == ["", ""]
    assert [r.token_ids for r in encode_documents(docs, vocabulary).collect()] == [[], []]
    assert encode_documents(docs.limit(0), vocabulary).count() == 0
