"""Counts against the tokenizers library with the same pieces and scores."""

import os
import random

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models, pre_tokenizers

from tidygrid.llm.token_counts import count_tokens


def test_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    library = Tokenizer(models.Unigram([(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size())],
                                       unk_id=model.unk_id(), byte_fallback=True))
    library.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    rng = random.Random(5)
    signs = [chr(c) for c in [*range(32, 400), 0x4E00, 0x6F22, 0x1F600, 10, 9]]
    texts = ["", " ", "  a", "a  b ", "▁a▁ b", "漢漢x漢", "aaaa" * 500, "word, " * 5000]
    texts += ["".join(rng.choices("abehtnoirs  ", k=90)) for _ in range(300)] + ["".join(rng.choices(signs, k=90)) for _ in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (-1, None)], "doc_id long, text string")
    got = {r.doc_id: r.n_tokens for r in count_tokens(docs, path).collect()}
    assert got.pop(-1) == 0
    assert got == {i: len(library.encode(t, add_special_tokens=False).ids) for i, t in enumerate(texts)}
    assert count_tokens(docs.limit(0), path).count() == 0
