"""Token counts of a unigram vocabulary without making the tokens.

Aho-Corasick lists every piece of the vocabulary that ends at each letter of a
word. For each place the best score that reaches it is kept, with the number of
pieces it took. As in the tokenizers library, of equal scores the one with the
earlier start stays, and a letter that is no piece costs ten less than the
worst piece and counts as its bytes.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from tidygrid.llm.common import WordRows, add_arrow_columns, documents, text_chunks

SPACE = "▁"


class UnigramCounter:
    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.unknown = min(map(model.get_score, ids)) - 10
        self.bytes_known = any(map(model.is_byte, ids))
        self.matches = ahocorasick.Automaton()
        for i in ids:
            self.matches.add_word(model.id_to_piece(i), (len(model.id_to_piece(i)), model.get_score(i)))
        self.matches.make_automaton()
        self.forget()

    def forget(self) -> None:
        self.words, self.counts = WordRows(), array("i")

    def count_word(self, word: str) -> int:
        """Pieces of the best-scored split of one word, which begins with the space sign."""
        size = len(word)
        score, count, single = [0.0] + [None] * size, [0] * (size + 1), [False] * size

        def unknown(start: int) -> None:
            reached = score[start] + self.unknown
            if score[start + 1] is None or reached > score[start + 1]:
                score[start + 1] = reached
                count[start + 1] = count[start] + (len(word[start].encode()) if self.bytes_known else 1)

        done = 0  # places up to here are final
        for last, (length, worth) in self.matches.iter(word):
            while done < last:
                if not single[done]:
                    unknown(done)
                done += 1
            start = last + 1 - length
            single[last] |= length == 1
            reached = score[start] + worth
            if score[last + 1] is None or reached > score[last + 1]:
                score[last + 1], count[last + 1] = reached, count[start] + 1
        for start in range(done, size):
            if not single[start]:
                unknown(start)
        return count[size]

    def count(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text. Pieces never span a space, so a text's count is the sum of its words'."""
        if self.words.full():
            self.forget()
        words: list[str] = []
        ends = [0]
        for text in texts:
            if text:
                words += text.replace(SPACE, " ").removeprefix(" ").split(" ")
            ends.append(len(words))
        rows = self.words.rows(words)
        self.counts.extend([self.count_word(SPACE + word) for word in self.words.take_new()])
        sums = np.concatenate([[0], np.cumsum(np.frombuffer(self.counts, np.int32)[rows], dtype=np.int64)])
        return np.diff(sums[ends])


@lru_cache(2)
def counter(path: str) -> UnigramCounter:
    """One counter per worker process, kept from task to task."""
    return UnigramCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text", out: str = "n_tokens") -> DataFrame:
    """Append the number of tokens of each whole text as a long.

    ``vocabulary`` is a SentencePiece model file that every executor can open;
    its pieces and scores are used as a unigram vocabulary. Null and empty texts
    have no tokens. Other columns pass through; one named ``out`` is replaced.
    """
    def make():
        own = counter(vocabulary)
        return lambda texts: [pa.array(np.concatenate([own.count(chunk) for chunk in text_chunks(texts)]))]

    return add_arrow_columns(docs, text, f"`{out}` long", make)


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Unigram token count of every document."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(documents(spark, folder).select("doc_id", "text"), vocabulary).select("doc_id", "n_tokens")
