"""Byte-level BPE encoding and decoding of whole documents.

Encoding never replays merges. Aho-Corasick gives the longest token at each
byte of a word; the encoder takes it if it is compatible with the token before
it, else the next shorter one, and steps back where none fits. Two tokens are
compatible if merging their joined bytes would keep the border between them.
A compatible chain is the one sequence that merging gives, so the result is
exact, and every position is given up at most once, so the time is linear.

Decoding copies each token's bytes through a table of offsets.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tidygrid.llm.common import WordRows, add_arrow_columns, documents, ranges, text_chunks

#: A space before a visible sign always starts a new word of the split pattern.
WORD_START = re.compile(r" (?=\S)")
DOUBLE_SPACE = re.compile(r" \s")


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def word_pattern() -> regex.Pattern:
    """Contractions, letters, digits, other signs (each with one leading space) and white space.

    The tokenizers library knows an older list of letters and digits than the
    regex module; characters that are new since then count as other signs.
    """
    splitter = ByteLevel(add_prefix_space=False)
    unlisted = "".join(c for c in map(chr, range(0x110000)) if unicodedata.category(c) == "Cn")
    young = regex.findall(r"[\p{L}\p{N}]", unlisted)
    known: set[int] = set()
    for neighbour in "a1":  # a known letter stays with a letter before it, a known digit with a digit
        spans = {span for _, span in splitter.pre_tokenize_str("\n".join(neighbour + c for c in young))}
        known |= {ord(c) for i, c in enumerate(young) if (3 * i, 3 * i + 2) in spans}
    new = [c for c in map(ord, young) if c not in known] or [0xFFFF]
    starts = [c for i, c in enumerate(new) if i == 0 or new[i - 1] != c - 1]
    stops = [c for i, c in enumerate(new) if i + 1 == len(new) or new[i + 1] != c + 1]
    none = "".join(rf"\U{lo:08x}-\U{hi:08x}" for lo, hi in zip(starts, stops))
    letter, digit = rf"[\p{{L}}--[{none}]]", rf"[\p{{N}}--[{none}]]"
    return regex.compile(rf"(?V1)'(?:[stmd]|re|ve|ll)| ?{letter}+| ?{digit}+| ?[[^\s\p{{L}}\p{{N}}]||[{none}]]+|\s+(?!\S)|\s+")


class BpeEncoder:
    """Encoder of one vocabulary file (the tokenizers library's JSON format).

    Inside, a token's number is its place in the order of merges: single bytes
    first, then one token for each merge.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        as_bytes = lambda token: "".join(chr(letters[c]) for c in token)
        vocabulary = {as_bytes(t): i for t, i in spec["model"]["vocab"].items() if all(c in letters for c in t)}
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        pairs = [(as_bytes(a), as_bytes(b)) for a, b in merges]
        self.tokens = [chr(b) for b in range(256)] + [a + b for a, b in pairs]
        self.sizes = list(map(len, self.tokens))
        number = {t: i for i, t in enumerate(self.tokens)}
        self.halves = [None] * 256 + [(number[a], number[b]) for a, b in pairs]
        self.merged = {pair: 256 + i for i, pair in enumerate(self.halves[256:])}
        self.public = [vocabulary[t] for t in self.tokens]
        self.number = number
        self.matches = ahocorasick.Automaton()
        for t, i in number.items():
            self.matches.add_word(t, (i, len(t)))
        self.matches.make_automaton()
        self.compatible = lru_cache(1 << 17)(self._compatible)
        self.shorter = lru_cache(None)(self._shorter)
        self.edge = lru_cache(None)(self._edge)
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.at_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.pattern = word_pattern()

        self.forget()

    def forget(self) -> None:
        self.pieces, self.ids, self.ends = WordRows(), array("i"), array("q", [0])

    def _shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of this one."""
        text = self.tokens[token]
        return next((self.number[text[:n]] for n in range(len(text) - 1, 0, -1) if text[:n] in self.number), None)

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The tokens at one edge while this token grows, each with the merge that uses it up."""
        out, until = [], float("inf")
        while True:
            out.append((token, until))
            if self.halves[token] is None:
                return out
            until, token = token, self.halves[token][side]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether no merge crosses the border: one would have to come before both sides are used up."""
        starts, merged = self.edge(right, 0), self.merged
        for a, a_until in self.edge(left, 1):
            for b, b_until in starts:
                if (a, b) in merged and (m := merged[a, b]) < a_until and m <= b_until:
                    return False
        return True

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word of the split pattern."""
        data = word.encode().decode("latin-1")
        longest = [0] * len(data)
        for end, (token, size) in self.matches.iter(data):
            longest[end - size + 1] = token
        sizes, compatible, shorter = self.sizes, self.compatible, self.shorter
        out: list[int] = []
        given_up: set[int] = set()
        at, token = 0, longest[0]
        while at < len(data):
            while token is not None and (at + sizes[token] in given_up or out and not compatible(out[-1], token)):
                token = shorter(token)
            if token is None:
                given_up.add(at)
                token = out.pop()
                at -= sizes[token]
            else:
                out.append(token)
                at += sizes[token]
                token = longest[at] if at < len(data) else None
        return [self.public[t] for t in out]

    def _encode_piece(self, piece: str | tuple) -> list[int]:
        """Ids of a text's piece: a str follows a space, a tuple holds a text's beginning or a special token."""
        if isinstance(piece, tuple) and piece[0] in self.special:
            return [self.special[piece[0]]]
        text = piece[0] if isinstance(piece, tuple) else " " + piece
        return [i for word in self.pattern.findall(text) for i in self.encode_word(word)]

    def split(self, text: str) -> list[str | tuple]:
        """The pieces of a text between spaces; no word of the split pattern spans two."""
        out: list[str | tuple] = []
        for part in self.at_special.split(text) if self.at_special else [text]:
            if part in self.special:
                out.append((part,))
            elif part:
                pieces = WORD_START.split(part) if DOUBLE_SPACE.search(part) else part.split(" ")
                pieces[0] = (pieces[0],)
                out += pieces
        return out

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and the number of ids of each text."""
        if self.pieces.full():
            self.forget()
        pieces: list[str | tuple] = []
        ends = [0]
        for text in texts:
            pieces += self.split(text)
            ends.append(len(pieces))
        rows = self.pieces.rows(pieces)
        for piece in self.pieces.take_new():
            self.ids.extend(self._encode_piece(piece))
            self.ends.append(len(self.ids))
        piece_ends, ids = np.frombuffer(self.ends, np.int64), np.frombuffer(self.ids, np.int32)
        starts = piece_ends[rows]
        sizes = piece_ends[rows + 1] - starts
        out = ids[ranges(starts, sizes)] if len(rows) else np.zeros(0, np.int32)
        return out, np.diff(np.concatenate([[0], np.cumsum(sizes)])[ends])


class BpeDecoder:
    """All tokens' bytes in one string, and where each id's bytes start."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        pieces = {i: bytes(letters[c] for c in t) for t, i in spec["model"]["vocab"].items() if all(c in letters for c in t)}
        pieces |= {t["id"]: t["content"].encode() for t in spec.get("added_tokens", [])}
        in_order = [pieces.get(i, b"") for i in range(max(pieces) + 1)]
        self.piece_bytes = np.frombuffer(b"".join(in_order), np.uint8)
        self.piece_starts = np.cumsum([0, *map(len, in_order)])

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All texts' bytes in a row, and the number of bytes of each text."""
        sizes = self.piece_starts[ids + 1] - self.piece_starts[ids]
        out = self.piece_bytes[ranges(self.piece_starts[ids], sizes)] if len(ids) else np.zeros(0, np.uint8)
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return out, np.diff(ends[np.concatenate([[0], np.cumsum(counts)])])


@lru_cache(2)
def encoder(path: str) -> BpeEncoder:
    """One encoder per worker process, kept from task to task."""
    return BpeEncoder(path)


def decoded_texts(decoder: BpeDecoder, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    data, sizes = decoder.decode(ids, counts)
    raw, ends = data.tobytes(), np.cumsum(sizes)
    return pa.array([raw[e - n:e].decode("utf-8", "replace") for e, n in zip(ends.tolist(), sizes.tolist())], pa.string())


def encode_documents(docs: DataFrame, vocabulary: str, text: str = "text", out: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """Append the token ids of each whole text as ``array<int>`` and, under the name ``decoded``, the ids' text.

    ``vocabulary`` is a file that every executor can open. A null or empty text
    gets an empty array. Strings of special tokens in a text become those
    tokens. Other columns pass through; those named like a new one are replaced.
    """
    def make():
        own, back = encoder(vocabulary), BpeDecoder(vocabulary) if decoded else None

        def compute(texts: pa.Array) -> list[pa.Array]:
            ids, counts = (np.concatenate(c) for c in zip(*map(own.encode, text_chunks(texts))))
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(counts)].astype(np.int32)), pa.array(ids))
            return [lists, decoded_texts(back, ids, counts)] if back else [lists]
        return compute

    return add_arrow_columns(docs, text, f"`{out}` array<int>" + (f", `{decoded}` string" if decoded else ""), make)


def decode_documents(docs: DataFrame, vocabulary: str, ids: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Append the text of each row's token ids.

    Null or empty ids give an empty text. Bytes that are no UTF-8, as from ids
    that were cut within a character, become replacement characters.
    """
    def make():
        own = BpeDecoder(vocabulary)
        return lambda lists: [decoded_texts(own, np.asarray(lists.flatten()), np.asarray(lists.value_lengths().fill_null(0)))]

    return add_arrow_columns(docs, ids, f"`{out}` string", make)


def round_trip_job(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document; report token counts and digests of ids and text."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    coded = encode_documents(documents(spark, folder).select("doc_id", "text"), vocabulary, decoded="decoded")
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
