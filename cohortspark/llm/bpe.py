"""Byte-pair encoding by dynamic programming over prefixes, and decoding.

The encoding of every prefix of a word ends in one determined token: the token
that matches the end of the prefix and is compatible with the last token of the
prefix before it. An automaton over the vocabulary lists the tokens that end at
each position; one pass stores the last token of every prefix, and following
those back from the end gives the ids. The cost is linear in the word, however
long it is.

Two tokens are compatible when merging their joined characters never joins a
pair across the boundary. That is read off the merge ranks of the pieces that
touch the boundary.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortspark.llm.common import Remembered, bounded

END_OF_WORD = "</w>"
#: Last characters of words are moved here, so that a token that ends a word differs from one that does not.
LAST = 0x20000
NEVER = 1 << 60
#: Entries that each of a Python worker's memories may hold before it starts anew.
REMEMBERED = 300_000


def byte_characters() -> dict[int, str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {**{b: chr(b) for b in shown}, **{b: chr(256 + i) for i, b in enumerate(hidden)}}


def _form(token: str) -> str:
    if token.endswith(END_OF_WORD) and len(token) > len(END_OF_WORD):
        token = token[:-len(END_OF_WORD)]
        return token[:-1] + chr(ord(token[-1]) + LAST)
    return token


class WordEncoder:
    """Ids of single words under a vocabulary of characters, merges and word ends."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]):
        self.vocabulary = {_form(t): i for t, i in vocabulary.items()}
        self.made: dict[tuple[int, int], int] = {}
        parts: dict[int, tuple[int, int, int]] = {}
        for rank, (left, right) in enumerate(merges):
            pair = vocabulary[left], vocabulary[right]
            self.made.setdefault(pair, rank)
            parts.setdefault(vocabulary[left + right], (*pair, rank))
        self.parts = parts
        self.edges: tuple[dict, dict] = ({}, {})
        self.known: dict[int, bool] = {}
        self.automaton = ahocorasick.Automaton()
        for form, token in self.vocabulary.items():
            if token in parts or len(form) == 1:
                self.automaton.add_word(form, (token, len(form)))
        self.automaton.make_automaton()

    def _edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """The pieces of ``token`` that touch one side, smallest first, each with the rank that ends it."""
        found = self.edges[side].get(token)
        if found is None:
            piece, ends, found = token, NEVER, []
            while True:
                found.append((piece, ends))
                if piece not in self.parts:
                    break
                left, right, ends = self.parts[piece]
                piece = right if side else left
            found.reverse()
            self.edges[side][token] = found
        return found

    def compatible(self, left: int, right: int) -> bool:
        """Whether the joined characters of two tokens encode to just these two tokens."""
        a, b, i, j = self._edge(left, 1), self._edge(right, 0), 0, 0
        while True:
            (x, x_ends), (y, y_ends) = a[i], b[j]
            across = self.made.get((x, y), NEVER)
            # Of equal merges the leftmost comes first.
            if across < x_ends and across <= y_ends:
                return False
            if x_ends == y_ends == NEVER:
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def encode(self, word: str) -> list[int]:
        """Ids of one word given in byte characters."""
        known, done = self.known, -1
        tokens, lengths = [0], [0]  # of each prefix: its last token and that token's length
        for at, (token, length) in self.automaton.iter(word[:-1] + chr(ord(word[-1]) + LAST)):
            if at == done:
                continue
            if length <= at:
                before = tokens[at + 1 - length]
                fits = known.get(before << 32 | token)
                if fits is None:
                    fits = known[before << 32 | token] = self.compatible(before, token)
                if not fits:
                    continue
            tokens.append(token)
            lengths.append(length)
            done = at
        ids, end = [], len(word)
        while end:
            ids.append(tokens[end])
            end -= lengths[end]
        ids.reverse()
        return ids


class Tokenizer:
    """A byte-level BPE tokenizer for lower-cased words, read from the text of its JSON file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.words = WordEncoder(spec["model"]["vocab"], spec["model"]["merges"])
        self.tokens = pa.array(sorted(named := {**spec["model"]["vocab"], **self.special}, key=named.get))
        self.bytes = str.maketrans({chr(b): c for b, c in byte_characters().items()})
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pieces = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}"))
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.spans = regex.compile(r"\P{White_Space}+")
        self.memory = Remembered(self._encode_span)
        self.piece_memory = Remembered(self._encode_piece)

    def _encode_span(self, span: str) -> bytes:
        """Ids, as 32-bit integers, of a run of text without white space."""
        # One character at a time, so that a final sigma is lowered as any other.
        text = span.lower() if span.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", span)))
        return b"".join(map(self.piece_memory.__getitem__, self.pieces.findall(text)))

    def _encode_piece(self, piece: str) -> bytes:
        return array("i", self.words.encode(piece.encode().decode("latin-1").translate(self.bytes))).tobytes()

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as 32-bit integers. Special tokens written in the text become their own ids."""
        if self.specials and "<|" in text:
            return b"".join(np.int32(self.special[part]).tobytes() if part in self.special else self._plain(part)
                            for part in self.specials.split(text))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        for memory in (self.memory, self.piece_memory, self.words.known):
            if len(memory) > REMEMBERED:
                memory.clear()
        # str.split() also cuts at four control characters that are no white space here.
        spans = self.spans.findall(text) if regex.search("[\x1c-\x1f]", text) else text.split()
        return b"".join(map(self.memory.__getitem__, spans))

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Token strings joined by spaces: the vocabulary names no decoder that would join them otherwise."""
        tokens = pa.ListArray.from_arrays(ids.offsets, self.tokens.take(ids.values))
        return pc.fill_null(pc.binary_join(tokens, " "), "")


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> Tokenizer:
    return Tokenizer(definition)


def read_definition(path: str | None = None) -> str:
    """Text of a tokenizer file; by default ``word_bpe_49k.json`` in the folder named by TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def encode_documents(docs: DataFrame, path: str | None = None, decoded: bool = False) -> DataFrame:
    """doc_id and token_ids (array of int) of every whole text, and on request ``decoded``, the ids' own text.

    A null or empty text, or one of white space only, has no ids and decodes to
    the empty text. Repeated rows are each encoded; an empty table gives no rows.
    Other columns of the table are ignored, whatever their names. The tokenizer
    file is read on the driver and sent to the tasks, since its size does not
    depend on the data.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_definition(path))
    fields = [docs.schema["doc_id"], T.StructField("token_ids", T.ArrayType(T.IntegerType()))]
    fields += [T.StructField("decoded", T.StringType())] * decoded

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(definition.value)
        for batch in bounded(batches, "text"):
            ids = [tokenizer.encode(t) if t else b"" for t in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int64) // 4
            lists = pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), np.int32)))
            columns = [batch.column("doc_id"), lists] + ([tokenizer.decode(lists)] if decoded else [])
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in fields])

    return docs.select("doc_id", "text").mapInArrow(run, T.StructType(fields))


def token_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Per document: doc_id, n_tokens, and SHA-256 digests of the ids joined by spaces and of the decoded text."""
    return encode_documents(docs, path, decoded=True).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
