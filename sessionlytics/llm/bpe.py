"""Byte-level byte-pair encoding and decoding with a given vocabulary.

A text is cut into words by the vocabulary's split pattern. The symbols of a word
form a doubly linked list, and a priority queue holds the merges of neighbours by
rank. The best merge joins its two symbols and queues those with the new
neighbours; entries whose symbols have changed since are skipped. Decoding joins
the vocabulary's strings.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlytics.llm.common import documents

# The split pattern of byte-level vocabularies.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bytes of pieces and ids that a worker remembers, and bytes of text looked up at once.
REMEMBERED_BYTES = 24 << 20
TEXT_BYTES = 3 << 20

# Pieces that end with a letter and one mark.
_MARKED = r"\p{L}[.,;:!?)]$"
_SPACES = re.compile(r"\s\s")
_SINGLE_SPACE = re.compile(r"(?<=\S)(?= \S)")
# Texts with white space at an end or more than one in a row, in Arrow's syntax.
_SPACE = r"[\s\v\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
_UNEVEN = f"^{_SPACE}|{_SPACE}{_SPACE}|{_SPACE}$"
# Pieces with more white space than the one space that parts them from the piece before.
LOOSE = f"^[^ ]|^ {_SPACE}|{_SPACE}$|^$"


def pieces(text: str) -> list[str]:
    """Cut a text before each single space between words. The split pattern always
    starts a word there, so the pieces can be encoded one by one.
    """
    if not text:
        return []
    if text[0] in " \t\n\r" or text[-1].isspace() or _SPACES.search(text):
        return _SINGLE_SPACE.split(text)
    first, *rest = text.split(" ")
    return [first, *[" " + x for x in rest]]


def gathered(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``values`` with the given starts and lengths, joined."""
    first = np.cumsum(lengths) - lengths
    return values[np.arange(int(lengths.sum())) + np.repeat(starts - first, lengths)]


class PieceEncoder:
    """Token ids of texts, put together from those of their pieces. ``encode`` gives the
    ids of an array of new pieces, joined, and their number in each. They are remembered
    in arrays, without a Python object for each piece, up to a bound of bytes.
    """

    def __init__(self, encode: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.known, self.ids, self.counts = pa.array([], pa.string()), np.zeros(0, "<u4"), np.zeros(0, np.int32)

    def _known(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all parts, joined, and their number in each. No part is there twice."""
        found = pc.index_in(parts, value_set=self.known)
        is_new = found.is_null()
        at = found.fill_null(0).to_numpy().astype(np.int64)
        new = parts.filter(is_new)
        if len(new):
            at[is_new.to_numpy(zero_copy_only=False)] = np.arange(len(self.known), len(self.known) + len(new))
            ids, counts = self.encode(new)
            self.known = pa.concat_arrays([self.known, new])
            self.ids, self.counts = np.concatenate([self.ids, ids]), np.concatenate([self.counts, counts.astype(np.int32)])
        counts = self.counts[at]
        ids = gathered(self.ids, (np.cumsum(self.counts, dtype=np.int64) - self.counts)[at], counts)
        if self.known.nbytes + self.ids.nbytes + self.counts.nbytes > REMEMBERED_BYTES:
            self.known, self.ids, self.counts = parts, ids, counts  # only the latest stay
        return ids, counts

    def _look_up(self, distinct: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces, joined, and their number in each."""
        # The split pattern always parts a letter and a mark, so a word serves with each.
        marked = pc.match_substring_regex(distinct, _MARKED)
        whole, words = distinct.filter(pc.invert(marked)), distinct.filter(marked)
        marked = marked.to_numpy(zero_copy_only=False)
        coded = pa.concat_arrays([whole, pc.utf8_slice_codeunits(words, 0, -1), pc.utf8_slice_codeunits(words, -1)]).dictionary_encode()
        ids, counts = self._known(coded.dictionary)
        # The one or two parts of each piece, in the order of the pieces.
        n_parts = 1 + marked
        first = np.cumsum(n_parts) - n_parts
        order = np.empty(int(n_parts.sum()), np.int64)
        order[np.r_[first[~marked], first[marked], first[marked] + 1]] = np.arange(len(order))
        at = coded.indices.to_numpy()[order]
        lengths = counts[at]
        ends = np.r_[0, np.cumsum(lengths, dtype=np.int64)]
        return gathered(ids, (np.cumsum(counts, dtype=np.int64) - counts)[at], lengths), ends[first + n_parts] - ends[first]

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, joined, and their number in each. Null texts have none."""
        texts = pc.fill_null(texts, "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64))
        parts, start = [], 0
        while start < len(texts):
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + TEXT_BYTES, "right")))
            parts.append(self._some(texts.slice(start, end - start)))
            pa.default_memory_pool().release_unused()  # else each worker keeps the largest part's memory
            start = end
        if not parts:
            return np.zeros(0, "<u4"), np.zeros(0, np.int64)
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def _some(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Evenly spaced texts are cut at every space, outside Python; see pieces().
        uneven = pc.match_substring_regex(texts, _UNEVEN).to_numpy(zero_copy_only=False)
        words = pc.split_pattern(texts.filter(pa.array(~uneven)), " ")
        n_words = pc.list_value_length(words).to_numpy().astype(np.int64)
        coded = words.flatten().dictionary_encode()
        others = [pieces(t) for t in texts.filter(pa.array(uneven)).to_pylist()]
        n_others = np.array([len(x) for x in others], np.int64)
        # A word follows a space unless it is the first of its text.
        at, first = coded.indices.to_numpy().astype(np.int64), np.cumsum(n_words) - n_words
        bare = pa.concat_arrays([coded.dictionary.take(pa.array(at[first])), pa.array([p for x in others for p in x], pa.string())]).dictionary_encode()
        bare_at = bare.indices.to_numpy().astype(np.int64) + len(coded.dictionary)
        at[first] = bare_at[: len(first)]
        at = np.r_[at, bare_at[len(first) :]]
        spaced = pc.binary_join_element_wise(" ", coded.dictionary, "")
        ids, counts = self._look_up(pa.concat_arrays([spaced, bare.dictionary]))
        lengths = counts[at]
        # In the order of the texts.
        order = np.empty(len(texts), np.int64)
        order[np.r_[np.flatnonzero(~uneven), np.flatnonzero(uneven)]] = np.arange(len(texts))
        ends = np.r_[0, np.cumsum(lengths)][np.r_[0, np.cumsum(np.r_[n_words, n_others])]]
        joined, in_text = gathered(ids, (np.cumsum(counts) - counts)[at], lengths), np.diff(ends)
        if not len(others):
            return joined, in_text
        return gathered(joined, ends[:-1][order], in_text[order]), in_text[order]


def list_array(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Ids of several texts as a list column of ints."""
    return pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(lengths)], pa.int32()), pa.array(ids.view("<i4")))


def byte_letters() -> dict[str, int]:
    """The letters that stand for the 256 bytes in a byte-level vocabulary:
    printable Latin-1 bytes for themselves, the others for letters from 256 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class BytePairCodec:
    """Encoder and decoder for the vocabulary in a tokenizer's JSON text."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocabulary, letters = spec["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.byte_ids = [0] * 256
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocabulary[letter]
        # (left id, right id) as one number -> rank and merged id as one number
        self.merges = {
            vocabulary[a] << 32 | vocabulary[b]: rank << 32 | vocabulary[a + b] for rank, (a, b) in enumerate(spec["model"]["merges"])
        }
        strings = [b""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for token, i in vocabulary.items():
            strings[i] = bytes(letters[c] for c in token)
        for token, i in self.special.items():
            strings[i] = token.encode()
        self.lengths = np.array([len(s) for s in strings])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.letters = np.frombuffer(b"".join(strings), np.uint8)
        self.split = regex.compile(SPLIT)
        self.encode_texts = PieceEncoder(self._encode_pieces)
        marks = "|".join(regex.escape(t) for t in sorted(self.special, key=len, reverse=True))
        self.at_special = regex.compile(f"({marks})") if marks else None

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word."""
        symbols = [self.byte_ids[b] for b in word]
        n, merges = len(symbols), self.merges
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        queue = []
        for i in range(n - 1):
            pair = symbols[i] << 32 | symbols[i + 1]
            if pair in merges:
                queue.append((merges[pair], i, pair))
        heapify(queue)
        while queue:
            merged, i, pair = heappop(queue)
            j = after[i] if symbols[i] >= 0 else n
            if j >= n or symbols[i] << 32 | symbols[j] != pair:
                continue  # one of the two has been merged since
            symbols[i], symbols[j] = merged & 0xFFFFFFFF, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                pair = symbols[i] << 32 | symbols[k]
                if pair in merges:
                    heappush(queue, (merges[pair], i, pair))
            h = before[i]
            if h >= 0:
                pair = symbols[h] << 32 | symbols[i]
                if pair in merges:
                    heappush(queue, (merges[pair], h, pair))
        return [s for s in symbols if s >= 0]

    def _encode_pieces(self, new: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, ends = array("I"), [0]
        for piece in new.to_pylist():
            for part in self.at_special.split(piece) if self.at_special else [piece]:
                if part in self.special:
                    ids.append(self.special[part])
                else:
                    for word in self.split.findall(part):
                        ids.extend(self.merge(word.encode()))
            ends.append(len(ids))
        return np.array(ids, "<u4"), np.diff(ends)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text. Strings of special tokens in it become their ids."""
        return self.encode_texts(pa.array([text], pa.string()))[0]

    def decode(self, ids: np.ndarray) -> str:
        """Text of the ids, special tokens included; invalid UTF-8 is replaced."""
        return gathered(self.letters, self.starts[ids], self.lengths[ids]).tobytes().decode("utf-8", "replace")


_codecs: dict[int, BytePairCodec] = {}


def codec(tokenizer_json: str) -> BytePairCodec:
    """The worker's codec for a vocabulary; it keeps what it has encoded."""
    key = hash(tokenizer_json)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = BytePairCodec(tokenizer_json)
    return _codecs[key]


def encode_column(text: Column, spark: SparkSession, tokenizer_json: str) -> Column:
    """Token ids of each text as an array of ints; empty for null and empty texts."""
    shared = spark.sparkContext.broadcast(tokenizer_json)

    def run(texts: pa.Array) -> pa.Array:
        return list_array(*codec(shared.value).encode_texts(texts))

    return F.arrow_udf(run, "array<int>")(text)


def decode_column(ids: Column, spark: SparkSession, tokenizer_json: str) -> Column:
    """Text of each array of token ids; null stays null."""
    shared = spark.sparkContext.broadcast(tokenizer_json)

    def run(rows: pa.Array) -> pa.Array:
        own = codec(shared.value)
        return pa.array([None if r.as_py() is None else own.decode(np.array(r.as_py(), np.int64)) for r in rows], pa.string())

    return F.arrow_udf(run, "string")(ids)


def round_trip(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids_sha256`` (of the ids as little-endian unsigned
    32-bit integers) and ``decoded_sha256`` of each document's text, encoded and
    decoded again. Null texts count as empty; repeated rows each give a row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = codec(shared.value)
        for batch in batches:
            ids, decoded = [], []
            joined, counts = own.encode_texts(batch["text"])
            for encoded in np.split(joined, np.cumsum(counts)[:-1]) if len(counts) else []:
                ids.append(hashlib.sha256(encoded).hexdigest())
                decoded.append(hashlib.sha256(own.decode(encoded).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(ids, pa.string()), pa.array(decoded, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def read_tokenizer(path: str | None = None) -> str:
    """The JSON text of a tokenizer file, by default ``byte_bpe_50k.json`` in the
    folder that TOKENIZER_DIR names. Read once, on Spark's driver.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encoding_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return round_trip(documents(spark, tables_dir), read_tokenizer())
