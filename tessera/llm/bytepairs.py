"""Byte-level byte-pair encoding by replaying the merges over all words of a block of texts at once.

A pattern splits texts into words.  All new words of a block lie side by side as bytes,
with an index from each pair of neighbouring tokens, named by the token that it makes, to
the places where it stands.  The merges are applied in the order of their ranks: each
takes the places of its pair, joins the two tokens there, and enters the pairs with the
touched neighbours into the index.  A task splits and merges equal stretches of text once.

Defined cases: null and empty texts have no ids; words of any length are merged alike;
equal rows get equal ids; an empty table gives an empty result; other columns are kept,
except those under the names of the added ones.  Strings of special tokens are plain text.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from tessera.llm.stretches import StretchEncoder
from tessera.llm.textcolumns import with_text_columns

#: How the vocabulary's training split texts into words.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks, from a file with a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges(NamedTuple):
    """What each pair of neighbouring tokens makes, from the tokens' ranks."""

    size: int           #: one more than the largest rank
    byte: np.ndarray    #: the token of each byte
    length: np.ndarray  #: bytes of each token
    pairs: np.ndarray   #: first token * size + second token, ascending
    made: np.ndarray    #: the token that each pair makes
    early: np.ndarray   #: whether a token can be part of a pair that makes a token of lower rank

    @classmethod
    def of(cls, ranks: dict[bytes, int]) -> Merges:
        size = max(ranks.values()) + 1
        length, early = np.zeros(size, np.int64), np.zeros(size, np.bool_)
        halves = [(size * size, -1)]  # beyond all pairs
        for token, rank in ranks.items():
            length[rank] = len(token)
            for k in range(1, len(token)):
                a, b = ranks.get(token[:k]), ranks.get(token[k:])
                if a is not None and b is not None:
                    halves.append((a * size + b, rank))
                    early[[t for t in (a, b) if t > rank]] = True
        pairs, made = np.array(sorted(halves), np.int64).T.copy()
        return cls(size, np.array([ranks[bytes([b])] for b in range(256)]), length, pairs, made, early)

    def join(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The tokens that pairs make; -1 where they make none or where one of the two is -1."""
        key = a * self.size + b
        at = np.searchsorted(self.pairs, key)
        return np.where((self.pairs[at] == key) & (a >= 0) & (b >= 0), self.made[at], -1)


def replay_merges(words: list[bytes], merges: Merges) -> list[bytes]:
    """The ids of each word as little-endian 32-bit integers. There is a word, and none is empty."""
    ends = np.cumsum([len(w) + 1 for w in words])
    token = merges.byte[np.frombuffer(b"\0".join(words) + b"\0", np.uint8)]  # by the place of each token's first byte
    token[ends - 1] = -1  # between words
    after, before = np.arange(1, len(token) + 2), np.arange(-1, len(token))

    places: dict[int, list[np.ndarray]] = defaultdict(list)  # where the pairs stand that make a token
    order: list[int] = []

    def enter(made: np.ndarray, place: np.ndarray) -> None:
        by_token = np.argsort(made, kind="stable")
        made, place = made[by_token], place[by_token]
        bounds = np.flatnonzero(np.diff(made, prepend=-1, append=len(merges.length)))
        for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
            token = int(made[a])
            if token not in places:
                heappush(order, token)
            places[token].append(place[a:b])

    enter(merges.join(token[:-1], token[1:]), np.arange(len(token) - 1))
    while order:
        rank = heappop(order)
        place = np.sort(np.concatenate(places.pop(rank)))
        place = place[np.diff(place, prepend=-1) > 0]
        second = after[place]
        end = after[second]
        whole = (end - place == merges.length[rank]) & (token[place] >= 0) & (token[second] >= 0)  # no earlier merge took a part
        place, second, end = place[whole], second[whole], end[whole]
        if len(place) > 1:
            if merges.early[rank]:  # a merge that goes first may become possible, so each word takes one step
                _, take = np.unique(np.searchsorted(ends, place, "right"), return_index=True)
                enter(np.full(len(place) - len(take), rank), np.delete(place, take))
                place, second, end = place[take], second[take], end[take]
            elif (second[:-1] == place[1:]).any():  # of overlapping pairs, every other one from the left
                run = np.flatnonzero(np.concatenate([[True], second[:-1] != place[1:]]))
                take = (np.arange(len(place)) - np.repeat(run, np.diff(run, append=len(place)))) % 2 == 0
                place, second, end = place[take], second[take], end[take]
        token[place], token[second] = rank, -1
        after[place], before[end] = end, place
        first = before[place]
        enter(merges.join(np.concatenate([token[first], token[place]]), np.concatenate([token[place], token[end]])), np.concatenate([first, place]))
    alive = token >= 0
    ids = token[alive].astype("<u4").tobytes()
    bounds = 4 * np.concatenate([[0], np.cumsum(alive)[ends - 1]])
    return [ids[a:b] for a, b in zip(bounds.tolist(), bounds[1:].tolist())]


def word_encoder(ranks: dict[bytes, int], merges: Merges) -> Callable[[list[str]], list[list[bytes]]]:
    """Encodes different stretches of text, each word in them once."""
    split = regex.compile(WORDS).findall

    def encode(stretches: list[str]) -> list[list[bytes]]:
        words = [split(stretch) for stretch in stretches]
        data = {word: word.encode() for word in set().union(*words)}
        ids = {word: ranks[token].to_bytes(4, "little") for word, token in data.items() if token in ranks}  # without merging
        rest = [word for word in data if word not in ids]
        if rest:
            ids.update(zip(rest, replay_merges([data[word] for word in rest], merges)))
        return [[b"".join(map(ids.__getitem__, found)) for found in words]]

    return encode


def encode_texts(docs: DataFrame, ranks: str, text: str = "text") -> DataFrame:
    """The documents with ``token_ids array<int>``, by the rank file at the path ``ranks``."""
    known = read_ranks(ranks)
    vocabulary = docs.sparkSession.sparkContext.broadcast((known, Merges.of(known)))

    def start():
        encoder = StretchEncoder(word_encoder(*vocabulary.value))

        def columns(texts: pa.Array) -> list[pa.Array]:
            ((ids, first),) = encoder(texts)
            return [pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(ids))]

        return columns

    return with_text_columns(docs, text, "token_ids array<int>", start)


def decoder(spark, ranks: str):
    """A column function that turns token ids back into the bytes of their text; null ids give null."""
    tokens = spark.sparkContext.broadcast({rank: token for token, rank in read_ranks(ranks).items()})

    @F.arrow_udf(BinaryType())
    def decode(ids: pa.Array) -> pa.Array:
        piece = tokens.value.__getitem__
        return pa.array([None if row is None else b"".join(map(piece, row.tolist())) for row in _rows(ids)], pa.binary())

    return decode


def _rows(ids: pa.Array) -> Iterator[np.ndarray | None]:
    values, ends = ids.values.to_numpy(zero_copy_only=False), ids.offsets.to_numpy().tolist()
    for a, b, valid in zip(ends, ends[1:], ids.is_valid().to_pylist()):
        yield values[a:b] if valid else None


@F.arrow_udf(StringType())
def ids_sha256(ids: pa.Array) -> pa.Array:
    """The hex digest of ids as little-endian unsigned 32-bit integers; null ids give null."""
    return pa.array([None if row is None else hashlib.sha256(row.astype("<u4").tobytes()).hexdigest() for row in _rows(ids)], pa.string())


def document_tokens(spark, sf_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = encode_texts(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), ranks)
    return docs.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), ids_sha256("token_ids").alias("ids_sha256"),
                       F.sha2(decoder(spark, ranks)("token_ids"), 256).alias("decoded_sha256"))
