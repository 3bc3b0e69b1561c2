"""Which tokens of two tokenizers cover the same stretches of text, and how usual each such link is.

Texts are first encoded in full by both tokenizers.  A place where tokens of both begin
with a blank is an anchor; anchors cut a text into windows of a few token ids on either
side.  Equal windows are aligned once: the places in them where tokens of both end cut
them into groups, and all tokens of a group are linked.

How many documents hold a link is counted over all documents.  Every document then needs
the counts of its own links.  They are fetched per block of documents, each link once, so
frequent links make no large groups and the table of counts is sent nowhere as a whole.

Defined cases: null and empty texts, and texts that a tokenizer can't give back, have no
tokens; texts and windows of any length are aligned whole; repeated rows each count as a
document; an empty table gives an empty result; other columns are kept, except those under
the names of the added ones.
"""

from __future__ import annotations

import json
import os
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.llm.bytepairs import WORDS
from tessera.llm.pieces import ragged
from tessera.llm.stretches import StretchEncoder
from tessera.llm.textcolumns import with_text_columns
from tessera.llm.words import hash_spans
from tessera.session import fresh_dir

#: So many blocks of texts share their links' counts.
TEXT_BLOCKS = 32
#: A task forgets the windows that it knows beyond so many.
KNOWN = 100_000
#: A link is the number ``first token * LINK + second token``.
LINK = 1 << 24


def byte_level_ranks(path: str) -> dict[bytes, int]:
    """Tokens and ids of a byte-level BPE file, whose ids must be in the order of its merges."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]  # these stand for themselves, the others follow from 256 on
    byte = {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(sorted(set(range(256)) - set(printable)))}
    merged = [model["vocab"]["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in model["merges"]]
    if merged != sorted(merged):
        raise ValueError(f"{path}: ids aren't in the order of the merges")
    return {bytes(map(byte.__getitem__, token)): i for token, i in model["vocab"].items() if byte.keys() >= set(token)}


class Tokenizer:
    """Ids of stretches, which begin with a blank, and the bytes of every token."""

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], tokens: dict[int, bytes]) -> None:
        self.encode, self.tokens = encode, tokens
        self.size, self.spaced = np.zeros(max(tokens) + 1, np.int64), np.zeros(max(tokens) + 1, np.bool_)
        for i, data in tokens.items():
            self.size[i], self.spaced[i] = len(data), data[:1] == b" "

    @classmethod
    def byte_pairs(cls, ranks: dict[bytes, int]) -> Tokenizer:
        import tiktoken

        model = tiktoken.Encoding("byte pairs", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        return cls(lambda words: [model.encode_ordinary(word) for word in words], {i: token for token, i in ranks.items()})

    @classmethod
    def pieces(cls, model: bytes) -> Tokenizer:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        if any("▁" in piece.lstrip("▁") for piece in pieces):
            raise ValueError("a piece goes on past a word")
        tokens = {i: bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in enumerate(pieces)}
        blank = [model.piece_to_id("▁")]
        return cls(lambda words: [ids or blank for ids in model.encode([word[1:] for word in words], num_threads=1)], tokens)


class Aligner:
    """Aligns texts by two tokenizers and remembers windows."""

    def __init__(self, first: Tokenizer, second: Tokenizer) -> None:
        self.sides = first, second
        self.encode = StretchEncoder(self._encode)
        self.marked = [f"{i}{mark}" for i in range(max(len(first.size), len(second.size))) for mark in (",", "|", ";", "")]
        self.forget()

    def forget(self) -> None:
        self.windows: dict[bytes, int] = {}
        self.texts: list[str] = []
        self.groups = np.zeros(0, np.int64)
        self.first = np.zeros(1, np.int64)
        self.links, self.times = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _encode(self, stretches: list[str]) -> list[list[bytes]]:
        """Both sides' ids; -1 alone where one of them doesn't give the stretch back."""
        ids = [side.encode(stretches) for side in self.sides]
        back = [[b"".join(map(side.tokens.__getitem__, row)) for row in rows] for side, rows in zip(self.sides, ids)]
        right = [a == b == stretch.encode() for stretch, a, b in zip(stretches, *back)]
        return [[array("i", row if ok else [-1]).tobytes() for ok, row in zip(right, rows)] for rows in ids]

    def _align(self, windows: list[bytes]) -> None:
        """Adds the groups and links of windows: ids of the first side, -1, and ids of the second."""
        self.windows.update(zip(windows, range(len(self.texts), len(self.texts) + len(windows))))
        ids = np.frombuffer(b"".join(windows), "<i4").astype(np.int64)
        window = np.repeat(np.arange(len(windows)), [len(w) // 4 for w in windows])
        middle = np.flatnonzero(ids < 0)
        second = np.arange(len(ids)) > middle[window]
        rows = [np.flatnonzero(~second & (ids >= 0)), np.flatnonzero(second)]
        ends = [np.cumsum(side.size[ids[row]]) for side, row in zip(self.sides, rows)]
        shared = np.intersect1d(*ends, assume_unique=True)
        last = [np.searchsorted(end, shared) for end in ends]  # tokens that end a group
        groups = [np.searchsorted(shared, end) for end in ends]
        owner = window[rows[0][last[0]]]

        mark = np.zeros(len(ids), np.int64)
        mark[rows[0][last[0]]], mark[rows[1][last[1]]] = 1, 2
        mark[rows[1][last[1][np.diff(owner, append=-1) != 0]]] = 3
        order = np.argsort(np.concatenate([2 * groups[0], 2 * groups[1] + 1]), kind="stable")
        row = np.concatenate(rows)[order]
        words = list(map(self.marked.__getitem__, (4 * ids[row] + mark[row]).tolist()))
        bounds = np.searchsorted(window[row], np.arange(len(windows) + 1)).tolist()
        self.texts += ["".join(words[i:j]) for i, j in zip(bounds, bounds[1:])]

        (a, a_group, n), (b, b_group, m) = (self._distinct(ids[row], group) for row, group in zip(rows, groups))
        first = np.searchsorted(b_group, np.arange(len(shared) + 1))
        partners = np.diff(first)[a_group]
        partner = ragged(first[a_group], partners)
        links = np.bincount(np.repeat(owner[a_group], partners), minlength=len(windows))
        self.groups = np.concatenate([self.groups, np.bincount(owner, minlength=len(windows))])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(links)])
        self.links = np.concatenate([self.links, np.repeat(a, partners) * LINK + b[partner]])
        self.times = np.concatenate([self.times, np.repeat(n, partners) * m[partner]])

    @staticmethod
    def _distinct(ids: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each group's different ids, the group, and how often each stands in it."""
        keys, n = np.unique(group * LINK + ids, return_counts=True)
        return keys % LINK, keys // LINK, n

    def _tokens(self, texts: pa.Array) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Both sides' ids, one text after another, and how many each text has."""
        spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))
        found = self.encode(spaced)
        counts = [np.diff(first) for _, first in found]
        broken = np.zeros(len(texts), np.bool_)
        ids, first = found[0]
        broken[np.searchsorted(first, np.flatnonzero(ids < 0), "right") - 1] = True
        if broken.any():
            found = [(ids[np.repeat(~broken, n)], first) for (ids, first), n in zip(found, counts)]
            counts = [np.where(broken, 0, n) for n in counts]
        return [ids for ids, _ in found], counts

    def _windows(self, tokens: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The number of each window, and its first token of the first side."""
        size = [side.size[ids] for side, ids in zip(self.sides, tokens)]
        start = [np.cumsum(n) - n for n in size]
        anchors = np.intersect1d(*(at[side.spaced[ids]] for at, side, ids in zip(start, self.sides, tokens)), assume_unique=True)
        if not len(anchors):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        first = [np.searchsorted(at, anchors) for at in start]  # every text with tokens begins with an anchor
        n, m = (np.diff(at, append=len(ids)) for at, ids in zip(first, tokens))
        ends = np.cumsum(n + m + 1)
        begin = ends - n - m - 1
        both = np.full(ends[-1] + 2, -1, "<i4")
        both[ragged(begin, n)], both[ragged(begin + n + 1, m)] = tokens
        data = both.view(np.uint8)
        _, example, back = np.unique(hash_spans(data, 4 * begin, 4 * ends), return_index=True, return_inverse=True)
        raw = both.tobytes()
        found = [raw[4 * a:4 * b] for a, b in zip(begin[example].tolist(), ends[example].tolist())]
        new = [window for window in found if window not in self.windows]
        if new:
            self._align(new)
        return np.array(list(map(self.windows.__getitem__, found)), np.int64)[back], first[0]

    def align(self, texts: pa.Array) -> tuple:
        """Per text: tokens on both sides, groups, the groups as text; then links, their times, and where each text's begin."""
        if len(self.windows) > KNOWN:
            self.forget()
        tokens, counts = self._tokens(texts)
        window, first = self._windows(tokens)
        text = np.searchsorted(np.cumsum(counts[0]), first, "right")  # that each window stands in
        order, bounds = window.tolist(), np.searchsorted(text, np.arange(len(texts) + 1)).tolist()
        joined = [";".join(map(self.texts.__getitem__, order[i:j])) for i, j in zip(bounds, bounds[1:])]
        groups = np.bincount(text, self.groups[window], len(texts)).astype(np.int64)

        n = self.first[window + 1] - self.first[window]
        spot = ragged(self.first[window], n)
        links, times, text = self.links[spot], self.times[spot], np.repeat(text, n)
        order = np.lexsort((links, text))
        links, times, text = links[order], times[order], text[order]
        new = np.flatnonzero((np.diff(links, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
        times = np.add.reduceat(times, new) if len(new) else times
        return (*counts, groups, joined, links[new], times, np.searchsorted(text[new], np.arange(len(texts) + 1)))


def align_texts(docs: DataFrame, byte_model: str, piece_model: str, text: str = "text") -> DataFrame:
    """The documents with the alignment of their texts' tokens by a byte-level BPE and a SentencePiece file.

    Added are the numbers ``n_a`` and ``n_b`` of tokens, ``n_groups`` and ``n_links``;
    ``groups``, written as ``a1,a2|b1;a3|b2,b3``; the distinct ``links`` with the ``times``
    that each occurs; and the ``block`` for :func:`with_link_counts`.
    """
    with open(piece_model, "rb") as file:
        models = docs.sparkSession.sparkContext.broadcast((byte_level_ranks(byte_model), file.read()))

    def start():
        ranks, pieces = models.value
        aligner = Aligner(Tokenizer.byte_pairs(ranks), Tokenizer.pieces(pieces))
        done = 0

        def columns(texts: pa.Array) -> list[pa.Array]:
            nonlocal done
            block = (TaskContext.get().partitionId() << 32) + done // TEXT_BLOCKS
            done += 1
            n_a, n_b, n_groups, groups, links, times, first = aligner.align(texts)
            total = np.concatenate([[0], np.cumsum(times)])[first]
            lists = [pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), pa.array(values)) for values in (links, times)]
            return [pa.array(n_a), pa.array(n_b), pa.array(n_groups), pa.array(np.diff(total)), pa.array(groups, pa.string()), *lists,
                    pa.array(np.full(len(texts), block))]

        return columns

    added = "n_a long, n_b long, n_groups long, n_links long, groups string, links array<long>, times array<long>, block long"
    return with_text_columns(docs, text, added, start, block_bytes=1_000_000)


def link_documents(aligned: DataFrame) -> DataFrame:
    """``(link, documents, best)``: how many documents hold a link, and whether its first token has no more frequent one."""
    counts = _block_links(aligned).groupBy("link").agg(F.sum("documents").alias("documents"))
    most = F.max("documents").over(Window.partitionBy(F.expr(f"link div {LINK}")))
    return counts.withColumn("best", F.col("documents") == most)


def _block_links(aligned: DataFrame) -> DataFrame:
    return aligned.select("block", F.explode("links").alias("link")).groupBy("block", "link").agg(F.count("*").alias("documents"))


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Aligned documents with ``n_best``, how many links are the best of their first token, and ``count_sum``, the links' documents added up.

    ``aligned`` must be a stored table, since its blocks are read several times.
    """
    wanted = _block_links(aligned).select(F.col("block").alias("of"), "link").join(link_documents(aligned), "link")
    kept = [c for c in aligned.columns if c not in ("links", "times", "block", "n_best", "count_sum")]
    schema = StructType([aligned.schema[c] for c in kept]).add("n_best", "long").add("count_sum", "long")

    def run(docs: pa.Table, counts: pa.Table) -> pa.Table:
        counts = counts.sort_by("link")
        known, documents, best = (counts[c].to_numpy() for c in ("link", "documents", "best"))
        links, times = (docs[c].combine_chunks() for c in ("links", "times"))
        at, n = np.searchsorted(known, links.flatten().to_numpy()), times.flatten().to_numpy()
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(links).to_numpy())])
        sums = [np.diff(np.concatenate([[0], np.cumsum(n * x[at])])[ends]) for x in (best, documents)] if len(known) else [np.zeros(len(docs), np.int64)] * 2
        return pa.table([*(docs[c] for c in kept), *map(pa.array, sums)], names=schema.names)

    return aligned.groupBy("block").cogroup(wanted.groupBy("of")).applyInArrow(run, schema)


def document_token_links(spark, sf_dir: str) -> DataFrame:
    """Tokens, groups and links of every document, and how usual its links are in the corpus."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    aligned = align_texts(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    path = f"{fresh_dir(spark, 'token-links')}/aligned"
    aligned.withColumn("groups_sha256", digest).drop("text", "groups").write.parquet(path)
    return with_link_counts(spark.read.parquet(path))
