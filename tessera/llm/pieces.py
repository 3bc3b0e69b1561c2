"""SentencePiece encoding and decoding over whole Arrow columns.

No piece of a vocabulary trained on split white space goes on past a word into the next
blank, so texts are encoded word by word, each with the blanks before it, and equal
words of a batch only once.  Their text is indexed with a suffix array.  A binary search
for every piece gives the range of suffixes that begin with it, and so all places where
it occurs: the edges of a graph over positions.  Sorted by position, the edges are
relaxed for all words side by side.  The piece that ends the encoding of a prefix is the
one whose merges aren't forestalled by a merge across its border, which makes the result
that of byte-pair merging; characters without a piece become their bytes' pieces.

Defined cases: null texts count as empty and have no pieces; very long words are encoded
like others; equal rows get equal ids; U+0000 is a character like others; an empty table gives an empty result; other
columns are kept.  Decoding gives the text back exactly, apart from U+2581, which the
vocabulary uses for the blank and which comes back as one.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tessera.llm.textcolumns import with_text_columns
from tessera.llm.words import hash_spans, mix, text_bytes

_KNOWN_WORDS = 600_000
_NEVER = np.int64(1 << 40)


def ragged(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``first[i], first[i] + 1, ...``, ``counts[i]`` of them, for all i."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(first - (ends - counts), counts)


class Vocabulary:
    """A byte-pair SentencePiece model: pieces, ranks of merges, and how each piece is merged."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.n = n = model.get_piece_size()
        plain = [i for i in range(n) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        text = {i: model.id_to_piece(i).replace("▁", " ") for i in plain}
        ids = {t: i for i, t in text.items()}
        by_score = sorted((i for i in plain if len(text[i]) > 1), key=lambda i: -model.get_score(i))
        self.rank = np.zeros(n + 1, np.int64)
        self.rank[by_score] = np.arange(1, len(by_score) + 1)
        self.left, self.right = np.full(n + 1, -1), np.full(n + 1, -1)
        merges = {}
        for i in by_score:
            t = text[i]
            for k in range(1, len(t)):
                if t[:k] in ids and t[k:] in ids:
                    merges[ids[t[:k]] * n + ids[t[k:]]] = self.rank[i]
        for i in by_score:
            parts = [ids.get(c, -1) for c in text[i]]
            while len(parts) > 1:
                options = [(merges.get(a * n + b, _NEVER), k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a >= 0 <= b]
                rank, k = min(options, default=(_NEVER, 0))
                if rank == _NEVER:
                    break
                if len(parts) == 2:
                    self.left[i], self.right[i] = parts
                parts[k:k + 2] = [by_score[rank - 1]]
        whole = [i for i in plain if len(text[i]) == 1 or self.left[i] >= 0]
        self.keys = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[k] for k in self.keys.tolist()], np.int64)
        self.ids = np.array(whole)
        self.pieces = [text[i].encode() for i in whole]
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        out = [text.get(i, "").encode() for i in range(n)]
        for b, i in enumerate(self.bytes):
            out[i] = bytes([b])
        self.size = np.array([len(x) for x in out])
        self.begin = np.concatenate([[0], np.cumsum(self.size)[:-1]])
        self.data = np.frombuffer(b"".join(out), np.uint8)


class Encoder:
    """Encodes blocks of texts, and remembers the words it has seen."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.v = vocabulary
        order = sorted(range(len(vocabulary.pieces)), key=lambda k: vocabulary.pieces[k])
        pieces = [vocabulary.pieces[k] for k in order]
        self.ids = vocabulary.ids[order]
        self.length = np.array([len(p) for p in pieces])
        self.low = np.array([p[:16] for p in pieces], "S16")
        self.high = np.array([p[:16].ljust(16, b"\xff") for p in pieces], "S16")
        flat = np.frombuffer(b"".join(pieces) + bytes(8), np.uint8)
        ends = np.cumsum(self.length)
        self.hashes = hash_spans(flat, ends - self.length, ends)
        self.pairs, self.fits = np.full(1 << 20, -1, np.int64), np.zeros(1 << 20, np.bool_)
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.first, self.count, self.tokens = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _merge_free(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether piece b may follow piece a: no merge across their border comes before one that takes its sides away."""
        v, n = self.v, self.v.n
        free = np.ones(len(a), np.bool_)
        rows = np.flatnonzero((a < n) & (b < n))
        a, b = a[rows], b[rows]
        a_gone, b_gone = np.full(len(a), _NEVER), np.full(len(a), _NEVER)
        while len(rows):
            key = a * n + b
            at = np.minimum(np.searchsorted(v.keys, key), len(v.keys) - 1)
            across = np.where(v.keys[at] == key, v.merged[at], _NEVER)
            clash = (across < a_gone) & (across <= b_gone) & (across < _NEVER)
            free[rows[clash]] = False
            a_rank, b_rank = v.rank[a], v.rank[b]
            go = ~clash & ((a_rank > 0) | (b_rank > 0))
            rows, a, b, a_gone, b_gone, a_rank, b_rank = (x[go] for x in (rows, a, b, a_gone, b_gone, a_rank, b_rank))
            later = b_rank >= a_rank
            a_gone, b_gone = np.where(later, a_gone, a_rank), np.where(later, b_rank, b_gone)
            a, b = np.where(later, a, v.right[a]), np.where(later, v.left[b], b)
        return free

    def _may_follow(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        key = a * (self.v.n + 1) + b
        slot = (mix(key.astype(np.uint64)) >> np.uint64(44)).astype(np.int64)
        new = np.flatnonzero(self.pairs[slot] != key)
        found = self.fits[slot]
        if len(new):
            keys, back = np.unique(key[new], return_inverse=True)
            fits = self._merge_free(keys // (self.v.n + 1), keys % (self.v.n + 1))
            found[new] = fits[back]
            slot = (mix(keys.astype(np.uint64)) >> np.uint64(44)).astype(np.int64)
            slot, only = np.unique(slot, return_index=True)
            self.pairs[slot], self.fits[slot] = keys[only], fits[only]
        return found

    def _edges(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Begin, end and piece of all occurrences of all pieces in ``data``."""
        eight = np.ndarray(shape=(len(data) - 7,), dtype=">u8", buffer=data, strides=(1,)).astype(np.uint64)
        size = len(data) - 16
        order = np.argsort(eight[:size])
        ties = eight[order]
        same = np.zeros(size, np.bool_)
        same[1:] = ties[1:] == ties[:-1]
        same[:-1] |= same[1:]
        again = np.flatnonzero(same)
        order[again] = order[again][np.lexsort((eight[order[again] + 8], ties[again]))]
        suffixes = np.stack([eight[order], eight[order + 8]], axis=1).astype(">u8").view("S16").ravel()
        low, high = np.searchsorted(suffixes, self.low, "left"), np.searchsorted(suffixes, self.high, "right")
        count = high - low
        begin, piece = order[ragged(low, count)], np.repeat(np.arange(len(low)), count)
        end = begin + self.length[piece]
        long = np.flatnonzero(self.length[piece] > 16)
        if len(long):
            inside = end[long] <= size
            right = np.zeros(len(long), np.bool_)
            right[inside] = hash_spans(data, begin[long[inside]], end[long[inside]]) == self.hashes[piece[long[inside]]]
            keep = np.ones(len(begin), np.bool_)
            keep[long[~right]] = False
            begin, end, piece = begin[keep], end[keep], piece[keep]
        return begin, end, self.ids[piece]

    def _encode_words(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pieces of the words one after another, and how many each has."""
        length = end - start
        at = np.concatenate([[0], np.cumsum(length + 1)])
        text = np.zeros(at[-1] + 17, np.uint8)
        text[ragged(at[:-1], length)] = data[ragged(start, length)]
        a, b, piece = self._edges(text)
        lead = (text & 0xC0) != 0x80  # first bytes of characters
        lead[at[-1]:] = False
        lone = lead.copy()
        lone[at[:-1] + length] = False  # the bytes between words
        lone[a[lead[np.minimum(b, len(text) - 1)] & (self.v.rank[piece] == 0)]] = False
        lone = np.flatnonzero(lone)
        size = np.select([text[lone] < 0x80, text[lone] < 0xE0, text[lone] < 0xF0], [1, 2, 3], 4)
        a, b, piece = np.concatenate([a, lone]), np.concatenate([b, lone + size]), np.concatenate([piece, np.full(len(lone), self.v.n)])
        word = np.repeat(np.arange(len(start)), length + 1)
        depth = b - at[word[a]]
        order = np.argsort(depth, kind="stable")
        a, b, piece, depth = a[order], b[order], piece[order], depth[order]
        last, came = np.full(len(text), -1), np.zeros(len(text), np.int64)
        first = np.zeros(len(text), np.bool_)
        first[at[:-1]] = True
        bounds = np.flatnonzero(np.diff(depth, prepend=-1, append=-1))
        for low, high in zip(bounds[:-1], bounds[1:]):
            x, y, t = a[low:high], b[low:high], piece[low:high]
            before = last[x]
            ok = first[x].copy()
            inner = np.flatnonzero(~ok & (before >= 0))
            ok[inner] = self._may_follow(before[inner], t[inner])
            last[y[ok]], came[y[ok]] = t[ok], x[ok]
        spot, rows, found = at[:-1] + length, np.arange(len(start)), []
        while len(rows):
            more = spot > at[rows]
            rows, spot = rows[more], spot[more]
            found.append((rows, last[spot], spot, came[spot]))
            spot = came[spot]
        rows, tokens, b, a = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((a, rows))
        rows, tokens, a, b = rows[order], tokens[order], a[order], b[order]
        n = np.where(tokens == self.v.n, b - a, 1)
        raw = text[ragged(a, n)]
        tokens = np.repeat(tokens, n)
        return np.where(tokens == self.v.n, self.v.bytes[raw], tokens).astype(np.int32), np.bincount(np.repeat(rows, n), minlength=len(start))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' piece ids one after another, and where each text's begin."""
        texts = pc.replace_substring(texts.fill_null("").cast(pa.large_string()), "▁", " ")
        spaced = pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string())))
        data, offsets = text_bytes(spaced)
        padded = np.zeros(len(data) + 8, np.uint8)
        padded[:len(data)] = data
        # A word begins with its blanks, and line breaks, which no piece has, stand alone.
        begins = np.zeros(len(data) + 1, np.bool_)
        blank, line = data == 32, data == 10
        begins[1:-1] = (blank[1:] & ~blank[:-1]) | line[1:] | line[:-1]
        begins[offsets] = True
        start = np.flatnonzero(begins)
        start, end = start[:-1], start[1:]
        words, back = np.unique(hash_spans(padded, start, end), return_inverse=True)
        at = np.searchsorted(self.known, words)
        new = np.ones(len(words), np.bool_)
        new[at < len(self.known)] = self.known[at[at < len(self.known)]] != words[at < len(self.known)]
        if new.any():
            if len(self.known) + new.sum() > _KNOWN_WORDS:
                self.forget()
                new[:] = True
            example = np.zeros(len(words), np.int64)
            example[back] = np.arange(len(back))
            tokens, count = self._encode_words(padded, start[example[new]], end[example[new]])
            first = len(self.tokens) + np.cumsum(count) - count
            known = np.concatenate([self.known, words[new]])
            order = np.argsort(known)
            self.known = known[order]
            self.first, self.count = np.concatenate([self.first, first])[order], np.concatenate([self.count, count])[order]
            self.tokens = np.concatenate([self.tokens, tokens])
            at = np.searchsorted(self.known, words)
        slot = at[back]
        count = self.count[slot]
        total = np.concatenate([[0], np.cumsum(count)])
        return self.tokens[ragged(self.first[slot], count)], total[np.searchsorted(start, offsets)]


def decode(v: Vocabulary, tokens: np.ndarray, begin: np.ndarray) -> pa.Array:
    """The texts of piece ids; ``begin`` has where each text's begin, and the number of ids."""
    size = v.size[tokens]
    data = v.data[ragged(v.begin[tokens], size)]
    offsets = np.concatenate([[0], np.cumsum(size)])[begin]
    texts = pa.LargeStringArray.from_buffers(len(begin) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data))
    return pc.utf8_slice_codeunits(texts, 1)


def encode_texts(docs: DataFrame, model: str, text: str = "text", ids: str = "piece_ids") -> DataFrame:
    """The documents with their texts' piece ids as the array column ``ids``, and ``round_trip``: whether they decode to the text.

    Columns that the documents have under these names are replaced.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(model))

    def start() -> Callable[[pa.Array], list[pa.Array]]:
        encoder = Encoder(vocabulary.value)

        def columns(texts: pa.Array) -> list[pa.Array]:
            tokens, begin = encoder.encode(texts)
            same = pc.equal(decode(vocabulary.value, tokens, begin), texts.cast(pa.large_string()))
            return [pa.ListArray.from_arrays(pa.array(begin.astype(np.int32)), pa.array(tokens)), same]
        return columns

    return with_text_columns(docs, text, f"`{ids}` array<int>, round_trip boolean", start, 1_000_000)


def document_pieces(spark, sf_dir: str) -> DataFrame:
    """Piece ids of every document, by the vocabulary in the folder that TOKENIZER_DIR names."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).drop("text")
