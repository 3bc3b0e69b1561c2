"""Byte-pair encoding, links between two tokenizers and the filter audit, against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import bytepairs, filteraudit, tokenlinks

ODD_TEXTS = ["", " ", "a", "  two  blanks \n\n  and\tlines ", "don't we'll I'M", "w" * 3000, "   x\x1c  y\x85 z", "a\0b", "é 😀 ▁ ü", "中文 字  字", "<|endoftext|> <s>",
             "x" + " " * 500 + "y", "1234567890 ²³", "naïve  café  ", "   a"]


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts(spark, small_dir):
    found = [r["text"] for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()]
    return ODD_TEXTS + found + ODD_TEXTS[:3] + [None]


def test_merges_follow_ranks_in_any_vocabulary():
    """Made-up vocabularies, in which merges of lower rank can become possible late."""
    draw = random.Random(5)
    for _ in range(60):
        made = {bytes(draw.choices(b"abc", k=draw.randint(2, 5))) for _ in range(draw.randint(1, 25))}
        tokens = [*sorted(made, key=lambda _: draw.random()), *(bytes([b]) for b in range(256))]
        draw.shuffle(tokens)
        ranks = {token: rank for rank, token in enumerate(tokens)}
        words = [bytes(draw.choices(b"abc", k=draw.randint(1, 12))) for _ in range(30)]
        for word, ids in zip(words, bytepairs.replay_merges(words, bytepairs.Merges.of(ranks))):
            parts = [bytes([b]) for b in word]
            while True:
                options = [(ranks[a + b], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
                if not options:
                    break
                _, k = min(options)
                parts[k:k + 2] = [parts[k] + parts[k + 1]]
            assert np.frombuffer(ids, "<u4").tolist() == [ranks[part] for part in parts]


def test_ids_equal_the_library_and_decode_to_the_text(spark, texts, empty):
    import tiktoken

    path = tokenizer("byte_bpe_50k.tiktoken")
    model = tiktoken.Encoding("same", pat_str=bytepairs.WORDS, mergeable_ranks=bytepairs.read_ranks(path), special_tokens={})
    docs = spark.createDataFrame([(k, text, "kept") for k, text in enumerate(texts)], "doc_id int, text string, Token_IDs string")
    found = bytepairs.encode_texts(docs, path)
    assert found.columns == ["doc_id", "text", "token_ids"]
    for row in found.withColumns({"back": bytepairs.decoder(spark, path)("token_ids"), "digest": bytepairs.ids_sha256("token_ids")}).collect():
        text = row["text"] or ""
        assert row["token_ids"] == model.encode_ordinary(text), repr(text[:50])
        assert bytes(row["back"]).decode() == text
        assert row["digest"] == hashlib.sha256(np.array(row["token_ids"], "<u4").tobytes()).hexdigest()
    assert bytepairs.encode_texts(empty, path).count() == 0


def plain_links(texts):
    """Groups and links of every text, token by token, with the libraries' own encodings of whole texts."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=tokenizer("piece_bpe_32k.model"))
    data = {i: token for token, i in tokenlinks.byte_level_ranks(tokenizer("byte_bpe_50k.json")).items()}
    found = []
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        pieces = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, second.id_to_piece(b))]
        if b"".join(pieces) != f" {text}".encode() or not text:
            found.append((0, 0, [], Counter()))
            continue
        ends = [np.cumsum([len(data[i]) for i in a]), np.cumsum([len(p) for p in pieces])]
        groups, i, j = [], 0, 0
        for end in sorted(set(ends[0].tolist()) & set(ends[1].tolist())):
            to, on = np.searchsorted(ends[0], end) + 1, np.searchsorted(ends[1], end) + 1
            groups.append((a[i:to], b[j:on]))
            i, j = to, on
        found.append((len(a), len(b), groups, Counter(pair for group in groups for pair in product(*group))))
    return found


def test_links_and_their_counts_equal_a_plain_alignment(spark, texts, empty, tmp_path, monkeypatch):
    monkeypatch.setattr(tokenlinks, "TEXT_BLOCKS", 1)
    docs = spark.createDataFrame([(k, text, "clash") for k, text in enumerate(texts)], "doc_id int, text string, links string").repartition(5)
    models = tokenizer("byte_bpe_50k.json"), tokenizer("piece_bpe_32k.model")
    tokenlinks.align_texts(docs, *models).write.parquet(str(tmp_path / "aligned"))
    found = {r["doc_id"]: r for r in tokenlinks.with_link_counts(spark.read.parquet(str(tmp_path / "aligned"))).collect()}
    plain = plain_links(texts)
    documents = Counter(pair for *_, links in plain for pair in links)
    most = Counter()
    for (a, _), n in documents.items():
        most[a] = max(most[a], n)
    assert len(found) == len(texts)
    for k, (n_a, n_b, groups, links) in enumerate(plain):
        row = found[k]
        assert (row["n_a"], row["n_b"], row["n_groups"], row["n_links"]) == (n_a, n_b, len(groups), sum(links.values())), repr(texts[k])
        assert row["groups"] == ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert row["count_sum"] == sum(n * documents[pair] for pair, n in links.items())
        assert row["n_best"] == sum(n for pair, n in links.items() if documents[pair] == most[pair[0]])
    assert tokenlinks.align_texts(empty, *models).count() == 0


def test_audit_equals_every_order_applied_to_the_rows(spark):
    """Made up: null and repeated ids, copies across sources, and labels that repeat."""
    long = " ".join(f"w{k}" for k in range(250))
    rows = [(1, long, "x"), (2, long, "y"), (2, long, "y"), (3, long, None), (None, long, "x"), (4, None, "x"), (5, "", "x"), (6, "a " * 300, "x"), (7, long + " & CO", "x"),
            (8, long.upper(), "x"), (9, long.upper() + " #", "y"), (10, "a b " * 210, "y"), (None, None, None)]
    labels = [(1, 1, 0), (2, 1, None), (2, None, 1), (6, 0, 1), (7, 1, 1), (None, 1, 1), (8, 1, 0), (99, 1, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("failures", F.lit("clash"))
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    found = {(r["part"], r["filter_order"], r["step"]): r for r in filteraudit.audit(filteraudit.filter_cells(docs, marks, docs["source"]), "ABCDE").collect()}

    def failed(doc_id, text):
        text = text or ""
        words = [w for w in text.replace("\n", " ").split(" ") if w]
        copies = [i for i, other, _ in rows if i is not None and doc_id is not None and i < doc_id and (other or "") == text]
        return {name for name, fails in zip("ABCDE", (len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text),
                                                      bool(set(text) & set("#$%&*|")), bool(copies))) if fails}

    tested = [(source or "", failed(i, text), any(i is not None and a == i and q == 1 for a, q, _ in labels), any(i is not None and a == i and t == 1 for a, _, t in labels))
              for i, text, source in rows]
    parts = {part for part, *_ in tested}
    assert len(found) == len(parts) * 600
    shapley = Counter()
    for part, order in product(parts, permutations("ABCDE")):
        left = all_rows = [t for t in tested if t[0] == part]
        for step, name in enumerate(order, 1):
            row = found[part, "".join(order), step]
            gone = [t for t in left if name in t[1]]
            left = [t for t in left if name not in t[1]]
            shapley[part, name] += len(gone)
            assert (row["kept"], row["removed"]) == (len(left), len(gone))
            assert row["redundant"] == sum(name in t[1] for t in all_rows) - len(gone)
            assert row["unique_fails"] == sum(t[1] == {name} for t in all_rows)
            assert (row["good_lost"], row["toxic_lost"]) == (sum(t[2] for t in gone), sum(t[3] for t in gone))
    assert all(row["shapley"] == shapley[part, order[step - 1]] for (part, order, step), row in found.items())
    assert filteraudit.audit(filteraudit.filter_cells(docs.where("false"), marks, docs["source"]), "ABCDE").count() == 0
