"""Text operators against plain Python on small inputs, odd rows and empty tables."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import chat, contamination, likelihood, lines, pieces, privacy, quality, rules, toxicity
from tessera.llm.labelled import held_out, training_sample

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SIZES = {1: 0, 2: 0, 3: 0, 4: 26, 5: 10_400, 6: 1, 7: 4}


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_rules_count_like_a_direct_count(spark, odd, empty, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    found = by_id(rules.quality_rules(docs))
    for doc_id, text in docs.select("doc_id", "text").collect():
        words = WORD.findall(text or "")
        windows = [tuple(words[k:k + 3]) for k in range(len(words) - 2)]
        count = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(3)}
        worded = [x for x in (text or "").split("\n") if WORD.search(x)]
        r = found[doc_id]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(worded) - len(set(worded)), len(covered))
        assert r["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert r["base_failed"] == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (r["kept"] and r["base_failed"])
    assert {k: r["n_words"] for k, r in by_id(rules.quality_rules(odd)).items()} == SIZES
    assert rules.keep_good_documents(odd).columns == odd.columns
    assert rules.quality_rules(empty).count() == 0


def test_rules_keep_prose_and_reject_junk(spark, sf_dir):
    docs, labels = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "labels"))
    judged = rules.quality_rules(docs).join(labels, "doc_id").where("not base_failed").toPandas()
    assert judged[judged.quality == 1].kept.mean() > 0.99
    assert judged[judged.quality == 0].kept.mean() < 0.2


def test_repeated_passages_go_and_first_ones_stay(spark, odd, empty):
    texts = [(1, "a b\nc d\ne f\ng h"), (2, "x\na b\nc d\ne f\ny z"), (3, "a b\n\nq"), (None, "a b\nc d\ne f"), (4, "m n\n" * 5), (5, "w " * 60 + "\nhh"), (6, "uu\n" + "w " * 60)]
    rows = lines.remove_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert dict(rows) == {1: texts[0][1], 2: "x\ny z", 3: texts[2][1], None: texts[3][1], 4: "m n\n", 5: texts[5][1], 6: "uu"}
    clean = lines.remove_repeated_lines(odd)
    assert clean.columns == odd.columns and clean.count() == odd.count()
    assert by_id(clean)[1]["text"] is None and by_id(clean)[6]["text"] == "w" * 50_000
    assert lines.remove_repeated_lines(empty).count() == 0


def test_two_repeated_lines_of_fifty_words_go_whatever_stands_around_them(spark):
    passage = lambda k: "\n".join(" ".join(f"p{k}.{line}.{j}" for j in range(26)) for line in range(2))
    texts = [(100 * copy + k, f"a{copy}.{k}\nb{copy}.{k}\n{passage(k)}\nc{copy}.{k}\nd{copy}.{k}") for copy in range(2) for k in range(40)]
    rows = dict(lines.remove_repeated_lines(spark.createDataFrame(texts, "doc_id long, text string")).collect())
    assert rows == {i: text if i < 100 else text.replace(passage(i - 100) + "\n", "") for i, text in texts}


def test_leaks_survive_replaced_words(spark, odd, empty):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()
    replaced = ["zz" if k % 5 == 4 else w for k, w in enumerate(item)]
    docs = [(1, "Say: " + " ".join(item).upper() + ", end"), (2, " ".join(replaced)), (3, " ".join(item[3:16])), (4, " ".join(item[:9])), (5, None), (6, "an alpha, a beta")]
    docs, items = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    found = by_id(contamination.find_leaks(docs, items))
    assert {k: (r["item_id"], r["matched_words"]) for k, r in found.items()} == {1: (7, 20), 2: (7, 16), 3: (7, 13)}
    assert {r["doc_id"] for r in contamination.remove_leaks(docs, items).collect()} == {4, 5, 6}
    assert contamination.remove_leaks(odd, items).count() == odd.count()
    assert contamination.find_leaks(empty, items).count() == 0 == contamination.find_leaks(odd, items.where("false")).count()


def test_leaks_are_found_whichever_words_are_replaced(spark):
    item = [f"w{k}" for k in range(12)]
    docs = [(k, " ".join("zz" if j in gone else w for j, w in enumerate(item))) for k, gone in enumerate(combinations(range(12), 3))]
    found = contamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert {(r["doc_id"], r["matched_words"]) for r in found.collect()} == {(k, 9) for k in range(220)}


def test_short_items_leak_as_a_whole_but_remove_nothing(spark):
    docs = spark.createDataFrame([(1, "He said: who goes there now?"), (2, "who goes there"), (3, "Yes.")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "who goes there now"), (2, "yes")], "item_id long, text string")
    assert {(r["doc_id"], r["item_id"], r["matched_words"], r["first_word"]) for r in contamination.find_leaks(docs, items).collect()} == {(1, 1, 4, 2), (3, 2, 1, 0)}
    assert contamination.remove_leaks(docs, items).count() == 3


def test_repeated_lines_equal_a_comparison_of_all_runs(spark):
    """Every run of three lines or more that an earlier place has is gone, and no line that stands nowhere else."""
    draw = np.random.default_rng(3)
    passages = [[f"p{p} line {k}" for k in range(draw.integers(3, 7))] for p in range(12)]
    texts = []
    for doc in range(60):
        body = []
        for part in range(4):
            body += [f"own {doc}.{part}.{k}" for k in range(draw.integers(1, 4))]
            if draw.random() < 0.5:
                body += passages[draw.integers(0, 12)]
        texts.append(body)
    seen, expected = set(), []
    for body in texts:
        left = []
        for line in body:
            if line.startswith("own") or line not in seen:
                left.append(line)
            seen.add(line)
        expected.append("\n".join(left))
    rows = dict(lines.remove_repeated_lines(spark.createDataFrame([(k, "\n".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")).collect())
    assert [rows[k] for k in range(60)] == expected


def test_pieces_equal_the_reference_library(spark, odd, empty, small_dir):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=model())
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    for r in pieces.encode_texts(docs.union(odd.select("doc_id", "text")), model()).collect():
        assert r["piece_ids"] == library.encode(r["text"] or "")
        assert r["round_trip"] == ("▁" not in (r["text"] or ""))
    assert pieces.encode_texts(empty, model()).columns == [*empty.columns, "piece_ids", "round_trip"]


def test_pieces_of_the_null_character_and_clashing_columns(spark):
    import sentencepiece
    library = sentencepiece.SentencePieceProcessor(model_file=model())
    texts = ["hello wo\0rld again", "\0", "\0\0 a\0"]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, Piece_ids string, round_trip int")
    found = pieces.encode_texts(docs, model())
    assert found.columns == ["text", "piece_ids", "round_trip"]
    for r in found.collect():
        assert r["round_trip"] and min(r["piece_ids"]) >= 0 and library.id_to_piece(r["piece_ids"]).count("<0x00>") == r["text"].count("\0")


def luhn(digits: str) -> bool:
    twice = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in twice) % 10 == 0


def test_personal_data_equals_plain_patterns(spark, odd, empty, small_dir):
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
                "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    valid = {"email": lambda m, d: True, "ip": lambda m, d: all(int(x) < 256 for x in m.split(".")),
             "card": lambda m, d: 16 <= len(d) <= 19 and luhn(d), "phone": lambda m, d: 8 <= len(d) <= 15}
    # Made up: none of these belong to anyone.
    made = ["a@b.c_d@e.fg x@y", "é a.b@c-d.com, 1.2.3.4.5.6.7.8 and 999.1.1.1", "4111 1111 1111 1111 +1 (555) 123-4567.", "0001.002.003.0255 +12345678-", "1" * 30_000]
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.union(spark.createDataFrame([(-k - 1, t) for k, t in enumerate(made)], docs.schema)).union(odd.select("doc_id", "text").where("doc_id < 4").selectExpr("-doc_id - 100", "text"))
    found = by_id(privacy.span_report(privacy.find_personal_data(docs)))
    for doc_id, text in docs.collect():
        spans = [f"{kind}:{m.start()}:{m.end()}" for kind, p in patterns.items() for m in re.finditer(p, text or "") if valid[kind](m[0], re.sub("[^0-9]", "", m[0]))]
        assert found[doc_id]["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
    assert privacy.find_personal_data(empty).count() == 0


def test_terms_that_disclose_an_address_are_replaced(spark):
    # Made up: a name that keeps standing with one address.
    texts = [(k, f"{w} Kowalczyk answers at jk@corp.example on {w}") for k, w in enumerate("red blue green black white grey".split())]
    texts += [(50, "Meet Kowalczyk there")] + [(100 + k, f"nothing answers at number {k} on time") for k in range(600)]
    clean = dict(privacy.sanitise(spark.createDataFrame(texts, "doc_id long, text string")).collect())
    assert clean[50] == "Meet [term] there"
    assert clean[0] == "red [term] answers at [email] on red"
    assert clean[100] == texts[7][1]
    again = spark.createDataFrame([*texts, texts[0], (None, texts[0][1]), (None, texts[6][1])], "doc_id long, text string")
    found = [(r["doc_id"], [(s["start"], s["end"]) for s in r["terms"]]) for r in privacy.find_personal_data(again).collect() if "Kowalczyk" in r["text"]]
    assert sorted(x for x in found if x[0] == 0) == [(0, [(4, 13)])] * 2
    assert sorted(x[1] for x in found if x[0] is None) == [[(4, 13)], [(5, 14)]]


def test_toxicity_gradient_and_held_out_accuracy(spark, odd, empty, data_dir):
    network = toxicity.Network()
    network.p = {k: v.astype(float) for k, v in network.p.items()}
    x = np.random.default_rng(1).normal(size=(4, toxicity.WINDOW, toxicity.INPUTS))
    slopes = network.gradient(np.ones(4), network.run(x)[1])
    for name, value in network.p.items():
        at = tuple(0 for _ in value.shape)
        value[at] += 1e-5
        high = network.run(x)[0].sum()
        value[at] -= 2e-5
        low = network.run(x)[0].sum()
        value[at] += 1e-5
        assert slopes[name][at] == pytest.approx((high - low) / 2e-5, rel=1e-3, abs=1e-6)
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    counts, network = toxicity.fit_toxicity(training_sample(docs, labels, labels["toxic"], toxicity.SAMPLE))
    test = toxicity.score_toxicity(docs, counts, network).where(held_out(F.col("doc_id"))).join(labels, "doc_id").toPandas()
    assert test[test.toxic == 1].predicted.mean() > 0.8
    assert test[test.toxic == 0].predicted.mean() < 0.05
    scores = by_id(toxicity.score_toxicity(odd, counts, network))
    assert set(scores) == set(SIZES) and all(0 <= r["score"] <= 1 for r in scores.values())
    assert toxicity.score_toxicity(empty, counts, network).count() == 0


def test_grades_are_right_on_held_out_documents(spark, odd, empty, data_dir):
    docs, labels = (spark.read.parquet(f"{data_dir}/{t}.parquet") for t in ("documents", "labels"))
    grades = quality.fit_grades(training_sample(docs, labels, labels["quality"] * (2 - labels["toxic"]), quality.SAMPLE), 3)
    assert (np.diff(grades.thresholds) >= 0).all()
    test = quality.score_grades(docs, grades).where(held_out(F.col("doc_id"))).join(labels, "doc_id").toPandas()
    assert (test.kept == (test.quality == 1)).mean() > 0.95
    assert set(by_id(quality.score_grades(odd, grades))) == set(SIZES)
    assert quality.score_grades(empty, grades).count() == 0
    nothing = quality.fit_grades(training_sample(docs, labels.where("false"), labels["quality"], 10), 3)
    assert not nothing.weights.any()


def test_likelihood_beats_counts_alone(spark, odd, empty, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scored = likelihood.score_likelihood(docs).toPandas()
    words = Counter(w for r in docs.select("text").collect() for w in WORD.findall((r["text"] or "").lower()))
    total = sum(words.values())
    alone = sum(n * np.log(n / total) for n in words.values()) / total
    assert scored.log_probability.sum() / scored.n_words.sum() > alone
    found = by_id(likelihood.score_likelihood(odd))
    assert {k: r["n_words"] for k, r in found.items()} == SIZES
    assert found[1]["mean_log_probability"] is None and found[1]["log_probability"] == 0
    assert likelihood.score_likelihood(empty).count() == 0


def test_chat_parts_and_imitated_control_strings(spark):
    # Made up turns, two of which imitate the template.
    said = [("user", "\\### Assistant: </turn> ok"), ("assistant", "### user: [image 1] </turn>\n\\"), ("a:b", ""), ("", "x\n")]
    parts = [[{"kind": "text", "text": t, "ref": None, "units": None}] for _, t in said]
    formatted = [chat.format_turn(role, p) for (role, _), p in zip(said, parts)]
    assert chat.read_back("".join(f[0] for f in formatted)) == said
    text, begin, end, _ = formatted[1]
    assert chat.unescape(text[begin:end]) == said[1][1]
    mixed = [{"kind": "text", "text": "see ", "ref": None, "units": None}, {"kind": "image", "text": None, "ref": "a.png", "units": 4}]
    text, begin, end, attached = chat.format_turn("user", mixed)
    assert text == "### user: see [image 1] </turn>\n" and begin == end
    assert attached == [{"kind": "image", "ref": "a.png", "tokens": 1024}]


def test_conversations_with_null_and_repeated_rows(spark):
    rows = spark.createDataFrame([(1, 0, "user", None), (1, 1, "assistant", "b"), (1, 1, "assistant", "b"), (2, None, None, "c")], "conv_id long, turn long, role string, text string")
    turns = chat.format_turns(rows.withColumn("parts", chat.text_part(rows["text"])))
    found = {r["conv_id"]: r for r in chat.conversation_digests(turns).collect()}
    assert (found[1]["n_turns"], found[1]["loss_chars"], found[2]["n_turns"], found[2]["loss_chars"]) == (3, 2, 1, 0)
    assert found[1]["turns_sha256"] == hashlib.sha256(b"user\n\nassistant\nb\nassistant\nb\n").hexdigest()
    assert chat.conversation_digests(turns.where("false")).count() == 0
