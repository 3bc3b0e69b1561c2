"""Quality rules: repetition counts and divergence from each language's usual text.

A document is compared with its language in two histograms: classes of
characters (lower case, upper case, digits, symbols, other marks) and the words
that are common in the language.  The Jensen-Shannon distance between the
document's histogram and the language's, taken over all documents, tells prose
from symbol noise, shouting, tables and word salad.  Short documents say too
little for a histogram and are not judged by it.

Everything is built-in Spark functions inside one row, apart from the pass that
counts the languages' words.

Defined cases: a null or empty text has no words and fails the base rule; a null
language counts as a language of its own; languages with few documents share one
pooled reference; repeated rows are judged one by one; extra columns are ignored
by :func:`quality_rules` and carried through by :func:`keep_good_documents`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: A language has a reference of its own from this share of the documents on, so there are at most 1,000.
LANGUAGE_SHARE = 0.001
#: Words that make up this share of a language's words are common: at most 200 of them.
COMMON_SHARE = 0.005
#: Histograms of fewer words or characters than these are not compared.
MIN_HISTOGRAM_WORDS = 100
MIN_HISTOGRAM_CHARS = 300
#: Largest distances (0 same, 1 nothing in common) that a kept document may have.
MAX_CLASS_DISTANCE = 0.3
MAX_WORD_DISTANCE = 0.3

POOLED = "*"


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def split_words(text: Column) -> Column:
    trimmed = F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, BLANKS))


def _repeated_words(words: Column) -> Column:
    """Words covered by three-word windows that occur at least twice in the text."""
    def windows(h: Column) -> Column:
        starts = F.slice(h, 1, F.greatest(F.size(h) - 2, F.lit(0)))
        return F.transform(starts, lambda x, i: F.xxhash64(x, h[i + 1], h[i + 2]))

    def repeated(s: Column) -> Column:
        return F.array_distinct(F.filter(s, lambda x, i: (i > 0) & (x == F.get(s, i - 1))))

    def from_sorted(h: Column) -> Column:
        ordered = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        twice = _bind(ordered, lambda s: F.filter(s, lambda x, k: F.coalesce(F.get(s, k - 1)["h"] == x["h"], F.lit(False))
                                                  | F.coalesce(F.get(s, k + 1)["h"] == x["h"], F.lit(False))))
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    def from_few(h: Column, few: Column) -> Column:
        return F.filter(F.transform(h, lambda x, i: F.when(F.array_contains(few, x), i)), lambda i: i.isNotNull())

    def covered(h: Column) -> Column:
        start = F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n"))
        places = _bind(_bind(F.sort_array(h), repeated), lambda few: F.when(F.size(few) <= 16, from_few(h, few)).otherwise(from_sorted(h)))
        return F.aggregate(places, start, lambda a, p: F.struct(p.alias("last"), (a["n"] + F.least(F.lit(3), p - a["last"])).alias("n")), lambda a: a["n"])

    return _bind(_bind(F.transform(words, lambda w: F.xxhash64(w)), windows),
                 lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)))


def _class_counts(text: Column, word_chars: Column) -> Column:
    """Lower-case letters, upper-case letters, digits, symbols and other marks."""
    def counts(marks: Column) -> Column:
        upper, digits, symbols = (F.length(marks) - F.length(F.regexp_replace(marks, p, "")) for p in (r"\p{Lu}+", r"\p{Nd}+", SYMBOLS + "+"))
        return F.array(word_chars - F.length(marks), upper, digits, symbols, F.length(marks) - upper - digits - symbols)

    return _bind(F.regexp_replace(text, r"[a-z\x20\x09-\x0D\p{Ll}]+", ""), counts)


def _shares(counts: Column) -> Column:
    return _bind(F.greatest(F.aggregate(counts, F.lit(0).cast("long"), lambda a, x: a + x), F.lit(1)), lambda n: F.transform(counts, lambda x: x / n))


def _distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance (base 2) of two histograms, each of shares that sum to 1."""
    term = lambda x, m: F.when(x > 0, x * F.log2(x / m)).otherwise(0.0)
    parts = F.zip_with(p, q, lambda x, y: (term(x, (x + y) / 2) + term(y, (x + y) / 2)) / 2)
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda a, x: a + x), F.lit(0.0)))


def _group(docs: DataFrame, lang: str) -> Column:
    """The document's language if it is large enough for a reference of its own, else the pooled group."""
    sizes = docs.groupBy(F.coalesce(F.col(lang), F.lit("")).alias("lang")).count()
    total = sizes.agg(F.sum("count")).first()[0] or 0
    large = [r["lang"] for r in sizes.where(F.col("count") >= LANGUAGE_SHARE * total).select("lang").collect()]
    own = F.coalesce(F.col(lang), F.lit(""))
    return F.when(own.isin(large), own).otherwise(POOLED)


def language_references(docs: DataFrame, text: str, group: Column) -> DataFrame:
    """``(lang, classes, common, shares)`` of every group of languages, over all its documents.

    ``classes`` are the shares of the character classes, ``common`` the common words
    in code-point order, ``longest`` the length of the longest of them and ``shares``
    their shares, the last for all other words.
    """
    rows = docs.select(group.alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("words", split_words(F.col("text")))
    words = rows.select("lang", F.explode("words").alias("word")).groupBy("lang", "word").count()
    rows = rows.select("lang", F.size("words").alias("n"), _class_counts(F.col("text"), F.length(F.array_join("words", ""))).alias("c"))
    classes = rows.groupBy("lang").agg(F.sum("n").alias("all_words"), F.array(*(F.sum(F.col("c")[i]) for i in range(5))).alias("c"))
    classes = classes.select("lang", "all_words", _bind(F.col("c"), _shares).alias("classes"))
    common = (words.join(F.broadcast(classes.select("lang", "all_words")), "lang")
              .where(F.col("count") >= COMMON_SHARE * F.col("all_words"))
              .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("word", (F.col("count") / F.col("all_words")).alias("share")))).alias("w")))
    shares = F.transform("w", lambda x: x["share"])
    rest = F.greatest(1 - F.aggregate(shares, F.lit(0.0), lambda a, x: a + x), F.lit(0.0))
    return (classes.join(common, "lang", "left").withColumn("w", F.coalesce("w", F.array().cast("array<struct<word:string,share:double>>")))
            .select("lang", "classes", F.transform("w", lambda x: x["word"]).alias("common"),
                    F.array_max(F.transform("w", lambda x: F.length(x["word"]))).alias("longest"), F.concat(shares, F.array(rest)).alias("shares")))


def _judged(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """The documents' rows as ``row``, with ``found``: their counts and distances."""
    group = _group(docs, lang)
    references = language_references(docs, text, group)
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"), group.alias("lang"))
    whole = F.col("text")
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def common_words(words: Column) -> Column:
        found = F.filter(words, lambda w: (F.length(w) <= F.col("longest")) & F.array_contains("common", w))
        return _bind(found, lambda f: F.concat(F.transform("common", lambda c: F.size(F.filter(f, lambda w: w == c))), F.array(F.size(words) - F.size(f))))

    def measures(words: Column) -> Column:
        chars = F.length(F.array_join(words, ""))
        return F.struct(
            F.size(words).cast("long").alias("n_words"), _bind(chars, lambda n: F.struct(n.alias("n"), _class_counts(whole, n).alias("counts"))).alias("chars"),
            _bind(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
            F.when(F.size(words) >= MIN_HISTOGRAM_WORDS, _distance(_bind(common_words(words), _shares), F.col("shares"))).alias("word_distance"))

    rows = rows.join(F.broadcast(references), "lang", "left").select("row", "classes", _bind(split_words(whole), measures).alias("m"))
    rows = rows.select(
        "row", "m.n_words", F.col("m.chars.n").cast("long").alias("word_chars"), F.col("m.chars.counts")[3].cast("long").alias("n_symbols"),
        "m.n_dup_lines", "m.n_repeat_words", "m.word_distance",
        F.when(F.col("m.chars.n") >= MIN_HISTOGRAM_CHARS, _distance(_bind(F.col("m.chars.counts"), _shares), F.col("classes"))).alias("class_distance"))
    rows = rows.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))
    usual = (F.coalesce("class_distance", F.lit(0.0)) <= MAX_CLASS_DISTANCE) & (F.coalesce("word_distance", F.lit(0.0)) <= MAX_WORD_DISTANCE)
    return rows.withColumn("kept", ~F.col("base_failed") & usual)


def quality_rules(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> DataFrame:
    """Counts, distances (null where the text is too short to compare) and verdict of every document."""
    return _judged(docs, text, lang).select(
        F.col("row")[doc_id].alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "class_distance", "word_distance")


def keep_good_documents(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The documents that pass the rules, with their own columns."""
    return _judged(docs, text, lang).where("kept").select("row.*")


def document_quality_rules(spark, sf_dir: str) -> DataFrame:
    """Apply the quality rules to every document."""
    return quality_rules(spark.read.parquet(f"{sf_dir}/documents.parquet"))
