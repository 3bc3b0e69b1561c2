"""Personal data, and the terms that give it away.

Patterns find e-mail and IP addresses, card and phone numbers.  Each value found is a
protected entity.  A term that keeps standing in the same lines as one entity reveals it,
also where the entity itself isn't named.  Over the corpus, the share of a term's lines
that name the entity, against the share of all lines that do, is the information that the
term discloses; terms over the thresholds are spans too.  :func:`sanitise` replaces all
spans by their kind.  Lines that repeat count once, so copies of a document disclose nothing new.

Everything is built-in Spark functions.

Defined cases: null texts are empty; spans count characters, ends are exclusive; spans of
different kinds may overlap; very long runs of digits or letters are read once; repeated
rows are reported for each; a table without entities has no terms; other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.joins import sent
from tessera.session import shared_dir

#: Kinds in their order, with what every match holds and its pattern. Possessive repeats and the
#: conditions before them change no match; they keep long runs of characters linear.
KINDS = {
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (".", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": ("", r"[0-9](?:[\x20-]?[0-9])++"),
    "phone": ("+", r"\+[0-9][\x20().0-9-]+[0-9]"),
}
TERM = "term"
#: A term needs so many different lines with the entity, this share of its lines, and so many bits.
MIN_LINES = 5
MIN_SHARE = 0.5
MIN_BITS = 6.0

SPANS = "array<struct<kind:int,start:int,end:int>>"


def _luhn(digits: Column) -> Column:
    """Whether the last digit checks the others."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0)))
    return F.aggregate(each, F.lit(0), lambda a, x: a + x) % 10 == 0


def _holds(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike(r"^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(8, 15)


def _matches(text: Column, kind: str) -> Column:
    """``(kind, start, end, value)`` of the kind's matches that hold, in order."""
    number = list(KINDS).index(kind)
    sign, pattern = KINDS[kind]
    pairs = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"), F.transform(F.split(text, pattern), lambda x: F.length(x)).alias("gap"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<kind:int,start:int,end:int,value:string>>").alias("found"))

    def step(a: Column, x: Column) -> Column:
        begin = a["at"] + x["gap"]
        end = begin + F.coalesce(F.length(x["match"]), F.lit(0))
        span = F.struct(F.lit(number).alias("kind"), begin.alias("start"), end.alias("end"), x["match"].alias("value"))
        return F.struct(end.alias("at"), F.when(x["match"].isNotNull() & _holds(kind, x["match"]), F.concat(a["found"], F.array(span))).otherwise(a["found"]).alias("found"))

    found = F.aggregate(pairs, start, step, lambda a: a["found"])
    likely = {"card": text.rlike(r"(?:[0-9][\x20-]?){15}[0-9]"), "ip": text.rlike(r"[0-9]\.[0-9]")}.get(kind, F.contains(text, F.lit(sign)))
    return F.when(likely, found).otherwise(F.array().cast("array<struct<kind:int,start:int,end:int,value:string>>"))


def find_entities(text: Column) -> Column:
    """``(kind, start, end, value)`` of all personal data in a text, by kind, then by start."""
    return F.concat(*(_matches(text, kind) for kind in KINDS))


def _terms(line: Column) -> Column:
    """The line's different words of three letters or more, in lower case and without marks around them."""
    return F.array_distinct(F.regexp_extract_all(F.lower(line), F.lit(r"(?<![\p{L}0-9@.])\p{L}{3,}+(?![\p{L}0-9@])"), F.lit(0)))


def revealing_terms(found: DataFrame) -> DataFrame:
    """``(term)`` of all words that disclose an entity, from ``found(text, entities)``."""
    lines = found.where(F.size("entities") > 0).select(F.explode(F.split("text", "\n")).alias("line"))
    named = lines.select("line", find_entities(F.col("line")).alias("entities")).where(F.size("entities") > 0)
    named = named.groupBy(F.xxhash64("line").alias("key")).agg(F.any_value("line").alias("line"), F.any_value("entities").alias("entities"))
    entities = named.select("line", F.explode(F.array_distinct(F.transform("entities", lambda e: e["value"]))).alias("entity"))
    often = entities.groupBy("entity").agg(F.count(F.lit(1)).alias("entity_lines")).where(F.col("entity_lines") >= MIN_LINES)
    both = entities.join(often, "entity").select("entity", "entity_lines", F.explode(_terms(F.col("line"))).alias("term"))
    both = both.groupBy("entity", "entity_lines", "term").count().where(F.col("count") >= MIN_LINES)
    # A term's lines that name any entity are among its lines, so most terms fail by them alone.
    by_any = named.select(F.explode(_terms(F.col("line"))).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("named_lines"))
    both = both.join(by_any, "term").where(F.col("count") >= MIN_SHARE * F.col("named_lines")).drop("named_lines").checkpoint()
    if both.isEmpty():
        return both.select("term")
    everywhere = found.select(F.explode(F.split("text", "\n")).alias("line")).select(F.xxhash64("line").alias("key"), F.explode(_terms(F.col("line"))).alias("term"))
    terms = both.select("term").distinct().checkpoint()
    everywhere = everywhere.join(sent(terms) or terms, "term", "left_semi").distinct().groupBy("term").agg(F.count(F.lit(1)).alias("term_lines"))
    n_lines = found.agg(F.sum(F.size(F.split("text", "\n")))).first()[0]
    share = F.col("count") / F.col("term_lines")
    bits = F.log2(share / (F.col("entity_lines") / F.lit(n_lines)))
    return both.join(everywhere, "term").where((share >= MIN_SHARE) & (bits >= MIN_BITS)).select("term").distinct()


def _term_spans(found: DataFrame, terms: DataFrame) -> DataFrame:
    """``(digest, terms)``: the spans of revealing terms in each different text that has some."""
    words = lambda texts: texts.select("digest", F.posexplode(F.split("text", r"(?<=[^\p{L}])|(?=[^\p{L}])")).alias("place", "word")).withColumn("term", F.lower("word"))
    hit = words(found).join(sent(terms) or terms, "term", "left_semi").select("digest").distinct().checkpoint()
    once = found.select("digest", "text").join(sent(hit) or hit, "digest", "left_semi").dropDuplicates(["digest"])
    near = words(once).withColumn("end", F.expr("int(sum(length(word)) OVER (PARTITION BY digest ORDER BY place))")).join(terms, "term")
    span = F.struct(F.lit(len(KINDS)).alias("kind"), (F.col("end") - F.length("word")).alias("start"), F.col("end"))
    return near.groupBy("digest").agg(F.sort_array(F.collect_list(span)).cast(SPANS).alias("terms"))


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, text, entities, terms)``: each text with the spans of its entities and of revealing terms."""
    shared_dir(docs.sparkSession)
    found = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = found.withColumn("entities", find_entities(F.col("text")))
    terms = revealing_terms(found).checkpoint()
    none = F.array().cast(SPANS)
    if terms.isEmpty():
        return found.withColumn("terms", none)
    found = found.withColumn("digest", F.sha2("text", 256))
    spans = _term_spans(found, terms).checkpoint()
    return found.join(spans, "digest", "left").select("doc_id", "text", "entities", F.coalesce("terms", none).alias("terms"))


def sanitise(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, text)`` with every span replaced by its kind; of spans that overlap, the first and longest counts."""
    found = find_personal_data(docs, doc_id, text)
    names = F.array(*(F.lit(f"[{k}]") for k in [*KINDS, TERM]))
    plain = F.transform("entities", lambda e: F.struct(e["start"].alias("start"), (-e["end"]).alias("last"), e["kind"].alias("kind")))
    spans = F.sort_array(F.concat(plain, F.transform("terms", lambda e: F.struct(e["start"].alias("start"), (-e["end"]).alias("last"), e["kind"].alias("kind")))))
    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(a: Column, s: Column) -> Column:
        longer = F.concat(a["out"], F.substring(F.col("text"), a["at"] + 1, s["start"] - a["at"]), names[s["kind"]])
        return F.when(s["start"] >= a["at"], F.struct((-s["last"]).alias("at"), longer.alias("out"))).otherwise(a)

    clean = F.aggregate(spans, begin, step, lambda a: F.concat(a["out"], F.substring(F.col("text"), a["at"] + 1, F.length("text"))))
    return found.select("doc_id", clean.alias("text"))


def span_report(found: DataFrame) -> DataFrame:
    """Counts by kind, and all spans as text, of :func:`find_personal_data`'s rows."""
    names = F.array(*(F.lit(k) for k in [*KINDS, TERM]))
    written = lambda spans: F.array_join(F.transform(spans, lambda e: F.concat_ws(":", names[e["kind"]], e["start"], e["end"])), ",")
    of_kind = lambda k: F.size(F.filter("entities", lambda e: e["kind"] == k)).cast("long")
    counts = [of_kind(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)]
    base, terms = written(F.col("entities")), written(F.col("terms"))
    return found.select("doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), F.concat_ws(",", F.nullif(base, F.lit("")), F.nullif(terms, F.lit(""))).alias("spans"))


def document_personal_data(spark, sf_dir: str) -> DataFrame:
    """Personal data and revealing terms in every document."""
    return span_report(find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet")))
