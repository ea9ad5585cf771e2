"""Personal data in texts, and words that give away whose data it is.

E-mail and IP addresses, payment cards and phone numbers are found by pattern and by
their check rules. What stands around them can identify the same person: a name or a
nickname that keeps appearing next to one address. How much a word tells is estimated
from the corpus. If a word stands ``n`` times in all texts and ``c`` times within
`WINDOW_CHARS` of one protected value, then someone who reads the word is
``-log2(c / n)`` bits short of knowing the value. Words at or below
`DISCLOSURE_BITS`, seen in at least `LEAST_WINDOWS` different surroundings, are marked
wherever they stand. Surroundings are told apart by a wider stretch of text, without the
words that most surroundings of the value share: a signature stands below different mails
and counts for each, while copies of one passage have little else and count once.

Everything is built from DataFrame functions. Patterns take time in proportion to the
text: a run of characters is entered only at its start and never given back.

Defined results: a null or empty text has no spans and stays as it is; repeated rows
are each judged alone; other columns pass through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlake import session
from dispatchlake.llm.joins import likely_rows, with_few

WINDOW_CHARS = 48
DISCLOSURE_BITS = 1.0
LEAST_WINDOWS = 3
#: Text on either side that tells surroundings apart, and the least share of words of their own.
WIDER_CHARS = 4 * WINDOW_CHARS
OWN_SHARE = 1 / 3

KINDS = ("email", "ip", "card", "phone")
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A sign without which a text has no match, so that most texts are not searched.
SIGNS = {"email": "@", "ip": ".", "card": "", "phone": "+"}
REPLACEMENTS = {"email": "[EMAIL]", "ip": "[IP]", "card": "[CARD]", "phone": "[PHONE]", "term": "[NAME]"}
TERM = r"\p{L}{2,}"

SPANS_TYPE = "array<struct<kind:string,start:int,end:int,value:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_address(value: Column) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", ""))
    return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.coalesce(p.try_cast("int"), F.lit(0)) <= 255))


def _is_card(value: Column) -> Column:
    """16 to 19 digits whose Luhn sum ends in 0."""
    digits = F.split(F.reverse(_digits(value)), "")
    doubled = F.transform(digits, lambda d, i: d.try_cast("int") * (1 + i % 2))
    total = F.aggregate(doubled, F.lit(0), lambda acc, d: acc + F.when(d > 9, d - 9).otherwise(F.coalesce(d, F.lit(0))))
    return F.when(F.length(_digits(value)).between(16, 19), total % 10 == 0).otherwise(False)


CHECKS = {
    "email": lambda value: F.lit(True),
    "ip": _is_address,
    "card": _is_card,
    "phone": lambda value: F.length(_digits(value)).between(8, 15),
}


def pattern_spans(text: Column, pattern: Column, kind: str) -> Column:
    """All matches in order, with start and end in code points."""
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    between = F.split(text, pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.lit(None).cast(SPANS_TYPE).alias("spans"))

    def step(acc: Column, pair: Column) -> Column:
        first = acc["at"] + F.length(pair["gap"])
        last = first + F.length(pair["value"])
        span = F.struct(F.lit(kind).alias("kind"), first.alias("start"), last.alias("end"), pair["value"].alias("value"))
        return F.struct(last.alias("at"), F.concat(F.coalesce(acc["spans"], _none()), F.array(span)).alias("spans"))

    pairs = F.arrays_zip(matches.alias("value"), F.slice(between, 1, F.size(matches)).alias("gap"))
    found = F.aggregate(pairs, start, step, lambda acc: acc["spans"])
    return F.when(F.size(matches) > 0, found).otherwise(_none())


def _none() -> Column:
    return F.array().cast(SPANS_TYPE)


def base_spans(text: Column) -> Column:
    """Valid matches of every kind: by kind as listed, then by start."""
    parts = []
    for kind in KINDS:
        # Only texts with a match that passes the check are cut up for its place.
        matches = F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
        valid = F.exists(matches, CHECKS[kind]) & F.contains(text, F.lit(SIGNS[kind]))
        spans = _passing(pattern_spans(text, F.lit(PATTERNS[kind]), kind), kind)
        parts.append(F.when(valid, spans).otherwise(_none()))
    return F.concat(*parts)


def _passing(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda span: CHECKS[kind](span["value"]))


def _terms_around(text: Column, chars: int) -> Column:
    """Distinct whole words within some characters of the mention ``m``, in order."""
    first, last = F.col("m.start"), F.col("m.end")
    # One character more shows whether the outermost word is cut.
    before = F.substring(text, F.greatest(F.lit(1), first - chars), F.least(first, F.lit(chars + 1)))
    before = F.when(first > chars, F.regexp_replace(before, r"^\p{L}+", "")).otherwise(before)
    after = F.substring(text, last + 1, F.lit(chars + 1))
    after = F.when(F.length(after) > chars, F.regexp_replace(after, r"(?<!\p{L})\p{L}+$", "")).otherwise(after)
    around = F.concat_ws(" ", before, after)
    return F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower(around), F.lit(TERM), F.lit(0))))


def telling_words(docs: DataFrame, text: str) -> DataFrame:
    """Distinct words (term) that disclose a protected value, by the corpus."""
    t = F.col(text)
    mention = F.explode(base_spans(t)).alias("m")
    windows = (
        docs.select(t, mention)
        .select(F.lower("m.value").alias("value"), _terms_around(t, WINDOW_CHARS).alias("terms"), _terms_around(t, WIDER_CHARS).alias("wider"))
        .groupBy("value", "terms", "wider")
        .agg(F.count(F.lit(1)).alias("mentions"))
        .checkpoint()
    )
    totals = windows.groupBy("value").agg(F.count(F.lit(1)).alias("all_windows"))
    shared = (
        windows.select("value", F.explode("wider").alias("term"))
        .groupBy("value", "term")
        .agg(F.count(F.lit(1)).alias("windows"))
        .join(totals, "value")
        .where(F.col("windows") > F.col("all_windows") / 2)
        .groupBy("value")
        .agg(F.collect_list("term").alias("shared"))
    )
    own = F.array_except("wider", F.coalesce("shared", F.array().cast("array<string>")))
    place = F.xxhash64(F.when(F.size(own) >= OWN_SHARE * F.size("wider"), own))
    near = (
        windows.join(shared, "value", "left")
        .select("value", F.explode("terms").alias("term"), "mentions", place.alias("place"))
        .groupBy("value", "term")
        .agg(F.sum("mentions").alias("near"), F.count_distinct("place").alias("places"))
    )
    likely = near.where(F.col("places") >= LEAST_WINDOWS)
    likely = likely.groupBy("term").agg(F.max("near").alias("near")).checkpoint()
    counted = _words(docs, text).transform(lambda words: likely_rows(words, likely, "term")).groupBy("term").count()
    bits = -F.log2(F.col("near") / F.col("count"))
    return likely.join(counted, "term").where(bits <= DISCLOSURE_BITS).select("term").checkpoint()


def _words(docs: DataFrame, text: str, *kept: Column) -> DataFrame:
    return docs.select(*kept, F.explode(F.regexp_extract_all(F.lower(F.col(text)), F.lit(TERM), F.lit(0))).alias("term"))


def find_private_data(docs: DataFrame, text: str = "text", into: str = "private_spans") -> DataFrame:
    """Add all spans of personal data: the base kinds in order, then telling words (``term``)."""
    session.ensure_checkpoint_dir(docs.sparkSession)
    terms = telling_words(docs, text)
    keyed = docs.withColumn("_text_key", F.md5(F.col(text)))
    holders = (
        likely_rows(_words(docs, text, F.md5(F.col(text)).alias("_text_key")), terms, "term")
        .join(terms, "term")
        .groupBy("_text_key")
        .agg(F.array_join(F.collect_set("term"), "|").alias("_terms"))
    )
    held = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.col("_terms"), F.lit(r")(?!\p{L})"))
    extra = F.when(F.col("_terms").isNotNull(), pattern_spans(F.col(text), held, "term")).otherwise(_none())
    spans = F.coalesce(base_spans(F.col(text)), _none())
    return with_few(keyed, holders, "_text_key").withColumn(into, F.concat(spans, extra)).drop("_text_key", "_terms")


def sanitised(text: Column, spans: Column) -> Column:
    """The text with every span replaced by the name of its kind; overlapping spans by the first one's."""
    ordered = F.array_sort(spans, lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(b["end"] - a["end"]))
    names = F.create_map(*[F.lit(x) for pair in REPLACEMENTS.items() for x in pair])
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(acc: Column, span: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, span["start"] - acc["at"])
        return F.struct(
            F.greatest(acc["at"], span["end"]).alias("at"),
            F.when(span["start"] < acc["at"], acc["out"]).otherwise(F.concat(acc["out"], gap, names[span["kind"]])).alias("out"),
        )

    changed = F.aggregate(ordered, start, step, lambda acc: F.concat(acc["out"], F.substring(text, acc["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, changed).otherwise(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == kind)).cast("bigint")


def private_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: personal data by kind, its places, and those of telling words as well."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_private_data(docs, into="spans")
    spans = F.col("spans")
    counts = [_count(spans, kind).alias(f"n_{kind}") for kind in KINDS]
    base = F.filter(spans, lambda s: s["kind"] != "term")
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(spans).alias("spans"))
