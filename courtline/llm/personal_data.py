"""Personal data in texts: fixed formats first, then identifiers found by the contexts that those have.

Mail addresses, network addresses, card and telephone numbers have formats that
are matched directly. These matches are the seeds of a bootstrap: the words
before them and their coarse shape are patterns, and a pattern counts for as much as
the part of everything it extracts that is known. Identifiers that a reliable
pattern extracts are known from then on, wherever they occur, and support
further patterns, until a round finds nothing new. All work is done by DataFrame
functions.

Positions are in characters, ends exclusive. Null texts are empty. Rows that
share an identifier are documents of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtline.llm.columns import with_once
from courtline.sources.tables import read_table
from courtline.workspace import RoundState

KINDS = ("email", "ip", "card", "phone")
#: Leftmost greedy matches. Possessive repetition and the look behind each start keep long runs linear:
#: a match begins where a run begins, or where the match before it ended.
FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What could be an identifier: the formats, numbers with blanks or an area code in brackets, and any word with a digit or an at sign.
MENTION = "|".join([FORMATS["email"], FORMATS["phone"], r"(?:\([0-9]++\)\x20?)?[0-9](?:[\x20-]?[0-9])++(?![\p{L}\p{N}@_.]*[\p{L}\p{N}@_])",
                    r"""(?<![^\s"'<>|=:;,()])[^\s"'<>|=:;,()0-9@]*+[0-9@][^\s"'<>|=:;,()]*(?<=[\p{L}\p{N}])"""])
#: A pattern is reliable from so many different known identifiers, and if so large a part of what it extracts is known.
LEAST_KNOWN, LEAST_SHARE = 5, 0.8
#: Numbers with fewer digits are years, rooms and the like; telephone and card numbers have up to so many.
FEW_DIGITS, MANY_DIGITS = 6, 19
#: Array elements added up at a time for running totals.
_STRETCH = 128


def _bind(value: Column, body) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.transform(F.array(value), body)[0]


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda a, b: a + b)


def _running_totals(lengths: Column) -> Column:
    """The sums of the elements up to each one, itself included."""
    stretches = F.transform(F.sequence(F.lit(0), F.floor(F.size(lengths) / _STRETCH).cast("int")),
                            lambda b: _total(F.slice(lengths, b * _STRETCH + 1, _STRETCH)))
    return _bind(stretches, lambda sums: F.transform(lengths, lambda _, i: _total(F.slice(sums, F.lit(1), F.floor(i / _STRETCH).cast("int"))) + _total(
        F.slice(lengths, F.floor(i / _STRETCH).cast("int") * _STRETCH + 1, i % _STRETCH + 1))))


def matches(text: Column, pattern: str) -> Column:
    """``start``, ``end``, ``value`` and ``before`` (the text since the match before) of every match of ``pattern``."""
    found = F.struct(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("values"), F.split(text, pattern, -1).alias("gaps"))
    lengths = lambda f: F.transform(f["values"], lambda v, i: F.char_length(v) + F.char_length(F.get(f["gaps"], i)))
    placed = lambda f, ends: F.transform(f["values"], lambda v, i: F.struct(
        (F.get(ends, i) - F.char_length(v)).alias("start"), F.get(ends, i).alias("end"), v.alias("value"), F.get(f["gaps"], i).alias("before")))
    return _bind(found, lambda f: _bind(lengths(f), lambda n: _bind(_running_totals(n), lambda ends: placed(f, ends))))


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})(?:\.|$)){4}$")
    if kind == "card":
        return F.char_length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    return F.char_length(digits).between(9, 15) if kind == "phone" else F.lit(True)


def formatted_spans(text: Column) -> Column:
    """``start``, ``kind`` (place in ``KINDS``) and ``end`` of all valid matches of the formats, by start."""
    def spans(n: int, kind: str) -> Column:
        valid = F.filter(matches(text, FORMATS[kind]), lambda m: _valid(kind, m["value"]))
        return F.transform(valid, lambda m: F.struct(m["start"].alias("start"), F.lit(n).alias("kind"), m["end"].alias("end")))

    could_match = {"email": F.contains(text, F.lit("@")), "phone": F.contains(text, F.lit("+"))}
    none = F.array().cast("array<struct<start:int,kind:int,end:int>>")
    return F.array_sort(F.concat(*[F.when(could_match.get(kind, text.rlike("[0-9]")), spans(n, kind)).otherwise(none)
                                   for n, kind in enumerate(KINDS)]))


def _discovered(mentions: DataFrame, state: RoundState) -> DataFrame:
    """``row_no``, ``start``, ``kind`` and ``end`` of mentions that reliable patterns tell to be identifiers."""
    known = state.keep("known", mentions.where("kind is not null").groupBy("value").agg(F.min("kind").alias("is")))
    while True:
        seen = mentions.where("context != ''").join(known, "value", "left")
        extracts = seen.groupBy("context", "shape").agg(F.count_distinct("value").alias("all"))
        supported = seen.where("is is not null").groupBy("context", "shape", "is").agg(F.count_distinct("value").alias("known"))
        reliable = supported.join(extracts, ["context", "shape"]).where(
            (F.col("known") >= LEAST_KNOWN) & (F.col("known") >= F.col("all") * LEAST_SHARE))
        new = state.keep("new", seen.where("is is null").drop("is").join(reliable, ["context", "shape"]).groupBy("value").agg(
            F.max_by("is", F.struct(F.col("known") / F.col("all"), "known", -F.col("is"))).alias("is")))
        if new.isEmpty():
            return mentions.where("kind is null").join(known, "value").select("row_no", "start", F.col("is").alias("kind"), "end")
        known = state.keep("known", known.unionByName(new))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` (spans of fixed formats) and ``spans`` (those and the discovered ones) for every row."""
    state = RoundState(docs.sparkSession, "personal-data")
    texts = with_once(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "base", formatted_spans(F.col("text")))
    # The last two words before a mention, and what kind of sign it has: letters, an at sign, many dots, and few or many digits.
    context = lambda m: F.lower(F.regexp_extract(F.right(m["before"], F.lit(60)), r"((?:\S+\s+)?\S+)\s*$", 1))
    digits = lambda m: F.char_length(F.regexp_replace(m["value"], "[^0-9]", ""))
    shape = lambda m: F.concat(
        F.when(m["value"].rlike(r"\p{L}"), "a").otherwise(""), F.when(F.contains(m["value"], F.lit("@")), "@").otherwise(""),
        F.when(m["value"].rlike(r"(?:\.[^.]+){3}"), ".").otherwise(""),
        F.when(m["value"].rlike(r"\p{L}"), "").when(digits(m) > MANY_DIGITS, "000").when(digits(m) >= FEW_DIGITS, "00").otherwise("0"))
    found = F.when(F.col("text").rlike("[0-9@]"), F.transform(matches(F.col("text"), MENTION), lambda m: F.struct(
        m["start"].alias("start"), m["end"].alias("end"), F.lower(m["value"]).alias("value"), context(m).alias("context"), shape(m).alias("shape"))))
    staged = state.keep("spans", with_once(texts, "mentions", found).select(
        F.monotonically_increasing_id().alias("row_no"), "doc_id", "base", "mentions"))
    mentions = staged.select("row_no", "base", F.inline("mentions")).select("row_no", "start", "end", "value", "context", "shape",
        F.get(F.filter("base", lambda b: (b["start"] == F.col("start")) & (b["end"] == F.col("end"))), F.lit(0))["kind"].alias("kind"),
        F.exists("base", lambda b: (b["start"] < F.col("end")) & (b["end"] > F.col("start"))).alias("over"))
    # Only a mention that is a whole known span stands for it; others that touch one are parts of it or hold it.
    mentions = state.keep("mentions", mentions.where("kind is not null or not over").drop("over"))
    more = _discovered(mentions, state).groupBy("row_no").agg(F.collect_list(F.struct("start", "kind", "end")).alias("more"))
    return staged.join(more, "row_no", "left").select(
        "doc_id", "base", F.when(F.col("more").isNull(), F.col("base")).otherwise(F.array_sort(F.concat("base", "more"))).alias("spans"))


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data of each kind every document holds, and where."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    kinds = F.array(*map(F.lit, KINDS))
    count = lambda n: F.size(F.filter("base", lambda s: s["kind"] == n)).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
    return found.select(
        "doc_id", *[count(n).alias(f"n_{kind}") for n, kind in enumerate(KINDS)],
        F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
