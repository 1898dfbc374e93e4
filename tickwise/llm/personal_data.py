"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Everything is a column expression.  One pattern finds e-mail addresses and one finds
runs of digits and their separators, with their places and the text around them.  From
each run, generators propose overlapping spans: whole runs that have the strict
form of a kind (these always count), and parts of runs that were written next to
other numbers or without a country code.  Boosted trees judge the parts by their format
and context.  They are fitted on runs that hold one candidate only and accept a part above
a threshold calibrated for its kind.  The strict form gives the label, but for phone numbers
without a country code: those are made from full ones, in contexts that speak for and
against them.  E-mail addresses with a bracketed "at" are proposed too and need no judge.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.llm.storage import materialize, table

KINDS = ("email", "ip", "card", "phone")
EMAIL, IP, CARD, PHONE = range(4)
# Possessive repeats and look-behinds give the leftmost matches without trying a long run again from each place.
EMAIL_FORM = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
SPELLED_EMAIL = (r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++ ?(?:\[ ?at ?\]|\( ?at ?\)) ?[a-z0-9-]++"
                 r"(?:(?:\.| ?\[ ?dot ?\] ?| ?\( ?dot ?\) ?| dot )[a-z0-9-]++)++")
NUMBER_RUN = r"[+(]?[0-9][ ().0-9-]{5,}[0-9]"
IP_FORM = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD_FORM = r"[0-9](?:[ -]?[0-9])++"
#: What a part of a run may look like: one address, a card number in one piece or in fours, a phone number.
PARTS = {IP: r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])",
         CARD: r"(?<![0-9])(?:[0-9]{14,19}|[0-9]{4}(?:[ -][0-9]{4}){3})(?![0-9])",
         PHONE: r"(?<![0-9])(?:\+?[0-9]{0,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-][0-9]{3,4}[ .-][0-9]{3,4}"
                r"|[0-9]{2}(?:[ .-][0-9]{2}){4}|\(0[0-9]{1,5}\) ?[0-9]{4,8}|0[0-9]{2,5}[ -][0-9]{4,8}|[0-9]{9,11})(?![0-9])"}
#: An area code set apart by a stroke, which belongs to no run.
STROKE_PHONE = r"(?<![0-9/])0[0-9]{1,4} ?/ ?[0-9]{4,8}(?![0-9/])"
HINTS = {"phone_hint": r"\b(?:tel|phone|call|mobil|fax|ruf|appel)", "card_hint": "card|visa|credit|pay|kart|carte|tarjeta",
         "address_hint": r"\bip\b|host|server|addr", "code_hint": r"\b(?:token|sha|key|version|order|isbn|id\b)"}
FEATURES = ("kind", "digits", "characters", "plus", "brackets", "spaces", "dots", "dashes", "luhn", "in_range",
            "letter_before", "letter_after", *HINTS)
LETTER = r"[\p{L}_=/-]"
CONTEXT = 24
BLOCK = 256  # matches that are handled together
PRECISION = 0.98


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once."""
    return F.transform(F.array(value), use)[0]


def _blocks(items: Column) -> Column:
    """An array in slices of ``BLOCK`` items, so that no step copies or searches all of it."""
    return _let(items, lambda all_items: F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(all_items) - 1, F.lit(0)), F.lit(BLOCK)), lambda i: F.slice(all_items, i + 1, BLOCK)))


def _before_each(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each number, all before it combined (0 for the first)."""
    def along(items: Column, first: Column) -> Column:
        start = F.struct(first.alias("sum"), F.array().cast("array<int>").alias("found"))
        return F.aggregate(items, start, lambda s, x: F.struct(
            combine(s["sum"], x).alias("sum"), F.concat(s["found"], F.array(s["sum"])).alias("found")), lambda s: s["found"])

    def by_block(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0), combine))
        return F.flatten(F.zip_with(blocks, along(totals, F.lit(0)), along))

    return _let(_blocks(numbers), by_block)


def located(text: Column, pattern: str) -> Column:
    """All matches of a pattern in order: ``start`` (code points), ``value`` and the text
    just ``before`` and ``after``."""
    values = F.regexp_extract_all(text, F.lit(pattern), 0)
    items = _let(F.split(text, pattern, -1), lambda gaps: F.zip_with(
        F.zip_with(gaps, values, lambda g, v: F.struct(g.alias("gap"), v.alias("value"))),
        F.slice(gaps, F.lit(2), F.greatest(F.size(gaps), F.lit(0))),
        lambda i, a: F.struct(i["gap"].alias("gap"), i["value"].alias("value"), a.alias("after"))))

    def place(items: Column) -> Column:
        before = _before_each(F.transform(items, lambda i: F.length(i["gap"]) + F.length(i["value"])), lambda a, b: a + b)
        return F.zip_with(items, before, lambda i, at: F.struct(
            (at + F.length(i["gap"])).alias("start"), i["value"].alias("value"), F.right(i["gap"], F.lit(CONTEXT)).alias("before"),
            F.left(i["after"], F.lit(1)).alias("after")))

    nothing = F.array().cast("array<struct<start:int,value:string,before:string,after:string>>")
    return F.when(F.size(values) > 0, _let(F.filter(items, lambda i: i["value"].isNotNull()), place)).otherwise(nothing)


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(value: Column) -> Column:
    """Whether the digits of a value pass the check sum of card numbers."""
    digits = F.reverse(digits_of(value))
    one = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.struct(
        i.alias("i"), F.substring(digits, i, F.lit(1)).cast("int").alias("d")))
    each = F.transform(one, lambda x: F.when(x["i"] % 2 == 1, x["d"]).when(x["d"] > 4, 2 * x["d"] - 9).otherwise(2 * x["d"]))
    return F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0


def in_range(value: Column) -> Column:
    """Whether all dotted parts are at most 255."""
    return ~value.rlike(r"(?<![0-9])0*+(?:[1-9][0-9]{3}|[3-9][0-9]{2}|2[6-9][0-9]|25[6-9])")


def _strict(kind: int, value: Column) -> Column:
    digits = F.length(digits_of(value))
    return {IP: lambda: in_range(value), CARD: lambda: F.when(digits.between(14, 19), luhn(value)).otherwise(False),
            PHONE: lambda: value.startswith("+") & digits.between(10, 15)}[kind]()


def _spans(found: Column, kind: int, offset: Column | int = 0) -> Column:
    return F.transform(found, lambda m: F.struct(
        (m["start"] + offset).alias("start"), F.lit(kind).alias("kind"), (m["start"] + offset + F.length(m["value"])).alias("end")))


def _valid(found: Column, kind: int) -> Column:
    return F.filter(found, lambda m: _strict(kind, m["value"]))


def _parts(run: Column) -> Column:
    """The candidates that the generators propose in one run, with their context."""
    def of(kind: int) -> Column:
        return F.transform(located(run["value"], PARTS[kind]), lambda m: F.struct(
            F.lit(kind).alias("kind"), (run["start"] + m["start"]).alias("start"), m["value"].alias("value"),
            F.right(F.concat(run["before"], m["before"]), F.lit(CONTEXT)).alias("before"),
            F.when(m["after"] != "", m["after"]).otherwise(run["after"]).alias("after"),
            (F.length(m["value"]) >= F.length(F.ltrim(run["value"], F.lit("(")))).alias("whole")))
    return F.concat(*[of(kind) for kind in PARTS])


def find_candidates(docs: DataFrame) -> DataFrame:
    """Add ``base``, the spans of strict form, and ``parts``, the proposed ones."""
    text = F.coalesce("text", F.lit(""))
    runs = F.col("_runs")

    def inside(kind: int, form: str) -> Column:
        return F.flatten(F.transform(runs, lambda r: _spans(_valid(located(r["value"], form), kind), kind, r["start"])))

    def outside_runs(kind: int, hint: str, form: str) -> Column:
        return F.coalesce(F.transform(F.when(text.rlike(hint), located(text, form)), lambda m: F.struct(
            F.lit(kind).alias("kind"), m["start"].alias("start"), m["value"].alias("value"), m["before"].alias("before"),
            m["after"].alias("after"), F.lit(False).alias("whole"))), F.array())

    strict = [_spans(_valid(runs, PHONE), PHONE), inside(IP, IP_FORM), inside(CARD, CARD_FORM)]
    return (docs.withColumns({"_runs": located(text, NUMBER_RUN), "_emails": _spans(located(text, EMAIL_FORM), EMAIL)})
            .withColumns({"base": F.array_sort(F.concat("_emails", *strict)),
                          "parts": F.concat(
                              F.flatten(F.transform(runs, _parts)), outside_runs(EMAIL, r"(?i)[\[(] ?at ?[\])]", SPELLED_EMAIL),
                              outside_runs(PHONE, "[0-9] ?/ ?[0-9]{4}", STROKE_PHONE))})
            .drop("_runs", "_emails"))


def features(part: Column) -> dict[str, Column]:
    """FEATURES of one candidate, as numbers."""
    value, before = part["value"], F.lower(part["before"])

    def count(pattern: str) -> Column:
        return F.length(value) - F.length(F.regexp_replace(value, pattern, ""))

    found = {"kind": part["kind"], "digits": F.length(digits_of(value)), "characters": F.length(value), "plus": value.startswith("+"),
             "brackets": count("[()]"), "spaces": count(" "), "dots": count(r"\."), "dashes": count("-"),
             "luhn": luhn(value), "in_range": in_range(value), "letter_before": before.rlike(LETTER + "$"),
             "letter_after": part["after"].rlike(LETTER), **{name: before.rlike(words) for name, words in HINTS.items()}}
    return {name: found[name].cast("int").cast("double") for name in FEATURES}


class Judge(NamedTuple):
    """Boosted trees as nested conditions, and the least score for each kind.  Without
    trees only e-mail addresses are accepted."""

    trees: list[tuple]
    thresholds: dict[int, float]

    def score(self, values: dict[str, Column]) -> Column:
        columns = list(values.values())

        def walk(node: tuple) -> Column:
            if len(node) == 1:
                return F.lit(node[0])
            feature, cut, low, high = node
            return F.when(columns[feature] <= cut, walk(low)).otherwise(walk(high))

        margin = F.lit(0.0)
        for weight, tree in self.trees:
            margin = margin + weight * walk(tree)
        return 1 / (1 + F.exp(-2 * margin))

    def accepts(self, part: Column) -> Column:
        least = F.lit(2.0)
        for kind, threshold in self.thresholds.items():
            least = F.when(part["kind"] == kind, threshold).otherwise(least)
        return (part["kind"] == EMAIL) | (self.score(features(part)) >= least if self.trees else F.lit(False))


def read_trees(description: str) -> list[tuple]:
    """The trees of a fitted model from its printed form: ``(weight, node)``, where a node is
    ``(value,)`` or ``(feature, cut, low, high)``."""
    lines = iter(re.findall(r"Tree \d+ \(weight ([-\d.E]+)\)|If \(feature (\d+) <= ([-\d.E]+)\)|(Else)|Predict: ([-\d.E]+)", description))

    def node() -> tuple:
        _, feature, cut, _, value = next(lines)
        if value:
            return (float(value),)
        low = node()
        next(lines)  # Else
        return int(feature), float(cut), low, node()

    return [(float(first[0]), node()) for first in lines]


def _lessons(part: Column) -> Column:
    """What one run teaches: ``part`` and ``label`` of the run itself, and of the same phone
    number as it is written inside its country."""
    value, before = part["value"], F.lower(part["before"])
    phone = part["kind"] == PHONE
    strict = F.when(part["kind"] == IP, _strict(IP, value)).when(part["kind"] == CARD, _strict(CARD, value)).otherwise(_strict(PHONE, value))
    coded = before.rlike(HINTS["code_hint"]) | before.rlike(LETTER + "$")
    # Without a country code, only an address or a number that is called something else is surely no phone number.
    known = ~phone | value.startswith("+") | value.rlike(f"^{IP_FORM}$") | coded
    own = F.struct(part.alias("part"), F.when(known, strict.cast("double")).alias("label"))

    national = F.regexp_replace(value, r"^\+[0-9]{1,3}[ .-]?", "")
    plain = F.regexp_replace(national, "[()]", "")
    # Groups set apart by spaces or dots alone may be any large number.
    forms = [(national, national.rlike("[(-]")), *[(F.regexp_replace(plain, "[ .-]+", mark), F.lit(mark == "-")) for mark in "-. "]]
    digits = digits_of(plain)
    area, rest = F.left(digits, F.lit(3)), F.substring(digits, F.lit(4), F.lit(8))
    forms += [(digits, F.lit(False)), (F.regexp_replace(digits, "([0-9]{2})(?=[0-9])", "$1 "), F.lit(False)),
              (F.concat(F.lit("0"), area, F.lit(" "), rest), F.lit(False)), (F.concat(F.lit("(0"), area, F.lit(") "), rest), F.lit(True)),
              (F.concat(F.lit("0"), area, F.lit("/"), rest), F.lit(False))]
    told = before.rlike(HINTS["phone_hint"])
    contexts = [(part["before"], lambda clear: ~coded & (told | clear)), (F.lit(" tel "), lambda _: F.lit(True)),
                (F.lit(" order "), lambda _: F.lit(False)), (F.lit(" x-"), lambda _: F.lit(False))]
    made = [F.struct(part.withField("value", form).withField("before", context).alias("part"), label(clear).cast("double").alias("label"))
            for form, clear in forms for context, label in contexts]
    return F.when(phone & strict, F.array(own, *made)).otherwise(F.array(own))


def fit_judge(candidates: DataFrame, trees: int = 10, depth: int = 4) -> Judge:
    """Fit on all runs with a single candidate; a third of them, chosen by a hash, sets the
    thresholds, at ``PRECISION`` or better.  Lessons with equal features are one row with a
    weight, and features take few values, so the table to fit on stays small."""
    runs = candidates.select(F.explode(F.filter("parts", lambda p: p["whole"])).alias("part"))
    lessons = runs.select((F.pmod(F.xxhash64("part"), F.lit(3)) == 0).alias("calibrate"), F.explode(_lessons(F.col("part"))).alias("lesson"))
    key = [*FEATURES, "label", "calibrate"]
    told = (lessons.where("lesson.label is not null")
            .select(*[c.alias(n) for n, c in features(F.col("lesson.part")).items()], "lesson.label", "calibrate")
            .groupBy(*key).agg(F.count(F.lit(1)).cast("double").alias("weight")))
    told = materialize(told.coalesce(1).sortWithinPartitions(*key))
    if told.where("not calibrate").agg(F.count_distinct("label")).first()[0] < 2:
        return Judge([], {})
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(told.where("not calibrate"))
    model = GBTClassifier(maxIter=trees, maxDepth=depth, seed=7, weightCol="weight").fit(vectors)
    judge = Judge(read_trees(model.toDebugString), {})
    scored = told.where("calibrate").withColumn("score", judge.score({n: F.col(n) for n in FEATURES}))
    steps = [i / 20 for i in range(10, 20)]

    def precision(least: float) -> Column:
        return F.try_divide(*[F.sum(F.when(F.col("score") >= least, x)) for x in (F.col("label") * F.col("weight"), F.col("weight"))])

    rates = scored.groupBy(F.col("kind").cast("int").alias("kind")).agg(*[precision(s).alias(str(i)) for i, s in enumerate(steps)])
    for row in rates.collect():  # one row for each kind
        good = [s for i, s in enumerate(steps) if row[str(i)] is not None and row[str(i)] >= PRECISION]
        if good:
            judge.thresholds[row["kind"]] = good[0]
    return judge


def find_spans(candidates: DataFrame, judge: Judge) -> DataFrame:
    """Replace ``parts`` by ``spans``: those of strict form and accepted parts that lie in none
    of them."""
    def meets(span: Column, start: Column, end: Column) -> Column:
        return (span["start"] < end) & (start < span["end"])

    # Spans in blocks with their outer bounds: a part is compared with the blocks it lies in.
    bounded = F.transform(_blocks(F.col("base")), lambda b: F.struct(
        b.alias("spans"), F.array_min(F.transform(b, lambda s: s["start"])).alias("start"),
        F.array_max(F.transform(b, lambda s: s["end"])).alias("end")))
    apart = _let(bounded, lambda blocks: F.filter("parts", lambda p: ~_let(p["start"] + F.length(p["value"]), lambda end: F.exists(
        blocks, lambda b: F.coalesce(meets(b, p["start"], end) & F.exists(b["spans"], lambda s: meets(s, p["start"], end)), F.lit(False))))))
    added = F.transform(F.filter("_apart", judge.accepts), lambda p: F.struct(
        p["start"].alias("start"), p["kind"].alias("kind"), (p["start"] + F.length(p["value"])).alias("end")))
    return (candidates.withColumn("_apart", apart)
            .withColumn("spans", F.array_sort(F.concat("base", added))).drop("_apart", "parts"))


def redact(docs: DataFrame, judge: Judge) -> DataFrame:
    """``docs`` with each span replaced by its kind in angle brackets; overlapping spans by
    that of the first.  Texts without spans, also null ones, stay as they are, as do all other
    columns.  An empty table gives no rows."""
    tags, text = F.array(*[F.lit(f"<{k.upper()}>") for k in KINDS]), F.col("text")

    def cut(block: Column) -> Column:
        """What stands between the spans of a block, and their tags."""
        first, last = block[0]["at"], F.element_at(block, -1)["span"]["start"]
        return _let(F.substring(text, first + 1, last - first), lambda part: F.array_join(F.transform(block, lambda s: F.when(
            s["span"]["start"] >= s["at"], F.concat(F.substring(part, s["at"] - first + 1, s["span"]["start"] - s["at"]),
                                                   tags[s["span"]["kind"]]))), ""))

    ends = F.transform("spans", lambda s: s["end"])
    placed = F.zip_with("spans", _before_each(ends, lambda a, b: F.greatest(a, b)), lambda s, at: F.struct(s.alias("span"), at.alias("at")))
    rest = F.substring(text, F.array_max(ends) + 1, F.length(text))
    clean = F.concat(_let(placed, lambda p: F.array_join(F.transform(_blocks(p), cut), "")), rest)
    found = find_spans(find_candidates(docs.select(F.struct("*").alias("_row"), "text")), judge)
    fields = [F.col(f"_row.`{c}`") for c in docs.columns if c != "text"]
    return found.withColumn("text", F.when(F.size("spans") > 0, clean).otherwise(text)).select(*fields, "text").select(
        *[f"`{c}`" for c in docs.columns])


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where the documents hold personal data: counts and places of strict forms, and all spans."""
    found = materialize(find_candidates(table(spark, folder, "documents").select("doc_id", "text")).drop("text"))
    spans = find_spans(found, fit_judge(found))
    names = F.array(*[F.lit(k) for k in KINDS])

    def listed(column: str) -> Column:
        return F.array_join(F.transform(column, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")

    def counted(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{KINDS[kind]}")

    return spans.select("doc_id", *map(counted, range(len(KINDS))), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
