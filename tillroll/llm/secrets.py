"""Find and redact credentials in document texts with Spark expressions only.

Two detectors run side by side.  Fixed patterns find assignments such as
``token = "..."``, access key ids and long hexadecimal runs.  An entropy scan
then looks at every other long unbroken string: a window slides over it,
keeping the sum of ``n * log2(n)`` over the character counts up to date as one
character enters and one leaves, and the string is reported when its most
random window reaches the limit of its character class.  An allow-list
suppresses entropy findings that are known to be harmless.

Everything is a column expression, so rows never leave their partition.
Positions are code points, with exclusive ends.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import tables

ASSIGN = (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ["assign", "access", "hex", "entropy"]
JOINTS = "[/_=+-]+"
WORD = "^(~[A-Z][a-z]{2,19}|[A-Z]?[a-z]{1,19}|[A-Z]{1,19}|[0-9]{1,8}|)$"  # too short or too regular for a key
BLOCK = 256
CHARS_PER_PART = 1_000


@dataclass(frozen=True)
class EntropyRules:
    """Window length, bits per character from which a class counts as random, and harmless patterns.

    Words joined by separators or capitals are always harmless.  Classes are tried in order; all other strings are ``mixed_bits``.  Apart
    from hexadecimal strings, 99 of 100 random strings as long as the window
    reach the limit of their class.
    """

    window: int = 20
    class_bits: tuple[tuple[str, float], ...] = (
        ("^[0-9a-fA-F]+$", 3.0),
        ("^([a-z]+|[A-Z]+)$", 3.2),
        ("^[A-Z0-9]+$", 3.3),
        ("^[a-z0-9]+$", 3.35),
        ("^[A-Za-z]+$", 3.55),
    )
    mixed_bits: float = 3.6
    allowed: tuple[str, ...] = (
        r"^[0-9_/=+-]+$",
        r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
        r"(?i)example|placeholder|sample|your[_-]",
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def running(items: Column, start: Column, step: Callable[[Column, Column], Column], kind: str) -> Column:
    """The states, of SQL type ``kind``, after each item: ``step(state, item)``.

    An array grows by copying, so the states of each block of items are gathered
    first and the blocks joined at the end; the work then follows the number of
    items.
    """
    none = lambda depth: F.array().cast("array<" * depth + kind + ">" * depth)
    blocks = F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / BLOCK).cast("int")),
                         lambda b: F.slice(items, b * BLOCK + 1, BLOCK))

    def one(s: Column, item: Column) -> Column:
        return let(step(s["last"], item), lambda new: F.struct(
            new.alias("last"), F.concat(s["states"], F.array(new)).alias("states")))

    def together(s: Column, block: Column) -> Column:
        within = F.aggregate(block, F.struct(s["last"].alias("last"), none(1).alias("states")), one)
        return let(within, lambda w: F.struct(
            w["last"].alias("last"), F.concat(s["blocks"], F.array(w["states"])).alias("blocks")))

    joined = F.aggregate(blocks, F.struct(start.alias("last"), none(2).alias("blocks")), together, lambda s: F.flatten(s["blocks"]))
    return F.when(F.size(items) > 0, joined).otherwise(none(1))


def matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost non-overlapping matches: ``start``, ``stop``, and ``value``, the text of ``group``.

    The text between matches and the matches themselves alternate, so running
    sums of their lengths give each match's position.
    """
    parts = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), lambda x: F.length(x)).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), lambda x: F.length(x)).alias("size"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
    )

    def after(last: Column, part: Column) -> Column:
        start = last["stop"] + part["gap"]
        return F.struct(start.alias("start"), (start + part["size"]).alias("stop"), part["value"].alias("value"))

    at = F.struct(F.lit(0).alias("start"), F.lit(0).alias("stop"), F.lit("").alias("value"))
    kind = "struct<start:int,stop:int,value:string>"
    placed = let(F.filter(parts, lambda p: p["size"].isNotNull()), lambda found: running(found, at, after, kind))
    return F.when(text.rlike(pattern), placed).otherwise(F.array().cast(f"array<{kind}>"))


def as_spans(found: Column, kind: str) -> Column:
    return F.transform(found, lambda m: F.struct(
        m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["stop"].alias("stop")))


def merged(found: Column) -> Column:
    """Spans in text order as ``start`` and ``stop``, with overlapping and touching ones joined."""

    def extend(last: Column, s: Column) -> Column:
        apart = s["start"] > last["stop"]
        return F.struct(F.when(apart, s["start"]).otherwise(last["start"]).alias("start"),
                        F.when(apart, s["stop"]).otherwise(F.greatest(last["stop"], s["stop"])).alias("stop"))

    before = F.struct(F.lit(-1).alias("start"), F.lit(-1).alias("stop"))
    return let(running(found, before, extend, "struct<start:int,stop:int>"), lambda grown: F.filter(
        grown, lambda s, i: ~F.coalesce(F.get(grown, i + 1)["start"] == s["start"], F.lit(False))))


def most_random_window(value: Column, window: int) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``window`` characters of ``value``.

    Long strings are scanned in parts that overlap by a window, as reaching a
    character takes time in proportion to its position.
    """
    part = lambda i: F.substr(value, i * CHARS_PER_PART + 1, F.lit(CHARS_PER_PART + window - 1))
    last = F.floor((F.length(value) - 1) / CHARS_PER_PART).cast("int")
    return F.array_max(F.transform(F.sequence(F.lit(0), last), lambda i: let(part(i), lambda p: most_random(p, window))))


def most_random(value: Column, window: int) -> Column:
    """``most_random_window`` of a short string."""
    weight = lambda n: F.when(n > 0, n * F.log2(n.cast("double"))).otherwise(0.0)

    def count(within: Column, char: Column) -> Column:
        return F.length(within) - F.length(F.replace(within, char, F.lit("")))

    def step(state: Column, i: Column) -> Column:
        rest = F.substr(value, F.greatest(i - window + 1, F.lit(1)), F.least(i - 1, F.lit(window - 1)))
        enters = let(count(rest, F.substr(value, i, F.lit(1))), lambda n: weight(n + 1) - weight(n))
        leaves = F.when(i > window, let(count(rest, F.substr(value, i - window, F.lit(1))),
                                        lambda n: weight(n + 1) - weight(n))).otherwise(0.0)
        return let(state["sum"] + enters - leaves, lambda total: F.struct(
            total.alias("sum"),
            F.when(i >= window, F.greatest(state["best"], math.log2(window) - total / window))
            .otherwise(state["best"]).alias("best")))

    start = F.struct(F.lit(0.0).alias("sum"), F.lit(0.0).alias("best"))
    return F.aggregate(F.sequence(F.lit(1), F.length(value)), start, step, lambda s: s["best"])


def looks_random(value: Column, rules: EntropyRules) -> Column:
    """Whether a candidate string is random for its character class and not on the allow-list."""
    words = F.split(F.regexp_replace(value, "(?<=[a-z])(?=[A-Z])", "/~"), JOINTS)
    allowed = F.forall(words, lambda w: w.rlike(WORD))
    for pattern in rules.allowed:
        allowed = allowed | value.rlike(pattern)
    limit = F.lit(rules.mixed_bits)
    for pattern, bits in reversed(rules.class_bits):
        limit = F.when(value.rlike(pattern), bits).otherwise(limit)
    return F.when(allowed, False).otherwise(most_random_window(value, rules.window) >= limit)


def find(text: Column, rules: EntropyRules = EntropyRules()) -> Column:
    """Struct of ``base`` (pattern matches) and ``all_spans`` (with entropy findings), each in text order."""
    text = F.coalesce(text, F.lit(""))
    assigned = F.filter(matches(text, ASSIGN, 2), lambda m: F.length(m["value"]) >= 8)
    base = F.array_sort(F.concat(
        as_spans(assigned, "assign"), as_spans(matches(text, ACCESS), "access"), as_spans(matches(text, HEX), "hex")))

    def uncovered(base: Column, candidates: Column) -> Column:
        """Candidates that pattern matches do not cover fully."""
        marked = F.concat(
            F.transform(merged(base), lambda x: F.struct(
                x["start"].alias("start"), F.lit(0).alias("order"), x["stop"].alias("stop"), F.lit("").alias("value"))),
            F.transform(candidates, lambda x: F.struct(
                x["start"].alias("start"), F.lit(1).alias("order"), x["stop"].alias("stop"), x["value"].alias("value"))))

        def judge(last: Column, x: Column) -> Column:
            # The latest joined match that starts before a candidate, or with it, covers it or not.
            covered = F.when(x["order"] == 1, last["covered"]).otherwise(x["stop"])
            return F.struct(x["start"].alias("start"), x["stop"].alias("stop"), x["value"].alias("value"), covered.alias("covered"),
                            ((x["order"] == 1) & (covered < x["stop"])).alias("new"))

        before = F.struct(F.lit(0).alias("start"), F.lit(0).alias("stop"), F.lit("").alias("value"),
                          F.lit(0).alias("covered"), F.lit(False).alias("new"))
        kind = "struct<start:int,stop:int,value:string,covered:int,new:boolean>"
        return let(F.array_sort(marked), lambda both: F.filter(running(both, before, judge, kind), lambda x: x["new"]))

    def together(s: Column) -> Column:
        rest = F.when(F.size(s["base"]) > 0, F.transform(uncovered(s["base"], s["candidates"]), lambda x: F.struct(
            x["start"].alias("start"), x["stop"].alias("stop"), x["value"].alias("value")))).otherwise(s["candidates"])
        random = as_spans(F.filter(rest, lambda m: looks_random(m["value"], rules)), "entropy")
        return F.struct(s["base"].alias("base"), F.array_sort(F.concat(s["base"], random)).alias("all_spans"))

    return let(F.struct(base.alias("base"), matches(text, CANDIDATE).alias("candidates")), together)


def written(found: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(found, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"].cast("string"), s["stop"].cast("string"))), ",")


def scan(docs: DataFrame, rules: EntropyRules = EntropyRules()) -> DataFrame:
    """``doc_id``, ``base`` and ``all_spans`` for each row; NULL and empty texts have no spans."""
    return docs.select("doc_id", find(F.col("text"), rules).alias("found")).select("doc_id", "found.*")


def redacted(text: Column, found: Column, placeholder: str) -> Column:
    """``text`` with every span replaced; spans that overlap or touch become one placeholder.

    The text is rewritten in parts, each with the spans that reach into it.
    """
    size = F.greatest(F.lit(CHARS_PER_PART), F.ceil(F.sqrt(F.length(text)) * 8)).cast("int")

    def rewritten(part: Column, begin: Column, spans: Column) -> Column:
        def step(state: Column, s: Column) -> Column:
            start = s["start"] - begin
            before = F.substr(part, state["at"] + 1, F.greatest(start - state["at"], F.lit(0)))
            return F.struct((s["stop"] - begin).alias("at"), F.concat(
                state["done"], before, F.when(start >= 0, placeholder).otherwise("")).alias("done"))

        return F.aggregate(spans, F.struct(F.lit(0).alias("at"), F.lit("").alias("done")), step,
                           lambda s: F.concat(s["done"], F.substr(part, s["at"] + 1)))

    def parts(held: Column) -> Column:
        def one(i: Column) -> Column:
            begin = i * held["size"]
            reaching = F.filter(held["spans"], lambda s: (s["start"] < begin + held["size"]) & (s["stop"] > begin))
            return let(F.struct(F.substr(text, begin + 1, held["size"]).alias("part"), reaching.alias("spans")),
                       lambda p: rewritten(p["part"], begin, p["spans"]))

        return F.array_join(F.transform(F.sequence(F.lit(0), F.floor(F.length(text) / held["size"]).cast("int")), one), "")

    return let(F.struct(size.alias("size"), merged(found).alias("spans")), parts)


def redact(docs: DataFrame, rules: EntropyRules = EntropyRules(), placeholder: str = "[redacted]") -> DataFrame:
    """``docs`` with every finding in ``text`` replaced; same rows, same columns.

    ``n_chars``, if present, is set to the new length where a text changed.
    """
    held = docs.select(F.struct("*").alias("row"), find(F.col("text"), rules)["all_spans"].alias("found"))
    text, has = F.col("row.text"), F.size("found") > 0
    new = F.when(has, redacted(text, F.col("found"), placeholder)).otherwise(text)
    changed = {"text": new}
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed["n_chars"] = F.when(has, F.length(new).cast(kind)).otherwise(F.col("row.n_chars"))
    return held.select(*[changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, a digest of the pattern matches, and all spans for every document."""
    found = scan(tables.read(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(written(F.col("base")), 256).alias("base_sha256"),
        written(F.col("all_spans")).alias("spans"))
