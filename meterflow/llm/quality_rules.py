"""Text quality rules as a ledger: each rule once per document, one bit each.

The ledger keeps a document's measurements and a bitmask of the rules it fails.
A policy is a named set of rules; applying one, or asking what it would drop
without one of its rules, reads the bits and never the texts again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.toxic_words import letter_words

#: Words are separated by these characters.
SPACES = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
#: Rule name to its failure condition over the measurements; its place is its bit.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "word_length": "word_chars < 2 * n_words or word_chars > 15 * n_words",
    "symbols": "5 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "shouting": "2 * n_capitals > word_chars",
    "toxic_words": "n_toxic_words > 0",
}
#: Versions of the keep decision: a document is kept if it fails none of the rules.
POLICIES = {
    "base": ("too_few_words", "repeated_windows"),
    "v1": ("too_few_words", "repeated_windows", "word_length", "symbols", "repeated_lines",
           "shouting"),
    "v2": tuple(RULES),
}


def policy_mask(policy: str) -> int:
    """The bits of a policy's rules."""
    return sum(1 << list(RULES).index(rule) for rule in POLICIES[policy])


def _count_of(characters: str) -> Column:
    """How many characters of a class (as in ``[A-Z]``) the text has."""
    return F.regexp_count("body", F.lit(f"[{characters}]")).cast("long")


def _repeated_words(words: str) -> Column:
    """Words in runs of ``WINDOW`` words that the array holds twice or more.

    Only texts with a repeated run pay for sorting their runs to find where each
    one starts; overlapping runs count their words once.
    """
    runs = (f"transform(sequence(1, size({words}) - {WINDOW - 1}), "
            f"i -> xxhash64(slice({words}, i, {WINDOW})))")
    placed = "array_sort(transform(run, (h, i) -> struct(h, i)))"
    again = ("filter(s, (x, i) -> x.h = get(s, i - 1).h or x.h = get(s, i + 1).h)")
    starts = f"array_sort(transform({again}, x -> x.i))"
    covered = (f"aggregate(transform(p, (x, i) -> least({WINDOW}, "
               f"coalesce(get(p, i + 1) - x, {WINDOW}))), 0L, (total, n) -> total + n)")
    # A one-element array binds a name to a value that an expression uses repeatedly.
    return F.expr(f"""
        case when size({words}) <= {WINDOW} then 0L else transform(array({runs}), run ->
            case when size(array_distinct(run)) = size(run) then 0L else
                transform(transform(array({placed}), s -> {starts}), p -> {covered})[0]
            end)[0] end""")


def measure(docs: DataFrame, toxic_words: Sequence[str] = ()) -> DataFrame:
    """The ledger of ``docs``: measurements, and in ``failed`` a bit for each failed rule.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  A null text
    counts as empty, without words; it fails the rule on few words.  Words are runs of
    characters other than ASCII white space; a repeated line has a word and
    equals an earlier one.  ``toxic_words`` are lower-case words of letters only;
    without any, no document fails the rule on them.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("body"))
    split = texts.select(
        "doc_id", "body", F.array_remove(F.split("body", f"[{SPACES}]+"), "").alias("words"),
        F.split("body", "\n").alias("lines"))
    split = split.withColumn("full", F.filter("lines", lambda line: line.rlike(f"[^{SPACES}]")))
    n_toxic_words = F.size(F.array_intersect(
        letter_words(F.col("body")), F.lit(list(toxic_words)))) if toxic_words else F.lit(0)
    measured = split.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _count_of(SYMBOLS).alias("n_symbols"),
        (F.size("full") - F.size(F.array_distinct("full"))).cast("long").alias("n_dup_lines"),
        _repeated_words("words").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        _count_of("A-Z").alias("n_capitals"),
        n_toxic_words.cast("long").alias("n_toxic_words"))
    bits = [F.when(F.expr(condition), 1 << i).otherwise(0)
            for i, condition in enumerate(RULES.values())]
    return measured.withColumn("failed", sum(bits[1:], bits[0]))


def fails(policy: str) -> Column:
    """Whether a ledger row fails a rule of ``policy``."""
    return F.col("failed").bitwiseAND(policy_mask(policy)) != 0


def ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of ``policy``: documents that fail it, and those that only it drops."""
    patterns = (ledger.groupBy(F.col("failed").bitwiseAND(policy_mask(policy)).alias("bits"))
                .agg(F.count("*").alias("n")))
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"),
                                         F.lit(1 << list(RULES).index(r)).alias("bit"))
                                for r in POLICIES[policy]))).alias("r")
    return (patterns.select("bits", "n", rules).groupBy("r.rule")
            .agg(F.sum(F.when(F.expr("bits & r.bit != 0"), F.col("n")).otherwise(0)).alias("failing"),
                 F.sum(F.when(F.expr("bits = r.bit"), F.col("n")).otherwise(0))
                 .alias("dropped_by_it_alone")))
