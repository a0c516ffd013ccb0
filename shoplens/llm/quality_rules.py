"""Quality rules for documents, kept as a ledger of measurements and failure bits.

Every rule is evaluated once for each document and sets its own bit when the
document fails it. Policies pick the bits that reject; since they only read
the ledger, a policy can be changed, compared or taken apart without reading a
text again. All work is done by Spark's own functions in one pass without a
shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Characters that mark tables, markup and clutter.
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\f\r"
#: Words in a window that must not come back.
WINDOW = 3

#: Rules by bit, lowest first: the name and the condition under which a document fails.
RULES: list[tuple[str, str]] = [
    ("few_words", "n_words < 50"),
    ("repeated_windows", "100 * n_repeat_words > 50 * n_words"),
    ("many_symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "n_dup_lines > 2 AND 10 * n_dup_lines > 3 * n_lines"),
    ("word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    ("mostly_capitals", "2 * n_capitals > word_chars"),
]


@dataclass(frozen=True)
class Policy:
    """A version of which rules reject, and how many of them a document may fail."""

    version: str
    rejects: tuple[str, ...]
    allowed: int = 0

    def mask(self) -> int:
        return sum(1 << i for i, (name, _) in enumerate(RULES) if name in self.rejects)


BASE = Policy("base", ("few_words", "repeated_windows"))
STANDARD = Policy("standard-1", tuple(name for name, _ in RULES))


def passes(policy: Policy, failures: str = "failures") -> Column:
    """Whether a ledger row passes a policy."""
    return F.bit_count(F.col(failures).bitwiseAND(F.lit(policy.mask()))) <= policy.allowed


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def repeated_words(words: Column) -> Column:
    """Number of words that lie in a window found twice or more in the text.

    Hashes of all windows are sorted together with their places, so equal ones
    stand side by side and long texts take no more than a sort.
    """

    def covered(places: Column) -> Column:
        reach = lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - p, F.lit(WINDOW))).cast("long")
        return F.aggregate(F.transform(places, reach), F.lit(0).cast("long"), lambda a, b: a + b)

    def again(placed: Column) -> Column:
        same = lambda i, h: F.coalesce(F.get(placed, i)["h"] == h, F.lit(False))
        return F.transform(F.filter(placed, lambda x, i: same(i - 1, x["h"]) | same(i + 1, x["h"])), lambda x: x["i"])

    def count(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        found = _with(placed, lambda p: _with(F.sort_array(again(p)), covered))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(found)

    hashes = lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(WINDOW)]))
    return _with(words, lambda w: F.when(F.size(w) < WINDOW, F.lit(0).cast("long")).otherwise(_with(hashes(w), count)))


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id`, the measurements and `failures` (long), one row for each row of `docs`.

    Words are runs of characters other than ASCII white space. Null and empty
    texts have no words: all measurements are 0 and the rules on the number of
    words fail. Repeated rows and null ids are kept as they are.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), text.alias("text"))
    rows = rows.select(
        "doc_id", "text",
        F.filter(F.split("text", f"[{SPACES}]+"), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACES}]")).alias("lines"),
    )
    measured = rows.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).alias("n_repeat_words"),
        F.regexp_count("text", F.lit("\\p{Lu}")).cast("long").alias("n_capitals"),
    )
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)).cast("long") for i, (_, rule) in enumerate(RULES)]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.select("*", failures.alias("failures"))


def ablation(rows: DataFrame, policy: Policy) -> DataFrame:
    """What each rule of a policy does: `rule`, `failed`, `rejected_alone` and `kept_without`.

    `failed` counts documents that fail the rule, `rejected_alone` those that
    only this rule rejects, and `kept_without` those that pass without it. The
    ledger is first summed to one row for each combination of bits.
    """
    combinations = rows.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask())).alias("failures")).agg(F.count(F.lit(1)).alias("n"))
    used = [(name, 1 << i) for i, (name, _) in enumerate(RULES) if name in policy.rejects]
    each = combinations.select("failures", "n", F.inline(F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(b).cast("long").alias("bit")) for n, b in used])))
    fails = F.col("failures").bitwiseAND(F.col("bit")) != 0
    others = F.bit_count(F.col("failures").bitwiseAND(F.bitwise_not("bit")))
    rejected = F.bit_count("failures") > policy.allowed
    count = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(F.lit(0).cast("long")))
    return each.groupBy("rule").agg(
        count(fails).alias("failed"), count(rejected & (others <= policy.allowed)).alias("rejected_alone"), count(others <= policy.allowed).alias("kept_without"))


def keep_good(docs: DataFrame, policy: Policy = STANDARD, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of `docs` that pass a policy, unchanged."""
    columns = docs.columns
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    kept = ledger(whole).where(passes(policy))
    return kept.select("doc_id.*")
