"""Passwords, keys and other secrets in texts.

Secrets with a known form are found by patterns. For the rest, each long run
of letters, digits and a few signs is read through a sliding window: where the
characters of a window are spread as evenly as random ones would be, the run
is taken for a secret, unless an allow-list names it. All work is done by
Spark's own functions in one pass without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Pattern:
    """A kind of secret: what it looks like, a cheaper test for texts that may hold one, and the length of `group` it needs."""

    kind: str
    regex: str
    hint: str
    group: int = 0
    least: int = 1


#: Kinds in the order in which spans with the same start are listed.
PATTERNS = (
    # Values that follow a telling name; a name with a short value is passed over together with it.
    Pattern("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", r"(?i)(?:passw(?:or)?d|secret|token|api_?key)[\"']?\x20*[:=]", 2, 8),
    Pattern("access", r"AKIA[A-Z0-9]{12,}", r"AKIA[A-Z0-9]{12}"),
    Pattern("hex", r"[0-9a-f]{32,}", r"[0-9a-f]{32}"),
)


@dataclass(frozen=True)
class CharacterClass:
    """Runs of certain characters, and from how many bits a character on a window of them looks random, if ever."""

    name: str
    whole: str
    window: int
    least_bits: float | None


#: The first class whose pattern fits a whole run counts.
CLASSES = (
    # Phone lists, and names of files and pages, are spread as evenly as secrets of such characters.
    CharacterClass("digits", r"[0-9+/_-]+", 24, None),
    CharacterClass("one case", r"[a-z+/_-]+|[A-Z+/_-]+", 24, None),
    CharacterClass("hexadecimal", r"[0-9A-Fa-f]+", 32, 3.2),
    CharacterClass("any", r".+", 24, 4.0),
)
RANDOM = "random"
_RUN = r"[A-Za-z0-9+/_-]{24,}"

#: Runs that look random but are no secrets: examples, alphabets, and checksums of packages.
ALLOWED = (r"(?i)example", r"(?i)abcdefghijk", r"0123456789", r"(?i)^sha(?:1|256|384|512)-", r"(?i)qwertyuiop")

#: Elements that are summed up side by side.
_BLOCK = 512


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def sums_before(values: Column) -> Column:
    """For each number of an array, the sum of those before it.

    Sums are gathered in blocks, as appending to one long array would copy it each time.
    """
    none = F.array().cast("array<long>")

    def block(start: Column, part: Column) -> Column:
        return F.aggregate(part, F.struct(start.alias("sum"), none.alias("out")), lambda s, v: F.struct((s["sum"] + v).alias("sum"), F.concat(s["out"], F.array(s["sum"])).alias("out")))

    start = F.struct(F.lit(0).cast("long").alias("sum"), F.array().cast("array<array<long>>").alias("out"))
    step = lambda s, b: _with(block(s["sum"], F.slice(values, b * _BLOCK + 1, _BLOCK)), lambda r: F.struct(r["sum"].alias("sum"), F.concat(s["out"], F.array(r["out"])).alias("out")))
    return F.flatten(F.aggregate(F.sequence(F.lit(0), F.floor(F.size(values) / _BLOCK).cast("int")), start, step)["out"])


def located(text: Column, regex: str, hint: str, group: int = 0) -> Column:
    """All matches in order, leftmost first and without overlaps: `start` and `end` in characters, and the text of `group`."""
    found = F.regexp_extract_all(text, F.lit(regex), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(regex), F.lit(group)) if group else found
    # What lies between matches tells where they start.
    gaps = F.transform(F.split(text, regex, -1), F.length)

    def spans(gaps: Column, found: Column, values: Column) -> Column:
        steps = F.transform(found, lambda m, i: (F.get(gaps, i) + F.length(m)).cast("long"))
        placed = lambda before: F.transform(before, lambda at, i: F.struct(
            (at + F.get(gaps, i)).alias("start"), (at + F.get(gaps, i) + F.length(F.get(found, i))).alias("end"), F.get(values, i).alias("value")))
        return _with(_with(steps, sums_before), placed)

    all_matches = _with(F.struct(gaps.alias("gaps"), found.alias("found"), values.alias("values")), lambda p: spans(p["gaps"], p["found"], p["values"]))
    return F.when(text.rlike(hint), all_matches).otherwise(F.array().cast("array<struct<start:long,end:long,value:string>>"))


def random_part(run: Column, window: int, least_bits: float) -> Column:
    """`first` and `last` (exclusive) character of the windows that look random, or nulls.

    A window's entropy follows from the sum of n * log2(n) over the counts n of
    its characters. One step changes two counts, so only their terms change.
    """
    terms = F.array(*[F.lit(n * log2(n) if n else 0.0) for n in range(window + 1)])

    def slide(chars: Column) -> Column:
        def step(s: Column, i: Column) -> Column:
            before = F.slice(chars, F.greatest(i - window, F.lit(0)) + 1, F.least(i, F.lit(window)))
            enters, leaves = F.get(chars, i), F.get(chars, i - window)
            count = lambda c: F.size(F.filter(before, lambda x: x == c))
            grown = _with(count(enters), lambda n: F.get(terms, n + 1) - F.get(terms, n))
            shrunk = F.when(i < window, F.lit(0.0)).otherwise(_with(count(leaves), lambda n: F.get(terms, n) - F.get(terms, n - 1)))
            change = F.when((i >= window) & (enters == leaves), F.lit(0.0)).otherwise(grown - shrunk)
            return _with(s["sum"] + change, lambda total: _marked(s, total, i))

        def _marked(s: Column, total: Column, i: Column) -> Column:
            random = (i >= window - 1) & (F.lit(log2(window)) - total / window >= least_bits)
            return F.struct(
                total.alias("sum"), F.when(random & s["first"].isNull(), i - window + 1).otherwise(s["first"]).alias("first"), F.when(random, i + 1).otherwise(s["last"]).alias("last"))

        start = F.struct(F.lit(0.0).alias("sum"), F.lit(None).cast("int").alias("first"), F.lit(None).cast("int").alias("last"))
        return F.aggregate(F.sequence(F.lit(0), F.size(chars) - 1), start, step)

    return F.when(F.length(run) >= window, _with(F.split(run, ""), slide))


def _known_spans(text: Column, rank: int) -> Column:
    """Matches of one pattern that are long enough."""
    p = PATTERNS[rank]
    found = F.filter(located(text, p.regex, p.hint, p.group), lambda m: F.length(m["value"]) >= p.least)
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(p.kind).alias("kind")))


def _random_spans(text: Column, known: Column) -> Column:
    """Parts of long runs that look random, without those that overlap a known span."""
    allowed = lambda value: F.coalesce(*[F.when(value.rlike(p), F.lit(True)) for p in ALLOWED], F.lit(False))

    def part(value: Column) -> Column:
        chosen = F.lit(None).cast("struct<sum:double,first:int,last:int>")
        for c in reversed(CLASSES):
            found = F.lit(None) if c.least_bits is None else random_part(value, c.window, c.least_bits)
            chosen = F.when(value.rlike(f"^(?:{c.whole})$"), found).otherwise(chosen)
        return chosen

    fresh = lambda m: ~F.exists(known, lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"])) & ~allowed(m["value"])
    found = F.transform(F.filter(located(text, _RUN, _RUN), fresh), lambda m: _with(part(m["value"]), lambda p: F.struct(
        (m["start"] + p["first"]).alias("start"), F.lit(len(PATTERNS)).alias("rank"), (m["start"] + p["last"]).alias("end"), F.lit(RANDOM).alias("kind"))))
    return F.filter(found, lambda s: s["start"].isNotNull())


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id`, `known` and `spans` of each row: secrets of a known form, and these with all that look random.

    Both are arrays of `start`, `rank`, `end` and `kind`, sorted by start and
    then by kind; places count characters, and `end` is exclusive. Null and
    empty texts have none. Repeated rows and null ids are kept as they are.
    The allow-list only applies to spans that were found by their randomness.
    """
    text = F.coalesce(F.col(f"`{text_col}`").cast("string"), F.lit(""))
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), text.alias("text"))
    rows = rows.select("doc_id", "text", F.sort_array(F.concat(*[_known_spans(F.col("text"), rank) for rank in range(len(PATTERNS))])).alias("known"))
    return rows.select("doc_id", "known", F.sort_array(F.concat("known", _random_spans(F.col("text"), F.col("known")))).alias("spans"))


def as_text(spans: str) -> Column:
    """Spans as `kind:start:end`, with commas between them."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
