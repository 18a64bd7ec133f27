"""Find secrets in texts: assigned passwords, access keys, hex digests and strings of high entropy.

Three kinds follow fixed patterns. Two more look at long unbroken strings: a window slides over
each run of one class (hex digits of either case, or letters and digits), and the string is reported if
the Shannon entropy of a window reaches the class's threshold. The counts of a window are those of
the one before, with one character more and one less. Strings on the allow-list are left alone,
and so are strings inside a span that a fixed pattern found.

Everything is column expressions over one row. Positions are code points; the end is exclusive. A
null text counts as empty. Time grows in proportion to the text, but for sorting its spans.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgeline.llm.tables import let

#: Kinds in the order that breaks ties between spans with the same start.
KINDS = ("assign", "access", "hex", "entropy_hex", "entropy_text")

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}+"
MIN_ASSIGNED, MIN_ACCESS = 8, 16
#: A text without any of these can't match ``ASSIGN``.
ASSIGN_HINTS = ("passw", "secret", "token", "api")

#: Unbroken strings to examine.
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+"
#: Runs of hex digits in a candidate; numbers and words are none.
HEX_RUN = r"[0-9A-Fa-f]{20,}+"
HEX_MIXED = r"[0-9][A-Fa-f]|[A-Fa-f][0-9]"
#: Entropy classes: characters, and least bits per character of a window.
HEX_CLASS = ("0123456789abcdef", 3.0)
TEXT_CLASS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", 3.7)
ENTROPY_WINDOW = 20
#: Candidates that are no secrets: words, numbers, paths, rules, UUIDs, and samples in documentation.
ALLOWED = (
    r"^[A-Za-z/_=-]+$",
    r"^[0-9/_=+-]+$",
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"(?i)example|sample|dummy|x{6}|0123456789|abcdefgh",
    r"(.)\1{7}",
)


def _running_totals(numbers: Column) -> Column:
    """Sums of the numbers up to each one, in log n passes."""
    passes = F.sequence(F.lit(0), F.ceil(F.log2(F.size(numbers) + 1.0)).cast("int"))

    def add(sums: Column, k: Column) -> Column:
        step = F.pow(F.lit(2.0), k).cast("int")
        return F.transform(sums, lambda x, i: x + F.coalesce(F.get(sums, i - step), F.lit(0)))

    return F.aggregate(passes, numbers, add)


def find_all(text: Column, pattern: str, kind: int, judged: Column | None = None) -> Column:
    """Spans of all leftmost non-overlapping matches, with the matched string.

    Spark gives the matches and the pieces between them; running totals of their lengths give
    the places. ``judged`` is an array beside the matches to carry instead of their text.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def placed(matches: Column) -> Column:
        gaps = F.split(text, pattern, -1)
        steps = F.zip_with(matches, F.slice(gaps, 1, F.size(matches)), lambda m, g: F.length(m) + F.length(g))
        return let(
            F.arrays_zip(_running_totals(steps).alias("end"), matches.alias("match"), (matches if judged is None else judged).alias("value")),
            lambda spans: F.transform(
                spans,
                lambda s: F.struct(
                    (s["end"] - F.length(s["match"])).alias("start"), F.lit(kind).alias("kind"), s["end"].alias("end"), s["value"].alias("value")
                ),
            ),
        )

    return let(found, lambda m: F.when(F.size(m) > 0, placed(m)).otherwise(_none()))


def _none() -> Column:
    return F.array().cast("array<struct<start: int, kind: int, end: int, value: string>>")


def _highest_entropy(string: Column, alphabet: str) -> Column:
    """The highest entropy, in bits per character, of a window on a string's characters of one class.

    For a window of n characters with counts c, it is log2(n) - sum(c * log2(c)) / n. Moving the
    window changes two counts and so two terms of the sum. Shorter strings have no window.
    """
    places = F.transform(F.split(string, ""), lambda c: F.when(c == "", -1).otherwise(F.instr(F.lit(alphabet), c) - 1))

    def term(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(0.0)

    def slide(codes: Column) -> Column:
        start = F.struct(
            F.array_repeat(F.lit(0), len(alphabet)).alias("counts"), F.lit(0.0).alias("sum"), F.lit(float("inf")).alias("least"), F.lit(0).alias("i")
        )

        def move(state: Column, new: Column) -> Column:
            old = F.get(codes, state["i"] - ENTROPY_WINDOW)
            more = F.get(state["counts"], new)
            added = state["sum"] + term(more + 1) - term(more)
            less = F.get(state["counts"], old) + (old == new).cast("int")
            total = added + F.when(old.isNotNull(), term(less - 1) - term(less)).otherwise(0.0)
            gone = F.coalesce(old, F.lit(-1))
            counts = F.transform(state["counts"], lambda c, k: c + (k == new).cast("int") - (k == gone).cast("int"))
            least = F.when(state["i"] >= ENTROPY_WINDOW - 1, F.least(state["least"], total)).otherwise(state["least"])
            return F.struct(counts.alias("counts"), total.alias("sum"), least.alias("least"), (state["i"] + 1).alias("i"))

        return F.aggregate(codes, start, move, lambda s: F.log2(F.lit(float(ENTROPY_WINDOW))) - s["least"] / ENTROPY_WINDOW)

    return let(F.filter(places, lambda p: p >= 0), slide)


def _entropy_kind(string: Column) -> Column:
    """The entropy kind of a candidate, or null."""
    allowed = F.lit(False)
    for pattern in ALLOWED:
        allowed = allowed | string.rlike(pattern)
    runs = F.filter(F.regexp_extract_all(string, F.lit(HEX_RUN), F.lit(0)), lambda r: r.rlike(HEX_MIXED))
    is_hex = F.exists(runs, lambda r: _highest_entropy(F.lower(r), HEX_CLASS[0]) >= HEX_CLASS[1])
    return (
        F.when(allowed, None)
        .when(is_hex, 3)
        .when(_highest_entropy(string, TEXT_CLASS[0]) >= TEXT_CLASS[1], 4)
    )


def base_spans(text: Column) -> Column:
    """Spans of the three kinds with fixed patterns."""
    lower = F.lower(text)
    hinted = F.lit(False)
    for hint in ASSIGN_HINTS:
        hinted = hinted | lower.contains(hint)
    values = F.regexp_extract_all(text, F.lit(ASSIGN), F.lit(2))
    assigned = F.when(hinted, F.filter(find_all(text, ASSIGN, 0, values), lambda s: F.length(s["value"]) >= MIN_ASSIGNED)).otherwise(_none())
    access = F.filter(find_all(text, ACCESS, 1), lambda s: F.length(s["value"]) >= MIN_ACCESS)
    access = F.when(text.contains("AKIA"), access).otherwise(_none())
    return F.concat(assigned, access, find_all(text, HEX, 2))


def entropy_spans(text: Column, base: Column) -> Column:
    """Spans of strings with high entropy that lie in no span of ``base``."""

    def free(s: Column) -> Column:
        return ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))

    def named(s: Column) -> Column:
        return F.struct(s["start"].alias("start"), _entropy_kind(s["value"]).alias("kind"), s["end"].alias("end"), s["value"].alias("value"))

    return F.filter(F.transform(F.filter(find_all(text, CANDIDATE, 3), free), named), lambda s: s["kind"].isNotNull())


def find_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and its secrets: ``base`` and ``more`` are arrays of (start, kind, end, value), sorted by start."""
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = text.select("doc_id", "text", F.sort_array(base_spans(F.col("text"))).alias("base"))
    return found.select("doc_id", "base", F.sort_array(entropy_spans(F.col("text"), F.col("base"))).alias("more"))


def _listed(spans: Column) -> Column:
    """kind:start:end of each span, comma-joined."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: how many spans of each fixed kind, a digest of them, and all spans as text."""

    def count(kind: int) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")

    return find_secrets(docs).select(
        "doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.sort_array(F.concat("base", "more"))).alias("spans"),
    )
