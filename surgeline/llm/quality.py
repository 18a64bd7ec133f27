"""Quality rules for documents, run as a short-circuit cascade in the order that rejects soonest.

A rule is a condition on the text that is true for a document to reject. A document
is rejected as soon as one rule holds, so the order of the rules changes the time a
run takes but never its result. ``order_rules`` tries each rule on a small sample and
puts those first that reject the most documents for their cost.

Everything is column expressions; no rule shuffles or leaves the JVM. A null text has
no words. Very long texts are measured whole, in time n log n at most.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surgeline.llm.tables import let, written

#: White space that separates words, as a Java character class without its brackets.
SPACE = r"\x20\x09-\x0D"
#: Characters of scripts that don't separate words by spaces, with their punctuation, in the same form.
UNSPACED = (
    r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}"
    r"\x{3000}-\x{303F}\x{30FB}\x{30FC}\x{FF00}-\x{FFEF}"
)
#: Windows of this many words are compared to find repeated passages inside a text.
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
#: Documents on which the rules are timed; bounds the sample, not the corpus.
SAMPLE_ROWS = 1000


def split_words(text: Column) -> Column:
    """The words of a text: runs of anything but white space."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), f"^[{SPACE}]+", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        let(F.split(trimmed, f"[{SPACE}]+"), lambda w: F.when(F.get(w, F.size(w) - 1) == "", F.slice(w, 1, F.size(w) - 1)).otherwise(w))
    )


def count_words(text: Column) -> Column:
    """Number of words, without keeping them."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def symbols(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[#*$%&|<>]")), F.lit(0)).cast("long")


def duplicate_lines(text: Column) -> Column:
    """Lines holding a word that are equal to an earlier line of the same text."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(f"[^{SPACE}]"))
    return F.coalesce(let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))), F.lit(0)).cast("long")


def _after(items: Column, n: int) -> Column:
    return F.slice(items, n + 1, F.greatest(F.size(items) - n, F.lit(0)))


def _paired(hashes: Column, step: int) -> Column:
    """Each hash joined with the one ``step`` places later."""
    return let(hashes, lambda h: F.zip_with(h, _after(h, step), lambda a, b: F.xxhash64(a, b)))


def _covered(windows: Column) -> Column:
    """Words that lie in windows whose hash occurs twice or more: sort, keep neighbours that are equal, add up."""
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def same(x: Column, y: Column) -> Column:
        return F.coalesce(x["h"] == y["h"], F.lit(False))

    places = let(
        ordered,
        lambda s: F.sort_array(F.transform(F.filter(s, lambda x, k: same(x, F.get(s, k - 1)) | same(x, F.get(s, k + 1))), lambda x: x["i"])),
    )
    return let(
        places,
        lambda p: F.aggregate(
            F.zip_with(p, _after(p, 1), lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW))),
            F.lit(0).cast("long"),
            lambda total, n: total + n,
        ),
    )


def repeated_words(words: Column) -> Column:
    """Words inside ``WINDOW``-word windows that the text holds at least twice.

    Hashes of 1, 2, 4 and then 8 consecutive words are built from each other. Only a
    text with a repeated hash pays for finding out where.
    """
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    for step in (1, 2, 4):
        hashes = _paired(hashes, step)
    windows = let(hashes, lambda h: F.slice(h, 1, F.greatest(F.size(h) - (WINDOW - 1), F.lit(0))))
    return let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), _covered(w)).otherwise(F.lit(0).cast("long")))


def measures(text: Column) -> Column:
    """A struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words for a text."""
    return let(
        split_words(text),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            symbols(text).alias("n_symbols"),
            duplicate_lines(text).alias("n_dup_lines"),
            repeated_words(w).alias("n_repeat_words"),
        ),
    )


def overlong_words(text: Column, n_words: Column) -> Column:
    """Whether words have more than 20 characters on average.

    Text in scripts without spaces is no word but stands between words, like a space.
    """
    apart = f"{UNSPACED}{SPACE}"
    letters, others = F.length(F.regexp_replace(text, f"[{apart}]+", "")), F.regexp_count(text, F.lit(f"[^{apart}]+"))
    return (F.length(text) - n_words > 20 * n_words) & (~text.rlike(f"[{UNSPACED}]") | (letters > 20 * others))


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    """The two rules that always apply: too few words, or too large a part of them repeated."""
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEATED_PERCENT * n_words)


def text_rules(text: Column, n_words: Column) -> dict[str, Column]:
    """Conditions under which a text of ``n_words`` is rejected besides ``base_failed``.

    They target machine output and page furniture, and leave prose alone whatever its
    language: symbol noise, shouting, stuttering, and words far shorter or longer than any language has.
    """
    text = F.coalesce(text, F.lit(""))
    return {
        "symbol_noise": symbols(text) * 10 > n_words,
        "exclamations": F.regexp_count(text, F.lit("!")) * 4 > n_words,
        "shouting": F.regexp_count(text, F.lit(r"\p{Lu}{2,}")) * 2 > n_words,
        "word_length": (F.length(text) - n_words < 2 * n_words) | overlong_words(text, n_words),
        "stutter": let(split_words(text), lambda w: F.size(F.filter(w, lambda x, i: x == F.get(w, i + 1))) * 3 > n_words),
        "duplicate_lines": duplicate_lines(text) * 2 > F.size(F.split(text, "\n")),
    }


def document_rules(text: Column, n_words: Column) -> dict[str, Column]:
    """Every rule as a condition on the text, for filtering without the other measures."""
    repeated = 100 * repeated_words(split_words(text)) > MAX_REPEATED_PERCENT * n_words
    return {"too_short": n_words < MIN_WORDS, "repetition": repeated} | text_rules(text, n_words)


def order_rules(docs: DataFrame, rules: dict[str, Column], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by documents rejected per second on a sample of ``sample_rows`` documents.

    Rules that reject nothing there follow, cheapest first. The sample only orders them.
    """
    sample = written(docs.select("text").limit(sample_rows), "rule-sample")

    def seconds_and_hits(rule: Column) -> tuple[float, int]:
        began = time.perf_counter()
        hits = sample.agg(F.count_if(rule)).first()[0]
        return time.perf_counter() - began, hits

    idle = min(seconds_and_hits(F.col("text").isNull())[0] for _ in range(2))
    tried = {name: seconds_and_hits(rule) for name, rule in rules.items()}
    cost = {name: max(s - idle, 1e-3) for name, (s, _) in tried.items()}
    return sorted(rules, key=lambda name: (-tried[name][1] / cost[name], cost[name]))


def cascade(rules: dict[str, Column], order: list[str]) -> Column:
    """True if a rule rejects; later rules are not evaluated once one has."""
    out = F.when(rules[order[0]], True)
    for name in order[1:]:
        out = out.when(rules[name], True)
    return out.otherwise(False)


def measured_documents(docs: DataFrame) -> DataFrame:
    """doc_id, the five measures, ``base_failed`` and the cascade's verdict ``kept``, one row per document."""
    text, docs = F.col("text"), docs.select("doc_id", "text")
    order = order_rules(docs, text_rules(text, count_words(text)))
    judged = docs.select("doc_id", "text", measures(text).alias("m")).select(
        "doc_id", "text", "m.*", base_failed(F.col("m.n_words"), F.col("m.n_repeat_words")).alias("base_failed")
    )
    kept = F.when(F.col("base_failed"), False).otherwise(~cascade(text_rules(text, F.col("n_words")), order))
    return judged.withColumn("kept", kept).drop("text")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that no rule rejects, with all their columns."""
    text = F.col("text")
    order = order_rules(docs, document_rules(text, count_words(text)))
    return docs.where(~let(count_words(text), lambda n: cascade(document_rules(text, n), order)))
