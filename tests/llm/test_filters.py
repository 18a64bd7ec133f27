"""Quality rules, near-duplicates, benchmark passages, repeated lines and mixing on small odd tables."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from surgeline.llm import benchmark_overlap, graph, line_duplicates, mixing, near_duplicates, quality

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


def by_id(df):
    return {r.doc_id: r for r in df.where("doc_id is not null").collect()}


def test_quality_measures_match_a_plain_count(documents):
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    symbols = re.compile(r"[#*$%&|<>]")
    for i, row in by_id(quality.measured_documents(documents)).items():
        words = SPACED.findall(texts[i])
        windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        counts = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(8)}
        lines = [x for x in texts[i].split("\n") if SPACED.search(x)]
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(symbols.findall(texts[i])), len(lines) - len(set(lines)), len(covered),
        )
        assert row.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_quality_keeps_prose_and_all_columns(documents, empty):
    kept = quality.keep_good(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {1, 2, 3, 9, None}
    assert quality.keep_good(empty).count() == 0


def test_quality_keeps_prose_without_spaces(spark):
    """Made-up articles of 30 paragraphs, which differ in their first characters, and one text of long strings."""
    sentences = ("今年の春は例年より暖かく、Python3で書いた記録によると桜も早く咲いた。", "今年春天比往年暖和，城里的樱花也开得更早。", "ปีนี้ฤดูใบไม้ผลิอบอุ่นกว่าทุกปีและดอกไม้บานเร็วขึ้น")
    rows = [(i, "\n".join(chr(ord(s[0]) + k) + s * 3 for k in range(30))) for i, s in enumerate(sentences)]
    rows.append((9, "\n".join(f"{k}" + "abcdefghij" * 5 + "春" for k in range(30))))
    kept = quality.keep_good(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id for r in kept.collect()} == {0, 1, 2}


def test_near_duplicates(documents, empty):
    groups = by_id(near_duplicates.group_documents(documents))
    assert [groups[i].component_id for i in (1, 2, 3, 4, 5, 6, 10)] == [1, 1, 1, 4, 5, 6, 1]
    kept = near_duplicates.drop_near_duplicates(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == {1, 4, 5, 6, 7, 8, 9, None}
    assert near_duplicates.group_documents(empty).count() == 0


def test_near_duplicate_chain_without_a_hub(spark):
    """Each made-up text differs from the next in a few words, and from the one after that in too many."""
    words = [f"w{i}" for i in range(100)]
    rows = []
    for i in range(12):
        rows.append((100 - i, " ".join(words)))
        words[i * 8] = f"new{i}"
    groups = near_duplicates.group_documents(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.component_id for r in groups.collect()} == {89}


def test_components_of_a_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(30)] + [(50, 40), (40, 50)], "a long, b long")
    found = {r.node: r.component for r in graph.components(links).collect()}
    assert found == {i: 0 for i in range(1, 31)} | {50: 40}


def test_benchmark_passages(documents, benchmark, empty):
    rows = by_id(benchmark_overlap.overlap_report(documents, benchmark))
    assert (rows[7].n_hit, rows[7].n_items, rows[6].n_hit, rows[1].n_hit, rows[4].n_words) == (10, 1, 2, 0, 0)
    clean = benchmark_overlap.decontaminate(documents, benchmark)
    assert clean.columns == documents.columns
    assert {r.doc_id for r in clean.collect()} == {1, 2, 3, 4, 5, 8, 9, 10, None}
    cut = by_id(benchmark_overlap.decontaminate(documents, benchmark, remove="spans"))
    assert (cut[7].text, cut[6].text, len(cut)) == ("alpha ", "", 10)
    assert benchmark_overlap.overlap_report(empty, benchmark).count() == 0
    assert benchmark_overlap.overlap_report(documents, benchmark.limit(0)).where("contaminated").count() == 0


def test_benchmark_in_several_parts(documents, benchmark, monkeypatch):
    whole = benchmark_overlap.overlap_report(documents, benchmark).orderBy("doc_id").collect()
    monkeypatch.setattr(benchmark_overlap, "PART_WINDOWS", 1)
    assert benchmark_overlap.overlap_report(documents, benchmark).orderBy("doc_id").collect() == whole


def test_repeated_lines(documents, empty):
    rows = by_id(line_duplicates.line_report(documents))
    assert {i: r.removed_lines for i, r in rows.items() if r.n_removed} == {2: [0], 3: [0], 10: [0, 2]}
    left = line_duplicates.drop_repeated_lines(documents)
    assert left.columns == documents.columns
    assert by_id(left)[10].text == "Released under the MIT License."
    assert line_duplicates.line_report(empty).count() == 0


def test_short_repeated_lines_go_too(spark):
    rows = [(1, "Read more\n\nyes yes yes yes yes yes"), (2, "read more\n\nRead less\nyes yes yes yes yes yes")]
    found = line_duplicates.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.line) for r in found} == {(2, 0), (2, 3)}


def test_repeated_lines_match_a_comparison_of_all_pairs(spark):
    """Lines of made-up words, short and long, that each change a few words of an earlier line."""
    draw = random.Random(5)
    lines = [[f"w{draw.randrange(900)}" for _ in range(n)] for n in (1, 2, 3, 4, 5, 9, 10, 20, 40, 90, 150, 260)]
    while len(lines) < 400:
        changed = list(draw.choice(lines))
        for _ in range(draw.randrange(1 + len(changed) // 7)):
            changed[draw.randrange(len(changed))] = f"w{draw.randrange(900)}"
        lines.append(changed)
    draw.shuffle(lines)
    sets, gone = [set(x) for x in lines], set()
    for i, own in enumerate(sets):
        if any(100 * len(own & x) >= 80 * len(own | x) for x in sets[:i]):
            gone.add((i // 4, i % 4))
    rows = [(i // 4, "\n".join(" ".join(x) for x in lines[i : i + 4])) for i in range(0, len(lines), 4)]
    found = line_duplicates.repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert 50 < len(gone) < 390
    assert {(r.doc_id, r.line) for r in found} == gone


def test_places_of_rare_words_travel_packed():
    """Made-up places; what is packed must come back whole, in two thirds of the bytes of its numbers at most."""
    draw = np.random.default_rng(2)
    rows = np.zeros(5000, line_duplicates._PLACE)
    rows["key"] = np.sort(draw.integers(-(2**31), 2**31, 5000)) << 32 | draw.integers(4, 90, 5000)
    rows["doc_id"], rows["line"], rows["place"] = draw.integers(0, 10**6, 5000), draw.integers(0, 50, 5000), draw.integers(0, 18, 5000)
    rows["sketch_a"], rows["open"] = draw.integers(0, 2**64, 5000, np.uint64), True
    packed = line_duplicates._packed(rows)
    assert (line_duplicates._unpacked(packed, len(rows)) == rows).all()
    assert 3 * len(packed) <= 2 * rows.nbytes


def test_mix_reaches_its_targets(spark, empty):
    rows = [(i, "w " * (i % 9 + 1), None if i % 10 == 0 else f"s{min(i % 10, 3)}") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mix_plan(docs)
    sources = plan.groupBy("source_size", "target").agg(F.sum("taken").alias("taken"), F.sum("size").alias("size")).collect()
    assert all(abs(r.taken - r.target) <= 9 and r.size == r.source_size and r.target <= 2 * r.size for r in sources)
    assert abs(sum(r.target for r in sources) - 1.5 * sum(r.size for r in sources)) < 1
    assert plan.where("taken > 2 * size").isEmpty()
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    words = mixed.select(F.sum(F.size(F.split(F.trim("text"), " ")))).first()[0]
    assert words == sum(r.taken for r in sources)
    assert mixing.mix_plan(empty).count() == 0
