"""Corpus operators against plain Python over random made-up documents, and the whole pipeline."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

import corpus_pipeline
from surgeline.llm import benchmark_overlap, licenses, line_duplicates, mixing, near_duplicates, quality, secrets

ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    """Made-up texts of few different words, many of them changed copies, with a null and an empty one."""
    draw = random.Random(11)
    out = [[f"w{draw.randrange(60)}" for _ in range(draw.randrange(1, 90))] for _ in range(60)]
    while len(out) < 240:
        copy = list(draw.choice(out))
        for _ in range(draw.randrange(4)):
            copy[draw.randrange(len(copy))] = f"W{draw.randrange(60)}"
        out.append(copy)
    return dict(enumerate([None, "", *(draw.choice((" ", ", ", "\n")).join(words) for words in out)]))


def test_near_duplicate_groups(spark, texts):
    sets = {}
    for i, text in texts.items():
        words = SPACED.findall(lower(text))
        sets[i] = {tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    group = {i: i for i in sets}
    for i, own in sets.items():
        for j in range(i):
            if own and sets[j] and 100 * len(own & sets[j]) >= 80 * len(own | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if g == high else g for k, g in group.items()}
    found = near_duplicates.group_documents(spark.createDataFrame(list(texts.items()), SCHEMA), shingle_words=4).collect()
    assert len(set(group.values())) < 200
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), g, g == i) for i, g in group.items()}


def test_benchmark_hits(spark, texts):
    draw = random.Random(3)
    items = {900: None, 901: "w7 W8", 902: "?!", 903: "w5"}
    for i in range(904, 930):
        words = ALNUM.findall(texts[draw.randrange(2, 200)])
        at = draw.randrange(len(words))
        items[i] = " - ".join(words[at : at + draw.randrange(3, 25)])
    windows = {}
    for i, text in items.items():
        words = ALNUM.findall(lower(text))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k : k + 10]), set()).add(str(i))
    expected = {}
    for i, text in texts.items():
        words, hit, named = ALNUM.findall(lower(text)), set(), set()
        for window, owners in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k : k + len(window)]) == window:
                    hit.update(range(k, k + len(window)))
                    named |= owners
        expected[i] = len(words), len(hit), len(named), hashlib.sha256(",".join(sorted(named)).encode()).hexdigest(), bool(hit)
    docs, benchmark = spark.createDataFrame(list(texts.items()), SCHEMA), spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = benchmark_overlap.overlap_report(docs, benchmark).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for r in found} == expected


def test_license_phrases(spark):
    phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
    texts = [
        None, "", "MIT License", "mit-license; MIT\nLICENSE", "permit license", "the GNU General Public License and the Apache License, 2.0",
        "word " * 40_000 + "mit license", "mit licenses", "é mit license é apache  license",
    ]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()}
    for i, text in enumerate(texts):
        words, places, labels = ALNUM.findall(lower(text)), [], set()
        for phrase, label in phrases.items():
            own = phrase.split()
            here = [k for k in range(len(words)) if words[k : k + len(own)] == own]
            places += here
            labels |= {label} if here else set()
        row = found[i]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels)),
        )
        assert labels <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_secret_patterns(spark):
    """Made-up credentials and near misses."""
    texts = [
        None, "", "password = 'abcd1234efgh'", "PassWd:short", 'Api_Key" : "zzzzzzzzzz" token=aaaaaaaa', "AKIA" + "Q" * 12 + " AKIAQ",
        "deadbeef" * 5 + " " + "ab" * 10, "secret=" + "0123456789abcdef" * 3, "é password=éabcdefgh apikey: xyzxyzxyz" * 50, "a " * 50_000 + "token: 12345678",
    ]
    kinds = {
        "assign": (r"(?:[pP][aA][sS][sS][wW][oO][rR][dD]|[pP][aA][sS][sS][wW][dD]|[sS][eE][cC][rR][eE][tT]|[tT][oO][kK][eE][nN]|[aA][pP][iI]_?[kK][eE][yY])"
                   r"[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 8),
        "access": r"AKIA[A-Z0-9]+ 16".split(" "), "hex": r"[0-9a-f]+ 32".split(" "),
    }
    found = {r.doc_id: r for r in secrets.secret_report(spark.createDataFrame(list(enumerate(texts)), SCHEMA)).collect()}
    for i, text in enumerate(texts):
        spans = []
        for order, (kind, (pattern, least)) in enumerate(kinds.items()):
            spans += [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "") if len(m[m.re.groups]) >= int(least)]
        base = [span for _, _, span in sorted(spans)]
        row = found[i]
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(s.startswith(kind) for s in base) for kind in kinds), i
        assert row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert set(base) <= set(row.spans.split(",")) | {""}


def test_columns_named_like_internal_ones(spark, documents, benchmark):
    """Operators that return their input's columns leave them alone, whatever their names."""
    names = (
        "gone kept component component_id sum_a sum_b n_shingles halves node table hits items doc found none line lines n_removed removed_lines"
        " size target taken times bucket copies copy place key n words rule measures spent source_size turn part shard"
    ).split()
    rows = documents.select("doc_id", "text", "source").collect()
    docs = spark.createDataFrame([(*row, *names) for row in rows], "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names))
    for keep in (
        quality.keep_good, near_duplicates.drop_near_duplicates, lambda d: benchmark_overlap.decontaminate(d, benchmark), line_duplicates.drop_repeated_lines, mixing.mix,
    ):
        out = keep(docs)
        assert out.columns == docs.columns
        assert {row[3:] for row in out.collect()} == {tuple(names)}


def test_pipeline_over_whole_tables(spark, data_root):
    """Every stage works on what the one before kept; the token files hold the mixed documents."""
    tables = f"{data_root}/odd"
    stored = corpus_pipeline.run(spark, tables).collect()
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    kept = near_duplicates.drop_near_duplicates(quality.keep_good(docs))
    clean = benchmark_overlap.decontaminate(kept, spark.read.parquet(f"{tables}/benchmark.parquet"))
    clean_ids = {row.doc_id for row in clean.select("doc_id").collect()}
    assert 0 < len(clean_ids) < docs.count()
    assert {row.doc_id for row in stored} <= clean_ids
    assert [name for name, _ in corpus_pipeline.STAGES] == ["quality rules", "near-duplicates", "benchmark passages", "source mix", "token files"]
