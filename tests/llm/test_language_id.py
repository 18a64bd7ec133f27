from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from surgeline.llm import jobs, language_id

SENTENCES = {
    "en": "The children walked through the garden and then they found what the others had been looking for. ",
    "de": "Die Kinder gingen durch den Garten und fanden dann das, wonach die anderen gesucht hatten. ",
    "fr": "Les enfants ont traversé le jardin et ils ont trouvé ce que les autres avaient cherché. ",
}


def plain_tally(text: str) -> Counter:
    """N-grams of one to three letters, word by word; a blank stands for a word's edge."""
    out = Counter()
    for word in "".join(c if c.isalpha() else " " for c in text.lower()).split():
        out.update(word)
        for n in (2, 3):
            padded = f" {word} "
            out.update(padded[i : i + n] for i in range(len(padded) - n + 1))
    return out


def decoded(found) -> Counter:
    out = Counter()
    for gram, n in zip(*(part.tolist() for part in found), strict=True):
        letters = []
        while gram:
            letters.append(chr(gram & 0x1FFFFF).replace("\x01", " "))
            gram >>= 21
        out["".join(reversed(letters))] += n
    return out


def test_n_grams_are_counted_as_they_stand():
    for text in ("", " \n", "a", "One, two;  THREE!", "é1ü_ß", "漢字 かな", "x" * 50, "12 3"):
        assert decoded(language_id.tally(text)) == plain_tally(text), text


def test_long_texts_are_counted_in_pieces(monkeypatch):
    text = "word " * 1000
    whole = decoded(language_id.tally(text))
    monkeypatch.setattr(language_id, "PIECE_CHARS", 50)
    assert decoded(language_id.tally(text)) == whole


def test_languages_of_odd_documents(spark, documents, empty):
    labelled = [(i, text * 3, lang, "x") for i, (lang, text) in enumerate(SENTENCES.items())]
    labelled += [(9, None, "en", "x"), (10, "no label", None, "x"), (11, "123", "zz", "x")]
    profiles = language_id.learn_profiles(spark.createDataFrame(labelled, "doc_id long, text string, lang string, gram string"))
    assert profiles.langs == ["de", "en", "fr"]
    unseen = [
        (1, "They had walked through what the others found"), (2, "Die anderen fanden den Garten"), (2, "Les autres ont cherché le jardin"),
        (3, None), (4, ""), (5, "12 ?!"), (None, SENTENCES["en"] * 20_000),
    ]
    found = language_id.identify(spark.createDataFrame([(*u, "x", 1) for u in unseen], "doc_id long, text string, lang_pred string, score int"), profiles)
    rows = sorted((row.doc_id or 0, row.lang_pred) for row in found.collect())
    assert rows == [(0, "en"), (1, "en"), (2, "de"), (2, "fr"), (3, "und"), (4, "und"), (5, "und")]
    assert all(0 <= row.score <= 1 for row in found.collect())
    assert language_id.identify(empty, profiles).count() == 0
    nothing = language_id.learn_profiles(empty)
    assert {row.lang_pred for row in language_id.identify(documents, nothing).collect()} == {"und"}


def test_accuracy_on_documents_held_out(spark, sf_mid):
    """Documents that gave nothing to the profiles, whatever their length."""
    labels = spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang")
    judged = jobs.document_languages(spark, sf_mid).join(labels, "doc_id").where("held_out and lang is not null and lang_pred <> 'und'")
    right, n = judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).head()
    assert n > 200 and right > 0.98
