"""Language identification: held-out accuracy, the weight of each source, and odd rows."""

from __future__ import annotations

import math
import random
import time
from collections import Counter

from pyspark.sql import functions as F

from starforge.llm.languages import UNKNOWN_SHARE, document_languages, identify, in_known_language, run_page_languages

_SCHEMA = "doc_id long, text string, declared string, suffix string, host string"


def test_held_out_accuracy(spark, data_root):
    """Documents whose declared language is hidden from the model are still recognised."""
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    hidden = F.col("doc_id") % 4 == 0
    found = document_languages(documents.withColumn("lang", F.when(~hidden, F.col("lang"))).withColumn("source", F.lit(None).cast("string")))
    held = found.join(documents.where(hidden).select("doc_id", "lang"), "doc_id")
    right, n = held.agg(F.avg((F.col("language") == F.col("lang")).cast("int")), F.count("*")).first()
    assert n > 200 and right >= 0.97


def test_page_evidence(spark, data_root):
    found = run_page_languages(spark, f"{data_root}/sf0.001").join(
        spark.read.parquet(f"{data_root}/sf0.001/pages.parquet").select("page_id", F.regexp_extract("html", 'lang="(..)"', 1).alias("said")), "page_id")
    assert found.where("language = said AND accepted").count() == found.count() == 50


def test_host_and_declaration_decide_unclear_texts(spark):
    """Made-up texts: "taxi" says nothing, so the host, then the suffix, then the tag must."""
    rows = [(i, "the water and the house", "en", "uk", "a.uk") for i in range(30)]
    rows += [(100 + i, "das wasser und das haus", "de-DE", "de", "b.de") for i in range(30)]
    rows += [(200, "taxi", None, "uk", "a.uk"), (201, "taxi", None, "de", "b.de"), (202, "taxi", None, "de", "new.de"),
             (203, "taxi", "de", None, None), (204, "taxi", "EN_us", None, None)]
    found = {r.doc_id: r.language for r in identify(spark.createDataFrame(rows, _SCHEMA)).collect()}
    assert [found[i] for i in range(200, 205)] == ["en", "de", "de", "de", "en"]


def test_foreign_and_garbled_texts_are_rejected(spark, data_root):
    """The garbled texts are made up for the test."""
    documents = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text", "lang", "source")
    odd = ["Η γρήγορη καφέ αλεπού πηδάει πάνω από το τεμπέλικο σκυλί και τρέχει στο δάσος",
           "Wczoraj wieczorem poszliśmy do sklepu, żeby kupić chleb, mleko i trochę świeżych warzyw na obiad",
           "9bFlIkpYt5HfavHYMD5hzcS7hsPRxCcQPDRMQYnrZk0uWm3VxjT8qLgNe2Ba6oKd", "qwrt zxcv bnmp lkjh gfds qwpz xxcv"]
    rows = [(-1 - i, text, lang, None) for i, (text, lang) in enumerate(zip(odd, (None, None, None, "en")))]
    found = document_languages(documents.union(spark.createDataFrame(rows, documents.schema))).collect()
    assert not any(r.accepted for r in found if r.doc_id < 0)
    assert sum(r.accepted for r in found if r.doc_id >= 0) >= 0.99 * (len(found) - len(odd))


def test_odd_rows(spark):
    rows = [(1, None, "en", "com", "a"), (2, "", None, None, None), (3, "!!! ???", "en", None, None), (4, "words in a text", "en", None, "a"),
            (4, "words in a text", "en", None, "a"), (None, "more words in a text", "not a tag", None, None), (7, "text " * 50_000, "en", None, None)]
    found = identify(spark.createDataFrame(rows, _SCHEMA).withColumn("accepted", F.lit("clash")))
    assert sorted((r.doc_id or 0, r.accepted) for r in found.collect()) == [
        (0, True), (1, False), (2, False), (3, False), (4, True), (4, True), (7, True)]
    assert identify(spark.createDataFrame(rows, _SCHEMA).limit(0)).count() == 0
    assert not any(r.accepted for r in identify(spark.createDataFrame([(1, "text", None, None, None)], _SCHEMA)).collect())


def test_rejected_documents_go(spark):
    rows = [(1, "words in a text", "en", "x", 3), (2, "$$$", "en", "x", 3), (None, "", "en", "x", 3)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    kept = in_known_language(documents)
    assert kept.columns == documents.columns and [r.doc_id for r in kept.collect()] == [1]


def test_codes_without_a_language_of_their_own_cost_nothing(spark):
    """Made-up texts in two languages, some under 600 codes that nobody speaks."""
    rng = random.Random(1)
    words = {"en": "the water and house of this with there".split(), "de": "das wasser und haus von diese mit dort".split()}
    codes = [a + b for a in "qwxyzjkvbn" for b in "abcdefghijklmnopqrstuvwxyz"[:26]] * 3
    rows = [(i, " ".join(rng.choices(words[lang], k=40)), lang, None, None) for i, lang in enumerate(["en", "de"] * 200)]
    junk = [(1000 + i, " ".join(rng.choices(words["en"], k=40)), code, None, None) for i, code in enumerate(codes)]
    times = []
    for table in (rows, rows, rows + junk):
        start = time.monotonic()
        found = identify(spark.createDataFrame(table, _SCHEMA)).collect()
        times.append(time.monotonic() - start)
        assert {r.language for r in found} == {"en", "de"} and all(r.accepted for r in found if r.doc_id < 1000)
    assert sum(r.language == "en" for r in found if r.doc_id >= 1000) == len(junk)
    assert times[2] < 2 * times[1] + 1


def plain_posteriors(rows) -> dict[int, tuple[str, float]]:
    """Bayes' rule over the four kinds of evidence, written down text by text."""
    trigrams = {i: [t[j:j + 3] for j in range(len(t) - 2) if t[j + 1] != " "] for i, t, *_ in rows}
    names = sorted({tag for _, _, tag, _, _ in rows if tag})
    counts = {n: Counter(g for i, _, tag, _, _ in rows if tag == n for g in trigrams[i]) for n in names}
    log_p = lambda n, g: math.log((counts[n][g] + 0.5) / (counts[n].total() + (1 << 14)))
    scores = {i: [min(len(t), 100) / max(1, len(t)) * sum(log_p(n, g) for g in t) for n in names] for i, t in trigrams.items()}

    def guesses(chosen) -> list[int]:
        best = Counter(scores[r[0]].index(max(scores[r[0]])) for r in rows if trigrams[r[0]] and chosen(r))
        return [best[k] for k in range(len(names))]

    towards = lambda n, prior: [(x + 20 * p) / (sum(n) + 20) for x, p in zip(n, prior)]
    total = guesses(lambda r: True)
    overall = [(n + 1) / (sum(total) + len(names)) for n in total]
    tagged, tags = guesses(lambda r: r[2]), len(names)
    result = {}
    for i, _, tag, suffix, host in rows:
        prior = towards(guesses(lambda r: r[3] == suffix), overall) if suffix else overall
        prior = towards(guesses(lambda r: r[4] == host), prior) if host else prior
        said = [math.log((n + 5 / tags) / (t + 5)) for n, t in zip(guesses(lambda r: r[2] == tag), tagged)] if tag else [0.0] * tags
        weights = [math.exp(s + math.log(p) + d) for s, p, d in zip(scores[i], prior, said)]
        unknown = UNKNOWN_SHARE * (1 << 15) ** -min(len(trigrams[i]), 100) / (tags if tag else 1)
        result[i] = names[weights.index(max(weights))], max(weights) / (sum(weights) + unknown)
    return result


def test_posteriors_equal_the_plain_formula(spark):
    """Made-up short texts that share most of their words, so that every kind of evidence counts."""
    rng = random.Random(7)
    words = {"en": "water taxi bus hotel with the", "de": "wasser taxi bus hotel mit das", "fr": "eau taxi bus hotel avec la"}
    rows = []
    for i in range(90):
        lang = rng.choice(list(words))
        rows.append((i, " ".join(rng.choices(words[lang].split(), k=rng.randint(0, 5))), rng.choice([lang, lang, None]),
                     rng.choice([lang, "com", None]), rng.choice([f"{lang}.example", "mixed.example", None])))
    found = {r.doc_id: (r.language, r.probability) for r in identify(spark.createDataFrame(rows, _SCHEMA)).collect()}
    for i, (language, probability) in plain_posteriors(rows).items():
        assert found[i][0] == language and math.isclose(found[i][1], probability, rel_tol=1e-3), (rows[i], found[i], probability)
