"""Language identification that weighs all evidence about a text.

Bayes' rule fuses four sources: the text itself, by letter trigrams; the
language that its markup declares; the suffix of its address; and what else
its host publishes. Host shares are smoothed towards those of the suffix, and
these towards the whole corpus, so a host with few texts is not over-trusted.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.tables import read_table, stored
from starforge.llm.words import plain_bytes, text_slices

BUCKET_BITS = 15
# Trigrams of one text repeat each other; more than this many count as this many.
INDEPENDENT_TRIGRAMS = 100
SMOOTHING = 20.0
DECLARED_SMOOTHING = 5.0
LEAST_PROBABILITY = 0.5
# A code is a language of its own if its texts' trigrams are on average likelier, by this much in
# logarithms, in a model of their own than in that of any language found before.
DISTINCT = 0.2
# Share of texts expected to be in none of the languages, or in no language at all.
UNKNOWN_SHARE = 0.001

_CODE = r"^\s*([a-zA-Z]{2})(?:[-_].*)?\s*$"


def identify(texts: DataFrame) -> DataFrame:
    """The most probable language of every text.

    Reads ``text``, ``declared`` (a language tag), ``suffix`` and ``host``;
    all may be null, which is no evidence. Every other column is returned, with ``language``,
    ``probability`` and ``accepted`` in place of columns of those names.
    The languages are the two-letter codes that the texts declare, but for codes whose texts read like
    those of another language; with none declared, no text is accepted. A text without letters or digits, or whose best language
    stays below a probability of one half, is not accepted. One of the possibilities is an
    unknown language, in which all trigrams are equally frequent: it explains foreign and
    garbled texts better than a language whose texts hardly ever have their trigrams.

    The trigram model is trained on all texts by their declared language. Its size is
    bounded by the number of codes and trigram buckets, whatever the corpus.
    """
    spark = texts.sparkSession
    kept = [c for c in texts.columns if c not in ("text", "declared", "suffix", "host", "language", "probability", "accepted")]
    code = F.lower(F.nullif(F.regexp_extract("declared", _CODE, 1), F.lit("")))
    known = texts.select(F.struct(*kept).alias("row") if kept else F.struct(F.lit(1).alias("_")).alias("row"),
                         F.coalesce("text", F.lit("")).alias("text"), code.alias("declared"), "suffix", "host")
    counts = known.where("declared IS NOT NULL").select("text", "declared").mapInArrow(
        _count, "language string, bucket int, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n")).toArrow()
    names, logs = _language_models(counts)
    model = spark.sparkContext.broadcast(logs)

    fields = known.schema
    scored = stored(known.mapInArrow(lambda batches: _score(batches, model.value), (
        f"row {fields['row'].dataType.simpleString()}, declared string, suffix string, host string, "
        "scores array<double>, guess int, trigrams long")))

    shares = [F.count_if((F.col("guess") == i) & (F.col("trigrams") > 0)).alias(f"n{i}") for i in range(len(names))]
    each = F.array(*[F.col(f"n{i}") for i in range(len(names))])
    total = np.array(scored.agg(*shares).select(each.alias("n")).first().n, float)
    overall = (total + 1) / (total + 1).sum()
    channel = {r.declared: np.array(r.n, float) for r in scored.where("declared IS NOT NULL")
               .groupBy("declared").agg(*shares).select("declared", each.alias("n")).collect()}
    declared_total = sum(channel.values(), np.zeros(len(names)))
    tags = spark.createDataFrame(
        [(tag, np.log((n + DECLARED_SMOOTHING / len(channel)) / (declared_total + DECLARED_SMOOTHING)).tolist()) for tag, n in channel.items()],
        "declared string, said array<double>")
    suffixes = scored.where("suffix IS NOT NULL").groupBy("suffix").agg(*shares).select("suffix", each.alias("suffix_n"))
    hosts = scored.where("host IS NOT NULL").groupBy("host").agg(*shares).select("host", each.alias("host_n"))
    found = scored.join(stored(hosts), "host", "left").join(stored(suffixes), "suffix", "left").join(F.broadcast(tags), "declared", "left")

    def towards(own, prior):
        """Shares of ``own`` counts, drawn to ``prior`` as if by so many more texts."""
        n = F.aggregate(own, F.lit(0.0), lambda a, x: a + x)
        return F.when(own.isNull(), prior).otherwise(
            F.zip_with(own, prior, lambda x, p: (x + SMOOTHING * p) / (n + SMOOTHING)))

    prior = towards(F.col("host_n"), towards(F.col("suffix_n"), F.array(*map(F.lit, overall.tolist()))))
    said = F.coalesce("said", F.array(*[F.lit(0.0)] * len(names)))
    evidence = F.zip_with(F.zip_with("scores", prior, lambda s, p: s + F.log(p)), said, lambda a, b: a + b)
    best = F.array_max("evidence")
    unknown = F.least("trigrams", F.lit(INDEPENDENT_TRIGRAMS)) * -float(np.log(1 << BUCKET_BITS)) + float(np.log(UNKNOWN_SHARE)) \
        - F.when(F.col("declared").isNotNull(), float(np.log(max(1, len(channel))))).otherwise(0.0)
    probability = 1 / F.aggregate("evidence", F.exp(unknown - best), lambda a, x: a + F.exp(x - best))
    language = F.element_at(F.array(*map(F.lit, names)), F.array_position("evidence", best).cast("int"))
    return found.withColumn("evidence", evidence).select(
        *[F.col("row")[c].alias(c) for c in kept], language.alias("language"), probability.alias("probability"),
        ((F.col("trigrams") > 0) & (probability >= LEAST_PROBABILITY) & F.lit(bool(len(counts)))).alias("accepted"))


def _language_models(counts: pa.Table) -> tuple[list[str], np.ndarray]:
    """Names of the languages and log probabilities of trigram buckets in each, from counts by declared code.

    Codes come in order of their size. There are at most as many as pairs of letters.
    """
    codes = counts["language"].combine_chunks().dictionary_encode()
    which, bucket, n = codes.indices.to_numpy(), counts["bucket"].to_numpy(), counts["n"].to_numpy()
    logs = lambda weights: np.log(weights / weights.sum()).astype(np.float32)
    found: dict[str, np.ndarray] = {}
    for code in np.argsort(-np.bincount(which, n), kind="stable"):
        own = which == code
        weights = np.full(1 << BUCKET_BITS, 0.5)
        weights[bucket[own]] += n[own]
        model = logs(weights)
        gains = [np.average((model - other)[bucket[own]], weights=n[own]) for other in found.values()]
        if min(gains, default=1.0) > DISTINCT:
            found[codes.dictionary[int(code)].as_py()] = model
    names = sorted(found) or ["und"]
    return names, np.stack([found[name] for name in names] if found else [logs(np.ones(1 << BUCKET_BITS))])


def _trigrams(texts: pa.Array, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the letter trigrams of some texts and the text of each."""
    data, offsets = plain_bytes(texts, begin, end)
    codes = data.astype(np.uint32)
    joined = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) if len(codes) > 2 else codes[:0]
    text = np.repeat(np.arange(end - begin), np.diff(offsets))
    inside = (text[:len(joined)] == text[2:]) & (data[1:-1] != 32) if len(joined) else np.zeros(0, bool)
    return (joined * np.uint32(0x9E3779B1) >> np.uint32(32 - BUCKET_BITS))[inside], text[:len(joined)][inside]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(1 << BUCKET_BITS, np.int64))
    for batch in batches:
        declared = batch["declared"].to_numpy(zero_copy_only=False)
        for language in set(declared):
            texts = batch["text"].filter(pa.array(declared == language))
            for begin, end in text_slices(texts):
                counts[language] += np.bincount(_trigrams(texts, begin, end)[0], minlength=1 << BUCKET_BITS)
    for language, n in counts.items():
        at = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(at), pa.string()), pa.array(at.astype(np.int32)), pa.array(n[at])],
                                         ["language", "bucket", "n"])


def _score(batches: Iterator[pa.RecordBatch], model: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        scores, sizes = np.zeros((len(batch), len(model))), np.zeros(len(batch), np.int64)
        for begin, end in text_slices(batch["text"]):
            buckets, text = _trigrams(batch["text"], begin, end)
            n = np.bincount(text, minlength=end - begin)
            sizes[begin:end] = n
            weight = np.minimum(n, INDEPENDENT_TRIGRAMS) / np.maximum(n, 1)
            for i, logs in enumerate(model):
                scores[begin:end, i] = weight * np.bincount(text, logs[buckets], minlength=end - begin)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * len(model)), pa.array(scores.ravel()))
        yield pa.RecordBatch.from_arrays(
            [*(batch[c] for c in ("row", "declared", "suffix", "host")), lists,
             pa.array(scores.argmax(1).astype(np.int32)), pa.array(sizes)],
            ["row", "declared", "suffix", "host", "scores", "guess", "trigrams"])


def document_languages(documents: DataFrame) -> DataFrame:
    """Languages of documents that name their ``lang`` and their ``source`` as host."""
    suffix = F.nullif(F.regexp_extract("source", r"\.([a-zA-Z]+)$", 1), F.lit(""))
    return identify(documents.select("doc_id", "text", F.col("lang").alias("declared"), suffix.alias("suffix"),
                                     F.col("source").alias("host")))


def page_languages(pages: DataFrame) -> DataFrame:
    """Languages of web pages by their text, ``<html lang>``, address suffix and host."""
    host = F.nullif(F.lower(F.regexp_extract("url", r"://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>", " ")
    return identify(pages.select(
        "page_id", "url", text.alias("text"), F.regexp_extract("html", r"(?i)<html[^>]*\blang=[\"']?([a-zA-Z-]+)", 1).alias("declared"),
        F.regexp_extract(host, r"\.([a-z]+)$", 1).alias("suffix"), host.alias("host")))


def in_known_language(documents: DataFrame) -> DataFrame:
    """The documents whose language was accepted; rows equal in text, language and source share one verdict, whatever their id."""
    evidence = F.md5(F.to_json(F.struct("lang", "source", F.md5("text").alias("text"))))
    verdicts = document_languages(documents.withColumn("doc_id", evidence))
    # Stored, so that Spark knows its size and shuffles no texts for a few rejected ones.
    rejected = stored(verdicts.where("NOT accepted").select(F.col("doc_id").alias("_evidence")).distinct())
    return documents.join(rejected, evidence == F.col("_evidence"), "left_anti")


def run_document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document."""
    return document_languages(read_table(spark, source_dir, "documents"))


def run_page_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every web page."""
    return page_languages(read_table(spark, source_dir, "pages"))
