"""Text quality by the perplexity of a language model trained on trusted text.

The model is an interpolated character n-gram model with modified Kneser-Ney
smoothing. Its counts are Spark tables, which the n-grams of the corpus meet in
joins, so the model may be larger than any machine's memory. The most frequent
n-grams go to all tasks in a table of bounded size; texts are never shuffled,
only their rare n-grams are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.tables import read_table, rows_with, stored
from starforge.llm.words import text_slices

ORDER = 4
CHAR_BITS = 16
FOLDS = 4
KEPT_SHARE = 0.995
# So many n-grams, at most, are sent to every task.
COMMON_GRAMS = 1 << 20

_U64 = np.uint64
_START, _OTHER = 2, 0xFFFF
_SLOT_BITS = 22


def grams(texts: pa.Array, begin: int, end: int) -> tuple[np.ndarray, np.ndarray]:
    """All runs of ``ORDER`` characters, packed into integers, and the text of each.

    A text is led by start marks, so that it has a run for each character.
    White space counts as a space and digits as zero; characters beyond
    ``CHAR_BITS`` count as one.
    """
    part = texts.slice(begin, end - begin)
    sizes = pc.fill_null(pc.utf8_length(part), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    chars = np.frombuffer("".join(pc.fill_null(part, "").to_pylist()).encode("utf-32-le"), np.uint32)
    chars = _FOLDED[np.minimum(chars, _OTHER)]
    text = np.repeat(np.arange(end - begin), sizes)
    padded = np.full(len(chars) + (ORDER - 1) * (end - begin), _START, _U64)
    at = np.arange(len(chars)) + (ORDER - 1) * (text + 1)
    padded[at] = chars
    codes = padded.copy()
    for back in range(1, ORDER):
        codes[back:] |= padded[:-back] << _U64(CHAR_BITS * back)
    return codes[at], text


_FOLDED = np.arange(_OTHER + 1, dtype=np.uint32)
_FOLDED[[9, 10, 11, 12, 13, 0x85, 0xA0]] = 32
_FOLDED[48:58] = 48


def _last(gram: Column, n: int) -> Column:
    return gram.bitwiseAND(F.lit((1 << CHAR_BITS * n) - 1)) if n < ORDER else gram


def _context(gram: Column) -> Column:
    return F.shiftrightunsigned(gram, CHAR_BITS)


def probabilities(counts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Log probability of the last character of each wanted n-gram, given the others.

    ``counts`` has ``gram`` and ``n``; ``wanted`` has distinct values of ``gram``. If both
    also have ``model``, each value of it is a model of its own. Orders
    below the highest count in how many contexts an n-gram appears. Each
    order takes a discount off its counts, which depends on whether a count is
    one, two or more, and passes it on to the next lower order.
    """
    by = [c for c in counts.columns if c == "model"]
    by_order = {ORDER: counts}
    for k in range(ORDER - 1, 0, -1):
        by_order[k] = stored(by_order[k + 1].groupBy(*by, _last(F.col("gram"), k).alias("gram")).agg(F.count("*").alias("n")))
    wants = {ORDER: wanted}
    for k in range(ORDER - 1, 0, -1):
        wants[k] = wants[k + 1].select(*by, _last(F.col("gram"), k).alias("gram")).distinct()
    lower = None
    for k in range(1, ORDER + 1):
        seen = by_order[k]
        cut = _discount(seen, by)
        contexts = seen.groupBy(*by, _context(F.col("gram")).alias("context")).agg(
            F.sum("n").alias("total"), (F.sum(cut) / F.sum("n")).alias("passed_on"))
        own = wants[k].join(seen.select(*by, "gram", (F.col("n") - cut).alias("left")), [*by, "gram"], "left") \
            .withColumn("context", _context(F.col("gram"))).join(contexts, [*by, "context"], "left")
        if lower is None:
            below = F.lit(1.0 / (1 << CHAR_BITS))
        else:
            own = own.withColumn("shorter", _last(F.col("gram"), k - 1)).join(
                lower.select(*by, F.col("gram").alias("shorter"), F.col("p").alias("below")), [*by, "shorter"])
            below = F.col("below")
        p = F.coalesce(F.col("left") / F.col("total"), F.lit(0.0)) + F.coalesce("passed_on", F.lit(1.0)) * below
        lower = own.select(*by, "gram", p.alias("p"))
    return lower.select(*by, "gram", F.log("p").alias("log_p"))


def _discount(seen: DataFrame, by: list[str]) -> Column:
    """What each count of one order gives up, by how many of its model's counts are one to four."""
    discount = F.when(F.lit(False), F.lit(0.0))
    for row in seen.groupBy(*by).agg(*[F.count_if(F.col("n") == i) for i in range(1, 5)]).collect():
        once, twice, thrice, often = (n or 1 for n in row[len(by):])
        y = once / (once + 2 * twice)
        cuts = [min(max(d, 0.1), i - 0.1) for i, d in enumerate(
            (1 - 2 * y * twice / once, 2 - 3 * y * thrice / twice, 3 - 4 * y * often / thrice), 1)]
        cut = F.when(F.col("n") == 1, cuts[0]).when(F.col("n") == 2, cuts[1]).otherwise(cuts[2])
        discount = discount.when(F.col("model") == row["model"] if by else F.lit(True), cut)
    return discount


def _fold(text: Column) -> Column:
    """The part of the corpus that a text belongs to; copies of a text share it."""
    return F.pmod(F.xxhash64(text), F.lit(FOLDS))


def perplexities(documents: DataFrame, counts: DataFrame, common_grams: int = COMMON_GRAMS) -> DataFrame:
    """``doc_id``, ``lang`` and two perplexities per character of every document, null without text.

    ``counts`` has ``fold``, ``gram`` and ``n``. ``perplexity`` is by the model of all
    counts, ``unseen`` by that of all folds but the document's own. The ``common_grams`` most frequent n-grams
    are looked up while a text is read; the others are joined, once for all copies of a text.
    """
    seen = stored(documents.select("text").mapInArrow(_seen, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")))
    numbers = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(FOLDS).cast("long")))
    models = stored(counts.withColumn("model", numbers).where("model <> fold").groupBy("model", "gram").agg(F.sum("n").alias("n")))
    by_model = [F.max(F.when(F.col("model") == i, F.col("log_p"))) for i in range(FOLDS + 1)]
    logs = stored(probabilities(models, seen.select(numbers.alias("model"), "gram"))
                  .groupBy("gram").agg(F.array(*by_model).alias("logs")).join(seen, "gram"))
    rare_share = max(0.0, 1 - common_grams / max(1, logs.count()))
    least = logs.agg(F.percentile_approx("n", rare_share, 10_000)).first()[0] if rare_share else 0
    common = logs.where(F.col("n") > (least or 0)).orderBy("gram").select("gram", "logs").toArrow().combine_chunks()
    table = documents.sparkSession.sparkContext.broadcast(
        (common["gram"].to_numpy(), np.array(common["logs"].to_pylist(), np.float64).reshape(-1, FOLDS + 1)))

    id_type = documents.schema["doc_id"].dataType.simpleString()
    keyed = documents.select("doc_id", "lang", F.unhex(F.md5("text")).alias("key"), _fold(F.col("text")).alias("fold"), "text")
    scored = stored(keyed.mapInArrow(lambda batches: _scored(batches, *table.value), (
        f"doc_id {id_type}, lang string, key binary, fold long, chars long, log_p double, log_unseen double, "
        "rare array<struct<gram: long, n: long>>")))
    rare = scored.select("key", "fold", F.inline("rare")).groupBy("key", "fold", "gram").agg(F.max("n").alias("n"))
    rest = stored(rare.join(logs.drop("n"), "gram").groupBy("key").agg(
        F.sum(F.col("n") * F.col("logs")[FOLDS]).alias("rare_p"), F.sum(F.col("n") * F.get("logs", "fold")).alias("rare_unseen")))
    per_char = lambda own, others: F.when(F.col("chars") > 0, F.exp(-(F.col(own) + F.coalesce(others, F.lit(0.0))) / F.col("chars")))
    return scored.join(rest, "key", "left").select(
        "doc_id", "lang", per_char("log_p", "rare_p").alias("perplexity"), per_char("log_unseen", "rare_unseen").alias("unseen"))


def _gram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Different n-grams of some texts and how often each occurs, counted slice by slice."""
    parts = [np.unique(grams(texts, *part)[0], return_counts=True) for part in text_slices(texts)]
    found, at = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
    return found, np.bincount(at, np.concatenate([n for _, n in parts]), minlength=len(found)).astype(np.int64)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        folds = batch["fold"].to_numpy()
        for fold in np.unique(folds):
            texts = batch["text"].filter(pa.array(folds == fold))
            found, n = _gram_counts(texts)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), fold)), pa.array(found.view(np.int64)), pa.array(n)],
                                             ["fold", "gram", "n"])


def _seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, n = _gram_counts(batch["text"])
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], ["gram", "n"])


def _scored(batches: Iterator[pa.RecordBatch], common: np.ndarray, logs: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Sums of log probabilities over the common n-grams of each text, and its other n-grams with their number."""
    common = common.view(_U64)
    order = np.argsort(common)
    common, logs = np.append(common[order], _U64(0)), np.append(logs[order], np.zeros((1, FOLDS + 1)), axis=0)
    slots = np.zeros(1 << _SLOT_BITS, np.int32)
    slots[_slot(common[:-1])] = np.arange(len(order))
    for batch in batches:
        folds = batch["fold"].to_numpy()
        for begin, end in text_slices(batch["text"]):
            codes, text = grams(batch["text"], begin, end)
            at = slots[_slot(codes)]
            missed = np.flatnonzero(common[at] != codes)
            at[missed] = np.searchsorted(common[:-1], codes[missed])
            known = common[at] == codes
            sums = [np.bincount(text[known], logs[at[known], model], minlength=end - begin)
                    for model in (FOLDS, folds[begin:end][text[known]])]
            rare = np.sort(np.rec.fromarrays([text[~known], codes[~known]], names="text,gram"))
            new = np.flatnonzero(np.append(True, rare[1:] != rare[:-1])) if len(rare) else np.zeros(0, np.int64)
            fields = [pa.array(rare.gram[new].view(np.int64)), pa.array(np.diff(np.append(new, len(rare))))]
            offsets = np.searchsorted(rare.text[new], np.arange(end - begin + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                *(batch[c].slice(begin, end - begin) for c in ("doc_id", "lang", "key", "fold")),
                pa.array(np.bincount(text, minlength=end - begin)), *map(pa.array, sums),
                pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, ["gram", "n"]))],
                ["doc_id", "lang", "key", "fold", "chars", "log_p", "log_unseen", "rare"])


def _slot(codes: np.ndarray) -> np.ndarray:
    return codes * _U64(0x9E3779B97F4A7C15) >> _U64(64 - _SLOT_BITS)


def judged_quality(documents: DataFrame, labels: DataFrame, kept_share: float = KEPT_SHARE) -> DataFrame:
    """Perplexity of every document and whether it reads like trusted text.

    Reads ``doc_id``, ``lang`` and ``text`` of the documents and ``doc_id`` and ``quality`` of
    the labels. The model is trained on all documents of quality one; it scores all documents. Returns
    ``doc_id``, ``lang``, ``perplexity``, ``threshold`` and ``kept``. A document is kept up to
    the perplexity that ``kept_share`` of the trusted documents in its language
    stay below; a language without any uses that of all trusted documents. For this, trusted documents
    are scored by models that have not seen them, since a text looks too good to
    a model trained on it, the more so in a rare language. A document
    without text has a null perplexity and is not kept. Repeated rows are each returned.
    """
    trusted = stored(labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct())
    training = rows_with(documents.select("doc_id", "text"), "doc_id", trusted).select(
        _fold(F.col("text")).alias("fold"), F.coalesce("text", F.lit("")).alias("text"))
    counts = stored(training.mapInArrow(_counted, "fold long, gram long, n long").groupBy("fold", "gram").agg(F.sum("n").alias("n")))
    scored = stored(perplexities(documents, counts))
    quantile = F.percentile_approx("unseen", kept_share, 10_000)
    known = scored.join(trusted, "doc_id", "left_semi")
    limits = stored(known.where("lang IS NOT NULL").groupBy("lang").agg(quantile.alias("of_lang")))
    overall = F.lit(known.agg(quantile).first()[0]).cast("double")
    return scored.join(limits, "lang", "left").select(
        "doc_id", "lang", "perplexity", F.coalesce("of_lang", overall).alias("threshold")) \
        .withColumn("kept", F.coalesce(F.col("perplexity") <= F.col("threshold"), F.lit(False)))


def run_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of the whole documents table, with the labels table as trust."""
    return judged_quality(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels"))
