"""Sources mixed to target shares by choosing how often each document is taken.

A source's documents are all taken the same whole number of times, and a
fraction of them once more. Which ones is decided by pivotal rounding: of two
undecided documents one hands words to the other, in a random direction, until
one of them is taken or left whole. Each pair keeps its sum of words, so the source
does too. Small groups decide first, and what each leaves undecided meets
again in larger groups, up to one document for each source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.tables import read_table, stored
from starforge.operators.ordering import assign_dense_key

# Weights of the sources in the order of their names, over and over.
WEIGHTS = (5, 2, 1)
# Words to take, as a share of all words, and the most that a source may give, as a multiple of its own.
TOTAL_SHARE = 1.5
MOST_COPIES = 2
# About two to this power documents decide among themselves at a time.
GROUP_BITS = 6

_WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sized: DataFrame) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for all sources of a table with ``source`` and ``size``.

    ``TOTAL_SHARE`` of all words is shared out by weight. A source stops at ``MOST_COPIES`` times its
    size, and what is left is shared among the others until none is above.
    """
    sizes = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    ordered = assign_dense_key(sizes.select(F.col("source").isNull().alias("nameless"), "source", "source_size"),
                               ["nameless", "source", "source_size"], "place")
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), ((F.col("place") - 1) % len(WEIGHTS) + 1).cast("int"))
    weighed = stored(ordered.select("source", "source_size", weight.alias("weight")))
    limit = F.col("source_size") * MOST_COPIES
    wanted = TOTAL_SHARE * (weighed.agg(F.sum("source_size")).first()[0] or 0)
    per_weight, full = 0.0, -1
    while True:
        is_full = limit <= F.col("weight") * per_weight
        n, given, open_weight = weighed.agg(
            F.count_if(is_full), F.sum(F.when(is_full, limit)), F.sum(F.when(~is_full, F.col("weight")))).first()
        if n == full or not open_weight:
            break
        per_weight, full = (wanted - (given or 0)) / open_weight, n
    return weighed.select("source", "source_size", F.least(limit.cast("double"), F.col("weight") * per_weight).alias("target"))


def _decide(state: Column, other: Column) -> Column:
    """Let the open document of a group meet the next one; one of the two is decided, the other stays open.

    The chance of each direction is that of the way back, so no document gains or loses on average.
    """
    one = state["open"]
    up = F.least(one["words"] - one["held"], other["held"])
    down = F.least(one["held"], other["words"] - other["held"])
    draw = F.shiftrightunsigned(F.xxhash64(one["place"], other["place"]), 11) / float(1 << 53)
    gains = draw * (up + down) < down
    moved = F.when(gains, up).otherwise(-down)
    # The first document is decided if it reaches its end no later than the other one does.
    first = F.when(gains, one["words"] - one["held"] <= other["held"]).otherwise(one["held"] <= other["words"] - other["held"])

    def document(d: Column, held: Column) -> Column:
        return F.struct(d["place"].alias("place"), d["unit"].alias("unit"), d["words"].alias("words"), held.alias("held"))

    done = F.when(first, one).otherwise(other)
    decided = F.struct(done["unit"].alias("unit"), done["words"].alias("words"), (first == gains).alias("taken"))
    return F.struct(
        F.when(first, document(other, other["held"] - moved)).otherwise(document(one, one["held"] + moved)).alias("open"),
        F.concat(state["decided"], F.array(decided)).alias("decided"))


def rounded(units: DataFrame) -> DataFrame:
    """Decide for each unit whether it is taken whole, so that every source keeps its sum of ``held``.

    ``units`` has ``source``, ``unit``, ``words`` and ``held``, from zero to ``words``. Returns ``source``,
    ``unit``, ``words`` and ``taken``. The last undecided unit of a source goes to its nearer end. Another unit of about the
    words that are then missing or too many changes sides, if that brings the sum nearer.
    """
    largest = units.groupBy("source").count().agg(F.max("count")).first()[0] or 1
    bits = max(0, (largest - 1).bit_length() - GROUP_BITS)
    unit_type = units.schema["unit"].dataType.simpleString()
    none_decided = F.array().cast(f"array<struct<unit: {unit_type}, words: double, taken: boolean>>")
    still_open, decided = units.withColumn("place", F.xxhash64("unit")), None
    while True:
        group = F.shiftrightunsigned("place", 64 - bits) if bits else F.lit(0)
        members = F.array_sort(F.collect_list(F.struct("place", "unit", "words", "held")))
        groups = still_open.groupBy("source", group.alias("group")).agg(members.alias("members"))
        start = F.struct(F.col("members")[0].alias("open"), none_decided.alias("decided"))
        state = F.aggregate(F.slice("members", 2, F.size("members")), start, _decide)
        level = stored(groups.select("source", state.alias("state")))
        of_level = level.select("source", F.inline("state.decided"))
        decided = of_level if decided is None else decided.union(of_level)
        still_open = level.select("source", "state.open.*")
        if not bits:
            break
        bits = max(0, bits - GROUP_BITS)
    taken = F.col("held") * 2 >= F.col("words")
    last = still_open.select("source", "unit", "words", taken.alias("taken"))
    excess = stored(still_open.select(F.col("source").alias("_source"), (F.when(taken, F.col("words")).otherwise(0) - F.col("held")).alias("excess")))
    left_over = F.abs(F.col("words") - F.abs("excess"))
    change = stored(decided.join(excess, F.col("source").eqNullSafe(F.col("_source")))
                    .where((F.col("taken") == (F.col("excess") > 0)) & (left_over < F.abs("excess")))
                    .groupBy("_source").agg(F.min_by("unit", F.struct(left_over, "unit")).alias("_unit")))
    changed = (F.col("unit") == F.col("_unit")) & F.col("source").eqNullSafe(F.col("_source"))
    return decided.join(change, changed, "left").select(
        "source", "unit", "words", (F.col("taken") != F.col("_unit").isNotNull()).alias("taken")).union(last)


def mixed_documents(documents: DataFrame) -> DataFrame:
    """How many words of each document a mix by source weights takes.

    Reads ``doc_id``, ``text`` and ``source``. Returns ``doc_id``, ``size`` (words of the text, none for a null
    text), ``source_size``, ``target`` of the source and ``taken``, a multiple of ``size`` up to ``MOST_COPIES`` times.
    Null is a source of its own. The draws depend only on ids and texts, so
    a rerun takes the same documents. Rows equal in id, source and text
    share one decision. An empty table gives no rows.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(_WORD)), F.lit(0)).cast("long")
    sized = stored(documents.select("doc_id", "source", size.alias("size"), F.xxhash64("doc_id", "text").alias("unit_hash")))
    targets = stored(source_targets(sized))
    share = F.col("target") / F.col("source_size")
    whole = F.floor(share)
    alike = sized.where("size > 0").groupBy("source", F.struct("unit_hash", "doc_id").alias("unit")).agg(F.sum("size").alias("words"))
    units = stored(_of_source(alike, targets).select(
        "source", "unit", F.col("words").cast("double").alias("words"), (F.col("words") * (share - whole)).alias("held")))
    extra = rounded(units).where("taken").select(F.col("source").alias("_source"), F.col("unit.unit_hash").alias("_hash"), F.col("unit.doc_id").alias("_id"))
    same = (F.col("unit_hash") == F.col("_hash")) & F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("source").eqNullSafe(F.col("_source"))
    copies = F.when(F.col("size") > 0, whole + F.col("_hash").isNotNull().cast("long")).otherwise(0)
    return _of_source(sized.join(extra, same, "left"), targets).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies).cast("long").alias("taken"))


def _of_source(rows: DataFrame, targets: DataFrame) -> DataFrame:
    named = targets.withColumnRenamed("source", "target_source")
    return rows.join(named, F.col("source").eqNullSafe(F.col("target_source"))).drop("target_source")


def run_source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """The mix of the whole documents table."""
    return mixed_documents(read_table(spark, source_dir, "documents"))
