"""From raw documents to packed training sequences.

Documents in no known language go, one of each group of near copies stays,
passages that several documents share are cut out, documents that hold test
passages go, and the rest is tokenized and packed. Each stage reads what the
one before it has written.

    from corpus_pipeline import run
    run(spark, "/data/corpus").write.parquet("/data/packed")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starforge.llm.contamination import without_leaks
from starforge.llm.languages import in_known_language
from starforge.llm.packing import TOKENIZER, packed_pieces
from starforge.llm.simhash import keep_first
from starforge.llm.substrings import with_unique_text
from starforge.llm.tables import read_table, stored
from starforge.llm.tokens import read_tokenizer

# Packing comes when earlier stages have filled the executor's memory, so its workers remember fewer words.
CACHED_WORDS = 50_000


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return in_known_language(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_first(docs)


def cut_shared_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return with_unique_text(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packed_pieces(docs, read_tokenizer(TOKENIZER), CACHED_WORDS)


STAGES = [
    ("language identification", identify_language),
    ("near-duplicate removal", drop_near_duplicates),
    ("shared-passage removal", cut_shared_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents of a folder through all stages and return the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
