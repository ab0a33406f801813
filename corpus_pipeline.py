"""From raw documents to training sequences, in stages that each read what the last one wrote."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import exact_dedup, mixing, near_dedup, packing, quality


#: Numbers the rows of the first table, as ids may be missing or mean another document in each source.
#: If documents have such a column, the new one gets one more underscore at its end.
ROW = "_row"


def _row(docs: DataFrame) -> str:
    """The column with the row numbers."""
    return max((c for c in docs.columns if c.rstrip("_") == ROW), key=len)


def _by_row(docs: DataFrame) -> DataFrame:
    """The documents with their row numbers for ids."""
    return docs.withColumn("doc_id", F.col(_row(docs)))


def _only_kept(docs: DataFrame, verdict: DataFrame) -> DataFrame:
    """The documents that a verdict on their row numbers keeps."""
    row = _row(docs)
    return docs.join(verdict.where("kept").select(F.col("doc_id").alias(row)), row, "left_semi").select(docs.columns)


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Number the rows, and drop the documents that the quality rules reject.

    That includes null and empty texts. Like all stages but the last, it keeps every column, and gives an empty
    table for an empty one. Rows that share a doc_id or have none are judged apart."""
    row = ROW + "_" * max((len(c) - len(ROW) + 1 for c in docs.columns if c.rstrip("_") == ROW), default=0)
    # Stored, as a second count could number the rows otherwise.
    docs = docs.withColumn(row, F.monotonically_increasing_id()).checkpoint()
    return _only_kept(docs, quality.judge_quality(_by_row(docs)))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of those with equal texts: the longest with its white space, then the first row."""
    return _only_kept(docs, exact_dedup.exact_copies(_by_row(docs)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each group linked by a similarity of 0.8 on five-word shingles.

    Texts without words are linked with nothing."""
    return _only_kept(docs, near_dedup.near_copies(_by_row(docs)))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents so that the sources reach their target weights.

    Documents without a source form one of their own. A document taken several times is as many equal rows."""
    row = _row(docs)
    taken = mixing.mix_sources(_by_row(docs)).where("copies > 0")
    times = taken.select(F.col("doc_id").alias(row), F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select(row)
    return docs.join(times, row).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and lay them out in sequences of 4096 tokens.

    Returns one row for each piece of a document, with the document's doc_id; none for an empty table."""
    row = _row(docs)
    pieces = packing.pack_documents(_by_row(docs), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = docs.select(F.col(row).alias("row"), "doc_id").distinct()
    return pieces.withColumnRenamed("doc_id", "row").join(ids, "row").select(pieces.columns)


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents. Each stage's output is a Parquet table in the session's shared
    checkpoint folder; all but the last are deleted at the end."""
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    jvm = spark.sparkContext._jvm
    for i in range(len(STAGES) - 1):
        path = jvm.org.apache.hadoop.fs.Path(f"{folder}/{i}")
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    return docs
