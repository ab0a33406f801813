"""Exact deduplication that stays safe when one text makes up much of the corpus."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.common import WHITE_SPACE, bucket_of


def sha256(content: Column) -> Column:
    return F.sha2(content, 256)


def exact_copies(docs: DataFrame, salts: int = 64, digest: Callable[[Column], Column] = sha256) -> DataFrame:
    """Group documents whose texts are equal once white space is deleted.

    Copies are combined three times, each time by digest and full content: within a task (Spark's
    partial aggregation), within one of ``salts`` parts of a digest group, and across the parts.
    At most ``salts`` rows for each text length meet in the last step, however many copies there are.
    Texts whose digest occurs once have nothing to be compared with and take no part in it.

    Returns doc_id, keep_id (of the copy with the most characters, then the smallest id),
    group_size, kept, and digest. A null text counts as empty, so null, empty and blank texts form
    one group. Rows that repeat a doc_id with the same text share its result, and count twice in
    group_size. An empty table gives no rows; other columns are ignored.
    """
    content = F.translate(F.coalesce("text", F.lit("")), WHITE_SPACE, "")
    rows = docs.select("doc_id", F.length(F.coalesce("text", F.lit(""))).alias("length"), content.alias("content"))
    rows = rows.select("doc_id", "length", "content", digest(F.col("content")).alias("digest"),
                       bucket_of(salts, "doc_id").alias("salt"))
    members = rows.drop("content").checkpoint()
    same_digest = Window.partitionBy("digest")
    shared = (members.groupBy("digest", "salt").count().withColumn("count", F.sum("count").over(same_digest))
              .where("count > 1").select("digest", "salt"))
    parts = (rows.join(shared, ["digest", "salt"], "left_semi").groupBy("digest", "salt", "content", "length")
             .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")))
    same_text = Window.partitionBy("digest", "content")
    groups = parts.select(
        "digest", "salt", "length",
        F.min(F.struct((-F.col("length")).alias("shorter"), "first_id")).over(same_text)["first_id"].alias("keep_id"),
        F.sum("copies").over(same_text).alias("group_size"),
        # The content is needed further on only where different texts share a digest.
        F.when(F.min("content").over(same_digest) != F.max("content").over(same_digest), F.col("content"))
        .alias("only_content")).checkpoint()
    g = groups.alias("g")
    match = ((F.col("m.digest") == F.col("g.digest")) & (F.col("m.salt") == F.col("g.salt"))
             & (F.col("m.length") == F.col("g.length")))
    if not groups.where("only_content IS NOT NULL").isEmpty():
        members = rows
        match &= F.col("g.only_content").isNull() | (F.col("g.only_content") == F.col("m.content"))
    alone = F.col("g.digest").isNull()
    keep_id = F.when(alone, F.col("m.doc_id")).otherwise(F.col("g.keep_id"))
    return members.alias("m").join(g, match, "left").select(
        "m.doc_id", keep_id.alias("keep_id"), F.coalesce("g.group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("m.doc_id").eqNullSafe(keep_id).alias("kept"), "m.digest")
