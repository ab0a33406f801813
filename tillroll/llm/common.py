"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: The white space that separates words: blank and the five ASCII controls from tab to carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def word_array(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def bucket_of(n: int | Column, *keys: Column | str) -> Column:
    """A number from 0 to n - 1 that depends on the keys alone, so that reruns agree."""
    return F.pmod(F.xxhash64(*keys), F.lit(n) if isinstance(n, int) else n)


def with_slots(rows: DataFrame, group: str, key: str, name: str, chunks: int = 64) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in no promised order.

    Each group is dealt into chunks that are numbered apart and then shifted by the sizes of the
    chunks before them, so no task sorts a whole group."""
    rows = rows.withColumn("_chunk", bucket_of(chunks, F.col(key), F.lit("slot")))
    before = (rows.groupBy(group, "_chunk").count()
              .withColumn("_before", F.sum("count").over(Window.partitionBy(group).orderBy("_chunk")) - F.col("count"))
              .drop("count"))
    inside = F.row_number().over(Window.partitionBy(group, "_chunk").orderBy(key))
    return (rows.withColumn("_inside", inside).join(before, [group, "_chunk"])
            .withColumn(name, F.col("_before") + F.col("_inside") - 1).drop("_chunk", "_before", "_inside"))


def join_hot(left: DataFrame, right: DataFrame, on: str, spread: str, how: str = "inner", salts: int = 32) -> DataFrame:
    """Join rows to the one row that ``right`` has for their key, with each key's rows dealt over ``salts`` tasks."""
    copies = right.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salts - 1).cast("long"))))
    return left.withColumn("_salt", bucket_of(salts, F.col(spread))).join(copies, [on, "_salt"], how).drop("_salt")


def in_blocks(rows: DataFrame, group: str, key: str, most: int) -> DataFrame:
    """Deal groups of over ``most`` rows into blocks, and send each row to all pairs of its block with another.

    So any two rows of a group meet in some ``meeting``, and none gathers many more than 2 * ``most``."""
    sizes = rows.groupBy(group).agg(F.ceil(F.count("*") / most).alias("_blocks"))
    rows = join_hot(rows, sizes, group, key).withColumn("_mine", bucket_of(F.col("_blocks"), F.col(key), F.lit("block")))
    return (rows.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
            .withColumn("meeting", F.xxhash64(group, F.least("_mine", "_other"), F.greatest("_mine", "_other")))
            .drop("_blocks", "_mine", "_other"))
