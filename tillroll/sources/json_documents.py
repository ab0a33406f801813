"""Readers of tables delivered as JSON documents, one to a file, of any size.

A document is read in splits and cut at every comma. Running counts of the quotes and brackets before
each comma tell which ones part two elements of the table; what lies between those is put together and
parsed on its own. So no task holds a document, only single elements. Each element is parsed strictly in
the place where it stands: a document gives rows only if it is valid as a whole. Rows keep the order of the
document. A file without a single byte holds no document and gives no rows.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.ordering import materialize
from .schemas import RAW_PRODUCTS


def _before(pieces: DataFrame, sums: dict[str, Column]) -> DataFrame:
    """Add what each sum comes to over all earlier pieces of the same file.

    Each split is summed in one task; the splits before it count with one row each."""
    stored = materialize(pieces)
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("file", "split").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    splits = stored.groupBy("file", "split").agg(*[F.sum(v).alias(f"_{k}") for k, v in sums.items()])
    carried = splits.select("file", "split", *[F.coalesce(F.sum(f"_{k}").over(earlier), F.lit(0)).alias(f"_{k}") for k in sums])
    return stored.join(carried, ["file", "split"]).withColumns(
        {k: F.col(f"_{k}") + F.coalesce(F.sum(v).over(inside), F.lit(0)) for k, v in sums.items()}).drop(*[f"_{k}" for k in sums])


def _elements(spark: SparkSession, path: str, deepest: int) -> DataFrame:
    """Documents cut at the commas that lie within at most ``deepest`` brackets and outside of strings.

    Returns file, element (its number), section (how many commas within one bracket come before it),
    opened and left (brackets open before and after it), whole (all brackets and strings of the document
    are closed, and no comma ends it) and text."""
    pieces = spark.read.text(path, lineSep=",").select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"))
    # Quotes part a piece into text inside and outside of strings, once escaped characters are gone.
    parts = F.split(F.regexp_replace("value", r"(?s)\\.", ""), '"', -1)
    pieces = _before(pieces.withColumn("own_quotes", F.size(parts) - 1), {"quotes": F.col("own_quotes")})
    outside = F.array_join(F.filter(parts, lambda _, i: (i + F.col("quotes")) % 2 == 0), "")
    change = F.length(F.regexp_replace(outside, r"[^\[{]", "")) - F.length(F.regexp_replace(outside, r"[^\]}]", ""))
    pieces = _before(pieces.withColumn("change", change), {"opened": F.col("change")})
    pieces = pieces.withColumn("left", F.col("opened") + F.col("change"))
    parting = (F.col("quotes") + F.col("own_quotes")) % 2 == 0
    pieces = _before(pieces, {"element": (parting & (F.col("left") <= deepest)).cast("int"),
                              "section": (parting & (F.col("left") <= 1)).cast("int")})
    sizes = spark.read.format("binaryFile").load(path).select(F.col("_metadata.file_path").alias("file"), F.col("length").alias("size"))
    files = pieces.groupBy("file").agg(
        ((F.sum("change") == 0) & (F.sum("own_quotes") % 2 == 0)).alias("closed"),
        F.sum(F.octet_length("value") + 1).alias("read")).join(sizes, "file").select(
        "file", (F.col("closed") & (F.col("read") != F.col("size"))).alias("whole"))
    place = F.struct("split", "at")
    return pieces.groupBy("file", "element").agg(
        F.min("section").alias("section"), F.min_by("opened", place).alias("opened"), F.max_by("left", place).alias("left"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("split", "at", "value"))), lambda p: p["value"]), ",")
        .alias("text")).join(files, "file").orderBy("file", "element")


def _as_text(value: object) -> str | None:
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, ensure_ascii=False)


def _parse(elements: DataFrame, opening: list[str], closing: list[str], rows_of: Callable[[object, int, int], list[list]],
           columns: list[str], schema: str) -> DataFrame:
    """Parse each element within the brackets that are open around it."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for e in batch.itertuples():
                if e.opened >= len(opening) or not 0 <= e.left or e.element and not e.opened:
                    raise ValueError("the JSON document has extra data or unmatched brackets")
                # Numbers stay as they are written.
                value = json.loads(opening[e.opened] + e.text + closing[min(e.left, len(closing) - 1)],
                                   parse_float=str, parse_int=str)
                if not e.whole:
                    raise ValueError("the JSON document is cut off or ends in a comma")
                rows += [[e.file, e.section, e.element, *r] for r in rows_of(value, e.opened, e.left)]
            yield pd.DataFrame(rows, columns=["file", "section", "element", *columns], dtype=object)

    return elements.mapInPandas(parse, f"file string, section long, element long, {schema}")


def read_json_records(spark: SparkSession, path: str, schema: T.StructType = RAW_PRODUCTS) -> DataFrame:
    """Read a table delivered as JSON documents that each hold an array of records.

    Values are kept as text (a JSON number is read as its text); repeated elements stay
    repeated; a document that is not valid JSON or not an array of records fails the read.
    """
    names = schema.fieldNames()

    def records(value: object, opened: int, left: int) -> list[list]:
        if not isinstance(value, list) or not all(isinstance(r, dict) for r in value):
            raise ValueError("the JSON document is not an array of records")
        if not value and (opened or left):
            raise ValueError("the JSON document has a comma without a record")
        return [[_as_text(r.get(n)) for n in names] for r in value]

    return _parse(_elements(spark, path, 1), ["", "["], ["", "]"], records, names,
                  ", ".join(f"`{n}` string" for n in names)).select(*[f"`{n}`" for n in names])


def read_json_columns(spark: SparkSession, path: str, schema: T.StructType = RAW_PRODUCTS) -> DataFrame:
    """Read a table delivered as JSON documents that each map column name, then row index, to a value.

    A row has every index that any column names; a column without that index gives null. Where a column
    has an index twice, the later value counts. Values are kept as text; an invalid document fails the read."""
    def entries(value: object, opened: int, left: int) -> list[list]:
        if not isinstance(value, dict) or not all(isinstance(c, dict) for c in value.values()):
            raise ValueError("the JSON document does not map columns to values by row")
        if not value and (opened or left) or 2 in (opened, left) and not all(value.values()):
            raise ValueError("the JSON document has a comma without a value")
        # Inside a column, its name stands in an earlier element.
        return [[None if opened == 2 else name, i, _as_text(v)] for name, column in value.items()
                for i, v in (column or {None: None}).items()]

    found = _parse(_elements(spark, path, 2), ["", "{", '{"":{'], ["", "}", "}}"], entries,
                   ["name", "i", "value"], "name string, i string, value string")
    titles = found.where("name is not null").select("file", "section", F.col("name").alias("title")).distinct()
    latest = {n: F.max_by(F.struct("value"), F.when(F.col("title") == n, F.col("element")))["value"].alias(n)
              for n in schema.fieldNames()}
    return (found.where("i is not null").join(titles, ["file", "section"]).groupBy("file", "i").agg(*latest.values(), F.min("element").alias("_first"))
            .orderBy("file", "_first").select(*[f"`{n}`" for n in latest]))
