"""Deletion of spans from documents: shared by the operators that remove repeated text.

A document is known by its id and a hash of its text, so rows that repeat an
id with another text are kept apart, and exact repeats of a row are one
document. A null id sorts after all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

LAST = (1 << 63) - 1


def document_key(doc_id: str, text: str) -> list[Column]:
    """``doc`` and ``twin``: the id, and 31 bits of the text's hash."""
    return [F.coalesce(F.col(doc_id).cast("long"), F.lit(LAST)).alias("doc"), F.xxhash64(text).bitwiseAND(0x7FFFFFFF).cast("int").alias("twin")]


def covered(size: int, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Which of ``size`` positions lie in one of the ranges."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, np.minimum(starts + lengths, size), -1)
    return np.cumsum(change[:-1]) > 0


def without_spans(docs: DataFrame, spans: DataFrame, units: Callable[[str], tuple[list[str], str]], doc_id: str, text: str) -> DataFrame:
    """``docs`` with the spans cut out of ``text``, and ``n_units`` and ``n_removed``.

    ``spans`` has doc, twin, start and length, counted in the units (words or
    lines) into which ``units`` splits a text; it also gives the separator that
    joins what is left. A null text stays null when nothing is cut from it.
    """
    found = spans.groupBy("doc", "twin").agg(F.collect_list(F.struct("start", "length")).alias("_spans"))
    rest = [c for c in docs.columns if c not in ("n_units", "n_removed")]
    keyed = docs.select(F.struct(*rest).alias("_row"), *document_key(doc_id, text))
    joined = keyed.join(found, ["doc", "twin"], "left").select("_row.*", F.col("_spans"))
    schema = StructType([*joined.schema[:-1], *StructType.fromDDL("n_units long, n_removed long")])
    return joined.mapInArrow(partial(_cut, units=units, text=text, schema=to_arrow_schema(schema)), schema)


def _cut(batches: Iterator[pa.RecordBatch], units: Callable[[str], tuple[list[str], str]], text: str, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        place = batch.schema.get_field_index(text)
        texts, counts, removed = [], [], []
        for value, spans in zip(batch.column(place).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
            parts, between = units(value or "")
            gone = 0
            if spans:
                drop = covered(len(parts), np.array([s["start"] for s in spans]), np.array([s["length"] for s in spans]))
                gone = int(drop.sum())
                parts = [p for p, d in zip(parts, drop) if not d]
                texts.append(between.join(parts))
            else:
                texts.append(None if value is None else between.join(parts))
            counts.append(len(parts) + gone)
            removed.append(gone)
        columns = [pa.array(texts, f.type) if i == place else batch.column(i) for i, f in enumerate(list(schema)[:-2])]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], schema=schema)
