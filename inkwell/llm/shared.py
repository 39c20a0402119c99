"""Helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from inkwell.sources.tables import table_path


def text_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the text tables of a folder, with the schema that its files carry."""
    return spark.read.parquet(table_path(folder, name))


def lower_ascii(text: Column) -> Column:
    """Text with A-Z in lower case and every other character kept; NULL becomes empty."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.length(text) == F.octet_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def expand_texts(rows: DataFrame, find: Callable[[str | None], Iterable[tuple]], fields: str) -> DataFrame:
    """One row for each tuple that ``find`` returns for a row's ``text``.

    The other columns of ``rows`` are repeated beside the tuple's ``fields`` (a DDL string); their
    values never become Python objects, so NULLs and large numbers stay as they are.
    """
    found_type = StructType.fromDDL(fields)
    arrow = [to_arrow_type(f.dataType) for f in found_type]
    carried = [c for c in rows.columns if c != "text"]

    def expanded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, found = [], []
            for i, text in enumerate(batch.column("text")):
                for item in find(text.as_py()):
                    owners.append(i)
                    found.append(item)
            values = zip(*found) if found else [()] * len(arrow)
            columns = [batch.column(c).take(pa.array(owners, pa.int64())) for c in carried]
            columns += [pa.array(v, t) for v, t in zip(values, arrow)]
            yield pa.RecordBatch.from_arrays(columns, [*carried, *found_type.names])

    return rows.mapInArrow(expanded, StructType([*(rows.schema[c] for c in carried), *found_type]))
