"""Running numpy code over a text column, and staging tables between steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from postlens.llm.wordhash import chunks
from postlens.sources.sinks import work_dir

_TEXT = "__text"


def column(name: str):
    """The column of exactly this name, dots and backticks included."""
    return F.col("`" + name.replace("`", "``") + "`")


def with_text_columns(
    docs: DataFrame,
    added: str,
    compute: Callable[[pa.Array], list],
    text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """Add columns that ``compute`` derives from a whole text column.

    ``compute`` gets an Arrow array of texts (nulls included) and returns one array
    per column of the DDL string ``added``. ``keep`` names the columns to carry along,
    all of them by default; a column whose name, in any case, is among the added ones
    is replaced. Each call covers a few megabytes of text, or one longer text.
    """
    new = StructType.fromDDL(added)
    names = {f.name.lower() for f in new}
    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() not in names]
    carried = docs.select(*map(column, kept)).schema.fields
    # Python stages take no column names with dots, so columns go in by number.
    source = docs.select(*(column(c).alias(f"c{i}") for i, c in enumerate(kept)), column(text).cast("string").alias(_TEXT))
    schema = StructType([StructField(f.name, f.dataType, True) for f in carried] + new.fields)
    arrow = to_arrow_schema(new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            for part in chunks(texts):
                rows = batch.slice(part.start, part.stop - part.start)
                results = compute(rows.column(batch.num_columns - 1))
                yield pa.RecordBatch.from_arrays(
                    rows.columns[:-1] + [pa.array(r, type=f.type) for r, f in zip(results, arrow, strict=True)],
                    names=schema.names,
                )

    return source.mapInArrow(run, schema)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work area and read it back, so that what follows starts from files."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
