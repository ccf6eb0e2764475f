"""Helpers shared by the corpus operators: sessions, packed rows, text functions, labelled samples."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from skyglow.session import new_work_dir, ship_package, table_path

#: Rows in one Arrow batch; documents of a few kB then make batches of some MB.
BATCH_ROWS = 500


def start(spark: SparkSession) -> None:
    """Ship this package to the Python workers and keep their Arrow batches small."""
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One table of the folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the cluster's shared folder and read back.

    Later steps then start from the files and not from the raw input, also
    when an executor is lost.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name) + "/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def packed(df: DataFrame, *columns: str) -> DataFrame:
    """All input columns in one struct ``row``, beside copies of the named ones.

    Columns that an operator adds can then not clash with those of the input.
    """
    return df.select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"),
                     *[F.col(f"`{c}`") for c in columns])


def with_text(df: DataFrame, columns: list[str], text: str, new_text: str) -> DataFrame:
    """Packed rows as a table again, with ``new_text`` in the place of column ``text``."""
    return df.select(*[F.col(new_text).alias(c) if c == text else F.col(f"row.`{c}`").alias(c) for c in columns])


def utf8(values: pa.Array) -> list[bytes | None]:
    """The texts of an Arrow column as UTF-8 bytes."""
    return values.cast(pa.binary()).to_pylist()


def text_function(make: Callable[[], Callable], returns: DataType) -> Callable[..., Column]:
    """A column function that runs Python over Arrow batches of whole values.

    ``make`` is called once in each task and returns the function applied to
    each row's values (strings arrive as UTF-8 bytes or None). For a struct
    type the function returns a tuple.
    """
    arrow_type = to_arrow_type(returns)

    def rows(columns) -> list:
        return list(zip(*[utf8(c) if pa.types.is_string(c.type) else c.to_pylist() for c in columns]))

    def one(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        apply = make()
        for column in batches:
            yield _array([apply(*r) for r in rows([column])], returns, arrow_type)

    def many(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        apply = make()
        for columns in batches:
            yield _array([apply(*r) for r in rows(columns)], returns, arrow_type)

    # The hints select the iterator form and must be real types, not text.
    one.__annotations__ = {"batches": Iterator[pa.Array], "return": Iterator[pa.Array]}
    many.__annotations__ = {"batches": Iterator[tuple[pa.Array, ...]], "return": Iterator[pa.Array]}
    single, several = F.arrow_udf(one, returns), F.arrow_udf(many, returns)
    return lambda *columns: single(*columns) if len(columns) == 1 else several(*columns)


def _array(values: list, returns: DataType, arrow_type: pa.DataType) -> pa.Array:
    if not isinstance(returns, StructType):
        return pa.array(values, arrow_type)
    columns = list(zip(*values)) or [[] for _ in returns.fields]
    return pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow_type)], fields=list(arrow_type))


def held_out(doc_id: Column | str, folds: int = 5) -> Column:
    """True for the documents that no model may learn from: CRC-32 of the id as text is 0 modulo ``folds``.

    A missing id is never held out.
    """
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % folds == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, max_rows: int, text: str = "text") -> DataFrame:
    """Up to ``max_rows`` labelled documents ``(text, label)``, in an order given by a hash of the id.

    The bound makes the sample safe to broadcast and to fit a model on, at any
    size of the corpus. Rows without id, label or text are left out; of an id
    that was labelled twice the larger label counts.
    """
    chosen = (labels.select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label"))
              .dropna().groupBy("labelled_id").agg(F.max("label").alias("label"))
              .orderBy(F.xxhash64(F.col("labelled_id")), "labelled_id").limit(max_rows))
    return (docs.select(F.col("doc_id"), F.col(text).alias("text")).where(F.col("text").isNotNull())
            .join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
            .select("doc_id", "text", "label"))
