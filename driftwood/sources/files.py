"""CSV, corpus-folder and partitioned-table readers and writers.

CSV files that hold free text are parsed with proper quoting: embedded
newlines and doubled quotes survive. ``multi_line`` makes a file
unsplittable, so it is a parameter rather than always on.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Stands for a missing value while a file is parsed. No text holds it, so an
#: empty string (a pair of quotes) is told from null (an empty field).
NULL_MARK = "\0null\0"

#: Name of the column that holds a record which does not fit the schema.
MALFORMED = "malformed"

#: Instants keep their microseconds and their offset from UTC.
INSTANT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             header: bool = True, multi_line: bool = True, infer: bool = False, malformed: bool = False) -> DataFrame:
    """Header (or headerless, ``header=False``) CSV.

    With ``schema`` the columns get declared types; headerless files are read
    by position and named by the schema's fields in order. Without it every
    column is a string, unless ``infer`` asks Spark to infer types. Text comes
    back unchanged: white space at its ends, line breaks, quotes and
    backslashes included. ``malformed`` adds a column with the text of those
    records that do not fit the schema, null for all others.
    """
    reader = (spark.read.option("header", header).option("multiLine", multi_line).option("nullValue", NULL_MARK)
              .option("emptyValue", "").option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE"))
    if schema is not None:
        if malformed:
            schema = T.StructType([*schema.fields, T.StructField(MALFORMED, T.StringType())])
            reader = reader.option("columnNameOfCorruptRecord", MALFORMED)
        reader = reader.schema(schema)
    elif infer:
        reader = reader.option("inferSchema", True)
    return reader.csv(path)


def csv_ready(df: DataFrame) -> DataFrame:
    """Turn vector, array, map and struct columns into CSV-safe strings."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, VectorUDT):
            c = F.to_json(vector_to_array(c))
        elif isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            c = F.to_json(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, path: str, header: bool = True) -> str:
    """Write a CSV folder that :func:`read_csv` reads back unchanged, serializing nested columns first.

    Null is an empty field and the empty string a pair of quotes.
    """
    (csv_ready(df).write.mode("overwrite").option("header", header).option("escape", '"').option("emptyValue", '""')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", INSTANT).csv(path))
    return path


def write_partitioned(df: DataFrame, path: str, by: list[str], fmt: str = "parquet",
                      sort_within: list[str] | None = None) -> str:
    """Write a table partitioned by ``by`` so one key can be read alone.

    Rows of one key are brought together first, so the number of files
    follows the size of the data, not the number of tasks times keys. Spark
    splits the tasks of keys that are larger than others. Rows are sorted by
    the partition columns inside each task, so a task writes one file per key
    in turn instead of holding a writer per key.
    """
    out = df.hint("rebalance", *[F.col(c) for c in by]).sortWithinPartitions(*(by + (sort_within or [])))
    out.write.mode("overwrite").partitionBy(*by).format(fmt).save(path)
    return path


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write a result table; Parquet by default, CSV with serialized nesting."""
    if fmt == "csv":
        return write_csv(df, path)
    df.write.mode("overwrite").format(fmt).save(path)
    return path


def read_corpus(spark: SparkSession, folder: str, glob: str = "*.txt") -> DataFrame:
    """One row per text file in ``folder`` and its subfolders: (path, content).

    ``path`` is the file's place below the folder, as it is named there;
    ``content`` is the whole file, whatever its size, with bytes that are not
    UTF-8 replaced. A file scan has no rows for files without bytes, so those
    are taken from the listing. Files whose name begins with a dot or an
    underscore are hidden, as for every Spark source.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", glob).load(folder))
    root = folder.rstrip("/").split("://")[-1] + "/"
    texts = files.select(place_below(F.col("path"), root).alias("path"),
                         F.make_valid_utf8(F.col("content").cast("string")).alias("content"))
    listed = spark.createDataFrame([(unquote(name),) for name in files.inputFiles()], "path string")
    empty = listed.select(place_below(F.col("path"), root).alias("path")).join(texts.select("path"), "path", "left_anti")
    return texts.unionByName(empty.withColumn("content", F.lit("")))


def place_below(path: Column, root: str) -> Column:
    """What follows the folder ``root`` in a full path."""
    return F.substring(path, F.locate(root, path) + F.lit(len(root)), F.length(path))


def read_partitioned(spark: SparkSession, root: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a partitioned Parquet folder; partition keys come from the paths."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(root)
