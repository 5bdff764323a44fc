"""Readers and writers: quoting, nested columns, corpus folders, partitioned tables."""

from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from driftwood.plans import speech
from driftwood.sources import files
from driftwood.sources.tables import SCHEMAS, read_table


def test_quoted_multiline_csv(spark, tmp_path):
    path = tmp_path / "postings.csv"
    # made-up rows for the test: a field with an embedded newline and doubled quotes
    path.write_text('job_id,title,description\n1,"Senior ""Data"" Lead","line one\nline two"\n2,Plain,Short\n')
    df = files.read_csv(spark, str(path), schema="job_id long, title string, description string")
    rows = sorted(df.collect())
    assert rows[0]["title"] == 'Senior "Data" Lead'
    assert rows[0]["description"] == "line one\nline two"
    assert rows[1]["job_id"] == 2
    headerless = files.read_csv(spark, str(path), schema="a string, b string, c string", header=False)
    assert headerless.count() == 3


def test_csv_roundtrip_with_nested_columns(spark, tmp_path):
    df = spark.createDataFrame([(1, [1, 0, 1], Vectors.dense([0.5, 2.0]))], ["id", "hot", "vec"])
    out = files.write_csv(df, str(tmp_path / "out"))
    back = spark.read.csv(out, header=True, schema="id long, hot string, vec string").first()
    assert back["hot"] == "[1,0,1]" and back["vec"] == "[0.5,2.0]"


def test_csv_text_comes_back_unchanged(spark, tmp_path):
    texts = [None, "", " ", "  a b ", "\ttab\t", "a\\", '\\"', '"', '"q"', 'x""y', "a,b", "one\ntwo", "one\r\ntwo", "cr\rlf", "\n",
             "é 😀", "null", "NaN", "#c", "\\n", "'"]
    rows = [(i * 100 + k, a, b) for i, a in enumerate(texts) for k, b in enumerate(texts)]
    df = spark.createDataFrame(rows, "id long, a string, b string").repartition(3)
    back = files.read_csv(spark, files.write_csv(df, str(tmp_path / "texts")), df.schema)
    assert sorted(map(tuple, back.collect()), key=lambda r: r[0]) == rows


def test_headerless_csv_keeps_first_rows_wide_ids_and_microseconds(spark, tmp_path):
    rows = [(2**63 - 1 - i, None if i == 3 else i / 8, f"2015-0{i % 9 + 1}-01 10:00:00.00000{i}") for i in range(10)]
    df = spark.createDataFrame(rows, "id long, x double, t string").withColumn("t", F.to_timestamp("t")).repartition(4)
    path = files.write_csv(df, str(tmp_path / "plain"), header=False)
    back = files.read_csv(spark, path, df.schema, header=False, multi_line=False)
    assert sorted(back.collect()) == sorted(df.collect())


def test_records_that_do_not_fit_are_marked(spark, tmp_path):
    path = tmp_path / "broken.csv"
    path.write_text('id,name\n1,"a\nb"\nx,c\n2,d\n')
    got = files.read_csv(spark, str(path), SCHEMAS["movies"][:2], malformed=True).collect()
    assert [tuple(r) for r in got] == [(1, "a\nb", None), (None, "c", "x,c"), (2, "d", None)]


def test_corpus_folder(spark, tmp_path):
    texts = {"p00/1_2012.txt": "<p>First.</p>\r\n<p>Second!</p>\n", "p00/2_notes.txt": "", "p 1/100% é_2013.txt": " \t\n",
             "p 1/a%20b/deep_2014.txt": "", "3_2015.txt": "x" * 3_000_000}
    root = tmp_path / "all speeches"
    for name, text in texts.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(text.encode())
    (root / "readme.md").write_text("not a speech")
    assert {r["path"]: r["content"] for r in files.read_corpus(spark, str(root)).collect()} == texts
    years = {r["path"]: r["year"] for r in speech.speech_folder_ingest(spark, root.as_uri().replace("%20", " ")).collect()}
    assert years == {"p00/1_2012.txt": 2012, "p00/2_notes.txt": None, "p 1/100% é_2013.txt": 2013, "p 1/a%20b/deep_2014.txt": 2014, "3_2015.txt": 2015}


def test_partitioned_roundtrip_prunes_partitions(spark, tmp_path, sf001):
    ticks = read_table(spark, sf001, "trades")
    path = files.write_partitioned(ticks, str(tmp_path / "trades"), ["stock_id"])
    back = files.read_partitioned(spark, path, SCHEMAS["trades"])
    one = back.filter(F.col("stock_id") == 0)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(stock_id" in plan
    assert one.count() == ticks.filter(F.col("stock_id") == 0).count()
    assert back.count() == ticks.count()


def test_partitioned_table_has_one_file_per_small_key(spark, tmp_path):
    df = spark.range(4000).selectExpr("id % 5 AS k", "id").repartition(16)
    path = files.write_partitioned(df, str(tmp_path / "table"), ["k"])
    assert len(list((tmp_path / "table").glob("k=*/*.parquet"))) == 5
    assert files.read_partitioned(spark, path).count() == 4000
