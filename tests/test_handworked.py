"""Small hand-worked cases for the formulas and cleaning rules."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from driftwood.functions import text
from driftwood.operators import corpus, market, recommend


def one_col(spark, values, name="s"):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField(name, T.StringType())]))


def test_stop_words_are_sparks_list(spark):
    from pyspark.ml.feature import StopWordsRemover
    assert text.ENGLISH_STOP_WORDS == StopWordsRemover.loadDefaultStopWords("english")
    assert len(text.ENGLISH_STOP_WORDS) == 181


def test_posting_cleaning(spark):
    df = one_col(spark, ["Hands-On QA Leader ", "HP BSM SME", "Café  über_1\nline", None])
    got = [r[0] for r in df.select(text.clean_posting("s")).collect()]
    assert got == ["hands on qa leader", "hp bsm sme", "caf ber_1 line", None]


def test_speech_cleaning(spark):
    df = one_col(spark, ["<p>Jobs: up. Tax-cuts!</p>"])
    r = df.select(text.clean_words("s").alias("w"), text.clean_sentences("s").alias("x")).first()
    assert r["w"] == "jobs: up tax cuts"
    assert r["x"] == "jobs up. tax cuts"


def test_tweet_cleaning(spark):
    df = one_col(spark, ["[ad] Go #Vote @bob_1 @amy http://x.co 2020!", "", "   ", "the and of", None])
    out = df.select(text.remove_stop_words(text.split_tokens(text.clean_tweet("s"))).alias("t")).collect()
    assert [r["t"] for r in out] == [["go", "vote"], [], [], [], []]


def test_year_and_periods(spark):
    df = one_col(spark, ["speeches/p/1_2012.txt", "speeches/p/2_2013.txt", "speeches/p/3_notes.txt"], "path")
    got = df.select(text.year_from_path("path").alias("y")).withColumn(
        "p", text.period_label(text.period_start("y"))).collect()
    assert [(r["y"], r["p"]) for r in got] == [(2012, "2009-2013"), (2013, "2013-2017"), (None, None)]


def test_period_stats_and_spikes(spark):
    counts = spark.createDataFrame(
        [(2009, "w", 2), (2010, "w", 4), (2011, "w", 4), (2012, "w", 6), (2014, "w", 7),
         (2009, "v", 2), (2010, "v", 4), (2011, "v", 4), (2012, "v", 6), (2014, "v", 6),
         (2010, "solo", 2), (2014, "solo", 7)],
        "year int, word string, count long")
    stats = corpus.period_stats(counts)
    w = stats.filter("word = 'w' AND period = '2009-2013'").first()
    assert w["mean"] == 4.0 and w["stddev"] == 1.41 and w["n_years"] == 4
    solo = stats.filter("word = 'solo' AND period = '2009-2013'").first()
    assert solo["stddev"] == 2.0
    spikes = {(r["word"], r["compare_year"]) for r in corpus.word_spikes(stats, counts).collect()}
    assert spikes == {("w", 2014), ("solo", 2014)}


def test_pair_counts_and_lift(spark):
    texts = spark.createDataFrame([("a.txt", "cat dog cat. dog fox.")], "path string, content string")
    sw = corpus.sentence_bags(corpus.sentences(texts))
    pairs = corpus.pair_counts(sw, min_count=0)
    got = {(r["left"], r["right"]): r["pair_count"] for r in pairs.collect()}
    assert got == {("cat", "dog"): 2, ("dog", "fox"): 1}
    assert {(r["left"], r["right"]): r["pair_count"] for r in corpus.pair_counts(sw, 0, block_size=1).collect()} == got
    marg = corpus.token_marginals(sw)
    m = marg.first()
    assert m["all_tokens"] == 5 and m["all_pairs"] == 3
    lift = {(r["left"], r["right"]): r for r in corpus.pair_lift(pairs, marg, min_lift=0).collect()}
    cd, df_ = lift[("cat", "dog")], lift[("dog", "fox")]
    assert cd["p_b_given_a"] == pytest.approx(1.6667, abs=1e-4)
    assert cd["lift"] == pytest.approx(4.1667, abs=1e-4)
    assert df_["lift"] == pytest.approx(4.1667, abs=1e-4)
    assert df_["lift_left"] == pytest.approx(2.0833, abs=1e-4)


BOOK = ("stock_id long, time_id long, seconds_in_bucket int, bid_price1 double, ask_price1 double, "
        "bid_price2 double, ask_price2 double, bid_size1 long, ask_size1 long, bid_size2 long, ask_size2 long")
TRADES = "stock_id long, time_id long, seconds_in_bucket int, price double, size long, order_count long"


def test_book_row_formulas(spark):
    book = spark.createDataFrame([(1, 1, 0, 99.0, 101.0, 98.0, 102.0, 10, 30, 5, 5),
                                  (1, 1, 1, 99.0, 101.0, 98.0, 102.0, 0, 0, 5, 5)], BOOK)
    rows = market.book_rows(book).orderBy("seconds_in_bucket").collect()
    assert rows[0]["wap1"] == pytest.approx(99.5)
    assert rows[0]["wap3"] == pytest.approx(100.5)
    assert rows[0]["price_spread"] == pytest.approx(0.02)
    assert rows[1]["wap1"] is None and rows[1]["wap3"] is None


def _three_trades(spark, repeat=False):
    rows = [(1, 1, 450, 99.0, 30, 1), (1, 1, 0, 100.0, 10, 1), (1, 1, 150, 110.0, 20, 2)]
    if repeat:
        rows.append((1, 1, 150, 110.0, 20, 2))
    rows.append((1, 2, 7, 50.0, 5, 1))
    return spark.createDataFrame(rows, TRADES)


def test_trade_features(spark):
    f = {r["time_id"]: r for r in market.trade_bucket_features(_three_trades(spark, repeat=True)).collect()}
    r = f[1]
    assert r["trade_log_return_realized_volatility"] == pytest.approx(0.142073, abs=1e-6)
    assert r["trade_log_return_realized_volatility_400"] == pytest.approx(0.105361, abs=1e-6)
    assert r["trade_log_return_realized_volatility_500"] is None
    assert r["trade_seconds_in_bucket_count_unique_500"] is None
    assert r["trade_seconds_in_bucket_count_unique"] == 3
    assert r["trade_tendency"] == pytest.approx(-151.5152, abs=1e-4)
    assert (r["trade_f_max"], r["trade_f_min"], r["trade_df_max"], r["trade_df_min"]) == (1, 2, 1, 1)
    assert r["trade_abs_diff_p"] == pytest.approx(4.0)
    assert r["trade_energy_p"] == pytest.approx(10633.6667, abs=1e-4)
    assert r["trade_inter_quartile_p"] == pytest.approx(5.5)
    one = f[2]
    assert one["trade_log_return_realized_volatility"] == 0.0 and one["trade_tendency"] == 0.0


def test_size_tau_nulls(spark):
    df = spark.createDataFrame([(1, 1, 4, None, None, None, 4), (1, 2, None, None, None, None, None)],
                               "stock_id long, time_id long, trade_seconds_in_bucket_count_unique long, "
                               "trade_seconds_in_bucket_count_unique_400 long, trade_seconds_in_bucket_count_unique_300 long, "
                               "trade_seconds_in_bucket_count_unique_200 long, trade_order_count_sum long")
    r = {x["time_id"]: x for x in market.size_tau(df).collect()}
    assert r[1]["size_tau"] == pytest.approx(0.5) and r[1]["size_tau_400"] is None
    assert r[1]["size_tau2_d"] == pytest.approx(math.sqrt(0.33 / 4) - 0.5)
    assert r[1]["size_tau2_200"] == r[1]["size_tau2_d"]
    assert all(r[2][c] is None for c in market.TAU_FEATURES)


def test_blends(spark):
    df = spark.createDataFrame([(3.0, 4.0, 2.0), (None, 4.0, None), (None, None, 2.0)],
                               "als double, item_cf double, content double")
    out = (df.withColumn("b", recommend.blend("als", "item_cf", 0.6))
           .withColumn("f", recommend.blend("b", "content", 0.4)).collect())
    got = [(r["b"], r["f"]) for r in out]
    assert got[0][0] == pytest.approx(3.6) and got[0][1] == pytest.approx(2.96)
    assert got[1] == (4.0, 4.0)
    assert got[2] == (None, 2.0)


def test_column_helpers(spark):
    from driftwood.operators import columns
    df = spark.createDataFrame([("1", "x", 0), ("5-12", "y", 2), (None, "z", 1)], "a string, b string, s int")
    c = columns.cast_columns(df, ["a"]).collect()
    assert [r["a"] for r in c] == [1.0, None, None]
    strings, numbers = columns.select_features(df, ["b"])
    assert strings == ["a"] and numbers == ["s"]
    top = columns.top_n(df, [F.col("s").desc()], 2).collect()
    assert [(x["s"], x["rank"]) for x in top] == [(2, 1), (1, 2)]


def test_same_year_speeches_keep_options(spark):
    from driftwood.operators import pages
    idx = '<ul class="speech-list"><li><a href="a.html"></a></li><li><a href="b.html"></a></li></ul>'
    body = '<h3>{t}, 2012</h3>text<div class="pager">'
    rows = [(1, "http://h/index-0.html", "2020-01-01", idx),
            (2, "http://h/a.html", "2020-01-01", body.format(t="A")),
            (3, "http://h/b.html", "2020-01-02", body.format(t="B"))]
    df = (spark.createDataFrame(rows, "page_id long, url string, fetched_at string, html string")
          .withColumn("fetched_at", F.to_timestamp("fetched_at")))
    links = pages.extract_links(df.filter(F.col("url").contains("/index-")), '<ul class="speech-list">', "</ul>")
    both = pages.pages_to_corpus(df, links).collect()
    assert sorted(r["title"] for r in both) == ["A", "B"]
    last = pages.pages_to_corpus(df, links, keep="last").collect()
    assert [(r["title"], r["year"], r["body"]) for r in last] == [("B", 2012, "text")]


def test_sentiment_is_the_same_with_a_large_lexicon(spark):
    from driftwood.operators import annotate
    lex = spark.createDataFrame([("good", 2), ("bad", -3), ("love", 3)], "word string, polarity int")
    docs = spark.createDataFrame(
        [("a", ["this", "is", "good"]), ("b", ["not", "good"]), ("c", ["no", "bad", "love"]), ("d", []),
         ("e", ["plain", "words"])], "tweet_id string, words array<string>")
    large = lex.union(spark.range(150000).selectExpr("concat('word', id) AS word", "1 AS polarity"))
    inline = {r["tweet_id"]: (r["score"], r["sentiment"]) for r in
              annotate.sentiment_scores(docs, "words", lex, "tweet_id").collect()}
    joined = {r["tweet_id"]: (r["score"], r["sentiment"]) for r in
              annotate.sentiment_scores(docs, "words", large, "tweet_id").collect()}
    assert inline == joined
    assert inline["a"] == (2.0, 1) and inline["b"] == (-2.0, 2) and inline["d"] == (0.0, 0)
    assert inline["c"] == pytest.approx((3.0, 1)) and inline["e"] == (0.0, 0)


def test_language_is_the_same_with_and_without_broadcast(spark, sf001):
    from driftwood.operators import annotate
    from driftwood.sources.tables import read_table
    # made-up sentences for the test, one per language
    docs = spark.createDataFrame([("1", "the weather is nice today"), ("2", "das wetter ist heute schön"),
                                  ("3", "el tiempo es agradable hoy"), ("4", "il fait beau aujourd'hui"),
                                  ("5", "ok")], "tweet_id string, tweet string")
    samples = read_table(spark, sf001, "language_samples")
    a = {r["tweet_id"]: r["lang"] for r in annotate.detect_language(docs, "tweet", "tweet_id", samples).collect()}
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        b = {r["tweet_id"]: r["lang"] for r in annotate.detect_language(docs, "tweet", "tweet_id", samples).collect()}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert a == b
    assert a["5"] == "und" and a["1"] == "en"
