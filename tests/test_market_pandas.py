"""Market features against an independent pandas / NumPy calculation."""

import numpy as np
import pandas as pd
import pytest

from driftwood.operators import market as M


def _ticks(seed=7):
    rng = np.random.default_rng(seed)
    rows = []
    for stock in range(3):
        for t in range(4):
            secs = np.sort(rng.choice(600, size=rng.integers(1, 40), replace=False))
            price = 1 + np.cumsum(rng.normal(0, 0.01, len(secs)))
            for s, p in zip(secs, price):
                rows.append((stock, t, int(s), float(p), int(rng.integers(1, 50)), int(rng.integers(1, 5))))
    df = pd.DataFrame(rows, columns=["stock_id", "time_id", "seconds_in_bucket", "price", "size", "order_count"])
    # repeats and shuffled arrival, as in raw feeds
    df = pd.concat([df, df.sample(frac=0.1, random_state=1)]).sample(frac=1.0, random_state=2)
    return df


def _expected(df: pd.DataFrame) -> pd.DataFrame:
    out = []
    d = df.drop_duplicates().sort_values(["stock_id", "time_id", "seconds_in_bucket"])
    for (s, t), g in d.groupby(["stock_id", "time_id"]):
        lr = np.log(g["price"].to_numpy())
        r = np.diff(lr)
        p = g["price"].to_numpy()
        v = g["size"].to_numpy().astype(float)
        late = g["seconds_in_bucket"].to_numpy() >= 300
        r_late = r[late[1:]]
        tend = np.sum(np.diff(p) / p[1:] * 100 * v[1:]) if len(p) > 1 else 0.0
        out.append({
            "stock_id": s, "time_id": t,
            "vol": float(np.sqrt(np.sum(r ** 2))),
            "vol300": (float(np.sqrt(np.sum(r_late ** 2))) if late.any() else None),
            "size_sum": int(v.sum()),
            "tendency": float(tend),
            "f_max": int((p > p.mean()).sum()),
            "abs_diff_p": float(np.median(np.abs(p - p.mean()))),
            "iqr_v": float(np.percentile(v, 75) - np.percentile(v, 25)),
        })
    return pd.DataFrame(out)


def test_trade_features_match_pandas(spark):
    raw = _ticks()
    sdf = spark.createDataFrame(raw, "stock_id long, time_id long, seconds_in_bucket int, price double, "
                                     "size long, order_count long")
    got = {(r["stock_id"], r["time_id"]): r for r in M.trade_bucket_features(sdf).collect()}
    want = _expected(raw)
    assert len(got) == len(want)
    for w in want.itertuples(index=False):
        g = got[(w.stock_id, w.time_id)]
        assert g["trade_log_return_realized_volatility"] == pytest.approx(w.vol)
        if w.vol300 is None or (isinstance(w.vol300, float) and np.isnan(w.vol300)):
            assert g["trade_log_return_realized_volatility_300"] is None
        else:
            assert g["trade_log_return_realized_volatility_300"] == pytest.approx(w.vol300)
        assert g["trade_size_sum"] == w.size_sum
        assert g["trade_tendency"] == pytest.approx(w.tendency)
        assert g["trade_f_max"] == w.f_max
        assert g["trade_abs_diff_p"] == pytest.approx(w.abs_diff_p)
        assert g["trade_inter_quartile_v"] == pytest.approx(w.iqr_v)


def test_book_wap_volatility_matches_pandas(spark):
    rng = np.random.default_rng(3)
    rows = []
    for t in range(3):
        for s in np.sort(rng.choice(600, 30, replace=False)):
            bp = 1 + rng.normal(0, 0.01)
            rows.append((1, t, int(s), bp, bp + 0.001, bp - 0.001, bp + 0.002,
                         int(rng.integers(1, 9)), int(rng.integers(1, 9)), int(rng.integers(1, 9)),
                         int(rng.integers(1, 9))))
    cols = ["stock_id", "time_id", "seconds_in_bucket", "bid_price1", "ask_price1", "bid_price2", "ask_price2",
            "bid_size1", "ask_size1", "bid_size2", "ask_size2"]
    pdf = pd.DataFrame(rows, columns=cols)
    sdf = spark.createDataFrame(pdf.sample(frac=1.0, random_state=4),
                                "stock_id long, time_id long, seconds_in_bucket int, bid_price1 double, "
                                "ask_price1 double, bid_price2 double, ask_price2 double, bid_size1 long, "
                                "ask_size1 long, bid_size2 long, ask_size2 long")
    got = {r["time_id"]: r for r in M.book_bucket_features(sdf).collect()}
    for t, g in pdf.sort_values("seconds_in_bucket").groupby("time_id"):
        wap = (g.bid_price1 * g.ask_size1 + g.ask_price1 * g.bid_size1) / (g.ask_size1 + g.bid_size1)
        vol = np.sqrt(np.sum(np.diff(np.log(wap.to_numpy())) ** 2))
        assert got[t]["log_return1_realized_volatility"] == pytest.approx(vol)
        assert got[t]["wap1_std"] == pytest.approx(wap.std(ddof=1))
        assert got[t]["wap1_sum"] == pytest.approx(wap.sum())
