"""Brute-force pandas versions of the order-history features and encodings,
written straight from their definitions (row loops, no shortcuts)."""

import os

import duckdb
import numpy as np
import pandas as pd

ORDER = ["order_date", "po_id", "quantity", "order_cost", "unit_price", "product_id", "supplier_id",
         "shipping_mode", "priority", "buyer_name", "incoterms", "po_number", "expected_delivery_date",
         "crude_oil_index", "is_holiday_order", "container_shortage_flag"]


def base_frame(data_dir):
    con = duckdb.connect()
    for t in ("purchase_orders", "deliveries", "products", "suppliers"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    df = con.execute("""
        WITH o AS (SELECT DISTINCT * FROM purchase_orders), d AS (SELECT DISTINCT * FROM deliveries)
        SELECT o.*, d.is_late, d.has_defect, d.delay_days, p.category, s.region
        FROM o JOIN d ON o.po_id = d.po_id JOIN products p ON o.product_id = p.product_id
             JOIN suppliers s ON o.supplier_id = s.supplier_id""").df()
    df = df.sort_values(ORDER, na_position="first", kind="mergesort").reset_index(drop=True)
    df["order_date"] = pd.to_datetime(df["order_date"])
    df["on_time"] = 1 - df["is_late"]
    df["year"] = df["order_date"].dt.year
    return df


def history(df, alpha=2 / 11, suppliers=None):
    out = {}
    g_mean = {c: df[c].astype(float).mean() for c in ("on_time", "has_defect", "delay_days", "quantity")}
    for sid, grp in df.groupby("supplier_id", sort=False):
        if suppliers is not None and sid not in suppliers:
            continue
        vals = {c: grp[c].astype(float).tolist() for c in g_mean}
        dates = grp["order_date"].tolist()
        e = {"on_time": None, "delay_days": None}
        for i, idx in enumerate(grp.index):
            rec = {}
            for c, name in (("on_time", "ontime"), ("has_defect", "defect"), ("delay_days", "delay"),
                            ("quantity", "qty")):
                prior = [v for v in vals[c][:i] if not np.isnan(v)]
                rec[name] = float(np.mean(prior)) if prior else g_mean[c]
            for c in ("on_time", "delay_days"):
                rec["ewm_" + c] = e[c] if e[c] is not None else g_mean[c]
                x = vals[c][i]
                if not np.isnan(x):
                    e[c] = x if e[c] is None else (1 - alpha) * e[c] + alpha * x
            d = np.datetime64(dates[i])
            arr = np.array(dates, dtype="datetime64[ns]")
            rec["conc"] = int(((arr >= d - np.timedelta64(30, "D")) & (arr <= d)).sum())
            out[idx] = rec
    return out


def oof(df, key, k=5, m=10.0):
    g = df["is_late"].mean()
    train = df.index[df["year"] <= 2024].tolist()
    n = len(train)
    sizes = [n // k + (1 if f < n % k else 0) for f in range(k)]
    fold = {}
    pos = 0
    for f, size in enumerate(sizes):
        for idx in train[pos:pos + size]:
            fold[idx] = f
        pos += size
    keys = df[key].to_numpy()
    late = df["is_late"].to_numpy(dtype=float)
    years = df["year"].to_numpy()
    fold_arr = np.array([fold.get(i, -1) for i in df.index])
    is_train = fold_arr >= 0
    res = {}
    for pos_i, idx in enumerate(df.index):
        if is_train[pos_i]:
            pool = is_train & (fold_arr != fold_arr[pos_i]) & (keys == keys[pos_i])
        elif years[pos_i] == 2025:
            pool = is_train & (keys == keys[pos_i])
        else:
            res[idx] = g
            continue
        c = int(pool.sum())
        res[idx] = g if c == 0 else (late[pool].mean() * c + g * m) / (c + m)
    return res
