from types import SimpleNamespace
from unittest.mock import patch

import pytest

from supplyscope.plans import scenario_jobs as sc

from .compare import assert_matches_sql, duck

CASES = [
    (sc.reallocation_benefit, sc.REALLOCATION_BENEFIT_SQL),
    (sc.reallocation_sensitivity, sc.REALLOCATION_SENSITIVITY_SQL),
    (sc.supplier_spend_quartile, sc.SUPPLIER_SPEND_QUARTILE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir)


def test_approx_quantiles_within_rank_error(spark, sf001):
    got = {r.supplier_id: r for r in sc.approx_lead_time_quantiles(spark, sf001).collect()}
    con = duck(sf001)
    rows = con.execute("""WITH o AS (SELECT DISTINCT * FROM purchase_orders), d AS (SELECT DISTINCT * FROM deliveries)
        SELECT o.supplier_id, list(date_diff('day', o.order_date, d.delivery_date) ORDER BY 1)
        FROM o JOIN d ON o.po_id = d.po_id GROUP BY 1""").fetchall()
    for sid, values in rows:
        values = sorted(values)
        n = len(values)
        r = got[sid]
        for p, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75), (0.9, r.q90)):
            ranks = [i for i, x in enumerate(values, 1) if x == v]
            assert ranks and min(abs(i - p * n) for i in ranks) <= 0.01 * n + 1


def test_approx_breadth_within_five_percent(spark, odd_dir):
    got = {r.supplier_id: r for r in sc.approx_supplier_breadth(spark, odd_dir).collect()}
    exact = duck(odd_dir).execute("""SELECT supplier_id, count(DISTINCT po_id), count(DISTINCT product_id),
        count(DISTINCT buyer_name) FROM purchase_orders GROUP BY 1""").fetchall()
    for sid, n, p, b in exact:
        assert got[sid].n_orders == n
        assert abs(got[sid].approx_products - p) <= 0.05 * p
        assert abs(got[sid].approx_buyers - b) <= 0.05 * b


def test_reallocation_hand_example(spark, tmp_path):
    """250 orders move from a supplier that is late half the time to one that is late one time in five and has 500 orders."""
    late = {"A": lambda n: n % 2, "B": lambda n: int(n % 5 == 0)}
    orders = [(f"{s}{n}", s, 10.0, 100.0) for s, count in (("A", 10), ("B", 500)) for n in range(count)]
    tables = SimpleNamespace(
        orders=spark.createDataFrame(orders, "po_id string, supplier_id string, unit_price double, order_cost double"),
        delivered=spark.createDataFrame([(po, late[s](int(po[1:]))) for po, s, _, _ in orders], "po_id string, is_late int"),
        suppliers=spark.createDataFrame([("A",), ("B",)], "supplier_id string"),
        products=spark.createDataFrame([("A", "B"), ("A", None)], "primary_supplier_id string, secondary_supplier_id string"))
    with patch.object(sc, "load", return_value=tables):
        [row] = sc.reallocation_benefit(spark, str(tmp_path)).collect()
    assert (row.src_id, row.tgt_id, row.capacity_expansion_pct, row.net_late_pos_prevented) == ("A", "B", 50.0, 60)
    assert row.effective_tgt_late_rate == pytest.approx(0.26) and row.net_financial_tradeoff == 60 * sc.COST_FN
