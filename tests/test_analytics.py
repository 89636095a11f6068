"""Analytics: exact clusters, estimate error bounds, ranking and model quality."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Observation, functions as F

from tributary.analytics import (
    approx_domains_per_group, approx_products_per_account, domain_owner_clusters, predict_account_deactivation,
)
from tributary.analytics import clusters
from tributary.sources.tables import Tables


def _union_find_clusters(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_by_item = {}
    for node, item in edges:
        if item in first_by_item:
            a, b = find(node), find(first_by_item[item])
            if a != b:
                parent[max(a, b)] = min(a, b)
        else:
            first_by_item[item] = node
    return {n: find(n) for n in nodes}


def test_clusters_equal_union_find(spark, data_dir):
    t = Tables(spark, f"{data_dir}/odd")
    got = {r[0]: r[1] for r in domain_owner_clusters(t["userfile"], t["user_product"], t["b_customer"],
                                                     t["b_acctprod"]).collect()}
    uf = t["userfile"].toPandas()
    up = t["user_product"].toPandas()
    bc = t["b_customer"].toPandas()
    ap = t["b_acctprod"].toPandas()

    def a_id(df):
        return "a:" + df["export_group_id"].str.lower() + ":" + df["userid"].str.lower()

    def norm(s):
        s = s.str.lower().str.strip(" ")
        return s.where(s != "")

    nodes = set(a_id(uf)) | set(a_id(up)) | set("b:" + bc["customer"]) | set("b:" + ap["customer"])
    edges = pd.concat([pd.DataFrame({"n": a_id(uf), "i": norm(uf["domain"])}),
                       pd.DataFrame({"n": a_id(up), "i": norm(up["virtkey"])}),
                       pd.DataFrame({"n": "b:" + ap["customer"], "i": norm(ap["name"])})]).dropna()
    expected = _union_find_clusters(sorted(nodes), sorted(set(map(tuple, edges.values))))
    assert got == expected


def test_only_shared_items_enter_the_rounds(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(clusters, "new_run_dir", lambda *_: str(tmp_path))
    edges = [("a", "x"), ("a", "x"), ("a", "own"), ("c", "x"), ("c", "y"), ("d", "y"), ("e", "alone")]
    nodes = spark.createDataFrame([(n,) for n in "abcde"], "node_id string")
    got = clusters.min_label_components(nodes, spark.createDataFrame(edges, "node_id string, item string"))
    assert sorted(map(tuple, got.collect())) == [("a", "a"), ("b", "b"), ("c", "a"), ("d", "a"), ("e", "e")]
    assert sorted(map(tuple, spark.read.parquet(f"{tmp_path}/edges").select("node_id", "item").collect())) == [("a", "x"), ("c", "x"), ("c", "y"), ("d", "y")]
    assert spark.read.parquet(f"{tmp_path}/labels_0").count() == 3


def test_distinct_domain_estimates_within_two_percent(spark, data_dir):
    up = Tables(spark, f"{data_dir}/sf0.01")["user_product"]
    got = {r[0]: r[1] for r in approx_domains_per_group(up).collect()}
    pdf = up.toPandas()
    names = pdf["virtkey"].str.lower().str.strip(" ")
    pdf["n"] = names.where(names != "")
    exact = pdf.groupby("export_group_id")["n"].nunique()
    assert set(got) == set(exact.index)
    for g, n in exact.items():
        assert abs(got[g] - n) <= 0.02 * n


def test_rows_per_account_quantiles_within_rank_error(spark, data_dir):
    up = Tables(spark, f"{data_dir}/sf0.01")["user_product"]
    got = {r[0]: r for r in approx_products_per_account(up).collect()}
    counts = up.toPandas().groupby(["export_group_id", "userid"]).size().rename("n").reset_index()
    for g, grp in counts.groupby("export_group_id"):
        n = sorted(grp["n"])
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = n[max(0, int((q - 0.01) * len(n)) - 1)]
            hi = n[min(len(n) - 1, int((q + 0.01) * len(n)))]
            assert lo <= got[g][col] <= hi, (g, col)
        assert got[g]["max_rows"] == max(n)


def _auc(scores: pd.DataFrame) -> float:
    ranks = scores["score"].rank()
    pos = scores["label"] == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_deactivation_model_ranks_held_out_accounts(spark, data_dir):
    for scale in ("sf0.01", "sf0.1"):
        scored = predict_account_deactivation(Tables(spark, f"{data_dir}/{scale}")["userfile"]).toPandas()
        assert scored["score"].between(0, 1).all()
        assert scored["userid"].str[-1].isin(["0", "1"]).all()
        assert _auc(scored) >= 0.70, scale


def test_deactivation_model_scores_after_an_observed_query(spark):
    counted = Observation()
    spark.range(3).observe(counted, F.count(F.lit(1)).alias("rows")).collect()
    assert counted.get == {"rows": 3}
    made_up = [(f"u{i}", "g", "D" if i % 3 else "A", f"plan{i % 3}") for i in range(40)]
    userfile = spark.createDataFrame(made_up, "userid string, export_group_id string, acct_status string, plancode string")
    for column in ("reseller", "country", "email", "phone", "domain"):
        userfile = userfile.withColumn(column, F.lit(None).cast("string"))
    assert predict_account_deactivation(userfile).count() == 8
    assert all(0 <= r["score"] <= 1 for r in predict_account_deactivation(userfile).collect())
