import datetime as dt
import random

from pyspark.sql import functions as F

from tidyframe.operators import joins
from tidyframe.operators.clusters import min_label_components


def test_asof_rates_match_brute_force(spark):
    rng = random.Random(3)
    d0 = dt.date(2024, 1, 1)
    rates = [(c, d0 + dt.timedelta(days=d), float(d)) for c in ("USD", "EUR") for d in sorted(rng.sample(range(40), 12))]
    facts = [(i, rng.choice(["USD", "EUR", "GBP", ""]), d0 + dt.timedelta(days=rng.randrange(-3, 50))) for i in range(200)]
    fdf = spark.createDataFrame(facts, "id bigint, currency string, txn_date date")
    rdf = spark.createDataFrame(rates, "currency string, rate_date date, usd_per_unit double")
    got = {r.id: r.rate for r in joins.asof_rates(fdf, rdf, "currency", "txn_date", "rate_date", "usd_per_unit", "rate").collect()}
    for i, cur, day in facts:
        eligible = [(d, v) for c, d, v in rates if c == cur and d <= day]
        assert got[i] == (max(eligible)[1] if eligible else None)


def test_lookup_keeps_every_fact_row(spark):
    facts = spark.createDataFrame([(i, "HOT" if i % 3 else f"c{i}") for i in range(300)], "id bigint, customer_id string")
    dim = spark.createDataFrame([("HOT", "retail"), ("c3", "private")], "customer_id string, segment string")
    out = joins.left_lookup(facts, dim, "customer_id", columns=("segment",))
    assert out.count() == 300
    assert out.filter("customer_id = 'HOT'").filter("segment = 'retail'").count() == 200


def test_components_match_union_find(spark):
    rng = random.Random(5)
    edges = [(f"c{rng.randrange(60):02d}", f"t{rng.randrange(50)}") for _ in range(70)]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for n, t in edges:
        a, b = find(n), find("~" + t)
        if a != b:
            parent[max(a, b)] = min(a, b)
    df = spark.createDataFrame(edges, "node string, token string")
    got = {r.node: r.component for r in min_label_components(df, "node", "token").collect()}
    groups = {}
    for n, _ in edges:
        groups.setdefault(find(n), set()).add(n)
    want = {n: min(g) for g in groups.values() for n in g}
    assert got == want


def test_rows_of_a_hot_key_are_split_over_tasks(spark):
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "40k",
    }
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        facts = spark.range(40_000, numPartitions=8).select("id", F.when(F.col("id") % 3 > 0, F.lit(-1)).otherwise(F.col("id")).alias("customer"))
        segments = facts.groupBy("customer").agg(F.max("id").alias("latest"))
        found = joins.left_lookup(facts, joins.settled(segments), "customer", ("latest",))
        assert found.where("latest >= id").count() == 40_000
        found.write.format("noop").mode("overwrite").save()
        found.collect()
        assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()
    finally:
        for key in conf:
            spark.conf.unset(key)
