"""Properties of the warehouse build on the smallest sample."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from lodestar import jobs
from lodestar.plans import silver as S
from lodestar.plans.gold import build_gold
from lodestar.plans.warehouse import DIMENSIONS, FACTS, SILVER_TABLES
from lodestar.versions import committed_versions, read_latest
from tests.compare import spark_rows


def _raw(spark, data_dir, name):
    return spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{name}.parquet"))


def test_silver_ignores_row_order_and_partitioning(spark, data_dir):
    raw = _raw(spark, data_dir, "holding_rows")
    shuffled = raw.repartition(13, F.rand(3)).sortWithinPartitions(F.rand(4))
    assert spark_rows(S.silver_holdings(shuffled)) == spark_rows(S.silver_holdings(raw))
    raw = _raw(spark, data_dir, "interaction_rows")
    assert spark_rows(S.silver_interactions(raw.repartition(5, "Sent_Date"))) == spark_rows(S.silver_interactions(raw.coalesce(1)))


def test_imputation_never_overwrites_and_keeps_rows(spark, data_dir):
    st = S.holdings_stages(_raw(spark, data_dir, "holding_rows"))
    kept = st.kept.select("customer_id", "product_id", *[F.col(c).alias(f"k_{c}") for c in S.DEMOGRAPHICS])
    both = kept.join(st.imputed, ["customer_id", "product_id"])
    assert both.count() == st.kept.count() == st.imputed.count()
    for c in S.DEMOGRAPHICS:
        assert both.filter(F.col(f"k_{c}").isNotNull() & (F.col(f"k_{c}") != F.col(c))).count() == 0


def test_gold_keys_unique_facts_complete_calendar_gapless(spark, data_dir):
    raw = {n: _raw(spark, data_dir, n) for n in ("holding_rows", "campaign_rows", "interaction_rows")}
    h, c, i = S.silver_holdings(raw["holding_rows"]), S.silver_campaigns(raw["campaign_rows"]), S.silver_interactions(raw["interaction_rows"])
    g = build_gold(h, c, i)
    for table, key in [(g.dim_customer, "customer_id"), (g.dim_product, "product_id"), (g.dim_campaign, "campaign_id"), (g.dim_calendar, "date_key")]:
        assert table.count() == table.select(key).distinct().count()
    assert g.fact_product_acquisition.count() == h.count()
    assert g.fact_campaign_interaction.count() == i.count()
    b = g.dim_calendar.agg(F.min("full_date").alias("lo"), F.max("full_date").alias("hi"), F.count(F.lit(1)).alias("n")).first()
    assert (b.hi - b.lo).days + 1 == b.n


def test_warehouse_rerun_leaves_identical_tables(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="wh-"), "w")
    first = {r.table_name: r.row_count for r in jobs.build_warehouse(spark, base, out=out).collect()}
    snap = {n: spark_rows(read_latest(spark, os.path.join(out, n))) for n in SILVER_TABLES + DIMENSIONS + FACTS}
    second = {r.table_name: r.row_count for r in jobs.build_warehouse(spark, base, out=out).collect()}
    assert first == second
    for n, rows in snap.items():
        assert spark_rows(read_latest(spark, os.path.join(out, n))) == rows, n
        assert len(committed_versions(spark, os.path.join(out, n))) == 2  # the first run is kept, not deleted
