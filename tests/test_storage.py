"""Stored tables: full rebuilds, failed runs, current-state merges, ledgers and exact pricing."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from quotelens.plans import analytics, intake, ledgers, warehouse
from quotelens.sources import sinks
from tests.conftest import assert_frames_close


def test_warehouse_build_rebuilds_in_full(spark, small_dir, tmp_path):
    root = str(tmp_path / "wh")
    first = warehouse.warehouse_build(spark, small_dir, root)
    second = warehouse.warehouse_build(spark, small_dir, root)
    expected = analytics.cfo_quote_summary(spark, small_dir)
    assert second.count() == expected.count() == first.count()
    assert_frames_close(second.select(*expected.columns), expected)
    assert sinks.read_current(spark, root, "quote_fact").count() == analytics.quote_fact(spark, small_dir).count()
    assert sinks.read_current(spark, root, "quality_report").count() == 55


def test_failed_build_leaves_published_tables(spark, small_dir, tmp_path):
    root = str(tmp_path / "wh")
    warehouse.warehouse_build(spark, small_dir, root)
    before = sinks.current_path(spark, root, "cfo_quote_summary")
    with pytest.raises(Exception):
        warehouse.warehouse_build(spark, str(tmp_path / "missing"), root)
    assert sinks.current_path(spark, root, "cfo_quote_summary") == before


def test_quote_upsert_keeps_last_stored_row(spark, odd_dir, tmp_path):
    rows = pq.read_table(f"{odd_dir}/quotes.parquet").to_pylist()
    last = {}
    for r in rows:
        if r["quote_id"] is not None:
            last[r["quote_id"]] = r
    root = str(tmp_path / "up")
    got = {r.quote_id: r for r in warehouse.quote_upsert(spark, odd_dir, root).collect()}
    assert set(got) == set(last)
    for qid, r in last.items():
        assert got[qid].status == r["status"] and got[qid].quoted_price_usd == r["quoted_price_usd"]
    again = warehouse.quote_upsert(spark, odd_dir, root)
    assert again.count() == len(last)


def test_ledger_append_counts_and_partitions(spark, small_dir, tmp_path):
    root = str(tmp_path / "ledgers")
    got = {r.ledger: r for r in ledgers.ledger_append(spark, small_dir, root).collect()}
    gens = pq.read_table(f"{small_dir}/generations.parquet").num_rows
    assert got["generations"].appended_rows + got["generations"].quarantined_rows == gens
    stored = sinks.read_current(spark, root, "generations")
    assert stored.count() == got["generations"].appended_rows
    assert stored.select("created_date").distinct().count() == got["generations"].days


def _exact(x) -> Decimal | None:
    return None if x is None else Decimal(repr(float(x)))


def test_proposed_price_check_matches_python_decimal(spark, odd_dir):
    fact = analytics.quote_fact(spark, odd_dir).select(
        "quote_id", "raw_material_cost_usd", "spot_material_surcharge_pct", "estimated_labor_hours",
        "labor_rate_hourly_usd", "requested_quantity", "cfo_target_gross_margin_pct", "quoted_price_usd").collect()
    got = intake.proposed_price_check(spark, odd_dir).collect()
    assert len(got) == len(fact)
    checked = {}
    for f in fact:
        m, s, h, r, t, p = map(_exact, (f.raw_material_cost_usd, f.spot_material_surcharge_pct, f.estimated_labor_hours,
                                       f.labor_rate_hourly_usd, f.cfo_target_gross_margin_pct, f.quoted_price_usd))
        q = f.requested_quantity
        total = None if None in (m, s, h, r, q) else (m * (1 + s) + h * r) * q
        floor = None if total is None or t is None or t == 1 else (total / (1 - t)).quantize(
            Decimal("0.000000001"), rounding=ROUND_HALF_UP)
        ok = (None not in (total, t, p)) and p > 0 and p - total >= (t - Decimal("0.000001")) * p
        checked.setdefault(f.quote_id, []).append((total, floor, ok))
    for g in got:
        options = checked[g.quote_id]
        assert any(g.is_margin_compliant == ok and (g.total_cost_usd is None) == (total is None)
                   and (total is None or abs(g.total_cost_usd - total) < Decimal("1e-9"))
                   and (floor is None or g.minimum_cfo_approved_price_usd == floor)
                   for total, floor, ok in options), (g, options)


def test_margin_boundary_in_decimals(spark):
    from quotelens.operators import margins

    # At target 0.25, margin 0.249999 complies and 0.2499989 does not.
    rows = [("a", 750.001, 0.0, 0.0, 0.0, 1, 0.25, 1000.0), ("b", 750.0011, 0.0, 0.0, 0.0, 1, 0.25, 1000.0)]
    df = spark.createDataFrame(rows, "quote_id string, raw_material_cost_usd double, spot_material_surcharge_pct double, "
                                     "estimated_labor_hours double, labor_rate_hourly_usd double, requested_quantity bigint, "
                                     "cfo_target_gross_margin_pct double, quoted_price_usd double")
    got = {r.quote_id: r.is_margin_compliant for r in margins.check_proposed_prices(df).collect()}
    assert got == {"a": True, "b": False}


def test_compaction_keeps_rows_and_cuts_folders(spark, tmp_path):
    root = str(tmp_path / "log")
    schema = "id bigint"
    for i in range(5):
        sinks.publish(spark, root, {"t": spark.range(i * 10, i * 10 + 10)}, tag=f"{i:04d}")
    before = sorted(r.id for r in sinks.read_all_versions(spark, root, "t", schema).collect())
    assert sinks.compact(spark, root, "t", schema, max_deltas=3)
    sinks.publish(spark, root, {"t": spark.range(50, 55)}, tag="0005")
    after = sorted(r.id for r in sinks.read_all_versions(spark, root, "t", schema).collect())
    assert after == before + list(range(50, 55))
    assert not sinks.compact(spark, root, "t", schema, max_deltas=3)


def test_compaction_keeps_every_committed_row(spark, tmp_path):
    # Writers choose their own version prefixes, which sort in no useful order.
    root, schema = str(tmp_path / "log"), "n bigint"
    for n, tag in enumerate(["close-a", "9", "10", "close-b", "2", None, "1"]):
        sinks.publish(spark, root, {"t": spark.createDataFrame([(n,)], schema)}, tag=tag)
        sinks.compact(spark, root, "t", schema, max_deltas=2)
        assert sorted(r.n for r in sinks.read_all_versions(spark, root, "t", schema).collect()) == list(range(n + 1))


def test_price_check_of_long_and_large_numbers(spark):
    from quotelens.operators import margins

    fact = spark.createDataFrame(
        [("long", 1e9, 0.123456789, 0.0, 0.0, 1, 0.5, 1e10), ("large", 2e10, 0.0, 0.0, 0.0, 1, 0.0, 2e10), ("nan", float("nan"), 0.0, 0.0, 0.0, 1, 0.0, 5.0)],
        "quote_id string, raw_material_cost_usd double, spot_material_surcharge_pct double, estimated_labor_hours double, "
        "labor_rate_hourly_usd double, requested_quantity bigint, cfo_target_gross_margin_pct double, quoted_price_usd double")
    got = {r.quote_id: tuple(r)[1:] for r in margins.check_proposed_prices(fact).collect()}
    assert got == {"long": (Decimal("1123456789"), Decimal("2246913578"), True), "large": (Decimal("2e10"), Decimal("2e10"), True), "nan": (None, None, False)}


def test_totals_do_not_skip_what_no_decimal_holds(spark):
    from quotelens.functions.pricing import exact_total

    rows = [("a", 1.005), ("a", 1.0), ("a", None), ("b", float("nan")), ("b", 1.0), ("c", 1e30), ("c", 1e30)]
    got = {r.k: r.v for r in spark.createDataFrame(rows, "k string, x double").groupBy("k").agg(exact_total("x").alias("v")).collect()}
    assert got["a"] == 2.01 and got["b"] != got["b"] and got["c"] == 2e30
