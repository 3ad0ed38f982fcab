"""Landing zone: file hashes, manifest checks and CSV parsing against plain Python."""

from __future__ import annotations

import csv
import datetime as dt
import hashlib
import io
import re

import pyarrow.parquet as pq

from quotelens.plans import landing as jobs
from quotelens.sources import landing


def _text(content: bytes) -> str:
    text = content.decode("utf-8", "replace")
    if text.startswith("﻿"):
        text = text[1:]
    return text.replace("\r\n", "\n").replace("\r", "\n")


def _parses(value: str, kind: str) -> bool:
    if value == "" or kind == "string":
        return True
    if kind == "double":
        return re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", value) is not None
    if kind == "bigint":
        return re.fullmatch(r"[+-]?[0-9]+", value) is not None and -(2**63) <= int(value) < 2**63
    if kind == "boolean":
        return value in ("true", "false")
    try:
        dt.datetime.strptime(value, "%Y-%m-%d %H:%M:%S")
        return re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", value) is not None
    except ValueError:
        return False


def python_load(path: str, content: bytes):
    name = path.rsplit("/", 1)[-1]
    table = "products" if name == "products_and_costs.csv" else (
        "quotes" if name.startswith("quotation_transactions") and name.endswith(".csv") else None)
    if table is None:
        return None
    text = _text(content)
    if text.endswith("\n"):
        text = text[:-1]
    lines = text.split("\n")[1:]
    fields = landing.FIELDS[table]
    ok = True
    for line in lines:
        row = next(csv.reader(io.StringIO(line)), [])
        if len(row) != len(fields) or not all(_parses(v, k) for v, (_, k) in zip(row, fields)):
            ok = False
    return table, ("LOADED" if ok else "FAILED"), len(lines)


def test_load_report_matches_python(spark, mid_dir, tmp_path):
    files = pq.read_table(f"{mid_dir}/landed_files.parquet").to_pylist()
    expected = {}
    for f in files:
        result = python_load(f["path"], f["content"])
        if result:
            expected[f["path"]] = result
    got = {r.path: (r.table_name, r.load_status, r.data_rows)
           for r in jobs.raw_file_load(spark, mid_dir, str(tmp_path / "raw")).collect()}
    assert got == expected


def test_manifest_hashes_match_python(spark, mid_dir):
    files = pq.read_table(f"{mid_dir}/landed_files.parquet").to_pylist()
    lines = pq.read_table(f"{mid_dir}/manifest_lines.parquet").to_pylist()
    hashes = {(f["batch_id"], f["path"].rsplit("/", 1)[-1].lower()):
              hashlib.sha256(_text(f["content"]).encode()).hexdigest() for f in files}
    got = {r.batch_id: r for r in jobs.manifest_verification(spark, mid_dir).collect()}
    for batch, row in got.items():
        mine = sorted((l for l in lines if l["batch_id"] == batch and l["line"].strip()), key=lambda l: l["line_no"])
        seen, mismatched = set(), 0
        for line in mine:
            m = re.fullmatch(r"([0-9A-Fa-f]{64})\s\s([^/\\]+)", line["line"])
            if m and m.group(2).lower() in landing.ALLOWED_MANIFEST_NAMES and m.group(2).lower() not in seen:
                seen.add(m.group(2).lower())
                mismatched += hashes.get((batch, m.group(2).lower())) != m.group(1).lower()
        assert row.mismatched_entries == mismatched
        assert row.missing_entries == len(set(landing.ALLOWED_MANIFEST_NAMES) - seen)


def test_reload_is_dry_run_by_default_and_applies_last_good_batch(spark, mid_dir, tmp_path):
    dry = jobs.raw_reload(spark, mid_dir, root=str(tmp_path / "dry"))
    assert not any(r.applied for r in dry.collect())
    root = str(tmp_path / "wet")
    wet = jobs.raw_reload(spark, mid_dir, execute=True, root=root).collect()
    applied = [r for r in wet if r.applied]
    from quotelens.sources import sinks

    if applied:
        assert sinks.read_current(spark, root, "quotes").count() == applied[-1].quotes_rows
        assert sinks.read_current(spark, root, "products").count() == applied[-1].products_rows


def test_production_reload_needs_confirmation(spark, mid_dir, tmp_path):
    import pytest

    with pytest.raises(PermissionError):
        jobs.raw_reload(spark, mid_dir, execute=True, namespace="production", root=str(tmp_path / "p"))


def test_load_csv_reads_declared_types_and_fails_fast(spark, tmp_path):
    import pytest

    from quotelens.sources.csv_files import load_csv, verify_row_counts

    good = tmp_path / "good.csv"
    # Made-up export rows in the raw quote layout.
    good.write_text(
        "quote_id,created_at,customer_name,product_id,requested_quantity,spot_material_surcharge_pct,"
        "quote_lead_time_days,created_by,quoted_price_usd,is_margin_violated,status\n"
        'Q1,2026-01-02 03:04:05,"Acme, Ltd",VLV-1,5,0.08,1.5,rep_a,1000.5,false,Won\n'
        "Q2,2026-01-03 00:00:00,Beta,VLV-2,,,,rep_b,,,Lost\n")
    rows = load_csv(spark, str(good), "quotes").collect()
    assert [r.customer_name for r in rows] == ["Acme, Ltd", "Beta"]
    assert rows[0].requested_quantity == 5 and rows[1].requested_quantity is None
    counts = verify_row_counts({"quotes": load_csv(spark, str(good), "quotes")}, {"quotes": 2}).first()
    assert counts.matches and counts.actual_rows == 2
    bad = tmp_path / "bad.csv"
    bad.write_text(good.read_text().replace(",5,", ",five,"))
    with pytest.raises(Exception):
        load_csv(spark, str(bad), "quotes").write.format("noop").mode("overwrite").save()


def test_one_bad_byte_fails_one_file_only(spark):
    header = b"product_id,product_name,category,base_material,raw_material_cost_usd,estimated_labor_hours,labor_rate_hourly_usd,cfo_target_gross_margin_pct\n"
    row = b"P1,Valve,Valves,Steel,1,1,85,0.2\n"
    files = [("a/products_and_costs.csv", "a", bytearray(header + row)), ("b/products_and_costs.csv", "b", bytearray(header + row.replace(b"Steel", b"St\xffl")))]
    report, _ = landing.load_report(spark.createDataFrame(files, "path string, batch_id string, content binary"))
    assert {r.path[0]: (r.load_status, r.loaded_rows) for r in report.collect()} == {"a": ("LOADED", 1), "b": ("FAILED", 0)}
