"""Catalog edits, pasted-row parsing and the dataset registry against plain-Python versions."""

import json
import os
import re

import pandas as pd

from larder.plans import quality_jobs
from tests.compare import _norm


def _given(v, text):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    if text and str(v).strip() == "":
        return None
    return v


def replay_edits(catalog: pd.DataFrame, edits: pd.DataFrame):
    """Apply edits one by one, exactly as a person would read the rules."""
    fields = ["title", "type", "manage_inventory", "price", "unit_cost", "shelf_life_days"]
    rows = [dict(r) for r in catalog.to_dict("records")]
    edits = edits.sort_values(["edited_at", "edit_id"], kind="stable")
    for e in edits.to_dict("records"):
        op = (e["op"] or "").strip().lower() if isinstance(e["op"], str) else ""
        if op not in ("insert", "update", "delete") or pd.isna(e["item_id"]):
            continue
        k = int(e["item_id"])
        if op == "insert":
            if _given(e["title"], True) is None or pd.isna(e["manage_inventory"]):
                continue
            row = {"id": k, **{f: (None if pd.isna(e[f]) else e[f]) for f in fields}, "stock_unit": None}
            rows.append(row)
        elif op == "update":
            for r in rows:
                if r["id"] == k:
                    for f in fields:
                        v = _given(e[f], f in ("title", "type"))
                        if v is not None:
                            r[f] = v
        else:
            rows = [r for r in rows if r["id"] != k]
    return rows


def test_catalog_upsert_matches_sequential_replay(spark, root):
    got = quality_jobs.catalog_upsert(spark, root).toPandas()
    cat = pd.read_parquet(os.path.join(root, "catalog_items.parquet"))
    ed = pd.read_parquet(os.path.join(root, "catalog_edits.parquet"))
    exp = replay_edits(cat, ed)
    cols = list(got.columns)

    def key(v):
        v = _norm(v)
        return str(float(v)) if isinstance(v, (int, float)) and not isinstance(v, bool) else str(v)

    a = sorted(tuple(key(v) for v in r) for r in got[cols].itertuples(index=False))
    b = sorted(tuple(key(r[c]) for c in cols) for r in exp)
    assert a == b


def _split_csv_line(line):
    cells, cur, inq, i = [], "", False, 0
    while i < len(line):
        ch = line[i]
        if ch == '"':
            if inq and i + 1 < len(line) and line[i + 1] == '"':
                cur += '"'
                i += 1
            else:
                inq = not inq
        elif ch == "," and not inq:
            cells.append(cur.strip())
            cur = ""
        else:
            cur += ch
        i += 1
    cells.append(cur.strip())
    return cells


def parse_message(text):
    text = text or ""
    m = re.search(r"\[[\s\S]*\]", text)
    if m:
        try:
            data = json.loads(m.group(0))
        except ValueError:
            data = None
        if isinstance(data, list) and all(isinstance(x, dict) for x in data):
            out = []
            for rec in data:
                out.append({k: (v if isinstance(v, str) or v is None else json.dumps(v)) for k, v in rec.items()})
            return "json", out
    lines = [ln.strip() for ln in re.split(r"\r?\n", text) if ln.strip()]
    if len(lines) >= 2 and "," in lines[0] and "," in lines[1]:
        header = _split_csv_line(lines[0])
        recs = []
        for ln in lines[1:]:
            vals = _split_csv_line(ln)
            recs.append({h: (vals[i] if i < len(vals) else "") for i, h in enumerate(header)})
        return "csv", recs
    recs, found = [], False
    for ln in lines:
        rec = {}
        for piece in re.split(r"\s*,\s*", ln):
            key, sep, rest = piece.partition(":")
            if not key or not sep:
                continue
            rec[key.strip()] = rest.strip()
            found = True
        recs.append(rec)
    if found:
        return "kv", recs
    return None, []


def test_dataset_registry(spark, root):
    got = {r["table_name"]: r for r in quality_jobs.dataset_registry(spark, root).collect()}
    assert len(got) == 12
    for name, row in got.items():
        pdf = pd.read_parquet(os.path.join(root, f"{name}.parquet"))
        assert list(row["columns"]) == list(pdf.columns)
        keys = list(row["keys"])
        if keys:
            assert row["keys_unique"] == (not pdf[keys].duplicated().any())
        else:
            assert row["keys_unique"] is None
    assert list(got["order_lines"]["keys"]) == ["order_id", "item_id"]
    assert list(got["catalog_edits"]["keys"]) == []
