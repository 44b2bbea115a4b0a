"""Importing a document store's export: broken lines, loose types and several versions of a document."""

from __future__ import annotations

import datetime as dt
import json
import os

from casewait.plans.collection_jobs import document_store_import

DAY = dt.date(2025, 3, 1)


def _line(id_, ts, **fields):
    return json.dumps({"id": id_, "rundate": "2025-03-01", "_ts": ts, "_etag": "e", **fields}, ensure_ascii=False)


def test_reads_whole_documents_and_quarantines_the_rest(spark, scratch):
    texts = "  two\nlines\r  é\U0001f600 \"quoted\" "
    good = [
        _line("1", 1, time_val=0.1, time_units="Months", formKey="old"),
        _line("1", 2, time_val="2.675", formKey="new"),
        _line("2", 1, form_result_msg=texts, time_val=1e-7, unknown={"a": [1]}),
        _line("01", 1, time_val="N/A"),
    ]
    broken = [good[2][: len(good[2]) // 2], "{", "no json", _line("3", 1, rundate="2025-02-30"), '{"rundate": "2025-03-01"}']
    os.mkdir(f"{scratch}/export")
    with open(f"{scratch}/export/part.txt", "w", encoding="utf-8", newline="") as f:  # made up for the test
        f.write("\n".join(good + broken) + "\n")
    expected = {
        ("1", DAY, "new", None, None, None, None, 2.675, None, None),
        ("2", DAY, None, None, None, None, None, 1e-7, None, texts),
        ("01", DAY, None, None, None, None, None, None, None, None),
    }
    for _again in range(2):
        found = document_store_import(spark, f"{scratch}/export", f"{scratch}/store").collect()
        assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    shared = spark.conf.get("spark.checkpoint.dir")
    runs = [os.path.join(shared, d) for d in os.listdir(shared) if d.startswith("document-import")]
    kept = spark.read.text(f"{max(runs, key=os.path.getmtime)}/quarantine").collect()
    assert sorted(r["value"] for r in kept) == sorted(broken)
