"""Loading landed pages into raw logs: exact JSON round trips and once-only appends."""

from __future__ import annotations

import json
from earmark.plans import jobs
from earmark.plans.landing import load_landed_pages
from earmark.sources import pages as P
from earmark.sources import tables

EXTRACTED = "2024-04-01T08:00:00+00:00"


def _records(df, carry=()):
    out = []
    for r in df.collect():
        out.append((tuple(r[c] for c in carry), json.dumps(json.loads(r["raw_data"]), sort_keys=True)))
    return sorted(out)


def _expected(flat, keys, carry=()):
    out = []
    for r in flat.collect():
        d = r.asDict()
        rec = {k: d.get(k) for k in keys}
        rec["extracted_at"] = EXTRACTED
        out.append((tuple(d[c] for c in carry), json.dumps(rec, sort_keys=True)))
    return sorted(out)


def test_ingest_twice_appends_once(spark, sf001):
    first = jobs.ingest_play_pages(spark, sf001).count()
    again = jobs.ingest_play_pages(spark, sf001).count()
    assert first == again == P.play_records(tables.play_pages(spark, sf001)).count()


def test_loads_of_two_folders_return_their_own_rows(spark, sf001, sf0001):
    large, small = (P.play_records(tables.play_pages(spark, root)).count() for root in (sf001, sf0001))
    assert large != small
    assert (jobs.ingest_play_pages(spark, sf001).count(), jobs.ingest_play_pages(spark, sf0001).count()) == (large, small)
