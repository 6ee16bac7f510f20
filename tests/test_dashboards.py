"""Both dashboards: the same cards however the loads arrive, and the same figures as the single reports."""

from __future__ import annotations

import datetime as dt
import os

from stockroom.plans import dashboards, finance, mapping
from stockroom.streaming import refresh
from stockroom.tables import read_table


def test_cards_show_the_reports_figures(spark, sf_small):
    cards = {(r.dashboard, r.card): r.value for r in dashboards.dashboard_cards(spark, sf_small).collect()}
    want = {("operational", r.action_type): r.item_count for r in mapping.action_counts(spark, sf_small).collect()}
    totals = finance.finance_summary(spark, sf_small).first().asDict()
    want |= {("finance", c): float(totals[c] or 0) for c in dashboards.FINANCE_CARDS}
    assert cards == want
    assert len(cards) == 10


def test_order_and_parts_of_arrivals_change_nothing(spark, sf_small, scratch_dir):
    found = []
    for name, parts in (("whole", [[0, 1, 2]]), ("parts", [[2], [0, 1], [1]])):
        landing, warehouse, checkpoint = (os.path.join(scratch_dir, name, p) for p in ("in", "wh", "ckpt"))
        for number, part in enumerate(parts):
            for table, row in (("export_arrivals", "row_index"), ("collection_pages", "page")):
                rows = read_table(spark, sf_small, table)
                rows.filter(rows[row] % 3 == part[0] if len(part) == 1 else rows[row] % 3 <= 1 if len(part) == 2 else "true").write.mode("append").parquet(f"{landing}/{table}")
            quiet = dt.timedelta(days=1 if number == 0 and len(parts) > 1 else 0)
            cards = dashboards.refresh_dashboards(spark, landing, warehouse, checkpoint, sf_small, quiet)
        found.append(sorted(map(tuple, cards.collect())))
        for feed in refresh.MIXED_FEEDS:
            assert refresh.read_stored(spark, warehouse, feed.target).count() > 0
    assert found[0] == found[1]
    assert any(value for _, _, value in found[0])
