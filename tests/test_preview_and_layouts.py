"""Previews show rows of the table, and layouts keep all rows under their names."""

from __future__ import annotations

from collections import Counter

from tablelens.plans import apps, sales
from tablelens.sources.tables import load_known, preview
from tests.conftest import data_dir


def test_preview_shows_a_hundred_raw_lines(spark):
    lines = load_known(spark, data_dir("sf0.001"), "order_lines")
    shown = sales.order_lines_preview(spark, data_dir("sf0.001"))
    assert shown.columns == lines.columns
    assert sum(Counter(shown.collect()).values()) == 100
    assert not Counter(shown.collect()) - Counter(lines.collect())
    first = [r["row_id"] for r in preview(lines, 5, ["row_id"]).collect()]
    assert first == sorted(r["row_id"] for r in lines.select("row_id").collect())[:5]
    assert preview(lines.limit(3)).count() == 3


def test_six_layouts_hold_all_rows(spark):
    tables = apps.cleaned_tables(spark, data_dir("odd"))
    source = {
        "apps_by_id": "app_data", "apps_by_price": "app_data", "apps_by_purchases_rating": "app_data",
        "privacy_by_app": "app_privacy_labels", "policy_by_app": "app_policy", "genres_by_genre_code": "app_genre",
    }
    found = {r["layout"]: r["row_count"] for r in apps.app_layouts(spark, data_dir("odd")).collect()}
    assert found == {layout: tables[table].count() for layout, table in source.items()}
