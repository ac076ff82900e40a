"""Search and pages of a stored detail table against full scans and sorts."""

from __future__ import annotations

import pytest

from incidentlens import jobs
from incidentlens.plans import dashboard, detail_table

from .helpers import spark_rows


@pytest.fixture(scope="module")
def table(spark, sf01):
    return jobs.incident_table(spark, sf01).persist()


@pytest.fixture(scope="module")
def by_street(table, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("detail") / "by-street")
    detail_table.write_copy(table, path, ["NEIGHBOURHOOD", "STREET"], rows_per_file=200)
    return path


@pytest.mark.parametrize("text", ["Theft CENTRAL ave", "saltmarsh robbery", "2019-03 part", "é", "no-such-word theft", "", "50%_"])
def test_search_equals_a_full_scan(spark, table, by_street, text):
    found = detail_table.search(spark, by_street, text)
    assert spark_rows(found) == spark_rows(table.filter(dashboard.matches_search(table, text)))


def test_search_opens_only_files_with_all_terms(spark, table, by_street):
    all_files = len(spark.read.parquet(f"{by_street}/rows").inputFiles())
    assert len(detail_table.search(spark, by_street, "saltmarsh").inputFiles()) < all_files / 3
    assert table.filter(dashboard.matches_search(table, "saltmarsh")).count() > 0


@pytest.mark.parametrize("sort_by", [["-DATE"], ["UCR", "-STREET"], ["TIME"]])
def test_pages_equal_a_full_sort(spark, table, tmp_path, sort_by):
    path = str(tmp_path / "copy")
    detail_table.write_copy(table, path, sort_by, rows_per_file=150)
    ordered = table.orderBy(*dashboard.row_order(table, sort_by)).collect()
    for offset, size in [(0, 25), (140, 25), (1000, 400), (len(ordered) - 10, 25), (len(ordered), 5)]:
        page = detail_table.read_page(spark, path, offset, size)
        assert page.collect() == ordered[offset: offset + size]
        assert size > 100 or len(page.inputFiles()) <= 2


def test_empty_table(spark, table, tmp_path):
    path = str(tmp_path / "copy")
    detail_table.write_copy(table.limit(0), path, ["DATE"])
    assert detail_table.search(spark, path, "theft").columns == table.columns
    assert detail_table.search(spark, path, "theft").count() == detail_table.read_page(spark, path, 0, 5).count() == 0
