"""Tests for data quality jobs that return approximate or sampled results."""

import logging
from pathlib import Path

import pandas as pd
import pytest

from casalens.quality import jobs
from tests.rows import NAN, make_listing, write_source


def test_rows_differing_only_in_null_position_are_distinct_versions(spark, tmp_path):
    variants = [
        {"l5": "x"},
        {"l6": "x"},
        {"l5": "x", "rooms": NAN},
        {"rooms": 0.0},
        {"rooms": -0.0},
    ]
    rows = [
        make_listing(i, id="same", price=1e8, **overrides)
        for i, overrides in enumerate(variants)
    ]
    assert jobs.repeated_id_report(
        spark, write_source(tmp_path, listings=rows)
    ).collect() == [("same", 5, 3, 0, 4)]


def test_dataset_card_logs_file_size(spark, sample, caplog):
    with caplog.at_level(logging.INFO, "casalens"):
        jobs.dataset_card(spark, sample)
    assert (
        f"{Path(sample, 'listings.parquet').stat().st_size / 1e6:.1f} MB" in caplog.text
    )
