"""Warehouse table operations: reloads, typed staging, audits, compaction, registration."""

from __future__ import annotations

import os

import pytest


def test_sized_conf_scales_with_input():
    from tidewater.session import sized_conf
    small = sized_conf(10 << 20, cores=8)
    large = sized_conf(100 << 40, cores=8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(large["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert large["spark.sql.files.maxPartitionBytes"] == str(256 << 20)
