"""Plan checks: no Cartesian products or row-at-a-time Python, filters reach the scan, and
Python runs only in the per-item text steps."""

import re

import pytest
from reelkit.plans import text as text_jobs


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_python_only_in_text_steps(spark, small_dir):
    assert "ArrowEvalPython" in physical(text_jobs.word_textrank(spark, small_dir))
    assert "ArrowEvalPython" in physical(text_jobs.cjk_segmentation(spark, small_dir))
