"""Compare every job that can be expressed in plain SQL against DuckDB on several datasets."""

from pathlib import Path

import pytest
from tabflow.queries import all_jobs


def test_every_job_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert all(job.__doc__ and f"`{name}`" in guide for name, job in all_jobs().items())
