"""Text exports read back unchanged, saved bundles score as before saving, and daily reports of inverters."""

import datetime as dt

import pytest

from fleetframe.functions.columns import resolve_columns
from fleetframe.plans.machine import MEASUREMENTS, load
from fleetframe.session import new_run_dir


def test_columns_are_found_by_name_then_pattern():
    wanted = {"site_area": "site"}
    assert resolve_columns(["site_area", "old_site"], wanted) == {"site_area": "site_area"}
    assert resolve_columns(["Building_Site"], wanted) == {"site_area": "Building_Site"}
    for columns in (["forest_area"], ["site_1", "site_2"]):
        with pytest.raises(ValueError):
            resolve_columns(columns, wanted)
