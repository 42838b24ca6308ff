"""Random search of tree settings, and sites against the sites of their region."""

from collections import defaultdict

import pytest

from fleetframe.plans import generation
from fleetframe.session import read_table


def test_peer_performance_matches_brute_force(spark, sf_dir):
    clean = generation.clean_hourly(read_table(spark, sf_dir, "generation_hourly")).select("region", "site_id", "ts", "capacity_mw", "generation_mwh").collect()
    hours, months = defaultdict(lambda: [0.0, 0.0]), defaultdict(lambda: [0, 0.0, 0.0])
    for r in clean:
        hours[r["region"], r["ts"]][0] += r["generation_mwh"]
        hours[r["region"], r["ts"]][1] += r["capacity_mw"]
    for r in clean:
        made, capacity = hours[r["region"], r["ts"]]
        own = months[r["region"], r["site_id"], r["ts"].date().replace(day=1)]
        own[0] += 1
        own[1] += r["generation_mwh"]
        own[2] += r["capacity_mw"] * made / capacity if capacity else 0
    out = {(r["region"], r["site_id"], r["month"]): r for r in generation.generation_peer_performance(spark, sf_dir).collect()}
    assert out.keys() == months.keys() and len(out) > 12
    for key, (n, made, expected) in months.items():
        assert out[key]["hours"] == n and out[key]["generation_mwh"] == pytest.approx(made) and out[key]["expected_mwh"] == pytest.approx(expected)
        assert out[key]["performance"] == (pytest.approx(made / expected) if expected else None)
