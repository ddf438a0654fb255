"""Regular contacts, and devices linked by the servers they share."""

from __future__ import annotations

import random
from statistics import median

from netsift.operators.components import linked_groups
from netsift.operators.intervals import gap_regularity, gaps
from netsift.plans import live_jobs

RECORDS = "ts string, uid string, id_orig_h string, id_resp_h string, id_resp_p string, arrived_at long"
HOUR = 3600


def contacts(device: str, server: str, port: str | None, times) -> list[tuple]:
    return [(str(t), f"{device}-{server}-{port}-{t}-{k}", device, server, port, 1) for k, t in enumerate(times)]


def test_gaps_equal_sorted_differences(spark):
    chance = random.Random(5)
    times = {k: [chance.randrange(-(10**10), 10**11) for _ in range(n)] + [7, 7] for k, n in (("a", 300), ("b", 1), ("c", 40))}
    events = spark.createDataFrame([(k, t) for k, ts in times.items() for t in ts], "key string, at long")
    found = gaps(events, "key", "at")
    regularity = {r["key"]: r for r in gap_regularity(found, "key", 2, 10).collect()}
    for key, ts in times.items():
        ts = sorted(ts)
        expected = [b - a for a, b in zip(ts, ts[1:])]
        assert sorted(r["gap"] for r in found.where(f"key = '{key}'").collect()) == sorted(expected)
        middle = median(expected)
        assert regularity[key]["twice_median"] == 2 * middle
        assert regularity[key]["regular"] == sum(abs(g - middle) * 10 <= middle for g in expected)


def test_beacons_need_regular_contacts(spark):
    # Invented contacts: hourly ones, too few, all at once, and at growing intervals.
    rows = contacts("d1", "s", "80", [k * HOUR for k in range(20)])
    rows += contacts("d2", "s", "80", [k * HOUR for k in range(19)])
    rows += contacts("d3", "s", "80", [5] * 30)
    rows += contacts("d4", "s", "80", [k**3 for k in range(30)])
    # Four of 20 gaps are irregular: just enough stay regular. The port is unknown.
    rows += contacts("d5", "s", None, [k * 100 + sum(50 for j in (3, 8, 12, 17) if k > j) for k in range(21)])
    again = [(ts, uid, o, r, p, 2) for ts, uid, o, r, p, _ in rows[:5]]
    unread = [("-", "x", "d1", "s", "80", 1), ("9" * 40, "y", "d1", "s", "80", 1)]
    found = live_jobs.beacons(spark.createDataFrame(rows + rows[:3] + again + unread, RECORDS)).orderBy("orig_h").collect()
    assert [tuple(r) for r in found] == [
        ("d1", "s", "80", 20, 3600.0, 1.0, 0.0, 19.0 * HOUR),
        ("d5", "s", None, 21, 100.0, 0.8, 0.0, 2200.0),
    ]
    assert live_jobs.beacons(spark.createDataFrame([], RECORDS)).collect() == []


def test_chains_of_links_form_one_group(spark):
    chain = [(f"n{k:02}", f"n{k + 1:02}") for k in range(0, 30)]
    random.Random(3).shuffle(chain)
    links = chain + [("z", "y"), ("y", "x"), ("x", "z"), ("alone", "alone"), ("y", "z")]
    found = dict(tuple(r) for r in linked_groups(spark.createDataFrame(links, "node string, other string")).collect())
    assert found == {**{f"n{k:02}": "n00" for k in range(31)}, "x": "x", "y": "x", "z": "x", "alone": "alone"}


def test_devices_are_grouped_by_shared_servers(spark):
    pairs = [("a", "s1"), ("b", "s1"), ("b", "s2"), ("c", "s2"), ("d", "s3"), ("d", "s4"), *[(d, "clock") for d in "abcdef"]]
    found = spark.createDataFrame([(d, s, None) for d, s in pairs], "orig_h string, resp_h string, resp_p string")
    groups = sorted(tuple(r) for r in live_jobs.controlled_groups(found, 10).collect())
    assert groups == [("a", "a", 3, 2), ("b", "a", 3, 2), ("c", "a", 3, 2), ("d", "d", 1, 2)]
