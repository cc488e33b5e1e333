"""Triage reports against plain versions, on rows made up for the test and on small tables."""

import datetime as dt
import itertools
import statistics
from collections import Counter

from authtrail.operators import triage as tr
from authtrail.plans import triage
from authtrail.plans.logins import registry_rebuild
from authtrail.schemas import IDENTITY_TEXT
from tests.conftest import data_dir

HOUR = dt.timedelta(hours=1)


def test_triage_equals_comparing_all_rows_of_a_login(spark):
    fold = lambda name: name.rstrip(" ").lower()
    rows = registry_rebuild(spark, data_dir("odd")).collect()
    expected = Counter()
    for r in rows:
        earlier = [e for e in rows if fold(e.login_name) == fold(r.login_name) and e.first_seen < r.first_seen]
        flags = (not earlier, all(e.source_id != r.source_id for e in earlier), all(fold(e.host_name) != fold(r.host_name) for e in earlier),
                 all(fold(e.program_name) != fold(r.program_name) for e in earlier))
        expected[(r.source_id, *[r[c] for c in IDENTITY_TEXT], r.is_dac, r.first_seen, *flags, sum(flags))] += 1
    assert Counter(map(tuple, triage.new_connection_triage(spark, data_dir("odd")).collect())) == expected


def _typos(name, letters):
    cuts = [(name[:k], name[k:]) for k in range(len(name) + 1)]
    found = {a + b[1:] for a, b in cuts if b} | {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
    return found | {a + c + b for a, b in cuts for c in letters} | {a + c + b[1:] for a, b in cuts for c in letters if b}


def test_accounts_one_typo_away(spark):
    names = ["".join(x) for n in range(1, 5) for x in itertools.product("abé", repeat=n)]
    accounts, unknown = names[::3], [n for k, n in enumerate(names) if k % 3]
    registry = spark.createDataFrame([("s", a.upper() + " ", "H1") for a in accounts], "source_id string, login_name string, host_name string")
    ledger = spark.createDataFrame([("s", n, h) for n in unknown for h in ("h1 ", "h2", "h2")], registry.schema)
    found = tr.mistyped_login_names(ledger.select("source_id", "login_name").distinct(), ledger, registry).collect()
    assert all((r["n_failures"], r["n_known_host"]) == (3, 1) for r in found)
    assert Counter((r["login_name"], r["account_name"]) for r in found) == Counter((n, a) for n in unknown for a in accounts if a in _typos(n, "abé"))


def test_unusual_hours_equal_medians_by_hand(spark):
    root = data_dir("odd")
    rows = {tuple(r) for r in spark.read.parquet(f"{root}/login_capture.parquet").select("source_id", "file_name", "file_offset", "timestamp_utc", "event_data").collect()}
    counts = Counter((r[0], r[3].replace(minute=0, second=0, microsecond=0)) for r in rows)
    hours = [dt.datetime.combine(day, dt.time()) + k * HOUR for day in {r[3].date() for r in rows} for k in range(24)]
    expected = set()
    for source in {r[0] for r in rows}:
        for hour in hours:
            alike = [counts[source, h] for h in hours if (h.weekday(), h.hour) == (hour.weekday(), hour.hour)]
            usual = statistics.median(alike)
            spread = statistics.median(abs(n - usual) for n in alike)
            if abs(counts[source, hour] - usual) > 3 * max(spread, 1):
                expected.add((source, hour, counts[source, hour], float(usual), float(spread)))
    assert {tuple(r) for r in triage.unusual_login_hours(spark, root).collect()} == expected and expected


def test_pseudonyms_keep_groups_and_depend_on_the_secret(spark):
    values = ["Bob", "bob  ", "BOB", "eve", "", "  ", None]
    names = spark.createDataFrame([(k, v) for k, v in enumerate(values)], "k int, v string")
    found, again, other = ([r[0] for r in names.orderBy("k").select(tr.pseudonym(names.v, s)).collect()] for s in ("one", "one", "two"))
    assert found == again and found[0] == found[1] == found[2] != found[3] and found[4:] == ["", "", None]
    assert not set(found[:4]) & set(other[:4])
    export = triage.shareable_login_export(spark, data_dir("odd"), "one")
    assert {r[0] for r in export.select("tracker").distinct().collect()} == {"logins", "failures"}
