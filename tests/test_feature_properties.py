"""Random small logs against a plain-Python computation of both feature tables.

The generated keys, dates and amounts are made up for the test; they include
several spellings of one key, undated rows, same-day repeats and rows after the
cutoff.
"""

import datetime as dt
import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from repurchase.operators import features
from repurchase.sources.transactions import type_log

CUTOFF = dt.datetime(2021, 12, 27)
KEYS = ["0badc0de-0000-4000-8000-00000000000%d" % i for i in range(5)]
SCHEMA = (
    "contact_key string, transaction string, date_key timestamp_ntz, is_online string, core_quantity bigint, "
    "other_quantity bigint, core_revenue decimal(18,2), other_revenue decimal(18,2), received_at timestamp_ntz"
)


def spell(key, style):
    return [key, key.upper(), key.replace("-", ""), "{%s}" % key, "urn:uuid:" + key, " %s " % key][style]


rows_strategy = st.lists(
    st.tuples(
        st.integers(0, 4),
        st.integers(0, 5),
        st.one_of(st.none(), st.integers(-120, 20)),
        st.integers(0, 23),
    ),
    min_size=1,
    max_size=40,
)


def brute_force(rows):
    per = {}
    for key, _, offset, hour in rows:
        if offset is None:
            continue
        per.setdefault(key, []).append(CUTOFF + dt.timedelta(days=offset, hours=hour))
    compat, documented = {}, {}
    for key, times in per.items():
        hist = [t for t in times if t < CUTOFF]
        if not hist:
            continue
        out = [t for t in times if t >= CUTOFF]
        days = sorted({t.date() for t in hist}, reverse=True)
        g1 = (days[0] - days[1]).days if len(days) > 1 else 99
        g2 = (days[0] - days[2]).days if len(days) > 2 else 99
        nxt = (min(out) - max(hist)).days if out else None
        compat[KEYS[key]] = (g1, g2, g2, float(g1), 99.0, 999 if nxt is None else nxt, int(nxt is not None and nxt <= 7))
        gaps = [(days[i] - days[i + 1]).days for i in range(min(3, len(days) - 1))]
        mean = statistics.fmean(gaps) if gaps else 99.0
        std = statistics.stdev(gaps) if len(gaps) > 1 else 99.0
        fill = gaps + [99] * (3 - len(gaps))
        bought = any(CUTOFF <= t < CUTOFF + dt.timedelta(days=7) for t in times)
        documented[KEYS[key]] = (days[0], (CUTOFF.date() - days[0]).days, *fill, mean, std, int(bought))
    return compat, documented


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy)
def test_features_match_brute_force(spark, rows):
    data = [
        (spell(KEYS[k], style), f"t{i}", None if off is None else CUTOFF + dt.timedelta(days=off, hours=h),
         "Y", 1, 0, None, None, dt.datetime(2022, 2, 1))
        for i, (k, style, off, h) in enumerate(rows)
    ]
    log = type_log(spark.createDataFrame(data, SCHEMA))
    want_compat, want_documented = brute_force(rows)
    got_compat = {
        r[0]: tuple(r[1:]) for r in features.training_table(log).collect()
    }
    got_documented = {
        r[0]: tuple(r[1:]) for r in features.documented_training_table(log).collect()
    }
    assert got_compat == want_compat
    assert got_documented.keys() == want_documented.keys()
    for key, want in want_documented.items():
        got = got_documented[key]
        assert got[:5] == want[:5] and got[7] == want[7]
        assert abs(got[5] - want[5]) < 1e-9 and abs(got[6] - want[6]) < 1e-9
