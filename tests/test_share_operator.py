"""Property test: the category share equals a brute-force count and division."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gridshare.operators.shares import category_share

TEAMS = st.sampled_from(["A", "B", None])
CATS = st.sampled_from(["x", "y", "z ", None])
ROWS = st.lists(st.tuples(st.sampled_from([1, 2]), TEAMS, TEAMS, CATS), min_size=1, max_size=30)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS)
def test_share_equals_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "week int, team string, opp string, category string")
    got = {(r.week, r.team, r.opp, r.category): (r.plays, r.rate)
           for r in category_share(df, ["week", "team", "opp", "category"], ["week", "team"]).collect()}
    counts = Counter(rows)
    totals = Counter((w, t) for w, t, _, _ in rows)
    expected = {k: (n, n / totals[(k[0], k[1])]) for k, n in counts.items()}
    assert got == expected
    # Rates of each denominator group sum to one.
    sums = Counter()
    for (w, t, _, _), (_, rate) in got.items():
        sums[(w, t)] += rate
    assert all(abs(v - 1) < 1e-12 for v in sums.values())
