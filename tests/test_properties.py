"""Properties that hold for any input: batch cuts do not change rewards, sliding windows count
every row three times."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.operators.totals import customer_totals_exact
from ledgerline.operators.upsert import upsert_additive, upsert_replace
from ledgerline.plans import trade_reports

MEASURES = ["total_amount", "total_rewards"]
SCHEMA = "CustomerCardNo string, TotalAmount double"

cards = st.sampled_from(["C1", "C2", " c1", None])
amounts = st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False).map(lambda x: round(x, 3)))
invoices = st.lists(st.tuples(cards, amounts), min_size=1, max_size=12)


def _rows(df):
    return sorted(((r.CustomerCardNo or "\0"), r.total_amount, r.total_rewards) for r in df.collect())


def _empty(spark):
    return spark.createDataFrame([], "CustomerCardNo string, total_amount decimal(28,2), total_rewards decimal(30,4)")


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=invoices, cuts=st.lists(st.integers(min_value=0, max_value=12), max_size=3))
def test_batch_cuts_do_not_change_rewards(spark, rows, cuts):
    bounds = sorted({0, len(rows), *[min(c, len(rows)) for c in cuts]})
    batches = [rows[a:b] for a, b in zip(bounds, bounds[1:])]
    want = _rows(customer_totals_exact(spark.createDataFrame(rows, SCHEMA)))

    additive = _empty(spark)
    for batch in batches:
        deltas = customer_totals_exact(spark.createDataFrame(batch, SCHEMA))
        additive = upsert_additive(additive, deltas, "CustomerCardNo", MEASURES)
    assert _rows(additive) == want

    stateful, seen = _empty(spark), []
    for batch in batches:
        seen += batch
        changed = {c for c, _ in batch}
        known = [c for c in changed if c is not None]
        hit = F.col("CustomerCardNo").isin(known) if known else F.lit(False)
        if None in changed:
            hit = hit | F.col("CustomerCardNo").isNull()
        running = customer_totals_exact(spark.createDataFrame(seen, SCHEMA)).where(hit)
        stateful = upsert_replace(stateful, running, "CustomerCardNo", MEASURES)
    assert _rows(stateful) == want


def test_sliding_windows_count_every_timed_row_three_times(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    sums = [F.sum("total_buy").alias("b"), F.sum("total_sell").alias("s")]
    tumbling = trade_reports.trade_summary_complete(spark, data_dir).agg(*sums).first()
    sliding = trade_reports.trade_summary_sliding_complete(spark, data_dir).agg(*sums).first()
    assert sliding.b == 3 * tumbling.b and sliding.s == 3 * tumbling.s
    assert tumbling.b > Decimal(0)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from(["a", "b", None]),
            st.one_of(st.none(), st.integers(min_value=-40, max_value=60)),
            st.one_of(st.none(), st.integers(min_value=0, max_value=1000)),
        ),
        min_size=1,
        max_size=40,
    )
)
def test_prior_max_matches_brute_force_at_every_level(spark, rows):
    """Tiny bucket widths force all three levels to carry maxima across buckets; NULL groups
    form their own group and a NULL order value gets NULL without feeding any other row."""
    from ledgerline.operators.windows import prior_max

    df = spark.createDataFrame(rows, "g string, o long, v long")
    got = prior_max(df, "o", "v", "p", group_cols=["g"], width=3, fan_out=2, levels=3)
    assert got.count() == len(rows)

    def expect(g, o):
        if o is None:
            return None
        vals = [v for (g2, o2, v) in rows if g2 == g and o2 is not None and o2 < o and v is not None]
        return max(vals) if vals else None

    want = sorted(((g, o, v, expect(g, o)) for g, o, v in rows), key=repr)
    assert sorted(((r.g, r.o, r.v, r.p) for r in got.collect()), key=repr) == want
