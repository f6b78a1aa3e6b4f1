"""Laws the operators obey: gate against a loop, diff symmetry and invariance, plan shape."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from snapaudit.operators import catalog
from snapaudit.operators import pairs as P
from snapaudit.operators.changes import PairDiff
from tests.frames import NEW_DAY, OLD_DAY, archive


def gate_loop(items):
    out, last = [], None
    for i, size, digest in items:
        if last is None:
            out.append((i, "accepted", None)); last = (i, size, digest)
        elif size < last[1]:
            out.append((i, "rejected", None))
        elif digest == last[2]:
            out.append((i, "unchanged", None))
        else:
            out.append((i, "accepted", last[0])); last = (i, size, digest)
    return out


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 5), st.sampled_from("abc")), min_size=1, max_size=12))
def test_gate_matches_loop(spark, seq):
    items = [(i, size, digest) for i, (size, digest) in enumerate(seq)]
    cat = spark.createDataFrame(items, "id bigint, size bigint, digest string")
    got = sorted(tuple(r) for r in catalog.sequential_gate(cat, ["id"], "id", "size", "digest")
                 .select("id", "status", "previous").collect())
    assert got == gate_loop(items)


def test_swap_turns_removals_into_additions(spark):
    arc = archive(spark)
    fwd = PairDiff(P.tag_pair(arc, OLD_DAY, NEW_DAY)).disclosure_presence()
    back = PairDiff(P.tag_pair(arc, NEW_DAY, OLD_DAY)).disclosure_presence()
    flip = {"old_only": "new_only", "new_only": "old_only", "both": "both"}
    assert {(a, u, flip[s]) for a, u, s in fwd.collect()} == {tuple(r) for r in back.collect()}


def test_order_files_and_unchanged_copies_do_not_matter(spark):
    arc = archive(spark)
    base = {tuple(r) for r in PairDiff(P.tag_pair(arc, OLD_DAY, NEW_DAY)).change_log(F.lit("L")).collect()}
    copies = arc.where("APINumber = '001'")
    moved = (arc.unionByName(copies.where(f"snapshot_date = '{OLD_DAY}'").withColumn("raw_filename", F.lit("zz.csv"))
                             .unionByName(copies.where(f"snapshot_date = '{NEW_DAY}'")))
             .orderBy(F.rand(3)).withColumn("raw_filename", F.concat(F.lit("x"), "raw_filename")))
    got = {tuple(r) for r in PairDiff(P.tag_pair(moved, OLD_DAY, NEW_DAY)).change_log(F.lit("L")).collect()}
    assert got == base


def test_diff_plan_has_no_python_or_nested_loops(spark):
    plan = PairDiff(P.tag_pair(archive(spark), OLD_DAY, NEW_DAY)).change_log(F.lit("L"))._jdf.queryExecution()
    text = plan.executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in text


def test_label_helpers(spark):
    from snapaudit.functions import leading_us_date
    df = spark.createDataFrame([("3/9/2024 12:00:00 AM",), ("12/31/2023",), ("2/30/2024 1:00",), ("x",), (None,)], "t string")
    got = [r[0] for r in df.select(leading_us_date(F.col("t"))).collect()]
    assert got == [dt.date(2024, 3, 9), dt.date(2023, 12, 31), None, None, None]


def test_numbering_within_groups_matches_a_window(spark):
    from pyspark.sql.window import Window

    from snapaudit.operators.keys import number_within

    # One hot group and many small ones, with repeated values.
    rows = spark.range(5000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 97).cast("string")).alias("g"),
        (F.col("id") % 11).cast("string").alias("k"), (F.col("id") * 7919 % 1000).alias("v")).repartition(7)
    order = [F.col("k").asc_nulls_last(), F.col("v").asc_nulls_last()]
    got = number_within(rows, ["g"], order, "n").select("g", "k", "v", "n")
    want = rows.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(*order)) - 1)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select("g", "k", "v", "n").collect()))
