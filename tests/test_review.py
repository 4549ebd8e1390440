import random
from collections import defaultdict
from itertools import product as every

import pytest
from pyspark.sql.types import StructType

from loom.plans.review import run_sales_review
from loom.sources.tables import SALES_LEDGER, read_csv_table, read_headerless_csv


def test_review_of_a_raw_export_matches_adding_up_by_hand(spark, scratch_dir):
    """A ledger made up for the test; half of it belongs to one series."""
    rng = random.Random(4)
    rows = [("Tea", "None", "Big Shop") if i % 2 else (rng.choice(["Tea", "Café, \"dark\""]), rng.choice(["None", "", "West"]), rng.choice(["A B", "C"]))
            for i in range(150)]
    rows = [(*r, rng.choice([2009, 2010, 2012]), rng.randrange(1, 13), rng.choice([None, 1.5, -2.25, 10.0])) for r in rows] + [("Tea", "West", "C", 2010, 13, 5.0)]
    names = ["UD2", "UD3", "UD4", "Time", "Amount"]
    others = [f.name for f in SALES_LEDGER if f.name not in names]
    text = lambda v: '"' + v.replace('"', '""') + '"'
    lines = [",".join(reversed([*others, *names]))]
    lines += [",".join(reversed([*["x"] * len(others), text(p), text(r), text(s), f"{y}M{m}", "" if a is None else str(a)])) for p, r, s, y, m, a in rows]
    with open(f"{scratch_dir}/ledger.csv", "w", encoding="latin-1") as f:
        f.write("\n".join(lines))

    amounts, series = defaultdict(list), defaultdict(set)
    for p, r, s, y, m, a in rows[:-1]:
        key = (p, r, s.replace(" ", ""))
        for kept in every([True, False], repeat=3):
            level = tuple(k if keep else None for k, keep in zip(key, kept))
            series[level, y, m].add(key)
            amounts[level, y, m] += [a] if a is not None else []

    def total(level, year, months):
        found = [a for m in months for a in amounts.get((level, year, m), [])]
        return sum(found) if found else None

    wanted = {(level, y, m): (len(s), total(level, y, [m]), total(level, y, range(1, m + 1)), total(level, y - 1, range(1, m + 1)))
              for (level, y, m), s in series.items()}
    for _ in range(2):  # a rerun replaces the table
        run_sales_review(spark, f"{scratch_dir}/ledger.csv", f"{scratch_dir}/review")
        found = spark.read.parquet(f"{scratch_dir}/review").collect()
        assert len(found) == len(wanted)
        assert {((r.product, r.region, r.retailer), r.month.year, r.month.month): (r.series, r.amount, r.year_to_date, r.last_year)
                for r in found} == wanted


@pytest.mark.parametrize("multiline", [False, True])
def test_csv_readers(spark, scratch_dir, multiline):
    value = "two\nlines" if multiline else "one line"
    with open(f"{scratch_dir}/a.csv", "w", encoding="latin-1") as f:
        f.write(f'n,text\n1,"{value}"\n2.5,\n3,""\n')
    found = read_csv_table(spark, f"{scratch_dir}/a.csv", schema=StructType.fromDDL("text string, n int"),
                           multiline=multiline).collect()
    assert [tuple(r) for r in found] == [(value, 1), (None, None), ("", 3)]
    assert read_csv_table(spark, f"{scratch_dir}/a.csv", multiline=multiline).dtypes == [("n", "double"), ("text", "string")]
    bare = read_headerless_csv(spark, f"{scratch_dir}/a.csv", "n string, text string")
    assert bare.first().n == "n" and bare.columns == ["n", "text"]
