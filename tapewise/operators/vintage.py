"""Vintage curves: collection, portfolio at risk (PAR) and outstanding balance by month on book.

The definitions evaluate every installment at every month, which costs rows x
months.  Here each installment instead emits the few months where it changes:

* collection: the month its face enters the denominator and the month its
  payment enters the numerator;
* PAR and balance: the cohort month, the month it is paid and the month it
  passes the PAR threshold (its state at a month-end cut only changes then).

Changes are summed by month (map-side combined, so a hot contract or cohort
shrinks to one row per month before the shuffle) and running totals over a
month spine give the curves.  For PAR a contract's amount at risk is evaluated
at its change months only, and differences of it are summed per cohort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tapewise.functions.dates import as_date, mob, month_index, month_start
from tapewise.schema import OPEN_THRESHOLD, SETTLEMENT_TOLERANCE

# Exact sums of balance changes, so that a cohort that cures returns to exactly 0.
_EXACT = T.DecimalType(38, 6)


def _running(df: DataFrame, keys: list[str], order: str, cols: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumns({c: F.sum(c).over(w) for c in cols})


def collection_curve(portfolio: DataFrame, as_of) -> DataFrame:
    """Cumulative collected amount over due (or early-settled) face per cohort and month on book.

    Months run from 0 to the earlier of mob(as_of) and the cohort's last due
    month; rows are emitted where the denominator is above 0.
    """
    mob_due = mob(F.col("due_date"), F.col("cohort"))
    mob_pay = mob(F.col("pay_date"), F.col("cohort"))
    early = F.when(F.col("settled") & (mob_pay >= 0), mob_pay)
    den_month = F.when(mob_due.isNotNull(), F.greatest(F.lit(0), F.least(mob_due, early)))
    num_month = F.when(F.col("is_paid") & (mob_pay >= 0), mob_pay)
    events = portfolio.where(F.col("cohort").isNotNull()).select(
        "cohort", mob_due.alias("mob_due"),
        F.inline(F.array(
            F.struct(den_month.alias("m"), F.col("face").alias("den"), F.lit(0.0).alias("num")),
            F.struct(num_month.alias("m"), F.lit(0.0).alias("den"), F.col("paid").alias("num")))))
    by_month = (events.where(F.col("m").isNotNull()).groupBy("cohort", "m")
                .agg(F.sum("den").alias("den"), F.sum("num").alias("num"), F.max("mob_due").alias("mob_due")))
    last = mob(as_date(as_of), F.col("cohort"))
    spine = (by_month.groupBy("cohort").agg(F.max("mob_due").alias("max_due"))
             .select("cohort", F.least(last, F.coalesce(F.col("max_due"), F.lit(0))).alias("end"))
             .where(F.col("end") >= 0)
             .select("cohort", F.explode(F.sequence(F.lit(0), F.col("end"))).alias("m")))
    curve = spine.join(by_month.drop("mob_due"), ["cohort", "m"], "left").fillna(0.0, subset=["den", "num"])
    curve = _running(curve, ["cohort"], "m", ["den", "num"])
    return curve.where(F.col("den") > 0).select(
        "cohort", F.col("m").alias("mob"), F.col("num").alias("collected"), F.col("den").alias("due_face"),
        (F.col("num") * 100.0 / F.col("den")).alias("pct"))


def collection_projection(portfolio: DataFrame, as_of) -> DataFrame:
    """Cumulative collection of every cohort up to the age of the oldest, in percent of its face.

    Months that a cohort has completed by `as_of` are its own; each later month
    adds what older cohorts collected at that age, all of them together
    (`projected`).  Cohorts without face take no part.  The tape is read once;
    everything after the first aggregate has a row for each cohort and month.
    """
    last = month_index(F.date_add(as_date(as_of), 1)) - 1
    mob_pay = mob(F.col("pay_date"), F.col("cohort"))
    age = (last - month_index(F.col("cohort"))).cast("int")
    counts = F.col("is_paid") & (mob_pay >= 0) & (mob_pay <= age)
    by_month = (portfolio.where(age >= 0).groupBy("cohort", F.when(counts, mob_pay).otherwise(F.lit(-1)).alias("m"))
                .agg(F.sum("face").alias("face"), F.sum("paid").alias("paid")))
    cohorts = (by_month.groupBy("cohort").agg(
        F.sum("face").alias("face"), F.map_from_entries(F.collect_list(F.struct("m", "paid"))).alias("paid_in"))
        .where(F.col("face") > 0).withColumn("age", age)
        # The window runs over one row for each cohort.
        .withColumn("oldest", F.max("age").over(Window.partitionBy())))
    each = cohorts.select("cohort", "face", "age", "paid_in", F.explode(F.sequence(F.lit(0), F.col("oldest"))).alias("mob"))
    done = F.col("mob") <= F.col("age")
    step = F.when(done, F.coalesce(F.try_element_at("paid_in", F.col("mob")), F.lit(0.0)))
    same_age = Window.partitionBy("mob")
    typical = F.sum("step").over(same_age) / F.sum(F.when(done, F.col("face"))).over(same_age)
    shares = each.withColumn("step", step).withColumn("share", F.when(done, F.col("step") / F.col("face")).otherwise(typical))
    so_far = F.sum("share").over(Window.partitionBy("cohort").orderBy("mob"))
    return shares.select("cohort", "mob", (~done).alias("projected"), (so_far * 100.0).alias("pct"))


def _row_state(paid: Column, late: Column) -> tuple[Column, Column]:
    """Balance and PAR trigger (0/1) of a row given whether it is paid and past the threshold."""
    settled = paid & F.coalesce(F.col("paid") >= F.col("curve") - SETTLEMENT_TOLERANCE, F.lit(False))
    paid_amt = F.when(paid, F.col("paid")).otherwise(F.lit(0.0))
    bal = F.when(settled, F.lit(0.0)).otherwise(F.greatest(F.col("face") - paid_amt, F.lit(0.0)))
    trig = (late & ~settled & (bal > OPEN_THRESHOLD)).cast("int")
    return bal.cast(_EXACT), trig


def _change_events(rows: DataFrame, as_of, par_days: int) -> DataFrame:
    """Per row, the balance and trigger changes at its cohort month, pay month and threshold month."""
    a = as_date(as_of)
    m0 = month_index(F.col("cohort"))
    pm = F.when(F.col("pay_date").isNotNull() & (F.col("pay_date") <= a),
                F.greatest(month_index(F.col("pay_date")), m0))
    trig_day = F.date_add(F.col("due_date"), par_days + 1)
    tm = F.when(trig_day <= a, F.greatest(month_index(F.greatest(trig_day, F.col("due_date"))), m0))
    staged = rows.select("cohort", "contract_id", "pay_date", "due_date", "face", "paid", "curve",
                         m0.alias("_m0"), pm.alias("_pm"), tm.alias("_tm"))
    m0c, pmc, tmc = F.col("_m0"), F.col("_pm"), F.col("_tm")

    def at(month: Column) -> tuple[Column, Column]:
        return _row_state(F.coalesce(pmc <= month, F.lit(False)), F.coalesce(tmc <= month, F.lit(False)))

    def change(month: Column) -> tuple[Column, Column]:
        (b1, t1), (b0, t0) = at(month), at(month - 1)
        return b1 - b0, t1 - t0

    b_start, t_start = at(m0c)
    b_pay, t_pay = change(pmc)
    b_late, t_late = change(tmc)
    ev = F.array(
        F.struct(m0c.alias("m"), b_start.alias("d_bal"), t_start.alias("d_trig")),
        F.struct(F.when(pmc > m0c, pmc).alias("m"), b_pay.alias("d_bal"), t_pay.alias("d_trig")),
        F.struct(F.when((tmc > m0c) & ~F.coalesce(tmc == pmc, F.lit(False)), tmc).alias("m"),
                 b_late.alias("d_bal"), t_late.alias("d_trig")),
    )
    return staged.select("cohort", "contract_id", F.inline(ev)).where(F.col("m").isNotNull())


def _month_spine(rows: DataFrame, as_of) -> DataFrame:
    """Cohort x month from the cohort month to the month of `as_of`, with cohort face."""
    am = month_index(as_date(as_of))
    return (rows.groupBy("cohort").agg(F.sum("face").alias("face_total"))
            .where(month_index(F.col("cohort")) <= am)
            .select("cohort", "face_total",
                    F.explode(F.sequence(month_index(F.col("cohort")), am)).alias("m")))


def _vintage_rows(portfolio: DataFrame) -> DataFrame:
    return portfolio.where(F.col("due_date").isNotNull() & F.col("cohort").isNotNull() & F.col("face").isNotNull())


def _shape(curve: DataFrame, value: str) -> DataFrame:
    return curve.select(
        "cohort", month_start(F.col("m")).alias("month"), (F.col("m") - month_index(F.col("cohort"))).alias("mob"),
        F.col(value).cast("double").alias(value), "face_total",
        F.when(F.col("face_total") != 0, F.col(value).cast("double") * 100.0 / F.col("face_total"))
        .otherwise(F.lit(0.0)).alias("pct"))


def par_vintage(portfolio: DataFrame, as_of, par_days: int = 90) -> DataFrame:
    """Balance of contracts with any installment over `par_days` late at each month-end cut, over cohort face.

    The cut of month M is the earlier of its last day and `as_of`.  A contract is
    a contract id within a cohort; rows without a contract id count only in the
    cohort face.
    """
    rows = _vintage_rows(portfolio)
    ev = _change_events(rows.where(F.col("contract_id").isNotNull()), as_of, par_days)
    per_contract = ev.groupBy("cohort", "contract_id", "m").agg(F.sum("d_bal").alias("d_bal"),
                                                                F.sum("d_trig").alias("d_trig"))
    per_contract = _running(per_contract, ["cohort", "contract_id"], "m", ["d_bal", "d_trig"])
    at_risk = F.when(F.col("d_trig") > 0, F.col("d_bal")).otherwise(F.lit(0).cast(_EXACT))
    w = Window.partitionBy("cohort", "contract_id").orderBy("m")
    diffs = (per_contract.withColumn("v", at_risk)
             .withColumn("dv", F.col("v") - F.coalesce(F.lag("v").over(w), F.lit(0).cast(_EXACT)))
             .groupBy("cohort", "m").agg(F.sum("dv").alias("dv")))
    curve = _month_spine(rows, as_of).join(diffs, ["cohort", "m"], "left").fillna(0, subset=["dv"])
    curve = _running(curve, ["cohort"], "m", ["dv"]).withColumnRenamed("dv", "at_risk")
    return _shape(curve, "at_risk")


def balance_vintage(portfolio: DataFrame, as_of) -> DataFrame:
    """Outstanding balance of each cohort at every month-end cut since origination, over its face."""
    rows = _vintage_rows(portfolio)
    ev = _change_events(rows, as_of, 0)
    by_month = ev.groupBy("cohort", "m").agg(F.sum("d_bal").alias("d_bal"))
    curve = _month_spine(rows, as_of).join(by_month, ["cohort", "m"], "left").fillna(0, subset=["d_bal"])
    curve = _running(curve, ["cohort"], "m", ["d_bal"]).withColumnRenamed("d_bal", "open_balance")
    return _shape(curve, "open_balance")


def vintage_triangle(curve: DataFrame, value: str = "pct") -> DataFrame:
    """Cohort x months-on-book table of a vintage curve; missing cells stay null.

    Columns are `mob_0`, `mob_1`, ... up to the largest month on book present.
    """
    top = curve.agg(F.max("mob")).first()[0]
    mobs = list(range(0, (top if top is not None else -1) + 1))
    wide = curve.groupBy("cohort").pivot("mob", mobs).agg(F.first(value))
    return wide.select("cohort", *[F.col(str(m)).alias(f"mob_{m}") for m in mobs]).orderBy("cohort")
