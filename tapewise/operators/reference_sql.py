"""Reference SQL (DuckDB) for the reports, written from their plain definitions.

Each constant is a query over views named after the tables (`installments`,
`holidays`, `haircuts`, `provisions`, `payment_feed`, `tape_lines`).  Where the
Spark operators use a rewrite (change events, running totals, per-contract
netting), the SQL here evaluates the definition directly, e.g. every row at
every month.  Tests run both and compare.
"""

from __future__ import annotations

from tapewise.schema import TAPE_COLUMNS

AS_OF = "DATE '2025-06-16'"


def _weekdays(d: str) -> str:
    n = f"({d} - DATE '1970-01-05')"
    return f"(5 * floor({n} / 7.0) + least((({n} % 7) + 7) % 7, 5))"


def _bd(a: str, b: str) -> str:
    """Business days in [a, b): weekdays less weekday holidays of the calendar span; null for a null date."""
    hol = f"(SELECT count(*) FROM hol WHERE hol.d >= {a} AND hol.d < {b})"
    return (f"(CASE WHEN {a} IS NULL OR {b} IS NULL THEN NULL "
            f"ELSE greatest({_weekdays(b)} - {_weekdays(a)} - {hol}, 0) END)")


def _bucket(dpd: str) -> str:
    return (f"(CASE WHEN {dpd} IS NULL THEN 'unknown' WHEN {dpd} <= 0 THEN 'current' WHEN {dpd} <= 30 THEN 'd1_30' "
            f"WHEN {dpd} <= 60 THEN 'd31_60' WHEN {dpd} <= 90 THEN 'd61_90' WHEN {dpd} <= 120 THEN 'd91_120' "
            f"WHEN {dpd} <= 150 THEN 'd121_150' WHEN {dpd} <= 180 THEN 'd151_180' WHEN {dpd} <= 360 THEN 'd181_360' "
            f"ELSE 'd361_plus' END)")


def _bucket_ord(dpd: str) -> str:
    return (f"(CASE WHEN {dpd} IS NULL THEN NULL WHEN {dpd} <= 0 THEN 0 WHEN {dpd} <= 30 THEN 1 WHEN {dpd} <= 60 THEN 2 "
            f"WHEN {dpd} <= 90 THEN 3 WHEN {dpd} <= 120 THEN 4 WHEN {dpd} <= 150 THEN 5 WHEN {dpd} <= 180 THEN 6 "
            f"WHEN {dpd} <= 360 THEN 7 ELSE 8 END)")


def _discount(amount: str, days: str) -> str:
    return f"({amount} / pow(1 + rate, {days} / 21.0))"


# Weekday holidays of the calendar span, the enriched tape and its state at AS_OF.
_BASE_TEMPLATE = f"""
hol AS (
  SELECT DISTINCT holiday AS d FROM holidays
  WHERE holiday >= DATE '2010-01-01' AND holiday <= DATE '2034-12-31' AND isodow(holiday) <= 5
),
e AS (
  SELECT t.*,
    CAST(date_trunc('month', orig_date) AS DATE) AS cohort,
    CAST({_bd('t.orig_date', 't.due_date')} AS INTEGER) AS term_bd,
    CASE WHEN pay_date IS NOT NULL AND due_date IS NOT NULL AND pay_date < due_date
         THEN {_discount('face', _bd('t.pay_date', 't.due_date'))} ELSE face END AS curve
  FROM installments t
),
s0 AS (
  SELECT e.*,
    coalesce(pay_date <= {AS_OF}, false) AS is_paid,
    CASE WHEN is_paid THEN paid ELSE 0.0 END AS paid_asof,
    is_paid AND coalesce(paid_asof >= curve - 0.05, false) AS settled,
    CASE WHEN settled THEN 0.0 ELSE greatest(face - paid_asof, 0.0) END AS balance,
    CAST(CASE WHEN settled THEN 0 ELSE {AS_OF} - due_date END AS INTEGER) AS dpd,
    coalesce(balance > 0.01, false) AS is_open,
    is_open AND coalesce(dpd > 15, false) AS is_default,
    is_open AND coalesce(dpd > 90, false) AS installment_over
  FROM e
),
cstat AS (SELECT contract_id, bool_or(installment_over) AS c_over, max(dpd) AS c_worst FROM s0 GROUP BY contract_id),
s AS (
  SELECT s0.*,
    coalesce(cstat.c_over, false) AS contract_over,
    CASE WHEN s0.contract_id IS NULL THEN NULL ELSE cstat.c_worst END AS worst_dpd,
    contract_over AND NOT settled AS is_over,
    CASE WHEN is_over THEN balance ELSE 0.0 END AS over_amount,
    {_bucket('s0.dpd')} AS bucket, {_bucket_ord('s0.dpd')} AS bucket_ord,
    {_bucket('worst_dpd')} AS contract_bucket, {_bucket_ord('worst_dpd')} AS contract_bucket_ord,
    CASE WHEN is_open AND s0.due_date > {AS_OF}
         THEN {_discount('balance', _bd(AS_OF, 's0.due_date'))} ELSE balance END AS residual_pv
  FROM s0 LEFT JOIN cstat ON s0.contract_id IS NOT DISTINCT FROM cstat.contract_id
),
p AS (
  SELECT * FROM s
  WHERE (product IS NOT NULL OR NOT EXISTS (SELECT 1 FROM installments WHERE product IS NOT NULL))
    AND (orig_date IS NOT NULL OR NOT EXISTS (SELECT 1 FROM installments WHERE orig_date IS NOT NULL))
)
"""
BASE = _BASE_TEMPLATE


def base_for(tape_sql: str, as_of: str) -> str:
    """The base chain over another tape (a query in parentheses) at another date."""
    return (_BASE_TEMPLATE.replace("FROM installments t", f"FROM ({tape_sql}) t")
            .replace("FROM installments WHERE", f"FROM ({tape_sql}) src WHERE")
            .replace(AS_OF, f"DATE '{as_of}'"))


def with_base(body: str) -> str:
    return "WITH " + BASE.strip() + ",\n" + body.strip() if body.lstrip().upper().startswith("Q AS") else \
        "WITH " + BASE.strip() + "\n" + body.strip()


BUSINESS_DAY_TERMS = with_base("SELECT row_seq, term_bd FROM e")
COHORT_AND_MOB = with_base("""
SELECT row_seq, cohort,
  CAST((year(due_date) - year(cohort)) * 12 + month(due_date) - month(cohort) AS INTEGER) AS mob_due,
  CAST((year(pay_date) - year(cohort)) * 12 + month(pay_date) - month(cohort) AS INTEGER) AS mob_pay
FROM e""")
ACQUISITION_VALUE = with_base("""
SELECT row_seq, CAST(CASE WHEN isfinite(a) THEN a ELSE 0.0 END AS DOUBLE) AS acquisition FROM (
  SELECT row_seq, CASE WHEN principal > 0 THEN principal
    WHEN term_bd IS NULL THEN (CASE WHEN rate = 0 THEN face ELSE 0.0 END)
    WHEN pow(1 + rate, term_bd / 21.0) = 0 THEN NULL
    ELSE face / pow(1 + rate, term_bd / 21.0) END AS a FROM e) x WHERE true
""").replace("CASE WHEN isfinite(a) THEN a ELSE 0.0 END", "CASE WHEN a IS NOT NULL AND isfinite(a) THEN a ELSE 0.0 END")
CURVE_VALUE = with_base("SELECT row_seq, curve FROM e")
INSTALLMENT_STATE = with_base("SELECT row_seq, is_paid, paid_asof, settled, balance, dpd, is_open FROM s0")
DEFAULT_FLAGS = with_base("SELECT row_seq, is_default, installment_over FROM s0")
CONTAGION_FLAGS = with_base("SELECT row_seq, contract_over, is_over, over_amount FROM s")
INSTALLMENT_BUCKET = with_base("SELECT row_seq, bucket, CAST(bucket_ord AS INTEGER) AS bucket_ord FROM s")
CONTRACT_BUCKET = with_base(
    "SELECT row_seq, worst_dpd, contract_bucket, CAST(contract_bucket_ord AS INTEGER) AS contract_bucket_ord FROM s")
RESIDUAL_PV = with_base("SELECT row_seq, residual_pv FROM s")
FILTER_PORTFOLIO = with_base("SELECT row_seq, cohort, product, balance, over_amount, contract_bucket FROM p")
FILTER_OPTIONS = """
SELECT DISTINCT 'product' AS kind, product AS value FROM installments WHERE product IS NOT NULL
UNION
SELECT DISTINCT 'cohort' AS kind, strftime(CAST(date_trunc('month', orig_date) AS DATE), '%Y-%m-%d') AS value
FROM installments WHERE orig_date IS NOT NULL
"""

AGING_BY_COHORT = with_base("""
SELECT cohort, bucket, balance,
  CASE WHEN sum(balance) OVER (PARTITION BY cohort) <> 0
       THEN balance * 100.0 / sum(balance) OVER (PARTITION BY cohort) ELSE 0.0 END AS share_pct
FROM (SELECT cohort, contract_bucket AS bucket, sum(balance) AS balance FROM p GROUP BY cohort, contract_bucket) g
""")
AGING_BY_COHORT_INSTALLMENT = AGING_BY_COHORT.replace(
    "SELECT cohort, contract_bucket AS bucket, sum(balance) AS balance FROM p GROUP BY cohort, contract_bucket",
    "SELECT cohort, bucket, sum(balance) AS balance FROM p GROUP BY cohort, bucket")
_BUCKETS = ["current", "d1_30", "d31_60", "d61_90", "d91_120", "d121_150", "d151_180", "d181_360", "d361_plus"]
AGING_MATRIX = with_base(
    "SELECT cohort, " + ", ".join(
        f"coalesce(sum(CASE WHEN contract_bucket = '{b}' THEN balance END), 0.0) AS {b}" for b in _BUCKETS)
    + ", " + " + ".join(f"coalesce(sum(CASE WHEN contract_bucket = '{b}' THEN balance END), 0.0)" for b in _BUCKETS)
    + " AS total FROM p GROUP BY cohort")
AGING_SHARE_MATRIX = "WITH m AS (" + AGING_MATRIX + ")\nSELECT cohort, " + ", ".join(
    f"CASE WHEN total <> 0 THEN {b} * 100.0 / total ELSE 0.0 END AS {b}" for b in _BUCKETS) + " FROM m"

COHORT_VOLUMES = with_base("""
SELECT cohort, sum(face) AS face_total,
  sum(CASE WHEN principal > 0 THEN principal WHEN term_bd IS NULL THEN (CASE WHEN rate = 0 THEN face ELSE 0.0 END)
           WHEN isfinite(face / pow(1 + rate, term_bd / 21.0)) THEN face / pow(1 + rate, term_bd / 21.0)
           ELSE 0.0 END) AS acquisition_total
FROM p GROUP BY cohort""")
ORIGINATED_VOLUME = with_base("""
SELECT coalesce(sum(d), 0.0) AS originated, count(*) AS contracts FROM (
  SELECT contract_id, arg_min(disbursed, row_seq) AS d FROM p GROUP BY contract_id) c""")
ORIGINATION_SUMMARY = with_base("""
, acq AS (
  SELECT p.*, CASE WHEN principal > 0 THEN principal WHEN term_bd IS NULL THEN (CASE WHEN rate = 0 THEN face ELSE 0.0 END)
           WHEN isfinite(face / pow(1 + rate, term_bd / 21.0)) THEN face / pow(1 + rate, term_bd / 21.0)
           ELSE 0.0 END AS acquisition FROM p),
vol AS (SELECT cohort, sum(face) AS face_total, sum(acquisition) AS acquisition_total FROM acq GROUP BY cohort),
c AS (SELECT cohort, contract_id, max(disbursed) AS w, arg_min(rate, row_seq) AS r, max(term_bd) AS t
      FROM acq WHERE contract_id IS NOT NULL GROUP BY cohort, contract_id),
agg AS (SELECT cohort, count(*) AS contracts, sum(w) AS W, sum(r * w) AS RW,
        sum(CASE WHEN t IS NOT NULL THEN t * w END) AS TW FROM c GROUP BY cohort)
SELECT vol.cohort, face_total, acquisition_total, coalesce(contracts, 0) AS contracts,
  CASE WHEN W > 0 THEN coalesce(RW, 0) * 100.0 / W ELSE 0.0 END AS weighted_rate_pct,
  CASE WHEN W > 0 THEN coalesce(TW, 0) / W / 21.0 ELSE 0.0 END AS weighted_term_months,
  CASE WHEN W > 0 THEN W / contracts ELSE 0.0 END AS avg_ticket
FROM vol LEFT JOIN agg ON vol.cohort = agg.cohort""").replace("\n\n, acq AS", ",\nacq AS").replace(
    ")\n, acq AS", "),\nacq AS")

FIRST_PAYMENT_DEFAULT = with_base("""
SELECT cohort, sum(face) AS base, coalesce(sum(CASE WHEN is_default THEN balance ELSE 0.0 END), 0.0) AS defaulted,
  CASE WHEN sum(face) > 0 THEN sum(CASE WHEN is_default THEN balance ELSE 0.0 END) * 100.0 / sum(face) ELSE 0.0 END AS pct
FROM p WHERE installment_no = 1 AND due_date <= {as_of} GROUP BY cohort""".replace("{as_of}", AS_OF))
_CF = """
cf AS (SELECT contract_id, sum(face) AS contract_face FROM p WHERE contract_id IS NOT NULL GROUP BY contract_id),
pc AS (SELECT p.*, cf.contract_face FROM p LEFT JOIN cf ON p.contract_id = cf.contract_id)"""
PAYMENT_DEFAULT_CONTRACT = with_base(("Q AS (SELECT 1)," + _CF + """
SELECT cohort, coalesce(sum(contract_face), 0.0) AS base,
  coalesce(sum(CASE WHEN is_default THEN contract_face END), 0.0) AS defaulted,
  CASE WHEN coalesce(sum(contract_face), 0) > 0
       THEN coalesce(sum(CASE WHEN is_default THEN contract_face END), 0.0) * 100.0 / sum(contract_face)
       ELSE 0.0 END AS pct
FROM pc WHERE installment_no = 1 AND due_date <= {as_of} GROUP BY cohort""").replace("{as_of}", AS_OF))


def _early(view: str) -> str:
    if view == "installment":
        base, bad, src, pre = "face", "CASE WHEN is_default THEN balance ELSE 0.0 END", "p", "Q AS (SELECT 1)"
    else:
        base, bad, src, pre = ("contract_face", "CASE WHEN is_default THEN contract_face END", "pc",
                               "Q AS (SELECT 1)," + _CF)
    return with_base(f"""{pre},
d AS (SELECT cohort, installment_no, coalesce(sum({base}), 0.0) AS b, coalesce(sum({bad}), 0.0) AS x
      FROM {src} WHERE installment_no IN (1, 2, 3) AND due_date <= {AS_OF} GROUP BY cohort, installment_no),
r AS (SELECT cohort, installment_no, CASE WHEN b > 0 THEN x * 100.0 / b ELSE 0.0 END AS pct FROM d)
SELECT cohort, max(CASE WHEN installment_no = 1 THEN pct END) AS fpd_pct,
  max(CASE WHEN installment_no = 2 THEN pct END) AS spd_pct, max(CASE WHEN installment_no = 3 THEN pct END) AS tdp_pct
FROM r GROUP BY cohort HAVING max(CASE WHEN installment_no = 1 THEN 1 END) = 1""")


EARLY_DEFAULT_RATES = _early("installment")
EARLY_DEFAULT_RATES_CONTRACT = _early("contract")
OVER_LOSS_MATURED = with_base(f"""
SELECT cohort, sum(over_amount) AS over, sum(face) AS face_total,
  CASE WHEN sum(face) > 0 THEN sum(over_amount) * 100.0 / sum(face) ELSE 0.0 END AS pct
FROM p WHERE {AS_OF} - due_date >= 90 GROUP BY cohort""")
OVER_LOSS_DILUTED = with_base("""
SELECT cohort, sum(over_amount) AS over, sum(face) AS face_total,
  CASE WHEN sum(face) > 0 THEN sum(over_amount) * 100.0 / sum(face) ELSE 0.0 END AS pct
FROM p GROUP BY cohort""")
DEFAULT_VS_LOSS = "WITH fpd AS (" + FIRST_PAYMENT_DEFAULT + "), mat AS (" + OVER_LOSS_MATURED + \
    "), dil AS (" + OVER_LOSS_DILUTED + """),
keys AS (SELECT cohort, pct AS fpd_pct FROM fpd
         UNION ALL SELECT cohort, 0.0 FROM mat WHERE NOT EXISTS (SELECT 1 FROM fpd))
SELECT keys.cohort, keys.fpd_pct, mat.over AS matured_over, mat.face_total AS matured_face, mat.pct AS matured_pct,
  dil.over AS diluted_over, dil.face_total AS diluted_face, dil.pct AS diluted_pct
FROM keys LEFT JOIN mat ON keys.cohort = mat.cohort LEFT JOIN dil ON keys.cohort = dil.cohort"""
DISCOUNT_AND_FINES = with_base("""
SELECT cohort, coalesce(sum(CASE WHEN settled AND paid < face THEN face - paid END), 0.0) AS discount,
  coalesce(sum(CASE WHEN is_paid AND paid > face THEN paid - face END), 0.0) AS fines,
  sum(paid_asof) AS paid_total, sum(face) AS face_total FROM p GROUP BY cohort""")
PREPAYMENT_BY_COHORT = with_base("""
SELECT cohort, coalesce(sum(CASE WHEN is_paid AND pay_date < due_date THEN face END), 0.0) AS prepaid_face,
  sum(face) AS face_total,
  CASE WHEN sum(face) > 0 THEN coalesce(sum(CASE WHEN is_paid AND pay_date < due_date THEN face END), 0.0) * 100.0
       / sum(face) ELSE 0.0 END AS prepaid_pct FROM p GROUP BY cohort""")

TERMINAL_VALUE_HAIRCUT = with_base("""
SELECT g.cohort, residual_pv_total, coalesce(h.haircut_pct, 0.0) AS haircut_pct,
  residual_pv_total * (1 - coalesce(h.haircut_pct, 0.0) / 100.0) AS terminal_value
FROM (SELECT cohort, sum(residual_pv) AS residual_pv_total FROM p GROUP BY cohort) g
LEFT JOIN haircuts h ON h.cohort = g.cohort""")
_PROV = "coalesce((SELECT provision_pct FROM provisions v WHERE v.bucket = p.contract_bucket), 100.0)"
TERMINAL_VALUE_PROVISIONED = with_base(f"""
SELECT cohort, sum(residual_pv) AS residual_pv_total, sum(residual_pv * {_PROV} / 100.0) AS provision,
  sum(residual_pv) - sum(residual_pv * {_PROV} / 100.0) AS terminal_value FROM p GROUP BY cohort""")
PROVISION_AUDIT = with_base(f"""
SELECT cohort, contract_bucket, residual_pv_total, provision_pct, residual_pv_total * provision_pct / 100.0 AS provision,
  residual_pv_total - residual_pv_total * provision_pct / 100.0 AS recovery
FROM (SELECT cohort, contract_bucket, sum(residual_pv) AS residual_pv_total, max({_PROV}) AS provision_pct
      FROM p GROUP BY cohort, contract_bucket) g""")
COHORT_CASHFLOWS = "WITH tv AS (" + TERMINAL_VALUE_HAIRCUT + "),\n" + BASE.strip() + f""",
t0 AS (SELECT cohort, min(orig_date) AS t0 FROM p GROUP BY cohort),
firsts AS (SELECT cohort, contract_id, arg_min(orig_date, row_seq) AS o, arg_min(disbursed, row_seq) AS d
           FROM p GROUP BY cohort, contract_id),
flows AS (
  SELECT f.cohort, CAST(f.o - t0.t0 AS INTEGER) AS "offset", -f.d AS amount FROM firsts f JOIN t0 ON f.cohort = t0.cohort
  UNION ALL
  SELECT p.cohort, CAST(greatest(1, p.pay_date - t0.t0) AS INTEGER), p.paid FROM p JOIN t0 ON p.cohort = t0.cohort
  WHERE p.is_paid AND p.pay_date >= t0.t0
  UNION ALL
  SELECT tv.cohort, CAST(greatest(1, {AS_OF} - t0.t0) AS INTEGER), tv.terminal_value FROM tv JOIN t0 ON tv.cohort = t0.cohort)
SELECT cohort, "offset", sum(amount) AS amount FROM flows WHERE "offset" IS NOT NULL GROUP BY cohort, "offset"
"""

PORTFOLIO_KPIS = with_base("""
, cb AS (SELECT client_id, sum(balance) AS b FROM p WHERE client_id IS NOT NULL GROUP BY client_id),
tot AS (SELECT coalesce(sum(balance), 0.0) AS t FROM p),
top AS (SELECT coalesce(sum(b), 0.0) AS s FROM (SELECT b FROM cb ORDER BY b DESC LIMIT 10) x)
SELECT t AS total_exposure, (SELECT count(*) FROM cb) AS clients,
  CASE WHEN (SELECT count(*) FROM cb) > 0 THEN t / (SELECT count(*) FROM cb) ELSE 0.0 END AS per_client,
  CASE WHEN t > 0 THEN s * 100.0 / t ELSE 0.0 END AS top10_pct FROM tot, top""").replace(")\n, cb AS", "),\ncb AS")
EXPOSURE_BY_SECTOR = with_base(
    "SELECT sector, sum(balance) AS balance FROM p WHERE sector IS NOT NULL GROUP BY sector ORDER BY sector")
EXPOSURE_BY_RATING = with_base(
    "SELECT rating, sum(balance) AS balance FROM p WHERE rating IS NOT NULL GROUP BY rating ORDER BY rating")
EXPOSURE_BY_STATE = with_base(
    "SELECT state, sum(balance) AS balance FROM p WHERE state IS NOT NULL GROUP BY state ORDER BY balance")
TOP_DEBTORS = with_base("""
, cb AS (SELECT client_id, sum(balance) AS balance FROM p WHERE client_id IS NOT NULL GROUP BY client_id),
tot AS (SELECT coalesce(sum(balance), 0.0) AS t FROM p)
SELECT CAST(row_number() OVER (ORDER BY balance DESC, client_id) AS INTEGER) AS rank, client_id, balance,
  CASE WHEN t <> 0 THEN balance * 100.0 / t END AS share_pct
FROM cb, tot ORDER BY balance DESC, client_id LIMIT 10""").replace(")\n, cb AS", "),\ncb AS")
CLIENT_EXPOSURE = with_base("""
SELECT client_id, sum(balance) AS balance, count(DISTINCT contract_id) AS contracts,
  CAST(max(contract_bucket_ord) AS INTEGER) AS worst_bucket_ord FROM p WHERE client_id IS NOT NULL GROUP BY client_id""")

_DELTA = "(pay_date - due_date)"
PAYMENT_COMPONENTS = with_base(f"""
SELECT row_seq, 'paid' AS leg, cohort,
  CASE WHEN {_DELTA} < 0 THEN 'prepaid' WHEN {_DELTA} = 0 THEN 'on_time' ELSE 'paid_late' END AS macro,
  CASE WHEN {_DELTA} <= -61 THEN 'prepaid_61_plus' WHEN {_DELTA} <= -31 THEN 'prepaid_31_60'
       WHEN {_DELTA} < 0 THEN 'prepaid_1_30' WHEN {_DELTA} = 0 THEN 'on_time'
       ELSE replace({_bucket(_DELTA)}, 'd', 'late_') END AS micro,
  paid_asof AS amount FROM p WHERE due_date IS NOT NULL AND is_paid
UNION ALL
SELECT row_seq, 'open', cohort, CASE WHEN dpd > 0 THEN 'overdue' ELSE 'not_due' END,
  CASE WHEN dpd > 0 THEN replace({_bucket('dpd')}, 'd', 'open_') ELSE 'not_due' END, balance
FROM p WHERE due_date IS NOT NULL AND is_open""")
_MICRO = ["not_due", "prepaid_61_plus", "prepaid_31_60", "prepaid_1_30", "on_time"] + \
    [f"late_{b}" for b in ["1_30", "31_60", "61_90", "91_120", "121_150", "151_180", "181_360", "361_plus"]] + \
    [f"open_{b}" for b in ["1_30", "31_60", "61_90", "91_120", "121_150", "151_180", "181_360", "361_plus"]]
PAYMENT_WATERFALL = "WITH c AS (" + PAYMENT_COMPONENTS + "),\ng AS (SELECT cohort, macro, micro, sum(amount) AS amount " \
    "FROM c GROUP BY cohort, macro, micro)\nSELECT cohort, macro, micro, CAST(CASE " + " ".join(
        f"WHEN micro = '{m}' THEN {i}" for i, m in enumerate(_MICRO, start=1)) + \
    " END AS INTEGER) AS status_ord, amount, CASE WHEN sum(amount) OVER (PARTITION BY cohort) <> 0 THEN amount * 100.0 " \
    "/ sum(amount) OVER (PARTITION BY cohort) ELSE 0.0 END AS share_pct FROM g ORDER BY cohort, status_ord"


def _snapshots_sql(dates_sql: str) -> str:
    """Contract states at each date of `dates_sql` (a VALUES list of (idx, d))."""
    return with_base(f"""
, ds(idx, d) AS (VALUES {dates_sql}),
r AS (
  SELECT ds.idx, ds.d, p.contract_id,
    coalesce(p.pay_date <= ds.d, false) AS ip,
    CASE WHEN ip THEN p.paid ELSE 0.0 END AS pa,
    ip AND coalesce(pa >= p.curve - 0.05, false) AS st,
    CASE WHEN st THEN 0.0 ELSE greatest(p.face - pa, 0.0) END AS bal,
    CASE WHEN st THEN 0 ELSE ds.d - p.due_date END AS dd
  FROM p, ds WHERE p.due_date IS NOT NULL AND p.contract_id IS NOT NULL),
snap AS (SELECT idx, d AS snapshot_date, contract_id, CAST(max(dd) AS INTEGER) AS max_dpd, sum(bal) AS balance,
         {_bucket('max(dd)')} AS bucket FROM r WHERE bal > 0.01 GROUP BY idx, d, contract_id)""").replace(
        ")\n, ds(idx", "),\nds(idx")


_ROLL_DATES = ["2024-12-31", "2025-01-31", "2025-02-28", "2025-03-31", "2025-04-30", "2025-05-31", "2025-06-16"]
_ROLL_VALUES = ", ".join(f"({i}, DATE '{d}')" for i, d in enumerate(_ROLL_DATES))
CONTRACT_SNAPSHOTS = _snapshots_sql(_ROLL_VALUES) + \
    "\nSELECT snapshot_date, contract_id, max_dpd, balance, bucket FROM snap"
ROLL_TRANSITIONS = _snapshots_sql(_ROLL_VALUES) + """,
mv AS (
  SELECT a.idx, a.bucket AS from_bucket, coalesce(b.bucket, 'closed') AS to_bucket, a.balance
  FROM snap a LEFT JOIN snap b ON a.contract_id = b.contract_id AND b.idx = a.idx + 1
  WHERE a.idx < 6),
g AS (SELECT idx, from_bucket, to_bucket, sum(balance) AS amount FROM mv GROUP BY idx, from_bucket, to_bucket)
SELECT ds.d AS from_date, ds2.d AS to_date, from_bucket, to_bucket, amount,
  CASE WHEN sum(amount) OVER (PARTITION BY g.idx, from_bucket) > 0
       THEN amount * 100.0 / sum(amount) OVER (PARTITION BY g.idx, from_bucket) ELSE 0.0 END AS pct
FROM g JOIN ds ON ds.idx = g.idx JOIN ds ds2 ON ds2.idx = g.idx + 1"""
ROLL_TREND = "WITH t AS (" + ROLL_TRANSITIONS + """),
periods AS (SELECT DISTINCT from_date, to_date FROM t),
m(measure, a, b) AS (VALUES ('new_delinquency', 'current', 'd1_30'), ('roll_30_60', 'd1_30', 'd31_60'),
                            ('roll_60_90', 'd31_60', 'd61_90'), ('roll_90_120', 'd61_90', 'd91_120'))
SELECT periods.from_date, periods.to_date, m.measure,
  coalesce((SELECT sum(pct) FROM t WHERE t.from_date = periods.from_date AND t.to_date = periods.to_date
            AND t.from_bucket = m.a AND t.to_bucket = m.b), 0.0) AS pct
FROM periods, m"""
ROLL_MATRIX_LATEST = "WITH t AS (" + ROLL_TRANSITIONS + "),\nl AS (SELECT * FROM t WHERE to_date = " \
    "(SELECT max(to_date) FROM t))\nSELECT from_bucket, " + ", ".join(
        f"coalesce(sum(CASE WHEN to_bucket = '{b}' THEN pct END), 0.0) AS {b}" for b in ["closed"] + _BUCKETS) + \
    " FROM l GROUP BY from_bucket"
CURE_RATES = "WITH t AS (" + ROLL_TRANSITIONS + """)
SELECT from_date, to_date, from_bucket, sum(amount) AS start_balance,
  coalesce(sum(CASE WHEN to_bucket IN ('current', 'closed') THEN amount END), 0.0) AS cured,
  CASE WHEN sum(amount) > 0 THEN coalesce(sum(CASE WHEN to_bucket IN ('current', 'closed') THEN amount END), 0.0)
       * 100.0 / sum(amount) ELSE 0.0 END AS cure_pct
FROM t WHERE from_bucket <> 'current' GROUP BY from_date, to_date, from_bucket"""
_HISTORY_VALUES = "SELECT 0, DATE '2025-06-16'"
BALANCE_HISTORY = _snapshots_sql("(0, DATE '2025-06-16')").replace(
    "ds(idx, d) AS (VALUES (0, DATE '2025-06-16'))",
    "ds(idx, d) AS (SELECT 0, DATE '2025-06-16' UNION ALL SELECT 1, CAST(x AS DATE) FROM "
    "generate_series(DATE '2019-02-01', DATE '2025-06-01', INTERVAL 1 MONTH) g(x0), LATERAL (SELECT x0 - INTERVAL 1 DAY AS x))"
) + "\nSELECT snapshot_date, bucket, count(*) AS contracts, sum(balance) AS balance FROM snap GROUP BY snapshot_date, bucket"

# Vintage curves by brute force: every row of a cohort evaluated at every month.
_MOB = "((year({d}) - year(cohort)) * 12 + month({d}) - month(cohort))"
COLLECTION_CURVE = with_base(f"""
, rows AS (SELECT cohort, face, paid, is_paid, settled, {_MOB.format(d='due_date')} AS md,
                 {_MOB.format(d='pay_date')} AS mp FROM p WHERE cohort IS NOT NULL),
ends AS (SELECT cohort, least({_MOB.format(d=AS_OF)}, coalesce(max(md), 0)) AS e FROM rows GROUP BY cohort),
sp AS (SELECT cohort, m FROM ends, generate_series(0, CAST(e AS BIGINT)) g(m) WHERE e >= 0),
c AS (
  SELECT sp.cohort, sp.m,
    coalesce(sum(CASE WHEN r.is_paid AND r.mp >= 0 AND r.mp <= sp.m THEN r.paid END), 0.0) AS num,
    coalesce(sum(CASE WHEN r.md <= sp.m OR (r.md > sp.m AND r.settled AND r.mp >= 0 AND r.mp <= sp.m)
                      THEN r.face END), 0.0) AS den
  FROM sp JOIN rows r ON r.cohort = sp.cohort GROUP BY sp.cohort, sp.m)
SELECT cohort, CAST(m AS INTEGER) AS mob, num AS collected, den AS due_face, num * 100.0 / den AS pct
FROM c WHERE den > 0""").replace(")\n, rows AS", "),\nrows AS")


def _monthly(where: str) -> str:
    return with_base(f"""
, v AS (SELECT * FROM p WHERE due_date IS NOT NULL AND {where}),
months AS (
  SELECT c.cohort, CAST(x AS DATE) AS month, CAST(least(last_day(x), {AS_OF}) AS DATE) AS cut
  FROM (SELECT DISTINCT cohort FROM v) c,
       generate_series(CAST(c.cohort AS TIMESTAMP), CAST(date_trunc('month', {AS_OF}) AS TIMESTAMP), INTERVAL 1 MONTH) g(x)),
ev AS (
  SELECT m.cohort, m.month, v.contract_id, v.face,
    coalesce(v.pay_date <= m.cut, false) AS ip,
    CASE WHEN ip THEN v.paid ELSE 0.0 END AS pa,
    ip AND coalesce(pa >= v.curve - 0.05, false) AS st,
    CASE WHEN st THEN 0.0 ELSE greatest(v.face - pa, 0.0) END AS bal,
    CASE WHEN st THEN 0 ELSE m.cut - v.due_date END AS dd,
    (bal > 0.01 AND v.due_date <= m.cut AND dd > 90) AS trig
  FROM months m JOIN v ON v.cohort = m.cohort),
face AS (SELECT cohort, sum(face) AS face_total FROM v GROUP BY cohort)""").replace(")\n, v AS", "),\nv AS")


PAR_VINTAGE = _monthly("true") + """,
ct AS (SELECT cohort, month, contract_id, bool_or(trig) AS t, sum(bal) AS b FROM ev
       WHERE contract_id IS NOT NULL GROUP BY cohort, month, contract_id),
risk AS (SELECT cohort, month, sum(CASE WHEN t THEN b ELSE 0.0 END) AS at_risk FROM ct GROUP BY cohort, month),
allm AS (SELECT DISTINCT cohort, month FROM ev)
SELECT allm.cohort, allm.month,
  CAST((year(allm.month) - year(allm.cohort)) * 12 + month(allm.month) - month(allm.cohort) AS INTEGER) AS mob,
  coalesce(risk.at_risk, 0.0) AS at_risk, face.face_total,
  CASE WHEN face.face_total <> 0 THEN coalesce(risk.at_risk, 0.0) * 100.0 / face.face_total ELSE 0.0 END AS pct
FROM allm JOIN face ON face.cohort = allm.cohort
LEFT JOIN risk ON risk.cohort = allm.cohort AND risk.month = allm.month"""
PAR_VINTAGE_BY_PRODUCT = PAR_VINTAGE.replace(
    "WHERE (product IS NOT NULL OR NOT EXISTS (SELECT 1 FROM installments WHERE product IS NOT NULL))",
    "WHERE product = 'PAYROLL'")
BALANCE_VINTAGE = _monthly("true") + """
SELECT ev.cohort, ev.month,
  CAST((year(ev.month) - year(ev.cohort)) * 12 + month(ev.month) - month(ev.cohort) AS INTEGER) AS mob,
  sum(bal) AS open_balance, max(face.face_total) AS face_total,
  CASE WHEN max(face.face_total) <> 0 THEN sum(bal) * 100.0 / max(face.face_total) ELSE 0.0 END AS pct
FROM ev JOIN face ON face.cohort = ev.cohort GROUP BY ev.cohort, ev.month"""

TAPE_QUALITY_REPORT = """
WITH c AS (
  SELECT count(*) FILTER (WHERE contract_id IS NULL) AS null_contract_id,
    count(*) FILTER (WHERE installment_no IS NULL) AS null_installment_no,
    count(*) FILTER (WHERE orig_date IS NULL) AS null_orig_date,
    count(*) FILTER (WHERE due_date IS NULL) AS null_due_date,
    count(*) FILTER (WHERE product IS NULL) AS null_product,
    count(*) FILTER (WHERE client_id IS NULL) AS null_client_id,
    count(*) FILTER (WHERE pay_date < orig_date) AS pay_before_orig,
    count(*) FILTER (WHERE pay_date IS NULL AND paid > 0) AS paid_without_date,
    count(*) FILTER (WHERE rate > 1) AS rate_above_one,
    (SELECT count(*) FROM installments) - (SELECT count(*) FROM (SELECT DISTINCT contract_id, installment_no,
      orig_date, due_date, pay_date, face, paid, rate, disbursed, principal, product, client_id, sector, rating, state
      FROM installments) d) AS repeated_row
  FROM installments)
SELECT "check", CAST(failing_rows AS BIGINT) AS failing_rows FROM c
UNPIVOT (failing_rows FOR "check" IN (null_contract_id, null_installment_no, null_orig_date, null_due_date,
  null_product, null_client_id, pay_before_orig, paid_without_date, rate_above_one, repeated_row))"""
DUPLICATE_INSTALLMENTS = """
SELECT contract_id, installment_no, count(*) AS n_rows,
  count(DISTINCT (orig_date, due_date, pay_date, face, paid, rate, disbursed, principal, product, client_id, sector,
                  rating, state)) AS n_versions,
  min(row_seq) AS first_row_seq, max(row_seq) AS last_row_seq
FROM installments WHERE contract_id IS NOT NULL AND installment_no IS NOT NULL
GROUP BY contract_id, installment_no HAVING count(*) >= 2"""

PAYMENT_FEED_DEDUP = """
SELECT DISTINCT event_id, contract_id, installment_no, event_type, pay_date, amount, source, received_at
FROM payment_feed"""
PAYMENT_FEED_LATEST = "WITH d AS (" + PAYMENT_FEED_DEDUP + """),
r AS (SELECT d.*, row_number() OVER (PARTITION BY contract_id, installment_no
                                     ORDER BY received_at DESC, event_id DESC) AS rn,
             count(*) OVER (PARTITION BY contract_id, installment_no) AS n FROM d)
SELECT contract_id, installment_no, event_id, event_type,
  CASE WHEN event_type = 'reversed' THEN NULL ELSE pay_date END AS pay_date,
  CASE WHEN event_type = 'reversed' THEN 0.0 ELSE amount END AS paid_amount, received_at, n AS n_events
FROM r WHERE rn = 1"""
PAYMENT_FEED_UPSERT = "WITH l AS (" + PAYMENT_FEED_LATEST + """)
SELECT t.row_seq, t.contract_id, t.installment_no, t.orig_date, t.due_date,
  CASE WHEN l.contract_id IS NOT NULL THEN l.pay_date ELSE t.pay_date END AS pay_date,
  t.face, CASE WHEN l.contract_id IS NOT NULL THEN l.paid_amount ELSE t.paid END AS paid,
  t.rate, t.disbursed, t.principal, t.product, t.client_id, t.sector, t.rating, t.state
FROM installments t LEFT JOIN l ON t.contract_id = l.contract_id AND t.installment_no = l.installment_no"""
UNMATCHED_FEED_EVENTS = "WITH d AS (" + PAYMENT_FEED_DEDUP + """)
SELECT event_id, contract_id, installment_no, event_type, pay_date, amount, received_at FROM d
WHERE NOT EXISTS (SELECT 1 FROM installments t WHERE t.contract_id = d.contract_id
                  AND t.installment_no = d.installment_no)"""
LATE_FEED_EVENTS = "WITH d AS (" + PAYMENT_FEED_DEDUP + """)
SELECT event_id, contract_id, installment_no, pay_date, received_at,
  CAST(floor(epoch(received_at) / 86400.0 - epoch(CAST(pay_date AS TIMESTAMP)) / 86400.0) AS INTEGER) AS lag_days
FROM d WHERE pay_date IS NOT NULL AND
  floor(epoch(received_at) / 86400.0 - epoch(CAST(pay_date AS TIMESTAMP)) / 86400.0) > 30"""

BUILD_BUSINESS_CALENDAR = """
WITH hol AS (SELECT DISTINCT holiday AS d FROM holidays),
days AS (SELECT CAST(x AS DATE) AS day FROM generate_series(DATE '2010-01-01', DATE '2034-12-31', INTERVAL 1 DAY) g(x)),
f AS (SELECT day, isodow(day) <= 5 AND day NOT IN (SELECT d FROM hol) AS is_business_day FROM days)
SELECT day, is_business_day,
  CAST(coalesce(sum(CAST(is_business_day AS INTEGER)) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING
       AND 1 PRECEDING), 0) AS INTEGER) AS ordinal
FROM f"""

AGING_AFTER_FEED = "WITH " + base_for(PAYMENT_FEED_UPSERT, "2025-12-31").strip() + """
SELECT cohort, bucket, balance,
  CASE WHEN sum(balance) OVER (PARTITION BY cohort) <> 0
       THEN balance * 100.0 / sum(balance) OVER (PARTITION BY cohort) ELSE 0.0 END AS share_pct
FROM (SELECT cohort, contract_bucket AS bucket, sum(balance) AS balance FROM p GROUP BY cohort, contract_bucket) g"""


def _xirr(flows_sql: str, keys: list[str]) -> str:
    """Bisection XIRR per group of a (keys, offset, amount) flow query, as a recursive CTE."""
    k = ", ".join(keys)
    on = " AND ".join(f"f.{c} IS NOT DISTINCT FROM s.{c}" for c in keys)
    npv = lambda r: (f"(SELECT sum(f.amount / pow(1 + {r}, f.\"offset\" / 365.0)) FROM nz f WHERE {on})")
    return f"""WITH RECURSIVE fl AS ({flows_sql}),
nz AS (SELECT * FROM fl WHERE amount <> 0),
g AS (SELECT {k}, count(*) FILTER (WHERE amount <> 0) AS n, bool_or(amount > 0) FILTER (WHERE amount <> 0) AS pos,
             bool_or(amount < 0) FILTER (WHERE amount <> 0) AS neg FROM fl GROUP BY {k}),
ends AS (SELECT s.*, {npv('-0.999')} > 0 AS lo_pos, {npv('1000.0')} > 0 AS hi_pos FROM g s),
bis AS (
  SELECT {k}, lo_pos, 0 AS i, -0.999::DOUBLE AS lo, 1000.0::DOUBLE AS hi, 0.0::DOUBLE AS mid, false AS done
  FROM ends WHERE n > 0 AND pos AND neg
  UNION ALL
  SELECT {k}, lo_pos, i + 1, CASE WHEN abs(v) < 1e-5 THEN lo WHEN (v > 0) = lo_pos THEN m ELSE lo END,
         CASE WHEN abs(v) < 1e-5 THEN hi WHEN (v > 0) = lo_pos THEN hi ELSE m END, m, abs(v) < 1e-5
  FROM (SELECT s.*, (s.lo + s.hi) / 2 AS m, {npv('(s.lo + s.hi) / 2')} AS v FROM bis s WHERE NOT s.done AND s.i < 100) x
),
last AS (SELECT {k}, arg_max(mid, i) AS mid FROM bis GROUP BY {k})
SELECT {", ".join("e." + c for c in keys)},
  CASE WHEN e.n = 0 THEN 0.0 WHEN NOT coalesce(e.pos, false) THEN -1.0 WHEN NOT coalesce(e.neg, false) THEN 0.0
       ELSE l.mid END AS rate,
  CASE WHEN e.n = 0 THEN 'no_flows' WHEN NOT coalesce(e.pos, false) THEN 'no_inflow'
       WHEN NOT coalesce(e.neg, false) THEN 'no_outflow' WHEN e.lo_pos = e.hi_pos THEN 'unbracketed' ELSE 'ok' END AS status
FROM ends e LEFT JOIN last l ON {" AND ".join(f"l.{c} IS NOT DISTINCT FROM e.{c}" for c in keys)}"""


COHORT_XIRR = "SELECT cohort, rate * 100.0 AS xirr_pct, status FROM (" + _xirr(COHORT_CASHFLOWS, ["cohort"]) + ") x"
COHORT_XIRR_PROVISIONED = "SELECT cohort, rate * 100.0 AS xirr_pct, status FROM (" + _xirr(
    COHORT_CASHFLOWS.replace("WITH tv AS (" + TERMINAL_VALUE_HAIRCUT + ")",
                             "WITH tv AS (" + TERMINAL_VALUE_PROVISIONED + ")"), ["cohort"]) + ") x"

_CONTRACT_FLOWS = "WITH " + BASE.strip() + f""",
hd AS (SELECT contract_id, arg_min(orig_date, row_seq) AS o, arg_min(disbursed, row_seq) AS d,
              sum(residual_pv) AS rpv FROM p WHERE contract_id IS NOT NULL GROUP BY contract_id),
flows AS (
  SELECT contract_id, 0 AS "offset", -d AS amount FROM hd
  UNION ALL
  SELECT p.contract_id, CAST(greatest(1, p.pay_date - hd.o) AS INTEGER), p.paid FROM p JOIN hd
    ON p.contract_id = hd.contract_id WHERE p.is_paid AND p.pay_date >= hd.o
  UNION ALL
  SELECT contract_id, CAST(greatest(1, {AS_OF} - o) AS INTEGER), rpv FROM hd WHERE o IS NOT NULL)
SELECT contract_id, "offset", sum(amount) AS amount FROM flows GROUP BY contract_id, "offset\""""
CONTRACT_XIRR = "WITH x AS (" + _xirr(_CONTRACT_FLOWS, ["contract_id"]) + "), " + BASE.strip() + """,
hd AS (SELECT contract_id, arg_min(orig_date, row_seq) AS o FROM p WHERE contract_id IS NOT NULL GROUP BY contract_id)
SELECT hd.contract_id, CAST(date_trunc('month', hd.o) AS DATE) AS cohort, coalesce(x.rate, 0.0) * 100.0 AS xirr_pct,
  coalesce(x.status, 'no_flows') AS status FROM hd LEFT JOIN x ON x.contract_id = hd.contract_id"""

DAILY_COLLECTIONS = "WITH d AS (" + PAYMENT_FEED_DEDUP + """)
SELECT pay_date, source, count(*) AS events, sum(amount) AS amount FROM d WHERE event_type = 'paid'
GROUP BY pay_date, source"""

_STRESS_FLOWS = "WITH " + BASE.strip() + f""",
sc(haircut_pct) AS (VALUES (0.0), (10.0), (25.0), (50.0)),
t0 AS (SELECT cohort, min(orig_date) AS t0, sum(residual_pv) AS rpv FROM p GROUP BY cohort),
firsts AS (SELECT cohort, contract_id, arg_min(orig_date, row_seq) AS o, arg_min(disbursed, row_seq) AS d
           FROM p GROUP BY cohort, contract_id),
base AS (
  SELECT f.cohort, CAST(f.o - t0.t0 AS INTEGER) AS "offset", -f.d AS amount FROM firsts f JOIN t0 ON f.cohort = t0.cohort
  UNION ALL
  SELECT p.cohort, CAST(greatest(1, p.pay_date - t0.t0) AS INTEGER), p.paid FROM p JOIN t0 ON p.cohort = t0.cohort
  WHERE p.is_paid AND p.pay_date >= t0.t0),
flows AS (
  SELECT b.cohort, sc.haircut_pct, b."offset", b.amount FROM base b, sc
  UNION ALL
  SELECT t0.cohort, sc.haircut_pct, CAST(greatest(1, {AS_OF} - t0.t0) AS INTEGER), t0.rpv * (1 - sc.haircut_pct / 100.0)
  FROM t0, sc)
SELECT cohort, haircut_pct, "offset", sum(amount) AS amount FROM flows WHERE "offset" IS NOT NULL
GROUP BY cohort, haircut_pct, "offset\""""
HAIRCUT_STRESS_XIRR = "SELECT cohort, haircut_pct, rate * 100.0 AS xirr_pct, status FROM (" + _xirr(
    _STRESS_FLOWS, ["cohort", "haircut_pct"]) + ") x"

DELINQUENCY_BY_PRODUCT = with_base("""
SELECT product, count(DISTINCT contract_id) AS contracts, sum(balance) AS balance,
  coalesce(sum(CASE WHEN dpd > 0 THEN balance END), 0.0) AS overdue, sum(over_amount) AS over,
  CASE WHEN sum(balance) > 0 THEN coalesce(sum(CASE WHEN dpd > 0 THEN balance END), 0.0) * 100.0 / sum(balance)
       ELSE 0.0 END AS overdue_pct,
  CASE WHEN sum(balance) > 0 THEN sum(over_amount) * 100.0 / sum(balance) ELSE 0.0 END AS over_pct
FROM p WHERE product IS NOT NULL GROUP BY product""")

# Report name -> reference SQL.
REFERENCE_SQL = {
    "business_day_terms": BUSINESS_DAY_TERMS,
    "cohort_and_mob": COHORT_AND_MOB,
    "acquisition_value": ACQUISITION_VALUE,
    "curve_value": CURVE_VALUE,
    "installment_state": INSTALLMENT_STATE,
    "default_flags": DEFAULT_FLAGS,
    "contagion_flags": CONTAGION_FLAGS,
    "installment_bucket": INSTALLMENT_BUCKET,
    "contract_bucket": CONTRACT_BUCKET,
    "residual_pv": RESIDUAL_PV,
    "filter_portfolio": FILTER_PORTFOLIO,
    "filter_options": FILTER_OPTIONS,
    "aging_by_cohort": AGING_BY_COHORT,
    "aging_by_cohort_installment": AGING_BY_COHORT_INSTALLMENT,
    "aging_matrix": AGING_MATRIX,
    "aging_share_matrix": AGING_SHARE_MATRIX,
    "cohort_volumes": COHORT_VOLUMES,
    "originated_volume": ORIGINATED_VOLUME,
    "origination_summary": ORIGINATION_SUMMARY,
    "first_payment_default": FIRST_PAYMENT_DEFAULT,
    "payment_default_contract": PAYMENT_DEFAULT_CONTRACT,
    "early_default_rates": EARLY_DEFAULT_RATES,
    "early_default_rates_contract": EARLY_DEFAULT_RATES_CONTRACT,
    "over_loss_matured": OVER_LOSS_MATURED,
    "over_loss_diluted": OVER_LOSS_DILUTED,
    "default_vs_loss": DEFAULT_VS_LOSS,
    "discount_and_fines": DISCOUNT_AND_FINES,
    "prepayment_by_cohort": PREPAYMENT_BY_COHORT,
    "terminal_value_haircut": TERMINAL_VALUE_HAIRCUT,
    "terminal_value_provisioned": TERMINAL_VALUE_PROVISIONED,
    "provision_audit": PROVISION_AUDIT,
    "cohort_cashflows": COHORT_CASHFLOWS,
    "portfolio_kpis": PORTFOLIO_KPIS,
    "exposure_by_sector": EXPOSURE_BY_SECTOR,
    "exposure_by_rating": EXPOSURE_BY_RATING,
    "exposure_by_state": EXPOSURE_BY_STATE,
    "top_debtors": TOP_DEBTORS,
    "client_exposure": CLIENT_EXPOSURE,
    "payment_components": PAYMENT_COMPONENTS,
    "payment_waterfall": PAYMENT_WATERFALL,
    "contract_snapshots": CONTRACT_SNAPSHOTS,
    "roll_transitions": ROLL_TRANSITIONS,
    "roll_trend": ROLL_TREND,
    "roll_matrix_latest": ROLL_MATRIX_LATEST,
    "cure_rates": CURE_RATES,
    "balance_history": BALANCE_HISTORY,
    "collection_curve": COLLECTION_CURVE,
    "par_vintage": PAR_VINTAGE,
    "par_vintage_by_product": PAR_VINTAGE_BY_PRODUCT,
    "balance_vintage": BALANCE_VINTAGE,
    "tape_quality_report": TAPE_QUALITY_REPORT,
    "duplicate_installments": DUPLICATE_INSTALLMENTS,
    "payment_feed_dedup": PAYMENT_FEED_DEDUP,
    "payment_feed_latest": PAYMENT_FEED_LATEST,
    "payment_feed_upsert": PAYMENT_FEED_UPSERT,
    "unmatched_feed_events": UNMATCHED_FEED_EVENTS,
    "late_feed_events": LATE_FEED_EVENTS,
    "build_business_calendar": BUILD_BUSINESS_CALENDAR,
    "aging_after_feed": AGING_AFTER_FEED,
    "cohort_xirr": COHORT_XIRR,
    "cohort_xirr_provisioned": COHORT_XIRR_PROVISIONED,
    "contract_xirr": CONTRACT_XIRR,
    "haircut_stress_xirr": HAIRCUT_STRESS_XIRR,
    "delinquency_by_product": DELINQUENCY_BY_PRODUCT,
}


# --- raw tape files -------------------------------------------------------------------------------
# Fields are extracted with one pattern match per field after prefixing the
# separator (a different method from the Spark side, which splits on separators
# followed by an even number of quotes).


def _fields(text: str, sep: str) -> str:
    return (f"CASE WHEN {sep} = ';' THEN regexp_extract_all(';' || {text}, ';(\"(?:[^\"]|\"\")*\"|[^;]*)', 1) "
            f"ELSE regexp_extract_all(',' || {text}, ',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1) END")


def _unquote(f: str) -> str:
    return (f"(CASE WHEN length({f}) >= 2 AND starts_with({f}, '\"') AND ends_with({f}, '\"') "
            f"THEN replace(substr({f}, 2, length({f}) - 2), '\"\"', '\"') ELSE {f} END)")


_ALIAS_CASE = ("CASE upper_name WHEN 'CCB_NUMEROCCB' THEN 'ID_CONTRATO' WHEN 'PROPOSTA_ID' THEN 'ID_CONTRATO' "
               "WHEN 'DATA_AVERBACAO' THEN 'DATA_ORIGINACAO' WHEN 'VALOR_DA_PARCELA' THEN 'FACE_PARCELA' "
               "WHEN 'TX_JUROS_MES' THEN 'TAXA_CONTRATO' WHEN 'PRINCIPAL_CONTRATO' THEN 'VALOR_DESEMBOLSO' "
               "ELSE upper_name END")

_LINES_BASE = f"""
hstat AS (SELECT file_name, min(line_no) AS header_line_no, count(*) FILTER (WHERE text <> '') AS non_empty
          FROM tape_lines GROUP BY file_name),
hdr0 AS (
  SELECT h.file_name, h.header_line_no, h.non_empty, l.text AS raw_header,
    CASE WHEN starts_with(l.text, chr(65279)) THEN substr(l.text, 2) ELSE l.text END AS header
  FROM hstat h JOIN tape_lines l ON l.file_name = h.file_name AND l.line_no = h.header_line_no),
hdr AS (
  SELECT *, CASE WHEN len({_fields('header', "';'")}) > 1 THEN ';' ELSE ',' END AS separator FROM hdr0),
hdr2 AS (
  SELECT *, len({_fields('header', 'separator')}) AS n_columns,
    non_empty - CASE WHEN raw_header <> '' THEN 1 ELSE 0 END AS n_data_lines FROM hdr),
hf AS (
  SELECT file_name, CAST(generate_subscripts(fl, 1) AS INTEGER) AS position, unnest(fl) AS field
  FROM (SELECT file_name, {_fields('header', 'separator')} AS fl FROM hdr2) x),
hn0 AS (SELECT file_name, position, {_unquote('field')} AS raw_name FROM hf),
hn1 AS (SELECT *, upper(regexp_replace(raw_name, '^\\s+|\\s+$', '', 'g')) AS upper_name FROM hn0),
hn AS (SELECT *, {_ALIAS_CASE} AS name FROM hn1),
heads AS (SELECT *, position = min(position) OVER (PARTITION BY file_name, name) AS kept FROM hn),
split AS (
  SELECT l.line_id, l.file_name, l.line_no, h.n_columns, {_fields('l.text', 'h.separator')} AS fields
  FROM tape_lines l JOIN hdr2 h ON l.file_name = h.file_name
  WHERE l.line_no <> h.header_line_no AND l.text <> ''),
kept AS (SELECT * FROM split WHERE len(fields) <= n_columns)
"""


def _raw(name: str) -> str:
    pos = f"(SELECT min(position) FROM heads x WHERE x.file_name = k.file_name AND x.name = '{name}' AND x.kept)"
    f = f"(CASE WHEN {pos} <= len(k.fields) THEN k.fields[{pos}] END)"
    return _unquote(f)


def _number_sql(raw: str) -> str:
    s = f"replace(regexp_replace({raw}, '\\s', '', 'g'), '%', '')"
    lc = f"(CASE WHEN strpos({s}, ',') = 0 THEN 0 ELSE length({s}) - strpos(reverse({s}), ',') + 1 END)"
    ld = f"(CASE WHEN strpos({s}, '.') = 0 THEN 0 ELSE length({s}) - strpos(reverse({s}), '.') + 1 END)"
    nc = f"(length({s}) - length(replace({s}, ',', '')))"
    nd = f"(length({s}) - length(replace({s}, '.', '')))"
    norm = (f"(CASE WHEN {lc} > 0 AND {ld} > 0 THEN (CASE WHEN {lc} > {ld} THEN replace(replace({s}, '.', ''), ',', '.') "
            f"ELSE replace({s}, ',', '') END) WHEN {lc} > 0 THEN (CASE WHEN {nc} > 1 THEN replace({s}, ',', '') "
            f"ELSE replace({s}, ',', '.') END) WHEN {ld} > 0 THEN (CASE WHEN {nd} > 1 THEN replace({s}, '.', '') "
            f"ELSE {s} END) ELSE {s} END)")
    num = (f"(CASE WHEN regexp_full_match({norm}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
           f"THEN TRY_CAST({norm} AS DOUBLE) END)")
    val = f"(CASE WHEN contains({raw}, '%') THEN {num} / 100.0 ELSE {num} END)"
    return f"(CASE WHEN isfinite({val}) THEN {val} END)"


def _amount_sql(raw: str) -> str:
    return f"coalesce({_number_sql(raw)}, 0.0)"


def _date_sql(raw: str) -> str:
    s = f"regexp_replace({raw}, '^\\s+|\\s+$', '', 'g')"
    dm = "'^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})( .*)?$'"
    ym = "'^([0-9]{4})-([0-9]{2})-([0-9]{2})( .*)?$'"
    iso = (f"(CASE WHEN regexp_matches({s}, {dm}) THEN regexp_extract({s}, {dm}, 3) || '-' || "
           f"regexp_extract({s}, {dm}, 2) || '-' || regexp_extract({s}, {dm}, 1) "
           f"WHEN regexp_matches({s}, {ym}) THEN regexp_extract({s}, {ym}, 1) || '-' || "
           f"regexp_extract({s}, {ym}, 2) || '-' || regexp_extract({s}, {ym}, 3) END)")
    return f"CAST(try_strptime({iso}, '%Y-%m-%d') AS DATE)"


def _inst_sql(raw: str) -> str:
    d = f"regexp_extract({raw}, '([0-9]+)', 1)"
    return f"(CASE WHEN {d} <> '' THEN TRY_CAST({d} AS INTEGER) END)"


_RAW_HEADER = {"contract_id": "ID_CONTRATO", "installment_no": "NUMERO_PARCELA", "orig_date": "DATA_ORIGINACAO",
               "due_date": "DATA_VENCIMENTO", "pay_date": "DATA_PAGAMENTO", "face": "FACE_PARCELA",
               "paid": "VALOR_PAGO", "rate": "TAXA_CONTRATO", "disbursed": "VALOR_DESEMBOLSO",
               "principal": "PRINCIPAL_PARCELA", "product": "TIPO_PRODUTO", "client_id": "ID_CLIENTE",
               "sector": "SETOR", "rating": "RATING", "state": "UF_ORIGINACAO"}
_RAWS = "raws AS (SELECT k.line_id, " + ", ".join(f"{_raw(h)} AS raw_{c}" for c, h in _RAW_HEADER.items()) + \
    " FROM kept k)"

DETECT_SEPARATOR = "WITH " + _LINES_BASE.strip() + """
SELECT file_name, separator, CAST(n_columns AS INTEGER) AS n_columns, CAST(n_data_lines AS BIGINT) AS n_data_lines
FROM hdr2"""
NORMALIZE_HEADERS = "WITH " + _LINES_BASE.strip() + """
SELECT file_name, position, raw_name, upper_name, name, kept FROM heads"""
QUARANTINE_BAD_LINES = "WITH " + _LINES_BASE.strip() + """
SELECT line_id, file_name, line_no, CAST(len(fields) AS INTEGER) AS n_fields, CAST(n_columns AS INTEGER) AS n_header
FROM split WHERE len(fields) > n_columns"""
PARSE_INSTALLMENT_NO = "WITH " + _LINES_BASE.strip() + ",\n" + _RAWS + f"""
SELECT line_id, raw_installment_no AS raw, {_inst_sql('raw_installment_no')} AS installment_no FROM raws"""
PARSE_AMOUNTS = "WITH " + _LINES_BASE.strip() + ",\n" + _RAWS + "\n" + "\nUNION ALL\n".join(
    f"SELECT line_id, '{c}' AS field, raw_{c} AS raw, {_amount_sql('raw_' + c)} AS value FROM raws"
    for c in ["face", "paid", "rate", "disbursed", "principal"])
PARSE_DATES = "WITH " + _LINES_BASE.strip() + ",\n" + _RAWS + "\n" + "\nUNION ALL\n".join(
    f"SELECT line_id, '{c}' AS field, raw_{c} AS raw, {_date_sql('raw_' + c)} AS value FROM raws"
    for c in ["orig_date", "due_date", "pay_date"])
INGEST_TAPE_FILES = "WITH " + _LINES_BASE.strip() + ",\n" + _RAWS + "\nSELECT line_id AS row_seq, " + ", ".join(
    (f"nullif(raw_{c}, '') AS {c}" if c in ("contract_id", "product", "client_id", "sector", "rating", "state") else
     f"{_inst_sql('raw_' + c)} AS {c}" if c == "installment_no" else
     f"{_date_sql('raw_' + c)} AS {c}" if c in ("orig_date", "due_date", "pay_date") else
     f"{_amount_sql('raw_' + c)} AS {c}") for c in _RAW_HEADER) + " FROM raws"

REFERENCE_SQL.update({
    "detect_separator": DETECT_SEPARATOR,
    "normalize_headers": NORMALIZE_HEADERS,
    "quarantine_bad_lines": QUARANTINE_BAD_LINES,
    "parse_installment_no": PARSE_INSTALLMENT_NO,
    "parse_amounts": PARSE_AMOUNTS,
    "parse_dates": PARSE_DATES,
    "ingest_tape_files": INGEST_TAPE_FILES,
})


# --- balances over time ---------------------------------------------------------------------------

def _balance_at(d: str) -> str:
    """Balance of a row of `e` or `p` on a date."""
    paid = f"coalesce(pay_date <= {d}, false)"
    amount = f"(CASE WHEN {paid} THEN paid ELSE 0.0 END)"
    return (f"(CASE WHEN {paid} AND coalesce({amount} >= curve - 0.05, false) THEN 0.0 "
            f"ELSE greatest(face - {amount}, 0.0) END)")


def _since_origination(value: str, d: str) -> str:
    return f"(CASE WHEN coalesce(orig_date > {d}, false) THEN 0.0 ELSE {value} END)"


_PAID_AT = "(CASE WHEN coalesce(pay_date <= {d}, false) THEN paid ELSE 0.0 END)"
BALANCE_MOVEMENT = with_base(f"""
SELECT from_date, to_date, sum(o) AS opening, sum(n) AS originated, sum(c) AS collected,
  sum(CASE WHEN cl - o - n + c > 0 THEN cl - o - n + c ELSE 0.0 END) AS fines,
  sum(CASE WHEN cl - o - n + c < 0 THEN -(cl - o - n + c) ELSE 0.0 END) AS discounts, sum(cl) AS closing
FROM (
  SELECT from_date, to_date, {_since_origination(_balance_at('from_date'), 'from_date')} AS o,
    {_since_origination(_balance_at('to_date'), 'to_date')} AS cl,
    CASE WHEN orig_date > from_date AND orig_date <= to_date THEN face ELSE 0.0 END AS n,
    {_since_origination(_PAID_AT.format(d='to_date'), 'to_date')}
      - {_since_origination(_PAID_AT.format(d='from_date'), 'from_date')} AS c
  FROM p, (VALUES (DATE '2024-12-31', DATE '2025-01-31'), (DATE '2025-01-31', DATE '2025-02-28'),
    (DATE '2025-02-28', DATE '2025-03-31'), (DATE '2025-03-31', DATE '2025-04-30'),
    (DATE '2025-04-30', DATE '2025-05-31'), (DATE '2025-05-31', {AS_OF})) v(from_date, to_date)) x
GROUP BY from_date, to_date""")

# The whole state a year earlier comes from the base chain at that date.
_YEAR_BEFORE = "DATE '2024-06-16'"
PROVISION_BACKTEST = "SELECT b.contract_bucket, start_balance, lost, " \
    "CASE WHEN start_balance <> 0 THEN 100.0 * lost / start_balance ELSE 0.0 END AS loss_pct, " \
    "coalesce(v.provision_pct, 100.0) AS provision_pct, " \
    "lost - start_balance * coalesce(v.provision_pct, 100.0) / 100.0 AS shortfall FROM (" \
    "SELECT a.contract_bucket, sum(a.balance) AS start_balance, sum(z.over_amount) AS lost FROM (" + \
    with_base("SELECT * FROM p").replace(AS_OF, _YEAR_BEFORE) + ") a JOIN (" + with_base("SELECT row_seq, over_amount FROM p") + \
    f") z ON a.row_seq = z.row_seq WHERE a.orig_date <= {_YEAR_BEFORE} GROUP BY a.contract_bucket) b " \
    "LEFT JOIN provisions v ON v.bucket = b.contract_bucket"

CASH_FORECAST = with_base(f"""
SELECT CAST(date_trunc('month', due_date) AS DATE) AS month, sum(balance) AS scheduled,
  sum(balance * (1 - coalesce(v.provision_pct, 100.0) / 100.0)) AS expected,
  sum(residual_pv * (1 - coalesce(v.provision_pct, 100.0) / 100.0)) AS expected_pv
FROM p LEFT JOIN provisions v ON v.bucket = p.contract_bucket
WHERE is_open AND due_date > {AS_OF} GROUP BY 1""")

# --- uploads and curation -------------------------------------------------------------------------

_FILLED = "regexp_matches(coalesce({0}, ''), '\\S')"
_lost = lambda columns, value: " + ".join(
    f"CAST({_FILLED.format('raw_' + c)} AND {value('raw_' + c)} IS NULL AS INTEGER)" for c in columns)
UPLOAD_RECONCILIATION = "WITH " + _LINES_BASE.strip() + ",\n" + _RAWS + f""",
loaded AS (
  SELECT k.file_name, count(*) AS n, sum({_lost(["face", "paid", "rate", "disbursed", "principal"], _number_sql)}) AS amounts,
    sum({_lost(["orig_date", "due_date", "pay_date"], _date_sql)}) AS dates, sum({_lost(["installment_no"], _inst_sql)}) AS numbers,
    sum({_amount_sql('raw_face')}) AS face_total, sum({_amount_sql('raw_paid')}) AS paid_total
  FROM raws JOIN kept k ON k.line_id = raws.line_id GROUP BY k.file_name)
SELECT l.file_name, count(*) AS lines,
  count(*) FILTER (WHERE text = '' AND line_no <> h.header_line_no) AS empty_lines,
  (SELECT count(*) FROM split s WHERE s.file_name = l.file_name AND len(s.fields) > s.n_columns) AS dropped_lines,
  coalesce(any_value(n), 0) AS loaded_lines, coalesce(any_value(amounts), 0) AS lost_amounts,
  coalesce(any_value(dates), 0) AS lost_dates, coalesce(any_value(numbers), 0) AS lost_numbers,
  coalesce(any_value(face_total), 0.0) AS face_total, coalesce(any_value(paid_total), 0.0) AS paid_total
FROM tape_lines l JOIN hdr2 h ON h.file_name = l.file_name LEFT JOIN loaded d ON d.file_name = l.file_name
GROUP BY l.file_name"""

_TRIM = "regexp_replace({0}, '^\\s+|\\s+$', '', 'g')"
CURATED_TAPE = f"""
WITH clean AS (
  SELECT * REPLACE (upper({_TRIM.format('product')}) AS product, {_TRIM.format('client_id')} AS client_id,
    nfc_normalize({_TRIM.format('sector')}) AS sector) FROM installments),
firsts AS (
  SELECT * FROM clean QUALIFY row_number() OVER (PARTITION BY {', '.join(TAPE_COLUMNS[1:])} ORDER BY row_seq) = 1)
SELECT * FROM firsts
QUALIFY contract_id IS NULL OR installment_no IS NULL
  OR row_seq = max(row_seq) OVER (PARTITION BY contract_id, installment_no)"""

# Early default against loss for payroll and vehicle loans of 2023 and 2024, in the contract view.
_CONSUMER_BASE = (_BASE_TEMPLATE.replace("coalesce(dpd > 15, false)", "coalesce(dpd > 30, false)")
                  .replace("coalesce(dpd > 90, false)", "coalesce(dpd > 60, false)"))
CONSUMER_RISK_RUN = "WITH " + _CONSUMER_BASE.strip() + f""",
q AS (SELECT *, sum(face) OVER (PARTITION BY contract_id) AS contract_face FROM s
      WHERE product IN ('PAYROLL', 'VEHICLE') AND cohort BETWEEN DATE '2023-01-01' AND DATE '2024-12-01'),
f AS (SELECT cohort, sum(CASE WHEN contract_id IS NOT NULL THEN contract_face END) AS base,
        sum(CASE WHEN is_default AND contract_id IS NOT NULL THEN contract_face END) AS bad
      FROM q WHERE installment_no = 1 AND due_date <= {AS_OF} GROUP BY cohort),
m AS (SELECT cohort, sum(over_amount) AS o, sum(face) AS f FROM q WHERE {AS_OF} - due_date >= 60 GROUP BY cohort),
d AS (SELECT cohort, sum(over_amount) AS o, sum(face) AS f FROM q GROUP BY cohort)
SELECT f.cohort, CASE WHEN base > 0 THEN coalesce(bad, 0) * 100.0 / base ELSE 0.0 END AS fpd_pct,
  m.o AS matured_over, m.f AS matured_face, CASE WHEN m.f > 0 THEN m.o * 100.0 / m.f WHEN m.f IS NOT NULL THEN 0.0 END AS matured_pct,
  d.o AS diluted_over, d.f AS diluted_face, CASE WHEN d.f > 0 THEN d.o * 100.0 / d.f ELSE 0.0 END AS diluted_pct
FROM f LEFT JOIN m ON m.cohort = f.cohort JOIN d ON d.cohort = f.cohort"""

# --- yields side by side --------------------------------------------------------------------------

COHORT_YIELD = f"""
SELECT v.cohort, face_total, acquisition_total, h.terminal_value AS tv_haircut, xh.xirr_pct AS xirr_haircut_pct,
  xh.status AS status_haircut, r.terminal_value AS tv_provisioned, xp.xirr_pct AS xirr_provisioned_pct, xp.status AS status_provisioned
FROM ({COHORT_VOLUMES}) v LEFT JOIN ({TERMINAL_VALUE_HAIRCUT}) h ON h.cohort = v.cohort
LEFT JOIN ({TERMINAL_VALUE_PROVISIONED}) r ON r.cohort = v.cohort
LEFT JOIN ({COHORT_XIRR}) xh ON xh.cohort = v.cohort LEFT JOIN ({COHORT_XIRR_PROVISIONED}) xp ON xp.cohort = v.cohort"""

# The same for payroll and vehicle loans of 2022 and 2023 at the end of 2024, under provision rates of its own.
_DEFAULT_SELECTION = BASE[BASE.rindex("  WHERE (product IS NOT NULL"):BASE.rindex(")")]
CONSUMER_YIELD_RUN = (
    COHORT_YIELD.replace(_DEFAULT_SELECTION, """  WHERE product IN ('PAYROLL', 'VEHICLE')
    AND cohort BETWEEN DATE '2022-01-01' AND DATE '2023-12-01'
""").replace(AS_OF, "DATE '2024-12-31'").replace("FROM provisions v", """FROM (VALUES ('current', 0.5), ('d1_30', 5), ('d31_60', 15),
  ('d61_90', 30), ('d91_120', 50), ('d121_150', 70), ('d151_180', 85), ('d181_360', 95), ('d361_plus', 100)) v(bucket, provision_pct)"""))

# --- recoveries, projected collections and restated month-ends ------------------------------------


def _balance_at(d: str) -> str:
    paid = f"coalesce(pay_date <= {d}, false)"
    return (f"(CASE WHEN {paid} AND paid >= curve - 0.05 THEN 0.0 "
            f"ELSE greatest(face - CASE WHEN {paid} THEN paid ELSE 0.0 END, 0.0) END)")


RECOVERY_AFTER_DEFAULT = with_base(f"""
, r AS (SELECT * FROM p WHERE contract_id IS NOT NULL AND due_date IS NOT NULL),
f AS (SELECT contract_id, min(due_date + 91) AS d FROM r
      WHERE due_date + 91 <= {AS_OF} AND {_balance_at('(due_date + 91)')} > 0.01 GROUP BY contract_id),
g AS (SELECT CAST(date_trunc('month', d) AS DATE) AS default_month, f.d, r.* FROM r JOIN f USING (contract_id)),
t AS (SELECT default_month, count(DISTINCT contract_id) AS contracts, sum({_balance_at('d')}) AS exposure
      FROM g GROUP BY default_month),
m AS (SELECT t.*, CAST(k AS INTEGER) AS m FROM t, generate_series(0, 400) s(k)
      WHERE default_month + to_months(CAST(k AS INTEGER)) <= {AS_OF})
SELECT *, recovered * 100.0 / exposure AS pct FROM (SELECT m.default_month, m.m, m.contracts, m.exposure,
  coalesce((SELECT sum(paid) FROM g WHERE g.default_month = m.default_month AND pay_date > d AND pay_date <= {AS_OF}
            AND pay_date < m.default_month + to_months(m.m + 1)), 0.0) AS recovered FROM m) x""")

COLLECTION_PROJECTION = with_base("""
, c AS (SELECT cohort, sum(face) AS face, (2025 - year(cohort)) * 12 + 5 - month(cohort) AS age
        FROM p WHERE cohort <= DATE '2025-05-01' GROUP BY cohort HAVING sum(face) > 0),
k AS (SELECT CAST(x AS INTEGER) AS k FROM generate_series(0, (SELECT max(age) FROM c)) s(x)),
step AS (SELECT c.cohort, c.face, c.age, k.k, coalesce((SELECT sum(paid) FROM p WHERE p.cohort = c.cohort AND is_paid
           AND (year(pay_date) - year(p.cohort)) * 12 + month(pay_date) - month(p.cohort) = k.k), 0.0) AS paid
         FROM c, k WHERE k.k <= c.age),
typical AS (SELECT k, sum(paid) / sum(face) AS share FROM step GROUP BY k)
SELECT c.cohort, k.k AS mob, k.k > c.age AS projected, 100.0 * (
    coalesce((SELECT sum(paid / face) FROM step WHERE step.cohort = c.cohort AND step.k <= k.k), 0.0)
    + coalesce((SELECT sum(share) FROM typical WHERE typical.k > c.age AND typical.k <= k.k), 0.0)) AS pct
FROM c, k""")


def _arrears(month_end: str, column: str, feed: str) -> str:
    """Balance per contract bucket at a month-end on the tape with the events of `feed`."""
    other = "restated" if column == "reported" else "reported"
    merged = PAYMENT_FEED_UPSERT.replace("FROM payment_feed", f"FROM {feed}")
    return (f"SELECT DATE '{month_end}' AS month_end, contract_bucket, balance AS {column}, 0.0 AS {other} FROM ("
            f"WITH {base_for(merged, month_end).strip()} SELECT contract_bucket, balance FROM p)")


RESTATED_MONTH_ENDS = "SELECT month_end, contract_bucket, sum(reported) AS reported, sum(restated) AS restated FROM (" + \
    " UNION ALL BY NAME ".join(
        _arrears(d, "reported", f"(SELECT * FROM payment_feed WHERE epoch(received_at) < epoch(DATE '{d}' + 1))")
        + " UNION ALL BY NAME " + _arrears(d, "restated", "payment_feed")
        for d in ("2025-10-31", "2025-11-30", "2025-12-31")) + ") x GROUP BY month_end, contract_bucket"

# Per day of the feed: each installment's payment before and after that day's events.
STORED_TAPE_DAILY_UPDATE = "WITH d AS (SELECT *, CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS received_on FROM (" + \
    PAYMENT_FEED_DEDUP + """) e),
last AS (SELECT *, CASE WHEN event_type = 'reversed' THEN 0.0 ELSE amount END AS new_paid,
           CASE WHEN event_type = 'reversed' THEN NULL ELSE pay_date END AS new_date FROM d
         QUALIFY row_number() OVER (PARTITION BY received_on, contract_id, installment_no ORDER BY received_at DESC, event_id DESC) = 1),
versions AS (
  SELECT row_seq, received_on, new_date, new_paid FROM installments t JOIN last USING (contract_id, installment_no)
  UNION ALL SELECT row_seq, DATE '1900-01-01', pay_date, paid FROM installments),
steps AS (SELECT *, lag(new_date) OVER w AS old_date, lag(new_paid) OVER w AS old_paid FROM versions
          WINDOW w AS (PARTITION BY row_seq ORDER BY received_on)),
changed AS (SELECT received_on, count(*) AS n, sum(new_paid - old_paid) AS paid_change FROM steps
            WHERE received_on > DATE '1900-01-01' AND (new_date IS DISTINCT FROM old_date OR new_paid IS DISTINCT FROM old_paid)
            GROUP BY received_on)
SELECT d.received_on, count(*) AS events,
  count(*) FILTER (NOT EXISTS (SELECT 1 FROM installments t WHERE t.contract_id = d.contract_id
                               AND t.installment_no = d.installment_no)) AS unmatched,
  coalesce(any_value(n), 0) AS changed_rows, coalesce(any_value(paid_change), 0.0) AS paid_change
FROM d LEFT JOIN changed ON changed.received_on = d.received_on GROUP BY d.received_on"""

REFERENCE_SQL.update({
    "recovery_after_default": RECOVERY_AFTER_DEFAULT,
    "collection_projection": COLLECTION_PROJECTION,
    "restated_month_ends": RESTATED_MONTH_ENDS,
    "stored_tape_daily_update": STORED_TAPE_DAILY_UPDATE,
    "cohort_yield_report": COHORT_YIELD,
    "consumer_yield_run": CONSUMER_YIELD_RUN,
    "balance_movement": BALANCE_MOVEMENT,
    "provision_backtest": PROVISION_BACKTEST,
    "cash_forecast": CASH_FORECAST,
    "upload_reconciliation": UPLOAD_RECONCILIATION,
    "curated_tape": CURATED_TAPE,
    "consumer_risk_run": CONSUMER_RISK_RUN,
})
