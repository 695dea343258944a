"""Column names, table schemas and the fixed label lists used across reports."""

from __future__ import annotations

from pyspark.sql import types as T

# Clean installment tape, one row per installment as delivered.
TAPE_COLUMNS = [
    "row_seq", "contract_id", "installment_no", "orig_date", "due_date", "pay_date",
    "face", "paid", "rate", "disbursed", "principal",
    "product", "client_id", "sector", "rating", "state",
]

TAPE_SCHEMA = T.StructType([
    T.StructField("row_seq", T.LongType()),
    T.StructField("contract_id", T.StringType()),
    T.StructField("installment_no", T.IntegerType()),
    T.StructField("orig_date", T.DateType()),
    T.StructField("due_date", T.DateType()),
    T.StructField("pay_date", T.DateType()),
    T.StructField("face", T.DoubleType()),
    T.StructField("paid", T.DoubleType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("disbursed", T.DoubleType()),
    T.StructField("principal", T.DoubleType()),
    T.StructField("product", T.StringType()),
    T.StructField("client_id", T.StringType()),
    T.StructField("sector", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("state", T.StringType()),
])

MONEY_COLUMNS = ["face", "paid", "rate", "disbursed", "principal"]

# Aging buckets by days past due, closed on the right, in ordinal order 0..8.
BUCKETS = ["current", "d1_30", "d31_60", "d61_90", "d91_120",
           "d121_150", "d151_180", "d181_360", "d361_plus"]
# Upper dpd bound of each bucket but the last (closed on the right).
BUCKET_UPPER = [0, 30, 60, 90, 120, 150, 180, 360]
UNKNOWN_BUCKET = "unknown"
CLOSED_BUCKET = "closed"

# Default provision rate (percent) per bucket when the caller gives no table.
DEFAULT_PROVISIONS = {
    "current": 0.5, "d1_30": 5.0, "d31_60": 15.0, "d61_90": 30.0, "d91_120": 50.0,
    "d121_150": 70.0, "d151_180": 85.0, "d181_360": 95.0, "d361_plus": 100.0,
}

# Payment waterfall: macro statuses and the 21 micro statuses in display order.
LATE_BANDS = ["1_30", "31_60", "61_90", "91_120", "121_150", "151_180", "181_360", "361_plus"]
WATERFALL_MICRO = (
    ["not_due", "prepaid_61_plus", "prepaid_31_60", "prepaid_1_30", "on_time"]
    + [f"late_{b}" for b in LATE_BANDS]
    + [f"open_{b}" for b in LATE_BANDS]
)
WATERFALL_MACRO = ["not_due", "prepaid", "on_time", "paid_late", "overdue"]

# Canonical raw tape headers and the aliases the loader accepts for them.
HEADER_ALIASES = {
    "CCB_NUMEROCCB": "ID_CONTRATO",
    "PROPOSTA_ID": "ID_CONTRATO",
    "DATA_AVERBACAO": "DATA_ORIGINACAO",
    "VALOR_DA_PARCELA": "FACE_PARCELA",
    "TX_JUROS_MES": "TAXA_CONTRATO",
    "PRINCIPAL_CONTRATO": "VALOR_DESEMBOLSO",
}

# Canonical raw header of each clean tape column.
RAW_HEADER_OF = {
    "contract_id": "ID_CONTRATO",
    "installment_no": "NUMERO_PARCELA",
    "orig_date": "DATA_ORIGINACAO",
    "due_date": "DATA_VENCIMENTO",
    "pay_date": "DATA_PAGAMENTO",
    "face": "FACE_PARCELA",
    "paid": "VALOR_PAGO",
    "rate": "TAXA_CONTRATO",
    "disbursed": "VALOR_DESEMBOLSO",
    "principal": "PRINCIPAL_PARCELA",
    "product": "TIPO_PRODUTO",
    "client_id": "ID_CLIENTE",
    "sector": "SETOR",
    "rating": "RATING",
    "state": "UF_ORIGINACAO",
}
TEXT_COLUMNS = ["contract_id", "product", "client_id", "sector", "rating", "state"]
DATE_COLUMNS = ["orig_date", "due_date", "pay_date"]

# Business-day conventions.
BUSINESS_DAYS_PER_MONTH = 21
DAYS_PER_YEAR = 365
SETTLEMENT_TOLERANCE = 0.05
OPEN_THRESHOLD = 0.01
CALENDAR_START = "2010-01-01"
CALENDAR_END = "2034-12-31"
