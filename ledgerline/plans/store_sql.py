"""DuckDB statements stating what the store cleaning jobs return.

``TYPED_CTE`` applies the typing rules (trim, blank is missing, strict int, plain decimal,
``M/d/yyyy H:mm``) and the quarantine rule; later statements build on it.
"""

from __future__ import annotations

from ledgerline.functions.text import WHITE_SPACE
from ledgerline.sources.schemas import STORE_SALES_RAW_COLUMNS

_INT = r"[+-]?[0-9]+"
_DEC = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"
_MDY = r"[1-9][0-9]?/[1-9][0-9]?/[0-9]{4} (0|[1-9][0-9]?):[0-9]{2}"
_TYPES = {
    "ordernumber": "int", "quantityordered": "int", "priceeach": "double", "orderlinenumber": "int",
    "sales": "double", "orderdate": "ts", "msrp": "int",
}


def _parse(c: str, kind: str) -> str:
    t = f"trim({c}, '{WHITE_SPACE}')"
    if kind == "int":
        return f"CASE WHEN regexp_full_match({t}, '{_INT}') THEN TRY_CAST({t} AS INTEGER) END"
    if kind == "double":
        return f"CASE WHEN regexp_full_match({t}, '{_DEC}') THEN TRY_CAST({t} AS DOUBLE) END"
    return f"CASE WHEN regexp_full_match({t}, '{_MDY}') THEN try_strptime({t}, '%m/%d/%Y %H:%M') END"


def _failed(c: str, kind: str) -> str:
    return f"({c} IS NOT NULL AND trim({c}, '{WHITE_SPACE}') <> '' AND ({_parse(c, kind)}) IS NULL)"


_SELECT = ",\n       ".join(
    (f"{_parse(c, _TYPES[c])} AS {c}" if c in _TYPES else c) for c in STORE_SALES_RAW_COLUMNS
)
_ANY_FAILED = " OR ".join(_failed(c, k) for c, k in _TYPES.items())

TYPED_CTE = f"""
typed AS (
  SELECT {_SELECT}
  FROM store_sales_raw
  WHERE NOT ({_ANY_FAILED})
)"""

TYPE_STORE_SALES_SQL = f"WITH {TYPED_CTE}\nSELECT * FROM typed"

STORE_SALES_NULL_AUDIT_SQL = "SELECT " + ", ".join(
    f"CAST(count(*) FILTER (WHERE {c} IS NULL OR {c} = '') AS BIGINT) AS {c}_nb"
    for c in ("ordernumber", "quantityordered", "priceeach", "orderlinenumber", "sales", "orderdate")
) + " FROM store_sales_raw"

STORE_SALES_CAST_FAILURES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL OR trim({c}, '{WHITE_SPACE}') = '') AS BIGINT) AS missing, "
    f"CAST(count(*) FILTER (WHERE {_failed(c, k)}) AS BIGINT) AS failed FROM store_sales_raw"
    for c, k in _TYPES.items()
)


def _cap(expr: str, lower_rest: bool) -> str:
    rest = f"substring({expr}, 2)"
    if lower_rest:
        rest = f"lower({rest})"
    return f"(upper(substring({expr}, 1, 1)) || {rest})"


def _names(lower_rest: bool) -> str:
    t = f"coalesce(trim(contactfullname, '{WHITE_SPACE}'), '')"
    pos = f"strpos({t}, '-')"
    last = f"CASE WHEN {pos} = 0 THEN {t} ELSE substring({t}, 1, {pos} - 1) END"
    first = f"CASE WHEN {pos} = 0 THEN '' ELSE substring({t}, {pos} + 1) END"
    return f"{_cap(last, lower_rest)} AS contactlastname, {_cap(first, lower_rest)} AS contactfirstname"


SPLIT_CONTACT_NAMES_SQL = f"SELECT contactfullname, {_names(False)} FROM (SELECT DISTINCT contactfullname FROM store_sales_raw)"
SPLIT_CONTACT_NAMES_LOWER_SQL = f"SELECT contactfullname, {_names(True)} FROM (SELECT DISTINCT contactfullname FROM store_sales_raw)"

_ENRICHED = f"""
enriched AS (
  SELECT *, {_names(False)},
         CAST(quarter(orderdate) AS INTEGER) AS qtr_id, CAST(month(orderdate) AS INTEGER) AS month_id,
         CAST(year(orderdate) AS INTEGER) AS year_id
  FROM typed
)"""

_BOUNDS = """
b AS (
  SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS min_value, q3 + 1.5 * (q3 - q1) AS max_value
  FROM (SELECT CAST(quantile_cont(quantityordered, 0.25) AS DOUBLE) AS q1,
               CAST(quantile_cont(quantityordered, 0.75) AS DOUBLE) AS q3 FROM typed)
)"""

ENRICHED_CTE = f"{TYPED_CTE}, {_ENRICHED}"

QUANTITY_IQR_BOUNDS_SQL = f"WITH {TYPED_CTE}, {_BOUNDS}\nSELECT * FROM b"
QUANTITY_IQR_OUTLIERS_SQL = (
    f"WITH {TYPED_CTE}, {_BOUNDS}\n"
    "SELECT typed.* FROM typed, b WHERE typed.quantityordered < b.min_value OR typed.quantityordered > b.max_value"
)

_STATS = "s AS (SELECT avg(quantityordered) AS mean, stddev_samp(quantityordered) AS sd FROM typed)"


def _zscore_sql(threshold: float) -> str:
    return (
        f"WITH {TYPED_CTE}, {_STATS}\n"
        "SELECT quantityordered, (quantityordered - s.mean) / s.sd AS z_score FROM typed, s\n"
        f"WHERE s.sd > 0 AND abs((quantityordered - s.mean) / s.sd) > {threshold}"
    )


QUANTITY_ZSCORE_OUTLIERS_SQL = _zscore_sql(2)
QUANTITY_ZSCORE_OUTLIERS_3_SQL = _zscore_sql(3)

_CLEAN_COLS = ", ".join(
    ("CASE WHEN s.sd > 0 AND abs((quantityordered - s.mean) / s.sd) > 2 "
     "THEN CAST(round(s.mean) AS INTEGER) ELSE quantityordered END AS quantityordered")
    if c == "quantityordered" else c
    for c in STORE_SALES_RAW_COLUMNS
) + ", contactlastname, contactfirstname, qtr_id, month_id, year_id"

CLEAN_CTE = f"{TYPED_CTE}, {_ENRICHED}, {_STATS},\nclean AS (SELECT {_CLEAN_COLS} FROM enriched, s)"
CLEAN_STORE_SALES_SQL = f"WITH {CLEAN_CTE}\nSELECT * FROM clean"
CLEAN_STORE_SALES_IQR_SQL = (
    f"WITH {TYPED_CTE}, {_ENRICHED}, {_BOUNDS}\n"
    "SELECT enriched.* FROM enriched, b\n"
    "WHERE enriched.quantityordered IS NULL\n"
    "   OR NOT (enriched.quantityordered < b.min_value OR enriched.quantityordered > b.max_value)"
)

DUPLICATE_STORE_SALES_LINES_SQL = f"""
WITH {TYPED_CTE},
k AS (SELECT * FROM typed WHERE ordernumber IS NOT NULL AND orderlinenumber IS NOT NULL),
v AS (SELECT ordernumber, orderlinenumber, count(*) AS n FROM k GROUP BY ALL),
d AS (SELECT ordernumber, orderlinenumber, count(*) AS dv FROM (SELECT DISTINCT * FROM k) GROUP BY ALL)
SELECT v.ordernumber, v.orderlinenumber, CAST(v.n AS BIGINT) AS copies, CAST(d.dv AS BIGINT) AS distinct_versions
FROM v JOIN d ON v.ordernumber = d.ordernumber AND v.orderlinenumber = d.orderlinenumber
WHERE v.n > 1
"""

# Each round keeps the values between the previous round's kept minimum and maximum, so the
# rounds are a recursive walk over those bounds.
ITERATIVE_ZSCORE_TRIMMING_SQL = f"""
WITH RECURSIVE {TYPED_CTE},
v AS (SELECT CAST(quantityordered AS DOUBLE) AS x FROM typed WHERE quantityordered IS NOT NULL),
r AS (
  SELECT 1 AS round, CAST('-inf' AS DOUBLE) AS lo, CAST('inf' AS DOUBLE) AS hi
  UNION ALL
  SELECT r.round + 1, k.klo, k.khi
  FROM r, LATERAL (
    SELECT min(x) FILTER (WHERE abs((x - s.m) / s.sd) <= 3) AS klo,
           max(x) FILTER (WHERE abs((x - s.m) / s.sd) <= 3) AS khi,
           count(*) FILTER (WHERE abs((x - s.m) / s.sd) > 3) AS removed
    FROM v, (SELECT avg(x) AS m, stddev_samp(x) AS sd FROM v WHERE x BETWEEN r.lo AND r.hi) s
    WHERE x BETWEEN r.lo AND r.hi AND s.sd > 0
  ) k
  WHERE k.removed > 0
)
SELECT r.round, st.n AS rows_in, st.m AS mean, st.sd AS stddev, CAST(coalesce(st.removed, 0) AS BIGINT) AS removed
FROM r, LATERAL (
  SELECT count(*) AS n, avg(x) AS m, stddev_samp(x) AS sd,
         count(*) FILTER (WHERE abs((x - (SELECT avg(x) FROM v WHERE x BETWEEN r.lo AND r.hi)) /
                               (SELECT stddev_samp(x) FROM v WHERE x BETWEEN r.lo AND r.hi)) > 3) AS removed
  FROM v WHERE x BETWEEN r.lo AND r.hi
) st
"""
