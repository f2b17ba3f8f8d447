"""Reference SQL (DuckDB dialect) stating what each query returns, written
independently of the Spark code and used by the tests as a second
implementation.

Every statement reads the input tables as views named ``purchase_orders``,
``name_aliases``, ``upload_files`` and ``events``. Text rules, date parsing, alias
lookup and the Silver and fact derivations are shared common table
expressions; each query adds its own final SELECT.
"""

from __future__ import annotations

from procura.schemas import DATE_COLUMNS, DEFAULTS, FLAG_COLUMNS, ORDER_COLUMNS, TEXT_COLUMNS

# Whitespace removed around text values: the Unicode White_Space set plus
# U+001C..U+001F, as one regular-expression character class.
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _trim(x: str) -> str:
    return f"regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g')"


def _title(x: str) -> str:
    return (
        rf"array_to_string(list_transform(regexp_extract_all({x}, '\p{{L}}+|\P{{L}}+'), "
        rf"lambda w: CASE WHEN regexp_matches(w, '^\p{{L}}') THEN upper(w[1]) || lower(w[2:]) ELSE w END), '')"
    )


def _std(x: str) -> str:
    return _title(_trim(x))


def _parse(x: str) -> str:
    t = _trim(x)
    n = rf"regexp_replace({t}, '^(\d{{1,2}})/(\d{{1,2}})/(\d{{4}})$', '\3-\1-\2')"
    full = rf"CASE WHEN contains({n}, ':') THEN {n} ELSE {n} || ' 00:00:00' END"
    form = r"'^\d{4}-\d{1,2}-\d{1,2}( \d{1,2}:\d{1,2}:\d{1,2})?$'"
    return f"CASE WHEN regexp_matches({n}, {form}) THEN try_strptime({full}, '%Y-%m-%d %H:%M:%S') END"


def _floor_days(start: str, end: str) -> str:
    return f"CAST(floor(datediff('microsecond', {start}, {end}) / 86400000000.0) AS BIGINT)"


def _cleaned_ctes(literal: bool, source: str = "purchase_orders") -> str:
    def text(c: str) -> str:
        v = _std(c)
        return f"coalesce({v}, 'Nan')" if literal else v

    std_cols = ", ".join(f"{text(c)} AS {c}" if c in TEXT_COLUMNS else c for c in ORDER_COLUMNS)
    key = "alias" if literal else _std("alias")
    defaults = {
        "shipping_cost": "coalesce(shipping_cost, 0.0)",
        "carrier": "coalesce(carrier, 'Unknown')",
        "remarks": "coalesce(remarks, 'No Remarks')",
        "inspection_status": "coalesce(inspection_status, 'Pending')",
    }
    final_cols = []
    for c in ORDER_COLUMNS:
        if c in DATE_COLUMNS:
            final_cols.append(f"{_parse(c)} AS {c}")
        elif c in defaults:
            final_cols.append(f"{defaults[c]} AS {c}")
        else:
            final_cols.append(c)
    return f"""
std AS (
  SELECT file_id, row_no, {std_cols} FROM {source}
),
alias_keys AS (
  SELECT lower({_trim('kind')}) AS kind, {key} AS alias_key, canonical
  FROM name_aliases WHERE alias IS NOT NULL AND canonical IS NOT NULL
),
lookup AS (
  SELECT kind, alias_key, min(canonical) AS canonical FROM alias_keys
  WHERE alias_key IS NOT NULL
  GROUP BY kind, alias_key HAVING count(DISTINCT canonical) = 1
),
named AS (
  SELECT s.* REPLACE (
    coalesce(a1.canonical, s.supplier_name) AS supplier_name,
    coalesce(a2.canonical, s.warehouse_city) AS warehouse_city,
    coalesce(a3.canonical, s.transport_mode) AS transport_mode)
  FROM std s
  LEFT JOIN lookup a1 ON a1.kind = 'supplier' AND a1.alias_key = s.supplier_name
  LEFT JOIN lookup a2 ON a2.kind = 'warehouse' AND a2.alias_key = s.warehouse_city
  LEFT JOIN lookup a3 ON a3.kind = 'transport' AND a3.alias_key = s.transport_mode
),
cleaned AS (
  SELECT file_id, row_no, {", ".join(final_cols)} FROM named
)"""


def _flags_sql(literal: bool) -> str:
    rejected = "('Rejection')" if literal else "('Rejected', 'Rejection')"
    flags = {
        "quantity_issue": "coalesce(quantity_received > quantity_ordered, false)",
        "invalid_unit_cost": "coalesce(unit_cost <= 0, false)",
        "invalid_shipping_cost": "coalesce(shipping_cost < 0, false)",
        "date_issue": "coalesce(actual_delivery < order_date, false)",
        "is_delayed": "coalesce(actual_delivery > expected_delivery, false)",
        "supplier_missing": "supplier_name IS NULL",
        "warehouse_missing": "warehouse_city IS NULL",
        "product_missing": "product_name IS NULL",
        "defect_mismatch": f"coalesce(inspection_status IN {rejected} AND defect_count = 0, false)",
        "inspection_failed": "coalesce(inspection_status = 'Rejected', false)",
    }
    issue = " OR ".join(f"({v})" for k, v in flags.items() if k != "warehouse_missing")
    flags["has_quality_issue"] = issue
    return ", ".join(f"{flags[f]} AS {f}" for f in FLAG_COLUMNS)


_MEASURES = (
    f"{_floor_days('expected_delivery', 'actual_delivery')} AS delivery_delay_days, "
    f"{_floor_days('order_date', 'actual_delivery')} AS lead_time_days, "
    "CAST(quantity_received * unit_cost AS DOUBLE) AS procurement_cost, "
    "CAST(quantity_received * unit_cost + shipping_cost AS DOUBLE) AS total_cost"
)

_ORDER_LIST = ", ".join(ORDER_COLUMNS)


def _silver_ctes(literal: bool, source: str = "purchase_orders") -> str:
    return (
        _cleaned_ctes(literal, source)
        + f""",
records AS (SELECT DISTINCT {_ORDER_LIST} FROM cleaned),
silver AS (
  SELECT {_ORDER_LIST}, {_flags_sql(literal)},
    'reference' AS etl_batch_id, TIMESTAMP '2000-01-01 00:00:00' AS etl_processed_timestamp,
    {_MEASURES}
  FROM records
)"""
    )


_FACT_CTE = """,
fact AS (
  SELECT order_id, order_date,
    CAST(year(order_date) * 10000 + month(order_date) * 100 + day(order_date) AS INTEGER) AS date_id,
    supplier_id, product_id, warehouse_id, quantity_ordered, quantity_received, unit_cost,
    procurement_cost, shipping_cost, total_cost, expected_delivery, actual_delivery,
    delivery_delay_days, lead_time_days, defect_count,
    coalesce(CAST(defect_count AS DOUBLE) / nullif(quantity_received, 0), 0.0) AS defect_rate,
    transport_mode, order_status, priority, has_quality_issue
  FROM silver
)"""


def with_cleaned(select: str, literal: bool = False) -> str:
    return "WITH " + _cleaned_ctes(literal).lstrip() + "\n" + select


def with_silver(select: str, literal: bool = False, source: str = "purchase_orders") -> str:
    return "WITH " + _silver_ctes(literal, source).lstrip() + "\n" + select


def with_fact(select: str, source: str = "purchase_orders") -> str:
    return "WITH " + _silver_ctes(False, source).lstrip() + _FACT_CTE + "\n" + select


def _gated(select: str, *gates: str) -> str:
    return f"SELECT * FROM ({select}) WHERE {' AND '.join(gates)}"


def _rate(num: str, den: str) -> str:
    return f"coalesce(CAST({num} AS DOUBLE) / nullif({den}, 0), 0.0)"


def _rank(measure: str, key: str) -> str:
    return f"CAST(row_number() OVER (ORDER BY {measure} DESC NULLS LAST, {key} ASC NULLS LAST) AS INTEGER) AS rank"


# Header and upload checks ---------------------------------------------------

NORMALIZE_HEADERS = f"""
WITH cells AS (
  SELECT file_id, CAST(pos AS INTEGER) AS position, header_row[pos] AS raw_header,
    replace(lower({_trim('header_row[pos]')}), ' ', '_') AS column_name
  FROM upload_files, range(1, len(header_row) + 1) r(pos)
  WHERE header_row IS NOT NULL
)
SELECT file_id, position, raw_header, column_name,
  column_name IS NOT NULL AND count(*) OVER (PARTITION BY file_id, column_name) > 1 AS collides
FROM cells
"""

_REQUIRED = ", ".join(f"('{c}')" for c in ORDER_COLUMNS)

FILE_MISSING_COLUMNS = f"""
WITH names AS (
  SELECT DISTINCT file_id, replace(lower({_trim('h')}), ' ', '_') AS column_name
  FROM (SELECT file_id, unnest(header_row) AS h FROM upload_files)
),
required(missing_column) AS (VALUES {_REQUIRED})
SELECT u.file_id, u.file_name, r.missing_column
FROM upload_files u, required r
WHERE NOT EXISTS (SELECT 1 FROM names n WHERE n.file_id = u.file_id AND n.column_name = r.missing_column)
"""

# Cleaning steps -------------------------------------------------------------

STANDARDIZE_TEXT = (
    "SELECT file_id, row_no, " + ", ".join(f"{_std(c)} AS {c}" for c in TEXT_COLUMNS) + " FROM purchase_orders"
)

CANONICALIZE_NAMES = with_cleaned(
    "SELECT n.file_id, n.row_no, n.supplier_name, n.warehouse_city, n.transport_mode FROM named n"
)

PARSE_DATES = "SELECT file_id, row_no, " + ", ".join(f"{_parse(c)} AS {c}" for c in DATE_COLUMNS) + " FROM purchase_orders"

FILL_DEFAULTS = f"""
SELECT file_id, row_no, coalesce(shipping_cost, 0.0) AS shipping_cost,
  coalesce({_std('carrier')}, 'Unknown') AS carrier,
  coalesce({_std('remarks')}, 'No Remarks') AS remarks,
  coalesce({_std('inspection_status')}, 'Pending') AS inspection_status
FROM purchase_orders
"""

CLEAN_PURCHASE_ORDERS = with_cleaned("SELECT * FROM cleaned")
CLEAN_PURCHASE_ORDERS_LITERAL = with_cleaned("SELECT * FROM cleaned", literal=True)
DEDUPLICATE_ORDERS = with_cleaned(f"SELECT DISTINCT {_ORDER_LIST} FROM cleaned")

DUPLICATE_REPORT = with_cleaned(
    f"""SELECT CAST(count(*) AS BIGINT) AS rows_before,
  CAST((SELECT count(*) FROM (SELECT DISTINCT {_ORDER_LIST} FROM cleaned)) AS BIGINT) AS rows_after,
  CAST(count(*) - (SELECT count(*) FROM (SELECT DISTINCT {_ORDER_LIST} FROM cleaned)) AS BIGINT) AS rows_removed
FROM cleaned"""
)

QUALITY_FLAGS = with_cleaned(f"SELECT file_id, row_no, {_flags_sql(False)} FROM cleaned")
DELIVERY_MEASURES = with_cleaned(f"SELECT file_id, row_no, {_MEASURES} FROM cleaned")

UPLOAD_RUN_REPORT = with_cleaned(
    f"""
, per_file AS (
  SELECT file_id, CAST(sum(copies) AS BIGINT) AS raw_rows, CAST(count(*) AS BIGINT) AS distinct_rows,
    CAST(count(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS invalid_order_dates,
    CAST(count(*) FILTER (WHERE has_quality_issue) AS BIGINT) AS quality_issue_rows
  FROM (
    SELECT *, {_flags_sql(False)} FROM (
      SELECT file_id, {_ORDER_LIST}, count(*) AS copies FROM cleaned GROUP BY ALL
    )
  )
  GROUP BY file_id
)
SELECT u.file_id, u.file_name, u.uploaded_at,
  coalesce(p.raw_rows, 0) AS raw_rows, coalesce(p.distinct_rows, 0) AS distinct_rows,
  coalesce(p.raw_rows, 0) - coalesce(p.distinct_rows, 0) AS rows_removed,
  coalesce(p.invalid_order_dates, 0) AS invalid_order_dates,
  coalesce(p.quality_issue_rows, 0) AS quality_issue_rows
FROM upload_files u LEFT JOIN per_file p USING (file_id)
"""
)

# Silver and its checks ------------------------------------------------------

SILVER_ETL = with_silver("SELECT * FROM silver")
SILVER_ETL_LITERAL = with_silver("SELECT * FROM silver", literal=True)

QUALITY_FLAG_COUNTS = with_silver(
    "SELECT flag, CAST(flagged_rows AS BIGINT) AS flagged_rows, CAST((SELECT count(*) FROM silver) AS BIGINT) AS silver_rows FROM ("
    + " UNION ALL ".join(f"SELECT '{f}' AS flag, count(*) FILTER (WHERE {f}) AS flagged_rows FROM silver" for f in FLAG_COLUMNS)
    + ")"
)

NULL_KEY_CHECK = with_silver(
    """SELECT CAST(count(*) FILTER (WHERE supplier_id IS NULL) AS BIGINT) AS null_supplier_id,
  CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_product_id,
  CAST(count(*) FILTER (WHERE warehouse_id IS NULL) AS BIGINT) AS null_warehouse_id,
  count(*) FILTER (WHERE supplier_id IS NULL OR product_id IS NULL OR warehouse_id IS NULL) = 0 AS passed
FROM silver"""
)

_CONFLICTS = """SELECT 'dim_supplier' AS dimension, supplier_id AS key_value, CAST(count(*) AS BIGINT) AS versions
FROM (SELECT DISTINCT supplier_id, supplier_name, supplier_country FROM silver) GROUP BY supplier_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_product', product_id, CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT product_id, product_name, category FROM silver) GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'dim_warehouse', warehouse_id, CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT warehouse_id, warehouse_city FROM silver) GROUP BY warehouse_id HAVING count(*) > 1"""

DIMENSION_KEY_CONFLICTS = with_silver(_CONFLICTS)

INVALID_DATE_COUNT = with_silver(
    "SELECT CAST(count(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS invalid_order_dates, CAST(count(*) AS BIGINT) AS silver_rows FROM silver"
)

# Gold model -----------------------------------------------------------------

DIM_SUPPLIER = with_silver("SELECT DISTINCT supplier_id, supplier_name, supplier_country FROM silver")
DIM_PRODUCT = with_silver("SELECT DISTINCT product_id, product_name, category FROM silver")
DIM_WAREHOUSE = with_silver("SELECT DISTINCT warehouse_id, warehouse_city FROM silver")

_BOUNDS = """
SELECT CAST(CAST(min(d) AS DATE) AS TIMESTAMP) AS first_day, CAST(CAST(max(d) AS DATE) AS TIMESTAMP) AS last_day
FROM (SELECT order_date AS d FROM silver UNION ALL SELECT expected_delivery FROM silver
      UNION ALL SELECT actual_delivery FROM silver) WHERE d IS NOT NULL
"""

DATE_BOUNDS = with_silver(_BOUNDS)

_MONTHS = "['January', 'February', 'March', 'April', 'May', 'June', 'July', 'August', 'September', 'October', 'November', 'December']"
_DAYS = "['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']"

DIM_DATE = with_silver(
    f"""
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_id, CAST(d AS TIMESTAMP) AS date,
  CAST(year(d) AS INTEGER) AS year, 'Q' || quarter(d) AS quarter, CAST(month(d) AS INTEGER) AS month,
  {_MONTHS}[month(d)] AS month_name, CAST(weekofyear(d) AS INTEGER) AS week, CAST(day(d) AS INTEGER) AS day,
  {_DAYS}[isodow(d)] AS day_name
FROM (SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS d FROM ({_BOUNDS}) WHERE first_day IS NOT NULL)
"""
)

FACT_PROCUREMENT = with_fact("SELECT * FROM fact")

_SUMS = {
    "total_orders": "CAST(count(DISTINCT order_id) AS BIGINT)",
    "total_quantity_ordered": "CAST(coalesce(sum(quantity_ordered), 0) AS BIGINT)",
    "total_quantity_received": "CAST(coalesce(sum(quantity_received), 0) AS BIGINT)",
    "total_procurement_cost": "coalesce(sum(procurement_cost), 0.0)",
    "total_shipping_cost": "coalesce(sum(shipping_cost), 0.0)",
    "total_cost": "coalesce(sum(total_cost), 0.0)",
    "total_defects": "CAST(coalesce(sum(defect_count), 0) AS BIGINT)",
    "avg_defect_rate": "avg(defect_rate)",
    "avg_delivery_delay_days": "avg(delivery_delay_days)",
    "avg_lead_time_days": "avg(lead_time_days)",
    "quality_issue_orders": "CAST(count(*) FILTER (WHERE has_quality_issue) AS BIGINT)",
}


def _rollup(key: str, columns: list[str], source: str = "fact", zero: tuple[str, ...] = ()) -> str:
    inner = ", ".join(f"{_SUMS[c]} AS {c}" for c in _SUMS)
    outer = []
    for c in columns:
        if c == "fulfillment_rate":
            outer.append(f"{_rate('total_quantity_received', 'total_quantity_ordered')} AS fulfillment_rate")
        elif c == "quality_issue_rate":
            outer.append(f"{_rate('quality_issue_orders', 'total_orders')} AS quality_issue_rate")
        elif c in zero:
            outer.append(f"coalesce({c}, 0.0) AS {c}")
        else:
            outer.append(c)
    return with_fact(f"SELECT {key}, {', '.join(outer)} FROM (SELECT {key}, {inner} FROM {source} GROUP BY {key})")


AGG_SUPPLIER_PERFORMANCE = _rollup(
    "supplier_id",
    ["total_orders", "total_quantity_ordered", "total_quantity_received", "total_procurement_cost",
     "total_shipping_cost", "total_cost", "total_defects", "avg_defect_rate", "avg_delivery_delay_days",
     "avg_lead_time_days", "quality_issue_orders", "fulfillment_rate", "quality_issue_rate"],
    zero=("avg_delivery_delay_days", "avg_lead_time_days"),
)
AGG_WAREHOUSE_PERFORMANCE = _rollup(
    "warehouse_id",
    ["total_orders", "total_quantity_ordered", "total_quantity_received", "total_cost", "total_shipping_cost",
     "total_defects", "avg_defect_rate", "avg_delivery_delay_days", "quality_issue_orders", "fulfillment_rate"],
)
AGG_MONTHLY_PROCUREMENT = _rollup(
    "order_month",
    ["total_orders", "total_quantity_ordered", "total_quantity_received", "total_procurement_cost",
     "total_shipping_cost", "total_cost", "total_defects", "avg_delivery_delay_days", "quality_issue_orders",
     "fulfillment_rate"],
    source="(SELECT *, strftime(order_date, '%Y-%m') AS order_month FROM fact WHERE order_date IS NOT NULL)",
)
AGG_TRANSPORT_PERFORMANCE = _rollup(
    "transport_mode",
    ["total_orders", "total_quantity_ordered", "total_quantity_received", "total_shipping_cost", "total_cost",
     "avg_delivery_delay_days", "avg_lead_time_days", "total_defects", "quality_issue_orders", "fulfillment_rate"],
)

# Fact checks ----------------------------------------------------------------

GRAIN_REPORT = with_fact(
    """SELECT CAST(count(*) AS BIGINT) AS fact_rows, CAST(count(DISTINCT order_id) AS BIGINT) AS distinct_order_ids,
  CAST(count(*) - count(DISTINCT order_id) - CASE WHEN count(*) FILTER (WHERE order_id IS NULL) > 0 THEN 1 ELSE 0 END AS BIGINT)
    AS repeated_order_ids
FROM fact"""
)

FOREIGN_KEY_NULLS = with_fact(
    """SELECT CAST(count(*) FILTER (WHERE supplier_id IS NULL) AS BIGINT) AS null_supplier_id,
  CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS null_product_id,
  CAST(count(*) FILTER (WHERE warehouse_id IS NULL) AS BIGINT) AS null_warehouse_id,
  CAST(count(*) FILTER (WHERE date_id IS NULL) AS BIGINT) AS null_date_id
FROM fact"""
)

BUSINESS_TOTALS = with_fact(
    """SELECT CAST(coalesce(sum(quantity_ordered), 0) AS BIGINT) AS total_quantity_ordered,
  CAST(coalesce(sum(quantity_received), 0) AS BIGINT) AS total_quantity_received,
  coalesce(sum(procurement_cost), 0.0) AS total_procurement_cost,
  coalesce(sum(shipping_cost), 0.0) AS total_shipping_cost,
  coalesce(sum(total_cost), 0.0) AS total_cost,
  CAST(coalesce(sum(defect_count), 0) AS BIGINT) AS total_defects,
  CAST(count(*) FILTER (WHERE has_quality_issue) AS BIGINT) AS quality_issue_rows
FROM fact"""
)

ORPHAN_KEYS = with_fact(
    f"""
SELECT 'dim_supplier' AS dimension, supplier_id AS key_value, CAST(count(*) AS BIGINT) AS fact_rows FROM fact
WHERE supplier_id IS NOT NULL AND supplier_id NOT IN (SELECT supplier_id FROM silver WHERE supplier_id IS NOT NULL)
GROUP BY supplier_id
UNION ALL
SELECT 'dim_product', product_id, CAST(count(*) AS BIGINT) FROM fact
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM silver WHERE product_id IS NOT NULL)
GROUP BY product_id
UNION ALL
SELECT 'dim_warehouse', warehouse_id, CAST(count(*) AS BIGINT) FROM fact
WHERE warehouse_id IS NOT NULL AND warehouse_id NOT IN (SELECT warehouse_id FROM silver WHERE warehouse_id IS NOT NULL)
GROUP BY warehouse_id
UNION ALL
SELECT 'dim_date', CAST(date_id AS VARCHAR), CAST(count(*) AS BIGINT) FROM fact
WHERE date_id IS NOT NULL AND date_id NOT IN (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER)
  FROM (SELECT unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS d FROM ({_BOUNDS}) WHERE first_day IS NOT NULL))
GROUP BY date_id
"""
)

# Dashboard ------------------------------------------------------------------

KPI_TOTAL_ORDERS = with_fact("SELECT CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders FROM fact")
KPI_TOTAL_COST = with_fact("SELECT coalesce(sum(total_cost), 0.0) AS total_cost FROM fact")
KPI_AVG_DELIVERY_DELAY = with_fact("SELECT avg(delivery_delay_days) AS avg_delivery_delay_days FROM fact")
KPI_QUALITY_ISSUE_PCT = with_fact(
    f"SELECT 100.0 * {_rate('count(*) FILTER (WHERE has_quality_issue)', 'count(DISTINCT order_id)')} AS quality_issue_pct FROM fact"
)

_PRODUCT_CATEGORY = "(SELECT product_id AS pid, min(category) AS dim_category FROM (SELECT DISTINCT product_id, product_name, category FROM silver) GROUP BY product_id)"
_SUPPLIER_NAME = "(SELECT supplier_id AS sid, min(supplier_name) AS dim_name FROM (SELECT DISTINCT supplier_id, supplier_name, supplier_country FROM silver) GROUP BY supplier_id)"

SPEND_BY_CATEGORY = with_fact(
    f"""SELECT category, procurement_spend, {_rank('procurement_spend', 'category')} FROM (
  SELECT p.dim_category AS category, coalesce(sum(f.procurement_cost), 0.0) AS procurement_spend
  FROM fact f LEFT JOIN {_PRODUCT_CATEGORY} p ON f.product_id IS NOT DISTINCT FROM p.pid
  GROUP BY p.dim_category)"""
)

ORDER_VOLUME_BY_SUPPLIER = with_fact(
    f"""SELECT supplier_id, supplier_name, total_orders, {_rank('total_orders', 'supplier_id')} FROM (
  SELECT f.supplier_id, s.dim_name AS supplier_name, total_orders
  FROM (SELECT supplier_id, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders FROM fact GROUP BY supplier_id) f
  LEFT JOIN {_SUPPLIER_NAME} s ON f.supplier_id IS NOT DISTINCT FROM s.sid)"""
)

PROCUREMENT_COST_TREND = with_fact(
    f"""SELECT year, month, {_MONTHS}[month] AS month_name, procurement_cost,
  CAST(row_number() OVER (ORDER BY year, month) AS INTEGER) AS period_index
FROM (SELECT CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
        coalesce(sum(procurement_cost), 0.0) AS procurement_cost
      FROM fact WHERE date_id IS NOT NULL GROUP BY ALL)"""
)

ORDERED_VS_RECEIVED = with_fact(
    f"""SELECT category, total_quantity_ordered, total_quantity_received,
  {_rate('total_quantity_received', 'total_quantity_ordered')} AS fulfillment_rate
FROM (SELECT p.dim_category AS category,
        CAST(coalesce(sum(f.quantity_ordered), 0) AS BIGINT) AS total_quantity_ordered,
        CAST(coalesce(sum(f.quantity_received), 0) AS BIGINT) AS total_quantity_received
      FROM fact f LEFT JOIN {_PRODUCT_CATEGORY} p ON f.product_id IS NOT DISTINCT FROM p.pid
      GROUP BY p.dim_category)"""
)

DELAY_BY_TRANSPORT = with_fact(
    f"""SELECT transport_mode, avg_delivery_delay_days, delivered_lines,
  {_rank('avg_delivery_delay_days', 'transport_mode')}
FROM (SELECT transport_mode, avg(delivery_delay_days) AS avg_delivery_delay_days,
        CAST(count(delivery_delay_days) AS BIGINT) AS delivered_lines FROM fact GROUP BY transport_mode)"""
)

DEFECT_RATE_BY_CATEGORY = with_fact(
    f"""SELECT category, avg_defect_rate, {_rank('avg_defect_rate', 'category')} FROM (
  SELECT p.dim_category AS category, avg(f.defect_rate) AS avg_defect_rate
  FROM fact f LEFT JOIN {_PRODUCT_CATEGORY} p ON f.product_id IS NOT DISTINCT FROM p.pid
  GROUP BY p.dim_category)"""
)

QUALITY_ISSUES_BY_SUPPLIER = with_fact(
    f"""SELECT supplier_id, supplier_name, quality_issue_rows, {_rank('quality_issue_rows', 'supplier_id')} FROM (
  SELECT f.supplier_id, s.dim_name AS supplier_name, quality_issue_rows
  FROM (SELECT supplier_id, CAST(count(*) FILTER (WHERE has_quality_issue) AS BIGINT) AS quality_issue_rows
        FROM fact GROUP BY supplier_id) f
  LEFT JOIN {_SUPPLIER_NAME} s ON f.supplier_id IS NOT DISTINCT FROM s.sid)"""
)

ORDER_STATUS_DISTRIBUTION = with_fact(
    f"""SELECT order_status, orders, {_rate('orders', 'sum(orders) OVER ()')} AS share
FROM (SELECT order_status, CAST(count(DISTINCT order_id) AS BIGINT) AS orders FROM fact GROUP BY order_status)"""
)

# Publishing jobs: the tables they write, with their row counts ----------------

_COUNTS = {
    "silver": "SELECT count(*) FROM silver",
    "dim_supplier": "SELECT count(*) FROM (SELECT DISTINCT supplier_id, supplier_name, supplier_country FROM silver)",
    "dim_product": "SELECT count(*) FROM (SELECT DISTINCT product_id, product_name, category FROM silver)",
    "dim_warehouse": "SELECT count(*) FROM (SELECT DISTINCT warehouse_id, warehouse_city FROM silver)",
    "dim_date": f"SELECT coalesce(max(datediff('day', first_day, last_day)) + 1, 0) FROM ({_BOUNDS})",
    "fact_procurement": "SELECT count(*) FROM fact",
    "agg_supplier_performance": "SELECT count(DISTINCT coalesce(supplier_id, chr(0))) FROM fact",
    "agg_warehouse_performance": "SELECT count(DISTINCT coalesce(warehouse_id, chr(0))) FROM fact",
    "agg_monthly_procurement": "SELECT count(DISTINCT strftime(order_date, '%Y-%m')) FROM fact",
    "agg_transport_performance": "SELECT count(DISTINCT coalesce(transport_mode, chr(0))) FROM fact",
}


def _row_counts(tables: list[str], *gates: str, source: str = "purchase_orders") -> str:
    parts = [f"SELECT '{t}' AS table_name, CAST(({_COUNTS[t]}) AS BIGINT) AS row_count" for t in tables]
    counts = " UNION ALL ".join(parts)
    return with_fact(_gated(counts, *gates) if gates else counts, source=source)


# Gates: no id with two attribute tuples, and no null dimension key.
_KEYS_UNIQUE = f"NOT EXISTS (SELECT 1 FROM ({_CONFLICTS}))"
_NO_NULL_KEYS = "NOT EXISTS (SELECT 1 FROM silver WHERE supplier_id IS NULL OR product_id IS NULL OR warehouse_id IS NULL)"


GOLD_DIMENSIONS_JOB = _row_counts(["dim_supplier", "dim_product", "dim_warehouse", "dim_date"], _KEYS_UNIQUE)
GOLD_FACT_JOB = with_fact(_gated("SELECT * FROM fact", _NO_NULL_KEYS))
GOLD_AGGREGATIONS_JOB = _row_counts(
    ["agg_supplier_performance", "agg_warehouse_performance", "agg_monthly_procurement", "agg_transport_performance"]
)
FULL_REFRESH = _row_counts(list(_COUNTS), _KEYS_UNIQUE, _NO_NULL_KEYS)

# Rows of the latest upload (latest uploaded_at, then highest file_id).
_LATEST_UPLOAD_ROWS = """(SELECT * FROM purchase_orders WHERE file_id = (
  SELECT file_id FROM upload_files ORDER BY uploaded_at DESC, file_id DESC LIMIT 1))"""

STREAM_SILVER_SNAPSHOT = with_silver("SELECT * FROM silver", source=_LATEST_UPLOAD_ROWS)
STREAM_GOLD_REFRESH = _row_counts(
    [t for t in _COUNTS if t != "silver"], _KEYS_UNIQUE, _NO_NULL_KEYS, source=_LATEST_UPLOAD_ROWS
)
SILVER_INCREMENTAL = SILVER_ETL

# Query name -> reference statement.
# Uploads over time ------------------------------------------------------------

_SHARED = ["total_orders", "total_quantity_ordered", "total_quantity_received", "total_shipping_cost", "total_cost",
           "total_defects", "avg_delivery_delay_days", "quality_issue_orders", "fulfillment_rate"]


def _shared_measures(table: str, key: str) -> str:
    sums = ", ".join(f"{_SUMS[c]} AS {c}" for c in _SHARED[:-1])
    delay = "coalesce(avg_delivery_delay_days, 0.0)" if key == "supplier_id" else "avg_delivery_delay_days"
    source = "(SELECT *, strftime(order_date, '%Y-%m') AS order_month FROM fact)"
    where = "WHERE order_month IS NOT NULL" if key == "order_month" else ""
    return (
        f"SELECT '{table}' AS table_name, group_key, * EXCLUDE (group_key) REPLACE ({delay} AS avg_delivery_delay_days), "
        f"{_rate('total_quantity_received', 'total_quantity_ordered')} AS fulfillment_rate "
        f"FROM (SELECT {key} AS group_key, {sums} FROM {source} {where} GROUP BY {key})"
    )


_ALL_SHARED_MEASURES = " UNION ALL ".join(
    _shared_measures(*x) for x in (
        ("agg_supplier_performance", "supplier_id"), ("agg_warehouse_performance", "warehouse_id"),
        ("agg_monthly_procurement", "order_month"), ("agg_transport_performance", "transport_mode"),
    )
)
GOLD_INCREMENTAL = with_fact(_ALL_SHARED_MEASURES)
WITHDRAW_UPLOAD = with_fact(_ALL_SHARED_MEASURES, source="""(SELECT * FROM purchase_orders WHERE file_id IS DISTINCT FROM (
  SELECT file_id FROM upload_files ORDER BY uploaded_at DESC, file_id DESC LIMIT 1))""")

SPEND_RESTATEMENTS = with_cleaned(f""",
arrived AS (
  SELECT {_ORDER_LIST}, min(u.uploaded_at) AS arrived_at FROM cleaned c JOIN upload_files u USING (file_id)
  WHERE order_date IS NOT NULL GROUP BY {_ORDER_LIST}
),
added AS (
  SELECT strftime(order_date, '%Y-%m') AS order_month, strftime(arrived_at, '%Y-%m') AS upload_month,
    CAST(count(*) AS BIGINT) AS new_records, coalesce(sum(CAST(quantity_received * unit_cost AS DOUBLE)), 0.0) AS added_cost
  FROM arrived GROUP BY ALL
)
SELECT order_month, upload_month, new_records, added_cost,
  (SELECT sum(e.added_cost) FROM added e WHERE e.order_month = a.order_month AND e.upload_month <= a.upload_month) AS cost_so_far
FROM added a""")

# Every cleaned row once per dimension, with its id, name and detail.
_DIMENSION_ROWS = """(
  SELECT 'dim_supplier' AS dimension, supplier_id AS key_value, supplier_name AS name, supplier_country AS detail, file_id, row_no FROM cleaned
  UNION ALL SELECT 'dim_product', product_id, product_name, category, file_id, row_no FROM cleaned
  UNION ALL SELECT 'dim_warehouse', warehouse_id, warehouse_city, NULL, file_id, row_no FROM cleaned)"""

GATE_FAILURE_SOURCES = with_cleaned(f"""
SELECT CASE WHEN key_value IS NULL THEN 'missing_key' ELSE 'conflicting_key' END AS issue,
  dimension, key_value, name, detail, file_id, CAST(count(*) AS BIGINT) AS source_rows
FROM {_DIMENSION_ROWS} r
WHERE key_value IS NULL OR (dimension, key_value) IN (
  SELECT (dimension, key_value) FROM (SELECT DISTINCT dimension, key_value, name, detail FROM {_DIMENSION_ROWS})
  WHERE key_value IS NOT NULL GROUP BY dimension, key_value HAVING count(*) > 1)
GROUP BY ALL""")

DIMENSION_HISTORY = with_cleaned(f"""
SELECT dimension, key_value, CAST(row_number() OVER w AS INTEGER) AS version, name, detail, uploaded_at AS valid_from, lead(uploaded_at) OVER w AS valid_to
FROM (
  SELECT *, lag(name) OVER w IS NOT DISTINCT FROM name AND lag(detail) OVER w IS NOT DISTINCT FROM detail AND row_number() OVER w > 1 AS same
  FROM (
    SELECT DISTINCT ON (dimension, key_value, uploaded_at) dimension, key_value, uploaded_at,
      last_value(name IGNORE NULLS) OVER s AS name, last_value(detail IGNORE NULLS) OVER s AS detail
    FROM {_DIMENSION_ROWS} r JOIN upload_files u USING (file_id) WHERE key_value IS NOT NULL
    WINDOW s AS (PARTITION BY dimension, key_value ORDER BY uploaded_at, file_id, row_no ROWS UNBOUNDED PRECEDING)
    ORDER BY dimension, key_value, uploaded_at, file_id DESC, row_no DESC)
  WINDOW w AS (PARTITION BY dimension, key_value ORDER BY uploaded_at))
WHERE NOT same
WINDOW w AS (PARTITION BY dimension, key_value ORDER BY uploaded_at)""")

# Records over time --------------------------------------------------------------

UNIT_COST_CHANGES = with_silver("""
SELECT order_id, product_id, supplier_id, order_date, unit_cost, previous_unit_cost, unit_cost / previous_unit_cost AS cost_ratio
FROM silver s
ASOF LEFT JOIN (
  SELECT product_id AS pid, CAST(order_date AS DATE) AS day, avg(unit_cost) AS previous_unit_cost
  FROM silver WHERE product_id IS NOT NULL AND order_date IS NOT NULL AND unit_cost > 0 GROUP BY ALL) d
ON s.product_id = d.pid AND CAST(s.order_date AS DATE) > d.day
WHERE product_id IS NOT NULL AND order_date IS NOT NULL AND unit_cost > 0""")

OPEN_DELIVERIES = with_silver(""",
lines AS (
  SELECT warehouse_id, CAST(order_date AS DATE) AS ordered, CAST(actual_delivery AS DATE) AS delivered FROM silver
  WHERE order_date IS NOT NULL AND order_status IS DISTINCT FROM 'Cancelled'
    AND coalesce(CAST(actual_delivery AS DATE) >= CAST(order_date AS DATE), order_status IS DISTINCT FROM 'Delivered')
)
SELECT warehouse_id, day, ordered_lines, delivered_lines,
  (SELECT CAST(count(*) AS BIGINT) FROM lines l WHERE l.warehouse_id IS NOT DISTINCT FROM c.warehouse_id
    AND l.ordered <= c.day AND coalesce(l.delivered > c.day, true)) AS open_lines
FROM (
  SELECT warehouse_id, day, CAST(sum(o) AS BIGINT) AS ordered_lines, CAST(sum(d) AS BIGINT) AS delivered_lines
  FROM (SELECT warehouse_id, ordered AS day, 1 AS o, 0 AS d FROM lines
    UNION ALL SELECT warehouse_id, delivered, 0, 1 FROM lines WHERE delivered IS NOT NULL) GROUP BY ALL) c""")

LEAD_TIME_PERCENTILES = with_silver("""
SELECT supplier_id, CAST(count(*) AS BIGINT) AS lead_times,
  min(lead_time_days) FILTER (WHERE place >= 0.5) AS p50_days, min(lead_time_days) FILTER (WHERE place >= 0.9) AS p90_days
FROM (
  SELECT supplier_id, lead_time_days, cume_dist() OVER (PARTITION BY supplier_id ORDER BY lead_time_days) AS place
  FROM silver WHERE lead_time_days IS NOT NULL)
GROUP BY supplier_id""")

SPEND_SUBTOTALS = with_silver("""
SELECT supplier_country, category, order_month, grouping(supplier_country) = 1 AS all_countries, grouping(category) = 1 AS all_categories,
  grouping(order_month) = 1 AS all_months, CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders, coalesce(sum(procurement_cost), 0.0) AS procurement_cost
FROM (SELECT *, strftime(order_date, '%Y-%m') AS order_month FROM silver)
GROUP BY CUBE (supplier_country, category, order_month)""")

# Suppliers and lines held more than once ------------------------------------------

SUPPLIER_GROUPS = with_silver(""",
id_names AS MATERIALIZED (SELECT supplier_id, supplier_name, sum(procurement_cost) AS cost FROM silver WHERE supplier_id IS NOT NULL GROUP BY ALL),
links AS MATERIALIZED (
  SELECT DISTINCT a.supplier_id AS a, b.supplier_id AS b FROM id_names a JOIN id_names b USING (supplier_name) WHERE supplier_name != ''),
reached AS (
  WITH RECURSIVE reach AS (
    SELECT DISTINCT supplier_id AS a, supplier_id AS b FROM id_names UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a)
  SELECT a AS supplier_id, min(b) AS group_id, CAST(count(*) AS BIGINT) AS group_size FROM reach GROUP BY a)
SELECT supplier_id, group_id, group_size, (
  SELECT coalesce(sum(cost), 0.0) FROM id_names n JOIN reached m USING (supplier_id) WHERE m.group_id = r.group_id) AS group_cost
FROM reached r""")

_BLANK = {c: f"({{0}}.{c} IS NULL" + (f" OR {{0}}.{c} = '{DEFAULTS[c]}')" if c in DEFAULTS else ")") for c in ORDER_COLUMNS}
_FILLED_CELLS = " + ".join(f"CAST(NOT {blank} AS INTEGER)" for blank in _BLANK.values())

DOUBLE_COUNTED_LINES = with_silver(f"""
SELECT order_id, CAST(count(*) AS BIGINT) AS incomplete_copies, coalesce(sum(procurement_cost), 0.0) AS overstated_cost
FROM silver a
WHERE EXISTS (SELECT 1 FROM silver b WHERE a.order_id = b.order_id AND {_FILLED_CELLS.format("b")} > {_FILLED_CELLS.format("a")}
  AND {" AND ".join(f"({blank.format('a')} OR a.{c} IS NOT DISTINCT FROM b.{c})" for c, blank in _BLANK.items())})
GROUP BY order_id""")

USER_SESSIONS = """
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, CAST(count(*) AS BIGINT) AS events
FROM (
  SELECT user_id, ts, count(*) FILTER (WHERE starts) OVER (PARTITION BY user_id ORDER BY ts, event_id, event_type, value, props) AS session
  FROM (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, event_id, event_type, value, props) >= INTERVAL 30 MINUTE, true) AS starts
    FROM (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)))
GROUP BY user_id, session"""


REFERENCE_SQL = {
    "normalize_headers": NORMALIZE_HEADERS,
    "file_missing_columns": FILE_MISSING_COLUMNS,
    "standardize_text": STANDARDIZE_TEXT,
    "canonicalize_names": CANONICALIZE_NAMES,
    "parse_dates": PARSE_DATES,
    "fill_defaults": FILL_DEFAULTS,
    "clean_purchase_orders": CLEAN_PURCHASE_ORDERS,
    "clean_purchase_orders_literal": CLEAN_PURCHASE_ORDERS_LITERAL,
    "deduplicate_orders": DEDUPLICATE_ORDERS,
    "duplicate_report": DUPLICATE_REPORT,
    "quality_flags": QUALITY_FLAGS,
    "delivery_measures": DELIVERY_MEASURES,
    "upload_run_report": UPLOAD_RUN_REPORT,
    "silver_etl": SILVER_ETL,
    "silver_etl_literal": SILVER_ETL_LITERAL,
    "quality_flag_counts": QUALITY_FLAG_COUNTS,
    "null_key_check": NULL_KEY_CHECK,
    "dimension_key_conflicts": DIMENSION_KEY_CONFLICTS,
    "invalid_date_count": INVALID_DATE_COUNT,
    "dim_supplier": DIM_SUPPLIER,
    "dim_product": DIM_PRODUCT,
    "dim_warehouse": DIM_WAREHOUSE,
    "date_bounds": DATE_BOUNDS,
    "dim_date": DIM_DATE,
    "fact_procurement": FACT_PROCUREMENT,
    "agg_supplier_performance": AGG_SUPPLIER_PERFORMANCE,
    "agg_warehouse_performance": AGG_WAREHOUSE_PERFORMANCE,
    "agg_monthly_procurement": AGG_MONTHLY_PROCUREMENT,
    "agg_transport_performance": AGG_TRANSPORT_PERFORMANCE,
    "grain_report": GRAIN_REPORT,
    "foreign_key_nulls": FOREIGN_KEY_NULLS,
    "business_totals": BUSINESS_TOTALS,
    "orphan_keys": ORPHAN_KEYS,
    "kpi_total_orders": KPI_TOTAL_ORDERS,
    "kpi_total_cost": KPI_TOTAL_COST,
    "kpi_avg_delivery_delay": KPI_AVG_DELIVERY_DELAY,
    "kpi_quality_issue_pct": KPI_QUALITY_ISSUE_PCT,
    "spend_by_category": SPEND_BY_CATEGORY,
    "order_volume_by_supplier": ORDER_VOLUME_BY_SUPPLIER,
    "procurement_cost_trend": PROCUREMENT_COST_TREND,
    "ordered_vs_received": ORDERED_VS_RECEIVED,
    "delay_by_transport": DELAY_BY_TRANSPORT,
    "defect_rate_by_category": DEFECT_RATE_BY_CATEGORY,
    "quality_issues_by_supplier": QUALITY_ISSUES_BY_SUPPLIER,
    "order_status_distribution": ORDER_STATUS_DISTRIBUTION,
    "gold_dimensions_job": GOLD_DIMENSIONS_JOB,
    "gold_fact_job": GOLD_FACT_JOB,
    "gold_aggregations_job": GOLD_AGGREGATIONS_JOB,
    "full_refresh": FULL_REFRESH,
    "stream_silver_snapshot": STREAM_SILVER_SNAPSHOT,
    "stream_gold_refresh": STREAM_GOLD_REFRESH,
    "silver_incremental": SILVER_INCREMENTAL,
    "gold_incremental": GOLD_INCREMENTAL,
    "spend_restatements": SPEND_RESTATEMENTS,
    "gate_failure_sources": GATE_FAILURE_SOURCES,
    "dimension_history": DIMENSION_HISTORY,
    "unit_cost_changes": UNIT_COST_CHANGES,
    "open_deliveries": OPEN_DELIVERIES,
    "spend_subtotals": SPEND_SUBTOTALS,
    "lead_time_percentiles": LEAD_TIME_PERCENTILES,
    "withdraw_upload": WITHDRAW_UPLOAD,
    "supplier_groups": SUPPLIER_GROUPS,
    "double_counted_lines": DOUBLE_COUNTED_LINES,
    "stream_user_sessions": USER_SESSIONS,
}
