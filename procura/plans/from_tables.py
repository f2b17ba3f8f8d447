"""Every query of the library as a function of (spark, root), where
``root`` holds the input tables as ``<name>.parquet``.

Queries that publish tables write them to a fresh folder under the
session's shared checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.operators import aggregates, checks, cleaning, duplicates, headers, model, provenance, reports, suggestions, timelines
from procura.operators.checks import GateError
from procura.operators.enrich import add_delivery_measures
from procura.operators.headers import MissingColumnsError
from procura.operators.quality import add_quality_flags
from procura.plans import gold
from procura.plans.intake import take_in_workbooks
from procura.plans.refresh import full_refresh as run_full_refresh
from procura.plans.silver import build_silver, write_silver, write_silver_from_workbooks
from procura.plans.withdrawal import withdraw_uploads
from procura.schemas import ALIAS_KINDS, DATE_COLUMNS, DEFAULTS, FLAG_COLUMNS, GOLD_TABLES, MEASURE_COLUMNS, ORDER_COLUMNS, TEXT_COLUMNS
from procura.session import run_folder
from procura.sources.layers import layer_path, path_exists, read_layer, write_layer
from procura.sources.tables import read_inputs, read_name_aliases, read_upload_files, table_glob, table_path
from procura.sources.workbooks import decode_workbooks
from procura.streaming import gold as streaming_gold
from procura.streaming import lead_times, sessions
from procura.streaming import uploads as streaming

_KEY = ["file_id", "row_no"]
_REPORT_SCHEMA = "table_name string, row_count bigint"


def _uploads(spark: SparkSession, root: str) -> DataFrame:
    return read_upload_files(spark, table_path(root, "upload_files"))


def _cleaned(spark: SparkSession, root: str, literal: bool = False) -> DataFrame:
    raw, aliases = read_inputs(spark, root)
    return cleaning.clean_purchase_orders(raw, aliases, literal=literal)


def _silver(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Silver, or only ``columns`` of it."""
    raw, aliases = read_inputs(spark, root)
    return build_silver(raw, aliases, columns=columns or None)


# What the columns of the fact that Silver lacks are made of.
_MADE_OF = {"date_id": ["order_date"], "defect_rate": ["defect_count", "quantity_received"]}


def _fact(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """The fact, or only ``columns`` of it."""
    if not columns:
        return model.fact_procurement(_silver(spark, root))
    needed = dict.fromkeys(x for c in columns for x in _MADE_OF.get(c, [c]))
    return model.fact_procurement(_silver(spark, root, *needed), columns)


def _workbooks(spark: SparkSession, root: str) -> DataFrame:
    return decode_workbooks(spark.read.parquet(table_path(root, "workbooks")))


# Workbooks ----------------------------------------------------------------


def read_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """The order rows on the first tab of every landed workbook; a workbook that can't be decoded is one row with the reason."""
    return _workbooks(spark, root)


def silver_from_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Silver from the rows of all landed workbooks that can be decoded."""
    out = run_folder(spark, "silver-workbooks")
    write_silver_from_workbooks(_workbooks(spark, root), read_name_aliases(spark, table_path(root, "name_aliases")), out)
    return read_layer(spark, out, "silver")


def workbook_intake(spark: SparkSession, root: str) -> DataFrame:
    """Which landed workbooks were accepted, with what the others lack; accepted rows and the quarantine are written."""
    return take_in_workbooks(spark.read.parquet(table_path(root, "workbooks")), run_folder(spark, "workbook-intake"))


# Uploads and headers ------------------------------------------------------


def normalize_headers(spark: SparkSession, root: str) -> DataFrame:
    """One row per header cell of every upload: position, raw text, normalised column name, and whether another cell of the same file normalises to the same name."""
    return headers.header_cells(_uploads(spark, root))


def file_missing_columns(spark: SparkSession, root: str) -> DataFrame:
    """Per upload, each of the 25 purchase-order columns its normalised header lacks."""
    return headers.missing_required_columns(_uploads(spark, root))


# Cleaning steps -----------------------------------------------------------


def standardize_text(spark: SparkSession, root: str) -> DataFrame:
    """The 12 descriptive text columns of every raw row, trimmed and title-cased."""
    raw, _ = read_inputs(spark, root)
    return cleaning.standardize_text(raw).select(*_KEY, *TEXT_COLUMNS)


def canonicalize_names(spark: SparkSession, root: str) -> DataFrame:
    """Supplier, warehouse and transport names of every raw row, standardised and mapped to their canonical names."""
    raw, aliases = read_inputs(spark, root)
    return cleaning.canonicalize_names(raw, aliases).select(*_KEY, *ALIAS_KINDS)


def parse_dates(spark: SparkSession, root: str) -> DataFrame:
    """The three date columns of every raw row as timestamps; unusable text becomes null."""
    raw, _ = read_inputs(spark, root)
    return cleaning.parse_dates(raw).select(*_KEY, *DATE_COLUMNS)


def fill_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Shipping cost, carrier, remarks and inspection status of every raw row with the standard defaults filled in."""
    raw, _ = read_inputs(spark, root)
    text = [c for c in DEFAULTS if c in TEXT_COLUMNS]
    return cleaning.fill_defaults(cleaning.standardize_text(raw, text)).select(*_KEY, *DEFAULTS)


def clean_purchase_orders(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row cleaned (text, aliases, dates, defaults), before deduplication."""
    return _cleaned(spark, root)


def clean_purchase_orders_literal(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row cleaned exactly as the original job did, quirks included."""
    return _cleaned(spark, root, literal=True)


def deduplicate_orders(spark: SparkSession, root: str) -> DataFrame:
    """The distinct cleaned records (25 columns, nulls equal)."""
    return cleaning.deduplicate(_cleaned(spark, root))


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Rows before and after deduplication and the rows removed."""
    return checks.duplicate_report(_cleaned(spark, root))


def quality_flags(spark: SparkSession, root: str) -> DataFrame:
    """The eleven data-quality flags of every cleaned raw row."""
    return add_quality_flags(_cleaned(spark, root)).select(*_KEY, *FLAG_COLUMNS)


def delivery_measures(spark: SparkSession, root: str) -> DataFrame:
    """Delay, lead time, procurement cost and total cost of every cleaned raw row."""
    return add_delivery_measures(_cleaned(spark, root)).select(*_KEY, *MEASURE_COLUMNS)


def upload_run_report(spark: SparkSession, root: str) -> DataFrame:
    """Per upload: raw rows, distinct records, repeats removed, records without an order date and flagged records."""
    return checks.upload_run_report(_uploads(spark, root), _cleaned(spark, root))


# Silver -------------------------------------------------------------------


def silver_etl(spark: SparkSession, root: str) -> DataFrame:
    """Build and write Silver to a fresh folder; return the written table."""
    raw, aliases = read_inputs(spark, root)
    out = run_folder(spark, "silver")
    write_silver(raw, aliases, out)
    return read_layer(spark, out, "silver")


def silver_etl_literal(spark: SparkSession, root: str) -> DataFrame:
    """Silver built and written exactly as the original job did, quirks included."""
    raw, aliases = read_inputs(spark, root)
    out = run_folder(spark, "silver-literal")
    write_silver(raw, aliases, out, literal=True)
    return read_layer(spark, out, "silver")


def quality_flag_counts(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows raising each of the eleven flags, with the Silver row count."""
    return checks.quality_flag_counts(_silver(spark, root, *FLAG_COLUMNS))


def null_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows with a null supplier, product or warehouse id, and whether the fact gate passes."""
    return checks.null_key_check(_silver(spark, root, *checks.KEY_COLUMNS))


def dimension_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Supplier, product and warehouse ids with more than one attribute tuple in Silver."""
    return checks.dimension_key_conflicts(_silver(spark, root))


def invalid_date_count(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows without a usable order date, and all Silver rows."""
    return checks.invalid_date_count(_silver(spark, root, "order_date"))


# Gold model ---------------------------------------------------------------


def dim_supplier(spark: SparkSession, root: str) -> DataFrame:
    """The supplier dimension: distinct (id, name, country) tuples of Silver."""
    return model.dim_supplier(_silver(spark, root))


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    """The product dimension: distinct (id, name, category) tuples of Silver."""
    return model.dim_product(_silver(spark, root))


def dim_warehouse(spark: SparkSession, root: str) -> DataFrame:
    """The warehouse dimension: distinct (id, city) tuples of Silver."""
    return model.dim_warehouse(_silver(spark, root))


def date_bounds(spark: SparkSession, root: str) -> DataFrame:
    """First and last day touched by any date in Silver."""
    return model.date_bounds(_silver(spark, root))


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    """The calendar dimension: one row per day between the Silver date bounds."""
    return model.dim_date(_silver(spark, root))


def fact_procurement(spark: SparkSession, root: str) -> DataFrame:
    """The procurement fact: one row per Silver record with keys, date key, measures and defect rate."""
    return _fact(spark, root)


def agg_supplier_performance(spark: SparkSession, root: str) -> DataFrame:
    """Cost, delivery and quality rollup per supplier."""
    return aggregates.agg_supplier_performance(_fact(spark, root))


def agg_warehouse_performance(spark: SparkSession, root: str) -> DataFrame:
    """Volume, cost, delivery and quality rollup per warehouse."""
    return aggregates.agg_warehouse_performance(_fact(spark, root))


def agg_monthly_procurement(spark: SparkSession, root: str) -> DataFrame:
    """Volume, cost, delivery and quality rollup per order month."""
    return aggregates.agg_monthly_procurement(_fact(spark, root))


def agg_transport_performance(spark: SparkSession, root: str) -> DataFrame:
    """Volume, cost, delay and lead-time rollup per transport mode."""
    return aggregates.agg_transport_performance(_fact(spark, root))


def approx_orders_by_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct orders per supplier from mergeable sketches."""
    return aggregates.approx_orders_by_supplier(_fact(spark, root, "supplier_id", "order_id"))


# Fact checks --------------------------------------------------------------


def grain_report(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows, distinct order ids and repeated order ids."""
    return checks.grain_report(_fact(spark, root, "order_id"))


def foreign_key_nulls(spark: SparkSession, root: str) -> DataFrame:
    """Fact rows with a null supplier, product, warehouse or date key."""
    return checks.foreign_key_nulls(_fact(spark, root, *checks.KEY_COLUMNS, "date_id"))


def business_totals(spark: SparkSession, root: str) -> DataFrame:
    """Control totals of the fact: quantities, costs, defects and flagged rows."""
    return checks.business_totals(_fact(spark, root, *checks.TOTALLED_COLUMNS))


def orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    """Non-null fact keys that no row of their dimension carries."""
    silver = _silver(spark, root)
    dims = {
        "dim_supplier": model.dim_supplier(silver),
        "dim_product": model.dim_product(silver),
        "dim_warehouse": model.dim_warehouse(silver),
        "dim_date": model.dim_date(silver),
    }
    return checks.orphan_keys(model.fact_procurement(silver), dims)


def alias_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Canonical names close to spellings that the alias list doesn't cover."""
    return suggestions.alias_suggestions(*read_inputs(spark, root))


# Uploads and records over time --------------------------------------------


def gate_failure_sources(spark: SparkSession, root: str) -> DataFrame:
    """The uploads that brought missing or conflicting dimension keys; empty when both gates pass."""
    return provenance.gate_failure_sources(_cleaned(spark, root))


def spend_restatements(spark: SparkSession, root: str) -> DataFrame:
    """What each upload month added to the spend of each order month."""
    return provenance.spend_restatements(_uploads(spark, root), _cleaned(spark, root))


def dimension_history(spark: SparkSession, root: str) -> DataFrame:
    """The versions of every supplier, product and warehouse id, written with one folder per dimension."""
    out = run_folder(spark, "dimension-history")
    history = provenance.dimension_history(_uploads(spark, root), _cleaned(spark, root))
    history.write.partitionBy("dimension").parquet(out)
    return spark.read.schema(history.schema).parquet(out).select(history.columns)


def unit_cost_changes(spark: SparkSession, root: str) -> DataFrame:
    """Every purchase's unit cost beside what the product cost when last ordered before."""
    return timelines.unit_cost_changes(_silver(spark, root))


def open_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Order lines that each warehouse was waiting for, day by day."""
    return timelines.open_deliveries(_silver(spark, root, "warehouse_id", "order_status", "order_date", "actual_delivery"))


def spend_subtotals(spark: SparkSession, root: str) -> DataFrame:
    """Spend by supplier country, category and month with every subtotal and the grand total."""
    return timelines.spend_subtotals(_silver(spark, root, "supplier_country", "category", "order_date", "order_id", "procurement_cost"))


# Dashboard ----------------------------------------------------------------


def kpi_total_orders(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard card: distinct orders."""
    return reports.kpi_total_orders(_fact(spark, root))


def kpi_total_cost(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard card: total landed cost."""
    return reports.kpi_total_cost(_fact(spark, root, "total_cost"))


def kpi_avg_delivery_delay(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard card: average delivery delay in days."""
    return reports.kpi_avg_delivery_delay(_fact(spark, root, "delivery_delay_days"))


def kpi_quality_issue_pct(spark: SparkSession, root: str) -> DataFrame:
    """Dashboard card: flagged lines per 100 distinct orders."""
    return reports.kpi_quality_issue_pct(_fact(spark, root, "order_id", "has_quality_issue"))


def spend_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Procurement spend per product category, ranked."""
    silver = _silver(spark, root)
    return reports.spend_by_category(model.fact_procurement(silver), model.dim_product(silver))


def order_volume_by_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders per supplier with its name, ranked."""
    silver = _silver(spark, root)
    return reports.order_volume_by_supplier(model.fact_procurement(silver), model.dim_supplier(silver))


def procurement_cost_trend(spark: SparkSession, root: str) -> DataFrame:
    """Procurement spend per calendar month, in time order."""
    return reports.procurement_cost_trend(_fact(spark, root, "order_date", "date_id", "procurement_cost"))


def ordered_vs_received(spark: SparkSession, root: str) -> DataFrame:
    """Ordered and received quantities and the fulfillment rate per product category."""
    silver = _silver(spark, root)
    return reports.ordered_vs_received(model.fact_procurement(silver), model.dim_product(silver))


def delay_by_transport(spark: SparkSession, root: str) -> DataFrame:
    """Average delivery delay per transport mode, ranked."""
    return reports.delay_by_transport(_fact(spark, root, "transport_mode", "delivery_delay_days"))


def defect_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Mean line defect rate per product category, ranked."""
    silver = _silver(spark, root)
    return reports.defect_rate_by_category(model.fact_procurement(silver), model.dim_product(silver))


def quality_issues_by_supplier(spark: SparkSession, root: str) -> DataFrame:
    """Flagged lines per supplier with its name, ranked."""
    silver = _silver(spark, root)
    return reports.quality_issues_by_supplier(model.fact_procurement(silver), model.dim_supplier(silver))


def order_status_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Distinct orders per order status and each status's share."""
    return reports.order_status_distribution(_fact(spark, root))


# Suppliers and lines held more than once ------------------------------------


def supplier_groups(spark: SparkSession, root: str) -> DataFrame:
    """Supplier ids that share names, directly or through others, with the cost of each group."""
    return duplicates.supplier_groups(_silver(spark, root))


def double_counted_lines(spark: SparkSession, root: str) -> DataFrame:
    """Orders with less complete copies of a line, their number and the cost counted twice."""
    return duplicates.double_counted_lines(add_delivery_measures(_cleaned(spark, root).select(*ORDER_COLUMNS)))


# Publishing jobs ----------------------------------------------------------


def _report(spark: SparkSession, counts: dict[str, int], tables) -> DataFrame:
    rows = [(name, int(counts[name])) for name in tables if name in counts]
    return spark.createDataFrame(rows, _REPORT_SCHEMA)


def _with_silver(spark: SparkSession, root: str, label: str) -> str:
    raw, aliases = read_inputs(spark, root)
    out = run_folder(spark, label)
    write_silver(raw, aliases, out)
    return out


def gold_dimensions_job(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the four written dimensions; no rows if the key gate
    fails (nothing is written then)."""
    out = _with_silver(spark, root, "gold-dimensions")
    try:
        report = gold.gold_dimensions_job(spark, out)
    except GateError:
        return spark.createDataFrame([], _REPORT_SCHEMA)
    return _report(spark, report.row_counts, gold.DIMENSION_BUILDERS)


def gold_fact_job(spark: SparkSession, root: str) -> DataFrame:
    """The written fact, read back; empty if a gate fails."""
    out = _with_silver(spark, root, "gold-fact")
    try:
        gold.gold_fact_job(spark, out)
    except (GateError, MissingColumnsError):
        return model.fact_procurement(read_layer(spark, out, "silver")).limit(0)
    return read_layer(spark, out, "fact_procurement")


def gold_aggregations_job(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the four aggregates, built by the aggregation job from
    the fact as built from Silver."""
    out = _with_silver(spark, root, "gold-aggregations")
    write_layer(model.fact_procurement(read_layer(spark, out, "silver")), out, "fact_procurement")
    try:
        report = gold.gold_aggregations_job(spark, out)
    except MissingColumnsError:
        return spark.createDataFrame([], _REPORT_SCHEMA)
    return _report(spark, report.row_counts, gold.AGGREGATE_BUILDERS)


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of Silver and the nine Gold tables after a full gated
    refresh; no rows when a gate stops the publish."""
    raw, aliases = read_inputs(spark, root)
    out = run_folder(spark, "full-refresh")
    try:
        report = run_full_refresh(spark, raw, aliases, out)
    except (GateError, MissingColumnsError):
        return spark.createDataFrame([], _REPORT_SCHEMA)
    return _report(spark, report.row_counts, ["silver", *gold.DIMENSION_BUILDERS, "fact_procurement", *gold.AGGREGATE_BUILDERS])


def withdraw_upload(spark: SparkSession, root: str) -> DataFrame:
    """The four Gold aggregates after the latest upload was taken out of Silver and Gold again."""
    raw, aliases = read_inputs(spark, root)
    out = _with_silver(spark, root, "withdraw-upload")
    gold.write_gold(read_layer(spark, out, "silver"), out)
    latest = _uploads(spark, root).orderBy(F.desc("uploaded_at"), F.desc("file_id")).first()
    withdraw_uploads(raw, aliases, out, [latest.file_id] if latest else [])
    return streaming_gold.shared_measures(spark, out)


# Streaming ----------------------------------------------------------------


def _snapshot_stream(spark: SparkSession, root: str, label: str, gold_refresh: bool):
    out = run_folder(spark, label)
    query = streaming.start_silver_snapshots(
        spark,
        table_glob(root, "upload_files"),
        lambda: read_inputs(spark, root)[0],
        lambda: read_inputs(spark, root)[1],
        out,
        f"{out}/_checkpoints/snapshots",
        gold=gold_refresh,
    )
    query.awaitTermination()
    return out


def stream_silver_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Silver after streaming every upload, each replacing Silver with its
    own rows: the Silver of the latest upload."""
    out = _snapshot_stream(spark, root, "silver-snapshots", gold_refresh=False)
    return read_layer(spark, out, "silver")


def stream_gold_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the nine Gold tables after the upload stream, rebuilt
    once per micro-batch from its latest upload that passes the gates; no
    rows when none did."""
    out = _snapshot_stream(spark, root, "gold-refresh", gold_refresh=True)
    if not path_exists(spark, layer_path(out, "fact_procurement")):
        return spark.createDataFrame([], _REPORT_SCHEMA)
    counts = {name: read_layer(spark, out, name).count() for name in GOLD_TABLES}
    return _report(spark, counts, GOLD_TABLES)


def silver_incremental(spark: SparkSession, root: str) -> DataFrame:
    """Silver maintained incrementally from the stream of purchase-order
    rows, deduplicated against everything seen before."""
    _, aliases = read_inputs(spark, root)
    out = run_folder(spark, "silver-incremental")
    query = streaming.start_silver_incremental(
        spark, table_glob(root, "purchase_orders"), aliases, out, f"{out}/_checkpoints/incremental"
    )
    query.awaitTermination()
    return streaming.read_incremental_silver(spark, out)


def gold_incremental(spark: SparkSession, root: str) -> DataFrame:
    """The four Gold aggregates kept current from the stream of purchase-order
    rows, with the measures that they share."""
    _, aliases = read_inputs(spark, root)
    out = run_folder(spark, "gold-incremental")
    streaming_gold.start_gold_incremental(
        spark, table_glob(root, "purchase_orders"), aliases, out, f"{out}/_checkpoints/incremental"
    ).awaitTermination()
    return streaming_gold.shared_measures(spark, out)


def lead_time_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """The usual and the cautious lead time of every supplier, from the stream of purchase-order rows."""
    _, aliases = read_inputs(spark, root)
    out = run_folder(spark, "lead-times")
    lead_times.start_lead_times(
        spark, table_glob(root, "purchase_orders"), aliases, out, f"{out}/_checkpoints/incremental"
    ).awaitTermination()
    return lead_times.read_lead_times(spark, out)


def stream_user_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Every user's sessions, from the stream of events; 30 minutes without an event end a session."""
    out = run_folder(spark, "user-sessions")
    sessions.start_user_sessions(spark, table_glob(root, "events"), out, f"{out}/_checkpoints/events").awaitTermination()
    return sessions.read_user_sessions(spark, out)
