"""Declared schemas of the input tables and a loader that enforces them.

Every table is read with its declared schema, so a file whose column types
drift fails at load time instead of producing wrong numbers.  Reads are lazy:
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS: dict[str, str] = {
    "order_header": (
        "order_header_key BIGINT, web_ord_num BIGINT, web_cust_num BIGINT, webstore_key BIGINT, "
        "order_date DATE, order_date_key BIGINT, order_placed_dttm TIMESTAMP_NTZ, demand_ind BIGINT, "
        "order_source_code STRING, order_status_desc STRING, test_order_flg STRING, "
        "order_dmd_amt DECIMAL(18,2), order_dmd_units BIGINT, order_dmd_sku_cnt BIGINT"
    ),
    "order_line": (
        "order_sku_key BIGINT, order_header_key BIGINT, web_ord_num BIGINT, webstore_key BIGINT, "
        "product_id BIGINT, order_date DATE, promise_date DATE, start_promise_date DATE, "
        "clearance_type_key BIGINT, cust_req_fulfillment_mode_key BIGINT, orig_tot_units BIGINT, "
        "orig_tot_extended_amt DECIMAL(18,2), orig_tot_cost_amt DECIMAL(18,2), "
        "sku_average_cost DECIMAL(18,2), sku_current_cost DECIMAL(18,2), po_box_cd STRING, "
        "web_special_order_flg STRING, hot_market_flg STRING, presale_flg STRING, "
        "designated_ff_channel STRING, order_sku_status_desc STRING"
    ),
    "fulfillment": (
        "order_fulfill_key BIGINT, order_header_key BIGINT, order_fulfill_number STRING, "
        "fulfill_channel STRING, fulfillment_location_cd STRING, fulfill_organization_hierarchy_id BIGINT, "
        "fulfill_vendor_key BIGINT, fulfill_vendor_number BIGINT, fulfill_vendor_name STRING, "
        "ship_state STRING, ship_zip STRING, distribution_fulfill_status_cd STRING, "
        "distribution_fulfill_status STRING, distribution_create_date DATE, "
        "distribution_create_dttm TIMESTAMP_NTZ, first_distribution_ind BIGINT"
    ),
    "parcel": (
        "order_delivery_key BIGINT, tracking_number STRING, sci_tc_lpn_id STRING, carrier_code STRING, "
        "fulfillment_mode_key BIGINT, package_type_descr STRING, delivery_status_cd STRING, "
        "delivery_status STRING, parcel_zone STRING, carrier_billed_weight_lbs DECIMAL(9,2), "
        "actual_shipped_date DATE, actual_shipped_dttm TIMESTAMP_NTZ, local_origin_scan_date DATE, "
        "local_delivery_date DATE, local_delivery_dttm TIMESTAMP_NTZ"
    ),
    "line_txn": (
        "txn_id BIGINT, txn_type STRING, order_sku_key BIGINT, order_header_key BIGINT, "
        "order_fulfill_key BIGINT, order_delivery_key BIGINT, webstore_key BIGINT, txn_date DATE, "
        "txn_dttm TIMESTAMP_NTZ, units BIGINT, amount DECIMAL(18,2), unit_cost DECIMAL(18,2), "
        "decline_units BIGINT, reason_code STRING, reason_desc STRING, "
        "estimated_ship_dttm TIMESTAMP_NTZ, vdc_estimated_ship_dttm TIMESTAMP_NTZ, load_dttm TIMESTAMP_NTZ"
    ),
    "freight_charge": (
        "order_fulfill_key BIGINT, ship_via STRING, carrier_code STRING, "
        "ship_freight_amt DECIMAL(18,2), delivery_tip_amt DECIMAL(18,2)"
    ),
    "tracking_event": (
        "feed STRING, tracking_number STRING, carrier STRING, actual_carrier STRING, "
        "order_number STRING, status_description STRING, event_dttm TIMESTAMP_NTZ"
    ),
    "order_marketing": (
        "transaction_id STRING, order_header_key BIGINT, order_date DATE, report_suite STRING, "
        "ft_channel STRING, lt_channel STRING, ft_channel_key BIGINT, lt_channel_key BIGINT, "
        "ft_campaign STRING, lt_campaign STRING, chain_number BIGINT, "
        "new_co_all_flg BIGINT, new_co_online_flg BIGINT, new_chain_all_flg BIGINT, new_chain_online_flg BIGINT, "
        "lapsed_co_all_flg BIGINT, lapsed_co_online_flg BIGINT, lapsed_chain_all_flg BIGINT, "
        "lapsed_chain_online_flg BIGINT, repeat_co_all_flg BIGINT, repeat_co_online_flg BIGINT, "
        "repeat_chain_all_flg BIGINT, repeat_chain_online_flg BIGINT"
    ),
    "site_hit": (
        "hit_id BIGINT, tran_date DATE, hit_dttm TIMESTAMP_NTZ, date_id BIGINT, _report_suite STRING, "
        "_visit_id STRING, visit_num BIGINT, _webstore_key BIGINT, _order_id BIGINT, _sku BIGINT, "
        "post_purchaseid STRING, duplicate_purchase STRING, page_url STRING, browser_name STRING, "
        "device_type STRING, device_name STRING, geo_dma_name STRING, user_agent STRING, "
        "internal_flag STRING, cart_id STRING, payment_methods STRING, checkout_type STRING, "
        "fulfillment_methods STRING, units BIGINT, revenue DECIMAL(18,2), order_level_discount DECIMAL(18,2), "
        "item_level_discount DECIMAL(18,2), shipping_revenue DECIMAL(18,2), shipping_discount DECIMAL(18,2), "
        "tax_amount DECIMAL(18,2), warranty_revenue DECIMAL(18,2), sa_shown STRING, calendar_offset BIGINT, "
        "shown_promise_date DATE, segments ARRAY<STRING>"
    ),
    "catalog_snapshot": (
        "inv_date DATE, product_id BIGINT, product_number BIGINT, primary_vendor_number BIGINT, "
        "primary_vendor_name STRING, division STRING, department STRING, sub_department STRING, "
        "style_number BIGINT, style_desc STRING, color_desc STRING, size_code_desc STRING, "
        "primary_upc STRING, web_atp_qty BIGINT, vdc_atp_qty BIGINT, vdc_sku_eligible_flg STRING, "
        "sku_current_cost DECIMAL(18,2), "
        "b6_flag STRING, b6_clearance_type_flag STRING, b6_current_margin DECIMAL(18,2), "
        "b6_web_eligibility STRING, b6_web_price DECIMAL(18,2), "
        "b2_flag STRING, b2_clearance_type_flag STRING, b2_current_margin DECIMAL(18,2), "
        "b2_web_eligibility STRING, b2_web_price DECIMAL(18,2), "
        "b4_flag STRING, b4_clearance_type_flag STRING, b4_current_margin DECIMAL(18,2), "
        "b7_flag STRING, b7_clearance_type_flag STRING, b7_current_margin DECIMAL(18,2), "
        "b7_web_eligibility STRING, b7_web_price DECIMAL(18,2)"
    ),
    "store_inventory": (
        "inv_date DATE, product_id BIGINT, organization_hierarchy_id BIGINT, source_system_cd STRING, "
        "onhand_qty BIGINT, sfs_eligible_flg STRING, sfs_loc_eligible_flg STRING, sfs_override_cd STRING, "
        "sfs_alloc_eligible_flg STRING, sfs_alloc_loc_eligible_flg STRING, sfs_alloc_override_cd STRING, "
        "bopis_eligible_flg STRING, bopis_loc_eligible_flg STRING, bopis_override_cd STRING, "
        "isa_eligible_flg STRING, isa_loc_eligible_flg STRING, isa_override_cd STRING, hazmat_flg STRING, "
        "ltl_flg STRING, packable_flg STRING, shippable_flg STRING, clearance_flg STRING, "
        "special_order_vendor_flg STRING, perm_retail DECIMAL(18,2), original_retail DECIMAL(18,2), "
        "store_clearance_flg STRING, sfs_atp_qty BIGINT, bopis_atp_qty BIGINT, available_quantity BIGINT, "
        "allocated_quantity BIGINT, unavailable_qty BIGINT, sfs_store_safety_stock BIGINT, "
        "bopis_store_safety_stock BIGINT"
    ),
    "shipping_mode": (
        "fulfillment_mode_key BIGINT, fulfillment_mode_code STRING, shipping_definition STRING, "
        "service_level_desc STRING"
    ),
}

TABLE_NAMES = tuple(SCHEMAS)


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(data_dir: str, name: str) -> str:
    """Location of a table: ``<data_dir>/<name>.parquet`` (a file or a folder of files)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def snapshot_day(df: DataFrame, day, col: str = "inv_date") -> DataFrame:
    """One day of a daily snapshot; on a date-partitioned table only that partition is read."""
    from pyspark.sql import functions as F

    return df.filter(F.col(col) == F.lit(day))


def _typed_null(field):
    from pyspark.sql import functions as F

    return F.lit(None).cast(field.dataType).alias(field.name)


class Tables:
    """Lazily loaded input tables of one data folder, read once per session.

    ``Tables(spark, "/data/retail").line_txn`` is the ledger DataFrame.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[str, DataFrame] = {}

    @classmethod
    def from_frames(cls, spark: SparkSession, frames: dict[str, DataFrame]) -> "Tables":
        """Tables backed by DataFrames already at hand; absent tables are empty.

        Each given frame is conformed to the declared schema by name.
        """
        t = cls(spark, "")
        for name in SCHEMAS:
            schema = schema_of(name)
            if name in frames:
                df = frames[name]
                t._cache[name] = df.select(*[df[f.name].cast(f.dataType).alias(f.name) if f.name in df.columns
                                            else _typed_null(f) for f in schema.fields])
            else:
                t._cache[name] = spark.createDataFrame([], schema)
        return t

    def replaced(self, frames: dict[str, DataFrame]) -> "Tables":
        """The same tables, but with ``frames`` for those it names."""
        t = Tables(self.spark, self.data_dir)
        t._cache = {**self._cache, **frames}
        return t

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]
