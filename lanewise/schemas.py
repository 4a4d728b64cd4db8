"""Declared schemas and constraints for the raw extracts, the clean tables and the star schema.

All monetary columns are decimals, so that sums do not depend on how the rows are partitioned.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()

MONEY = DecimalType(20, 2)
# Replacement costs are percentiles interpolated between amounts in cents, which need two extra decimal places.
COST = DecimalType(22, 4)
COST_RATIO = DecimalType(24, 4)
LINE_DECIMAL = DecimalType(36, 18)
DISCOUNT = DecimalType(19, 18)
LINE_TOTAL = DecimalType(22, 2)


def _typed_fields(**types: DataType) -> list[StructField]:
    return [StructField(name, dtype) for name, dtype in types.items()]


def _string_fields(*names: str) -> list[StructField]:
    return [StructField(name, TEXT) for name in names]


def _order_fields(
    date_type: DataType, cost_type: DataType, value_type: DataType
) -> list[StructField]:
    return _typed_fields(
        order_id=TEXT,
        customer_id=TEXT,
        order_date=date_type,
        expected_delivery_date=date_type,
        actual_delivery_date=date_type,
        carrier_id=TEXT,
        warehouse_id=TEXT,
        region=TEXT,
        country=TEXT,
        order_status=TEXT,
        shipping_cost=cost_type,
        order_value=value_type,
        priority_level=TEXT,
    )


def _build_extract_schema(fields: list[StructField]) -> StructType:
    return StructType(_typed_fields(source_row=LONG) + fields)


ORDER_DATES = ("order_date", "expected_delivery_date", "actual_delivery_date")

ORDERS = StructType(_order_fields(DATE, COST, MONEY))
ORDER_LINES = StructType(
    _string_fields("order_line_id", "order_id", "product_id")
    + _typed_fields(
        quantity=LINE_DECIMAL,
        unit_price=LINE_DECIMAL,
        discount=DISCOUNT,
        line_total=LINE_TOTAL,
    )
)

DIM_CUSTOMER = StructType(
    _string_fields("customer_id", "customer_segment", "industry", "country", "region")
)
DIM_PRODUCT = StructType(
    _string_fields("product_id", "product_name", "category", "subcategory")
    + _typed_fields(weight=DOUBLE, volume=DOUBLE)
)
DIM_CARRIER = StructType(
    _string_fields("carrier_id", "carrier_name", "carrier_type", "service_level")
)
DIM_WAREHOUSE = StructType(
    _string_fields("warehouse_id", "warehouse_name", "city", "region", "country")
)
DIM_DATE = StructType(
    _typed_fields(
        date_key=INT,
        date=DATE,
        year=INT,
        quarter=INT,
        month=INT,
        month_name=TEXT,
        month_abbr=TEXT,
        week=INT,
        day_of_month=INT,
        day_of_week=INT,
        day_name=TEXT,
        is_weekend=INT,
        year_month=TEXT,
        year_quarter=TEXT,
    )
)

FACT_ORDERS = StructType(
    _string_fields(
        "order_id", "customer_id", "carrier_id", "warehouse_id", "main_product_id"
    )
    + _typed_fields(order_date_key=INT, expected_date_key=INT, actual_date_key=INT)
    + _typed_fields(
        order_date=DATE, expected_delivery_date=DATE, actual_delivery_date=DATE
    )
    + _typed_fields(
        order_year=INT, order_month=INT, order_quarter=INT, order_year_month=TEXT
    )
    + _string_fields("region", "country", "order_status", "priority_level")
    + _typed_fields(
        order_value=MONEY, shipping_cost=COST, shipping_cost_ratio=COST_RATIO
    )
    + _typed_fields(
        total_items=LONG,
        total_lines=LONG,
        avg_unit_price=MONEY,
        avg_discount=DecimalType(5, 4),
        lines_total_value=DecimalType(32, 2),
    )
    + _typed_fields(delay_days=INT, is_late=INT, lead_time_days=INT)
)

ANALYTICS = StructType(
    FACT_ORDERS.fields
    + _string_fields("carrier_name", "carrier_type", "service_level")
    + _string_fields("warehouse_name", "city", "warehouse_region", "warehouse_country")
    + _string_fields("main_category", "main_subcategory")
    + _typed_fields(
        is_on_time=INT, is_critical=INT, is_high_value=INT, delay_bucket=TEXT
    )
)

STAR_TABLES = {
    "dim_date": DIM_DATE,
    "dim_customer": DIM_CUSTOMER,
    "dim_product": DIM_PRODUCT,
    "dim_carrier": DIM_CARRIER,
    "dim_warehouse": DIM_WAREHOUSE,
    "fact_orders": FACT_ORDERS,
    "analytics": ANALYTICS,
}

RAW_TABLES = {
    "raw_orders": _build_extract_schema(_string_fields(*ORDERS.names)),
    "raw_order_lines": _build_extract_schema(_string_fields(*ORDER_LINES.names)),
    "raw_customers": _build_extract_schema(DIM_CUSTOMER.fields),
    "raw_products": _build_extract_schema(DIM_PRODUCT.fields),
    "raw_carriers": _build_extract_schema(DIM_CARRIER.fields),
    "raw_warehouses": _build_extract_schema(DIM_WAREHOUSE.fields),
    "order_updates": StructType(
        _typed_fields(
            update_id=LONG, updated_at=TimestampType(), received_at=TimestampType()
        )
        + _order_fields(DATE, DecimalType(12, 2), DecimalType(12, 2))
    ),
    "order_file_lines": StructType(
        _typed_fields(file_name=TEXT, line_no=LONG, line_text=TEXT)
    ),
    "dashboard_filters": StructType(_string_fields("filter_set", "slicer", "choice")),
    "warehouse_capacity": _build_extract_schema(
        _typed_fields(
            warehouse_id=TEXT,
            dock_id=LONG,
            plan_date=DATE,
            capacity_orders=DecimalType(12, 4),
        )
    ),
}

# The key column of each extract.
EXTRACT_KEYS = {
    "raw_orders": "order_id",
    "raw_order_lines": "order_line_id",
    "raw_customers": "customer_id",
    "raw_products": "product_id",
    "raw_carriers": "carrier_id",
    "raw_warehouses": "warehouse_id",
}

# The master data extract that each dimension is built from.
MASTER_EXTRACTS = {
    "dim_customer": "raw_customers",
    "dim_product": "raw_products",
    "dim_carrier": "raw_carriers",
    "dim_warehouse": "raw_warehouses",
}

DIMENSIONS = ("dim_date", *MASTER_EXTRACTS)

PRIMARY_KEYS = {table: schema.names[0] for table, schema in STAR_TABLES.items()}

# Partition the fact table by month to enable partition pruning for reports filtered by period.
PARTITION_COLUMNS = {"fact_orders": "order_year_month"}

# The fact table's foreign keys and the dimensions they reference.
FOREIGN_KEYS = {
    "customer_id": "dim_customer",
    "carrier_id": "dim_carrier",
    "warehouse_id": "dim_warehouse",
    "main_product_id": "dim_product",
    "order_date_key": "dim_date",
    "expected_date_key": "dim_date",
    "actual_date_key": "dim_date",
}

NOT_NULL_COLUMNS = {
    **{
        table: tuple(STAR_TABLES[table].names[1:])
        for table in ("dim_customer", "dim_carrier", "dim_warehouse")
    },
    "dim_product": ("product_name", "category", "subcategory"),
    "fact_orders": (
        "order_date",
        "order_year",
        "order_month",
        "order_quarter",
        "order_year_month",
        "region",
        "country",
        "order_status",
        "priority_level",
        "order_value",
        "shipping_cost",
        "delay_days",
        "is_late",
        "lead_time_days",
    ),
}
