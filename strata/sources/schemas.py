"""Declared schemas of the six raw extracts and the layer table names.

Files bind to these schemas by position; every column is nullable and no key
is declared, because keys are checked afterwards by the quality checks.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

# Raw extract name -> Spark DDL of its columns, in file order.
SOURCE_SCHEMAS: dict[str, str] = {
    "crm_cust_info": (
        "cst_id BIGINT, cst_key STRING, cst_firstname STRING, cst_lastname STRING, "
        "cst_material_status STRING, cst_gndr STRING, cst_create_date DATE"
    ),
    "crm_prd_info": (
        "prd_id BIGINT, prd_key STRING, prd_nm STRING, prd_cost INT, prd_line STRING, "
        "prd_start_dt TIMESTAMP_NTZ, prd_end_dt TIMESTAMP_NTZ"
    ),
    "crm_sales_details": (
        "sls_ord_num STRING, sls_prd_key STRING, sls_cust_id BIGINT, sls_order_dt INT, "
        "sls_ship_dt INT, sls_due_dt INT, sls_sales INT, sls_quantity INT, sls_price INT"
    ),
    "erp_cust_az12": "cid STRING, bdate DATE, gen STRING",
    "erp_loc_a101": "cid STRING, cntry STRING",
    "erp_px_cat_giv2": "id STRING, cat STRING, subcat STRING, maintenance STRING",
}

# Load order of the bronze layer: customers, products, sales, then the ERP tables.
SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

# Silver table names, in load order, and the bronze table each one cleans.
SILVER_SOURCES: dict[str, str] = {
    "silver_customers": "crm_cust_info",
    "silver_products": "crm_prd_info",
    "silver_sales": "crm_sales_details",
    "silver_demographics": "erp_cust_az12",
    "silver_locations": "erp_loc_a101",
    "silver_categories": "erp_px_cat_giv2",
}

GOLD_OBJECTS: tuple[str, ...] = ("dim_customers", "dim_products", "fact_sales")

LOAD_TIME_COLUMN = "dwh_create_date"


def source_schema(name: str) -> StructType:
    return StructType.fromDDL(SOURCE_SCHEMAS[name])
