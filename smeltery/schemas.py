"""Schema definitions for the source feeds and core warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass

MAX_TEXT_LENGTH = 50
LOAD_TIME = "dwh_create_date"
# Prefix that the ERP adds to most customer numbers.
ERP_ID_PREFIX = "NAS"

_REJECT_DDL = (
    "feed string, file_name string, line_text string, field_count int, reason string"
)


@dataclass(frozen=True)
class Table:
    """A flat warehouse table. All columns are nullable and no key constraints are enforced.

    ``sorted_by`` optionally names the most common filter column. Each file is sorted by it, so
    Parquet's page index can skip non-matching pages. ``merge_key`` is the SQL expression that
    matches incoming rows to the existing rows they replace during a merge.
    """

    layer: str
    name: str
    ddl: str
    sorted_by: str | None = None
    merge_key: str | None = None

    def __str__(self) -> str:
        return f"{self.layer}.{self.name}"

    @property
    def types(self) -> dict[str, str]:
        return dict(column.split() for column in self.ddl.split(", "))

    @property
    def columns(self) -> list[str]:
        return list(self.types)


@dataclass(frozen=True)
class Feed:
    """A CSV feed from a source system, with its target tables and their merge keys."""

    name: str
    folder: str
    file_stem: str
    raw_ddl: str
    raw_key: str
    clean_key: str
    clean_ddl: str | None = None

    @property
    def bronze(self) -> Table:
        return Table("bronze", self.name, self.raw_ddl, merge_key=self.raw_key)

    @property
    def silver(self) -> Table:
        ddl = f"{self.clean_ddl or self.raw_ddl}, {LOAD_TIME} timestamp_ntz"
        return Table("silver", self.name, ddl, merge_key=self.clean_key)

    @property
    def clean_columns(self) -> list[str]:
        """The silver data columns, excluding the load timestamp."""
        return [name for name in self.silver.columns if name != LOAD_TIME]

    @property
    def quarantine(self) -> Table:
        """The quarantine table for lines rejected by the latest full load."""
        return Table("bronze", f"{self.name}_rejects", _REJECT_DDL)

    @property
    def delivery_quarantine(self) -> Table:
        """The quarantine table for lines rejected by merges and streams, keyed by source folder."""
        ddl = f"delivery string, {_REJECT_DDL}"
        return Table("silver", f"{self.name}_rejects", ddl, merge_key="delivery")


# File names and schemas match the CRM and ERP exports.
CUSTOMERS = Feed(
    name="crm_cust_info",
    folder="source_crm",
    file_stem="cust_info",
    raw_ddl="cst_id bigint, cst_key string, cst_firstname string, cst_lastname string, "
    "cst_marital_status string, cst_gndr string, cst_create_date date",
    raw_key="string(cst_id) || ' ' || nvl(string(cst_create_date), 'undated')",
    clean_key="cst_id",
)
PRODUCTS = Feed(
    name="crm_prd_info",
    folder="source_crm",
    file_stem="prd_info",
    raw_ddl="prd_id bigint, prd_key string, prd_nm string, prd_cost int, prd_line string, "
    "prd_start_dt timestamp_ntz, prd_end_dt timestamp_ntz",
    clean_ddl="prd_id bigint, cat_id string, prd_key string, prd_nm string, prd_cost int, "
    "prd_line string, prd_start_dt date, prd_end_dt date",
    raw_key="prd_id",
    clean_key="nvl(upper(rtrim(prd_key)), '')",
)
SALES = Feed(
    name="crm_sales_details",
    folder="source_crm",
    file_stem="sales_details",
    raw_ddl="sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt int, "
    "sls_ship_dt int, sls_due_dt int, sls_sales int, sls_quantity int, sls_price int",
    clean_ddl="sls_ord_num string, sls_prd_key string, sls_cust_id bigint, sls_order_dt date, "
    "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int",
    raw_key="sls_ord_num",
    clean_key="sls_ord_num",
)
DEMOGRAPHICS = Feed(
    name="erp_cust_az12",
    folder="source_erp",
    file_stem="CUST_AZ12",
    raw_ddl="cid string, bdate date, gen string",
    raw_key=f"regexp_replace(upper(rtrim(cid)), '^{ERP_ID_PREFIX}', '')",
    clean_key="upper(rtrim(cid))",
)
LOCATIONS = Feed(
    name="erp_loc_a101",
    folder="source_erp",
    file_stem="loc_a101",
    raw_ddl="cid string, cntry string",
    raw_key="upper(rtrim(replace(cid, '-')))",
    clean_key="upper(rtrim(cid))",
)
CATEGORIES = Feed(
    name="erp_px_cat_g1v2",
    folder="source_erp",
    file_stem="PX_CAT_G1V2",
    raw_ddl="id string, cat string, subcat string, maintenance string",
    raw_key="upper(rtrim(id))",
    clean_key="upper(rtrim(id))",
)

# In load order.
FEEDS = (CUSTOMERS, PRODUCTS, SALES, DEMOGRAPHICS, LOCATIONS, CATEGORIES)

DIM_CUSTOMERS = Table(
    "gold",
    "dim_customers",
    "customer_key bigint, customer_id bigint, customer_number string, first_name string, "
    "last_name string, country string, marital_status string, gender string, birthdate date, "
    "cst_create_date date",
    merge_key="customer_key",
)
DIM_PRODUCTS = Table(
    "gold",
    "dim_products",
    "product_key bigint, product_id bigint, product_number string, product_name string, "
    "category_id string, category string, subcategory string, maintenance string, cost int, "
    "product_line string, start_date date",
    merge_key="product_key",
)
FACT_SALES = Table(
    "gold",
    "fact_sales",
    "order_number string, product_key bigint, customer_key bigint, order_date date, "
    "shipping_date date, due_date date, sales_amount int, quantity int, price int",
    sorted_by="order_date",
    # Lines with a null order number share one merge key, so they are replaced as a group.
    merge_key="nvl('#' || order_number, '')",
)

STAR_TABLES = (DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES)
