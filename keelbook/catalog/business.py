"""Table specs for the small-business database: cars and their costs, timesheets, invoices, loans and user accounts."""

from keelbook.catalog.spec import RUN_TIME, Catalog, ColumnSpec, ForeignKey, TableSpec
from keelbook.functions.numbers import MONEY_TYPE, finite_sql, money_sql
from keelbook.functions.worktime import worked_minutes_sql

MILES_TYPE = "decimal(14,4)"
TIMESTAMP_TYPE = "timestamp_ntz"


def _required_column(
    name: str, data_type: str, length: int | None = None, default: str | None = None
) -> ColumnSpec:
    return ColumnSpec(
        name, data_type, required=True, max_length=length, default=default
    )


def _optional_column(
    name: str, data_type: str, length: int | None = None
) -> ColumnSpec:
    return ColumnSpec(name, data_type, max_length=length)


def _table_foreign_key(column: str, parent: str, cascade: bool = False) -> ForeignKey:
    return ForeignKey((column,), parent, (column,), cascade=cascade)


def _master_list_foreign_key(
    column: str, list_name: str, entry_column: str = "entry_id"
) -> ForeignKey:
    return ForeignKey(
        (column,), "master_lists", (entry_column,), f"list_name = '{list_name}'"
    )


MASTER_LISTS = TableSpec(
    "common",
    "master_lists",
    (
        _required_column("entry_id", "bigint"),
        _required_column("list_name", "string"),
        _required_column("entry_name", "string", 256),
        _optional_column("user_guid", "string"),
        _optional_column("address1", "string", 256),
        _optional_column("address2", "string", 256),
        _optional_column("city", "string", 256),
        _optional_column("state_name", "string", 256),
        _optional_column("zip_code", "string", 256),
        _optional_column("details", "string"),
        _optional_column("rules_xml", "string"),
    ),
    primary_key=("entry_id", "list_name"),
)

CARS = TableSpec(
    "vehicles",
    "cars",
    (
        _required_column("car_id", "bigint"),
        _required_column("driver_id", "bigint"),
        _required_column("make", "string", 100),
        _required_column("model_name", "string", 100),
        _required_column("model_year", "int"),
        _optional_column("sub_model", "string", 100),
        _required_column("starting_miles", "decimal(12,2)"),
        _optional_column("notes", "string"),
        _optional_column("purchased_at", TIMESTAMP_TYPE),
        _optional_column("sold_at", TIMESTAMP_TYPE),
    ),
    primary_key=("car_id",),
    identity="car_id",
    foreign_keys=(_master_list_foreign_key("driver_id", "Drivers"),),
)

FILL_UPS = TableSpec(
    "vehicles",
    "fill_ups",
    (
        _required_column("fill_up_id", "bigint"),
        _required_column("car_id", "bigint"),
        _required_column("filled_at", TIMESTAMP_TYPE),
        _required_column("cost_per_gallon", MONEY_TYPE),
        _required_column("gallons", "decimal(14,4)"),
        _required_column("octane", "int"),
        _required_column("tank_miles", MILES_TYPE),
        _required_column("total_miles", MILES_TYPE),
        _required_column("station", "string", 256),
        _optional_column("notes", "string"),
    ),
    primary_key=("fill_up_id",),
    identity="fill_up_id",
    foreign_keys=(_table_foreign_key("car_id", "cars"),),
    links=(_master_list_foreign_key("station", "Stations", "entry_name"),),
    computed={
        "extended_cost": money_sql("cost_per_gallon * gallons"),
        "miles_per_gallon": "try_cast(if(gallons = 0, 0, try_divide(tank_miles, gallons)) AS decimal(14,4))",
    },
)

_SERVICE_COST_SQL = """CASE row_source
    WHEN 'OilChanges' THEN
        (coalesce(oil_cost, 0) + coalesce(filter_cost, 0) + coalesce(labor_cost, 0) + coalesce(other_cost, 0))
        * (1 + coalesce(tax_rate, 0))
    WHEN 'OtherServices' THEN unit_cost * (1 + tax_rate)
    WHEN 'Tires' THEN unit_cost * quantity * (1 + tax_rate)
END"""
_WARRANTY_END_SQL = "try_add(recorded_at, make_ym_interval(0, warranty_months))"

CAR_RECORDS = TableSpec(
    "vehicles",
    "car_records",
    (
        _required_column("row_id", "bigint"),
        _required_column("row_source", "string"),
        _required_column("car_id", "bigint"),
        _optional_column("recorded_at", TIMESTAMP_TYPE),
        _optional_column("notes", "string"),
        _optional_column("amount", MONEY_TYPE),
        _optional_column("paid_to", "string", 100),
        _optional_column("miles", MILES_TYPE),
        _optional_column("tax_rate", "decimal(4,4)"),
        _optional_column("shop", "string", 100),
        _optional_column("oil_brand", "string", 100),
        _optional_column("filter_brand", "string", 100),
        _optional_column("quarts", "decimal(7,4)"),
        _optional_column("oil_cost", MONEY_TYPE),
        _optional_column("filter_cost", MONEY_TYPE),
        _optional_column("labor_cost", MONEY_TYPE),
        _optional_column("other_cost", MONEY_TYPE),
        _optional_column("work_item", "string"),
        _optional_column("unit_cost", MONEY_TYPE),
        _optional_column("tire_make", "string", 256),
        _optional_column("tire_model", "string", 256),
        _optional_column("quantity", "int"),
        _optional_column("warranty_months", "int"),
        _optional_column("warranty_miles", MILES_TYPE),
        _optional_column("completed_on", TIMESTAMP_TYPE),
    ),
    primary_key=("row_id", "row_source"),
    foreign_keys=(_table_foreign_key("car_id", "cars"),),
    computed={
        "extended_cost": money_sql(_SERVICE_COST_SQL),
        "expire_date": (
            f"CASE WHEN row_source = 'Tires' AND year({_WARRANTY_END_SQL}) BETWEEN 1 AND 9999 "
            f"THEN {_WARRANTY_END_SQL} END"
        ),
        "expire_miles": "CASE WHEN row_source = 'Tires' THEN miles + warranty_miles END",
        "is_complete": "CASE WHEN row_source = 'MaintenanceSchedules' THEN completed_on IS NOT NULL END",
    },
)

CUSTOMER_MASTER = TableSpec(
    "common",
    "customer_master",
    (
        _required_column("customer_id", "bigint"),
        _optional_column("company_name", "string", 50),
        _optional_column("first_name", "string", 50),
        _optional_column("last_name", "string", 50),
        _optional_column("address1", "string", 128),
        _optional_column("address2", "string", 128),
        _optional_column("city", "string", 128),
        _optional_column("state_name", "string", 128),
        _optional_column("postal_code", "string", 50),
        _optional_column("country", "string", 50),
        _optional_column("accounting_email", "string", 256),
        _optional_column("contract_email", "string", 256),
        _optional_column("phone", "string", 256),
        _optional_column("notes", "string"),
    ),
    primary_key=("customer_id",),
    identity="customer_id",
)

PROJECTS = TableSpec(
    "accounting",
    "projects",
    (
        _required_column("project_id", "bigint"),
        _required_column("project_name", "string", 50),
        _required_column("customer_id", "bigint"),
        _optional_column("hourly_rate", "double"),
        _optional_column("default_miles", "double"),
        _optional_column("default_term_id", "bigint"),
    ),
    primary_key=("project_id",),
    identity="project_id",
    foreign_keys=(
        _table_foreign_key("customer_id", "customer_master"),
        _master_list_foreign_key("default_term_id", "Terms"),
    ),
)

TIME_LOGS = TableSpec(
    "hours",
    "time_logs",
    (
        _required_column("time_log_id", "bigint"),
        _required_column("work_date", "date"),
        _required_column("start_time", "string"),
        _optional_column("start_break", "string"),
        _optional_column("end_break", "string"),
        _optional_column("end_time", "string"),
        _optional_column("note", "string", 265),
        _optional_column("invoice_id", "bigint"),
        _required_column("project_id", "bigint"),
        _optional_column("miles", "double"),
        _optional_column("car_id", "bigint"),
        _optional_column("period_id", "bigint"),
    ),
    primary_key=("time_log_id",),
    identity="time_log_id",
    foreign_keys=(
        _table_foreign_key("project_id", "projects"),
        _table_foreign_key("car_id", "cars"),
        _table_foreign_key("period_id", "reported_periods"),
    ),
    links=(_table_foreign_key("invoice_id", "invoices"),),
    computed={"hours": f"{worked_minutes_sql()} / 60"},
)

PERIOD_KEY = ("project_id", "period_year", "period_month", "period_week")

REPORTED_PERIODS = TableSpec(
    "hours",
    "reported_periods",
    (
        _required_column("period_id", "bigint"),
        _required_column("project_id", "bigint"),
        _required_column("period_year", "int"),
        _required_column("period_month", "int"),
        _required_column("period_week", "int"),
        _required_column("first_of_week", "date"),
        _optional_column("rendering", "binary"),
    ),
    primary_key=("period_id",),
    unique_keys=(PERIOD_KEY,),
    # Merge on the natural key, because each copy of the database generates its own period ids.
    merge_key=PERIOD_KEY,
    identity="period_id",
    foreign_keys=(_table_foreign_key("project_id", "projects"),),
    computed={"has_rendering": "int(rendering IS NOT NULL)"},
)

INVOICES = TableSpec(
    "accounting",
    "invoices",
    (
        _required_column("invoice_id", "bigint"),
        _required_column("customer_id", "bigint"),
        _optional_column("notes", "string"),
        _optional_column("invoice_date", "date"),
        _optional_column("due_date", "date"),
        _required_column("terms_id", "bigint"),
        _optional_column("terms_and_conditions", "string"),
        _required_column("status_code", "string", 50),
        _optional_column("rendered_mime", "string", 256),
        _optional_column("rendered_invoice", "binary"),
        _optional_column("invoice_number", "int"),
        _optional_column("paid_at", TIMESTAMP_TYPE),
        _optional_column("remark", "string"),
    ),
    primary_key=("invoice_id",),
    identity="invoice_id",
    foreign_keys=(
        _table_foreign_key("customer_id", "customer_master"),
        _master_list_foreign_key("terms_id", "Terms"),
    ),
    computed={"has_rendered_invoice": "int(rendered_invoice IS NOT NULL)"},
)

INVOICE_LINES = TableSpec(
    "accounting",
    "invoice_lines",
    (
        _required_column("line_id", "bigint"),
        _required_column("description", "string", 256),
        _required_column("quantity", "double"),
        _required_column("unit_price", "double"),
        _optional_column("tax_rate", "double"),
        _optional_column("project_id", "bigint"),
        _optional_column("invoice_id", "bigint"),
    ),
    primary_key=("line_id",),
    identity="line_id",
    foreign_keys=(_table_foreign_key("invoice_id", "invoices"),),
    links=(_table_foreign_key("project_id", "projects"),),
    computed={
        "extended_amount": finite_sql("quantity * unit_price"),
        "tax_amount": finite_sql("quantity * unit_price * tax_rate"),
        "total_amount": finite_sql(
            "quantity * unit_price * (1 + coalesce(tax_rate, 0))"
        ),
    },
)

LOAN_TRANSACTIONS = TableSpec(
    "loans",
    "loan_transactions",
    (
        _required_column("transaction_id", "bigint"),
        _required_column("customer_id", "bigint"),
        _optional_column("credit", "decimal(18,8)"),
        _optional_column("debit", "decimal(18,8)"),
        _optional_column("note", "string"),
        _required_column("posted_at", TIMESTAMP_TYPE, default=RUN_TIME),
        _required_column("currency", "string", 5, default="USD"),
        _optional_column("related_id", "bigint"),
    ),
    primary_key=("transaction_id",),
    identity="transaction_id",
    foreign_keys=(_table_foreign_key("customer_id", "customer_master"),),
    links=(ForeignKey(("related_id",), "loan_transactions", ("transaction_id",)),),
)

USERS = TableSpec(
    "dbo",
    "users",
    (
        _required_column("user_id", "string", 128),
        _required_column("user_name", "string", 256),
        _optional_column("email", "string", 256),
        _required_column("email_confirmed", "boolean"),
        _required_column("access_failed_count", "int"),
    ),
    primary_key=("user_id",),
    unique_keys=(("user_name",),),
    stored=False,
)

ROLES = TableSpec(
    "dbo",
    "roles",
    (
        _required_column("role_id", "string", 128),
        _required_column("role_name", "string", 256),
    ),
    primary_key=("role_id",),
    unique_keys=(("role_name",),),
    stored=False,
)

USER_ROLES = TableSpec(
    "dbo",
    "user_roles",
    (_required_column("user_id", "string"), _required_column("role_id", "string")),
    primary_key=("user_id", "role_id"),
    foreign_keys=(
        _table_foreign_key("user_id", "users", cascade=True),
        _table_foreign_key("role_id", "roles", cascade=True),
    ),
    stored=False,
)

USER_CLAIMS = TableSpec(
    "dbo",
    "user_claims",
    (
        _required_column("claim_id", "bigint"),
        _required_column("user_id", "string"),
        _optional_column("claim_type", "string"),
        _optional_column("claim_value", "string"),
    ),
    primary_key=("claim_id",),
    identity="claim_id",
    foreign_keys=(_table_foreign_key("user_id", "users", cascade=True),),
    stored=False,
)

BUSINESS = Catalog(
    (
        MASTER_LISTS,
        CARS,
        FILL_UPS,
        CAR_RECORDS,
        CUSTOMER_MASTER,
        PROJECTS,
        TIME_LOGS,
        REPORTED_PERIODS,
        INVOICES,
        INVOICE_LINES,
        LOAN_TRANSACTIONS,
        USERS,
        ROLES,
        USER_ROLES,
        USER_CLAIMS,
    )
)
