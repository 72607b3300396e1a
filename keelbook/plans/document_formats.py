"""XML document formats: for each element, an ordered mapping of attribute names to SQL expressions."""

from keelbook.functions.text import timestamp_text_sql
from keelbook.functions.xml_text import element_sql, escape_sql

INVOICE_ATTRIBUTES = {
    "id": "invoice_id",
    "notes": escape_sql("notes"),
    "date-invoice": "invoice_date",
    "date-due": "due_date",
    "terms-conditions": escape_sql("terms_and_conditions"),
    "invoice-number": "invoice_number",
}
CUSTOMER_ATTRIBUTES = {
    "id": "customer_id",
    "name-company": escape_sql("company_name"),
    "name-first": escape_sql("first_name"),
    "name-last": escape_sql("last_name"),
    "address1": escape_sql("address1"),
    "address2": escape_sql("address2"),
    "city": escape_sql("city"),
    "state": escape_sql("state_name"),
    "postal": escape_sql("postal_code"),
    "country": escape_sql("country"),
    "email-accounting": escape_sql("accounting_email"),
    "email": escape_sql("contract_email"),
    "phone": escape_sql("phone"),
    "note": escape_sql("notes"),
}
TERMS_ATTRIBUTES = {
    "id": "entry_id",
    "name": escape_sql("entry_name"),
    "details": escape_sql("details"),
}
LINE_ATTRIBUTES = {"id": "line_id", "description": escape_sql("description")}
LINE_PRICE_ATTRIBUTES = {
    "quantity": "quantity",
    "unit-price": "unit_price",
    "tax-rate": "tax_rate",
}
LINE_TOTAL_ATTRIBUTES = {
    "extended-amount": "extended_amount",
    "tax-amount": "tax_amount",
    "line-total": "total_amount",
}
TIME_TOTAL_ATTRIBUTES = {"hours": "hours", "cost": "time_cost"}

DRIVER_ATTRIBUTES = {"id": "driver_id", "name": escape_sql("entry_name")}
CAR_ATTRIBUTES = {
    "id": "car_id",
    "make": escape_sql("make"),
    "model": escape_sql("model_name"),
    "sub-model": escape_sql("sub_model"),
    "starting-miles": "starting_miles",
    "notes": escape_sql("notes"),
    "purchase-date": timestamp_text_sql("purchased_at"),
}
FILL_UP_ATTRIBUTES = {
    "id": "fill_up_id",
    "date": timestamp_text_sql("filled_at"),
    "gallons": "gallons",
    "octane": "octane",
    "tank-miles": "tank_miles",
    "total-miles": "total_miles",
    "station": escape_sql("station"),
    "notes": escape_sql("notes"),
    "miles-per-gallon": "miles_per_gallon",
}
OIL_CHANGE_ATTRIBUTES = {
    "id": "row_id",
    "date": timestamp_text_sql("recorded_at"),
    "change-miles": "miles",
    "oil-brand": escape_sql("oil_brand"),
    "filter-brand": escape_sql("filter_brand"),
    "location": escape_sql("shop"),
    "notes": escape_sql("notes"),
}
OTHER_SERVICE_ATTRIBUTES = {
    "id": "row_id",
    "date": timestamp_text_sql("recorded_at"),
    "miles": "miles",
    "item": escape_sql("work_item"),
    "location": escape_sql("shop"),
    "note": escape_sql("notes"),
}
TIRE_ATTRIBUTES = {
    "id": "row_id",
    "date": timestamp_text_sql("recorded_at"),
    "miles": "miles",
    "make": escape_sql("tire_make"),
    "model": escape_sql("tire_model"),
    "quantity": "quantity",
    "warranty-months": "warranty_months",
    "warranty-miles": "warranty_miles",
    "note": escape_sql("notes"),
    "expire-date": timestamp_text_sql("expire_date"),
    "expire-miles": "expire_miles",
}

# A car's child elements in document order, as (source, element SQL, output count column).
CAR_HISTORY = (
    ("FillUps", element_sql("fill-up", FILL_UP_ATTRIBUTES), "fill_up_count"),
    (
        "OilChanges",
        element_sql("oil-changes", OIL_CHANGE_ATTRIBUTES),
        "oil_change_count",
    ),
    (
        "OtherServices",
        element_sql("other-services", OTHER_SERVICE_ATTRIBUTES),
        "other_service_count",
    ),
    ("Tires", element_sql("tires", TIRE_ATTRIBUTES), "tire_count"),
)
