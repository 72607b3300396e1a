"""Table specs: column, key and constraint metadata that Parquet files cannot store."""

from keelbook.catalog.business import BUSINESS
from keelbook.catalog.spec import RUN_TIME, Catalog, ColumnSpec, ForeignKey, TableSpec
from keelbook.catalog.staff import STAFF

__all__ = [
    "BUSINESS",
    "RUN_TIME",
    "STAFF",
    "Catalog",
    "ColumnSpec",
    "ForeignKey",
    "TableSpec",
]
