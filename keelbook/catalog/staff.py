"""Specs for the snapshot-only staff tables. Two share a name across schemas, and two have circular foreign keys."""

from keelbook.catalog.spec import RUN_TIME, Catalog, ColumnSpec, ForeignKey, TableSpec

NOTED_AT = ColumnSpec("noted_at", "timestamp_ntz", required=True, default=RUN_TIME)
NOTE = ColumnSpec("note", "string", required=True)
EMPLOYEE_FOREIGN_KEY = ForeignKey(
    ("employee_id",), "employees", ("employee_id",), cascade=True
)


def _staff_table(
    schema: str, name: str, identity: str, *columns: ColumnSpec, **keys: tuple
) -> TableSpec:
    columns = (ColumnSpec(identity, "bigint", required=True), *columns)
    return TableSpec(
        schema,
        name,
        columns,
        primary_key=(identity,),
        identity=identity,
        stored=False,
        **keys
    )


STAFF = Catalog(
    (
        _staff_table(
            "common",
            "teams",
            "team_id",
            ColumnSpec("team_name", "string", required=True, max_length=256),
            ColumnSpec("lead_id", "bigint"),
            foreign_keys=(ForeignKey(("lead_id",), "employees", ("employee_id",)),),
        ),
        _staff_table(
            "common",
            "employees",
            "employee_id",
            ColumnSpec("employee_name", "string", required=True, max_length=256),
            ColumnSpec("email", "string", required=True, max_length=256),
            ColumnSpec("team_id", "bigint", required=True),
            ColumnSpec("default_car_id", "bigint"),
            foreign_keys=(ForeignKey(("team_id",), "teams", ("team_id",)),),
            links=(ForeignKey(("default_car_id",), "cars", ("car_id",)),),
        ),
        _staff_table(
            "common",
            "notes",
            "note_id",
            NOTED_AT,
            NOTE,
            ColumnSpec("complete", "boolean"),
            ColumnSpec("employee_id", "bigint"),
            foreign_keys=(EMPLOYEE_FOREIGN_KEY,),
        ),
        _staff_table(
            "accounting",
            "assignments",
            "assignment_id",
            ColumnSpec("duty", "string", required=True, max_length=50),
            ColumnSpec("employee_id", "bigint", required=True),
            ColumnSpec("project_id", "bigint", required=True),
            foreign_keys=(EMPLOYEE_FOREIGN_KEY,),
            links=(ForeignKey(("project_id",), "projects", ("project_id",)),),
        ),
        _staff_table(
            "accounting",
            "notes",
            "note_id",
            NOTED_AT,
            NOTE,
            ColumnSpec("amount", "decimal(18,2)"),
            ColumnSpec(
                "currency", "string", required=True, max_length=5, default="USD"
            ),
            ColumnSpec("assignment_id", "bigint", required=True),
            foreign_keys=(
                ForeignKey(
                    ("assignment_id",), "assignments", ("assignment_id",), cascade=True
                ),
            ),
        ),
    )
)
