-- One row per declared column. Each is written as `name type[length]`, then `!` if it is required and
-- the key that it belongs to, if any.
SELECT schema_name, table_name, column_no, split_part(declaration, ' ', 1) AS column_name,
       regexp_extract(declaration, ' ([a-z]+(\(.*\))?)', 1) AS type,
       try_cast(regexp_extract(declaration, '\[(\d+)\]', 1) AS INT) AS max_length,
       contains(declaration, '!') AS required, split_part(declaration, ' ', 3) AS key
FROM (
    SELECT schema_name, table_name, generate_subscripts(columns, 1) AS column_no, unnest(columns) AS declaration
    FROM (VALUES
        ('common', 'master_lists', [
            'entry_id bigint! primary', 'list_name text! primary', 'entry_name text[256]!', 'user_guid text',
            'address1 text[256]', 'address2 text[256]', 'city text[256]', 'state_name text[256]',
            'zip_code text[256]', 'details text', 'rules_xml text']),
        ('vehicles', 'cars', [
            'car_id bigint! primary', 'driver_id bigint!', 'make text[100]!', 'model_name text[100]!',
            'model_year int!', 'sub_model text[100]', 'starting_miles decimal(12,2)!', 'notes text',
            'purchased_at timestamp', 'sold_at timestamp']),
        ('vehicles', 'fill_ups', [
            'fill_up_id bigint! primary', 'car_id bigint!', 'filled_at timestamp!', 'cost_per_gallon decimal(14,4)!',
            'gallons decimal(14,4)!', 'octane int!', 'tank_miles decimal(14,4)!', 'total_miles decimal(14,4)!',
            'station text[256]!', 'notes text']),
        ('vehicles', 'car_records', [
            'row_id bigint! primary', 'row_source text! primary', 'car_id bigint!', 'recorded_at timestamp',
            'notes text', 'amount decimal(14,4)', 'paid_to text[100]', 'miles decimal(14,4)', 'tax_rate decimal(4,4)',
            'shop text[100]', 'oil_brand text[100]', 'filter_brand text[100]', 'quarts decimal(7,4)',
            'oil_cost decimal(14,4)', 'filter_cost decimal(14,4)', 'labor_cost decimal(14,4)',
            'other_cost decimal(14,4)', 'work_item text', 'unit_cost decimal(14,4)', 'tire_make text[256]',
            'tire_model text[256]', 'quantity int', 'warranty_months int', 'warranty_miles decimal(14,4)',
            'completed_on timestamp']),
        ('common', 'customer_master', [
            'customer_id bigint! primary', 'company_name text[50]', 'first_name text[50]', 'last_name text[50]',
            'address1 text[128]', 'address2 text[128]', 'city text[128]', 'state_name text[128]',
            'postal_code text[50]', 'country text[50]', 'accounting_email text[256]', 'contract_email text[256]',
            'phone text[256]', 'notes text']),
        ('accounting', 'projects', [
            'project_id bigint! primary', 'project_name text[50]!', 'customer_id bigint!', 'hourly_rate double',
            'default_miles double', 'default_term_id bigint']),
        ('hours', 'time_logs', [
            'time_log_id bigint! primary', 'work_date date!', 'start_time text!', 'start_break text',
            'end_break text', 'end_time text', 'note text[265]', 'invoice_id bigint', 'project_id bigint!',
            'miles double', 'car_id bigint', 'period_id bigint']),
        ('hours', 'reported_periods', [
            'period_id bigint! primary', 'project_id bigint! unique', 'period_year int! unique',
            'period_month int! unique', 'period_week int! unique', 'first_of_week date!', 'rendering binary']),
        ('accounting', 'invoices', [
            'invoice_id bigint! primary', 'customer_id bigint!', 'notes text', 'invoice_date date', 'due_date date',
            'terms_id bigint!', 'terms_and_conditions text', 'status_code text[50]!', 'rendered_mime text[256]',
            'rendered_invoice binary', 'invoice_number int', 'paid_at timestamp', 'remark text']),
        ('accounting', 'invoice_lines', [
            'line_id bigint! primary', 'description text[256]!', 'quantity double!', 'unit_price double!',
            'tax_rate double', 'project_id bigint', 'invoice_id bigint']),
        ('loans', 'loan_transactions', [
            'transaction_id bigint! primary', 'customer_id bigint!', 'credit decimal(18,8)', 'debit decimal(18,8)',
            'note text', 'posted_at timestamp!', 'currency text[5]!', 'related_id bigint']),
        ('dbo', 'users', [
            'user_id text[128]! primary', 'user_name text[256]! unique', 'email text[256]',
            'email_confirmed boolean!', 'access_failed_count int!']),
        ('dbo', 'roles', ['role_id text[128]! primary', 'role_name text[256]! unique']),
        ('dbo', 'user_roles', ['user_id text! primary', 'role_id text! primary']),
        ('dbo', 'user_claims', ['claim_id bigint! primary', 'user_id text!', 'claim_type text', 'claim_value text'])
    ) AS declared (schema_name, table_name, columns)
)
