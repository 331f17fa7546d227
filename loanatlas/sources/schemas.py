"""Names and declared schemas of the input tables.

Amounts are in whole rupiah, coordinates are in degrees, and all timestamps are timezone-naive
values from the same reference clock.
"""

PROVINCES = "dim_province"
PRODUCTS = "dim_product"
DISTRICTS = "dim_district"
CUSTOMERS = "dim_customer"
CALENDAR = "dim_date"
APPLICATIONS = "fact_loan_application"
LOANS = "fact_loan"
REPAYMENTS = "fact_repayment"
WATCH_ZONES = "watch_zone"
APPLICATION_UPDATES = "application_updates"
LOAN_UPDATES = "loan_updates"

# Primary key and date column of each fact table.
FACTS = {
    APPLICATIONS: ("application_id", "application_date"),
    LOANS: ("loan_id", "disbursement_date"),
    REPAYMENTS: ("repayment_id", "due_date"),
}

_RING_TYPE = "array<struct<lon: double, lat: double>>"

_APPLICATION_SCHEMA = """
    application_id string, customer_id string, product_id string, application_date date,
    event_ts timestamp_ntz, requested_amount bigint, decision string, decision_date date,
    rejection_reason string, channel string, app_lat double, app_lon double, device_id string,
    ip_country string, is_fraud boolean, fraud_reason string"""

SCHEMAS = {
    PROVINCES: "province string, capital string, center_lat double, center_lon double",
    PRODUCTS: """
        product_id string, product_name string, tenor_months bigint, interest_rate_pa double,
        min_amount bigint, max_amount bigint""",
    DISTRICTS: f"""
        district_id bigint, district_name string, province string, seat_lat double,
        seat_lon double, boundary {_RING_TYPE}""",
    CUSTOMERS: """
        customer_id string, full_name string, province string, city string, home_lat double,
        home_lon double, age bigint, gender string, income_band string, employment_type string,
        credit_score_band string, acquisition_channel string, kyc_status string, join_date date""",
    APPLICATIONS: _APPLICATION_SCHEMA,
    LOANS: """
        loan_id string, application_id string, customer_id string, product_id string,
        disbursement_date date, principal_amount bigint, tenor_months bigint,
        interest_rate_pa double, status string, outstanding_principal bigint, dpd bigint""",
    REPAYMENTS: """
        repayment_id string, loan_id string, due_date date, paid_date date,
        installment_amount bigint, principal_component bigint, interest_component bigint,
        amount_paid bigint, status string""",
    WATCH_ZONES: f"""
        zone_id bigint, zone_note string, valid_from date, valid_to date, boundary {_RING_TYPE}""",
    APPLICATION_UPDATES: f"""
        update_id bigint, received_ts timestamp_ntz, is_deleted boolean, {_APPLICATION_SCHEMA}""",
    LOAN_UPDATES: """
        update_id bigint, loan_id string, effective_ts timestamp_ntz, status string,
        outstanding_principal bigint, dpd bigint""",
}
