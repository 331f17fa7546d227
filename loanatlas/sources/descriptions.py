"""Catalog comments for the stored tables and for columns that are not self-explanatory."""

from loanatlas.sources import schemas

TABLES = {
    schemas.CUSTOMERS: "One row per borrower: who they are, where they live, how risky they seem.",
    schemas.PRODUCTS: "One row per loan product, with its tenor, yearly rate and allowed amounts.",
    schemas.PROVINCES: "One row per province, with the centre used for geocoding and maps.",
    schemas.CALENDAR: "One row per day, for time series without gaps.",
    schemas.APPLICATIONS: "One row per application: request, decision, place, device and verdict.",
    schemas.LOANS: "One row per loan paid out, as it stood on the reporting date.",
    schemas.REPAYMENTS: "One row per billed instalment, with what was paid on it and when.",
}

COLUMNS = {
    schemas.CUSTOMERS: {
        "customer_id": "The key of the table.",
        "home_lat": "Latitude of the home in degrees; distances from home start here.",
        "home_lon": "Longitude of the home in degrees.",
        "credit_score_band": "From most to least risky: Poor, Fair, Good, Excellent.",
        "kyc_status": "Outcome of the identity check: Verified, Pending or Rejected.",
    },
    schemas.PROVINCES: {
        "province": "The key of the table.",
        "capital": "The seat of the province.",
        "center_lat": "Latitude of the centre in degrees.",
        "center_lon": "Longitude of the centre in degrees.",
    },
    schemas.APPLICATIONS: {
        "app_lat": "Latitude in degrees from which the application was sent.",
        "app_lon": "Longitude in degrees from which the application was sent.",
        "hex_res7": "Hexagonal cell of about 5 square km; null without a valid point.",
        "hex_res9": "Hexagonal cell of about 0.1 square km; null without a valid point.",
        "device_id": "Fingerprint of the device. Many customers on one suggest a ring.",
        "ip_country": "Country code of the IP address; any but ID is foreign.",
        "is_fraud": "The verdict of investigators, null until reviewed. No rule sets it.",
        "fraud_reason": "The kind of fraud found, if it is known.",
    },
    schemas.LOANS: {
        "status": "One of current, paid_off, delinquent, default and written_off.",
        "outstanding_principal": "Principal still owed in rupiah; 0 once paid or written off.",
        "dpd": "Days past due, on which the at-risk and non-performing ratios rest.",
    },
}

METRIC_LAYER = (
    "Every lending measure by every set of dimensions. Always filter on grain."
)

METRIC_COLUMNS = {
    "grain": "The dimensions of the row in column order, joined by commas, or 'total'.",
    "province": "Home province of the borrower.",
    "app_province": "Province from which the application was sent.",
    "product_name": "The loan product applied for.",
    "acquisition_channel": "How the borrower first came to the lender.",
    "credit_score_band": "Credit band of the borrower.",
    "disbursement_month": "First day of the month of payout; null for unfunded applications.",
    "loan_status": "Status of the loan; null for unfunded applications.",
    "hex_res7": "Cell of about 5 square km from which the application was sent.",
    "total_disbursed": "Principal paid out, in rupiah.",
    "num_loans_funded": "Number of loans paid out.",
    "active_borrowers": "Distinct customers with a current or delinquent loan. Do not add up.",
    "avg_loan_size": "Mean principal of the loans paid out, in rupiah.",
    "total_outstanding_principal": "Principal still owed, in rupiah.",
    "npl_ratio": "Share of outstanding principal that is non-performing: 90 or more days overdue.",
    "par30": "Share of outstanding principal more than 30 days overdue.",
    "par90": "Share of outstanding principal 90 or more days overdue.",
    "approval_rate": "Share of applications that were approved, to five places.",
    "collection_rate": "Money received over money billed.",
    "avg_interest_rate": "Mean yearly interest rate of the loans, not weighted by principal.",
    "fraud_rate": "Share of applications labelled as fraud, to five places.",
    "fraud_amount": "Money requested by applications labelled as fraud, funded or not, in rupiah.",
    "num_flagged_applications": "Number of applications labelled as fraud.",
}
