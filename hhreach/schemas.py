"""Column inventories of the inputs and the two reports."""

from __future__ import annotations

# Demographic segment columns of a household profile, in report order.
SEGMENT_COLUMNS: tuple[str, ...] = (
    "gender",
    "income",
    "education",
    "state_code",
    "age",
    "marital_status",
    "household_size",
    "number_children",
)

PROFILE_COLUMNS: tuple[str, ...] = ("luid", "ranked", *SEGMENT_COLUMNS)

HIERARCHY_COLUMNS: tuple[str, ...] = (
    "campaign_name",
    "advertiser_name",
    "start_date",
    "end_date",
    "division_L0",
    "department_L1",
    "category_L2",
    "subcategory_L3",
)

SALES_KEYS: tuple[str, ...] = (
    "campaign_name",
    "campaign_id",
    "luid",
    "sales_channel",
    "itemset_priority",
)

# Output column order of the conversion report.
CONVERSION_COLUMNS: tuple[str, ...] = (
    "ranked",
    "advertiser_name",
    "campaign_name",
    "start_date",
    "end_date",
    "division_L0",
    "department_L1",
    "category_L2",
    "subcategory_L3",
    "sales_channel",
    "itemset_priority",
    *SEGMENT_COLUMNS,
    "insert_date",
    "attributed_sales",
    "unique_hhs",
)

# Output column order of the exposure report.
EXPOSURE_COLUMNS: tuple[str, ...] = (
    "campaign_name",
    "advertiser_name",
    "start_date",
    "end_date",
    "division_L0",
    "department_L1",
    "category_L2",
    "subcategory_L3",
    "ranked",
    *SEGMENT_COLUMNS,
    "insert_date",
    "unique_hhs",
)

# Kinds of accepted input types: "text" = string, "id" = bigint,
# "date" = date, "numeric" = any number, "int_text" = string or integral.
REQUIRED_COLUMNS: dict[str, tuple[tuple[str, str], ...]] = {
    "persons": (
        ("person_id", "id"),
        ("household_id", "id"),
        ("gender", "text"),
        ("age_raw", "int_text"),
        ("income_range", "text"),
        ("education", "text"),
        ("state_code", "text"),
        ("marital_status", "text"),
        ("adults_raw", "int_text"),
        ("children_raw", "int_text"),
    ),
    "subcampaigns": (
        ("subcampaign_id", "text"),
        ("version", "id"),
        ("subcampaign_number", "id"),
        ("campaign_id", "text"),
    ),
    "campaigns": (
        ("campaign_id", "text"),
        ("campaign_name", "text"),
    ),
    "attributed_transactions": (
        ("luid", "text"),
        ("subcampaign_ref", "int_text"),
        ("sales_channel", "text"),
        ("itemset_priority", "text"),
        ("attributed_amount", "numeric"),
        ("attribution_strategy", "text"),
        ("transaction_date", "date"),
    ),
    "campaign_dim": (
        ("campaign_name", "text"),
        ("start_date", "date"),
        ("end_date", "date"),
        ("opportunity_id", "id"),
        ("present_flag", "text"),
    ),
    "opportunities": (
        ("opportunity_id", "id"),
        ("advertiser_name", "text"),
        ("division_L0", "text"),
        ("department_L1", "text"),
        ("category_L2", "text"),
        ("subcategory_L3", "text"),
        ("present_flag", "text"),
    ),
    "impressions_display": (
        ("luid", "text"),
        ("campaign_id", "text"),
        ("category_name", "text"),
        ("event_date", "date"),
    ),
    "impressions_dsp": (
        ("luid", "text"),
        ("campaign_id", "text"),
        ("category_name", "text"),
        ("event_date", "date"),
    ),
}

CONVERSION_INPUTS: tuple[str, ...] = (
    "subcampaigns",
    "campaigns",
    "attributed_transactions",
    "campaign_dim",
    "opportunities",
    "persons",
)
EXPOSURE_INPUTS: tuple[str, ...] = ("persons", "impressions_display", "impressions_dsp")
