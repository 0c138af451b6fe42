"""A small hand-worked data set with known report results.

All rows are invented for the tests.  Run date 2024-06-30, campaigns A and
B, feed category X, strategy 'primary'.  Unless a row says otherwise dates
are 2024-01-15 and omitted strings are 'x'.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hhreach.params import RunParams
from hhreach.sources.tables import Inputs

D = dt.date(2024, 1, 15)
PARAMS = RunParams(as_of=dt.date(2024, 6, 30), campaign_ids=("A", "B"), categories=("X",),
                   strategy="primary")

PERSONS = [
    # person_id, household_id, gender, age_raw, income_range, adults_raw, children_raw
    (1, 1, "FEMALE", "34", "50000-74999", "3", "0"),
    (2, 1, "FEMALE", "58", "50000-74999", "3", "0"),
    (3, 1, "MALE", "70", "50000-74999", "3", "0"),
    (4, 2, "MALE", "25", "UNKOWN", "3", "U"),
    (5, 2, "MALE", "19", "UNKOWN", "3", "U"),
    (6, 2, "FEMALE", "61", "UNKOWN", "3", "U"),
    (7, 3, "FEMALE", "40", "UNKNOWN", "3", "1"),
    (8, 3, "MALE", "41", "UNKNOWN", "3", "1"),
    (9, 3, None, "80", "UNKNOWN", "3", "1"),
    (10, 4, "FEMALE", "9", "250000+", "1", "1"),
    (11, 4, "FEMALE", "45", "250000+", "1", "1"),
    (12, 5, "MALE", "30", "1000-14999", "3", "0"),
    (13, 5, "FEMALE", None, "1000-14999", "3", "0"),
    (14, 5, "FEMALE", None, "1000-14999", "3", "0"),
    (15, 6, "FEMALE", "41", "75000-99999", "3", "0"),
    (16, None, "MALE", "50", "250000+", "1", "0"),
]
PERSONS_SCHEMA = ("person_id bigint, household_id bigint, gender string, age_raw string, "
                  "income_range string, education string, state_code string, "
                  "marital_status string, adults_raw string, children_raw string")

SUBCAMPAIGNS = [("s1", 1, 10, "Z"), ("s1", 2, 10, "A"), ("s2", 1, 20, "B"), ("s3", 1, 30, "A"),
                ("s3", 2, 30, "Z"), ("s4", 5, 40, "A"), ("s4", 5, 40, "A")]
CAMPAIGNS = [("A", "alpha"), ("B", "beta"), ("Z", "zeta")]
CAMPAIGN_DIM = [("beta", 2, "yes"), ("beta", 2, "yes"), ("alpha", 1, "yes"), ("alpha", 2, "no"),
                ("alpha", 3, "yes"), ("alpha", 9, "yes"), ("alpha", None, "yes")]
OPPORTUNITIES = [(1, "yes"), (2, "yes"), (3, "no")]
DISPLAY = [("1", "A", "X", D), ("1", "A", "X", D), ("6", "A", "X", dt.date(2023, 6, 30)),
           ("3", "B", "X", dt.date(2024, 6, 30)), ("N/A", "A", "X", D), (None, "A", "X", D),
           ("2", "A", "Y", D), ("99", "A", "X", D)]
DSP = [("1", "A", "X", D), ("1", "B", "X", D), ("5", "B", "X", D), ("4", "Z", "X", D),
       ("2", "A", "X", dt.date(2023, 6, 29))]
TRANSACTIONS = [
    # luid, ref, amount, date, strategy
    ("1", "10", "10.00", dt.date(2023, 6, 30), "primary"),
    ("1", "20", "5.00", dt.date(2024, 6, 30), "primary"),
    ("6", "10", "1.50", D, "primary"),
    ("2", "40", "7.00", D, "primary"),
    ("4", "10", "-6.00", D, "primary"),
    ("99", "10", "3.00", D, "primary"),
    ("N/A", "10", "4.00", D, "primary"),
    (None, "10", "2.00", D, "primary"),
    ("3", "10", "100.00", dt.date(2023, 6, 29), "primary"),
    ("3", "10", "100.00", dt.date(2024, 7, 1), "primary"),
    ("3", "10", "100.00", D, "other"),
    ("3", "30", "100.00", D, "primary"),
]

FEED_SCHEMA = ("luid string, campaign_id string, category_name string, event_date date, "
               "impression_count bigint, loaded_at timestamp")
TX_SCHEMA = ("luid string, subcampaign_ref string, sales_channel string, itemset_priority string, "
             "attributed_amount decimal(18,2), attribution_strategy string, transaction_date date, "
             "loaded_at timestamp")


def _ts(d: dt.date) -> dt.datetime:
    return dt.datetime(d.year, d.month, d.day, 12, tzinfo=dt.timezone.utc) + dt.timedelta(days=1)


def golden_inputs(spark, persons=None, transactions=None) -> Inputs:
    persons = [(p, h, g, a, i, "x", "x", "x", ad, ch) for p, h, g, a, i, ad, ch in
               (persons or PERSONS)]
    tx = [(l, r, "x", "x", Decimal(a), s, d, _ts(d)) for l, r, a, d, s in
          (transactions or TRANSACTIONS)]
    return Inputs.of(
        spark,
        persons=spark.createDataFrame(persons, PERSONS_SCHEMA),
        subcampaigns=spark.createDataFrame(
            SUBCAMPAIGNS, "subcampaign_id string, version bigint, subcampaign_number bigint, "
                          "campaign_id string"),
        campaigns=spark.createDataFrame(CAMPAIGNS, "campaign_id string, campaign_name string"),
        campaign_dim=spark.createDataFrame(
            [(n, D, D, o, f) for n, o, f in CAMPAIGN_DIM],
            "campaign_name string, start_date date, end_date date, opportunity_id bigint, "
            "present_flag string"),
        opportunities=spark.createDataFrame(
            [(o, "adv", "d", "dep", "cat", "sub", f) for o, f in OPPORTUNITIES],
            "opportunity_id bigint, advertiser_name string, division_L0 string, "
            "department_L1 string, category_L2 string, subcategory_L3 string, present_flag string"),
        impressions_display=spark.createDataFrame(
            [(l, c, k, d, 1, _ts(d)) for l, c, k, d in DISPLAY], FEED_SCHEMA),
        impressions_dsp=spark.createDataFrame(
            [(l, c, k, d, 1, _ts(d)) for l, c, k, d in DSP], FEED_SCHEMA),
        attributed_transactions=spark.createDataFrame(tx, TX_SCHEMA),
    )
