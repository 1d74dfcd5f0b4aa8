"""Composite offer features on hand-worked rows, and the feature preparation as a saved model.

All offers here are made up for the tests.
"""

import math
import os
from datetime import date, datetime

import pytest
from grouprank.operators.choice_ranker import OfferRanker
from grouprank.plans import common
from grouprank.plans.preprocess import offer_features, trip_features

# A session of three: a return trip, a cheaper one-way trip with a stop, and an offer of which little is known.
RETURN = dict(
    Id=1, ranker_id="s", selected=1, profileId=1, companyID=1, requestDate=datetime(2024, 6, 10, 12, 0), totalPrice=199.0, taxes=49.0, searchRoute="MOWLED/LEDMOW",
    legs0_departureAt="2024-06-12T07:30:00 UTC+3", legs0_duration="01:30:00", legs1_departureAt="2024-06-14T22:00:00", legs1_duration="PT2H",
    legs0_segments0_departureFrom_airport_iata="SVO", legs0_segments0_marketingCarrier_code="SU", legs1_segments0_departureFrom_airport_iata="LED",
    frequentFlyer="S7/SU", legs0_segments0_cabinClass=1.0, legs1_segments0_cabinClass=2.0, legs0_segments0_baggageAllowance_quantity=1.0,
    miniRules0_monetaryAmount=30.0, miniRules1_monetaryAmount=20.0, pricingInfo_isAccessTP=True, isVip=False,
)
ONE_WAY = dict(
    Id=2, ranker_id="s", selected=0, profileId=1, companyID=1, requestDate=datetime(2024, 6, 10, 12, 0), totalPrice=99.0, taxes=float("nan"), searchRoute="MOWLED",
    legs0_departureAt="2024-06-11T00:00:00", legs0_duration="300", legs0_segments0_departureFrom_airport_iata="SVO",
    legs0_segments1_departureFrom_airport_iata="KZN", legs0_segments0_marketingCarrier_code="S7", frequentFlyer="SU",
)
UNKNOWN = dict(Id=3, ranker_id="s", selected=0, profileId=1, companyID=1, searchRoute="MOWLED")


@pytest.fixture(scope="module")
def offers(spark, data_root):
    schema = common.train_raw(spark, os.path.join(data_root, "sf0.001")).schema
    rows = [tuple(row.get(name) for name in schema.names) for row in (RETURN, ONE_WAY, UNKNOWN)]
    return spark.createDataFrame(rows, schema)


def by_id(df):
    return {row["Id"]: row.asDict() for row in df.collect()}


def check(found, expected):
    for name, values in expected.items():
        assert [found[n][name] for n in (1, 2, 3)] == pytest.approx(values), name


def test_offer_features_by_hand(offers):
    check(by_id(offer_features(offers)), {
        "legs0_duration": [90.0, 300.0, None], "total_duration": [210.0, 300.0, 0.0], "price_per_tax": [199 / 50, None, None],
        "tax_rate": [49 / 200, None, None], "total_fees": [50.0, 0.0, 0.0], "fee_rate": [0.25, 0.0, None], "baggage_total": [1.0, 0.0, 0.0],
        "is_one_way": [0, 1, 1], "price_rank": [2.0, 1.0, None], "totalPrice_rank_in_group": [2 / 3, 1 / 3, None], "price_pct_rank": [1.0, 0.5, None],
        "duration_rank": [2.0, 3.0, 1.0], "price_from_median": [50.0, -50.0, None], "duration_diff_from_min": [210.0, 300.0, 0.0],
        "is_cheapest": [0, 1, 0], "is_most_expensive": [1, 0, 0], "group_size": [3, 3, 3], "n_ff_programs": [2, 1, 0], "ff_matches_carrier": [1, 0, 0],
        "avg_cabin_class": [1.5, None, None], "legs0_departureAt_hour": [7, 0, None], "legs0_departureAt_business_time": [1, 0, 0],
    })


def test_trip_features_by_hand(offers):
    check(by_id(trip_features(offers, holidays=[date(2024, 6, 12)])), {
        "legs0_departureAt_is_holiday": [1, 0, 0], "requestDate_is_holiday": [0, 0, 0], "booking_lead_days": [1.8125, 0.5, None],
        "total_flight_duration": [210.0, None, None], "price_per_duration": [199 / 210.000001, 0.0, 0.0],
    })
