"""The contracts of stored snapshots and change events, with records made up to break one rule after another."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from builders import snapshots_df
from shelfwatch.functions import decimal_or_zero
from shelfwatch.operators.quality import change_event_contract, product_contract
from shelfwatch.schemas import CHANGE_EVENTS

NOON = dt.datetime(2026, 5, 1, 12)


def test_snapshots_that_break_the_product_contract(spark):
    day = "2026-05-01T12:00:00"
    rows = [
        (1, 1, "tea", "OK", "1.00", "0.00", "EUR", day),
        (2, 1, "tea", " ", "-1.00", None, "EURO", day, "Tea"),
        (3, 1, "tea", "LONG", "1.00", "-0.01", "EUR", day, "x" * 256),
        (4, 1, "tea", "EDGE", "1.00", None, "EUR", day, "x" * 255),
    ]
    found = {r.id: r.violations for r in product_contract(snapshots_df(spark, rows)).collect()}
    assert found == {2: ["missing external_id", "bad currency", "negative listed_price"], 3: ["negative sale_price", "long text"]}


def test_events_that_break_the_event_contract(spark):
    def event(number, **changed):
        good = dict(
            current_snapshot_id=number, previous_snapshot_id=1, scrape_run_id=2, source_name="tea", external_id="A", product_name="Tea", currency="EUR",
            previous_price=Decimal("2.00"), current_price=Decimal("3.00"), absolute_difference=Decimal("1.00"), percentage_difference=Decimal("50.00"), changed_at=NOON,
        )
        return tuple((good | changed)[name] for name in CHANGE_EVENTS.fieldNames())

    events = [
        event(10),
        event(11, percentage_difference=None),
        event(12, currency="eur", current_price=Decimal("-3.00")),
        event(13, absolute_difference=Decimal("-1.00"), product_name=None),
    ]
    found = {r.current_snapshot_id: r.violations for r in change_event_contract(spark.createDataFrame(events, CHANGE_EVENTS)).collect()}
    assert found == {12: ["bad currency", "negative price"], 13: ["negative difference", "missing field"]}


def test_malformed_numbers_count_as_zero(spark):
    texts = spark.createDataFrame([("1.5",), ("n/a",), (None,)], "t string")
    assert [r[0] for r in texts.select(decimal_or_zero("t")).collect()] == [Decimal("1.5"), 0, 0]
