"""Runs the whole warehouse, from CSV extracts to the marts."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame

from stockyard.operators.warehouse.calendar import Calendar
from stockyard.plans.marts import MARTS, build_mart, build_mart_report
from stockyard.plans.raw_layer import append_extracts, reset_raw_tables
from stockyard.plans.star_schema import PURCHASES, SALES, write_star_schema
from stockyard.presets.raw_tables import RAW_TABLES
from stockyard.presets.warehouse import CALENDAR, DIMENSIONS, HOUSE_BRAND
from stockyard.session import run_concurrently
from stockyard.sources.store import Store, Update

log = logging.getLogger(__name__)


def run_warehouse(
    location: str,
    store: Store,
    run_time: datetime,
    calendar: Calendar = CALENDAR,
    house_brand: str = HOUSE_BRAND,
) -> DataFrame:
    """Store the raw layer, the star schema and the marts in turn, and report on the stored marts.

    Each stage reads what the one before published, and marks its tables with the run's arguments. Calling
    again with the same arguments resumes at the first stage that is not marked; a new run time starts over.
    """

    def raw_layer(update: Update) -> None:
        reset_raw_tables(update)
        append_extracts(update, location, run_time)

    def star_schema(update: Update) -> None:
        write_star_schema(update, update, run_time, calendar)

    def marts(update: Update) -> None:
        def write(name: str) -> None:
            update.replace(
                name, build_mart(name, update, run_time, calendar, house_brand)
            )

        run_concurrently(store.spark, write, MARTS)

    stages = (
        (raw_layer, [table.name for table in RAW_TABLES]),
        (
            star_schema,
            [*(dimension.table for dimension in DIMENSIONS), SALES, PURCHASES],
        ),
        (marts, MARTS),
    )
    run = [
        str(part)
        for part in (location, run_time, calendar.first, calendar.last, house_brand)
    ]
    resuming = True
    for stage, tables in stages:
        with store.update() as update:
            resuming = resuming and all(
                update.mark(table, "run") == run for table in tables
            )
            if resuming:
                log.info("Stage %s is already stored", stage.__name__)
                continue
            stage(update)
            for table in tables:
                update.set_marks(table, run=run)
    return build_mart_report(store)
