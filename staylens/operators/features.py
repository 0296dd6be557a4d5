"""Derived booking features: season, region, bands, party type, revenue exposure."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens import presets
from staylens.functions import labels as L
from staylens.functions.numeric import parse_number


Reader = Callable[[str], Column]
READ_LABELS = ("arrival_date_month", "country")
READ_NUMBERS = ("adults", "children", "babies", "adr", "previous_cancellations", "previous_bookings_not_canceled",
                "days_in_waiting_list", "stays_in_weekend_nights", "stays_in_week_nights")


def read_value(c: str) -> Column:
    """A stored booking column as the features read it: a canonical label or a number."""
    return L.canonical(c) if c in READ_LABELS else parse_number(F.col(c))


def with_read_values(rows: DataFrame) -> DataFrame:
    """Adds the values that features read, for ``known_value``.

    A feature names its value once for each band edge or region; this way the text is parsed once a row.
    """
    return rows.withColumns({f"_read_{c}": read_value(c) for c in (*READ_LABELS, *READ_NUMBERS)})


def known_value(c: str) -> Column:
    return F.col(f"_read_{c}")


def season_group_col(value: Reader = read_value) -> Column:
    return L.season_group(value("arrival_date_month"))


def country_group_col(value: Reader = read_value) -> Column:
    return L.country_group(value("country"))


def guest_cols(value: Reader = read_value) -> tuple[Column, Column]:
    return L.guest_columns(value("adults"), value("children"), value("babies"))


def band_cols(value: Reader = read_value) -> dict[str, Column]:
    return {
        "season_group": season_group_col(value),
        "adr_group": L.band(value("adr"), presets.ADR_BANDS),
        "previous_cancellations_group": L.band(value("previous_cancellations"),
                                               presets.PREVIOUS_CANCELLATION_BANDS),
        "days_in_waiting_list_group": L.band(value("days_in_waiting_list"),
                                             presets.WAITING_LIST_BANDS),
    }


def stay_bands(bookings: DataFrame) -> DataFrame:
    """Season, daily-rate, previous-cancellation and waiting-list bands."""
    return bookings.select("booking_id", "source_db",
                           *[c.alias(n) for n, c in band_cols().items()])


def country_group(bookings: DataFrame) -> DataFrame:
    """Canonical country and its region."""
    country = L.canonical("country")
    return bookings.select("booking_id", "source_db", country.alias("country"),
                           L.country_group(country).alias("country_group"))


def guest_group(bookings: DataFrame) -> DataFrame:
    """Total guests and the party label."""
    total, group = guest_cols()
    return bookings.select("booking_id", "source_db", total.alias("total_guests"),
                           group.alias("guest_group"))


def revenue_cols(value: Reader = read_value) -> dict[str, Column]:
    """Nights, potential revenue, cancellation history rate and exposure."""
    number = {c: value(c) for c in ("stays_in_weekend_nights", "stays_in_week_nights", "adr",
                                     "previous_cancellations", "previous_bookings_not_canceled")}
    nights = number["stays_in_weekend_nights"] + number["stays_in_week_nights"]
    revenue = number["adr"] * nights
    total_prev = number["previous_cancellations"] + number["previous_bookings_not_canceled"]
    rate = number["previous_cancellations"] / F.when(total_prev == 0, F.lit(1.0)).otherwise(total_prev)
    exposure = revenue * rate
    return {"total_nights": nights, "potential_revenue": revenue,
            "total_previous_bookings": total_prev, "cancellation_history_rate": rate,
            "historical_cancel_rate": rate, "revenue_cancellation_exposure": exposure,
            "revenue_at_risk": exposure,
            "total_nights_group": L.band(nights, presets.TOTAL_NIGHTS_BANDS)}


def revenue_exposure(bookings: DataFrame) -> DataFrame:
    """Per-booking revenue exposure to cancellation and the length-of-stay band."""
    return bookings.select("booking_id", "source_db",
                           *[c.alias(n) for n, c in revenue_cols().items()])


def context_columns(value: Reader = read_value) -> dict[str, Column]:
    """The twelve context fields of a booking, as labels."""
    _, group = guest_cols(value)
    cols = {c: L.canonical(c) for c in presets.CONTEXT_FIELDS[:6]}
    bands = band_cols(value)
    cols.update({"season_group": bands["season_group"], "country_group": country_group_col(value),
                 "adr_group": bands["adr_group"],
                 "previous_cancellations_group": bands["previous_cancellations_group"],
                 "days_in_waiting_list_group": bands["days_in_waiting_list_group"],
                 "guest_group": group})
    return cols
