"""Column expressions for canonical labels, codes, bands and group labels."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from staylens import presets
from staylens.functions.numeric import parse_number
from staylens.functions.text import norm_text


def literal_map(mapping: dict) -> Column:
    """A literal MAP column from a Python dict."""
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def lookup(mapping: dict, key: Column) -> Column:
    """Value for key, null when absent (a null key gives null)."""
    return F.try_element_at(literal_map(mapping), key)


def _canonical_table(column: str) -> dict[str, str]:
    table = {label.lower(): label for label in presets.LABEL_CODES.get(column, [])}
    table.update(presets.ALIASES.get(column, {}))
    return table


def canonical(column: str, c: Column | None = None) -> Column:
    """Canonical value of one booking label column.

    Trimmed and lowercased; null tokens become null; aliases and the lowercase
    forms of known labels become the label; other values pass through.  Running
    it on its own output changes nothing.
    """
    c = F.col(column) if c is None else c
    t = norm_text(c)
    if column == "arrival_date_month":
        table = {m[:3]: m for m in presets.MONTHS}
        return F.coalesce(lookup(table, t), t)
    if column in ("hotel", "reservation_status"):
        return t
    table = _canonical_table(column)
    mapped = F.coalesce(lookup(table, t), t) if table else t
    tokens = presets.NULL_TOKENS.get(column)
    if tokens:
        return F.when(~t.isin(tokens), mapped)
    return mapped


def cancel_flag(c: Column) -> Column:
    """is_canceled as 0/1, or null when it is neither."""
    t = canonical("is_canceled", c)
    return F.when(t == "1", F.lit(1)).when(t == "0", F.lit(0))


def encode(column: str, canonical_value: Column, labels=None) -> Column:
    """Fixed code of a canonical label; null is looked up as 'missing'; else −1."""
    labels = labels or presets.LABEL_CODES[column]
    table = {label: i for i, label in enumerate(labels)}
    return F.coalesce(lookup(table, F.coalesce(canonical_value, F.lit("missing"))),
                      F.lit(-1)).cast("int")


def season_group(month_canonical: Column) -> Column:
    """peak_season / off_peak_season by month name, else others."""
    off_peak = [m for m in presets.MONTHS if m not in presets.PEAK_MONTHS]
    return (F.when(month_canonical.isin(presets.PEAK_MONTHS), "peak_season")
            .when(month_canonical.isin(off_peak), "off_peak_season")
            .otherwise("others"))


def country_group(country_canonical: Column) -> Column:
    """Region of a canonical country code; first listed region wins."""
    out = None
    for label, codes in presets.COUNTRY_REGIONS:
        cond = country_canonical.isin(codes)
        out = F.when(cond, label) if out is None else out.when(cond, label)
    return out.otherwise(presets.COUNTRY_OTHERS)


def band(value: Column, bands) -> Column:
    """Band label; each band includes its upper edge; null gives 'Unknown'."""
    edges, last = bands
    out = F.when(value.isNull(), presets.UNKNOWN)
    for edge, label in edges:
        out = out.when(value <= F.lit(float(edge)), label)
    return out.otherwise(last)


def guest_columns(adults: Column, children: Column, babies: Column) -> tuple[Column, Column]:
    """(total_guests, guest_group) from parsed guest counts."""
    total = (F.coalesce(adults, F.lit(0.0)) + F.coalesce(children, F.lit(0.0))
             + F.coalesce(babies, F.lit(0.0)))
    no_kids = (children == 0) & (babies == 0)
    group = (F.when((children > 0) | (babies > 0), "Family")
             .when(no_kids & (adults == 1), "Single")
             .when(no_kids & (adults == 2), "Couple")
             .when(no_kids & (adults >= 3), "Group")
             .otherwise(presets.UNKNOWN))
    return total, group


def service_label(rating: Column) -> Column:
    """Bad (0–2), Neutral (3), Good (4–6), else Unknown."""
    out = F.when(rating.isNull(), presets.UNKNOWN)
    for label, values in presets.SERVICE_BANDS.items():
        out = out.when(rating.isin(values), label)
    return out.otherwise(presets.UNKNOWN)


def valid_rating(raw: Column) -> tuple[Column, Column]:
    """(rating 0–6 or null, rejected) from the stored rating text."""
    from staylens.functions.numeric import parse_decimal
    value = parse_decimal(raw, absolute=False)
    ok = value.isin([float(v) for v in presets.RATING_CLASSES])
    rating = F.when(ok, value.cast("int"))
    rejected = F.coalesce(value.isNotNull() & ~ok, F.lit(False))
    return rating, rejected


def parsed(column: str) -> Column:
    """A numeric booking column parsed from text (absolute value)."""
    return parse_number(F.col(column))


def indexed_label(labels: list[str], index: Column, default: str = presets.UNKNOWN) -> Column:
    """labels[index] for a 0-based index column, default when out of range or null."""
    return F.coalesce(F.try_element_at(F.array(*[F.lit(x) for x in labels]), index + 1),
                      F.lit(default))
