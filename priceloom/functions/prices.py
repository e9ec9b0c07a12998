"""Price parsing and price bands."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, replace, when

from priceloom.functions.numbers import parse_number
from priceloom.functions.text import UNKNOWN

# Case-sensitive replacements, applied in order before a price is parsed.
PRICE_REPLACEMENTS = (("$", ""), ("Free to Play", "0"), ("Free", "0"), (",", ""))

# Published band labels and the lower bounds of the top two bands.
FREE = "Free"
CHEAP = "Cheap (<$10)"
MID = "Mid ($10-$29.99)"
PREMIUM = "Premium ($30+)"
PRICE_BANDS = (FREE, CHEAP, MID, PREMIUM)
MID_MIN_PRICE = 10
PREMIUM_MIN_PRICE = 30


def parse_price(text: Column) -> Column:
    """Parse a price in dollars, or return null if invalid. Negative prices are kept."""
    for old, new in PRICE_REPLACEMENTS:
        text = replace(text, lit(old), lit(new))
    return parse_number(text)


def is_free(price: Column) -> Column:
    """Return whether the price is zero or null."""
    return coalesce(price, lit(0.0)) == 0


def price_band(price: Column) -> Column:
    """Return the band for an unrounded price, or ``Unknown`` if the price is null."""
    return (
        when(price <= 0, FREE)
        .when(price < MID_MIN_PRICE, CHEAP)
        .when(price < PREMIUM_MIN_PRICE, MID)
        .when(price >= PREMIUM_MIN_PRICE, PREMIUM)
        .otherwise(UNKNOWN)
    )
