"""Calculations for the standard mortgage used to measure affordability."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide, when

from hearthmart.functions.numeric import round_scaled

# A 30-year fixed-rate loan for 80% of the price.
LOAN_TO_VALUE = 0.80
TERM_MONTHS = 360

# Exclusive upper bound on the monthly payment for each tier; the top tier is unbounded.
TIER_LIMITS = {"$": 1000, "$$": 2000, "$$$": 3500}
TOP_TIER = "$$$$"


def monthly_rate(annual_rate_pct: Column) -> Column:
    return annual_rate_pct / 100.0 / 12


def compound_growth(
    annual_rate_pct: Column, months: Column | int = TERM_MONTHS
) -> Column:
    """Return the compound interest factor over `months`."""
    return F.pow(1 + monthly_rate(annual_rate_pct), months)


def monthly_payment(price: Column, annual_rate_pct: Column) -> Column:
    """Return the unrounded monthly principal and interest, or null if an input is null or the rate is 0."""
    growth = compound_growth(annual_rate_pct)
    return try_divide(
        LOAN_TO_VALUE * price * monthly_rate(annual_rate_pct) * growth, growth - 1
    )


def quoted_payment(price: Column, annual_rate_pct: Column) -> Column:
    """Return the monthly payment rounded to cents, as used for display and tier assignment."""
    return round_scaled(monthly_payment(price, annual_rate_pct), 2)


def remaining_balance(
    price: Column, annual_rate_pct: Column, months_paid: Column
) -> Column:
    """Return the loan balance after `months_paid` payments; exactly 0 at the end of the term."""
    growth = compound_growth(annual_rate_pct)
    return (
        LOAN_TO_VALUE
        * price
        * try_divide(growth - compound_growth(annual_rate_pct, months_paid), growth - 1)
    )


def affordability_tier(payment: Column) -> Column:
    """Return the first tier whose limit exceeds the payment. A null payment maps to the top tier."""
    return coalesce(
        *(when(payment < limit, tier) for tier, limit in TIER_LIMITS.items()),
        lit(TOP_TIER)
    )
