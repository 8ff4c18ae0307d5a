"""Derived columns that the marts compute from Silver postings: posting date, salary and salary band."""

from rolemart.functions import first_matching_label, literal
from rolemart.functions.dates import utc_date

# Salary bands in ascending order, mapped to their exclusive upper bounds. Currency and pay period are ignored.
SALARY_BANDS = {
    "<50k": 50_000,
    "50k-100k": 100_000,
    "100k-150k": 150_000,
    "150k-200k": 200_000,
    "200k-250k": 250_000,
    "250k-300k": 300_000,
    "300k-400k": 400_000,
    "400k+": None,
}
# The salary currency used by most job boards.
DEFAULT_CURRENCY = "RUR"

# A posting's reporting date: date_posted, falling back to the publication date and then the ingestion date.
POSTING_DATE = (
    f"coalesce(date_posted, {utc_date('coalesce(published_at, bronze_ingested_at)')})"
)
POSTING_MONTH = f"trunc({POSTING_DATE}, 'month')"
# The mean of the two salary bounds, falling back to whichever is present. Null if both are missing.
SALARY_MIDPOINT = "coalesce((salary_from + salary_to) / 2, salary_from, salary_to)"


def monthly_salary(currency: str) -> str:
    """Return the salary midpoint if it is a positive, finite monthly amount in the given currency, else null."""
    is_comparable = f"salary_currency = {literal(currency)} AND salary_period = 'MONTH'"
    is_valid_amount = f"{SALARY_MIDPOINT} > 0 AND {SALARY_MIDPOINT} < double('inf')"
    return f"IF({is_comparable} AND {is_valid_amount}, {SALARY_MIDPOINT}, NULL)"


def salary_band(amount: str) -> str:
    """Return the salary band label for an amount, or null if the amount is null."""
    return first_matching_label(
        {
            band: f"{amount} < {bound}" if bound else f"{amount} IS NOT NULL"
            for band, bound in SALARY_BANDS.items()
        }
    )


def salary_band_rank(band: str) -> str:
    """Return the band's 1-based rank in ascending order, or null for an unknown label."""
    return f"nullifzero(array_position(array({', '.join(map(literal, SALARY_BANDS))}), {band}))"
