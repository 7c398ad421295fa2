"""Display formatting for the names, forms, periods, amounts and documents in reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTAL_TYPE = "decimal(22,2)"

# Filing dates on or after this date are data entry errors.
FIRST_INVALID_DATE = date(2030, 1, 1)

# Form id prefix for each form category.
FORM_PREFIXES = {"campaign": "F4", "lobbyist": "F6"}
OTHER_FORMS = "others"
FORM_CATEGORIES = (*FORM_PREFIXES, OTHER_FORMS)


def is_plausible_date(filing_date: str = "filing_date") -> Column:
    return F.col(filing_date) < F.lit(FIRST_INVALID_DATE)


def form_category(form_id: str = "form_id") -> Column:
    cases = (
        F.when(F.startswith(form_id, F.lit(prefix)), category)
        for category, prefix in FORM_PREFIXES.items()
    )
    return F.coalesce(*cases, F.lit(OTHER_FORMS))


def full_name() -> Column:
    """Concatenate title, first name, surname and suffix. Each part adds its own space, and nothing is trimmed."""
    return F.expr("concat_ws('', namt || ' ', ' ' || namf, ' ' || naml, ' ' || nams)")


def format_period(
    start_date: str = "start_date", description: str = "period_desc"
) -> Column:
    """Format a period as ``2022 Q3``, with question marks for a missing part, or null if both inputs are null."""
    year = F.coalesce(F.year(start_date).cast("string"), F.lit("????"))
    quarter = F.coalesce(
        F.nullif(F.right(description, F.lit(1)), F.lit("")), F.lit("?")
    )
    return F.when(
        F.isnotnull(start_date) | F.isnotnull(description),
        F.concat(year, F.lit(" Q"), quarter),
    )


def format_date_range(start: str = "rpt_start", end: str = "rpt_end") -> Column:
    """Format as ``<start> to <end>``, or one date if they are equal. A null date shows as ``?``; two give null."""
    start_text, end_text = (F.col(name).cast("string") for name in (start, end))
    range_text = F.concat_ws(
        " to ", F.coalesce(start_text, F.lit("?")), F.coalesce(end_text, F.lit("?"))
    )
    return F.when(F.equal_null(start, end), start_text).otherwise(range_text)


def format_money(amount: str | Column) -> Column:
    """Format an amount as currency, e.g. ``$-1,234.50``."""
    return F.concat(F.lit("$"), F.format_number(amount, 2))


def build_document_url(
    base_url: str, filing_id: str = "filing_id", amend_id: str = "amend_id"
) -> Column:
    return F.concat(
        F.lit(f"{base_url}?filingid="), filing_id, F.lit("&amendid="), amend_id
    )


def normalise_text(text: str | Column) -> Column:
    """Normalise text for comparison: trim spaces, lowercase, and replace null with an empty string."""
    return F.coalesce(F.lower(F.trim(text)), F.lit(""))


def sum_or_zero(amount: str | Column) -> Column:
    """Return the exact sum of an amount column, or 0 if it has no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(TOTAL_TYPE)
