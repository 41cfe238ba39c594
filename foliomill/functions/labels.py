"""Labels and colours for client reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Client-facing text and colours. These must match what clients already see in reports.
CURRENT_TITLE = "(Current Pfolio)"
TARGET_TITLE = "(Target Pfolio)"
AUM_CAPTION = "Asset under Management (AUM) : $"
PRICE_PREFIX = "$ "
FALLING_COLOR = "#ff0303"
OTHER_COLOR = "#33ff33"


def trend_color(trend: Column) -> Column:
    """Return red for a downward trend and green for any other value, including null."""
    return F.when(trend == "Down", FALLING_COLOR).otherwise(OTHER_COLOR)


def dollar_label(prefix: str, amount: Column) -> Column:
    """Format an amount with a prefix, two decimals and no thousands separators. Null stays null."""
    return F.when(
        amount.isNotNull(), F.concat(F.lit(prefix), F.format_string("%.2f", amount))
    )
