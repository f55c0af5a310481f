"""Filters for amounts that overflow when converted to cents."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from ledgertrail.functions.transfer import fits_in_cents


def select_invalid_amounts(transfers: DataFrame) -> DataFrame:
    """Return the transfers whose amounts overflow in cents.

    Only corrupt rows have such amounts. They are excluded from all calculations in cents.
    """
    return transfers.where(f"NOT {fits_in_cents('deal_money')}")


def drop_invalid_amounts(transfers: DataFrame) -> DataFrame:
    """Drop transfers whose amounts overflow in cents. If there are any, log a warning with the count and a sample."""
    invalid_transfers = select_invalid_amounts(transfers)
    if (sample_row := invalid_transfers.first()) is not None:
        message = (
            "%d transfers are too large to count in cents and are left out, such as %s"
        )
        logging.getLogger(__name__).warning(
            message, invalid_transfers.count(), sample_row
        )
    return transfers.where(fits_in_cents("deal_money"))
