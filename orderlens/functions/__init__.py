"""Column expressions shared by the operators."""

from orderlens.functions.columns import (
    cutoff_literal,
    month_label,
    ntz_literal,
    utc_epoch_micros_of_ntz,
)

__all__ = ["cutoff_literal", "month_label", "ntz_literal", "utc_epoch_micros_of_ntz"]
