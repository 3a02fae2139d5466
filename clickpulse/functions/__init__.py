"""Column expressions shared by the operators."""

from clickpulse.functions.columns import (
    epoch_floor,
    safe_ratio,
    step_count,
    uniform_draw,
    utc_date,
)
