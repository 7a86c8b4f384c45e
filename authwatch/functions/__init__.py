"""Column expressions shared by the operators; all are built-in Spark
functions, so they stay inside whole-stage code generation."""

from authwatch.functions.expressions import (
    around_address,
    clock,
    failure_flag,
    half_up_ratio,
    interval,
    log_digest,
    lower_ip,
    minute_slice,
    ntz_literal,
    strip_space,
    ts_text,
    whole_second,
)
