"""Column -> Column helpers; all run inside Spark's generated code, no Python UDFs."""

from opsledger.functions.readings import (
    datapoint, finite_reading, host_status, is_down, metric_or_zero, payload_to_json, report_id,
)
