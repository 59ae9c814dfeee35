"""Column expressions shared by the operators (all built-in, JVM-side)."""

from transitflow.functions.columns import (
    base64url_of,
    epoch_to_instant,
    haversine_m,
    service_date,
    utc_date,
    utc_hour,
)
