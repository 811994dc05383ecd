"""Built-in data quality rule sets."""

from triplake.operators.quality import RuleSet, greater_than, is_complete, is_in
from triplake.schemas import TRUSTED_COLUMNS

# Trusted columns that are null in older files. The other twenty must not contain nulls.
NULLABLE_COLUMNS = (
    "store_and_fwd_flag",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
)

# Valid meter vendor, rate and payment type codes.
VENDOR_CODES = (1, 2, 6, 7)
RATE_CODES = (1, 2, 3, 4, 5, 6, 99)
PAYMENT_CODES = (0, 1, 2, 3, 4, 5, 6)

COMPLETENESS_RULESET = RuleSet(
    "completeness",
    tuple(
        is_complete(name) for name in TRUSTED_COLUMNS if name not in NULLABLE_COLUMNS
    ),
    finite_only=False,
)

ANOMALY_RULESET = RuleSet(
    "anomalies",
    (
        greater_than("passenger_count", 0, where="passenger_count IS NOT NULL"),
        greater_than("total_amount", 0, where="total_amount IS NOT NULL"),
        is_in("vendorid", VENDOR_CODES),
        is_in("rate_code_id", RATE_CODES),
        is_in("payment_type", PAYMENT_CODES),
    ),
)

HIGH_VOLUME_RULESET = RuleSet(
    "high_volume",
    (
        is_complete("request_datetime"),
        is_complete("on_scene_datetime"),
        greater_than("trip_miles", 0, where="trip_miles IS NOT NULL"),
        greater_than("driver_pay", 0, where="base_passenger_fare > 0"),
        is_in("shared_match_flag", ("Y", "N")),
        is_in("shared_request_flag", ("Y",), where="shared_match_flag = 'Y'"),
    ),
)

RULESETS = {
    ruleset.name: ruleset
    for ruleset in (COMPLETENESS_RULESET, ANOMALY_RULESET, HIGH_VOLUME_RULESET)
}
