-- The results of all groups of checks.
from checks_raw_profile
union all by name from checks_staging_keys
union all by name from checks_staging_required
union all by name from checks_staging_ranges
union all by name from checks_reconciliation
union all by name from checks_mart_integrity
union all by name from checks_metrics
union all by name from checks_business_exceptions
