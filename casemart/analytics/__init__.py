"""Service-request analytics: wait times, workload, locations, recurrence and outcome rules."""
