"""Business reports.

Unless documented otherwise, ``stays`` has one row per stay: either the final table or the latest records from a
raw export. Reports that need room or guest attributes accept the raw master table as an optional second argument,
for stays that are not yet enriched.
"""
