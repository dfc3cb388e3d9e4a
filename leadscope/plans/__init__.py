"""The reports (country, ads, cohorts, scorecards, audits, derived columns) and the jobs that store them."""
