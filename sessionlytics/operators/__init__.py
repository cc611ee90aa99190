"""DataFrame to DataFrame operators: per-session views, reports, referral
flows, export-line handling and distributed row positions."""
