"""End-to-end jobs: each reads stored tables from a data folder and returns
(and where it says so, writes) one result table."""
