"""Reports on companies, lines, service and the fleet.

Reports read bronze snapshots because the star schema keeps only three columns per trip. Duplicate
rows are counted and strings are compared exactly. Trips are aggregated before any window or join.
"""
