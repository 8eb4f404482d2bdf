"""Models trained on the trip log.

The number of lines and buses grows with the data, so per-line and per-bus parameters are stored in
tables and applied with joins. They never need to fit in memory on a single machine.
"""
