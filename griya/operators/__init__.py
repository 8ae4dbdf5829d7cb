"""Domain-independent DataFrame operators that return exact results even under heavy key skew.

Several accept `within`: the measured size of a table from which their input was filtered or
aggregated. If that table is small enough, the operator uses its direct plan without measuring again.
"""
