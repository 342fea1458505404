"""General-purpose migration operators, implemented as DataFrame transformations.

All operators follow three conventions. Updates return every target row exactly once, with unmatched rows
unchanged. A condition that evaluates to null does not match. A `mark` or `outcome` argument names an extra
status column that records the result for each row.
"""
