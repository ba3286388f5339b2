"""Monthly service indicators and complaints.

Figures come from two sources: provincial workbooks and approved manual entries. Both are stored in the same two
tables, which also hold province totals (centre `AGREG_DP`) alongside the centre rows, so unfiltered sums double-count.
"""
