"""Tables for the weekly report and the daily tracking report.

In this package, ``specimens`` always refers to reportable specimens and ``master`` to the reportable master table.
"""
