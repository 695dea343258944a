"""tapewise: loan-tape risk and return analytics as Spark DataFrame operators.

The library takes a loan tape (one row per installment), works out the state of
every installment and contract on a reference date, and reports origination,
cohort yield, early default, loss, collection and portfolio-at-risk curves,
aging, payment waterfalls, roll rates and concentration.  Every operator is a
function from DataFrames to a DataFrame, so Catalyst plans the whole report.
"""

__all__ = ["schema"]
