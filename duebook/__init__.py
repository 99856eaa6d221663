"""Loan repayment scoring and portfolio analytics on PySpark."""
