"""Graph analysis of money flows between accounts.

Accounts are identified by account number, regardless of bank. Only transfers between two distinct,
non-null accounts are included.
"""
