"""Payment and message analyses, implemented as DataFrame transformations.

Unless documented otherwise: null keys form their own group, strings are compared exactly,
payments are not deduplicated, and sums ignore nulls and are null if there are no non-null values.
"""
